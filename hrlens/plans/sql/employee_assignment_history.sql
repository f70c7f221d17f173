-- Assignment validity intervals per employee (DuckDB statement).
WITH rows_ AS (
  SELECT employee_id, month_start, department_id, location_id, job_id,
    row_number() OVER (PARTITION BY employee_id, month_start ORDER BY department_id ASC NULLS FIRST, location_id ASC NULLS FIRST, job_id ASC NULLS FIRST) AS rn
  FROM clean_employee_snapshots WHERE employee_id IS NOT NULL AND month_start IS NOT NULL
),
a AS (SELECT employee_id, month_start, department_id, location_id, job_id FROM rows_ WHERE rn = 1),
f AS (
  SELECT *, CASE WHEN lag(month_start) OVER w IS NULL
      OR lag(department_id) OVER w IS DISTINCT FROM department_id
      OR lag(location_id) OVER w IS DISTINCT FROM location_id
      OR lag(job_id) OVER w IS DISTINCT FROM job_id THEN 1 ELSE 0 END AS flag
  FROM a WINDOW w AS (PARTITION BY employee_id ORDER BY month_start)
),
g AS (SELECT *, sum(flag) OVER (PARTITION BY employee_id ORDER BY month_start ROWS UNBOUNDED PRECEDING) AS grp FROM f)
SELECT employee_id, min(month_start) AS valid_from, max(month_start) AS valid_to,
  any_value(department_id) AS department_id, any_value(location_id) AS location_id, any_value(job_id) AS job_id, count(*) AS months
FROM g GROUP BY employee_id, grp
