-- Latest recorded state per employee (DuckDB statement).
WITH s AS (SELECT * FROM clean_employee_snapshots WHERE employee_id IS NOT NULL AND month_start IS NOT NULL),
lm AS (SELECT employee_id, max(month_start) AS last_month FROM s GROUP BY 1),
r AS (
  SELECT lm.employee_id, lm.last_month,
    CASE WHEN bool_or(s.employment_status_clean = 'Active') THEN 'Active' WHEN bool_or(s.employment_status_clean = 'Terminated') THEN 'Terminated' END AS employment_status_clean,
    min(s.department_id) AS department_id, min(s.location_id) AS location_id, min(s.job_id) AS job_id, max(s.fte) AS fte
  FROM lm JOIN s ON s.employee_id = lm.employee_id AND s.month_start = lm.last_month GROUP BY 1, 2
)
SELECT *, CASE WHEN last_month = (SELECT max(month_start) FROM clean_employee_snapshots) AND employment_status_clean = 'Active' THEN 1 ELSE 0 END AS is_current FROM r
