-- Departments ranked by open requisitions and their age (DuckDB statement).
WITH p AS (
  SELECT r.department_id, d.department_name_clean, date_diff('day', r.opened_date, DATE '2025-12-31') AS age
  FROM clean_requisitions r LEFT JOIN clean_departments d ON r.department_id = d.department_id
  LEFT JOIN clean_locations l ON r.location_id = l.location_id
  LEFT JOIN clean_jobs j ON r.job_id = j.job_id
  WHERE r.opened_date >= DATE '2023-03-01' AND (r.closed_date IS NULL OR r.closed_date > DATE '2025-12-31')
),
g AS (
  SELECT department_id, min(department_name_clean) AS department_name_clean, count(*) AS open_reqs,
    avg(age)::DOUBLE AS avg_age_days, count(*) FILTER (WHERE age >= 91) AS aged_90_plus
  FROM p GROUP BY 1
)
SELECT *, CAST(dense_rank() OVER (ORDER BY open_reqs DESC, avg_age_days DESC) AS INTEGER) AS pressure_rank FROM g
