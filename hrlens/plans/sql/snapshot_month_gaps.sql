-- Missing months inside each employee's snapshot run (DuckDB statement).
WITH m AS (SELECT DISTINCT employee_id, month_start FROM clean_employee_snapshots WHERE employee_id IS NOT NULL AND month_start IS NOT NULL),
span AS (SELECT employee_id, min(month_start) AS lo, max(month_start) AS hi FROM m GROUP BY 1),
allm AS (SELECT employee_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS missing_month FROM span)
SELECT a.employee_id, a.missing_month FROM allm a
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.employee_id = a.employee_id AND m.month_start = a.missing_month)
