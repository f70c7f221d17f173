-- Distinct active employees per snapshot month (DuckDB statement).
SELECT month_start, count(DISTINCT CASE WHEN employment_status_clean = 'Active' THEN employee_id END) AS active_headcount
FROM clean_employee_snapshots GROUP BY 1
