-- Direct reports per manager and month (DuckDB statement).
SELECT s.month_start, s.manager_id, count(DISTINCT s.employee_id) AS direct_reports,
  CASE WHEN EXISTS (SELECT 1 FROM clean_employee_snapshots m WHERE m.is_active_flag = 1 AND m.month_start = s.month_start AND m.employee_id = s.manager_id) THEN 1 ELSE 0 END AS manager_active
FROM clean_employee_snapshots s WHERE s.is_active_flag = 1 AND s.manager_id IS NOT NULL GROUP BY s.month_start, s.manager_id
