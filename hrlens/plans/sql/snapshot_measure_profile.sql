-- FTE and salary profile of the snapshot (DuckDB statement).
SELECT count(*) AS rows_total, count(*) FILTER (WHERE fte IS NULL) AS fte_null_rows,
  count(*) FILTER (WHERE base_salary_usd IS NULL) AS salary_null_rows,
  min(fte) AS min_fte, max(fte) AS max_fte, min(base_salary_usd) AS min_salary, max(base_salary_usd) AS max_salary
FROM clean_employee_snapshots
