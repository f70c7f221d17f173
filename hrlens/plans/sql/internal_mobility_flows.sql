-- Monthly transfer flows between departments (DuckDB statement).
SELECT event_month, from_department_id, to_department_id, count(*) AS transfers, count(DISTINCT employee_id) AS employees
FROM clean_employee_events WHERE event_type_clean = 'Transfer' GROUP BY ALL
