-- Events carrying a termination type, per event type (DuckDB statement).
SELECT event_type_clean, count(termination_type_clean) AS rows_with_termination_type FROM clean_employee_events GROUP BY 1
