-- Employee events per month and type (DuckDB statement).
SELECT event_month, event_type_clean, count(*) AS event_count FROM clean_employee_events GROUP BY 1, 2
