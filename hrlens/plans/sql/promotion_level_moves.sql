-- Promotions per year by job level before and after (DuckDB statement).
SELECT CAST(year(e.event_date) AS INTEGER) AS event_year, f.job_level AS from_level, t.job_level AS to_level,
  count(*) AS promotions, count(DISTINCT e.employee_id) AS employees
FROM clean_employee_events e
LEFT JOIN clean_jobs f ON e.from_job_id = f.job_id
LEFT JOIN clean_jobs t ON e.to_job_id = t.job_id
WHERE e.event_type_clean = 'Promotion' GROUP BY ALL
