-- Monthly hires under the three hire definitions (DuckDB statement).
WITH e AS (SELECT event_month AS m, count(*) AS n FROM clean_employee_events WHERE event_type_clean = 'Hire' GROUP BY 1),
a AS (SELECT CAST(date_trunc('month', application_date) AS DATE) AS m, count(*) AS n FROM clean_applications WHERE final_outcome_clean = 'Hired' GROUP BY 1),
s AS (SELECT stage_month AS m, count(DISTINCT candidate_app_id) AS n FROM clean_stage_events WHERE stage_name_clean = 'Hired' GROUP BY 1),
months AS (SELECT m FROM e UNION SELECT m FROM a UNION SELECT m FROM s)
SELECT months.m AS month_start, CAST(coalesce(e.n, 0) AS BIGINT) AS hire_events, CAST(coalesce(a.n, 0) AS BIGINT) AS hired_applications,
  CAST(coalesce(s.n, 0) AS BIGINT) AS hired_stage_apps,
  CAST(coalesce(e.n, 0) - coalesce(a.n, 0) AS BIGINT) AS diff_events_vs_applications,
  CAST(coalesce(a.n, 0) - coalesce(s.n, 0) AS BIGINT) AS diff_applications_vs_stage
FROM months LEFT JOIN e ON e.m = months.m LEFT JOIN a ON a.m = months.m LEFT JOIN s ON s.m = months.m
WHERE months.m >= DATE '2023-03-01'
