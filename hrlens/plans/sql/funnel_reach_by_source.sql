-- Applications reaching each stage per source (DuckDB statement).
WITH r AS (
  SELECT a.source_clean, s.stage_order, count(DISTINCT s.candidate_app_id) AS candidate_apps
  FROM clean_stage_events s JOIN clean_applications a ON s.candidate_app_id = a.candidate_app_id
  WHERE s.stage_order BETWEEN 1 AND 6 AND s.stage_month >= DATE '2023-03-01' GROUP BY 1, 2
),
t AS (SELECT source_clean, count(DISTINCT candidate_app_id) AS n FROM clean_applications WHERE application_date >= DATE '2023-03-01' GROUP BY 1)
SELECT r.source_clean, r.stage_order,
  CASE r.stage_order WHEN 1 THEN 'Application' WHEN 2 THEN 'Phone Screen' WHEN 3 THEN 'Interview' WHEN 4 THEN 'Final Interview' WHEN 5 THEN 'Offer' WHEN 6 THEN 'Hired' END AS stage_name,
  r.candidate_apps, CASE WHEN t.n > 0 THEN r.candidate_apps::DOUBLE / t.n END AS share_of_source
FROM r LEFT JOIN t ON r.source_clean IS NOT DISTINCT FROM t.source_clean
