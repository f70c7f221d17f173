-- Applications reaching each funnel stage over the whole period (DuckDB statement).
WITH reach AS (
  SELECT DISTINCT s.stage_order, s.candidate_app_id
  FROM clean_stage_events s
  JOIN clean_applications c ON s.candidate_app_id = c.candidate_app_id
  JOIN clean_requisitions rq ON c.req_id = rq.req_id
  JOIN clean_locations l ON rq.location_id = l.location_id
  WHERE s.stage_month >= DATE '2023-03-01' AND l.region IS NOT NULL AND s.stage_name_clean IS NOT NULL
),
stages AS (
  SELECT * FROM (VALUES (1, 'Application'), (2, 'Phone Screen'), (3, 'Interview'), (4, 'Final Interview'), (5, 'Offer'), (6, 'Hired')) v(stage_order, stage_name)
),
c AS (
  SELECT st.stage_order, st.stage_name, CAST(count(r.candidate_app_id) AS BIGINT) AS candidate_apps
  FROM stages st LEFT JOIN reach r ON r.stage_order = st.stage_order GROUP BY 1, 2
)
SELECT CAST(stage_order AS INTEGER) AS stage_order, stage_name, candidate_apps,
  lag(candidate_apps) OVER (ORDER BY stage_order) AS previous_stage_apps,
  lag(candidate_apps) OVER (ORDER BY stage_order) - candidate_apps AS lost_apps,
  CASE WHEN lag(candidate_apps) OVER (ORDER BY stage_order) > 0 THEN candidate_apps::DOUBLE / lag(candidate_apps) OVER (ORDER BY stage_order) END AS pass_rate
FROM c
