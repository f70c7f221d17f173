-- Live pipeline of each open requisition as of 2025-12-31 (DuckDB statement).
WITH r AS (
  SELECT * FROM clean_requisitions
  WHERE opened_date >= DATE '2023-03-01' AND (closed_date IS NULL OR closed_date > DATE '2025-12-31')
),
a AS (
  SELECT req_id,
    count(*) FILTER (WHERE final_outcome_clean = 'In Process') AS in_process_apps,
    count(*) FILTER (WHERE final_outcome_clean = 'In Process' AND current_stage_clean = 'Application') AS at_application,
    count(*) FILTER (WHERE final_outcome_clean = 'In Process' AND current_stage_clean = 'Phone Screen') AS at_phone_screen,
    count(*) FILTER (WHERE final_outcome_clean = 'In Process' AND current_stage_clean = 'Interview') AS at_interview,
    count(*) FILTER (WHERE final_outcome_clean = 'In Process' AND current_stage_clean = 'Final Interview') AS at_final_interview,
    count(*) FILTER (WHERE final_outcome_clean = 'In Process' AND current_stage_clean = 'Offer') AS at_offer,
    count(*) FILTER (WHERE final_outcome_clean = 'In Process' AND (current_stage_clean IS NULL OR current_stage_clean NOT IN ('Application', 'Phone Screen', 'Interview', 'Final Interview', 'Offer'))) AS at_other_stage
  FROM clean_applications WHERE req_id IS NOT NULL GROUP BY 1
),
s AS (
  SELECT c.req_id, max(e.stage_date) AS last_stage_date
  FROM clean_stage_events e JOIN clean_applications c ON e.candidate_app_id = c.candidate_app_id
  WHERE e.stage_date <= DATE '2025-12-31' GROUP BY 1
)
SELECT r.req_id, r.department_id, l.region, r.req_status_clean, r.opened_date,
  CAST(date_diff('day', r.opened_date, DATE '2025-12-31') AS INTEGER) AS req_age_days,
  CAST(coalesce(a.in_process_apps, 0) AS BIGINT) AS in_process_apps,
  CAST(coalesce(a.at_application, 0) AS BIGINT) AS at_application,
  CAST(coalesce(a.at_phone_screen, 0) AS BIGINT) AS at_phone_screen,
  CAST(coalesce(a.at_interview, 0) AS BIGINT) AS at_interview,
  CAST(coalesce(a.at_final_interview, 0) AS BIGINT) AS at_final_interview,
  CAST(coalesce(a.at_offer, 0) AS BIGINT) AS at_offer,
  CAST(coalesce(a.at_other_stage, 0) AS BIGINT) AS at_other_stage,
  s.last_stage_date,
  CAST(date_diff('day', s.last_stage_date, DATE '2025-12-31') AS INTEGER) AS days_since_activity
FROM r LEFT JOIN clean_locations l ON r.location_id = l.location_id
LEFT JOIN a ON r.req_id = a.req_id
LEFT JOIN s ON r.req_id = s.req_id
