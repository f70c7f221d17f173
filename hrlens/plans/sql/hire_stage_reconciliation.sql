-- Hired applications against applications with a Hired stage (DuckDB statement).
SELECT (SELECT count(*) FROM clean_applications WHERE final_outcome_clean = 'Hired') AS hired_candidate_apps,
  (SELECT count(DISTINCT candidate_app_id) FROM clean_stage_events WHERE stage_name_clean = 'Hired') AS candidate_apps_with_hired_stage
