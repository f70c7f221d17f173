-- First 25 stage events whose application does not exist (DuckDB statement).
SELECT * FROM clean_stage_events s
WHERE NOT EXISTS (SELECT 1 FROM clean_applications c WHERE c.candidate_app_id = s.candidate_app_id)
ORDER BY ALL ASC NULLS FIRST LIMIT 25
