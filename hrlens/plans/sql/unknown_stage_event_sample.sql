-- First 50 stage events outside the funnel order (DuckDB statement).
SELECT * FROM clean_stage_events WHERE stage_order = 99 ORDER BY ALL ASC NULLS FIRST LIMIT 50
