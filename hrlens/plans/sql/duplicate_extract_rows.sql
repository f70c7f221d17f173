-- Exact repeated rows per raw extract (DuckDB statement).
SELECT 'dim_department' AS table_name, count(*) AS rows_total, (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_department)) AS distinct_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_department)) AS repeated_rows FROM dim_department
UNION ALL SELECT 'dim_location', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_location)), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_location)) FROM dim_location
UNION ALL SELECT 'dim_job', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_job)), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_job)) FROM dim_job
UNION ALL SELECT 'fct_employee_snapshot_monthly', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM fct_employee_snapshot_monthly)), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fct_employee_snapshot_monthly)) FROM fct_employee_snapshot_monthly
UNION ALL SELECT 'fct_employee_events', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM fct_employee_events)), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fct_employee_events)) FROM fct_employee_events
UNION ALL SELECT 'fct_requisitions', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM fct_requisitions)), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fct_requisitions)) FROM fct_requisitions
UNION ALL SELECT 'fct_candidates', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM fct_candidates)), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fct_candidates)) FROM fct_candidates
UNION ALL SELECT 'fct_candidate_stage_events', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM fct_candidate_stage_events)), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fct_candidate_stage_events)) FROM fct_candidate_stage_events
