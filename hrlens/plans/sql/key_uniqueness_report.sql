-- Rows, distinct intended keys and duplicate-key rows per clean table (DuckDB statement).
SELECT 'clean_departments' AS table_name, count(*) AS rows_total, count(DISTINCT department_id) AS distinct_keys, count(*) - count(DISTINCT department_id) AS duplicate_key_rows FROM clean_departments
UNION ALL SELECT 'clean_locations', count(*), count(DISTINCT location_id), count(*) - count(DISTINCT location_id) FROM clean_locations
UNION ALL SELECT 'clean_jobs', count(*), count(DISTINCT job_id), count(*) - count(DISTINCT job_id) FROM clean_jobs
UNION ALL SELECT 'clean_employee_snapshots', count(*), count(DISTINCT CASE WHEN employee_id IS NOT NULL AND month_start IS NOT NULL THEN (employee_id, month_start) END),
  count(*) - count(DISTINCT CASE WHEN employee_id IS NOT NULL AND month_start IS NOT NULL THEN (employee_id, month_start) END) FROM clean_employee_snapshots
UNION ALL SELECT 'clean_employee_events', count(*), count(DISTINCT event_id), count(*) - count(DISTINCT event_id) FROM clean_employee_events
UNION ALL SELECT 'clean_requisitions', count(*), count(DISTINCT req_id), count(*) - count(DISTINCT req_id) FROM clean_requisitions
UNION ALL SELECT 'clean_applications', count(*), count(DISTINCT candidate_app_id), count(*) - count(DISTINCT candidate_app_id) FROM clean_applications
UNION ALL SELECT 'clean_stage_events', count(*), count(DISTINCT stage_event_id), count(*) - count(DISTINCT stage_event_id) FROM clean_stage_events
