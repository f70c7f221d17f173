-- Missing key and key-date values per clean table and column (DuckDB statement).
SELECT 'clean_departments' AS table_name, 'department_id' AS column_name, count(*) FILTER (WHERE department_id IS NULL) AS missing_rows FROM clean_departments
UNION ALL SELECT 'clean_locations', 'location_id', count(*) FILTER (WHERE location_id IS NULL) FROM clean_locations
UNION ALL SELECT 'clean_jobs', 'job_id', count(*) FILTER (WHERE job_id IS NULL) FROM clean_jobs
UNION ALL SELECT 'clean_employee_snapshots', 'month_start', count(*) FILTER (WHERE month_start IS NULL) FROM clean_employee_snapshots
UNION ALL SELECT 'clean_employee_snapshots', 'employee_id', count(*) FILTER (WHERE employee_id IS NULL OR trim(employee_id) = '') FROM clean_employee_snapshots
UNION ALL SELECT 'clean_employee_events', 'event_id', count(*) FILTER (WHERE event_id IS NULL OR trim(event_id) = '') FROM clean_employee_events
UNION ALL SELECT 'clean_employee_events', 'employee_id', count(*) FILTER (WHERE employee_id IS NULL OR trim(employee_id) = '') FROM clean_employee_events
UNION ALL SELECT 'clean_employee_events', 'event_date', count(*) FILTER (WHERE event_date IS NULL) FROM clean_employee_events
UNION ALL SELECT 'clean_requisitions', 'req_id', count(*) FILTER (WHERE req_id IS NULL OR trim(req_id) = '') FROM clean_requisitions
UNION ALL SELECT 'clean_requisitions', 'opened_date', count(*) FILTER (WHERE opened_date IS NULL) FROM clean_requisitions
UNION ALL SELECT 'clean_applications', 'candidate_app_id', count(*) FILTER (WHERE candidate_app_id IS NULL OR trim(candidate_app_id) = '') FROM clean_applications
UNION ALL SELECT 'clean_applications', 'candidate_id', count(*) FILTER (WHERE candidate_id IS NULL OR trim(candidate_id) = '') FROM clean_applications
UNION ALL SELECT 'clean_applications', 'req_id', count(*) FILTER (WHERE req_id IS NULL OR trim(req_id) = '') FROM clean_applications
UNION ALL SELECT 'clean_applications', 'application_date', count(*) FILTER (WHERE application_date IS NULL) FROM clean_applications
UNION ALL SELECT 'clean_stage_events', 'stage_event_id', count(*) FILTER (WHERE stage_event_id IS NULL OR trim(stage_event_id) = '') FROM clean_stage_events
UNION ALL SELECT 'clean_stage_events', 'candidate_app_id', count(*) FILTER (WHERE candidate_app_id IS NULL OR trim(candidate_app_id) = '') FROM clean_stage_events
UNION ALL SELECT 'clean_stage_events', 'stage_date', count(*) FILTER (WHERE stage_date IS NULL) FROM clean_stage_events
