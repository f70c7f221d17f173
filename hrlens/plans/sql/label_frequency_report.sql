-- Row counts per value of every standardised label column (DuckDB statement).
SELECT 'clean_employee_snapshots' AS table_name, 'employment_status_clean' AS column_name, employment_status_clean AS value, count(*) AS row_count FROM clean_employee_snapshots GROUP BY 3
UNION ALL SELECT 'clean_employee_snapshots', 'termination_type_clean', termination_type_clean, count(*) FROM clean_employee_snapshots GROUP BY 3
UNION ALL SELECT 'clean_employee_snapshots', 'tenure_band', tenure_band, count(*) FROM clean_employee_snapshots GROUP BY 3
UNION ALL SELECT 'clean_employee_events', 'event_type_clean', event_type_clean, count(*) FROM clean_employee_events GROUP BY 3
UNION ALL SELECT 'clean_employee_events', 'termination_type_clean', termination_type_clean, count(*) FROM clean_employee_events GROUP BY 3
UNION ALL SELECT 'clean_requisitions', 'req_status_clean', req_status_clean, count(*) FROM clean_requisitions GROUP BY 3
UNION ALL SELECT 'clean_requisitions', 'headcount_type_clean', headcount_type_clean, count(*) FROM clean_requisitions GROUP BY 3
UNION ALL SELECT 'clean_applications', 'final_outcome_clean', final_outcome_clean, count(*) FROM clean_applications GROUP BY 3
UNION ALL SELECT 'clean_applications', 'source_clean', source_clean, count(*) FROM clean_applications GROUP BY 3
UNION ALL SELECT 'clean_applications', 'current_stage_clean', current_stage_clean, count(*) FROM clean_applications GROUP BY 3
UNION ALL SELECT 'clean_stage_events', 'stage_name_clean', stage_name_clean, count(*) FROM clean_stage_events GROUP BY 3
UNION ALL SELECT 'clean_stage_events', 'stage_status_clean', stage_status_clean, count(*) FROM clean_stage_events GROUP BY 3
UNION ALL SELECT 'clean_stage_events', 'stage_order', CAST(stage_order AS VARCHAR), count(*) FROM clean_stage_events GROUP BY 3
