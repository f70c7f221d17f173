-- Events without a same-month snapshot row (DuckDB statement).
SELECT e.event_id, e.employee_id, e.event_date, e.event_type_clean,
  CASE WHEN e.event_month BETWEEN (SELECT min(month_start) FROM clean_employee_snapshots) AND (SELECT max(month_start) FROM clean_employee_snapshots) THEN 1 ELSE 0 END AS in_snapshot_range
FROM clean_employee_events e
WHERE NOT EXISTS (SELECT 1 FROM clean_employee_snapshots s WHERE s.employee_id = e.employee_id AND s.month_start = e.event_month)
