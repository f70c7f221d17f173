-- Time to fill of closed requisitions and age of open ones as of 2025-12-31 (DuckDB statement).
SELECT 'closed' AS profile, count(*) AS req_rows, avg(time_to_fill_days)::DOUBLE AS avg_days,
  min(time_to_fill_days)::INTEGER AS min_days, max(time_to_fill_days)::INTEGER AS max_days
FROM clean_requisitions WHERE req_status_clean = 'Closed'
UNION ALL
SELECT 'open', count(*), avg(date_diff('day', opened_date, DATE '2025-12-31'))::DOUBLE,
  min(date_diff('day', opened_date, DATE '2025-12-31'))::INTEGER, max(date_diff('day', opened_date, DATE '2025-12-31'))::INTEGER
FROM clean_requisitions WHERE req_status_clean = 'Open' AND opened_date IS NOT NULL
