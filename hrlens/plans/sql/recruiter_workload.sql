-- Open requisitions and new openings per recruiter and month (DuckDB statement).
WITH months AS (SELECT CAST(unnest(generate_series(DATE '2023-03-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS month_start),
r AS (SELECT * FROM clean_requisitions WHERE recruiter_id IS NOT NULL AND opened_date IS NOT NULL),
b AS (
  SELECT m.month_start, r.recruiter_id, count(DISTINCT r.req_id) AS open_reqs FROM months m JOIN r
    ON r.opened_date >= DATE '2023-03-01' AND r.opened_date <= last_day(m.month_start)
   AND (r.closed_date IS NULL OR r.closed_date > last_day(m.month_start))
  GROUP BY ALL
),
o AS (SELECT m.month_start, r.recruiter_id, count(*) AS opened_in_month FROM months m JOIN r ON r.opened_month = m.month_start GROUP BY ALL)
SELECT coalesce(b.month_start, o.month_start) AS month_start, coalesce(b.recruiter_id, o.recruiter_id) AS recruiter_id,
  CAST(coalesce(b.open_reqs, 0) AS BIGINT) AS open_reqs, CAST(coalesce(o.opened_in_month, 0) AS BIGINT) AS opened_in_month
FROM b FULL OUTER JOIN o ON b.month_start = o.month_start AND b.recruiter_id = o.recruiter_id
