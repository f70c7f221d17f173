-- Monthly exits and attrition per region and tenure band over the band's own headcount (DuckDB statement).
WITH snap AS (
  SELECT s.*, l.region FROM clean_employee_snapshots s LEFT JOIN clean_locations l ON s.location_id = l.location_id
),
hc AS (
  SELECT month_start, region, tenure_band, count(DISTINCT CASE WHEN is_active_flag = 1 THEN employee_id END) AS hc
  FROM snap WHERE region IS NOT NULL AND month_start IS NOT NULL GROUP BY ALL
),
hcp AS (SELECT *, lag(hc) OVER (PARTITION BY region, tenure_band ORDER BY month_start) AS prior_hc FROM hc),
ex AS (
  SELECT e.event_month AS month_start, s.region, coalesce(s.tenure_band, 'Unknown') AS tenure_band, count(DISTINCT e.event_id) AS exits
  FROM clean_employee_events e JOIN snap s ON e.employee_id = s.employee_id AND e.event_month = s.month_start
  WHERE e.event_type_clean = 'Termination' AND s.region IS NOT NULL GROUP BY ALL
)
SELECT h.month_start, h.region, h.tenure_band, CAST(h.hc AS BIGINT) AS active_headcount, CAST(h.prior_hc AS BIGINT) AS prior_month_active_headcount,
  CAST(coalesce(x.exits, 0) AS BIGINT) AS exits,
  CASE WHEN (h.hc + h.prior_hc) / 2.0 > 0 THEN coalesce(x.exits, 0) / ((h.hc + h.prior_hc) / 2.0) END::DOUBLE AS attrition_rate
FROM hcp h LEFT JOIN ex x ON h.month_start = x.month_start AND h.region = x.region AND h.tenure_band = x.tenure_band
