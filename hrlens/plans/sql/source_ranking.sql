-- Sources ranked by volume and recomputed hire conversion (DuckDB statement).
WITH rq AS (SELECT r.req_id, l.region FROM clean_requisitions r LEFT JOIN clean_locations l ON r.location_id = l.location_id),
a AS (
  SELECT c.source_clean, count(*) AS applications, sum(c.has_offer_flag) AS offers, sum(c.has_accept_flag) AS accepts, sum(c.is_hired_flag) AS hires
  FROM clean_applications c JOIN rq ON c.req_id = rq.req_id
  WHERE c.application_date >= DATE '2023-03-01' AND rq.region IS NOT NULL GROUP BY 1
),
r AS (
  SELECT source_clean, CAST(applications AS BIGINT) AS applications, CAST(offers AS BIGINT) AS offers, CAST(accepts AS BIGINT) AS accepts, CAST(hires AS BIGINT) AS hires,
    CASE WHEN offers > 0 THEN accepts::DOUBLE / offers END AS offer_acceptance_rate,
    CASE WHEN accepts > 0 THEN hires::DOUBLE / accepts END AS hire_start_rate,
    CASE WHEN applications > 0 THEN hires::DOUBLE / applications END AS hire_conversion_rate
  FROM a
)
SELECT *, CAST(dense_rank() OVER (ORDER BY applications DESC) AS INTEGER) AS volume_rank,
  CAST(dense_rank() OVER (ORDER BY hire_conversion_rate DESC NULLS LAST) AS INTEGER) AS conversion_rank
FROM r
