-- Outcome totals and milestone durations over all applications (DuckDB statement).
SELECT CAST(coalesce(sum(is_hired_flag), 0) AS BIGINT) AS hired_apps,
  CAST(coalesce(sum(has_offer_flag), 0) AS BIGINT) AS apps_with_offer,
  CAST(coalesce(sum(has_accept_flag), 0) AS BIGINT) AS apps_with_accept,
  avg(days_app_to_offer)::DOUBLE AS avg_days_app_to_offer, avg(days_offer_to_accept)::DOUBLE AS avg_days_offer_to_accept
FROM clean_applications
