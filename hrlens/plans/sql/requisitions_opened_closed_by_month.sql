-- Requisitions opened and closed per month (DuckDB statement).
SELECT month, CAST(sum(o) AS BIGINT) AS reqs_opened, CAST(sum(c) AS BIGINT) AS reqs_closed FROM (
  SELECT opened_month AS month, 1 AS o, 0 AS c FROM clean_requisitions
  UNION ALL SELECT closed_month, 0, 1 FROM clean_requisitions WHERE closed_month IS NOT NULL
) GROUP BY 1
