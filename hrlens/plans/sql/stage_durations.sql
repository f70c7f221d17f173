-- Days between successive funnel stages (DuckDB statement).
WITH e AS (
  SELECT candidate_app_id, stage_order, min(stage_date) AS entered FROM clean_stage_events
  WHERE candidate_app_id IS NOT NULL AND stage_date IS NOT NULL AND stage_order <> 99 GROUP BY 1, 2
),
t AS (
  SELECT stage_order AS from_stage_order, lead(stage_order) OVER w AS to_stage_order,
    date_diff('day', entered, lead(entered) OVER w) AS days
  FROM e WINDOW w AS (PARTITION BY candidate_app_id ORDER BY stage_order)
)
SELECT from_stage_order, to_stage_order, count(*) AS transitions, avg(days)::DOUBLE AS avg_days,
  CAST(min(days) AS INTEGER) AS min_days, CAST(max(days) AS INTEGER) AS max_days
FROM t WHERE to_stage_order IS NOT NULL GROUP BY 1, 2
