-- Yearly exits from each manager's direct team over its mean monthly headcount (DuckDB statement).
WITH em AS (
  SELECT employee_id, month_start, min(manager_id) AS manager_id, max(is_active_flag) AS is_active_flag
  FROM clean_employee_snapshots
  WHERE employee_id IS NOT NULL AND month_start IS NOT NULL
  GROUP BY employee_id, month_start
),
mm AS (
  SELECT manager_id, month_start,
         count(DISTINCT CASE WHEN is_active_flag = 1 THEN employee_id END) AS hc
  FROM em WHERE manager_id IS NOT NULL GROUP BY manager_id, month_start
),
team AS (
  SELECT CAST(year(month_start) AS INTEGER) AS year, manager_id, count(*) AS team_months, avg(hc) AS avg_hc
  FROM mm GROUP BY 1, 2
),
ex AS (
  SELECT CAST(year(e.event_month) AS INTEGER) AS year, m.manager_id, count(DISTINCT e.event_id) AS exits
  FROM clean_employee_events e
  JOIN em m ON m.employee_id = e.employee_id AND m.month_start = e.event_month
  WHERE e.event_type_clean = 'Termination' AND m.manager_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT t.year, t.manager_id, CAST(t.team_months AS INTEGER) AS team_months, CAST(t.avg_hc AS DOUBLE) AS avg_team_headcount,
       CAST(coalesce(x.exits, 0) AS BIGINT) AS exits,
       CAST(CASE WHEN t.avg_hc > 0 THEN coalesce(x.exits, 0) / t.avg_hc END AS DOUBLE) AS attrition_rate
FROM team t LEFT JOIN ex x ON x.year = t.year AND x.manager_id = t.manager_id
