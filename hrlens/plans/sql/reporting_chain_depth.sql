-- Management chain of each active employee of the latest month (DuckDB statement).
-- Walks links one step at a time up to as many steps as there are active
-- employees; a walk that never reaches an employee without an active manager
-- must loop.
WITH RECURSIVE
latest AS (SELECT max(month_start) AS m FROM clean_employee_snapshots),
links AS (
  SELECT employee_id, min(manager_id) AS manager_id
  FROM clean_employee_snapshots
  WHERE month_start = (SELECT m FROM latest) AND is_active_flag = 1 AND employee_id IS NOT NULL
  GROUP BY employee_id
),
edges AS (
  SELECT l.employee_id, l.manager_id, CASE WHEN p.employee_id IS NOT NULL THEN l.manager_id END AS parent
  FROM links l LEFT JOIN links p ON p.employee_id = l.manager_id
),
walk(start_id, cur, steps) AS (
  SELECT employee_id, employee_id, 0 FROM edges
  UNION ALL
  SELECT w.start_id, e.parent, w.steps + 1
  FROM walk w JOIN edges e ON e.employee_id = w.cur
  WHERE e.parent IS NOT NULL AND w.steps < (SELECT count(*) FROM edges)
),
ends AS (
  SELECT w.start_id, w.cur AS top_manager_id, w.steps AS depth
  FROM walk w JOIN edges e ON e.employee_id = w.cur
  WHERE e.parent IS NULL
)
SELECT e.employee_id, e.manager_id,
       CAST(n.depth AS INTEGER) AS depth, n.top_manager_id,
       CASE WHEN n.start_id IS NULL THEN 1 ELSE 0 END AS in_cycle
FROM edges e LEFT JOIN ends n ON n.start_id = e.employee_id
