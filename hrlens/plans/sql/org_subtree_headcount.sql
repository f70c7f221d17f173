-- Direct and total reports of each active employee of the latest month (DuckDB statement).
-- The reach relation is built with set semantics, so loops end once every
-- pair has been seen.
WITH RECURSIVE
latest AS (SELECT max(month_start) AS m FROM clean_employee_snapshots),
links AS (
  SELECT employee_id, min(manager_id) AS manager_id
  FROM clean_employee_snapshots
  WHERE month_start = (SELECT m FROM latest) AND is_active_flag = 1 AND employee_id IS NOT NULL
  GROUP BY employee_id
),
edges AS (
  SELECT l.employee_id, l.manager_id AS parent
  FROM links l JOIN links p ON p.employee_id = l.manager_id
),
reach(src, anc) AS (
  SELECT employee_id, parent FROM edges
  UNION
  SELECT r.src, e.parent FROM reach r JOIN edges e ON e.employee_id = r.anc
)
SELECT l.employee_id,
       CAST((SELECT count(*) FROM edges d WHERE d.parent = l.employee_id) AS BIGINT) AS direct_reports,
       CAST((SELECT count(DISTINCT r.src) FROM reach r WHERE r.anc = l.employee_id AND r.src <> l.employee_id) AS BIGINT) AS total_reports
FROM links l
