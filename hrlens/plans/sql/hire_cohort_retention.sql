-- Retention of monthly hire cohorts at 3, 6 and 12 months (DuckDB statement).
WITH s AS (SELECT * FROM clean_employee_snapshots WHERE employee_id IS NOT NULL),
b AS (SELECT min(month_start) AS lo, max(month_start) AS hi FROM clean_employee_snapshots),
h AS (SELECT employee_id, CAST(date_trunc('month', min(hire_date)) AS DATE) AS cohort_month FROM s GROUP BY 1),
c AS (SELECT h.* FROM h, b WHERE h.cohort_month BETWEEN b.lo AND b.hi),
act AS (SELECT DISTINCT employee_id, month_start FROM s WHERE is_active_flag = 1)
SELECT c.cohort_month, count(DISTINCT c.employee_id) AS cohort_size,
  CASE WHEN c.cohort_month + INTERVAL 3 MONTH <= max(b.hi) THEN count(DISTINCT CASE WHEN EXISTS (SELECT 1 FROM act WHERE act.employee_id = c.employee_id AND act.month_start = CAST(c.cohort_month + INTERVAL 3 MONTH AS DATE)) THEN c.employee_id END) END AS retained_3m,
  CASE WHEN c.cohort_month + INTERVAL 6 MONTH <= max(b.hi) THEN count(DISTINCT CASE WHEN EXISTS (SELECT 1 FROM act WHERE act.employee_id = c.employee_id AND act.month_start = CAST(c.cohort_month + INTERVAL 6 MONTH AS DATE)) THEN c.employee_id END) END AS retained_6m,
  CASE WHEN c.cohort_month + INTERVAL 12 MONTH <= max(b.hi) THEN count(DISTINCT CASE WHEN EXISTS (SELECT 1 FROM act WHERE act.employee_id = c.employee_id AND act.month_start = CAST(c.cohort_month + INTERVAL 12 MONTH AS DATE)) THEN c.employee_id END) END AS retained_12m,
  CASE WHEN c.cohort_month + INTERVAL 12 MONTH <= max(b.hi) THEN count(DISTINCT CASE WHEN EXISTS (SELECT 1 FROM act WHERE act.employee_id = c.employee_id AND act.month_start = CAST(c.cohort_month + INTERVAL 12 MONTH AS DATE)) THEN c.employee_id END) / count(DISTINCT c.employee_id) END::DOUBLE AS retention_12m_rate
FROM c, b GROUP BY c.cohort_month
