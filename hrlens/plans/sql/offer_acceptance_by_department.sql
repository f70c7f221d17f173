-- Offers and accepted offers per hiring department and offer year (DuckDB statement).
WITH d AS (SELECT department_id, min(department_name_clean) AS department_name_clean FROM clean_departments GROUP BY 1)
SELECT r.department_id, CAST(year(a.offer_date) AS INTEGER) AS offer_year, d.department_name_clean,
  count(*) AS offers, count(*) FILTER (WHERE a.has_accept_flag = 1) AS accepts,
  (count(*) FILTER (WHERE a.has_accept_flag = 1))::DOUBLE / count(*) AS acceptance_rate
FROM clean_applications a LEFT JOIN clean_requisitions r ON a.req_id = r.req_id
LEFT JOIN d ON r.department_id = d.department_id
WHERE a.offer_date IS NOT NULL GROUP BY r.department_id, 2, d.department_name_clean
