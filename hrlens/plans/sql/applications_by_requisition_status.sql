-- Applications per status of their requisition (DuckDB statement).
SELECT r.req_status_clean, count(*) AS candidate_apps
FROM clean_applications c LEFT JOIN clean_requisitions r ON c.req_id = r.req_id GROUP BY 1
