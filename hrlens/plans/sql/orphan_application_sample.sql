-- First 25 applications whose requisition does not exist (DuckDB statement).
SELECT * FROM clean_applications c
WHERE NOT EXISTS (SELECT 1 FROM clean_requisitions r WHERE r.req_id = c.req_id)
ORDER BY ALL ASC NULLS FIRST LIMIT 25
