-- Twenty requisitions with the most applications (DuckDB statement).
SELECT CAST(row_number() OVER (ORDER BY applications DESC, req_id) AS INTEGER) AS position, req_id, applications, hired_applications
FROM (SELECT req_id, count(*) AS applications, count(*) FILTER (WHERE is_hired_flag = 1) AS hired_applications
      FROM clean_applications WHERE req_id IS NOT NULL GROUP BY 1)
ORDER BY applications DESC, req_id LIMIT 20
