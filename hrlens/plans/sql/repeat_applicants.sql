-- Candidates with more than one application (DuckDB statement).
SELECT candidate_id, count(*) AS applications, count(DISTINCT req_id) AS distinct_reqs,
  count(*) FILTER (WHERE is_hired_flag = 1) AS hires, min(application_date) AS first_application, max(application_date) AS last_application
FROM clean_applications WHERE candidate_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
