-- Dimension rows with a missing or blank clean label (DuckDB statement).
SELECT 'clean_departments' AS table_name, department_id AS id, department_name_clean AS label FROM clean_departments WHERE department_name_clean IS NULL OR trim(department_name_clean) = ''
UNION ALL SELECT 'clean_locations', location_id, location_name_clean FROM clean_locations WHERE location_name_clean IS NULL OR trim(location_name_clean) = ''
UNION ALL SELECT 'clean_jobs', job_id, job_title_clean FROM clean_jobs WHERE job_title_clean IS NULL OR trim(job_title_clean) = ''
