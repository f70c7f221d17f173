-- Dimension values outside their allowed lists; NULL passes (DuckDB statement).
SELECT 'region' AS check_name, location_id AS id, region AS value FROM clean_locations WHERE region NOT IN ('NA', 'EMEA', 'APAC')
UNION ALL SELECT 'job_level', job_id, job_level FROM clean_jobs WHERE job_level NOT IN ('L1', 'L2', 'L3', 'L4', 'L5', 'L6', 'L7')
UNION ALL SELECT 'exempt_flag', job_id, exempt_flag FROM clean_jobs WHERE exempt_flag NOT IN ('Y', 'N')
