-- Listing of clean departments and locations (DuckDB statement).
SELECT 'department' AS dimension, department_id AS id, department_name_clean AS name, cost_center_clean AS detail_1, CAST(NULL AS VARCHAR) AS detail_2 FROM clean_departments
UNION ALL SELECT 'location', location_id, location_name_clean, country_clean, region FROM clean_locations
