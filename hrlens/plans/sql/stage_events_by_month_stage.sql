-- Stage events per month and stage name (DuckDB statement).
SELECT stage_month, stage_name_clean, count(*) AS stage_events FROM clean_stage_events GROUP BY 1, 2
