-- Reference result of staff_year_refresh, stated independently in DuckDB SQL.
WITH keyed AS (SELECT 'NX-' || system_id AS st_leaid, * FROM staff_positions),
home AS (SELECT DISTINCT st_leaid FROM districts WHERE mstate = 'NX'),
intake AS (SELECT st_leaid, fiscal_year, system_id, system_name, job_code, job_title, head_ct, fte_positions, source_file, extracted_at FROM keyed WHERE st_leaid IN (SELECT st_leaid FROM home))
SELECT st_leaid, fiscal_year, job_code, job_title, head_ct, fte_positions, source_file FROM intake i WHERE source_file = (SELECT CASE WHEN count(*) FILTER (WHERE source_file = 'staff_export_fy2022.xlsx') > 0 THEN 'staff_export_fy2022.xlsx' ELSE 'staff_export_fy2017_fy2021.xlsx' END FROM intake j WHERE j.fiscal_year = i.fiscal_year)
