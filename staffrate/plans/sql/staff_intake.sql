-- Reference result of staff_intake, stated independently in DuckDB SQL.
WITH keyed AS (SELECT 'NX-' || system_id AS st_leaid, * FROM staff_positions),
home AS (SELECT DISTINCT st_leaid FROM districts WHERE mstate = 'NX'),
intake AS (SELECT st_leaid, fiscal_year, system_id, system_name, job_code, job_title, head_ct, fte_positions, source_file, extracted_at FROM keyed WHERE st_leaid IN (SELECT st_leaid FROM home))
SELECT * FROM intake
