-- Reference result of latest_unit_names, stated independently in DuckDB SQL.
WITH keyed AS (SELECT 'NX-' || system_id AS st_leaid, * FROM staff_positions),
home AS (SELECT DISTINCT st_leaid FROM districts WHERE mstate = 'NX'),
intake AS (SELECT st_leaid, fiscal_year, system_id, system_name, job_code, job_title, head_ct, fte_positions, source_file, extracted_at FROM keyed WHERE st_leaid IN (SELECT st_leaid FROM home)),
latest_year AS (SELECT st_leaid, max(fiscal_year) AS y FROM intake GROUP BY st_leaid),
names AS (SELECT DISTINCT i.st_leaid, i.system_name, regexp_replace(i.system_name, 'State Charter Schools- |State Charter Schools II- |State Schools- ', '', 'g') AS system_name_simple
  FROM intake i JOIN latest_year m ON i.st_leaid = m.st_leaid AND i.fiscal_year = m.y)
SELECT * FROM names
