-- Reference result of grid_completeness_check, stated independently in DuckDB SQL.
WITH keyed AS (SELECT 'NX-' || system_id AS st_leaid, * FROM staff_positions),
home AS (SELECT DISTINCT st_leaid FROM districts WHERE mstate = 'NX'),
intake AS (SELECT st_leaid, fiscal_year, system_id, system_name, job_code, job_title, head_ct, fte_positions, source_file, extracted_at FROM keyed WHERE st_leaid IN (SELECT st_leaid FROM home)),
pairs AS (SELECT DISTINCT fiscal_year, st_leaid FROM intake),
codes AS (SELECT DISTINCT job_code FROM intake),
sums AS (SELECT fiscal_year, st_leaid, job_code, coalesce(sum(fte_positions), 0) AS fte_positions, coalesce(sum(head_ct), 0) AS head_ct FROM intake GROUP BY ALL),
grid AS (SELECT p.fiscal_year, p.st_leaid, c.job_code, coalesce(s.fte_positions, 0) AS fte_positions, coalesce(s.head_ct, 0) AS head_ct
  FROM pairs p CROSS JOIN codes c LEFT JOIN sums s ON s.fiscal_year = p.fiscal_year AND s.st_leaid = p.st_leaid AND s.job_code = c.job_code)
SELECT st_leaid, fiscal_year, count(*) AS n FROM grid GROUP BY ALL
