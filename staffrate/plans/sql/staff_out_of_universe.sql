-- Reference result of staff_out_of_universe, stated independently in DuckDB SQL.
WITH keyed AS (SELECT 'NX-' || system_id AS st_leaid, * FROM staff_positions),
home AS (SELECT DISTINCT st_leaid FROM districts WHERE mstate = 'NX')
SELECT fiscal_year, st_leaid, count(*) AS rows, coalesce(sum(fte_positions), 0) AS fte, coalesce(sum(head_ct), 0) AS heads FROM keyed WHERE st_leaid NOT IN (SELECT st_leaid FROM home) GROUP BY ALL
