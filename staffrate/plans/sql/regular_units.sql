-- Reference result of regular_units, stated independently in DuckDB SQL.
WITH universe AS (SELECT DISTINCT * FROM (SELECT * FROM districts WHERE mstate = 'NX' UNION ALL SELECT 'NX-1999999', NULL::BIGINT, NULL, NULL, NULL, NULL::DOUBLE, NULL::DOUBLE, NULL, NULL, NULL, NULL, NULL::INTEGER)),
region_map AS (SELECT u.st_leaid, u.nmcnty, u.lea_type_text, c.resa_num, c.resa_name FROM universe u LEFT JOIN county_regions c ON u.nmcnty = c.nmcnty)
SELECT * FROM region_map WHERE contains(lea_type_text, 'Regular')
