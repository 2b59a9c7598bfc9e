-- Reference result of unit_universe, stated independently in DuckDB SQL.
WITH universe AS (SELECT DISTINCT * FROM (SELECT * FROM districts WHERE mstate = 'NX' UNION ALL SELECT 'NX-1999999', NULL::BIGINT, NULL, NULL, NULL, NULL::DOUBLE, NULL::DOUBLE, NULL, NULL, NULL, NULL, NULL::INTEGER))
SELECT * FROM universe
