-- Reference result of unit_type_labels, stated independently in DuckDB SQL.
WITH universe AS (SELECT DISTINCT * FROM (SELECT * FROM districts WHERE mstate = 'NX' UNION ALL SELECT 'NX-1999999', NULL::BIGINT, NULL, NULL, NULL, NULL::DOUBLE, NULL::DOUBLE, NULL, NULL, NULL, NULL, NULL::INTEGER))
SELECT st_leaid, CASE WHEN contains(lea_type_text, 'charter') THEN 'Charter' WHEN contains(lea_type_text, 'Regular') THEN 'Regular LEA' WHEN contains(lea_type_text, 'State agency') THEN 'State Agency' ELSE lea_type_text END AS lea_type_short FROM universe
