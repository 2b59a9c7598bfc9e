-- Reference result of cluster_dimension, stated independently in DuckDB SQL.
WITH keyed AS (SELECT 'NX-' || system_id AS st_leaid, * FROM staff_positions),
home AS (SELECT DISTINCT st_leaid FROM districts WHERE mstate = 'NX'),
intake AS (SELECT st_leaid, fiscal_year, system_id, system_name, job_code, job_title, head_ct, fte_positions, source_file, extracted_at FROM keyed WHERE st_leaid IN (SELECT st_leaid FROM home)),
pairs AS (SELECT DISTINCT fiscal_year, st_leaid FROM intake),
codes AS (SELECT DISTINCT job_code FROM intake),
sums AS (SELECT fiscal_year, st_leaid, job_code, coalesce(sum(fte_positions), 0) AS fte_positions, coalesce(sum(head_ct), 0) AS head_ct FROM intake GROUP BY ALL),
grid AS (SELECT p.fiscal_year, p.st_leaid, c.job_code, coalesce(s.fte_positions, 0) AS fte_positions, coalesce(s.head_ct, 0) AS head_ct
  FROM pairs p CROSS JOIN codes c LEFT JOIN sums s ON s.fiscal_year = p.fiscal_year AND s.st_leaid = p.st_leaid AND s.job_code = c.job_code),
lookup AS (SELECT CASE WHEN length(CAST(job_code AS VARCHAR)) = 2 THEN '0' || CAST(job_code AS VARCHAR) ELSE CAST(job_code AS VARCHAR) END AS job_code, regexp_replace(title, '^\s+|\s+$', '', 'g') AS title, regexp_replace(cluster_group, '^\s+|\s+$', '', 'g') AS cluster_group, cluster_codes, denom_variable FROM job_code_groups),
remap_a AS (SELECT job_code, title, CASE WHEN contains(cluster_group, 'K-5') OR contains(cluster_group, 'Early Inter') THEN 'Grade K-5 or Early Intervention Teacher' ELSE cluster_group END AS cluster_group, cluster_codes, denom_variable FROM lookup WHERE cluster_group <> ''),
remap_b AS (SELECT job_code, title, cluster_group, CASE WHEN contains(cluster_group, 'K-5 or Early') THEN '085, 100-105, 131-133' ELSE cluster_codes END AS cluster_codes, denom_variable FROM remap_a),
remap_c AS (SELECT job_code, title, CASE WHEN contains(cluster_group, 'Social') OR contains(cluster_group, 'Psych') OR contains(cluster_group, 'Nurse') THEN 'School Health (Nurse, Psychologist, Social Worker)' ELSE cluster_group END AS cluster_group, cluster_codes, denom_variable FROM remap_b),
remap AS (SELECT job_code, title, cluster_group, CASE WHEN contains(cluster_group, 'Social') OR contains(cluster_group, 'Psych') OR contains(cluster_group, 'Nurse') THEN '404, 405, 407, 409' ELSE cluster_codes END AS cluster_codes, denom_variable FROM remap_c),
variants AS (SELECT 'A' AS v, job_code, cluster_group, cluster_codes, denom_variable FROM lookup WHERE cluster_group <> '' UNION ALL SELECT 'B', job_code, cluster_group, cluster_codes, denom_variable FROM remap),
hdr AS (SELECT * FROM enrollment_sheets WHERE row_num = 3),
cells AS (SELECT COALESCE(CASE WHEN CASE WHEN trim(h.c01) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c01) END = 'FISCAL_YEAR' THEN d.c01 END, CASE WHEN CASE WHEN trim(h.c02) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c02) END = 'FISCAL_YEAR' THEN d.c02 END, CASE WHEN CASE WHEN trim(h.c03) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c03) END = 'FISCAL_YEAR' THEN d.c03 END, CASE WHEN CASE WHEN trim(h.c04) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c04) END = 'FISCAL_YEAR' THEN d.c04 END, CASE WHEN CASE WHEN trim(h.c05) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c05) END = 'FISCAL_YEAR' THEN d.c05 END, CASE WHEN CASE WHEN trim(h.c06) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c06) END = 'FISCAL_YEAR' THEN d.c06 END, CASE WHEN CASE WHEN trim(h.c07) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c07) END = 'FISCAL_YEAR' THEN d.c07 END, CASE WHEN CASE WHEN trim(h.c08) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c08) END = 'FISCAL_YEAR' THEN d.c08 END, CASE WHEN CASE WHEN trim(h.c09) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c09) END = 'FISCAL_YEAR' THEN d.c09 END, CASE WHEN CASE WHEN trim(h.c10) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c10) END = 'FISCAL_YEAR' THEN d.c10 END, CASE WHEN CASE WHEN trim(h.c11) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c11) END = 'FISCAL_YEAR' THEN d.c11 END, CASE WHEN CASE WHEN trim(h.c12) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c12) END = 'FISCAL_YEAR' THEN d.c12 END, CASE WHEN CASE WHEN trim(h.c13) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c13) END = 'FISCAL_YEAR' THEN d.c13 END, CASE WHEN CASE WHEN trim(h.c14) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c14) END = 'FISCAL_YEAR' THEN d.c14 END, CASE WHEN CASE WHEN trim(h.c15) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c15) END = 'FISCAL_YEAR' THEN d.c15 END, CASE WHEN CASE WHEN trim(h.c16) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c16) END = 'FISCAL_YEAR' THEN d.c16 END, CASE WHEN CASE WHEN trim(h.c17) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c17) END = 'FISCAL_YEAR' THEN d.c17 END, CASE WHEN CASE WHEN trim(h.c18) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c18) END = 'FISCAL_YEAR' THEN d.c18 END, CASE WHEN CASE WHEN trim(h.c19) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c19) END = 'FISCAL_YEAR' THEN d.c19 END) AS fy, COALESCE(CASE WHEN CASE WHEN trim(h.c01) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c01) END = 'SYSTEM_ID' THEN d.c01 END, CASE WHEN CASE WHEN trim(h.c02) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c02) END = 'SYSTEM_ID' THEN d.c02 END, CASE WHEN CASE WHEN trim(h.c03) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c03) END = 'SYSTEM_ID' THEN d.c03 END, CASE WHEN CASE WHEN trim(h.c04) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c04) END = 'SYSTEM_ID' THEN d.c04 END, CASE WHEN CASE WHEN trim(h.c05) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c05) END = 'SYSTEM_ID' THEN d.c05 END, CASE WHEN CASE WHEN trim(h.c06) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c06) END = 'SYSTEM_ID' THEN d.c06 END, CASE WHEN CASE WHEN trim(h.c07) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c07) END = 'SYSTEM_ID' THEN d.c07 END, CASE WHEN CASE WHEN trim(h.c08) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c08) END = 'SYSTEM_ID' THEN d.c08 END, CASE WHEN CASE WHEN trim(h.c09) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c09) END = 'SYSTEM_ID' THEN d.c09 END, CASE WHEN CASE WHEN trim(h.c10) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c10) END = 'SYSTEM_ID' THEN d.c10 END, CASE WHEN CASE WHEN trim(h.c11) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c11) END = 'SYSTEM_ID' THEN d.c11 END, CASE WHEN CASE WHEN trim(h.c12) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c12) END = 'SYSTEM_ID' THEN d.c12 END, CASE WHEN CASE WHEN trim(h.c13) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c13) END = 'SYSTEM_ID' THEN d.c13 END, CASE WHEN CASE WHEN trim(h.c14) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c14) END = 'SYSTEM_ID' THEN d.c14 END, CASE WHEN CASE WHEN trim(h.c15) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c15) END = 'SYSTEM_ID' THEN d.c15 END, CASE WHEN CASE WHEN trim(h.c16) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c16) END = 'SYSTEM_ID' THEN d.c16 END, CASE WHEN CASE WHEN trim(h.c17) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c17) END = 'SYSTEM_ID' THEN d.c17 END, CASE WHEN CASE WHEN trim(h.c18) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c18) END = 'SYSTEM_ID' THEN d.c18 END, CASE WHEN CASE WHEN trim(h.c19) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c19) END = 'SYSTEM_ID' THEN d.c19 END) AS sid, COALESCE(CASE WHEN CASE WHEN trim(h.c01) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c01) END = 'PK-12 Student Count' THEN d.c01 END, CASE WHEN CASE WHEN trim(h.c02) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c02) END = 'PK-12 Student Count' THEN d.c02 END, CASE WHEN CASE WHEN trim(h.c03) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c03) END = 'PK-12 Student Count' THEN d.c03 END, CASE WHEN CASE WHEN trim(h.c04) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c04) END = 'PK-12 Student Count' THEN d.c04 END, CASE WHEN CASE WHEN trim(h.c05) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c05) END = 'PK-12 Student Count' THEN d.c05 END, CASE WHEN CASE WHEN trim(h.c06) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c06) END = 'PK-12 Student Count' THEN d.c06 END, CASE WHEN CASE WHEN trim(h.c07) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c07) END = 'PK-12 Student Count' THEN d.c07 END, CASE WHEN CASE WHEN trim(h.c08) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c08) END = 'PK-12 Student Count' THEN d.c08 END, CASE WHEN CASE WHEN trim(h.c09) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c09) END = 'PK-12 Student Count' THEN d.c09 END, CASE WHEN CASE WHEN trim(h.c10) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c10) END = 'PK-12 Student Count' THEN d.c10 END, CASE WHEN CASE WHEN trim(h.c11) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c11) END = 'PK-12 Student Count' THEN d.c11 END, CASE WHEN CASE WHEN trim(h.c12) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c12) END = 'PK-12 Student Count' THEN d.c12 END, CASE WHEN CASE WHEN trim(h.c13) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c13) END = 'PK-12 Student Count' THEN d.c13 END, CASE WHEN CASE WHEN trim(h.c14) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c14) END = 'PK-12 Student Count' THEN d.c14 END, CASE WHEN CASE WHEN trim(h.c15) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c15) END = 'PK-12 Student Count' THEN d.c15 END, CASE WHEN CASE WHEN trim(h.c16) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c16) END = 'PK-12 Student Count' THEN d.c16 END, CASE WHEN CASE WHEN trim(h.c17) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c17) END = 'PK-12 Student Count' THEN d.c17 END, CASE WHEN CASE WHEN trim(h.c18) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c18) END = 'PK-12 Student Count' THEN d.c18 END, CASE WHEN CASE WHEN trim(h.c19) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c19) END = 'PK-12 Student Count' THEN d.c19 END) AS tot, COALESCE(CASE WHEN CASE WHEN trim(h.c01) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c01) END = 'PK' THEN d.c01 END, CASE WHEN CASE WHEN trim(h.c02) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c02) END = 'PK' THEN d.c02 END, CASE WHEN CASE WHEN trim(h.c03) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c03) END = 'PK' THEN d.c03 END, CASE WHEN CASE WHEN trim(h.c04) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c04) END = 'PK' THEN d.c04 END, CASE WHEN CASE WHEN trim(h.c05) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c05) END = 'PK' THEN d.c05 END, CASE WHEN CASE WHEN trim(h.c06) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c06) END = 'PK' THEN d.c06 END, CASE WHEN CASE WHEN trim(h.c07) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c07) END = 'PK' THEN d.c07 END, CASE WHEN CASE WHEN trim(h.c08) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c08) END = 'PK' THEN d.c08 END, CASE WHEN CASE WHEN trim(h.c09) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c09) END = 'PK' THEN d.c09 END, CASE WHEN CASE WHEN trim(h.c10) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c10) END = 'PK' THEN d.c10 END, CASE WHEN CASE WHEN trim(h.c11) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c11) END = 'PK' THEN d.c11 END, CASE WHEN CASE WHEN trim(h.c12) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c12) END = 'PK' THEN d.c12 END, CASE WHEN CASE WHEN trim(h.c13) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c13) END = 'PK' THEN d.c13 END, CASE WHEN CASE WHEN trim(h.c14) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c14) END = 'PK' THEN d.c14 END, CASE WHEN CASE WHEN trim(h.c15) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c15) END = 'PK' THEN d.c15 END, CASE WHEN CASE WHEN trim(h.c16) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c16) END = 'PK' THEN d.c16 END, CASE WHEN CASE WHEN trim(h.c17) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c17) END = 'PK' THEN d.c17 END, CASE WHEN CASE WHEN trim(h.c18) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c18) END = 'PK' THEN d.c18 END, CASE WHEN CASE WHEN trim(h.c19) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c19) END = 'PK' THEN d.c19 END) AS pk_t, COALESCE(CASE WHEN CASE WHEN trim(h.c01) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c01) END = 'KK' THEN d.c01 END, CASE WHEN CASE WHEN trim(h.c02) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c02) END = 'KK' THEN d.c02 END, CASE WHEN CASE WHEN trim(h.c03) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c03) END = 'KK' THEN d.c03 END, CASE WHEN CASE WHEN trim(h.c04) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c04) END = 'KK' THEN d.c04 END, CASE WHEN CASE WHEN trim(h.c05) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c05) END = 'KK' THEN d.c05 END, CASE WHEN CASE WHEN trim(h.c06) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c06) END = 'KK' THEN d.c06 END, CASE WHEN CASE WHEN trim(h.c07) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c07) END = 'KK' THEN d.c07 END, CASE WHEN CASE WHEN trim(h.c08) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c08) END = 'KK' THEN d.c08 END, CASE WHEN CASE WHEN trim(h.c09) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c09) END = 'KK' THEN d.c09 END, CASE WHEN CASE WHEN trim(h.c10) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c10) END = 'KK' THEN d.c10 END, CASE WHEN CASE WHEN trim(h.c11) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c11) END = 'KK' THEN d.c11 END, CASE WHEN CASE WHEN trim(h.c12) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c12) END = 'KK' THEN d.c12 END, CASE WHEN CASE WHEN trim(h.c13) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c13) END = 'KK' THEN d.c13 END, CASE WHEN CASE WHEN trim(h.c14) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c14) END = 'KK' THEN d.c14 END, CASE WHEN CASE WHEN trim(h.c15) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c15) END = 'KK' THEN d.c15 END, CASE WHEN CASE WHEN trim(h.c16) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c16) END = 'KK' THEN d.c16 END, CASE WHEN CASE WHEN trim(h.c17) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c17) END = 'KK' THEN d.c17 END, CASE WHEN CASE WHEN trim(h.c18) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c18) END = 'KK' THEN d.c18 END, CASE WHEN CASE WHEN trim(h.c19) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c19) END = 'KK' THEN d.c19 END) AS kk_t, COALESCE(CASE WHEN CASE WHEN trim(h.c01) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c01) END = 'GR01' THEN d.c01 END, CASE WHEN CASE WHEN trim(h.c02) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c02) END = 'GR01' THEN d.c02 END, CASE WHEN CASE WHEN trim(h.c03) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c03) END = 'GR01' THEN d.c03 END, CASE WHEN CASE WHEN trim(h.c04) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c04) END = 'GR01' THEN d.c04 END, CASE WHEN CASE WHEN trim(h.c05) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c05) END = 'GR01' THEN d.c05 END, CASE WHEN CASE WHEN trim(h.c06) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c06) END = 'GR01' THEN d.c06 END, CASE WHEN CASE WHEN trim(h.c07) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c07) END = 'GR01' THEN d.c07 END, CASE WHEN CASE WHEN trim(h.c08) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c08) END = 'GR01' THEN d.c08 END, CASE WHEN CASE WHEN trim(h.c09) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c09) END = 'GR01' THEN d.c09 END, CASE WHEN CASE WHEN trim(h.c10) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c10) END = 'GR01' THEN d.c10 END, CASE WHEN CASE WHEN trim(h.c11) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c11) END = 'GR01' THEN d.c11 END, CASE WHEN CASE WHEN trim(h.c12) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c12) END = 'GR01' THEN d.c12 END, CASE WHEN CASE WHEN trim(h.c13) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c13) END = 'GR01' THEN d.c13 END, CASE WHEN CASE WHEN trim(h.c14) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c14) END = 'GR01' THEN d.c14 END, CASE WHEN CASE WHEN trim(h.c15) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c15) END = 'GR01' THEN d.c15 END, CASE WHEN CASE WHEN trim(h.c16) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c16) END = 'GR01' THEN d.c16 END, CASE WHEN CASE WHEN trim(h.c17) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c17) END = 'GR01' THEN d.c17 END, CASE WHEN CASE WHEN trim(h.c18) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c18) END = 'GR01' THEN d.c18 END, CASE WHEN CASE WHEN trim(h.c19) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c19) END = 'GR01' THEN d.c19 END) AS gr01_t, COALESCE(CASE WHEN CASE WHEN trim(h.c01) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c01) END = 'GR02' THEN d.c01 END, CASE WHEN CASE WHEN trim(h.c02) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c02) END = 'GR02' THEN d.c02 END, CASE WHEN CASE WHEN trim(h.c03) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c03) END = 'GR02' THEN d.c03 END, CASE WHEN CASE WHEN trim(h.c04) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c04) END = 'GR02' THEN d.c04 END, CASE WHEN CASE WHEN trim(h.c05) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c05) END = 'GR02' THEN d.c05 END, CASE WHEN CASE WHEN trim(h.c06) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c06) END = 'GR02' THEN d.c06 END, CASE WHEN CASE WHEN trim(h.c07) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c07) END = 'GR02' THEN d.c07 END, CASE WHEN CASE WHEN trim(h.c08) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c08) END = 'GR02' THEN d.c08 END, CASE WHEN CASE WHEN trim(h.c09) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c09) END = 'GR02' THEN d.c09 END, CASE WHEN CASE WHEN trim(h.c10) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c10) END = 'GR02' THEN d.c10 END, CASE WHEN CASE WHEN trim(h.c11) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c11) END = 'GR02' THEN d.c11 END, CASE WHEN CASE WHEN trim(h.c12) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c12) END = 'GR02' THEN d.c12 END, CASE WHEN CASE WHEN trim(h.c13) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c13) END = 'GR02' THEN d.c13 END, CASE WHEN CASE WHEN trim(h.c14) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c14) END = 'GR02' THEN d.c14 END, CASE WHEN CASE WHEN trim(h.c15) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c15) END = 'GR02' THEN d.c15 END, CASE WHEN CASE WHEN trim(h.c16) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c16) END = 'GR02' THEN d.c16 END, CASE WHEN CASE WHEN trim(h.c17) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c17) END = 'GR02' THEN d.c17 END, CASE WHEN CASE WHEN trim(h.c18) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c18) END = 'GR02' THEN d.c18 END, CASE WHEN CASE WHEN trim(h.c19) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c19) END = 'GR02' THEN d.c19 END) AS gr02_t, COALESCE(CASE WHEN CASE WHEN trim(h.c01) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c01) END = 'GR03' THEN d.c01 END, CASE WHEN CASE WHEN trim(h.c02) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c02) END = 'GR03' THEN d.c02 END, CASE WHEN CASE WHEN trim(h.c03) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c03) END = 'GR03' THEN d.c03 END, CASE WHEN CASE WHEN trim(h.c04) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c04) END = 'GR03' THEN d.c04 END, CASE WHEN CASE WHEN trim(h.c05) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c05) END = 'GR03' THEN d.c05 END, CASE WHEN CASE WHEN trim(h.c06) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c06) END = 'GR03' THEN d.c06 END, CASE WHEN CASE WHEN trim(h.c07) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c07) END = 'GR03' THEN d.c07 END, CASE WHEN CASE WHEN trim(h.c08) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c08) END = 'GR03' THEN d.c08 END, CASE WHEN CASE WHEN trim(h.c09) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c09) END = 'GR03' THEN d.c09 END, CASE WHEN CASE WHEN trim(h.c10) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c10) END = 'GR03' THEN d.c10 END, CASE WHEN CASE WHEN trim(h.c11) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c11) END = 'GR03' THEN d.c11 END, CASE WHEN CASE WHEN trim(h.c12) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c12) END = 'GR03' THEN d.c12 END, CASE WHEN CASE WHEN trim(h.c13) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c13) END = 'GR03' THEN d.c13 END, CASE WHEN CASE WHEN trim(h.c14) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c14) END = 'GR03' THEN d.c14 END, CASE WHEN CASE WHEN trim(h.c15) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c15) END = 'GR03' THEN d.c15 END, CASE WHEN CASE WHEN trim(h.c16) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c16) END = 'GR03' THEN d.c16 END, CASE WHEN CASE WHEN trim(h.c17) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c17) END = 'GR03' THEN d.c17 END, CASE WHEN CASE WHEN trim(h.c18) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c18) END = 'GR03' THEN d.c18 END, CASE WHEN CASE WHEN trim(h.c19) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c19) END = 'GR03' THEN d.c19 END) AS gr03_t, COALESCE(CASE WHEN CASE WHEN trim(h.c01) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c01) END = 'GR04' THEN d.c01 END, CASE WHEN CASE WHEN trim(h.c02) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c02) END = 'GR04' THEN d.c02 END, CASE WHEN CASE WHEN trim(h.c03) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c03) END = 'GR04' THEN d.c03 END, CASE WHEN CASE WHEN trim(h.c04) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c04) END = 'GR04' THEN d.c04 END, CASE WHEN CASE WHEN trim(h.c05) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c05) END = 'GR04' THEN d.c05 END, CASE WHEN CASE WHEN trim(h.c06) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c06) END = 'GR04' THEN d.c06 END, CASE WHEN CASE WHEN trim(h.c07) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c07) END = 'GR04' THEN d.c07 END, CASE WHEN CASE WHEN trim(h.c08) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c08) END = 'GR04' THEN d.c08 END, CASE WHEN CASE WHEN trim(h.c09) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c09) END = 'GR04' THEN d.c09 END, CASE WHEN CASE WHEN trim(h.c10) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c10) END = 'GR04' THEN d.c10 END, CASE WHEN CASE WHEN trim(h.c11) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c11) END = 'GR04' THEN d.c11 END, CASE WHEN CASE WHEN trim(h.c12) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c12) END = 'GR04' THEN d.c12 END, CASE WHEN CASE WHEN trim(h.c13) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c13) END = 'GR04' THEN d.c13 END, CASE WHEN CASE WHEN trim(h.c14) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c14) END = 'GR04' THEN d.c14 END, CASE WHEN CASE WHEN trim(h.c15) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c15) END = 'GR04' THEN d.c15 END, CASE WHEN CASE WHEN trim(h.c16) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c16) END = 'GR04' THEN d.c16 END, CASE WHEN CASE WHEN trim(h.c17) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c17) END = 'GR04' THEN d.c17 END, CASE WHEN CASE WHEN trim(h.c18) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c18) END = 'GR04' THEN d.c18 END, CASE WHEN CASE WHEN trim(h.c19) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c19) END = 'GR04' THEN d.c19 END) AS gr04_t, COALESCE(CASE WHEN CASE WHEN trim(h.c01) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c01) END = 'GR05' THEN d.c01 END, CASE WHEN CASE WHEN trim(h.c02) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c02) END = 'GR05' THEN d.c02 END, CASE WHEN CASE WHEN trim(h.c03) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c03) END = 'GR05' THEN d.c03 END, CASE WHEN CASE WHEN trim(h.c04) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c04) END = 'GR05' THEN d.c04 END, CASE WHEN CASE WHEN trim(h.c05) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c05) END = 'GR05' THEN d.c05 END, CASE WHEN CASE WHEN trim(h.c06) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c06) END = 'GR05' THEN d.c06 END, CASE WHEN CASE WHEN trim(h.c07) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c07) END = 'GR05' THEN d.c07 END, CASE WHEN CASE WHEN trim(h.c08) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c08) END = 'GR05' THEN d.c08 END, CASE WHEN CASE WHEN trim(h.c09) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c09) END = 'GR05' THEN d.c09 END, CASE WHEN CASE WHEN trim(h.c10) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c10) END = 'GR05' THEN d.c10 END, CASE WHEN CASE WHEN trim(h.c11) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c11) END = 'GR05' THEN d.c11 END, CASE WHEN CASE WHEN trim(h.c12) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c12) END = 'GR05' THEN d.c12 END, CASE WHEN CASE WHEN trim(h.c13) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c13) END = 'GR05' THEN d.c13 END, CASE WHEN CASE WHEN trim(h.c14) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c14) END = 'GR05' THEN d.c14 END, CASE WHEN CASE WHEN trim(h.c15) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c15) END = 'GR05' THEN d.c15 END, CASE WHEN CASE WHEN trim(h.c16) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c16) END = 'GR05' THEN d.c16 END, CASE WHEN CASE WHEN trim(h.c17) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c17) END = 'GR05' THEN d.c17 END, CASE WHEN CASE WHEN trim(h.c18) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c18) END = 'GR05' THEN d.c18 END, CASE WHEN CASE WHEN trim(h.c19) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c19) END = 'GR05' THEN d.c19 END) AS gr05_t, COALESCE(CASE WHEN CASE WHEN trim(h.c01) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c01) END = 'GR06' THEN d.c01 END, CASE WHEN CASE WHEN trim(h.c02) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c02) END = 'GR06' THEN d.c02 END, CASE WHEN CASE WHEN trim(h.c03) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c03) END = 'GR06' THEN d.c03 END, CASE WHEN CASE WHEN trim(h.c04) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c04) END = 'GR06' THEN d.c04 END, CASE WHEN CASE WHEN trim(h.c05) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c05) END = 'GR06' THEN d.c05 END, CASE WHEN CASE WHEN trim(h.c06) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c06) END = 'GR06' THEN d.c06 END, CASE WHEN CASE WHEN trim(h.c07) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c07) END = 'GR06' THEN d.c07 END, CASE WHEN CASE WHEN trim(h.c08) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c08) END = 'GR06' THEN d.c08 END, CASE WHEN CASE WHEN trim(h.c09) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c09) END = 'GR06' THEN d.c09 END, CASE WHEN CASE WHEN trim(h.c10) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c10) END = 'GR06' THEN d.c10 END, CASE WHEN CASE WHEN trim(h.c11) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c11) END = 'GR06' THEN d.c11 END, CASE WHEN CASE WHEN trim(h.c12) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c12) END = 'GR06' THEN d.c12 END, CASE WHEN CASE WHEN trim(h.c13) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c13) END = 'GR06' THEN d.c13 END, CASE WHEN CASE WHEN trim(h.c14) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c14) END = 'GR06' THEN d.c14 END, CASE WHEN CASE WHEN trim(h.c15) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c15) END = 'GR06' THEN d.c15 END, CASE WHEN CASE WHEN trim(h.c16) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c16) END = 'GR06' THEN d.c16 END, CASE WHEN CASE WHEN trim(h.c17) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c17) END = 'GR06' THEN d.c17 END, CASE WHEN CASE WHEN trim(h.c18) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c18) END = 'GR06' THEN d.c18 END, CASE WHEN CASE WHEN trim(h.c19) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c19) END = 'GR06' THEN d.c19 END) AS gr06_t, COALESCE(CASE WHEN CASE WHEN trim(h.c01) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c01) END = 'GR07' THEN d.c01 END, CASE WHEN CASE WHEN trim(h.c02) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c02) END = 'GR07' THEN d.c02 END, CASE WHEN CASE WHEN trim(h.c03) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c03) END = 'GR07' THEN d.c03 END, CASE WHEN CASE WHEN trim(h.c04) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c04) END = 'GR07' THEN d.c04 END, CASE WHEN CASE WHEN trim(h.c05) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c05) END = 'GR07' THEN d.c05 END, CASE WHEN CASE WHEN trim(h.c06) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c06) END = 'GR07' THEN d.c06 END, CASE WHEN CASE WHEN trim(h.c07) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c07) END = 'GR07' THEN d.c07 END, CASE WHEN CASE WHEN trim(h.c08) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c08) END = 'GR07' THEN d.c08 END, CASE WHEN CASE WHEN trim(h.c09) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c09) END = 'GR07' THEN d.c09 END, CASE WHEN CASE WHEN trim(h.c10) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c10) END = 'GR07' THEN d.c10 END, CASE WHEN CASE WHEN trim(h.c11) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c11) END = 'GR07' THEN d.c11 END, CASE WHEN CASE WHEN trim(h.c12) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c12) END = 'GR07' THEN d.c12 END, CASE WHEN CASE WHEN trim(h.c13) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c13) END = 'GR07' THEN d.c13 END, CASE WHEN CASE WHEN trim(h.c14) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c14) END = 'GR07' THEN d.c14 END, CASE WHEN CASE WHEN trim(h.c15) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c15) END = 'GR07' THEN d.c15 END, CASE WHEN CASE WHEN trim(h.c16) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c16) END = 'GR07' THEN d.c16 END, CASE WHEN CASE WHEN trim(h.c17) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c17) END = 'GR07' THEN d.c17 END, CASE WHEN CASE WHEN trim(h.c18) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c18) END = 'GR07' THEN d.c18 END, CASE WHEN CASE WHEN trim(h.c19) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c19) END = 'GR07' THEN d.c19 END) AS gr07_t, COALESCE(CASE WHEN CASE WHEN trim(h.c01) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c01) END = 'GR08' THEN d.c01 END, CASE WHEN CASE WHEN trim(h.c02) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c02) END = 'GR08' THEN d.c02 END, CASE WHEN CASE WHEN trim(h.c03) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c03) END = 'GR08' THEN d.c03 END, CASE WHEN CASE WHEN trim(h.c04) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c04) END = 'GR08' THEN d.c04 END, CASE WHEN CASE WHEN trim(h.c05) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c05) END = 'GR08' THEN d.c05 END, CASE WHEN CASE WHEN trim(h.c06) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c06) END = 'GR08' THEN d.c06 END, CASE WHEN CASE WHEN trim(h.c07) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c07) END = 'GR08' THEN d.c07 END, CASE WHEN CASE WHEN trim(h.c08) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c08) END = 'GR08' THEN d.c08 END, CASE WHEN CASE WHEN trim(h.c09) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c09) END = 'GR08' THEN d.c09 END, CASE WHEN CASE WHEN trim(h.c10) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c10) END = 'GR08' THEN d.c10 END, CASE WHEN CASE WHEN trim(h.c11) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c11) END = 'GR08' THEN d.c11 END, CASE WHEN CASE WHEN trim(h.c12) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c12) END = 'GR08' THEN d.c12 END, CASE WHEN CASE WHEN trim(h.c13) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c13) END = 'GR08' THEN d.c13 END, CASE WHEN CASE WHEN trim(h.c14) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c14) END = 'GR08' THEN d.c14 END, CASE WHEN CASE WHEN trim(h.c15) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c15) END = 'GR08' THEN d.c15 END, CASE WHEN CASE WHEN trim(h.c16) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c16) END = 'GR08' THEN d.c16 END, CASE WHEN CASE WHEN trim(h.c17) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c17) END = 'GR08' THEN d.c17 END, CASE WHEN CASE WHEN trim(h.c18) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c18) END = 'GR08' THEN d.c18 END, CASE WHEN CASE WHEN trim(h.c19) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c19) END = 'GR08' THEN d.c19 END) AS gr08_t, COALESCE(CASE WHEN CASE WHEN trim(h.c01) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c01) END = 'GR09' THEN d.c01 END, CASE WHEN CASE WHEN trim(h.c02) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c02) END = 'GR09' THEN d.c02 END, CASE WHEN CASE WHEN trim(h.c03) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c03) END = 'GR09' THEN d.c03 END, CASE WHEN CASE WHEN trim(h.c04) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c04) END = 'GR09' THEN d.c04 END, CASE WHEN CASE WHEN trim(h.c05) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c05) END = 'GR09' THEN d.c05 END, CASE WHEN CASE WHEN trim(h.c06) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c06) END = 'GR09' THEN d.c06 END, CASE WHEN CASE WHEN trim(h.c07) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c07) END = 'GR09' THEN d.c07 END, CASE WHEN CASE WHEN trim(h.c08) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c08) END = 'GR09' THEN d.c08 END, CASE WHEN CASE WHEN trim(h.c09) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c09) END = 'GR09' THEN d.c09 END, CASE WHEN CASE WHEN trim(h.c10) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c10) END = 'GR09' THEN d.c10 END, CASE WHEN CASE WHEN trim(h.c11) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c11) END = 'GR09' THEN d.c11 END, CASE WHEN CASE WHEN trim(h.c12) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c12) END = 'GR09' THEN d.c12 END, CASE WHEN CASE WHEN trim(h.c13) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c13) END = 'GR09' THEN d.c13 END, CASE WHEN CASE WHEN trim(h.c14) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c14) END = 'GR09' THEN d.c14 END, CASE WHEN CASE WHEN trim(h.c15) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c15) END = 'GR09' THEN d.c15 END, CASE WHEN CASE WHEN trim(h.c16) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c16) END = 'GR09' THEN d.c16 END, CASE WHEN CASE WHEN trim(h.c17) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c17) END = 'GR09' THEN d.c17 END, CASE WHEN CASE WHEN trim(h.c18) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c18) END = 'GR09' THEN d.c18 END, CASE WHEN CASE WHEN trim(h.c19) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c19) END = 'GR09' THEN d.c19 END) AS gr09_t, COALESCE(CASE WHEN CASE WHEN trim(h.c01) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c01) END = 'GR10' THEN d.c01 END, CASE WHEN CASE WHEN trim(h.c02) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c02) END = 'GR10' THEN d.c02 END, CASE WHEN CASE WHEN trim(h.c03) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c03) END = 'GR10' THEN d.c03 END, CASE WHEN CASE WHEN trim(h.c04) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c04) END = 'GR10' THEN d.c04 END, CASE WHEN CASE WHEN trim(h.c05) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c05) END = 'GR10' THEN d.c05 END, CASE WHEN CASE WHEN trim(h.c06) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c06) END = 'GR10' THEN d.c06 END, CASE WHEN CASE WHEN trim(h.c07) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c07) END = 'GR10' THEN d.c07 END, CASE WHEN CASE WHEN trim(h.c08) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c08) END = 'GR10' THEN d.c08 END, CASE WHEN CASE WHEN trim(h.c09) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c09) END = 'GR10' THEN d.c09 END, CASE WHEN CASE WHEN trim(h.c10) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c10) END = 'GR10' THEN d.c10 END, CASE WHEN CASE WHEN trim(h.c11) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c11) END = 'GR10' THEN d.c11 END, CASE WHEN CASE WHEN trim(h.c12) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c12) END = 'GR10' THEN d.c12 END, CASE WHEN CASE WHEN trim(h.c13) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c13) END = 'GR10' THEN d.c13 END, CASE WHEN CASE WHEN trim(h.c14) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c14) END = 'GR10' THEN d.c14 END, CASE WHEN CASE WHEN trim(h.c15) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c15) END = 'GR10' THEN d.c15 END, CASE WHEN CASE WHEN trim(h.c16) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c16) END = 'GR10' THEN d.c16 END, CASE WHEN CASE WHEN trim(h.c17) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c17) END = 'GR10' THEN d.c17 END, CASE WHEN CASE WHEN trim(h.c18) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c18) END = 'GR10' THEN d.c18 END, CASE WHEN CASE WHEN trim(h.c19) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c19) END = 'GR10' THEN d.c19 END) AS gr10_t, COALESCE(CASE WHEN CASE WHEN trim(h.c01) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c01) END = 'GR11' THEN d.c01 END, CASE WHEN CASE WHEN trim(h.c02) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c02) END = 'GR11' THEN d.c02 END, CASE WHEN CASE WHEN trim(h.c03) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c03) END = 'GR11' THEN d.c03 END, CASE WHEN CASE WHEN trim(h.c04) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c04) END = 'GR11' THEN d.c04 END, CASE WHEN CASE WHEN trim(h.c05) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c05) END = 'GR11' THEN d.c05 END, CASE WHEN CASE WHEN trim(h.c06) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c06) END = 'GR11' THEN d.c06 END, CASE WHEN CASE WHEN trim(h.c07) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c07) END = 'GR11' THEN d.c07 END, CASE WHEN CASE WHEN trim(h.c08) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c08) END = 'GR11' THEN d.c08 END, CASE WHEN CASE WHEN trim(h.c09) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c09) END = 'GR11' THEN d.c09 END, CASE WHEN CASE WHEN trim(h.c10) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c10) END = 'GR11' THEN d.c10 END, CASE WHEN CASE WHEN trim(h.c11) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c11) END = 'GR11' THEN d.c11 END, CASE WHEN CASE WHEN trim(h.c12) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c12) END = 'GR11' THEN d.c12 END, CASE WHEN CASE WHEN trim(h.c13) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c13) END = 'GR11' THEN d.c13 END, CASE WHEN CASE WHEN trim(h.c14) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c14) END = 'GR11' THEN d.c14 END, CASE WHEN CASE WHEN trim(h.c15) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c15) END = 'GR11' THEN d.c15 END, CASE WHEN CASE WHEN trim(h.c16) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c16) END = 'GR11' THEN d.c16 END, CASE WHEN CASE WHEN trim(h.c17) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c17) END = 'GR11' THEN d.c17 END, CASE WHEN CASE WHEN trim(h.c18) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c18) END = 'GR11' THEN d.c18 END, CASE WHEN CASE WHEN trim(h.c19) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c19) END = 'GR11' THEN d.c19 END) AS gr11_t, COALESCE(CASE WHEN CASE WHEN trim(h.c01) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c01) END = 'GR12' THEN d.c01 END, CASE WHEN CASE WHEN trim(h.c02) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c02) END = 'GR12' THEN d.c02 END, CASE WHEN CASE WHEN trim(h.c03) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c03) END = 'GR12' THEN d.c03 END, CASE WHEN CASE WHEN trim(h.c04) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c04) END = 'GR12' THEN d.c04 END, CASE WHEN CASE WHEN trim(h.c05) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c05) END = 'GR12' THEN d.c05 END, CASE WHEN CASE WHEN trim(h.c06) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c06) END = 'GR12' THEN d.c06 END, CASE WHEN CASE WHEN trim(h.c07) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c07) END = 'GR12' THEN d.c07 END, CASE WHEN CASE WHEN trim(h.c08) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c08) END = 'GR12' THEN d.c08 END, CASE WHEN CASE WHEN trim(h.c09) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c09) END = 'GR12' THEN d.c09 END, CASE WHEN CASE WHEN trim(h.c10) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c10) END = 'GR12' THEN d.c10 END, CASE WHEN CASE WHEN trim(h.c11) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c11) END = 'GR12' THEN d.c11 END, CASE WHEN CASE WHEN trim(h.c12) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c12) END = 'GR12' THEN d.c12 END, CASE WHEN CASE WHEN trim(h.c13) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c13) END = 'GR12' THEN d.c13 END, CASE WHEN CASE WHEN trim(h.c14) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c14) END = 'GR12' THEN d.c14 END, CASE WHEN CASE WHEN trim(h.c15) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c15) END = 'GR12' THEN d.c15 END, CASE WHEN CASE WHEN trim(h.c16) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c16) END = 'GR12' THEN d.c16 END, CASE WHEN CASE WHEN trim(h.c17) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c17) END = 'GR12' THEN d.c17 END, CASE WHEN CASE WHEN trim(h.c18) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c18) END = 'GR12' THEN d.c18 END, CASE WHEN CASE WHEN trim(h.c19) = 'PK-12 Enrollment' THEN 'PK-12 Student Count' ELSE trim(h.c19) END = 'GR12' THEN d.c19 END) AS gr12_t FROM enrollment_sheets d JOIN hdr h ON d.sheet_file = h.sheet_file WHERE d.row_num > 3),
typed AS (SELECT 'NX-' || sid AS st_leaid, fy AS fiscal_year, CASE WHEN regexp_matches(tot, '^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN CAST(trim(tot) AS DOUBLE) END AS student_count_pk_12, CASE WHEN regexp_matches(pk_t, '^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN CAST(trim(pk_t) AS DOUBLE) END AS pk, CASE WHEN regexp_matches(kk_t, '^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN CAST(trim(kk_t) AS DOUBLE) END AS kk, CASE WHEN regexp_matches(gr01_t, '^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN CAST(trim(gr01_t) AS DOUBLE) END AS gr01, CASE WHEN regexp_matches(gr02_t, '^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN CAST(trim(gr02_t) AS DOUBLE) END AS gr02, CASE WHEN regexp_matches(gr03_t, '^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN CAST(trim(gr03_t) AS DOUBLE) END AS gr03, CASE WHEN regexp_matches(gr04_t, '^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN CAST(trim(gr04_t) AS DOUBLE) END AS gr04, CASE WHEN regexp_matches(gr05_t, '^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN CAST(trim(gr05_t) AS DOUBLE) END AS gr05, CASE WHEN regexp_matches(gr06_t, '^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN CAST(trim(gr06_t) AS DOUBLE) END AS gr06, CASE WHEN regexp_matches(gr07_t, '^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN CAST(trim(gr07_t) AS DOUBLE) END AS gr07, CASE WHEN regexp_matches(gr08_t, '^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN CAST(trim(gr08_t) AS DOUBLE) END AS gr08, CASE WHEN regexp_matches(gr09_t, '^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN CAST(trim(gr09_t) AS DOUBLE) END AS gr09, CASE WHEN regexp_matches(gr10_t, '^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN CAST(trim(gr10_t) AS DOUBLE) END AS gr10, CASE WHEN regexp_matches(gr11_t, '^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN CAST(trim(gr11_t) AS DOUBLE) END AS gr11, CASE WHEN regexp_matches(gr12_t, '^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN CAST(trim(gr12_t) AS DOUBLE) END AS gr12 FROM cells),
wide AS (SELECT *, kk + gr01 + gr02 + gr03 + gr04 + gr05 AS student_count_kk_05, pk + kk + gr01 + gr02 + gr03 + gr04 + gr05 AS student_count_pk_05, gr01 + gr02 + gr03 AS student_count_01_03, gr04 + gr05 AS student_count_04_05, gr06 + gr07 + gr08 AS student_count_06_08, gr09 + gr10 + gr11 + gr12 AS student_count_09_12, kk + gr01 + gr02 + gr03 + gr04 + gr05 + gr06 + gr07 + gr08 + gr09 + gr10 + gr11 + gr12 AS student_count_kk_12, pk + kk + gr01 + gr02 + gr03 + gr04 + gr05 + gr06 + gr07 + gr08 AS student_count_pk_08, gr06 + gr07 + gr08 + gr09 + gr10 + gr11 + gr12 AS student_count_06_12 FROM typed),
long AS (SELECT st_leaid, fiscal_year, 'STUDENT_COUNT_PK_12' AS denom_variable, student_count_pk_12 AS student_fte_count FROM wide
  UNION ALL SELECT st_leaid, fiscal_year, 'PK' AS denom_variable, pk AS student_fte_count FROM wide
  UNION ALL SELECT st_leaid, fiscal_year, 'KK' AS denom_variable, kk AS student_fte_count FROM wide
  UNION ALL SELECT st_leaid, fiscal_year, 'GR01' AS denom_variable, gr01 AS student_fte_count FROM wide
  UNION ALL SELECT st_leaid, fiscal_year, 'GR02' AS denom_variable, gr02 AS student_fte_count FROM wide
  UNION ALL SELECT st_leaid, fiscal_year, 'GR03' AS denom_variable, gr03 AS student_fte_count FROM wide
  UNION ALL SELECT st_leaid, fiscal_year, 'GR04' AS denom_variable, gr04 AS student_fte_count FROM wide
  UNION ALL SELECT st_leaid, fiscal_year, 'GR05' AS denom_variable, gr05 AS student_fte_count FROM wide
  UNION ALL SELECT st_leaid, fiscal_year, 'GR06' AS denom_variable, gr06 AS student_fte_count FROM wide
  UNION ALL SELECT st_leaid, fiscal_year, 'GR07' AS denom_variable, gr07 AS student_fte_count FROM wide
  UNION ALL SELECT st_leaid, fiscal_year, 'GR08' AS denom_variable, gr08 AS student_fte_count FROM wide
  UNION ALL SELECT st_leaid, fiscal_year, 'GR09' AS denom_variable, gr09 AS student_fte_count FROM wide
  UNION ALL SELECT st_leaid, fiscal_year, 'GR10' AS denom_variable, gr10 AS student_fte_count FROM wide
  UNION ALL SELECT st_leaid, fiscal_year, 'GR11' AS denom_variable, gr11 AS student_fte_count FROM wide
  UNION ALL SELECT st_leaid, fiscal_year, 'GR12' AS denom_variable, gr12 AS student_fte_count FROM wide
  UNION ALL SELECT st_leaid, fiscal_year, 'STUDENT_COUNT_KK_05' AS denom_variable, student_count_kk_05 AS student_fte_count FROM wide
  UNION ALL SELECT st_leaid, fiscal_year, 'STUDENT_COUNT_PK_05' AS denom_variable, student_count_pk_05 AS student_fte_count FROM wide
  UNION ALL SELECT st_leaid, fiscal_year, 'STUDENT_COUNT_01_03' AS denom_variable, student_count_01_03 AS student_fte_count FROM wide
  UNION ALL SELECT st_leaid, fiscal_year, 'STUDENT_COUNT_04_05' AS denom_variable, student_count_04_05 AS student_fte_count FROM wide
  UNION ALL SELECT st_leaid, fiscal_year, 'STUDENT_COUNT_06_08' AS denom_variable, student_count_06_08 AS student_fte_count FROM wide
  UNION ALL SELECT st_leaid, fiscal_year, 'STUDENT_COUNT_09_12' AS denom_variable, student_count_09_12 AS student_fte_count FROM wide
  UNION ALL SELECT st_leaid, fiscal_year, 'STUDENT_COUNT_KK_12' AS denom_variable, student_count_kk_12 AS student_fte_count FROM wide
  UNION ALL SELECT st_leaid, fiscal_year, 'STUDENT_COUNT_PK_08' AS denom_variable, student_count_pk_08 AS student_fte_count FROM wide
  UNION ALL SELECT st_leaid, fiscal_year, 'STUDENT_COUNT_06_12' AS denom_variable, student_count_06_12 AS student_fte_count FROM wide),
latest_year AS (SELECT st_leaid, max(fiscal_year) AS y FROM intake GROUP BY st_leaid),
names AS (SELECT DISTINCT i.st_leaid, i.system_name, regexp_replace(i.system_name, 'State Charter Schools- |State Charter Schools II- |State Schools- ', '', 'g') AS system_name_simple
  FROM intake i JOIN latest_year m ON i.st_leaid = m.st_leaid AND i.fiscal_year = m.y),
rolled AS (SELECT DISTINCT g.st_leaid, g.fiscal_year, v.cluster_group, v.cluster_codes, v.denom_variable, sum(g.fte_positions) AS fte_positions, sum(g.head_ct) AS head_ct, v.v
  FROM grid g JOIN variants v ON g.job_code = v.job_code GROUP BY g.st_leaid, g.fiscal_year, v.cluster_group, v.cluster_codes, v.denom_variable, v.v),
rolled_students AS (SELECT DISTINCT r.st_leaid, r.fiscal_year, r.cluster_group, r.cluster_codes, r.denom_variable, round(r.fte_positions, 6) AS fte_positions, round(r.head_ct, 6) AS head_ct, l.student_fte_count
  FROM rolled r LEFT JOIN long l ON l.st_leaid = r.st_leaid AND l.fiscal_year = r.fiscal_year AND l.denom_variable = r.denom_variable),
totals AS (SELECT st_leaid, fiscal_year, cluster_group, cluster_codes, denom_variable, fte_positions, head_ct, student_fte_count, (CASE WHEN fte_positions = 0 THEN NULL ELSE student_fte_count / fte_positions END) AS fte_student_staff_ratio, CASE WHEN (CASE WHEN fte_positions = 0 THEN NULL ELSE student_fte_count / fte_positions END) IS NULL OR isnan((CASE WHEN fte_positions = 0 THEN NULL ELSE student_fte_count / fte_positions END)) THEN 'No Staff with Job Code' ELSE '''' || CAST(CAST(round_even((CASE WHEN fte_positions = 0 THEN NULL ELSE student_fte_count / fte_positions END), 0) AS HUGEINT) AS VARCHAR) || ':1' END AS fte_ratio_label, ('Grades ' || coalesce(replace(replace(denom_variable, 'STUDENT_COUNT_', ''), '_', '-'), 'NA')) AS denom_grades, (fte_positions * 1000.0 / student_fte_count) AS staff_fte_per_1000, (CASE WHEN (fte_positions * 1000.0 / student_fte_count) IS NULL THEN 'NA' WHEN isnan((fte_positions * 1000.0 / student_fte_count)) THEN 'NaN' WHEN (fte_positions * 1000.0 / student_fte_count) = 'inf'::DOUBLE THEN 'Inf' WHEN (fte_positions * 1000.0 / student_fte_count) = '-inf'::DOUBLE THEN '-Inf' WHEN (fte_positions * 1000.0 / student_fte_count) > 1 THEN printf('%.1f', round_even((fte_positions * 1000.0 / student_fte_count), 1)) ELSE printf('%.2f', round_even((fte_positions * 1000.0 / student_fte_count), 2)) END) || ' staff per 1,000 students in grades ' || ('Grades ' || coalesce(replace(replace(denom_variable, 'STUDENT_COUNT_', ''), '_', '-'), 'NA')) AS staff_fte_per_1000_label,
   coalesce(cluster_codes, 'NA') || ' - ' || coalesce(cluster_group, 'NA') AS combined_title FROM rolled_students),
rollup AS (SELECT t.*, n.system_name, n.system_name_simple FROM totals t LEFT JOIN names n ON t.st_leaid = n.st_leaid)
SELECT d.*, s.cluster_group_short, s.index FROM (SELECT DISTINCT cluster_group, cluster_codes, denom_variable, denom_grades, coalesce(cluster_group, 'NA') || ' (' || coalesce(cluster_codes, 'NA') || ')' AS cluster_code_comb FROM totals) d LEFT JOIN group_short_names s ON d.cluster_code_comb = s.cluster_code_comb
