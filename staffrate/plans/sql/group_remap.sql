-- Reference result of group_remap, stated independently in DuckDB SQL.
WITH lookup AS (SELECT CASE WHEN length(CAST(job_code AS VARCHAR)) = 2 THEN '0' || CAST(job_code AS VARCHAR) ELSE CAST(job_code AS VARCHAR) END AS job_code, regexp_replace(title, '^\s+|\s+$', '', 'g') AS title, regexp_replace(cluster_group, '^\s+|\s+$', '', 'g') AS cluster_group, cluster_codes, denom_variable FROM job_code_groups),
remap_a AS (SELECT job_code, title, CASE WHEN contains(cluster_group, 'K-5') OR contains(cluster_group, 'Early Inter') THEN 'Grade K-5 or Early Intervention Teacher' ELSE cluster_group END AS cluster_group, cluster_codes, denom_variable FROM lookup WHERE cluster_group <> ''),
remap_b AS (SELECT job_code, title, cluster_group, CASE WHEN contains(cluster_group, 'K-5 or Early') THEN '085, 100-105, 131-133' ELSE cluster_codes END AS cluster_codes, denom_variable FROM remap_a),
remap_c AS (SELECT job_code, title, CASE WHEN contains(cluster_group, 'Social') OR contains(cluster_group, 'Psych') OR contains(cluster_group, 'Nurse') THEN 'School Health (Nurse, Psychologist, Social Worker)' ELSE cluster_group END AS cluster_group, cluster_codes, denom_variable FROM remap_b),
remap AS (SELECT job_code, title, cluster_group, CASE WHEN contains(cluster_group, 'Social') OR contains(cluster_group, 'Psych') OR contains(cluster_group, 'Nurse') THEN '404, 405, 407, 409' ELSE cluster_codes END AS cluster_codes, denom_variable FROM remap_c)
SELECT * FROM remap
