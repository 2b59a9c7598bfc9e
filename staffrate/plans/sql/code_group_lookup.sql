-- Reference result of code_group_lookup, stated independently in DuckDB SQL.
WITH lookup AS (SELECT CASE WHEN length(CAST(job_code AS VARCHAR)) = 2 THEN '0' || CAST(job_code AS VARCHAR) ELSE CAST(job_code AS VARCHAR) END AS job_code, regexp_replace(title, '^\s+|\s+$', '', 'g') AS title, regexp_replace(cluster_group, '^\s+|\s+$', '', 'g') AS cluster_group, cluster_codes, denom_variable FROM job_code_groups)
SELECT * FROM lookup
