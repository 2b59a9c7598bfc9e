-- Reference result of code_dictionary, stated independently in DuckDB SQL.
WITH dictionary AS (SELECT CASE WHEN length(CAST(job_code AS VARCHAR)) = 2 THEN '0' || CAST(job_code AS VARCHAR) ELSE CAST(job_code AS VARCHAR) END AS job_code, regexp_replace(title, '^\s+|\s+$', '', 'g') AS title, regexp_replace(code_title_comb, '^\s+|\s+$', '', 'g') AS code_title_comb, denom_variable FROM job_codes)
SELECT * FROM dictionary
