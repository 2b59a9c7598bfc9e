-- Rates of regular units beside the mean rate of the ten others closest in enrolment.
WITH rollup AS ({unit_group_rollup}),
regular AS ({regular_units}),
wide AS ({enrolment_wide}),
rated AS (SELECT DISTINCT st_leaid, fiscal_year, cluster_group, cluster_codes, denom_variable, fte_positions, student_fte_count, staff_fte_per_1000
  FROM rollup WHERE student_fte_count > 0),
sizes AS (SELECT fiscal_year, st_leaid, max(student_count_pk_12) AS size FROM wide
  WHERE student_count_pk_12 IS NOT NULL AND st_leaid IN (SELECT st_leaid FROM regular) GROUP BY ALL),
peers AS (SELECT a.fiscal_year, a.st_leaid, b.st_leaid AS peer FROM sizes a JOIN sizes b ON a.fiscal_year = b.fiscal_year AND a.st_leaid <> b.st_leaid
  QUALIFY row_number() OVER (PARTITION BY a.fiscal_year, a.st_leaid ORDER BY abs(a.size - b.size), b.st_leaid) <= 10),
means AS (SELECT p.fiscal_year, p.st_leaid, cluster_group, cluster_codes, denom_variable, avg(staff_fte_per_1000) AS mean_rate, count(*) AS n
  FROM peers p JOIN rated r ON r.fiscal_year = p.fiscal_year AND r.st_leaid = p.peer GROUP BY ALL)
SELECT r.st_leaid, r.fiscal_year, r.cluster_group, r.cluster_codes, r.denom_variable, r.staff_fte_per_1000,
  m.mean_rate AS peer_staff_fte_per_1000, coalesce(m.n, 0) AS peer_rows
FROM rated r JOIN sizes s ON s.fiscal_year = r.fiscal_year AND s.st_leaid = r.st_leaid
LEFT JOIN means m ON m.fiscal_year = r.fiscal_year AND m.st_leaid = r.st_leaid AND m.cluster_group IS NOT DISTINCT FROM r.cluster_group
  AND m.cluster_codes IS NOT DISTINCT FROM r.cluster_codes AND m.denom_variable IS NOT DISTINCT FROM r.denom_variable
