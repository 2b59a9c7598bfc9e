WITH old_rows AS (
  SELECT * FROM ({unit_group_fact}) WHERE fiscal_year = '2017' AND student_fte_count > 0
), new_rows AS (
  SELECT * FROM ({unit_group_fact}) WHERE fiscal_year = '2022' AND student_fte_count > 0
), units AS (
  SELECT coalesce(a.resa_num, b.resa_num) AS resa_num, coalesce(a.resa_name, b.resa_name) AS resa_name, coalesce(a.cluster_group, b.cluster_group) AS cluster_group,
    coalesce(a.cluster_codes, b.cluster_codes) AS cluster_codes, coalesce(a.denom_variable, b.denom_variable) AS denom_variable,
    a.fte_positions AS f1, a.student_fte_count AS n1, b.fte_positions AS f2, b.student_fte_count AS n2
  FROM old_rows a FULL JOIN new_rows b ON a.st_leaid = b.st_leaid AND a.cluster_group IS NOT DISTINCT FROM b.cluster_group
    AND a.cluster_codes IS NOT DISTINCT FROM b.cluster_codes AND a.denom_variable IS NOT DISTINCT FROM b.denom_variable
), sums AS (
  SELECT *, n1 IS NOT NULL AND n2 IS NOT NULL AS pair, sum(f1) OVER g * 1000 / sum(n1) OVER g AS rate_2017, sum(f2) OVER g * 1000 / sum(n2) OVER g AS rate_2022,
    sum(CASE WHEN n2 > 0 THEN n1 END) OVER g AS s1, sum(CASE WHEN n1 > 0 THEN n2 END) OVER g AS s2
  FROM units WINDOW g AS (PARTITION BY resa_num, resa_name, cluster_group, cluster_codes, denom_variable)
)
SELECT resa_num, resa_name, cluster_group, cluster_codes, denom_variable, rate_2017, rate_2022, sum(f1) * 1000 / sum(n1) AS same_units_rate_2017, sum(f2) * 1000 / sum(n2) AS same_units_rate_2022,
  sum((f2 * 1000 / n2 - f1 * 1000 / n1) * (n1 / s1 + n2 / s2) / 2) AS staffing_effect, sum((n2 / s2 - n1 / s1) * (f1 * 1000 / n1 + f2 * 1000 / n2) / 2) AS enrolment_effect
FROM sums WHERE pair GROUP BY ALL
