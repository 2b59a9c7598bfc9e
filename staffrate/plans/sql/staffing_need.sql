-- Staff needed at the state's overall rate, per unit, year and group.
WITH rollup AS ({unit_group_rollup}),
rated AS (SELECT DISTINCT st_leaid, fiscal_year, cluster_group, cluster_codes, denom_variable, fte_positions, student_fte_count FROM rollup WHERE student_fte_count > 0),
needed AS (SELECT *, sum(fte_positions) OVER g / sum(student_fte_count) OVER g * student_fte_count AS needed_fte FROM rated
  WINDOW g AS (PARTITION BY fiscal_year, cluster_group, cluster_codes, denom_variable))
SELECT st_leaid, fiscal_year, cluster_group, cluster_codes, denom_variable, fte_positions, student_fte_count, needed_fte,
  CASE WHEN needed_fte <> 0 THEN fte_positions / needed_fte END AS staffed_share FROM needed
