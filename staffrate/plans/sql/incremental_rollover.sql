WITH newest AS (
  SELECT source_file FROM main.staff_positions ORDER BY extracted_at DESC, source_file DESC LIMIT 1
), whole AS (
  SELECT DISTINCT st_leaid, fiscal_year, cluster_group, cluster_codes, denom_variable, fte_positions, head_ct, student_fte_count, staff_fte_per_1000 FROM ({unit_group_rollup})
), stored AS (
  WITH staff_positions AS (SELECT * FROM main.staff_positions WHERE source_file NOT IN (FROM newest))
  SELECT DISTINCT st_leaid, fiscal_year, cluster_group, cluster_codes, denom_variable, fte_positions FROM ({unit_group_rollup})
), added AS (
  WITH staff_positions AS (SELECT * FROM main.staff_positions WHERE source_file IN (FROM newest))
  SELECT DISTINCT st_leaid, fiscal_year, cluster_group, cluster_codes, denom_variable, fte_positions FROM ({unit_group_rollup})
)
SELECT w.*, coalesce(s.fte_positions, 0) AS stored_fte, coalesce(a.fte_positions, 0) AS added_fte
FROM whole w
LEFT JOIN stored s ON w.st_leaid = s.st_leaid AND w.fiscal_year = s.fiscal_year AND w.cluster_group = s.cluster_group AND w.cluster_codes IS NOT DISTINCT FROM s.cluster_codes AND w.denom_variable IS NOT DISTINCT FROM s.denom_variable
LEFT JOIN added a ON w.st_leaid = a.st_leaid AND w.fiscal_year = a.fiscal_year AND w.cluster_group = a.cluster_group AND w.cluster_codes IS NOT DISTINCT FROM a.cluster_codes AND w.denom_variable IS NOT DISTINCT FROM a.denom_variable
