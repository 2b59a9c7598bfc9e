WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY st_leaid, fiscal_year, cluster_group, cluster_codes, denom_variable
    ORDER BY fte_positions DESC NULLS LAST, head_ct DESC NULLS LAST, student_fte_count DESC NULLS LAST) AS place
  FROM ({unit_group_rollup}) r WHERE isfinite(staff_fte_per_1000)
), unit_rows AS (
  SELECT r.*, m.resa_num, m.resa_name FROM ranked r LEFT JOIN (SELECT DISTINCT st_leaid, resa_num, resa_name FROM ({unit_region_map})) m USING (st_leaid) WHERE place = 1
), summed AS (
  SELECT *, sum(fte_positions) OVER resa AS resa_staff, sum(student_fte_count) OVER resa AS resa_students, sum(fte_positions) OVER whole AS state_staff, sum(student_fte_count) OVER whole AS state_students
  FROM unit_rows WINDOW resa AS (PARTITION BY resa_num, resa_name, fiscal_year, cluster_group, cluster_codes, denom_variable), whole AS (PARTITION BY fiscal_year, cluster_group, cluster_codes, denom_variable)
)
SELECT st_leaid, fiscal_year, cluster_group, cluster_codes, denom_variable, fte_positions, head_ct, student_fte_count, staff_fte_per_1000, resa_num, resa_name,
  resa_staff AS resa_fte_positions, resa_students AS resa_student_fte_count, resa_staff * 1000 / resa_students AS resa_staff_fte_per_1000,
  state_staff AS state_fte_positions, state_students AS state_student_fte_count, state_staff * 1000 / state_students AS state_staff_fte_per_1000
FROM summed
