-- Reported state enrolment beside the sums over units and regions.
WITH counts AS ({enrolment_long}),
regions AS ({state_enrolment_from_regions}),
sums AS (SELECT fiscal_year, denom_variable,
  sum(student_fte_count) FILTER (st_leaid IS NOT DISTINCT FROM 'NX-999') AS state_reported,
  sum(student_fte_count) FILTER (st_leaid IS DISTINCT FROM 'NX-999') AS unit_sum,
  count(*) FILTER (st_leaid IS DISTINCT FROM 'NX-999' AND student_fte_count IS NULL) AS missing_counts
  FROM counts GROUP BY ALL)
SELECT s.fiscal_year, s.denom_variable, state_reported, unit_sum, r.state_student_fte_count AS region_sum, missing_counts,
  state_reported - unit_sum AS unit_gap, state_reported - r.state_student_fte_count AS region_gap
FROM sums s LEFT JOIN regions r ON r.fiscal_year IS NOT DISTINCT FROM s.fiscal_year AND r.denom_variable = s.denom_variable
