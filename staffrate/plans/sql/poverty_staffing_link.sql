-- Correlation and slope of latest-year staffing rates over the share of disadvantaged students.
WITH rollup AS ({unit_group_rollup}),
poverty AS ({poverty_share}),
rated AS (SELECT DISTINCT st_leaid, cluster_group, cluster_codes, denom_variable, fte_positions, student_fte_count, staff_fte_per_1000 AS rate
  FROM rollup WHERE student_fte_count > 0 AND fiscal_year = '2022'),
pairs AS (SELECT r.*, p.enroll_percent_ed AS share FROM rated r JOIN poverty p USING (st_leaid) WHERE p.enroll_percent_ed IS NOT NULL)
SELECT cluster_group, cluster_codes, denom_variable, count(*) AS pair_count,
  CASE WHEN min(rate) <> max(rate) AND min(share) <> max(share) THEN corr(rate, share) END AS correlation,
  CASE WHEN min(rate) <> max(rate) AND min(share) <> max(share) THEN regr_slope(rate, share) END AS slope
FROM pairs GROUP BY cluster_group, cluster_codes, denom_variable
