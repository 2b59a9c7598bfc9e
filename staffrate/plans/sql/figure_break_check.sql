WITH fact AS ({unit_group_fact}), rates AS (
  SELECT st_leaid, cluster_group, cluster_codes, denom_variable, max(staff_fte_per_1000) FILTER (fiscal_year = '2022') AS latest_rate,
    median(staff_fte_per_1000) FILTER (fiscal_year < '2022') AS usual_rate
  FROM fact GROUP BY ALL
), changed AS (
  SELECT *, CASE WHEN usual_rate <> 0 THEN latest_rate / usual_rate END AS change FROM rates WHERE latest_rate IS NOT NULL AND usual_rate IS NOT NULL
), typical AS (
  SELECT *, median(change) OVER (PARTITION BY cluster_group, cluster_codes, denom_variable) AS typical_change FROM changed
)
SELECT st_leaid, cluster_group, cluster_codes, denom_variable, latest_rate, usual_rate, change, typical_change, CASE WHEN typical_change <> 0 THEN change / typical_change END AS deviation FROM typical
