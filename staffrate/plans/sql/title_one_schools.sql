-- Reference result of title_one_schools, stated independently in DuckDB SQL.
SELECT d.st_leaid, d.nmcbsa, d.nmcsa, d.operational_schools, c.not_t1, c.t1_schoolwide, c.t1_tgt_assist,
   1 - c.not_t1 / (c.not_t1 + c.t1_schoolwide + c.t1_tgt_assist) AS pct_title_i_schools, c.t1_schoolwide + c.t1_tgt_assist AS num_title_i_schools
  FROM districts d LEFT JOIN (SELECT st_leaid, count(*) FILTER (WHERE cls = 'n') AS not_t1, count(*) FILTER (WHERE cls = 's') AS t1_schoolwide, count(*) FILTER (WHERE cls = 't') AS t1_tgt_assist
    FROM (SELECT substr(st_schid, 1, 6) AS st_leaid, CASE WHEN contains(titlei_status_text, 'Not a') THEN 'n' WHEN contains(titlei_status_text, 'schoolwide') THEN 's' WHEN contains(titlei_status_text, 'targeted') THEN 't' END AS cls
      FROM school_directory WHERE contains(st_schid, 'NX')) WHERE cls IS NOT NULL GROUP BY st_leaid) c ON d.st_leaid = c.st_leaid
  WHERE d.mstate = 'NX'
