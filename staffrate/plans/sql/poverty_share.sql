-- Reference result of poverty_share, stated independently in DuckDB SQL.
SELECT 'NX-' || school_dstrct_cd AS st_leaid, enroll_percent_ed FROM subgroup_enrollment WHERE detail_lvl_desc = 'District'
