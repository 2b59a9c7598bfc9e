"""Region and state summaries built from unit-level tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import RATIO_COLUMNS, add_ratio_columns, ratio_label, student_staff_ratio
from ..functions.numeric import nan_to_null, sum_or_zero
from ..functions.text import paste
from ..operators.ordering import group_quantiles
from ..operators.stats import zscore
from ..session import cut_lineage

REGION_KEYS = ["fiscal_year", "resa_num", "resa_name"]


def region_code_distribution(detail: DataFrame, region_totals: DataFrame) -> DataFrame:
    """Per region, year and code: staff sums, unit-rate distribution, region ratio, z across regions.

    The unit rates are stored once and read twice: for sums and means, and for
    medians by running positions, so that no task holds all rates of a group.
    """
    keys = ["fiscal_year", "resa_name", "resa_num", "job_code", "title", "denom_variable"]
    # Keys in one struct are equal when the same fields are NULL, as in a grouping.
    rows = cut_lineage(
        detail.filter(F.col("resa_name").isNotNull()).select(
            F.struct(*keys).alias("__group"), "fte_positions", "head_ct", nan_to_null("staff_fte_per_1000").alias("__rate")
        )
    )
    sums = rows.groupBy("__group").agg(
        sum_or_zero("fte_positions").alias("fte_positions"),
        sum_or_zero("head_ct").alias("head_ct"),
        F.avg("__rate").alias("mean_lea_staff_fte_per_1000"),
        F.stddev_samp("__rate").alias("sd_lea_staff_fte_per_1000"),
        F.count(F.lit(1)).alias("lea_count"),
    )
    medians = group_quantiles(rows.select("__group", "__rate"), "__rate", ["__group"], [(0.5, "median_lea_staff_fte_per_1000")])
    summary = sums.join(medians, "__group", "left").select("__group.*", "*").drop("__group")
    joined = summary.join(region_totals, ["fiscal_year", "denom_variable", "resa_num", "resa_name"], "left")
    ratios = add_ratio_columns(joined).withColumn("__rate", nan_to_null("staff_fte_per_1000"))
    scored = zscore(ratios, "__rate", ["fiscal_year", "job_code"], "z_staff_fte_per_1000")
    return scored.select(
        *keys,
        "fte_positions",
        "head_ct",
        "mean_lea_staff_fte_per_1000",
        "median_lea_staff_fte_per_1000",
        "sd_lea_staff_fte_per_1000",
        "lea_count",
        "student_fte_count",
        "fte_student_staff_ratio",
        "staff_fte_per_1000",
        "z_staff_fte_per_1000",
    )


def region_group_unit_counts(rollup: DataFrame, region_map: DataFrame) -> DataFrame:
    keys = ["fiscal_year", "resa_name", "resa_num", "cluster_group", "cluster_codes", "denom_variable"]
    rows = rollup.join(region_map.select("st_leaid", "resa_num", "resa_name"), "st_leaid", "left")
    return (
        rows.filter(F.col("resa_name").isNotNull())
        .groupBy(*keys)
        .agg(
            sum_or_zero("fte_positions").alias("fte_positions"),
            sum_or_zero("head_ct").alias("head_ct"),
            F.count(F.lit(1)).alias("lea_count"),
        )
    )


def region_group_ratios(unit_counts: DataFrame, region_totals: DataFrame) -> DataFrame:
    keys = ["resa_num", "resa_name", "fiscal_year", "cluster_group", "denom_variable"]
    staff = (
        unit_counts.filter(F.col("cluster_group") != "")
        .groupBy(*keys)
        .agg(sum_or_zero("fte_positions").alias("fte_positions"))
    )
    joined = staff.join(region_totals, ["fiscal_year", "denom_variable", "resa_num", "resa_name"], "left")
    return (
        add_ratio_columns(joined)
        .withColumn("cluster_year_title", paste("cluster_group", F.lit(" Staff-Student Ratio in "), "fiscal_year"))
        .select(*keys, "fte_positions", "student_fte_count", *RATIO_COLUMNS, "cluster_year_title")
    )


def state_group_stats_from_regions(unit_counts: DataFrame, state_from_regions: DataFrame) -> DataFrame:
    keys = ["fiscal_year", "cluster_group", "denom_variable"]
    staff = unit_counts.groupBy(*keys).agg(
        sum_or_zero("fte_positions").alias("state_fte_positions"),
        sum_or_zero("head_ct").alias("state_head_ct"),
    )
    joined = staff.join(state_from_regions, ["fiscal_year", "denom_variable"], "left")
    ratio = student_staff_ratio("state_student_fte_count", "state_fte_positions")
    return (
        joined.withColumn("state_fte_student_staff_ratio", ratio)
        .withColumn("state_fte_ratio_label", ratio_label("state_fte_student_staff_ratio"))
        .select(
            *keys,
            "state_fte_positions",
            "state_head_ct",
            "state_student_fte_count",
            "state_fte_student_staff_ratio",
            "state_fte_ratio_label",
        )
    )


def region_group_ratios_with_state(ratios: DataFrame, state_stats: DataFrame) -> DataFrame:
    keys = ["resa_num", "resa_name", "fiscal_year", "cluster_group", "denom_variable"]
    joined = ratios.join(state_stats, ["fiscal_year", "cluster_group", "denom_variable"], "left")
    return joined.select(
        *keys,
        "fte_positions",
        "student_fte_count",
        "fte_student_staff_ratio",
        "staff_fte_per_1000",
        "cluster_year_title",
        "state_fte_positions",
        "state_head_ct",
        "state_student_fte_count",
        "state_fte_student_staff_ratio",
        "state_fte_ratio_label",
    )
