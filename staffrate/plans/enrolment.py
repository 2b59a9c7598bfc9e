"""Student counts (denominators) at unit, region and state level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import exact_sum, sum_or_zero, sum_strict
from ..operators.joins import null_safe_join
from .settings import Settings


def state_enrolment_row(long: DataFrame, s: Settings) -> DataFrame:
    """Statewide counts as reported on the state row."""
    return long.filter(F.col("st_leaid") == s.state_unit).select(
        "fiscal_year", "denom_variable", "student_fte_count"
    )


def region_enrolment_totals(long: DataFrame, region_map: DataFrame) -> DataFrame:
    """Counts per region ignoring missing values; units without region left out."""
    regions = region_map.select("st_leaid", "resa_num", "resa_name")
    return (
        long.join(regions, "st_leaid", "left")
        .filter(F.col("resa_name").isNotNull())
        .groupBy("fiscal_year", "resa_num", "resa_name", "denom_variable")
        .agg(sum_or_zero("student_fte_count").alias("student_fte_count"))
    )


def region_enrolment_strict(long: DataFrame, region_map: DataFrame) -> DataFrame:
    """Counts per region where a missing count poisons the sum; no-region units form one group."""
    regions = region_map.select("st_leaid", "resa_num", "resa_name")
    return (
        long.join(regions, "st_leaid", "inner")
        .groupBy("fiscal_year", "resa_name", "resa_num", "denom_variable")
        .agg(sum_strict("student_fte_count").alias("student_fte_count"))
    )


def state_enrolment_from_regions(region_totals: DataFrame) -> DataFrame:
    return region_totals.groupBy("fiscal_year", "denom_variable").agg(
        exact_sum("student_fte_count").alias("state_student_fte_count")
    )


def enrolment_reconciliation(long: DataFrame, from_regions: DataFrame, s: Settings) -> DataFrame:
    """Reported state enrolment beside the sums over units and over regions.

    Gaps show where ratios rest on incomplete counts: units without a usable
    count, and units that belong to no region.  A side without any count is
    NULL, and so is its gap.
    """
    count = F.col("student_fte_count")
    of_state = F.col("st_leaid").eqNullSafe(F.lit(s.state_unit))
    keys = ["fiscal_year", "denom_variable"]
    sums = long.groupBy(*keys).agg(
        exact_sum(F.when(of_state, count)).alias("state_reported"),
        exact_sum(F.when(~of_state, count)).alias("unit_sum"),
        F.count(F.when(~of_state & count.isNull(), 1)).alias("missing_counts"),
    )
    regions = from_regions.select(*keys, F.col("state_student_fte_count").alias("region_sum"))
    return null_safe_join(sums, regions, keys).select(
        *keys,
        "state_reported",
        "unit_sum",
        "region_sum",
        "missing_counts",
        (F.col("state_reported") - F.col("unit_sum")).alias("unit_gap"),
        (F.col("state_reported") - F.col("region_sum")).alias("region_gap"),
    )


def unit_years_without_enrolment(staff_lines: DataFrame, home_keys: DataFrame, wide: DataFrame) -> DataFrame:
    """Unit-years that report staff but have no usable PK-12 enrolment.

    These are the unit-years whose staffing ratios come out missing, infinite
    or as "no staff": no enrolment row at all, only missing totals, or a total
    of zero.  Staff lines (missing measures ignored) are summed per unit-year
    with map-side combining before the home-state filter; enrolment is also
    reduced to one row per unit-year before the two meet.
    """
    summed = staff_lines.groupBy("st_leaid", "fiscal_year").agg(
        sum_or_zero("fte_positions").alias("fte_positions"),
        sum_or_zero("head_ct").alias("head_ct"),
    )
    staff = summed.join(home_keys.select("st_leaid"), "st_leaid", "left_semi")
    enrolment = wide.groupBy("st_leaid", "fiscal_year").agg(
        F.count(F.lit(1)).alias("enrolment_rows"),
        exact_sum("student_count_pk_12").alias("student_count_pk_12"),
    )
    joined = staff.join(enrolment, ["st_leaid", "fiscal_year"], "left").withColumn(
        "enrolment_rows", F.coalesce(F.col("enrolment_rows"), F.lit(0).cast("long"))
    )
    total = F.col("student_count_pk_12")
    return joined.filter(total.isNull() | (total == 0)).select(
        "st_leaid", "fiscal_year", "fte_positions", "head_ct", "enrolment_rows", "student_count_pk_12"
    )
