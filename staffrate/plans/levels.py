"""Staff at state and region level, per job code and per job group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import RATIO_COLUMNS, add_ratio_columns
from ..functions.numeric import sum_or_zero, sum_strict
from ..operators.joins import lookup_join, members_of, null_safe_join
from ..operators.rollup import variant_rollup
from .groups import distinct_students, group_variants

REGION = ["resa_name", "resa_num"]
LEVEL_MEASURES = [
    "fte_positions",
    "head_ct",
    "student_fte_count",
    "fte_student_staff_ratio",
    "staff_fte_per_1000",
]


def _coded_staff(intake: DataFrame, dictionary: DataFrame) -> DataFrame:
    return lookup_join(
        intake.select("st_leaid", "fiscal_year", "job_code", "job_title", "head_ct", "fte_positions"),
        dictionary.select("job_code", "denom_variable"),
        "job_code",
        "left",
    )


def _strict_sums() -> list:
    return [sum_strict("head_ct").alias("head_ct"), sum_strict("fte_positions").alias("fte_positions")]


UNIT_CODE_KEYS = ["st_leaid", "fiscal_year", "job_code", "job_title", "denom_variable"]


def unit_code_title_sums(staff: DataFrame, dictionary: DataFrame, home_keys: DataFrame) -> DataFrame:
    """Strict staff sums per home-state unit, year, code, reported title and denominator.

    Staff lines are summed with map-side combining before the universe filter,
    so no staff line is shuffled on its own and a very large unit reaches the
    filter as one row per year, code and title.  Strict sums compose (a NULL
    anywhere stays NULL), so region and state sums are taken from these.
    """
    per_unit = _coded_staff(staff, dictionary).groupBy(*UNIT_CODE_KEYS).agg(*_strict_sums())
    return members_of(per_unit, home_keys, "st_leaid")


def state_code_summary(per_unit: DataFrame, state_row: DataFrame) -> DataFrame:
    """Statewide staff per year, code and reported title; a NULL member poisons a sum."""
    keys = ["fiscal_year", "job_code", "job_title", "denom_variable"]
    staff = per_unit.groupBy(*keys).agg(*_strict_sums())
    joined = staff.join(state_row, ["fiscal_year", "denom_variable"], "left")
    return add_ratio_columns(joined).select(*keys, "head_ct", "fte_positions", "student_fte_count", *RATIO_COLUMNS)


def _group_summary(facts: DataFrame, lookup: DataFrame, level_keys: list[str], students: DataFrame) -> DataFrame:
    keys = ["fiscal_year", *level_keys, "cluster_group", "cluster_codes", "denom_variable"]
    rolled = variant_rollup(
        facts,
        group_variants(lookup),
        "job_code",
        keys,
        [sum_or_zero("fte_positions").alias("fte_positions"), sum_or_zero("head_ct").alias("head_ct")],
    )
    on = ["fiscal_year", "denom_variable", *level_keys]
    joined = null_safe_join(rolled, distinct_students(students, on), on, "left")
    return add_ratio_columns(joined).select(
        *keys, "fte_positions", "head_ct", "student_fte_count", *RATIO_COLUMNS
    )


def state_group_summary(state_code: DataFrame, lookup: DataFrame, state_row: DataFrame) -> DataFrame:
    facts = state_code.select("fiscal_year", "job_code", "fte_positions", "head_ct")
    return _group_summary(facts, lookup, [], state_row)


def region_code_summary(per_unit: DataFrame, region_map: DataFrame, region_strict: DataFrame) -> DataFrame:
    """Region staff per year, code and title; units without region form a NULL region.

    Built from the per-unit sums, so the join to regions sees one row per
    unit-year-code-title rather than every staff line.
    """
    regions = region_map.select("st_leaid", *REGION)
    keys = ["fiscal_year", *REGION, "job_code", "job_title", "denom_variable"]
    staff = per_unit.join(regions, "st_leaid", "inner").groupBy(*keys).agg(*_strict_sums())
    joined = null_safe_join(staff, region_strict, [*REGION, "fiscal_year", "denom_variable"], "left")
    return add_ratio_columns(joined).select(*keys, "head_ct", "fte_positions", "student_fte_count", *RATIO_COLUMNS)


def region_group_summary(region_code: DataFrame, lookup: DataFrame, region_strict: DataFrame) -> DataFrame:
    facts = region_code.select("fiscal_year", *REGION, "job_code", "fte_positions", "head_ct")
    return _group_summary(facts, lookup, REGION, region_strict)


def region_row_counts(region_group: DataFrame) -> DataFrame:
    return region_group.groupBy("resa_name").agg(F.count(F.lit(1)).alias("n"))


def level_measures(region_group: DataFrame, state_group: DataFrame, keys: tuple[str, ...] = ("cluster_group",)) -> DataFrame:
    """Region measures with the state measures of the same year and ``keys`` beside them."""
    region = region_group.select(
        "fiscal_year", "resa_name", *keys, *[F.col(m).alias(f"resa_{m}") for m in LEVEL_MEASURES]
    )
    state = state_group.select("fiscal_year", *keys, *[F.col(m).alias(f"state_{m}") for m in LEVEL_MEASURES])
    return null_safe_join(region, state, ["fiscal_year", *keys])
