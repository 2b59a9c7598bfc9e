"""Unit x year x job-code grid and the unit-level detail and fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import RATIO_COLUMNS, add_ratio_columns
from ..operators.checks import assert_uniform
from ..operators.joins import lookup_join
from ..operators.reshape import explode_cells, grid_cells

GRID_KEYS = ["fiscal_year", "st_leaid", "job_code"]


GRID_PAIRS = ["fiscal_year", "st_leaid"]
GRID_MEASURES = ["fte_positions", "head_ct"]


def staff_cells(staff: DataFrame, home_keys: DataFrame) -> tuple[DataFrame, F.Column]:
    """Per home-state unit-year, the FTE and head-count sums of each job code, and the code vocabulary."""
    return grid_cells(staff, GRID_PAIRS, "job_code", GRID_MEASURES, population=(home_keys, "st_leaid"))


def staff_code_grid(cells: DataFrame, codes: F.Column) -> DataFrame:
    """FTE and head count per observed unit-year and every job code (0 when absent)."""
    return explode_cells(cells, codes, "job_code", GRID_MEASURES).select(*GRID_KEYS, *GRID_MEASURES)


def grid_completeness(grid: DataFrame) -> DataFrame:
    return grid.groupBy("st_leaid", "fiscal_year").agg(F.count(F.lit(1)).alias("n"))


def checked_grid_completeness(grid: DataFrame) -> DataFrame:
    """Grid rows per unit-year; the job fails if unit-years hold different counts."""
    return assert_uniform(grid_completeness(grid), "n", "grid incomplete: unit-years differ in job-code count")


def unit_code_detail(
    cells: DataFrame,
    codes: F.Column,
    latest_names: DataFrame,
    region_map: DataFrame,
    dictionary: DataFrame,
    long: DataFrame,
    location: DataFrame,
) -> DataFrame:
    """Grid joined to names, region, code dictionary, matching enrolment and location.

    Unit attributes and the enrolment entries of the unit's year are joined to
    the unit-year cell maps; the grid is exploded from those rows afterwards,
    the code dictionary is broadcast, and each row picks the enrolment entries
    of its denominator.  The completed grid is never shuffled.
    """
    names = latest_names.select("st_leaid", "system_name", "system_name_simple")
    # At most denominators x sheet files in a unit's year.
    entries = long.groupBy(*GRID_PAIRS).agg(
        F.collect_list(F.struct("denom_variable", "student_fte_count")).alias("__enrolment")
    )
    per_unit_year = (
        cells.join(names, "st_leaid", "left")
        .join(region_map, "st_leaid", "left")
        .join(location, "st_leaid", "left")
        .join(entries, GRID_PAIRS, "left")
    )
    grid = lookup_join(explode_cells(per_unit_year, codes, "job_code", GRID_MEASURES), dictionary, "job_code", "left")
    matching = F.filter("__enrolment", lambda e: e["denom_variable"] == F.col("denom_variable"))
    students = grid.select("*", F.explode_outer(matching).alias("__match")).withColumn(
        "student_fte_count", F.col("__match")["student_fte_count"]
    )
    return add_ratio_columns(students).select(
        "fiscal_year",
        "st_leaid",
        "job_code",
        "fte_positions",
        "head_ct",
        "system_name",
        "system_name_simple",
        "nmcnty",
        "lea_type_text",
        "resa_num",
        "resa_name",
        "title",
        "code_title_comb",
        "denom_variable",
        "student_fte_count",
        *RATIO_COLUMNS,
        "geoid",
        "locale",
        "lat",
        "lon",
    )


def staff_fact(detail: DataFrame) -> DataFrame:
    students = F.col("student_fte_count")
    return detail.select(
        "fiscal_year",
        "st_leaid",
        "job_code",
        "fte_positions",
        "head_ct",
        "geoid",
        "denom_variable",
        "denom_grades",
        F.when(students.isNull() | F.isnan(students), F.lit(0.0)).otherwise(students).alias("student_fte_count"),
    ).distinct()


def latest_year(df: DataFrame, year: str) -> DataFrame:
    return df.filter(F.col("fiscal_year") == year)


def staff_attributes(name_years: DataFrame, latest_names: DataFrame, wide: DataFrame, universe: DataFrame) -> DataFrame:
    """Names, enrolment and attributes of every home-state unit and year that reports staff, from small inputs only."""
    unit_years = name_years.select("st_leaid", "fiscal_year").distinct()
    counts = wide.select("st_leaid", "fiscal_year", "student_count_pk_12", "student_count_kk_05")
    units = universe.select("st_leaid", "leaid", "lea_type_text", "nmcnty")
    return (
        unit_years.join(latest_names, "st_leaid", "left")
        .join(counts, ["st_leaid", "fiscal_year"], "left")
        .join(units, "st_leaid", "left")
    )


def enriched_staff_detail(staff: DataFrame, attributes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Raw staff rows of home-state units with latest names, code dictionary,
    unit enrolment and unit attributes.

    ``attributes`` are stored, so that Spark knows their size: small ones are
    broadcast and no staff row is shuffled; otherwise the rows take part in one
    join by unit and year, which spreads a large unit over its years.  The join
    is inner, so it also keeps only units of the home-state universe.
    """
    rows = staff.select("st_leaid", "fiscal_year", "job_code", "job_title", "head_ct", "fte_positions")
    joined = lookup_join(rows, dictionary, "job_code", "left").join(attributes, ["st_leaid", "fiscal_year"], "inner")
    return joined.select(
        "st_leaid",
        "fiscal_year",
        "job_code",
        "job_title",
        "head_ct",
        "fte_positions",
        "system_name",
        "system_name_simple",
        "title",
        "code_title_comb",
        "denom_variable",
        "student_count_pk_12",
        "student_count_kk_05",
        "leaid",
        "lea_type_text",
        "nmcnty",
    )
