"""Staffing ratios and their display labels, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .numeric import INF, col, ieee_div, is_missing, null_double, whole_text
from .text import na_text

NO_STAFF_TEXT = "No Staff with Job Code"
DENOM_PREFIX = "STUDENT_COUNT_"


def student_staff_ratio(students, fte) -> Column:
    """Students per staff FTE; NULL when FTE is 0 or either side is NULL."""
    fte = col(fte).cast("double")
    return F.when(fte == 0, null_double()).otherwise(ieee_div(students, fte))


def ratio_label(ratio) -> Column:
    """``'17:1`` style label of a ratio rounded half-to-even; no-staff text when missing."""
    r = col(ratio)
    return F.when(is_missing(r), F.lit(NO_STAFF_TEXT)).otherwise(
        F.concat(F.lit("'"), whole_text(r), F.lit(":1"))
    )


def grade_band_label(denom) -> Column:
    """``STUDENT_COUNT_KK_05`` -> ``Grades KK-05``; NULL -> ``Grades NA``."""
    band = F.regexp_replace(F.regexp_replace(col(denom), DENOM_PREFIX, ""), "_", "-")
    return F.concat(F.lit("Grades "), na_text(band))


def rate_text(rate) -> Column:
    """Rate rounded half-to-even: 1 decimal when above 1, else 2.

    NULL prints ``NA``, NaN ``NaN`` and Infinity ``Inf``.
    """
    r = col(rate)
    return (
        F.when(r.isNull(), F.lit("NA"))
        .when(F.isnan(r), F.lit("NaN"))
        .when(r == F.lit(INF), F.lit("Inf"))
        .when(r == F.lit(-INF), F.lit("-Inf"))
        .when(r > 1, F.format_string("%.1f", F.bround(r, 1)))
        .otherwise(F.format_string("%.2f", F.bround(r, 2)))
    )


def rate_label(rate, grades) -> Column:
    return F.concat(rate_text(rate), F.lit(" staff per 1,000 students in grades "), col(grades))


def add_ratio_columns(
    df: DataFrame,
    fte: str = "fte_positions",
    students: str = "student_fte_count",
    denom: str = "denom_variable",
) -> DataFrame:
    """Append the five ratio columns used by every staffing table.

    fte_student_staff_ratio, fte_ratio_label, denom_grades, staff_fte_per_1000
    (IEEE: x/0 = Infinity, 0/0 = NaN) and staff_fte_per_1000_label.
    """
    ratio = student_staff_ratio(students, fte)
    grades = grade_band_label(denom)
    rate = ieee_div(col(fte) * F.lit(1000.0), students)
    return df.withColumns(
        {
            "fte_student_staff_ratio": ratio,
            "fte_ratio_label": ratio_label(ratio),
            "denom_grades": grades,
            "staff_fte_per_1000": rate,
            "staff_fte_per_1000_label": rate_label(rate, grades),
        }
    )


RATIO_COLUMNS = [
    "fte_student_staff_ratio",
    "fte_ratio_label",
    "denom_grades",
    "staff_fte_per_1000",
    "staff_fte_per_1000_label",
]


def thousands_ratio_text(value, infinity_text: str = "Inf:1") -> Column:
    """Half-even whole number with ``,`` separators + ``:1``; Infinity gives ``infinity_text``."""
    v = col(value)
    return (
        F.when(v == F.lit(INF), F.lit(infinity_text))
        .when(v.isNull(), F.lit("NA:1"))
        .when(F.isnan(v), F.lit("NaN:1"))
        .when(v == F.lit(-INF), F.lit("-Inf:1"))
        .otherwise(F.concat(F.format_number(F.bround(v, 0), 0), F.lit(":1")))
    )


def ordinal_suffix(n) -> Column:
    """English ordinal suffix: 1st, 2nd, 3rd, 4th, 11th-19th, 21st ..."""
    n = col(n).cast("long")
    last = F.pmod(n, F.lit(10))
    return (
        F.when((n >= 10) & (n <= 19), F.lit("th"))
        .when(last == 1, F.lit("st"))
        .when(last == 2, F.lit("nd"))
        .when(last == 3, F.lit("rd"))
        .otherwise(F.lit("th"))
    )


def percentile_label(pctile, rate) -> Column:
    """``(42nd pctile)``; empty text when the unit has no staff (rate 0)."""
    p = col(pctile)
    label = F.concat(F.lit("("), p.cast("long").cast("string"), ordinal_suffix(p), F.lit(" pctile)"))
    return F.when(col(rate) == 0, F.lit("")).otherwise(label)
