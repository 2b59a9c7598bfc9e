"""Enrolment of the coming year, and the staff that keeps today's staffing rates."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import exact_sum
from ..sources.enrolment import BANDS, GRADES
from .groups import ROLLUP_KEYS
from .settings import Settings

#: Grades that each denominator counts.
GRADES_OF = {"STUDENT_COUNT_PK_12": GRADES} | {
    name.upper(): GRADES[GRADES.index(first) : GRADES.index(last) + 1] for name, first, last in BANDS
}


def unit_growth(wide: DataFrame, latest_year: str, s: Settings) -> DataFrame:
    """(st_leaid, growth): expected change of a unit's students by denominator, as a factor.

    A grade's students move up with the state's progression from the grade
    below; the two lowest grades stay as they are, and a grade that a unit does
    not teach stays empty.  Grades without a count or an expectation are left out.
    """
    before = str(int(latest_year) - 1)
    count = lambda grade, year: F.max(F.when(F.col("fiscal_year") == year, F.col(grade))).alias(f"{grade}_{year}")
    counts = wide.where(F.col("st_leaid").isNotNull() & F.col("fiscal_year").isin(latest_year, before)).groupBy("st_leaid").agg(
        *[count(g, y) for g in GRADES for y in (latest_year, before)]
    )
    moves = list(zip(GRADES[1:], GRADES[2:]))  # from the second grade on
    both = lambda low, high: F.col(f"{low}_{before}").isNotNull() & F.col(f"{high}_{latest_year}").isNotNull()
    sums = counts.where(F.col("st_leaid") != s.state_unit).agg(
        *[exact_sum(F.when(both(a, b), F.col(f"{b}_{latest_year}"))).alias(f"{b}_up") for a, b in moves],
        *[exact_sum(F.when(both(a, b), F.col(f"{a}_{before}"))).alias(f"{b}_from") for a, b in moves],
    )
    ratio = lambda grade: F.when(F.col(f"{grade}_from") != 0, F.try_divide(f"{grade}_up", f"{grade}_from"))
    progression = sums.select(F.create_map(*[x for _, b in moves for x in (F.lit(b), ratio(b))])).scalar()

    now = {g: F.col(f"{g}_{latest_year}") for g in GRADES}
    expected = {g: now[g] for g in GRADES[:2]}
    for low, high in moves:
        expected[high] = F.when(now[high] == 0, F.lit(0.0)).otherwise(now[low] * F.col("progression")[high])

    def growth(grades: list[str]) -> Column:
        known = {g: now[g].isNotNull() & F.col("expected")[g].isNotNull() for g in grades}
        total = lambda of: reduce(add, [F.when(known[g], of(g)).otherwise(0.0) for g in grades])
        return F.when(total(now.get) != 0, F.try_divide(total(lambda g: F.col("expected")[g]), total(now.get)))

    projected = counts.withColumn("progression", progression).withColumn(
        "expected", F.struct(*[expected[g].alias(g) for g in GRADES])
    )
    of_band = [x for name, grades in GRADES_OF.items() for x in (F.lit(name), growth(grades))]
    return projected.select("st_leaid", F.create_map(*of_band).alias("growth"))


def staffing_outlook(totals: DataFrame, wide: DataFrame, latest_year: str, s: Settings) -> DataFrame:
    """Students and staff of each unit and job group next year, if staffing rates stay as they are."""
    keys = [k for k in ROLLUP_KEYS if k != "fiscal_year"]
    rows = totals.where((F.col("fiscal_year") == latest_year) & (F.col("student_fte_count") > 0))
    rows = rows.select(*keys, "fte_positions", "head_ct", "student_fte_count", "staff_fte_per_1000").distinct()
    grown = rows.join(unit_growth(wide, latest_year, s), "st_leaid", "left")
    growth = F.col("growth")[F.col("denom_variable")]
    return grown.select(
        *keys,
        "fte_positions",
        "student_fte_count",
        growth.alias("growth"),
        (F.col("student_fte_count") * growth).alias("projected_students"),
        (F.col("fte_positions") * growth).alias("projected_fte"),
    )
