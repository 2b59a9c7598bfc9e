"""Dashboard fact with unit, region and state figures of the same units, and what is read off it.

Every unit, year, group, code list and denominator has one row, so that sums
over the fact are right.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import exact_sum, ieee_div, is_finite
from ..operators.joins import null_safe_join
from ..operators.ordering import group_quantiles

GROUP = ["cluster_group", "cluster_codes", "denom_variable"]
REGION = ["resa_num", "resa_name"]
COUNTS = ["fte_positions", "student_fte_count"]


def per_1000(staff: Column, students: Column) -> Column:
    return ieee_div(staff * 1000.0, students)


def unit_group_fact(totals: DataFrame, region_map: DataFrame) -> DataFrame:
    """Finite staffing rates of units beside those of their region and the state.

    ``totals`` are group totals without names, so that a unit with two names has
    one row.  Where a unit was counted twice for the same key, the row with
    more staff stays.  Units without a region form one.  Region and state sums
    come from one aggregation with a grouping set for each.
    """
    keys = ["st_leaid", "fiscal_year", *GROUP]
    measures = ["fte_positions", "head_ct", "student_fte_count", "staff_fte_per_1000"]
    rated = totals.where(is_finite("staff_fte_per_1000"))
    rows = rated.groupBy(*keys).agg(F.max(F.struct(*measures)).alias("m")).select(*keys, "m.*")
    located = rows.join(region_map.select("st_leaid", *REGION).distinct(), "st_leaid", "left")

    of_level = ["fiscal_year", *GROUP]
    sums = located.groupingSets([[*of_level, *REGION], of_level], *of_level, *REGION).agg(
        F.grouping("resa_num").alias("whole_state"), *[exact_sum(c).alias(c) for c in COUNTS]
    )
    for level, whole_state, on in (("resa", 0, [*of_level, *REGION]), ("state", 1, of_level)):
        named = sums.where(F.col("whole_state") == whole_state).select(*on, *[F.col(c).alias(f"{level}_{c}") for c in COUNTS])
        # One row per year and group, for regions times their fixed number.
        located = null_safe_join(located, F.broadcast(named), on).withColumn(
            f"{level}_staff_fte_per_1000", per_1000(F.col(f"{level}_fte_positions"), F.col(f"{level}_student_fte_count"))
        )
    levels = [f"{level}_{c}" for level in ("resa", "state") for c in (*COUNTS, "staff_fte_per_1000")]
    return located.select(*keys, *measures, *REGION, *levels)


def figure_break_check(fact: DataFrame, latest_year: str) -> DataFrame:
    """How far each latest rate departs from the unit's own earlier ones, next to what is typical of its group.

    ``deviation`` is 1 for a unit that changed as most others did.  A faulty or
    incomplete report stands out by a value far above or below it.
    """
    keys = ["st_leaid", *GROUP]
    rate, latest = F.col("staff_fte_per_1000"), F.col("fiscal_year") == latest_year
    rates = fact.groupBy(*keys).agg(
        F.max(F.when(latest, rate)).alias("latest_rate"),
        F.median(F.when(F.col("fiscal_year") < latest_year, rate)).alias("usual_rate"),  # of a few years
    )
    both = rates.where("latest_rate is not null and usual_rate is not null")
    # The group as one text, as its parts may be missing.
    changed = both.withColumns(
        {
            "change": F.when(F.col("usual_rate") != 0, F.try_divide("latest_rate", "usual_rate")),
            "group": F.to_json(F.struct(*GROUP)),
        }
    )
    typical = group_quantiles(changed, "change", ["group"], [(0.5, "typical_change")])
    deviation = F.when(F.col("typical_change") != 0, F.try_divide("change", "typical_change"))
    return changed.join(typical, "group", "left").select(
        *keys, "latest_rate", "usual_rate", "change", "typical_change", deviation.alias("deviation")
    )


def region_rate_drivers(fact: DataFrame, first: str, last: str) -> DataFrame:
    """Change of each region's staffing rates between two years, split into its two causes.

    ``staffing_effect`` comes from units that staff differently,
    ``enrolment_effect`` from students who moved between units; together they
    are the change of the rate over the units that have both years.
    """
    years, keys = (first, last), [*REGION, *GROUP]
    of_year = lambda c, y: F.when(F.col("fiscal_year") == y, F.col(c))
    units = fact.where(F.col("fiscal_year").isin(*years) & (F.col("student_fte_count") > 0)).groupBy("st_leaid", *keys).agg(
        *[F.max(of_year(c, y)).alias(f"{c}_{y}") for c in COUNTS for y in years]
    )
    has_both = F.col(f"student_fte_count_{first}").isNotNull() & F.col(f"student_fte_count_{last}").isNotNull()
    units = units.withColumn("has_both", has_both)
    sums = units.groupBy(*keys).agg(
        *[exact_sum(f"{c}_{y}").alias(f"all_{c}_{y}") for c in COUNTS for y in years],
        *[exact_sum(F.when(F.col("has_both"), F.col(f"{c}_{y}"))).alias(f"same_{c}_{y}") for c in COUNTS for y in years],
    )
    rate = lambda units, y: per_1000(F.col(f"{units}fte_positions_{y}"), F.col(f"{units}student_fte_count_{y}"))
    # One row per region and group, both of fixed number.
    shared = null_safe_join(units.where("has_both"), F.broadcast(sums), keys, "inner")
    share = lambda y: ieee_div(F.col(f"student_fte_count_{y}"), F.col(f"same_student_fte_count_{y}"))
    effects = shared.groupBy(*keys).agg(
        F.sum((rate("", last) - rate("", first)) * (share(first) + share(last)) / 2.0).alias("staffing_effect"),
        F.sum((share(last) - share(first)) * (rate("", first) + rate("", last)) / 2.0).alias("enrolment_effect"),
    )
    return null_safe_join(effects, sums, keys, "inner").select(
        *keys,
        *[rate("all_", y).alias(f"rate_{y}") for y in years],
        *[rate("same_", y).alias(f"same_units_rate_{y}") for y in years],
        "staffing_effect",
        "enrolment_effect",
    )
