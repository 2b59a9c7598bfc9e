"""Job groups per unit: roll-up, rates, z-scores, percentiles, colours and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.colors import add_diverging_colours
from ..functions.labels import RATIO_COLUMNS, add_ratio_columns, percentile_label, thousands_ratio_text
from ..functions.numeric import ieee_div, is_finite, sum_or_zero
from ..functions.text import paste
from ..operators.joins import lookup_join, members_of
from ..operators.reshape import spread_periods
from ..operators.rollup import variant_rollup
from ..operators.ordering import cumulative_share, group_quantiles
from ..operators.stats import clamped_percentile, group_mean_sd, zscore
from .lookups import group_remap, grouped_codes

GROUP_LOOKUP_COLUMNS = ["job_code", "cluster_group", "cluster_codes", "denom_variable"]
RATE_GROUP = ["fiscal_year", "cluster_group"]


def group_variants(lookup: DataFrame) -> dict[str, DataFrame]:
    """Original groups and merged groups of the code-to-group lookup."""
    return {
        "original": grouped_codes(lookup).select(*GROUP_LOOKUP_COLUMNS),
        "merged": group_remap(lookup).select(*GROUP_LOOKUP_COLUMNS),
    }


def distinct_students(long: DataFrame, keys: list[str]) -> DataFrame:
    return long.select(*keys, "student_fte_count").distinct()


ROLLUP_KEYS = ["st_leaid", "fiscal_year", "cluster_group", "cluster_codes", "denom_variable"]


def unit_group_totals(
    grid: DataFrame, lookup: DataFrame, long: DataFrame, measures: tuple[str, ...] = ("fte_positions", "head_ct")
) -> DataFrame:
    """Staff per unit, year and group in both variants, with enrolment and ratios (no names)."""
    keys = ROLLUP_KEYS
    rolled = variant_rollup(
        grid.select("st_leaid", "fiscal_year", "job_code", *measures),
        group_variants(lookup),
        "job_code",
        keys,
        [sum_or_zero(m).alias(m) for m in measures],
    )
    students = distinct_students(long, ["st_leaid", "fiscal_year", "denom_variable"])
    with_students = rolled.join(students, ["st_leaid", "fiscal_year", "denom_variable"], "left")
    return add_ratio_columns(with_students).withColumn(
        "combined_title", paste("cluster_codes", "cluster_group", sep=" - ")
    )


def unit_group_rollup(totals: DataFrame, latest_names: DataFrame) -> DataFrame:
    """Group totals with the unit's latest names (a unit with two names gives two rows)."""
    return totals.join(latest_names, "st_leaid", "left").select(
        *ROLLUP_KEYS,
        "fte_positions",
        "head_ct",
        "student_fte_count",
        *RATIO_COLUMNS,
        "combined_title",
        "system_name",
        "system_name_simple",
    )


def group_code_pairs(rollup: DataFrame) -> DataFrame:
    return rollup.groupBy("cluster_group", "cluster_codes").agg(F.count(F.lit(1)).alias("n"))


def cluster_dimension(rollup: DataFrame, short_names: DataFrame) -> DataFrame:
    groups = rollup.select("cluster_group", "cluster_codes", "denom_variable", "denom_grades").distinct()
    combined = groups.withColumn(
        "cluster_code_comb", F.concat(paste("cluster_group"), F.lit(" ("), paste("cluster_codes"), F.lit(")"))
    )
    return lookup_join(combined, short_names, "cluster_code_comb", "left").select(
        "cluster_group",
        "cluster_codes",
        "denom_variable",
        "denom_grades",
        "cluster_code_comb",
        "cluster_group_short",
        "index",
    )


def keyed_group_rates(totals: DataFrame) -> DataFrame:
    """Finite staff-per-1,000 rates per unit, year and group with their z-score.

    Takes the group totals with or without names.  Groups of one name with the
    same figures are one row, which keeps the first of their code lists and
    denominators, by which region and state figures are found.
    """
    figures = ["st_leaid", "fiscal_year", "cluster_group", "fte_positions", "head_ct", "student_fte_count", "staff_fte_per_1000"]
    rows = (
        totals.where(is_finite("staff_fte_per_1000"))
        .groupBy(*figures)
        .agg(F.min(F.struct("denom_variable", "cluster_codes")).alias("key"))
        .select(*figures, "key.*")
        .withColumn("student_fte_count", F.coalesce(F.col("student_fte_count"), F.lit(0.0)))
    )
    return zscore(rows, "staff_fte_per_1000", RATE_GROUP, "staff_fte_z_score")


def unit_group_rates(keyed: DataFrame) -> DataFrame:
    return keyed.drop("denom_variable", "cluster_codes")


def unit_group_colours(rates: DataFrame) -> DataFrame:
    scores = rates.select("st_leaid", "fiscal_year", "cluster_group", F.col("staff_fte_z_score").alias("z"))
    return add_diverging_colours(scores, "z")


def rate_mean_sd(rates: DataFrame) -> DataFrame:
    return group_mean_sd(
        rates,
        "staff_fte_per_1000",
        RATE_GROUP,
        "state_staff_fte_per_1000_mean",
        "state_staff_fte_per_1000_sd",
    )


def with_percentiles(rates: DataFrame, population: DataFrame | None, zero_rule: bool) -> DataFrame:
    """Rates rows of the population with percentile rank 1-99 and its label.

    ``population`` (a table with ``st_leaid``) restricts both the rows ranked
    and the rows returned; ``None`` ranks every unit.
    """
    rows = members_of(rates, population, "st_leaid") if population is not None else rates
    rate = F.col("staff_fte_per_1000")
    shared = cumulative_share(rows, "staff_fte_per_1000", RATE_GROUP, "__cdf")
    ranked = shared.withColumn("staff_fte_per_1000_pctile", clamped_percentile("__cdf")).drop("__cdf")
    if zero_rule:
        ranked = ranked.withColumn(
            "staff_fte_per_1000_pctile",
            F.when(rate == 0, F.lit(1.0)).otherwise(F.col("staff_fte_per_1000_pctile")),
        )
    return ranked.withColumn("pctile_format", percentile_label("staff_fte_per_1000_pctile", rate))


def unit_group_percentiles(
    rates: DataFrame, population: DataFrame | None, zero_rule: bool = True
) -> DataFrame:
    ranked = with_percentiles(rates, population, zero_rule)
    return ranked.join(rate_mean_sd(rates), RATE_GROUP, "left").select(
        "st_leaid",
        "fiscal_year",
        "cluster_group",
        "staff_fte_per_1000_pctile",
        "pctile_format",
        "state_staff_fte_per_1000_mean",
        "state_staff_fte_per_1000_sd",
    )


QUANTILES = [(0.10, "q10"), (0.25, "q25"), (0.50, "q50"), (0.75, "q75"), (0.90, "q90")]


def group_rate_quantiles(rates: DataFrame) -> DataFrame:
    return group_quantiles(rates, "staff_fte_per_1000", RATE_GROUP, QUANTILES).select(
        *RATE_GROUP, *[name for _, name in QUANTILES]
    )


def approx_group_rate_quantiles(rates: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile (rank error about n / accuracy)."""
    approx = F.percentile_approx("staff_fte_per_1000", [0.5, 0.9], accuracy)
    q = rates.groupBy(*RATE_GROUP).agg(F.count(F.lit(1)).alias("n"), approx.alias("q"))
    return q.select(*RATE_GROUP, "n", F.col("q")[0].alias("approx_q50"), F.col("q")[1].alias("approx_q90"))


def students_per_staff(rate) -> F.Column:
    """Students per staff member from staff per 1,000, one decimal (Infinity for no staff)."""
    return F.bround(ieee_div(F.lit(1.0), rate / 1000.0), 1)


def unit_ratio_labels(rates: DataFrame) -> DataFrame:
    ratio = students_per_staff(F.col("staff_fte_per_1000"))
    return rates.select(
        "st_leaid",
        "fiscal_year",
        "cluster_group",
        ratio.alias("lea_fte_student_staff_ratio"),
        thousands_ratio_text(ratio, "No Staff").alias("lea_ratio_format"),
    )


def group_median_ratio(ratio_labels: DataFrame) -> DataFrame:
    med = group_quantiles(ratio_labels, "lea_fte_student_staff_ratio", RATE_GROUP, [(0.5, "state_lea_median_ratio")])
    return med.withColumn(
        "state_lea_median_ratio_format", thousands_ratio_text("state_lea_median_ratio", "Inf:1")
    )


def staffing_change(rates: DataFrame, years: tuple[str, ...]) -> DataFrame:
    rows = rates.filter(F.col("fiscal_year").isin(*years))
    return spread_periods(
        rows, ["st_leaid", "cluster_group"], "fiscal_year", years, ["fte_positions", "student_fte_count"]
    )
