"""Dashboard star schema: clustered fact, state rows, location dimension, indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.colors import add_diverging_colours
from ..functions.labels import percentile_label, thousands_ratio_text
from ..functions.text import remove_all
from ..operators.joins import null_safe_join
from ..operators.ordering import cumulative_share, group_quantiles, running_totals
from ..operators.stats import clamped_percentile
from .groups import RATE_GROUP, students_per_staff
from .settings import Settings
from .units import unit_type_short

# Columns blanked on the statewide template rows (unit-level values that do not
# apply to the state as a whole).
TEMPLATE_BLANKED = [
    "fte_positions",
    "head_ct",
    "student_fte_count",
    "staff_fte_per_1000",
    "staff_fte_z_score",
    "staff_fte_per_1000_pctile",
    "pctile_format",
    "state_staff_fte_per_1000_mean",
    "state_staff_fte_per_1000_sd",
    "nmcnty",
    "resa_num",
    "resa_name",
    "color_fwd",
    "color_rev",
]

LEVEL_COPIED = ["fte_positions", "head_ct", "student_fte_count", "fte_student_staff_ratio", "staff_fte_per_1000"]


def flag_population(rates: DataFrame, population: DataFrame | None) -> DataFrame:
    """Add ``in_population``: whether the row's unit belongs to the ranked population."""
    if population is None:
        return rates.withColumn("in_population", F.lit(True))
    members = population.select("st_leaid").distinct().withColumn("in_population", F.lit(True))
    return rates.join(members, "st_leaid", "left").withColumn(
        "in_population", F.coalesce(F.col("in_population"), F.lit(False))
    )


def ranked_rates(rates: DataFrame, population: DataFrame | None, zero_rule: bool) -> DataFrame:
    """Every rates row with a percentile among population members (NULL for the others).

    Shares are taken per (year, group, membership), so members are ranked
    only among members and each row keeps its identity (no self-join).
    """
    flagged = cumulative_share(
        flag_population(rates, population), "staff_fte_per_1000", [*RATE_GROUP, "in_population"], "__cdf"
    )
    rate = F.col("staff_fte_per_1000")
    pct = clamped_percentile("__cdf")
    if zero_rule:
        pct = F.when(rate == 0, F.lit(1.0)).otherwise(pct)
    pct = F.when(F.col("in_population"), pct)
    return (
        flagged.withColumn("staff_fte_per_1000_pctile", pct)
        .withColumn(
            "pctile_format", F.when(F.col("in_population"), percentile_label("staff_fte_per_1000_pctile", rate))
        )
        .drop("__cdf")
    )


def group_statistics(rates: DataFrame) -> DataFrame:
    """Per year and group: mean and sd of the rate, and the median unit ratio.

    One row per (year, group): its size is bounded by years x groups of the
    fixed code-to-group lookup, so it is broadcast to the unit rows.
    """
    moments = rates.groupBy(*RATE_GROUP).agg(
        F.avg("staff_fte_per_1000").alias("state_staff_fte_per_1000_mean"),
        F.stddev_samp("staff_fte_per_1000").alias("state_staff_fte_per_1000_sd"),
    )
    ratios = rates.select(*RATE_GROUP, students_per_staff(F.col("staff_fte_per_1000")).alias("__ratio"))
    median = group_quantiles(ratios, "__ratio", RATE_GROUP, [(0.5, "state_lea_median_ratio")])
    return moments.join(median, RATE_GROUP, "inner")


def clustered_fact_units(
    rates: DataFrame,
    population: DataFrame | None,
    region_map: DataFrame,
    level: DataFrame,
    s: Settings,
) -> DataFrame:
    """Unit rows of the clustered fact: unit, region and state measures side by side.

    ``level`` has one row per year, region, group, code list and denominator,
    so that each unit row stays one and all its figures share a denominator.
    """
    ranked = ranked_rates(rates, population, s.zero_staff_first_percentile)
    with_stats = ranked.join(F.broadcast(group_statistics(rates)), RATE_GROUP, "left")
    coloured = add_diverging_colours(with_stats, "staff_fte_z_score")
    located = coloured.join(region_map, "st_leaid", "left")
    levels = null_safe_join(located, level, ["fiscal_year", "resa_name", "cluster_group", "cluster_codes", "denom_variable"])
    lea_ratio = students_per_staff(F.col("staff_fte_per_1000"))
    labelled = (
        levels.withColumn("lea_fte_student_staff_ratio", lea_ratio)
        .withColumn("lea_ratio_format", thousands_ratio_text("lea_fte_student_staff_ratio", "No Staff"))
        .withColumn("resa_ratio_format", thousands_ratio_text("resa_fte_student_staff_ratio"))
        .withColumn("state_ratio_format", thousands_ratio_text("state_fte_student_staff_ratio"))
    )
    return (
        labelled.withColumn(
            "state_lea_median_ratio_format", thousands_ratio_text("state_lea_median_ratio", "Inf:1")
        )
        .withColumn("lea_type_short", unit_type_short("lea_type_text"))
        .withColumn("row_kind", F.lit("unit"))
        .select(*CLUSTERED_FACT_COLUMNS)
    )


CLUSTERED_FACT_COLUMNS = [
    "row_kind",
    "st_leaid",
    "fiscal_year",
    "cluster_group",
    "cluster_codes",
    "denom_variable",
    "fte_positions",
    "head_ct",
    "student_fte_count",
    "staff_fte_per_1000",
    "staff_fte_z_score",
    "staff_fte_per_1000_pctile",
    "pctile_format",
    "state_staff_fte_per_1000_mean",
    "state_staff_fte_per_1000_sd",
    "nmcnty",
    "resa_num",
    "resa_name",
    "color_fwd",
    "color_rev",
    *[f"resa_{m}" for m in LEVEL_COPIED],
    *[f"state_{m}" for m in LEVEL_COPIED],
    "lea_fte_student_staff_ratio",
    "lea_ratio_format",
    "resa_ratio_format",
    "state_ratio_format",
    "state_lea_median_ratio",
    "state_lea_median_ratio_format",
    "lea_type_short",
]


def state_template_rows(units: DataFrame, s: Settings) -> DataFrame:
    """Statewide rows copied from one template unit's rows in the template year.

    Region measures are replaced by the state measures, ratio texts by the
    state median, and unit-only values are blanked; groups the template unit
    lacks get no state row.
    """
    rows = units.filter((F.col("fiscal_year") == s.template_year) & (F.col("st_leaid") == s.template_unit))
    overrides = {
        "row_kind": F.lit("state"),
        "st_leaid": F.lit(s.overall_unit),
        **{f"resa_{m}": F.col(f"state_{m}") for m in LEVEL_COPIED},
        "lea_ratio_format": F.col("state_lea_median_ratio_format"),
        "resa_ratio_format": F.col("state_lea_median_ratio_format"),
    }
    types = dict(units.dtypes)
    blank = {c: F.lit(None).cast(types[c]) for c in TEMPLATE_BLANKED}
    return rows.withColumns(overrides).withColumns(blank).withColumn("resa_name", F.lit(s.overall_region_name))


def clustered_fact(units: DataFrame, s: Settings) -> DataFrame:
    return state_template_rows(units, s).unionByName(units)


def _kind_rank() -> F.Column:
    return F.when(F.col("row_kind") == "state", F.lit(0)).otherwise(F.lit(1))


def with_display_indexes(fact: DataFrame) -> DataFrame:
    """Add ``row_index``, ``lea_index`` and ``resa_index`` in display order.

    Order is state rows first, then unit id, then group.  Regions and units
    are numbered in order of their first row.  Units are numbered and given
    their row offset (rows of all units before them) by a distributed running
    total over one row per unit; rows are then numbered within their unit.
    No window spans all units or the whole fact table.
    """
    units = fact.groupBy("st_leaid", "resa_name").agg(
        F.min(_kind_rank()).alias("kind"), F.count(F.lit(1)).alias("rows")
    )
    units = running_totals(
        units,
        [],
        ["kind", "st_leaid", F.col("resa_name").asc_nulls_last()],
        weight="rows",
        position="lea_index",
        before="row_offset",
    )
    # One row per region: bounded by the fixed county-to-region lookup, so a
    # single ordered window over it is small.
    regions = units.groupBy("resa_name").agg(F.min("lea_index").alias("first_unit"))
    regions = regions.withColumn("resa_index", F.row_number().over(Window.orderBy("first_unit"))).drop(
        "first_unit"
    )
    in_unit = Window.partitionBy("st_leaid", "resa_name").orderBy(
        "cluster_group", "staff_fte_per_1000", "fte_positions", "head_ct", "student_fte_count"
    )
    idx = units.select("st_leaid", "resa_name", "lea_index", "row_offset")
    indexed = null_safe_join(fact, idx, ["st_leaid", "resa_name"], "left")
    indexed = null_safe_join(indexed, regions, ["resa_name"], "left")
    return indexed.withColumn(
        "row_index", F.coalesce(F.col("row_offset"), F.lit(0)) + F.row_number().over(in_unit)
    ).drop("row_offset")


def display_indexes(fact_latest: DataFrame) -> DataFrame:
    return with_display_indexes(fact_latest).select(
        "row_kind", "st_leaid", "resa_name", "cluster_group", "row_index", "lea_index", "resa_index"
    )


def latest_year_clustered_fact(
    fact: DataFrame,
    change: DataFrame,
    poverty: DataFrame,
    title_one: DataFrame,
    s: Settings,
) -> DataFrame:
    """Latest-year slice with display indexes, change, poverty and Title I columns."""
    latest = fact.filter(F.col("fiscal_year") == s.latest_year)
    sliced = with_display_indexes(latest).select(
        "row_kind",
        "st_leaid",
        "cluster_group",
        "fte_positions",
        "head_ct",
        "student_fte_count",
        "staff_fte_per_1000",
        "staff_fte_per_1000_pctile",
        "pctile_format",
        "resa_fte_positions",
        "resa_student_fte_count",
        "resa_staff_fte_per_1000",
        "state_fte_positions",
        "state_staff_fte_per_1000",
        "lea_ratio_format",
        "resa_ratio_format",
        "state_ratio_format",
        "state_lea_median_ratio_format",
        "row_index",
        "lea_index",
        "resa_index",
    )
    return (
        sliced.join(change, ["st_leaid", "cluster_group"], "left")
        .join(poverty.distinct(), "st_leaid", "left")
        .join(title_one.distinct(), "st_leaid", "left")
    )


LOCATION_COLUMNS = [
    "st_leaid",
    "geoid",
    "system_name",
    "system_name_simple",
    "nmcnty",
    "lea_type_text",
    "resa_num",
    "resa_name",
    "locale",
    "lat",
    "lon",
]


def location_dimension(attributes: DataFrame, s: Settings) -> DataFrame:
    """One overall row, one row per region, then every unit."""
    units = attributes.select(*LOCATION_COLUMNS).distinct()
    first = units.groupBy("resa_name").agg(
        F.min(F.struct("st_leaid", "geoid", "lea_type_text", "resa_num")).alias("u")
    )
    # One row per region (bounded by the fixed county-to-region lookup).
    numbered = first.withColumn("k", F.row_number().over(Window.orderBy(F.col("resa_name").asc_nulls_last())))
    regions = numbered.select(
        F.lit(1).alias("kind"),
        "k",
        F.concat(F.lit(s.unit_prefix + "0"), F.col("k").cast("string")).alias("st_leaid"),
        (F.col("u.geoid") + s.region_geoid_shift).alias("geoid"),
        F.lit("(All LEAs)").alias("system_name"),
        F.lit("(All LEAs)").alias("system_name_simple"),
        F.lit("(All Counties)").alias("nmcnty"),
        F.col("u.lea_type_text").alias("lea_type_text"),
        F.col("u.resa_num").alias("resa_num"),
        "resa_name",
        F.lit(None).cast("string").alias("locale"),
        F.lit(None).cast("double").alias("lat"),
        F.lit(None).cast("double").alias("lon"),
    )
    overall = regions.filter(F.col("k") == 1).withColumns(
        {
            "kind": F.lit(0),
            "geoid": F.lit(s.overall_geoid).cast("long"),
            "st_leaid": F.lit(s.overall_unit),
            "resa_num": F.lit(None).cast("int"),
            "resa_name": F.lit(s.overall_region_name),
        }
    )
    unit_rows = units.select(F.lit(2).alias("kind"), F.lit(0).alias("k"), *LOCATION_COLUMNS)
    out = overall.unionByName(regions).unionByName(unit_rows)
    return out.withColumn("resa_name_short", remove_all("resa_name", [" RESA"]))


def location_dimension_ordered(dim: DataFrame) -> DataFrame:
    return dim.orderBy("kind", "k", "st_leaid").drop("kind", "k")


def dashboard_key_check(tables: dict[str, DataFrame], links: list[tuple[str, str, str]]) -> DataFrame:
    """Fact keys that match no dimension row, or several, with both row counts.

    ``links`` names fact table, dimension table and key column.  The figures of
    an unmatched key would drop out of the dashboard, those of a key with
    several dimension rows would be repeated.  Each fact table is counted once
    for all of its keys.
    """
    found = None
    for fact in dict.fromkeys(f for f, _, _ in links):
        keys = list(dict.fromkeys(k for f, _, k in links if f == fact))
        counts = tables[fact].groupingSets([[k] for k in keys], *keys).agg(
            F.count(F.lit(1)).alias("fact_rows"), *[F.grouping(k).alias(f"__not_{k}") for k in keys]
        )
        for _, dimension, key in [link for link in links if link[0] == fact]:
            of_key = counts.filter(F.col(f"__not_{key}") == 0).select(F.col(key).alias("key_value"), "fact_rows")
            held = tables[dimension].groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("dimension_rows"))
            rows = of_key.join(held, "key_value", "left").select(
                F.lit(fact).alias("fact_table"),
                F.lit(dimension).alias("dimension_table"),
                F.lit(key).alias("key_column"),
                "key_value",
                "fact_rows",
                F.coalesce("dimension_rows", F.lit(0).cast("long")).alias("dimension_rows"),
            )
            found = rows if found is None else found.unionByName(rows)
    return found.filter(F.col("dimension_rows") != 1)


def region_label_check(
    rates: DataFrame, region_map: DataFrame, level: DataFrame, medians: DataFrame, s: Settings
) -> DataFrame:
    """Ratio labels shown per region and group, with the number of units and of labels.

    All inputs hold the latest year.  More than one label for a region and
    group means that its units would show different region figures.
    """
    label = thousands_ratio_text("resa_fte_student_staff_ratio")
    units = rates.select("st_leaid", "cluster_group").join(region_map.select("st_leaid", "resa_name"), "st_leaid", "left")
    labels = level.select("resa_name", "cluster_group", label.alias("resa_ratio_format")).distinct()
    shown = null_safe_join(units, labels, ["resa_name", "cluster_group"], "left").withColumn(
        "resa_ratio_format", F.coalesce("resa_ratio_format", F.lit("NA:1"))
    )
    by_region = shown.groupBy("resa_name", "cluster_group", "resa_ratio_format").agg(
        F.countDistinct("st_leaid").alias("unit_count")
    )
    template = rates.filter(F.col("st_leaid") == s.template_unit).select("cluster_group").distinct()
    state = template.join(medians.select("cluster_group", "state_lea_median_ratio_format"), "cluster_group").select(
        F.lit(s.overall_region_name).alias("resa_name"),
        "cluster_group",
        F.col("state_lea_median_ratio_format").alias("resa_ratio_format"),
        F.lit(1).cast("long").alias("unit_count"),
    )
    rows = by_region.unionByName(state.distinct())
    counts = rows.groupBy("resa_name", "cluster_group").agg(F.count(F.lit(1)).alias("label_count"))
    return null_safe_join(rows, counts, ["resa_name", "cluster_group"], "left")
