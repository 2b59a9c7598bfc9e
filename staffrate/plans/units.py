"""Units (school systems): staff intake, unit universe, regions and unit attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import exact_sum, ieee_div, sum_or_zero
from ..functions.text import contains_any, remove_all, unit_key
from ..operators.joins import lookup_join, members_of, not_members_of
from ..operators.stats import latest_rows
from .settings import NAME_PREFIXES, TITLE_ONE_CLASSES, Settings

STAFF_COLUMNS = [
    "fiscal_year",
    "system_id",
    "system_name",
    "job_code",
    "job_title",
    "head_ct",
    "fte_positions",
    "source_file",
    "extracted_at",
]


def exports_by_age(staff: DataFrame) -> list[str]:
    """Source files of the exports held in one table, the one extracted last at the end.

    The list has one entry for each file that was ever loaded.
    """
    found = staff.groupBy("source_file").agg(F.max("extracted_at").alias("at")).orderBy("at", "source_file")
    return [r.source_file for r in found.collect()]


def staff_exports(staff: DataFrame) -> list[DataFrame]:
    """The exports held in one table, each by its source file, in the order of :func:`exports_by_age`."""
    return [staff.filter(F.col("source_file").eqNullSafe(F.lit(name))) for name in exports_by_age(staff)]


def combined_staff(staff: DataFrame, s: Settings) -> DataFrame:
    """All exports as one table keyed by unit."""
    return staff.select(unit_key(s.unit_prefix, "system_id").alias("st_leaid"), *STAFF_COLUMNS)


def condensed_staff(staff: DataFrame, *more_keys: str) -> DataFrame:
    """Staff lines summed per unit, year, reported name, code and title, and ``more_keys``.

    Lines without a measure are summed apart from those with it, so that the
    result can stand for the lines in any sum, whether missing values are
    ignored there or make the sum missing, and in any list of names.
    """
    keys = ["st_leaid", "fiscal_year", "system_name", "job_code", "job_title", *more_keys]
    missing = [F.col(m).isNull().alias(f"no_{m}") for m in ("fte_positions", "head_ct")]
    sums = staff.groupBy(*keys, *missing).agg(*[exact_sum(m).alias(m) for m in ("fte_positions", "head_ct")])
    return sums.select(*keys, "fte_positions", "head_ct")


def home_universe_keys(districts: DataFrame, s: Settings) -> DataFrame:
    return districts.filter(F.col("mstate") == s.state_code).select("st_leaid")


def staff_intake(staff: DataFrame, districts: DataFrame, s: Settings) -> DataFrame:
    """Staff rows of units in the home-state universe (repeats kept, never multiplied)."""
    return members_of(combined_staff(staff, s), home_universe_keys(districts, s), "st_leaid")


def staff_dropped(staff: DataFrame, districts: DataFrame, s: Settings) -> DataFrame:
    """Staff rows whose unit is not in the home-state universe."""
    return not_members_of(combined_staff(staff, s), home_universe_keys(districts, s), "st_leaid")


def staff_out_of_universe(staff: DataFrame, districts: DataFrame, s: Settings) -> DataFrame:
    return (
        staff_dropped(staff, districts, s)
        .groupBy("fiscal_year", "st_leaid")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            sum_or_zero("fte_positions").alias("fte"),
            sum_or_zero("head_ct").alias("heads"),
        )
    )


def late_corrections(staff: DataFrame, districts: DataFrame, s: Settings) -> DataFrame:
    """Lines the later export re-sends for years the earlier export already covers.

    Per home-state unit, year and job code that the later export touches in
    such a year: the earlier export's sums and line count beside the re-sent
    lines' sums, count and latest extraction time.  Both exports enter the
    combined staff table, so these lines add to the earlier figures rather
    than replacing them.  One pass with conditional sums, combined map-side;
    the year list (one row per fiscal year) is broadcast.
    """
    keyed = combined_staff(staff, s)
    src = F.col("source_file")
    first_years = keyed.filter(src == s.first_export).select("fiscal_year").distinct()
    lines = keyed.join(F.broadcast(first_years), "fiscal_year", "left_semi")
    early, late = src == s.first_export, src == s.second_export
    sums = lines.groupBy("fiscal_year", "st_leaid", "job_code").agg(
        sum_or_zero(F.when(early, F.col("fte_positions"))).alias("first_fte"),
        sum_or_zero(F.when(early, F.col("head_ct"))).alias("first_heads"),
        F.count(F.when(early, 1)).alias("first_rows"),
        sum_or_zero(F.when(late, F.col("fte_positions"))).alias("correction_fte"),
        sum_or_zero(F.when(late, F.col("head_ct"))).alias("correction_heads"),
        F.count(F.when(late, 1)).alias("correction_rows"),
        F.max(F.when(late, F.col("extracted_at"))).alias("latest_correction_at"),
    )
    corrected = members_of(sums.filter(F.col("correction_rows") > 0), home_universe_keys(districts, s), "st_leaid")
    return corrected.select("fiscal_year", "st_leaid", *sums.columns[2:])


def unit_universe(spark: SparkSession, districts: DataFrame, s: Settings) -> DataFrame:
    """Home-state units plus one all-null unit keyed ``extra_unit``, exact repeats removed."""
    home = districts.filter(F.col("mstate") == s.state_code)
    extra = spark.range(1).select(
        *[
            (F.lit(s.extra_unit) if f.name == "st_leaid" else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in districts.schema.fields
        ]
    )
    return home.unionByName(extra).distinct()


def unit_region_map(universe: DataFrame, county_regions: DataFrame) -> DataFrame:
    """County, unit type and region of every universe unit (NULL region when unmatched)."""
    units = universe.select("st_leaid", "nmcnty", "lea_type_text")
    return lookup_join(units, county_regions, "nmcnty", "left").select(
        "st_leaid", "nmcnty", "lea_type_text", "resa_num", "resa_name"
    )


def regular_units(region_map: DataFrame, s: Settings) -> DataFrame:
    return region_map.filter(contains_any("lea_type_text", [s.regular_marker]))


def unit_type_short(type_text) -> F.Column:
    t = F.col(type_text) if isinstance(type_text, str) else type_text
    return (
        F.when(contains_any(t, ["charter"]), F.lit("Charter"))
        .when(contains_any(t, ["Regular"]), F.lit("Regular LEA"))
        .when(contains_any(t, ["State agency"]), F.lit("State Agency"))
        .otherwise(t)
    )


def unit_type_labels(universe: DataFrame) -> DataFrame:
    return universe.select("st_leaid", unit_type_short("lea_type_text").alias("lea_type_short"))


def unit_year_names(staff: DataFrame, districts: DataFrame, s: Settings) -> DataFrame:
    """Distinct (unit, year, reported name) of the home-state staff rows.

    The staff rows are reduced to distinct triples with map-side combining
    before the universe filter, so the filter runs on the small reduced set
    and the staff rows themselves are never shuffled for it.
    """
    reduced = staff.select("st_leaid", "fiscal_year", "system_name").distinct()
    return members_of(reduced, home_universe_keys(districts, s), "st_leaid")


def latest_unit_names(name_years: DataFrame) -> DataFrame:
    """Names reported in each unit's latest year (two spellings give two rows)."""
    names = latest_rows(name_years, "st_leaid", "fiscal_year", ["system_name"])
    return names.withColumn("system_name_simple", remove_all("system_name", NAME_PREFIXES))


def unit_attributes(
    name_years: DataFrame, latest_names: DataFrame, region_map: DataFrame, location: DataFrame
) -> DataFrame:
    """Names, region and location of every unit that reports staff."""
    units = name_years.select("st_leaid").distinct()
    named = units.join(latest_names, "st_leaid", "left").join(region_map, "st_leaid", "left")
    return named.join(location, "st_leaid", "left")


def unit_location(universe: DataFrame) -> DataFrame:
    return universe.select("st_leaid", F.col("leaid").alias("geoid"), "locale", "lat", "lon")


def poverty_share(subgroups: DataFrame, s: Settings) -> DataFrame:
    """Share of economically disadvantaged students from the district-level rows."""
    return subgroups.filter(F.col("detail_lvl_desc") == "District").select(
        unit_key(s.unit_prefix, "school_dstrct_cd").alias("st_leaid"), "enroll_percent_ed"
    )


def title_one_counts(schools: DataFrame, s: Settings) -> DataFrame:
    """Schools per unit key and Title I class (keys with no classified school are absent)."""
    status = F.col("titlei_status_text")
    cls = None
    for fragment, name in TITLE_ONE_CLASSES:
        t = contains_any(status, [fragment])
        cls = F.when(t, F.lit(name)) if cls is None else cls.when(t, F.lit(name))
    classified = (
        schools.filter(F.col("st_schid").contains(s.state_code))
        .select(F.substring("st_schid", 1, 6).alias("st_leaid"), cls.alias("cls"))
        .filter(F.col("cls").isNotNull())
    )
    counts = [F.count(F.when(F.col("cls") == name, 1)).alias(name) for _, name in TITLE_ONE_CLASSES]
    return classified.groupBy("st_leaid").agg(*counts)


def title_one_schools(schools: DataFrame, districts: DataFrame, s: Settings) -> DataFrame:
    units = districts.filter(F.col("mstate") == s.state_code).select(
        "st_leaid", "nmcbsa", "nmcsa", "operational_schools"
    )
    joined = units.join(title_one_counts(schools, s), "st_leaid", "left")
    total = F.col("not_t1") + F.col("t1_schoolwide") + F.col("t1_tgt_assist")
    return joined.select(
        "st_leaid",
        "nmcbsa",
        "nmcsa",
        "operational_schools",
        "not_t1",
        "t1_schoolwide",
        "t1_tgt_assist",
        (F.lit(1.0) - ieee_div(F.col("not_t1"), total)).alias("pct_title_i_schools"),
        (F.col("t1_schoolwide") + F.col("t1_tgt_assist")).alias("num_title_i_schools"),
    )
