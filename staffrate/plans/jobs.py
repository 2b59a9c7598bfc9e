"""Jobs: each takes a Spark session and the folder holding the input tables.

Every job returns a DataFrame.  Jobs that read an intermediate several times
store it when they are called; all else runs when the result is read.
``settings`` takes the parameters that change from year to year, and ``tables``
any input tables to use in place of the folder's, by name.  With the stored
``totals`` of all staff exports, tables of staff sums are built from these: a
table of one year then reads that year's partitions only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import unit_key
from ..operators.joins import members_of
from ..session import run_folder
from ..sources.sinks import write_parquet
from ..sources.store import read_store, read_totals, replace_years
from ..streaming import staff_totals as stream
from .model import StaffingModel
from .refresh import export_shares, refresh_dashboard, roll_over, store_export_totals
from .settings import Settings
from .units import exports_by_age, home_universe_keys, staff_exports


def table_job(name: str, what: str) -> Callable[..., DataFrame]:
    """The job that returns the model's table ``name``."""

    def job(
        spark: SparkSession,
        data_dir: str,
        settings: Settings | None = None,
        tables: dict[str, DataFrame] | None = None,
        totals: DataFrame | None = None,
    ) -> DataFrame:
        return getattr(StaffingModel(spark, data_dir, settings, tables, totals), name)

    job.__name__ = job.__qualname__ = name
    job.__doc__ = what
    return job


staff_intake = table_job("staff_intake", "Both staff exports as one table, restricted to home-state units.")
staff_header_check = table_job("staff_header_check", "Column names of the two staff exports compared position by position.")
staff_out_of_universe = table_job("staff_out_of_universe", "Staff rows dropped because their unit is outside the home-state universe, per unit-year.")
staff_late_corrections = table_job("staff_late_corrections", "Staff lines re-sent by the later export for years the earlier export covers, per unit, year and code.")
enrolment_wide = table_job("enrolment_wide", "Repaired enrolment sheets: one typed row per unit-year with grade bands.")
enrolment_long = table_job("enrolment_long", "Enrolment as one row per unit, year and denominator.")
unit_universe = table_job("unit_universe", "Home-state unit universe plus the extra all-null unit, without exact repeats.")
unit_region_map = table_job("unit_region_map", "County, unit type and region of every universe unit.")
regular_units = table_job("regular_units", "Regular public school systems (the percentile population).")
code_dictionary = table_job("code_dictionary", "Cleaned job-code dictionary.")
code_title_variants = table_job("code_title_variants", "Reported job titles per job code with line and unit counts, beside the dictionary title.")
region_label_check = table_job("region_label_check", "Ratio labels shown per region and group in the latest year, to find regions with more than one.")
code_group_lookup = table_job("code_group_lookup", "Cleaned code-to-group lookup.")
latest_unit_names = table_job("latest_unit_names", "Unit names as reported in each unit's latest staff year.")
staff_code_grid = table_job("staff_code_grid", "Staff per unit, year and job code with zeros for absent codes.")
grid_completeness_check = table_job("grid_completeness_check", "Grid rows per unit-year; fails when unit-years differ.")
enriched_staff_detail = table_job("enriched_staff_detail", "Staff rows joined to names, dictionary, enrolment and unit attributes.")
unit_code_detail = table_job("unit_code_detail", "Unit-level detail with region, dictionary, enrolment, ratios and location.")
staff_fact = table_job("staff_fact", "Dashboard fact table per unit, year and code.")
staff_fact_latest_year = table_job("staff_fact_latest_year", "Fact table of the latest fiscal year.")
location_dimension = table_job("location_dimension", "Location dimension: overall row, region rows, units.")
job_code_dimension = table_job("job_code_dimension", "Job-code dimension with code-and-title label.")
unit_type_labels = table_job("unit_type_labels", "Short unit-type label per universe unit.")
group_remap = table_job("group_remap", "Merged variant of the code-to-group lookup.")
unit_group_rollup = table_job("unit_group_rollup", "Staff per unit, year and group in original and merged variants.")
group_code_pairs_check = table_job("group_code_pairs_check", "Unit-group rows per group name and code list.")
cluster_dimension = table_job("cluster_dimension", "Group dimension with display label, short name and order.")
unit_group_rates = table_job("unit_group_rates", "Staff per 1,000 students per unit-year-group with z-score.")
unit_group_colors = table_job("unit_group_colors", "Diverging display colours of unit-group z-scores.")
group_mean_sd = table_job("group_mean_sd", "Mean and sample sd of unit rates per year and group.")
unit_group_percentiles = table_job("unit_group_percentiles", "Percentile rank of regular units within year and group.")
unit_group_percentiles_all_units = table_job("unit_group_percentiles_all_units", "Percentile rank of all units, without the zero-staff rule.")
group_rate_quantiles = table_job("group_rate_quantiles", "Exact rate quantiles per year and group.")
approx_group_rate_quantiles = table_job("approx_group_rate_quantiles", "Approximate median and 90th percentile of rates per year and group.")
unit_ratio_labels = table_job("unit_ratio_labels", "Students per staff member per unit-year-group with display text.")
group_median_ratio = table_job("group_median_ratio", "Median unit students-per-staff ratio per year and group.")
staffing_change = table_job("staffing_change", "Staff and students per unit and group in the change years side by side.")
state_enrolment_row = table_job("state_enrolment_row", "Statewide enrolment from the reported state row.")
region_enrolment_totals = table_job("region_enrolment_totals", "Region enrolment ignoring missing counts and units without region.")
region_enrolment_strict = table_job("region_enrolment_strict", "Region enrolment where missing counts poison the sum.")
state_enrolment_from_regions = table_job("state_enrolment_from_regions", "Statewide enrolment as the sum of region totals.")
state_code_summary = table_job("state_code_summary", "Statewide staff per year, code and title with ratios.")
state_group_summary = table_job("state_group_summary", "Statewide staff per year and group with ratios.")
region_code_summary = table_job("region_code_summary", "Region staff per year, code and title with ratios.")
region_group_summary = table_job("region_group_summary", "Region staff per year and group with ratios.")
region_row_count_check = table_job("region_row_count_check", "Region-level group rows per region.")
level_measures = table_job("level_measures", "Region group measures beside the state measures.")
region_code_distribution = table_job("region_code_distribution", "Per region, year and code: sums, unit-rate distribution, ratio and z-score.")
region_group_unit_counts = table_job("region_group_unit_counts", "Per region, year and group variant: summed staff and unit row count.")
region_group_ratios = table_job("region_group_ratios", "Region-by-group summary with ratios and chart title.")
state_group_stats_from_regions = table_job("state_group_stats_from_regions", "Statewide group staff summed from region sums, with ratio label.")
region_group_ratios_with_state = table_job("region_group_ratios_with_state", "Region-by-group summary with the statewide figures beside it.")
clustered_fact = table_job("clustered_fact", "Dashboard clustered fact with unit, region and state measures plus state rows.")
state_template_rows = table_job("state_template_rows", "Statewide rows of the clustered fact.")
display_indexes = table_job("display_indexes", "Display indexes of the latest-year clustered fact.")
latest_year_clustered_fact = table_job("latest_year_clustered_fact", "Latest-year clustered fact with indexes, change, poverty and Title I.")
unit_years_without_enrolment = table_job("unit_years_without_enrolment", "Unit-years with staff but no usable PK-12 enrolment (their ratios cannot be formed).")
enrolment_reconciliation = table_job("enrolment_reconciliation", "Reported state enrolment beside the sums over units and regions.")
staffing_need = table_job("staffing_need", "Staff each unit would need to match the state's overall rate, beside the staff it has.")
staffing_outlook = table_job("staffing_outlook", "Students and staff of the coming year, from how grades move up and at today's staffing rates.")
peer_staffing = table_job("peer_staffing", "Staffing rates of regular units beside those of the ten units closest in enrolment.")
poverty_staffing_link = table_job("poverty_staffing_link", "How staffing rates move with the share of economically disadvantaged students, per job group.")
unit_group_fact = table_job("unit_group_fact", "Unit, region and state figures with one row per unit, year, group, code list and denominator.")
figure_break_check = table_job("figure_break_check", "Latest staffing rates beside each unit's own earlier ones, to find faulty or incomplete reports.")
region_rate_drivers = table_job("region_rate_drivers", "Change of region rates split into units staffing differently and students moving between units.")
dashboard_key_check = table_job("dashboard_key_check", "Fact keys that match no dimension row or several.")
poverty_share = table_job("poverty_share", "Share of economically disadvantaged students per unit.")
title_one_schools = table_job("title_one_schools", "Schools by Title I status per unit with share and number.")


def staff_year_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each staff export in turn into a year-partitioned store; read the store back.

    Each load replaces only the fiscal years its export holds, so a year comes
    from the last export that carried it.
    """
    model = StaffingModel(spark, data_dir)
    store = run_folder(spark, "staff_by_year")
    home = home_universe_keys(model.t.districts, model.s)
    for export in staff_exports(model.t.staff_positions):
        # Whole exports are stored: a year that holds only foreign units replaces the earlier lines, too.
        replace_years(export.withColumn("st_leaid", unit_key(model.s.unit_prefix, "system_id")), store)
    return members_of(read_store(spark, store), home, "st_leaid")


def staff_stream_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running staff totals per unit, year and code over the staff files read as a stream."""
    model = StaffingModel(spark, data_dir)
    run = run_folder(spark, "staff_stream_totals")
    source = stream.staff_table_stream(spark, data_dir)
    totals = stream.running_totals(source, model.t.districts, model.s)
    stream.run_until_caught_up(totals, f"{run}/totals", f"{run}/checkpoint")
    return stream.current_totals(spark, f"{run}/totals")


def staffing_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole analysis and write every dashboard table; lists what was written."""
    return refresh_dashboard(spark, data_dir, run_folder(spark, "dashboard"))


def incremental_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the newest staff export to the stored totals of all others and write the dashboard tables from them.

    Returns every group figure with the staff that was stored before and that the newest export added.
    """
    model = StaffingModel(spark, data_dir)
    run = run_folder(spark, "rollover")
    staff, totals = model.t.staff_positions, f"{run}/totals"
    *earlier, newest = exports_by_age(staff) or [None]
    if earlier:
        store_export_totals(staff.filter(F.col("source_file") != newest), totals, model.s)
    # The update reads its export several times: the lines are picked out of the staff table once.
    export = write_parquet(staff.filter(F.col("source_file") == newest), f"{run}/export")
    roll_over(spark, data_dir, f"{run}/dashboard", totals, spark.read.schema(staff.schema).parquet(export), stored=True)
    return export_shares(model, read_totals(spark, totals), newest)
