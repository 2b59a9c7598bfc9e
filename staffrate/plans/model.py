"""The staffing-ratio analysis as one object of lazily built DataFrames.

Each property is one named table of the analysis, built from the input
tables and the properties it depends on.  Nothing runs until a result is
written or collected; shared intermediates are built once per model, so
Spark plans them once and reuses exchanges within a query.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.checks import compare_headers
from ..session import cut_lineage, run_folder
from ..sources import enrolment as enrol_src
from ..sources.sinks import write_parquet
from ..sources.tables import SCHEMAS, Tables
from . import comparisons, dashboard, enrolment, grid, groups, levels, lookups, outlook, summaries, unit_fact, units
from .settings import Settings


class StaffingModel:
    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings | None = None,
        tables: dict[str, DataFrame] | None = None,
        totals: DataFrame | None = None,
    ):
        """``totals`` of all staff exports, as stored, stand for the staff lines in every table of sums."""
        self.spark = spark
        self.s = settings or Settings()
        self.t = Tables(spark, data_dir, tables or {})
        if totals is not None:
            self.condensed_staff = totals

    # ---- units and staff intake -------------------------------------------------
    @cached_property
    def staff_header_check(self) -> DataFrame:
        declared, found = SCHEMAS["staff_positions"].names, self.t.columns_of("staff_positions")
        return compare_headers(self.spark, declared, found)

    @cached_property
    def staff_intake(self) -> DataFrame:
        return units.staff_intake(self.t.staff_positions, self.t.districts, self.s)

    @cached_property
    def staff_dropped(self) -> DataFrame:
        return units.staff_dropped(self.t.staff_positions, self.t.districts, self.s)

    @cached_property
    def staff_out_of_universe(self) -> DataFrame:
        return units.staff_out_of_universe(self.t.staff_positions, self.t.districts, self.s)

    @cached_property
    def staff_late_corrections(self) -> DataFrame:
        return units.late_corrections(self.t.staff_positions, self.t.districts, self.s)

    @cached_property
    def unit_universe(self) -> DataFrame:
        return units.unit_universe(self.spark, self.t.districts, self.s)

    @cached_property
    def unit_region_map(self) -> DataFrame:
        return units.unit_region_map(self.unit_universe, self.t.county_regions)

    @cached_property
    def regular_units(self) -> DataFrame:
        return units.regular_units(self.unit_region_map, self.s)

    @cached_property
    def unit_type_labels(self) -> DataFrame:
        return units.unit_type_labels(self.unit_universe)

    @cached_property
    def staff_keyed(self) -> DataFrame:
        return units.combined_staff(self.t.staff_positions, self.s)

    @cached_property
    def condensed_staff(self) -> DataFrame:
        return units.condensed_staff(self.staff_keyed)

    @property
    def summable_staff(self) -> DataFrame:
        """What staff sums and name lists are taken from: the condensed lines where a run has stored them."""
        return self.condensed_staff if "condensed_staff" in self.__dict__ else self.staff_keyed

    @cached_property
    def unit_year_names(self) -> DataFrame:
        return units.unit_year_names(self.summable_staff, self.t.districts, self.s)

    @cached_property
    def latest_unit_names(self) -> DataFrame:
        return units.latest_unit_names(self.unit_year_names)

    @cached_property
    def unit_location(self) -> DataFrame:
        return units.unit_location(self.unit_universe)

    @cached_property
    def poverty_share(self) -> DataFrame:
        return units.poverty_share(self.t.subgroup_enrollment, self.s)

    @cached_property
    def title_one_schools(self) -> DataFrame:
        return units.title_one_schools(self.t.school_directory, self.t.districts, self.s)

    # ---- lookups ------------------------------------------------------------------
    @cached_property
    def code_dictionary(self) -> DataFrame:
        return lookups.code_dictionary(self.t.job_codes)

    @cached_property
    def code_title_variants(self) -> DataFrame:
        home = units.home_universe_keys(self.t.districts, self.s)
        return lookups.code_title_variants(self.staff_keyed, home, self.code_dictionary)

    @cached_property
    def code_group_lookup(self) -> DataFrame:
        return lookups.code_group_lookup(self.t.job_code_groups)

    @cached_property
    def group_remap(self) -> DataFrame:
        return lookups.group_remap(self.code_group_lookup)

    @cached_property
    def job_code_dimension(self) -> DataFrame:
        return lookups.job_code_dimension(self.code_group_lookup)

    # ---- enrolment -------------------------------------------------------------------
    @cached_property
    def enrolment_wide(self) -> DataFrame:
        return enrol_src.repair_enrolment(self.t.enrollment_sheets, self.s.unit_prefix, self.s.header_row)

    @cached_property
    def enrolment_long(self) -> DataFrame:
        return enrol_src.enrolment_long(self.enrolment_wide)

    @cached_property
    def state_enrolment_row(self) -> DataFrame:
        return enrolment.state_enrolment_row(self.enrolment_long, self.s)

    @cached_property
    def unit_years_without_enrolment(self) -> DataFrame:
        home = units.home_universe_keys(self.t.districts, self.s)
        return enrolment.unit_years_without_enrolment(self.summable_staff, home, self.enrolment_wide)

    @cached_property
    def region_enrolment_totals(self) -> DataFrame:
        return enrolment.region_enrolment_totals(self.enrolment_long, self.unit_region_map)

    @cached_property
    def region_enrolment_strict(self) -> DataFrame:
        return enrolment.region_enrolment_strict(self.enrolment_long, self.unit_region_map)

    @cached_property
    def state_enrolment_from_regions(self) -> DataFrame:
        return enrolment.state_enrolment_from_regions(self.region_enrolment_totals)

    @cached_property
    def enrolment_reconciliation(self) -> DataFrame:
        return enrolment.enrolment_reconciliation(self.enrolment_long, self.state_enrolment_from_regions, self.s)

    # ---- unit x code grid ---------------------------------------------------------------
    @cached_property
    def staff_cells(self) -> tuple[DataFrame, Column]:
        return grid.staff_cells(self.summable_staff, units.home_universe_keys(self.t.districts, self.s))

    @cached_property
    def staff_code_grid(self) -> DataFrame:
        return grid.staff_code_grid(*self.staff_cells)

    @cached_property
    def grid_completeness_check(self) -> DataFrame:
        return grid.checked_grid_completeness(self.staff_code_grid)

    @cached_property
    def unit_code_detail(self) -> DataFrame:
        return grid.unit_code_detail(
            *self.staff_cells,
            self.latest_unit_names,
            self.unit_region_map,
            self.code_dictionary,
            self.enrolment_long,
            self.unit_location,
        )

    @cached_property
    def staff_fact(self) -> DataFrame:
        return grid.staff_fact(self.unit_code_detail)

    @cached_property
    def staff_fact_latest_year(self) -> DataFrame:
        return grid.latest_year(self.staff_fact, self.s.latest_year)

    @cached_property
    def enriched_staff_detail(self) -> DataFrame:
        attributes = grid.staff_attributes(self.unit_year_names, self.latest_unit_names, self.enrolment_wide, self.unit_universe)
        path = f"{run_folder(self.spark, 'staff_attributes')}/table"
        write_parquet(attributes, path)
        return grid.enriched_staff_detail(self.staff_keyed, self.spark.read.parquet(path), self.code_dictionary)

    # ---- unit groups ---------------------------------------------------------------------
    @cached_property
    def unit_group_totals(self) -> DataFrame:
        return groups.unit_group_totals(self.staff_code_grid, self.code_group_lookup, self.enrolment_long)

    @cached_property
    def unit_group_rollup(self) -> DataFrame:
        return groups.unit_group_rollup(self.unit_group_totals, self.latest_unit_names)

    @cached_property
    def group_code_pairs_check(self) -> DataFrame:
        return groups.group_code_pairs(self.unit_group_rollup)

    @cached_property
    def cluster_dimension(self) -> DataFrame:
        return groups.cluster_dimension(self.unit_group_totals, self.t.group_short_names)

    @cached_property
    def keyed_group_rates(self) -> DataFrame:
        return groups.keyed_group_rates(self.unit_group_totals)

    @cached_property
    def unit_group_rates(self) -> DataFrame:
        return groups.unit_group_rates(self.keyed_group_rates)

    @cached_property
    def stored_unit_group_rates(self) -> DataFrame:
        """Rates with their keys, stored in the shared folder, for tables that read them more than once."""
        return cut_lineage(self.keyed_group_rates)

    @cached_property
    def unit_group_colors(self) -> DataFrame:
        return groups.unit_group_colours(self.unit_group_rates)

    @cached_property
    def group_mean_sd(self) -> DataFrame:
        return groups.rate_mean_sd(self.unit_group_rates)

    @cached_property
    def unit_group_percentiles(self) -> DataFrame:
        population = self.regular_units if self.s.percentile_population == "regular" else None
        return groups.unit_group_percentiles(
            self.stored_unit_group_rates, population, self.s.zero_staff_first_percentile
        )

    @cached_property
    def unit_group_percentiles_all_units(self) -> DataFrame:
        return groups.unit_group_percentiles(self.stored_unit_group_rates, None, zero_rule=False)

    @cached_property
    def group_rate_quantiles(self) -> DataFrame:
        return groups.group_rate_quantiles(self.unit_group_rates)

    @cached_property
    def approx_group_rate_quantiles(self) -> DataFrame:
        return groups.approx_group_rate_quantiles(self.unit_group_rates)

    @cached_property
    def unit_ratio_labels(self) -> DataFrame:
        return groups.unit_ratio_labels(self.unit_group_rates)

    @cached_property
    def group_median_ratio(self) -> DataFrame:
        return groups.group_median_ratio(self.unit_ratio_labels)

    @cached_property
    def staffing_change(self) -> DataFrame:
        return groups.staffing_change(self.unit_group_rates, self.s.change_years)

    # ---- unit fact and what is read off it -------------------------------------------------
    @cached_property
    def unit_group_fact(self) -> DataFrame:
        return unit_fact.unit_group_fact(self.unit_group_totals, self.unit_region_map)

    @cached_property
    def figure_break_check(self) -> DataFrame:
        return unit_fact.figure_break_check(self.unit_group_fact, self.s.latest_year)

    @cached_property
    def region_rate_drivers(self) -> DataFrame:
        fact = cut_lineage(self.unit_group_fact)
        return unit_fact.region_rate_drivers(fact, self.s.change_years[0], self.s.latest_year)

    # ---- comparisons of units ------------------------------------------------------------
    @cached_property
    def staffing_need(self) -> DataFrame:
        return comparisons.staffing_need(self.unit_group_totals)

    @cached_property
    def staffing_outlook(self) -> DataFrame:
        return outlook.staffing_outlook(self.unit_group_totals, self.enrolment_wide, self.s.latest_year, self.s)

    @cached_property
    def peer_staffing(self) -> DataFrame:
        rates = cut_lineage(comparisons.rated_groups(self.unit_group_totals))
        return comparisons.peer_staffing(rates, self.regular_units, self.enrolment_wide)

    @cached_property
    def poverty_staffing_link(self) -> DataFrame:
        latest = self.unit_group_totals.filter(F.col("fiscal_year") == self.s.latest_year)
        return comparisons.poverty_staffing_link(latest, self.poverty_share)

    # ---- state and region levels -------------------------------------------------------------
    @cached_property
    def unit_code_title_sums(self) -> DataFrame:
        home = units.home_universe_keys(self.t.districts, self.s)
        return levels.unit_code_title_sums(self.summable_staff, self.code_dictionary, home)

    @cached_property
    def state_code_summary(self) -> DataFrame:
        return levels.state_code_summary(self.unit_code_title_sums, self.state_enrolment_row)

    @cached_property
    def state_group_summary(self) -> DataFrame:
        return levels.state_group_summary(self.state_code_summary, self.code_group_lookup, self.state_enrolment_row)

    @cached_property
    def region_code_summary(self) -> DataFrame:
        return levels.region_code_summary(self.unit_code_title_sums, self.unit_region_map, self.region_enrolment_strict)

    @cached_property
    def region_group_summary(self) -> DataFrame:
        return levels.region_group_summary(
            self.region_code_summary, self.code_group_lookup, self.region_enrolment_strict
        )

    @cached_property
    def region_row_count_check(self) -> DataFrame:
        return levels.region_row_counts(self.region_group_summary)

    @cached_property
    def level_measures(self) -> DataFrame:
        return levels.level_measures(self.region_group_summary, self.state_group_summary)

    @cached_property
    def keyed_level_measures(self) -> DataFrame:
        keys = ("cluster_group", "cluster_codes", "denom_variable")
        return levels.level_measures(self.region_group_summary, self.state_group_summary, keys)

    # ---- summaries -------------------------------------------------------------------------------
    @cached_property
    def region_code_distribution(self) -> DataFrame:
        return summaries.region_code_distribution(self.unit_code_detail, self.region_enrolment_totals)

    @cached_property
    def region_group_unit_counts(self) -> DataFrame:
        return summaries.region_group_unit_counts(self.unit_group_rollup, self.unit_region_map)

    @cached_property
    def region_group_ratios(self) -> DataFrame:
        return summaries.region_group_ratios(self.region_group_unit_counts, self.region_enrolment_totals)

    @cached_property
    def state_group_stats_from_regions(self) -> DataFrame:
        return summaries.state_group_stats_from_regions(
            self.region_group_unit_counts, self.state_enrolment_from_regions
        )

    @cached_property
    def region_group_ratios_with_state(self) -> DataFrame:
        return summaries.region_group_ratios_with_state(
            self.region_group_ratios, self.state_group_stats_from_regions
        )

    # ---- dashboard -----------------------------------------------------------------------------------
    def _clustered_units(self, rates: DataFrame) -> DataFrame:
        population = self.regular_units if self.s.percentile_population == "regular" else None
        return cut_lineage(
            dashboard.clustered_fact_units(rates, population, self.unit_region_map, self.keyed_level_measures, self.s)
        )

    @cached_property
    def clustered_fact_units(self) -> DataFrame:
        return self._clustered_units(self.stored_unit_group_rates)

    @cached_property
    def latest_clustered_units(self) -> DataFrame:
        """Unit rows of the latest and the template year; ranks and statistics hold within a year.

        Taken from the rows of all years where a run has those already.
        """
        wanted = F.col("fiscal_year").isin(self.s.latest_year, self.s.template_year)
        if "clustered_fact_units" in self.__dict__:
            return self.clustered_fact_units.filter(wanted)
        return self._clustered_units(self.stored_unit_group_rates.filter(wanted))

    @cached_property
    def latest_clustered_fact(self) -> DataFrame:
        return dashboard.clustered_fact(self.latest_clustered_units, self.s).filter(
            F.col("fiscal_year") == self.s.latest_year
        )

    @cached_property
    def region_label_check(self) -> DataFrame:
        year = F.col("fiscal_year") == self.s.latest_year
        return dashboard.region_label_check(
            self.stored_unit_group_rates.filter(year),
            self.unit_region_map,
            self.level_measures.filter(year),
            groups.group_median_ratio(groups.unit_ratio_labels(self.stored_unit_group_rates.filter(year))),
            self.s,
        )

    @cached_property
    def state_template_rows(self) -> DataFrame:
        return dashboard.state_template_rows(self.latest_clustered_units, self.s)

    @cached_property
    def clustered_fact(self) -> DataFrame:
        return dashboard.clustered_fact(self.clustered_fact_units, self.s)

    @cached_property
    def display_indexes(self) -> DataFrame:
        return dashboard.display_indexes(self.latest_clustered_fact)

    @cached_property
    def latest_year_clustered_fact(self) -> DataFrame:
        # The change columns come from the stored rates the fact is built on.
        change = groups.staffing_change(self.stored_unit_group_rates, self.s.change_years)
        return dashboard.latest_year_clustered_fact(
            self.latest_clustered_fact, change, self.poverty_share, self.title_one_schools, self.s
        )

    @cached_property
    def location_dimension_rows(self) -> DataFrame:
        attributes = units.unit_attributes(
            self.unit_year_names, self.latest_unit_names, self.unit_region_map, self.unit_location
        )
        return dashboard.location_dimension(attributes, self.s)

    @cached_property
    def location_dimension(self) -> DataFrame:
        return self.location_dimension_rows.drop("kind", "k")

    @cached_property
    def dashboard_key_check(self) -> DataFrame:
        links = [
            ("staff_fact", "location_dimension", "st_leaid"),
            ("staff_fact", "job_code_dimension", "job_code"),
            ("unit_group_rates", "location_dimension", "st_leaid"),
            ("unit_group_rates", "cluster_dimension", "cluster_group"),
        ]
        return dashboard.dashboard_key_check({name: getattr(self, name) for link in links for name in link[:2]}, links)
