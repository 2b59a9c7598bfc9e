"""One run from raw inputs to every dashboard output table.

Intermediates used by several outputs (the condensed staff lines, their sums
per unit and code title, the repaired enrolment, the unit names, the unit x
code grid, the unit group roll-up and rates, the state and region figures) are
written once to a folder of the run and read back, which cuts their lineage:
later outputs do not recompute them, and a lost executor costs at most the
stage being written.  The folder is removed once all outputs are written.

A yearly update reads the lines of the new export only: the totals of the
earlier ones are kept in a store, from which all dashboard tables are built.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.checks import require_same_headers
from ..operators.reshape import cell_items, explode_cells, grid_cells
from ..session import remove_run_folder, run_folder
from ..sources.sinks import dated_name, write_csv, write_parquet
from ..sources.store import read_totals, store_totals
from ..sources.tables import SCHEMAS, Tables
from .dashboard import location_dimension_ordered
from .grid import GRID_MEASURES, GRID_PAIRS
from .groups import ROLLUP_KEYS, unit_group_totals
from .model import StaffingModel
from .settings import Settings
from .units import combined_staff, condensed_staff, home_universe_keys


@dataclass(frozen=True)
class Output:
    stem: str
    table: str
    order_by: tuple[str, ...] = ()
    dated: bool = False


DASHBOARD_OUTPUTS = (
    Output("Student Enrolment", "enrolment_wide"),
    Output("Unit Universe", "unit_universe"),
    Output("Unit-Level Staff Data", "unit_code_detail", ("fiscal_year", "st_leaid", "job_code")),
    Output("Unit-Level Staff Data Groups", "unit_group_rollup", ("st_leaid", "fiscal_year", "combined_title"), True),
    Output("State-Level Staff Data", "state_group_summary", ("cluster_codes", "fiscal_year")),
    Output("Region-Level Staff Data", "region_group_summary", ("cluster_codes", "fiscal_year")),
    Output("Fact Table", "staff_fact"),
    Output("Clustered Fact Table", "clustered_fact"),
    Output("Job Code Dimension", "job_code_dimension"),
    Output("Fact Table Latest Year", "staff_fact_latest_year"),
    Output("Clustered Fact Table Latest Year", "latest_year_clustered_fact", ("row_index",)),
    Output("Change Table", "staffing_change", ("st_leaid", "cluster_group")),
    Output(
        "Staff by Job Group and Region",
        "region_group_ratios",
        ("fiscal_year", "cluster_group", "fte_student_staff_ratio"),
        True,
    ),
)

# Intermediates written once and read back by every output that needs them.
# The staff lines are scanned once to condense them, and once each to write the
# loaded table and the quarantine; every other table is built from the
# condensed lines.  These are read three times: for the sums per code title,
# the unit names and the cells of the grid.
PINNED = (
    "condensed_staff",
    "unit_code_title_sums",
    "enrolment_wide",
    "unit_universe",
    "unit_year_names",
    "staff_cells",
    "staff_code_grid",
    "unit_group_totals",
    "unit_group_rollup",
    "keyed_group_rates",
    "unit_code_detail",
    "state_group_summary",
    "region_group_summary",
)


def pin(model: StaffingModel, name: str, folder: str) -> None:
    """Materialise one model table as Parquet and use the stored copy from now on.

    The cells of the grid come with the list of their codes, which is then read from the stored copy, too.
    """
    found = getattr(model, name)
    table = found[0] if name == "staff_cells" else found
    path = write_parquet(table, f"{folder}/{name}")
    stored = model.spark.read.schema(table.schema).parquet(path)
    model.__dict__[name] = (stored, cell_items(stored)) if name == "staff_cells" else stored


def refresh_dashboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    settings: Settings | None = None,
    tables: dict[str, DataFrame] | None = None,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Write every dashboard table under ``out_dir``; returns (output, path, rows) per table.

    ``tables`` take the place of the input tables of the same names.  With
    stored ``totals`` of all exports, staff lines are only read to write the
    loaded table and the quarantine, where they replace those of their exports.
    """
    model = StaffingModel(spark, data_dir, settings, tables, totals)
    work = run_folder(spark, "dashboard_tables")
    for name in PINNED:
        if name not in model.__dict__:
            pin(model, name, work)
    # The pinned rates are already stored: no second copy for multi-read tables.
    model.__dict__["stored_unit_group_rates"] = model.keyed_group_rates
    # Fails the run if the grid is incomplete.  As the sum needs the counts, they are taken once for it and the check.
    model.grid_completeness_check.agg(F.sum("n")).first()
    write_parquet(model.staff_intake, f"{out_dir}/Staff Table", ["source_file", "fiscal_year"])
    write_parquet(model.staff_dropped, f"{out_dir}/Quarantine/staff_out_of_universe", ["source_file"])

    written: list[tuple[str, str]] = []
    for o in DASHBOARD_OUTPUTS:
        name = dated_name(o.stem) if o.dated else o.stem
        path = f"{out_dir}/{name}"
        write_csv(getattr(model, o.table), path, order_by=list(o.order_by) or None)
        written.append((name, path))
    loc = f"{out_dir}/Location Dimension"
    write_csv(location_dimension_ordered(model.location_dimension_rows), loc)
    written.append(("Location Dimension", loc))
    dim = f"{out_dir}/Cluster Dimension"
    write_csv(model.cluster_dimension, dim, order_by=["index"])
    written.append(("Cluster Dimension", dim))
    remove_run_folder(spark, work)

    counts = [
        spark.read.schema("first string").option("header", True).csv(path).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("output"), F.lit(path).alias("path"), "rows")
        for name, path in written
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def roll_over(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    totals: str,
    staff_export: DataFrame,
    sheets: DataFrame | None = None,
    settings: Settings | None = None,
    stored: bool = False,
) -> DataFrame:
    """Take in a further staff export, and further enrolment sheets, and write every dashboard table.

    ``totals`` is the folder with the stored totals of all earlier exports (see
    :func:`store_export_totals`); the new export's are added to it, and earlier
    staff lines are not read again.  Taking the same export in again changes
    nothing.  ``settings`` name the new latest year, the years to compare and
    the template unit.  An export whose column names differ from the declared
    ones stops the run.  Returns the new change table, as written.

    The export is read three times: for its totals, the loaded table and the
    quarantine.  Unless it is ``stored`` as a table of its own, its lines are
    written to a folder of the run first, so that what they are picked or
    derived from is read once.
    """
    require_same_headers(SCHEMAS["staff_positions"].names, staff_export.columns)
    s = settings or Settings()
    copy = run_folder(spark, "new_export")
    if not stored:
        staff_export = spark.read.schema(staff_export.schema).parquet(write_parquet(staff_export, copy))
    store_export_totals(staff_export, totals, s)
    tables = {"staff_positions": staff_export}
    if sheets is not None:
        tables["enrollment_sheets"] = Tables(spark, data_dir).enrollment_sheets.unionByName(sheets)
    refresh_dashboard(spark, data_dir, out_dir, s, tables, read_totals(spark, totals))
    if not stored:
        remove_run_folder(spark, copy)
    counts = [f"{m}_{y} double" for y in s.change_years for m in ("fte_positions", "student_fte_count")]
    schema = ", ".join(["st_leaid string", "cluster_group string", *counts])
    return spark.read.schema(schema).option("header", True).csv(f"{out_dir}/Change Table")


def store_export_totals(staff: DataFrame, totals: str, s: Settings) -> None:
    """Condense the staff lines of one or more exports into the store of totals."""
    store_totals(condensed_staff(combined_staff(staff, s), "source_file"), totals)


def export_shares(model: StaffingModel, totals: DataFrame, newest: str) -> DataFrame:
    """Group figures of all exports, with the staff that came from the newest one and from all others."""
    is_new = F.col("source_file") == newest
    lines = totals.withColumns(
        {"stored_fte": F.when(~is_new, F.col("fte_positions")), "added_fte": F.when(is_new, F.col("fte_positions"))}
    )
    measures = (*GRID_MEASURES, "stored_fte", "added_fte")
    cells, _ = grid_cells(lines, GRID_PAIRS, "job_code", measures, population=(home_universe_keys(model.t.districts, model.s), "st_leaid"))
    # The codes are taken from the cells, so that both come from one scan of the totals.
    grid = explode_cells(cells, cell_items(cells), "job_code", measures)
    found = unit_group_totals(grid, model.code_group_lookup, model.enrolment_long, measures)
    return found.select(*ROLLUP_KEYS, *GRID_MEASURES, "student_fte_count", "staff_fte_per_1000", "stored_fte", "added_fte").distinct()
