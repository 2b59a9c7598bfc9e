"""Stored staff tables: the year-partitioned store and running totals over a stream.

Inputs are the smallest sample's staff lines split into made-up export files.
Expected results are computed with pandas from the same files.
"""

from __future__ import annotations

import os

import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import functions as F

from staffrate.functions.text import unit_key
from staffrate.operators.reshape import cell_items, grid_cells
from staffrate.plans.corrections import CorrectedTables, apply_corrections
from staffrate.plans.model import StaffingModel
from staffrate.plans.refresh import PINNED, pin
from staffrate.plans.settings import Settings
from staffrate.sources.sinks import write_parquet
from staffrate.sources.store import STORED_COLUMNS, read_store, replace_years
from staffrate.sources.tables import read_table
from staffrate.streaming import staff_totals as stream

from .conftest import assert_same_rows, data_dir

FIRST, SECOND = "staff_export_fy2017_fy2021.xlsx", "staff_export_fy2022.xlsx"


def staff_table():
    return pq.read_table(f"{data_dir('sf0.001')}/staff_positions.parquet")


def home_units() -> set[str]:
    d = pq.read_table(f"{data_dir('sf0.001')}/districts.parquet").to_pandas()
    return set(d.loc[d["mstate"] == "NX", "st_leaid"])


def expected_totals(files: list[str]) -> list[tuple]:
    df = pd.concat([pq.read_table(f).to_pandas() for f in files])
    df["st_leaid"] = "NX-" + df["system_id"]
    df = df[df["st_leaid"].isin(home_units())]
    g = df.groupby(["fiscal_year", "st_leaid", "job_code"])
    out = g.agg(fte_positions=("fte_positions", "sum"), head_ct=("head_ct", "sum"), rows=("job_code", "size"))
    return [tuple(k) + (r.fte_positions, r.head_ct, r.rows) for k, r in out.iterrows()]


def test_stream_totals_resume_without_double_counting(spark, scratch):
    table = staff_table()
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    first = os.path.join(inbox, "a.parquet")
    second = os.path.join(inbox, "b.parquet")
    pq.write_table(table.filter(pc.equal(table["source_file"], FIRST)), first)
    districts = read_table(spark, data_dir("sf0.001"), "districts")
    out, checkpoint = os.path.join(scratch, "totals"), os.path.join(scratch, "checkpoint")

    def run():
        source = stream.staff_stream(spark, inbox, "*.parquet")
        stream.run_until_caught_up(stream.running_totals(source, districts, Settings()), out, checkpoint)
        return stream.current_totals(spark, out).collect()

    assert_same_rows(run(), expected_totals([first]), "after the first export")
    # A stop, then a new export arrives: the restarted query reads only the new file.
    pq.write_table(table.filter(pc.equal(table["source_file"], SECOND)), second)
    assert_same_rows(run(), expected_totals([first, second]), "after the second export")
    # A restart with nothing new changes nothing.
    assert_same_rows(run(), expected_totals([first, second]), "after an idle restart")


def test_year_store_replaces_only_the_years_an_export_holds(spark, scratch):
    staff = read_table(spark, data_dir("sf0.001"), "staff_positions").withColumn(
        "st_leaid", unit_key("NX-", "system_id")
    )
    first = staff.filter(staff.source_file == FIRST)
    # Made-up late export: the 2022 lines plus a re-sent copy of the 2019 lines.
    second = staff.filter((staff.source_file == SECOND) | (staff.fiscal_year == "2019"))
    path = os.path.join(scratch, "store")
    replace_years(first, path)
    replace_years(second, path)
    replace_years(second, path)  # a repeated load rewrites the same partitions
    got = read_store(spark, path)
    cols = got.columns
    # Python rows keep NULL apart from NaN.
    rows_first = [tuple(r) for r in first.select(*cols).collect()]
    rows_second = [tuple(r) for r in second.select(*cols).collect()]
    year = cols.index("fiscal_year")
    years_second = {r[year] for r in rows_second}
    expected = [r for r in rows_first if r[year] not in years_second] + rows_second
    assert_same_rows(got.collect(), expected, "year store")



def test_partitioned_write_keeps_partitions_open(spark, tmp_path):
    """A task that may keep several partitions open does not sort its rows in memory; the session's own setting stays."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    open_at_once = F.udf(lambda _: TaskContext.get().getLocalProperty(setting))
    rows = spark.range(20).select("id", (F.col("id") % 5).alias("year"), open_at_once("id").alias("open"))
    write_parquet(rows, f"{tmp_path}/lines", ["year"])
    replace_years(rows.select(*[F.col("open").alias(c) for c in STORED_COLUMNS]), f"{tmp_path}/store")
    written = spark.read.parquet(f"{tmp_path}/lines")
    assert {tuple(r) for r in written.select("id", "year", "open").collect()} == {(i, i % 5, "100") for i in range(20)}
    assert {r.fiscal_year for r in spark.read.parquet(f"{tmp_path}/store").collect()} == {100}
    assert spark.conf.get(setting) == before


def test_corrected_lines_are_paired_once(spark, tmp_path):
    """The sums are read from the stored pairs, not from the lines again."""
    lines = [("2021", "GA1", "085", 1.0, 1.0, False, 1), ("2021", "GA1", "085", 2.0, None, True, 1), ("2021", "GA1", "085", 4.0, 1.0, False, 2)]
    staff = spark.createDataFrame(lines, "fiscal_year string, st_leaid string, job_code string, fte_positions double, head_ct double, correction boolean, line int")
    found = apply_corrections(staff, CorrectedTables(f"{tmp_path}/lines", f"{tmp_path}/replaced"))
    assert found.inputFiles() and all("corrected_pairs" in f for f in found.inputFiles())
    assert [tuple(r) for r in found.collect()] == [("2021", "GA1", "085", 6.0, 1.0, 7.0, 1)]
    assert sorted(r.fte_positions for r in spark.read.parquet(f"{tmp_path}/lines").collect()) == [2.0, 4.0]
    assert [(r.reported.fte_positions, r.corrected.fte_positions) for r in spark.read.parquet(f"{tmp_path}/replaced").collect()] == [(1.0, 2.0)]


def test_replaced_lines_are_stored_apart_and_sums_read_measures_only(spark, tmp_path, capsys):
    """A correction without any measure still replaces its line; lines without a code are a group of their own."""
    lines = [("2021", "GA1", None, "A", 1.0, 3.0, False, 1), ("2021", "GA1", None, "A", None, None, True, 1), ("2021", "GA1", "085", "A", 2.0, None, False, 1), ("2021", "GA1", "086", "A", 4.0, 1.0, True, 1)]
    staff = spark.createDataFrame(lines, "fiscal_year string, st_leaid string, job_code string, system_name string, fte_positions double, head_ct double, correction boolean, line int")
    found = apply_corrections(staff, CorrectedTables(f"{tmp_path}/lines", f"{tmp_path}/replaced"))
    expected = [("2021", "GA1", None, 0.0, 0.0, 1.0, 1), ("2021", "GA1", "085", 2.0, 0.0, 2.0, 0), ("2021", "GA1", "086", 4.0, 1.0, 4.0, 0)]
    assert_same_rows(found.collect(), expected)
    assert {part for f in found.inputFiles() for part in f.split("/") if part.startswith("replaced=")} == {"replaced=true", "replaced=false"}
    found.explain("formatted")
    assert "system_name" not in capsys.readouterr().out
    replaced = spark.read.parquet(f"{tmp_path}/replaced")
    assert set(replaced.columns) == {"fiscal_year", "st_leaid", "job_code", "line", "reported", "corrected"} and replaced.count() == 1


def test_state_and_region_figures_share_stored_unit_sums(spark, scratch):
    model = StaffingModel(spark, data_dir("sf0.001"))
    for name in PINNED[:2]:
        pin(model, name, scratch)
    read = [*model.state_code_summary.inputFiles(), *model.region_code_summary.inputFiles()]
    assert any("/unit_code_title_sums/" in f for f in read) and not any("/condensed_staff/" in f for f in read)


def test_outputs_read_stored_names_cells_and_enrolment(spark, scratch):
    """Once these are stored, neither the condensed staff lines nor the enrolment sheets are read again."""
    model = StaffingModel(spark, data_dir("sf0.001"))
    for name in PINNED[: PINNED.index("staff_code_grid")]:
        pin(model, name, scratch)
    tables = [model.staff_code_grid, model.unit_code_detail, model.unit_group_rollup, model.location_dimension]
    read = {f for table in tables for f in table.inputFiles()}
    assert any("/staff_cells/" in f for f in read)
    assert not any("/condensed_staff/" in f or "enrollment_sheets" in f for f in read)
    fresh = StaffingModel(spark, data_dir("sf0.001"))
    assert_same_rows(model.unit_code_detail.collect(), fresh.unit_code_detail.collect())


def test_items_of_cells_are_those_of_the_rows(spark):
    """Rows without an item, repeated rows and no rows at all give the vocabulary that the rows themselves give."""
    lines = [("u1", "b", 1.0), ("u1", "b", 1.0), ("u1", None, 2.0), ("u2", "a", None), ("u3", None, None)]
    rows = spark.createDataFrame(lines, "unit string, item string, n double")
    for given, expected in ((rows, ["a", "b"]), (rows.where("unit = 'u3'"), []), (rows.limit(0), [])):
        cells, items = grid_cells(given, ["unit"], "item", ["n"])
        assert [tuple(r) for r in spark.range(1).select(items, cell_items(cells)).collect()] == [(expected, expected)]
