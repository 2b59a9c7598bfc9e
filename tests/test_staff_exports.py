"""Staff tables as they arrive: further exports, renamed columns, part files, years of foreign units."""

from __future__ import annotations

import math
import os
import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from staffrate.functions.numeric import exact_sum
from staffrate.operators.checks import CheckFailed
from staffrate.operators.stats import zscore
from staffrate.plans import jobs
from staffrate.sources.exports import read_taken_in, take_in_exports
from staffrate.sources.tables import SCHEMAS

from .conftest import TABLES, assert_same_rows, data_dir


@pytest.fixture
def folder(scratch):
    """A copy of the smallest sample that a test may change, also where the sample itself is read-only."""
    copy = os.path.join(scratch, "tables")
    os.makedirs(copy)
    for table in TABLES:
        shutil.copyfile(os.path.join(data_dir("sf0.001"), f"{table}.parquet"), os.path.join(copy, f"{table}.parquet"))
    return copy


def staff(folder: str) -> pa.Table:
    return pq.read_table(f"{folder}/staff_positions.parquet")


def with_value(table: pa.Table, column: str, value: str) -> pa.Table:
    return table.set_column(table.column_names.index(column), column, pa.array([value] * len(table)))


def write_parts(folder: str, *parts: pa.Table) -> None:
    path = f"{folder}/staff_positions.parquet"
    os.remove(path)
    os.makedirs(path)
    for i, part in enumerate(parts):
        pq.write_table(part, f"{path}/part-{i}.parquet")


def test_a_third_export_is_loaded(spark, folder):
    before = jobs.staff_intake(spark, folder).count()
    more = with_value(with_value(staff(folder).slice(0, 500), "source_file", "staff_export_fy2023.xlsx"), "fiscal_year", "2023")
    write_parts(folder, staff(folder), more)
    after = jobs.staff_intake(spark, folder)
    added = after.filter("source_file = 'staff_export_fy2023.xlsx'").count()
    assert 0 < added == after.count() - before
    totals = jobs.staff_stream_totals(spark, folder)
    assert totals.agg({"rows": "sum"}).first()[0] == after.count()


def changed(table: pa.Table, how: str) -> pa.Table:
    names = table.column_names
    if how == "renamed":
        return table.rename_columns(["heads" if c == "head_ct" else c for c in names])
    if how == "lacking":
        return table.drop_columns(["head_ct"])
    if how == "moved":
        return table.select(names[::-1])
    return table.append_column("remarks", pa.nulls(len(table), pa.string()))


@pytest.mark.parametrize("how,differing", [("renamed", 1), ("lacking", 4), ("moved", 8), ("added", 0)])
def test_a_file_with_other_columns_stops_the_load(spark, folder, how, differing):
    table = staff(folder)
    write_parts(folder, table.slice(0, 100), changed(table.slice(100, 50), how), table.slice(150))
    assert jobs.staff_header_check(spark, folder).filter("not same").count() == differing
    with pytest.raises(CheckFailed):
        jobs.staff_intake(spark, folder)


def test_exports_with_other_columns_are_set_aside(spark, folder):
    table, arrived = staff(folder), os.path.join(folder, "arrived")
    os.makedirs(os.path.join(arrived, "of two files"))
    pq.write_table(table.slice(0, 70), f"{arrived}/plain 1%.parquet")
    pq.write_table(changed(table.slice(0, 30), "lacking"), f"{arrived}/lacking")
    pq.write_table(table.slice(0, 10), f"{arrived}/of two files/a.parquet")
    pq.write_table(changed(table.slice(10, 10), "added"), f"{arrived}/of two files/b.parquet")
    schema, loaded = SCHEMAS["staff_positions"], f"{folder}/loaded"
    for _ in range(2):  # the second intake replaces the first one
        report = take_in_exports(spark, arrived, schema, loaded, f"{folder}/aside")
        expected = [("plain 1%.parquet", 70, True, 70, None, "", ""), ("lacking", 30, False, 0, 6, "head_ct", ""), ("of two files", 20, False, 0, 10, "", "remarks")]
        assert_same_rows(report.collect(), expected)
    assert read_taken_in(spark, loaded, schema).count() == 70
    assert "head_ct" not in spark.read.parquet(f"{folder}/aside/lacking").columns


def test_a_year_of_foreign_units_replaces_the_stored_year(spark, folder):
    table = staff(folder)
    first = table.filter(pc.equal(table["source_file"], "staff_export_fy2017_fy2021.xlsx"))
    later = with_value(with_value(first.slice(0, 5), "system_id", "0000000"), "source_file", "staff_export_fy2022.xlsx")
    later = with_value(later, "fiscal_year", "2017").set_column(8, "extracted_at", pc.add(later["extracted_at"], pa.scalar(10**15, pa.duration("us"))))
    write_parts(folder, first, later)
    years = {r.fiscal_year for r in jobs.staff_year_refresh(spark, folder).select("fiscal_year").distinct().collect()}
    assert years == set(first["fiscal_year"].to_pylist()) - {"2017"}


def test_sums_lose_no_value(spark):
    of = lambda values: spark.createDataFrame([(v,) for v in values], "x double").agg(exact_sum("x")).first()[0]
    assert of([1e23, 1.0]) == 1e23
    assert math.isclose(of([1e-7] * 1000), 1e-4)
    assert of([0.1] * 10) == 1.0


@pytest.mark.parametrize("value,rows", [(0.1, 3), (0.7, 6)])
def test_equal_values_have_no_score(spark, value, rows):
    df = spark.createDataFrame([("a", value)] * rows + [("b", value), ("c", 1.0), ("c", 3.0)], "g string, x double")
    scores = {(r.g, r.z if r.z is None or not math.isnan(r.z) else "nan") for r in zscore(df, "x", ["g"], "z").collect()}
    assert ("a", "nan") in scores and ("b", None) in scores and len(scores) == 4


def test_labels_of_regions_and_groups_are_counted(spark):
    year = "fiscal_year = '2022'"
    region = {r.st_leaid: r.resa_name for r in jobs.unit_region_map(spark, data_dir("sf0.001")).collect()}
    labels: dict[tuple, set] = {}
    for r in jobs.level_measures(spark, data_dir("sf0.001")).filter(year).collect():
        ratio = r.resa_fte_student_staff_ratio
        text = "NA:1" if ratio is None or math.isnan(ratio) else "Inf:1" if math.isinf(ratio) else f"{round(ratio):,}:1"
        labels.setdefault((r.resa_name, r.cluster_group), set()).add(text)
    expected: dict[tuple, set] = {}
    for r in jobs.unit_group_rates(spark, data_dir("sf0.001")).filter(year).collect():
        key = (region.get(r.st_leaid), r.cluster_group)
        for text in labels.get(key, {"NA:1"}):
            expected.setdefault((*key, text), set()).add(r.st_leaid)
    found = jobs.region_label_check(spark, data_dir("sf0.001")).collect()
    regional = {(r.resa_name, r.cluster_group, r.resa_ratio_format): r.unit_count for r in found if r.resa_name != "All State RESAs"}
    assert regional == {k: len(v) for k, v in expected.items()}
    assert len(regional) < len(found)
    assert all(r.label_count == sum(x[:2] == r[:2] for x in found) for r in found)
