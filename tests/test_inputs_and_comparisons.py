"""Delimited inputs, condensed staff lines, key checks and units of similar size, on small made-up rows."""

from __future__ import annotations

import os

import pytest

from staffrate.plans.comparisons import nearest_units
from staffrate.plans.dashboard import dashboard_key_check
from staffrate.plans.model import StaffingModel
from staffrate.sources.delimited import load_delimited, read_delimited

from .conftest import assert_same_rows, data_dir

HEADER = "detail_lvl_desc,school_dstrct_cd,instn_number,enroll_percent_ed\n"


def written(folder: str, text: str) -> str:
    path = os.path.join(folder, "subgroup_enrollment.csv")
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)
    return path


def test_delimited_texts_come_back_as_they_were(spark, scratch):
    # Made-up fields: missing, empty, blank, quoted, with line breaks, zeros and the text NA.
    written(scratch, HEADER + '"District","007",,12.5\n"",NA," x ",\n"a ""b"", c","line\nbreak","\u00e9\r\nz",0.1\n"""","\\","\t",100\n')
    loaded = load_delimited(spark, scratch, f"{scratch}/tables", ("subgroup_enrollment",))["subgroup_enrollment"]
    expected = [
        ("District", "007", None, 12.5),
        ("", "NA", " x ", None),
        ('a "b", c', "line\nbreak", "\u00e9\r\nz", 0.1),
        ('"', "\\", "\t", 100.0),
    ]
    assert_same_rows(loaded.collect(), expected)


@pytest.mark.parametrize(
    ("text", "message"),
    [
        (HEADER.replace("instn", "inst") + "a,b,c,1\n", "header does not conform"),
        (HEADER + "a,b,c,many\n", "MALFORMED_RECORD"),
    ],
)
def test_delimited_file_with_other_header_or_type_stops(spark, scratch, text, message):
    with pytest.raises(Exception, match=message):
        read_delimited(spark, written(scratch, text), "subgroup_enrollment").collect()


def test_loaded_tables_replace_those_of_the_folder(spark, scratch):
    written(scratch, HEADER + "District,42,,7.5\n")
    tables = load_delimited(spark, scratch, f"{scratch}/tables", ("subgroup_enrollment",))
    assert_same_rows(StaffingModel(spark, data_dir("sf0.001"), tables=tables).poverty_share.collect(), [("NX-42", 7.5)])


@pytest.mark.parametrize("table", ["staff_code_grid", "state_code_summary", "latest_unit_names"])
def test_condensed_staff_stands_for_the_lines(spark, table):
    lines, condensed = (StaffingModel(spark, data_dir("odd")) for _ in range(2))
    assert condensed.condensed_staff.count() < lines.staff_keyed.count()
    assert_same_rows(getattr(condensed, table).collect(), getattr(lines, table).collect(), table)


def test_key_check_lists_unmatched_and_repeated_keys(spark):
    fact = spark.createDataFrame([("a", "5"), ("a", "005"), ("b", "5"), ("c", "5")], "unit string, code string")
    units = spark.createDataFrame([("a",), ("b",), ("b",), ("d",)], "unit string")
    codes = spark.createDataFrame([("005",), ("6",)], "code string")
    tables = {"fact": fact, "units": units, "codes": codes}
    found = dashboard_key_check(tables, [("fact", "units", "unit"), ("fact", "codes", "code")])
    expected = [("fact", "units", "unit", "b", 1, 2), ("fact", "units", "unit", "c", 1, 0), ("fact", "codes", "code", "5", 3, 0)]
    assert_same_rows(found.collect(), expected)


@pytest.mark.parametrize("n", [1, 3, 10])
def test_nearest_units_with_many_ties(spark, n):
    sizes = [("2020", f"u{i:02d}", float(s)) for i, s in enumerate([5, 5, 5, 5, 5, 6, 4, 4, 9, 1, 1, 30, 7, 3, 5])]
    sizes += [("2021", "only", 5.0), ("2022", "x", 1.0), ("2022", "y", 2.0)]
    expected = []
    for year, unit, size in sizes:
        others = sorted((abs(s - size), u) for y, u, s in sizes if y == year and u != unit)
        expected += [(year, unit, u) for _, u in others[:n]]
    df = spark.createDataFrame(sizes, "fiscal_year string, st_leaid string, size double")
    assert_same_rows(nearest_units(df, n).collect(), expected)
