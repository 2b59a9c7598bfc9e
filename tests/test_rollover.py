"""A yearly update from stored totals writes what a full run writes."""

from __future__ import annotations

import os
import re
import secrets

import pytest
from pyspark.sql import functions as F

from staffrate.operators.checks import CheckFailed
from staffrate.plans import jobs
from staffrate.plans.refresh import refresh_dashboard, roll_over, store_export_totals
from staffrate.plans.settings import Settings
from staffrate.sources.store import read_totals
from staffrate.sources.tables import read_table

from .conftest import assert_same_rows, data_dir


def test_update_from_totals_equals_a_full_run(spark, scratch):
    folder, totals = data_dir("sf0.001"), f"{scratch}/totals"
    staff = read_table(spark, folder, "staff_positions")
    is_new = F.col("source_file") == "staff_export_fy2022.xlsx"
    full = {r.output: r.path for r in refresh_dashboard(spark, folder, f"{scratch}/full").collect()}
    store_export_totals(staff.filter(~is_new), totals, Settings())
    change = roll_over(spark, folder, f"{scratch}/update", totals, staff.filter(is_new))
    assert change.count() > 0
    for name, path in full.items():
        rows = [spark.read.csv(p, multiLine=True).collect() for p in (path.replace("/full/", "/update/"), path)]
        assert_same_rows(*rows, name)
    assert os.listdir(f"{scratch}/update/Staff Table") != os.listdir(f"{scratch}/full/Staff Table")  # the new export alone
    before = read_totals(spark, totals).collect()
    store_export_totals(staff.filter(is_new), totals, Settings())  # the same export again
    assert_same_rows(read_totals(spark, totals).collect(), before)


def test_lines_of_a_derived_export_are_computed_once(spark, scratch):
    """These made-up head counts change whenever they are computed: totals and lines agree only if that happens once."""
    folder, totals = data_dir("sf0.001"), f"{scratch}/totals"
    newly_drawn = F.udf(lambda: float(secrets.randbelow(1000)), "double").asNondeterministic()
    staff = read_table(spark, folder, "staff_positions").filter("source_file = 'staff_export_fy2022.xlsx'")
    roll_over(spark, folder, f"{scratch}/out", totals, staff.withColumn("head_ct", newly_drawn()))
    lines = [spark.read.schema("head_ct double").parquet(f"{scratch}/out/{t}").select("head_ct") for t in ("Staff Table", "Quarantine/staff_out_of_universe")]
    heads = [t.agg(F.sum("head_ct")).first()[0] for t in (lines[0].unionAll(lines[1]), read_totals(spark, totals))]
    assert heads[0] == heads[1] > 0


def test_the_latest_year_reads_its_own_partitions(spark, scratch, capsys):
    folder, path = data_dir("sf0.001"), f"{scratch}/totals"
    store_export_totals(read_table(spark, folder, "staff_positions"), path, Settings())
    latest = jobs.staff_fact_latest_year(spark, folder, totals=read_totals(spark, path))
    assert_same_rows(latest.collect(), jobs.staff_fact_latest_year(spark, folder).collect())
    latest.explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: \[.*fiscal_year#\d+ = 2022", plan)


def test_an_export_with_other_columns_changes_nothing(spark, scratch):
    staff = read_table(spark, data_dir("sf0.001"), "staff_positions")
    with pytest.raises(CheckFailed):
        roll_over(spark, data_dir("sf0.001"), f"{scratch}/out", f"{scratch}/totals", staff.drop("head_ct"))
    assert os.listdir(scratch) == []
