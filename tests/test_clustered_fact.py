"""Every column of the clustered facts, put together in plain Python.

The parts are rows of smaller tables, each of which is checked against SQL elsewhere.
"""

from __future__ import annotations

import math

import pytest

from staffrate.plans import jobs

from .conftest import assert_same_rows, data_dir

FOLDER = "sf0.001"
UNIT_GROUP = ("st_leaid", "fiscal_year", "cluster_group")
GROUP_KEY = ("cluster_group", "cluster_codes", "denom_variable")
INDEXES = {"row_index", "lea_index", "resa_index"}


def by_key(df, *keys: str) -> dict[tuple, dict]:
    """The table's rows by their key, which must be unique."""
    rows = [r.asDict() for r in df.collect()]
    found = {tuple(r[k] for k in keys): r for r in rows}
    assert len(found) == len(rows)
    return found


def ratio_text(ratio: float | None) -> str:
    if ratio is None or math.isnan(ratio):
        return "NA:1"
    return "Inf:1" if math.isinf(ratio) else f"{round(ratio):,}:1"


@pytest.fixture(scope="module")
def fact(spark):
    df = jobs.clustered_fact(spark, data_dir(FOLDER))
    return df.columns, [r.asDict() for r in df.collect()]


def test_unit_rows_hold_unit_region_and_state_measures(spark, fact):
    columns, rows = fact
    units = [r for r in rows if r["row_kind"] == "unit"]
    table = lambda name: getattr(jobs, name)(spark, data_dir(FOLDER))
    shown = {*UNIT_GROUP, *GROUP_KEY, "row_kind"}
    for name, ranked in (("unit_group_rates", False), ("unit_group_percentiles", True), ("unit_group_colors", False), ("unit_ratio_labels", False)):
        part = table(name).withColumnRenamed("z", "staff_fte_z_score")
        held = [tuple(r[c] for c in part.columns) for r in units if not ranked or r["pctile_format"] is not None]
        assert_same_rows(held, part.collect(), name)
        shown |= set(part.columns)
    spread, medians = (by_key(table(n), "fiscal_year", "cluster_group") for n in ("group_mean_sd", "group_median_ratio"))
    regions, types = (by_key(table(n), "st_leaid") for n in ("unit_region_map", "unit_type_labels"))
    of_region = by_key(table("region_group_summary"), "fiscal_year", "resa_name", *GROUP_KEY)
    of_state = by_key(table("state_group_summary"), "fiscal_year", *GROUP_KEY)
    others = [c for c in columns if c not in shown or c.startswith("state_")]
    assert {"nmcnty", "resa_staff_fte_per_1000", "state_fte_positions", "state_lea_median_ratio", "lea_type_short"} <= set(others)
    for r in units:
        group, key = (r["fiscal_year"], r["cluster_group"]), tuple(r[c] for c in GROUP_KEY)
        place = regions.get((r["st_leaid"],), {})
        region = of_region.get((r["fiscal_year"], place.get("resa_name"), *key), {})
        state = of_state.get((r["fiscal_year"], *key), {}) if region else {}
        whole = types.get((r["st_leaid"],), {}) | place | spread[group] | medians[group]
        for level, measures in (("resa", region), ("state", state)):
            whole |= {f"{level}_{c}": v for c, v in measures.items()}
            whole[f"{level}_ratio_format"] = ratio_text(measures.get("fte_student_staff_ratio"))
        assert_same_rows([tuple(r[c] for c in others)], [tuple(whole.get(c) for c in others)], str(key))


def test_no_unit_row_is_repeated(spark, fact):
    units = [tuple(r.values()) for r in fact[1] if r["row_kind"] == "unit"]
    assert len(set(units)) == len(units) == jobs.unit_group_rates(spark, data_dir(FOLDER)).count()


def test_latest_year_adds_change_poverty_and_title_one(spark, fact):
    table = lambda name: getattr(jobs, name)(spark, data_dir(FOLDER))
    change = by_key(table("staffing_change"), "st_leaid", "cluster_group")
    poverty, title_one = by_key(table("poverty_share").distinct(), "st_leaid"), by_key(table("title_one_schools"), "st_leaid")
    latest = table("latest_year_clustered_fact")
    columns = [c for c in latest.columns if c not in INDEXES]
    expected = []
    for row in fact[1]:
        if row["fiscal_year"] == "2022":
            unit = row["st_leaid"]
            whole = change.get((unit, row["cluster_group"]), {}) | poverty.get((unit,), {}) | title_one.get((unit,), {}) | row
            expected.append(tuple(whole.get(c) for c in columns))
    assert_same_rows(latest.select(columns).collect(), expected, "latest year")
    for name in ("enroll_percent_ed", "pct_title_i_schools"):
        assert latest.filter(f"{name} is not null").count() > 0
