"""Queries with no SQL statement of their own, checked against brute-force versions.

Each test recomputes a query's result in plain pandas / Python from the rows of
the queries it builds on (those are checked against SQL elsewhere) and compares.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from staffrate.operators.checks import CheckFailed, compare_headers, require_same_headers
from staffrate.operators.ordering import cumulative_share, running_totals
from staffrate.plans import jobs
from staffrate.session import shared_dir

from .conftest import assert_same_rows, data_dir

FOLDERS = ["sf0.01", "odd"]


# ---- header check ------------------------------------------------------------------------


@pytest.mark.parametrize("folder", FOLDERS)
def test_header_check_compares_every_position(spark, folder):
    staff = spark.read.parquet(f"{data_dir(folder)}/staff_positions.parquet")
    got = jobs.staff_header_check(spark, data_dir(folder)).orderBy("position").collect()
    names = staff.columns
    assert [tuple(r) for r in got] == [(i + 1, n, n, True) for i, n in enumerate(names)]


def test_header_check_reports_and_stops_on_a_difference(spark):
    a, b = ["fiscal_year", "system_id", "head_ct"], ["fiscal_year", "system_code"]
    got = [tuple(r) for r in compare_headers(spark, a, b).orderBy("position").collect()]
    assert got == [
        (1, "fiscal_year", "fiscal_year", True),
        (2, "system_id", "system_code", False),
        (3, "head_ct", None, False),
    ]
    with pytest.raises(CheckFailed):
        require_same_headers(a, b)


# ---- ordering operators ---------------------------------------------------------------------


def test_running_totals_match_a_sequential_scan(spark):
    rng = np.random.default_rng(7)
    n = 3000
    # Made-up rows: three groups of very different size, many tied values.
    grp = rng.choice(["a", "b", "c"], size=n, p=[0.8, 0.15, 0.05])
    val = rng.integers(0, 40, size=n).astype(float)
    wt = rng.integers(1, 5, size=n)
    ids = np.arange(n)
    pdf = pd.DataFrame({"g": grp, "v": val, "w": wt, "id": ids})
    df = spark.createDataFrame(pdf).repartition(5)
    out = running_totals(df, ["g"], ["v", "id"], weight="w", position="pos", before="before", slices=7)
    got = out.toPandas().sort_values(["g", "v", "id"]).reset_index(drop=True)
    exp = pdf.sort_values(["g", "v", "id"]).reset_index(drop=True)
    exp["pos"] = exp.groupby("g").cumcount() + 1
    exp["before"] = exp.groupby("g")["w"].cumsum() - exp["w"]
    assert got["pos"].tolist() == exp["pos"].tolist()
    assert got["before"].tolist() == exp["before"].tolist()


def test_cumulative_share_equals_cume_dist(spark):
    from pyspark.sql import Window

    rng = np.random.default_rng(11)
    n = 2000
    # Made-up rows: one group holds most rows and a third of all values are 0.
    pdf = pd.DataFrame(
        {
            "g": rng.choice(["big", "small", "one"], size=n, p=[0.9, 0.0995, 0.0005]),
            "v": np.where(rng.random(n) < 0.33, 0.0, rng.normal(size=n).round(2)),
        }
    )
    pdf.loc[0, "g"] = "one"
    df = spark.createDataFrame(pdf).repartition(4)
    got = cumulative_share(df, "v", ["g"], "share").select("g", "v", "share")
    exp = df.withColumn("share", F.cume_dist().over(Window.partitionBy("g").orderBy("v")))
    assert_same_rows(got.collect(), exp.collect(), "cumulative share")


# ---- location dimension ---------------------------------------------------------------------

LOC = [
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


def location_brute_force(detail: pd.DataFrame) -> list[tuple]:
    units = detail[LOC].astype(object).where(detail[LOC].notna(), None).drop_duplicates()
    unit_rows = [tuple(r) for r in units.itertuples(index=False)]
    names = sorted({r[7] for r in unit_rows}, key=lambda x: (x is None, x or ""))
    region_rows = []
    for k, name in enumerate(names, start=1):
        members = [r for r in unit_rows if r[7] == name]
        first = min(members, key=lambda r: (r[0] is None, r[0] or "", r[1] if r[1] is not None else -1))
        region_rows.append(
            (f"NX-0{k}", first[1] + 13, "(All LEAs)", "(All LEAs)", "(All Counties)", first[5], first[6], name, None, None, None)
        )
    overall = [("NX-00", 1300000) + region_rows[0][2:6] + (None, "All State RESAs", None, None, None)]
    out = []
    for r in overall + region_rows + unit_rows:
        short = r[7].replace(" RESA", "") if r[7] is not None else None
        out.append(tuple(r) + (short,))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_location_dimension(spark, folder):
    detail = jobs.unit_code_detail(spark, data_dir(folder)).select(*LOC).toPandas()
    got = jobs.location_dimension(spark, data_dir(folder)).collect()
    assert_same_rows(got, location_brute_force(detail), f"location_dimension on {folder}")


# ---- colours ---------------------------------------------------------------------------------------


def _srgb_to_lin(c: float) -> float:
    return c / 12.92 if c <= 0.04045 else ((c + 0.055) / 1.055) ** 2.4


def _lin_to_srgb(c: float) -> float:
    return 12.92 * c if c <= 0.0031308 else 1.055 * c ** (1 / 2.4) - 0.055


M_RGB_XYZ = np.array(
    [[0.4124564, 0.3575761, 0.1804375], [0.2126729, 0.7151522, 0.0721750], [0.0193339, 0.1191920, 0.9503041]]
)
WHITE = np.array([0.95047, 1.0, 1.08883])


def hex_to_lab(h: str) -> np.ndarray:
    rgb = np.array([_srgb_to_lin(int(h[i : i + 2], 16) / 255) for i in (1, 3, 5)])
    xyz = M_RGB_XYZ @ rgb / WHITE
    f = np.where(xyz > (6 / 29) ** 3, np.cbrt(xyz), xyz / (3 * (6 / 29) ** 2) + 4 / 29)
    return np.array([116 * f[1] - 16, 500 * (f[0] - f[1]), 200 * (f[1] - f[2])])


def lab_to_rgb(lab: np.ndarray) -> list[float]:
    fy = (lab[0] + 16) / 116
    f = np.array([fy + lab[1] / 500, fy, fy - lab[2] / 200])
    xyz = np.where(f > 6 / 29, f**3, 3 * (6 / 29) ** 2 * (f - 4 / 29)) * WHITE
    lin = np.linalg.solve(M_RGB_XYZ, xyz)
    return [min(255.0, max(0.0, _lin_to_srgb(max(0.0, c)) * 255)) for c in lin]


def colour_brute_force(z, stops) -> str | list[float]:
    if z is None or math.isnan(z) or z < -1 or z > 1:
        return "#EEEEEE"
    for i, edge in enumerate((-1.0, 0.0, 1.0)):
        if z == edge:
            return stops[i].upper()
    i = 0 if z < 0 else 1
    t = z - (-1.0 + i)
    lab = hex_to_lab(stops[i]) + t * (hex_to_lab(stops[i + 1]) - hex_to_lab(stops[i]))
    return lab_to_rgb(lab)


def assert_colour(got: str, expected) -> None:
    if isinstance(expected, str):
        assert got == expected
        return
    assert got.startswith("#") and len(got) == 7 and got == got.upper()
    for k, e in enumerate(expected):
        assert abs(int(got[1 + 2 * k : 3 + 2 * k], 16) - e) <= 1.0, (got, expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_unit_group_colours(spark, folder):
    stops = ("#9E3D22", "#FFFFFF", "#2B5C8A")
    rates = jobs.unit_group_rates(spark, data_dir(folder))
    got = jobs.unit_group_colors(spark, data_dir(folder)).collect()
    assert len(got) == rates.count()
    for r in got:
        z = r["z"]
        assert_colour(r["color_fwd"], colour_brute_force(z, stops))
        assert_colour(r["color_rev"], colour_brute_force(z, tuple(reversed(stops))))


def test_colours_of_made_up_scores(spark):
    stops = ("#9E3D22", "#FFFFFF", "#2B5C8A")
    from staffrate.functions.colors import add_diverging_colours

    zs = [None, float("nan"), -1.0, -0.999, -0.5, -1e-9, 0.0, 0.3, 0.999, 1.0, 1.0001, -7.0, float("inf")]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    for r in add_diverging_colours(df, "z").collect():
        assert_colour(r["color_fwd"], colour_brute_force(r["z"], stops))
        assert_colour(r["color_rev"], colour_brute_force(r["z"], tuple(reversed(stops))))


# ---- approximate quantiles -----------------------------------------------------------------------


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_quantiles_within_rank_error(spark, folder):
    rates = jobs.unit_group_rates(spark, data_dir(folder)).select(
        "fiscal_year", "cluster_group", "staff_fte_per_1000"
    ).toPandas()
    got = jobs.approx_group_rate_quantiles(spark, data_dir(folder)).collect()
    groups = rates.groupby(["fiscal_year", "cluster_group"])
    assert len(got) == groups.ngroups
    for r in got:
        vals = np.sort(groups.get_group((r["fiscal_year"], r["cluster_group"]))["staff_fte_per_1000"].to_numpy())
        n = len(vals)
        assert r["n"] == n
        tol = max(1, 0.01 * n)
        for p, q in ((0.5, r["approx_q50"]), (0.9, r["approx_q90"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks, (q, "not a member value")
            assert min(abs(k - target) for k in ranks) <= tol


# ---- region code distribution -------------------------------------------------------------------------


def ieee_div(n, d):
    if n is None or d is None:
        return None
    if d == 0:
        if math.isnan(n) or n == 0:
            return float("nan")
        return math.inf if n > 0 else -math.inf
    return n / d


def sample_sd(vals):
    if len(vals) < 2:
        return None
    if any(math.isinf(v) for v in vals):
        return float("nan")
    m = sum(vals) / len(vals)
    return math.sqrt(sum((v - m) ** 2 for v in vals) / (len(vals) - 1))


def median(vals):
    if not vals:
        return None
    s = sorted(vals)
    k = len(s)
    if k % 2:
        return s[k // 2]
    a, b = s[k // 2 - 1], s[k // 2]
    if math.isinf(a) and math.isinf(b) and a == b:
        return a
    return a + (b - a) / 2


def mean(vals):
    if not vals:
        return None
    if any(math.isinf(v) for v in vals):
        pos = any(v == math.inf for v in vals)
        neg = any(v == -math.inf for v in vals)
        return float("nan") if pos and neg else (math.inf if pos else -math.inf)
    return sum(vals) / len(vals)


def region_code_brute_force(detail: pd.DataFrame, enrol: pd.DataFrame) -> list[tuple]:
    keys = ["fiscal_year", "resa_name", "resa_num", "job_code", "title", "denom_variable"]
    d = detail[detail["resa_name"].notna()].astype(object)
    d = d.where(d.notna(), None)
    groups: dict[tuple, list] = {}
    for rec in d.to_dict("records"):
        groups.setdefault(tuple(rec[k] for k in keys), []).append(rec)
    students = {}
    for rec in enrol.astype(object).where(enrol.notna(), None).to_dict("records"):
        students.setdefault(
            (rec["fiscal_year"], rec["denom_variable"], rec["resa_num"], rec["resa_name"]), []
        ).append(rec["student_fte_count"])
    rows = []
    for key, recs in groups.items():
        fte = sum(r["fte_positions"] for r in recs if r["fte_positions"] is not None)
        heads = sum(r["head_ct"] for r in recs if r["head_ct"] is not None)
        rates = [r["staff_fte_per_1000"] for r in recs]
        rates = [v for v in rates if v is not None and not math.isnan(v)]
        fy, rn, rnum, code, title, denom = key
        for s in students.get((fy, denom, rnum, rn), [None]):
            ratio = None if fte == 0 else ieee_div(s, fte)
            per = ieee_div(fte, s)
            per = None if per is None else per * 1000
            rows.append([*key, fte, heads, mean(rates), median(rates), sample_sd(rates), len(recs), s, ratio, per])
    by_code: dict[tuple, list] = {}
    for r in rows:
        by_code.setdefault((r[0], r[3]), []).append(r[-1])
    out = []
    for r in rows:
        # NULL and NaN rates are missing: left out of the mean and sd, no score.
        vals = [v for v in by_code[(r[0], r[3])] if v is not None and not math.isnan(v)]
        v = r[-1]
        if v is None or math.isnan(v) or len(vals) < 2:
            z = None
        else:
            z = ieee_div(v - mean(vals), sample_sd(vals))
        out.append(tuple(r) + (z,))
    return out


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_region_code_distribution(spark, folder):
    path = data_dir(folder)
    detail = jobs.unit_code_detail(spark, path).toPandas()
    enrol = jobs.region_enrolment_totals(spark, path).toPandas()
    got = jobs.region_code_distribution(spark, path)
    expected = region_code_brute_force(detail, enrol)
    assert got.count() == len(expected)
    got_rows = got.collect()
    # Sums and counts exactly; statistics to 9 significant digits.
    assert_same_rows(got_rows, expected, f"region_code_distribution on {folder}")


# ---- region ratios beside the state -------------------------------------------------------------------


@pytest.mark.parametrize("folder", FOLDERS)
def test_region_group_ratios_with_state(spark, folder):
    path = data_dir(folder)
    keys = ["fiscal_year", "cluster_group", "denom_variable"]
    # Python rows keep NULL and NaN apart (pandas would not).
    left = [r.asDict() for r in jobs.region_group_ratios(spark, path).collect()]
    right = [r.asDict() for r in jobs.state_group_stats_from_regions(spark, path).collect()]
    by_key = {}
    for r in right:
        k = tuple(r[c] for c in keys)
        assert k not in by_key
        by_key[k] = r
    got = jobs.region_group_ratios_with_state(spark, path)
    right_cols = [c for c in got.columns if c not in left[0]] if left else []
    expected = []
    for r in left:
        match = by_key.get(tuple(r[c] for c in keys), {})
        both = {**r, **{c: match.get(c) for c in right_cols}}
        expected.append(tuple(both[c] for c in got.columns))
    assert_same_rows(got.collect(), expected, folder)


# ---- clustered fact, state rows and display indexes ---------------------------------------------------


@pytest.mark.parametrize("folder", FOLDERS)
def test_state_rows_copy_the_template_unit(spark, folder):
    path = data_dir(folder)
    fact = jobs.clustered_fact(spark, path).toPandas()
    state = jobs.state_template_rows(spark, path).toPandas()
    units = fact[fact["row_kind"] == "unit"]
    template = units[(units["st_leaid"] == "NX-601") & (units["fiscal_year"] == "2022")]
    assert len(state) == len(template)
    assert len(fact) == len(units) + len(state)
    assert set(state["st_leaid"]) <= {"NX-00"}
    assert set(state["resa_name"]) <= {"All State RESAs"}
    measures = ["fte_positions", "student_fte_count", "staff_fte_per_1000"]
    copied = state[["cluster_group", *[f"resa_{m}" for m in measures]]].itertuples(index=False)
    source = template[["cluster_group", *[f"state_{m}" for m in measures]]].itertuples(index=False)
    assert_same_rows([tuple(r) for r in copied], [tuple(r) for r in source], "state rows")
    for m in measures:
        assert state[m].isna().all()


def unit_order_brute_force(latest: list[dict]) -> tuple[dict, dict, dict]:
    """Unit numbers, region numbers and row counts by one sort of the units."""
    units: dict[tuple, dict] = {}
    for r in latest:
        u = units.setdefault((r["st_leaid"], r["resa_name"]), {"kind": 1, "rows": 0})
        u["kind"] = min(u["kind"], 0 if r["row_kind"] == "state" else 1)
        u["rows"] += 1
    order = sorted(units, key=lambda k: (units[k]["kind"], k[0], k[1] is None, k[1] or ""))
    lea_index = {k: i + 1 for i, k in enumerate(order)}
    regions = list(dict.fromkeys(k[1] for k in order))
    resa_index = {r: i + 1 for i, r in enumerate(regions)}
    return lea_index, resa_index, {k: units[k]["rows"] for k in order}


@pytest.mark.parametrize("folder", FOLDERS)
def test_display_indexes_follow_one_sort(spark, folder):
    path = data_dir(folder)
    latest = [
        r.asDict()
        for r in jobs.clustered_fact(spark, path).filter(F.col("fiscal_year") == "2022").collect()
    ]
    lea_index, resa_index, rows = unit_order_brute_force(latest)
    got = [r.asDict() for r in jobs.display_indexes(spark, path).collect()]
    assert len(got) == len(latest)
    per_unit: dict[int, list] = {}
    for r in got:
        key = (r["st_leaid"], r["resa_name"])
        assert r["lea_index"] == lea_index[key], key
        assert r["resa_index"] == resa_index[r["resa_name"]], key
        per_unit.setdefault(r["lea_index"], []).append((r["row_index"], r["cluster_group"]))
    # Each unit holds the next block of row numbers, its rows ordered by group.
    start = 0
    for k in sorted(per_unit):
        block = sorted(per_unit[k])
        assert [i for i, _ in block] == list(range(start + 1, start + len(block) + 1))
        groups = [g for _, g in block]
        assert groups == sorted(groups, key=lambda g: (g is None, g or ""))
        start += len(block)
    assert start == len(got)
    assert sorted(rows.values()) == sorted(len(v) for v in per_unit.values())


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_latest_year_fact_has_one_row_per_latest_fact_row(spark, folder):
    path = data_dir(folder)
    fact = jobs.clustered_fact(spark, path).filter(F.col("fiscal_year") == "2022")
    latest = jobs.latest_year_clustered_fact(spark, path)
    assert latest.count() == fact.count()
    idx = latest.select("row_index").distinct().count()
    assert idx == fact.count()


def test_dashboard_refresh_writes_every_output(spark):
    got = jobs.staffing_dashboard_refresh(spark, data_dir("sf0.001")).collect()
    shared = shared_dir(spark).removeprefix("file:")
    assert not [f for f in os.listdir(shared) if f.startswith("dashboard_tables")]  # intermediates are gone
    names = {r["output"] for r in got}
    assert {"Fact Table", "Clustered Fact Table", "Location Dimension", "Cluster Dimension"} <= names
    assert len(got) == 15
    assert all(r["rows"] > 0 for r in got)
    fact_rows = jobs.staff_fact(spark, data_dir("sf0.001")).count()
    assert {r["output"]: r["rows"] for r in got}["Fact Table"] == fact_rows


# ---- unit-years without enrolment ----------------------------------------------------------------


@pytest.mark.parametrize("folder", FOLDERS)
def test_unit_years_without_enrolment(spark, folder):
    path = data_dir(folder)
    staff: dict[tuple, list] = {}
    for r in jobs.staff_intake(spark, path).collect():
        s = staff.setdefault((r["st_leaid"], r["fiscal_year"]), [0.0, 0.0])
        s[0] += r["fte_positions"] or 0.0
        s[1] += r["head_ct"] or 0.0
    enrol: dict[tuple, list] = {}
    for r in jobs.enrolment_wide(spark, path).collect():
        enrol.setdefault((r["st_leaid"], r["fiscal_year"]), []).append(r["student_count_pk_12"])
    expected = []
    for key, (fte, heads) in staff.items():
        totals = enrol.get(key, [])
        present = [t for t in totals if t is not None]
        total = sum(present) if present else None
        if total is None or total == 0:
            expected.append((*key, fte, heads, len(totals), total))
    got = jobs.unit_years_without_enrolment(spark, path).collect()
    assert_same_rows(got, expected, f"unit_years_without_enrolment on {folder}")


def test_group_quantiles_equal_percentile(spark):
    from staffrate.operators.ordering import group_quantiles

    rng = np.random.default_rng(5)
    n = 3000
    # Made-up values: a dominant group, ties, a one-row group, NULLs and infinities.
    vals = np.where(rng.random(n) < 0.3, 0.0, rng.normal(10, 3, size=n).round(1))
    rows = [(g, float(v)) for g, v in zip(rng.choice(["big", "mid"], size=n, p=[0.9, 0.1]), vals)]
    rows += [("one", 4.0), ("mid", None), ("inf", float("inf")), ("inf", 1.0), ("inf", 2.0), ("inf", float("inf"))]
    df = spark.createDataFrame(rows, "g string, v double").repartition(3)
    probs = [(0.1, "q10"), (0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90")]
    got = group_quantiles(df, "v", ["g"], probs).select("g", *[n for _, n in probs])
    exp = df.groupBy("g").agg(F.percentile("v", [p for p, _ in probs]).alias("q")).select(
        "g", *[F.col("q")[i].alias(name) for i, (_, name) in enumerate(probs)]
    )
    assert_same_rows(got.collect(), exp.collect(), "group quantiles")


# ---- late corrections --------------------------------------------------------------------------------


@pytest.mark.parametrize("folder", FOLDERS)
def test_staff_late_corrections(spark, folder):
    import pyarrow.parquet as pq

    path = data_dir(folder)
    staff = pq.read_table(f"{path}/staff_positions.parquet").to_pylist()
    districts = pq.read_table(f"{path}/districts.parquet").to_pylist()
    home = {d["st_leaid"] for d in districts if d["mstate"] == "NX"}
    first, second = "staff_export_fy2017_fy2021.xlsx", "staff_export_fy2022.xlsx"
    first_years = {r["fiscal_year"] for r in staff if r["source_file"] == first}
    acc: dict[tuple, list] = {}
    for r in staff:
        key = (r["fiscal_year"], "NX-" + r["system_id"], r["job_code"])
        if r["fiscal_year"] not in first_years or key[1] not in home or r["source_file"] not in (first, second):
            continue
        a = acc.setdefault(key, [0.0, 0.0, 0, 0.0, 0.0, 0, None])
        i = 0 if r["source_file"] == first else 3
        a[i] += r["fte_positions"] or 0.0
        a[i + 1] += r["head_ct"] or 0.0
        a[i + 2] += 1
        if i == 3 and (a[6] is None or r["extracted_at"] > a[6]):
            a[6] = r["extracted_at"]
    expected = [(*k, *v) for k, v in acc.items() if v[5] > 0]
    got = jobs.staff_late_corrections(spark, path).collect()
    assert_same_rows(got, expected, f"staff_late_corrections on {folder}")


# ---- reported titles per code ------------------------------------------------------------------------


@pytest.mark.parametrize("folder", FOLDERS)
def test_code_title_variants(spark, folder):
    import pyarrow.parquet as pq

    path = data_dir(folder)
    staff = pq.read_table(f"{path}/staff_positions.parquet").to_pylist()
    districts = pq.read_table(f"{path}/districts.parquet").to_pylist()
    home = {d["st_leaid"] for d in districts if d["mstate"] == "NX"}
    codes = pq.read_table(f"{path}/job_codes.parquet").to_pylist()
    dictionary = {}
    for c in codes:
        code = str(c["job_code"])
        code = "0" + code if len(code) == 2 else code
        dictionary[code] = c["title"].strip()
    acc: dict[tuple, list] = {}
    sources = {"staff_export_fy2017_fy2021.xlsx", "staff_export_fy2022.xlsx"}
    for r in staff:
        unit = "NX-" + r["system_id"]
        if unit not in home or r["source_file"] not in sources:
            continue
        a = acc.setdefault((r["job_code"], r["job_title"]), [0, set()])
        a[0] += 1
        a[1].add(unit)
    expected = []
    for (code, title), (lines, units) in acc.items():
        d = dictionary.get(code)
        same = None if title is None or d is None else title.strip().lower() == d.lower()
        expected.append((code, title, lines, len(units), d, same))
    got = jobs.code_title_variants(spark, path).collect()
    assert_same_rows(got, expected, f"code_title_variants on {folder}")
