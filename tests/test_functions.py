"""Column functions: IEEE division, exact sums, text, labels and colours."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from staffrate.functions.colors import CENSORED, add_diverging_colours, hex_to_lab
from staffrate.functions.labels import add_ratio_columns, percentile_label, thousands_ratio_text
from staffrate.functions.numeric import exact_sum, ieee_div, sum_or_zero, sum_strict
from staffrate.functions.text import paste, remove_all, trim_space, zero_pad_code

INF = float("inf")


def test_ieee_division(spark):
    rows = spark.createDataFrame(
        [(1.0, 0.0), (0.0, 0.0), (-1.0, 0.0), (None, 1.0), (1.0, None), (1.0, 2.0), (float("nan"), 0.0)],
        "n double, d double",
    )
    got = [r[0] for r in rows.select(ieee_div("n", "d")).collect()]
    assert got[0] == INF and math.isnan(got[1]) and got[2] == -INF
    assert got[3] is None and got[4] is None and got[5] == 0.5 and math.isnan(got[6])


def test_sums_null_rules(spark):
    df = spark.createDataFrame(
        [("a", 1.0), ("a", None), ("b", None), ("c", 2.5), ("c", 0.1)], "g string, x double"
    )
    got = {
        r.g: (r.zero, r.strict)
        for r in df.groupBy("g").agg(sum_or_zero("x").alias("zero"), sum_strict("x").alias("strict")).collect()
    }
    assert got["a"] == (1.0, None)
    assert got["b"] == (0.0, None)
    assert got["c"] == (2.6, 2.6)


def test_exact_sum_does_not_depend_on_partitioning(spark):
    values = [(i % 7, 0.1 * (i % 13) + 0.003 * i) for i in range(5000)]
    df = spark.createDataFrame(values, "g int, x double")
    a = {r.g: r.s for r in df.repartition(3).groupBy("g").agg(exact_sum("x").alias("s")).collect()}
    b = {r.g: r.s for r in df.repartition(11, "x").groupBy("g").agg(exact_sum("x").alias("s")).collect()}
    assert a == b


def test_exact_sum_keeps_nan_and_infinity(spark):
    df = spark.createDataFrame([(1.0,), (INF,), (None,)], "x double")
    assert df.agg(exact_sum("x")).first()[0] == INF
    df = spark.createDataFrame([(1.0,), (float("nan"),)], "x double")
    assert math.isnan(df.agg(exact_sum("x")).first()[0])


def test_text_helpers(spark):
    df = spark.createDataFrame(
        [(5, " \tTeacher \t", "State Charter Schools- Oak"), (85, "Nurse", "State Schools- Elm"), (123, None, "Pine")],
        "code int, title string, name string",
    )
    rows = df.select(
        zero_pad_code("code").alias("code"),
        trim_space("title").alias("title"),
        remove_all("name", ["State Charter Schools- ", "State Schools- "]).alias("name"),
        paste("code", "title", sep=" - ").alias("label"),
    ).collect()
    assert [r.code for r in rows] == ["5", "085", "123"]
    assert rows[0].title == "Teacher" and rows[2].title is None
    assert [r.name for r in rows] == ["Oak", "Elm", "Pine"]
    assert rows[2].label == "123 - NA"


def test_ratio_columns_edge_rows(spark):
    df = spark.createDataFrame(
        [
            (0.0, 0.0, "STUDENT_COUNT_PK_12"),
            (2.0, 0.0, "STUDENT_COUNT_KK_05"),
            (2.0, None, "STUDENT_COUNT_KK_05"),
            (1.0, 1000.0, "STUDENT_COUNT_06_08"),
            (10.0, 123456.0, None),
            (4.0, 10.0, "KK"),
        ],
        "fte_positions double, student_fte_count double, denom_variable string",
    )
    r = add_ratio_columns(df).collect()
    assert r[0].fte_student_staff_ratio is None and r[0].fte_ratio_label == "No Staff with Job Code"
    assert math.isnan(r[0].staff_fte_per_1000) and r[0].staff_fte_per_1000_label.startswith("NaN staff")
    assert r[1].staff_fte_per_1000 == INF and r[1].staff_fte_per_1000_label.startswith("Inf staff")
    assert r[1].fte_student_staff_ratio == 0.0 and r[1].fte_ratio_label == "'0:1"
    # Missing students: no ratio, so the no-staff text, although staff exist.
    assert r[2].fte_ratio_label == "No Staff with Job Code" and r[2].staff_fte_per_1000 is None
    assert r[2].staff_fte_per_1000_label == "NA staff per 1,000 students in grades Grades KK-05"
    assert r[3].staff_fte_per_1000 == 1.0
    assert r[3].staff_fte_per_1000_label == "1.00 staff per 1,000 students in grades Grades 06-08"
    assert r[4].fte_ratio_label == "'12346:1" and r[4].denom_grades == "Grades NA"
    assert r[5].fte_ratio_label == "'2:1" and r[5].denom_grades == "Grades KK"


def test_thousands_and_ordinal_labels(spark):
    df = spark.createDataFrame([(12345.6,), (INF,), (None,), (2.5,), (3.5,)], "v double")
    got = [r[0] for r in df.select(thousands_ratio_text("v", "No Staff")).collect()]
    assert got == ["12,346:1", "No Staff", "NA:1", "2:1", "4:1"]
    ps = [1, 2, 3, 4, 10, 11, 12, 13, 21, 22, 91, 99]
    df = spark.createDataFrame([(float(p), 5.0) for p in ps] + [(1.0, 0.0)], "p double, x double")
    got = [r[0] for r in df.select(percentile_label("p", "x")).collect()]
    want = ["1st", "2nd", "3rd", "4th", "10th", "11th", "12th", "13th", "21st", "22nd", "91st", "99th"]
    assert got == [f"({w} pctile)" for w in want] + [""]


def _python_colour(z: float, stops=("#9E3D22", "#FFFFFF", "#2B5C8A")) -> tuple[int, int, int]:
    """Brute-force reference: interpolate Lab in plain Python, convert back to sRGB bytes."""
    labs = [hex_to_lab(s) for s in stops]
    i = 0 if z <= 0 else 1
    t = z + 1 if i == 0 else z
    L, a, b = (labs[i][k] + t * (labs[i + 1][k] - labs[i][k]) for k in range(3))
    eps = 6 / 29
    fy = (L + 16) / 116
    f = [fy + a / 500, fy, fy - b / 200]
    white = (0.95047, 1.0, 1.08883)
    xyz = [(v**3 if v > eps else 3 * eps**2 * (v - 4 / 29)) * w for v, w in zip(f, white)]
    m = ((3.2404542, -1.5371385, -0.4985314), (-0.9692660, 1.8760108, 0.0415560), (0.0556434, -0.2040259, 1.0572252))
    out = []
    for row in m:
        lin = sum(c * v for c, v in zip(row, xyz))
        s = 12.92 * lin if lin <= 0.0031308 else 1.055 * max(lin, 0) ** (1 / 2.4) - 0.055
        out.append(round(min(1, max(0, s)) * 255))
    return tuple(out)


def test_colour_scale(spark):
    zs = [-1.0, -0.75, -0.5, -0.2, 0.0, 0.3, 0.5, 0.99, 1.0]
    odd = [1.01, -1.01, None, float("nan")]
    df = spark.createDataFrame([(z,) for z in zs + odd], "z double")
    rows = add_diverging_colours(df, "z").collect()
    by_z = {r.z: r for r in rows if r.z is not None and not math.isnan(r.z)}
    assert by_z[-1.0].color_fwd == "#9E3D22" and by_z[0.0].color_fwd == "#FFFFFF" and by_z[1.0].color_fwd == "#2B5C8A"
    assert by_z[-0.5].color_fwd == "#D79C8A" and by_z[0.5].color_fwd == "#98AAC3"
    for z in zs:
        want = _python_colour(z)
        got = by_z[z].color_fwd
        assert all(abs(int(got[1 + 2 * k : 3 + 2 * k], 16) - want[k]) <= 1 for k in range(3)), (z, got, want)
        assert by_z[z].color_rev == by_z[-z].color_fwd if -z in by_z else True
    censored = [r for r in rows if r.z is None or math.isnan(r.z) or abs(r.z) > 1]
    assert len(censored) == 4 and all(r.color_fwd == CENSORED == r.color_rev for r in censored)


@pytest.mark.parametrize("z", [-0.5, 0.25, 0.75])
def test_reversed_colour_is_forward_of_negated_value(spark, z):
    df = spark.createDataFrame([(z,), (-z,)], "z double")
    rows = {r.z: r for r in add_diverging_colours(df, "z").collect()}
    assert rows[z].color_rev == rows[-z].color_fwd


def test_colour_text_format(spark):
    df = spark.range(200).select(((F.col("id") - 100) / 100.0).alias("z"))
    rows = add_diverging_colours(df, "z").select(F.col("color_fwd").rlike("^#[0-9A-F]{6}$").alias("ok")).collect()
    assert all(r.ok for r in rows)
