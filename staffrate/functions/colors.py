"""Diverging colour scale as pure column expressions.

A value inside ``limits`` is placed between evenly spaced colour stops and
interpolated linearly in CIE-Lab (D65 white), then written as ``#RRGGBB``.
Values outside the limits, NULL and NaN are censored to a neutral grey.  Only
the stop colours are converted in Python (once, when the plan is built); the
per-row work stays in Spark's generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


CENSORED = "#EEEEEE"

# sRGB (D65) <-> CIE XYZ matrices and the D65 reference white.
_RGB_TO_XYZ = (
    (0.4124564, 0.3575761, 0.1804375),
    (0.2126729, 0.7151522, 0.0721750),
    (0.0193339, 0.1191920, 0.9503041),
)
_XYZ_TO_RGB = (
    (3.2404542, -1.5371385, -0.4985314),
    (-0.9692660, 1.8760108, 0.0415560),
    (0.0556434, -0.2040259, 1.0572252),
)
_WHITE = (0.95047, 1.0, 1.08883)
_EPS = 6.0 / 29.0


def hex_to_lab(hex_colour: str) -> tuple[float, float, float]:
    """Convert one ``#RRGGBB`` stop to CIE-Lab (plain Python, used for constants)."""
    h = hex_colour.lstrip("#")
    rgb = [int(h[i : i + 2], 16) / 255.0 for i in (0, 2, 4)]
    lin = [c / 12.92 if c <= 0.04045 else ((c + 0.055) / 1.055) ** 2.4 for c in rgb]
    xyz = [sum(m * v for m, v in zip(row, lin)) for row in _RGB_TO_XYZ]

    def f(t: float) -> float:
        return t ** (1.0 / 3.0) if t > _EPS**3 else t / (3 * _EPS**2) + 4.0 / 29.0

    fx, fy, fz = (f(v / w) for v, w in zip(xyz, _WHITE))
    return 116.0 * fy - 16.0, 500.0 * (fx - fy), 200.0 * (fy - fz)


def _finv(t: Column) -> Column:
    return F.when(t > _EPS, t * t * t).otherwise(3 * _EPS**2 * (t - 4.0 / 29.0))


def _gamma_byte(lin: Column) -> Column:
    srgb = F.when(lin <= 0.0031308, lin * 12.92).otherwise(
        1.055 * F.pow(F.greatest(lin, F.lit(0.0)), 1.0 / 2.4) - 0.055
    )
    byte = F.round(F.least(F.lit(1.0), F.greatest(F.lit(0.0), srgb)) * 255.0, 0).cast("int")
    return F.lpad(F.hex(byte), 2, "0")


def add_diverging_colour(
    df: DataFrame,
    value: str,
    out: str,
    stops: Sequence[str] = ("#9E3D22", "#FFFFFF", "#2B5C8A"),
    limits: tuple[float, float] = (-1.0, 1.0),
    censored: str = CENSORED,
) -> DataFrame:
    """Add column ``out``: colour of ``value`` on a scale through ``stops`` over ``limits``.

    The Lab -> XYZ -> sRGB conversion runs as a chain of projections, one per
    step, so each intermediate is computed once per row.
    """
    v = F.col(value).cast("double")
    lo, hi = limits
    labs = [hex_to_lab(x) for x in stops]
    n = len(stops) - 1
    step = (hi - lo) / n
    p = f"__{out}_"
    inside = v.isNotNull() & ~F.isnan(v) & (v >= lo) & (v <= hi)
    # Only values inside the limits get a segment: an infinite value would
    # overflow the integer segment number.
    seg = F.when(inside, F.least(F.lit(n - 1), F.floor((v - lo) / step).cast("int")))
    staged = df.withColumn(p + "in", inside).withColumn(p + "seg", seg)
    t = (v - (F.lit(lo) + F.col(p + "seg") * step)) / step
    staged = staged.withColumn(p + "t", t)
    channels = []
    for k in range(3):
        expr = None
        for i in range(n):
            piece = F.lit(labs[i][k]) + F.col(p + "t") * (labs[i + 1][k] - labs[i][k])
            cond = F.col(p + "seg") == i
            expr = F.when(cond, piece) if expr is None else expr.when(cond, piece)
        channels.append(expr)
    staged = staged.withColumns({p + "L": channels[0], p + "a": channels[1], p + "b": channels[2]})
    fy = (F.col(p + "L") + 16.0) / 116.0
    staged = staged.withColumns(
        {p + "fy": fy, p + "fx": fy + F.col(p + "a") / 500.0, p + "fz": fy - F.col(p + "b") / 200.0}
    )
    staged = staged.withColumns(
        {p + axis: _finv(F.col(p + "f" + axis.lower())) * w for axis, w in zip(("X", "Y", "Z"), _WHITE)}
    )
    xyz = [F.col(p + "X"), F.col(p + "Y"), F.col(p + "Z")]
    staged = staged.withColumns(
        {p + f"lin{i}": xyz[0] * row[0] + xyz[1] * row[1] + xyz[2] * row[2] for i, row in enumerate(_XYZ_TO_RGB)}
    )
    hex_text = F.concat(F.lit("#"), *[_gamma_byte(F.col(p + f"lin{i}")) for i in range(3)])
    exact = None
    for i, x in enumerate(stops):
        e = v == lo + i * step
        exact = F.when(e, F.lit(x.upper())) if exact is None else exact.when(e, F.lit(x.upper()))
    colour = F.when(~F.col(p + "in"), F.lit(censored)).otherwise(F.coalesce(exact, hex_text))
    temps = [c for c in staged.columns if c.startswith(p)]
    return staged.withColumn(out, colour).drop(*temps)


def add_diverging_colours(
    df: DataFrame,
    value: str,
    forward: str = "color_fwd",
    reverse: str = "color_rev",
    stops: Sequence[str] = ("#9E3D22", "#FFFFFF", "#2B5C8A"),
    **kw,
) -> DataFrame:
    """Forward colour and the colour of the same scale with its stops reversed."""
    df = add_diverging_colour(df, value, forward, stops, **kw)
    return add_diverging_colour(df, value, reverse, tuple(reversed(stops)), **kw)
