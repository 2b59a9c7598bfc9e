"""Positions and running totals in a sort order, computed without a single-task window.

A window with no partition key, or one whose partitions grow with the data
(every unit of a year and group), sends all its rows through one task.  Here
the rows are range-partitioned on the sort order instead, so each task holds
one contiguous slice; per-slice counts (at most one row per group and slice)
give each slice its starting offset, and a running total inside each slice
finishes the job.  Every step is bounded by the slice size, the number of
slices or the number of groups, never by the size of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

_PID, _MID = "__slice", "__seq"


def _sort_columns(order: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence,
    weight: str | None = None,
    position: str = "position",
    before: str = "weight_before",
    slices: int | None = None,
) -> DataFrame:
    """Add ``position`` (1-based row number within ``by`` in ``order``) and
    ``before`` (sum of ``weight`` over the rows ahead of this one in its group).

    Rows that tie on ``order`` are numbered in an arbitrary but fixed order.
    The range-partitioned copy is checkpointed so that slice ids and sequence
    numbers stay the same in every branch that reads them, also when a lost
    executor forces a recomputation.
    """
    keys = [*_sort_columns(by), *_sort_columns(order)]
    n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, *keys).sortWithinPartitions(*keys))
    tagged = ranged.select(
        "*", F.spark_partition_id().alias(_PID), F.monotonically_increasing_id().alias(_MID)
    )
    w = F.col(weight) if weight else F.lit(1)
    # One row per group and slice: at most groups + slices rows in all.
    per_slice = tagged.groupBy(*by, _PID).agg(
        F.count(F.lit(1)).alias("__rows"), F.sum(w).alias("__weight")
    )
    ahead = Window.partitionBy(*by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(
        *by,
        _PID,
        F.coalesce(F.sum("__rows").over(ahead), F.lit(0)).alias("__row_off"),
        F.coalesce(F.sum("__weight").over(ahead), F.lit(0)).alias("__weight_off"),
    )
    in_slice = Window.partitionBy(*by, _PID).orderBy(_MID)
    local = tagged.withColumn("__local_pos", F.row_number().over(in_slice)).withColumn(
        "__local_before",
        F.coalesce(F.sum(w).over(in_slice.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    # ``offsets`` holds one row per group and slice, so it is broadcast.
    joined = local.join(F.broadcast(offsets), [*by, _PID], "left")
    return joined.withColumn(position, F.col("__row_off") + F.col("__local_pos")).withColumn(
        before, F.col("__weight_off") + F.col("__local_before")
    ).drop(_PID, _MID, "__rows", "__weight", "__row_off", "__weight_off", "__local_pos", "__local_before")


def cumulative_share(df: DataFrame, value: str, by: Sequence[str], out: str) -> DataFrame:
    """Add ``out``: share of the group's rows whose ``value`` is <= this row's value.

    The same figure as ``cume_dist()`` over ``partitionBy(by).orderBy(value)``
    (ties share the top).  Rows are range-partitioned by group and value, so
    that ties lie in one slice; each row counts those up to its value in its
    own slice and adds the slices ahead.  Nothing is joined on the value.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, *by, value)).withColumn(_PID, F.spark_partition_id())
    # One row per group and slice: at most groups + slices rows in all.
    per_slice = ranged.groupBy(*by, _PID).agg(F.count(F.lit(1)).alias("__rows"))
    ahead = Window.partitionBy(*by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(
        *by,
        _PID,
        F.coalesce(F.sum("__rows").over(ahead), F.lit(0)).alias("__ahead"),
        F.sum("__rows").over(Window.partitionBy(*by)).alias("__size"),
    )
    up_to = Window.partitionBy(*by, _PID).orderBy(value).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = ranged.withColumn("__local", F.count(F.lit(1)).over(up_to))
    joined = counted.join(F.broadcast(offsets), [*by, _PID], "left")
    share = (F.col("__ahead") + F.col("__local")) / F.col("__size")
    return joined.withColumn(out, share).drop(_PID, "__local", "__ahead", "__size").select(*df.columns, out)


def group_quantiles(df: DataFrame, value: str, by: Sequence[str], probs: Sequence[tuple[float, str]]) -> DataFrame:
    """Exact quantiles of ``value`` per group, one column per ``(p, name)``.

    The same figures as Spark's ``percentile`` (linear interpolation between
    the order statistics at 0-based positions ``floor`` and ``ceil`` of
    ``(n - 1) * p``; NULLs ignored), without merging a group's values in one
    buffer: distinct values are counted per group, their running positions
    come from :func:`running_totals`, and each wanted position is located by a
    range condition against a broadcast table of targets holding one row per
    group and probability.
    """
    # NULL values stay as rows of weight 0: they hold no position, but a group
    # with only NULLs still appears (with NULL quantiles).  Sizes and groups
    # come from the stored copy, so the input plan runs once.
    counts = df.groupBy(*by, value).agg(F.count(value).alias("__ties"))
    ordered = running_totals(counts, by, [value], weight="__ties", before="__below").drop("position")
    sizes = ordered.groupBy(*by).agg(F.sum("__ties").alias("__n"))
    targets = sizes.select(
        *by,
        F.explode(
            F.array(*[F.struct(F.lit(float(p)).alias("p"), F.lit(name).alias("name")) for p, name in probs])
        ).alias("__q"),
        "__n",
    ).select(
        *by,
        F.col("__q.name").alias("__name"),
        ((F.col("__n") - 1) * F.col("__q.p")).alias("__pos"),
    ).withColumns({"__lo": F.floor("__pos"), "__hi": F.ceil("__pos")})
    # One row per group and probability: bounded by the number of groups.
    t = F.broadcast(targets.alias("t"))
    o = ordered.alias("o")

    def covers(target: str) -> Column:
        """The distinct value's positions include the target position."""
        below, ties, k = F.col("o.__below"), F.col("o.__ties"), F.col(f"t.{target}")
        return (below <= k) & (k < below + ties)

    on = [F.col(f"o.{b}") == F.col(f"t.{b}") for b in by]
    hits = o.join(t, [*on, covers("__lo") | covers("__hi")], "inner").select(
        *[F.col(f"t.{b}").alias(b) for b in by],
        "t.__name",
        "t.__pos",
        "t.__lo",
        "t.__hi",
        F.when(covers("__lo"), F.col(f"o.{value}")).alias("__lo_value"),
        F.when(covers("__hi"), F.col(f"o.{value}")).alias("__hi_value"),
    )
    picked = hits.groupBy(*by, "__name", "__pos", "__lo", "__hi").agg(
        F.max("__lo_value").alias("__a"), F.max("__hi_value").alias("__b")
    )
    a, b, pos, lo, hi = (F.col(c) for c in ("__a", "__b", "__pos", "__lo", "__hi"))
    q = F.when((lo == hi) | (a == b), a).otherwise((hi - pos) * a + (pos - lo) * b)
    wide = picked.groupBy(*by).agg(*[F.max(F.when(F.col("__name") == name, q)).alias(name) for _, name in probs])
    return sizes.select(*by).join(wide, list(by), "left")
