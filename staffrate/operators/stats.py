"""Group statistics: z-scores, empirical percentiles, quantiles, latest rows.

Additive statistics (mean, sample standard deviation, counts) are computed by
``groupBy`` with map-side partial aggregation and joined back, never by a
window, so a large group is never buffered in one task.  Rank statistics
(empirical CDF) and exact quantiles live in :mod:`.ordering`, where no group
is gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import col, ieee_div
from .joins import null_safe_join


def group_mean_sd(df: DataFrame, value: str, by: Sequence[str], mean: str, sd: str) -> DataFrame:
    """Mean and sample standard deviation of ``value`` per group (sd NULL for one row)."""
    return df.groupBy(*by).agg(F.avg(value).alias(mean), F.stddev_samp(value).alias(sd))


def zscore(df: DataFrame, value: str, by: Sequence[str], out: str) -> DataFrame:
    """Standardise ``value`` within each group with the sample standard deviation.

    A group of equal values gives NaN, a one-row group NULL.  Equal values are
    told by their least and greatest, because their mean may differ from them
    in the last bit.
    """
    stats = df.groupBy(*by).agg(
        F.avg(value).alias("__mean"),
        F.stddev_samp(value).alias("__sd"),
        (F.min(value) == F.max(value)).alias("__constant"),
    )
    joined = null_safe_join(df, stats, list(by), "left")
    constant = F.col("__constant") & F.col("__sd").isNotNull() & F.col(value).isNotNull()
    score = ieee_div(F.col(value) - F.col("__mean"), F.col("__sd"))
    return joined.withColumn(out, F.when(constant, F.lit(float("nan"))).otherwise(score)).drop(
        "__mean", "__sd", "__constant"
    )


def clamped_percentile(cdf, low: float = 1, high: float = 99, offset: float = 0.0045) -> Column:
    """Whole percentile ``round_half_even((F - offset) * 100)`` clamped to [low, high]."""
    p = F.bround((col(cdf) - F.lit(offset)) * 100.0, 0)
    return F.least(F.lit(float(high)), F.greatest(F.lit(float(low)), p))


def latest_rows(df: DataFrame, key: str, period: str, cols: Sequence[str]) -> DataFrame:
    """Distinct ``(key, *cols)`` of the rows in each key's latest period (ties kept).

    The input is first reduced to distinct (key, period, cols) with map-side
    aggregation, so a key holding a large share of the rows costs no more than
    any other; the max-per-key window then runs over that small set.
    """
    reduced = df.select(key, period, *cols).distinct()
    latest = reduced.withColumn("__latest", F.max(period).over(Window.partitionBy(key)))
    return latest.filter(F.col(period) == F.col("__latest")).select(key, *cols).distinct()
