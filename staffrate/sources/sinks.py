"""Writers for output tables.

Outputs are plain CSV folders with a header row (the format dashboard tools
read) or Parquet.  Missing values are written as empty text unless the caller
asks for another marker.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dated_name(stem: str, day: dt.date | None = None) -> str:
    """Output name stamped with the run date, e.g. ``Unit Groups Jan 08 2027``."""
    day = day or dt.date.today()
    return f"{stem} {day.strftime('%b %d %Y')}"


def write_csv(
    df: DataFrame,
    path: str,
    null_value: str = "",
    order_by: list[str] | None = None,
    mode: str = "overwrite",
) -> str:
    """Write ``df`` as a headed CSV folder; ``order_by`` sorts rows across files, missing values last."""
    out = df.orderBy(*[F.asc_nulls_last(c) for c in order_by]) if order_by else df
    (
        out.write.mode(mode)
        .option("header", True)
        .option("nullValue", null_value)
        .option("emptyValue", "")
        .csv(path)
    )
    return path


OPEN_PARTITIONS = "spark.sql.maxConcurrentOutputFileWriters"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, most_open: int = 100) -> str:
    """Write ``df``; of a partitioned table only the partitions that ``df`` holds are replaced.

    A task keeps up to ``most_open`` partitions open at a time, so that it need
    not sort its rows by partition in memory first; only rows of further
    partitions are sorted.
    """
    if not partition_by:
        df.write.mode("overwrite").parquet(path)
        return path
    conf = df.sparkSession.conf
    before = conf.get(OPEN_PARTITIONS, None)
    conf.set(OPEN_PARTITIONS, most_open)
    try:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
    finally:
        conf.unset(OPEN_PARTITIONS) if before is None else conf.set(OPEN_PARTITIONS, before)
    return path
