"""Data checks that stop a run when an input or an intermediate is inconsistent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType


class CheckFailed(RuntimeError):
    """Raised when a data check does not hold."""


HEADER_CHECK_SCHEMA = StructType(
    [
        StructField("position", IntegerType(), False),
        StructField("name_first", StringType(), True),
        StructField("name_second", StringType(), True),
        StructField("same", BooleanType(), True),
    ]
)


def compare_headers(spark: SparkSession, a: list[str], b: list[str]) -> DataFrame:
    """Column names of two inputs side by side, position by position (schema only, no scan)."""
    rows = [(i + 1, n, b[i] if i < len(b) else None, i < len(b) and n == b[i]) for i, n in enumerate(a)]
    return spark.createDataFrame(rows, HEADER_CHECK_SCHEMA)


def require_same_headers(first: list[str], second: list[str]) -> None:
    if first != second:
        raise CheckFailed(f"inputs differ in columns: {first} vs {second}")


def assert_uniform(df: DataFrame, count_col: str, message: str) -> DataFrame:
    """Attach a run-time assertion that ``count_col`` holds a single value.

    The check is a scalar subquery evaluated with the plan, so it costs one
    small aggregate and fails the job (not the driver) when it does not hold.
    """
    spread = df.select((F.max(count_col) - F.min(count_col)).alias("d")).scalar()
    ok = F.coalesce(spread, F.lit(0)) == 0
    return df.withColumn("__ok", F.when(ok, F.lit(True)).otherwise(F.raise_error(F.lit(message)))).filter(
        F.col("__ok")
    ).drop("__ok")
