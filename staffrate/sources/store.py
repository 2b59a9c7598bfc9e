"""Stored staff lines, partitioned by fiscal year, and stored staff totals of every export.

Each export replaces exactly the fiscal years it holds (dynamic partition
overwrite): years the export does not mention keep their stored rows, and
re-running a load rewrites the same partitions with the same rows, so a load
interrupted half-way is repaired by simply running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from .sinks import write_parquet
from .tables import SCHEMAS

STORED_COLUMNS = ["st_leaid", "fiscal_year", "job_code", "job_title", "head_ct", "fte_positions", "source_file"]


def replace_years(export: DataFrame, path: str) -> None:
    """Write ``export`` into the store, replacing only its fiscal-year partitions."""
    write_parquet(export.select(*STORED_COLUMNS), path, ["fiscal_year"])


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored table; the year partition keeps its text type (``2017``, not 2017)."""
    fields = {f.name: f for f in SCHEMAS["staff_positions"].fields}
    fields["st_leaid"] = StructField("st_leaid", StringType(), True)
    schema = StructType([fields[c] for c in STORED_COLUMNS])
    return spark.read.schema(schema).parquet(path).select(*STORED_COLUMNS)


TOTALS_KEYS = ["st_leaid", "system_name", "job_code", "job_title"]


def store_totals(totals: DataFrame, path: str) -> None:
    """Add the condensed lines of one or more exports to the store, by export and fiscal year.

    Storing an export again replaces its years, so that nothing is counted twice.
    """
    write_parquet(totals, path, ["source_file", "fiscal_year"])


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """The condensed lines of all exports stored so far."""
    texts = [StructField(c, StringType(), True) for c in (*TOTALS_KEYS, "source_file", "fiscal_year")]
    measures = [StructField(c, DoubleType(), True) for c in ("fte_positions", "head_ct")]
    return spark.read.schema(StructType([*texts, *measures])).parquet(path)
