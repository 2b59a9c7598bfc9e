"""Input tables that arrive as comma-separated text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .tables import SCHEMAS, read_table, table_path

#: Tables of the unit universe, the lookups and the programme files.
DELIMITED = (
    "districts",
    "school_directory",
    "subgroup_enrollment",
    "job_codes",
    "job_code_groups",
    "group_short_names",
)
NO_VALUE = "\x00"  # stands for an empty field while a file is parsed; no text holds it


def read_delimited(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One comma-separated table (UTF-8 with a header line) with its declared names and types.

    An empty field is NULL and a quoted empty field an empty text; nothing is
    trimmed.  Quotes inside a quoted text are doubled, and it may hold line
    breaks, so that a file is read by one task.  A header that differs from the
    declared names, or a value that does not fit its type, stops the load.
    """
    return (
        spark.read.schema(SCHEMAS[name])
        .options(header=True, enforceSchema=False, multiLine=True, quote='"', escape='"', mode="FAILFAST")
        .options(nullValue=NO_VALUE, emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path)
    )


def load_delimited(
    spark: SparkSession, folder: str, store: str, names: tuple[str, ...] = DELIMITED
) -> dict[str, DataFrame]:
    """Load ``<folder>/<name>.csv`` of every name into Parquet tables under ``store``.

    The result can be given to any job as its ``tables``.
    """
    for name in names:
        read_delimited(spark, f"{folder}/{name}.csv", name).write.parquet(table_path(store, name))
    return {name: read_table(spark, store, name) for name in names}
