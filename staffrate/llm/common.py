"""Helpers shared by the text operators: reading documents, Arrow batches, stored intermediates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffrate.session import cut_lineage


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """(doc_id, text) of every row; a null text counts as empty."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that no reader computes it again."""
    return cut_lineage(df)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about ``most_bytes`` of text, so that memory does not grow with text lengths."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.asarray(pc.binary_length(batch.column(text)).fill_null(0)).cumsum(dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            done = size[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(size, done + most_bytes, side="right")))
            yield batch.slice(first, last - first)
            first = last


def texts_as_bytes(batch: pa.RecordBatch, text: str = "text") -> list[bytes]:
    """The UTF-8 bytes of each text."""
    column = batch.column(text)
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()


def kept_columns(docs: DataFrame, verdicts: DataFrame, keep: str) -> DataFrame:
    """``docs`` without the rows whose doc_id only has verdicts with ``keep`` false.

    The columns of ``docs`` stay as they are; rows without doc_id stay.
    """
    dropped = verdicts.groupBy(F.col("doc_id").alias("__dropped_id")).agg(F.bool_or(keep).alias("keep")).where("not keep")
    return docs.join(dropped, docs["doc_id"] == dropped["__dropped_id"], "left_anti")
