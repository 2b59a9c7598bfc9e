"""Exact deduplication of documents with counting quotient filters.

Every partition builds a counting quotient filter of its texts' fingerprints;
the filters merge without loss, and only texts whose fingerprint is counted
more than once travel to the comparison of their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffrate.llm.common import kept_columns, read_table, stored
from staffrate.llm.quotient_filter import build_filters, marked, repeated_bitmap, slice_bits_for

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def plain_text() -> Column:
    """The column ``text`` with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " ")


def exact_duplicates(docs: DataFrame, most_bits: int = 30) -> DataFrame:
    """For each row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after each run of white space is
    replaced by one space; a null text counts as empty.  The smallest doc_id of
    equal texts stays.  Rows that repeat a doc_id each get their own result
    row; rows without doc_id take part in no group and are kept.  Columns other
    than doc_id and text are not read.  An empty table gives an empty result.

    The broadcast bitmap that tells which texts may have a copy grows with the
    number of repeated fingerprints, up to 2**``most_bits`` bits.
    """
    spark = docs.sparkSession
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), plain_text().alias("text"))
    digests = stored(plain.select("doc_id", F.xxhash64("text").alias("fingerprint"), F.sha2("text", 256).alias("text_sha256")))

    bits = slice_bits_for(digests)
    filters = build_filters(digests.where("doc_id is not null").select("fingerprint"), lambda b: np.asarray(b.column(0)).view(np.uint64), bits)
    bitmap = repeated_bitmap(filters, bits, most_bits)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(marked(bitmap.value, np.asarray(batch.column(2)).view(np.uint64))))

    suspects = plain.where("doc_id is not null").withColumn("fingerprint", F.xxhash64("text")).mapInArrow(candidates, "doc_id long, text string, fingerprint long")
    # Grouping by the text itself compares the bytes; copies within a task collapse before the shuffle.
    same = suspects.groupBy("fingerprint", "text").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    same = stored(same.select(F.sha2("text", 256).alias("same_sha256"), "keep_id", "group_size"))
    joined = digests.join(same, (digests["text_sha256"] == same["same_sha256"]) & digests["doc_id"].isNotNull(), "left")
    keep_id = F.coalesce("keep_id", "doc_id")
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(keep_id == F.col("doc_id"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the later copies of equal texts; its columns stay as they are.

    Of rows that repeat both doc_id and text one stays.  Rows without doc_id all stay.
    """
    found = exact_duplicates(docs)
    stay = kept_columns(docs, found, "kept")
    twice = found.where("kept and doc_id is not null").groupBy(F.col("doc_id").alias("__twice_id")).count().where("count > 1")
    twice = stored(twice.select("__twice_id"))
    if twice.isEmpty():
        return stay
    same = stay["doc_id"] == twice["__twice_id"]
    digest = F.sha2(plain_text(), 256)
    one = stay.join(twice, same, "left_semi").withColumn("__digest", digest).dropDuplicates(["doc_id", "__digest"]).drop("__digest")
    return stay.join(twice, same, "left_anti").unionByName(one)


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each document of the folder's ``documents`` table."""
    return exact_duplicates(read_table(spark, folder, "documents"))
