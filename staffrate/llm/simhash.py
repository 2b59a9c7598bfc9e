"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two fingerprints within the radius meet in the middle: each emits every variant
within half the radius, and a shared variant brings them together without
comparing all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffrate.llm.common import id_and_text, kept_columns, read_table, slices, stored, texts_as_bytes
from staffrate.llm.components import connected_components

BITS = 64
SEED = 42


def fingerprint(text: bytes, width: int) -> int:
    """64-bit SimHash of the text's word shingles; zero for a text without words."""
    words = text.lower().split()  # of bytes: A-Z only, ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    width = min(width, len(words))
    n, digest, ones = len(words) - width + 1, xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for k in range(0, n, 1 << 16):
        m = min(n, k + (1 << 16))
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[k:m].tolist(), ends[k + width - 1 : m + width - 1].tolist(), strict=True)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def simhash_fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, fingerprint) of every row; null texts count as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([fingerprint(t, width) for t in texts_as_bytes(batch)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["doc_id", "fingerprint"])

    return id_and_text(docs).mapInArrow(hashed, "doc_id long, fingerprint long")


def ball_links(nodes: DataFrame, radius: int) -> DataFrame:
    """Edges (a, b) that link all of ``nodes`` (node, fingerprint; distinct) within ``radius`` bits.

    Fingerprints that share a variant are at most two half radii apart, so each
    of them is linked to the least node of the variant rather than to one another.
    """
    if radius % 2 or radius < 0:
        raise ValueError("the radius must be even: both sides emit variants within half of it")
    masks = [sum(1 << b for b in bits) for n in range(radius // 2 + 1) for bits in combinations(range(BITS), n)]
    signed = F.array(*(F.lit(m - (1 << BITS) if m >> (BITS - 1) else m).cast("long") for m in masks))
    variants = nodes.select("node", "fingerprint", F.explode(F.transform(signed, lambda m: F.col("fingerprint").bitwiseXOR(m))).alias("variant"))
    first = F.min(F.struct("node", "fingerprint")).over(Window.partitionBy("variant"))
    met = variants.withColumn("first", first).where("node <> first.node")
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("first.fingerprint"))) <= radius
    return met.where(near).select(F.col("node").alias("a"), F.col("first.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``docs``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    component_id is the smallest doc_id that links lead to, the row's own
    included.  Null and empty texts have fingerprint zero and are linked like
    any other.  Rows that repeat a doc_id get a row each, by their own texts; a
    row without doc_id has no component.  Columns other than doc_id and text are not read.
    """
    prints = stored(simhash_fingerprints(docs, width))
    nodes = stored(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    components = connected_components(ball_links(nodes, radius))
    by_print = nodes.join(components, "node", "left").select(F.col("fingerprint").alias("of"), F.coalesce("component", "node").alias("component_id"))
    joined = prints.join(by_print, prints["fingerprint"] == by_print["of"], "left")
    return joined.select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one document, the one of smallest doc_id, of each group of near copies.

    Rows without doc_id stay.
    """
    found = near_duplicates(docs, width, radius).withColumn("stays", F.col("doc_id") == F.col("component_id"))
    return kept_columns(docs, found, "stays")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hex digits) and group of near copies of each document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
