"""Exact search for the vectors of largest inner product, in buckets of similar length.

A query's k-th best product so far and the greatest length in a bucket give the
least cosine that a vector of that bucket needs.  Where it is high, single
coordinates rule most vectors out; where it is low, only short vectors are
skipped.  What is left is verified by its product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffrate.llm.common import read_table, stored

BLOCK = "block long, ids binary, vectors binary, width int, longest double"
NARROW = 0.8  # from this cosine on, coordinates prune better than lengths
NO_SCORE = -(1 << 62)


def _blocks(vectors: DataFrame, name: str, rows: int) -> DataFrame:
    """Vectors packed into blocks of at most ``rows``.

    Blocks are numbered in the order of the partitions that they come from.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        for k in range(0, table.num_rows, rows):
            part = table.slice(k, rows)
            lists = part["vector"].to_pylist()
            width = max(map(len, lists))
            matrix = np.array([v + [0] * (width - len(v)) for v in lists], "<i8").reshape(len(lists), width)
            length = np.sqrt((matrix.astype(float) ** 2).sum(axis=1))
            order = np.lexsort((part["id"].to_numpy(), -length))
            yield pa.RecordBatch.from_arrays(
                [pa.array([(TaskContext.get().partitionId() << 32) + k]), pa.array([part["id"].to_numpy()[order].tobytes()]), pa.array([matrix[order].tobytes()]), pa.array([width], pa.int32()), pa.array([length.max()])],
                [c.split()[0] for c in BLOCK.split(", ")],
            )

    blocks = stored(vectors.mapInArrow(packed, BLOCK))
    return blocks.select(F.col("block").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in ("ids", "vectors", "width", "longest")])


def _matrix(vectors: bytes, width: int) -> np.ndarray:
    return np.frombuffer(vectors, "<i8").reshape(-1, width) if width else np.zeros((0, 0), np.int64)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products: by floating point where every sum stays below 2**53."""
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), np.int64)
    if float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def best_of_bucket(queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector, score) of each query's best ``k`` vectors of one bucket with at least its score ``least``.

    ``vectors`` are sorted by falling length.
    """
    width = max(queries.shape[1], vectors.shape[1])
    queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
    vectors = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    own = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
    length = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.where(own * length[0] > 0, (least - 0.5) / (own * length[0]), np.where(least > 0, 2.0, -1.0))
    found = []

    def keep(rows: np.ndarray, columns: np.ndarray, scores: np.ndarray) -> None:
        good = (scores >= least[rows]) & (ids[columns] != query_ids[rows])
        rows, columns, scores = rows[good], columns[good], scores[good]
        order = np.lexsort((ids[columns], -scores, rows))
        rows, columns, scores = rows[order], columns[order], scores[order]
        first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]]) if len(rows) else np.zeros(0, np.int64)
        place = np.arange(len(rows)) - np.repeat(first, np.diff(np.r_[first, len(rows)]))
        found.append((query_ids[rows[place < k]], ids[columns[place < k]], scores[place < k]))

    # Coordinate pruning: the vector lies in a cone around the query, which bounds each coordinate.
    for i in np.flatnonzero((cosine >= NARROW) & (cosine <= 1)).tolist():
        unit, cone = queries[i] / own[i], np.arccos(cosine[i])
        left = np.flatnonzero(length > 0)
        for axis in np.argsort(-np.abs(unit))[:4]:
            part, angle = vectors[left, axis] / length[left], np.arccos(unit[axis].clip(-1, 1))
            low, high = np.cos(min(np.pi, angle + cone)), np.cos(max(0.0, angle - cone))
            left = left[(part >= low - 1e-9) & (part <= high + 1e-9)]
        keep(np.full(len(left), i), left, _products(queries[i : i + 1], vectors[left])[0])
    # Length pruning: shorter vectors than the least product needs are at the bucket's end.
    wide = np.flatnonzero(cosine < NARROW)
    for s in range(0, len(wide), 256):
        rows = wide[s : s + 256]
        with np.errstate(divide="ignore", invalid="ignore"):
            shortest = np.where((own[rows] > 0) & (least[rows] > 0), (least[rows] - 0.5) / own[rows], 0).min()
        part = int(np.searchsorted(-length, -shortest * (1 - 1e-9), side="right"))
        scores = _products(queries[rows], vectors[:part])
        if part > k + 1:  # one place more, as the query itself may be among them
            bound = np.partition(scores, part - k - 1, axis=1)[:, part - k - 1]
            r, c = np.nonzero(scores >= np.maximum(bound, least[rows])[:, None])
        else:
            r, c = np.nonzero(np.ones_like(scores, bool))
        keep(rows[r], c, scores[r, c])
    return tuple(map(np.concatenate, zip(*found, strict=True))) if found else (np.zeros(0, np.int64),) * 3


def _block(row: dict, name: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of the block ``name`` in a row."""
    ids, vectors = np.frombuffer(row[f"{name}_ids"], "<i8"), _matrix(row[f"{name}_vectors"], row[f"{name}_width"])
    return ids, vectors if len(vectors) else np.zeros((len(ids), 0), np.int64)


def block_pairs(queries: DataFrame, vectors: DataFrame, k: int, block_rows: int) -> DataFrame | None:
    """Blocks of queries beside each bucket of vectors that may hold one of their ``k`` best; None without vectors."""
    plain = lambda df: df.where("id is not null and vector is not null").select("id", "vector")
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    ranged = plain(vectors).withColumn("length", length).repartitionByRange(F.desc("length"), "id").select("id", "vector")
    buckets = _blocks(ranged, "bucket", block_rows)
    asked = _blocks(plain(queries), "query", block_rows)
    longest = {r.bucket: r.bucket_longest for r in buckets.select("bucket", "bucket_longest").collect()}  # one for thousands of vectors
    if not longest:
        return None

    # The longest vectors give each query a score that the other buckets must reach: one block of bounded size.
    opening = queries.sparkSession.sparkContext.broadcast(buckets.where(F.col("bucket") == max(longest, key=longest.get)).first().asDict())

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, v = _block(opening.value, "bucket")
        for batch in batches:
            for row in batch.to_pylist():
                ids, q = _block(row, "query")
                a, _, s = best_of_bucket(q, ids, np.full(len(ids), NO_SCORE), v, of, k)
                order = np.lexsort((-s, a))
                a, s = a[order], s[order]
                places = np.searchsorted(a, ids) + k - 1
                full = places < np.searchsorted(a, ids, side="right")
                least = np.where(full, s[np.minimum(places, len(s) - 1)] if len(s) else NO_SCORE, NO_SCORE)
                # No product exceeds that of the lengths: shorter buckets hold nothing for this block.
                own = np.sqrt((q.astype(float) ** 2).sum(axis=1))
                needed = np.where((least > 0) & (own > 0), least / np.maximum(own, 1e-300), 0).min() * (1 - 1e-9)
                yield pa.RecordBatch.from_arrays([pa.array([row["query"]], pa.int64()), pa.array([least.astype("<i8").tobytes()]), pa.array([float(needed)])], ["of", "least", "needed"])

    least = stored(asked.mapInArrow(opened, "of long, least binary, needed double"))
    reachable = F.filter(F.array(*[F.struct(F.lit(b).alias("bucket"), F.lit(x).alias("longest")) for b, x in longest.items()]), lambda b: b["longest"] >= F.col("needed"))
    ready = asked.join(least.withColumn("bucket", F.explode(reachable["bucket"])), F.col("query") == F.col("of"))
    return ready.join(buckets, "bucket")


def largest_products(queries: DataFrame, vectors: DataFrame, k: int = 20, block_rows: int = 8192) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors of largest inner product with each query.

    Both tables have id (long) and vector (array<long>); shorter vectors count
    as filled up with zeros.  Ties go to the smaller id, and a query's own id is
    no candidate for it.  Null ids and vectors take no part.  A query with fewer
    than ``k`` candidates gets all of them.  Other columns are not read.
    """
    pairs = block_pairs(queries, vectors, k, block_rows)
    if pairs is None:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                (ids, q), (of, v) = _block(row, "query"), _block(row, "bucket")
                found = best_of_bucket(q, ids, np.frombuffer(row["least"], "<i8"), v, of, k)
                yield pa.RecordBatch.from_arrays([*map(pa.array, found)], ["query_id", "vec_id", "score"])

    found = pairs.repartition(F.col("query"), F.col("bucket")).mapInArrow(compared, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best partners, by inner product in 64ths, of every twentieth vector among all others."""
    table = read_table(spark, folder, "embeddings")
    value = F.col("embedding")
    whole = value.isNotNull() & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = table.where(whole).select(F.col("vec_id").alias("id"), F.transform(value, lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    return largest_products(vectors.where("id % 20 = 0"), vectors)
