"""Hard negatives for contrastive training: wrong partners that score almost as well as right ones.

Vectors lie in buckets of similar length.  An anchor's least useful score and
the greatest length in a bucket give the least cosine that a partner there
needs, and with it a range for each coordinate.  The bucket's sorted coordinate
lists turn the ranges of the anchor's largest coordinates into candidates;
those in all of the lists are verified by their exact products.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffrate.llm.common import stored

LEAST, MOST = -(1 << 62), 1 << 62
FOCUS = 4  # coordinates whose ranges are looked up
CELLS = 4 << 20  # products held at once


def matrix(vectors: pa.Array) -> np.ndarray:
    """The list column as rows of equal width; shorter vectors are filled up with zeros."""
    width = np.asarray(pc.list_value_length(vectors), np.int64)
    found = np.zeros((len(width), int(width.max(initial=0))), np.int64)
    found[np.arange(found.shape[1]) < width[:, None]] = np.asarray(vectors.flatten())
    return found


class Bucket:
    """Vectors with their ids, labels and lengths, and a sorted list of each coordinate that is asked for."""

    def __init__(self, rows: pa.RecordBatch | pa.Table):
        self.ids, self.labels = np.asarray(rows["id"]), np.asarray(rows["label"])
        vectors = rows["vector"]
        self.vectors = matrix(pa.concat_arrays(vectors.chunks) if isinstance(vectors, pa.ChunkedArray) and len(vectors) else vectors)
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __len__(self) -> int:
        return len(self.ids)

    @cached_property
    def real(self) -> np.ndarray:
        return self.vectors.astype(float)

    @cached_property
    def length(self) -> np.ndarray:
        return np.sqrt((self.real**2).sum(axis=1))

    @cached_property
    def units(self) -> np.ndarray:
        return self.real / np.where(self.length > 0, self.length, 1)[:, None]

    def sorted_list(self, axis: int) -> tuple[np.ndarray, np.ndarray]:
        """Values of one coordinate of the unit vectors in rising order, and the rows that hold them."""
        if axis not in self.lists:
            rows = np.argsort(self.units[:, axis], kind="stable")
            self.lists[axis] = self.units[rows, axis], rows
        return self.lists[axis]

    def widened(self, width: int) -> Bucket:
        """The same bucket with vectors of at least ``width`` coordinates."""
        if self.vectors.shape[1] < width:
            self.vectors = np.pad(self.vectors, ((0, 0), (0, width - self.vectors.shape[1])))
            for held in ("real", "length", "units"):
                self.__dict__.pop(held, None)
        return self


def products(a: Bucket, rows: np.ndarray, b: Bucket, columns: np.ndarray | slice) -> np.ndarray:
    """Exact inner products: by floating point where every sum stays below 2**53."""
    if float(np.abs(a.real).max(initial=0)) * float(np.abs(b.real).max(initial=0)) * a.real.shape[1] < 2**53:
        return (a.real[rows] @ b.real[columns].T).astype(np.int64)
    return a.vectors[rows] @ b.vectors[columns].T


def candidates(anchors: Bucket, least: np.ndarray, bucket: Bucket) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(anchor row, bucket row, score) of all partners that score at least ``least`` of the anchor, and few others."""
    width = max(anchors.vectors.shape[1], bucket.vectors.shape[1])
    anchors.widened(width), bucket.widened(width)
    reach = anchors.length * bucket.length.max(initial=0)
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.where(reach > 0, (least - 0.5) / reach, np.where(least > 0, 2.0, -1.0))
    asked = np.flatnonzero(cosine <= 1 + 1e-9)  # the others need longer partners than the bucket has
    if not len(asked) or not len(bucket):
        return
    axes = np.argsort(-np.abs(anchors.units[asked]), axis=1, kind="stable")[:, :FOCUS]
    angle = np.arccos(np.take_along_axis(anchors.units[asked], axes, axis=1).clip(-1, 1))
    cone = np.arccos(cosine[asked].clip(-1, 1))[:, None]
    low, high = np.cos(np.minimum(np.pi, angle + cone)) - 1e-9, np.cos(np.maximum(0, angle - cone)) + 1e-9
    first, last = np.zeros(axes.shape, np.int64), np.full(axes.shape, len(bucket))
    for axis in np.unique(axes):
        at = axes == axis
        values, _ = bucket.sorted_list(int(axis))
        first[at], last[at] = np.searchsorted(values, low[at]), np.searchsorted(values, high[at], side="right")
    size = (last - first).min(axis=1, initial=len(bucket))
    # Where the ranges leave most of the bucket, many anchors are verified at once.
    wide = np.flatnonzero(2 * size > len(bucket))
    step = max(1, CELLS // len(bucket))
    for k in range(0, len(wide), step):
        rows = asked[wide[k : k + step]]
        scores = products(anchors, rows, bucket, slice(None))
        r, c = np.nonzero(scores >= least[rows, None])
        yield rows[r], c, scores[r, c]
    for i in np.flatnonzero((2 * size <= len(bucket)) & (size > 0)).tolist():
        narrowest = int((last[i] - first[i]).argmin())
        left = bucket.sorted_list(int(axes[i, narrowest]))[1][first[i, narrowest] : last[i, narrowest]]
        for axis, a, b in zip(axes[i].tolist(), low[i], high[i], strict=True):
            value = bucket.units[left, axis]
            left = left[(value >= a) & (value <= b)]
        scores = products(anchors, asked[i : i + 1], bucket, left)[0]
        good = scores >= least[asked[i]]
        yield np.full(int(good.sum()), asked[i]), left[good], scores[good]


class Requests:
    """For each request, the best ``k`` partners of an anchor whose scores lie from ``low`` to ``high``.

    Partners have the anchor's label, or (``same`` false) any other one.
    ``low`` rises to the k-th best score as soon as ``k`` partners are found.
    Requests are sorted by their anchor's row.
    """

    def __init__(self, anchors: Bucket, of: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, same: bool):
        self.anchors, self.of, self.low, self.high, self.k, self.same = anchors, of, low.copy(), high, k, same
        self.start = np.searchsorted(of, np.arange(len(anchors) + 1))
        self.found = np.zeros((3, 0), np.int64)  # request, partner, score

    def search(self, bucket: Bucket) -> None:
        least = np.full(len(self.anchors), MOST)
        np.minimum.at(least, self.of, self.low)
        for rows, columns, scores in candidates(self.anchors, least, bucket):
            fits = (self.anchors.labels[rows] == bucket.labels[columns]) == self.same
            fits &= self.anchors.ids[rows] != bucket.ids[columns]
            rows, columns, scores = rows[fits], columns[fits], scores[fits]
            count = self.start[rows + 1] - self.start[rows]
            each = np.repeat(np.arange(len(rows)), count)
            request = self.start[rows][each] + np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
            fits = (scores[each] >= self.low[request]) & (scores[each] <= self.high[request])
            self.keep(np.stack([request[fits], bucket.ids[columns[each[fits]]], scores[each[fits]]]))

    def keep(self, more: np.ndarray) -> None:
        """Merge further finds and cut each request to its best ``k``, ties to the smaller id; repeated rows count once."""
        if not more.shape[1]:
            return
        found = np.concatenate([self.found, more], axis=1)
        found = found[:, np.lexsort((found[1], -found[2], found[0]))]
        found = found[:, np.r_[True, (found[:, 1:] != found[:, :-1]).any(axis=0)]]
        place = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        self.found = found[:, place < self.k]
        full = found[:, place == self.k - 1]
        self.low[full[0]] = np.maximum(self.low[full[0]], full[2])


def _search_all(vectors: DataFrame, requests: Requests, names: list[str], keys: list[np.ndarray]) -> DataFrame:
    """The requests answered by every task from its own buckets: the columns ``names`` of a request, id and score."""
    # The anchors are vectors, too: what they find among themselves is the least that is worth finding.
    opening = Requests(requests.anchors, requests.of, requests.low, requests.high, requests.k, requests.same)
    opening.search(requests.anchors)
    shared = vectors.sparkSession.sparkContext.broadcast((requests.anchors, requests.of, opening.low, requests.high, requests.k, requests.same, keys))
    columns = [*names, "id", "score"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *given, keys = shared.value
        own = Requests(*given)
        for batch in batches:
            if batch.num_rows:
                own.search(Bucket(batch))
        request, partner, score = own.found
        yield pa.RecordBatch.from_arrays([*(pa.array(key[request]) for key in keys), pa.array(partner), pa.array(score)], columns)

    return vectors.mapInArrow(search, ", ".join(f"{c} long" for c in columns))


def _best(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
    return found.distinct().withColumn("rank", place).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, band: tuple[int, int] = (50, 95), block_rows: int = 4096
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) by exact search.

    Both tables have id (long), vector (array<long>) and label.  An anchor's
    positives are the ``positives`` other vectors of its label with the largest
    inner products; for each of them the ``negatives`` best vectors of other
    labels are returned whose product lies within ``band``, in per cent of the
    positive's.  Ties go to the smaller id.  An anchor without positives, and a
    positive without negatives in the band, give no rows; a negative product
    has no band.  Rows with a null in any of the three columns take no part,
    and rows that are repeated count once.  Other columns are not read.

    Anchors are compared with all vectors in blocks of about ``block_rows``:
    one block at a time is sent to the tasks, whatever the number of anchors.
    """
    plain = lambda df: df.select("id", F.col("label").cast("long").alias("label"), "vector").dropna()
    size = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    by_length = [F.desc("size"), F.col("id")]
    ranged = plain(vectors).withColumn("size", size).repartitionByRange(*by_length).sortWithinPartitions(*by_length)
    buckets = stored(ranged.drop("size"))
    asked = stored(plain(anchors).dropDuplicates(["id"]))
    blocks = -(-asked.count() // block_rows)
    result = None
    for k in range(blocks):
        block = Bucket(asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == k).toArrow())
        every = np.arange(len(block))
        unbounded = np.full(len(block), MOST)
        found = _search_all(buckets, Requests(block, every, -unbounded, unbounded, positives, True), ["anchor"], [block.ids])
        best = _best(found, ["anchor"], positives).toArrow()  # at most ``positives`` rows an anchor

        order = np.argsort(block.ids)
        anchor, positive, score = (np.asarray(best[c]) for c in ("anchor", "id", "score"))
        row = order[np.searchsorted(block.ids, anchor, sorter=order)]
        by_row = np.argsort(row, kind="stable")
        row, anchor, positive, score = row[by_row], anchor[by_row], positive[by_row], score[by_row]
        low, high = -(-band[0] * score // 100), band[1] * score // 100
        names = ["anchor_id", "positive_id", "positive_score"]
        found = _search_all(buckets, Requests(block, row, low, high, negatives, False), names, [anchor, positive, score])
        part = stored(_best(found, names, negatives))
        result = part if result is None else result.unionByName(part)
    columns = {"anchor_id": "long", "positive_id": "long", "rank": "int", "id": "long", "positive_score": "long", "score": "long"}
    if result is None:
        result = vectors.sparkSession.createDataFrame([], ", ".join(f"{c} {t}" for c, t in columns.items()))
    return result.select(*columns).withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
