"""Counting quotient filters over 64-bit fingerprints.

Each input partition builds its own filter: fingerprints are cut into a
quotient (leading bits, which name the slice of the filter) and a remainder
that is stored in sorted order with its count.  Filters of several partitions
merge without loss, slice by slice, because equal fingerprints have equal
quotients and remainders.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffrate.llm.common import stored

FILTER_SCHEMA = "slice int, remainders binary, counts binary"


def slice_bits_for(df: DataFrame) -> int:
    """Leading bits that give about as many slices as ``df`` has partitions."""
    return min(20, max(4, (df.rdd.getNumPartitions() - 1).bit_length()))


def filter_rows(fingerprints: np.ndarray, counts: np.ndarray | None, slice_bits: int) -> Iterator[pa.RecordBatch]:
    """One partition's filter: a row for each slice that holds fingerprints."""
    if not len(fingerprints):
        return
    if counts is None:
        fingerprints, counts = np.unique(fingerprints, return_counts=True)
    quotient = (fingerprints >> np.uint64(64 - slice_bits)).astype(np.int32)
    cuts = np.flatnonzero(np.diff(quotient)) + 1
    starts, ends = np.r_[0, cuts], np.r_[cuts, len(quotient)]
    counts = np.minimum(counts, 0xFFFFFFFF).astype("<u4")
    for k in range(0, len(starts), 1024):
        part = list(zip(starts[k : k + 1024], ends[k : k + 1024], strict=True))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([quotient[a] for a, _ in part], pa.int32()),
                pa.array([fingerprints[a:b].astype("<u8").tobytes() for a, b in part], pa.binary()),
                pa.array([counts[a:b].tobytes() for a, b in part], pa.binary()),
            ],
            ["slice", "remainders", "counts"],
        )


def build_filters(df: DataFrame, fingerprints_of: Callable[[pa.RecordBatch], np.ndarray], slice_bits: int) -> DataFrame:
    """A counting quotient filter for each partition of ``df``.

    ``fingerprints_of`` gives the unsigned 64-bit fingerprints of one batch.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [fingerprints_of(batch) for batch in batches]
        if held:
            yield from filter_rows(np.concatenate(held), None, slice_bits)

    return df.mapInArrow(build, FILTER_SCHEMA)


def merged_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(slice, fingerprints, counts) of the merged filters in one partition, slice by slice."""
    held: dict[int, list[tuple[bytes, bytes]]] = {}
    for batch in batches:
        for k, r, c in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            held.setdefault(k, []).append((r, c))
    for k in sorted(held):
        runs = held.pop(k)
        remainders = np.concatenate([np.frombuffer(r, "<u8") for r, _ in runs])
        counts = np.concatenate([np.frombuffer(c, "<u4") for _, c in runs]).astype(np.int64)
        order = np.argsort(remainders, kind="stable")
        remainders, counts = remainders[order], counts[order]
        first = np.flatnonzero(np.r_[True, remainders[1:] != remainders[:-1]])
        yield k, remainders[first], np.add.reduceat(counts, first)


def repeated_bitmap(filters: DataFrame, slice_bits: int, most_bits: int) -> Broadcast:
    """Bitmap of the leading bits of every fingerprint that the merged filters count more than once."""
    return count_bitmaps(filters, slice_bits, most_bits, [1])[0]


def count_bitmaps(filters: DataFrame, slice_bits: int, most_bits: int, above: list[int]) -> list[Broadcast]:
    """For each bound in ``above``, a bitmap of the leading bits of every fingerprint counted more often.

    The merged filters tell how many fingerprints exceed the least bound, and a
    bitmap has 16 to 32 bits for each of them, but never more than
    2**most_bits.  Each merged slice sets its own range of it.  A set bit may
    also stand for another fingerprint with the same leading bits, so readers
    must still verify what it lets through.
    """
    least = min(above)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, fingerprints, counts in merged_slices(batches):
            yield from filter_rows(fingerprints[counts > least], counts[counts > least], slice_bits)

    merged = stored(filters.repartition("slice").mapInArrow(merge, FILTER_SCHEMA))
    held = merged.agg(F.coalesce(F.sum(F.length("counts") / 4), F.lit(0.0))).first()[0]
    bitmap_bits = max(slice_bits + 3, min(most_bits, int(held).bit_length() + 4))
    width = 1 << (bitmap_bits - slice_bits)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, fingerprints, counts in merged_slices(batches):
            for level, bound in enumerate(above):
                own = (fingerprints[counts > bound] >> np.uint64(64 - bitmap_bits)).astype(np.int64) - k * width
                if len(own):
                    bits = np.zeros(width, np.uint8)
                    bits[own] = 1
                    yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([level], pa.int32()), pa.array([np.packbits(bits).tobytes()], pa.binary())], ["slice", "level", "bits"])

    bitmaps = [np.zeros((1 << bitmap_bits) // 8, np.uint8) for _ in above]
    # All rows together are no larger than the bitmaps.
    for row in merged.mapInArrow(mark, "slice int, level int, bits binary").collect():
        start = row.slice * (width // 8)
        bitmaps[row.level][start : start + width // 8] = np.frombuffer(row.bits, np.uint8)
    return [filters.sparkSession.sparkContext.broadcast(bitmap) for bitmap in bitmaps]


def marked(bitmap: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Which fingerprints have their leading bits set in the bitmap."""
    bits = (len(bitmap) * 8).bit_length() - 1
    at = (fingerprints >> np.uint64(64 - bits)).astype(np.int64)
    return (bitmap[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
