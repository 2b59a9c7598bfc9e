"""Removal of passages that occur earlier in the corpus, with a sparse suffix array.

A passage is a string of ``length`` bytes.  Every such string holds one anchor,
the position whose next ``GRAM`` bytes have the least hash, and equal strings
have the same anchor.  So only suffixes that start at anchors are sorted: those
whose first bytes repeat anywhere are dealt to buckets by splitters sampled
from their leading bytes, each bucket sorts its suffixes by multikey quicksort,
and neighbours in that order tell how many bytes they share.

Strings around very common grams are compared by their digests instead: each
task passes on only the earliest place of a string that it meets, so that no
task holds all places of a common passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffrate.llm.common import id_and_text, read_table, slices, texts_as_bytes
from staffrate.llm.quotient_filter import build_filters, count_bitmaps, marked, slice_bits_for

GRAM = 48  # of the bytes from an anchor on, this many are hashed; 32 + 16
BLOCK = 1 << 17
PART = 50_000  # suffixes that are compared at a time
DIGEST = 16  # bytes
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
BYTE_VALUES = (np.arange(1, 257, dtype=np.uint64) * MULTIPLIERS[0]) ^ (np.arange(1, 257, dtype=np.uint64) * MULTIPLIERS[1] >> np.uint64(29))


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """64-bit hash of the ``GRAM`` bytes from each position on (as far as there are so many)."""
    h, factor, held = BYTE_VALUES[data], MULTIPLIERS[2], {}
    width = 1
    while width < 32:
        held[width] = h
        h = h[:-width] * factor + h[width:]
        with np.errstate(over="ignore"):
            factor = factor * factor + np.uint64(2)
        width *= 2
    h = h[: len(h) - 16] * factor + held[16][32:]
    h ^= h >> np.uint64(32)
    h *= MULTIPLIERS[0]
    return h ^ (h >> np.uint64(29))


def anchors(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all strings of ``length`` bytes in the texts that end at ``ends`` in ``data``.

    For each: its position, the first and the last start of the strings that it
    is the anchor of, and the hash of its gram.
    """
    width = length - GRAM + 1
    found = []
    for block in range(0, len(data) - length + 1, BLOCK):
        hashes = gram_hashes(data[block : block + BLOCK + length - 1])
        bits = np.uint64(18)
        least = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while span * 2 <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if width > span:
            least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
        at = (least & np.uint64((1 << 18) - 1)).astype(np.int64)
        near = ends[np.searchsorted(ends, block, side="right") : np.searchsorted(ends, block + len(at) + length)] - block
        across = np.zeros(len(at) + 1, np.int32)  # a string may not reach over the end of its text
        np.add.at(across, np.clip(near - length + 1, 0, len(at)), 1)
        np.add.at(across, np.minimum(near, len(at)), -1)
        starts = np.flatnonzero(np.cumsum(across[:-1]) == 0)
        at, starts = at[starts], starts + block
        if len(at):
            new = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)])
            last = np.r_[new[1:] - 1, len(at) - 1]
            grams = hashes[at[new]] * MULTIPLIERS[1]  # anchors have small hashes: spread them again
            found.append((at[new] + block, starts[new], starts[last], grams ^ (grams >> np.uint64(32))))
    if not found:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def joined_texts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a batch's texts and where each text ends."""
    texts = texts_as_bytes(batch)
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])


def multikey_quicksort(words: np.ndarray, cutoff: int = 2048) -> np.ndarray:
    """Order of the rows of ``words`` (unsigned 64-bit, compared from the left).

    Rows are split by a pivot into less, equal and greater; equal ones go on
    with the next word.  Parts of at most ``cutoff`` rows are sorted directly.
    """
    done, todo = [np.zeros(0, np.int64)], [(np.arange(len(words)), 0)]
    while todo:
        rows, depth = todo.pop()
        if depth == words.shape[1]:
            done.append(rows)
        elif len(rows) <= cutoff:
            done.append(rows[np.lexsort(words[rows, depth:].T[::-1])])
        else:
            keys = words[rows, depth]
            sample = np.sort(keys[:: 1 + len(keys) // 33])
            pivot = sample[len(sample) // 2]
            todo += [(rows[keys > pivot], depth), (rows[keys == pivot], depth + 1), (rows[keys < pivot], depth)]
            todo = [x for x in todo if len(x[0])]
    return np.concatenate(done)


def shared_prefix(rows: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Leading bytes that each row shares with the one before it in ``order`` (0 for the first)."""
    shared = np.zeros(len(order), np.int64)
    for k in range(1, len(order), 1 << 16):
        m = min(len(order), k + (1 << 16))
        differ = rows[order[k:m]] != rows[order[k - 1 : m - 1]]
        shared[k:m] = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    return shared


def as_words(rows: np.ndarray) -> np.ndarray:
    wide = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    wide[:, : rows.shape[1]] = rows
    return wide.view(">u8").astype(np.uint64)


def repeated_starts(regions: list[bytes], left: np.ndarray, place: np.ndarray, length: int) -> np.ndarray:
    """Which strings around the anchors also occur around an earlier anchor.

    Each region holds an anchor with ``left`` bytes before it; ``place`` orders
    the anchors.  Gives a table: row i, column o for the string of region i
    that starts o bytes before the anchor.
    """
    n, most = len(regions), length - GRAM
    sizes = np.fromiter(map(len, regions), np.int64, n)
    aligned = np.zeros((n, most + length), np.uint8)
    row = np.repeat(np.arange(n), sizes)
    column = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(most - left, sizes)
    aligned[row, column] = np.frombuffer(b"".join(regions), np.uint8)
    del row, column

    right, before = aligned[:, most:], aligned[:, :most][:, ::-1]
    by_right, by_left = multikey_quicksort(as_words(right)), multikey_quicksort(as_words(before))
    right_shared, left_shared = shared_prefix(right, by_right), shared_prefix(before, by_left)
    shortest = left - (sizes - length)  # the last string starts so far before the anchor
    found = np.zeros((n, most + 1), bool)
    right_group, left_group = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for offset in range(most + 1):
        right_group[by_right] = np.cumsum(right_shared < length - offset)
        left_group[by_left] = np.cumsum(left_shared < offset)
        here = np.flatnonzero((shortest <= offset) & (offset <= left))
        key = right_group[here] * (n + 1) + left_group[here]
        order = np.lexsort((place[here], key))
        key, here = key[order], here[order]
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, np.int64)
        earliest = np.repeat(place[here[first]], np.diff(np.r_[first, len(key)]))
        found[here, offset] = place[here] > earliest
    return found


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and last column of each run of true values."""
    edge = np.diff(np.pad(flags.astype(np.int8), ((0, 0), (1, 1))), axis=1)
    row, first = np.nonzero(edge == 1)
    return row, first, np.nonzero(edge == -1)[1] - 1


def later_places(digests: np.ndarray, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which places (document, position) have a smaller one with the same digest (rows of two words)."""
    order = np.lexsort((at, ids, digests[:, 1], digests[:, 0]))
    new = np.r_[True, (digests[order[1:]] != digests[order[:-1]]).any(axis=1)][: len(order)]
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    later = np.zeros(len(order), bool)
    later[order] = (ids[order] != ids[first]) | (at[order] != at[first])
    return later


def common_strings(whole: bytes, starts: np.ndarray, ids: np.ndarray, at: np.ndarray, length: int, buckets: int) -> Iterator[list]:
    """Columns for the strings at ``starts``, which lie at ``at`` in the documents ``ids``.

    The earliest place of each string travels with its digest; runs of all
    others are known to be repeated and travel without.
    """
    for k in range(0, len(starts), BLOCK):
        block = slice(k, k + BLOCK)
        found = [hashlib.blake2b(whole[a : a + length], digest_size=DIGEST).digest() for a in starts[block].tolist()]
        digests = np.frombuffer(b"".join(found), "<u8").reshape(-1, 2)
        later = later_places(digests, ids[block], at[block])
        first = np.flatnonzero(~later)
        none = np.zeros(len(first), np.int32)
        bucket = (digests[first, 0] % np.uint64(buckets)).astype(np.int32)
        yield [bucket, ids[block][first], at[block][first], none, none, pa.array([found[i] for i in first.tolist()], pa.binary())]
        rest = np.flatnonzero(later)
        if len(rest):
            begin = np.flatnonzero(np.r_[True, np.diff(starts[block][rest]) != 1])
            more = np.diff(np.r_[begin, len(rest)]) - 1
            begin = rest[begin]
            bucket = (at[block][begin] % buckets).astype(np.int32)
            yield [bucket, ids[block][begin], at[block][begin], np.zeros(len(begin), np.int32), more.astype(np.int32), pa.nulls(len(begin), pa.binary())]


def repeated_passages(docs: DataFrame, length: int = 100, most_bits: int = 30, most_alike: int = 5_000) -> DataFrame:
    """(doc_id, start, end) of byte ranges covered by strings that also start earlier.

    Earlier means in a document of smaller doc_id, or before in the same one.
    Texts are taken as UTF-8 bytes; null and short ones have no such ranges,
    nor have rows without doc_id.  Rows that share a doc_id are one document
    to this order: equal positions do not count as earlier.  Ranges of a document may overlap.
    ``most_bits`` bounds the size of the broadcast bitmaps of repeated grams (as a
    power of two), ``most_alike`` how often a gram may occur for its suffixes to be sorted.
    """
    if length < GRAM + 1:
        raise ValueError(f"passages must be longer than {GRAM} bytes")
    plain = id_and_text(docs).where("doc_id is not null")
    bits = slice_bits_for(plain)

    def hashes(batch: pa.RecordBatch) -> np.ndarray:
        parts = [anchors(*joined_texts(b), length)[3] for b in slices([batch])]
        return np.concatenate(parts) if parts else np.zeros(0, np.uint64)

    bitmap, common = count_bitmaps(build_filters(plain, hashes, bits), bits, most_bits, [1, most_alike])
    schema = "bucket int, doc_id long, anchor long, left int, more int, region binary"
    names = [c.split()[0] for c in schema.split(", ")]

    def suspects(batches: Iterator[pa.RecordBatch], splitters: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        """Anchors whose gram repeats, with the bytes of all their strings."""
        for batch in slices(batches):
            data, ends = joined_texts(batch)
            at, first, last, grams = anchors(data, ends, length)
            keep = marked(bitmap.value, grams)
            at, first, last, grams = at[keep], first[keep], last[keep], grams[keep]
            often = marked(common.value, grams)
            begins = np.r_[0, ends[:-1]]
            if splitters is not None and often.any():
                n = (last - first + 1)[often]
                starts = np.repeat(first[often] - np.cumsum(n) + n, n) + np.arange(n.sum())
                doc = np.searchsorted(ends, starts, side="right")
                for columns in common_strings(data.tobytes(), starts, np.asarray(batch.column(0))[doc], starts - begins[doc], length, len(splitters) + 1):
                    yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)
            at, first, last, grams = at[~often], first[~often], last[~often], grams[~often]
            doc = np.searchsorted(ends, at, side="right")
            begin, ids = begins[doc], np.asarray(batch.column(0))[doc]
            # Four leading bytes, then the gram's hash: suffixes that merely begin alike can be dealt apart.
            lead = data[at[:, None] + np.arange(4)].copy().view(">u4").ravel().astype(np.uint64) if len(at) else np.zeros(0, np.uint64)
            lead = (lead << np.uint64(32)) | (grams >> np.uint64(32))
            if splitters is None:
                yield pa.RecordBatch.from_arrays([pa.array((lead >> np.uint64(11)).astype(np.float64))], ["lead"])
                continue
            whole = data.tobytes()
            regions: list[bytes | None] = [whole[a:b] for a, b in zip(first.tolist(), (last + length).tolist(), strict=True)]
            # Of equal regions in this batch only the earliest travels: the others are repeated as a whole.
            seen: dict[tuple, int] = {}
            for i in np.lexsort((at - begin, ids)).tolist():
                k = seen.setdefault((regions[i], at[i] - first[i]), i)
                if k != i and (ids[k], at[k] - begin[k]) != (ids[i], at[i] - begin[i]):
                    regions[i] = None
            columns = [np.searchsorted(splitters, lead, side="right").astype(np.int32), ids, at - begin, (at - first).astype(np.int32), (last - first).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(regions, pa.binary())], names)

    sample = plain.where(F.pmod(F.xxhash64("doc_id"), F.lit(64)) == 0).mapInArrow(lambda b: suspects(b, None), "lead double")
    buckets = max(16, 4 << bits)
    cuts = sample.approxQuantile("lead", [i / buckets for i in range(1, buckets)], 0.1 / buckets)
    splitters = np.unique(np.array(cuts).astype(np.uint64) << np.uint64(11))

    found = plain.mapInArrow(lambda b: suspects(b, splitters), schema).repartition(len(splitters) + 1, "bucket")
    return found.mapInArrow(lambda b: _compare(b, length), "doc_id long, start long, end long")


def _compare(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated ranges among the anchors of a partition; equal grams are always in the same one."""
    held = list(batches)
    if not held:
        return
    table = pa.Table.from_batches(held)
    whole = table.filter(pc.is_null(table["region"]))
    names = ["doc_id", "start", "end"]
    ids, anchor, left, more = (whole[c].to_numpy() for c in ("doc_id", "anchor", "left", "more"))
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(anchor - left), pa.array(anchor - left + more + length)], names)
    size = pc.binary_length(table["region"])
    digests = table.filter(pc.equal(size, DIGEST)).combine_chunks()
    if digests.num_rows:
        ids, start = digests["doc_id"].to_numpy(), digests["anchor"].to_numpy()
        later = later_places(np.frombuffer(b"".join(digests["region"].to_pylist()), "<u8").reshape(-1, 2), ids, start)
        yield pa.RecordBatch.from_arrays([pa.array(ids[later]), pa.array(start[later]), pa.array(start[later] + length)], names)
    rest = table.filter(pc.greater(size, DIGEST))
    # Columns with 32-bit offsets would stay in several chunks above 2 GB.
    rest = rest.set_column(rest.column_names.index("region"), "region", rest["region"].cast(pa.large_binary())).combine_chunks()
    del table, held, digests
    if not rest.num_rows:
        return
    # Parts of the bucket, between different grams, so that memory depends on the part alone.
    regions, left = rest["region"].chunk(0), rest["left"].to_numpy()
    begins = np.frombuffer(regions.buffers()[1], np.int64)[regions.offset :][: len(regions)] + left
    held_bytes, factors = np.frombuffer(regions.buffers()[2], np.uint8), MULTIPLIERS[0] ** np.arange(1, GRAM // 8 + 1, dtype=np.uint64)
    gram = np.concatenate([(held_bytes[begins[k : k + PART, None] + np.arange(GRAM)].view("<u8") * factors).sum(axis=1) for k in range(0, len(begins), PART)])
    order = np.argsort(gram, kind="stable")
    borders = np.r_[np.flatnonzero(np.diff(gram[order])) + 1, len(order)]
    begin = 0
    while begin < len(order):
        end = int(borders[np.searchsorted(borders, min(begin + PART, len(order)))])
        yield from _compare_part(rest.take(order[begin:end]), length, names)
        begin = end


def _compare_part(part: pa.Table, length: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    ids, anchor, left = (part[c].to_numpy() for c in ("doc_id", "anchor", "left"))
    order = np.lexsort((anchor, ids))
    new = np.r_[False, (np.diff(ids[order]) != 0) | (np.diff(anchor[order]) != 0)]
    place = np.zeros(len(order), np.int64)
    place[order] = np.cumsum(new)
    row, low, high = runs(repeated_starts(part["region"].to_pylist(), left.astype(np.int64), place, length))
    yield pa.RecordBatch.from_arrays([pa.array(ids[row]), pa.array(anchor[row] - high), pa.array(anchor[row] - low + length)], names)


def without_repeats(docs: DataFrame, length: int = 100, most_alike: int = 5_000) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each row of ``docs``.

    ``kept`` holds the text's bytes outside of all repeated passages, n_spans
    counts the maximal runs of removed bytes.
    """
    return _cut(docs, length, "kept binary", lambda kept: kept, most_alike)


def _cut(docs: DataFrame, length: int, last: str, result, most_alike: int = 5_000) -> DataFrame:
    found = repeated_passages(docs, length, most_alike=most_alike)
    spans = found.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")).select(F.col("doc_id").alias("of"), "spans.start", "spans.end")
    joined = id_and_text(docs).join(spans, F.col("doc_id") == F.col("of"), "left").select("doc_id", "text", "start", "end")
    schema = f"doc_id long, n_bytes long, n_removed long, n_spans long, {last}"
    names = [c.split()[0] for c in schema.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns: list[list] = [[] for _ in names[1:]]
            for text, start, end in zip(texts_as_bytes(batch), batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                kept, done, n = [], 0, 0
                for a, b in zip(start or (), end or (), strict=True):
                    if a > done or not n:
                        kept.append(text[done:a])
                        n += 1
                    done = max(done, b)
                kept.append(text[done:])
                left = b"".join(kept)
                for column, value in zip(columns, (len(text), len(text) - len(left), n, result(left)), strict=True):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], names)

    return joined.mapInArrow(cut, schema)


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from each document and a digest of those that stay."""
    return _cut(read_table(spark, folder, "documents"), 100, "kept_sha256 string", lambda kept: hashlib.sha256(kept).hexdigest())
