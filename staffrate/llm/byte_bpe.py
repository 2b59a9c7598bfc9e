"""Byte-level BPE encoding and decoding with a segment tree over byte positions.

The tree holds, for each live token, the merge rank of the pair that it forms
with its right neighbour, and finds the leftmost pair of least rank; a merge
changes only the leaves of the merged token and its left neighbour.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from staffrate.llm.common import id_and_text, read_table, slices

#: Cuts a text into the pieces that are encoded separately.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_PAIR = 1 << 40


def load_ranks(lines: bytes) -> dict[bytes, int]:
    """Token to rank, from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: a piece that is a token itself, else merges by least rank, leftmost first."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    shift = (n - 1).bit_length()
    size = 1 << shift
    get = ranks.get
    # A node holds rank * size + position, so that of equal ranks the leftmost is least.
    level = [get(piece[i : i + 2], NO_PAIR) << shift | i for i in range(n - 1)]
    level += [NO_PAIR << shift] * (size - n + 1)
    levels = [level]
    while len(level) > 1:
        level = [a if a < b else b for a, b in zip(level[::2], level[1::2], strict=True)]
        levels.append(level)
    tree = [0]
    for level in reversed(levels):
        tree += level
    after, before = list(range(1, n + 2)), list(range(-1, n))  # neighbours by first byte
    none = NO_PAIR << shift

    while (least := tree[1]) < none:
        left = least & (size - 1)
        gone = after[left]
        end = after[left] = after[gone]
        before[end] = left
        changed = [(gone, none), (left, get(piece[left : after[end]], NO_PAIR) << shift | left if end < n else none)]
        if left:
            prior = before[left]
            changed.append((prior, get(piece[prior:end], NO_PAIR) << shift | prior))
        for leaf, value in changed:
            i = size + leaf
            tree[i] = value
            while i > 1:
                other = tree[i ^ 1]
                if other < value:
                    value = other
                i >>= 1
                if tree[i] == value:
                    break
                tree[i] = value
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return ids


class Remembered(dict):
    """Results of a function of short strings, the first ``most`` of them kept."""

    def __init__(self, function: Callable[[str], bytes], most: int):
        super().__init__()
        self.function, self.most = function, most

    def __missing__(self, key: str) -> bytes:
        value = self.function(key)
        if len(self) < self.most and len(key) < 64:
            self[key] = value
        return value


class Codec:
    """Encodes texts to ids (little-endian unsigned 32-bit) and back.

    Texts are cut before each space that a visible character follows, which is
    always a border of the split pattern.  Ids of frequent chunks are
    remembered, up to ``most_remembered`` of them; others are merged each time.
    """

    def __init__(self, ranks: dict[bytes, int], most_remembered: int = 400_000):
        self.ranks, self.most = ranks, most_remembered
        self.split = regex.compile(SPLIT).findall
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.odd_space = regex.compile(r" (?:\s|$)").search
        self.pieces = Remembered(self._merged, most_remembered // 4)
        self.chunks = Remembered(self._chunk, most_remembered)  # by what follows the chunk's leading space

    def _merged(self, piece: str) -> bytes:
        ids = merge_piece(piece.encode(), self.ranks)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _chunk(self, rest: str) -> bytes:
        first, *more = self.split(" " + rest)
        if more:  # a word and its marks: the word may be known
            return (self.chunks[first[1:]] if len(first) > 1 else self._merged(first)) + b"".join(map(self.pieces.__getitem__, more))
        return self._merged(first)

    def encode(self, text: str) -> bytes:
        if self.odd_space(text):
            return b"".join([self.chunks[p[1:]] if p[0] == " " and len(p) > 1 else self.pieces[p] for p in self.split(text)])
        first, *rest = text.split(" ")
        return b"".join(map(self.pieces.__getitem__, self.split(first))) + b"".join(map(self.chunks.__getitem__, rest))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_codecs: dict[str, Codec] = {}


def codec_for(lines: bytes) -> Codec:
    """The codec of a rank file's content, kept for the life of the Python worker."""
    key = hashlib.sha256(lines).hexdigest()
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(load_ranks(lines))
    return _codecs[key]


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, ids, decoded) for each row of ``docs``.

    ``ids`` holds the token ids of the whole text as little-endian unsigned
    32-bit integers, ``decoded`` the bytes that the ids stand for.  Null texts
    count as empty and have no ids; rows without doc_id or with a repeated one
    are encoded like any other.  Columns other than doc_id and text are not read.
    """
    return _each_encoded(docs, rank_file, "doc_id long, ids binary, decoded binary", lambda ids, decoded: (ids, decoded))


def encoding_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of the same ids and bytes, without moving them."""
    digest = lambda ids, decoded: (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest())
    return _each_encoded(docs, rank_file, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", digest)


def _each_encoded(docs: DataFrame, rank_file: str, schema: str, result) -> DataFrame:
    with open(rank_file, "rb") as f:
        lines = docs.sparkSession.sparkContext.broadcast(f.read())
    names = [c.split()[0] for c in schema.split(", ")]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(lines.value)
        for batch in slices(batches):
            columns: list[list] = [[] for _ in names[1:]]
            for text in batch.column(1).to_pylist():
                ids = codec.encode(text)
                for column, value in zip(columns, result(ids, codec.decode(ids)), strict=True):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], names)

    return id_and_text(docs).mapInArrow(encoded, schema)


def token_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of ids and decoded bytes for every document."""
    where = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encoding_digests(read_table(spark, folder, "documents"), os.path.join(where, "byte_bpe_multi_50k.tiktoken"))
