"""Packing of tokenised documents into sequences of fixed length by best-fit decreasing."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from staffrate.llm.common import id_and_text, read_table, slices, stored

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
IDS = ", ids binary"  # little-endian unsigned 32-bit integers


class WordEncoder:
    """Token ids of whole texts, with the ids of frequent words remembered.

    The tokenizer drops white space and encodes each word by itself, so that a
    text's ids are those of its words in order.  Texts are split and joined as
    Arrow columns; only distinct words are looked up one by one.  Those that are
    not remembered (at most ``most_remembered`` are) are encoded many at a time.
    """

    def __init__(self, model: str, most_remembered: int = 500_000):
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True
        # For words of small letters, which need no normalising and no splitting but at white space.
        self.small = Tokenizer(self.tokenizer.model)
        self.small.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.most = most_remembered
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.words: dict[bytes, bytes] = {}
        self.beyond = regex.compile("[^\\x00-\\u02ff]").search  # may compose with neighbours once in lower case

    def _encode(self, words: list[str]) -> list[bytes]:
        """Ids of each word."""
        found: list[bytes] = [b""] * len(words)
        small: list[int] = []
        letters: list[int] = []
        rest: list[int] = []
        for i, w in enumerate(words):
            plain = w.isalpha()  # one word to the tokenizer, too
            (small if plain and w.islower() and (w.isascii() or not self.beyond(w)) else letters if plain else rest).append(i)
        for tokenizer, group in (self.small, small), (self.tokenizer, letters):
            for k in range(0, len(group), 1000):
                part = group[k : k + 1000]
                (coded,) = tokenizer.encode_batch_fast([" ".join([words[i] for i in part])], add_special_tokens=False)
                ids = np.array(coded.ids, "<u4")
                ends, data = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist(), ids.tobytes()
                if len(ends) == len(part):
                    for i, a, b in zip(part, [0, *ends[:-1]], ends, strict=True):
                        found[i] = data[a:b]
                else:
                    rest += part
        for i, e in zip(rest, self.tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False), strict=True):
            found[i] = np.array(e.ids, "<u4").tobytes()
        return found

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        """Ids of distinct words, remembered or new."""
        found = list(map(self.words.get, words))
        new = {words[i].decode(): i for i, ids in enumerate(found) if ids is None}
        # "word," is "word" and ",": most words with a mark need no encoding of their own.
        marked = {w: w[:-1] for w in new if w.endswith((",", ".")) and w[:-1].isalpha() and (w.isascii() or not self.beyond(w))}
        needed = list(dict.fromkeys([*(marked.get(w, w) for w in new), ",", "."]))
        fresh = dict(zip(needed, self._encode(needed), strict=True))
        for w, i in new.items():
            found[i] = fresh[marked[w]] + fresh[w[-1]] if w in marked else fresh[w]
        if len(self.words) < self.most:
            self.words |= {words[i]: found[i] for i in new.values() if len(words[i]) < 64}
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text."""
        lower = pa.array([t if self.beyond(t) else t.lower() for t in texts], pa.large_string())
        split = pc.ascii_split_whitespace(lower)
        words = split.flatten().cast(pa.large_binary()).dictionary_encode()
        ids = self._look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        each = pa.ListArray.from_arrays(split.offsets, pa.array(ids, pa.large_binary()).take(words.indices))
        return pc.binary_join(each, pa.scalar(b"", pa.large_binary())).to_pylist()


_encoders: dict[int, WordEncoder] = {}


def encoder_for(model: str) -> WordEncoder:
    """The encoder of a tokenizer file's content, kept for the life of the Python worker."""
    key = zlib.crc32(model.encode())
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(model)
    return _encoders[key]


def windows(docs: DataFrame, tokenizer_file: str, window: int, end_id: int, with_ids: bool = False) -> DataFrame:
    """The pieces to pack: each document's ids and ``end_id``, cut into full windows and a rest."""
    schema = PIECES + IDS * with_ids
    names = [c.split()[0] for c in schema.split(", ")]
    with open(tokenizer_file, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = encoder_for(model.value), np.array([end_id], "<u4").tobytes()
        for batch in slices(batches, most_bytes=2 << 20):  # words held one by one take many times the memory of their text
            columns: list[list] = [[] for _ in range(6)]
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist()), strict=True):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, window):
                    piece = ids[4 * start : 4 * (start + window)]
                    for column, value in zip(columns, (doc_id, start, len(piece) // 4, zlib.crc32(piece), total, piece), strict=True):
                        column.append(value)
            arrays = [*(pa.array(c, pa.int64()) for c in columns[:5]), pa.array(columns[5], pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays[: len(names)], names)

    return id_and_text(docs).mapInArrow(cut, schema)


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece.

    A segment tree over the remaining capacities 0..window tells which of them
    some open sequence has; the tightest one that fits is taken.
    """
    size = 1 << window.bit_length()
    open_at: list[list[int]] = [[] for _ in range(size)]
    tree = bytearray(2 * size)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        # The least capacity >= need that is open: up until a right neighbour has one, then down its left side.
        at = size + need
        if not tree[at]:
            while at > 1 and (at & 1 or not tree[at + 1]):
                at >>= 1
            at = at + 1 if at > 1 else 0
            while 0 < at < size:
                at = 2 * at + (not tree[2 * at])
        if at:
            left = at - size
            chosen = open_at[left].pop()
            if not open_at[left]:
                tree[at] = 0
                while at > 1 and not tree[at ^ 1]:
                    at >>= 1
                    tree[at] = 0
        else:
            left, chosen, opened = window, opened, opened + 1
        sequence[i], offset[i] = chosen, window - left
        left -= need
        if left:
            open_at[left].append(chosen)
            at = size + left
            while at and not tree[at]:
                tree[at] = 1
                at >>= 1
    return sequence, offset


def pack(pieces: DataFrame, window: int, group_rows: int = 100_000) -> DataFrame:
    """``pieces`` with the sequence and the offset that each gets.

    Pieces are dealt by hash into groups of about ``group_rows``, each of which
    is packed by itself: at most a few sequences of a group stay partly empty.
    """
    schema = PIECES + IDS * ("ids" in pieces.columns)
    pieces = stored(pieces)
    groups = max(1, -(-pieces.count() // group_rows))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if held := [b for b in batches if b.num_rows]:
            table = pa.Table.from_batches(held).sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
            del held  # the sorted copy is all that is needed
            sequence, offset = best_fit_decreasing(table.column("length").to_numpy(), window)
            sequence += TaskContext.get().partitionId() << 40
            yield from table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset)).to_batches(2_000)

    return pieces.repartition(groups, F.xxhash64("doc_id", "start")).mapInArrow(packed, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    A document's ids end with ``end_id``; documents longer than the window are
    first cut into full windows, and what is left of them and all shorter ones
    is packed by best-fit decreasing.  Null and empty texts consist of
    ``end_id`` alone.  Rows with a null or repeated doc_id are packed like any
    other.  An empty table gives no pieces.  Only doc_id and text are read.

    ``with_ids`` adds the token ids of each piece, which are then packed in
    smaller groups, so that a task holds about 8,000 full windows at most.
    """
    pieces = windows(docs, tokenizer_file, window, end_id, with_ids)
    return pack(pieces, window, 8_000) if with_ids else pack(pieces, window)


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    where = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, folder, "documents"), os.path.join(where, "word_bpe_49k.json"))
