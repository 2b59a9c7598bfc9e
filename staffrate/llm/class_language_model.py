"""Scoring of texts with a class-based n-gram language model.

Exchange clustering assigns words to classes so that the class of a word
predicts the class of the next one well: the most frequent words one at a time,
then all others that are not rare in sweeps over the corpus.  A text's
probability is the product of class transitions and of each word's share of its
class.  Word counts cover the whole training corpus: those of clustered words
travel to the tasks, all others are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffrate.llm.common import id_and_text, read_table, slices, stored, texts_as_bytes
from staffrate.llm.language_id import fold


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased (A-Z) words between ASCII white space."""
    return text.lower().split()


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts; each task adds up its own counts first."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count: Counter = Counter()

        def rows() -> Iterator[pa.RecordBatch]:
            words, n = pa.array(list(count), pa.binary()), pa.array(list(count.values()), pa.int64())
            for k in range(0, len(words), 100_000):
                yield pa.RecordBatch.from_arrays([words.slice(k, 100_000), n.slice(k, 100_000)], ["word", "n"])

        for batch in slices(batches):
            for text in texts_as_bytes(batch):
                count.update(words_of(text))
            if len(count) > 1_000_000:
                yield from rows()
                count.clear()
        yield from rows()

    return docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> list[tuple[bytes, int]]:
    """The words above the least frequency that at most ``most`` words reach, most frequent first."""
    band = F.floor(F.log2("n") * 16)
    bands = sorted(counts.groupBy(band.alias("band")).count().collect(), reverse=True)  # at most 16 for each power of two
    total, least = 0, None
    for row in bands:
        total += row["count"]
        if total > most:
            break
        least = row.band
    if least is None:
        return []
    found = counts.where(band >= least).toPandas()
    return sorted(zip(map(bytes, found["word"]), found["n"].tolist(), strict=True), key=lambda x: (-x[1], x[0]))


def hashed_counts(counts: DataFrame, least_count: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and count of each word that occurs ``least_count`` times, fetched as columns: 16 bytes a word."""
    known = counts.where(F.col("n") >= least_count).select(F.xxhash64("word").alias("hash"), "n").toArrow()
    return known.column("hash").to_numpy(), known.column("n").to_numpy()


def neighbour_counts(docs: DataFrame, words: list[bytes]) -> np.ndarray:
    """How often each of ``words`` follows another in the texts of ``docs``.

    Two more rows and columns stand for all other words and for a text's border.
    """
    size = len(words) + 2
    index = docs.sparkSession.sparkContext.broadcast({w: i for i, w in enumerate(words)})

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, get = np.zeros(size * size, np.int64), index.value.get
        for batch in slices(batches):
            ids = [size - 1]
            for text in texts_as_bytes(batch):
                ids += map(get, words_of(text), repeat(size - 2))
                ids.append(size - 1)
            at = np.array(ids, np.int64)
            total += np.bincount(at[:-1] * size + at[1:], minlength=size * size)
        table = total.reshape(size, size)
        used = np.flatnonzero(table.any(axis=1))
        if len(used):
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([table[i].astype("<i8").tobytes() for i in used], pa.binary())], ["row", "counts"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sums[row] = sums.get(row, 0) + np.frombuffer(counts, "<i8")
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([c.tobytes() for c in sums.values()], pa.binary())], ["row", "counts"])

    found, schema = np.zeros((size, size), np.int64), "row int, counts binary"
    for row in docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(paired, schema).repartition("row").mapInArrow(added, schema).collect():
        found[row["row"]] = np.frombuffer(row.counts, "<i8")
    index.destroy()
    return found


def exchange_classes(pairs: np.ndarray, classes: int, sweeps: int = 8) -> np.ndarray:
    """Class of each word, from the neighbour counts of the words, the rest and the border.

    Words move one at a time to the class that makes the class bigrams of the
    corpus most likely, until no word moves or ``sweeps`` are over.  The rest
    and the border keep classes of their own, the last two.
    """
    n = len(pairs) - 2
    of = np.r_[np.arange(n) % classes, classes, classes + 1]
    size = classes + 2
    plog = lambda x: x * np.log(np.maximum(x, 1))
    onehot = np.eye(size)[of]
    between = onehot.T @ pairs @ onehot
    for _ in range(sweeps):
        moved = 0
        for w in range(n):
            own = pairs[w, w]
            after = np.bincount(of, pairs[w], size)
            ahead = np.bincount(of, pairs[:, w], size)
            after[of[w]] -= own
            ahead[of[w]] -= own
            old = of[w]
            between[old] -= after
            between[:, old] -= ahead
            between[old, old] -= own
            gain = (plog(between + after) - plog(between)).sum(axis=1) + (plog(between + ahead[:, None]) - plog(between)).sum(axis=0)
            diagonal = between.diagonal()
            gain += plog(diagonal + after + ahead + own) - plog(diagonal + after) - plog(diagonal + ahead) + plog(diagonal)
            for sums, more in ((between.sum(axis=1), after.sum() + own), (between.sum(axis=0), ahead.sum() + own)):
                gain -= plog(sums + more) - plog(sums)
            new = int(gain[:classes].argmax())
            if gain[new] <= gain[old] + 1e-6:
                new = old
            of[w] = new
            moved += new != old
            between[new] += after
            between[:, new] += ahead
            between[new, new] += own
        if not moved:
            break
    return of


class Places(dict):
    """Place of each word in a sorted table of hashes, or the table's length; frequent words are remembered."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes

    def __missing__(self, word: bytes) -> int:
        key = np.uint64(xxhash.xxh64_intdigest(word, 42)).view(np.int64)
        place = int(self.hashes.searchsorted(key))
        if place == len(self.hashes) or self.hashes[place] != key:
            place = len(self.hashes)
        if len(self) < 200_000:
            self[word] = place
        return place


def coded_texts(docs: DataFrame, hashes: np.ndarray) -> DataFrame:
    """The texts as places of their words (``ids``, 32 bits each), with a border before and after each text."""
    shared = docs.sparkSession.sparkContext.broadcast(hashes)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, border = Places(shared.value).__getitem__, len(shared.value) + 1
        for batch in slices(batches):
            ids = [border]
            for text in texts_as_bytes(batch):
                ids += map(place, words_of(text))
                ids.append(border)
            yield pa.RecordBatch.from_arrays([pa.array([np.array(ids, "<i4").tobytes()], pa.binary())], ["ids"])

    found = stored(docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(coded, "ids binary"))
    shared.destroy()
    return found


def class_pairs(coded: DataFrame, of: np.ndarray, size: int) -> np.ndarray:
    """How often each class follows another; ``of`` holds the class of each place."""
    shared = coded.sparkSession.sparkContext.broadcast(of)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                cls = shared.value[np.frombuffer(ids.as_buffer(), "<i4")].astype(np.int64)
                total += np.bincount(cls[:-1] * size + cls[1:], minlength=size * size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["pair", "n"])

    found = np.zeros(size * size, np.int64)
    for row in coded.mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        found[row.pair] = row.n
    shared.destroy()
    return found.reshape(size, size)


def sweep(coded: DataFrame, of: np.ndarray, fixed: np.ndarray, between: np.ndarray, width: int = 20_000) -> np.ndarray:
    """``of`` with each word that is not ``fixed`` in the class that its neighbours' classes make most likely.

    Tasks count the classes next to each word and choose; ``width`` words are
    judged at a time.  The last two classes are not chosen from.
    """
    size = len(between)
    smooth = between + 0.5
    log_next = np.log(smooth / smooth.sum(axis=1, keepdims=True))
    # Of a class's words, each has its share: the larger the class, the smaller that is.
    log_size = np.log(smooth.sum(axis=0))
    shared = coded.sparkSession.sparkContext.broadcast((of, fixed))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, still = shared.value
        for batch in batches:
            for held in batch.column(0):
                ids = np.frombuffer(held.as_buffer(), "<i4").astype(np.int64)
                cls, free = classes[ids], ~still[ids]
                keys = np.r_[(ids[1:] * 2 * size + cls[:-1])[free[1:]], (ids[:-1] * 2 * size + size + cls[1:])[free[:-1]]]
                keys, n = np.unique(keys, return_counts=True)
                part = keys // (2 * size * width)
                begin = np.flatnonzero(np.r_[True, part[1:] != part[:-1]][: len(part)])
                cuts = list(zip(begin.tolist(), [*begin[1:].tolist(), len(keys)], strict=True)) if len(begin) else []
                columns = [pa.array(part[begin], pa.int64()), pa.array([(keys[a:b] - part[a] * 2 * size * width).astype("<i4").tobytes() for a, b in cuts], pa.binary()), pa.array([n[a:b].astype("<i4").tobytes() for a, b in cuts], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["part", "keys", "n"])

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, keys, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                table = tables.setdefault(part, np.zeros(width * 2 * size, np.int64))
                table[np.frombuffer(keys, "<i4")] += np.frombuffer(n, "<i4")
        for part, table in tables.items():
            ahead, after = np.split(table.reshape(width, 2 * size), 2, axis=1)
            gain = ahead @ log_next + after @ log_next.T - ahead.sum(axis=1, keepdims=True) * log_size
            best = gain[:, : size - 2].argmax(axis=1).astype("<i2")
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([best.tobytes()], pa.binary())], ["part", "best"])

    new = of.copy()
    for row in coded.mapInArrow(counted, "part long, keys binary, n binary").repartition("part").mapInArrow(chosen, "part long, best binary").collect():
        at = slice(row.part * width, min((row.part + 1) * width, len(of)))
        new[at] = np.where(fixed[at], of[at], np.frombuffer(row.best, "<i2")[: at.stop - at.start])
    shared.destroy()
    return new


@dataclass
class ClassModel:
    """Tables for scoring, by place in ``hashes``; the last two stand for other words and the border."""

    hashes: np.ndarray
    classes: np.ndarray
    log_counts: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray
    tokens: int
    distinct: int


def train(docs: DataFrame, counts: DataFrame, most_words: int | None = None, clustered: int = 1000, classes: int = 48, least_count: int = 5, sweeps: int = 3) -> ClassModel:
    """The model of the texts of ``docs`` whose word counts are ``counts``.

    The ``clustered`` most frequent words are placed first, one at a time; then
    every word that occurs ``least_count`` times finds its class in ``sweeps``
    over the corpus.  Rarer words share one class, in which each has its own
    frequency.  Tasks hold some 26 bytes for each word that has a class;
    ``most_words`` can bound their number.
    """
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    texts = docs.count()
    top = [w for w, _ in frequent_words(counts, clustered)]
    seeds = exchange_classes(neighbour_counts(docs, top), classes)[: len(top)]
    if most_words is None:
        hashes, n = hashed_counts(counts, least_count)
    else:
        head = frequent_words(counts, most_words)
        hashes = np.array([xxhash.xxh64_intdigest(w, 42) for w, _ in head], np.uint64).view(np.int64)
        n = np.array([k for _, k in head], np.int64)
    order = np.argsort(hashes)
    hashes, n = hashes[order], n[order]

    # Borders between texts that a task read one after the other count as one border each.
    of = np.full(len(hashes) + 2, classes, np.int16)
    of[-1] = classes + 1
    fixed = np.zeros(len(of), bool)
    fixed[-2:] = True
    places = np.array([Places(hashes)[w] for w in top], np.int64)
    there = places < len(hashes)
    of[places[there]], fixed[places[there]] = seeds[there], True
    coded = coded_texts(docs, hashes)
    between = class_pairs(coded, of, classes + 2)
    for _ in range(sweeps if not fixed.all() else 0):
        of = sweep(coded, of, fixed, between)
        between = class_pairs(coded, of, classes + 2)
    share = (between.sum(axis=0) + 1) / (between.sum() + classes + 2)
    weight = 10.0
    transitions = np.log10((between + weight * share) / (between.sum(axis=1, keepdims=True) + weight))

    log_counts = np.log10(np.r_[n, 0, texts] + 1.0)
    in_class = np.bincount(of[:-2], n, classes)
    others, kinds = totals.n - n.sum(), totals.v - len(n)
    emissions = np.r_[np.log10(n / in_class[of[:-2]]), -np.log10(others + kinds + 1), 0]  # an unseen word has the share of a count of one
    return ClassModel(hashes, of, log_counts, transitions, emissions, int(totals.n + texts), int(totals.v + (texts > 0)))


def score_texts(docs: DataFrame, model: ClassModel, counts: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for each row of ``docs``.

    ``score`` is the log10 probability of the text by the model and
    ``base_score`` the one by smoothed word counts alone; both include the end
    of the text.  Null and empty texts consist of the end alone.  Rows with a
    null or repeated doc_id are scored like any other.  Only doc_id and text
    are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = "row long, word binary, n long, doc_id long, n_tokens long, n_known long, base double, score double"
    names = [c.split()[0] for c in schema.split(", ")]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        place, other, border = Places(m.hashes).__getitem__, len(m.hashes), len(m.hashes) + 1
        row = TaskContext.get().partitionId() << 36
        for batch in slices(batches):
            columns: list[list] = [[] for _ in names]
            for doc_id, text in zip(batch.column(0).to_pylist(), texts_as_bytes(batch), strict=True):
                words = words_of(text)
                ids = np.fromiter(map(place, words), np.int64, len(words))
                ids = np.append(ids, border)
                cls = m.classes[ids]
                rare = np.flatnonzero(ids == other).tolist()
                score = m.transitions[np.r_[m.classes[border], cls[:-1]], cls].sum() + m.emissions[ids].sum()
                # The text's own row has a word with a space, which no word has, so that it joins with no count.
                rows = [(b" %d" % row, 0, doc_id, len(ids), len(ids) - len(rare) - (not m.tokens), m.log_counts[ids].sum(), score)]
                rows += [(w, n, None, 0, 0, 0.0, 0.0) for w, n in Counter([words[i] for i in rare]).items()]
                for column, values in zip(columns[1:], zip(*rows, strict=True), strict=True):
                    column += values
                columns[0] += [row] * len(rows)
                row += 1
            types = [pa.int64(), pa.binary(), *[pa.int64()] * 4, *[pa.float64()] * 2]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    parts = id_and_text(docs).mapInArrow(scored, schema)
    joined = parts.join(counts.select("word", F.col("n").alias("seen")), "word", "left")
    more = F.coalesce(F.col("n") * F.log10(F.col("seen") + 1), F.lit(0.0))
    sums = joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("seen").isNotNull(), F.col("n")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + more).alias("base"),
        F.sum(F.col("score") + more).alias("score"),
    )
    base = F.col("base") - F.col("n_tokens") * F.lit(float(np.log10(model.tokens + model.distinct + 1)))
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; one fold of seven is held out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(fold("doc_id", 7) == 2, F.lit(False))
    learned = id_and_text(docs.where(~held_out))
    counts = stored(word_counts(learned))
    found = score_texts(docs, train(learned, counts), counts)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
