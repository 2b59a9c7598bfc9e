"""Language identification by known words, backing off to character n-grams.

A word seen in training is scored by its log frequency in each language; for
any other word the longest character n-grams that training knows are scored,
shorter ones standing in where a longer one is unknown.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from staffrate.llm.common import read_table, slices

UNDETERMINED = "und"
LONGEST = 4
LETTERS = re.compile(r"[^\W\d_]+").findall
ANY_LETTER = regex.compile(r"\p{L}").search  # fractions and raised digits are none


def word_features(word: str, known) -> list[str]:
    """The word's n-grams: at each position the longest one that ``known`` holds."""
    framed = f"<{word}>"
    found = []
    for i in range(len(framed)):
        for n in range(min(LONGEST, len(framed) - i), 0, -1):
            if (gram := "\x00" + framed[i : i + n]) in known:
                found.append(gram)
                break
    return found


@dataclass
class LanguageModel:
    """Log frequencies by language of at most ``words`` words and n-grams a language."""

    languages: list[str]
    rows: dict[str, int]
    scores: np.ndarray
    remembered: dict[str, list[int]] = field(default_factory=dict)

    def features(self, word: str) -> list[int]:
        """Rows that score a word: its own, or those of its longest known n-grams."""
        if (row := self.rows.get(word)) is not None:
            return [row]
        if (found := self.remembered.get(word)) is None:
            found = [self.rows[g] for g in word_features(word, self.rows)]
            if len(self.remembered) < 50_000:
                self.remembered[word] = found
        return found

    def predict(self, text: str | None) -> tuple[str, float]:
        """Most likely language and its probability; each word weighs less the more of them there are."""
        words = LETTERS(text.lower()) if text and ANY_LETTER(text) else []
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        rows: list[int] = []
        weights: list[float] = []
        for word, n in Counter(words).items():
            found = self.features(word)
            rows += found
            weights += [n / len(found)] * len(found) if len(found) > 1 else [n] * len(found)
        total = (np.array(weights, float) @ self.scores[np.array(rows, np.int64)]) / len(words) ** 0.5
        odds = np.exp(total - total.max())
        best = int(total.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def train(labelled: DataFrame, most_documents: int = 5_000, most_features: int = 50_000) -> LanguageModel:
    """A model from whole texts (columns text, lang) of ``labelled``.

    Rows with a null text or lang teach nothing.  Of each language about
    ``most_documents`` documents, chosen by a hash of their text, are learned
    from, and its ``most_features`` most frequent words and as many n-grams are
    kept; both bound the size of the model whatever the size of the corpus.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    totals = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).toLocalIterator()}
    if not totals:
        return LanguageModel([], {}, np.zeros((0, 0)))
    languages = sorted(totals)
    share = F.create_map(*[x for k in languages for x in (F.lit(k), F.lit(min(1.0, most_documents / totals[k])))])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = {}
        for batch in slices(batches):
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words.setdefault(lang, Counter()).update(LETTERS(text.lower()))
        for lang, count in words.items():
            grams: Counter = Counter()
            for word, n in count.items():
                framed = f"<{word}>"
                for i in range(len(framed)):
                    for m in range(1, min(LONGEST, len(framed) - i) + 1):
                        grams["\x00" + framed[i : i + m]] += n
            for found in (count, grams):
                keys = list(found)
                for k in range(0, len(keys), 50_000):
                    part = keys[k : k + 50_000]
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(part)), pa.array(part), pa.array([found[w] for w in part], pa.int64())], ["lang", "feature", "n"])

    counts = chosen.mapInArrow(counted, "lang string, feature string, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    kind = F.col("feature").startswith("\x00")
    ranked = counts.withColumn("kind", kind).withColumn("place", F.row_number().over(Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "feature")))
    kept = ranked.where(F.col("place") <= most_features).select("lang", "feature", "n").toPandas()

    names = kept["feature"].drop_duplicates().tolist()
    index = {name: i for i, name in enumerate(names)}
    table = np.zeros((len(names), len(languages)))
    np.add.at(table, (kept["feature"].map(index).to_numpy(np.int64), kept["lang"].map({k: i for i, k in enumerate(languages)}).to_numpy(np.int64)), kept["n"].to_numpy())
    gram = np.array([name.startswith("\x00") for name in names])
    scores = np.zeros_like(table)
    for which in (gram, ~gram):
        part = table[which] + 0.5
        scores[which] = np.log(part / part.sum(axis=0))
    scores -= scores.mean(axis=1, keepdims=True)  # only differences between languages matter
    return LanguageModel(languages, index, scores)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for each row of ``docs``, from its text alone.

    Null texts and texts without a letter are ``und`` with score 0, as is
    every text where training had no labelled row.  Rows with a null or
    repeated doc_id are judged like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [shared.value.predict(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(judged, "doc_id long, lang_pred string, score double")


def fold(doc_id: Column | str, folds: int) -> Column:
    """Stable fold of a document, from the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; one fold of four is held out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = train(docs.where(~held_out))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def keep_determined(docs: DataFrame) -> DataFrame:
    """``docs`` without null texts and those without a letter; a null ``lang`` is filled with the predicted language.

    The model is trained on the labelled rows of ``docs`` themselves.  Where no
    row is labelled there is no language to predict, and letters alone decide.
    Each row is judged by its own text; all other columns stay as they are.
    """
    model = train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most_bytes=2 << 20):
            found = [shared.value.predict(t)[0] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], [*batch.schema.names, "__predicted"])

    found = docs.mapInArrow(judged, StructType([*docs.schema.fields, StructField("__predicted", StringType())]))
    lang = F.coalesce("lang", "__predicted")
    return found.where(F.col("__predicted") != UNDETERMINED).withColumn("lang", lang).drop("__predicted")
