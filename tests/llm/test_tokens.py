"""Byte-level BPE, packing and the language models against the libraries or brute force."""

from __future__ import annotations

import math
import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staffrate.llm import class_language_model, language_id
from staffrate.llm.byte_bpe import SPLIT, Codec, encode_documents, load_ranks
from staffrate.llm.packing import WordEncoder, best_fit_decreasing, pack_documents
from tests.llm.conftest import TEXTS

FOLDER = os.environ["TOKENIZER_DIR"]
RANK_FILE = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
WORD_FILE = os.path.join(FOLDER, "word_bpe_49k.json")
ODD = ["", " ", "  a", "a  b \n c ", "\n\n x", "a b  c", "a" * 9000, " " * 3000, "!" * 999 + " \t", "İSTANBUL ΣΑΣ J̌", "\x1c a\x85b", "'s 't it's", "日本語 🙂🙂 é", "AA....,,b,c. d", "<|endoftext|>"]


def odd_texts() -> list[str]:
    rng = random.Random(2)
    return ODD + ["".join(rng.choice("ab cé\n.,'s1 \tÉΣ̌\x1c Aẞ") for _ in range(rng.randint(0, 60))) for _ in range(500)]


def test_codec_encodes_as_tiktoken_does():
    with open(RANK_FILE, "rb") as f:
        ranks = load_ranks(f.read())
    library, codec = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), Codec(ranks, most_remembered=50)
    for text in odd_texts():
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_documents_come_back_from_their_ids(docs, empty, repeated):
    assert {r.doc_id: bytes(r.decoded) for r in encode_documents(docs, RANK_FILE).collect()} == {i: (t or "").encode() for i, t, _ in TEXTS}
    assert encode_documents(empty, RANK_FILE).count() == 0
    assert encode_documents(repeated, RANK_FILE).count() == repeated.count()


@pytest.mark.parametrize("most", [0, 10**6])
def test_remembered_words_give_the_tokenizers_ids(most):
    with open(WORD_FILE, encoding="utf-8") as f:
        encoder = WordEncoder(f.read(), most_remembered=most)
    texts = odd_texts()
    expected = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(i, "<u4").tolist() for i in encoder.encode(texts)] == expected


def test_repeated_words_take_no_object_each():
    """A word that repeats is looked up once, whatever the length of the text."""
    with open(WORD_FILE, encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    repeats = 200_000
    tracemalloc.start()
    (ids,) = encoder.encode(["river stone, " * repeats])
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert ids == np.array(encoder.tokenizer.encode("river stone,", add_special_tokens=False).ids, "<u4").tobytes() * repeats
    assert most < 50 * repeats


def test_best_fit_takes_the_tightest_sequence():
    rng = np.random.default_rng(4)
    for _ in range(60):
        window = int(rng.integers(1, 40))
        lengths = rng.integers(1, window + 1, int(rng.integers(1, 60)))
        sequence, offset = best_fit_decreasing(lengths, window)
        left: list[int] = []
        for i in np.argsort(-lengths, kind="stable"):
            fitting = [b for b in range(len(left)) if left[b] >= lengths[i]]
            if fitting:
                left[min(fitting, key=left.__getitem__)] -= lengths[i]
            else:
                left.append(window - lengths[i])
        assert sorted(window - np.bincount(sequence, lengths)) == sorted(left)
        for s in set(sequence):
            at = sorted((offset[i], lengths[i]) for i in np.flatnonzero(sequence == s))
            assert all(a + n == b for (a, n), (b, _) in zip(at, at[1:]))


def test_packed_pieces_hold_every_token_once(docs, empty):
    tokenizer = Tokenizer.from_file(WORD_FILE)
    pieces: dict[int, list] = {}
    for r in pack_documents(docs, WORD_FILE, window=64).collect():
        pieces.setdefault(r.doc_id, []).append(r)
    assert len(pieces) == len(TEXTS)
    for i, text, _ in TEXTS:
        ids, at = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids)) and r.offset + r.length <= 64
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    assert pack_documents(empty, WORD_FILE).count() == 0


def test_language_of_words_never_seen(spark, docs, empty, repeated):
    model = language_id.train(docs)
    unseen = [(1, "Hunde und Katzen"), (2, "the cats and dogs"), (3, None), (4, "12 !"), (5, ""), (6, "½ ²")]
    found = {r.doc_id: r.lang_pred for r in language_id.predict_languages(spark.createDataFrame(unseen, "doc_id long, text string"), model).collect()}
    assert found == {1: "de", 2: "en", 3: "und", 4: "und", 5: "und", 6: "und"}
    assert language_id.predict_languages(repeated, language_id.train(empty)).where("lang_pred = 'und'").count() == repeated.count()
    assert sorted(r.doc_id for r in language_id.keep_determined(docs).collect()) == [1, 2, 3, 8, 9, 10, 12, 13]


def test_texts_with_letters_stay_without_labels(docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    stay = language_id.keep_determined(unlabelled)
    assert stay.columns == docs.columns
    assert sorted(r.doc_id for r in stay.collect()) == [1, 2, 3, 8, 9, 10, 12, 13]


def test_scores_by_counting_all_words(docs, empty, repeated):
    count: Counter = Counter()
    for _, text, _ in TEXTS:
        count.update([*(text or "").encode().lower().split(), None])
    total, distinct = sum(count.values()), len(count)
    counts = class_language_model.word_counts(docs)
    model = class_language_model.train(docs, counts, most_words=5, clustered=3, classes=2)
    found = {r.doc_id: r for r in class_language_model.score_texts(docs, model, counts).collect()}
    for i, text, _ in TEXTS:
        words = [*(text or "").encode().lower().split(), None]
        expected = sum(math.log10((count[w] + 1) / (total + distinct + 1)) for w in words)
        assert math.isclose(found[i].base_score, expected, rel_tol=1e-9)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(words), len(words), total)
        assert found[i].score < 0
    none = class_language_model.word_counts(empty)
    untrained = class_language_model.score_texts(repeated, class_language_model.train(empty, none), none).collect()
    assert len(untrained) == repeated.count() and all(r.n_known == 0 and r.base_score == 0 for r in untrained)


def test_words_beyond_the_first_find_their_classes(spark):
    rng = random.Random(9)
    nouns, verbs = [f"n{i}" for i in range(40)], [f"v{i}" for i in range(40)]
    texts = [(i, " ".join(rng.choice(group) for _ in range(30) for group in (["n0", *nouns], ["v0", *verbs]))) for i in range(200)]
    table = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    model = class_language_model.train(table, class_language_model.word_counts(table), clustered=4, classes=2)
    place = class_language_model.Places(model.hashes)
    of_nouns, of_verbs = ({int(model.classes[place[w.encode()]]) for w in group} for group in (nouns, verbs))
    assert len(of_nouns) == len(of_verbs) == 1 and of_nouns != of_verbs


def test_known_words_reach_the_driver_as_columns(spark):
    """Fetching the words takes a few bytes each, not an object for every row."""
    counts = spark.range(200_000).select(F.col("id").cast("string").cast("binary").alias("word"), (F.col("id") % 2 * 5).alias("n"))
    tracemalloc.start()
    hashes, n = class_language_model.hashed_counts(counts, 5)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(set(hashes.tolist())) == len(n) == 100_000 and set(n.tolist()) == {5}
    assert most < 64 * len(n)


def test_exchange_separates_words_that_alternate():
    pairs = np.zeros((6, 6), int)
    pairs[[0, 0, 2, 2], [1, 3, 1, 3]] = pairs[[1, 1, 3, 3], [0, 2, 0, 2]] = 10
    of = class_language_model.exchange_classes(pairs, 2)
    assert of[0] == of[2] != of[1] == of[3]
