"""Exact, near and passage deduplication against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import xxhash

from staffrate.llm.components import connected_components
from staffrate.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from staffrate.llm.repeated_passages import common_strings, multikey_quicksort, repeated_passages, without_repeats
from staffrate.llm.simhash import ball_links, drop_near_duplicates, near_duplicates
from tests.llm.conftest import TEXTS


def test_equal_texts_keep_the_least_id(docs):
    text = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t, _ in TEXTS}
    found = {r.doc_id: r for r in exact_duplicates(docs).collect()}
    assert len(found) == len(TEXTS)
    for i, t in text.items():
        same = [k for k in text if text[k] == t]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (min(same), len(same), i == min(same))
        assert found[i].text_sha256 == hashlib.sha256(t.encode()).hexdigest()
    stay = drop_exact_duplicates(docs)
    assert stay.columns == docs.columns
    assert sorted(r.doc_id for r in stay.collect()) == sorted(i for i in text if found[i].kept)


def test_exact_duplicates_of_odd_tables(empty, repeated):
    assert exact_duplicates(empty).count() == 0
    assert exact_duplicates(repeated).count() == repeated.count()
    stay = drop_exact_duplicates(repeated)
    assert stay.where("doc_id is null").count() == 2
    assert stay.columns == repeated.columns
    ids = [r.doc_id for r in stay.where("doc_id is not null").collect()]
    assert sorted(ids) == sorted(set(ids)) and {1, 3, 4} <= set(ids)


def reference_fingerprint(text: str) -> int:
    words = [w for w in re.split(rb"[\x20\x09-\x0D]+", text.encode().lower()) if w]
    shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates_by_all_pairs(docs):
    prints = {i: reference_fingerprint(t or "") for i, t, _ in TEXTS}
    component = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    component[a] = component[b] = min(component[a], component[b])
    found = near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found} == {i: (prints[i], component[i]) for i in prints}
    assert drop_near_duplicates(docs).columns == docs.columns
    assert drop_near_duplicates(docs).count() == len(set(component.values()))


def test_near_duplicates_of_odd_tables(empty, repeated):
    assert near_duplicates(empty).count() == 0
    assert near_duplicates(repeated).count() == repeated.count()


def test_every_pair_within_the_radius_is_connected(spark):
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(40)]
    prints += [p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for p in prints]
    prints += [p ^ 0b111 for p in prints[:10]]
    prints = list(dict.fromkeys(prints))
    nodes = spark.createDataFrame([(i, p - 2**64 if p >> 63 else p) for i, p in enumerate(prints)], "node long, fingerprint long")
    found = {r.node: r.component for r in connected_components(ball_links(nodes, 2)).collect()}
    for i, p in enumerate(prints):
        for j, q in enumerate(prints):
            if (p ^ q).bit_count() <= 2:
                assert found.get(i, i) == found.get(j, j)


def test_long_chains_are_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(100, 160)] + [(7, 5), (9, 9)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, 5: 5, 7: 5}


def removed(texts: dict[int, bytes], length: int) -> dict[int, bytes]:
    """Kept bytes, by looking at every string in order."""
    seen, kept = set(), {}
    for i in sorted(texts):
        text, gone = texts[i], set()
        for p in range(len(text) - length + 1):
            if text[p : p + length] in seen:
                gone.update(range(p, p + length))
            seen.add(text[p : p + length])
        kept[i] = bytes(b for k, b in enumerate(text) if k not in gone)
    return kept


def test_repeated_passages_by_brute_force(spark, empty, repeated):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé ") for _ in range(6))
    shared = ["".join(word() for _ in range(n)) for n in (16, 17, 18, 40, 90)]
    texts = {i: "".join(rng.choice(shared) if rng.random() < 0.4 else word() * rng.randint(1, 3) for _ in range(12)) for i in range(60)}
    texts |= {60: "ab" * 300, 61: "", 62: "b" * 99, 63: "b" * 100, 64: "b" * 101, 65: texts[3], 66: None}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    expected = removed({i: (t or "").encode() for i, t in texts.items()}, 100)
    found = {r.doc_id: r for r in without_repeats(table).collect()}
    assert {i: bytes(r.kept) for i, r in found.items()} == expected
    assert all(r.n_removed == r.n_bytes - len(expected[i]) for i, r in found.items())
    assert without_repeats(empty).count() == repeated_passages(empty).count() == 0
    assert without_repeats(repeated).count() == repeated.count()


def test_common_passages_among_different_texts(spark):
    rng = random.Random(8)
    word = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    common = [word(60), word(130)]
    texts = {i: word(rng.randint(0, 150)) + common[i % 2] + word(rng.randint(0, 150)) + common[1] * (i % 5 == 0) for i in range(200)}
    texts |= {200 + i: texts[i] for i in range(10)}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(6)
    expected = removed({i: t.encode() for i, t in texts.items()}, 100)
    for most in (1, 20, 5_000):
        assert {r.doc_id: bytes(r.kept) for r in without_repeats(table, most_alike=most).collect()} == expected


def test_a_task_passes_on_one_place_of_a_common_string():
    passage = bytes(range(100))
    at = np.zeros(500, np.int64)
    found = list(common_strings(passage * 500, np.arange(500) * 100, np.arange(500), at, 100, 16))
    travel = [i for columns in found for i, region in zip(columns[1].tolist(), columns[5].to_pylist()) if region is not None]
    assert travel == [0]
    assert sum(len(columns[1]) for columns in found) == 500


def test_multikey_quicksort_orders_like_lexsort():
    words = np.random.default_rng(1).integers(0, 4, (3000, 5)).astype(np.uint64)
    assert (words[multikey_quicksort(words, 16)] == words[np.lexsort(words.T[::-1])]).all()
