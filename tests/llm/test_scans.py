"""Secrets, license notices and vector search against plain searches."""

from __future__ import annotations

import re
import time

import numpy as np
from pyspark.sql import functions as F

from staffrate.llm.license_notices import WORDINGS, NoticeFinder, license_notices, patience_alignment
from staffrate.llm.product_search import best_of_bucket, block_pairs, largest_products
from staffrate.llm.secret_scan import find_secrets, mask_secrets

KEYWORD = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
LONE = "aB3dE5gH7jK9mN1pQ3sT5vW7yZ9bC1dF3gH5jK7m"

# Made-up credentials and texts.
SAMPLES = [
    "🙂 password = 'abcdefghijkl' and token: short; TOKEN=abcdefghijklmnop",
    "password: token: abcdefghijklmnop secret=secret=abcdefghijkl",
    "AKIAABCDEFGHIJKLMN and AKIASHORT, hex 0123456789abcdef0123 deadbeef 0123456789abcde",
    f"key {LONE} alone",
    f"key {LONE} for https://service.example/path",
    f"key {LONE} " + "far away " * 40 + "https://service.example",
    "user: somebody at https://service.example",
    "", None, "x" * 50_000, "deadbeefdeadbeef " * 500,
]


def test_strong_findings_by_plain_regular_expressions(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(SAMPLES)], "doc_id long, text string, base string")
    found = {r.doc_id: r for r in find_secrets(docs).collect()}
    for i, text in enumerate(SAMPLES):
        text = text or ""
        spans = [(m.start(), 0, m.end()) for m in KEYWORD.finditer(text) if len(m[2]) >= 12]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert [(s.start, s.place, s.end) for s in found[i].base] == sorted(spans)
    more = {i: [s.kind for s in r.spans if s not in r.base] for i, r in found.items()}
    assert {i: sorted(k) for i, k in more.items() if k} == {4: ["endpoint", "key"]}


def test_masked_texts_keep_all_else(spark, empty, repeated):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(SAMPLES)], "doc_id long, text string, base string")
    masked = mask_secrets(docs)
    text = {r.doc_id: r.text for r in masked.collect()}
    assert masked.columns == docs.columns and len(text) == len(SAMPLES)
    assert text[0] == "🙂 [secret]' and token: short; [secret]"
    assert text[4] == "key [secret] for [secret]"
    assert text[3] == SAMPLES[3] and text[8] is None
    assert mask_secrets(empty).count() == 0
    assert mask_secrets(repeated).count() == repeated.count()


def test_keys_inside_an_address(spark):
    # Made-up credentials.
    texts = [f"at postgres://svc:{LONE}@host/db now", f"see https://host/?k={LONE}", f"https://host/{'long/' * 200}?k={LONE}&{'more' * 200}", "https://host/?k=short"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: sorted(s.kind for s in r.spans) for r in find_secrets(docs).collect()}
    assert found == {0: ["endpoint", "key"], 1: ["endpoint", "key"], 2: ["endpoint", "key"], 3: []}
    assert {r.doc_id: r.text for r in mask_secrets(docs).collect()} == {0: "at [secret] now", 1: "see [secret]", 2: "[secret]", 3: texts[3]}


def test_texts_with_very_many_findings(spark):
    # Made-up keys of 16 letters, in one text of 5 million characters; a scan that grows with its square would take hours.
    text = "é0123456789abcdef " * 280_000 + "end"
    docs = spark.createDataFrame([(1, text), (2, text[: 18 * 4097]), (3, text[: 18 * 64]), (4, text[: 18 * 65 - 1])], "doc_id long, text string")
    began = time.monotonic()
    found = {r.doc_id: r for r in find_secrets(docs).select("doc_id", F.size("base").alias("n"), F.element_at("base", -1).alias("last")).collect()}
    assert {i: r.n for i, r in found.items()} == {1: 280_000, 2: 4097, 3: 64, 4: 65}
    assert (found[1].last.start, found[1].last.end) == (18 * 279_999 + 1, 18 * 280_000 - 1)
    masked = {r.doc_id: r.text for r in mask_secrets(docs).collect()}
    assert masked == {1: "é[secret] " * 280_000 + "end", 2: "é[secret] " * 4097, 3: "é[secret] " * 64, 4: ("é[secret] " * 65)[:-1]}
    assert time.monotonic() - began < 120


def test_license_notices_with_changed_words(spark, empty, repeated):
    texts = [
        "Some text.\nLicensed under CC BY-NC 4.0.\nMore, released under the mit license!",
        "permission is hereby granted, free of charge, to any human obtaining a copy of this software and associated files (the Software), to deal in the Software without any restriction",
        "the license of the version under the work", "", None, "under the " * 5000,
    ]
    found = {r.doc_id: [n.license for n in r.notices] for r in license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == {0: ["CC-BY-NC-4.0", "MIT"], 1: ["MIT"], 2: [], 3: [], 4: [], 5: []}
    own = license_notices(spark.createDataFrame([(i, t) for i, (_, t) in enumerate(WORDINGS)], "doc_id long, text string")).collect()
    assert all(r.notices[0].license == WORDINGS[r.doc_id][0] and r.notices[0].coverage == 1 for r in own)
    assert license_notices(empty).count() == 0
    assert license_notices(repeated).count() == repeated.count()


def test_related_licenses_are_told_apart():
    gnu = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    whole = dict(WORDINGS[-12:])
    texts = {
        gnu.format("General Public License", 2): ["GPL-2.0"],
        gnu.format("General Public License", 3): ["GPL-3.0"],
        gnu.format("Lesser General Public License", "2.1"): ["LGPL-2.1"],
        gnu.format("Affero General Public License", 3): ["AGPL-3.0"],
        "Licensed under CC BY-ND 4.0": ["CC-BY-ND-4.0"],
        "Licensed under CC BY-NC-SA 4.0": ["CC-BY-NC-SA-4.0"],
        "Licensed under CC BY 2.5": [],
        "Some words before. " * 40 + whole["BSD-2-Clause"]: ["BSD-2-Clause"],
        whole["BSD-3-Clause"] + " and words after" * 40: ["BSD-3-Clause"],
        "A title\n" * 300 + whole["GPL-2.0"].replace("Program", "Software"): ["GPL-2.0"],
        whole["MPL-2.0"]: ["MPL-2.0"],
        whole["Unlicense"]: ["Unlicense"],
    }
    finder = NoticeFinder(WORDINGS, 0.85)
    assert {t[:200]: [n["license"] for n in finder.find(t.encode())] for t in texts} == {t[:200]: names for t, names in texts.items()}


def test_patience_alignment_goes_into_the_gaps():
    a, b = list("abcXdefYghi"), list("abQcXefdYgi")
    pairs = patience_alignment(a, b)
    assert all(a[i] == b[j] for i, j in pairs) and pairs == sorted(pairs) and len({j for _, j in pairs}) == len(pairs)
    assert len(pairs) == 9


def test_largest_products_by_all_products(spark):
    rng = np.random.default_rng(6)
    vectors = rng.integers(-40, 40, (300, 8)) * rng.integers(1, 5, (300, 1))
    vectors[50:120] = vectors[3]  # a vector that many rows share
    vectors[7] = 0
    table = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    df = spark.createDataFrame([*table, (None, [1] * 8, "x"), (900, None, "x")], "id long, vector array<long>, score string")
    found: dict[int, list] = {}
    for r in largest_products(df.where("id % 10 = 0"), df, k=5, block_rows=37).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(0, 300, 10):
        score = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:5]
        assert found[q] == [(i, score[i]) for i in best]
    assert largest_products(df.where("false"), df).count() == largest_products(df.where("id = 0"), df.where("false")).count() == 0
    assert largest_products(df.where("id = 0"), df.where("id < 3"), k=5).count() == 2


def test_buckets_of_short_vectors_are_not_compared(spark):
    rng = np.random.default_rng(8)
    vectors = rng.integers(1, 9, (400, 4))
    vectors[:40] *= 1000  # no product with a short vector reaches these
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<long>")
    asked = df.where("id % 50 = 0")
    blocks = block_pairs(df.where("id < 0"), df, 5, 20)
    pairs = block_pairs(asked, df, 5, 20).select("query", "bucket").collect()
    assert blocks.count() == 0 and 0 < len({p.bucket for p in pairs}) < 400 // 20
    score = vectors @ vectors.T
    best = {q: [i for i in np.lexsort((np.arange(400), -score[q])) if i != q][:5] for q in range(0, 400, 50)}
    rows = largest_products(asked, df, k=5, block_rows=20).collect()
    assert {(r.query_id, r.rank): r.vec_id for r in rows} == {(q, n + 1): i for q, ids in best.items() for n, i in enumerate(ids)}


def test_coordinates_prune_no_vector_that_counts():
    rng = np.random.default_rng(7)
    queries = rng.integers(-50, 50, (20, 6))
    vectors = np.concatenate([queries * 2 + rng.integers(-4, 4, queries.shape) for _ in range(20)])
    vectors = vectors[np.argsort(-(vectors**2).sum(axis=1))]
    score = queries @ vectors.T
    least = np.sort(score, axis=1)[:, -3]
    a, b, s = best_of_bucket(queries, np.arange(1000, 1020), least, vectors, np.arange(len(vectors)), 3)
    for q in range(20):
        expected = np.lexsort((np.arange(len(vectors)), -score[q]))[:3]
        assert sorted(b[a == 1000 + q]) == sorted(expected)
