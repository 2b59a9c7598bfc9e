"""The corpus pipeline on a small folder: each stage leaves its mark on the packed sequences."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from staffrate.llm.language_id import keep_determined


def test_packed_sequences_hold_the_cleaned_documents(spark, scratch):
    # Texts and the password are made up for the test.
    english = "the cat and the dog looked at the moon and slept on the old roof that night"
    german = "der Hund und die Katze schlafen heute nicht auf dem alten Dach am Haus"
    secret = "the new door opens with password = abcdefghijkl and then the dog went to the cat"
    rows = [(1, english, "en"), (2, german, "de"), (3, english.replace(" ", "  "), "en"), (4, english.title(), "en"), (5, "12 345 !", None), (6, secret, None), (7, "der Mond und das Dach " * 900, "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    sequences: dict[int, list] = {}
    for r in pieces:
        sequences.setdefault(r.sequence_id, []).append(r)
    documents: dict[int, dict[int, list[int]]] = {}
    for held in sequences.values():
        held.sort(key=lambda r: r.offset)
        ids = np.frombuffer(b"".join(r.ids for r in held), "<u4").tolist()
        assert len(ids) <= 2048
        for r in held:
            documents.setdefault(r.doc_id, {})[r.start] = ids[r.offset : r.offset + r.length]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = {1: english, 2: german, 6: secret.replace("password = abcdefghijkl", "[secret]"), 7: rows[6][1]}
    joined = {i: [t for start in sorted(parts) for t in parts[start]] for i, parts in documents.items()}
    assert joined == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for i, t in expected.items()}
    assert {r.doc_id: r.lang for r in keep_determined(docs).collect()} == {i: lang or "en" for i, _, lang in rows if i != 5}
