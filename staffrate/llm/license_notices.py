"""License notices in texts, found by patience alignment with known wordings.

Words that occur once in both the wording and a stretch of text anchor the
alignment; the longest increasing run of anchors is kept and the gaps between
them are aligned in the same way.  The share of the wording's words that find a
partner is its coverage.  Related licenses differ by a word or two: a license is
only named where the words that tell it from the others are aligned as well.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffrate.llm.common import id_and_text, read_table, slices, texts_as_bytes

#: Wordings of common notices, by SPDX identifier.
WORDINGS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("LicenseRef-BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"),
    ("EPL-1.0", "Eclipse Public License - v 1.0"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "Licensed under CC0 1.0"),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide"),
]
for _id, _kind, _version in [("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3")]:
    _terms = f"you can redistribute it and/or modify it under the terms of the GNU {_kind}General Public License"
    WORDINGS += [
        (_id, f"This work is licensed under the GNU {_kind}General Public License, version {_version}"),
        (_id, f"This program is free software: {_terms} as published by the Free Software Foundation, either version {_version} of the License, or (at your option) any later version"),
        (_id, f"This program is free software; {_terms} version {_version} as published by the Free Software Foundation"),
    ]
for _short, _long in [("BY", ""), ("BY-SA", "-ShareAlike"), ("BY-NC", "-NonCommercial"), ("BY-ND", "-NoDerivatives"), ("BY-NC-SA", "-NonCommercial-ShareAlike"), ("BY-NC-ND", "-NonCommercial-NoDerivatives")]:
    for _version, _scope in (("3.0", "Unported"), ("4.0", "International")):
        WORDINGS += [
            (f"CC-{_short}-{_version}", f"Licensed under CC {_short} {_version}"),
            (f"CC-{_short}-{_version}", f"This work is licensed under a Creative Commons Attribution{_long} {_version} {_scope} License"),
        ]
#: Whole license texts, in files named by their identifiers.
WORDINGS += sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files("staffrate.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt"))

#: Words that make another license of a wording: a notice has all those of its wording and no others.
VARIANTS = {b"lesser", b"affero", b"sa", b"nc", b"nd", b"sharealike", b"noncommercial", b"noderivatives", b"noderivs", b"endorse"}
#: Words without which a license is not named; in notices, unlike in whole texts, numbers are versions.
NAMES = VARIANTS | {b"apache", b"mit", b"gnu", b"mozilla", b"eclipse", b"unencumbered", b"cc", b"cc0", b"creative"}
NOTICE = 100  # words of the longest notice; what is longer is a whole text
#: Letters and digits in lower case; other ASCII characters separate words.
PLAIN = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(PLAIN).split()


def patience_alignment(a: list, b: list) -> list[tuple[int, int]]:
    """Pairs of positions, increasing in both lists, at which equal words are aligned."""
    pairs, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        i, i_end, j, j_end = todo.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            pairs.append((i_end, j_end))
        if i == i_end or j == j_end:
            continue
        in_a, in_b = Counter(a[i:i_end]), Counter(b[j:j_end])
        at = {b[k]: k for k in range(j, j_end)}
        anchors = [(k, at[a[k]]) for k in range(i, i_end) if in_a[a[k]] == 1 and in_b[a[k]] == 1]
        tops: list[int] = []  # least end of an increasing run of each length, and the runs' links
        held: list[int] = []
        link: list[int] = []
        for n, (_, y) in enumerate(anchors):
            k = bisect_left(tops, y)
            tops[k : k + 1], held[k : k + 1] = [y], [n]
            link.append(held[k - 1] if k else -1)
        n, run = (held[-1] if held else -1), []
        while n >= 0:
            run.append(anchors[n])
            n = link[n]
        for x, y in run:  # from the last anchor to the first
            pairs.append((x, y))
            todo.append((x + 1, i_end, y + 1, j_end))
            i_end, j_end = x, y
        if run:
            todo.append((i, i_end, j, j_end))
    return sorted(pairs)


class NoticeFinder:
    def __init__(self, wordings: list[tuple[str, str]], least_coverage: float):
        self.names = [name for name, _ in wordings]
        self.wordings = [words_of(text.encode()) for _, text in wordings]
        self.least = [int(np.ceil(least_coverage * len(w))) for w in self.wordings]
        self.early = [frozenset(w[: len(w) - n + 1]) for w, n in zip(self.wordings, self.least, strict=True)]
        self.telling = [frozenset(x for x in w if x in NAMES or (len(w) <= NOTICE and x[-1:].isdigit())) for w in self.wordings]
        self.index = {w: i for i, w in enumerate(dict.fromkeys(w for words in self.wordings for w in words))}
        self.member = np.zeros((len(self.index) + 1, len(wordings)), bool)
        for k, words in enumerate(self.wordings):
            self.member[[self.index[w] for w in words], k] = True

    def tells(self, stretch: list[bytes], pairs: list[tuple[int, int]], k: int) -> bool:
        """Whether the words that tell wording ``k`` from related ones are aligned, and none is left over."""
        aligned = {i for i, _ in pairs}
        if not self.telling[k] <= {stretch[i] for i in aligned}:
            return False
        return not any(w in VARIANTS and i not in aligned for i, w in enumerate(stretch) if i >= pairs[0][0])

    def find(self, text: bytes) -> list[dict]:
        """Notices in order, none overlapping: of overlapping ones, that with most aligned words is kept."""
        words = words_of(text)
        ids = np.fromiter(map(self.index.get, words, repeat(-1)), np.int64, len(words))
        hits = np.flatnonzero(ids >= 0)
        present = set(words)
        found = []
        for k, wording in enumerate(self.wordings):
            need, most = self.least[k], len(wording) + len(wording) // 4 + 2
            if len(hits) < need or not self.telling[k] <= present:
                continue
            at = hits[self.member[ids[hits], k]]
            if len(at) < need:
                continue
            # A stretch can only reach the coverage if it holds that many of the wording's words.
            first = np.flatnonzero(at[need - 1 :] - at[: len(at) - need + 1] < most)
            # A stretch leaves room for a quarter more words, so whole texts need not be tried from every word.
            step, free = 1 if len(wording) <= NOTICE else len(wording) // 16, 0
            for start in at[first].tolist():
                if start < free or words[start] not in self.early[k]:
                    continue  # too few words of the wording are left from here on
                free = start + step
                pairs = patience_alignment(words[start : start + most], wording)
                if len(pairs) >= need and self.tells(words[start : start + pairs[-1][0] + 1], pairs, k):
                    found.append((-len(pairs), -len(pairs) / len(wording), start + pairs[0][0], start + pairs[-1][0] + 1, k))
        kept: list[dict] = []
        for pairs, coverage, start, end, k in sorted(found):
            if all(end <= x["first_word"] or start >= x["end_word"] for x in kept):
                kept.append({"license": self.names[k], "first_word": start, "end_word": end, "coverage": -coverage})
        return sorted(kept, key=lambda x: x["first_word"])


def license_notices(docs: DataFrame, wordings: list[tuple[str, str]] = WORDINGS, least_coverage: float = 0.85) -> DataFrame:
    """(doc_id, notices) for each row of ``docs``.

    ``notices`` holds license, first_word, end_word (exclusive, counted in words
    of letters and digits) and coverage of each notice that at least
    ``least_coverage`` of a wording is aligned with.  Null and empty texts have
    none.  Rows with a null or repeated doc_id are searched like any other.
    Only doc_id and text are read.
    """
    kind = pa.list_(pa.struct([("license", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("coverage", pa.float64())]))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(wordings, least_coverage)
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([finder.find(t) for t in texts_as_bytes(batch)], kind)], ["doc_id", "notices"])

    return id_and_text(docs).mapInArrow(searched, "doc_id long, notices array<struct<license:string,first_word:long,end_word:long,coverage:double>>")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Number of license notices in every document, their licenses in order of first mention, and where they are."""
    found = license_notices(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.size("notices").cast("long").alias("n_notices"), F.array_join(F.array_distinct("notices.license"), ",").alias("licenses"), "notices")
