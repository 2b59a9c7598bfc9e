"""Conversation repair against an exhaustive search for the cheapest edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from staffrate.llm.conversation_repair import cheapest_edits, repair_conversations, repair_report, turn_codes

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def faults(turns: list[tuple[str, str]]) -> list[str]:
    found = []
    for i, (role, text) in enumerate(turns):
        said = text.strip(" \t\n\v\f\r")
        found.append("blank" if not said else "duplicate" if (role, text) in turns[:i] else "" if said[-1] in ".!?" else "truncated")
    return found


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Least (cost, edits, repaired turns), by trying all edits in order of their cost."""
    fault, heap, done = faults(turns), [(0, "", 0, [])], set()
    while heap:
        cost, audit, i, out = heapq.heappop(heap)
        roles = "".join(role[:1] or "-" for role, _ in out)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, [f"{role}:{text}" for role, text in out]
        if not re.fullmatch("s?(ua)*u?", roles) or (i, roles[-1:]) in done:
            continue
        done.add((i, roles[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, audit + "I", i, [*out, (role, "")]))
        if i < len(turns):
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, out))
            if fault[i] in ("", "truncated"):
                more = cost + (fault[i] == "truncated")
                heapq.heappush(heap, (more, audit + "K", i + 1, [*out, turns[i]]))
                for role in ("user", "assistant"):
                    heapq.heappush(heap, (more + 2, audit + "R", i + 1, [*out, (role, turns[i][1])]))
    raise AssertionError


def made_up(rng: random.Random, n: int) -> list[tuple[str, str]]:
    """Turns made up for the tests, many of them faulty."""
    roles = ["user", "assistant"] * 3 + ["system", "tool", " ", ""]
    return [(rng.choice(roles), rng.choice(["Yes.", "No!", "Why?", "and then", "", " \n", f"{rng.random()}.", f"{rng.random()}"])) for _ in range(n)]


def row(conversation: int, numbers: list, turns: list[tuple[str, str]]) -> tuple:
    fault, (cost, audit, out) = faults(turns), cheapest(turns)
    initials = [role[:1] for role, _ in turns]
    known = [n for n in numbers if n is not None]
    return (
        conversation, max(known) - min(known) + 1 - len(set(known)) if known else 0, *(fault.count(k) for k in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest(),
    )


def test_cheapest_edits_by_exhaustive_search():
    rng = random.Random(4)
    for _ in range(1500):
        turns = made_up(rng, rng.randint(0, 9))
        codes = turn_codes(*map(list, zip(*turns, strict=True))) if turns else b""
        audit, left = cheapest_edits(codes)
        assert audit + ("", "II", "I", "")[left] == cheapest(turns)[1]


@pytest.mark.parametrize("batch_rows", [10_000, 7])
def test_reports_of_short_and_long_conversations(spark, batch_rows):
    rng = random.Random(6)
    conversations = {i: made_up(rng, rng.randint(1, 9)) for i in range(60)} | {60: made_up(rng, 90), None: made_up(rng, 5)}
    rows, expected = [], set()
    for i, turns in conversations.items():
        numbers = sorted(rng.sample([None, *range(2 * len(turns))], len(turns)), key=lambda n: (n is not None, n))
        rows += [(i, n, *turn, "clash") for n, turn in zip(numbers, turns, strict=True)]
        expected.add(row(i, numbers, turns))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)  # small batches split conversations
    try:
        found = repair_report(df, df).collect()
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_odd_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    ids = spark.createDataFrame([(5,), (5,)], "conv_id long")
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert [tuple(r) for r in repair_report(empty, ids).collect()] == [(5, *nothing)]
    assert repair_report(empty, empty).count() == 0
    # Made-up turns: missing role and text, a turn number that comes twice, rows that are repeated.
    turns = [(5, None, None, None), (5, 3, "user", "Is it?"), (5, 4, "assistant", "It is."), (5, 4, "assistant", "It is.")]
    df = spark.createDataFrame([(*t, "clash") for t in turns], SCHEMA)
    assert [tuple(r) for r in repair_report(df, df).collect()] == [row(5, [None, 3, 4, 4], [(" ", " "), *[t[2:] for t in turns[1:]]])]
    whole, split = repair_conversations(df.union(df.withColumn("conv_id", F.lit(6))).union(df.withColumn("conv_id", F.lit(7))).coalesce(1))
    repaired = whole.union(split).orderBy("conv_id").collect()
    assert [(r.role, r.text) for r in repaired if r.conv_id == 6] == [(["user", "assistant"], ["Is it?", "It is."])]
