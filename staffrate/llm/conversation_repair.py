"""Cheapest repair of chat conversations to an alternation of user and assistant turns.

A repaired conversation is empty or has pairs of a user and an assistant turn,
with at most one system turn before them.  Turns are kept, given another role,
deleted, or inserted without text.  A depth-first branch-and-bound search finds
the cheapest edits and, of several ways, the one whose edits come first as text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffrate.llm.common import slices, stored
from staffrate.operators.joins import null_safe_join

#: What an edit costs: D deletes a turn, I inserts one, K keeps one, R gives one another role.
COST = {"D": 3, "I": 2, "K": 0, "R": 2}
CUT_SHORT = 1  # added for a turn that stays although it breaks off
FINE, TRUNCATED, BLANK, DUPLICATE = range(4)  # a turn's first fault
INITIALS = "sua"  # of system, user and assistant; any other initial counts as 3
WHITE_SPACE, SENTENCE_ENDS = " \t\n\v\f\r", ".!?"

START, SYSTEM, USER, ASSISTANT = range(4)  # what the repaired turns so far end with
NEXT = (USER, USER, ASSISTANT, USER)  # the role that may always follow
ROLE = {USER: "user", ASSISTANT: "assistant"}
CLOSING = ("", "II", "I", "")  # insertions that complete a conversation
NEVER = 1 << 40
Costs = tuple[int, int, int, int]  # one for each state
END: Costs = tuple(COST["I"] * len(edits) for edits in CLOSING)

#: A piece of a conversation; ``codes`` holds 4 * initial + fault of each turn.
PIECE = "conv_id long, piece long, inner boolean, turn array<long>, role array<string>, text array<string>"
REPAIRED = "conv_id long, piece long, turn array<long>, codes binary, audit string, role array<string>, text array<string>"
REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def turn_codes(roles: list[str], texts: list[str], earlier: set[bytes] | None = None) -> bytes:
    """Initial and first fault of each turn; ``earlier`` has the keys of turns in earlier pieces."""
    seen: set[tuple[str, str]] = set()
    codes = bytearray()
    for role, text in zip(roles, texts, strict=True):
        said = text.rstrip(WHITE_SPACE)
        if not said:
            fault = BLANK
        elif (role, text) in seen or (earlier and hashlib.sha256(f"{role}\n{text}".encode()).digest() in earlier):
            fault = DUPLICATE
        else:
            fault = FINE if said[-1] in SENTENCE_ENDS else TRUNCATED
        seen.add((role, text))
        codes.append(4 * (INITIALS.find(role[0]) % 4 if role else 3) + fault)
    return bytes(codes)


def edits_of(code: int, state: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) of what can be done with a turn."""
    initial, fault = divmod(code, 4)
    yield "D", COST["D"], state
    if fault < BLANK:
        role = initial + 1  # initials and states have the same order
        if role == NEXT[state] or (role == SYSTEM and state == START):
            yield "K", COST["K"] + CUT_SHORT * fault, role
        yield "R", COST["R"] + CUT_SHORT * fault, NEXT[state]


EDITS = [[list(edits_of(code, state)) for state in range(4)] for code in range(16)]


def suffix_bounds(codes: bytes, after: Costs) -> list[Costs]:
    """For each number of turns done, the least that the rest costs from each state; ``after`` holds at the end."""
    bounds = [after]
    for code in reversed(codes):
        after = bounds[-1]
        least = [min([cost + after[state] for _, cost, state in edits]) for edits in EDITS[code]]
        for _ in range(2):  # at most a pair is inserted at one place
            least = [min(here, COST["I"] + least[NEXT[state]]) for state, here in enumerate(least)]
        bounds.append(tuple(least))
    return bounds[::-1]


def cheapest_edits(codes: bytes, enter: int = START, after: Costs = END) -> tuple[str, int]:
    """The cheapest edits, the first as text of several, and the state that they lead to.

    What follows the turns costs ``after`` by the state that they end in.
    """
    bounds = suffix_bounds(codes, after)
    best: tuple[int, str] = (NEVER, "")
    left = enter
    reached: dict[tuple[int, int], int] = {}  # least cost at which a node was entered
    trail: list[str] = []
    stack = [(0, 0, enter, 0, "")]  # depth, turns done, state, cost so far, last edit
    while stack:
        depth, done, state, cost, edit = stack.pop()
        if cost + bounds[done][state] > best[0] or reached.get((done, state), NEVER) <= cost:
            continue  # too dear, or no better than an earlier way to the same place
        reached[done, state] = cost
        trail[max(0, depth - 1) :] = edit
        if done == len(codes):
            found = (cost + after[state], "".join(trail))
            if found < best:
                best, left = found, state
            continue
        ways = [(cost + c + bounds[done + 1][s], e, done + 1, s, cost + c) for e, c, s in EDITS[codes[done]][state]]
        inserted, c = NEXT[state], cost + COST["I"]
        ways.append((c + bounds[done][inserted], "I", done, inserted, c))
        # The most promising way is looked at first, of equal ones the first as text.
        stack += [(depth + 1, d, s, c, e) for _, e, d, s, c in sorted(ways, reverse=True)]
    return best[1], left


def edited(roles: list[str], texts: list[str], audit: str, state: int = START) -> tuple[list[str], list[str]]:
    """Roles and texts after the edits."""
    at, new_roles, new_texts = 0, [], []
    for edit in audit:
        if edit != "D":
            kept = edit == "K"
            state = INITIALS.index(roles[at][0]) + 1 if kept else NEXT[state]
            new_roles.append(roles[at] if kept else ROLE[state])
            new_texts.append("" if edit == "I" else texts[at])
        at += edit != "I"
    return new_roles, new_texts


def _pieces(turns: DataFrame) -> DataFrame:
    """Turns in order, those of a conversation that lie together in one row.

    A conversation that may go on in another row is not ``inner``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, batch in enumerate(slices(batches)):
            ids = batch.column(0)
            values, missing = np.asarray(ids.fill_null(0)), np.asarray(ids.is_null())
            starts = np.flatnonzero(np.r_[True, (values[1:] != values[:-1]) | (missing[1:] != missing[:-1])])
            offsets = pa.array(np.r_[starts, len(ids)], pa.int32())
            inner = np.ones(len(starts), bool)
            inner[[0, -1]] = False
            place = (TaskContext.get().partitionId() << 32) + n
            lists = [pa.ListArray.from_arrays(offsets, pa.concat_arrays([batch.column(i)])) for i in (1, 2, 3)]
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(starts)), pa.array(np.full(len(starts), place)), pa.array(inner), *lists], [c.split()[0] for c in PIECE.split(", ")])

    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    plain = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), text("role"), text("text"))
    # The last key spreads rows that are equal in all columns.
    order = ["conv_id", "turn", "role", "text", "copy"]
    ranged = plain.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ranged.drop("copy").mapInArrow(cut, PIECE))


def _rows(function, schema: str):
    """A function for ``mapInArrow`` from one that turns dictionaries into tuples."""
    names = [c.split()[0] for c in schema.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string())}
    types = [kinds[c.split()[1]] for c in schema.split(", ")]

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        batch_of = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)
        rows = (row for batch in batches for k in range(0, batch.num_rows, 256) for row in batch.slice(k, 256).to_pylist())
        for found in function(rows):
            held.append(found)
            if len(held) == 256:
                yield batch_of()
                held.clear()
        if held:
            yield batch_of()

    return mapped


def _whole(rows: Iterator[dict]) -> Iterator[tuple]:
    """Repairs of conversations that lie in one row each."""
    for r in rows:
        codes = turn_codes(r["role"], r["text"])
        audit, left = cheapest_edits(codes)
        audit += CLOSING[left]
        yield r["conv_id"], r["piece"], r["turn"], codes, audit, *edited(r["role"], r["text"], audit)


def _coded(rows: Iterator[dict]) -> Iterator[tuple]:
    """Codes of a piece, and its least costs from each state to each other one."""
    for r in rows:
        codes = turn_codes(r["role"], r["text"], set(r["earlier"] or ()))
        ways = [suffix_bounds(codes, tuple(0 if s == left else NEVER for s in range(4)))[0] for left in range(4)]
        yield r["conv_id"], r["piece"], codes, [min(ways[left][enter], NEVER) for enter in range(4) for left in range(4)]


def _bounded(rows: Iterator[dict]) -> Iterator[tuple]:
    """From the last piece of a conversation to its first: what all that follows a piece costs."""
    conversation, after = object(), END
    for r in rows:
        if r["conv_id"] != conversation:
            conversation, after = r["conv_id"], END
        yield r["conv_id"], r["piece"], r["codes"], list(after)
        after = tuple(min(r["ways"][4 * enter + left] + after[left] for left in range(4)) for enter in range(4))


def _searched(rows: Iterator[dict]) -> Iterator[tuple]:
    """The cheapest edits of a piece from each state that it can be entered in."""
    for r in rows:
        found = [cheapest_edits(r["codes"], enter, tuple(r["after"])) for enter in range(4)]
        yield r["conv_id"], r["piece"], r["codes"], [audit for audit, _ in found], [left for _, left in found]


def _chosen(rows: Iterator[dict]) -> Iterator[tuple]:
    """From the first piece of a conversation to its last: the state that each is entered in, and its edits."""
    last: tuple | None = None
    state = START
    for r in rows:
        if last and last[0] != r["conv_id"]:
            yield *last[:-1], last[-1] + CLOSING[state]
            state = START
        elif last:
            yield last
        last = r["conv_id"], r["piece"], r["codes"], state, r["audits"][state]
        state = r["left"][state]
    if last:
        yield *last[:-1], last[-1] + CLOSING[state]


def _applied(rows: Iterator[dict]) -> Iterator[tuple]:
    for r in rows:
        yield r["conv_id"], r["piece"], r["turn"], r["codes"], r["audit"], *edited(r["role"], r["text"], r["audit"], r["enter"])


def _repair_split(pieces: DataFrame) -> DataFrame:
    """Repairs of conversations that may lie in several rows.

    No task needs a whole conversation: its pieces are searched apart, once
    the least costs of all that follows are known, and then put in a chain.
    """
    key = ["conv_id", "piece"]
    said = pieces.select(*key, F.explode(F.arrays_zip("role", "text")).alias("t"))
    keys = said.select(*key, F.unhex(F.sha2(F.concat("t.role", F.lit("\n"), "t.text"), 256)).alias("key")).distinct()
    first = keys.groupBy("conv_id", "key").agg(F.min("piece").alias("first"))
    again = null_safe_join(keys, first, ["conv_id", "key"]).where("piece > first")
    earlier = again.groupBy(*key).agg(F.collect_list("key").alias("earlier"))

    def in_order(df: DataFrame, order: F.Column) -> DataFrame:
        return df.repartition("conv_id").sortWithinPartitions("conv_id", order)

    def mapped(df: DataFrame, function, schema: str) -> DataFrame:
        return df.mapInArrow(_rows(function, schema), schema)

    coded = mapped(null_safe_join(pieces, earlier, key), _coded, "conv_id long, piece long, codes binary, ways array<long>")
    bounded = mapped(in_order(coded, F.desc("piece")), _bounded, "conv_id long, piece long, codes binary, after array<long>")
    searched = mapped(bounded.repartition(*key), _searched, "conv_id long, piece long, codes binary, audits array<string>, left array<long>")
    chosen = mapped(in_order(searched, F.col("piece")), _chosen, "conv_id long, piece long, codes binary, enter long, audit string")
    return mapped(null_safe_join(pieces, chosen, key), _applied, REPAIRED)


def _reported(rows: Iterator[dict]) -> Iterator[tuple]:
    """One row for each conversation, whose pieces follow one another."""
    legal = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
    held: dict | None = None

    def result(h: dict) -> tuple:
        gaps = h["last"] - h["first"] + 1 - h["distinct"] if h["distinct"] else 0
        return h["conv_id"], gaps, *h["faults"][[BLANK, DUPLICATE, TRUNCATED]].tolist(), h["illegal"], h["cost"], "".join(h["audit"]), h["hash"].hexdigest()

    for r in rows:
        if held is None or held["conv_id"] != r["conv_id"]:
            if held:
                yield result(held)
            held = {"conv_id": r["conv_id"], "first": None, "last": None, "distinct": 0, "faults": np.zeros(4, np.int64), "illegal": 0, "cost": 0, "audit": [], "hash": hashlib.sha256(), "role": None, "text": False}
        for turn in r["turn"]:
            if turn is not None and turn != held["last"]:
                held["first"] = turn if held["first"] is None else held["first"]
                held["last"], held["distinct"] = turn, held["distinct"] + 1
        for code in r["codes"]:
            role = code // 4 + 1
            held["illegal"] += held["role"] is not None and (held["role"], role) not in legal
            held["role"] = role
            held["faults"][code % 4] += 1
        left = iter(r["codes"])
        for edit in r["audit"]:
            short = edit != "I" and next(left) % 4 == TRUNCATED and edit != "D"
            held["cost"] += COST[edit] + CUT_SHORT * short
        held["audit"].append(r["audit"])
        for role, text in zip(r["role"], r["text"], strict=True):
            held["hash"].update(f"{chr(10) * held['text']}{role}:{text}".encode())
            held["text"] = True
    if held:
        yield result(held)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repaired conversations that lie in one row each, and those in several pieces, in order of ``piece``.

    ``turns`` has conv_id, turn, role and text; other columns are not read.
    Turns are taken in the order of ``turn``, nulls first, those of one number
    by role and text.  A null role or text counts as one space.  Turns without
    conv_id are one conversation.  Blank turns and those whose role and text
    came before are deleted.  Both results have the repaired ``role`` and
    ``text`` of the turns, the original ``turn`` numbers and ``codes``, and in
    ``audit`` an edit for each turn and insertion.  A conversation of any
    length is spread over tasks.
    """
    pieces = _pieces(turns)
    whole = pieces.where("inner").mapInArrow(_rows(_whole, REPAIRED), REPAIRED)
    return whole, _repair_split(pieces.where("not inner"))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired turns for every conv_id of ``conversations``.

    A conversation without turns has no faults and an empty repair.  The digest
    is of role:text of all repaired turns, joined by line feeds.
    """
    whole, split = repair_conversations(turns)
    read = _rows(_reported, REPORT)
    found = whole.mapInArrow(read, REPORT).unionByName(split.repartition("conv_id").sortWithinPartitions("conv_id", "piece").mapInArrow(read, REPORT))
    joined = null_safe_join(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct(), found, ["conv_id"])
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return joined.select("conv_id", *[F.coalesce(c, F.lit(nothing.get(c, 0))).alias(c) for c in joined.columns[1:]])
