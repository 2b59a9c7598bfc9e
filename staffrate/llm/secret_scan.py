"""Secrets in texts, with the parts of multi-part credentials linked by an interval join.

Strong findings are reported as they are.  Weak ones (a bare key, a login name,
an address of a service) are common in harmless text: they are reported only
when the part that would complete a credential lies within the same scope.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffrate.llm.common import read_table, stored

#: Kind, role in a credential, whether it is reported by itself, pattern, and least length of a group.
KINDS = [
    ("assign", "secret", True, r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", (1, 12)),
    ("access", "identity", True, r"AKIA[A-Z0-9]{14,}", None),
    ("hex", "secret", True, r"[0-9a-f]{16,}", None),
    ("key", "secret", False, r"(?<![A-Za-z0-9+/])(?=[a-z0-9+/]{0,39}[A-Z])(?=[A-Z0-9+/]{0,39}[a-z])(?=[A-Za-z+/]{0,39}[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", None),
    ("login", "identity", False, r"""(?i:user_?name|user|login|client_?id|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]+)""", (1, 3)),
    ("endpoint", "endpoint", False, r"""(?i:https?|ftps?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?|s3)://[^\s"'<>]+""", None),
]
SPAN = "struct<start:int,place:int,kind:string,end:int>"
GROUP = 64  # array elements handled at a time, so that work grows with a text and not with its square


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` reads it."""
    return F.transform(F.array(value), body)[0]


def running_spans(items: Column, kind: str, ahead: Callable[[Column, Column], Column], found: Callable[[Column, Column], Column]) -> Column:
    """Array<``kind``> of all that ``found`` gives for a running position and each of ``items``.

    ``ahead`` moves the position, which starts at 0, past an item.  The positions
    before each group of items are computed first, so that no list longer than
    a group's is copied for each item.
    """
    none = F.array().cast(f"array<{kind}>")

    def gathered(items: Column) -> Column:
        last = F.size(items) - 1
        groups = F.sequence(F.lit(0), last, F.lit(GROUP))
        places = lambda first: F.sequence(first, F.least(first + GROUP - 1, last))
        passed = lambda held, first: F.aggregate(places(first), F.element_at(held, -1), lambda at, i: ahead(at, F.get(items, i)))
        starts = F.aggregate(groups, F.array(F.lit(0)), lambda held, first: F.concat(held, F.array(passed(held, first))))

        def group(starts: Column, first: Column) -> Column:
            start = F.struct(F.get(starts, F.floor(first / GROUP).cast("int")).alias("at"), none.alias("spans"))
            add = lambda h, i: F.struct(ahead(h["at"], F.get(items, i)).alias("at"), F.concat(h["spans"], found(h["at"], F.get(items, i))).alias("spans"))
            return F.aggregate(places(first), start, add, lambda h: h["spans"])

        return bound(starts, lambda starts: F.flatten(F.transform(groups, lambda first: group(starts, first))))

    return bound(items, lambda items: F.when(F.size(items) > 0, gathered(items)).otherwise(none))


def spans_of(text: Column, place: int) -> Column:
    """Sorted spans, in code points, of one kind's leftmost non-overlapping matches."""
    kind, _, _, pattern, least = KINDS[place]
    # Each element runs from the end of one match to the end of the next one.
    steps = F.when(text.rlike(pattern), F.regexp_extract_all(text, F.lit(r"\G[\s\S]*?" + f"(?:{pattern})"), F.lit(0)))
    none = F.array().cast(f"array<{SPAN}>")

    def found(at: Column, step: Column) -> Column:
        end = at + F.length(step)
        start = end - F.length(F.regexp_extract(step, pattern, 0))
        span = F.array(F.struct(start.alias("start"), F.lit(place).alias("place"), F.lit(kind).alias("kind"), end.alias("end")).cast(SPAN))
        return span if least is None else F.when(F.length(F.regexp_extract(step, pattern, least[0])) >= least[1], span).otherwise(none)

    return F.coalesce(running_spans(steps, SPAN, lambda at, step: at + F.length(step), found), none)


def linked(parts: DataFrame, scope: int) -> DataFrame:
    """The weak parts (columns row, part) that a complementary part lies next to.

    A secret is completed by an identity or an endpoint, and these by a secret,
    at most ``scope`` characters before or after; parts that overlap or contain
    each other, such as a key inside an address, have no distance at all.
    Positions are binned by the scope: a weak part, widened by the scope on both
    sides, meets only the parts that reach into one of its bins.
    """
    role = F.element_at(F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (i, k[1])]), F.col("part.place"))
    strong = F.col("part.place").isin([i for i, k in enumerate(KINDS) if k[2]])
    parts = parts.select("row", "part", (role == "secret").alias("secret"))
    bin_of = lambda position: F.floor(position / scope)
    start, end = F.col("part.start"), F.col("part.end")
    weak = parts.where(~strong).withColumn("bin", F.explode(F.sequence(bin_of(start) - 1, bin_of(end) + 1)))
    other = parts.withColumn("bin", F.explode(F.sequence(bin_of(start), bin_of(end))))
    w, o = weak.alias("w"), other.alias("o")
    near = (F.col("o.part.start") - F.col("w.part.end") <= scope) & (F.col("w.part.start") - F.col("o.part.end") <= scope)
    same = (F.col("w.row") == F.col("o.row")) & (F.col("w.bin") == F.col("o.bin"))
    return w.join(o, same & (F.col("w.secret") != F.col("o.secret")) & near, "left_semi").select("row", "part").distinct()


def find_secrets(docs: DataFrame, scope: int = 200) -> DataFrame:
    """(doc_id, text_hash, base, spans) for each row of ``docs``.

    ``base`` holds the strong findings and ``spans`` these and the linked weak
    ones, as arrays of (start, place, kind, end) in code points, sorted by start
    and kind.  Null and empty texts have none.  Rows with a null or repeated
    doc_id are searched like any other; ``text_hash`` tells their texts apart.
    Only doc_id and text are read.
    """
    text = F.coalesce("text", F.lit(""))
    spans = [spans_of(F.col("text"), i) for i in range(len(KINDS))]
    n = sum(k[2] for k in KINDS)
    plain = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    found = stored(plain.select("row", "doc_id", F.xxhash64("text").alias("text_hash"), F.sort_array(F.concat(*spans[:n])).alias("base"), F.concat(*spans[n:]).alias("weak")))
    parts = found.where(F.size("weak") > 0).select("row", F.explode(F.concat("base", "weak")).alias("part"))
    more = linked(parts, scope).groupBy(F.col("row").alias("of")).agg(F.collect_list("part").alias("more"))
    none = F.array().cast(f"array<{SPAN}>")
    joined = found.join(more, F.col("row") == F.col("of"), "left")
    return joined.select("doc_id", "text_hash", "base", F.sort_array(F.concat("base", F.coalesce("more", none))).alias("spans"))


def listed(spans: Column | str) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Number, places and digest of the secrets in every document."""
    found = find_secrets(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def marked_text(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with ``mark`` in place of each run of overlapping ``spans``, which are sorted and not empty.

    Finding a position means reading a text up to it.  So the text is cut at
    every 4096th place first, these parts at every 64th, and those at each one.
    """
    kind = "struct<start:int,end:int,text:string>"

    def found(at: Column, span: Column) -> Column:
        start, end = span["start"], span["end"]
        # What a span adds to the ones before it goes without a mark of its own.
        gone = F.struct(F.greatest(at, start).alias("start"), end.alias("end"), F.when(start >= at, F.lit(mark)).otherwise("").alias("text"))
        return F.filter(F.array(gone.cast(kind)), lambda g: g["end"] > at)

    def replaced(part: Column, first: Column, gone: Column, low: Column, high: Column, sizes: list[int]) -> Column:
        """``part``, which begins at ``first``, up to the end of place ``high`` of ``gone``."""
        size = sizes[0]

        def group(i: Column) -> Column:
            start = F.coalesce(F.get(gone, i - 1)["end"], F.lit(0))
            if size == 1:
                return F.concat(F.substring(part, start - first + 1, F.get(gone, i)["start"] - start), F.get(gone, i)["text"])
            last = F.least(i + size - 1, high)
            cut = F.substring(part, start - first + 1, F.get(gone, last)["end"] - start)
            return bound(cut, lambda inner: replaced(inner, start, gone, i, last, sizes[1:]))

        return F.array_join(F.transform(F.sequence(low, high, F.lit(size)), group), "")

    def whole(gone: Column) -> Column:
        head = replaced(text, F.lit(0), gone, F.lit(0), F.size(gone) - 1, [GROUP * GROUP, GROUP, 1])
        return F.concat(head, F.substring(text, F.element_at(gone, -1)["end"] + 1, F.length(text)))

    return bound(running_spans(spans, kind, lambda at, span: F.greatest(at, span["end"]), found), whole)


def mask_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all rows and columns stay."""
    found = find_secrets(docs).where(F.size("spans") > 0).select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), F.col("spans").alias("__spans")).distinct()
    text = docs["text"]
    masked = F.when(F.col("__spans").isNotNull(), marked_text(text, F.col("__spans"), mark)).otherwise(text)
    joined = docs.join(found, docs["doc_id"].cast("long").eqNullSafe(found["__id"]) & (F.xxhash64(text) == found["__hash"]), "left")
    return joined.select(*[masked.alias(c) if c == "text" else docs[c] for c in docs.columns])
