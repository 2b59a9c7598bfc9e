"""Personal data in texts: e-mail and network addresses, payment cards and phone numbers.

Strict rules find what stands by itself.  They miss, for example, a phone number
that a card number follows, because both read as one long number.  So generous
patterns propose further spans, which may overlap, and boosted trees judge
these by their format and context.  The trees learn from the texts themselves
which proposals the strict rules confirm; thresholds are set on documents that
the trees have not seen.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffrate.llm.common import read_table, stored

KINDS = ["email", "ip", "card", "phone"]
LOCAL, HOST = r"[A-Za-z0-9._%+-]", r"[A-Za-z0-9-]"

#: Strict patterns.  A match starts where a run of its first characters starts, so that long runs are read once.
STRICT = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@{HOST}+(?:\.{HOST}+)+",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Generous patterns, which also propose parts of longer runs.
PROPOSED = {
    "email": rf"(?<!{LOCAL}){LOCAL}++\x20?(?:@|\(at\)|\[at\])\x20?{HOST}+(?:(?:\.|\x20?(?:\(dot\)|\[dot\])\x20?){HOST}+)+",
    "ip": r"(?<![0-9])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9])",
    "card": r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}(?:\x20[0-9]{4}){3}|[0-9]{4}(?:-[0-9]{4}){3}|[0-9]{4}[\x20-][0-9]{6}[\x20-][0-9]{5})(?![0-9])",
    "phone": r"(?:\+[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{2,4}\)|(?<![0-9])[0-9]{2,4})[\x20.-]?[0-9]{3,4}[\x20.-]?[0-9]{3,4}(?![0-9])",
}

#: Words that announce the data, looked for in the 40 characters before it.
ANNOUNCED = {
    "email": r"(?i)mail|contact|write|kontakt|correo|courriel",
    "ip": r"(?i)\bip\b|server|host|address|client|peer",
    "card": r"(?i)card|visa|credit|debit|payment|karte|tarjeta|carte",
    "phone": r"(?i)phone|tel|call|fax|mobile|cell|telefon",
}
SPAN = "struct<start:int,place:int,kind:string,end:int>"
PROPOSAL = "struct<start:int,place:int,kind:string,end:int,code:int>"
FEATURES = 6  # bits of a proposal's code, below those of its kind
BLOCK = 128


def _running_sums(numbers: Column) -> Column:
    """Sums of an array up to each element.

    Sums are appended to blocks and blocks to an array, as appending copies.
    """
    last = lambda array: F.element_at(array, -1)
    blocks = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(BLOCK))
    cut = F.transform(blocks, lambda first: F.slice(numbers, first, F.lit(BLOCK)))
    append = lambda sums, block: F.concat(sums, F.array(F.aggregate(block, F.array(last(last(sums))), lambda s, x: F.concat(s, F.array(last(s) + x)))))
    return F.flatten(F.transform(F.aggregate(cut, F.array(F.array(F.lit(0))), append), lambda block: F.slice(block, 2, F.lit(BLOCK))))


def with_matches(df: DataFrame, patterns: dict[str, tuple[Column, str]]) -> DataFrame:
    """``df`` with a column for each name: its pattern's matches in ``text``, with place and surroundings.

    A pattern comes with a cheap condition that every text with a match fulfils.

    Each is a structure of match, before (up to 40 characters), after (one
    character) and end, in code points.
    """
    text = F.col("text")
    # Steps of their own, so that no pattern is searched for once per use.
    df = df.withColumns({f"{n}_between": F.when(may & text.rlike(p), F.split(text, p, -1)) for n, (may, p) in patterns.items()})
    df = df.withColumns({f"{n}_match": F.when(F.col(f"{n}_between").isNotNull(), F.regexp_extract_all(text, F.lit(p), F.lit(0))) for n, (_, p) in patterns.items()})
    ends, found = {}, {}
    shape = lambda z: F.struct(z["match"], F.right(z["before"], F.lit(40)).alias("before"), F.left(z["after"], F.lit(1)).alias("after"), z["end"])
    for n in patterns:
        between, match = F.col(f"{n}_between"), F.col(f"{n}_match")
        before, after = (F.slice(between, F.lit(first), F.size(match)) for first in (1, 2))
        ends[f"{n}_end"] = _running_sums(F.zip_with(before, match, lambda b, m: F.length(b) + F.length(m)))
        found[n] = F.transform(F.arrays_zip(match.alias("match"), before.alias("before"), after.alias("after"), F.col(f"{n}_end").alias("end")), shape)
    return df.withColumns(ends).withColumns(found).drop(*[f"{n}_{c}" for n in patterns for c in ("between", "match", "end")])


def holds(kind: str, match: Column) -> Column:
    """Whether numbers have the digits that their kind asks for; e-mail addresses always do."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "ip":
        return ~match.rlike(r"(?<![0-9])0*(?:[1-9][0-9]{3,}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])(?![0-9])")
    return F.lit(True)


def features(kind: str, found: Column) -> list[Column]:
    """Format and context of a proposal, as yes or no."""
    match = found["match"]
    own = {
        "email": [match.rlike(r"[A-Za-z]{2,}$"), match.contains("@") | match.contains("at"), match.rlike("[0-9]")],
        "ip": [holds(kind, match), ~match.rlike(r"(?<![0-9])0[0-9]"), match.startswith("0")],
        "card": [holds(kind, match), match.rlike("^[3-6]"), match.rlike(r"[\x20-]")],
        "phone": [holds(kind, match), match.startswith("+"), match.rlike(r"[\x20().-]")],
    }[kind]
    return [found["before"].rlike("[A-Za-z0-9_]$"), found["after"].rlike("[A-Za-z0-9_]"), found["before"].rlike(ANNOUNCED[kind]), *own]


def proposals(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, base, proposed) for each row of ``docs``: strict findings, and further spans with their codes."""
    text = F.coalesce("text", F.lit(""))
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), text.rlike("[0-9]").alias("digits"))
    may = {k: F.col("digits") for k in KINDS} | {"email": reduce(Column.__or__, [F.col("text").contains(at) for at in ("@", "(at)", "[at]")])}
    found = with_matches(plain, {f"{n}_{k}": (may[k], p[k]) for n, p in (("strict", STRICT), ("proposed", PROPOSED)) for k in KINDS})
    strict, more = [], []
    for place, kind in enumerate(KINDS):

        def span(m: Column) -> list[Column]:
            return [(m["end"] - F.length(m["match"])).alias("start"), F.lit(place).alias("place"), F.lit(kind).alias("kind"), m["end"].alias("end")]

        def code(m: Column) -> Column:
            return reduce(Column.__add__, [F.when(f, 1 << i).otherwise(0) for i, f in enumerate(features(kind, m))], F.lit(place << FEATURES)).alias("code")

        right = F.filter(f"strict_{kind}", lambda m: holds(kind, m["match"]))
        strict.append(F.coalesce(F.transform(right, lambda m: F.struct(*span(m))).cast(f"array<{SPAN}>"), F.array().cast(f"array<{SPAN}>")))
        proposed = F.transform(f"proposed_{kind}", lambda m: F.struct(*span(m), code(m)))
        more.append(F.coalesce(proposed.cast(f"array<{PROPOSAL}>"), F.array().cast(f"array<{PROPOSAL}>")))
    return stored(found.select("doc_id", F.xxhash64("text").alias("text_hash"), F.sort_array(F.concat(*strict)).alias("base"), F.concat(*more).alias("proposed")))


def judged_codes(found: DataFrame, precision: float = 0.9, trees: int = 10) -> list[int]:
    """Codes of the proposals that boosted trees accept.

    Proposals have few different codes, so that the trees learn from the counts
    of all of them: how many the strict rules confirm, and how many not.  For
    each kind the threshold is the lowest score, of one half at least, from
    which on a share of ``precision`` is confirmed in the quarter of the
    documents that is held out.
    """
    span = F.col("p").dropFields("code")
    each = found.where(F.size("proposed") > 0).select((F.pmod("text_hash", F.lit(4)) == 0).alias("held_out"), "base", F.explode("proposed").alias("p"))
    label = F.array_contains("base", span).cast("double").alias("label")
    counts = stored(each.select("held_out", F.col("p.code").alias("code"), label).groupBy("held_out", "code", "label").count())
    if counts.isEmpty():
        return []
    bits = [F.col("code").bitwiseAND(1 << i).cast("boolean").cast("double").alias(f"f{i}") for i in range(FEATURES + 2)]
    # A code that is rarely or never seen counts as unconfirmed.
    known = F.explode(F.array(F.struct(F.lit(0.0).alias("label"), F.lit(1.0).alias("weight")), F.struct(F.lit(1.0).alias("label"), F.lit(0.01).alias("weight"))))
    prior = found.sparkSession.range(1 << (FEATURES + 2)).select(F.col("id").cast("int").alias("code"), known.alias("k")).select("code", "k.*")
    learned = counts.where("not held_out").select("code", "label", F.col("count").cast("double").alias("weight")).unionByName(prior)
    table = VectorAssembler(inputCols=[f"f{i}" for i in range(FEATURES + 2)], outputCol="features").transform(learned.select("*", *bits).coalesce(1))
    model = GBTClassifier(weightCol="weight", maxIter=trees, maxDepth=6, stepSize=0.5, seed=1).fit(table)
    score = F.round(vector_to_array("probability")[1], 6).alias("score")
    scores = model.transform(table.where("label = 1").dropDuplicates(["code"])).select("code", score)
    tested = counts.where("held_out").groupBy("code").agg(F.sum("count").alias("all"), F.sum(F.col("count") * F.col("label")).alias("right"))
    by_score = Window.partitionBy(F.shiftright("code", FEATURES)).orderBy(F.desc("score"))
    at_least = F.sum("right").over(by_score) / F.sum("all").over(by_score)
    # One row for each of at most 2 ** (FEATURES + 2) codes.
    ranked = scores.join(tested, "code", "left").withColumn("precise", F.coalesce((at_least >= precision) & (F.col("score") >= 0.5), F.lit(False)))
    threshold = F.min(F.when(F.col("precise"), F.col("score"))).over(Window.partitionBy(F.shiftright("code", FEATURES)))
    return [r.code for r in ranked.withColumn("threshold", threshold).where("score >= threshold").select("code").collect()]


def find_personal_data(docs: DataFrame, precision: float = 0.9) -> DataFrame:
    """(doc_id, text_hash, base, spans) for each row of ``docs``.

    ``base`` holds what the strict rules find and ``spans`` this and the
    accepted proposals that touch none of the same kind, as arrays of (start,
    place, kind, end) in code points, sorted by start and kind.  Null and empty
    texts have none.  Rows with a null or repeated doc_id are searched like any
    other.  Only doc_id and text are read.
    """
    found = proposals(docs)
    codes = judged_codes(found, precision)
    accepted = F.filter("proposed", lambda p: p["code"].isin(codes)) if codes else F.filter("proposed", lambda p: F.lit(False))
    touches = lambda p, b: (b["place"] == p["place"]) & (b["start"] < p["end"]) & (p["start"] < b["end"])
    new = F.filter("accepted", lambda p: ~F.exists("base", lambda b: touches(p, b)))
    more = F.transform(new, lambda p: F.struct(*[p[c].alias(c) for c in ("start", "place", "kind", "end")])).cast(f"array<{SPAN}>")
    return found.withColumn("accepted", accepted).select("doc_id", "text_hash", "base", F.sort_array(F.concat("base", more)).alias("spans"))


def listed(spans: Column | str) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Number, places and digest of the personal data in every document."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def redact(docs: DataFrame, mark: str = "[{}]") -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced by its kind in ``mark``; rows and other columns stay.

    Of overlapping spans the first one names the kind.
    """
    found = find_personal_data(docs).where(F.size("spans") > 0)
    spans = found.select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), F.col("spans").alias("__spans")).distinct()
    text = docs["text"]
    before, after = mark.split("{}")

    def replaced(held: Column, span: Column) -> Column:
        new = F.concat(F.substring(text, held["at"] + 1, span["start"] - held["at"]), F.lit(before), span["kind"], F.lit(after))
        parts = F.when(span["start"] >= held["at"], F.concat(held["parts"], F.array(new))).otherwise(held["parts"])
        return F.struct(F.greatest(held["at"], span["end"]).alias("at"), parts.alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda held: F.concat(F.array_join(held["parts"], ""), F.substring(text, held["at"] + 1, F.length(text)))
    joined = docs.join(spans, docs["doc_id"].cast("long").eqNullSafe(spans["__id"]) & (F.xxhash64(text) == spans["__hash"]), "left")
    return joined.select(*[F.coalesce(F.aggregate("__spans", start, replaced, rest), text).alias(c) if c == "text" else docs[c] for c in docs.columns])
