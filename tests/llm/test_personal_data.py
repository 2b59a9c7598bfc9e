"""Personal data against plain regular expressions, and proposals that only the trees accept."""

from __future__ import annotations

import random
import re

from staffrate.llm.personal_data import KINDS, find_personal_data, redact

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(number: str) -> bool:
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def valid(kind: str, match: str) -> bool:
    n = sum(c.isdigit() for c in match)
    return {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in match.split(".")), "card": 14 <= n <= 19 and luhn(match), "phone": 10 <= n <= 15}[kind]


def strict(text: str) -> list[tuple]:
    return sorted((m.start(), i, m.end()) for i, k in enumerate(KINDS) for m in re.finditer(PATTERNS[k], text) if valid(k, m[0]))


# Made-up addresses and numbers.
SAMPLES = [
    "write to a.b+c@mail.example.com, or x@y.z_w@v.u! 🙂 d@e",
    "from 10.0.0.1 and 300.1.2.3 or 1.2.3.4.5.6.7.8 and 010.0256.1.1 and 1.2.3",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112, 41111111111111111111111 and 4 1 1 1 1 1 1 1 1 1 1 1 1 1 1 1",
    "call +1 (743) 555-3824 or +123 or +44 20 7946 0958 ext. 5, +(5)",
    "", None, "5" * 30_000, "1.2.3.4 " * 700, "a" * 3_000 + "@b.c", "- " * 9000,
]


def test_strict_findings_by_plain_regular_expressions(spark, empty, repeated):
    rng = random.Random(3)
    texts = SAMPLES + ["".join(rng.choice(["a", "@", ".", "b.c", "1", "25", "+", " ", "-", "(", "4111111111111111", "é"]) for _ in range(60)) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, base string")
    found = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert [(s.start, s.place, s.end) for s in found[i].base] == strict(text or ""), text
        assert set(found[i].base) <= set(found[i].spans) and found[i].spans == sorted(found[i].spans)
    assert find_personal_data(empty).count() == 0
    assert find_personal_data(repeated).count() == repeated.count()


def test_numbers_that_run_into_one_another(spark, empty, repeated):
    # Made-up numbers.
    rng = random.Random(5)
    card = lambda: next(n for n in iter(lambda: f"4{rng.randrange(10**15):015d}", "") if luhn(n))
    phone = lambda: f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(10**4):04d}"
    texts = [f"some words {rng.choice([card, phone])()} and more {rng.randrange(10**16):016d}x" for _ in range(400)]
    texts += ["both " + phone() + " " + card() + " here", "an order 1234567890123456 and a date 2024-05-06 10 20 30"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert found[400].base == [] and [s.kind for s in found[400].spans] == ["phone", "card"]
    assert found[401].spans == []
    assert all(found[i].spans == found[i].base for i in range(400))
    redacted = redact(docs)
    assert redacted.columns == docs.columns
    text = {r.doc_id: r.text for r in redacted.collect()}
    assert text[400] == "both [phone] [card] here" and text[401] == texts[401] and len(text) == len(texts)
    assert redact(empty).count() == 0 and redact(repeated).count() == repeated.count()
