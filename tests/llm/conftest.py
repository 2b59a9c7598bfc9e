"""Small document tables with odd rows, and the library's folder for Python workers."""

from __future__ import annotations

import os

import pytest

HERE = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [HERE, os.environ.get("PYTHONPATH")]))

SCHEMA = "doc_id long, text string, lang string, fingerprint long, spans string"

# All texts are made up for the tests; two columns clash with names that operators use inside.
TEXTS = [
    (1, "the cat sat on the mat and looked at the moon tonight", "en"),
    (2, "the  cat sat on the\tmat and looked at the moon tonight", "en"),
    (3, "der Hund und die Katze schlafen heute nicht auf dem Dach", "de"),
    (4, "", None),
    (5, None, "en"),
    (6, " \n\t ", "de"),
    (7, "12345 !!! ...", "en"),
    (8, "Ünïcödé wörds 日本語 🙂 and the moon", None),
    (9, "the cat and the dog " * 3000, "en"),
    (10, "x" * 40_000, "en"),
    (11, None, None),
    (12, "die Katze und der Hund schlafen auf dem alten Dach", "de"),
    (13, "der Hund und die Katze schlafen heute nicht auf dem Dach", "de"),
]


def rows():
    return [(i, t, lang, 7, "clash") for i, t, lang in TEXTS]


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def repeated(spark):
    """Rows that come twice and rows without an id."""
    return spark.createDataFrame([*rows(), *rows()[:4], (None, "the cat sat", "en", 7, "clash"), (None, None, None, None, None)], SCHEMA).repartition(2)
