"""Text column helpers.

Missing values in labels and ids are written as the text ``NA`` (so a missing
grade band reads ``Grades NA``), which is what :func:`na_text` and
:func:`paste` provide; plain ``concat`` would turn the whole label NULL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import col


def trim_space(c) -> Column:
    """Remove leading and trailing white space of any kind (blanks, tabs, newlines)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def na_text(c) -> Column:
    return F.coalesce(col(c).cast("string"), F.lit("NA"))


def paste(*cols, sep: str = "") -> Column:
    """Concatenate with ``sep``; NULL members are written as ``NA``."""
    return F.concat_ws(sep, *[na_text(c) for c in cols])


def zero_pad_code(c) -> Column:
    """Integer job code as text; a 2-character code gets one leading zero.

    ``85`` becomes ``085``; ``5`` and ``123`` stay as they are.
    """
    s = col(c).cast("string")
    return F.when(F.length(s) == 2, F.concat(F.lit("0"), s)).otherwise(s)


def remove_all(c, fragments: Iterable[str]) -> Column:
    """Remove every literal occurrence of each fragment (case-sensitive)."""
    pattern = "|".join(r"\Q" + f + r"\E" for f in fragments)
    return F.regexp_replace(col(c), pattern, "")


def contains_any(c, fragments: Iterable[str]) -> Column:
    """Case-sensitive substring test; a NULL text matches nothing (never NULL)."""
    c = col(c)
    test = None
    for f in fragments:
        t = c.contains(f)
        test = t if test is None else (test | t)
    return F.coalesce(test, F.lit(False))


def unit_key(prefix: str, system_id) -> Column:
    """Unit key of a school system: state prefix + system id."""
    return F.concat(F.lit(prefix), col(system_id))
