"""Join helpers.

Only lookups whose size is fixed by the domain (regions, job-code tables) are
broadcast explicitly.  Every other join is left to adaptive query execution,
which turns a sort-merge join into a broadcast join at run time only when the
measured side is below ``spark.sql.adaptive.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, on: list[str], how: str = "left") -> DataFrame:
    """Equi-join where NULL keys match NULL keys; the key columns appear once (left's)."""
    renamed = {k: f"__right_{k}" for k in on}
    r = right.withColumnsRenamed(renamed)
    cond = reduce(and_, [left[k].eqNullSafe(r[v]) for k, v in renamed.items()])
    return left.join(r, cond, how).drop(*renamed.values())


def lookup_join(facts: DataFrame, lookup: DataFrame, on, how: str = "left") -> DataFrame:
    """Join a fixed-size lookup table, broadcast to every task (no shuffle of ``facts``)."""
    return facts.join(F.broadcast(lookup), on, how)


def members_of(df: DataFrame, population: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs in ``population`` (never multiplies rows)."""
    return df.join(population.select(key), key, "left_semi")


def not_members_of(df: DataFrame, population: DataFrame, key: str) -> DataFrame:
    return df.join(population.select(key), key, "left_anti")
