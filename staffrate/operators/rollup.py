"""Roll facts up into groups defined by a lookup, in several lookup variants."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import contains_any


@dataclass(frozen=True)
class Rule:
    """If ``test_col`` contains any of ``fragments``, set ``set_col`` to ``value``."""

    test_col: str
    fragments: tuple[str, ...]
    set_col: str
    value: str


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply rules in order; each rule tests the result of the rules before it."""
    for r in rules:
        df = df.withColumn(
            r.set_col,
            F.when(contains_any(r.test_col, r.fragments), F.lit(r.value)).otherwise(F.col(r.set_col)),
        )
    return df


def variant_rollup(
    facts: DataFrame,
    variants: Mapping[str, DataFrame],
    on: str,
    group_keys: Sequence[str],
    aggs: Sequence[Column],
) -> DataFrame:
    """Aggregate ``facts`` once per lookup variant and keep the distinct results.

    All variants are stacked into one tagged lookup, joined once (broadcast:
    lookups are small and fixed) and aggregated in one pass keyed by the tag;
    a group that no variant changes comes out identical in each and is kept
    once by the final ``distinct``.
    """
    tagged = None
    for name, lookup in variants.items():
        t = lookup.withColumn("__variant", F.lit(name))
        tagged = t if tagged is None else tagged.unionByName(t)
    joined = facts.join(F.broadcast(tagged), on, "inner")
    return joined.groupBy("__variant", *group_keys).agg(*aggs).drop("__variant").distinct()
