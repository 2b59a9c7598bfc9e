"""Reshaping: completing sparse grids and spreading periods into columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import exact_sum, sum_or_zero
from .joins import members_of


CELLS = "__cells"


def grid_cells(
    df: DataFrame,
    pair_keys: Sequence[str],
    item_key: str,
    measures: Sequence[str],
    agg: Callable[[str], Column] = sum_or_zero,
    population: tuple[DataFrame, str] | None = None,
) -> tuple[DataFrame, Column]:
    """One row per pair with a map ``item -> struct(measures)``, and the item vocabulary.

    ``measures`` are aggregated per (pair, item) with map-side combining, so
    the input rows are never shuffled whole; ``population`` (a table and its
    key column) then keeps only pairs whose key it holds.  The vocabulary is a
    scalar subquery (one sorted array of the distinct items) read from the
    same aggregate.  A pair's map holds at most one entry per vocabulary item.
    """
    keys = [*pair_keys, item_key]
    totals = df.groupBy(*keys).agg(*[agg(m).alias(m) for m in measures])
    if population is not None:
        table, key = population
        totals = members_of(totals, table, key)
    items = totals.select(F.array_sort(F.collect_set(item_key))).scalar()
    item = F.col(item_key)
    entry = F.when(item.isNotNull(), F.struct(item, F.struct(*measures)))
    cells = totals.groupBy(*pair_keys).agg(F.map_from_entries(F.collect_list(entry)).alias(CELLS))
    return cells, items


def cell_items(cells: DataFrame) -> Column:
    """The item vocabulary that :func:`grid_cells` gives, read from the maps of its ``cells``.

    For cells that are stored, or whose measures are needed anyway: the rows
    behind them are then not read again for the vocabulary.
    """
    items = cells.select(F.explode(F.map_keys(CELLS)).alias("item"))
    return items.select(F.array_sort(F.collect_set("item"))).scalar()


def explode_cells(cells: DataFrame, items: Column, item_key: str, measures: Sequence[str]) -> DataFrame:
    """One row per pair row of ``cells`` and vocabulary item; absent items give 0.

    Every column of ``cells`` other than the map is kept, so attributes joined
    to the pairs beforehand are carried onto each item without another join.
    """
    kept = [c for c in cells.columns if c != CELLS]
    exploded = cells.select(*kept, CELLS, F.explode(items).alias(item_key))
    values = [F.coalesce(F.col(CELLS)[F.col(item_key)][m], F.lit(0.0)).alias(m) for m in measures]
    return exploded.select(*kept, item_key, *values)


def spread_periods(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    periods: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """One row per key with ``<measure>_<period>`` columns (sum per period, NULL if absent).

    Written as conditional aggregation over an explicit period list, so no
    pass over the data is needed to discover column names.
    """
    cols = []
    for p in periods:
        for m in measures:
            cols.append(exact_sum(F.when(F.col(period) == p, F.col(m))).alias(f"{m}_{p}"))
    ordered = [f"{m}_{p}" for p in periods for m in measures]
    return df.groupBy(*keys).agg(*cols).select(*keys, *ordered)
