"""Grouped and filtered counts.

Counts are hash aggregates with a partial (map-side) step, so a key holding a
large share of the rows is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(
    df: DataFrame,
    keys: Sequence[str],
    counted: str | None = None,
    alias: str = "count",
    where: Column | None = None,
    ordered: bool = True,
    k: int | None = None,
) -> DataFrame:
    """Rows per key; with ``counted``, only rows where that column is not NULL.

    A NULL key forms a group of its own.  Counting a column rather than rows
    means a group whose key is NULL in the counted column reports 0.  When
    ``ordered``, groups come most frequent first, ties by key ascending in
    binary order with NULL first.
    """
    rows = df if where is None else df.where(where)
    measure = F.count(F.col(counted)) if counted else F.count(F.lit(1))
    grouped = rows.groupBy(*keys).agg(measure.alias(alias))
    if not ordered:
        return grouped
    result = grouped.orderBy(F.desc(alias), *[F.asc_nulls_first(k_) for k_ in keys])
    return result.limit(k) if k is not None else result


def count_where(df: DataFrame, predicate: Column, alias: str = "count") -> DataFrame:
    """One row with the number of rows matching ``predicate`` (0 if none)."""
    return df.where(predicate).agg(F.count(F.lit(1)).alias(alias))
