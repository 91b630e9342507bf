"""Sorting and top-k operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Total ascending sort with NULLs last."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def top_k_with_ties(df: DataFrame, by: Sequence[str], value: str, k: int, descending: bool = True,
                    rank_col: str = "rank") -> DataFrame:
    """Top (or bottom) ``k`` rows per group by ``value``, keeping ties at the boundary.

    ``rank`` is 1 + the number of rows of the group with a strictly better
    value, so five winners with a tie at place five give six rows.  NULL
    values are removed first.  Spark plans the filter on ``rank`` as a
    window group limit, which discards rows before the full window is built.
    """
    order = F.col(value).desc() if descending else F.col(value).asc()
    w = Window.partitionBy(*by).orderBy(order)
    return (df.filter(F.col(value).isNotNull())
            .withColumn(rank_col, F.rank().over(w).cast("bigint"))
            .filter(F.col(rank_col) <= k))


def join_labels(c: Column | str, sep: str = " / ") -> Column:
    """Aggregate: the sorted distinct values of ``c`` joined by ``sep``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.array_join(F.array_sort(F.collect_set(c)), sep)


def distinct_periods(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The distinct values of ``cols`` (e.g. snapshot dates), sorted."""
    return ordered(df.select(*cols).distinct(), cols)
