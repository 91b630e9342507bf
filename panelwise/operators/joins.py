"""Joins: lookups, as-of lookups, anti- and semi-joins.

These functions give no broadcast hint: Spark broadcasts a lookup whose file size
or measured size is under its own threshold and shuffles otherwise.  Callers hint
at aggregates of bounded size, such as one row per district or snapshot: their
size is only known when the other side has been shuffled already.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def enrich(df: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "left") -> DataFrame:
    """Equi-join ``df`` to a lookup on shared key names (``USING``).

    ``how="left"`` keeps every row of ``df`` and leaves lookup columns NULL
    for unknown keys; the lookup must be unique on ``keys`` to keep the row
    count.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.join(lookup, keys, how)


def previous_valid(df: DataFrame, keys: Sequence[str], order: str, value: str,
                   value_out: str | None = None, order_out: str | None = None) -> DataFrame:
    """Strict backward as-of lookup within ``keys``.

    For each row, the latest earlier row (by ``order``) whose ``value`` is not
    NULL supplies ``value_out`` and ``order_out``.  One window pass; no
    self-join, so it stays linear in the rows of each key.
    """
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumns({
        value_out or f"prev_{value}": F.last(F.col(value), ignorenulls=True).over(w),
        order_out or f"prev_{order}": F.max(F.when(F.col(value).isNotNull(), F.col(order))).over(w),
    })


def orphans(child: DataFrame, key: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``key`` has no parent row with that ``field``."""
    parents = parent.select(F.col(field).alias("__parent_key")).distinct()
    return (child.filter(F.col(key).isNotNull())
            .join(parents, F.col(key) == F.col("__parent_key"), "left_anti"))


def newer_than(df: DataFrame, target: DataFrame, col: str) -> DataFrame:
    """Rows of ``df`` whose ``col`` is later than the largest ``col`` of ``target``.

    The mark is an uncorrelated scalar subquery; an empty target keeps all rows.
    """
    mark = target.agg(F.max(col)).scalar()
    return df.filter(mark.isNull() | (F.col(col) > mark))
