"""Aggregate expressions for ``groupBy().agg(...)``.

Medians are exact (``percentile`` keeps a value-to-count map per group, so its
buffer grows with the number of distinct values, not rows, and it is combined
map-side).  Means of money go through decimals so the result does not depend
on the order in which partitions are summed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelwise.functions.scalar import round_half_up, round_ratio

__all__ = [
    "count_where",
    "share_where",
    "median_where",
    "exact_mean",
    "bucket_share",
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_where(pred: Column) -> Column:
    """Rows where ``pred`` is true; a NULL predicate does not count. 0 on no rows."""
    return F.count(F.when(pred, F.lit(1)))


def share_where(pred: Column, digits: int | None = 4) -> Column:
    """Rows where ``pred`` is true divided by all rows of the group."""
    if digits is None:
        return count_where(pred) / F.count(F.lit(1))
    return round_ratio(count_where(pred), F.count(F.lit(1)), digits)


def median_where(value: Column | str, pred: Column | None = None) -> Column:
    """Exact, interpolated median of ``value`` over rows where ``pred`` holds."""
    value = _col(value)
    return F.median(value if pred is None else F.when(pred, value))


def exact_mean(value: Column | str, digits: int | None = None, integral: bool = False) -> Column:
    """Mean that skips NULL, exact before rounding.

    Integer columns are summed as integers and divided exactly.  Doubles are
    summed as ``decimal(28,12)`` if the mean is rounded, which needs values
    under 1e16, and as they are otherwise.
    """
    value = _col(value)
    if integral:
        if digits is None:
            return F.sum(value) / F.count(value)
        return round_ratio(F.sum(value), F.count(value), digits)
    if digits is None:
        return F.avg(value)
    return F.round(F.avg(value.cast("decimal(28,12)")), digits).cast("double")


def bucket_share(value: Column | str, lo: int | None, hi: int | None, digits: int | None = 4) -> Column:
    """Share of all rows whose value lies in ``[lo, hi]`` (open ends allowed).

    NULL values stay in the denominator, so the shares of a partition of the
    range may sum to less than 1.
    """
    value = _col(value)
    pred = F.lit(True)
    if lo is not None:
        pred = pred & (value >= lo)
    if hi is not None:
        pred = pred & (value <= hi)
    return share_where(pred, digits)
