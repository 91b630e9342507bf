"""Data-quality checks.

A check returns its violating rows and passes when there are none.  Checks
over many columns of one table fuse into one aggregation pass per table.
:func:`run_checks` reports one line per check with failures, severity and
status; a warning never fails a build.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from panelwise.functions.scalar import round_ratio
from panelwise.operators.joins import orphans
from panelwise.plans.marts import PRICE_CAP


def _stack(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _null_counts(cols: Sequence[str]) -> list[Column]:
    return [F.count_if(F.col(c).isNull()).alias(c) for c in cols]


def not_null(tables: Iterable[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """One row per (table, column): NULL rows and ``pass``/``fail``; one pass per table."""
    frames = []
    for name, df, cols in tables:
        stacked = df.agg(*_null_counts(cols)).select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failing_rows")) for c in cols
        ])).alias("r"))
        frames.append(stacked.select(F.lit(name).alias("table_name"), "r.column_name",
                                     F.col("r.failing_rows").cast("bigint").alias("failing_rows")))
    return _with_status(_stack(frames))


def _with_status(counted: DataFrame) -> DataFrame:
    return counted.withColumn("status", F.when(F.col("failing_rows") == 0, "pass").otherwise("fail"))


class WatchedTables:
    """Counts NULLs while tables are written, so that :func:`not_null` need not read them again."""

    def __init__(self) -> None:
        self.counts: dict[str, dict[str, int]] = {}

    def write(self, name: str, df: DataFrame, cols: Sequence[str], write: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Call ``write`` with the table and keep how many of the rows written lack each of ``cols``."""
        seen = Observation()
        written = write(df.observe(seen, *_null_counts(cols)))
        self.counts[name] = {c: seen.get[c] for c in cols}
        return written

    def not_null(self, spark: SparkSession) -> DataFrame:
        """The lines of :func:`not_null` for the tables written so far."""
        rows = [(name, c, n) for name, counts in self.counts.items() for c, n in counts.items()]
        return _with_status(spark.createDataFrame(rows, "table_name string, column_name string, failing_rows bigint"))


def unique(checks: Iterable[tuple[str, DataFrame, str]]) -> DataFrame:
    """One row per non-NULL value occurring more than once."""
    frames = []
    for name, df, col in checks:
        frames.append(df.filter(F.col(col).isNotNull()).groupBy(F.col(col).cast("string").alias("value"))
                      .agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1)
                      .select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
                              "value", "occurrences"))
    return _stack(frames)


def accepted_values(checks: Iterable[tuple[str, DataFrame, str, DataFrame]]) -> DataFrame:
    """One row per non-NULL value outside the allowed values, with its row count.

    Each check gives the allowed values as a one-column DataFrame (a list or
    a lookup); values compare exactly.
    """
    frames = []
    for name, df, col, allowed in checks:
        ok = allowed.select(F.col(allowed.columns[0]).cast("string").alias("__ok")).distinct()
        bad = (df.filter(F.col(col).isNotNull()).groupBy(F.col(col).cast("string").alias("value"))
               .agg(F.count(F.lit(1)).alias("rows")))
        frames.append(bad.join(ok, F.col("value") == F.col("__ok"), "left_anti")
                      .select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"), "value", "rows"))
    return _stack(frames)


def relationships(checks: Iterable[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """One row per orphan non-NULL child value with the number of child rows carrying it."""
    frames = []
    for name, child, col, parent, field in checks:
        # Counted first: a value that many rows share is one row when it meets the parents.
        counted = child.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
        frames.append(orphans(counted, col, parent, field).withColumn("value", F.col(col).cast("string"))
                      .select(F.lit(name).alias("child_table"), F.lit(col).alias("column_name"), "value", "rows"))
    return _stack(frames)


def duplicates(df: DataFrame, keys: Sequence[str], count_col: str = "row_count") -> DataFrame:
    """Key combinations occurring more than once (NULL parts group together)."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
            .filter(F.col(count_col) > 1))


def price_plausibility(fact: DataFrame, kpis: DataFrame) -> DataFrame:
    """Negative prices, and district medians missing although the district has prices."""
    negative = fact.filter(F.col("price_eur") < 0).select(
        F.col("listing_snapshot_key").alias("check_key"), F.col("price_eur").alias("value"),
        F.lit("negativer Preis").alias("reason"))
    missing = kpis.filter(F.col("median_price_eur").isNull() & (F.col("listings_with_price") > 0)).select(
        F.col("district_key").alias("check_key"), F.lit(None).cast("double").alias("value"),
        F.lit("Median ohne auswertbare Preise").alias("reason"))
    return negative.unionByName(missing)


def volume_drift(df: DataFrame, by: Sequence[str] = ("city",), order: str = "snapshot_date",
                 threshold: float = 0.30) -> DataFrame:
    """Snapshots whose row count moved by more than ``threshold`` from the previous one.

    Compared exactly (100 to 130 passes at 0.30, 100 to 131 warns); the
    signed change is rounded to 4 decimals.
    """
    counts = df.groupBy(*by, order).agg(F.count(F.lit(1)).alias("listing_count"))
    return drift_from_counts(counts, by, order, threshold)


def drift_from_counts(counts: DataFrame, by: Sequence[str] = ("city",), order: str = "snapshot_date",
                      threshold: float = 0.30) -> DataFrame:
    """:func:`volume_drift` over a table of ``listing_count`` per snapshot (one row each)."""
    prev = counts.withColumn("previous_count", F.lag("listing_count").over(Window.partitionBy(*by).orderBy(order)))
    moved = F.abs(F.col("listing_count") - F.col("previous_count")).cast("decimal(38,0)")
    limit = F.lit(Decimal(str(threshold))) * F.col("previous_count").cast("decimal(38,0)")
    return (prev.filter(F.col("previous_count").isNotNull() & (moved > limit))
            .select(*by, order, "listing_count", "previous_count",
                    round_ratio(F.col("listing_count") - F.col("previous_count"), "previous_count", 4)
                    .alias("change_share")))


def freshness(files: DataFrame, now: dt.datetime, warn_days: float = 7, error_days: float = 30,
              col: str = "arrived_at") -> DataFrame:
    """Age in days of the newest arrival: ``pass``, ``warn`` or ``error``."""
    newest = files.agg(F.max(col).alias("newest_arrival"))
    age = (F.unix_micros(F.lit(now).cast("timestamp")) - F.unix_micros("newest_arrival")) / F.lit(86_400_000_000.0)
    return newest.select("newest_arrival", age.alias("age_days")).withColumn(
        "status", F.when(F.col("age_days") <= warn_days, "pass").when(F.col("age_days") <= error_days, "warn")
        .otherwise("error"))


def coverage_profile(staged: DataFrame, cap: float = PRICE_CAP) -> DataFrame:
    """Per snapshot: rows, non-NULL share of key columns, highest price, outliers."""
    n = F.count(F.lit(1))
    shares = {"price_share": "price_eur", "district_share": "district", "subdistrict_share": "subdistrict",
              "room_type_share": "room_type", "reviews_ltm_share": "reviews_ltm", "license_share": "license",
              "availability_share": "availability_365"}
    return staged.groupBy("city", "snapshot_date").agg(
        n.alias("row_count"),
        *[round_ratio(F.count(c), n, 4).alias(name) for name, c in shares.items()],
        F.max("price_eur").alias("max_price_eur"),
        F.count_if(F.col("price_eur") > cap).alias("outlier_count"),
    )


def reconcile(detail: DataFrame, summary: DataFrame, keys: Sequence[str] = ("city", "snapshot_date"),
              id_col: str = "listing_id") -> DataFrame:
    """Per snapshot of ``detail``: distinct ids in both sources or only in one.

    The summary is restricted to the detail's snapshots first (semi-join), so
    only comparable snapshots are shuffled.
    """
    keys = list(keys)
    d = detail.select(*keys, id_col).distinct().withColumn("__d", F.lit(True))
    pairs = d.select(*keys).distinct()
    s = (summary.select(*keys, id_col).join(pairs, keys, "left_semi").distinct()
         .withColumn("__s", F.lit(True)))
    both = d.join(s, [*keys, id_col], "full")
    out = both.groupBy(*keys).agg(
        F.count_if(F.col("__d") & F.col("__s")).alias("in_both"),
        F.count_if(F.col("__s") & F.col("__d").isNull()).alias("summary_only"),
        F.count_if(F.col("__d") & F.col("__s").isNull()).alias("detail_only"),
    )
    return out


@dataclass
class Check:
    """One named check: its violating rows and what a violation means."""

    name: str
    rows: DataFrame
    severity: str = "error"


def run_checks(checks: Sequence[Check]) -> DataFrame:
    """One line per check: failures, severity and status (``pass``, ``warn`` or ``fail``).

    All checks are counted in one job (a union of one-row aggregates).
    """
    frames = [c.rows.agg(F.count(F.lit(1)).alias("failures"))
              .select(F.lit(c.name).alias("check_name"), F.lit(c.severity).alias("severity"), "failures")
              for c in checks]
    out = _stack(frames)
    status = (F.when(F.col("failures") == 0, "pass")
              .when(F.col("severity") == "warn", "warn").otherwise("fail"))
    return out.withColumn("status", status)
