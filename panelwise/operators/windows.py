"""Window operators: dense numbering and previous values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwise.session import scratch_dir


def dense_id(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Gap-free 1-based ``name`` over a small table, in ``order``.

    The window has no partition, so use it only for dimensions whose size is
    bounded (dates, district-dates); use :func:`dense_row_id` for facts.
    """
    w = Window.orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn(name, F.row_number().over(w).cast("bigint"))


def dense_row_id(df: DataFrame, order: Sequence[str], name: str, partitions: int | None = None) -> DataFrame:
    """Gap-free 1-based ``name`` over a table of any size, in ``order``.

    Rows are range-partitioned on ``order`` plus a per-row tiebreak, so even
    a group of identical copies holding a large share of the table is split
    over several tasks, and sorted within each partition.  The sorted rows
    are written as Parquet to the shared folder, so ids stay the same when a
    task is lost and later steps read only the columns they need; each
    partition's row count, a table of one row per partition, gives its offset.
    Rows equal on all of ``order`` get ids in any order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c).asc_nulls_last() for c in order] + [F.col("__tie")]
    ranged = (df.withColumn("__tie", F.monotonically_increasing_id())
              .repartitionByRange(n, *cols).sortWithinPartitions(*cols).drop("__tie"))
    # The lower 33 bits of the running id count the rows of a partition, the upper ones are its number.
    placed = ranged.withColumn("__at", F.monotonically_increasing_id())
    placed = placed.withColumns({"__pid": F.shiftright("__at", 33), "__idx": F.col("__at").bitwiseAND((1 << 33) - 1)}).drop("__at")
    path = scratch_dir(spark, "numbered-rows")
    placed.write.parquet(path)
    stable = spark.read.schema(placed.schema).parquet(path)
    counts = stable.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("__pid", "__offset")
    return (stable.join(F.broadcast(offsets), "__pid")
            .withColumn(name, (F.col("__offset") + F.col("__idx") + 1).cast("bigint"))
            .drop("__pid", "__idx", "__offset"))


def with_previous(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str],
                  prefix: str = "previous_") -> DataFrame:
    """Add ``<prefix><col>`` with the value of the immediately preceding row of each key."""
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumns({f"{prefix}{c}": F.lag(c).over(w) for c in cols})
