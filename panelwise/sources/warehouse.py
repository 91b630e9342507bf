"""Parquet warehouse tables in a shared folder.

A table is a Parquet folder ``<root>/<name>``; listing-grain tables are
partitioned by ``city`` and ``snapshot_date`` so snapshot filters prune
folders and incremental loads rewrite only the snapshots they touch.
Parquet has no MERGE: a partition replace writes the new partitions with
dynamic partition overwrite, which swaps whole partitions at job commit.  A
job that dies before commit leaves the table as it was; the swap of several
partitions is not atomic as a group, so readers should not run during a load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelwise.session import warehouse_dir

SNAPSHOT_PARTITIONS = ("city", "snapshot_date")

# Rows per output file; a snapshot holding a large share of all rows is split
# into several files instead of one huge one.
MAX_RECORDS_PER_FILE = 5_000_000


class Warehouse:
    """Named Parquet tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_dir(spark)).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hpath))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Read a table; with ``schema`` the columns come back in that order and type."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(self.path(name))
        return df.select(*schema.fieldNames()) if schema is not None else df

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Create or replace a table and return it read back (lineage cut)."""
        writer = df.write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.read(name, df.schema)

    def replace_partitions(self, name: str, df: DataFrame, partition_by: Sequence[str] = SNAPSHOT_PARTITIONS) -> None:
        """Replace exactly the partitions present in ``df``; others stay untouched."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(*partition_by).parquet(self.path(name)))

    def append(self, name: str, df: DataFrame, partition_by: Sequence[str] = SNAPSHOT_PARTITIONS) -> None:
        """Add rows; a job that fails before commit adds nothing."""
        (df.write.mode("append").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
         .partitionBy(*partition_by).parquet(self.path(name)))


def materialize(df: DataFrame, target: str, kind: str = "table", warehouse: Warehouse | None = None,
                partition_by: Sequence[str] = ()) -> DataFrame:
    """Create or replace ``target`` as a warehouse table (written and read back) or a temporary view."""
    if kind == "view":
        df.createOrReplaceTempView(target)
        return df.sparkSession.table(target)
    if kind != "table":
        raise ValueError(f"unknown materialization {kind!r}")
    return (warehouse or Warehouse(df.sparkSession)).write(target, df, partition_by)
