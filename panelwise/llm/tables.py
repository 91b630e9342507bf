"""Small helpers that the operators share: columns by role and tables written once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelwise.session import scratch_dir


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to the shared checkpoint folder and read it back.

    Later steps then start from files that outlive a lost executor, and Spark
    knows the size of the table when it chooses how to join it.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or the first of name_, name__, ... that is no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
