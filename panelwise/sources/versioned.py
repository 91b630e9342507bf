"""Snapshot tables whose readers always see one whole version.

A load writes its snapshots to a folder of its own and then publishes a new
version: a small file that lists, for every stored snapshot, the folder holding
it, along with the table's columns.  The file appears in one step, by a rename.
So a load that stops earlier leaves the table as it was, readers of an older
version are not disturbed, and snapshots that a load does not touch are never
rewritten.  Neither are they when columns change: each folder keeps the columns
it was written with, and reading brings them to those of the version.

Folders of earlier versions stay until the warehouse is cleaned up.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwise.sources.warehouse import MAX_RECORDS_PER_FILE, SNAPSHOT_PARTITIONS


#: Names the folders of loads like a partition column, so that one scan reads any number of them.
FOLDERS = "load_folder"


class ConcurrentLoad(RuntimeError):
    """Another load published a version since this one began; run it again."""


@dataclass(frozen=True)
class Part:
    """Snapshots in one folder, named by their partition paths, and the columns they were written with."""

    folder: str
    columns: T.StructType
    snapshots: tuple[str, ...]


@dataclass(frozen=True)
class Version:
    number: int
    columns: T.StructType
    parts: tuple[Part, ...]


def with_columns_of(df: DataFrame, columns: T.StructType) -> DataFrame:
    """Add missing columns as NULL, drop those not listed and cast changed types; a value that does not fit is NULL."""
    have = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[
        (F.lit(None).cast(f.dataType) if f.name not in have else F.col(f.name) if have[f.name] == f.dataType else F.col(f.name).try_cast(f.dataType)).alias(f.name)
        for f in columns.fields])


class VersionedTable:
    """A table of snapshots below ``path``, a folder that all executors share."""

    def __init__(self, spark: SparkSession, path: str, partition_by: Sequence[str] = SNAPSHOT_PARTITIONS):
        self.spark, self.path, self.partition_by = spark, path.rstrip("/"), list(partition_by)
        self._jvm = spark.sparkContext._jvm
        self._fs = self._hadoop_path("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _hadoop_path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}" if name else self.path)

    def _matching(self, pattern: str) -> list[str]:
        return [s.getPath().toString() for s in self._fs.globStatus(self._hadoop_path(pattern)) or ()]

    def current(self) -> Version | None:
        """The newest version; None before the first load."""
        found = self._matching("versions/*.json")
        if not found:
            return None
        newest = max(found)
        stream = self._fs.open(self._jvm.org.apache.hadoop.fs.Path(newest))
        try:
            content = json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        parts = tuple(Part(p["folder"], T.StructType.fromJson(p["columns"]), tuple(p["snapshots"])) for p in content["parts"])
        return Version(int(newest.rsplit("/", 1)[1].removesuffix(".json")), T.StructType.fromJson(content["columns"]), parts)

    def publish(self, after: Version | None, columns: T.StructType, parts: Sequence[Part]) -> None:
        """Make the parts the table's content, unless another load was faster."""
        number = after.number + 1 if after else 1
        content = {"columns": columns.jsonValue(),
                   "parts": [{"folder": p.folder, "columns": p.columns.jsonValue(), "snapshots": list(p.snapshots)} for p in parts]}
        draft, final = self._hadoop_path(f"drafts/{uuid.uuid4().hex}.json"), self._hadoop_path(f"versions/{number:012}.json")
        stream = self._fs.create(draft, False)
        try:
            stream.write(bytearray(json.dumps(content).encode()))
        finally:
            stream.close()
        self._fs.mkdirs(final.getParent())
        if self._fs.exists(final) or not self._fs.rename(draft, final):
            raise ConcurrentLoad(f"version {number} of {self.path} exists already")

    def write_part(self, df: DataFrame) -> Part:
        """Write rows to a new folder; they are no part of the table until they are published."""
        folder = f"data/{FOLDERS}={uuid.uuid4().hex}"
        df.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(*self.partition_by).parquet(f"{self.path}/{folder}")
        found = self._matching("/".join([folder, *(f"{c}=*" for c in self.partition_by)]))
        return Part(folder, df.schema, tuple(sorted(p.split(f"{folder}/", 1)[1] for p in found)))

    def load(self, df: DataFrame) -> None:
        """Store the snapshots of ``df`` whole, in place of stored ones, and take on its columns and types.

        Other snapshots stay as they are; columns that are new to them read as
        NULL.  The same load again leaves the same rows.
        """
        before, part = self.current(), self.write_part(df)
        new = set(part.snapshots)
        kept = [replace(p, snapshots=tuple(s for s in p.snapshots if s not in new)) for p in (before.parts if before else ())]
        self.publish(before, df.schema, [p for p in (*kept, part) if p.snapshots])

    def take_columns(self, columns: T.StructType) -> None:
        """Change the table's columns and types; no row is rewritten."""
        before = self.current()
        if before and before.columns != columns:
            self.publish(before, columns, before.parts)

    def read(self, version: Version | None = None, snapshots: Callable[[str], bool] = lambda path: True) -> DataFrame:
        """The rows of a version, by default the newest; only snapshots whose partition path is accepted are looked at."""
        version = version or self.current()
        if version is None:
            raise FileNotFoundError(f"{self.path} has no version yet")
        folders: dict[T.StructType, list[str]] = {}
        for part in version.parts:
            if paths := [f"{self.path}/{part.folder}/{s}" for s in part.snapshots if snapshots(s)]:
                folders.setdefault(part.columns, []).extend(paths)
        frames = [with_columns_of(self.spark.read.schema(columns).option("basePath", f"{self.path}/data").parquet(*paths), version.columns)
                  for columns, paths in folders.items()]
        return reduce(DataFrame.unionAll, frames) if frames else self.spark.createDataFrame([], version.columns)
