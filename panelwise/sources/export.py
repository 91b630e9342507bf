"""German-locale CSV export for reporting tools, and reading it back.

The export writes, per table, a header line, ``;`` as separator, UTF-8 with a
byte order mark, LF line ends, rows sorted by the table's key, NULL as an
empty field, ISO dates, ``true``/``false`` booleans (NULL written as false)
and doubles in plain notation with a decimal comma.  Integers and text are
written unchanged.  Formatting and the range-partitioned sort run on the
executors, which write the sorted lines as compressed part files without headers.  The
file system then joins these to the table's one file, buffer by buffer, behind
a single header.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwise.functions.scalar import comma_text, number_parts
from panelwise.session import scratch_dir

BOM = "\ufeff"


def before_date(df: DataFrame, cutoff: dt.date, col: str = "snapshot_date") -> DataFrame:
    """Rows dated before ``cutoff``; tables without the column pass unchanged."""
    if col not in df.columns:
        return df
    return df.filter(F.col(col) < F.lit(cutoff))


def fill_boolean_nulls(df: DataFrame) -> DataFrame:
    """NULL becomes false in every boolean column."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.BooleanType)]
    return df.fillna(False, subset=cols) if cols else df


def locale_text(df: DataFrame) -> DataFrame:
    """Every column as its export text: decimal comma for doubles, ISO dates, booleans."""
    out = []
    # Doubles are split into their parts first, so that this is done once for each value.
    is_double = {f.name: isinstance(f.dataType, (T.DoubleType, T.FloatType)) for f in df.schema.fields}
    parts = df.select(*[number_parts(c).alias(c) if double else F.col(c) for c, double in is_double.items()])
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            text = comma_text(c)
        elif isinstance(f.dataType, T.BooleanType):
            text = F.when(c, "true").otherwise("false")
        elif isinstance(f.dataType, T.DateType):
            text = F.date_format(c, "yyyy-MM-dd")
        else:
            text = c.cast("string")
        out.append(text.alias(f.name))
    return parts.select(*out)


def _header(names: Sequence[str]) -> bytes:
    quoted = [f'"{n.replace(chr(34), 2 * chr(34))}"' if any(c in n for c in ';"\n\r') else n for n in names]
    return f"{BOM}{';'.join(quoted)}\n".encode()


def join_parts(spark: SparkSession, folder: str, path: str, header: bytes) -> None:
    """Write ``header`` and the compressed part files of ``folder``, in order, to the single file ``path``.

    Bytes are copied in buffers of one megabyte; the file only gets its name when it is complete.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.hadoop
    target, draft = hadoop.fs.Path(path), hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.incomplete")
    source_fs, fs = hadoop.fs.Path(folder).getFileSystem(conf), target.getFileSystem(conf)
    parts = sorted((s.getPath() for s in source_fs.globStatus(hadoop.fs.Path(f"{folder}/part-*")) or ()), key=lambda p: p.getName())
    codecs = hadoop.io.compress.CompressionCodecFactory(conf)
    out = fs.create(draft, False)
    try:
        out.write(bytearray(header))
        for part in parts:
            data = codecs.getCodec(part).createInputStream(source_fs.open(part))
            try:
                hadoop.io.IOUtils.copyBytes(data, out, 1 << 20, False)
            finally:
                data.close()
    finally:
        out.close()
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf).rename(
        fs.makeQualified(draft), fs.makeQualified(target), _overwrite(spark))


def _overwrite(spark: SparkSession):
    """The rename option to replace an existing file, as the Java method takes it."""
    gateway = spark.sparkContext._gateway
    kind = gateway.jvm.org.apache.hadoop.fs.Options.Rename
    options = gateway.new_array(kind, 1)
    options[0] = kind.OVERWRITE
    return options


def write_locale_csv(df: DataFrame, path: str, order_by: Sequence[str]) -> dict:
    """Write ``df`` as German-locale CSV to the file ``path``, replacing it, and report counts.

    Returns ``row_count`` and ``rewritten_fields`` (non-NULL double fields,
    which get a decimal comma), gathered with ``observe`` during the write
    rather than by a second pass.
    """
    filled = fill_boolean_nulls(df)
    doubles = [f.name for f in filled.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    rewritten = sum((F.count(c) for c in doubles), F.lit(0)) if doubles else F.lit(0)
    obs = Observation(f"export_{abs(hash(path))}")
    # The tiebreak lets the range partitioner split large groups of equal keys.
    ordered = (filled.withColumn("__tie", F.monotonically_increasing_id())
               .orderBy(*[F.col(c).asc_nulls_last() for c in order_by], "__tie").drop("__tie"))
    observed = ordered.observe(obs, F.count(F.lit(1)).alias("row_count"),
                               rewritten.cast("bigint").alias("rewritten_fields"))
    parts = scratch_dir(df.sparkSession, "export-parts")
    (locale_text(observed).write.option("header", "false").option("sep", ";").option("quote", '"')
     .option("escape", '"').option("lineSep", "\n").option("emptyValue", "").option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("encoding", "UTF-8").option("compression", "lz4").csv(parts))
    join_parts(df.sparkSession, parts, path, _header(df.columns))
    result = obs.get
    return {"row_count": int(result.get("row_count", 0)), "rewritten_fields": int(result.get("rewritten_fields", 0))}


def export_tables(spark: SparkSession, tables: Mapping[str, tuple[DataFrame | None, Sequence[str]]], dest: str,
                  cutoff: dt.date | None = None) -> DataFrame:
    """Export each table to the file ``<dest>/<table>.csv``; missing (None) tables are skipped.

    Returns one row per written table with its row count and rewritten fields.
    """
    rows = []
    for name, (df, key) in tables.items():
        if df is None:
            continue
        if cutoff is not None:
            df = before_date(df, cutoff)
        counts = write_locale_csv(df, os.path.join(dest, f"{name}.csv"), key)
        rows.append((name, counts["row_count"], counts["rewritten_fields"]))
    schema = "table_name string, row_count bigint, rewritten_fields bigint"
    return spark.createDataFrame(rows, schema)


def _csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of a CSV file as text columns, read by as many tasks as the file has blocks.

    Where quoted text holds line breaks, a block alone does not tell whether it
    begins inside quotes.  Lines with an odd number of quotes open and close such
    text in turn, so their number in the blocks before it, one figure for each
    block, does.
    """
    options = {"sep": ";", "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.concat("_metadata.file_path", F.lit("|"), F.lpad(F.col("_metadata.file_block_start").cast("string"), 20, "0")).alias("block"))
    odd = F.regexp_count("value", F.lit('"')) % 2
    blocks = lines.groupBy("block").agg(F.sum(odd).alias("odd"), F.count_if((F.trim("value") == "") & (F.col("value") != "")).alias("blank")).orderBy("block").collect()
    if not any(b["odd"] or b["blank"] for b in blocks):
        return spark.read.options(header=True, **options).csv(path)
    before, seen = {}, 0
    for b in blocks:
        before[b["block"]] = seen
        seen += b["odd"]

    def place(batches):
        """Number the lines of each block and the records that take several lines."""
        block, number, toggles = None, 0, 0
        for batch in batches:
            names, odds = batch.column(1), batch.column(2).to_numpy()
            starts = [0, *(np.flatnonzero(pc.not_equal(names[1:], names[:-1]).to_numpy(zero_copy_only=False)) + 1), batch.num_rows]
            for first, end in zip(starts, starts[1:]):
                if first == end:
                    continue
                if names[first].as_py() != block:
                    block, number, toggles = names[first].as_py(), 0, before[names[first].as_py()]
                part = odds[first:end]
                opened = toggles + np.cumsum(part) - part
                inside = (opened % 2 == 1) | (part == 1)
                yield pa.record_batch([batch.column(0)[first:end], names[first:end], pa.array(number + np.arange(end - first)), pa.array(opened // 2, mask=~inside)],
                                      ["value", "block", "line", "record"])
                number, toggles = number + end - first, toggles + int(part.sum())

    placed = lines.select("value", "block", odd.cast("long").alias("odd")).mapInArrow(place, "value string, block string, line long, record long")
    is_header = F.col("block").endswith("|" + "0" * 20) & (F.col("line") == 0)
    whole = placed.filter(F.col("record").isNull() & ~is_header & (F.col("value") != "")).select("value")
    pieces = F.sort_array(F.collect_list(F.struct("block", "line", "value")))
    broken = (placed.filter("record is not null").groupBy("record").agg(pieces.alias("pieces"), F.bool_or(is_header).alias("header")).filter("not header")
              .select(F.array_join(F.transform("pieces", lambda p: p["value"]), "\n").alias("value")))
    names = spark.read.options(header=True, multiLine=True, **options).csv(path).columns
    fields = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(names))])
    parsed = whole.union(broken).select(F.from_csv("value", fields.simpleString()[7:-1].replace(":", " "), {**options, "multiLine": "true"}).alias("r"))
    return parsed.select("r.*").toDF(*names)


def read_locale_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back into typed columns by header name.

    Columns named in ``schema`` are converted (decimal comma to double, ISO
    dates, ``true``/``false``, integers); columns the file has beyond the
    schema are kept as text, so added columns are not cut off.  Empty fields
    become NULL.  Line breaks inside quoted text are kept.
    """
    raw = _csv_records(spark, path)
    raw = raw.toDF(*[c.lstrip(BOM) for c in raw.columns])
    wanted = {f.name: f.dataType for f in schema.fields}
    out = []
    for c in raw.columns:
        text = F.nullif(F.col(c), F.lit(""))
        t = wanted.get(c)
        if t is None or isinstance(t, T.StringType):
            out.append(text.alias(c))
        elif isinstance(t, (T.DoubleType, T.FloatType)):
            out.append(F.translate(text, ",", ".").try_cast("double").alias(c))
        elif isinstance(t, T.BooleanType):
            out.append(F.when(text == "true", True).when(text == "false", False).alias(c))
        elif isinstance(t, T.DateType):
            out.append(F.try_to_date(text, "yyyy-MM-dd").alias(c))
        else:
            out.append(text.try_cast(t).alias(c))
    typed = raw.select(*out)
    order = [f.name for f in schema.fields if f.name in typed.columns]
    extra = [c for c in typed.columns if c not in wanted]
    return typed.select(*order, *extra)
