"""Load snapshot rows into one typed raw table despite drifting headers.

Each snapshot file has its own header: columns may be reordered, upper case,
missing (older layouts) or replaced by another column (a per-file override).
A *column spec* lists the target columns, where each comes from and how it
is cleaned.  :func:`conform_rows` applies the spec to rows that are already
split into columns (a row table with one column per source field, plus the
file each row came from), masking every field whose source column is absent
from that file's header.  :func:`read_snapshot_csv` applies the same spec to
raw CSV files, reading each group of files that share a header once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.functions.scalar import clean_text, parse_flag, parse_money


@dataclass(frozen=True)
class Field:
    """One target column: its source column, type and cleaning.

    ``clean`` is ``copy`` (cast only), ``text`` (trim, blank to NULL),
    ``money`` (digits and '.' only) or ``flag`` (``'t'`` is true).
    ``overridable`` lets a file name another source column for this field.
    ``always`` marks provenance columns present in every file.
    """

    target: str
    source: str
    dtype: str
    clean: str = "copy"
    overridable: bool = False
    always: bool = False


# Summary files: source header name -> target column, in target order.
SUMMARY_SPEC: tuple[Field, ...] = (
    Field("listing_id", "id", "bigint"),
    Field("city", "city", "string", always=True),
    Field("snapshot_date", "snapshot_date", "date", always=True),
    Field("source_file", "source_file", "string", always=True),
    Field("listing_name", "name", "string"),
    Field("host_id", "host_id", "bigint"),
    Field("host_name", "host_name", "string"),
    Field("district", "neighbourhood_group", "string", "text"),
    Field("subdistrict", "neighbourhood", "string", "text", overridable=True),
    Field("latitude", "latitude", "double"),
    Field("longitude", "longitude", "double"),
    Field("room_type", "room_type", "string", "text"),
    Field("price_eur", "price", "double", "money"),
    Field("min_nights", "minimum_nights", "bigint"),
    Field("review_count", "number_of_reviews", "bigint"),
    Field("last_review_date", "last_review", "date"),
    Field("reviews_per_month", "reviews_per_month", "double"),
    Field("host_listings_count", "calculated_host_listings_count", "bigint"),
    Field("availability_365", "availability_365", "bigint"),
    Field("reviews_ltm", "number_of_reviews_ltm", "bigint"),
    Field("license", "license", "string", "text"),
)

# Detail files: the summary targets with cleansed areas, plus occupancy,
# revenue, size, rating and superhost columns.
DETAIL_SPEC: tuple[Field, ...] = tuple(
    Field(f.target, {"neighbourhood_group": "neighbourhood_group_cleansed",
                     "neighbourhood": "neighbourhood_cleansed"}.get(f.source, f.source),
          f.dtype, f.clean, False, f.always)
    for f in SUMMARY_SPEC
) + (
    Field("host_is_superhost", "host_is_superhost", "boolean", "flag"),
    Field("property_type", "property_type", "string"),
    Field("bathrooms_text", "bathrooms_text", "string"),
    Field("accommodates", "accommodates", "bigint"),
    Field("scrape_id", "scrape_id", "bigint"),
    Field("bedrooms", "bedrooms", "double"),
    Field("beds", "beds", "double"),
    Field("review_scores_rating", "review_scores_rating", "double"),
    Field("occupancy_l365d", "estimated_occupancy_l365d", "double"),
    Field("revenue_l365d", "estimated_revenue_l365d", "double"),
    Field("last_scraped", "last_scraped", "date"),
)

# Where a row table names a source column differently from the file header.
ROW_TABLE_NAMES = {"id": "listing_id"}


def safe_cast(c: Column, dtype: str) -> Column:
    """Cast text leniently: bad input gives NULL instead of an error.

    Integers also accept ``'3.0'``, ``'2.5'`` or ``'1e3'`` (rounded through a
    decimal); dates must start with ``YYYY-M-D`` (``/`` accepted as separator).
    """
    if dtype == "bigint":
        return F.coalesce(c.try_cast("bigint"), F.round(c.try_cast("decimal(38,10)"), 0).try_cast("bigint"),
                          F.round(c.try_cast("double"), 0).try_cast("bigint"))
    if dtype == "date":
        t = F.regexp_replace(F.trim(c), "/", "-")
        return F.when(t.rlike(r"^\d{4}-\d{1,2}-\d{1,2}"), F.try_to_date(F.regexp_extract(t, r"^(\d{4}-\d{1,2}-\d{1,2})", 1), "yyyy-M-d"))
    return c.try_cast(dtype)


def _cleaned(raw: Column, f: Field, is_text: bool) -> Column:
    if f.clean == "text":
        return clean_text(raw)
    if f.clean == "money":
        return parse_money(raw)
    if f.clean == "flag":
        return parse_flag(raw)
    if not is_text or f.dtype == "string":
        return raw.cast(f.dtype)
    return safe_cast(F.trim(raw), f.dtype)


def header_flags(files: DataFrame, spec: Sequence[Field], override_sources: Sequence[str] = ()) -> DataFrame:
    """Per file: one boolean per source column telling whether its header has it.

    Header names compare case-insensitively.  ``files`` needs ``source_file``
    and ``header`` (array of names); ``subdistrict_from`` is kept when present.
    """
    lowered = F.transform(F.col("header"), lambda h: F.lower(F.trim(h)))
    names = sorted({f.source for f in spec if not f.always} | set(override_sources))
    cols = [F.col("source_file"), F.col("subdistrict_from") if "subdistrict_from" in files.columns
            else F.lit(None).cast("string").alias("subdistrict_from")]
    cols += [F.array_contains(lowered, n).alias(f"__has_{n}") for n in names]
    return files.select(*cols)


def conform_rows(rows: DataFrame, files: DataFrame, spec: Sequence[Field] = SUMMARY_SPEC,
                 file_key: Column | None = None) -> DataFrame:
    """Apply ``spec`` to a row table, masking fields absent from each file's header.

    ``rows`` has one column per source field (named as in the file header, or
    as in :data:`ROW_TABLE_NAMES`) and ``source_file``; ``files`` has one row
    per loadable file with its ``header`` and optional ``subdistrict_from``
    (the source column, in any case, that feeds ``subdistrict`` for that file;
    NULL where the file lacks it).  Only columns that a file names are read for
    this; their names are fetched from the short file list.  Rows of
    files not in ``files`` are dropped.  ``file_key`` maps a row to its
    file's ``source_file`` when they differ (detail rows name their folder).
    """
    row_types = dict(rows.dtypes)
    columns = {ROW_TABLE_NAMES.get(c.lower(), c.lower()): c for c in row_types}
    named = []
    if "subdistrict_from" in files.columns and any(f.overridable for f in spec):
        named = [r[0] for r in files.select(F.lower(F.trim("subdistrict_from"))).distinct().collect() if r[0]]
    flags = header_flags(files, spec, named).withColumnRenamed("source_file", "__file")
    key = file_key if file_key is not None else F.col("source_file")
    # One row per file.  A shuffle by file would send all rows of a large snapshot to one task.
    joined = rows.withColumn("__file", key).join(F.broadcast(flags), "__file", "inner")

    out = []
    for f in spec:
        name = ROW_TABLE_NAMES.get(f.source, f.source)
        if f.always:
            out.append(F.col(name).cast(f.dtype).alias(f.target))
            continue
        raw = F.col(name) if name in row_types else F.lit(None).cast(f.dtype)
        value = F.when(F.col(f"__has_{f.source}"), raw)
        if f.overridable:
            override = F.lit(None).cast("string")
            for src in named:
                if column := columns.get(ROW_TABLE_NAMES.get(src, src)):
                    override = F.when(F.lower(F.trim("subdistrict_from")) == src,
                                      F.when(F.col(f"`__has_{src}`"), F.col(f"`{column}`").cast("string"))).otherwise(override)
            value = F.when(F.col("subdistrict_from").isNotNull(), override).otherwise(value)
        is_text = row_types.get(name, f.dtype) == "string"
        out.append(_cleaned(value, f, is_text).cast(f.dtype).alias(f.target))
    return joined.select(*out)


def load_summary(rows: DataFrame, discovered: DataFrame, files: DataFrame) -> DataFrame:
    """Typed raw summary listings: rows of discovered summary files only."""
    kept = (discovered.filter(F.col("kind") == "summary").select("source_file", "subdistrict_from")
            .join(files.select("source_file", "header"), "source_file"))
    return conform_rows(rows, kept, SUMMARY_SPEC)


def load_detail(rows: DataFrame, discovered: DataFrame, files: DataFrame) -> DataFrame:
    """Typed raw detail listings; a row's ``source_file`` is its date folder."""
    kept = (discovered.filter(F.col("kind") == "detail").select("source_file")
            .join(files.select("source_file", "header"), "source_file")
            .withColumn("source_file", F.regexp_replace("source_file", r"/[^/]+$", "")))
    return conform_rows(rows, kept, DETAIL_SPEC)


def stack(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name; duplicates are kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def stack_positional(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by position; the first frame names the columns."""
    names = frames[0].columns
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f.toDF(*names))
    return out


def with_headers(spark: SparkSession, files: DataFrame, location_col: str = "location") -> DataFrame:
    """Add each file's ``header`` (column names in file order) from its first line.

    One distributed job reads the files as text and keeps, per file, the
    first line of the split that starts at byte 0 (a compressed file is a
    single split).  Names are split on commas with surrounding quotes and
    spaces removed; only the headers, one row per file, are joined back.
    """
    paths = [r[location_col] for r in files.select(location_col).distinct().collect()]
    lines = (spark.read.text(paths)
             .select(F.col("_metadata.file_path").alias("__key"), F.col("_metadata.file_block_start").alias("__start"),
                     F.monotonically_increasing_id().alias("__pos"), "value")
             .filter(F.col("__start") == 0))
    first = lines.groupBy("__key").agg(F.min_by("value", "__pos").alias("__line"))
    names = F.transform(F.split(F.regexp_replace("__line", "^\ufeff", ""), ","),
                        lambda h: F.regexp_replace(F.trim(h), '^"|"$', ""))
    headers = first.select("__key", names.alias("header"))
    keyed = files.drop("header").withColumn("__key", F.col("file_key") if "file_key" in files.columns
                                            else F.col(location_col))
    return keyed.join(headers, "__key", "left").drop("__key")


def read_snapshot_csv(spark: SparkSession, files: DataFrame, spec: Sequence[Field] = SUMMARY_SPEC,
                      location_col: str = "location", key_col: str = "file_key") -> DataFrame:
    """Read discovered CSV snapshot files (plain or compressed) into ``spec``.

    ``files`` is a discovery result with a readable ``location``, the
    ``file_key`` Spark reports as ``_metadata.file_path``, a ``header``
    array, ``city``, ``snapshot_date`` and optional ``subdistrict_from``.
    Files sharing one header are read together (Spark applies one header by
    position to all files of a read, so mixing headers would swap columns);
    quoted fields may span lines.  Every field is read as text and cast
    leniently.  With :data:`DETAIL_SPEC` a row's ``source_file`` is its date
    folder.  Only the file list reaches the driver, never rows.
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    for r in files.select(location_col, "header").collect():
        groups.setdefault(tuple(r["header"]), []).append(r[location_col])
    frames = []
    for header, paths in groups.items():
        raw = (spark.read.option("header", "true").option("multiLine", "true").option("escape", '"')
               .option("mode", "PERMISSIVE").csv(paths))
        names = [c.lower().strip() for c in raw.columns]
        frames.append(raw.select(F.col("_metadata.file_path").alias("__key"),
                                 *[F.col(f"`{c}`").alias(n) for c, n in zip(raw.columns, names)]))
    rows = stack(frames)
    folder_files = spec is DETAIL_SPEC
    source = F.regexp_replace("source_file", r"/[^/]+$", "") if folder_files else F.col("source_file")
    meta = files.select(F.col(key_col).alias("__key"), source.alias("source_file"), "city",
                        F.col("snapshot_date").cast("date").alias("snapshot_date"))
    rows = rows.drop(*[c for c in ("source_file", "city", "snapshot_date") if c in rows.columns])
    rows = rows.join(F.broadcast(meta), "__key", "inner").drop("__key")  # one row per file
    if "id" in rows.columns:
        rows = rows.withColumnRenamed("id", "listing_id")
    file_meta = files.select(source.alias("source_file"), "header", "subdistrict_from")
    return conform_rows(rows, file_meta, spec)
