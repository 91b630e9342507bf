"""Find the snapshot files a load takes.

A landing folder holds summary files ``vis/<slug>-<YYYY-MM-DD>-listings.csv``,
detail files ``detail/<City>/<YYYY-MM-DD>/listings.csv.gz`` (city folder in
any case), archive files described by a manifest entry, and stray files.
Discovery works on a file listing -- one row per file with its path and
optional manifest columns -- so it is the same whether the listing comes from
a catalogue table or from :func:`list_files` over a real folder.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.session import checkpoint_dir

SUMMARY_PATTERN = r"^vis/(.+)-(\d{4}-\d{2}-\d{2})-listings\.csv$"
DETAIL_PATTERN = r"^detail/([^/]+)/(\d{4}-\d{2}-\d{2})/listings\.csv\.gz$"


class NoSnapshotFiles(RuntimeError):
    """Raised when a landing folder holds no loadable snapshot file."""


def _strict_date(text):
    """Parse ``YYYY-MM-DD``; NULL unless it is a real calendar date."""
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    return F.when(F.date_format(parsed, "yyyy-MM-dd") == text, parsed)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List every file below ``root``: path relative to ``root``, size, modification time.

    Only names and sizes are read -- the binary content column is never
    selected, so Spark prunes it.  ``location`` is the full path for
    reading, ``file_key`` the form Spark reports in ``_metadata.file_path``
    (used to tie rows back to their file).  Manifest columns are NULL.
    """
    base = root.rstrip("/")
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base)
               .select("path", F.col("length").alias("byte_count"),
                       F.col("modificationTime").alias("arrived_at"),
                       F.col("_metadata.file_path").alias("file_key")))
    rel = F.regexp_replace(F.col("path"), "^(?:file:)?/*" + re.escape(base.lstrip("/")) + "/", "")
    return listing.select(
        rel.alias("source_file"),
        F.col("path").alias("location"),
        "file_key",
        "byte_count",
        "arrived_at",
        F.lit(None).cast("string").alias("manifest_city"),
        F.lit(None).cast("date").alias("manifest_date"),
        F.lit(None).cast("string").alias("subdistrict_from"),
    )


def with_manifest(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Set manifest city, date and column override from a manifest keyed by ``source_file``."""
    m = manifest.select("source_file",
                        F.col("manifest_city").alias("__mc"), F.col("manifest_date").cast("date").alias("__md"),
                        F.col("subdistrict_from").alias("__sf"))
    return (files.join(m, "source_file", "left")
            .withColumn("manifest_city", F.coalesce("__mc", "manifest_city"))
            .withColumn("manifest_date", F.coalesce("__md", "manifest_date"))
            .withColumn("subdistrict_from", F.coalesce("__sf", "subdistrict_from"))
            .drop("__mc", "__md", "__sf"))


def discover_snapshots(files: DataFrame, slugs: DataFrame, require: bool = True) -> DataFrame:
    """Classify a file listing into loadable summary and detail files.

    ``files`` needs ``source_file`` and may carry ``manifest_city``,
    ``manifest_date`` and ``subdistrict_from``; ``slugs`` maps the lower-case
    slug of summary names to the city label.  Returns ``source_file, kind,
    city, snapshot_date, subdistrict_from`` plus any other columns of
    ``files``.  A manifest entry (city and date set) makes a summary file
    whatever its path.  Other names are skipped.  With ``require`` an empty
    result raises :class:`NoSnapshotFiles`.
    """
    for name, typ in (("manifest_city", "string"), ("manifest_date", "date"), ("subdistrict_from", "string")):
        if name not in files.columns:
            files = files.withColumn(name, F.lit(None).cast(typ))
    lookup = slugs.select(F.col("slug").alias("__slug"), F.col("city").alias("__slug_city"))
    folders = slugs.select(F.lower(F.col("city")).alias("__folder"), F.col("city").alias("__folder_city")).distinct()

    path = F.col("source_file")
    s_slug = F.regexp_extract(path, SUMMARY_PATTERN, 1)
    s_date = _strict_date(F.regexp_extract(path, SUMMARY_PATTERN, 2))
    d_folder = F.lower(F.regexp_extract(path, DETAIL_PATTERN, 1))
    d_date = _strict_date(F.regexp_extract(path, DETAIL_PATTERN, 2))

    tagged = (files
              .withColumn("__slug", F.when(path.rlike(SUMMARY_PATTERN), s_slug))
              .withColumn("__folder", F.when(path.rlike(DETAIL_PATTERN), d_folder))
              .join(lookup, "__slug", "left")
              .join(folders, "__folder", "left"))
    manifest = F.col("manifest_city").isNotNull() & F.col("manifest_date").isNotNull()
    summary = F.col("__slug_city").isNotNull() & s_date.isNotNull()
    detail = F.col("__folder_city").isNotNull() & d_date.isNotNull()
    out = tagged.select(
        F.col("source_file"),
        F.when(manifest | summary, F.lit("summary")).when(detail, F.lit("detail")).alias("kind"),
        F.when(manifest, F.col("manifest_city")).when(summary, F.col("__slug_city"))
         .when(detail, F.col("__folder_city")).alias("city"),
        F.when(manifest, F.col("manifest_date")).when(summary, s_date).when(detail, d_date).alias("snapshot_date"),
        F.col("subdistrict_from"),
        *[c for c in files.columns if c not in {"source_file", "subdistrict_from", "manifest_city", "manifest_date", "kind"}],
    ).filter(F.col("kind").isNotNull() & F.col("city").isNotNull() & F.col("snapshot_date").isNotNull())
    # One row per file: small, read by every load, so it is written once to
    # the shared checkpoint folder and later plans start from that scan.
    checkpoint_dir(files.sparkSession)
    out = out.checkpoint()
    if require and out.isEmpty():
        raise NoSnapshotFiles("no file in the landing listing matches a snapshot pattern or manifest entry")
    return out
