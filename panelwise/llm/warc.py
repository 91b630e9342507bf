"""Web archives whose records can be read one by one.

Spark writes pages as WARC records into ordinary gzip files: one stream for the
whole file, which only a reader from the start can use.  The normaliser inflates
such a file once, as a stream of lines, rewrites every record as a gzip member
of its own and puts an index of offsets beside the file.  With the index any
record is read by one seek, and a large archive is read by many tasks.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm.tables import written
from panelwise.session import scratch_dir

#: Smaller payloads are stored again instead of pointing to an equal one.
MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "archive string, offset long, length long"
_RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
_END = b"\r\n"


def with_records(pages: DataFrame, date: str) -> DataFrame:
    """One column ``value``: each (page_id, url, html) row as a WARC record without its last line end."""
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("bytes"))
    # Few payloads repeat; the table of those that do is written, so Spark knows its size when it joins.
    first = written(rows.filter(F.col("bytes") >= MIN_REVISIT_BYTES).groupBy("digest")
                    .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1 and first is not null")
                    .select("digest", "first"), "repeated-payloads")
    rows = rows.join(first, "digest", "left").withColumn("revisit", F.coalesce(F.col("page_id").isNull() | (F.col("page_id") > F.col("first")), F.lit(False)))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("none")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit("\r\n\r\n"))
    block = F.when(F.col("revisit"), http).otherwise(F.concat(http, F.col("html")))
    line = lambda key, value: F.concat(F.lit(f"{key}: "), value, F.lit("\r\n"))
    url = F.regexp_replace(F.coalesce("url", F.lit("urn:unknown")), r"[\x00-\x20\x7F]", "%20")
    return rows.select(F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(F.col("revisit"), F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", name(F.col("page_id"))), line("WARC-Date", F.lit(date)), line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(F.col("revisit"), F.concat(line("WARC-Refers-To", name(F.col("first"))), line("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(F.lit("")),
        F.lit("Content-Type: application/http; msgtype=response\r\n"), line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"),
        block, F.lit("\r\n")).alias("value"))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write pages as WARC files of one gzip stream each."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    with_records(pages, date).write.option("compression", "gzip").option("lineSep", "\r\n").text(folder)


def records_of(lines: Iterable[tuple[str, bytes]]) -> Iterator[tuple[str, bytes]]:
    """(file, whole record) from the (file, line) stream of archives.  A record cut off at a file's end is an error."""
    name, head, block, missing = None, [], [], None
    for file, line in lines:
        if file != name and (head or missing is not None):
            raise ValueError(f"{name} ends within a record")
        name = file
        if missing is None:
            if line or head:
                head.append(line)
            if head and not line:
                missing = next(int(h.split(b":")[1]) for h in head if h.lower().startswith(b"content-length:"))
        else:
            block.append(line)
            missing -= len(line)
            if missing > 0:
                missing -= len(_END)  # the line end belongs to the block
                block.append(_END)
        if missing is not None and missing <= 0 and block:
            yield name, _END.join(head) + _END + b"".join(block) + _END + _END
            head, block, missing = [], [], None
    if head or missing is not None:
        raise ValueError(f"{name} ends within a record")


def member(record: bytes) -> bytes:
    """The record as a gzip member; equal records give equal bytes."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


def normalise(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite the gzip archives of one folder with one member per record; returns the index.

    Each archive is read as a stream by one task and never held whole.  The
    index is a table (archive, offset, length) and also a text file beside each
    archive.  Files get their names when they are complete, so a task that runs
    twice leaves the same files.
    """

    def rewrite(batches):
        lines = ((f, v) for b in batches for f, v in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        system, root = fs.FileSystem.from_uri(target)
        system.create_dir(root)
        name = out = part = None
        rows: list[tuple[str, int, int]] = []

        def finish() -> pa.RecordBatch:
            out.close()
            with system.open_output_stream(f"{part}.index", compression=None) as index:
                index.write("".join(f"{offset}\t{length}\n" for _, offset, length in rows).encode())
            system.move(part, f"{root}/{name}")
            system.move(f"{part}.index", f"{root}/{name}.index")
            return pa.record_batch([pa.array(c) for c in zip(*rows)], ["archive", "offset", "length"])

        at = 0
        for file, record in records_of(lines):
            file = file.rsplit("/", 1)[-1].removesuffix(".txt.gz").removesuffix(".warc.gz") + ".warc.gz"
            if file != name:
                if name:
                    yield finish()
                name, at, rows = file, 0, []
                part = f"{root}/_{hashlib.sha1(str(id(rows)).encode() + datetime.now().isoformat().encode()).hexdigest()[:12]}-{name}"
                out = system.open_output_stream(part, compression=None)
            data = member(record)
            out.write(data)
            rows.append((name, at, len(data)))
            at += len(data)
        if name:
            yield finish()

    lines = spark.read.option("lineSep", "\r\n").text(source).select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("value"))
    return written(lines.mapInArrow(rewrite, _INDEX), "archive-index")


def parse_page(record: bytes) -> dict:
    """The fields of a page's record; the payload's size is that of the full payload also for revisits."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = {k.lower(): v for k, _, v in (h.partition(b": ") for h in head.split(_END)[1:])}
    http, _, payload = block[:int(fields[b"content-length"])].partition(b"\r\n\r\n")
    size = int(http.rsplit(b"Content-Length: ", 1)[1])
    page = lambda name: None if name is None or name == b"<urn:page:none>" else int(name[10:-1])
    digest = fields[b"warc-payload-digest"].removeprefix(b"sha256:").decode()
    revisit = fields[b"warc-type"] == b"revisit"
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields[b'warc-record-id'].decode()} is damaged")
    return {"page_id": page(fields[b"warc-record-id"]), "payload_bytes": size, "payload_digest": digest,
            "record_type": "revisit" if revisit else "response", "refers_to": page(fields.get(b"warc-refers-to")), "payload": None if revisit else payload}


def read_pages(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read the indexed records, spread over tasks by archive and offset."""

    def read(batches):
        system, root = fs.FileSystem.from_uri(folder)
        name, file = None, None
        for batch in batches:
            rows = []
            for archive, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if archive != name:
                    name, file = archive, system.open_input_file(f"{root}/{archive}")
                page = parse_page(zlib.decompress(file.read_at(length, offset), 31))
                rows.append(page if payloads else page | {"payload": None})
                if len(rows) == 500:
                    yield _pages(rows)
                    rows = []
            yield _pages(rows)

    spread = index.repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset")
    return spread.select("archive", "offset", "length").mapInArrow(read, _RECORD)


def _pages(rows: list[dict]) -> pa.RecordBatch:
    kinds = [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
             ("refers_to", pa.int64()), ("payload", pa.binary())]
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema(kinds))


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write (page_id, url, html) rows to archives in the shared folder, normalise them and read them back.

    A null html is an empty payload.  Of equal payloads of at least 100 bytes
    the one with the smallest page_id is stored and the others refer to it; rows
    that repeat this page_id are all stored.  Pages without a page_id refer to
    others but are never referred to.
    """
    spark = pages.sparkSession
    raw, folder = scratch_dir(spark, "archives-raw"), scratch_dir(spark, "archives")
    write_archives(pages, raw)
    return read_pages(normalise(spark, raw, folder), folder, payloads=False).drop("payload")
