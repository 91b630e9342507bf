"""Removing passages that an earlier document already has, to the byte.

The windows of all texts (their suffixes, cut at the threshold length) are
sorted by radix passes, most significant digit first, and only as deep as the
threshold: equal groups are exactly the repeated windows.  The first digit of a
window is the least 20-byte gram in it, by hash.  Neighbouring windows mostly
share it, so one entry stands for many windows, and digits that only one
document has are dropped before any text is moved.  The second pass compares
the windows of the remaining digits by all their bytes.

Within a block of documents only the earliest holder of a digit or passage goes
on; the others know already that it is repeated.  So a passage that a third of
all documents share is one entry per block.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwise.llm.spans import SpanHasher, mix, owners, text_slices

WINDOW = 50
GRAM = 20
#: Bytes of text for each group of digits that a task sorts at once.
GROUP_BYTES = 1 << 22
LEAST_GROUPS = 256
_LAST_ID = 2**63 - 1


def first_digits(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, digit) of the runs of windows that share their first digit and text."""
    count = len(data) - WINDOW + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = lambda at: np.ndarray((len(data) - GRAM + 1,), "<u8", padded, at, (1,))
    grams = mix(eight(0) * np.uint64(0x9E3779B97F4A7C15) + eight(8) * np.uint64(0xC2B2AE3D27D4EB4F) + eight(GRAM - 8))
    least, width = grams, 1
    while 2 * width <= WINDOW - GRAM + 1:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = WINDOW - GRAM + 1 - width
    digits = np.minimum(least[:count], least[rest:rest + count])
    inside = np.ones(count + 1, bool)
    for k in offsets[1:-1]:  # windows over the end of a text
        inside[max(0, k - WINDOW + 1):k] = False
    inside[count] = False
    new = inside[:-1].copy()
    new[1:] &= (digits[1:] != digits[:-1]) | ~inside[:-2]
    new[offsets[offsets < count]] &= True
    starts = np.flatnonzero(new)
    stops = np.flatnonzero(inside[:-1] & (~inside[1:] | np.append(new[1:], True))) + 1
    return starts, stops, digits[starts]


def _packed(group: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per group, with a list of each column's values."""
    order = np.argsort(group, kind="stable")
    names, first = np.unique(group[order], return_index=True)
    ends = pa.array(np.append(first, len(order)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(ends, pa.array(c[order])) for c in columns.values()]
    return pa.record_batch([pa.array(names.astype(np.int64)), *lists], ["group", *columns])


def _flat(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _earliest(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each entry: the smallest document with its key, whether it is the first one of that document
    and key, and whether several documents have the key."""
    order = np.lexsort((docs, keys))
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    first = np.flatnonzero(new)
    sizes = np.diff(np.append(first, len(keys)))
    sorted_docs = docs[order]
    least, leads, shared = np.empty_like(docs), np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    least[order] = np.repeat(sorted_docs[first], sizes)
    leads[order] = new
    shared[order] = np.repeat(sorted_docs[first] != sorted_docs[first + sizes - 1], sizes)
    return least, leads, shared


def _shared_digits(documents: DataFrame, groups: int) -> DataFrame:
    """(doc_id, digits): the first digits of each document that other documents have too."""

    def spread(batches):
        for batch in batches:
            ids, found = batch.column(0).to_numpy(), []
            for first, data, at in text_slices(batch.column(1)):
                starts, _, digits = first_digits(data, at)
                found.append((digits, ids[first + owners(at, starts)]))
            if not found:
                continue
            digits, docs = (np.concatenate(x) for x in zip(*found))
            _, leads, shared = _earliest(digits, docs)
            # Digits that several documents of this block have are known to be shared: they only pass through.
            digits, docs = np.concatenate([digits[leads], digits[shared]]), np.concatenate([docs[leads], docs[shared]])
            known = np.arange(len(digits)) >= leads.sum()
            group = np.where(known, groups + docs % groups, (digits >> np.uint64(32)) % np.uint64(groups)).astype(np.int64)
            # The group stands for the upper half of a digit; a rare false match only costs a comparison later.
            yield _packed(group, {"digits": digits.astype(np.uint32).view(np.int32), "docs": docs})

    def join(table: pa.Table) -> pa.Table:
        digits, docs = _flat(table, "digits"), _flat(table, "docs")
        if table.column("group")[0].as_py() < groups:
            shared = _earliest(digits, docs)[2]
            digits, docs = digits[shared], docs[shared]
        rows = _packed(docs, {"digits": digits})
        return pa.table({"doc_id": rows.column(0), "digits": rows.column(1)})

    return (documents.mapInArrow(spread, "group long, digits array<int>, docs array<long>").groupBy("group")
            .applyInArrow(join, "doc_id long, digits array<int>").groupBy("doc_id").agg(F.flatten(F.collect_list("digits")).alias("digits")))


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of the ranges, one after the other."""
    ends = np.cumsum(sizes)
    return data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)]


def _repeated_ranges(texts: DataFrame, groups: int) -> DataFrame:
    """(doc_id, version, start, end): byte ranges covered by windows that a smaller doc_id has.

    ``texts`` has doc_id, version, text and digits; ``version`` tells texts of one doc_id apart.
    """

    def spread(batches):
        for batch in batches:
            ids, versions, lists = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(3)
            shared, counts = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint32).astype(np.uint64), np.diff(lists.offsets.to_numpy())
            wanted = np.sort(mix(shared + mix(np.repeat(np.arange(len(ids), dtype=np.uint64), counts))))
            parts = []
            for first, data, at in text_slices(batch.column(2)):
                starts, stops, digits = first_digits(data, at)
                row = first + owners(at, starts)
                keys = mix((digits & np.uint64(0xFFFFFFFF)) + mix(row.astype(np.uint64)))
                hit = np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)
                keep = wanted[hit] == keys if len(wanted) else np.zeros(len(keys), bool)
                starts, size, row = starts[keep], (stops - starts)[keep] + WINDOW - 1, row[keep]
                parts.append((row, starts - at[row - first], size, digits[keep], SpanHasher(data)(starts, starts + size), data, starts))
            if not parts:
                continue
            row, starts, size, digits, passages = (np.concatenate(x) for x in list(zip(*parts))[:5])
            # A passage that a smaller document of this block has as a whole is repeated as a whole.
            leads = _earliest(passages, ids[row])[0] == ids[row]
            group = np.where(leads, (digits >> np.uint64(32)) % np.uint64(groups), groups + row % groups).astype(np.int64)
            out = _packed(group, {"docs": ids[row], "versions": versions[row], "starts": starts, "sizes": size})
            # The bytes of the leading passages in the order of the groups, compressed group by group.
            cuts = np.cumsum([0, *(len(p[0]) for p in parts)])
            text = np.concatenate([_gather(p[5], p[6][leads[k:n]], p[2][leads[k:n]]) for p, k, n in zip(parts, cuts, cuts[1:])])
            led, order = size[leads], np.argsort(group[leads], kind="stable")
            text = _gather(text, (np.cumsum(led) - led)[order], led[order])
            names = out.column(0).to_numpy()
            ends = np.concatenate([[0], np.cumsum(np.bincount(np.searchsorted(names, group[leads]), led, len(names)).astype(np.int64))])
            yield out.append_column("passages", pa.array([pa.compress(text[k:n].tobytes(), "zstd", asbytes=True) for k, n in zip(ends, ends[1:])], pa.binary()))

    def compare(table: pa.Table) -> pa.Table:
        docs, versions, starts, sizes = (_flat(table, c) for c in ("docs", "versions", "starts", "sizes"))
        if table.column("group")[0].as_py() < groups:
            lengths = [int(np.sum(x.values.to_numpy())) for x in table.column("sizes")]
            data = np.frombuffer(b"".join(pa.decompress(x.as_py(), n, "zstd", asbytes=True) for x, n in zip(table.column("passages"), lengths)), np.uint8)
            at = np.cumsum(sizes) - sizes
            windows = sizes - WINDOW + 1
            before = np.concatenate([[0], np.cumsum(windows)])
            passage = np.repeat(np.arange(len(sizes)), windows)
            inner = np.arange(before[-1]) - before[passage]
            keys = SpanHasher(data)(at[passage] + inner, at[passage] + inner + WINDOW)
            order = np.lexsort((docs[passage], keys))
            new = np.ones(len(keys), bool)
            new[1:] = keys[order[1:]] != keys[order[:-1]]
            least = docs[passage[order]][new][np.cumsum(new) - 1]
            late = np.zeros(len(keys) + 1, bool)
            late[order] = docs[passage[order]] > least
            begins = late[:-1] & ~(np.concatenate([[False], late[:-2]]) & (inner > 0))
            ends = late[:-1] & ~(late[1:] & np.append(inner[1:] > 0, False))
            run, last = np.flatnonzero(begins), np.flatnonzero(ends)
            owner = passage[run]
            docs, versions, sizes, starts = docs[owner], versions[owner], inner[last] - inner[run] + WINDOW, starts[owner] + inner[run]
        return pa.table({"doc_id": docs, "version": versions, "start": starts, "end": starts + sizes})

    lists = "docs array<long>, versions array<long>, starts array<long>, sizes array<long>, passages binary"
    return (texts.mapInArrow(spread, f"group long, {lists}").groupBy("group")
            .applyInArrow(compare, "doc_id long, version long, start long, end long"))


_CUT = [("n_removed", T.LongType(), pa.int64()), ("n_spans", T.LongType(), pa.int64()), ("kept", T.BinaryType(), pa.binary()),
        ("kept_sha256", T.StringType(), pa.string())]


def _cut(keep_text: bool):
    @F.arrow_udf(T.StructType([T.StructField(n, t) for n, t, _ in _CUT]))
    def cut(texts: pa.Array, versions: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = []
        for text, version, found in zip(texts, versions, ranges):
            text, version = text.as_py() or b"", version.as_py()
            kept, at, spans = [], 0, 0
            for start, end in sorted((r["start"], r["end"]) for r in found.as_py() or () if r["version"] == version):
                if start > at or not spans:
                    kept.append(text[at:start])
                    spans += 1
                at = max(at, end)
            kept = b"".join([*kept, text[at:]])
            rows.append((len(text) - len(kept), spans, kept if keep_text else None, hashlib.sha256(kept).hexdigest()))
        columns = list(zip(*rows)) or [()] * 4
        return pa.StructArray.from_arrays([pa.array(c, t) for c, (_, _, t) in zip(columns, _CUT)], [n for n, _, _ in _CUT])

    return cut


def remove_repeats(documents: DataFrame, keep_text: bool = True) -> DataFrame:
    """Per row of (doc_id, text): doc_id, n_bytes, n_removed, n_spans, kept, kept_sha256.

    A byte goes if a window of 50 bytes around it also starts in a document with
    a smaller doc_id.  ``kept`` has the remaining bytes, which may cut a
    character in two; it is null with ``keep_text=False``.  A null text counts
    as empty.  Rows with the same doc_id never remove each other's text, and a
    null doc_id comes after all others.
    """
    texts = documents.select(F.coalesce("doc_id", F.lit(_LAST_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(LEAST_GROUPS, total // GROUP_BYTES)
    # Both joins read the texts in the same distribution, so they are moved once.
    version = F.xxhash64("text").alias("version")
    shared = _shared_digits(texts, groups)
    held = texts.join(shared, "doc_id", "left").filter("digits is not null").select("doc_id", version, "text", "digits")
    ranges = _repeated_ranges(held, groups).groupBy("doc_id").agg(F.collect_list(F.struct("version", "start", "end")).alias("ranges"))
    return (texts.join(ranges, "doc_id", "left").select("doc_id", "text", _cut(keep_text)("text", version, "ranges").alias("cut"))
            .select(F.nullif("doc_id", F.lit(_LAST_ID)).alias("doc_id"), F.octet_length("text").cast("long").alias("n_bytes"), "cut.*"))
