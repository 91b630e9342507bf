"""Near duplicates by consistent weighted sampling of TF-IDF shingles.

A document is a weighted set of its runs of five words: how often each occurs,
times its inverse document frequency, from exact counts of every run over the
whole corpus.  Improved consistent weighted sampling
draws one shingle per hash function so that two documents draw the same one
with a probability equal to their weighted Jaccard similarity.  Documents that
agree on all draws of a band are candidates; each is compared with the first
document of its bucket by the exact weighted similarity.  Where a bucket still
holds several classes after that, as with pages made from one template, an
exact join on the rarest shingles finds every similar pair between the classes.
Classes are the connected components of the links found.

Equal texts count as one until the end, so large groups of copies cost one
signature comparison, and no step lists the pairs within a class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwise.llm.spans import CACHED_BYTES, mix, shingles, text_slices
from panelwise.llm.tables import free_name, written

WORDS = 5
SIMILARITY = 0.8
BANDS, DRAWS = 16, 4
#: How much more a shingle weighs that hardly any document has than one that all have.  With more, documents made
#: from one template would differ by their few own words alone.
RARITY = 0.25
#: Bytes of text in a block of documents; one group counts the shingles behind twice as many.
BLOCK_BYTES = 1 << 22
#: Weights are sums of rounded numbers, so bounds on them are loosened by this share.
SLACK = 1e-5


def _gamma_table(seed: int) -> np.ndarray:
    """Draws from the gamma distribution of shape 2, as a table to look up by hash bits."""
    return np.random.default_rng(seed).gamma(2.0, 1.0, 1 << 16).astype(np.float32)


_RATE, _LOG_SCALE = _gamma_table(1), np.log(_gamma_table(2))
_SHIFT = np.random.default_rng(3).random(1 << 16, np.float32)
#: An odd factor for each draw turns the hash of a shingle into new bits.
_FACTORS = np.random.default_rng(4).integers(0, 2**63, BANDS * DRAWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def rarity(frequencies: np.ndarray, documents: int) -> np.ndarray:
    """Weights by inverse document frequency: 1 for a shingle that all documents have, up to 1 + RARITY for the rarest."""
    return 1 + RARITY * np.log((1 + documents) / (1 + frequencies.astype(float))) / np.log(1 + documents)


def weighted_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, occurrences), in order of text and shingle."""
    text, hashes = shingles(data, offsets, WORDS)
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    first = np.flatnonzero(new)
    return text[first], hashes[first], np.diff(np.append(first, len(text)))


def slice_sets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, rows, text, shingle, occurrences) for slices of a column whose arrays stay in the processor's cache."""
    for row, data, at in text_slices(texts, CACHED_BYTES):
        yield row, len(at) - 1, *weighted_sets(data, at)


def all_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The weighted sets of a whole column, in order of text and shingle."""
    parts = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    parts += [(text + row, hashes, often) for row, _, text, hashes, often in slice_sets(texts)]
    return tuple(np.concatenate(x) for x in zip(*parts))


def _numbers(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    """The numbers in a column of binary values, one value after the other."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _binary(numbers: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A column of binary values: the numbers up to each end, from the end before."""
    at = np.concatenate([[0], ends]) * numbers.itemsize
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(numbers))])


def _steps(hashes: np.ndarray, ends: np.ndarray) -> dict[str, pa.Array]:
    """Ascending hashes up to each end, as steps from one to the next: the high bits of most are zeros, which compress well."""
    steps, starts = np.diff(hashes, prepend=np.uint64(0)), np.append(0, ends[:-1])[np.diff(ends, prepend=0) > 0]
    steps[starts] = hashes[starts]
    return {"low": _binary(steps.astype(np.uint32), ends), "middle": _binary((steps >> np.uint64(32)).astype(np.uint16), ends),
            "high": _binary((steps >> np.uint64(48)).astype(np.uint16), ends)}


def _from_steps(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All hashes of such rows, and where those of each row end."""
    ends = np.cumsum(pa.compute.binary_length(rows.column("low")).to_numpy() // 4)
    sizes, sums = np.diff(ends, prepend=0), np.zeros(1 + ends[-1], np.uint64)
    hashes = sums[1:]
    # Parts are added in place: the hashes of a group are its largest array.
    for name, kind, shift in (("high", np.uint16, 16), ("middle", np.uint16, 32), ("low", np.uint32, 0)):
        hashes |= _numbers(rows.column(name), kind)
        hashes <<= np.uint64(shift)
    np.cumsum(hashes, out=hashes)
    hashes -= np.repeat(sums[ends - sizes], sizes)
    return hashes, ends


def block_shingles(texts: pa.Array, ranges: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of a block in order, how many of its texts have each, and where each range of hashes ends."""
    hashes, documents = np.unique(np.concatenate([hashes for *_, hashes, _ in slice_sets(texts)]), return_counts=True)
    part = (hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    return hashes, documents.astype(np.uint32), np.searchsorted(part, np.arange(ranges, dtype=np.uint64), "right")


def document_frequencies(blocks: DataFrame, ranges: int) -> DataFrame:
    """(block, part, frequencies) for (block, text): how many documents of the corpus have each shingle of a block.

    Every block sends each of its shingles once, whatever the number of texts
    that have it, to the group that counts this range of hashes.  The counts
    come back in order of the hashes, so the hashes themselves need not.
    """

    def send(group: pa.Table) -> pa.Table:
        hashes, documents, ends = block_shingles(group.column("text").combine_chunks(), ranges)
        return pa.table({"block": pa.repeat(group.column("block")[0], ranges), "part": pa.array(np.arange(ranges)),
                         **_steps(hashes, ends), "documents": _binary(documents, ends)})

    def count(group: pa.Table) -> pa.Table:
        (hashes, ends), documents = _from_steps(group), _numbers(group.column("documents"), np.uint32)
        distinct, place = np.unique(hashes, return_inverse=True)
        total = np.bincount(place, documents, len(distinct)).astype(np.uint32)
        return pa.table({"block": group.column("block"), "part": group.column("part"), "frequencies": _binary(total[place], ends)})

    sent = blocks.groupBy("block").applyInArrow(send, "block long, part long, low binary, middle binary, high binary, documents binary")
    return sent.groupBy("part").applyInArrow(count, "block long, part long, frequencies binary")


def text_hash() -> Column:
    """128 bits by which equal texts are known."""
    return F.struct(F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))


def signatures(text: np.ndarray, hashes: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
    """One 64-bit key per text and band; texts without shingles have zeros."""
    keys = np.zeros((texts, BANDS), np.uint64)
    if not len(text):
        return keys
    first = np.flatnonzero(np.diff(text, prepend=-1))
    sizes, owner = np.diff(np.append(first, len(text))), text[first]
    log_weight = np.log(weights).astype(np.float32)
    for k in range(BANDS * DRAWS):
        # Four groups of 16 bits, the last one the best mixed.
        bits = (hashes * _FACTORS[k]).view(np.uint16).reshape(-1, 4)
        rate, shift, log_scale = _RATE.take(bits[:, 3]), _SHIFT.take(bits[:, 2]), _LOG_SCALE.take(bits[:, 1])
        level = np.floor(log_weight / rate + shift)
        cost = log_scale - rate * (level - shift + 1)
        least = np.minimum.reduceat(cost, first)
        # The first shingle with the least cost; texts and shingles are in order.
        hits = np.flatnonzero(cost == np.repeat(least, sizes))
        drawn = hits[np.searchsorted(hits, first)]
        keys[owner, k // DRAWS] = mix(keys[owner, k // DRAWS] * np.uint64(31) + hashes[drawn] + level[drawn].astype(np.int64).view(np.uint64))
    return keys


def sign_block(texts: pa.Array, counts: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(keys, frequencies, shingles of each text) of a block.

    ``counts`` has the document frequency of each distinct shingle of the block
    in order.  Weights and draws are worked out slice by slice, so beside the
    hashes no array is as long as the block.
    """
    slices, hashes = [], []
    for _, rows, text, found, often in slice_sets(texts):
        slices.append((rows, text.astype(np.int32), often.astype(np.int32)))
        hashes.append(found)
    hashes = np.concatenate(hashes)
    order, place = np.argsort(hashes), np.zeros(len(hashes), np.int32)
    ordered = hashes[order]
    np.cumsum(ordered[1:] != ordered[:-1], out=place[1:])
    frequencies = np.empty(len(hashes), np.uint32)
    frequencies[order] = counts[place]
    del order, ordered, place
    keys, sizes, start = [], [], 0
    for rows, text, often in slices:
        part = slice(start, start := start + len(text))
        keys.append(signatures(text, hashes[part], often * rarity(frequencies[part], total), rows))
        sizes.append(np.bincount(text, minlength=rows))
    return np.concatenate(keys), frequencies, np.concatenate(sizes)


def signed(documents: DataFrame, total: int) -> DataFrame:
    """(doc_id, hash, bands, frequencies) for each (doc_id, text) of ``total`` documents.

    ``hash`` is that of the text.  ``bands`` is empty for texts without
    shingles.  ``frequencies`` has the document frequency of each shingle of
    the text, in order of their hashes.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = 1 + size // BLOCK_BYTES
    # Both uses of the blocks read the same columns, so the texts are shuffled once.
    blocks = documents.select("doc_id", "text", text_hash()["a"].alias("a"), text_hash()["b"].alias("b"), F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).alias("block"))

    def sign(group: pa.Table, found: pa.Table) -> pa.Table:
        keys, frequencies, sizes = sign_block(group.column("text").combine_chunks(), _numbers(found.sort_by("part").column("frequencies"), np.uint32), total)
        filled = sizes > 0
        bands = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32)),
                                         pa.array(keys[filled].ravel().view(np.int64)))
        return pa.table({"doc_id": group.column("doc_id"), "a": group.column("a"), "b": group.column("b"),
                         "bands": bands, "frequencies": _binary(frequencies, np.cumsum(sizes))})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (blocks.groupBy("block").cogroup(document_frequencies(blocks, 1 + count // 2).groupBy("block"))
            .applyInArrow(sign, f"doc_id {kind}, a long, b long, bands array<long>, frequencies binary")
            .select("doc_id", F.struct("a", "b").alias("hash"), "bands", "frequencies"))


def weighted_jaccard(left: tuple[pa.Array, pa.Array], right: tuple[pa.Array, pa.Array], total: int) -> np.ndarray:
    """The similarity of each pair of texts, from the whole texts and the document frequencies of their shingles."""
    out = []
    for k in range(0, len(left[0]), 64):
        sides = []
        for texts, frequencies in (left, right):
            pair, hashes, often = all_sets(texts.slice(k, 64))
            sides.append((pair, hashes, often * rarity(_numbers(frequencies.slice(k, 64), np.uint32), total)))
        (pair, hashes, weight), rows = (np.concatenate(x) for x in zip(*sides)), len(left[0].slice(k, 64))
        order = np.lexsort((hashes, pair))
        pair, hashes, weight = pair[order], hashes[order], weight[order]
        both = np.flatnonzero((pair[1:] == pair[:-1]) & (hashes[1:] == hashes[:-1]))
        shared = np.bincount(pair[both], np.minimum(weight[both], weight[both + 1]), rows)
        out.append(shared / np.maximum(np.bincount(pair, weight, rows) - shared, 1e-9))
    return np.concatenate(out) if out else np.zeros(0)


def _links(pairs: DataFrame, texts: DataFrame, total: int) -> DataFrame:
    """(first, other, similar) for distinct pairs of text ids, compared by their whole texts."""

    @F.arrow_udf(T.DoubleType())
    def similarity(a: pa.Array, a_frequencies: pa.Array, b: pa.Array, b_frequencies: pa.Array) -> pa.Array:
        return pa.array(weighted_jaccard((a, a_frequencies), (b, b_frequencies), total))

    one, two = (texts.select(F.col("text_id").alias(side), F.col("text").alias(f"{side}_text"), F.col("frequencies").alias(f"{side}_frequencies"))
                for side in ("first", "other"))
    alike = similarity("first_text", "first_frequencies", "other_text", "other_frequencies") >= SIMILARITY
    return written(pairs.join(two, "other").join(one, "first").select("first", "other", alike.alias("similar")), "links")


def rare_parts(texts: pa.Array, frequencies: np.ndarray, total: int) -> tuple[np.ndarray, ...]:
    """(text, shingle, weight of the text, weight from this shingle on) for the rarest shingles of each text.

    With shingles in one order for all texts, rare ones first, two similar texts
    share one before either has less than SIMILARITY of its weight left.
    """
    text, hashes, often = all_sets(texts)
    weights = often * rarity(frequencies, total)
    order = np.lexsort((hashes, frequencies, text))
    text, hashes, weights = text[order], hashes[order], weights[order]
    whole = np.bincount(text, weights, len(texts))
    left = np.cumsum(whole)[text] - np.cumsum(weights) + weights
    keep = left >= SIMILARITY * (1 - SLACK) * whole[text]
    return text[keep], hashes[keep], whole[text[keep]], left[keep]


def pairs_between_classes(texts: DataFrame, total: int) -> DataFrame:
    """Distinct (first, other) of (text_id, label, text, frequencies) with different labels: all similar pairs and few others.

    Similar texts share at least ``shared`` of the sum of their weights.  For the
    lighter text this is more than SIMILARITY of its own weight, so fewer of its
    shingles have to be looked up, and none that a template brings along.
    """
    shared = SIMILARITY / (1 + SIMILARITY) * (1 - SLACK)

    def parts(batches):
        for whole_batch in batches:
            for k in range(0, whole_batch.num_rows, 256):
                batch = whole_batch.slice(k, 256)
                text, hashes, whole, left = rare_parts(batch.column(2), _numbers(batch.column(3), np.uint32), total)
                owner = pa.array(text)
                yield pa.record_batch([batch.column(0).take(owner), batch.column(1).take(owner), pa.array(hashes.view(np.int64)), pa.array(whole), pa.array(left)],
                                      ["text_id", "label", "shingle", "whole", "left"])

    kind = texts.schema["text_id"].dataType.simpleString()
    rows = written(texts.select("text_id", "label", "text", "frequencies")
                   .mapInArrow(parts, f"text_id {kind}, label {kind}, shingle long, whole double, left double"), "rare-shingles")
    mixed = rows.groupBy("shingle").agg(F.min("label").alias("least"), F.max("label").alias("most")).filter("least < most").select("shingle")
    rows = written(rows.join(mixed, "shingle", "left_semi"), "shared-rare-shingles")
    a, b = rows.filter(F.col("left") >= 2 * shared * F.col("whole")).alias("a"), rows.alias("b")
    close = F.expr("a.label <> b.label and (a.whole < b.whole or a.whole = b.whole and a.text_id < b.text_id)") & (
        F.least("a.left", "b.left") >= shared * (F.col("a.whole") + F.col("b.whole")))
    return (a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & close)
            .select(F.least("a.text_id", "b.text_id").alias("first"), F.greatest("a.text_id", "b.text_id").alias("other")).distinct())


def components(links: DataFrame) -> DataFrame:
    """(node, label) for links (first, other): the smallest node of each connected component.

    Every round takes the least label among the neighbours and then the label
    of that label, so long chains shrink fast.
    """
    both = written(links.select(F.col("first").alias("node"), F.col("other").alias("near"))
                   .union(links.select("other", "first")), "both-ways")
    labels = written(both.groupBy("node").agg(F.least("node", F.min("near")).alias("label")), "labels")
    while True:
        near = both.join(labels.select(F.col("node").alias("near"), "label"), "near").groupBy("node").agg(F.min("label").alias("least"))
        jump = labels.select(F.col("node").alias("least"), F.col("label").alias("next"))
        new = written(labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "least").alias("least"))
                      .join(jump, "least", "left").select("node", "old", F.coalesce("next", "least").alias("label")), "labels")
        labels = new.select("node", "label")
        if not new.filter("label < old").limit(1).count():
            return labels


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """(doc_id, class_id) per row of (doc_id, text); ``class_id`` is the smallest doc_id of the class.

    A null text counts as empty; texts without words are copies only of equal
    texts.  Rows with a null doc_id are never linked and are their own class.
    """
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    total = documents.count()
    texts = written(signed(documents, total), "signatures")
    copies = texts.groupBy("hash").agg(F.min("doc_id").alias("text_id"), F.min_by("bands", "doc_id").alias("bands")).filter("text_id is not null")
    copies = written(copies, "distinct-texts")
    members = written(copies.select("text_id", F.posexplode("bands").alias("band", "key")), "bands")
    firsts = members.groupBy("band", "key").agg(F.min("text_id").alias("first"), F.count(F.lit(1)).alias("size")).filter("size > 1")
    members = written(members.join(firsts.drop("size"), ["band", "key"]), "shared-bands")
    pairs = written(members.filter("text_id > first").select("first", F.col("text_id").alias("other")).distinct(), "pairs")
    # The list of candidates grows with the corpus, so it is never broadcast.
    wanted = (texts.select("doc_id", "hash", "frequencies").join(members.select(F.col("text_id").alias("doc_id")).distinct().hint("merge"), "doc_id", "left_semi")
              .dropDuplicates(["doc_id"]))
    needed = written(documents.withColumn("hash", text_hash()).join(wanted.hint("merge"), ["doc_id", "hash"])
                     .select(F.col("doc_id").alias("text_id"), "text", "frequencies"), "candidate-texts").dropDuplicates(["text_id"])
    links = _links(pairs, needed, total).filter("similar").select("first", "other")
    labels = components(links).withColumnRenamed("node", "text_id")
    members = members.join(labels, "text_id", "left").withColumn("label", F.coalesce("label", "text_id"))
    mixed = members.groupBy("band", "key").agg(F.min("label").alias("least"), F.max("label").alias("most")).filter("least < most")
    apart = written(members.join(mixed, ["band", "key"], "left_semi").select("text_id", "label").distinct(), "apart")
    between = written(pairs_between_classes(written(needed.join(apart.hint("merge"), "text_id"), "texts-apart"), total), "pairs-between")
    labels = components(links.union(_links(between, needed, total).filter("similar").select("first", "other")))
    classes = copies.select("hash", "text_id").join(labels.withColumnRenamed("node", "text_id"), "text_id", "left")
    return (texts.select("doc_id", "hash").join(classes, "hash", "left")
            .select("doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("label", "text_id")).alias("class_id")))


def keep_one(documents: DataFrame) -> DataFrame:
    """One document of each class, with its columns unchanged: the one with the smallest doc_id.

    Of repeated rows with that doc_id one stays; rows without a doc_id all stay.
    """
    keep = free_name(documents, "kept_id")
    kept = near_duplicate_classes(documents).filter("doc_id = class_id").select(F.col("doc_id").alias(keep)).distinct()
    rows = documents.join(kept, documents["doc_id"] == kept[keep], "left_semi")
    place = free_name(documents, "place")
    order = Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))
    rows = rows.withColumn(place, F.row_number().over(order)).filter(F.col(place) == 1).drop(place)
    return rows.unionByName(documents.filter("doc_id is null"))
