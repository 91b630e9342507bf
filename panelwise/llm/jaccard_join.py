"""Exact join of documents whose sets of five-word runs have a Jaccard similarity of 0.8 or more.

The shingles of a document are put in one order for the whole corpus, rare ones
first.  Two similar sets then share a shingle within the first fifth of either,
so only these are indexed: one list per shingle, with the size of each set and
the position of the shingle in it.  Two relations between sets save work:

* Lists are sorted by size and position and read in blocks.  A pair of blocks
  is skipped when no set of one can share enough shingles with a set of the
  other, given what is left of both after these positions.
* Each set is first compared with one guide, the earlier set with which it
  shares most lists.  Mostly they are alike, and the set joins the guide's
  component; this is repeated while components merge.  From then on only lists
  that connect different components matter, and a set's answer there is derived
  from its guide's: what the guide shares with the other text, less the shingles
  that the set lacks, plus those that only the set has.

Equal sets count as one until the end, and no step lists the pairs within a
component, so large groups of copies or near copies stay cheap.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwise.llm.near_duplicates import components, weighted_sets
from panelwise.llm.spans import mix, text_slices
from panelwise.llm.tables import written

#: Counters that tell rare shingles from frequent ones; more make lists shorter, not the result more exact.
COUNTERS = 1 << 20
PARTS = 64
#: Index entries that a task works on at once.
GROUP_ENTRIES = 400_000
BLOCK = 64
#: Answers that are derived from one comparison of whole texts.
DERIVED = 200
#: Guides are looked for again while more than this share of them turn out to be alike.
WORTHWHILE = 0.1

#: Marks for the texts that a join wants; with more texts than marks the filter lets more pass, and the join drops them.
MARKS, MARKS_A_ROW = 1 << 24, 1 << 15

_LONGS = T.ArrayType(T.LongType())
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, rows, row of each shingle, shingle) for slices of a column; each set is sorted."""
    for first, data, at in text_slices(texts):
        row, hashes, _ = weighted_sets(_LOWER[data], at)
        yield first, len(at) - 1, row, hashes


@functools.lru_cache(maxsize=8)
def shingle_set(text: str) -> np.ndarray:
    return next(shingle_sets(pa.array([text])))[3]


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(20)).astype(np.int64) % COUNTERS


def document_counts(documents: DataFrame) -> np.ndarray:
    """How many documents have a shingle of each counter, over all documents."""

    def count(batches):
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for *_, hashes in shingle_sets(batch.column(0)):
                counts += np.bincount(_counter(hashes), minlength=COUNTERS)
        ends = pa.array(np.arange(0, COUNTERS + 1, COUNTERS // PARTS, np.int32))
        yield pa.record_batch([pa.array(range(PARTS)), pa.ListArray.from_arrays(ends, pa.array(counts))], ["part", "documents"])

    def add(table: pa.Table) -> pa.Table:
        counts = table.column("documents").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1).sum(0)
        return pa.table({"part": table.column("part")[:1], "documents": pa.array([counts], pa.list_(pa.int64()))})

    kind = "part long, documents array<long>"
    parts = documents.select("text").mapInArrow(count, kind).groupBy("part").applyInArrow(add, kind).toArrow().sort_by("part")
    return np.concatenate([c.values.to_numpy() for c in parts.column("documents")]) if parts.num_rows else np.zeros(COUNTERS, np.int64)


def _rare_first(counts: np.ndarray):
    """Per text: the size of its set, a key that only equal sets have, and its rarest shingles."""
    ranks = np.unique(counts, return_inverse=True)[1].astype(np.int32)

    @F.arrow_udf(T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("set_key", T.LongType()), T.StructField("rare", _LONGS)]))
    def describe(texts: pa.Array) -> pa.Array:
        sizes, keys, rare, ends = [], [], [], []
        for _, rows, row, hashes in shingle_sets(texts):
            size = np.bincount(row, minlength=rows)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)])
            stop = np.cumsum(size)
            keys.append(mix(sums[stop] - sums[stop - size] + size.astype(np.uint64)))
            order = np.lexsort((ranks[_counter(hashes)], row))
            place = np.arange(len(row)) - (stop - size)[row]
            keep = 5 * (size[row] - place) >= 4 * size[row]
            rare.append(hashes[order][keep])
            ends.append(np.bincount(row[keep], minlength=rows))
            sizes.append(size)
        if not sizes:
            return pa.array([], pa.struct([("n_shingles", pa.int64()), ("set_key", pa.int64()), ("rare", pa.list_(pa.int64()))]))
        ends = np.concatenate([[0], np.cumsum(np.concatenate(ends))]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rare).view(np.int64)))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(sizes)), pa.array(np.concatenate(keys).view(np.int64)), lists], ["n_shingles", "set_key", "rare"])

    return describe


_ENTRY = ("shingle", "set_key", "size", "place")


def _deal(groups: int):
    """Index entries (a shingle, its set, the set's size, the place in it), packed by groups of shingles."""

    def deal(batches):
        for batch in batches:
            rare = batch.column(2)
            counts = np.diff(rare.offsets.to_numpy())
            shingle = rare.flatten().to_numpy()
            owner = np.repeat(np.arange(batch.num_rows), counts)
            place = np.arange(len(shingle)) - (np.cumsum(counts) - counts)[owner]
            group = (mix(shingle.view(np.uint64)) % np.uint64(groups)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            names, first = np.unique(group[order], return_index=True)
            ends = pa.array(np.append(first, len(order)).astype(np.int32))
            values = (shingle, batch.column(0).to_numpy()[owner], batch.column(1).to_numpy()[owner].astype(np.int32), place.astype(np.int32))
            yield pa.record_batch([pa.array(names), *(pa.ListArray.from_arrays(ends, pa.array(v[order])) for v in values)], ["group", *_ENTRY])

    return deal


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins in sorted columns."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def _shared_entries(table: pa.Table) -> pa.Table:
    """Entries of shingles that several sets have."""
    entries = [table.column(c).combine_chunks().flatten().to_numpy() for c in _ENTRY]
    order = np.argsort(entries[0], kind="stable")
    sets = np.diff(np.append(_starts(entries[0][order]), len(order)))
    order = order[np.repeat(sets > 1, sets)]
    return pa.table({name: c[order] for name, c in zip(_ENTRY, entries)})


def block_pairs(owner: np.ndarray, size: np.ndarray, place: np.ndarray, label: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of sets in one list that may be similar and have different labels; the list is sorted by size and place."""
    left, at = size - place, np.arange(0, len(size), BLOCK)
    least, most, longest = size[at], np.maximum.reduceat(size, at), np.maximum.reduceat(left, at)
    for j in range(len(at)):
        # Blocks whose sets are all too small for those of this one come first and are passed over.
        for i in range(int(np.searchsorted(5 * most, 4 * least[j])), j + 1):
            if 9 * min(longest[i], longest[j]) < 4 * (least[i] + least[j]):
                continue
            a, b = np.arange(at[i], min(at[i] + BLOCK, len(size)))[:, None], np.arange(at[j], min(at[j] + BLOCK, len(size)))
            one, two = np.nonzero((label[a] != label[b]) & (a < b) & (9 * np.minimum(left[a], left[b]) >= 4 * (size[a] + size[b])))
            yield owner[at[i] + one], owner[at[j] + two]


def _candidates(table: pa.Table) -> pa.Table:
    """Distinct pairs from all lists of a group of shingles."""
    shingle, owner, size, place, label = (table.column(c).to_numpy() for c in (*_ENTRY, "label"))
    order = np.lexsort((place, size, shingle))
    shingle, owner, size, place, label = (c[order] for c in (shingle, owner, size.astype(np.int64), place.astype(np.int64), label))
    first = _starts(shingle)
    found = [pair for a, b in zip(first, np.append(first[1:], len(shingle))) for pair in block_pairs(owner[a:b], size[a:b], place[a:b], label[a:b])]
    one, two = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
    pairs = np.unique(np.stack([np.minimum(one, two), np.maximum(one, two)], 1), axis=0)
    return pa.table({"one": pairs[:, 0], "two": pairs[:, 1]})


def _linked(shared: int, one: int, two: int) -> bool:
    return 100 * shared >= 80 * (one + two - shared)


def _common(few: np.ndarray, many: np.ndarray) -> int:
    """How many of ``few`` are in the sorted ``many``."""
    return int((many[np.minimum(np.searchsorted(many, few), len(many) - 1)] == few).sum())


@F.arrow_udf(T.StructType([T.StructField("linked", T.BooleanType()), T.StructField("lacks", _LONGS), T.StructField("adds", _LONGS)]))
def _compare(sets: pa.Array, guides: pa.Array) -> pa.Array:
    """Whether a set and its guide are linked, and if so the shingles that the set lacks and adds."""
    rows = []
    for text, guide in zip(sets, guides):
        own, other = shingle_set(text.as_py()), shingle_set(guide.as_py())
        linked = _linked(_common(own, other), len(own), len(other))
        pick = lambda a, b: np.setdiff1d(a, b, assume_unique=True).view(np.int64) if linked else None
        rows.append((linked, pick(other, own), pick(own, other)))
    linked, lacks, adds = zip(*rows) if rows else ((),) * 3
    lists = pa.list_(pa.int64())
    return pa.StructArray.from_arrays([pa.array(linked, pa.bool_()), pa.array(lacks, lists), pa.array(adds, lists)], ["linked", "lacks", "adds"])


@F.arrow_udf(T.BooleanType())
def _any_linked(guides: pa.Array, others: pa.Array, members: pa.Array) -> pa.Array:
    """Whether any of the sets that a guide stands for is linked with the other text."""
    out = []
    for guide, other, sets in zip(guides, others, members):
        base, other = shingle_set(guide.as_py()), shingle_set(other.as_py())
        shared, linked = _common(base, other), False
        for lacks, adds in zip(*(sets.values.field(c) for c in ("lacks", "adds"))):
            lacks, adds = (x.values.to_numpy().view(np.uint64) for x in (lacks, adds))
            derived = shared - _common(lacks, other) + _common(adds, other)
            linked = linked or _linked(derived, len(base) - len(lacks) + len(adds), len(other))
        out.append(linked)
    return pa.array(out, pa.bool_())


def _with_labels(index: DataFrame, labels: DataFrame) -> DataFrame:
    """The entries of lists that hold sets of several components, with their labels."""
    lists = index.join(labels, "set_key", "left").withColumn("label", F.coalesce("label", "set_key"))
    mixed = lists.groupBy("shingle").agg(F.min("label").alias("least"), F.max("label").alias("most")).filter("least < most").select("shingle")
    return lists.join(mixed, "shingle", "left_semi")


#: The most that two sets can share beyond their rare shingles.
_REST = "(ceil(0.8 * greatest({0}, {1})) - 1)"


def _guides(lists: DataFrame, turn: int) -> DataFrame:
    """(set_key, guide): for each set the one of another component that leads most of its lists, if they may be similar.

    The leader of a list, among sets of about the same size, is one of its largest component.  In even turns it is the
    one with the fewest rarer shingles: among near copies of a text it is closest to that text, so whatever has enough
    in common with others of the list is mostly linked with it.  In odd turns it is any set, another one each time.
    """
    lists = lists.withColumn("band", F.floor(F.log("size") / F.log(F.lit(1.25))))
    rank = F.xxhash64("set_key", F.lit(turn)) if turn % 2 else F.col("place").cast("long")
    ranked = (lists.groupBy("shingle", "band", "label").agg(F.count(F.lit(1)).alias("sets"), F.min(F.struct(rank.alias("rank"), "set_key", "size")).alias("lead"))
              .groupBy("shingle", "band").agg(F.max(F.struct("sets", F.bitwise_not("lead.rank").alias("first"), "label", "lead")).alias("most")))
    leads = ranked.select("shingle", "band", F.struct("most.label", "most.lead.set_key", "most.lead.size").alias("lead"))
    return (lists.join(leads, ["shingle", "band"]).filter("label <> lead.label")
            .groupBy("set_key", "size", F.col("lead.set_key").alias("guide"), F.col("lead.size").alias("other")).agg(F.count(F.lit(1)).alias("lists"))
            .filter(f"9 * (2 * lists + {_REST.format('size', 'other')}) >= 4 * (size + other)")
            .groupBy("set_key").agg(F.max_by("guide", F.struct("lists", "guide")).alias("guide")))


def _promising(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs that share so many rare shingles that they can be similar."""
    side = lambda name: sets.select(F.col("set_key").alias(name), F.col("size").alias(f"{name}_size"), F.col("rare").alias(f"{name}_rare"))
    return (pairs.join(side("one"), "one").join(side("two"), "two")
            .filter(f"9 * (size(array_intersect(one_rare, two_rare)) + {_REST.format('one_size', 'two_size')}) >= 4 * (one_size + two_size)")
            .select("one", "two"))


def _perhaps_wanted(wanted: DataFrame):
    """A filter on hashes: true for all in ``wanted.at_version`` and for few others."""
    mark = F.pmod("at_version", F.lit(MARKS))
    rows = (wanted.groupBy(F.floor(mark / MARKS_A_ROW).alias("row")).agg(F.bitmap_construct_agg(mark % MARKS_A_ROW).alias("marks"))).toArrow()
    marks = np.zeros((MARKS // MARKS_A_ROW, MARKS_A_ROW // 8), np.uint8)
    for row, found in zip(rows.column("row").to_pylist(), rows.column("marks").to_pylist()):
        marks[row] = np.frombuffer(found, np.uint8)
    marks = marks.ravel()

    @F.arrow_udf(T.BooleanType())
    def marked(versions: pa.Array) -> pa.Array:
        at = versions.to_numpy(zero_copy_only=False) % MARKS
        return pa.array((marks[at >> 3] >> (at & 7) & 1).astype(bool))

    return marked


def _texts_of(documents: DataFrame, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """(set_key, text): one text for each set in the pairs (set_key, guide).

    Most texts are not wanted, so they are left out before the others are shuffled.
    """
    keys = pairs.select("set_key").union(pairs.select("guide")).distinct()
    wanted = written(sets.join(keys, "set_key", "left_semi").select("set_key", F.col("held_by.doc_id").alias("id"), F.col("held_by.version").alias("at_version")), "wanted-texts")
    held = documents.withColumn("version", F.xxhash64("text")).filter(_perhaps_wanted(wanted)("version"))
    return written(held.join(wanted, held["doc_id"].eqNullSafe(wanted["id"]) & (F.col("version") == F.col("at_version")))
                   .select("set_key", "text").dropDuplicates(["set_key"]), "texts-of-sets")


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    for name in ("set_key", "guide"):
        pairs = pairs.join(texts.select(F.col("set_key").alias(name), F.col("text").alias(f"{name}_text")), name)
    return pairs


def link_components(documents: DataFrame) -> DataFrame:
    """Per row of (doc_id, text): n_shingles and component_id, the smallest doc_id reachable by links.

    Letters A to Z count as lower case.  A text with fewer than five words is
    one shingle; without words, or null, its set is empty and it is linked with
    nothing.  Rows are compared by their texts, whatever their doc_id, so
    repeated rows are linked.  Rows without a doc_id link others like any row;
    component_id is null only where no row of the component has a doc_id.
    """
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    version = F.xxhash64("text").alias("version")
    described = _rare_first(document_counts(documents))("text").alias("d")
    rows = written(documents.select("doc_id", version, described).select("doc_id", "version", "d.*"), "shingle-sets")
    sets = written(rows.filter("n_shingles > 0").groupBy("set_key")
                   .agg(F.first("n_shingles").alias("size"), F.first("rare").alias("rare"), F.min("doc_id").alias("least_id"),
                        F.max(F.struct("doc_id", "version")).alias("held_by")), "distinct-sets")
    entries = sets.agg(F.sum(F.size("rare"))).first()[0] or 0
    groups = max(documents.sparkSession.sparkContext.defaultParallelism, entries // GROUP_ENTRIES)
    packed = "group long, shingle array<long>, set_key array<long>, size array<int>, place array<int>"
    index = written(sets.select("set_key", "size", "rare").mapInArrow(_deal(groups), packed).groupBy("group")
                    .applyInArrow(_shared_entries, "shingle long, set_key long, size int, place int"), "shared-shingles")
    texts, compared = _texts_of(documents, sets, _guides(index.withColumn("label", F.col("set_key")), 0)), None
    labels = texts.select("set_key", F.col("set_key").alias("label"))
    for turn in itertools.count():
        guides = _guides(_with_labels(index.join(texts.select("set_key"), "set_key", "left_semi"), labels), turn)
        tried = written(_with_texts(guides, texts).select("set_key", "guide", _compare("set_key_text", "guide_text").alias("c"))
                        .select("set_key", "guide", "c.*"), "compared")
        found = tried.filter("linked")
        compared = found if compared is None else compared.unionByName(found)
        near = compared.select(F.col("guide").alias("first"), F.col("set_key").alias("other"))
        labels = components(near).withColumnRenamed("node", "set_key")
        if found.count() <= WORTHWHILE * tried.count():
            break

    apart = written(_with_labels(index, labels), "mixed-lists")
    groups = max(documents.sparkSession.sparkContext.defaultParallelism, apart.count() // GROUP_ENTRIES)
    pairs = (apart.groupBy(F.pmod(F.xxhash64("shingle"), F.lit(groups)).alias("group"))
             .applyInArrow(_candidates, "one long, two long").distinct())
    pairs = written(_promising(pairs, sets), "candidate-pairs")
    compared = compared.groupBy("set_key").agg(F.min(F.struct("guide", "lacks", "adds")).alias("c")).select("set_key", "c.*")
    # A set without a guide is its own: it lacks and adds nothing.
    none = F.array().cast("array<bigint>")
    member = F.struct(F.coalesce("lacks", none).alias("lacks"), F.coalesce("adds", none).alias("adds"))
    order = Window.partitionBy("guide", "two").orderBy("one")
    answers = (pairs.join(compared.select(F.col("set_key").alias("one"), "guide", "lacks", "adds"), "one", "left")
               .select(F.coalesce("guide", "one").alias("guide"), "two", "one", member.alias("member"))
               .withColumn("part", F.floor(F.row_number().over(order) / DERIVED)))
    answers = written(answers.groupBy("guide", F.col("two").alias("set_key"), "part").agg(F.collect_list("member").alias("members")), "answers")
    found = (_with_texts(answers, _texts_of(documents, sets, answers)).filter(_any_linked("guide_text", "set_key_text", "members"))
             .select(F.col("guide").alias("first"), F.col("set_key").alias("other")))
    labels = components(near.union(written(found, "derived-links"))).withColumnRenamed("node", "set_key")

    joined = sets.select("set_key", "least_id").join(labels, "set_key", "left").withColumn("label", F.coalesce("label", "set_key"))
    least = joined.groupBy("label").agg(F.min("least_id").alias("component_id"))
    classes = joined.join(least, "label").select("set_key", "component_id")
    return (rows.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key")).join(classes, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
