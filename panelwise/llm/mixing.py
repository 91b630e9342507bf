"""Mixing sources to target weights by weighted fair queueing.

Each source queues its documents in shuffled order, and again from the start
once it has been read.  A document's virtual finish time is the number of words
its source has queued up to its end, divided by the source's target.  Taking
documents by virtual finish time serves all sources in proportion to their
targets at every moment; the mix ends when its total budget is used up.

Prefix sums run in two levels (sums of fixed slices of the shuffle order, then
within a slice), so that a source holding most documents is spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwise.llm.tables import free_name, written

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix for each word of the input, and how often it may take a source.
BUDGET_SHARE = 1.5
MAX_REPEATS = 2
#: Slices of each source's shuffle order, and of the mix's virtual time up to 1.
SLICES = 1024


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = BUDGET_SHARE) -> DataFrame:
    """Per source of (source, size): its size, weight and target in words.

    The budget goes to the sources by weight.  No target exceeds MAX_REPEATS
    times its source's size; what lies above is shared again among the rest.
    One row per source is sorted here, never the documents.
    """
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("place"))
    place = F.row_number().over(by_name) - 1
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("place", place)
               .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.pmod("place", F.lit(len(weights))) + 1))
               .withColumn("cap", F.lit(float(MAX_REPEATS)) * F.col("source_size")))
    # With the sources in order of cap / weight, the capped ones come first.
    open_budget = share * F.sum("source_size").over(everything) - (F.sum("cap").over(by_cap) - F.col("cap"))
    open_weight = F.sum("weight").over(everything) - (F.sum("weight").over(by_cap) - F.col("weight"))
    level = open_budget / open_weight
    sources = sources.withColumn("level", F.when(F.col("cap") > level * F.col("weight"), level))
    common = F.max("level").over(everything)
    return sources.select("source", "source_size", "weight",
                          F.least("cap", F.coalesce(common * F.col("weight"), "cap")).alias("target"))


def mix_plan(documents: DataFrame, seed: int = 0, weights: Sequence[float] = WEIGHTS,
             share: float = BUDGET_SHARE) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, finish, copies, taken.

    ``finish`` holds the virtual finish times of the copies that the mix takes,
    ``copies`` their number, ``taken`` their words.  Needs ``doc_id``, ``source``
    and ``text``; a null source is a source of its own, a null text has no words.
    Documents without words are taken as their place in the queue has it and
    count nothing.  The shuffle depends on doc_id and seed alone, so reruns agree.
    """
    rows = written(documents.select("doc_id", F.struct("source").alias("key"), word_count(F.col("text")).alias("size"),
                                    F.xxhash64(F.lit(seed), "doc_id").alias("turn"))
                   .withColumn("slice", F.pmod("turn", F.lit(SLICES)).cast("int")), "mix-sizes")
    targets = written(source_targets(rows.select("key.source", "size"), weights, share), "mix-targets")
    slices = rows.groupBy("key", "slice").agg(F.sum("size").alias("in_slice"))
    before = F.sum("in_slice").over(Window.partitionBy("key").orderBy("slice")) - F.col("in_slice")
    starts = slices.select("key", "slice", before.alias("queued_before"))
    within = Window.partitionBy("key", "slice").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    queued = (rows.withColumn("queued", F.sum("size").over(within))
              .join(starts, ["key", "slice"])
              .join(targets.withColumn("key", F.struct("source")), "key"))
    end = F.col("queued") + F.col("queued_before")
    # A source without words has no target; its documents are never due.
    times = F.array(*(F.when(F.col("target") > 0, (end + k * F.col("source_size")) / F.col("target")).otherwise(F.lit(1e300))
                      for k in range(MAX_REPEATS)))
    queued = written(queued.select("doc_id", "source", "size", "source_size", "target", "turn", times.alias("times")), "mix-queue")
    last = _last_taken(queued, share)
    taken = F.filter("times", lambda t: F.struct(t, F.col("turn"), F.col("doc_id")) <= last)
    return (queued.withColumn("finish", taken).withColumn("copies", F.size("finish"))
            .select("doc_id", "source", "size", "source_size", "target", "finish", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def _last_taken(queued: DataFrame, share: float) -> Column:
    """The (time, turn, doc_id) of the last copy that fits the budget, as a literal."""
    copies = queued.select("size", "turn", "doc_id", F.explode("times").alias("time"))
    moment = F.floor(F.least(F.col("time"), F.lit(64.0)) * SLICES)
    copies = copies.withColumn("moment", moment)
    budget = share * (queued.agg(F.sum("size")).first()[0] or 0)
    moments = copies.groupBy("moment").agg(F.sum("size").alias("words"))
    until = moments.select("moment", "words", F.sum("words").over(Window.orderBy("moment")).alias("until"))
    # The moment at which the budget runs out; only its copies need an exact order.
    border = until.filter(F.col("until") > budget).orderBy("moment").first()
    if border is None:
        return F.struct(F.lit(1e299), F.lit(0).cast("long"), F.lit(0).cast("long"))
    order = Window.partitionBy("moment").orderBy("time", "turn", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    fits = (copies.filter(F.col("moment") == border["moment"]).withColumn("sum", F.sum("size").over(order))
            .filter(F.col("sum") <= budget - (border["until"] - border["words"]))
            .agg(F.max(F.struct("time", "turn", "doc_id")).alias("last")).first()["last"])
    if fits is None:  # the first copy of that moment doesn't fit: all earlier moments are taken
        return F.struct(F.lit(border["moment"] / SLICES), F.lit(-2**63), F.lit(None).cast("long"))
    return F.struct(F.lit(fits["time"]), F.lit(fits["turn"]).cast("long"), F.lit(fits["doc_id"]).cast("long"))


def mixed(documents: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: the documents' rows, repeated as often as they are taken, in virtual time order."""
    finish = free_name(documents, "finish")
    plan = (mix_plan(documents, seed).filter("copies > 0").groupBy("doc_id").agg(F.max("finish").alias(finish))
            .withColumnRenamed("doc_id", "mix_doc_id"))
    rows = documents.join(plan, documents["doc_id"].eqNullSafe(plan["mix_doc_id"]))
    return (rows.select(*(documents[c] for c in documents.columns), F.explode(finish).alias(finish))
            .repartitionByRange(F.col(finish), F.xxhash64("doc_id")).sortWithinPartitions(finish).select(*documents.columns))
