"""Exact top-k inner products by sorted lists without random access.

Vectors are stored in blocks.  A block keeps its components in lists sorted by
magnitude and a search reads these lists from the top, all down to the same
magnitude.  What a vector has shown so far and the last magnitude read bound
its score from below and above.  Reading stops once few vectors can still reach
the k-th best lower bound; only their scores are then resolved exactly.

Queries come in blocks too and every pair of blocks is one unit of work, so
neither queries nor vectors are ever sent whole to a task.  Both sides are
shuffled: the copies of the query blocks grow with the number of vectors, too
much for a broadcast.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwise.llm.tables import written

SCALE = 1024
BLOCK_VECTORS = 4096
#: Every vector is shuffled once for each block of queries, so these blocks are large; a search takes a part of one at a time.
BLOCK_QUERIES = 8192
SEARCHED_TOGETHER = 512
#: Shares of a block's components after which the bounds are looked at.
READS = (0.5, 0.75, 0.875, 0.95)


def search_block(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query, vector, score) of the k best vectors of each query; equal scores go by smaller id.

    ``own`` has the place of each query's own vector in the block, or -1.
    """
    k_own = k + 1  # the query's own vector may be among the best
    lists = np.argsort(-np.abs(vectors), axis=None, kind="stable")
    exact, weight = queries.astype(float), np.abs(queries).astype(float)
    score, unread = np.zeros((len(queries), len(vectors))), np.ones(vectors.shape)
    hidden = np.repeat(weight.sum(1, keepdims=True), len(vectors), 1)
    active, read, found = np.arange(len(queries)), 0, []
    for share in (*READS, 1.0):
        if not len(active):
            break
        upto = int(share * len(lists))
        part = np.zeros(vectors.shape)
        part.flat[lists[read:upto]] = vectors.flat[lists[read:upto]]
        unread.flat[lists[read:upto]] = 0
        read = upto
        score = score + exact[active] @ part.T
        hidden = weight[active] @ unread.T
        frontier = float(abs(vectors.flat[lists[read]])) if read < len(lists) else 0.0
        slack = frontier * hidden + 1e-9 * np.abs(score)
        low = score - slack
        floor = np.partition(low, -k_own, axis=1)[:, -k_own] if len(vectors) > k_own else np.full(len(active), -np.inf)
        possible = score + slack >= floor[:, None]
        done = (possible.sum(1) <= 8 * k_own) | (read == len(lists))
        at, vector = np.nonzero(possible[done])
        found.append((active[done][at], vector))
        active, score = active[~done], score[~done]
    query, vector = (np.concatenate(x) for x in zip(*found))
    other = own[query] != vector
    query, vector = query[other], vector[other]
    scores = np.einsum("ij,ij->i", queries[query], vectors[vector])
    order = np.lexsort((ids[vector], -scores, query))
    query, vector, scores = query[order], vector[order], scores[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query[place < k], vector[place < k], scores[place < k]


def _matrix(values: pa.Array, width: int) -> np.ndarray:
    """Rows of numbers; shorter vectors end in zeros."""
    flat, sizes = values.flatten().to_numpy(zero_copy_only=False), np.diff(values.offsets.to_numpy())
    out = np.zeros((len(sizes), width), np.int64)
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return out


def _blocks(rows: DataFrame, size: int, prefix: str) -> tuple[DataFrame, int]:
    count = max(1, -(-rows.count() // size))
    block = F.pmod(F.xxhash64("row"), F.lit(count)).cast("int")
    names = {"row": f"{prefix}_rows", "vec_id": f"{prefix}_ids", "values": f"{prefix}_values"}
    return rows.groupBy(block.alias(f"{prefix}_block")).agg(*(F.collect_list(c).alias(n) for c, n in names.items())), count


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best other rows for each query row.

    ``vectors`` has ``vec_id`` and ``embedding``; components count as
    floor(1024 * x).  Rows with a null vector, a null vec_id or a component that
    is null or not finite take no part.  Of vectors of different length the
    shorter one counts as ending in zeros.  Rows that repeat a vec_id are rows
    of their own, as queries and as results.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    rows = written(vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).filter(whole)
                   .select("vec_id", scaled.alias("values"), is_query.alias("is_query"), F.monotonically_increasing_id().alias("row")), "vectors")
    queries, query_blocks = _blocks(rows.filter("is_query"), BLOCK_QUERIES, "query")
    stored, vector_blocks = _blocks(rows, BLOCK_VECTORS, "vector")

    def search(batches):
        for batch in batches:
            for at in range(batch.num_rows):
                ids, numbers, values = ({side: batch.column(f"{side}_{c}")[at].values for side in ("query", "vector")} for c in ("ids", "rows", "values"))
                width = max(int(np.diff(v.offsets.to_numpy()).max(initial=1)) for v in values.values())
                query_rows, vector_rows = numbers["query"].to_numpy(), numbers["vector"].to_numpy()
                order = np.argsort(vector_rows)
                place = order[np.minimum(np.searchsorted(vector_rows, query_rows, sorter=order), len(order) - 1)]
                own = np.where(vector_rows[place] == query_rows, place, -1)
                vector_ids = ids["vector"].to_numpy()
                sought, matrix = _matrix(values["query"], width), _matrix(values["vector"], width)
                for first in range(0, len(query_rows), SEARCHED_TOGETHER):
                    some = slice(first, first + SEARCHED_TOGETHER)
                    query, vector, score = search_block(sought[some], matrix, own[some], vector_ids, k)
                    yield pa.record_batch([pa.array(query_rows[some][query]), pa.array(ids["query"].to_numpy()[some][query]), pa.array(vector_ids[vector]),
                                           pa.array(score)], ["query_row", "query_id", "vec_id", "score"])

    pairs = (stored.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
             .join(queries.withColumn("vector_block", F.explode(F.sequence(F.lit(0), F.lit(vector_blocks - 1)))).hint("merge"), ["query_block", "vector_block"]))
    best = pairs.mapInArrow(search, "query_row long, query_id long, vec_id long, score long")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
