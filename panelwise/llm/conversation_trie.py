"""The tree of shared beginnings of conversations.

Conversations that start with the same turns share a path from the root, so
what they have in common needs to be trained on, or kept in a cache, only once.

Every turn becomes a 16-byte digest of its role and text, and a conversation the
row of its digests.  Conversations are sorted by it and dealt to shards that
each hold a range.  A shard numbers its digests in order (its dictionary) and
puts its conversations into a ternary search tree, the middle one first, so
that the tree stays balanced.  One walk over the tree lists the nodes in order
and, backwards, adds up members, leaves and savings.

Only nodes on the first or last path of a shard can be in several shards.  They
are few, and are merged by their digests: counts add up, and for each pair of
neighbouring shards what both counted along their shared path is taken off.
Equal conversations may fill many shards: the sort goes on by conversation id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwise.llm.tables import written

WORD = r"[^\x20\x09-\x0D]+"
DIGEST = 16
#: Turns that a shard holds, about 100 bytes of memory each.
SHARD_TURNS = 200_000
#: Member ids that are handed on in one piece where shards are merged.
LISTED_IDS = 50_000


class TernaryTree:
    """A ternary search tree over rows of numbers; each node stands for one beginning of a row."""

    def __init__(self) -> None:
        self.key, self.low, self.next, self.high, self.up = [-1], [0], [0], [0], [0]

    def insert(self, row: list[int]) -> int:
        """Add a row and return the node at its end; 0 is the root."""
        node = 0
        for key in row:
            above, side, at = node, self.next, self.next[node]
            holder = node
            while at and self.key[at] != key:
                side = self.low if key < self.key[at] else self.high
                holder, at = at, side[at]
            if not at:
                at = side[holder] = len(self.key)
                self.key.append(key)
                for column, value in ((self.low, 0), (self.next, 0), (self.high, 0), (self.up, above)):
                    column.append(value)
            node = at
        return node

    def walk(self) -> list[int]:
        """All nodes in order: each before those that continue it, siblings by their keys."""
        order, waiting = [0], [(self.next[0], False)]
        while waiting:
            node, left_done = waiting.pop()
            if not node:
                continue
            if left_done:
                order.append(node)
                waiting += [(self.high[node], False), (self.next[node], False)]
            else:
                waiting += [(node, True), (self.low[node], False)]
        return order


def middle_first(count: int) -> Iterator[int]:
    """0 to count - 1, the middle first, then the middles of both halves, and so on."""
    waiting = [(0, count)]
    while waiting:
        start, end = waiting.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            waiting += [(middle + 1, end), (start, middle)]


def prefix_digests(path: bytes) -> list[bytes]:
    """The digest of every beginning of a path, the empty one included."""
    state = hashlib.md5()
    out = [state.digest()]
    for k in range(0, len(path), DIGEST):
        state.update(path[k:k + DIGEST])
        out.append(state.digest())
    return out


_NODE = ("shard int, node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends_sha256 string, ends array<string>, "
         "first_path binary, last_path binary, last_words array<int>")
_COLUMNS = [f.split()[0] for f in _NODE.split(", ")]
_ARROW = pa.schema([(n, {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string(), "array<string>": pa.list_(pa.string()),
                         "array<int>": pa.list_(pa.int32())}[t]) for n, t in (f.split() for f in _NODE.split(", "))])


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of one shard's conversations (conv_id, path, words), which come in order of path and id."""
    shard = TaskContext.get().partitionId()
    ids, paths, words = [], [], []  # of distinct conversations: member ids, path, words of each turn
    for batch in batches:
        for conv_id, path, counts in zip(*(batch.column(k) for k in range(3))):
            path = path.as_py()
            if not paths or path != paths[-1]:
                ids.append([])
                paths.append(path)
                words.append(counts.values.to_numpy())
            ids[-1].append(conv_id.as_py())
    if not paths:
        return
    tree, size = TernaryTree(), len(paths)
    # The dictionary: digests in their order, so that numbers sort as paths do.
    _, numbers = np.unique(np.frombuffer(b"".join(paths), f"V{DIGEST}").view(">u8").reshape(-1, 2), axis=0, return_inverse=True)
    at = np.concatenate([[0], np.cumsum([len(p) // DIGEST for p in paths])])
    ends, cost = {}, {0: 0}
    for k in middle_first(size):
        known = len(tree.key)
        ends[node := tree.insert(numbers.reshape(-1)[at[k]:at[k + 1]].tolist())] = k
        for depth in range(len(words[k]), 0, -1):  # the new nodes are the last ones of this path
            if node < known:
                break
            cost[node], node = int(words[k][depth - 1]), tree.up[node]
    order, nodes = tree.walk(), len(tree.key)
    members, children, leaves, saved, depth = ([0] * nodes for _ in range(5))
    least = [2**63] * nodes
    for node in order[1:]:
        depth[node] = depth[tree.up[node]] + 1
    for node in reversed(order):
        if node in ends:
            members[node] += len(ids[ends[node]])
            least[node] = min(least[node], ids[ends[node]][0])
        leaves[node] += not children[node]
        saved[node] += (members[node] - 1) * cost[node]
        if node:
            up = tree.up[node]
            members[up], leaves[up], saved[up] = members[up] + members[node], leaves[up] + leaves[node], saved[up] + saved[node]
            children[up], least[up] = children[up] + 1, min(least[up], least[node])
    edge = {}
    for k in (0, size - 1):
        node = next(n for n, j in ends.items() if j == k)
        for name in reversed(prefix_digests(paths[k])):
            edge[node], node = name, tree.up[node]
    rows = []
    for node in order:
        own = ids[ends[node]] if node in ends else []
        pieces = [",".join(map(str, own[k:k + LISTED_IDS])) for k in range(0, len(own), LISTED_IDS)]
        whole, up = node not in edge, tree.up[node]
        rows.append((shard, edge.get(node), edge.get(up) if node else None, least[node], depth[node], least[up] if node else None,
                     members[node], children[node], leaves[node], saved[node],
                     hashlib.sha256(",".join(pieces).encode()).hexdigest() if whole else None, None if whole else pieces,
                     *((None, None, None) if node else (paths[0], paths[-1], words[-1]))))
        if len(rows) == 10_000:
            yield _batch(rows)
            rows = []
    yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(_COLUMNS)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What two neighbouring shards both counted, for each node that they share.

    With a node in both, its last text was held against one member too few,
    which also lowered the savings of all nodes above; its parent counted it
    twice; and a conversation that ended the first shard was taken for a leaf there.
    """
    for batch in batches:
        rows = []
        for last, words, first in zip(*(batch.column(k).to_pylist() for k in range(3))):
            shared = 0
            while shared < min(len(last), len(first)) and last[shared:shared + DIGEST] == first[shared:shared + DIGEST]:
                shared += DIGEST
            leaf, saved, depth = int(shared == len(last)), 0, shared // DIGEST
            for at, node in reversed(list(enumerate(prefix_digests(last[:shared])))):
                saved += words[at - 1] if at else 0
                rows.append((node, -int(at < depth), -leaf, saved))
        columns = list(zip(*rows)) or [()] * 4
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.binary(), *[pa.int64()] * 3))], ["node", "n_children", "n_leaves", "saved_tokens"])


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, ends_sha256) from (node, piece) in order: the pieces of a node, joined by commas, are hashed as they come."""
    node, state = None, None
    for batch in batches:
        done = []
        for name, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if name != node:
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = name, hashlib.sha256(piece.encode())
            else:
                state.update(b"," + piece.encode())
        yield pa.record_batch([pa.array([n for n, _ in done], pa.binary()), pa.array([h for _, h in done], pa.string())], ["node", "ends_sha256"])
    if node is not None:
        yield pa.record_batch([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends_sha256"])


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, words): each conversation's turn digests in one value, and the words of each turn."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat_ws(":", F.length(role).cast("string"), role, text).cast("binary"))
    rows = turns.filter("conv_id is not null").select("conv_id", F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words")).alias("t"))
    if conversations is not None:
        none = F.lit(None).cast(rows.schema["t"].dataType)
        rows = rows.unionByName(conversations.filter("conv_id is not null").select("conv_id", none.alias("t")))
    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
            .select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.words").alias("words")))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in (conv_id, turn, role, text).

    ``conv_id`` is the smallest conversation with this beginning of ``depth``
    turns, ``parent_conv_id`` that of the beginning one turn shorter; ``n_convs``
    counts its members, ``n_children`` the ways it goes on, ``n_leaves`` the
    beginnings below it (or itself) that never go on, and ``saved_tokens`` the
    words that need not be read again when shared turns are read once.
    ``ends_sha256`` is the hash of the ascending, comma-joined ids of the
    conversations that end here.

    ``conversations`` (conv_id) may name more conversations; those without turns
    belong to the root.  Turns are ordered by ``turn``, nulls first, equal
    numbers in a fixed order of their own; repeated rows are repeated turns.  A
    null role or text counts as empty.  Rows without a conv_id belong to no
    conversation and take no part.  No conversations, no rows.
    """
    spark = turns.sparkSession
    paths = written(turn_paths(turns, conversations), "conversation-paths")
    total = paths.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    shards = max(spark.sparkContext.defaultParallelism, -(-total // SHARD_TURNS))
    nodes = written(paths.repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id")
                    .select("conv_id", "path", "words").mapInArrow(_shard_nodes, _NODE), "tree-nodes")
    edges = nodes.filter("node is not null")
    # One row per shard, in the order of their ranges.
    order = Window.orderBy("shard")
    pairs = (nodes.filter("depth = 0").select("last_path", "last_words", F.lead("first_path").over(order).alias("then"))
             .filter("then is not null").mapInArrow(_counted_twice, "node binary, n_children long, n_leaves long, saved_tokens long"))
    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    merged = (edges.select("node", "parent", "conv_id", "depth", *sums)
              .unionByName(pairs, allowMissingColumns=True).groupBy("node")
              .agg(F.first("parent", ignorenulls=True).alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *(F.sum(c).alias(c) for c in sums)))
    listed = (edges.select("node", "shard", F.posexplode("ends").alias("k", "piece")).repartition("node")
              .sortWithinPartitions("node", "shard", "k").select("node", "piece").mapInArrow(_hash_lists, "node binary, ends_sha256 string"))
    merged = written(merged.join(listed, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256))), "merged-nodes")
    # A shard looks up its own edge nodes, so the many children of the root are never one group.
    above = edges.select("shard", F.col("node").alias("parent")).join(merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")), "parent")
    inner = (nodes.filter("node is null").join(above, ["shard", "parent"], "left")
             .withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id")))
    outer = merged.join(merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent", "left")
    columns = ("conv_id", "depth", "parent_conv_id", *sums, "ends_sha256")
    return inner.select(*columns).unionByName(outer.select(*columns))
