"""Packing tokenised documents into sequences of a fixed length.

Documents longer than a sequence are cut into full pieces and a rest; nothing
else is cut.  Packing is best-fit in rounds over a tree of groups: every group
packs its own pieces, longest first, each into the fullest sequence that still
has room.  Sequences that are nearly full are done.  The others move up as
single items, and several groups' leftovers are packed again together, until
one group holds the last few.  No task ever sees all pieces.
"""

from __future__ import annotations

import os
import string
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwise.llm.tables import written
from panelwise.llm.tokens import byte_letters

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
#: A sequence with at most this many free places is done.
NEARLY_FULL = 16
#: Pieces that one task packs, and groups that join their leftovers.
GROUP_PIECES = 100_000
FAN_IN = 8
#: Words whose ids a worker remembers; frequent words come early.
REMEMBERED = 250_000
#: New words encoded at once; each needs far more memory than its ids.
ENCODED_AT_ONCE = 20_000


class WordEncoder:
    """Ids of white-space separated words, as little-endian 32-bit bytes.

    For vocabularies whose splitter drops white space, the ids of a text are
    those of its words in a row.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        normalise = self.tokenizer.normalizer.normalize_str
        self.apart = frozenset(c for c in map(chr, range(0x80, 0x323B0)) if c.isalpha() and not normalise(c).isalpha())
        self.known: dict[str, bytes] = {}
        # Words of small Latin letters pass the normaliser and the splitter unchanged, so merging their bytes is all there is to do.
        self.merge, self.letters = self.tokenizer.model.tokenize, {byte: letter for letter, byte in byte_letters().items()}

    def _learn(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids of new words and their parts.  Most are known but for a capital or signs at the end."""
        roots = {w: _root(w, self.apart) for w in words}
        unknown, new = [], {}
        for root in {r for root in roots.values() for r in root}.difference(self.known):
            if root.isalpha() and root.islower() and max(root) < "\u0250":
                letters = root if root.isascii() else root.encode().decode("latin-1").translate(self.letters)
                new[root] = pack_ids([token.id for token in self.merge(letters)])
            else:
                unknown.append(root)
        for k in range(0, len(unknown), ENCODED_AT_ONCE):
            part = unknown[k:k + ENCODED_AT_ONCE]
            new.update((root, pack_ids(e.ids)) for root, e in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)))
        return new | {w: b"".join([new[r] if r in new else self.known[r] for r in root]) for w, root in roots.items()}

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        for text in texts:
            words = text.replace("\n", " ").split(" ")
            full = len(self.known) >= REMEMBERED
            new = set(words).difference(self.known)
            if new:
                new = self._learn(new)
                self.known.update(new)
            yield b"".join(map(self.known.__getitem__, words))
            if full:
                for word in new:
                    del self.known[word]


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _root(word: str, apart: frozenset[str]) -> tuple[str, ...]:
    """Parts that the splitter encodes one by one: a word in lower case and the signs after it.

    Words with letters that the vocabulary takes ``apart`` into a letter and
    a mark are one part, as they are.
    """
    body = word.rstrip(string.punctuation)
    if not body.isalpha() or not apart.isdisjoint(body):
        return (word,)
    # A capital sigma has two small forms, and the vocabulary's choice isn't Python's.
    lower = body.lower() if "\u03a3" not in body else body
    return (lower, word[len(body):]) if len(body) < len(word) else (lower,)


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def token_pieces(text: Column | str, vocabulary: str, length: int = SEQUENCE_TOKENS) -> Column:
    """An array of (piece, start, length, ids_crc32) for each text's ids and the end-of-document id.

    Null counts as empty: one piece with the end-of-document id.
    """
    end = END_OF_DOCUMENT.to_bytes(4, "little")
    fields = [("piece", T.IntegerType()), ("start", T.LongType()), ("length", T.LongType()), ("ids_crc32", T.LongType())]

    @F.arrow_udf(T.ArrayType(T.StructType([T.StructField(*f) for f in fields])))
    def pieces(texts: pa.Array) -> pa.Array:
        ends, rows = [0], []
        for ids in encoder(vocabulary).encode(x.as_py() or "" for x in texts):
            ids = memoryview(ids + end)
            for k in range(0, len(ids), 4 * length):
                part = ids[k:k + 4 * length]
                rows.append((k // (4 * length), k // 4, len(part) // 4, zlib.crc32(part)))
            ends.append(len(rows))
        columns = list(zip(*rows)) or [()] * 4
        kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], [f[0] for f in fields]))

    return pieces(text)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each item; ``lengths`` fall, and each goes to the fullest bin with room."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0  # bit r of rooms: some open bin has r free places
    for k, n in enumerate(lengths.tolist()):
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, opened
            opened += 1
        bins[k], offsets[k] = at, capacity - room
        if room > n:
            by_room[room - n].append(at)
            rooms |= 1 << (room - n)
    return bins, offsets


def _pack_groups(items: DataFrame, groups: int, round_: int, capacity: int) -> DataFrame:
    """Best-fit within groups: (item, bin, shift) for each (item, length, group)."""

    def pack(group: pa.Table) -> pa.Table:
        item, length = (group.column(c).to_numpy() for c in ("item", "length"))
        order = np.lexsort((item, -length))
        bins, offsets = best_fit(length[order], capacity)
        first = (round_ << 56) + (int(group.column("group")[0].as_py()) << 28)
        return pa.table({"item": item[order], "bin": bins + first, "shift": offsets})

    return items.groupBy("group").applyInArrow(pack, "item long, bin long, shift long")


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset``; other columns stay.

    ``pieces`` needs ``length``, from 1 to ``capacity``.  Equal input rows are
    packed one by one.  The result is written once, so sequence ids are stable.
    """
    rows = written(pieces.withColumn("item", F.monotonically_increasing_id()), "pieces")
    count = rows.count()
    groups = max(1, count // GROUP_PIECES)
    spread = lambda n: F.pmod(F.xxhash64("item"), F.lit(n))
    # Full pieces are sequences already.
    items = rows.filter(F.col("length") < capacity).select("item", "length", spread(groups).alias("group"))
    places, round_ = None, 1
    while True:
        found = written(_pack_groups(items, groups, round_, capacity), f"packed-{round_}")
        if places is None:
            places = found
        else:
            moved = found.select(F.col("item").alias("bin"), F.col("bin").alias("into"), F.col("shift").alias("by"))
            places = (places.join(moved, "bin", "left")
                      .select("item", F.coalesce("into", "bin").alias("bin"), (F.col("shift") + F.coalesce("by", F.lit(0))).alias("shift")))
        if groups == 1:
            break
        groups, round_ = -(-groups // FAN_IN), round_ + 1
        fills = items.join(found, "item").groupBy("bin").agg(F.sum("length").alias("length"))
        items = written(fills.filter(F.col("length") < capacity - NEARLY_FULL)
                        .select(F.col("bin").alias("item"), "length").withColumn("group", spread(groups)), f"underfull-{round_}")
    return (rows.join(places, "item", "left")
            .select(*pieces.columns, F.coalesce("bin", "item").alias("sequence_id"), F.coalesce("shift", F.lit(0)).cast("long").alias("offset")))


def pack_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Pieces of every (doc_id, text) row with their place in the packed sequences."""
    pieces = documents.select("doc_id", F.explode(token_pieces("text", vocabulary)).alias("p")).select("doc_id", "p.*")
    return pack(pieces)
