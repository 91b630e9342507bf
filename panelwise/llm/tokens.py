"""Token counts without encoding: a byte-pair vocabulary compiled to a counting transducer.

Byte-pair encoding has a property that makes it finite-state: cut after any of
its tokens, what stands before the cut is encoded as if nothing followed.  So
the number of tokens of a prefix follows from its last token and the count at
the place where that token starts, and only places that a later token can still
reach matter.  A state holds just these places; every transition on a byte says
how many tokens it adds (which can be none, or fewer than before).

States are compiled when a text first needs them and stay with the Python
worker.  White space after other characters always returns the transducer to
its start, so a chunk of a long text has a short state map: an open head, a
count, an open tail.  Maps of neighbouring chunks compose pairwise, level by
level, and the order of composing doesn't matter.
"""

from __future__ import annotations

import json
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Pieces that the vocabulary's byte-level splitter encodes one by one.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                       r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Between these two characters no piece ever continues.
RESET = regex.compile(r"(?<=\P{White_Space})(?=\p{White_Space})")
#: The same place, searched from the end of a text.
LAST_RESET = regex.compile(r"(?r)(?<=\P{White_Space})(?=\p{White_Space})")
CHUNK_CHARS = 1 << 16
#: Words whose counts a worker remembers; frequent words come early.
REMEMBERED = 400_000
#: Compiled states that a worker keeps before it compiles anew.
MOST_STATES = 200_000
NEVER = 1 << 60
#: Marks words that end in white space: what follows them has to be looked at together with them.
_OPEN = 1 << 40


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte, and back."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(moved)}


class CountingTransducer:
    """Counts the tokens of single pieces.

    A state is a dictionary from the next byte to (state, tokens added).  Under
    the key None it has what it stands for: the longest ending that can begin a
    token, and for each such ending its length, what threatens the border before
    it, and the count at that border less the count here.  A threat is a merge
    that would join the token before the border with a part after it.
    """

    def __init__(self, tokens: set[bytes], ranks: dict[tuple[bytes, bytes], int]):
        self.tokens, self.ranks = tokens, ranks
        self.heads = {t[:k] for t in tokens for k in range(len(t) + 1)}
        self.followers: dict[bytes, list[tuple[bytes, int]]] = {}
        for (left, right), rank in ranks.items():
            self.followers.setdefault(left, []).append((right, rank))
        self._edges: dict[bytes, tuple[dict, dict]] = {}
        self.restart()

    def restart(self) -> None:
        """Forget all compiled states."""
        key = (b"", ((0, (), 0),))
        self.start = {None: key}
        self.states = {key: self.start}

    def edges(self, token: bytes) -> tuple[dict[bytes, int], dict[bytes, int]]:
        """The first and the last parts of a token while its bytes are merged, each with the rank that ends it."""
        if token not in self._edges:
            parts, first, last = [token[k:k + 1] for k in range(len(token))], {}, {}
            while len(parts) > 1:
                rank, at = min((self.ranks.get(pair, NEVER), k) for k, pair in enumerate(zip(parts, parts[1:])))
                if rank == NEVER:
                    raise ValueError(f"no merges lead to the token {token!r}")
                if at == 0:
                    first[parts[0]] = rank
                if at == len(parts) - 2:
                    last[parts[-1]] = rank
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self._edges[token] = (first | {token: NEVER}, last | {token: NEVER})
        return self._edges[token]

    def threats(self, token: bytes, byte: int) -> tuple[tuple[bytes, int], ...]:
        """Merges of the end of a token with parts that begin with a byte, while that end exists."""
        return tuple((right, rank) for part, ends in self.edges(token)[1].items()
                     for right, rank in self.followers.get(part, ()) if right[0] == byte and rank < ends)

    def compile_step(self, state: dict, byte: int) -> tuple[dict, int]:
        ending, places = state[None]
        ending += bytes([byte])
        grown = []
        for length, threats, count in places:
            after = ending[len(ending) - length - 1:]
            if after in self.heads:
                if isinstance(threats, bytes):
                    threats = self.threats(threats, byte)
                grown.append((length + 1, tuple(t for t in threats if t[0].startswith(after) or after.startswith(t[0])), count))
        for length, threats, count in reversed(grown):
            last = ending[len(ending) - length:]
            if last in self.tokens:
                parts = self.edges(last)[0]
                if not any(rank <= parts.get(part, -1) for part, rank in threats):
                    break
        else:
            raise ValueError(f"no token ends in byte {byte}")
        added = count + 1
        key = (ending[len(ending) - grown[-1][0]:], ((0, last, 0), *((n, t, c - added) for n, t, c in grown)))
        state[byte] = found = (self.states.setdefault(key, {None: key}), added)
        return found

    def count(self, piece: bytes) -> int:
        if len(self.states) > MOST_STATES:
            self.restart()
        state, total = self.start, 0
        for byte in piece:
            state, added = state.get(byte) or self.compile_step(state, byte)
            total += added
        return total


class TokenCounter(dict):
    """Token counts of whole texts; as a dictionary, those of words with a space before them."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.special = [t["content"] for t in spec["added_tokens"]]
        added = set(self.special)
        self.transducer = CountingTransducer({raw(t) for t in spec["model"]["vocab"] if t not in added},
                                             {(raw(a), raw(b)): k for k, (a, b) in enumerate(merges)})
        self.at_special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")

    def closed(self, text: str) -> int:
        """Tokens of a text, piece by piece."""
        return sum(self.transducer.count(piece.encode()) for piece in PIECES.findall(text))

    def __missing__(self, word: str) -> int:
        if word.isalpha():
            found = self.transducer.count(f" {word}".encode())
        elif word[-1:] in (",", ".") and word[:-1].isalpha():
            return self[word[:-1]] + 1
        else:
            found = _OPEN if not word or word[-1].isspace() else self.closed(" " + word)
        if len(self) < REMEMBERED:
            self[word] = found
        return found

    def plain(self, text: str) -> int:
        """Tokens of a text without special tokens."""
        if len(text) > CHUNK_CHARS:
            return self.chunked(text)
        first, *words = text.split(" ")
        if first and first[-1].isspace():
            return self.closed(text)
        total = sum(map(self.__getitem__, words))
        return self.closed(text) if total >= _OPEN else total + self.closed(first)

    def state_map(self, chunk: str) -> tuple[str, int | None, str]:
        """(head, count, tail) of a chunk; without a reset inside, the head is the chunk and the count None."""
        first = RESET.search(chunk)
        if first is None:
            return chunk, None, ""
        last = LAST_RESET.search(chunk) or first
        if last.start() == first.start():
            return chunk[:first.start()], 0, chunk[first.start():]
        return chunk[:first.start()], self.plain(chunk[first.start():last.start()]), chunk[last.start():]

    def compose(self, a: tuple, b: tuple) -> tuple[str, int | None, str]:
        """The state map of two neighbouring chunks."""
        if a[1] is None:
            joined = self.state_map(a[0] + b[0])
            if b[1] is None or joined[1] is None:
                return (joined if b[1] is None else (joined[0], b[1], b[2]))
            return joined[0], joined[1] + self.closed(joined[2]) + b[1], b[2]
        if b[1] is None:
            middle = self.state_map(a[2] + b[0])
            return (a[0], a[1], middle[0]) if middle[1] is None else (a[0], a[1] + self.closed(middle[0]) + middle[1], middle[2])
        return a[0], a[1] + self.closed(a[2] + b[0]) + b[1], b[2]

    def chunked(self, text: str) -> int:
        size = CHUNK_CHARS // 2
        maps = [self.state_map(text[k:k + size]) for k in range(0, len(text), size)]
        while len(maps) > 1:
            maps = [self.compose(*maps[k:k + 2]) if k + 1 < len(maps) else maps[k] for k in range(0, len(maps), 2)]
        head, count, tail = maps[0]
        return self.closed(head) + (count or 0) + self.closed(tail)

    def count(self, text: str) -> int:
        if not any(s in text for s in self.special):
            return self.plain(text)
        return sum(map(self.plain, self.at_special.split(text))) + len(self.at_special.findall(text))


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def token_count(text: Column | str, vocabulary: str) -> Column:
    """Tokens of each text under a byte-level BPE vocabulary file; null counts as empty.

    The file must be readable under this path on every executor.  Strings of
    special tokens inside a text count as one token each.
    """

    @F.arrow_udf(T.LongType())
    def tokens(texts: pa.Array) -> pa.Array:
        count = counter(vocabulary).count
        return pa.array([count(x.as_py() or "") for x in texts], pa.int64())

    return tokens(text)


def count_tokens(documents: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """Per row of (doc_id, text): UTF-8 bytes, tokens and whether these exceed the limit."""
    return (documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                             token_count("text", vocabulary).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
