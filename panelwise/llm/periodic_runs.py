"""Runs of words that repeat with a period, such as looping model output or pasted rows.

A run is a stretch of consecutive words with smallest period q (words q apart
are equal) that no neighbouring word extends, at least ``LEAST_WORDS`` long and
at least ``LEAST_PERIODS`` times q.  Every word of a run therefore occurs at
least ``LEAST_PERIODS`` times in it.  So words that occur less often within a
segment split it, again and again until no segment changes.  Only the segments
left, usually none, are scanned for lags at which they agree with themselves.

Each text is worked on by itself: nothing is shuffled.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEAST_WORDS = 6
LEAST_PERIODS = 4
_BASE = np.uint64(0x9E3779B97F4A7C15)


def surviving_segments(words: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of the stretches in which every word occurs often enough to be part of a run.

    ``words`` holds a small number for each word, the same for equal words.
    """
    waiting, stable = [(0, len(words))], []
    while waiting:
        start, end = waiting.pop()
        if end - start < LEAST_WORDS:
            continue
        _, kind, count = np.unique(words[start:end], return_inverse=True, return_counts=True)
        rare = np.flatnonzero(count[kind] < LEAST_PERIODS)
        if not len(rare):
            stable.append((start, end))
            continue
        cuts = np.concatenate([[-1], rare, [end - start]])
        wide = np.flatnonzero(np.diff(cuts) > LEAST_WORDS)
        waiting += [(start + int(cuts[k]) + 1, start + int(cuts[k + 1])) for k in wide]
    return sorted(stable)


def _agreement(words: np.ndarray, lag: int, at: int) -> tuple[int, int]:
    """(start, end) of the longest stretch around ``at`` in which words ``lag`` apart are equal."""

    def reach(left: np.ndarray, right: np.ndarray) -> int:
        done, step = 0, 64
        while done < len(left):
            differs = np.flatnonzero(left[done:done + step] != right[done:done + step])
            if len(differs):
                return done + int(differs[0])
            done, step = done + step, 2 * step
        return len(left)

    after = reach(words[at:len(words) - lag], words[at + lag:])
    before = reach(words[:at][::-1], words[lag:at + lag][::-1])
    return at - before, at + after + lag


def lag_scan(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in a segment.

    A run of four periods covers three whole blocks of a grid as wide as its
    period, wherever it starts.  So for each lag it is enough to compare
    neighbouring blocks by their hashes: the work for all lags together is
    little more than proportional to the length of the segment.
    """
    size, runs = len(words), []
    with np.errstate(over="ignore"):
        power = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size, _BASE)]))
        codes = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD1342543DE82EF95)
        codes ^= codes >> np.uint64(29)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * power[:size], dtype=np.uint64)])
        covered = np.zeros(size + 1, np.int64)  # how far a run found so far reaches from each word on
        for lag in range(1, size // LEAST_PERIODS + 1):
            grid = sums[::lag]
            blocks = grid[1:] - grid[:-1]
            same = blocks[:-1] * power[lag] == blocks[1:]
            hits = np.flatnonzero(same[:-1] & same[1:]) * lag
            # Blocks inside a run of a smaller period repeat with that period too.
            hits, done = hits[covered[hits] < hits + 3 * lag], 0
            for at in hits.tolist():
                if at < done:
                    continue
                start, end = _agreement(words, lag, at)
                if end - start >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                    runs.append((start, end - start, lag))
                    np.maximum(covered[start:end], end, out=covered[start:end])
                    done = end - 3 * lag + 1
    return runs


def periodic_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in a list of words, in order of start and period."""
    names: dict[bytes, int] = {}
    numbers = np.array([names.setdefault(w, len(names)) for w in words], np.int64)
    return sorted((start + at, length, period) for start, end in surviving_segments(numbers)
                  for at, length, period in lag_scan(numbers[start:end]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats after its first period."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [w for w, k in zip(words, keep.tolist()) if k] if runs else words


_FIELDS = [("n_runs", T.LongType(), pa.int64()), ("start", T.LongType(), pa.int64()), ("length", T.LongType(), pa.int64()),
           ("period", T.LongType(), pa.int64()), ("exponent_milli", T.LongType(), pa.int64()),
           ("runs", T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])),
            pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))),
           ("runs_sha256", T.StringType(), pa.string()), ("collapsed", T.StringType(), pa.string()), ("collapsed_sha256", T.StringType(), pa.string())]


@F.arrow_udf(T.StructType([T.StructField(name, kind) for name, kind, _ in _FIELDS]))
def _describe(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts:
        words = (text.as_py() or "").encode().split()
        runs = periodic_runs(words)
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
        listed = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        short = b" ".join(collapse(words, runs))
        rows.append((len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
                     [dict(zip(("start", "length", "period"), r)) for r in runs], hashlib.sha256(listed.encode()).hexdigest(),
                     short.decode() if runs else None, hashlib.sha256(short).hexdigest()))
    columns = list(zip(*rows)) or [()] * len(_FIELDS)
    return pa.StructArray.from_arrays([pa.array(c, kind) for c, (_, _, kind) in zip(columns, _FIELDS)], [name for name, _, _ in _FIELDS])


def find_runs(documents: DataFrame) -> DataFrame:
    """Per row of (doc_id, text): its runs, the strongest one and the text without their repetitions.

    ``start``, ``length`` and ``period`` (in words, numbered from 0) and
    ``exponent_milli``, 1000 times length by period, describe the run with the
    most periods; of equal ones the first, then the one with the smallest
    period.  They are null without a run.  ``runs`` lists all runs; ``runs_sha256``
    is the hash of its lines ``start,length,period``.  ``collapsed`` is the text
    with each run cut to its first period and words joined by one space, null
    where there is no run; ``collapsed_sha256`` is never null.  A null text
    counts as empty; repeated rows and null ids each keep their row.
    """
    return documents.select("doc_id", _describe("text").alias("found")).select("doc_id", "found.*")
