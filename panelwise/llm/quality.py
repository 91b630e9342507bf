"""Quality rules for documents, with limits that depend on the host.

Rules look at one document: too few words, repeated three-word passages, too
many symbols, repeated lines.  Documents of one host (the ``source`` column)
share templates and authors, so a host whose documents often break the symbol
and line rules deserves stricter limits.  The share of failing documents of a
host is shrunk towards the mean of all hosts with a beta prior fitted to the
hosts themselves, so that a host with three documents isn't judged by three
documents.  A host is bad if that share lies far above what the prior expects
of a host; where hosts hardly differ, none is.  Clean documents of a bad host stay.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwise.llm.spans import CACHED_BYTES, SpanHasher, mix, owners, text_slices, word_spans
from panelwise.llm.tables import free_name, written

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Symbols for 100 words, and repeated lines for 100 words' lines, that a document may have: at an ordinary host, at a bad host.
SYMBOL_LIMITS = (10, 5)
LINE_LIMITS = (50, 30)
#: Repeated lines below this count never fail a document.
MIN_REPEATED_LINES = 5
#: A host is bad if its shrunk share of failing documents is this many standard deviations of the prior above its mean.
BAD_HOST_DEVIATIONS = 2

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_FIELDS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def _doubles(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key occurs more than once, and whether it repeats an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    shared, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    shared[order[1:]] = same
    shared[order[:-1]] |= same
    return shared, later


def _measure_slice(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    texts = len(offsets) - 1
    count = lambda owner: np.bincount(owner, minlength=texts)
    starts, ends = word_spans(data, offsets)
    if not len(starts):
        return [np.zeros(texts, np.int64)] * 2 + [_sums(_SYMBOL[data], offsets)] + [np.zeros(texts, np.int64)] * 3
    text, span = owners(offsets, starts), SpanHasher(data)
    own = mix(np.arange(1, texts + 1, dtype=np.uint64))

    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = np.bincount(text, points[ends] - points[starts], texts).astype(np.int64)

    repeated = np.zeros(len(text), bool)
    if len(text) > 2:
        words = span(starts, ends)
        three = mix(mix(words[:-2] + own[text[:-2]]) * np.uint64(3) + words[1:-1] * np.uint64(5)) + words[2:]
        within = np.flatnonzero(text[:-2] == text[2:])
        twice = within[_doubles(mix(three[within]))[0]]
        for k in range(3):
            repeated[twice + k] = True

    breaks = np.flatnonzero(data == 0x0A)
    filled = np.flatnonzero(np.diff(offsets))
    line_starts = np.sort(np.concatenate([offsets[filled], breaks + 1]))
    line_ends = np.sort(np.concatenate([offsets[filled + 1], breaks]))
    line_has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[line_has_word], line_ends[line_has_word]
    line_text = owners(offsets, line_starts)
    again = _doubles(mix(span(line_starts, line_ends) + own[line_text]))[1]
    return [count(text), chars, _sums(_SYMBOL[data], offsets), count(line_text), count(line_text[again]), count(text[repeated])]


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


@F.arrow_udf(T.StructType([T.StructField(f, T.LongType()) for f in _FIELDS]))
def text_measures(texts: pa.Array) -> pa.Array:
    """Counts of words, symbols, lines and repetitions of each whole text; null counts as empty."""
    parts = [_measure_slice(data, offsets) for _, data, offsets in text_slices(texts, CACHED_BYTES)]
    columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0)] * len(_FIELDS)
    return pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in columns], _FIELDS)


def base_failed(m: Column) -> Column:
    """Too short, or mostly made of passages that it repeats."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def _breaks_limits(m: Column, at: int) -> Column:
    lines = (m["n_dup_lines"] >= MIN_REPEATED_LINES) & (100 * m["n_dup_lines"] > LINE_LIMITS[at] * m["n_lines"])
    return (100 * m["n_symbols"] > SYMBOL_LIMITS[at] * m["n_words"]) | lines


def host_rates(documents: DataFrame) -> DataFrame:
    """Per host: documents, failing ones, the shrunk share that fails and the verdict.

    The prior's mean and weight come from the hosts' own shares by the method
    of moments.  A null host is a host of its own.
    """
    m = F.col("m")
    rates = written(documents.select("source", text_measures("text").alias("m"))
                    .groupBy("source").agg(F.count(F.lit(1)).alias("documents"),
                                           F.count_if(_breaks_limits(m, 0) | base_failed(m)).alias("failed")), "host-rates")
    share = F.col("failed") / F.col("documents")
    s = rates.agg(F.count(F.lit(1)).alias("hosts"), F.avg(share).alias("mean"), F.var_pop(share).alias("spread"),
                  F.avg(1 / F.col("documents")).alias("thinness")).first()
    mean = s["mean"] or 0.0
    chance = mean * (1 - mean)
    # Spread beyond what samples of the hosts' sizes would show anyway is true difference between hosts.
    true_spread = max((s["spread"] or 0.0) - chance * (s["thinness"] or 0.0), 1e-6)
    weight = min(max(chance / true_spread - 1, 1.0), 1000.0)
    shrunk = (F.col("failed") + mean * weight) / (F.col("documents") + weight)
    return rates.withColumn("shrunk_share", shrunk).withColumn("bad_host", F.col("shrunk_share") > mean + BAD_HOST_DEVIATIONS * (chance / (weight + 1)) ** 0.5)


def judge(documents: DataFrame, name: str = "quality") -> DataFrame:
    """All documents and columns, with a struct column ``name`` of measures, ``base_failed`` and ``kept``.

    ``documents`` needs ``source`` and ``text``.  A null or empty text has no
    words and fails.  Repeated rows are judged one by one and agree.
    """
    hosts = host_rates(documents).select(F.struct("source").alias("host_key"), "bad_host")
    raw, key, verdict = (free_name(documents, x) for x in ("measures", "host_key", "bad_host"))
    hosts = hosts.toDF(key, verdict)
    m = F.col(raw)
    kept = ~base_failed(m) & ~F.when(F.col(verdict), _breaks_limits(m, 1)).otherwise(_breaks_limits(m, 0))
    rows = documents.withColumn(raw, text_measures("text")).withColumn(key, F.struct("source"))
    return (rows.join(hosts, key, "left")
            .select(*documents.columns, F.struct(*(m[f].alias(f) for f in _FIELDS), base_failed(m).alias("base_failed"),
                                                 kept.alias("kept")).alias(name)))


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    name = free_name(documents, "quality")
    return judge(documents, name).filter(F.col(name)["kept"]).select(*documents.columns)
