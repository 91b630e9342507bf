"""Secrets in texts: broad patterns find candidates, a random forest removes false ones.

Candidates are values after = or : and long runs of letters, digits and signs.
The forest looks at a candidate's length, how often neighbouring characters
change their kind, how much of it is known words, whether it is a path, and at
the words before it.
"""

from __future__ import annotations

import random
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwise.llm.forest import RandomForest
from panelwise.llm.sample_findings import sample_address, sample_finding

#: Labelled findings that the forest is trained on.
TRAINING_FINDINGS = 6000
MIN_SCORE = 0.5
REPLACEMENT = "[secret removed]"

_VALUE = re.compile(r"""(?<=[=:])\s{0,4}["'`]?([^\s"'`<>,;]{8,})""")
_RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
#: Parts of a candidate: what stands before the host of an address, whole parameters, and what follows a sign between parts.
_PARTS = (re.compile(r"//(?:[^\s/:@]*:)?([^\s/]{8,})@"), re.compile(r"[?&#][\w.%-]+=([^&#]{8,})"), re.compile(r"(?<=[=:&])([^=:&@#?]{8,}={0,2})"))
#: The name of a parameter, or the user before a password, at the end of what stands before a part.
_PARAMETER = re.compile(r"[?&#]([\w.%-]+=)$")
_USER = re.compile(r"//[^\s/:@]*:$")
_NEAR = 40
_SECRET_WORDS = re.compile(r"token|secret|passw|pwd|api.?key|access.?key|private.?key|auth|credential|bearer", re.I)
_HARMLESS_WORDS = re.compile(r"commit|checksum|sha\d|md5|digest|etag|uuid|guid|revision|version|build|href|src|url|file|image|integrity|\bid\b|color|title|name", re.I)
_KNOWN_WORDS = re.compile(r"example|sample|change|your|here|place|holder|token|secret|pass|word|test|none|null|undefined|default|string|required|value|"
                          r"the|and|ing|tion|ment|http|www|html|user|data|file|name", re.I)
_KNOWN_FORMS = re.compile(r"AKIA[0-9A-Z]{16}$|gh[pousr]_\w{30}|xox[abprs]-|sk_live_|eyJ[\w-]+\.eyJ")


def candidates(text: str) -> list[tuple[int, int]]:
    """Places that may hold a secret, in order and apart from each other."""
    found = [m.span(1) for m in _VALUE.finditer(text)]
    found += [m.span() for m in _RUN.finditer(text) if not m[0].isalpha()]
    out: list[tuple[int, int]] = []
    for start, end in sorted(found, key=lambda s: (s[0], -s[1])):
        if not out or start >= out[-1][1]:
            out.append((start, end))
    return out


def parts(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """Places inside a candidate that may hold a secret of their own, as in addresses; they can overlap."""
    found = {m.span(1) for pattern in _PARTS for m in pattern.finditer(text, start, end)}
    return sorted(found - {(start, end)}, key=lambda s: (s[0], -s[1]))


def features(text: str, start: int, end: int) -> list[float]:
    value, before = text[start:end], text[max(0, start - _NEAR):start]
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s" for c in value]
    size = len(value)
    share = lambda kind: kinds.count(kind) / size
    changes = sum(a != b for a, b in zip(kinds, kinds[1:])) / size
    known = sum(len(m[0]) for m in _KNOWN_WORDS.finditer(value)) / size
    nearest = before.rsplit(maxsplit=3)[-3:]
    key = " ".join(nearest)
    if parameter := _PARAMETER.search(before):
        key = parameter[1]
    elif text[end:end + 1] == "@" and _USER.search(before):
        key = "password:"
    return [size, changes, share("d"), share("u"), share("l"), share("s"), len(set(value)) / size, known, value.count("/"), value.count("-"),
            bool(re.search(r"\.\w{2,4}$", value)), set(value.lower()) <= set("0123456789abcdef"), bool(_SECRET_WORDS.search(key)),
            bool(_HARMLESS_WORDS.search(key)), before.rstrip(" \"'`")[-1:] in ("=", ":"), bool(_KNOWN_FORMS.match(value))]


@lru_cache(maxsize=1)
def trained_filter(findings: int = TRAINING_FINDINGS, seed: int = 11) -> RandomForest:
    """The forest, fitted to made-up labelled findings; the same seed gives the same forest."""
    rng = random.Random(seed)
    sample = [sample_finding(rng) for _ in range(findings)] + [sample_address(rng) for _ in range(findings // 4)]
    return RandomForest().fit(np.array([features(*s[:3]) for s in sample], float), np.array([s[3] for s in sample]))


def secret_spans(texts: list[str], forest: RandomForest) -> list[list[tuple[int, int, float]]]:
    """(start, end, score) of the secrets in each text."""
    out: list[list] = [[] for _ in texts]
    places = [(k, *span) for k, text in enumerate(texts) for span in candidates(text)]
    while places:
        scores = forest.scores(np.array([features(texts[k], start, end) for k, start, end in places], float))
        inside = []
        for (k, start, end), score in zip(places, scores.tolist()):
            if score >= MIN_SCORE:
                out[k].append((start, end, score))
            else:
                inside += [(k, *span) for span in parts(texts[k], start, end)]
        places = inside
    for k, found in enumerate(out):
        apart: list = []
        for span in sorted(found, key=lambda s: (s[0], -s[1])):
            if not apart or span[0] >= apart[-1][1]:
                apart.append(span)
            elif span[1] > apart[-1][1]:
                apart[-1] = (apart[-1][0], span[1], max(apart[-1][2], span[2]))
        out[k] = apart
    return out


_FINDING = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("score", T.DoubleType())])


def findings(text: Column | str) -> Column:
    """The secrets of each whole text as an array of (start, end, score) in characters; empty for null."""
    forest = trained_filter()

    @F.arrow_udf(T.ArrayType(_FINDING))
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
        rows: list = []
        for k in range(0, len(texts), 500):
            rows += secret_spans([t or "" for t in texts.slice(k, 500).to_pylist()], forest)
        return pa.array([[{"start": a, "end": b, "score": s} for a, b, s in row] for row in rows], kind)

    return spans(text)


def redacted(text: Column | str) -> Column:
    """Each text with a fixed note in place of every secret; null stays null."""
    forest = trained_filter()

    @F.arrow_udf(T.StringType())
    def clean(texts: pa.Array) -> pa.Array:
        out: list[str | None] = []
        for k in range(0, len(texts), 500):
            part = texts.slice(k, 500).to_pylist()
            for text, spans in zip(part, secret_spans([t or "" for t in part], forest)):
                for start, end, _ in reversed(spans):
                    text = text[:start] + REPLACEMENT + text[end:]
                out.append(text)
        return pa.array(out, pa.string())

    return clean(text)


def scan(documents: DataFrame) -> DataFrame:
    """(doc_id, n_secrets, findings) for every row of (doc_id, text)."""
    found = documents.select("doc_id", findings("text").alias("findings"))
    return found.select("doc_id", F.size("findings").cast("long").alias("n_secrets"), "findings")


def redact(documents: DataFrame) -> DataFrame:
    """All documents with their secrets replaced; an ``n_chars`` column follows the new text."""
    columns = {"text": redacted("text")}
    out = documents.withColumns(columns)
    return out.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)) if "n_chars" in documents.columns else out
