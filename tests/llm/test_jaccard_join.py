"""The exact similarity join against a comparison of all pairs of small texts that the tests make up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelwise.llm import jaccard_join


def shingles(text: str | None) -> set:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def compared(texts: dict) -> dict:
    """(set size, smallest id reachable) per id, from all pairs."""
    sets, least = {k: shingles(t) for k, t in texts.items()}, {k: k for k in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and least[a] != least[b]:
                low, high = sorted((least[a], least[b]))
                least = {k: low if v == high else v for k, v in least.items()}
    return {k: (len(sets[k]), least[k]) for k in texts}


def invented(rng: random.Random, words: int) -> list[str]:
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(words)]


@pytest.fixture(scope="module")
def texts() -> dict:
    """Families of near copies, chains without similar ends, a template with different fillings, copies and short texts."""
    rng, texts = random.Random(5), []
    for _ in range(12):
        base = invented(rng, rng.randint(40, 160))
        for _ in range(8):
            near = list(base)
            for _ in range(rng.randint(0, len(base) // 30)):
                near[rng.randrange(len(near))] = "changed"
            texts += [" ".join(near)] * rng.choice((1, 1, 3))
    for _ in range(5):
        chain = invented(rng, 400)
        texts += [" ".join(chain[18 * k:18 * k + 200]) for k in range(9)]
    template = invented(rng, 150)
    for _ in range(15):
        own = invented(rng, 40)
        texts += [" ".join([*own, *template]), " ".join([*own[:28], *invented(rng, 12), *template])]
    texts += ["one two three", "ONE two\tthree", "one two", "", " \n", None, "É a", "é a", " ".join(invented(rng, 30_000))]
    rng.shuffle(texts)
    return dict(enumerate(texts))


def test_components_match_all_pairs(spark, monkeypatch, texts):
    monkeypatch.setattr(jaccard_join, "BLOCK", 4)
    frame = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, set_key int").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_components(frame).collect()}
    want = compared(texts)
    assert len({c for _, c in want.values()}) < len(texts) - 60
    assert found == want


def test_blocks_skip_no_similar_pair():
    """Every pair with a shared first shingle and enough left of both sets is found once."""
    rng = np.random.default_rng(3)
    size = np.sort(rng.integers(5, 60, 300))
    place = (rng.random(300) * size / 5).astype(int)
    order = np.lexsort((place, size))
    size, place, label = size[order], place[order], rng.integers(0, 40, 300)
    found = [(a, b) for one, two in jaccard_join.block_pairs(np.arange(300), size, place, label) for a, b in zip(one.tolist(), two.tolist())]
    left = size - place
    want = [(a, b) for a in range(300) for b in range(a + 1, 300) if label[a] != label[b] and 9 * min(left[a], left[b]) >= 4 * (size[a] + size[b])]
    assert sorted(found) == want


def test_near_copies_are_compared_with_the_closest_to_their_text(spark):
    """Among copies with 5 to 20 rarer shingles of their own, the one with none guides all others at first."""
    rows = [(shingle, copy, 146, 0 if copy == 7 else 5 + copy % 16, copy) for shingle in range(30) for copy in range(40)]
    lists = spark.createDataFrame(rows, "shingle long, set_key long, size int, place int, label long")
    found = {r.set_key: r.guide for r in jaccard_join._guides(lists, 0).collect()}
    assert found == {copy: 7 for copy in range(40) if copy != 7}


def test_odd_rows(spark):
    rows = [(None, "a b c d e f"), (7, "A b c d e f"), (7, "A b c d e f"), (7, "x y"), (9, "x y"), (None, "alone here"), (None, None)]
    found = jaccard_join.link_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(None, 2, 7), (7, 2, 7), (7, 2, 7), (7, 1, 7), (9, 1, 7), (None, 1, None), (None, 0, None)], key=str)


def test_empty_table(spark):
    assert jaccard_join.link_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_unwanted_texts_are_left_out_before_the_join(spark):
    """Hashes of either sign: all wanted ones pass the filter, and hardly any other."""
    rows = spark.range(20_000).select("id", F.xxhash64("id").alias("at_version"))
    marked = jaccard_join._perhaps_wanted(rows.filter("id % 10 = 0"))
    found = {r.id for r in rows.filter(marked("at_version")).collect()}
    assert set(range(0, 20_000, 10)) <= found and len(found) < 2_100
    assert not rows.filter(jaccard_join._perhaps_wanted(rows.filter("id < 0"))("at_version")).count()
