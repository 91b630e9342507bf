"""Periodic runs against a search over all lags, on small texts that the tests make up."""

from __future__ import annotations

import hashlib
import random

from panelwise.llm import periodic_runs


def all_runs(words: list) -> list[tuple[int, int, int]]:
    found = []
    for lag in range(1, len(words) // 4 + 1):
        at = 0
        while at + lag < len(words):
            end = at
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            run = words[at:end + lag]
            smaller = any(all(a == b for a, b in zip(run, run[p:])) for p in range(1, lag))
            if end > at and len(run) >= max(6, 4 * lag) and not smaller:
                found.append((at, len(run), lag))
            at = end + 1
    return sorted(found)


def test_runs_match_a_search_over_all_lags():
    rng, total = random.Random(1), 0
    for _ in range(3000):
        size, letters = rng.randint(0, 60), rng.choice((1, 2, 3, 5))
        words = [b"%d" % rng.randrange(letters) for _ in range(size)]
        if size and rng.random() < 0.6:
            start = rng.randrange(size)
            period = 1 + rng.randrange(max(1, (size - start) // 4))
            words = [words[start + (k - start) % period] if k >= start else w for k, w in enumerate(words)] + words[:rng.randint(0, 20)]
        want = all_runs(words)
        assert periodic_runs.periodic_runs(words) == want
        total += len(want)
    assert total > 1000


def test_very_long_texts_stay_cheap():
    words = [b"%d" % (k % 50_000) for k in range(300_000)]
    assert periodic_runs.periodic_runs(words) == [(0, 300_000, 50_000)]
    assert periodic_runs.periodic_runs([b"a"] * 300_000) == [(0, 300_000, 1)]


def test_rows_keep_their_place_and_odd_rows_have_results(spark):
    empty = hashlib.sha256(b"").hexdigest()
    rows = [(1, "so " * 6 + "it goes", 7), (2, None, 7), (3, "", 7), (None, "a b", 7), (4, "x y x y x y x y\n1 1 1 1 1 1 1 1", 7), (4, "x", 7)]
    found = periodic_runs.find_runs(spark.createDataFrame(rows, "doc_id long, text string, n_runs int")).collect()
    assert len(found) == len(rows)
    by = {r.doc_id: r for r in found if r.doc_id != 4}
    assert by[1][1:6] == (1, 0, 6, 1, 6000) and by[1].collapsed == "so it goes"
    assert by[1].runs_sha256 == hashlib.sha256(b"0,6,1\n").hexdigest()
    assert by[2][1:] == by[3][1:] == (0, None, None, None, None, [], empty, None, empty)
    assert by[None].collapsed_sha256 == hashlib.sha256(b"a b").hexdigest()
    both = next(r for r in found if r.doc_id == 4 and r.n_runs)
    assert [tuple(r) for r in both.runs] == [(0, 8, 2), (8, 8, 1)] and (both.start, both.period) == (8, 1) and both.collapsed == "x y 1"


def test_empty_table(spark):
    assert periodic_runs.find_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
