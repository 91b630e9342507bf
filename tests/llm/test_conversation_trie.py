"""The tree of shared beginnings against plain counting over all beginnings."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest

from panelwise.llm import conversation_trie

TURNS = "conv_id long, turn int, role string, text string, depth int"


def counted(conversations: dict[int, list[tuple[str, str]]]) -> collections.Counter:
    members, children = collections.defaultdict(list), collections.Counter()
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for start in members:
        if start:
            children[start[:-1]] += 1
    leaves, saved = collections.Counter(), collections.Counter()
    for start, ids in members.items():
        words = len(start[-1][1].split()) if start else 0
        for depth in range(len(start) + 1):
            leaves[start[:depth]] += not children[start]
            saved[start[:depth]] += (len(ids) - 1) * words
    ends = lambda start, ids: ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(start))
    return collections.Counter(
        (min(ids), len(start), min(members[start[:-1]]) if start else None, len(ids), children[start], leaves[start], saved[start],
         hashlib.sha256(ends(start, ids).encode()).hexdigest()) for start, ids in members.items())


@pytest.mark.parametrize("shard_turns", [200_000, 25])
def test_nodes_match_plain_counts(spark, monkeypatch, shard_turns):
    """Invented chats: many copies of one chat, chats that go on after another one ends, long ones and one without turns."""
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(conversation_trie, "LISTED_IDS", 7)
    rng = random.Random(9)
    say = lambda: (rng.choice(("user", "assistant")), " ".join(rng.choices(("yes", "no", "why"), k=rng.randint(0, 2))))
    common = [say() for _ in range(12)]
    chats = {k: common[:rng.choice((3, 12, 12))] + [say() for _ in range(rng.choice((0, 0, 2)))] for k in range(150)}
    chats |= {k: [say() for _ in range(rng.randint(1, 4))] for k in range(150, 260)} | {300: common * 8, 301: common * 8 + [("user", "more")], 400: []}
    rows = [(k, n, role, text or None, 5) for k, turns in chats.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    found = conversation_trie.prefix_tree(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(400,), (3,), (3,)], "conv_id long"))
    assert collections.Counter(map(tuple, found.collect())) == counted(chats)


def test_odd_rows(spark):
    # Invented turns: a null number comes first, a null id belongs nowhere, a repeated row is a repeated turn.
    rows = [(1, 0, "user", "b", 0), (1, None, None, "a", 0), (None, 0, "user", "lost", 0), (2, 5, None, "a", 0), (2, 6, "user", "b", 0), (2, 6, "user", "b", 0)]
    found = conversation_trie.prefix_tree(spark.createDataFrame(rows, TURNS)).collect()
    assert collections.Counter(map(tuple, found)) == counted({1: [("", "a"), ("user", "b")], 2: [("", "a"), ("user", "b"), ("user", "b")]})


def test_no_conversations(spark):
    assert conversation_trie.prefix_tree(spark.createDataFrame([], TURNS)).count() == 0


def test_the_middle_is_inserted_first():
    assert list(conversation_trie.middle_first(7)) == [3, 1, 0, 2, 5, 4, 6]
    tree = conversation_trie.TernaryTree()
    for k in conversation_trie.middle_first(1023):
        tree.insert([k])
    deepest, waiting = 0, [(tree.next[0], 1)]
    while waiting:
        node, depth = waiting.pop()
        if node:
            deepest = max(deepest, depth)
            waiting += [(tree.low[node], depth + 1), (tree.high[node], depth + 1)]
    assert deepest == 10 and [tree.key[n] for n in tree.walk()] == [-1, *range(1023)]
