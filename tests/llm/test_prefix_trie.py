"""The trie equals one built in plain Python from every prefix of every conversation."""

import hashlib
import random

import pytest

from aerobook.llm import prefix_trie as trie

TURNS = "conv_id long, turn long, role string, text string, path string"


def built_in_full(conversations):
    """(conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256) of every node."""
    members = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], set()).add(conv_id)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        inner = {n[:-1] for n in members if n}
        ends = sorted(c for c in convs if conversations[c] == node)
        rows.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(len(n) == len(node) + 1 for n in below),
            sum(n not in inner for n in below), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def rows_of(conversations):
    """Turn rows in any order; empty strings are given as null half of the time."""
    rng = random.Random(5)
    null = lambda s: s or rng.choice([None, ""])
    rows = [(c, t if t else None, null(role), null(text), "extra") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("shallow, subtree", [(8, 1 << 20), (1, 1 << 20), (1, 6), (2, 1 << 20)])
def test_trie_of_made_up_conversations(spark, monkeypatch, shallow, subtree):
    monkeypatch.setattr(trie, "SHALLOW", shallow)
    monkeypatch.setattr(trie, "SUBTREE_TURNS", subtree)
    monkeypatch.setattr(trie, "LISTED_BITS", 2)
    rng = random.Random(shallow)
    said = [("user", "hi"), ("user", ""), ("", "user"), ("bot", "schön 😀"), ("bot", "yes")]
    conversations = {c: tuple(rng.choice(said[: 2 + d]) for d in range(rng.randint(0, 4))) for c in range(60)}
    conversations |= {100 + c: conversations[3] for c in range(12)}
    conversations |= {200: tuple(said * 6), 201: (*said * 5, said[0]), 202: tuple(said * 4), 203: tuple(said * 6), -7: tuple(said[:2])}
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = trie.prefix_trie(spark.createDataFrame(rows_of(conversations), TURNS), everyone).collect()
    assert sorted(map(tuple, got), key=str) == built_in_full(conversations)


def test_no_conversations_and_only_silent_ones(spark):
    nothing = spark.createDataFrame([], TURNS)
    assert trie.prefix_trie(nothing).collect() == []
    silent = trie.prefix_trie(nothing, spark.createDataFrame([(4,), (2,)], "conv_id long")).collect()
    assert [tuple(r) for r in silent] == [(2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,4").hexdigest())]
