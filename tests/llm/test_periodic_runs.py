"""Runs equal those of a search that tries every period at every place."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from aerobook.llm.periodic_runs import collapse_runs


def tried_one_by_one(words):
    """All (start, length, smallest period) of at least six words and four periods that no neighbour extends."""
    runs = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                runs.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


def kept(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def check(texts):
    from aerobook.llm.periodic_runs import _search

    runs, collapsed = _search([" ".join(words).encode() for words in texts])
    for words, own, text in zip(texts, runs, collapsed):
        assert sorted(own) == tried_one_by_one(words) and own == sorted(own, key=lambda r: (r[0], r[2]))
        assert text.decode() == kept(words, own)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(st.sampled_from("ab"), max_size=70), min_size=1, max_size=4))
def test_short_texts_of_two_words(texts):
    check(texts)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.lists(st.sampled_from("abc"), min_size=1, max_size=9), st.integers(1, 9)), min_size=1, max_size=6), st.integers(1, 5))
def test_repeated_groups_inside_repeated_groups(parts, times):
    check([[w for group, n in parts for w in group * n] * times])


def test_long_periods_and_one_word_for_ever():
    rng = np.random.default_rng(3)
    words = [f"w{n}" for n in rng.integers(0, 5000, 900)]
    check([words[:7] + words[100:533] * 5 + words[:50], ["same"] * 3000, words])


def test_rows_of_any_kind(spark, documents):
    texts = {1: None, 2: "", 3: " \n\t ", 4: "ja  ja\nja ja\tja ja nein", 5: "no break " * 3, 6: "x y " * 40_000, 7: "one two three"}
    docs = documents([*texts.items(), (7, "one two three")]).withColumnRenamed("lang", "runs")
    rows = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert {i: r.text for i, r in rows.items()} == {1: "", 2: "", 3: "", 4: "ja nein", 5: "no break no break no break", 6: "x y", 7: "one two three"}
    assert [tuple(r) for r in rows[4].runs] == [(0, 6, 1)] and [tuple(r) for r in rows[6].runs] == [(0, 80_000, 2)]
    assert collapse_runs(docs).count() == 8 and collapse_runs(documents({})).count() == 0
