"""Near copies of texts, lines and vectors against brute-force comparison, and odd rows."""

import random

import numpy as np

from aerobook.llm.near_lines import drop_repeated_lines, keep_documents_with_own_lines
from aerobook.llm.near_texts import agreement_limits, keep_one_of_each_class, link_near_texts
from aerobook.llm.near_vectors import link_near_vectors, search_recall
from aerobook.llm.similar import BLOCK_ROWS, intersections, pairs_in_common


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_text_links_match_brute_force(documents):
    # Made-up texts: 40 originals with copies of which a few words were replaced.
    rng = random.Random(1)
    texts = {}
    for group in range(40):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.randrange(3, 120))]
        for copy in range(rng.choice([1, 2, 5])):
            changed = words.copy()
            for _ in range(rng.randrange(0, 4)):
                changed[rng.randrange(len(words))] = f"n{rng.randrange(3000)}"
            texts[len(texts)] = " ".join(changed)
    sets = {i: shingles(t) for i, t in texts.items()}
    near = lambda a, b: 5 * len(a & b) >= 4 * len(a | b)
    expected = {i: sum(near(s, sets[j]) for j in sets if j != i) for i, s in sets.items()}
    found = {r.doc_id: r for r in link_near_texts(documents(texts)).collect()}
    assert {i: r.n_links for i, r in found.items()} == expected
    assert all(r.class_id <= i for i, r in found.items())


def test_odd_texts_link_with_nothing(documents):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "a b c d e f"), (5, "a b c d e f"), (5, "a b c d e f"), (6, "x " * 50_000)]
    docs = documents(rows)
    found = sorted((r.doc_id, r.class_id, r.n_links) for r in link_near_texts(docs).collect())
    assert found == [(1, 1, 0), (2, 2, 0), (3, 3, 0), (4, 4, 2), (5, 4, 2), (5, 4, 2), (6, 6, 0)]
    assert sorted(r.doc_id for r in keep_one_of_each_class(docs).collect()) == [1, 2, 3, 4, 6]
    assert link_near_texts(docs.limit(0)).count() == 0


def test_more_near_copies_than_a_block_holds_are_all_linked(documents):
    words = [f"w{i}" for i in range(200)]
    texts = {i: " ".join([*words, f"end{i}"]) for i in range(BLOCK_ROWS + 90)}
    assert {(r.class_id, r.n_links) for r in link_near_texts(documents(texts)).collect()} == {(0, len(texts) - 1)}


def test_posterior_limits_keep_pairs_at_the_threshold():
    limits = agreement_limits(0.8, 1e-4, 2)
    agree = np.random.default_rng(1).random((20_000, 128)) < 0.9
    assert (agree[:, :64].sum(axis=1) >= limits[0]).mean() > 0.999 and (agree.sum(axis=1) >= limits[1]).mean() > 0.999


def test_intersection_sizes():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 60, 30)).astype(np.uint64) for _ in range(12)]
    expected = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    assert intersections(sets).tolist() == expected
    a, b, common = pairs_in_common(sets, np.repeat([0, 1], 6))
    assert {(min(x, y), max(x, y)): n for x, y, n in zip(a.tolist(), b.tolist(), common.tolist())} == {
        (i, j): expected[i][j] for i in range(12) for j in range(i + 1, 12) if i // 6 == j // 6 and expected[i][j]
    }


def test_one_line_of_each_group_stays(documents):
    long = "the quick brown fox jumps over the lazy dog and runs far away from here today"
    docs = documents([(1, f"{long}\nown line of the first"), (2, f"{long}!\n\nanother line, quite different"), (3, long.upper()), (4, None), (5, ""), (6, "short\nshort")])
    found = {r.doc_id: (r.text, r.n_dropped) for r in drop_repeated_lines(docs).collect()}
    assert found == {
        1: (f"{long}\nown line of the first", 0), 2: ("\nanother line, quite different", 1), 3: ("", 1), 4: (None, 0), 5: ("", 0), 6: ("short", 1),
    }
    kept = keep_documents_with_own_lines(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 4, 5, 6]
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 16))
    points = centres[rng.integers(0, 60, 900)] + 0.12 * rng.normal(size=(900, 16))
    labels = rng.integers(0, 3, 900)
    rows = [(i, p.tolist(), int(label)) for i, (p, label) in enumerate(zip(points, labels))]
    odd = [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [float("nan")] * 16, 1), (1003, [None] * 16, 1), (1004, points[0].tolist(), None), (1005, [], 1), (1006, (2 * points[0]).tolist(), int(labels[0]))]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    links = link_near_vectors(vectors).cache()
    found = {r.vec_id: r for r in links.collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = ((unit @ unit.T >= 0.93) & (labels[:, None] == labels[None, :])).sum(axis=1) - 1
    assert len(found) == 907
    assert sum(found[i].n_links for i in range(900)) >= 0.95 * near.sum()
    assert all(found[i].n_links <= n + 1 for i, n in enumerate(near))
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i in range(1000, 1006))
    assert found[1006].component_id == found[0].component_id
    assert search_recall(vectors, links) >= 0.9


def exact_links(points, similarity=0.93):
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    return np.concatenate([(unit[k : k + 500] @ unit.T >= similarity).sum(axis=1) for k in range(0, len(unit), 500)]) - 1


def test_all_links_of_a_very_large_group_are_found(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=64) + 0.26 * rng.normal(size=(11_000, 64))
    vectors = spark.createDataFrame([(i, p.tolist(), 1) for i, p in enumerate(points)], "vec_id long, embedding array<double>, label int")
    links = link_near_vectors(vectors).cache()
    found = {r.vec_id: r.n_links for r in links.collect()}
    assert [found[i] for i in range(len(points))] == exact_links(points).tolist()
    assert search_recall(vectors, links, every=500) == 1


def test_links_between_very_tight_clusters_are_found(spark):
    rng = np.random.default_rng(6)
    centres = np.ones((12, 24)) / 24**0.5 + 0.23 * np.eye(12, 24)
    points = np.repeat(centres, 60, axis=0) + 1e-4 * rng.normal(size=(720, 24))
    vectors = spark.createDataFrame([(i, p.tolist(), 1) for i, p in enumerate(points)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in link_near_vectors(vectors).collect()}
    assert [found[i] for i in range(720)] == [(n, 0) for n in exact_links(points).tolist()] == [(719, 0)] * 720


def test_lines_of_rows_with_clashing_columns_and_ids(documents):
    line = "one line that several documents have in common, long enough to be compared"
    docs = documents([(1, f"a\nb\nc\nd\n{line}!"), (1, f"{line}?"), (2, line), (3, f"own text\n{line}")])
    docs = docs.selectExpr("doc_id", "text", "'x' AS drop", "7 AS n_lines")
    assert drop_repeated_lines(docs).columns == ["doc_id", "text", "drop", "n_lines", "n_dropped"]
    kept = keep_documents_with_own_lines(docs).collect()
    assert {(r["drop"], r.n_lines) for r in kept} == {("x", 7)} and {r.text for r in kept if r.doc_id == 3} == {"own text"}
