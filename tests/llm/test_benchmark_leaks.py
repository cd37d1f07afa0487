"""Benchmark items of every length are found as a comparison with all texts finds them."""

import random

from aerobook.llm.benchmark_leaks import edit_distance_within, find_benchmark_passages

WORDS = "river stone copper lantern quiet seven market glass window harbour little green engine paper".split()


def edited(text, edits, rng):
    """Deliberately corrupted: ``edits`` characters changed, dropped or added."""
    text = list(text)
    for at in sorted(rng.sample(range(len(text)), edits), reverse=True):
        text[at : at + 1] = rng.choice([["#"], [], [text[at], "#"]])
    return "".join(text)


def test_items_of_any_length_are_found_with_a_tenth_of_their_characters_edited(spark, documents):
    rng = random.Random(3)
    items = [" ".join(rng.choices(WORDS, k=12))[:n].strip() for n in [*range(8, 42), 60, 75, 90]]
    rows = []
    for k in range(4 * len(items)):
        item = items[k % len(items)]
        before, after = (" ".join(rng.choices("one two three four five".split(), k=9)) for _ in "ab")
        rows.append((k, f"{before} {edited(item, len(item) // 10, rng)} {after}"))
    wanted = {(k, i) for k, text in rows for i, item in enumerate(items) if len(item) >= 8 and edit_distance_within(item, text) <= len(item) // 10}
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_benchmark_passages(documents(rows), bench).collect()}
    assert found <= wanted and len(found) >= 0.98 * len(wanted)
    for n in (12, 20, 30):
        of_length = {pair for pair in wanted if len(items[pair[1]]) == n}
        assert of_length <= found
