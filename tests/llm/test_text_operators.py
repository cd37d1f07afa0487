"""Benchmark leaks, personal data, packing, licences, secrets and the two scores."""

import os
import random
import re
import textwrap
import time
import zlib

import numpy as np
import pytest

from aerobook.llm import personal_data, quality, toxicity
from aerobook.llm.benchmark_leaks import edit_distance_within, find_benchmark_passages
from aerobook.llm.licence_texts import LICENCE_TEXTS
from aerobook.llm.licences import find_licences
from aerobook.llm.packing import encoder, pack_documents
from aerobook.llm.secrets import describe, find_candidates, known_words, scan_secrets


def test_edited_benchmark_items_are_found(spark, documents, small):
    items = small("benchmark").where("length(text) > 80").limit(15).collect()
    texts = [r.text for r in small("documents").limit(60).collect()]
    rng, rows, expected = random.Random(4), [], set()
    for k, text in enumerate(texts):
        if k % 2:  # Deliberately corrupted: up to a tenth of the item's characters are edited.
            item = items[k % len(items)]
            passage = list(item.text)
            for _ in range(int(len(passage) * rng.random() * 0.09)):
                passage[rng.randrange(len(passage))] = rng.choice("aeiou ")
            at = rng.randrange(len(text) + 1)
            text = f"{text[:at]} {''.join(passage)} {text[at:]}"
            expected.add((k, item.item_id))
        rows.append((k, text))
    bench = spark.createDataFrame([(r.item_id, r.text) for r in items] + [(900, None), (901, ""), (902, "the")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_benchmark_passages(documents([*rows, (998, None), (999, "")]), bench).collect()}
    assert expected <= found and all(i < 900 for _, i in found)


def test_edit_distance_inside_a_text():
    assert [edit_distance_within("kitten", t) for t in ("a kitten sat", "a sitting cat", "kiten", "")] == [0, 2, 1, 6]


def test_plain_identifiers_match_the_patterns():
    rng, parts = random.Random(5), ["a", "@", ".", "1", "23", "+", "-", " ", "_", "x@y.z", "4111 1111 1111 1111", "10.0.0.1", "é"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        found = personal_data.identifiers(text)
        assert found["email"] == [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        assert found["ip"] == [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) < 256 for p in m.group().split("."))]


@pytest.mark.parametrize(("text", "kind", "found"), [
    # Made-up addresses and numbers.
    ("mail jo.doe at example dot com now", "email", "jo.doe at example dot com"),
    ("write to jo [at] mail (dot) example [dot] org!", "email", "jo [at] mail (dot) example [dot] org"),
    ("call plus one five five five 2 3 4 five six seven eight", "phone", "plus one five five five 2 3 4 five six seven eight"),
    ("server 10 dot 0 dot 0 dot 12", "ip", "10 dot 0 dot 0 dot 12"),
    ("jоhn@exаmple.com", "email", "jоhn@exаmple.com"),
])
def test_hidden_identifiers_map_back_to_the_source(text, kind, found):
    [(start, end)] = personal_data.hidden_identifiers(text, personal_data.identifiers(text))[kind]
    assert text[start:end] == found


def test_personal_data_of_odd_rows(documents):
    found = {r.doc_id: (r.n_email, r.spans) for r in personal_data.find_personal_data(documents([(1, None), (2, ""), (3, "é a@b.c, d@e.f")])).collect()}
    assert found == {1: (0, ""), 2: (0, ""), 3: (2, "email:2:7,email:9:14")}


def test_packing_places_every_id_once(small, documents):
    docs = small("documents").unionByName(documents([(-1, None), (-2, ""), (-3, "word " * 9000)]))
    rows = pack_documents(docs, keep_ids=True).toPandas()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    encode = encoder(os.environ["TOKENIZER_DIR"])
    for doc_id, pieces in rows.sort_values("start").groupby("doc_id"):
        assert np.concatenate([np.frombuffer(x, "<u4") for x in pieces["ids"]]).tolist() == [*encode(texts[doc_id]), 1]
        assert pieces["start"].tolist() == [0, *pieces["length"].cumsum()[:-1]]
    assert all(zlib.crc32(r.ids) == r.ids_crc32 for r in rows.itertuples())
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        assert pieces["offset"].tolist() == [0, *pieces["length"].cumsum()[:-1]] and pieces["length"].sum() <= 2048
    assert rows["sequence_id"].nunique() <= 1.02 * rows["length"].sum() / 2048 + 1


def test_ids_equal_those_of_the_json_vocabulary(small):
    from tokenizers import Tokenizer

    json_form = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [r.text for r in small("documents").collect()] + ["　a\xa0 b​'S 12١ \U0001f600\r\n\t ", "<|not special|>  "]
    assert [e.ids for e in json_form.encode_batch(texts, add_special_tokens=False)] == [encoder(os.environ["TOKENIZER_DIR"])(t) for t in texts]


def test_licences_are_known_by_their_canonical_text(documents):
    mit = LICENCE_TEXTS["MIT"][-1]
    rows = [
        (1, "Copyright (c) 2020 Some One\n\n" + mit.upper().replace(", ", " , ")), (2, "code\nlicensed under the apache licence version 2.0\nmore"),
        (3, mit[:300]), (4, None), (5, ""), (6, "a licensed plumber"),
    ]
    assert {(r.doc_id, r.licence) for r in find_licences(documents(rows)).collect()} == {(1, "MIT"), (2, "Apache-2.0")}


def test_wrapped_licence_in_a_comment_block_is_found(documents):
    lines = [line for part in LICENCE_TEXTS["MIT"][-1].split("\n\n") for line in [*textwrap.wrap(part, 75), ""]]
    docs = documents([(1, "/*\n" + "\n".join(f" * {line}" for line in lines) + "\n */\nint x;"), (2, "\n".join(f"    {line}" for line in lines))])
    assert {(r.doc_id, r.licence) for r in find_licences(docs).collect()} == {(1, "MIT"), (2, "MIT")}


def test_full_texts_of_common_licences_are_found(documents):
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "Unlicense", "BSD-2-Clause", "BSD-3-Clause", "AGPL-3.0"]
    docs = documents([(k, f"A title\n\n{LICENCE_TEXTS[name][-1]}\n\nand more") for k, name in enumerate(names)])
    found = {(names[r.doc_id], r.licence) for r in find_licences(docs).collect()}
    assert {(name, name) for name in names} <= found and ("BSD-3-Clause", "BSD-2-Clause") not in found


def test_secrets_are_told_from_checksums(spark, documents):
    # Made-up keys and checksums.
    rng = random.Random(6)
    hexa = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    labelled = spark.createDataFrame(
        [row for _ in range(80) for row in ((hexa(32), "api_key=", "x", "app", 1), (hexa(40), "commit ", "x", "app", 0))],
        "token string, before string, after string, path string, label int",
    )
    docs = documents([(1, f"set api_key={hexa(32)} here"), (2, f"see commit {hexa(40)} there"), (3, None), (4, ""), (5, "no long strings 123")])
    assert {(r.doc_id, r.word_no, r.is_secret) for r in scan_secrets(docs, labelled).collect()} == {(1, 1, True), (2, 2, False)}


def test_short_and_wordy_passwords_are_candidates(documents):
    # Made-up passwords.
    docs = documents([
        (1, "login password=hunter2, then"), (2, "my secret: correct-horse-battery"), (3, 'a b pwd = "x! y$z" end token: q?1'), (4, "api_key=0123456789abcdef"), (5, "no secret here"), (6, None),
    ])
    found = {(r.doc_id, r.word_no, r.token, r.before, r.after) for r in find_candidates(docs).collect()}
    assert found == {
        (1, 1, "hunter2", "login password=", "then"), (2, 2, "correct-horse-battery", "my secret: ", ""),
        (3, 4, "x! y$z", "pwd = ", "end"), (3, 8, "q?1", "end token: ", ""), (4, 0, "0123456789abcdef", " api_key=", ""),
    }


def test_only_ordinary_words_count_as_known(documents):
    # Made-up strings: one of random letters, one of words that the texts use.
    docs = documents([(1, "see xqzvkwpj12345 and harbour-lantern-2024 now"), (2, "a lantern, in the harbour."), (3, "Harbour lantern xqzvkwpj12345")])
    findings = find_candidates(docs)
    found = {(r.token, round(r.dictionary, 2)) for r in describe(findings, known_words(docs, findings)).collect()}
    assert found == {("xqzvkwpj12345", 0.0), ("harbour-lantern-2024", 0.7)}


def accuracy(scored, labels, label, limit):
    rows = scored.join(labels, "doc_id").where(f"{label} is not null").collect()
    return np.mean([(r.score >= limit) == (r[label] == 1) for r in rows])


def test_scores_separate_held_out_documents(spark, documents):
    # Made-up words: toxic texts hold one of a few stems, bad texts repeat themselves.
    rng = random.Random(7)
    texts, labels = [], []
    for i in range(600):
        words = ["".join(rng.choices(["an", "er", "ti", "on", "st", "le"], k=rng.randrange(1, 4))) for _ in range(40)]
        toxic, good = int(i % 5 == 0), int(i % 3 != 0)
        if toxic:
            words[rng.randrange(40)] = rng.choice(["grublik", "vomzarr"])
        texts.append((i, " ".join(words if good else [w for w in words[:10] for _ in range(4)] + words[10:] * toxic)))
        labels.append((i, good, toxic))
    docs, known = documents([*texts, (998, None), (999, "")]), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    held = known.where("doc_id % 4 = 1")
    from pyspark.sql import functions as F

    learn = F.col("doc_id") % 4 != 1
    assert accuracy(toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, known, learn)), held, "toxic", 0.5) > 0.95
    scored = quality.score_quality(docs, quality.learn_quality(docs, known, learn))
    assert accuracy(scored, held, "quality", 0.7) > 0.95
    assert scored.count() == 602 and scored.where("score between 0 and 1").count() == 602


def test_disguised_words_are_restored():
    triples = np.zeros(toxicity.SIZE**3)
    codes = toxicity.CODES[[ord(c) for c in "the stupid idiot and the moron said so " * 50]]
    np.add.at(triples, (codes[:-2] * 64 + codes[1:-1]) * 64 + codes[2:], 1)
    restorer = toxicity.Restorer(triples)
    assert [restorer.restore(w) for w in ("1d10t", "m0r0n", "s t u p i d", "idiooot", "The 5")] == ["idiot", "moron", "stupid", "idiot", "the 5"]
    # Made-up disguises: long stretches, signs at the end, spacing with signs, a long spaced run.
    hidden = ("idi" + "o" * 60 + "t", "idi07", "i d 1 o t", "1 d 1 0 t", " ".join("stupididiotandmoron"), "said!", "1 2 3 4 5")
    assert [restorer.restore(w) for w in hidden] == ["idiot", "idiot", "idiot", "idiot", "stupididiotandmoron", "said!", "1 2 3 4 5"]
    assert restorer.restore("so $$") == "so $$" and restorer.restore("idi07!") == "idiot!"
    assert len(restorer.restore("a 1 " * 50_000)) < 200_000
    # Letters of other alphabets, made-up disguises again.
    assert [restorer.restore(w)[:5] for w in ("дурак1", "głupi3c", "idi07")] == ["дурак", "głupi", "idiot"]


def test_special_tokens_and_long_white_space_have_the_ids_of_the_json_vocabulary():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    json_form = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in ("one <|endoftext|> two", "a" + " " * 300_000 + "b", " " * 1999 + "x", "\n" * 5000):
        assert encoder(folder)(text) == json_form.encode(text, add_special_tokens=False).ids


def test_a_licence_that_names_its_holder_is_still_the_same(documents):
    text = next(t for t in LICENCE_TEXTS["BSD-3-Clause"] if "either the name" in t)
    named = re.sub(r"(?is)(neither the names?) of .*? nor", r"\1 of Made-Up Company, Inc. nor", text)
    assert named != text and [r.licence for r in find_licences(documents([(1, named)])).collect()] == ["BSD-3-Clause"]


def test_white_space_beside_a_disguise_takes_time_in_proportion(documents):
    start = time.process_time()
    assert personal_data.AT_OR_DOT.sub("@", "ann (at) x" + " " * 400_000 + "y") == "ann@x" + " " * 400_000 + "y"
    assert time.process_time() - start < 5


def test_no_documents_hold_no_secrets(documents):
    labelled = documents([]).selectExpr("text AS path", "1 AS label", "text AS token", "text AS before", "text AS after")
    assert scan_secrets(documents([]), labelled).count() == 0
