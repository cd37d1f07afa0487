"""Ids and decoded texts equal those of the SentencePiece library."""

from hypothesis import given, settings
from hypothesis import strategies as st

from aerobook.llm import subword_pieces
from aerobook.llm.subword_pieces import MarkedWords, decode_texts, default_model, encode_texts, processor

# Made-up texts with markers, several kinds of white space, control characters, accents and rare letters.
ODD = {
    0: None, 1: "", 2: " ", 3: "   ", 4: "a  b", 5: " a b \n c\t d  ", 6: "x▁y ▁", 7: "<s> hi</s>", 8: "a\x00b c", 9: "日本 😀 é é",
    10: "word " * 50_000, 11: "x" * 30_000, 12: " " * 30_000, 13: "plain words, plain words", 14: "plain words, plain words",
}


def test_ids_and_texts_equal_the_library(spark, documents):
    model = processor(default_model())
    docs = documents(ODD).withColumnRenamed("lang", "ids")
    rows = decode_texts(encode_texts(docs, default_model()), default_model()).collect()
    assert len(rows) == len(ODD) and set(rows[0].asDict()) == {"doc_id", "source", "n_chars", "ids", "text"}
    for row in rows:
        ids = model.encode(ODD[row.doc_id] or "")
        assert row.ids == ids and row.text == (model.decode(ids) if ids else "")
    assert encode_texts(documents({}), default_model()).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from(" ▁\n\tab.é"), st.characters(exclude_categories=["Cs"])), max_size=40), max_size=4))
def test_words_segmented_apart_give_the_ids_of_the_text(texts):
    model = processor(default_model())
    assert MarkedWords(model).ids_of(texts) == [b"".join(i.to_bytes(4, "little") for i in model.encode(t)) for t in texts]


def test_a_full_table_is_emptied(monkeypatch):
    monkeypatch.setattr(subword_pieces, "TABLE_CHARS", 5)
    words = MarkedWords(processor(default_model()))
    first = words.ids_of(["several words here"])
    assert words.ids_of(["other words"]) and len(words) == 2 and words.ids_of(["several words here"]) == first

