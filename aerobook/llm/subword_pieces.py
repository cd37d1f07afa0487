"""Encode texts into the ids of a SentencePiece model and decode them again.

Where no piece of a model crosses from a word into the white space after it, the
pieces of a text are those of its words, each taken with the markers before it.
Most words of a corpus repeat, so every task keeps a table of the distinct marked
words it has met, segments each of them once, and joins the ids back in the order
of the text. The table stays with the task: sending every occurrence of a word to
a shared table would shuffle several times the size of the texts.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .batches import text_parts, texts_of

MARKER = "▁"
MARKED_WORD = re.compile(" +[^ ]*")
#: A task's table is emptied beyond so many characters of distinct words.
TABLE_CHARS = 1 << 21


@cache
def processor(model_path: str):
    """The model, if marked words can be segmented one by one under it."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    sample = "Ａ  ﬁ "  # a full-width letter, two spaces, a ligature and a space at the end
    if any(MARKER in piece.lstrip(MARKER) for piece in pieces) or model.normalize(sample) != (f" {sample}").replace(" ", MARKER):
        raise ValueError("the model's pieces cross white space, or it changes texts before it segments them")
    return model


class MarkedWords(dict):
    """The ids of each distinct marked word met so far, as 32-bit integers in bytes."""

    def __init__(self, model):
        self.model, self.chars = model, 0

    def ids_of(self, texts: list[str]) -> list[bytes]:
        """The ids of every text, after the words that are new in them were segmented."""
        marked = [MARKED_WORD.findall(" " + t.replace(MARKER, " ")) if t else [] for t in texts]
        if self.chars > TABLE_CHARS:
            self.clear()
            self.chars = 0
        new = list(set().union(*marked).difference(self))
        # The model puts a marker of its own before whatever it is given, but takes nothing as no text at all.
        for word, ids in zip(new, self.model.encode([w[1:] for w in new], num_threads=1)):
            self[word] = array("i", ids if word != " " else [self.model.piece_to_id(MARKER)]).tobytes()
            self.chars += len(word)
        return [b"".join([self[w] for w in words]) for words in marked]


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """The columns of ``docs`` but ``text``, with ``ids``: the ids of the whole text, without begin and end.

    A null or empty text has no ids. ``model_path`` is the model's file on every
    machine. Rows are kept as they are, repeated ones too; a column ``ids`` of
    ``docs`` is replaced.
    """
    rest = docs.drop("text", "ids")
    names = rest.columns

    def encode(batches):
        words = MarkedWords(processor(model_path))
        for part in text_parts(batches):
            found = words.ids_of(texts_of(part))
            ends = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), ids], [*names, "ids"])

    schema = T.StructType([*rest.schema, T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return docs.select(*names, "text").mapInArrow(encode, schema)


def decode_texts(encoded: DataFrame, model_path: str) -> DataFrame:
    """The columns of ``encoded``, with ``text``: what its ``ids`` stand for; null counts as no ids, and a column ``text`` is replaced."""
    rest = encoded.drop("text")
    names = rest.columns

    def decode(batches):
        model = processor(model_path)
        for batch in batches:
            # One text's ids at a time become Python numbers.
            texts = [model.decode(ids.as_py()) if ids.is_valid and len(ids) else "" for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(texts, pa.string())], [*names, "text"])

    return rest.mapInArrow(decode, T.StructType([*rest.schema, T.StructField("text", T.StringType())]))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
