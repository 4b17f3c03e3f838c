"""Encoding from the prefix table against the sentencepiece library itself."""

from __future__ import annotations

import random

import pytest
import sentencepiece

from stayscope.llm.piece_encoding import PieceEncoder, encode_texts, read_model

ODD = ["", " ", "  a  b ", "▁x ▁", "a\nb\t\r\n", "　x ﬁ Ａ é m² x².", "<s> </s> <unk> <0x0A>", "\0a", "日本語 𝒳 ﻿ x\xa0y",
       " " * 5000 + "x" + " " * 77, "a" * 60_001, "hello" * 3000, "line\n" * 20_000]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=read_model())


def test_ids_and_texts_equal_the_librarys(library):
    encoder, rng = PieceEncoder(read_model()), random.Random(5)
    texts = ODD + ["".join(rng.choices("abcdethin ▁ .,_(²\n\tерñ日本é", k=rng.randint(0, 50))) for _ in range(5000)]
    for text in texts:
        ids = encoder.encode(text)
        assert ids == library.encode(text)
        assert encoder.decode(ids) == library.decode(ids)


def test_rows_keep_other_columns(spark, library):
    rows = [(i, text, "own") for i, text in enumerate([*ODD, None, ODD[2]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = {r.doc_id: r for r in encode_texts(docs.repartition(3), read_model()).collect()}
    assert len(found) == len(rows)
    for number, text, _ in rows:
        assert found[number].ids == library.encode(text or "") and found[number].decoded == (text or "").replace("▁", " ")
    assert encode_texts(docs.limit(0), read_model()).count() == 0
