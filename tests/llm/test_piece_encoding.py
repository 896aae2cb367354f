"""Encoding and decoding against the sentencepiece library, on text made up for the tests."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pytest
import sentencepiece

from patronage.llm.piece_encoding import PieceDecoder, decode_ids, encode_texts


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def made_up_texts(library) -> list[str | None]:
    rnd = random.Random(3)
    pieces = [library.id_to_piece(i) for i in range(259, library.vocab_size())]
    texts = ["".join(rnd.choices(pieces, k=rnd.randint(1, 8))).replace("▁", " ") for _ in range(3000)]
    texts += ["".join(rnd.choices(" ab\n\t\rthe.é ü😀０￼漢\x00▁<>", k=rnd.randint(0, 40))) for _ in range(2000)]
    return texts + [None, "", " ", "\n", "</s> <s> <0x0A> <unk>", " " * 5_000, "x" * 50_000, "ab" * 20_000 + " ", texts[0]]


def test_rows_match_the_library(spark, model, library):
    texts = made_up_texts(library)
    docs = spark.createDataFrame([(i % 4000 if i else None, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, ids string").repartition(4)
    got = decode_ids(encode_texts(docs, model), model)
    expected = []
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_eos=True)
        expected.append((i % 4000 if i else None, ids, library.decode(ids)))
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected))


def test_any_ids_decode_as_in_the_library(model, library):
    rnd = random.Random(4)
    decoder = PieceDecoder(model)
    rows = [[rnd.choice([rnd.randrange(32_000), rnd.randrange(262)]) for _ in range(rnd.randint(0, 6))] for _ in range(3000)]
    bounds = np.cumsum([0, *map(len, rows)])
    assert decoder.decode(np.concatenate(rows).astype(np.int32), bounds) == [library.decode(r) for r in rows]


def test_empty_table(spark, model):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert decode_ids(encode_texts(none, model), model).count() == 0
