"""Encoding and decoding against the SentencePiece library, on texts made up for these tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece

from vigil.llm import piece_tokens

ODD = ["", " ", "a", " a ", "x" * 5000, " " * 1000 + "b", "b" + " " * 77, "\n\n", "▁▁ ▁", "\x00", "é́😀ﬀ中文" * 30, "<s></s><0x41>",
       "the" * 2000, "ab " * 300]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


def random_texts():
    rng = random.Random(3)
    texts = ["".join(rng.choices("ethaon s▁ \n.", k=rng.randint(1, 400))) for _ in range(500)]
    texts += ["".join(rng.choices("etaoinshrdlu", k=rng.randint(1, 3000))) for _ in range(50)]
    return texts + ["".join(chr(rng.choice([32, rng.randint(1, 0x2FFF)])) for _ in range(200)) for _ in range(100)]


def test_ids_equal_those_of_the_library(model_path, library):
    codec = piece_tokens.PieceCodec(piece_tokens.read_model(model_path))
    texts = ODD + random_texts()
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        assert ids.tolist() == library.encode(text), text[:50]
        assert codec.decode(ids) == library.decode(ids.tolist())


def test_any_list_of_ids_decodes_as_in_the_library(model_path, library):
    codec = piece_tokens.PieceCodec(piece_tokens.read_model(model_path))
    rng = random.Random(4)
    for _ in range(300):
        ids = [rng.randrange(rng.choice([259, 32_000])) for _ in range(20)]
        assert codec.decode(np.array(ids)) == library.decode(ids)


def test_long_words_take_few_rounds(model_path, library):
    codec = piece_tokens.PieceCodec(piece_tokens.read_model(model_path))
    for text in ("x" * 200_000, " " * 200_000 + "a", "".join(random.Random(5).choices("etaoinshrdlu", k=200_000))):
        assert codec.encode([text])[0].tolist() == library.encode(text)


def test_tokens_of_a_table(spark, model_path, library):
    rows = [(i, t, "clash") for i, t in enumerate([None, *ODD, "a", "a"])]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, token_ids string")
    encoded = piece_tokens.tokenized(table, model_path)
    decoded = encoded.withColumn("back", piece_tokens.decode_column("token_ids", piece_tokens.read_model(model_path)))
    for row in decoded.collect():
        assert row.token_ids == library.encode(row.text or "")
        assert row.back == library.decode(row.token_ids)
    assert piece_tokens.tokenized(table.limit(0), model_path).count() == 0
