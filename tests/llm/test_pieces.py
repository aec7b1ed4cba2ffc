"""SentencePiece round trips against the sentencepiece library. All texts are made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from sitescore.llm import pieces

PARTS = ["a", "b", "the", "th", "ing", " ", "  ", "     ", "▁", "\n", "\t", "é", "é", "🤗", "日本", "ข", "ี", "3", "12", ".", "...", "'s", "</s>", "<0x41>", "\x00", "aaaa", "　", "�", "===="]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    made = ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, 30))) for _ in range(3000)]
    return [None, "", " ", "a", "a", "ab" * 40_000, " " * 500, " ".join(made), *made]


def test_table_gives_the_library_s_ids(model, texts, monkeypatch):
    monkeypatch.setattr(pieces, "PART_CHARS", 50)
    library, encoder = SentencePieceProcessor(model_proto=model), pieces.PieceEncoder(model)
    for text in texts[1:]:
        ids = library.encode(text)
        assert np.frombuffer(encoder.encode(text, ends=False), "<u4").tolist() == ids
        assert encoder.decode(encoder.encode(text)) == library.decode(ids)


def test_prefix_table_holds_the_last_token_of_every_prefix(model):
    library, encoder = SentencePieceProcessor(model_proto=model), pieces.PieceEncoder(model)
    word = "unbelievablythingsinthere"
    assert encoder.prefix_table("▁" + word)[2:] == [library.encode(word[:n])[-1] for n in range(1, len(word) + 1)]


def test_round_trip_of_a_table(spark, model, texts):
    library = SentencePieceProcessor(model_proto=model)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, token_ids string, k0 int")
    done = pieces.round_trip(docs, model, keep=("doc_id", "k0")).collect()
    assert len(done) == len(texts) and pieces.round_trip(docs.limit(0), model).isEmpty()
    for r in done:
        ids = library.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids and r.decoded == library.decode(ids) and r.k0 == 1
