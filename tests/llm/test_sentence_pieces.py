"""SentencePiece ids and texts against the library."""

from __future__ import annotations

import os
import random

import pytest

from trialscope.llm import sentence_pieces

#: Made-up texts for the test: blanks, markers, control characters, special strings and one word without an end.
ODD = [None, "", " ", "   ", "  a  b ", "a\tb\n c", "x▁y ▁▁ ", "\0 a", "ﬁ é</s>", "<s> 12½", "x" * 3000, "Ab ab", "Ab ab"]


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=model_file)


def test_words_are_segmented_as_whole_texts_are(model_file, library, monkeypatch):
    rng = random.Random(1)
    texts = [t or "" for t in ODD] + ["".join(rng.choice("ab '\n\t.,1é́▁\U0001f600<s></s>") for _ in range(90)) for _ in range(500)]
    with open(model_file, "rb") as f:
        pieces = sentence_pieces.Pieces(f.read())
    assert pieces.by_word
    for stretch in (sentence_pieces.STRETCH, 37):
        monkeypatch.setattr(sentence_pieces, "STRETCH", stretch)
        assert [ids.tolist() for ids in pieces.encode(texts)] == library.encode(texts)
    pieces.by_word = False
    assert [ids.tolist() for ids in pieces.encode(texts)] == library.encode(texts)


def test_a_table_is_encoded_and_decoded(spark, model_file, library):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(ODD)], "doc_id long, text string, decoded string").repartition(3)
    encoded = sentence_pieces.encode(docs, model_file, end=True)
    ids = {r["doc_id"]: r["ids"] for r in encoded.collect()}
    assert ids == {i: library.encode(t or "", add_eos=True) for i, t in enumerate(ODD)}
    decoded = {r["doc_id"]: r["decoded"] for r in sentence_pieces.decode(encoded, model_file).collect()}
    assert decoded == {i: library.decode(found) for i, found in ids.items()}
    assert sentence_pieces.encode(docs.limit(0), model_file).count() == 0
