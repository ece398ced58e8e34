"""What the corpus jobs return over small tables: digests, counts and flags against plain Python."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import struct
import zlib

import pytest

from trialscope.llm import byte_bpe, queries
from trialscope.sources.storage import fresh_dir

sha = lambda data: hashlib.sha256(data).hexdigest()
apart = lambda doc_id, parts, part: zlib.crc32(str(doc_id).encode()) % parts == part


def _words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    # Made-up texts for the test: odd ones, one with a benchmark item, and some long or toxic ones in two scripts.
    passage = _words(rng, 12)
    odd = [None, "", " ", "<s> it's é▁\U0001f600\0", f"Some {passage.upper()} end", passage, _words(rng, 3000)]
    return odd + [_words(rng, 30, "abcdefgh" if i % 2 else "αβγδεζηθ") + " zzvile" * (i % 5 == 0) for i in range(300)]


@pytest.fixture(scope="module")
def folder(spark, texts):
    path = fresh_dir(spark, "query_tests")
    save = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    langs = [None] * 7 + ["en" if i % 2 else "el" for i in range(300)]
    save("documents", [(i, t, lang, "extra") for i, (t, lang) in enumerate(zip(texts, langs))], "doc_id long, text string, lang string, source string")
    save("benchmark", [("b", texts[5]), ("a", texts[5]), ("c", "not there at all"), (None, None)], "item_id string, text string")
    save("labels", [(i + 7, 1, int(i % 5 == 0)) for i in range(300)], "doc_id long, quality int, toxic int")
    return path


def _rows(frame):
    return {r["doc_id"]: r.asDict() for r in frame.collect()}


def test_tokens_of_three_tokenizers(spark, folder, texts):
    import sentencepiece
    import tiktoken
    from tokenizers import Tokenizer

    file = lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(file("byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, f)}
    ordinary = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    pieces = sentencepiece.SentencePieceProcessor(model_file=file("piece_bpe_32k.model"))
    words = Tokenizer.from_file(file("word_bpe_49k.json"))
    by_bytes, by_pieces, counts = map(_rows, (f(spark, folder) for f in (
        queries.byte_bpe_round_trip, queries.sentence_piece_round_trip, queries.document_token_counts)))
    assert len(by_bytes) == len(by_pieces) == len(counts) == len(texts)
    for i, text in enumerate(t or "" for t in texts):
        ids, data = ordinary(text), text.encode()
        assert by_bytes[i] == {"doc_id": i, "n_tokens": len(ids), "ids_sha256": sha(struct.pack(f"<{len(ids)}I", *ids)), "decoded_sha256": sha(data)}
        ids = pieces.encode(text, add_eos=True)
        decoded = sha(pieces.decode(ids).encode())
        assert by_pieces[i] == {"doc_id": i, "n_tokens": len(ids), "ids_sha256": sha(" ".join(map(str, ids)).encode()), "decoded_sha256": decoded}
        n = len(words.encode(text, add_special_tokens=False).ids)
        assert counts[i] == {"doc_id": i, "n_bytes": len(data), "n_tokens": n, "over_limit": n > 2048}
    assert counts[6]["over_limit"]


def test_benchmark_copies(spark, folder, texts):
    found = _rows(queries.benchmark_copies(spark, folder))
    copied = {i for i, r in found.items() if r["contaminated"]}
    assert copied == {4, 5} and len(found) == len(texts)
    expected = {"n_hit": 12, "n_items": 2, "items_sha256": sha(b"a,b"), "contaminated": True}
    assert found[4] == {"doc_id": 4, "n_words": 14, **expected} and found[5] == {"doc_id": 5, "n_words": 12, **expected}
    assert found[0] == {"doc_id": 0, "n_words": 0, "n_hit": 0, "n_items": 0, "items_sha256": sha(b""), "contaminated": False}


def test_languages_and_toxicity_of_held_out_documents(spark, folder, texts):
    langs, scores = _rows(queries.document_languages(spark, folder)), _rows(queries.document_toxicity(spark, folder))
    assert len(langs) == len(scores) == len(texts) and langs[0]["lang_pred"] == "und"
    for i in range(len(texts)):
        assert langs[i]["held_out"] == apart(i, 4, 2) and scores[i]["held_out"] == apart(i, 3, 1)
        assert scores[i]["predicted"] == int(scores[i]["score"] >= 0.7)
        if i >= 7:
            assert langs[i]["lang_pred"] == ("en" if (i - 7) % 2 else "el")
            assert scores[i]["predicted"] == int((i - 7) % 5 == 0)
