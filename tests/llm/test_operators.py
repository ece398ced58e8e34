"""Operators for text corpora against libraries, brute force and rows worked out by hand."""

from __future__ import annotations

import base64
import collections
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from trialscope.llm import byte_bpe, decontamination, fingerprints, language_id, license_templates, licenses, near_duplicates, repeats, token_counts, toxicity, url_filter
from trialscope.llm.components import connected_components

TEXT = "doc_id long, text string"

#: Made-up texts for the test: empty, blank, special strings, odd white space, symbols and one long word.
ODD = [None, "", "  ", "<|endoftext|> it's", "a\u00a0b\u2003c\x1cd\x85e", "\ud55c\uae00 12\u00bd \U0001f600 \u2581x \ufffd", "\0", "x" * 3000, "Ab ab AB", "Ab ab AB"]


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _docs(spark, texts):
    """One row per text, with a column whose name an operator also uses."""
    return spark.createDataFrame(list(enumerate(texts)), TEXT).repartition(3)


def _noise(rng, n, letters="abcdefgh", words=True):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(n))


def test_byte_bpe_agrees_with_tiktoken_and_decodes_to_the_text(spark):
    import tiktoken

    with open(_tokenizer("byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, f)}
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode(_docs(spark, ODD), _tokenizer("byte_bpe_50k.tiktoken"))
    for row in encoded.collect():
        assert np.frombuffer(row["ids"], "<u4").tolist() == reference.encode_ordinary(row["text"] or "")
    decoded = byte_bpe.decode(encoded, _tokenizer("byte_bpe_50k.tiktoken"))
    assert {r["doc_id"]: bytes(r["decoded"]).decode() for r in decoded.collect()} == {i: t or "" for i, t in enumerate(ODD)}
    both = byte_bpe.round_trip(_docs(spark, ODD), _tokenizer("byte_bpe_50k.tiktoken"))
    assert both.select("doc_id", "ids").exceptAll(encoded.select("doc_id", "ids")).isEmpty()
    assert both.select("doc_id", "decoded").exceptAll(decoded.select("doc_id", "decoded")).isEmpty() and both.count() == len(ODD)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_are_spliced_without_changing_the_count(name):
    from tokenizers import Tokenizer

    rng = random.Random(1)
    texts = [t or "" for t in ODD] + ["".join(rng.choice("ab '\n\t.,1\u00e9\u0301 <|endoftext|>") for _ in range(900)) for _ in range(60)]
    with open(_tokenizer(name), encoding="utf-8") as f:
        text = f.read()
    whole = Tokenizer.from_str(text)
    expected = [len(whole.encode(t, add_special_tokens=False)) for t in texts]
    assert token_counts.Counter(text).count(texts) == expected
    assert token_counts.Counter(text, chunk=150, overlap=20).count(texts) == expected


def test_token_counts_of_a_table(spark):
    rows = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(_docs(spark, ODD), _tokenizer("word_bpe_49k.json")).collect()}
    assert len(rows) == len(ODD) and rows[0] == rows[1] == (0, 0) and rows[8] == (8, 3)


def test_benchmark_copies_against_brute_force():
    rng = random.Random(2)
    for _ in range(150):
        letters = rng.choice(["ab", "abc"])
        draw = lambda n: [rng.choice(letters).encode() for _ in range(n)]
        items = [(str(i), draw(rng.randint(0, 7))) for i in range(rng.randint(0, 5))]
        document, window = draw(rng.randint(0, 40)), 4
        hit, names = set(), set()
        for name, tokens in items:
            size = min(window, len(tokens))
            for i in range(len(tokens) - size + 1 if size else 0):
                for j in range(len(document) - size + 1):
                    if document[j : j + size] == tokens[i : i + size]:
                        hit.update(range(j, j + size))
                        names.add(name)
        spans, found = decontamination.Automaton(items, window).match(document)
        assert {i for a, b in spans for i in range(a, b)} == hit and found == names


def test_benchmark_copies_are_cut_and_clean_documents_stay(spark, monkeypatch):
    item = "one two three four five six seven eight nine ten eleven"
    clean = "Nothing of it: one two three four five six seven eight nine."
    docs = _docs(spark, ["Keep this text, please. It has many words of its own! " + item.upper() + ". End", item, clean, None, ""])
    items = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "."), (4, "absent words")], "item_id long, text string")
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 50)
    got = {r["doc_id"]: r["text"] for r in decontamination.remove_copies(docs, items).collect()}
    assert got == {0: "Keep this text, please. It has many words of its own! . End", 2: clean, 3: None, 4: ""}
    assert decontamination.find_copies(docs, items.limit(0)).where("size(spans) > 0").count() == 0


def test_copies_are_found_and_cut_by_one_python_worker_per_task(spark):
    items = spark.createDataFrame([("a", "some words")], "item_id string, text string")
    plan = decontamination.remove_copies(_docs(spark, ["text"]), items)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_copies_of_benchmark_items_without_an_id_are_found(spark):
    text = _noise(random.Random(7), 60)
    items = spark.createDataFrame([(None, text), ("a", None)], "item_id string, text string")
    row = decontamination.find_copies(_docs(spark, [text]), items).first()
    assert row["items"] == [""] and row["spans"] == [[0, 60]]


@pytest.mark.parametrize("surroundings,stretch", [(20_000, repeats.STRETCH), (3, 100)])
def test_repeats_against_brute_force(spark, monkeypatch, surroundings, stretch):
    monkeypatch.setattr(repeats, "STRETCH", stretch)
    rng, n = random.Random(5), 12
    base = "".join(rng.choice("abcd\u00e9 ") for _ in range(1500))
    texts = ["", "a" * 60, "ab" * 20, None, "short"]
    for _ in range(80):
        start = rng.randint(0, 1400)
        texts.append(_noise(rng, 4) + base[start : start + rng.randint(0, 40)] + _noise(rng, 4))
    texts += texts[7:9]
    data = [(t or "").encode() for t in texts]
    counts = collections.Counter(d[i : i + n] for d in data for i in range(len(d) - n + 1))
    got = {r["doc_id"]: r for r in repeats.remove_repeats(_docs(spark, texts), length=n, surroundings=surroundings).collect()}
    assert len(got) == len(texts)
    for i, d in enumerate(data):
        gone = np.zeros(len(d) + 1, int)
        for j in range(len(d) - n + 1):
            if counts[d[j : j + n]] > 1:
                gone[j : j + n] = 1
        assert bytes(got[i]["kept"]) == bytes(b for b, g in zip(d, gone) if not g)
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"]) == (len(d), gone.sum(), (np.diff(gone, prepend=0) == 1).sum())


def test_components(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(20)] + [(rng.randint(200, 260), rng.randint(200, 260)) for _ in range(40)]
    least = {n: n for pair in links for n in pair}
    for _ in range(40):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    linked = {n for a, b in links if a != b for n in (a, b)}
    found = connected_components(spark.createDataFrame(links + [(None, 3)], "a long, b long")).collect()
    assert len(found) == len(linked) and {tuple(r) for r in found} == {(n, least[n]) for n in linked}


@pytest.mark.parametrize("part, many", [(near_duplicates.PART, near_duplicates.MANY), (150, 2)])
def test_near_duplicates_against_brute_force(spark, monkeypatch, part, many):
    monkeypatch.setattr(near_duplicates, "PART", part)
    monkeypatch.setattr(near_duplicates, "MANY", many)
    rng = random.Random(6)
    texts = [None, "", " ", "one two", "One  TWO", "one"]
    for _ in range(12):
        words = _noise(rng, 60).split()
        for _ in range(rng.randint(1, 7)):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(60)] = "changed"
            texts.append(" ".join(copy))
    sets = [{tuple(w[i : i + 3]) for i in range(max(len(w) - 2, 1))} if w else set() for w in ((t or "").lower().split() for t in texts)]
    component = list(range(len(texts)))
    for _ in range(10):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(_docs(spark, texts), shingle=3, percent=85).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == component
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r["kept"] == (i == r["component_id"]) for i, r in got.items())


def test_a_common_template_makes_no_cluster(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "MANY", 100)
    rng = random.Random(7)
    template = _noise(rng, 120)
    texts = [f"{template} {_noise(rng, 60)}" for _ in range(400)]
    texts[7] = texts[3] + " more"
    rows = _docs(spark, texts)
    bands = near_duplicates._sketch(rows, 3).select(F.col("doc_id").alias("node"), "bands")
    clusters = near_duplicates._clusters(bands)
    assert clusters.groupBy("component").count().agg(F.max("count")).first()[0] > 200
    assert sorted(map(tuple, near_duplicates._alike(clusters, rows, 3, 85).collect())) == [(3, 3), (7, 3)]


def test_collision_rate_is_the_weighted_similarity():
    rng = random.Random(8)
    sampler = fingerprints.Sampler(samples=2000)
    a = _noise(rng, 200)
    b = fingerprints.edited(a, _noise(rng, 100))
    terms = [collections.Counter(t.encode()[i : i + 5] for i in range(len(t) - 4)) for t in (a, b)]
    expected = (terms[0] & terms[1]).total() / (terms[0] | terms[1]).total()
    assert abs(fingerprints.likeness(sampler.draw(a), sampler.draw(b)) - expected) < 0.05


@pytest.mark.parametrize("size", [2_000, 100_000])
def test_fingerprints_of_long_texts_are_as_alike_as_the_texts(size):
    rng = random.Random(size)
    terms = lambda text: collections.Counter(text[i : i + 5] for i in range(len(text) - 4))
    sampler = fingerprints.Sampler(samples=500)
    errors = []
    for _ in range(5):
        a, b = (_noise(rng, size // 6, "abcdefghijklmnop") for _ in range(2))
        others = b, a[: len(a) // 2] + b[len(b) // 2 :], a[size // 10 :]
        expected = [(terms(a) & terms(o)).total() / (terms(a) | terms(o)).total() for o in others]
        errors.append([fingerprints.likeness(sampler.draw(a), sampler.draw(o)) - e for o, e in zip(others, expected)])
    assert np.abs(np.mean(errors, axis=0)).max() < 0.05  # five standard deviations


def test_one_row_stays_of_each_text_of_an_id(spark):
    texts = [_noise(random.Random(i), 30) for i in range(3)]
    rows = [(1, texts[0], "a"), (1, texts[1], "a"), (1, texts[1], "a"), (2, texts[0], "b"), (3, texts[2], "c"), (None, texts[2], "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place string")
    kept = near_duplicates.keep_one(docs)
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect()), key=str) == sorted(rows[:2] + rows[4:], key=str)


def test_fingerprints_follow_the_next_document(spark):
    texts = ["abcdefgh", "12", "", None, "abcdefgh", "\u00e9" * 9]
    got = fingerprints.compare_with_edits(_docs(spark, texts)).orderBy("doc_id").collect()
    assert [r["edited_text"] for r in got] == ["abcdef12", "12", "", "", "abcdef\u00e9\u00e9", "\u00e9" * 7 + "ab"]
    assert got[0]["fingerprint"] == got[4]["fingerprint"] != "" and got[2]["fingerprint"] == ""
    assert got[2]["near_next"] == 1.0 and got[1]["near_next"] == 0.0 and got[1]["near_edited"] == 1.0
    assert fingerprints.compare_with_edits(_docs(spark, texts).limit(0)).count() == 0


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    apart = language_id.held_out(docs["doc_id"], 4, 2)
    profiles = language_id.learn_profiles(docs.where(~apart))
    found = language_id.identify(docs.where(apart), profiles)
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    odd = language_id.identify(_docs(spark, [None, "", "12 ++", "a"]), profiles).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in odd[:3]] == ["und"] * 3 and odd[3]["lang_pred"] in profiles
    assert language_id.learn_profiles(docs.limit(0)) == {}


def test_rare_labels_are_learnt_from_all_their_documents(spark):
    rng = random.Random(5)
    # Made-up texts for the test; the rare language has a script of its own.
    rows = [(_noise(rng, 5), "common", 0) for _ in range(3000)] + [(_noise(rng, 5, "\u03b1\u03b2\u03b3\u03b4") + " vilest", "rare", 1) for _ in range(12)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string, toxic int")
    profiles = language_id.learn_profiles(docs, most=100)
    assert profiles == language_id.learn_profiles(docs.where("lang = 'rare'")) | {"common": profiles["common"]}
    weights = toxicity.learn(docs.drop("toxic"), docs, most=100)
    scores = {r["text"]: r["score"] for r in toxicity.score(spark.createDataFrame([("vilest",), ("abc",)], "text string"), weights).collect()}
    assert len(weights) > 1 and scores["vilest"] > 10 * scores["abc"]


def test_toxicity_of_held_out_documents(spark):
    # Made-up insults for the test, among words without meaning; one label in twenty is wrong.
    rng = random.Random(9)
    rows = []
    for i in range(900):
        toxic = i % 5 == 0
        words = _noise(rng, 40).split() + [rng.choice(["zzbad", "zzworse", "qqawful"]) for _ in range(3 * toxic)]
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(toxic != (rng.random() < 0.05)), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, truth int")
    weights = toxicity.learn(docs.drop("toxic"), docs.where("doc_id % 3 > 0"))
    scored = toxicity.score(docs.where("doc_id % 3 = 0"), weights)
    assert scored.where("int(score >= 0.7) = truth").count() >= 0.97 * scored.count()
    odd = [r["score"] for r in toxicity.score(_docs(spark, [None, "", "zzbad"]), weights).orderBy("doc_id").collect()]
    assert odd[0] == odd[1] < 0.5 < odd[2]
    assert toxicity.learn(docs, docs.limit(0)) == {"": -5.0}


def test_url_rules_and_classifier(spark):
    # Made-up addresses for the test.
    labelled = [(f"http://{h}{i}.example.net/p/{i}", b) for i in range(20) for h, b in (("cheap-pills", 1), ("library", 0))]
    model = url_filter.train(spark.createDataFrame(labelled + [(None, 1)], "url string, blocked int"))
    urls = [
        "HTTP://WWW.Example.ORG/es/1?q#f", "http://example.org/en/1", "https://notorg/x", "https://a.org", "x://cheap-pills9.example.net?/a://b",
        "http://library.example.net/es/", None, "no scheme", "",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_filter.judge(pages, {"org/": "allow", "example.org/es/": "block"}, model).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"]) for r in got] == [
        ("www.example.org", "/es/1", "example.org/es/"), ("example.org", "/en/1", "org/"), ("notorg", "/x", None), ("a.org", "", None),
        ("cheap-pills9.example.net", "", None), ("library.example.net", "/es/", None), ("", "", None), ("", "", None), ("", "", None),
    ]
    assert [r["verdict"] for r in got[:2]] == ["block", "allow"] and [r["verdict"] for r in got[4:6]] == ["block", "allow"]


def test_licences_are_inherited_from_the_nearest_folder(spark):
    templates = spark.createDataFrame(
        [("MIT", "Released under the MIT License."), ("Apache-2.0", "Licensed under the Apache License, Version 2.0.")], "license string, text string"
    )
    files = [
        ("a/LICENSE", "x\nReleased under the MIT License.\ny"), ("a/b/c.py", "text"), ("a/b/LICENSE.txt", "licensed under the Apache License, version 2.0"),
        ("a/b/own.py", "# Released under the MIT License\n"), ("a/bc/d.py", None), ("e.py", "A license to drive, unlike all else"), (None, "Released under the MIT License."),
        ("a/b/c.py", "text"),
    ]
    got = licenses.scan(spark.createDataFrame(files, "path string, text string"), templates).collect()
    assert sorted(((r["path"] or "", r["license"], r["origin"]) for r in got), key=str) == sorted([
        ("a/LICENSE", "MIT", "own"), ("a/b/c.py", "Apache-2.0", "inherited"), ("a/b/c.py", "Apache-2.0", "inherited"), ("a/b/LICENSE.txt", "Apache-2.0", "own"),
        ("a/b/own.py", "MIT", "own"), ("a/bc/d.py", "MIT", "inherited"), ("e.py", None, None), ("", None, None),
    ], key=str)
    assert licenses.scan(spark.createDataFrame([], "path string, text string"), templates).count() == 0


def test_files_with_terms_of_their_own_do_not_inherit(spark):
    templates = [("MIT", "Released under the MIT License."), ("reserved", "All rights reserved."), ("public domain", "Released into the public domain.")]
    # Made-up files for the test.
    files = {
        "a/LICENSE": ("Released under the MIT License.", "MIT", "own"),
        "a/reserved.py": ("x\n# All rights reserved.", "reserved", "own"),
        "a/free.py": ("Released into the public domain", "public domain", "own"),
        "a/both.py": ("All rights reserved.\n# released under the MIT license, see there", "MIT", "own"),
        "a/other.py": ("Subject to the house license of Example Ltd", None, None),
        "a/holder.py": ("# Copyright 2020 A. Nonymous\n# See the LICENSE file.", "MIT", "inherited"),
        "a/b/LICENSE": ("Subject to the house license of Example Ltd", None, None),
        "a/b/c.py": ("text", None, None),
    }
    rows = spark.createDataFrame([(path, text) for path, (text, *_) in files.items()], "path string, text string")
    got = licenses.scan(rows, spark.createDataFrame(templates, "license string, text string")).collect()
    assert {r["path"]: (r["license"], r["origin"]) for r in got} == {path: tuple(expected) for path, (_, *expected) in files.items()}


def test_usual_notices_headers_and_full_texts_are_recognised(spark):
    templates = license_templates.templates(spark)
    full = {r["license"]: r["text"] for r in templates.where("length(text) > 700 and text like '%\\n%'").collect()}
    apache = next(text for name, text in license_templates.NOTICES if name == "Apache-2.0").replace(". ", ".\n\n  ").replace("; ", ";\n  ")
    # Made-up files for the test.
    files = {f"full/{name}/LICENSE": (text.replace("<year>", "2020").replace("<copyright holders>", "A. Nonymous"), name) for name, text in full.items()} | {
        "a/LICENSE": ("MIT License", "MIT"), "a/x.py": ("text", "MIT"), "b/COPYING": ("GNU GENERAL PUBLIC LICENSE\n", "GPL-3.0"), "b/x.py": ("text", "GPL-3.0"),
        "c/COPYING": ("  GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991", "GPL-2.0"),
        "a/1.py": ("# SPDX-License-Identifier: Apache-2.0\nimport os", "Apache-2.0"), "a/2.c": ("/* SPDX-License-Identifier: GPL-2.0-or-later */", "GPL-2.0"),
        "a/3.py": ("# SPDX-License-Identifier: EUPL-1.2", None), "a/4.rs": ("// SPDX-License-Identifier: (EUPL-1.2 OR MIT)", "MIT"),
        "b/1.c": (f"/*\n  Copyright 2020 A. Nonymous\n\n  {apache}\n*/\nint main() {{}}", "Apache-2.0"),
        "b/2.py": ("#!/bin/python\n# " + full["MIT"].replace("\n", "\n# ") + "\nimport os\nprint(os.name)", "MIT"),
    }
    rows = spark.createDataFrame([(path, text) for path, (text, _) in files.items()], "path string, text string")
    assert {r["path"]: r["license"] for r in licenses.scan(rows, templates).collect()} == {path: name for path, (_, name) in files.items()}


def test_pipeline_stages_keep_columns_and_clean_documents(spark, sf0001):
    import corpus_pipeline
    from pyspark.sql import functions as F

    docs = spark.read.parquet(f"{sf0001}/documents.parquet").withColumns({"score": F.lit("mine"), "n_bytes": F.lit("mine"), "items": F.col("lang")})
    odd = spark.createDataFrame([(-1, None, "en"), (-2, "", None), (None, "Was it the one that he had on?", "en")], "doc_id long, text string, lang string")
    docs = docs.unionByName(odd, allowMissingColumns=True).unionByName(docs.limit(3))
    before = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, sf0001)
        assert after.columns == docs.columns and [t for _, t in after.dtypes] == [t for _, t in docs.dtypes]
        before = corpus_pipeline.stored(after, "corpus")
        assert before.count() > 100 and before.where("score <> 'mine' or n_bytes <> 'mine'").count() == 0
    last = corpus_pipeline.STAGES[-1][1](spark, before, sf0001)
    digest = lambda df: sorted(hashlib.sha256((r["text"] or "").encode()).hexdigest() for r in df.select("text").collect())
    assert digest(last) == digest(before) and last.where("n_tokens is null").count() == 0
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, sf0001).count() == 0
