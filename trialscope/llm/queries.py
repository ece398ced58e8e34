"""Corpus jobs over the tables `documents`, `benchmark`, `labels` and `embeddings` in a folder.

Each function takes a session and the folder and returns one row per document,
or per vector and component. Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm import byte_bpe, decontamination, fingerprints, language_id, near_duplicates, repeats, sentence_pieces, token_counts, toxicity, whitening


def _table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet").select(*columns)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with byte-level BPE, decode the ids, and return digests of both."""
    found = byte_bpe.round_trip(_table(spark, folder, "documents", "doc_id", "text"), _tokenizer("byte_bpe_50k.tiktoken"))
    return found.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of every document and flag those beyond a context of 2,048 tokens."""
    counted = token_counts.count_tokens(_table(spark, folder, "documents", "doc_id", "text"), _tokenizer("word_bpe_49k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))


def benchmark_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Find the words of every document that are copied from benchmark items."""
    docs = _table(spark, folder, "documents", "doc_id", "text")
    found = decontamination.find_copies(docs, _table(spark, folder, "benchmark", "item_id", "text"))
    n_hit = decontamination.hit_words()
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited form of it, and compare them and the next document."""
    found = fingerprints.compare_with_edits(_table(spark, folder, "documents", "doc_id", "text"))
    return found.withColumn("edited_text", F.sha2(F.col("edited_text").cast("binary"), 256)).withColumnRenamed("edited_text", "edited_sha256")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document from profiles of three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents", "doc_id", "text", "lang")
    apart = language_id.held_out(F.col("doc_id"), 4, 2)
    profiles = language_id.learn_profiles(docs.where(~apart))
    return language_id.identify(docs.select("doc_id", apart.alias("held_out"), "text"), profiles).drop("text")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose sets of three-word shingles share at least 85 % of their union."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents", "doc_id", "text"), shingle=3, percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every string of 200 bytes that occurs more than once from all documents."""
    found = repeats.remove_repeats(_table(spark, folder, "documents", "doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, learning from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents", "doc_id", "text")
    apart = language_id.held_out(F.col("doc_id"), 3, 1)
    weights = toxicity.learn(docs, _table(spark, folder, "labels", "doc_id", "toxic").where(~apart))
    scored = toxicity.score(docs.withColumn("held_out", apart), weights).select("doc_id", "held_out", "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def sentence_piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with a sentencepiece model, decode the ids, and return digests of both."""
    model = _tokenizer("piece_bpe_32k.model")
    encoded = sentence_pieces.encode(_table(spark, folder, "documents", "doc_id", "text"), model, end=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"), "ids"
    )
    decoded = sentence_pieces.decode(encoded, model)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten every embedding: one row per vector and leading component, with what the component explains."""
    vectors = _table(spark, folder, "embeddings", "vec_id", "embedding")
    model = whitening.fit(vectors, components=4)
    rows = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = [v / model.total_variance for v in model.variances] if model else []
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(explained).cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )
