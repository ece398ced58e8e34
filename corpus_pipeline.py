"""Prepare the table `documents` for training, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and
the folder of tables. Its result is written as Parquet and read again for the
next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm import byte_bpe, decontamination, language_id, near_duplicates, repeats
from trialscope.llm.stored import stored


def _packed(docs: DataFrame) -> DataFrame:
    """Id and text, and all columns but the text as one, so that no name clashes with an operator's."""
    rest = F.struct(*[c for c in docs.columns if c != "text"]).alias("rest")
    return docs.select("doc_id", "text", rest)


def _unpacked(found: DataFrame, columns: list[str], *more: str) -> DataFrame:
    """The columns of documents again, `n_chars` following the text."""
    taken = {c: F.col("rest")[c] for c in columns if c != "text"} | {"text": F.col("text")}
    if "n_chars" in taken:
        taken["n_chars"] = F.coalesce(F.length("text").cast("long"), taken["n_chars"])
    return found.select(*[taken[c].alias(c) for c in columns if c not in more], *more)


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents written in one of the languages that the labelled documents have."""
    found = language_id.identify(_packed(docs), language_id.learn_profiles(docs))
    known = found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= language_id.LEAST))
    return _unpacked(known, docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that occur more than once; the documents stay."""
    found = repeats.remove_repeats(_packed(docs))
    whole_characters = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    return _unpacked(found.withColumn("text", F.when(F.col("n_removed") > 0, whole_characters).otherwise(F.col("text"))), docs.columns)


def remove_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages copied from benchmark items, and documents that mostly consist of them."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _unpacked(decontamination.remove_copies(_packed(docs), items), docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of each document as `tokens` and their number; `text` is what they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = byte_bpe.round_trip(_packed(docs), ranks, ids="tokens").withColumn("text", F.col("decoded").cast("string"))
    return _unpacked(found.withColumn("n_tokens", (F.octet_length("tokens") / 4).cast("long")), docs.columns, "tokens", "n_tokens")


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark decontamination", remove_benchmark_copies),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus")
    return docs
