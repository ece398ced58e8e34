"""Search of trials by the words of their titles and summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialscope.sources.files import write_table

TEXTS = ["brief_title", "official_title", "brief_summary"]
SEARCHES = ["healthy volunteers pharmacokinetics", "children oral infusion", "overall survival biomarker"]

#: The usual constants of BM25: how soon repeated words stop adding, and how much long texts are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words(text: Column) -> Column:
    """The runs of Unicode letters and digits in a text, lower-cased."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{Nd}]+)")), F.lower)


def occurrences(ordered: str) -> Column:
    """Each ``word`` of a column of sorted words with its ``occurrences``; a last element is null."""
    place = lambda word, i: F.when(~F.get(ordered, i + 1).eqNullSafe(word), F.struct(word.alias("word"), (i + 1).alias("end")))
    lasts = F.array_compact(F.transform(ordered, place))
    before = F.concat(F.array(F.lit(0)), lasts["end"])
    return F.zip_with(lasts, before, lambda last, end: F.struct(last["word"].alias("word"), (last["end"] - end).cast("long").alias("occurrences")))


def write_word_index(extract: DataFrame, folder: str) -> None:
    """Write an inverted index of the trials' texts below ``folder``.

    ``words`` has one row per word and document: how often it occurs there and how
    long the document is. It is sorted by word and trial, so that a search reads only
    the row groups that may hold its words. ``documents`` has the number of documents
    and their mean length. Equal rows of a trial are one document.

    Words are counted within each row, so that no text is moved, and the index's
    rows are moved once: sorting them brings those of equal documents together.
    """
    found = F.flatten(F.array(*[F.coalesce(words(F.col(c)), F.array().cast("array<string>")) for c in TEXTS]))
    document = F.xxhash64("nct_id", *TEXTS, *[F.isnull(c) for c in TEXTS])  # a hash alone passes over nulls
    read = extract.select("nct_id", document.alias("document"), F.sort_array(found).alias("words"))
    counted = read.select("nct_id", "document", F.size("words").alias("length"), F.inline(occurrences("words"))).where("word is not null")
    index = counted.repartitionByRange("word", "nct_id", "document").distinct().sortWithinPartitions("word", "nct_id")
    index.select("word", "nct_id", "document", "length", "occurrences").write.parquet(f"{folder}/words")
    total = extract.sparkSession.read.parquet(f"{folder}/words").agg(F.coalesce(F.sum("occurrences"), F.lit(0)).alias("total"))
    documents = read.select("nct_id", "document").distinct().agg(F.count(F.lit(1)).alias("n"))
    documents.crossJoin(total).select("n", F.try_divide("total", "n").alias("mean_length")).write.parquet(f"{folder}/documents")


def search_index(spark: SparkSession, folder: str, searches: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` most relevant trials of each search by BM25, from an index below ``folder``.

    A trial is as relevant as its best document. Scores have six decimals; ties go
    to the smaller id.
    """
    n, mean_length = spark.read.parquet(f"{folder}/documents").first()
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    asked = asked.select("search", F.explode(F.array_distinct(words(F.col("search")))).alias("word"))
    sought = [r["word"] for r in asked.select("word").distinct().collect()]
    hits = spark.read.parquet(f"{folder}/words").where(F.col("word").isin(sought))
    spread = hits.groupBy("word").agg(F.count(F.lit(1)).alias("d"))
    f, d = F.col("occurrences"), F.col("d")
    rarity = F.log(1 + (n - d + 0.5) / (d + 0.5))
    held_back = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean_length))
    scored = (
        hits.join(F.broadcast(spread), "word")  # one row per word of the searches
        .withColumn("part", rarity * (SATURATION + 1) * f / (f + held_back))
        .join(F.broadcast(asked), "word")
        .groupBy("search", "nct_id", "document")
        .agg(F.sum("part").alias("score"))
        .groupBy("search", "nct_id")
        .agg(F.round(F.max("score"), 6).alias("score"))
    )
    rank = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "nct_id"))
    return scored.where("score > 0").withColumn("rank", rank).where(F.col("rank") <= k).select("search", "rank", "nct_id", "score")


def conditions_named_in_text(extract: DataFrame, spellings: DataFrame, listed: DataFrame) -> DataFrame:
    """Conditions that a trial's title or summary names, but its conditions field doesn't list.

    ``spellings`` has the columns ``condition_name_raw`` and
    ``condition_name_normalized``, ``listed`` has ``nct_id`` and ``condition_name``. A
    text names a condition if it holds all words of a spelling in a row. Texts are
    cut into runs of as many words as some spelling has, and equal runs count once. The
    spellings are far smaller than the texts, so Spark usually broadcasts them
    and moves no text.
    """
    phrase = lambda c: F.array_join(words(F.col(c)), " ")
    named = spellings.select(phrase("condition_name_raw").alias("phrase"), phrase("condition_name_normalized").alias("condition"))
    named = named.where("phrase != '' and condition != ''").distinct().withColumn("size", F.size(F.split("phrase", " ")))
    sizes = sorted(r[0] for r in named.select("size").distinct().collect())
    texts = F.array(*[F.struct(F.lit(c != "brief_summary").alias("in_title"), words(F.col(c)).alias("words")) for c in TEXTS])
    cut = extract.select("nct_id", F.inline(texts)).where(F.size("words") > 0)

    def runs(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.size("words") - (size - 1))
        return F.when(F.size("words") >= size, F.transform(starts, lambda i: F.array_join(F.slice("words", i, size), " ")))

    none = F.array().cast("array<string>")
    every = F.array_distinct(F.flatten(F.array(*[F.coalesce(runs(size), none) for size in sizes]))) if sizes else none
    found = cut.select("nct_id", "in_title", F.explode(every).alias("phrase")).join(named, "phrase")
    known = listed.select("nct_id", phrase("condition_name").alias("condition")).distinct()
    return found.groupBy("nct_id", "condition").agg(F.max("in_title").alias("in_title")).join(known, ["nct_id", "condition"], "left_anti")
