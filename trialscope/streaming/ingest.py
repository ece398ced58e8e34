"""Resumable Structured Streaming ingest of landed registry page files.

Page files land in a folder as Parquet files of landed pages (one row per
landed file, the schema of ``PAGE_FILES_SCHEMA``). A stream over that folder
runs with ``trigger(availableNow=True)``: each start processes only files
the checkpoint has not seen, then stops.

Spark's Parquet sink appends each landed file's parsed page to one table, once
even if a batch is redone after a stop. Which landing of a page counts is decided
when the table is read: the earliest valid one by ``fetched_at``, then
``file_id``, whatever order files arrived in.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.sources.files import write_table
from trialscope.sources.pages import explode_studies, flatten_studies, last_update_date, parse_pages, quarantine, repeated_landings
from trialscope.sources.schemas import PAGE_DDL, PAGE_FILES_SCHEMA, RAW_NAMES
from trialscope.sources.storage import fresh_dir

#: The table of parsed pages, as ``parse_pages`` gives them.
PARSED_SCHEMA = (
    f"file_id bigint, run_id bigint, page_number int, fetched_at timestamp, http_status int, page {PAGE_DDL}, valid boolean, reason string"
)

#: Beyond any file's age: by default a stream skips late files a week older than the newest it has seen.
MAX_FILE_AGE = "200000d"


def page_file_stream(
    spark: SparkSession,
    source: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of landed page rows from the Parquet files in ``source`` (declared schema)."""
    reader = spark.readStream.schema(PAGE_FILES_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame of ``schema`` before its first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


class PageIngest:
    """The page stream and the table of parsed pages that it appends to under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.path = f"{folder.rstrip('/')}/pages"

    def run(self, source: str, checkpoint: str, glob: str | None = None, max_files_per_trigger: int | None = None) -> None:
        """Process every file of ``source`` not yet seen by ``checkpoint``, then stop."""
        parsed = parse_pages(page_file_stream(self.spark, source, glob, max_files_per_trigger))
        sink = parsed.writeStream.format("parquet").option("path", self.path).option("checkpointLocation", checkpoint)
        sink.trigger(availableNow=True).start().awaitTermination()

    def pages(self) -> DataFrame:
        """Every landed file with its parsed page, whether it is valid, and why not."""
        return self.spark.read.schema(PARSED_SCHEMA).parquet(self.path)

    def page_rows(self) -> DataFrame:
        """Studies of each page's earliest valid landing, with version facts.

        The ids of repeated landings are written first: their size is then known, and
        leaving them out needs no shuffle of pages.
        """
        repeated = write_table(repeated_landings(self.pages()), fresh_dir(self.spark, "repeated_landings"))
        chosen = self.pages().filter("valid").join(repeated, "file_id", "left_anti")
        facts = ["run_id", "page_number", "fetched_at", "file_id"]
        studies = explode_studies(chosen, keep=facts).withColumn("last_update_date", last_update_date(F.col("study")))
        return flatten_studies(studies, keep=[*facts, "last_update_date"])

    def raw_table(self) -> DataFrame:
        """The raw table: the 28 columns of every study of every page's earliest valid landing."""
        return self.page_rows().select(RAW_NAMES)

    def status_counts(self) -> DataFrame:
        """Landed studies per status; only the status is read from the pages."""
        return self.page_rows().groupBy("overall_status").agg(F.count(F.lit(1)).alias("n_studies"))

    def quarantined(self) -> DataFrame:
        """The broken files with the reason each one was set aside."""
        return quarantine(self.pages())


def run_progress(
    spark: SparkSession,
    source: str,
    folder: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Files, broken files and studies landed per extract run and hour of ``fetched_at``.

    A stateful streaming aggregation over hour windows, emitted in update
    mode. No watermark: files landing days late still count in their own
    hour. Its state holds one row per (run, hour) and lives in the
    checkpoint, so a restart resumes the counts without counting a file
    twice. Each batch appends its updated rows; the result is the newest value of
    every (run, hour), which a batch that is redone only repeats.
    """
    folder = folder.rstrip("/")
    parsed = parse_pages(page_file_stream(spark, source, glob, max_files_per_trigger))
    hourly = parsed.groupBy("run_id", F.window("fetched_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(~F.col("valid")).alias("n_broken"),
        F.sum(F.when(F.col("valid"), F.size("page.studies")).otherwise(0)).cast("long").alias("n_studies"),
    )
    counts = ["n_files", "n_broken", "n_studies"]

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("run_id", F.col("w.start").alias("window_start"), *counts, F.lit(batch_id).cast("long").alias("batch"))
        rows.write.mode("append").parquet(f"{folder}/updates")

    q = (
        hourly.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    schema = "run_id bigint, window_start timestamp, n_files bigint, n_broken bigint, n_studies bigint, batch bigint"
    updates = read_or_empty(spark, f"{folder}/updates", schema)
    latest = updates.groupBy("run_id", "window_start").agg(F.max_by(F.struct(*counts), "batch").alias("v"))
    return latest.select("run_id", "window_start", *[f"v.{c}" for c in counts])
