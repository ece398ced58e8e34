"""Incremental warehouse refresh driven by the page stream.

A run feeds every page file not yet seen into the table of pages (a resumable
stream, see ``ingest``), merges the page versions into the raw records, and
rebuilds the warehouse from the merged records. Dense keys follow a global
order, so they may shift when members are added; dimensions, fact and
bridges are therefore rebuilt together, in dependency order. Each rebuild
goes to a new version folder, so a run that stops half-way leaves earlier
versions untouched and the next run simply builds again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from trialscope.plans.landing import upsert_records
from trialscope.plans.warehouse import Warehouse
from trialscope.sources.schemas import RAW_NAMES
from trialscope.streaming.ingest import PageIngest


def refresh_warehouse(
    spark: SparkSession,
    source: str,
    extract: DataFrame,
    condition_map: DataFrame,
    folder: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process unseen page files, merge and rebuild; return ``model``, ``row_count`` of the new build."""
    folder = folder.rstrip("/")
    ingest = PageIngest(spark, f"{folder}/pages")
    ingest.run(source, f"{folder}/checkpoint", glob, max_files_per_trigger)
    version = uuid.uuid4().hex
    records_path = f"{folder}/records/version={version}"
    upsert_records(extract, ingest.page_rows()).write.mode("errorifexists").parquet(records_path)
    records = spark.read.parquet(records_path).select(RAW_NAMES)
    built = Warehouse(records, condition_map).build(f"{folder}/warehouse/version={version}")
    return built.row_counts()
