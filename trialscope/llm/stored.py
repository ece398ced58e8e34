"""Intermediate results as tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trialscope.sources.storage import fresh_dir

#: While a table is written: its shuffle files go once it is complete, and tasks hand less text to Python at once.
SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

#: Bytes of a Parquet row group, which a task holds until it is full.
ROW_GROUP = 16 << 20


def stored(frame: DataFrame, job: str) -> DataFrame:
    """Write a result once and read it back, so that later steps don't compute it again.

    The table lies below `spark.checkpoint.dir`, where it outlives executors.
    """
    path = fresh_dir(frame.sparkSession, job)
    conf = frame.sparkSession.conf
    before = {key: conf.get(key, None) for key in SETTINGS}
    for key, value in SETTINGS.items():
        conf.set(key, value)
    try:
        frame.write.option("parquet.block.size", ROW_GROUP).parquet(path)
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
