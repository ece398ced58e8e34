"""Scans of the input tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.sources.schemas import (
    CONDITION_MAP_SCHEMA,
    PAGE_FILES_SCHEMA,
    RAW_NAMES,
    RAW_SCHEMA,
)


def table_path(folder: str, name: str) -> str:
    """The Parquet file or folder of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _read_declared(spark: SparkSession, path: str, schema) -> DataFrame:
    df = spark.read.schema(schema).parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_trial_extract(spark: SparkSession, path: str) -> DataFrame:
    """The flat study extract with its 28 declared columns."""
    return _read_declared(spark, path, RAW_SCHEMA).select(RAW_NAMES)


def read_condition_map(spark: SparkSession, path: str) -> DataFrame:
    """The two-column condition spelling map."""
    return _read_declared(spark, path, CONDITION_MAP_SCHEMA)


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed registry result pages, one row per landed file."""
    return _read_declared(spark, path, PAGE_FILES_SCHEMA)


def read_mapping_csv(spark: SparkSession, path: str) -> DataFrame:
    """A condition map kept as a two-column CSV file with a header line."""
    return spark.read.schema(CONDITION_MAP_SCHEMA).option("header", True).csv(path)
