"""Text and Parquet sinks: the raw CSV format, mart export and publishing."""

from __future__ import annotations

import time
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialscope.functions.text import blank_to_null, one_line
from trialscope.sources.schemas import RAW_SCHEMA

_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}


def to_raw_text(df: DataFrame) -> DataFrame:
    """Every column as the text the raw CSV holds: LF to space, CR dropped, booleans True/False."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.BooleanType):
            text = F.when(c, F.lit("True")).when(~c, F.lit("False"))
        elif isinstance(f.dataType, T.StringType):
            text = one_line(c)
        else:
            text = c.cast("string")
        cols.append(text.alias(f.name))
    return df.select(cols)


def write_raw_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the raw table as CSV: a header line, every non-NULL value quoted,
    quotes doubled, NULL as an empty unquoted field, spaces kept.

    Spark's writer quotes all fields or those in need of it, NULL among the
    former. The lines are therefore put together first and written as a single
    column, with a separator and a quote that no text holds.
    """
    text = to_raw_text(df)
    quoted = [F.coalesce(F.concat(F.lit('"'), F.replace(F.col(c), F.lit('"'), F.lit('""')), F.lit('"')), F.lit("")) for c in text.columns]
    header = ",".join(f'"{c}"' for c in text.columns)
    (
        text.select(F.concat_ws(",", *quoted).alias(header))
        .write.mode(mode)
        .options(header="true", encoding="UTF-8", sep="\uffff", quote="\ufffe", escape="\ufffe")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_raw_csv(spark: SparkSession, path: str, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Read a raw CSV folder with the declared schema; empty text reads back as NULL."""
    df = (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .option("mode", "FAILFAST")
        .option("multiLine", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        cols.append((blank_to_null(c) if isinstance(f.dataType, T.StringType) else c).alias(f.name))
    return df.select(cols)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as a Parquet table and return the table read back from storage."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def publish(df: DataFrame, name: str, kind: str = "view", path: str | None = None) -> DataFrame:
    """Publish a model as a temporary view, or as a new Parquet table at ``path``."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if kind == "table":
        if path is None:
            raise ValueError("a table needs a path")
        return write_table(df, path)
    raise ValueError(f"unknown kind {kind!r}")


def free_name(spark: SparkSession, name: str) -> None:
    """Make ``name`` free for a new relation, whatever it stands for now, without deleting any file.

    Views and tables that only refer to files are dropped. A table that owns
    its files is renamed to ``<name>_replaced_<number>`` and stays readable.
    """
    if "." not in name:
        spark.catalog.dropTempView(name)
    if not spark.catalog.tableExists(name):
        return
    kind = spark.catalog.getTable(name).tableType
    if kind == "MANAGED":
        spark.sql(f"ALTER TABLE {name} RENAME TO {name}_replaced_{time.time_ns()}")
    else:
        spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {name}")


def publish_table(df: DataFrame, name: str, path: str) -> None:
    """Write a new table at ``path`` and let ``name`` stand for it from now on.

    The name refers to the files without owning them, so that replacing it
    deletes none.
    """
    df.write.mode("errorifexists").parquet(path)
    free_name(df.sparkSession, name)
    df.sparkSession.catalog.createTable(name, path=path, source="parquet")


def publish_view(df: DataFrame, name: str, path: str) -> None:
    """Let ``name`` be a view of ``df`` that other sessions see too.

    A lasting view can't hold a DataFrame's plan, so it reads the rows written at ``path``.
    """
    df.write.mode("errorifexists").parquet(path)
    free_name(df.sparkSession, name)
    df.sparkSession.sql(f"CREATE VIEW {name} AS SELECT * FROM parquet.`{path}`")


def export_marts(marts: Mapping[str, DataFrame], folder: str, schema: str = "marts", parallel: int = 4) -> dict[str, str]:
    """Write each mart to its own Parquet folder named after it, inside a new export ``folder``.

    An export never deletes: each run writes a new folder. Once all marts are
    written, the tables ``<schema>.<mart>`` stand for them, so a dashboard that
    reads these names always sees the newest export and no older row. The marts
    are independent, so their write jobs are submitted together.
    """
    paths = {name: f"{folder.rstrip('/')}/{name}" for name in marts}

    def write(name: str) -> None:
        marts[name].write.mode("errorifexists").parquet(paths[name])

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(write, marts))
    spark = next(iter(marts.values())).sparkSession
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    for name, path in paths.items():
        free_name(spark, f"{schema}.{name}")
        spark.catalog.createTable(f"{schema}.{name}", path=path, source="parquet")
    return paths
