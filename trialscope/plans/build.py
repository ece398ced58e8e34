"""Whole-warehouse jobs: build, export, raw CSV round trip and the report pack."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.plans import checks, reports
from trialscope.plans.warehouse import MART_NAMES, Warehouse
from trialscope.sources.files import export_marts, publish_table, publish_view, read_raw_csv, write_raw_csv


def build_trial_warehouse(wh: Warehouse, folder: str) -> DataFrame:
    """Write all fourteen models under ``folder``; one row per model with its row count."""
    return wh.build(folder).row_counts()


def export_mart_folders(wh: Warehouse, folder: str) -> DataFrame:
    """Write the twelve marts as Parquet folders, read each back and count its rows."""
    paths = export_marts(wh.marts(), folder)
    spark = wh.spark
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("mart"), "row_count"
        )
        for name, path in paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_csv_round_trip(raw: DataFrame, folder: str) -> DataFrame:
    """Write the raw extract as the quoted CSV format and read it back with the declared schema."""
    write_raw_csv(raw, folder)
    return read_raw_csv(raw.sparkSession, folder)


def publish_relations(wh: Warehouse, folder: str) -> DataFrame:
    """Publish the raw table and the fourteen models by name, staging as a view and all others as tables.

    Whatever a name stood for before is replaced, and other sessions see the new relations. Output: ``relation``,
    ``kind`` and ``row_count``, read back through the name.
    """
    tables = {"raw_trials": wh.raw, "int_condition_normalized": wh.condition_normalized, **wh.marts()}
    for name, df in tables.items():
        publish_table(df, name, f"{folder}/{name}")
    publish_view(wh.stg, "stg_trials", f"{folder}/stg_trials")
    counts = [
        wh.spark.table(name).agg(F.lit(name).alias("relation"), F.lit(kind).alias("kind"), F.count(F.lit(1)).alias("row_count"))
        for name, kind in {**dict.fromkeys(tables, "table"), "stg_trials": "view"}.items()
    ]
    return reduce(DataFrame.unionByName, counts)


# Every report of the pack and the function computing it from a warehouse.
REPORT_PACK: dict[str, Callable[[Warehouse], DataFrame]] = {
    "trial_overview": reports.trial_overview,
    "status_distribution": reports.status_distribution,
    "global_kpis": reports.global_kpis,
    "rates_by_phase": reports.rates_by_phase,
    "rates_by_sponsor_class": reports.rates_by_sponsor_class,
    "rates_by_intervention": reports.rates_by_intervention,
    "rates_by_enrollment_band": reports.rates_by_enrollment_band,
    "rates_by_condition": reports.rates_by_condition,
    "rates_by_country": reports.rates_by_country,
    "rates_by_start_year": reports.rates_by_start_year,
    "country_share": reports.country_share,
    "rates_by_fda_regulation": reports.rates_by_fda_regulation,
    "rates_by_country_count": reports.rates_by_country_count,
    "tie_out_status_counts": reports.tie_out_status_counts,
    "run_warehouse_checks": checks.run_checks,
}


def exploration_report_pack(built: Warehouse, folder: str, parallel: int = 4) -> DataFrame:
    """Write every notebook and dashboard report from one built warehouse, and count rows.

    ``built`` should read written tables (see ``Warehouse.build``), so the raw
    extract is parsed and keyed once for the whole pack. The report writes
    are independent and submitted together. Output: ``report``, ``row_count``.
    """
    spark = built.spark
    frames = {name: make(built) for name, make in REPORT_PACK.items()}

    def write(name: str) -> None:
        frames[name].write.mode("errorifexists").parquet(f"{folder}/reports/{name}")

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(write, frames))
    parts = []
    for name in REPORT_PACK:
        path = f"{folder}/reports/{name}"
        parts.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
                F.lit(name).alias("report"), "row_count"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = [
    "MART_NAMES",
    "REPORT_PACK",
    "build_trial_warehouse",
    "export_mart_folders",
    "publish_relations",
    "exploration_report_pack",
    "raw_csv_round_trip",
]
