"""Page landing, auditing, merging and streaming ingest against a plain-Python restatement."""

from __future__ import annotations

import collections
import datetime as dt
import os
import tempfile

import pytest
from tests.compare import spark_rows
from trialscope.plans import jobs
from trialscope.sources.schemas import RAW_NAMES
from trialscope.streaming.ingest import PageIngest, run_progress

SCALES = ["sf0.01", "odd"]


COMPARED = [c for c in RAW_NAMES if c != "countries"]


def _split_landing(spark, folder, parts):
    """Made-up arrival order for the test: the page files split into several landing files."""
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = spark.read.parquet(f"{folder}/registry_pages.parquet")
    ids = sorted(r[0] for r in files.select("file_id").collect())
    # Later file ids first, so earlier landings of a page arrive after later ones.
    ids = ids[::-1]
    chunk = max(1, len(ids) // parts + 1)
    paths = []
    for i in range(0, len(ids), chunk):
        part = files.filter(files.file_id.isin(ids[i : i + chunk]))
        path = f"{src}/staged/part{i:05d}"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return src, paths


def test_a_redone_batch_adds_nothing(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = jobs.page_stream_source(folder)
    ingest = PageIngest(spark, f"{work}/tables")
    ingest.run(source, f"{work}/checkpoint")
    before = spark_rows(ingest.raw_table())
    # As if the stream had stopped after its last batch was written but before it was marked as done.
    done = f"{work}/checkpoint/commits"
    for name in os.listdir(done):
        os.remove(os.path.join(done, name))
    ingest.run(source, f"{work}/checkpoint")
    assert before and spark_rows(ingest.raw_table()) == before
    progress = spark_rows(run_progress(spark, source, work + "/progress"))
    for name in os.listdir(f"{work}/progress/checkpoint/commits"):
        os.remove(f"{work}/progress/checkpoint/commits/{name}")
    assert progress and spark_rows(run_progress(spark, source, work + "/progress")) == progress


def test_refresh_in_increments_equals_one_run(spark, data_root):
    import shutil

    from trialscope.plans import jobs as J
    from trialscope.streaming.refresh import refresh_warehouse

    folder = os.path.join(data_root, "sf0.01")
    src, paths = _split_landing(spark, folder, 3)
    extract, cmap = J.extract(spark, folder), J.condition_map(spark, folder)

    def landed(parts, into):
        os.makedirs(into, exist_ok=True)
        for p in parts:
            for f in os.listdir(p):
                if f.endswith(".parquet"):
                    shutil.copy(os.path.join(p, f), os.path.join(into, os.path.basename(p) + ".parquet"))

    once = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landed(paths, f"{src}/all")
    one_run = dict(refresh_warehouse(spark, f"{src}/all", extract, cmap, once).collect())

    steps = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landed(paths[:1], f"{src}/waves")
    refresh_warehouse(spark, f"{src}/waves", extract, cmap, steps, max_files_per_trigger=1)
    landed(paths[1:], f"{src}/waves")
    stepped = refresh_warehouse(spark, f"{src}/waves", extract, cmap, steps, max_files_per_trigger=1)
    assert dict(stepped.collect()) == one_run
    again = refresh_warehouse(spark, f"{src}/waves", extract, cmap, steps)
    assert dict(again.collect()) == one_run


@pytest.mark.parametrize("scale", SCALES)
def test_version_history_ends_with_the_current_records(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    history = jobs.study_version_history(spark, folder)
    current = history.where("is_current").select("nct_id", "overall_status", "enrollment_count")
    merged = jobs.upsert_trial_records(spark, folder)
    assert current.count() == merged.select("nct_id").distinct().count()
    newest = merged.where("source = 'pages'").select("nct_id", "overall_status", "enrollment_count")
    assert newest.count() and newest.exceptAll(current).count() == 0
