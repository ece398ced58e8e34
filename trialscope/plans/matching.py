"""Like-for-like comparison of industry trials with those of other sponsors.

Each trial gets a propensity score: how likely a trial of its kind is industry's.
Trials of both sides that started in one year, in the same main phases, and have
nearly the same score are then paired.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialscope.functions.text import split_literal, trim_spaces
from trialscope.plans.modeling import classifier, features
from trialscope.plans.warehouse import ABANDONED_CODES, COMPLETED_CODES, LABELLED_SPONSOR_CLASSES, MAIN_PHASES
from trialscope.sources.files import write_table

#: How far apart the scores of partners may be.
CALIPER = 0.05

#: Trials that one task pairs.
TASK_ROWS = 500_000


def concluded_trials(stg: DataFrame) -> DataFrame:
    """One row per concluded trial with a start date and a labelled sponsor class.

    Repeated rows count once. An id whose rows differ in any column is left out, for
    it isn't known which of them holds.
    """
    whole_row = F.xxhash64(*stg.columns, *[F.col(c).isNull() for c in stg.columns])
    used = [
        "overall_status", "start_date", "lead_sponsor_class", "phases", "enrollment_count", "intervention_types", "countries",
        "locations_count", "is_fda_regulated_drug", "is_fda_regulated_device",
    ]
    rows = stg.where(F.col("nct_id").isNotNull()).select("nct_id", F.struct(*used).alias("trial"), whole_row.alias("whole_row"))
    one = rows.groupBy("nct_id").agg(F.first("trial").alias("trial"), F.min("whole_row").alias("low"), F.max("whole_row").alias("high"))
    return one.where("low = high").select("nct_id", "trial.*").where(
        F.col("overall_status").isin(COMPLETED_CODES + ABANDONED_CODES)
        & F.col("start_date").isNotNull()
        & F.col("lead_sponsor_class").isin(LABELLED_SPONSOR_CLASSES)
    )


def score_trials(trials: DataFrame, num_features: int = 1 << 12, reg: float = 0.001) -> DataFrame:
    """`nct_id`, `is_industry`, `is_abandoned`, `stratum` and `score` of each trial.

    The score is learned from what a trial is like, never from its sponsor or how
    it went. If all trials are of one side, it is the share of industry. A stratum
    is a start year and a set of main phases.
    """
    year = F.year("start_date")
    phases = F.filter(F.transform(split_literal(F.col("phases")), trim_spaces), lambda p: p.isin(MAIN_PHASES))
    stratum = F.concat_ws("|", year, F.array_sort(F.array_distinct(phases)))
    industry = F.col("lead_sponsor_class") == "INDUSTRY"
    known = trials.select(
        "nct_id",
        industry.alias("is_industry"),
        F.col("overall_status").isin(ABANDONED_CODES).alias("is_abandoned"),
        stratum.alias("stratum"),
        industry.cast("double").alias("label"),
        *features(F.col("phases"), F.col("intervention_types"), F.col("countries"), year, codes={}),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        share = known.agg(F.avg("label")).first()[0]
        if share in (None, 0.0, 1.0):
            scored = known.withColumn("score", F.lit(share).cast("double"))
        else:
            scored = classifier(num_features, reg).fit(known).transform(known).withColumn("score", vector_to_array("probability")[1])
    finally:
        known.unpersist()
    return scored.select("nct_id", "is_industry", "is_abandoned", "stratum", "score")


def _pair_sorted(batches: Iterator[pd.DataFrame], caliper: float) -> Iterator[pd.DataFrame]:
    """Pair trials that come sorted by stratum and score, each with the nearest that waits.

    Those waiting are all of one side. If the last of them is too far from a trial of
    the other side, so are all, for good. Hence no two trials stay that could be partners.
    """
    waiting: list[tuple] = []
    for batch in batches:
        pairs = []
        for trial in batch[["stratum", "is_industry", "score", "nct_id"]].itertuples(index=False, name=None):
            stratum, side, score, nct_id = trial
            if waiting and waiting[-1][0] == stratum and waiting[-1][1] != side and score - waiting[-1][2] <= caliper:
                pairs.append((nct_id, waiting.pop()[3]))
                continue
            if waiting and waiting[-1][:2] != (stratum, side):
                waiting.clear()
            waiting.append(trial)
        yield pd.DataFrame(pairs, columns=["nct_id", "match_id"])


def open_strata(left: DataFrame, caliper: float = CALIPER) -> DataFrame:
    """Strata in which two unmatched trials could still be partners.

    Scores are first reduced to the least and greatest of each side in narrow bins, so a
    stratum has few rows however many trials it holds. Two sides in one bin are close
    enough; otherwise the nearest trial of the other side lies in an earlier bin.
    """
    side = {"a": F.col("is_industry"), "b": ~F.col("is_industry")}
    ends = [f(F.when(on, F.col("score"))).alias(f"{name}_{s}") for s, on in side.items() for name, f in (("low", F.min), ("high", F.max))]
    bins = left.groupBy("stratum", F.floor(F.col("score") * 2 / caliper).alias("bin")).agg(*ends)
    before = Window.partitionBy("stratum").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    near = [F.col(f"low_{s}") - F.max(f"high_{t}").over(before) <= caliper for s, t in (("a", "b"), ("b", "a"))]
    both = F.col("low_a").isNotNull() & F.col("low_b").isNotNull()
    return bins.select("stratum", (both | F.coalesce(near[0], F.lit(False)) | F.coalesce(near[1], F.lit(False))).alias("open")).where("open").select("stratum").distinct()


def match_trials(scored: DataFrame, out: str, caliper: float = CALIPER, task_rows: int = TASK_ROWS) -> DataFrame:
    """Add `match_id`, the partner of each trial or NULL; pairs are written below `out`.

    Tasks take neighbouring ranges of all strata, so that no stratum is too large. Trials
    that only the border of two ranges kept apart are paired in a later pass, whose
    borders lie elsewhere.
    """
    spark = scored.sparkSession
    left, turn = scored, 0
    while True:
        n = left.count()
        ranges = 1 if n <= task_rows else n // task_rows + 1 + turn
        near = left.repartitionByRange(ranges, "stratum", "score", "nct_id").sortWithinPartitions("stratum", "score", "nct_id")
        found = near.mapInPandas(lambda batches: _pair_sorted(batches, caliper), "nct_id string, match_id string")
        write_table(found, f"{out}/pass={turn}")
        one_way = spark.read.schema("nct_id string, match_id string").parquet(*[f"{out}/pass={i}" for i in range(turn + 1)])
        pairs = one_way.union(one_way.select("match_id", "nct_id"))
        if ranges == 1:
            break
        unmatched = scored.join(pairs, "nct_id", "left_anti")
        left = unmatched.join(open_strata(unmatched, caliper), "stratum", "left_semi")
        if left.isEmpty():
            break
        turn += 1
    return scored.join(pairs, "nct_id", "left")


def abandoned_shares(matched: DataFrame) -> DataFrame:
    """Number and abandoned share, in percent, of the matched trials of each side."""
    share = F.round(F.avg(F.col("is_abandoned").cast("double")) * 100, 2)
    return matched.where("match_id is not null").groupBy("is_industry").agg(F.count("*").alias("n_trials"), share.alias("abandoned_pct"))


def matched_sponsor_comparison(stg: DataFrame, out: str) -> DataFrame:
    """Every concluded trial with its score and partner; the sides' abandoned shares are written to `<out>/abandoned_shares`."""
    scored = write_table(score_trials(concluded_trials(stg)), f"{out}/scores")
    matched = match_trials(scored, f"{out}/pairs").select("nct_id", "is_industry", "is_abandoned", "score", "match_id")
    matched = write_table(matched, f"{out}/trials")
    write_table(abandoned_shares(matched), f"{out}/abandoned_shares")
    return matched
