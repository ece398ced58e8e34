"""Conditions that trials study together, and outcome rates at every level of a hierarchy."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.functions.rates import outcome_aggs, rate_columns
from trialscope.operators.aggregates import RATE_NAMES
from trialscope.plans.warehouse import MAIN_PHASES, Warehouse


def conditions_studied_together(wh: Warehouse, min_trials: int = 5, one_in: int = 2000) -> DataFrame:
    """Sets of two or more conditions of one trial, with support and lift.

    A set counts if at least ``min_trials`` trials and one trial in ``one_in``
    have all of it. Spark's FP-growth mines the sets: it deals out each trial's
    conditions by their most frequent partners, and never lists pairs of trials.
    A lift above 1 means that the conditions meet more often than chance would have it.
    """
    trials = wh.brg_condition.groupBy("nct_id").agg(F.collect_set("condition_name").alias("items"))
    n = trials.count()
    least = max(min_trials, -(-n // one_in))
    if n < least:
        return trials.limit(0).select(
            F.col("items").alias("conditions"), F.lit(0).cast("long").alias("n_trials"), F.lit(0.0).alias("support"), F.lit(0.0).alias("lift")
        )
    # half a trial less than the least number: the product with n is then rounded up to it whatever the rounding error
    found = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / n).fit(trials).freqItemsets
    sets = found.where(F.size("items") > 1).select(F.array_sort("items").alias("conditions"), F.col("freq").alias("n_trials"))
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("condition"), (F.col("freq") / n).alias("share"))
    chance = (
        sets.select("conditions", F.explode("conditions").alias("condition"))
        .join(single, "condition")
        .groupBy("conditions")
        .agg(F.product("share").alias("chance"))
    )
    support = F.col("n_trials") / F.lit(n)
    return sets.join(chance, "conditions").select(
        "conditions", "n_trials", support.alias("support"), (support / F.col("chance")).alias("lift")
    )


def rates_at_every_level(wh: Warehouse) -> DataFrame:
    """Outcome rates by main phase, sponsor class and start year, with all subtotals, in one pass.

    ``level`` names the columns that a row is about; the others are NULL there. A
    trial with two main phases counts in both, but once in rows that aren't about
    phases; so phases have grouping sets of their own. NULL stands for a missing class or
    start date where its column is part of the level; a class without a label keeps its code.
    """
    classes = wh.sponsor.df.select("sponsor_id", "sponsor_class_label")
    facts = (
        wh.fact.where(F.col("status_id").isNotNull())
        .join(classes, "sponsor_id", "left")
        .select("nct_id", "is_completed", "is_abandoned", F.col("sponsor_class_label").alias("sponsor_class"), F.year("date_id_start").alias("start_year"))
    )
    main = wh.phase.df.where(F.col("phase_code").isin(MAIN_PHASES)).select("phase_id", F.col("phase_label").alias("phase"))
    phased = wh.brg_phase.join(main, "phase_id").select("nct_id", "phase").distinct().join(facts, "nct_id")
    own = ["sponsor_class", "start_year"]

    def every_level(rows: DataFrame, fixed: list[str]) -> DataFrame:
        columns = [*fixed, *own]
        sets = [[F.col(c) for c in [*fixed, *some]] for some in ([], own[:1], own[1:], own)]
        names = [F.when(F.grouping(c) == 0, F.lit(c)) for c in columns]
        level = F.coalesce(F.nullif(F.concat_ws(", ", *names), F.lit("")), F.lit("all")).alias("level")
        return rows.groupingSets(sets, *columns).agg(level, *outcome_aggs())

    rates = every_level(facts, []).withColumn("phase", F.lit(None).cast("string")).unionByName(every_level(phased, ["phase"]))
    return rates.select("level", "phase", *own, "total", "completed", "abandoned", *rate_columns(concluded=True)).select(
        "level", "phase", *own, *RATE_NAMES, "c_pct_concluded", "a_pct_concluded"
    )
