"""What predicts abandonment: a held-out risk model and per-factor odds ratios.

Both fit Spark ML logistic regressions, trained on the executors. Trial
features are turned into tokens (``phase=PHASE2``, ``class=INDUSTRY``, ...),
hashed or counted into sparse vectors, and joined with a few numeric
columns. Only the model's coefficients, bounded by the feature count, reach
the driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialscope.functions.codes import band
from trialscope.functions.text import split_literal, trim_spaces
from trialscope.plans.reports import ENROLLMENT_BANDS, ENROLLMENT_EDGES
from trialscope.plans.warehouse import ABANDONED_CODES, COMPLETED_CODES, MAIN_PHASES, Warehouse

TRAIN_YEARS = (2010, 2019)
TEST_YEARS = (2020, 2024)


def _tagged(prefix: str, values: Column) -> Column:
    return F.transform(values, lambda v: F.concat(F.lit(prefix + "="), v))


def _list_tokens(text: Column, json: bool) -> Column:
    if json:
        arr = F.from_json(text, "array<string>")
    else:
        arr = split_literal(text)
    arr = F.filter(F.transform(arr, trim_spaces), lambda x: x.isNotNull() & (x != ""))
    return F.coalesce(F.array_distinct(arr), F.array().cast("array<string>"))


def _flag(c: str, name: str) -> Column:
    return F.when(F.col(c), F.array(F.lit(name))).otherwise(F.array().cast("array<string>"))


#: Codes that `features` takes over as they are, by the name of their token.
CODES = {"class": "lead_sponsor_class", "type": "study_type"}


def features(phases: Column, intervention_types: Column, countries: Column, year: Column, codes: Mapping[str, str] = CODES) -> list[Column]:
    """What is known of a trial when it starts, as tokens and numbers.

    Phases, enrollment (as a number and as a size band), intervention types,
    countries, site count, FDA flags, start year and the columns of `codes`, by
    default sponsor class and study type. Free-text conditions and sponsor names
    are left out: with thousands of rare values they fit noise in the training
    years rather than signal.
    """
    size = F.coalesce(band(F.col("enrollment_count"), ENROLLMENT_EDGES, ENROLLMENT_BANDS), F.lit("?"))
    tokens = F.concat(
        _tagged("phase", _list_tokens(phases, json=False)),
        _tagged("iv", _list_tokens(intervention_types, json=True)),
        _tagged("country", _list_tokens(countries, json=True)),
        F.array(
            F.concat(F.lit("size="), size),
            *[F.concat(F.lit(f"{name}="), F.coalesce(c, F.lit("?"))) for name, c in codes.items()],
        ),
        _flag("is_fda_regulated_drug", "fda_drug"),
        _flag("is_fda_regulated_device", "fda_device"),
    )
    return [
        tokens.alias("tokens"),
        F.log1p(F.greatest(F.coalesce("enrollment_count", F.lit(0)), F.lit(0))).alias("log_enrollment"),
        F.col("enrollment_count").isNull().cast("double").alias("no_enrollment"),
        F.log1p(F.greatest(F.coalesce("locations_count", F.lit(0)), F.lit(0))).alias("log_sites"),
        ((year - 2017) / 5.0).alias("year_scaled"),
    ]


def examples(wh: Warehouse) -> DataFrame:
    """Concluded fact rows with a start-date key, their label, start year and features."""
    carry = ["phases", "conditions", "countries", "intervention_types"]
    f = wh.fact_with(carry).filter(F.col("is_concluded") & F.col("date_id_start").isNotNull())
    year = F.year("date_id_start")
    return f.select(
        F.col("is_abandoned").cast("double").alias("label"),
        year.alias("start_year"),
        *features(F.col("stg_phases"), F.col("stg_intervention_types"), F.col("stg_countries"), year),
    )


def classifier(num_features: int, reg: float) -> Pipeline:
    """Logistic regression over hashed tokens and the numeric features."""
    return Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="hashed", numFeatures=num_features, binary=True),
            VectorAssembler(
                inputCols=["hashed", "log_enrollment", "no_enrollment", "log_sites", "year_scaled"],
                outputCol="features",
            ),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=30),
        ]
    )


def abandonment_risk_model(wh: Warehouse, num_features: int = 1 << 16, reg: float = 0.05) -> DataFrame:
    """Train on trials started 2010-2019, score those started 2020-2024; report the test AUC.

    The examples are cached for the length of the job (training reads them
    once per optimizer pass) and released at the end; a lost cache block is
    recomputed from its lineage.
    """
    spark = wh.spark
    split = F.when(F.col("start_year").between(*TRAIN_YEARS), "train").when(
        F.col("start_year").between(*TEST_YEARS), "test"
    )
    ex = examples(wh).withColumn("split", split).filter(F.col("split").isNotNull())
    ex = ex.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = {
            r["split"]: (r["n"], r["labels"])
            for r in ex.groupBy("split").agg(
                F.count(F.lit(1)).alias("n"), F.countDistinct("label").alias("labels")
            ).collect()
        }
        (n_train, train_labels), (n_test, test_labels) = sizes.get("train", (0, 0)), sizes.get("test", (0, 0))
        auc = None
        if train_labels == 2 and test_labels == 2:
            model = classifier(num_features, reg).fit(ex.filter(F.col("split") == "train"))
            scored = model.transform(ex.filter(F.col("split") == "test"))
            auc = BinaryClassificationEvaluator(
                rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC", numBins=0
            ).evaluate(scored)
    finally:
        ex.unpersist()
    return spark.createDataFrame([(n_train, n_test, auc)], "n_train bigint, n_test bigint, auc double")


def score_open_trials(stg: DataFrame, num_features: int = 1 << 16, reg: float = 0.05) -> DataFrame:
    """Each trial's probability of being abandoned, learned from concluded trials started 2010-2019.

    Scored are all trials that have not concluded and, to judge the scores, the
    concluded ones started 2020-2024. One row per id and outcome; of repeated rows
    the greatest risk counts. A start outside the training years is taken as the
    nearest of them, a missing one as the last, so no trend is carried beyond what
    was learned. Where the training years lack one of the outcomes, every risk is
    the share abandoned there, or a half if there are no trials at all.
    """
    status, started = F.col("overall_status"), F.year("start_date")
    outcome = F.when(status.isin(COMPLETED_CODES), "completed").when(status.isin(ABANDONED_CODES), "abandoned").otherwise("open")
    year = F.least(F.greatest(F.coalesce(started, F.lit(TRAIN_YEARS[1])), F.lit(TRAIN_YEARS[0])), F.lit(TRAIN_YEARS[1]))
    trials = stg.filter(status.isNotNull()).select(
        "nct_id",
        outcome.alias("outcome"),
        started.alias("start_year"),
        (outcome == "abandoned").cast("double").alias("label"),
        *features(F.col("phases"), F.col("intervention_types"), F.col("countries"), year),
    )
    concluded = F.col("outcome") != "open"
    known = trials.filter(concluded & F.col("start_year").between(*TRAIN_YEARS)).persist(StorageLevel.MEMORY_AND_DISK)
    scored = trials.filter(~concluded | F.col("start_year").between(*TEST_YEARS))
    try:
        share = known.agg(F.avg("label")).first()[0]
        if share in (None, 0.0, 1.0):
            scored = scored.withColumn("risk", F.lit(0.5 if share is None else share))
        else:
            scored = classifier(num_features, reg).fit(known).transform(scored)
            scored = scored.withColumn("risk", vector_to_array("probability")[1])
    finally:
        known.unpersist()
    return scored.groupBy("nct_id", "outcome").agg(F.max("risk").alias("risk"))


def factor_tokens(wh: Warehouse) -> DataFrame:
    """Concluded reported trials with their factor levels as tokens and the abandonment label."""
    carry = ["phases", "countries", "intervention_types"]
    f = wh.fact_with(carry).filter(F.col("is_concluded") & F.col("status_id").isNotNull())
    phases = F.filter(_list_tokens(F.col("stg_phases"), json=False), lambda p: p.isin(MAIN_PHASES))
    size = band(F.col("enrollment_count"), ENROLLMENT_EDGES, ENROLLMENT_BANDS)
    tokens = F.concat(
        _tagged("phase", phases),
        _tagged("intervention", _list_tokens(F.col("stg_intervention_types"), json=True)),
        _tagged("country", _list_tokens(F.col("stg_countries"), json=True)),
        F.array(F.concat(F.lit("sponsor_class="), F.coalesce("lead_sponsor_class", F.lit("(none)")))),
        F.when(size.isNotNull(), F.array(F.concat(F.lit("size="), size))).otherwise(F.array().cast("array<string>")),
    )
    return f.select(F.col("is_abandoned").cast("double").alias("label"), tokens.alias("tokens"))


# Factors of which a trial has one level; the most frequent is what the others are compared with.
SINGLE_LEVEL = ["sponsor_class", "size"]


def abandonment_factor_effects(wh: Warehouse, reg: float = 0.01) -> DataFrame:
    """Odds ratio of abandonment for each factor level, holding the other factors fixed.

    One logistic regression over indicator features for main phase, sponsor
    class, enrollment band, intervention type and country. ``coefficient`` is
    the change in log-odds, ``odds_ratio`` its exp. Sponsor class and enrollment
    band are compared with their most frequent level, whose odds ratio is 1; a
    phase, intervention type or country with trials that don't have it.
    """
    data = factor_tokens(wh)
    spark = data.sparkSession
    support = data.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n_trials"))
    factor = F.substring_index("token", "=", 1)
    most = F.max_by("token", F.struct("n_trials", "token")).alias("token")
    baseline = [r["token"] for r in support.where(factor.isin(SINGLE_LEVEL)).groupBy(factor).agg(most).collect()]
    data = data.withColumn("tokens", F.filter("tokens", lambda t: ~t.isin(baseline)))
    levels = max(support.count(), 1)
    cv_model = CountVectorizer(inputCol="tokens", outputCol="features", vocabSize=levels, binary=True).fit(data)
    vocab = cv_model.vocabulary
    schema = "factor string, level string, n_trials bigint, coefficient double, odds_ratio double"
    if not vocab or data.agg(F.countDistinct("label")).first()[0] < 2:
        return spark.createDataFrame([], schema)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50)
    model = lr.fit(cv_model.transform(data))
    coefs = model.coefficients.toArray().tolist()
    rows = [(tok.split("=", 1)[0], tok.split("=", 1)[1], tok, float(c), math.exp(c)) for tok, c in [*zip(vocab, coefs), *((b, 0.0) for b in baseline)]]
    effects = spark.createDataFrame(rows, "factor string, level string, token string, coefficient double, odds_ratio double")
    return effects.join(support, "token").select(
        "factor", "level", "n_trials", "coefficient", "odds_ratio"
    ).orderBy("factor", F.col("coefficient").desc())
