"""URL filters: host and path rules, and a classifier for URLs that no rule covers.

The classifier is a logistic regression on hashed character n-grams of host and
path, trained from a small labelled table. All work is done by DataFrame
functions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

#: Characters of an n-gram, and values that n-grams are hashed to.
GRAM, FEATURES = 4, 1 << 14

#: Strength of the classifier's L2 penalty.
PENALTY = 0.01

#: The first "://", the host up to "/", "?", "#" or the end, and the path up to "?", "#" or the end.
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """The host, its letters A-Z in lower case; empty for a null or a URL without "://"."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The path; empty for a null or a URL without "://"."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def matching_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest rule that fits, or null.

    A rule is a host and a path prefix, written together ("example.org/es/"). It
    fits its host and all subdomains.
    """
    if not rules:
        return F.lit(None).cast("string")
    known = F.array(*[F.lit(r) for r in sorted(rules, key=lambda r: (-len(r), r))])

    def fits(rule: Column) -> Column:
        domain = F.substring_index(rule, "/", 1)
        inside = (host == domain) | host.endswith(F.concat(F.lit("."), domain))
        return inside & path.startswith(F.substr(rule, F.length(domain) + 1))

    return F.get(F.filter(known, fits), 0)


def grams(host: Column, path: Column) -> Column:
    """All character n-grams of host and path, with a mark at either end."""
    marked = F.concat(F.lit("^"), host, F.lower(path), F.lit("$"))
    places = F.sequence(F.lit(1), F.greatest(F.length(marked) - GRAM + 1, F.lit(1)))
    return F.transform(places, lambda i: F.substr(marked, i, F.lit(GRAM)))


def train(labelled: DataFrame, url: str = "url", blocked: str = "blocked") -> PipelineModel:
    """Fit the classifier on labelled URLs; rows with a null in either column are left out."""
    known = labelled.select(F.col(url).alias("url"), F.col(blocked).cast("double").alias("label")).dropna()
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    features = hashing.transform(known.select("label", grams(host_of(F.col("url")), path_of(F.col("url"))).alias("grams")))
    return PipelineModel([hashing, LogisticRegression(regParam=PENALTY).fit(features)])


def judge(pages: DataFrame, rules: dict[str, str], model: PipelineModel, url: str = "url", page_id: str = "page_id") -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and the classifier's `p_block` for every page.

    `rules` maps a rule to "allow" or "block". Where a rule fits, the longest one
    decides. Elsewhere a page is blocked if the classifier finds that likelier
    than not; an empty or malformed URL is judged like any other.
    """
    parts = pages.select(F.col(page_id).alias("page_id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    scored = model.transform(parts.withColumn("grams", grams(F.col("host"), F.col("path"))))
    ruled = scored.withColumn("rule", matching_rule(rules, F.col("host"), F.col("path")))
    p_block = vector_to_array("probability")[1]
    verdict = F.when(p_block > 0.5, BLOCK).otherwise(ALLOW)
    for rule, decision in rules.items():
        verdict = F.when(F.col("rule") == rule, decision).otherwise(verdict)
    return ruled.select("page_id", "host", "path", "rule", verdict.alias("verdict"), p_block.alias("p_block"))
