"""Condition-name maintenance: map audits, unmapped spellings, suggestions and clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.functions.text import fingerprint
from trialscope.operators.graph import connected_components, walk_pointers
from trialscope.plans.warehouse import condition_tokens


def map_duplicates(condition_map: DataFrame) -> DataFrame:
    """Raw names with two or more map rows, and how many distinct targets they have."""
    return (
        condition_map.groupBy("condition_name_raw")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("condition_name_normalized").alias("n_targets"),
        )
        .filter(F.col("n_rows") >= 2)
    )


def spelling_frequencies(raw: DataFrame) -> DataFrame:
    """Every trimmed, non-empty condition spelling with its token count and distinct trials."""
    tokens = condition_tokens(raw, keep=["nct_id"])
    return tokens.groupBy(F.col("token").alias("condition_name_raw")).agg(
        F.count(F.lit(1)).alias("n_tokens"), F.countDistinct("nct_id").alias("n_trials")
    )


def unmapped_spellings(raw: DataFrame, condition_map: DataFrame) -> DataFrame:
    """Spellings with no map row (exact, case-sensitive), by how often they occur."""
    mapped = condition_map.select("condition_name_raw").distinct()
    return (
        spelling_frequencies(raw)
        .join(mapped, "condition_name_raw", "left_anti")
        .orderBy(F.col("n_tokens").desc(), "condition_name_raw")
    )


def suggest_mapping(raw: DataFrame) -> DataFrame:
    """Map rows for spellings that differ only in case, spacing and punctuation.

    Spellings are grouped by fingerprint; every spelling of a group of two or
    more points at the group's most frequent spelling (ties: the smallest).
    The choice is an aggregate per fingerprint, so a large group is combined
    map-side instead of sorted in one task.
    """
    freq = (
        condition_tokens(raw)
        .groupBy(F.col("token").alias("condition_name_raw"))
        .agg(F.count(F.lit(1)).alias("n_tokens"))
        .withColumn("_fp", fingerprint(F.col("condition_name_raw")))
        .filter(F.col("_fp") != "")
    )
    groups = (
        freq.groupBy("_fp")
        .agg(
            F.count(F.lit(1)).alias("_spellings"),
            F.min(F.struct((-F.col("n_tokens")).alias("neg"), F.col("condition_name_raw").alias("name"))).alias("_best"),
        )
        .filter(F.col("_spellings") >= 2)
        .select("_fp", F.col("_best.name").alias("condition_name_normalized"))
    )
    return freq.join(groups, "_fp").select("condition_name_raw", "condition_name_normalized", "n_tokens")


def _pieces(names: DataFrame, max_distance: int) -> DataFrame:
    """Each name's lower-cased text cut into ``max_distance + 1`` pieces of about equal length.

    ``size`` is the text's length, ``part`` the piece's number, ``piece`` its text.
    """
    parts = max_distance + 1
    sized = names.withColumn("size", F.length("text"))
    start = F.floor(F.col("size") * F.col("part") / parts).cast("int")
    end = F.floor(F.col("size") * (F.col("part") + 1) / parts).cast("int")
    return sized.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(max_distance)))).select(
        *names.columns, "size", "part", F.substring("text", start + 1, end - start).alias("piece")
    )


def _probes(names: DataFrame, max_distance: int) -> DataFrame:
    """Every piece that a text within ``max_distance`` edits of a name could share with it."""
    d, parts = max_distance, max_distance + 1
    length = F.length("text")
    sizes = names.withColumn("size", F.explode(F.sequence(F.greatest(length - d, F.lit(0)), length + d)))
    placed = sizes.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(d))))
    start = F.floor(F.col("size") * F.col("part") / parts).cast("int")
    end = F.floor(F.col("size") * (F.col("part") + 1) / parts).cast("int")
    placed = placed.withColumns({"_start": start, "_width": end - start})
    lo = F.greatest(F.col("_start") - d, F.lit(0))
    hi = F.least(F.col("_start") + d, length - F.col("_width"))
    shifted = placed.withColumn("_at", F.explode(F.when(lo <= hi, F.sequence(lo, hi))))
    return shifted.select(
        *names.columns, "size", "part", F.substring("text", F.col("_at") + 1, F.col("_width")).alias("piece")
    ).distinct()


def match_unmapped(raw: DataFrame, condition_map: DataFrame, max_distance: int = 2) -> DataFrame:
    """The nearest canonical name for spellings missing from the map, by edits of single characters.

    Case doesn't count as an edit. Ties go to the smallest name. Spellings with no
    name within ``max_distance`` edits are left out.

    Of ``max_distance + 1`` pieces of a name, that many edits leave at least one
    whole, moved by at most ``max_distance`` places. So names and spellings meet in
    a join on such pieces, and only those that meet are compared in full.
    """
    targets = (
        condition_map.select(F.col("condition_name_normalized").alias("suggested_name"))
        .filter(F.col("suggested_name").isNotNull())
        .distinct()
    )
    known = condition_map.select("condition_name_raw").union(targets).distinct()
    unknown = (
        condition_tokens(raw)
        .groupBy(F.col("token").alias("condition_name_raw"))
        .agg(F.count(F.lit(1)).alias("n_tokens"))
        .join(known, "condition_name_raw", "left_anti")
    )
    probes = _probes(unknown.withColumn("text", F.lower("condition_name_raw")), max_distance)
    pieces = _pieces(targets.withColumn("text", F.lower("suggested_name")), max_distance)
    met = probes.join(pieces.withColumnRenamed("text", "_target"), ["size", "part", "piece"])
    near = met.withColumn("distance", F.levenshtein("text", "_target")).filter(F.col("distance") <= max_distance)
    best = F.min(F.struct("distance", "suggested_name")).alias("_best")
    return near.groupBy("condition_name_raw", "n_tokens").agg(best).select(
        "condition_name_raw", "_best.suggested_name", "_best.distance", "n_tokens"
    )


def variant_clusters(spellings: DataFrame, condition_map: DataFrame) -> DataFrame:
    """Clusters of names linked by map rows or equal non-empty fingerprints, to any depth.

    Names are ``spellings.condition_name_raw`` and both columns of the map.
    A fingerprint becomes one helper node linked to each of its names, so a
    group of any size costs one edge per name. ``cluster`` is the smallest
    name of the component, ``cluster_size`` its number of names.
    """
    names = (
        spellings.select(F.col("condition_name_raw").alias("id"))
        .union(condition_map.select(F.col("condition_name_raw").alias("id")))
        .union(condition_map.select(F.col("condition_name_normalized").alias("id")))
        .filter(F.col("id").isNotNull())
        .distinct()
    )
    fp = fingerprint(F.col("id"))
    # Helper nodes carry a prefix no real name can take after the NUL byte.
    helper = F.concat(F.lit("\u0000fp:"), fp)
    fp_edges = names.filter(fp != "").select(F.col("id").alias("src"), helper.alias("dst"))
    map_edges = condition_map.select(
        F.col("condition_name_raw").alias("src"), F.col("condition_name_normalized").alias("dst")
    )
    nodes = names.select("id", F.col("id").alias("seed")).unionByName(
        fp_edges.select(F.col("dst").alias("id"), F.lit(None).cast("string").alias("seed")).distinct()
    )
    comp = connected_components(nodes, fp_edges.unionByName(map_edges))
    labelled = names.join(comp, "id")
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labelled.join(sizes, "component").select(
        F.col("id").alias("name"), F.col("component").alias("cluster"), "cluster_size"
    )


def resolve_chains(condition_map: DataFrame) -> DataFrame:
    """Follow map targets that are themselves mapped, to the final canonical name."""
    steps = condition_map.groupBy(F.col("condition_name_raw").alias("name")).agg(
        F.countDistinct("condition_name_normalized").alias("n_targets"),
        F.min("condition_name_normalized").alias("target"),
    )
    starts = condition_map.select(F.col("condition_name_raw").alias("start")).distinct()
    walked = walk_pointers(starts, steps)
    return walked.select(
        F.col("start").alias("condition_name_raw"), "final_name", F.col("hops").cast("int"), "status"
    )
