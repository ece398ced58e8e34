"""Licences of files: notices compared with templates, then inherited down the folders.

A notice is a line that speaks of a licence, the block of lines or the comment
around it, or the whole text of a licence file. Notices and templates are TF-IDF
vectors of their words, and a notice has the licence of the template with the
largest cosine. An SPDX tag counts by its identifier alone. A file without terms of its own takes the licence of the nearest
folder above it that holds a licence file. All work is done by DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialscope.llm.stored import stored

#: Lines that state terms: a licence, reserved rights or the public domain.
TERMS = r"(?i)licen[cs]e|spdx|copyleft|rights?\s+(are\s+)?reserved|public[\s-]+domain|\bcc0\b"

#: Lines that are compared with templates. One that only names the holder of the copyright states no terms.
NOTICE = TERMS + "|copyright"

#: Lines that leave the terms to the folder's licence file.
POINTER = r"(?i)\b(see|in|read)\s+(the\s+)?(\w+\s+)?(licen[cs]e|copying)\b"

#: Lines that reserve all rights. Licensed files often say this too, so a licence found beside it goes first.
RESERVED = r"(?i)rights?\s+(are\s+)?reserved"

#: Licences of software that are often given without their title.
GRANT = r"(?i)permission\s+(is\s+hereby\s+granted|to\s+use)|redistribution\s+and\s+use|is\s+free\s+software"

#: A comment that a file begins with, and the beginning of a comment line.
COMMENT, COMMENT_LINE = r'^\s*(/\*[\s\S]*?\*/|"""[\s\S]*?"""|<!--[\s\S]*?-->)', r"^\s*(#|//|/?\*|--|;|%)"

#: The licence expression of an SPDX tag.
SPDX = r"(?i)SPDX-License-Identifier:\s*([\w.+()-]+(\s+(OR|AND|WITH)\s+[\w.+()-]+)*)"

#: Names of files that hold the licence of their folder.
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-].*)?$"

#: Least cosine at which a notice has a template's licence.
LEAST = 0.6

#: A licence file that is this close to a template is that licence, whatever others it mentions.
WHOLE = 0.9


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?!\d)"), lambda w: w != "")


def _vectors(texts: DataFrame, key: str) -> DataFrame:
    """Damped term frequencies: one row per text and term."""
    return texts.select(key, F.explode(_terms(F.col(key))).alias("term")).groupBy(key, "term").agg((F.log(F.count("*")) + 1).alias("tf"))


def _tagged(notices: DataFrame, templates: DataFrame) -> DataFrame:
    """Licences named by SPDX tags. Of alternatives the first known one counts; licences that hold together have no single name."""
    plain = lambda name: F.regexp_replace(F.lower(name), r"[()]|(-only|-or-later|\+)(?=\W*$)|\s+with\s.*", "")
    choices = F.split(F.regexp_extract("notice", SPDX, 1), r"(?i)\s+or\s+")
    named = notices.select("key", F.posexplode(choices).alias("place", "name")).withColumn("name", plain(F.col("name")))
    known = templates.select("license", plain(F.col("license")).alias("name")).dropna().distinct()
    first = named.join(F.broadcast(known), "name").groupBy("key").agg(F.min(F.struct("place", "license")).alias("first"))
    return first.select("key", F.col("first.license").alias("license"), F.lit(1.0).alias("score"))


def match_notices(notices: DataFrame, templates: DataFrame, least: float = LEAST) -> DataFrame:
    """The licence of each distinct `notice`, with the cosine as `score`; notices below `least` are left out.

    Notices are named by `key`, their xxhash64, so that long ones are shuffled once.

    `templates` has `license` and `text`; a licence may have several. Terms weigh
    by their rarity among templates, so a score does not depend on other notices.
    Equal cosines go to the licence first by name.
    """
    notices = notices.groupBy(F.xxhash64("notice").alias("key")).agg(F.first("notice").alias("notice"))
    known = templates.select("license", F.col("text").alias("template")).dropna().distinct()
    models = _vectors(known.select("template").distinct(), "template")
    total = models.agg(F.count_distinct("template").alias("total"))
    idf = models.groupBy("term").agg(F.count("*").alias("df")).join(F.broadcast(total))  # one row
    idf = idf.select("term", (F.log((F.col("total") + 1) / (F.col("df") + 1)) + 1).alias("idf"))
    models = models.join(idf, "term").withColumn("w_template", F.col("tf") * F.col("idf"))
    norms = models.groupBy("template").agg(F.sqrt(F.sum(F.col("w_template") ** 2)).alias("norm_template"))
    numbered = known.join(norms, "template").withColumn("model", F.xxhash64("template"))
    weights = models.select(F.xxhash64("template").alias("model"), "term", "w_template")
    by_term = weights.groupBy("term").agg(F.collect_list(F.struct("model", "w_template")).alias("models")).join(idf, "term")

    free = notices.where(~F.col("notice").rlike(SPDX)).select("key", F.explode(_terms(F.col("notice"))).alias("term"))
    words = free.groupBy("key", "term").agg((F.log(F.count("*")) + 1).alias("tf"))
    words = words.join(F.broadcast(by_term), "term", "left").join(F.broadcast(total))
    words = words.withColumn("w", F.col("tf") * F.coalesce("idf", F.log(F.col("total") + 1) + 1))
    itself = F.array(F.struct(F.lit(None).cast("long").alias("model"), F.col("w").alias("w_template")))
    pairs = words.select("key", "w", F.explode(F.concat(itself, F.coalesce("models", F.slice(itself, 1, 0)))).alias("m"))
    dots = pairs.groupBy("key", F.col("m.model").alias("model")).agg(F.sum(F.col("w") * F.col("m.w_template")).alias("dot"))
    dots = dots.join(F.broadcast(numbered.select("model", "norm_template", "license")), "model", "left")
    best = F.min(F.when(F.col("model").isNotNull(), F.struct(F.round(-F.col("dot") / F.col("norm_template"), 9).alias("below"), "license"))).alias("best")
    norm = F.sqrt(F.max(F.when(F.col("model").isNull(), F.col("dot")))).alias("norm")
    matched = dots.groupBy("key").agg(best, norm)
    matched = matched.select("key", F.col("best.license").alias("license"), F.round(-F.col("best.below") / F.col("norm"), 9).alias("score"))
    return matched.where(F.col("score") >= least).unionByName(_tagged(notices.where(F.col("notice").rlike(SPDX)), templates))


def _notices(path: Column, text: Column) -> Column:
    """Single lines, joined blocks and comments that speak of a licence, and the whole text of a licence file."""
    speaks = lambda part: part.rlike(NOTICE) | part.rlike(GRANT)
    blocks = F.filter(F.split(text, r"\n\s*\n"), speaks)
    comments = F.transform(blocks, lambda b: F.array_join(F.filter(F.split(b, "\n"), lambda line: line.rlike(COMMENT_LINE)), "\n"))
    parts = F.concat(F.filter(F.split(text, r"\r?\n"), speaks), blocks, comments, F.array(F.regexp_extract(text, COMMENT, 1)))
    whole = F.when(path.rlike(LICENSE_FILE), F.array(text)).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(F.filter(parts, speaks), whole))


def scan(files: DataFrame, templates: DataFrame, path: str = "path", text: str = "text", least: float = LEAST) -> DataFrame:
    """Return `path`, `license`, `score` and `origin` ("own", "inherited" or null) for every file.

    Whole texts are read. Of several notices in a file, the one with the largest
    cosine counts, reserved rights only if there is no other, and the whole text of
    a licence file first if it is close to a template. A file that states
    terms never inherits, even if no template fits them and its licence stays null.
    A licence file that states terms also covers its folder and all below; the
    nearest one wins, and of several in one folder the best match, then the first
    licence by name. Null paths and texts have no folder and no notice. Repeated
    rows stay.
    """
    named = files.select(F.col(path).alias("path"), F.col(text).alias("text"))
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    notices = F.explode(_notices(name, F.col("text"))).alias("notice")
    read = F.col("text").rlike(NOTICE) | F.col("text").rlike(GRANT) | name.rlike(LICENSE_FILE)
    found = named.where(F.col("path").isNotNull() & read).select("path", notices, F.col("text").alias("whole"))
    matched = match_notices(found.select("notice"), templates, least)
    reserved = F.col("notice").rlike(RESERVED) & ~F.col("notice").rlike(r"(?i)licen[cs]e") & ~F.col("notice").rlike(GRANT)
    line = ~F.col("notice").contains("\n")  # each line is a notice of its own
    keyed = found.select(
        "path",
        F.xxhash64("notice").alias("key"),
        (name.rlike(LICENSE_FILE) & (F.col("notice") == F.col("whole"))).alias("whole"),
        reserved.alias("reserved"),
        (line & F.col("notice").rlike(TERMS) & ~F.col("notice").rlike(POINTER)).alias("states"),
    )
    part = ~(F.col("whole") & (F.col("score") >= WHOLE))
    rank = F.struct(part.alias("part"), "reserved", (-F.col("score")).alias("below"), "license")
    best = F.min(F.when(F.col("license").isNotNull(), rank)).alias("best")
    own = keyed.join(matched, "key", "left").where(F.col("license").isNotNull() | F.col("states")).groupBy("path").agg(best)
    own = own.select("path", F.col("best.license").alias("own"), (-F.col("best.below")).alias("own_score"), F.lit(True).alias("states"))
    own = stored(own, "licenses")

    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    holders = own.where(name.rlike(LICENSE_FILE))
    match = F.struct((-F.col("own_score")).alias("below"), "own")
    covered = holders.groupBy(folder.alias("above")).agg(F.min(F.when(F.col("own").isNotNull(), match)).alias("best"))
    folders = named.select(folder.alias("folder")).dropna().distinct()
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    above = F.array_distinct(F.concat(F.array(F.lit("")), above))
    nearest = (
        folders.select("folder", F.explode(above).alias("above"))
        .join(covered, "above")
        .groupBy("folder")
        .agg(F.max_by("best", F.length("above")).alias("best"))
        .select("folder", F.col("best.own").alias("inherited"), (-F.col("best.below")).alias("inherited_score"))
    )
    joined = named.select("path", folder.alias("folder")).join(own, "path", "left").join(nearest, "folder", "left")
    bare = F.col("states").isNull()
    origin = F.when(F.col("own").isNotNull(), "own").when(bare & F.col("inherited").isNotNull(), "inherited")
    return joined.select(
        "path",
        F.coalesce("own", F.when(bare, F.col("inherited"))).alias("license"),
        F.coalesce("own_score", F.when(bare, F.col("inherited_score"))).alias("score"),
        origin.alias("origin"),
    )
