"""Language identification by rank-order profiles of character n-grams.

A profile ranks the most frequent n-grams of one to three letters, a word's
edges included. A document's own ranking is compared with each language's: every
n-gram adds the difference of its two ranks, or the longest difference if the
language lacks it. The language with the smallest sum, its out-of-place
distance, is the prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialscope.llm.arrow_text import slices
from trialscope.llm.samples import per_label

#: N-grams in a profile.
RANKS = 400

#: About so many labelled documents of each language are read to learn its profile.
LABELLED = 20_000

#: Texts that score less are not in any of the known languages.
LEAST = 0.1

#: What a text without letters is predicted to be.
UNKNOWN = "und"

#: Stands for everything between two words.
EDGE = 1


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def grams(text: str) -> np.ndarray:
    """Every n-gram of one to three characters, 21 bits each, within the lower-cased words of a text."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    codes = np.where(_letters()[codes], codes, EDGE)
    codes = codes[np.append(True, (codes[1:] != EDGE) | (codes[:-1] != EDGE))]
    if len(codes) < 3:
        return np.empty(0, np.int64)
    pairs = codes[:-1] << 21 | codes[1:]
    triples = pairs[:-1] << 21 | codes[2:]
    return np.concatenate([codes[codes != EDGE], pairs, triples[codes[1:-1] != EDGE]])


def ranking(text: str, ranks: int = RANKS) -> np.ndarray:
    """The most frequent n-grams of a text, most frequent first; ties in order of the n-gram."""
    found, counts = np.unique(grams(text), return_counts=True)
    return found[np.argsort(-counts, kind="stable")[:ranks]]


def learn_profiles(
    labelled: DataFrame, text: str = "text", lang: str = "lang", ranks: int = RANKS, most: int = LABELLED
) -> dict[str, list[int]]:
    """The ranked n-grams of each language, from about `most` of its labelled documents.

    A language with fewer is learnt from all of them. Rows without text or language are left out.
    """
    known = labelled.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).dropna()
    known = per_label(known, "lang", most).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chain.from_iterable(slices(b) for b in batches):
            rows = part.to_pandas()
            for name, texts in rows.groupby("lang")["text"]:
                found, counts = np.unique(np.concatenate([grams(t) for t in texts]), return_counts=True)
                names = pa.array([name] * len(found), pa.string())
                yield pa.RecordBatch.from_arrays([names, pa.array(found), pa.array(counts)], names=["lang", "gram", "n"])

    counted = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for row in counted.withColumn("place", place).where(F.col("place") <= ranks).orderBy("lang", "place").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


class Classifier:
    """Compares texts with language profiles."""

    def __init__(self, profiles: dict[str, list[int]], ranks: int = RANKS):
        self.names, self.ranks = sorted(profiles), ranks
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p] or [0], np.int64))
        self.places = np.full((len(self.grams) + 1, len(self.names)), -1, np.int64)
        for k, name in enumerate(self.names):
            self.places[np.searchsorted(self.grams, profiles[name]), k] = np.arange(len(profiles[name]))

    def classify(self, text: str | None) -> tuple[str, float]:
        """Language and score: 1 for the language's own ranking, 0 if nothing is shared."""
        own = ranking(text or "", self.ranks)
        if not len(own) or not self.names:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, own)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != own] = len(self.grams)
        places = self.places[at]
        apart = np.where(places < 0, self.ranks, np.abs(places - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(np.argmin(apart))
        return self.names[best], float(1 - apart[best] / (self.ranks * len(own)))


def identify(docs: DataFrame, profiles: dict[str, list[int]], text: str = "text", ranks: int = RANKS) -> DataFrame:
    """Add `lang_pred` and `score` (0 to 1) for each whole text.

    A text that is null or has no letter gets `und` and 0. Equal distances go to
    the language first by name. Columns of these two names are replaced.
    """
    kept = docs.drop("lang_pred", "score")
    schema = kept.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(profiles, ranks)
        for part in chain.from_iterable(slices(b, text) for b in batches):
            found = pd.DataFrame([classifier.classify(t) for t in part.column(text).to_pylist()], columns=["lang", "score"])
            columns = [*part.columns, pa.array(found["lang"], pa.string()), pa.array(found["score"], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, "lang_pred", "score"])

    return kept.mapInArrow(run, schema)


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether the CRC-32 of an id's text leaves this remainder; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts == part
