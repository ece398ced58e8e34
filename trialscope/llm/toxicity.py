"""Toxicity scores from weak supervision.

1. Voters are found among the words and word beginnings of labelled documents:
   those that occur mostly in toxic ones. A voter votes "toxic" where its pattern
   occurs and abstains elsewhere; one more votes "clean" where all others abstain.
2. A generative label model estimates, from the votes, how often each voter fires
   in either class and how voters correlate. Correlated voters share their weight.
   The model gives each document a posterior probability of being toxic.
3. A linear classifier learns these posteriors from the patterns that occur.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.llm.arrow_text import slices
from trialscope.llm.samples import per_label
from trialscope.llm.stored import stored

#: About so many toxic and as many clean documents are read to learn.
LABELLED = 20_000

#: Most voters, the least lift of a pattern in toxic documents, and its least evidence: the
#: likelihood ratio that tells a true difference from chance among millions of patterns.
VOTERS, LIFT, EVIDENCE = 400, 4, 35

#: A pattern is dense where one in so many words matches it.
DENSE = 150

#: Letters of a word beginning.
BEGINNINGS = range(3, 9)

#: Rounds of the label model and of the classifier, and the classifier's L2 penalty.
ROUNDS, STEPS, PENALTY = 25, 25, 0.1

_words = re.compile(r"[^\W\d_]+").findall


def patterns(word: str) -> list[str]:
    """The patterns that a word matches: its beginnings, followed by "*", and the word itself."""
    return [word, *(word[:n] + "*" for n in BEGINNINGS if n <= len(word))]


def fired(text: str | None, matched: Callable[[str], Iterable[str]]) -> set[str]:
    """The patterns that occur in a text, and once more with a "+" those that are dense in it."""
    words = Counter(_words((text or "").lower()))
    times: Counter[str] = Counter()
    for word, n in words.items():
        for pattern in matched(word):
            times[pattern] += n
    total = words.total()
    return {*times, *(pattern + "+" for pattern, n in times.items() if n * DENSE >= total)}


def find_voters(labelled: DataFrame) -> list[str]:
    """Patterns that mark toxic documents, among rows with `text` and a `toxic` of 0 or 1."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, Counter] = {0: Counter(), 1: Counter()}

        def flush() -> Iterator[pa.RecordBatch]:
            for toxic, counts in seen.items():
                columns = [pa.array(list(counts), pa.string()), pa.array([toxic] * len(counts), pa.int32()), pa.array(list(counts.values()), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["pattern", "toxic", "n"])
                counts.clear()

        for part in chain.from_iterable(slices(b) for b in batches):
            for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist()):
                seen[toxic].update(fired(text, patterns))
            if len(seen[0]) > 500_000:
                yield from flush()
        yield from flush()

    sizes = dict(labelled.groupBy("toxic").count().collect())
    counted = labelled.mapInArrow(count, "pattern string, toxic int, n long").groupBy("pattern")
    counted = counted.agg(F.sum(F.col("n") * F.col("toxic")).alias("toxic"), F.sum("n").alias("all")).where("toxic > 0")
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    toxic, clean = F.col("toxic"), F.col("all") - F.col("toxic")
    lift = (toxic + 0.5) / (n_toxic + 1) / ((clean + 0.5) / (n_clean + 1))
    mean = F.col("all") / (n_toxic + n_clean)
    surplus = lambda n, expected: F.when(n > 0, n * F.log(n / expected)).otherwise(0)
    evidence = 2 * (
        surplus(toxic, mean * n_toxic)
        + surplus(clean, mean * n_clean)
        + surplus(n_toxic - toxic, (1 - mean) * n_toxic)
        + surplus(n_clean - clean, (1 - mean) * n_clean)
    )
    found = counted.where((lift >= LIFT) & (evidence >= EVIDENCE)).orderBy(F.desc(evidence), "pattern").limit(20 * VOTERS)
    return apart([row["pattern"] for row in found.collect()])[:VOTERS]


def apart(found: list[str]) -> list[str]:
    """Patterns without those of which one begins with the other, the first of such staying.

    Dense patterns are apart from others.
    """
    chosen: list[str] = []
    stems: list[tuple[bool, str]] = []
    for pattern in found:
        dense, stem = pattern.endswith("+"), pattern.rstrip("*+")
        if not any(d == dense and (stem.startswith(other) or other.startswith(stem)) for d, other in stems):
            chosen.append(pattern)
            stems.append((dense, stem))
    return chosen


class Votes:
    """Finds the voters that fire on a text."""

    def __init__(self, voters: list[str]):
        self.numbers = {v: i for i, v in enumerate(voters)}
        self.sought = {v.rstrip("+") for v in voters}
        self.known: dict[str, list[str]] = {}

    def _matched(self, word: str) -> list[str]:
        found = self.known.get(word)
        if found is None:
            found = self.known[word] = [p for p in patterns(word) if p in self.sought]
        return found

    def of(self, text: str | None) -> list[int]:
        if len(self.known) > 500_000:
            self.known.clear()
        return sorted(self.numbers[p] for p in fired(text, self._matched) if p in self.numbers)


def _blocks(votes: np.ndarray, rows: int = 4096) -> Iterator[tuple[slice, np.ndarray]]:
    """Runs of rows as numbers, since all at once would take eight times the room of the votes."""
    for start in range(0, len(votes), rows):
        part = slice(start, start + rows)
        yield part, votes[part].astype(float)


def label_posteriors(votes: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The probability that each document is toxic, from the voters that fire on it.

    `votes` has a row per document and a column per voter; `start` is a first
    guess of the probabilities. Each round estimates the voters' rates in both
    classes and their correlations within them, then the posteriors.
    """
    votes = np.column_stack([votes, ~votes.any(axis=1)])
    posterior = np.clip(start.astype(float), 0.02, 0.98)
    for _ in range(ROUNDS):
        toxic, clean = posterior.sum(), (1 - posterior).sum()
        fires = sum(np.stack([posterior[part], 1 - posterior[part]]) @ v for part, v in _blocks(votes))
        in_toxic, in_clean = (fires[0] + 0.05) / (toxic + 0.1), (fires[1] + 0.05) / (clean + 0.1)
        products = 0.0
        for part, v in _blocks(votes):
            p = posterior[part, None]
            rest = v - p * in_toxic - (1 - p) * in_clean
            products = products + rest.T @ rest
        spread = np.sqrt(np.diag(products)) + 1e-9
        correlation = np.clip(products / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(correlation, 1)
        weights = 1 / (correlation**2).sum(axis=0)
        each = weights * np.log(in_toxic / in_clean)
        logit = np.log(toxic / clean) + np.concatenate([v @ each for _, v in _blocks(votes)])
        posterior = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return posterior


def fit_linear(votes: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Weights, and at last an intercept, of a logistic regression on probabilities."""
    votes = np.column_stack([votes, np.ones(len(votes), bool)])
    weights = np.zeros(votes.shape[1])
    penalty = np.full(votes.shape[1], PENALTY)
    penalty[-1] = 1e-6
    for _ in range(STEPS):
        slope, curvature = penalty * weights, np.diag(penalty)
        for part, x in _blocks(votes):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = slope + x.T @ (p - target[part])
            curvature = curvature + (x * (p * (1 - p))[:, None]).T @ x
        weights -= np.linalg.solve(curvature, slope)
    return weights


def learn(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic", most: int = LABELLED) -> dict[str, float]:
    """Weights of patterns, that of "" being the intercept, from about `most` documents of either label.

    `labels` has the same ids as `docs`. The ids are chosen first, so that only their
    texts are fetched, by a broadcast of at most about twice `most` ids; these texts
    are written once. All documents are read of a label that has fewer, and the
    intercept makes up for the unequal shares. Rows with a null are left out.
    Without toxic examples every text scores low.
    """
    known = labels.select(F.col(doc_id).alias("chosen"), F.col(toxic).cast("int").alias("toxic")).dropna()
    chosen = stored(per_label(known, "toxic", most, by="chosen"), "labels")
    texts = docs.select(F.col(doc_id).alias("chosen"), F.col(text).alias("text")).dropna()
    known = stored(texts.join(F.broadcast(chosen), "chosen").select("text", "toxic"), "labelled_texts")
    voters = find_voters(known)
    if not voters:
        return {"": -5.0}

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Votes(voters)
        for part in chain.from_iterable(slices(b) for b in batches):
            numbers = pa.array([finder.of(t) for t in part.column("text").to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column("toxic"), numbers], names=["toxic", "voters"])

    rows = known.mapInArrow(vote, "toxic int, voters array<int>").collect()  # about `most` of either label
    votes = np.zeros((len(rows), len(voters)), bool)
    for i, row in enumerate(rows):
        votes[i, row["voters"]] = True
    weights = fit_linear(votes, label_posteriors(votes, np.array([row["toxic"] for row in rows])))
    shares = dict(chosen.select("toxic", "share").distinct().collect())
    weights[-1] += np.log(shares.get(0, 1) / shares.get(1, 1))
    return dict(zip([*voters, ""], weights.tolist()))


def score(docs: DataFrame, weights: dict[str, float], text: str = "text") -> DataFrame:
    """Add `score`, the probability that each whole text is toxic; a null counts as empty.

    A column of this name is replaced, all others stay.
    """
    kept = docs.drop("score")
    voters = [p for p in weights if p]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        votes, each = Votes(voters), np.array([weights[v] for v in voters])
        for part in chain.from_iterable(slices(b, text) for b in batches):
            logits = np.array([weights[""] + each[votes.of(t)].sum() for t in part.column(text).to_pylist()])
            scores = pa.array(1 / (1 + np.exp(-np.clip(logits, -30, 30))))
            yield pa.RecordBatch.from_arrays([*part.columns, scores], names=[*part.schema.names, "score"])

    return kept.mapInArrow(run, kept.withColumn("score", F.lit(0.0)).schema)
