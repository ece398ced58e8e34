"""Benchmark decontamination with a suffix automaton over the words of all test items.

The automaton accepts every run of words that occurs in an item. A document's
words are streamed through it once; at each word it knows the longest run ending
there that some item holds. A run of `WINDOW` item words is a hit, and so is a
whole item that has fewer words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.llm.arrow_text import slices

#: Consecutive words that count as a copy of an item.
WINDOW = 10

#: Bytes of item text in one automaton. Longer benchmarks take several, one after another.
BLOCK_BYTES = 8_000_000

#: Documents of which a larger share of words is hit are dropped by `remove_copies`.
MOST_COVERED = 0.5

#: Lower-cases A-Z and turns the ASCII characters that end a word into spaces.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    """The words of a text: runs of letters, digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class Automaton:
    """A generalised suffix automaton over the words of items."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.short: dict[int, set[str]] = {}
        self.items: dict[int, set[str]] = {}
        kept = [(name, tokens) for name, tokens in items if tokens]
        for _, tokens in kept:
            last = 0
            for token in tokens:
                last = self._extend(last, token)
        self._windows: dict[int, int] = {}
        self._ends: dict[int, list[tuple[int, str]]] = {}
        for name, tokens in kept:
            state = matched = 0
            for token in tokens:
                state, matched = self.step(state, matched, token)
                if matched >= window:
                    self.items.setdefault(self.at_window(state), set()).add(name)
            if len(tokens) < window:
                self.short.setdefault(state, set()).add(name)
        self._ends.clear()
        self.shortest = min((len(t) for _, t in kept), default=window)

    def _add(self, following: dict[bytes, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, token: bytes, target: int) -> int:
        """Give the runs of `target` that are no longer than state's plus one word a state of their own."""
        clone = self._add(dict(self.next[target]), self.link[target], self.length[state] + 1)
        self.link[target] = clone
        while state >= 0 and self.next[state].get(token) == target:
            self.next[state][token] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, token: bytes) -> int:
        target = self.next[last].get(token)
        if target is not None:
            return target if self.length[target] == self.length[last] + 1 else self._split(last, token, target)
        new = self._add({}, 0, self.length[last] + 1)
        state = last
        while state >= 0 and token not in self.next[state]:
            self.next[state][token] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][token]
            self.link[new] = target if self.length[target] == self.length[state] + 1 else self._split(state, token, target)
        return new

    def step(self, state: int, matched: int, token: bytes) -> tuple[int, int]:
        """State and length of the longest run in an item that ends with this word."""
        while (following := self.next[state].get(token)) is None:
            state = self.link[state]
            if state < 0:
                return 0, 0
            matched = self.length[state]
        return following, matched + 1

    def at_window(self, state: int) -> int:
        """The state of the last `window` words of a longer run."""
        found = self._windows.get(state)
        if found is None:
            found = state
            while self.length[self.link[found]] >= self.window:
                found = self.link[found]
            self._windows[state] = found
        return found

    def short_items(self, state: int) -> list[tuple[int, str]]:
        """Length and name of each short item that ends the state's runs."""
        found = self._ends.get(state)
        if found is None:
            above = self.short_items(self.link[state]) if self.link[state] > 0 else []
            found = [*above, *((self.length[state], name) for name in self.short.get(state, ()))]
            self._ends[state] = found
        return found

    def match(self, tokens: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of hit words, merged and in order, and the items with occurring windows."""
        spans: list[tuple[int, int]] = []
        windows: set[int] = set()
        found: set[str] = set()
        state = matched = 0
        following, link, length, window, shortest = self.next, self.link, self.length, self.window, self.shortest
        for i, token in enumerate(tokens, 1):
            after = following[state].get(token)
            while after is None:
                state = link[state]
                if state < 0:
                    break
                matched = length[state]
                after = following[state].get(token)
            if after is None:
                state = matched = 0
                continue
            state, matched = after, matched + 1
            start = i
            if matched >= window:
                windows.add(self.at_window(state))
                start = i - matched
            elif matched < shortest:
                continue
            for size, name in self.short_items(state) if self.short else ():
                if size <= matched:
                    found.add(name)
                    start = min(start, i - size)
            if start < i:
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, i))
        return spans, found.union(*(self.items[w] for w in windows))


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that touch or overlap as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and out[-1][1] >= start:
            out[-1] = out[-1][0], max(out[-1][1], end)
        else:
            out.append((start, end))
    return out


def _blocks(items: DataFrame, item_id: str, item_text: str) -> Iterator[Broadcast]:
    """Names and texts of the items, in blocks of bounded size; one at least."""
    named = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("name"), F.col(item_text).alias("body")).dropna()
    total = named.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    for block in range(blocks):
        part = named.where(F.pmod(F.xxhash64("name", "body"), F.lit(blocks)) == block).distinct()
        yield items.sparkSession.sparkContext.broadcast([(r["name"], r["body"]) for r in part.toLocalIterator()])


def _unsearched(docs: DataFrame) -> DataFrame:
    """Documents with the columns that a pass fills, still empty."""
    return docs.drop("n_words", "spans", "items").withColumns(
        {"n_words": F.lit(0).cast("long"), "spans": F.lit(None).cast("array<array<long>>"), "items": F.lit(None).cast("array<string>")}
    )


def find_copies(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = WINDOW
) -> DataFrame:
    """Add `n_words`, the hit word `spans` (start and end, 0-based) and the `items` they come from.

    Items are read in blocks of bounded size, and all documents pass each block's
    automaton. Null or empty texts have no words, items without words match
    nothing, and repeated items count once. An item without an id has an empty name. Columns of these names are replaced.
    """
    found = _unsearched(docs)
    for block in _blocks(items, item_id, item_text):
        found = found.mapInArrow(_pass(block, text, window), found.schema)
    return found


def _pass(items: Broadcast, text: str, window: int, then: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda part: part) -> Callable:
    """Streams documents through one block's automaton, adds what it finds, and hands them to `then`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(((name, words(body)) for name, body in items.value), window)
        for part in chain.from_iterable(slices(b, text) for b in batches):
            counts, spans, names = [], [], []
            for body, spans_before, names_before in zip(*(part.column(c).to_pylist() for c in (text, "spans", "items"))):
                tokens = words(body)
                hits, found_here = automaton.match(tokens)
                counts.append(len(tokens))
                spans.append(merged([*map(tuple, spans_before or ()), *hits]))
                names.append(sorted(found_here.union(names_before or ())))
            columns = dict(zip(part.schema.names, part.columns))
            columns["n_words"] = pa.array(counts, pa.int64())
            columns["spans"] = pa.array([[list(s) for s in x] for x in spans], pa.list_(pa.list_(pa.int64())))
            columns["items"] = pa.array(names, pa.list_(pa.string()))
            yield then(pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns)))

    return run


def hit_words() -> F.Column:
    """The number of words in the spans that `find_copies` adds."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s[1] - s[0])


def cut(text: str, spans: list[list[int]]) -> str:
    """A text without the words in the spans and what stands between them."""
    places = [m.span() for m in re.finditer(rb"[^ ]+", text.encode("utf-8", "replace").translate(WORD_BYTES))]
    data, kept, at = text.encode("utf-8", "replace"), [], 0
    for start, end in spans:
        kept.append(data[at : places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, data[at:]]).decode()


def remove_copies(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    most: float = MOST_COVERED,
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """Cut benchmark copies out of documents, and drop documents that largely consist of them.

    A document goes if more than `most` of its words are hit. All others stay,
    unchanged if nothing is hit. Returns the columns of `docs`. The last pass
    over the documents also cuts them, so that a task needs no further Python worker.
    """
    order = docs.columns

    def without_copies(part: pa.RecordBatch) -> pa.RecordBatch:
        columns = dict(zip(part.schema.names, part.columns))
        spans = columns["spans"].to_pylist()
        if any(spans):
            columns[text] = pa.array([cut(body, s) if s else body for body, s in zip(columns[text].to_pylist(), spans)], pa.string())
        few = [sum(end - start for start, end in s) <= n * most for s, n in zip(spans, columns["n_words"].to_pylist())]
        return pa.RecordBatch.from_arrays([columns[c] for c in order], names=order).filter(pa.array(few, pa.bool_()))

    found = _unsearched(docs)
    *others, last = _blocks(items, item_id, item_text)
    for block in others:
        found = found.mapInArrow(_pass(block, text, window), found.schema)
    return found.mapInArrow(_pass(last, text, window, without_copies), docs.schema)
