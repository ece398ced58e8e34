"""Burrows-Wheeler transforms of sets of strings, and their merging.

Strings are read in words of several bytes, so that few steps compare long
stretches: the suffix at a place is followed by the one a word later. A shard's
transform lists, in suffix order, the word before each suffix. Transforms are
merged without sorting their suffixes again: an interleave says which shard the
next suffix comes from, and one pass over the transforms refines it from order
by h words to order by h + 1. Where two neighbours part in step h, their common
prefix has h - 1 words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from trialscope.llm.shingles import mix, powers

_BASE = np.uint64(0xD1342543DE82EF95)
_INVERSE = np.uint64(pow(0xD1342543DE82EF95, -1, 1 << 64))
_VALUES = np.random.Generator(np.random.PCG64(3)).integers(1, 1 << 63, 256, np.uint64)


class Hashes:
    """Hashes of any stretch of a byte string, in constant time each."""

    def __init__(self, data: np.ndarray):
        self.sums = np.append(np.uint64(0), np.cumsum(_VALUES[data] * powers(_BASE, len(data)), dtype=np.uint64))
        self.inverse = powers(_INVERSE, len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))


def sort_order(keys: np.ndarray) -> np.ndarray:
    """A stable order of non-negative 32-bit numbers, by counting 16 bits at a time."""
    order = np.argsort(keys.astype(np.uint16), kind="stable")
    if len(keys) and keys.max() > 0xFFFF:
        order = order[np.argsort((keys >> 16).astype(np.uint16)[order], kind="stable")]
    return order


@dataclass
class Text:
    """Strings one after another, each followed by one place for its end.

    `names` numbers the word at each place from 1; 0 stands for a place with less
    than a word before the string's end. `first` is where a place's string starts.
    """

    names: np.ndarray
    first: np.ndarray
    word: int


def name_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, word: int) -> Text:
    """Name the words of strings; `ends` are the places after each string's last byte."""
    places = np.arange(len(data))
    owner = np.repeat(np.arange(len(starts)), ends - starts + 1)
    whole = places + word <= ends[owner]
    names = np.zeros(len(data), np.int64)
    names[whole] = np.unique(Hashes(data).of(places[whole], places[whole] + word), return_inverse=True)[1] + 1
    return Text(names, starts[owner], word)


@dataclass
class Transform:
    """A shard's suffixes in order, and the name of the word before each; -1 at a string's start."""

    suffixes: np.ndarray
    before: np.ndarray


def transform(text: Text, start: int, end: int, depth: int) -> Transform:
    """The transform of the strings between two places, its suffixes ordered by `depth` words."""
    places = np.arange(start, end)
    tails = places[text.names[start:end] == 0]
    order = places
    for _ in range(depth):
        earlier = order - text.word
        earlier = earlier[earlier >= text.first[order]]
        order = np.concatenate([tails, earlier[sort_order(text.names[earlier])]])
    earlier = order - text.word
    inside = earlier >= text.first[order]
    return Transform(order, np.where(inside, text.names[np.where(inside, earlier, 0)], -1))


def merge(shards: list[Transform], tails: list[int], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in order by `depth` words, and how many words each shares with the one before.

    `tails` counts each shard's suffixes of less than a word, which come first.
    The second result is at most `depth`.
    """
    sizes = np.array([len(s.suffixes) for s in shards])
    base = np.cumsum(sizes) - sizes
    before = np.concatenate([s.before for s in shards])
    source = np.repeat(np.arange(len(shards)), sizes)
    ended = np.repeat(np.arange(len(shards)), tails)
    group = np.zeros(len(source), np.int64)
    shared = np.full(len(source), depth)
    for h in range(depth):
        at = _places(source, base)
        name = before[at]
        inside = name >= 0
        order = sort_order(name[inside])
        name, old = name[inside][order], group[inside][order]
        source = np.concatenate([ended, source[inside][order]])
        parted = np.ones(len(source), bool)
        parted[len(ended) + 1 :] = (name[1:] != name[:-1]) | (old[1:] != old[:-1])
        group = np.cumsum(parted)
        shared[parted & (shared == depth)] = h
    return np.concatenate([s.suffixes for s in shards])[_places(source, base)], shared


def _places(source: np.ndarray, base: np.ndarray) -> np.ndarray:
    """Where each entry of an interleave lies in the shards' concatenated transforms."""
    order = sort_order(source)
    at = np.empty(len(source), np.int64)
    at[order] = np.arange(len(source))
    return at
