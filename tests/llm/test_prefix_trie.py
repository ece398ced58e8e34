"""The trie of conversation prefixes against one built in memory."""

from __future__ import annotations

import collections
import hashlib
import random
import re

from trialscope.llm.prefix_trie import numbered_turns, prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def _trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = collections.defaultdict(list), collections.defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        ends[tuple(turns)].append(conv_id)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = collections.Counter(path[:-1] for path in members if path)
    leaves, saved = collections.Counter(), collections.Counter()
    for path, found in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for depth in range(len(path) + 1):
            saved[path[:depth]] += (len(found) - 1) * words
            leaves[path[:depth]] += not children[path]
    digest = lambda path: hashlib.sha256(",".join(map(str, ends[path])).encode()).hexdigest()
    return sorted(
        (found[0], len(path), members[path[:-1]][0] if path else None, len(found), children[path], leaves[path], saved[path], digest(path))
        for path, found in members.items()
    )


def test_trie_of_random_conversations(spark):
    rng = random.Random(3)
    # made-up chat turns; some conversations are equal, some are far longer than a block of columns
    line = lambda: (rng.choice(["user", "bot"]), rng.choice(["", "yes", "no  no", "a\tb c", "a b"]))
    start = [line() for _ in range(20)]
    conversations = {i * 7 - 50: start[: rng.choice([0, 1, 5, 6, 7, 12, 20])] + [line() for _ in range(rng.choice([0, 0, 1, 3]))] for i in range(120)}
    rows = [(c, place, role, text) for c, turns in conversations.items() for place, (role, text) in enumerate(turns, 1)]
    rows += [(c, None, None, None) for c, turns in conversations.items() if not turns]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, place long, role string, text string")
    assert sorted(map(tuple, prefix_trie(frame).collect())) == _trie(conversations)
    assert prefix_trie(frame.limit(0)).count() == 0


def test_conversations_of_one_node_are_joined_over_several_ranges(spark):
    ids = [1, 2, 9_999, 10_000, 25_000, 1_000_000]
    frame = spark.createDataFrame([(c, 1, "user", "hello there") for c in ids], "conv_id long, place long, role string, text string")
    assert sorted(map(tuple, prefix_trie(frame).collect())) == _trie({c: [("user", "hello there")] for c in ids})


def test_turns_are_numbered_with_null_first_and_ties_by_text(spark):
    rows = [(1, 3, "bot", "c"), (1, None, "user", "a"), (1, 3, "bot", "b"), (1, 3, None, "z"), (2, 0, "user", None)]  # made-up chat turns
    found = numbered_turns(spark.createDataFrame(rows, TURNS)).orderBy("conv_id", "place").collect()
    assert [(r["conv_id"], r["place"], r["text"]) for r in found] == [(1, 1, "a"), (1, 2, "z"), (1, 3, "b"), (1, 4, "c"), (2, 1, None)]
