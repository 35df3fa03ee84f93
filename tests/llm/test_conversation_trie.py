"""The prefix trie of conversations, against one built of dictionaries."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.conversation_trie import conversation_trie, find_close

TURN = "conv_id long, turn int, role string, text string, words int, depth string, kind int"


def plain_trie(conversations):
    """Node figures by brute force: a dictionary from opening to the conversations that start with it."""
    members = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
    rows = set()
    for opening, ids in members.items():
        below = [o for o in members if o[:len(opening)] == opening]
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(opening))
        rows.add((min(ids), len(opening), min(members[opening[:-1]]) if opening else None, len(ids),
                  sum(len(o) == len(opening) + 1 for o in below),
                  sum(not any(len(x) == len(o) + 1 and x[:-1] == o for x in below) for o in below),
                  sum((len(members[o]) - 1) * len(o[-1][1].split()) for o in below if o), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def trie_of(spark, conversations, partitions=5, **options):
    # Made-up turns; the columns depth and kind clash with names the operator uses inside.
    rows = [(c, i, r or None, t or None, len(t.split()), "x", 1) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    table = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), TURN).repartition(partitions)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = conversation_trie(table, [F.col("turn")], F.col("role"), F.col("text"), F.col("words"), ids, **options).collect()
    assert len({(r.conv_id, r.depth) for r in found}) == len(found)
    return {tuple(r) for r in found}


@pytest.mark.parametrize("shard", [1, 7, 1000])
def test_trie_equals_one_of_dictionaries(spark, shard):
    rng = random.Random(shard)
    words = ["", "yes", "no thanks", "tell me more now"]
    conversations = {i: [(rng.choice("ua"), rng.choice(words)) for _ in range(rng.randint(0, 6))] for i in range(0, 300, 3)}
    # Copies, one conversation far longer than the rest, and one that leaves it half-way.
    conversations |= {1000 + i: conversations[30] for i in range(40)}
    conversations[5] = [("u", f"turn {i % 3}") for i in range(400)]
    conversations[2] = conversations[5][:200] + [("a", "good bye")]
    assert trie_of(spark, conversations, shard=shard) == plain_trie(conversations)


def test_trie_of_growing_and_turnless_conversations(spark):
    grown = {i: [("u", f"step {j}") for j in range(i)] for i in range(30)}
    assert trie_of(spark, grown, shard=4) == plain_trie(grown)
    assert trie_of(spark, {4: [], 9: []}) == plain_trie({4: [], 9: []})
    assert trie_of(spark, {}) == set()


def test_repeated_turns_and_missing_ids(spark):
    rows = [(1, None, "u", "hi", None, "", 0), (1, 0, "u", "hi", 2, "", 0), (1, 0, "u", "hi", 2, "", 0), (None, 0, "u", "hi", 1, "", 0)]
    found = conversation_trie(spark.createDataFrame(rows, TURN), [F.col("turn")], F.col("role"), F.col("text"), F.col("words")).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in found) == [(1, d, 1) for d in range(4)]


def test_close_is_the_next_position_as_low():
    rng = np.random.default_rng(3)
    for n in (1, 2, 63, 64, 500):
        excess = np.abs(np.cumsum(rng.choice([-1, 1], n)))
        opened, level = np.arange(n), np.maximum(excess - rng.integers(0, 3, n), 0)
        plain = [next((k for k in range(i + 1, n) if excess[k] <= level[i]), n) for i in range(n)]
        assert find_close(excess, opened, level).tolist() == plain
