"""The trie of conversations against one built in memory."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from castlens.llm import prefix_trie as tries
from castlens.llm.prefix_trie import conversation_paths, prefix_trie

TURNS = "conv_id long, turn int, role string, text string, path string"


def expected(rows: list[tuple]) -> list[tuple]:
    turns = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv_id in sorted(turns):
        path = tuple(turn[2:] for turn in sorted(turns[conv_id]))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
        ends[path].append(str(conv_id))
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[x] for x in children[path]) or 1
        saved[path] = sum(saved[x] for x in children[path]) + (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
        if path:
            children[path[:-1]].append(path)
    return sorted(
        (m[0], len(p), members[p[:-1]][0] if p else -1, len(m), len(children[p]), leaves[p], saved[p], hashlib.sha256(",".join(ends[p]).encode()).hexdigest())
        for p, m in members.items()
    )


def found(nodes) -> list[tuple]:
    return sorted(map(tuple, nodes.fillna(-1, ["parent_conv_id"]).collect()))


def made_up_turns(seed: int) -> list[tuple]:
    """Chats invented for this test: many start alike, and a third are equal as a whole."""
    rng = random.Random(seed)
    rows = []
    for conv_id in rng.sample(range(-500, 100_000), 900):
        texts = ["same", "chat", "é北"] if conv_id % 3 == 0 else [rng.choice("abc") * rng.randint(0, 3) for _ in range(rng.randint(1, 6))]
        rows += [(conv_id, turn, "user" if turn % 2 else "assistant", text, "x") for turn, text in enumerate(texts)]
    rows += [(200_000, None, None, "first", "x"), (200_000, 0, "user", None, "x"), (200_000, 0, "user", None, "x"), (200_000, None, "a", None, None)]
    rows += [(200_001, turn, "user", "again", "x") for turn in range(700)] + [(200_002, turn, "user", "again", "x") for turn in range(699)]
    return rows + [(None, 0, "user", "a", "x")]


def test_equals_a_trie_in_memory(spark):
    rows = made_up_turns(1)
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    try:
        # Many partitions, so that nodes reach over one or more of their borders.
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", "40")
        assert found(prefix_trie(conversation_paths(turns))) == expected(rows)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_a_node_with_more_children_than_are_held():
    walk = tries._Walk(-1, -1)
    count = tries._HELD + 50
    for i in range(count):
        walk.step(b"a" * 16 + i.to_bytes(16, "big"), [1, 2], 1, count - i, str(count - i))
    walk.end()
    rows = [dict(zip(tries._NAMES, row)) for row in walk.rows]
    named = {row["node"]: row["conv_id"] for row in rows if row["node"]}
    assert len(rows) == count + 2
    assert {row["parent_conv_id"] or named[row["parent"]] for row in rows if row["depth"]} == {1}


def test_conversations_without_turns_and_empty_tables(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie(conversation_paths(none)).count() == 0
    bare = spark.createDataFrame([(7,), (5,)], "conv_id long").select("conv_id", F.lit(b"").alias("path"), F.array().cast("array<long>").alias("chars"))
    assert found(prefix_trie(bare)) == [(5, 0, -1, 2, 0, 1, 0, hashlib.sha256(b"5,7").hexdigest())]
