"""The prefix trie of a table of conversations, with figures for each of its nodes.

1. Each conversation becomes a path of 16-byte turn keys. Equal paths are merged, and paths are
   sorted over range partitions, so the members of a node always stand next to each other.
2. Only the nodes on the paths at the borders of partitions can reach over a border. How many turns
   the paths on both sides of each border share is sent to all tasks: the skeleton of the trie.
3. Each task walks along its sorted paths and finishes all other nodes. Of skeleton nodes it gives
   partial figures, which are sums and minima, and a grouped sum finishes these few.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of a turn's key within a path.
KEY_BYTES = 16
#: Turns by which paths are dealt to partitions; conversations that share more of them stay in one.
DEALT_TURNS = 256
#: Conversations whose ids are joined before they are sent: those that agree in all but so many bits.
_ID_BITS = 8
#: Children that a node holds back until its smallest member is known; more are looked up later.
_HELD = 10_000
_BATCH_ROWS = 10_000
_NO_ENDS = hashlib.sha256(b"").hexdigest()
_FIELDS = (
    "node string, parent string, partial boolean, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)
_NAMES = [field.split()[0] for field in _FIELDS.split(", ")]


def conversation_paths(turns: DataFrame) -> DataFrame:
    """One row per conversation of a table (conv_id, turn, role, text): conv_id, path, chars.

    ``path`` holds a 16-byte key per turn, equal for turns of equal role and text; ``chars`` the code
    points of each text. Turns go by number, null first; equal numbers by role, then by the first
    characters of the text, then in a fixed order. Null role or text is empty. Rows without conv_id
    are left out. Texts are not gathered, only their keys, so a conversation may be long.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct(F.col("turn"), role.alias("role"), F.substring(text, 1, 64).alias("start"), key.alias("key"), F.length(text).cast("long").alias("chars"))
    ordered = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), turn.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return ordered.select("conv_id", F.unhex(F.array_join("t.key", "")).alias("path"), F.col("t.chars").alias("chars"))


def _shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common at their start."""
    low, high = 0, min(len(a), len(b)) // KEY_BYTES
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[: middle * KEY_BYTES] == b[: middle * KEY_BYTES] else (low, middle - 1)
    return low


class _Node:
    """Figures of one node, as far as the walk has come."""

    __slots__ = ("begun_here", "chars", "children", "conv_id", "ends", "held", "leaves", "members", "name", "saved")

    def __init__(self, chars: int, begun_here: bool):
        self.chars, self.begun_here = chars, begun_here
        self.conv_id, self.members, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ends, self.name, self.held = None, None, []

    def add_member(self, conv_id: int, members: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.members += members


class _Walk:
    """Walks along the sorted paths of one partition and collects the rows of nodes that are left behind."""

    def __init__(self, shared_before: int, shared_after: int):
        """How many turns the neighbouring partitions share with this one at its ends; -1: no neighbour."""
        self.before, self.after = shared_before, shared_after
        self.path, self.stack, self.rows = None, [], []

    def step(self, path: bytes, chars: list[int], members: int, conv_id: int, ids: str) -> None:
        """Take in conversations with this path; ``ids`` are theirs, and follow those that came before."""
        if path != self.path:
            keep = -1 if self.path is None else _shared_turns(self.path, path)
            self._leave(keep)
            for depth in range(keep + 1, len(chars) + 1):
                self.stack.append(_Node(chars[depth - 1] if depth else 0, self.path is not None or depth > self.before))
            self.path, self.stack[-1].ends = path, hashlib.sha256(ids.encode())
        else:
            self.stack[-1].ends.update(b"," + ids.encode())
        self.stack[-1].add_member(conv_id, members)

    def end(self) -> None:
        self._leave(-1, last=True)

    def _name(self, depth: int) -> str:
        """A name that all partitions give to the node at this depth of the present path."""
        return f"{depth}:{hashlib.md5(self.path[: depth * KEY_BYTES]).hexdigest()}"

    def _leave(self, keep: int, last: bool = False) -> None:
        """Finish the nodes below this depth."""
        while len(self.stack) > keep + 1:
            node, depth = self.stack.pop(), len(self.stack)
            partial = not node.begun_here or (last and depth <= self.after)
            node.saved += node.members * node.chars - node.begun_here * node.chars
            # A node that reaches over a border has several paths, so it has children.
            node.leaves += not partial and not node.children
            if partial:
                node.name = self._name(depth)
            for row in node.held:
                self.rows.append((None, node.name, *row) if partial else (None, None, *row[:3], node.conv_id, *row[4:]))
            ends = node.ends.hexdigest() if node.ends else None if partial else _NO_ENDS
            row = (partial, node.conv_id, depth, None, node.members, node.children, node.leaves, node.saved, ends)
            if not self.stack:
                self.rows.append((node.name, None, *row))
                continue
            parent = self.stack[-1]
            parent.add_member(node.conv_id, node.members)
            parent.children += node.begun_here
            parent.leaves += node.leaves
            parent.saved += node.saved
            if node.name or parent.name:
                parent.name = parent.name or self._name(depth - 1)
                self.rows.append((node.name, parent.name, *row))
            else:
                parent.held.append(row)
                if len(parent.held) > _HELD:
                    parent.name = self._name(depth - 1)
                    self.rows += [(None, parent.name, *held) for held in parent.held]
                    parent.held = []


def _nodes(shared: dict[int, tuple[int, int]]):
    """Rows of all nodes of one partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def cut() -> pa.RecordBatch:
            rows, walk.rows = walk.rows, []
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], _NAMES)

        types = [{"string": pa.string(), "boolean": pa.bool_(), "long": pa.int64()}[x.split()[1]] for x in _FIELDS.split(", ")]
        walk = None
        for batch in batches:
            for shard, *row in zip(*[column.to_pylist() for column in batch.columns]):
                walk = walk or _Walk(*shared[shard])
                walk.step(*row)
                if len(walk.rows) >= _BATCH_ROWS:
                    yield cut()
        if walk:
            walk.end()
            yield cut()

    return run


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per node of the trie of conversations (conv_id, path, chars), the root included.

    A node is a distinct sequence of first turns; its members are the conversations that start with it.

    * ``conv_id``: smallest member; ``depth``: number of turns; ``parent_conv_id``: the parent's conv_id,
    * ``n_convs``, ``n_children``: members and children; ``n_leaves``: childless nodes in its subtree,
    * ``saved_tokens``: over its subtree, (members - 1) x code points of the node's last text, which is
      what a cache of common starts saves,
    * ``ends_sha256``: SHA-256 of the ids of members without further turns, ascending, comma-joined.

    A conversation without turns ends at the root. Without conversations there are no nodes. conv_id is
    unique; rows without it are left out. A path must fit in a task's memory, its members need not.
    """
    dealt = F.substring("path", 1, DEALT_TURNS * KEY_BYTES)
    merged = (
        conversations.where("conv_id IS NOT NULL")
        .groupBy("path", "chars", F.shiftright("conv_id", _ID_BITS).alias("run"))
        .agg(F.count("*").alias("members"), F.min("conv_id").alias("conv_id"), F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    )
    paths = merged.withColumn("dealt", dealt).repartitionByRange("dealt").sortWithinPartitions("path", "run").select("path", "chars", "members", "conv_id", "ids").checkpoint()
    paths = paths.select(F.spark_partition_id().alias("shard"), "*")
    borders = paths.groupBy("shard").agg(F.min(dealt).alias("first"), F.max(dealt).alias("last")).orderBy("shard").collect()
    common = [-1, *[_shared_turns(bytes(a["last"]), bytes(b["first"])) for a, b in zip(borders, borders[1:])], -1]
    shared = {border["shard"]: (common[i], common[i + 1]) for i, border in enumerate(borders)}
    nodes = paths.mapInArrow(_nodes(shared), _FIELDS).checkpoint()
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    skeleton = (
        nodes.where("partial").groupBy("node", "parent", "depth")
        .agg(F.min("conv_id").alias("conv_id"), *sums, F.coalesce(F.max("ends_sha256"), F.lit(_NO_ENDS)).alias("ends_sha256"))
        .withColumn("parent_conv_id", F.lit(None).cast("long"))
    )
    columns = ["node", "parent", *_NAMES[3:]]
    whole = nodes.where("NOT partial").select(columns).union(skeleton.select(columns))
    parents = whole.where("node IS NOT NULL").select(F.col("node").alias("parent"), F.col("conv_id").alias("found"))
    return whole.join(parents, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "found")).select(_NAMES[3:])
