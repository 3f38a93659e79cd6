"""Groups of texts whose sets of word windows overlap by a required share.

Two texts link when the Jaccard similarity of their window sets reaches the threshold. The join
finds every such link or a path of such links, so the groups are exact:

1. Each text becomes a set of 64-bit window hashes. Texts with equal sets are one node.
2. If two sets are similar enough, their first windows in any order shared by all texts have one
   in common. Only those first windows are shuffled. The order puts windows that many texts share
   last; a small table of fixed size tells them, and it affects speed only.
3. Texts of fitting size that share such a window go to one search group. Their first windows
   tell how much two of them can have in common at most; texts that this rules out go no further.
4. In each group a threshold search over inverted lists finds the texts that share enough windows
   with a query text. It counts over the short lists and probes the long ones by binary search,
   and texts already reached leave the index, so copies of one text are not compared pairwise.
5. Groups above a fixed size are searched in blocks; texts that a block leaves unlinked are then
   searched against all the other blocks of their group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlens.llm import texthash
from castlens.llm.components import connected_components
from castlens.sources.tables import read_table

#: Cells of the table that tells which windows are frequent.
CELL_BITS = 20
#: Texts that one task searches together.
BLOCK_ROWS = 1000


def _cells(windows: np.ndarray) -> np.ndarray:
    return (windows >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _frequent_cells(width: int):
    """Count the windows per cell in one partition and return the cells that stand out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            for _, _, data, offsets in texthash.text_slices(batch.column(0)):
                starts, ends, _ = texthash.word_spans(data, offsets, texthash.WHITE_SPACE)
                windows = texthash.window_hashes(texthash.span_hashes(data, starts, ends, texthash.FOLDED), width)
                np.add.at(counts, _cells(windows), 1)
        usual = counts.mean()
        cells = np.flatnonzero(counts > usual + 3 * np.sqrt(usual) + 2)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], ["cell", "n"])

    return run


def _frequency_levels(texts: DataFrame, width: int) -> np.ndarray:
    """One byte per cell: 0 for rare windows, more for more frequent ones. Its size is fixed."""
    found = texts.select("text").mapInArrow(_frequent_cells(width), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    levels = np.zeros(1 << CELL_BITS, np.uint8)
    table = found.select("cell", F.ceil(F.log2("n")).cast("int").alias("level")).toArrow()
    levels[table.column(0).to_numpy()] = table.column(1).to_numpy()
    return levels


def _node(windows: np.ndarray) -> int:
    """A 64-bit name of a window set."""
    return int(texthash.mix(np.array([windows.sum(dtype=np.uint64) + np.uint64(len(windows))])).view(np.int64)[0])


def _ranked(windows: np.ndarray, level_of: np.ndarray) -> np.ndarray:
    """Windows as numbers that sort rare ones before frequent ones, in one order for all texts."""
    levels = level_of[_cells(windows)].astype(np.uint64)
    return np.sort((levels << np.uint64(56)) | (windows >> np.uint64(8))).view(np.int64)


def _signatures(levels, width: int, percent: int):
    """Per text: its set's name and size, and the windows it is looked up by.

    Copies within a partition carry these windows once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level_of, seen, none = levels.value, set(), np.zeros(0, np.int64)
        for batch in batches:
            nodes, sizes, lookups = [], [], []
            for windows in texthash.shingle_sets(batch.column(1), width):
                n = len(windows)
                node = _node(windows)
                nodes.append(node)
                sizes.append(n)
                if node in seen or not n:
                    lookups.append(none)
                    continue
                seen.add(node)
                first = n - (percent * n + 99) // 100 + 1
                lookups.append(_ranked(windows, level_of)[:first])
            ends = np.cumsum([0, *map(len, lookups)]).astype(np.int32)
            flat = np.concatenate([*lookups, none])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(ends, flat)],
                ["id", "node", "n", "windows"],
            )

    return run


def _chains(percent: int):
    """From rows sorted by window, size and node, link each node to the first one of fitting size.

    Neighbours in this order whose sizes differ too much to be similar start a new chain, so two
    similar texts with a common window are always in one chain. Only the last row is remembered.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            window, n, node = (c.to_numpy() for c in batch.columns)
            if not len(node):
                continue
            if last is None:
                hub_before, window_before, n_before = 0, window[0] ^ 1, 0
            else:
                window_before, n_before, hub_before = last
            same = (window == np.concatenate([[window_before], window[:-1]])) & (percent * n <= 100 * np.concatenate([[n_before], n[:-1]]))
            # Position of the chain's first row in this batch, -1 if the chain began earlier.
            first = np.maximum.accumulate(np.where(same, -1, np.arange(len(node))))
            hub = np.where(first < 0, hub_before, node[first])
            last = window[-1], n[-1], hub[-1]
            keep = hub != node
            yield pa.RecordBatch.from_arrays([pa.array(hub[keep]), pa.array(node[keep])], ["hub", "node"])

    return run


def _by_group(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple[int, ...], pa.Table]]:
    """Runs of rows that agree in the first columns, across batches; null rows don't occur."""
    group, parts = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(i).to_numpy() for i in range(keys)]
        cuts = np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in columns])) + 1
        for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            here = tuple(int(c[low]) for c in columns)
            if here != group and parts:
                yield group, pa.Table.from_batches(parts)
                parts = []
            group = here
            parts.append(batch.slice(low, high - low))
    if parts:
        yield group, pa.Table.from_batches(parts)


def _possible(lookups: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which texts can be similar to another one, judging by their first windows.

    Up to the smaller of two texts' last lookup windows, all common windows are known. The rest of
    either text bounds what else they can share.
    """
    ends = np.array([len(k) for k in lookups])
    last = np.array([k[-1] for k in lookups])
    flat, owner = np.concatenate(lookups), np.repeat(np.arange(len(lookups)), ends)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    possible = np.zeros(len(lookups), bool)
    for query, own in enumerate(lookups):
        if possible[query]:
            continue
        low, spans = np.searchsorted(flat, own), np.searchsorted(flat, own, "right")
        spans -= low
        shared = np.bincount(owner[np.repeat(low - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())], minlength=len(lookups))
        shared[query] = 0
        others = np.flatnonzero(shared)
        rest = sizes[query] - np.searchsorted(own, np.minimum(last[others], last[query]), "right")
        other_rest = sizes[others] - np.where(last[others] <= last[query], ends[others], 0)
        most = shared[others] + np.minimum(rest, other_rest)
        fitting = others[(100 + percent) * most >= percent * (sizes[query] + sizes[others])]
        possible[fitting] = True
        possible[query] = len(fitting) > 0
    return possible


def _narrowed(percent: int):
    """From rows sorted by group, keep the nodes that can be similar to another one of their group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hubs, nodes = [], []
        for (hub,), rows in _by_group(batches, 1):
            names, at = np.unique(rows.column(1).to_numpy(), return_index=True)
            if len(names) > 1:
                windows = rows.column(3).combine_chunks()
                bounds, flat = windows.offsets.to_numpy(), windows.values.to_numpy()
                kept = names[_possible([flat[bounds[i] : bounds[i + 1]] for i in at], rows.column(2).to_numpy()[at], percent)]
                hubs.append(np.full(len(kept), hub))
                nodes.append(kept)
            if len(nodes) >= 1000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(hubs)), pa.array(np.concatenate(nodes))], ["hub", "node"])
                hubs, nodes = [], []
        if nodes:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(hubs)), pa.array(np.concatenate(nodes))], ["hub", "node"])

    return run


def _reachable(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Group sets that a chain of similar ones connects; returns the group's first position for each.

    Each set taken from the queue asks the inverted index for the sets not yet reached that share
    enough windows with it. Few long lists are set aside: a set that reaches the threshold must
    occur in the short ones at least (threshold - number of long lists) times. Those candidates are
    then looked up in the long lists by binary search.
    """
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    root = np.full(count, -1)
    if count == 2:
        shared = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        return np.array([0, 0 if 100 * shared >= percent * (sizes.sum() - shared) else 1])
    owner = np.repeat(np.arange(count), sizes)
    vocabulary, words = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    left = np.ones(count, bool)

    def build() -> tuple[np.ndarray, np.ndarray]:
        """Sorted (window, set) postings of the sets not yet reached, and each window's first posting."""
        live = left[owner]
        postings = np.sort(words[live] * count + owner[live])
        return postings, np.searchsorted(postings, np.arange(len(vocabulary) + 1) * count)

    postings, begins = build()
    indexed = count
    for start in range(count):
        if not left[start]:
            continue
        left[start], root[start], queue = False, start, [start]
        while queue and left.any():
            if left.sum() * 2 < indexed:
                postings, begins = build()
                indexed = int(left.sum())
            query = queue.pop()
            mine = words[bounds[query] : bounds[query + 1]]
            lengths = begins[mine + 1] - begins[mine]
            mine, lengths = mine[lengths > 0], lengths[lengths > 0]
            # The least overlap that any set can need: the union is at least the query itself.
            least = -(-percent * sizes[query] // 100)
            if len(mine) < least:
                continue
            order = np.argsort(lengths, kind="stable")
            aside = min(int(least / (1 + np.log2(lengths.max()))), least - 1)
            short, long = mine[order[: len(mine) - aside]], mine[order[len(mine) - aside :]]
            spans = begins[short + 1] - begins[short]
            at = np.repeat(begins[short] - np.concatenate([[0], np.cumsum(spans)[:-1]]), spans) + np.arange(spans.sum())
            hits = np.bincount(postings[at] % count, minlength=count)
            found = np.flatnonzero(left & (hits >= least - aside))
            if len(found) and aside:
                keys = (long[:, None] * count + found[None, :]).ravel()
                place = np.minimum(np.searchsorted(postings, keys), len(postings) - 1)
                hits[found] += (postings[place] == keys).reshape(len(long), len(found)).sum(axis=0)
            shared = hits[found]
            found = found[100 * shared >= percent * (sizes[query] + sizes[found] - shared)]
            left[found], root[found] = False, start
            queue.extend(found.tolist())
    return root


def _search(width: int, percent: int):
    """Search each run of rows with the same group and block; returns every node with its root."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (hub, block), rows in _by_group(batches, 2):
            kept: dict[int, np.ndarray] = {}
            for node, windows in zip(rows.column(2).to_pylist(), texthash.shingle_sets(rows.column(3), width)):
                if _node(windows) == node:  # not so for another text stored under the same id
                    kept[node] = windows
            names = np.array(sorted(kept), np.int64)
            root = names[_reachable([kept[n] for n in names.tolist()], percent)] if len(names) > 1 else names
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(names), hub)), pa.array(np.full(len(names), block, np.int32)), pa.array(names), pa.array(root)],
                ["hub", "block", "node", "root"],
            )

    return run


def similar_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Group the texts that chains of similar texts connect.

    Returns one row per input row: its id, ``n_shingles`` (distinct windows of ``width`` words, A-Z
    read as a-z) and ``component_id``, the smallest id in its group. Texts link when
    100 * common windows >= ``percent`` * windows in either. A text with fewer words than
    ``width`` has its whole word sequence as its one window. Null, empty and blank texts have no
    windows and are their own group. A row without an id keeps its count, has a null
    ``component_id`` and links nothing. Repeated rows are copies, and each gets its row. Other
    columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    session = texts.sparkSession
    levels = session.sparkContext.broadcast(_frequency_levels(texts, width))
    id_type = texts.schema["id"].dataType.simpleString()
    signed = texts.mapInArrow(_signatures(levels, width, percent), f"id {id_type}, node long, n long, windows array<long>").checkpoint()

    named = signed.where("id IS NOT NULL AND n > 0")
    lookups = signed.where("n > 0").select(F.explode("windows").alias("window"), "n", "node")
    sorted_lookups = lookups.repartition("window").sortWithinPartitions("window", "n", "node")
    pairs = sorted_lookups.mapInArrow(_chains(percent), "hub long, node long").distinct().checkpoint()
    sizes = pairs.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    members = pairs.join(sizes, "hub").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    hubs = sizes.select("hub", F.col("hub").alias("node"), "blocks", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    members = members.select("hub", "node", "blocks", "block").union(hubs).checkpoint()

    # In groups of one block, first windows rule most texts out before any text is sent.
    carried = signed.where(F.size("windows") > 0).select("node", "n", "windows")
    first_windows = members.where("blocks = 1").select("hub", "node").join(carried, "node").select("hub", "node", "n", "windows")
    narrowed = first_windows.repartition("hub").sortWithinPartitions("hub").mapInArrow(_narrowed(percent), "hub long, node long")
    members = narrowed.select("hub", "node", F.lit(1).alias("blocks"), F.lit(0).alias("block")).union(members.where("blocks > 1")).checkpoint()

    owners = named.groupBy("node").agg(F.min("id").alias("id"))

    def searched(groups: DataFrame) -> DataFrame:
        wanted = groups.join(owners, "node").join(texts, "id").select("hub", "block", "node", "text")
        ordered = wanted.repartition("hub", "block").sortWithinPartitions("hub", "block")
        return ordered.mapInArrow(_search(width, percent), "hub long, block int, node long, root long").checkpoint()

    found = searched(members)
    links = found.select(F.col("node").alias("a"), F.col("root").alias("b"))
    across = _unsettled(members.where("blocks > 1"), found)
    if not across.isEmpty():
        links = links.union(searched(across).select("node", "root"))
    roots = connected_components(links)

    grouped = owners.join(roots, "node", "left").select("node", "id", F.coalesce("root", "node").alias("root"))
    lowest = grouped.groupBy("root").agg(F.min("id").alias("component"))
    labels = grouped.join(lowest, "root").select("node", "component")
    component = F.when(F.col("id").isNotNull(), F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")))
    return signed.select("id", "node", "n").join(labels, "node", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), component.alias("component_id")
    )


def _unsettled(split: DataFrame, found: DataFrame) -> DataFrame:
    """For groups searched in blocks: each text not linked to the group's first, with every other block.

    Texts linked to the first one are in one component already, so only the others can still have
    links to find. They come in chunks of bounded size, each of which meets each block once.
    """
    hub_root = found.where("node = hub").select("hub", "block", F.col("root").alias("hub_root"))
    loose = (
        split.where("node <> hub")
        .join(found, ["hub", "block", "node"])
        .join(hub_root, ["hub", "block"])
        .where("root <> hub_root")
        .select("hub", "node", "blocks")
    )
    chunks = loose.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("chunks"))
    loose = loose.join(chunks, "hub").withColumn("chunk", F.pmod(F.xxhash64("node", F.lit(1)), "chunks").cast("int"))
    queries = loose.select("hub", "node", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("at"), "chunk", "chunks")
    stored = split.join(chunks, "hub").select("hub", "node", F.col("block").alias("at"), F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"), "chunks")
    return queries.union(stored).select("hub", "node", (F.col("at") * F.col("chunks") + F.col("chunk")).alias("block")).distinct()


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copies among all documents: five-word windows, similarity of 0.8 or more."""
    return similar_groups(read_table(spark, tables_dir, "documents"))
