"""Ranked search for many items at once, sharing the work that the items have in common.

Items that hold the same terms need the same sums of term scores. The terms are therefore combined
into shared sets, sets into larger ones, and each item is a sum of few of them:

1. Terms that exactly the same items hold form one set. Sets that stand next to each other, most
   shared first, in at least two items become one larger set, until no pair is shared any more.
2. One pass over the documents counts them, their terms, and the documents that hold each term.
3. A second pass scores them. In each slice of documents, every set is summed once, from the
   smallest up, and then each item from its sets. A task keeps its best documents per item only.

All scores are whole numbers, so the order of the sums does not matter.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlens.llm import texthash
from castlens.llm.best_rows import BestRows, best_of_all
from castlens.sources.tables import read_table

#: Terms of all items that are searched for in the same two passes; more items take further passes.
PASS_TERMS = 500_000
#: Sums held at once, over all sets and a slice of documents.
_CELLS = 1 << 21
#: A term is a run of ASCII letters, digits and characters beyond ASCII.
_SEPARATORS = texthash.byte_table([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])


def _terms(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per slice of texts: first row, end row, the hashes of all terms, and where each text's begin."""
    for first, end, data, offsets in texthash.text_slices(column):
        starts, ends, firsts = texthash.word_spans(data, offsets, _SEPARATORS)
        yield first, end, texthash.span_hashes(data, starts, ends, texthash.FOLDED), firsts


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, terms, firsts in _terms(batch.column(1)):
            lists = pa.ListArray.from_arrays(pa.array(firsts.astype(np.int32)), pa.array(terms.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), lists], ["item", "terms"])


class SharedSums:
    """How to sum up the terms of many items, each shared set of terms once.

    ``terms`` are the sorted terms of all items. ``sets`` gives for each of them the first-level set
    that it belongs to. ``levels`` holds, level by level, the two parts of each larger set. ``parts``
    are the sets of all items in a row, and ``starts`` tells where each item's begin.
    """

    def __init__(self, items: list[np.ndarray]):
        """``items``: the distinct terms of each item, at least one."""
        self.terms, at = np.unique(np.concatenate(items), return_inverse=True)
        holders: list[list[int]] = [[] for _ in self.terms]
        for item, terms in enumerate(np.split(at, np.cumsum([len(x) for x in items])[:-1])):
            for term in terms.tolist():
                holders[term].append(item)
        names: dict[tuple[int, ...], int] = {}
        self.sets = np.array([names.setdefault(tuple(x), len(names)) for x in holders])
        left: list[list[int]] = [[] for _ in items]
        for held_by, name in sorted(names.items(), key=lambda x: (-len(x[0]), x[0])):
            for item in held_by:
                left[item].append(name)
        self.count, self.levels = len(names), []
        while shared := {pair: n for pair, n in Counter(p for x in left for p in pairwise(x)).items() if n > 1}:
            made: dict[tuple[int, int], int] = {}
            left = [self._paired(x, shared, made) for x in left]
            self.levels.append(np.array(list(made)))
            self.count += len(made)
        self.parts = np.concatenate([np.array(x) for x in left])
        self.starts = np.concatenate([[0], np.cumsum([len(x) for x in left])[:-1]])

    def _paired(self, sets: list[int], shared: dict[tuple[int, int], int], made: dict[tuple[int, int], int]) -> list[int]:
        """Replace pairs of neighbours that other items have, too, unless the next pair is more common."""
        out, i = [], 0
        while i < len(sets):
            pair, after = tuple(sets[i : i + 2]), tuple(sets[i + 1 : i + 3])
            if shared.get(pair, 0) and shared[pair] >= shared.get(after, 0):
                out.append(made.setdefault(pair, self.count + len(made)))
                i += 2
            else:
                out.append(sets[i])
                i += 1
        return out

    def scores(self, term: np.ndarray, column: np.ndarray, score: np.ndarray, columns: int) -> np.ndarray:
        """Score of each item (row) in each document (column), from the scores of terms in documents."""
        sums = np.zeros((self.count, columns), np.int64)
        np.add.at(sums, (self.sets[term], column), score)
        done = self.count - sum(map(len, self.levels))
        for parts in self.levels:
            np.add(sums[parts[:, 0]], sums[parts[:, 1]], out=sums[done : done + len(parts)])
            done += len(parts)
        return np.add.reduceat(sums[self.parts], self.starts, axis=0)


def _found(terms: np.ndarray, firsts: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The wanted terms in each text: text, position in ``wanted``, number of occurrences."""
    at = np.minimum(np.searchsorted(wanted, terms), len(wanted) - 1)
    hit = np.flatnonzero(wanted[at] == terms)
    text = np.searchsorted(firsts, hit, "right") - 1
    cell, count = np.unique(text * len(wanted) + at[hit], return_counts=True)
    return cell // len(wanted), cell % len(wanted), count


def _count(wanted: np.ndarray):
    """Documents per wanted term; under -1 the documents with any term, under -2 all terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, texts, length = np.zeros(len(wanted), np.int64), 0, 0
        for batch in batches:
            for _, _, terms, firsts in _terms(batch.column(0)):
                holders += np.bincount(_found(terms, firsts, wanted)[1], minlength=len(wanted))
                texts += int((np.diff(firsts) > 0).sum())
                length += len(terms)
        held = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(held, [-1, -2])), pa.array(np.append(holders[held], [texts, length]))], ["term", "n"])

    return run


def _search(plan: SharedSums, weights: np.ndarray, texts: int, length: int, k: int):
    """The best documents of one task for each item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestRows(len(plan.starts), k, np.ones(len(plan.starts)))
        width = max(1, _CELLS // (plan.count + len(plan.parts)))
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, end, terms, firsts in _terms(batch.column(1)):
                text, term, count = _found(terms, firsts, plan.terms)
                # Python's integers keep the product of three corpus-sized numbers whole.
                norm = np.array([50 + 50 * n * texts // length for n in np.diff(firsts).tolist()] if length else [], np.int64)
                score = weights[term] * (1_000_000_000 * count // (1000 * count + 20 * norm[text]))
                for low in range(0, end - first, width):
                    high = min(low + width, end - first)
                    a, b = np.searchsorted(text, [low, high])
                    if a == b:
                        continue
                    found = plan.scores(term[a:b], text[a:b] - low, score[a:b], high - low)
                    item, column = np.nonzero(found >= best.least[:, None])
                    best.add(item, ids[first + low + column], found[item, column])
        yield pa.RecordBatch.from_arrays([pa.array(best.group), pa.array(best.id), pa.array(best.score)], ["item", "doc_id", "score"])

    return run


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The k best documents (doc_id, text) for each item (item_id, text), as item_id, rank, doc_id, score.

    A term counts more the fewer documents hold it, the more often it stands in a document, and the
    shorter that document is:

    * weight = floor(1000 ln((2 N + 2) / (2 df + 1))) for df of N documents with terms,
    * score = sum of weight x (10^9 tf div (1000 tf + 20 m)), with m = 50 + 50 n N div L for a document
      of n terms, L in all documents.

    Each distinct term of an item counts once. Documents with score 0 are never returned; equal scores
    go by ascending doc_id, a long. Null and empty texts have no terms: such documents are not
    counted, and such items have no result. Equal rows of ``docs`` are documents of their own, rows
    without doc_id are left out. Texts with the same item_id are one item. Other columns do not matter.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    item_type = items.schema["item_id"].dataType.simpleString()
    wanted = (
        items.select("item_id", "text").mapInArrow(_item_terms, f"item {item_type}, terms array<long>")
        .groupBy("item").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
        .where(F.size("terms") > 0).checkpoint()
    )
    passes = -(-(wanted.agg(F.sum(F.size("terms"))).first()[0] or 0) // PASS_TERMS)
    found = docs.sparkSession.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    for number in range(passes):
        group = wanted.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == number).toArrow()
        if not len(group):
            continue
        plan = SharedSums([np.array(x, np.int64).view(np.uint64) for x in group["terms"].to_pylist()])
        counts = dict(docs.select("text").mapInArrow(_count(plan.terms), "term long, n long").groupBy("term").sum("n").collect())
        texts, length = counts.get(-1, 0), counts.get(-2, 0)
        weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * counts.get(i, 0) + 1))) for i in range(len(plan.terms))])
        rows = docs.mapInArrow(_search(plan, weights, texts, length, k), "item long, doc_id long, score long")
        names = docs.sparkSession.createDataFrame(pa.table({"item": pa.array(range(len(group))), "item_id": group["item"]}))
        best = best_of_all(rows, "item", k, F.desc("score"), F.col("doc_id"))
        found = found.union(best.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    return found


def benchmark_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that are lexically closest to each benchmark item."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
