"""Leak search against exact edit distances, and its recall on edited items."""

from __future__ import annotations

import random

import numpy as np

from castlens.llm.decontamination import LeakFinder, allowed_edits, closest_passage, find_leaks, leaked_documents
from tests.llm.rows import sentence


def edited(rng: random.Random, words: list[str], edits: int) -> list[str]:
    words = list(words)
    for _ in range(edits):
        kind, at = rng.randrange(3), rng.randrange(1, len(words) - 1)
        words[at : at + (kind != 1)] = [] if kind == 0 else sentence(rng, 1)
    return words


def test_closest_passage_is_exact():
    rng = np.random.default_rng(3)
    for _ in range(200):
        item, words = (rng.integers(0, 3, rng.integers(1, 7)).astype(np.uint64) for _ in range(2))

        def distance(run):
            row = list(range(len(run) + 1))
            for i, a in enumerate(item, 1):
                row, before = [i], row
                for j, b in enumerate(run, 1):
                    row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (a != b)))
            return row[-1]

        edits, first, end = closest_passage(item, words)
        assert edits == min(distance(words[a:b]) for a in range(len(words) + 1) for b in range(a, len(words) + 1))
        assert distance(words[first:end]) == edits


def test_edited_items_are_found(spark):
    rng = random.Random(12)
    items = [sentence(rng, rng.randint(8, 60)) for _ in range(300)]
    rows, expected = [], {}
    for i in range(2000):
        words = sentence(rng, 100)
        if i % 2:
            item = rng.randrange(300)
            expected[i] = item
            at = rng.randrange(100)
            words[at:at] = edited(rng, items[item], rng.randint(0, allowed_edits(len(items[item]))))
        rows.append((i, " ".join(words), "x"))
    rows += [(5000, None, "x"), (5001, "", "x"), (None, " ".join(items[7]).upper(), "x"), (5002, " ".join(items[7]), "x"), (5002, " ".join(items[7]), "x")]
    benchmark = [(i, " ".join(w), 1) for i, w in enumerate(items)] + [(900, None, 1), (901, "", 1), (902, "too short", 1)]
    out = find_leaks(spark.createDataFrame(rows, "doc_id long, text string, edits string"), spark.createDataFrame(benchmark, "item_id int, text string, doc_id int")).collect()
    found = {r.doc_id: r.item_id for r in out}
    assert sum(r.doc_id == 5002 for r in out) == 2 and found[None] == 7
    assert {i for i in found if i is not None and i < 5000} <= set(expected)
    assert np.mean([found.get(i) == item for i, item in expected.items()]) > 0.95
    assert all(r.edits <= allowed_edits(len(items[r.item_id])) for r in out)
    assert LeakFinder([], []).leaks(np.arange(9, dtype=np.uint64), np.array([0, 9])) == []


def test_stored_documents_with_whole_items(spark, mid_dir):
    items = {r.item_id: r.text for r in spark.read.parquet(f"{mid_dir}/benchmark.parquet").collect()}
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()}
    found = {(r.doc_id, r.item_id) for r in leaked_documents(spark, mid_dir).collect()}
    whole = {(d, i) for d, text in docs.items() for i, item in items.items() if item in text}
    assert whole and whole <= found
