"""The similarity join against comparing every pair of texts."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from castlens.llm import similarity_join
from castlens.llm.similarity_join import similar_document_groups, similar_groups
from tests.llm.rows import sentence

SCHEMA = "doc_id long, text string, source string, node long"


def brute_force(rows, width=5, percent=80):
    """(id, set size, smallest reachable id) for each row, from all pairs."""
    sets = []
    for doc_id, text in rows:
        words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        width_here = min(width, len(words))
        sets.append({tuple(words[i : i + width_here]) for i in range(len(words) - width_here + 1)} if words else set())
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and None not in (rows[i][0], rows[j][0]):
                if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                    group[top(i)] = top(j)
    lowest = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            lowest[top(i)] = min(doc_id, lowest.get(top(i), doc_id))
    return sorted(((d, len(s), None if d is None else lowest[top(i)]) for i, ((d, _), s) in enumerate(zip(rows, sets))), key=str)


def built_rows() -> list[tuple]:
    rng = random.Random(5)
    rows = [(1000, None), (1001, ""), (1002, " \n\t"), (1003, "one two"), (1004, "ONE  two"), (1005, "one two three"), (None, "one two"), (1006, "é É \x00")]
    shared = sentence(rng, 30)
    for base in range(12):
        words = sentence(rng, rng.choice([4, 6, 12, 60, 300])) + shared * (base % 3 == 0)
        for copy in range(rng.choice([1, 3, 12])):
            changed = list(words)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                changed[rng.randrange(len(changed))] = "changed"
            rows.append((len(rows), " ".join(changed)))
        if base == 4:  # a chain: each text is close to the next one only
            for step in range(12):
                rows.append((len(rows), " ".join(words[step:] + sentence(rng, step))))
    rows += [(2000 + i, rows[20][1]) for i in range(5)] + [rows[25], rows[25]]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("block_rows", [1000, 4])
def test_groups_match_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(similarity_join, "BLOCK_ROWS", block_rows)
    rows = built_rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    got = sorted(map(tuple, similar_groups(docs).collect()), key=str)
    assert got == brute_force(rows)


def test_stored_documents_match_all_pairs(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, similar_document_groups(spark, small_dir).collect()), key=str) == brute_force(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert similar_groups(docs).where(F.lit(True)).collect() == []
