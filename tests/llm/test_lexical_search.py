"""Ranked search against a plain loop over items, documents and terms."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from castlens.llm import lexical_search
from castlens.llm.lexical_search import SharedSums, rank_documents
from tests.llm.rows import sentence

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, score string"
ITEMS = "item_id long, text string, rank string"


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def expected(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counted = [(doc[0], terms(doc[1])) for doc in docs if doc[0] is not None]
    total, length = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    wanted: dict[int, set[str]] = {}
    for item in items:
        wanted.setdefault(item[0], set()).update(terms(item[1]))
    out = []
    for item, searched in wanted.items():
        scores = []
        for doc_id, c in counted:
            m = 50 + 50 * sum(c.values()) * total // max(length, 1)
            weight = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * holders[t] + 1))) for t in searched if t in c}
            scores.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weight.items()), doc_id))
        out += [(item, i + 1, doc_id, -s) for i, (s, doc_id) in enumerate(sorted(x for x in scores if x[0] < 0)[:k])]
    return sorted(out)


def test_equals_a_plain_search(spark, monkeypatch):
    rng = random.Random(7)
    words = sentence(rng, 60)
    text = lambda n: " ".join(rng.choices(words, range(60, 0, -1), k=n))
    docs = [(i, text(rng.randint(1, 60)), "x") for i in range(300)]
    docs += [(i, docs[3][1], "x") for i in range(300, 340)]
    docs += [(400, None, "x"), (401, "", None), (402, " .,! ", "x"), (403, "Été ÉTÉ été naïve 北京 " * 3, "x"), (404, text(40_000), "x"), (None, text(9), "x")]
    items = [(i, text(rng.randint(3, 30)), "x") for i in range(40)]
    items += [(50, None, "x"), (51, "--", "x"), (52, "unheard ofword", "x"), (53, "été 北京", "x"), (3, "second text of an item", "x"), items[5], (60, docs[3][1], None)]
    monkeypatch.setattr(lexical_search, "PASS_TERMS", 200)
    found = rank_documents(spark.createDataFrame(docs, DOCS).repartition(7), spark.createDataFrame(items, ITEMS), 12)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == expected(docs, items, 12)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "one", "x")], DOCS), spark.createDataFrame([(1, "one", "x")], ITEMS)
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0


def test_shared_sets_are_summed_once():
    shared, rng = np.arange(20), np.random.default_rng(3)
    items = [np.concatenate([shared, 100 + rng.choice(50, 5, replace=False)]).astype(np.uint64) for _ in range(30)]
    plan = SharedSums(items)
    assert len(plan.parts) < sum(map(len, items)) / 3
    score = rng.integers(1, 1 << 50, (len(plan.terms), 4))
    term, column = np.indices(score.shape).reshape(2, -1)
    sums = plan.scores(term, column, score.ravel(), 4)
    assert (sums == [score[np.isin(plan.terms, item)].sum(0) for item in items]).all()
