"""The term table against edit distances, and learned scores. All abusive texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from castlens.llm import texthash
from castlens.llm.toxicity import FUZZY_BYTES, TermTable, _found, choose_terms, document_toxicity, fit_toxicity, score_toxicity
from tests.llm.rows import sentence


def one_edit(a: str, b: str) -> bool:
    """Whether a becomes b by changing, adding or leaving out one letter."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    k = next((i for i in range(min(len(a), len(b))) if a[i] != b[i]), min(len(a), len(b)))
    return a[k + 1 :] == b[k + 1 :] or a[k:] == b[k + 1 :] or a[k + 1 :] == b[k:]


def test_table_accepts_what_edit_distance_allows():
    rng = random.Random(6)
    terms = ["abcab$", "bcabcc", "cab$", "aabbcc$", "ccc"]
    table = TermTable(terms)
    words = ["".join(rng.choices("abcd", k=rng.randint(1, 9))) for _ in range(3000)]
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    starts, ends, _ = texthash.word_spans(data, np.array([0, len(data)]), texthash.WHITE_SPACE)
    at, _, misspelled = table.find(data, starts, ends)
    found = dict(zip(at.tolist(), misspelled.tolist()))
    for i, word in enumerate(words):
        heads = lambda term: [word] if term.endswith("$") else [word[:n] for n in range(len(word) + 1)]
        exact = any(term.strip("$") in heads(term) for term in terms)
        near = any(h and h[0] == term[0] and len(term.strip("$")) >= FUZZY_BYTES and one_edit(term.strip("$"), h) for term in terms for h in heads(term))
        assert found.get(i) == (False if exact else True if near else None), word


def test_terms_are_as_long_as_they_can_be():
    assert choose_terms({"low": 9, "lowe": 9, "lowei": 9, "loweia": 4, "scu": 7, "scum": 7, "scum$": 7}) == ["lowei", "scum$"]


def test_learned_scores(spark):
    rng = random.Random(1)
    vocabulary = sentence(rng, 400)
    docs, labels = [], []
    for i in range(600):
        words = rng.choices(vocabulary, k=60)
        if i % 6 == 0:
            for _ in range(3):
                words[rng.randrange(60)] = rng.choice(["grumbold", "Snorvik", "wretchify", "wretchily"])
        docs.append((i, " ".join(words), "x"))
        labels.append((i, int(i % 6 == 0)))
    plain = " ".join(vocabulary[:30])
    cases = {
        1000: ("you grumbold snorvik", 1), 1001: (f"{plain} grumbald {plain} snorwik grumbbold", 1), 1002: (plain, 0), 1003: (None, 0), 1004: ("", 0),
        1005: (f'{plain} he wrote "grumbold" in a letter {plain}', 0), 1006: ("WRETCHISH", 1),
    }
    docs += [(i, text, "x") for i, (text, _) in cases.items()] + [(None, "grumbold", "x")]
    table = spark.createDataFrame(docs, "doc_id long, text string, toxicity string")
    marks = spark.createDataFrame([*labels, (5, None), (None, 1)], "doc_id long, toxic int")
    model = fit_toxicity(table, marks.where("doc_id <> 5 OR doc_id IS NULL"))
    out = {r.doc_id: r for r in score_toxicity(table, model).collect()}
    assert len(out) == len(docs)
    assert {i: int(out[i].toxicity >= 0.5) for i in cases} == {i: toxic for i, (_, toxic) in cases.items()}
    assert all(int(out[i].toxicity >= 0.5) == toxic for i, toxic in labels)
    untaught = fit_toxicity(table, marks.where("toxic = 0"))
    assert len({r.toxicity for r in score_toxicity(table, untaught).collect()}) == 1


def test_held_out_documents(spark, mid_dir):
    out = document_toxicity(spark, mid_dir).join(spark.read.parquet(f"{mid_dir}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert (out.predicted == out.toxic).mean() > 0.9


def test_signs_beyond_ascii_end_words_and_quotes_are_paired():
    table = TermTable(["grumbold"])
    cases = {
        "“grumbold” is a word": 2, "so „grumbold“ it is": 2, "il dit «\u00a0grumbold\u00a0»": 2, "grumbold—you": 0, "grumbold… no": 0, "‘grumbold’ is": 2, "。grumbold。": 0,
        '"Hi" said he, you grumbold, and "bye" too': 0, 'he wrote "you grumbold" to her': 2, 'one "\nyou grumbold and "more': 0, "“Hi”, you grumbold, “bye”": 0,
    }
    data = [text.encode() for text in cases]
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in data])])
    text, _, _, kinds = _found(table, np.frombuffer(b"".join(data), np.uint8), offsets)
    assert text.tolist() == list(range(len(cases)))
    assert dict(zip(cases, kinds.tolist())) == cases
