"""Licence scans against a plain search, and notices with changed words."""

from __future__ import annotations

import random
import re

from castlens.llm.licence_texts import LICENCE_PHRASES, LICENCE_TEXTS
from castlens.llm.licences import LicenceAutomaton, document_licences, scan_licences
from tests.llm.rows import sentence


def test_automaton_gives_the_longest_runs():
    rng = random.Random(8)
    texts = [("x", " ".join(rng.choices("abc", k=rng.randint(1, 30)))) for _ in range(12)]
    automaton = LicenceAutomaton(texts)
    number = {w: int(i) for w, i in zip("abc", _numbers(automaton))}
    held = {tuple(t.split()[i:j]) for _, t in texts for i in range(40) for j in range(i + 1, 41)}
    for _ in range(200):
        words = rng.choices("abc", k=25)
        longest = [max(k for k in range(26) if k == 0 or (k <= e and tuple(words[e - k : e]) in held)) for e in range(1, 26)]
        expected = [(e, n) for e, n in enumerate(longest, 1) if n >= 3 and (e == 25 or longest[e] <= n)]
        found = list(automaton.matches([number[w] for w in words], 3))
        assert [f[:2] for f in found] == expected
        for end, length, state in found:
            places = {(k, p + length) for k, (_, t) in enumerate(texts) for p in range(31) if t.split()[p : p + length] == words[end - length : end]}
            assert set(automaton.ends[state]) == places


def _numbers(automaton):
    from castlens.llm.licences import _hashes

    return [list(automaton.vocabulary).index(h) for h in _hashes(["a", "b", "c"])]


def test_names_and_notices(spark):
    rng = random.Random(3)
    rows, expected = [(900, None, 1), (901, "", 1), (None, "MIT License", 1), (902, "MIT-license, mit.LICENSE", 1), (902, "MIT-license, mit.LICENSE", 1)], {}
    for i, (label, text) in enumerate(LICENCE_TEXTS):
        words = text.split()
        if len(words) > 30:  # a notice with words changed and left out
            words[12], words[25:27] = "changed", []
        rows.append((i, " ".join(sentence(rng, 40) + words + sentence(rng, 40)), 1))
        expected[i] = label
    out = scan_licences(spark.createDataFrame(rows, "doc_id long, text string, names int")).collect()
    for row in out:
        text = next(t for i, t, _ in rows if i == row.doc_id) or ""
        words = re.findall("[a-z0-9\x80-\U0010ffff]+", text.lower())
        places = {(p, label) for label, phrase in LICENCE_PHRASES for p in range(len(words)) if words[p : p + len(phrase.split())] == phrase.split()}
        assert {tuple(n) for n in row.names} == places and row.n_words == len(words)
        if row.doc_id in expected:
            assert expected[row.doc_id] in {s.label for s in row.spans}, text
            assert all(35 < s["first"] and s.end < len(words) - 35 for s in row.spans)
    assert scan_licences(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_stored_documents(spark, small_dir):
    out = document_licences(spark, small_dir).toPandas()
    assert len(out) == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert (out.n_base > 0).any() and not (out.labels > "").all()


def test_a_text_with_very_many_notices():
    from castlens.llm.licences import _hashes

    notice = [f"w{i}" for i in range(12)]
    found = LicenceAutomaton([("x", " ".join(notice))]).spans(_hashes([*notice, "other"] * 50_000), 4, 0.75)
    assert found == [(13 * i, 13 * i + 12, "x", 1.0) for i in range(50_000)]
