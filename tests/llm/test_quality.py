"""Text measures against plain counting, and the learned verdicts against known answers."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from castlens.llm.quality import document_quality, fit_rules, judge_texts
from tests.llm.rows import sentence


def counted(text: str | None) -> tuple:
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in (i, i + 1, i + 2)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_match_plain_counting(spark):
    rng = random.Random(4)
    parts = ["a", "b", "é漢", "🙂", " ", "\n", "\t", "\x0b", "\xa0", "#", "$$", "a b c", "\n\n", "x y\n", "\x1f"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 80))), "x") for i in range(400)] + [(400, None, "x"), (None, "a\na", None), (5, "a", "x"), (5, "a", "x")]
    out = judge_texts(spark.createDataFrame(rows, "doc_id long, text string, votes string"))
    got = out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert sorted(map(tuple, got), key=str) == sorted(((i, *counted(t)) for i, t, _ in rows), key=str)
    assert judge_texts(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_accuracies_are_found_without_labels():
    rng = np.random.default_rng(1)
    truth = np.where(rng.random(20_000) < 0.7, 1, -1)
    accuracy = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    votes = np.where(rng.random((20_000, 5)) < accuracy, truth[:, None], -truth[:, None]) * (rng.random((20_000, 5)) < 0.8)
    patterns, which, times = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    found, good = fit_rules(patterns, times.astype(float))
    assert np.abs(found - accuracy).max() < 0.03
    assert ((good[which.ravel()] > 0.5) == (truth == 1)).mean() > 0.9


def test_stored_labels_agree(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    judged = document_quality(spark, mid_dir).withColumnRenamed("quality", "probability")
    rows = judged.join(labels, "doc_id").where("NOT base_failed").toPandas()
    assert rows.kept[rows.quality == 1].mean() > 0.98
    assert rows.kept[rows.quality == 0].mean() < 0.2


def test_prose_is_kept_and_noise_is_not(spark):
    rng = random.Random(9)
    rows = []
    for i in range(200):
        words = sentence(rng, 120)
        if i % 10 == 0:  # made-up noise: a symbol after each word, no sentences
            rows.append((i, " ".join(w + "###" for w in words)))
        else:
            rows.append((i, "\n".join(" ".join(words[k : k + 12]) + "." for k in range(0, 120, 12))))
    quality = {r.doc_id: r.quality for r in judge_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all((quality[i] >= 0.5) == (i % 10 != 0) for i in quality)
