"""Language labels: the best path against trying all paths, spans, scripts, held-out accuracy."""

from __future__ import annotations

import itertools

import numpy as np

from castlens.llm.language import best_paths, document_languages, fit_languages, label_languages

ENGLISH = "the people of this town went there with their children because they thought that it would be nice and warm"
GERMAN = "die Leute aus dieser Stadt gingen dorthin weil sie dachten dass es schön und warm sein würde für ihre Kinder"
GREEK = "οι άνθρωποι αυτής της πόλης πήγαν εκεί με τα παιδιά τους"


def test_paths_are_the_best_of_all():
    rng = np.random.default_rng(2)
    sizes = rng.integers(0, 7, 40)
    firsts = np.concatenate([[0], np.cumsum(sizes)])
    scores = rng.normal(size=(firsts[-1], 3)).astype(np.float32) * 2
    path = best_paths(scores, firsts, 1.5)
    for low, high in zip(firsts[:-1], firsts[1:]):
        value = lambda p: sum(scores[low + i, s] for i, s in enumerate(p)) - 1.5 * sum(a != b for a, b in zip(p, p[1:]))
        best = max(map(value, itertools.product(range(3), repeat=high - low)))
        assert abs(value(path[low:high]) - best) < 1e-4


def test_spans_scripts_and_odd_rows(spark):
    labelled = spark.createDataFrame([(ENGLISH, "en"), (GERMAN, "de"), (GREEK, "el"), (None, "xx"), ("no label", None)], "text string, lang string")
    model = fit_languages(labelled)
    assert model.languages == ["de", "el", "en"]
    rows = [(1, f"{ENGLISH}. {GERMAN}", "x"), (2, GREEK, "x"), (3, None, "x"), (4, "", "x"), (5, "12 – 34", "x"), (None, "the children", "x"), (6, GERMAN, "x"), (6, GERMAN, "x")]
    out = label_languages(spark.createDataFrame(rows, "doc_id long, text string, spans string"), model).collect()
    found = {r.doc_id: r for r in out}
    assert len(out) == len(rows)
    assert {k: r.language for k, r in found.items() if k != 1} == {2: "el", 3: "und", 4: "und", 5: "und", None: "en", 6: "de"}
    assert [s.language for s in found[1].spans] == ["en", "de"]
    assert abs(found[1].spans[0].end - len(ENGLISH.split())) <= 1
    assert all(0 <= r.share <= 1 for r in out)
    unlabelled = fit_languages(labelled.where("lang IS NULL"))
    assert {r.language for r in label_languages(spark.createDataFrame(rows, "doc_id long, text string, x string"), unlabelled).collect()} == {"und"}


def test_held_out_documents(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang")
    out = document_languages(spark, mid_dir).join(labels, "doc_id").where("held_out").toPandas()
    assert (out.lang_pred == out.lang).mean() > 0.97
