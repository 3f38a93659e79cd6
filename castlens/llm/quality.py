"""Text quality by weak supervision: simple rules vote, and their accuracies are learned without labels.

Each rule calls a text good or bad, or abstains. Expectation-maximisation over the whole corpus
estimates how often each rule is right, and the votes then give a text's probability of being good.
One odd property no longer rejects a text, as it would if all rules had to pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlens.llm import texthash
from castlens.sources.tables import read_table

#: Words in a window whose repetition within a text counts.
WINDOW = 3
_SYMBOLS = texthash.byte_table([(ord(c), ord(c)) for c in "#*$%&|<>"])
_STOPS = texthash.byte_table([(ord(c), ord(c)) for c in ".!?"])
#: Digits and signs that ordinary words and the punctuation around them do not hold.
_ODD = texthash.byte_table([(ord(c), ord(c)) for c in "0123456789#$%&*+/<=>@[]^_`{|}~" + chr(92)])
_UPPER = texthash.byte_table([(0x41, 0x5A)])
_LETTERS = texthash.byte_table([(0x41, 0x5A), (0x61, 0x7A)])
#: Bytes at which a character begins.
_STARTS = ~texthash.byte_table([(0x80, 0xBF)])

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_odd_words", "n_stops", "n_upper", "n_letters"]

#: Rules on the measures: name, condition for "bad", condition for "good"; otherwise they abstain.
#: Lacking one defect says little about the others, so only the rule on plain words can vote "good".
RULES = [
    ("plain words", "5 * n_odd_words > n_words", "20 * n_odd_words < n_words"),
    ("symbols", "10 * n_symbols > n_words", "false"),
    ("repeated lines", "10 * n_dup_lines > 3 * n_lines", "false"),
    ("repeated words", "5 * n_repeat_words > n_words", "false"),
    ("distinct words", "n_words >= 100 AND 10 * n_distinct_words < 3 * n_words", "false"),
    ("sentence ends", "200 * n_stops < n_words OR 10 * n_stops > 7 * n_words", "false"),
    ("capitals", "10 * n_upper > 3 * n_letters", "false"),
    ("word length", "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words", "false"),
]


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the flags between neighbouring bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def _distinct(hashes: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """Number of distinct hashes of each owner."""
    _, first = np.unique(hashes + texthash.mix(owner.astype(np.uint64)), return_index=True)
    return np.bincount(owner[first], minlength=count)


def _measures(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    count = len(offsets) - 1
    starts, ends, firsts = texthash.word_spans(data, offsets, texthash.WHITE_SPACE)
    words = texthash.span_hashes(data, starts, ends, texthash.EXACT)
    n_words = np.diff(firsts)
    owner = np.repeat(np.arange(count), n_words)

    feeds = texthash.byte_table([(10, 10)])
    line_starts, line_ends, _ = texthash.word_spans(data, offsets, feeds)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_owner = np.searchsorted(offsets, line_starts, "right") - 1
    n_lines = np.bincount(line_owner, minlength=count)
    distinct_lines = _distinct(texthash.span_hashes(data, line_starts, line_ends, texthash.EXACT), line_owner, count)

    windows = texthash.window_hashes(words, WINDOW)
    whole = np.flatnonzero(owner[: len(windows)] == owner[WINDOW - 1 :]) if len(windows) else np.zeros(0, np.int64)
    _, which, times = np.unique(windows[whole] + texthash.mix(owner[whole].astype(np.uint64)), return_inverse=True, return_counts=True)
    repeated = whole[times[which] > 1]
    covered = np.zeros(len(words), bool)
    for i in range(WINDOW):
        covered[repeated + i] = True

    inside = ~texthash.WHITE_SPACE[data]
    odd = np.concatenate([[0], np.cumsum(_ODD[data])])
    return [
        n_words,
        _per_text(_STARTS[data] & inside, offsets),
        _per_text(_SYMBOLS[data], offsets),
        n_lines,
        n_lines - distinct_lines,
        _per_text(covered, firsts),
        _distinct(words, owner, count),
        _per_text(odd[ends] > odd[starts], firsts),
        _per_text(_STOPS[data[ends - 1]], firsts),
        _per_text(_UPPER[data], offsets),
        _per_text(_LETTERS[data], offsets),
    ]


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in texthash.text_slices(batch.column(1)):
            found = [pa.array(m.astype(np.int64)) for m in _measures(data, offsets)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), *found], ["id", *MEASURES])


def fit_rules(votes: np.ndarray, times: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each rule's accuracy and each vote pattern's probability of being good.

    ``votes`` has a row per pattern with 1 (good), -1 (bad) or 0 (abstains) per rule; ``times`` says
    how many texts have it. Starts from the majority. An accuracy never falls below one half, as
    rules are written to be right more often than not.
    """
    good = 1 / (1 + np.exp(-votes.sum(axis=1).astype(float)))
    for _ in range(rounds):
        right = ((votes == 1) * good[:, None] + (votes == -1) * (1 - good[:, None])) * times[:, None]
        accuracy = np.clip((right.sum(axis=0) + 8) / (((votes != 0) * times[:, None]).sum(axis=0) + 10), 0.5, 0.999)
        share = (good @ times + 1) / (times.sum() + 2)
        odds = np.log(share / (1 - share)) + votes @ np.log(accuracy / (1 - accuracy))
        good = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
    return accuracy, good


def judge_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measure every text and judge it by the rules' votes.

    Returns the id, the measures, and ``quality``, the probability of being good. Words are runs
    without white space; a null text has none. Texts without words get the votes of a text that
    breaks no rule, so callers decide on them by their length. Repeated rows and null ids each keep
    their row; other columns are ignored.

    The driver sees one row per pattern of votes, at most 3 to the power of the number of rules.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_column].dataType.simpleString()
    schema = f"id {id_type}, " + ", ".join(f"{m} long" for m in MEASURES)
    measured = docs.select(F.col(id_column).alias("id"), F.col(text_column)).mapInArrow(_measured, schema)
    votes = [F.when(F.expr(bad), -1).when(F.expr(good), 1).otherwise(0) for _, bad, good in RULES]
    measured = measured.withColumn("votes", F.concat_ws(",", *votes)).checkpoint()
    patterns = measured.groupBy("votes").count().toArrow()
    table = np.array([[int(v) for v in p.split(",")] for p in patterns.column(0).to_pylist()], int).reshape(-1, len(RULES))
    _, good = fit_rules(table, patterns.column(1).to_numpy().astype(float))
    judged = spark.createDataFrame(list(zip(patterns.column(0).to_pylist(), good.tolist())), "votes string, quality double")
    return measured.join(F.broadcast(judged), "votes").select(F.col("id").alias(id_column), *MEASURES, "quality")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents to keep: long enough, not mostly repetition, and probably good by the rules."""
    judged = judge_texts(read_table(spark, tables_dir, "documents"))
    failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *measures, failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")
