"""Language of texts and of the spans within them.

Each word gets a score per language from its letter triples, as counted in labelled texts. The
script of a word rules out languages that don't use it. The best path through the words, where each
change of language costs a penalty (Viterbi), cuts a text into spans of one language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlens.llm import texthash
from castlens.sources.tables import read_table

#: Cells that letter triples are counted in.
CELL_BITS = 16
#: Score that a change of language must win back, in nats.
SWITCH_PENALTY = 12.0
#: Word scores that a task holds at once.
HELD_SCORES = 20_000_000

#: Scripts by range of code points; all other letters count as Latin.
SCRIPTS = [
    ("greek", 0x370, 0x3FF),
    ("cyrillic", 0x400, 0x52F),
    ("hebrew", 0x590, 0x5FF),
    ("arabic", 0x600, 0x77F),
    ("indic", 0x900, 0xDFF),
    ("thai", 0xE00, 0xEFF),
    ("kana", 0x3040, 0x30FF),
    ("han", 0x3400, 0x9FFF),
    ("hangul", 0xAC00, 0xD7A3),
]

_WORD_ENDS = ~(texthash.byte_table([(0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)]))
_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[0x41:0x5B] += 32
_FOLD[_WORD_ENDS] = 0


def _script_table() -> np.ndarray:
    """Script number by the first two bytes of a character, 0 where no script is told apart."""
    table = np.zeros(1 << 16, np.uint8)
    for number, (_, low, high) in enumerate(SCRIPTS, 1):
        for point in range(low & ~0x3F, high + 1, 64):
            first, second = chr(point).encode()[:2]
            if point < 0x800:  # the second byte covers single characters
                table[(first << 8) + 0x80 : (first << 8) + 0xC0] = number
            else:
                table[(first << 8) + second] = number
    return table


_SCRIPT_OF = _script_table()


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word starts, ends and first words per text; each byte's triple; each word's script."""
    starts, ends, firsts = texthash.word_spans(data, offsets, _WORD_ENDS)
    folded = np.zeros(len(data) + 2, np.uint64)
    folded[1:-1] = _FOLD[data]
    triples = (folded[:-2] * np.uint64(0x1F35) + folded[1:-1]) * np.uint64(0x2E2D) + folded[2:]
    triples = (texthash.mix(triples) >> np.uint64(64 - CELL_BITS)).astype(np.int32)
    scripts = np.zeros(len(starts), np.uint8)
    if len(data) and data.max() >= 0xCD:
        marks = np.concatenate([_SCRIPT_OF[(data[:-1].astype(np.int32) << 8) + data[1:]], [0]])
        at = np.flatnonzero(marks)
        word = np.searchsorted(starts, at, "right") - 1
        scripts[word] = marks[at]
    return starts, ends, firsts, triples, scripts


@dataclass
class LanguageModel:
    """Scores of letter triples, and which scripts each language uses."""

    languages: list[str]
    triples: np.ndarray
    scripts: np.ndarray
    commonest: int

    def word_scores(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score of each word in each language, the words' lengths, and each text's first word."""
        starts, ends, firsts, triples, scripts = _features(data, offsets)
        scores = np.empty((len(starts), len(self.languages)), np.float32)
        for k in range(len(self.languages)):
            sums = np.concatenate([[0.0], np.cumsum(self.triples[k][triples], dtype=np.float64)])
            scores[:, k] = sums[ends] - sums[starts]
        scores -= scores.max(axis=1, keepdims=True) if len(scores) else 0
        scores += self.scripts[:, scripts].T
        return scores, ends - starts, firsts


def best_paths(scores: np.ndarray, firsts: np.ndarray, penalty: float) -> np.ndarray:
    """Language of each word on its text's best path; all texts advance together, word by word."""
    sizes = np.diff(firsts)
    order = np.argsort(-sizes, kind="stable")
    begins, sizes = firsts[:-1][order], sizes[order]
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(longest), "left")
    total = np.zeros((len(sizes), scores.shape[1]), np.float32)
    came = np.zeros(scores.shape, np.uint8)
    ids = np.arange(scores.shape[1], dtype=np.uint8)
    for step in range(longest):
        n = active[step]
        now, at = total[:n], begins[:n] + step
        best = now.argmax(axis=1)
        top = np.take_along_axis(now, best[:, None], 1)
        stay = now >= top - penalty
        came[at] = np.where(stay, ids, best[:, None])
        np.maximum(now, top - penalty, out=now)
        now += scores[at]
    path = np.zeros(len(scores), np.uint8)
    state = total.argmax(axis=1)
    for step in range(longest - 1, -1, -1):
        n = active[step]
        at = begins[:n] + step
        path[at] = state[:n]
        state[:n] = came[at, state[:n]]
    return path


def fit_languages(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Learn from all labelled texts. The driver gets one row per language and triple, or script."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        width = (1 << CELL_BITS) + len(SCRIPTS) + 1
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), object)
            for first, end, data, offsets in texthash.text_slices(batch.column(0)):
                starts, ends, firsts, triples, scripts = _features(data, offsets)
                inside = ~_WORD_ENDS[data]
                text_of_byte = np.repeat(np.arange(end - first), np.diff(offsets))
                text_of_word = np.repeat(np.arange(end - first), np.diff(firsts))
                for name in set(names[first:end]):
                    own = names[first:end] == name
                    table = counts.setdefault(name, np.zeros(width, np.int64))
                    table[:-len(SCRIPTS) - 1] += np.bincount(triples[inside & own[text_of_byte]], minlength=1 << CELL_BITS)
                    table[-len(SCRIPTS) - 1 :] += np.bincount(scripts[own[text_of_word]], minlength=len(SCRIPTS) + 1)
        for name, table in counts.items():
            cells = np.flatnonzero(table)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(cells)), pa.array(cells), pa.array(table[cells])], ["name", "cell", "n"])

    labelled = docs.where(F.col(text_column).isNotNull() & F.col(language_column).isNotNull()).select(text_column, language_column)
    table = labelled.mapInArrow(run, "name string, cell long, n long").groupBy("name", "cell").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table.name.unique())
    counts = np.zeros((len(languages), (1 << CELL_BITS) + len(SCRIPTS) + 1))
    counts[[languages.index(n) for n in table.name], table.cell] = table.n
    triples, scripts = counts[:, : 1 << CELL_BITS], counts[:, 1 << CELL_BITS :]
    used = scripts >= 0.001 * scripts.sum(axis=1, keepdims=True)
    return LanguageModel(
        languages,
        np.log((triples + 0.1) / (triples.sum(axis=1, keepdims=True) + 0.1 * (1 << CELL_BITS))).astype(np.float32),
        np.where(used | ~used.any(axis=0), 0, -50).astype(np.float32),
        int(triples.sum(axis=1).argmax()) if languages else 0,
    )


def label_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find the languages in every text.

    Returns the id; ``language``, the one whose spans hold most letters, or ``und`` for a null text,
    a text without letters, or a model without languages; ``share``, its share of the letters; and
    ``spans`` (first word, end, language), words being runs of letters counted from 0. Repeated rows
    and null ids each keep their row; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.languages, "und"], object)
        span_type = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64()), ("language", pa.string())]))

        def labelled(ids: pa.Array, texts: pa.Array, parts: list) -> pa.RecordBatch:
            scores, sizes, counts = (np.concatenate(p) for p in zip(*parts))
            firsts = np.concatenate([[0], np.cumsum(counts)])
            path = best_paths(scores, firsts, SWITCH_PENALTY)
            owner = np.repeat(np.arange(len(ids)), counts)
            held = np.zeros((len(ids), len(known.languages)))
            np.add.at(held, (owner, path), sizes)
            letters = held.sum(axis=1)
            best = np.where(letters > 0, held.argmax(axis=1), known.commonest)
            share = held.max(axis=1) / np.maximum(letters, 1)
            cuts = np.ones(len(path) + 1, bool)
            cuts[1:-1] = (path[1:] != path[:-1]) | (owner[1:] != owner[:-1])
            at = np.flatnonzero(cuts)
            low, high = at[:-1], at[1:]
            base = firsts[owner[low]]
            spans = pa.StructArray.from_arrays([pa.array(low - base), pa.array(high - base), pa.array(names[path[low]], pa.string())], ["first", "end", "language"])
            bounds = pa.array(np.searchsorted(low, firsts).astype(np.int32))
            for row in np.flatnonzero(~_has_ascii_letter(texts)).tolist():
                if not any(map(str.isalpha, texts[row].as_py() or "")):
                    best[row], share[row] = len(known.languages), 0
            return pa.RecordBatch.from_arrays(
                [ids, pa.array(names[best], pa.string()), pa.array(share), pa.ListArray.from_arrays(bounds, spans)], ["id", "language", "share", "spans"]
            )

        for batch in batches:
            ids, texts, parts, begin, held = batch.column(0), batch.column(1), [], 0, 0
            if not known.languages:
                none = pa.array(["und"] * len(ids)), pa.array(np.zeros(len(ids))), pa.array([[]] * len(ids), span_type)
                yield pa.RecordBatch.from_arrays([ids, *none], ["id", "language", "share", "spans"])
                continue
            for _, end, data, offsets in texthash.text_slices(texts):
                scores, sizes, firsts = known.word_scores(data, offsets)
                parts.append((scores, sizes, np.diff(firsts)))
                held += scores.size
                if held > HELD_SCORES or end == len(ids):
                    yield labelled(ids.slice(begin, end - begin), texts.slice(begin, end - begin), parts)
                    parts, begin, held = [], end, 0

    id_type = docs.schema[id_column].dataType.simpleString()
    schema = f"id {id_type}, language string, share double, spans array<struct<first: long, end: long, language: string>>"
    return docs.select(F.col(id_column), F.col(text_column)).mapInArrow(run, schema).withColumnRenamed("id", id_column)


def _has_ascii_letter(texts: pa.Array) -> np.ndarray:
    found = [np.diff(np.concatenate([[0], np.cumsum((data | 32 >= 0x61) & (data | 32 <= 0x7A))])[offsets]) > 0 for _, _, data, offsets in texthash.text_slices(texts)]
    return np.concatenate(found) if found else np.zeros(0, bool)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    The other quarter, chosen by a checksum of the id, shows how well the labels are met.
    """
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    return label_languages(docs, model).select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), F.col("share").alias("score"))
