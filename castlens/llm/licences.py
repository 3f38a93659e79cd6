"""Licence texts in documents, found with one automaton of all parts of all licence texts.

The automaton accepts every run of words of every licence text (a generalised suffix automaton).
Streaming a document through it gives, at each word, the longest run ending there that some licence
text holds, in time linear in the document. Long runs that follow each other in one licence text are
chained into a span, so a notice with changed or missing words is still found as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlens.llm import texthash
from castlens.llm.licence_texts import LICENCE_PHRASES, LICENCE_TEXTS
from castlens.sources.tables import read_table

#: Bytes between words: all of ASCII but letters and digits.
_SEPARATORS = texthash.byte_table([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])


def _words(text: str) -> list[str]:
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text.translate({c: c + 32 for c in range(0x41, 0x5B)}))


def _hashes(words: list[str]) -> np.ndarray:
    """The hashes that the same words have in a document."""
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    starts, ends, _ = texthash.word_spans(data, np.array([0, len(data)]), _SEPARATORS)
    return texthash.span_hashes(data, starts, ends, texthash.FOLDED)


class LicenceAutomaton:
    """All runs of words that occur in the licence texts, and where they end."""

    def __init__(self, texts: list[tuple[str, str]]):
        self.labels = [label for label, _ in texts]
        sequences = [_words(text) for _, text in texts]
        self.sizes = [len(s) for s in sequences]
        names = sorted({w for s in sequences for w in s})
        hashes = _hashes(names)
        order = np.argsort(hashes)
        self.vocabulary = hashes[order]
        number = {names[i]: k for k, i in enumerate(order.tolist())}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.ends = [-1], [0], [[]]
        for text, sequence in enumerate(sequences):
            last = 0
            for position, word in enumerate(sequence):
                last = self._extend(last, number[word])
                self.ends[last].append((text, position + 1))
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.length[s]):
            self.ends[self.link[state]] += self.ends[state]

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.ends.append([])
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of exactly the run of `state` and `word`, taken out of a longer one if need be."""
        longer = self.next[state][word]
        if self.length[longer] == self.length[state] + 1:
            return longer
        own = self._state(self.length[state] + 1, self.link[longer], dict(self.next[longer]))
        self.link[longer] = own
        while state >= 0 and self.next[state].get(word) == longer:
            self.next[state][word] = own
            state = self.link[state]
        return own

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, state = self._state(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def matches(self, words: list[int], least: int) -> Iterator[tuple[int, int, int]]:
        """(end, length, state) of each run of `least` words or more that cannot be made longer."""
        state, length, before = 0, 0, (0, 0, 0)
        for position, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            if length <= before[1] and before[1] >= least:
                yield before
            before = position + 1, length, state
        if before[1] >= least:
            yield before

    def spans(self, words: np.ndarray, least: int, share: float) -> list[tuple[int, int, str, float]]:
        """(first word, end, label, covered share) of each licence text that is covered well enough.

        ``words`` are the hashes of one document. Runs of one licence text are chained if they keep
        its order and stand no further apart than the text is long.
        """
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == words
        edges = np.flatnonzero(np.diff(np.concatenate([[0], known.astype(np.int8), [0]])))
        found: dict[int, list[tuple[int, int, int]]] = {}
        for low, high in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if high - low >= least:
                for end, length, state in self.matches(at[low:high].tolist(), least):
                    for text, place in self.ends[state]:
                        found.setdefault(text, []).append((low + end - length, place - length, length))
        out = []
        for text, runs in found.items():
            size = self.sizes[text]
            chains: list[list[int]] = []  # first word, end, end in the licence text, covered words
            done: list[list[int]] = []
            for start, place, length in sorted(set(runs)):
                options = [c for c in chains if start - size <= c[1] <= start and c[2] <= place]
                best = max(options, key=lambda c: c[3], default=[start, start, place, 0])
                done += [c for c in chains if c[1] < start - size]
                chains = [c for c in chains if c[1] >= start - size]
                chains.append([best[0], start + length, place + length, best[3] + length])
            taken = -1
            for first, end, _, covered in sorted(done + chains, key=lambda c: (c[0], -c[3])):
                if covered >= share * size and first >= taken:
                    out.append((first, end, self.labels[text], covered / size))
                    taken = end
        return sorted(out)


def _phrase_places(words: np.ndarray, phrases: list[tuple[str, np.ndarray]]) -> list[tuple[int, str]]:
    """(first word, label) of every place where a phrase stands."""
    out = []
    for label, phrase in phrases:
        places = np.flatnonzero(words == phrase[-1]) - len(phrase) + 1
        for i in range(len(phrase) - 1):
            places = places[places >= 0]
            places = places[words[places + i] == phrase[i]]
        out += [(int(p), label) for p in places if p >= 0]
    return out


def scan_licences(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_words: int = 4, least_share: float = 0.75
) -> DataFrame:
    """Find licence names and licence texts in every text.

    Returns per row: the id, ``n_words``; ``names``, the places (first word, label) where a licence
    is named; and ``spans``, the places (first word, end, label, covered share) that hold at least
    ``least_share`` of a licence text in runs of ``least_words`` words or more. Words are runs of
    letters, digits and non-ASCII characters, counted from 0, A-Z read as a-z. Null and empty texts
    have no words. Repeated rows and null ids each keep their row; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LicenceAutomaton(LICENCE_TEXTS)
        phrases = [(label, _hashes(phrase.split())) for label, phrase in LICENCE_PHRASES]
        for batch in batches:
            for first, end, data, offsets in texthash.text_slices(batch.column(1)):
                starts, ends, firsts = texthash.word_spans(data, offsets, _SEPARATORS)
                words = texthash.span_hashes(data, starts, ends, texthash.FOLDED)
                own = [words[low:high] for low, high in zip(firsts[:-1].tolist(), firsts[1:].tolist())]
                names = [[{"first": p, "label": label} for p, label in _phrase_places(w, phrases)] for w in own]
                spans = [[dict(zip(("first", "end", "label", "share"), s)) for s in automaton.spans(w, least_words, least_share)] for w in own]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, end - first),
                        pa.array(np.diff(firsts)),
                        pa.array(names, pa.list_(pa.struct([("first", pa.int64()), ("label", pa.string())]))),
                        pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("share", pa.float64())]))),
                    ],
                    ["id", "n_words", "names", "spans"],
                )

    id_type = docs.schema[id_column].dataType.simpleString()
    schema = f"id {id_type}, n_words long, names array<struct<first: long, label: string>>, spans array<struct<first: long, end: long, label: string, share: double>>"
    return docs.select(F.col(id_column), F.col(text_column)).mapInArrow(run, schema).withColumnRenamed("id", id_column)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences of every document: where they are named, and which ones its text names or quotes."""
    found = scan_licences(read_table(spark, tables_dir, "documents"))
    named, quoted = F.col("names.label"), F.col("spans.label")
    joined = lambda labels: F.concat_ws(",", F.array_sort(F.array_distinct(labels)))
    return found.select(
        "doc_id",
        "n_words",
        F.size("names").cast("long").alias("n_base"),
        F.array_min("names.first").alias("first_word"),
        F.array_max("names.first").alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.concat(named, quoted)).alias("labels"),
        F.coalesce(F.array_max("spans.share"), F.when(F.size("names") > 0, 0.5), F.lit(0.0)).alias("score"),
    )
