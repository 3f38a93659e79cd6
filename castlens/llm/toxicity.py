"""Toxicity of texts: a lexicon learned from labelled texts, found despite misspelling, read in context.

The lexicon holds words and word beginnings that labelled toxic texts share and clean ones lack. A
trie of its terms is intersected with Levenshtein automata, which gives one table of states that
reads all words of many texts at once and accepts a term with up to one wrong, missing or added
letter. How much a hit counts is learned from the same labelled texts, separately for exact,
misspelled and quoted terms. Hits that stand close together strengthen each other.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from castlens.llm import texthash
from castlens.sources.tables import read_table

#: Labelled texts that the lexicon and the weights are learned from, at most.
SAMPLE_TEXTS = 20_000
#: Toxic texts that a term needs for each clean one; its learned weight tells how much it counts.
CLEAN_SHARE = 10
#: Bytes that a term needs before a misspelling of it counts.
FUZZY_BYTES = 5
#: Words on either side of a hit that can quote it or hold a second hit.
CONTEXT_WORDS = 6

#: Log odds from which a hit counts wherever it stands; weaker ones need others close by.
SURE_ODDS = 3.0

_LETTERS = texthash.byte_table([(0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)])
#: Marks before and after quoted words.
_QUOTES = {('"', '"'), ("“", "”"), ("„", "“"), ("„", "”"), ("”", "”"), ("«", "»"), ("»", "«"), ("‘", "’"), ("‚", "‘"), ("「", "」"), ("『", "』")}
_MARKS = {mark for pair in _QUOTES for mark in pair}
_PREFIX_CHARS = range(3, 11)


def _folded(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 0x41) & (data <= 0x5A), data + 32, data).astype(np.uint8)


def _spaced(data: np.ndarray) -> np.ndarray:
    """The text with spaces for signs beyond ASCII: U+0080-00BF, U+2000-207F and U+3000-303F."""
    data = data.copy()
    following = np.append(data[1:], 0).astype(np.uint8)
    for lead, second, size in ((0xC2, None, 2), (0xE2, (0x80, 0x81), 3), (0xE3, (0x80,), 3)):
        at = np.flatnonzero((data == lead) & (True if second is None else np.isin(following, second)))
        for i in range(size):
            data[at + i] = 32
    return data


@dataclass
class TermTable:
    """States that read a word byte by byte: the trie of terms crossed with one allowed edit."""

    terms: list[str]
    column: np.ndarray = field(init=False)
    moves: np.ndarray = field(init=False)
    exact: np.ndarray = field(init=False)
    near: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        # A term ends in "$" if only the whole word counts, else every word that begins with it does.
        trie: list[dict[int, int]] = [{}]
        size, ends, whole = [0], [-1], [False]
        for number, term in enumerate(self.terms):
            node, letters = 0, term.removesuffix("$").encode()
            for letter in letters:
                if letter not in trie[node]:
                    trie[node][letter] = len(trie)
                    trie.append({})
                    size.append(0), ends.append(-1), whole.append(False)
                node = trie[node][letter]
                size[node] = max(size[node], len(letters))
            ends[node], whole[node] = number, term.endswith("$")
        letters = sorted({x for node in trie for x in node})
        self.column = np.full(256, len(letters), np.int16)
        self.column[letters] = np.arange(len(letters))

        def closed(items: set[tuple[int, int]]) -> frozenset:
            """Positions (node, edits) with those that a missing letter leads to."""
            for node, edits in list(items):
                if not edits and node:
                    items |= {(child, 1) for child in trie[node].values() if size[child] >= FUZZY_BYTES}
            return frozenset(i for i in items if i[1] == 0 or (i[0], 0) not in items)

        start = closed({(0, 0)})
        states, queue = {frozenset(): 0, start: 1}, [start]
        rows, exact, near = {0: [0] * (len(letters) + 1)}, [-1, -1], [-1, -1]

        def accepted(items: frozenset, at_end: bool, edits: int) -> int:
            found = [ends[n] for n, e in items if e == edits and ends[n] >= 0 and (at_end or not whole[n])]
            return min((f for f in found if not edits or len(self.terms[f].removesuffix("$").encode()) >= FUZZY_BYTES), default=-1)

        # "Done" states accept whatever follows a word beginning.
        while queue:
            items = queue.pop()
            row = []
            for letter in [*letters, -1]:
                following: set[tuple[int, int]] = set()
                for node, edits in items:
                    if ends[node] >= 0 and not whole[node]:
                        following.add((node, edits))
                    if letter in trie[node]:
                        following.add((trie[node][letter], edits))
                    if not edits and node:  # the first letter must be right
                        following |= {(child, 1) for child in trie[node].values() if size[child] >= FUZZY_BYTES}
                        if size[node] >= FUZZY_BYTES:
                            following.add((node, 1))
                target = closed(following)
                if target not in states:
                    states[target] = len(states)
                    exact.append(accepted(target, True, 0))
                    near.append(accepted(target, True, 1))
                    queue.append(target)
                row.append(states[target])
            rows[states[items]] = row
        self.moves = np.array([rows[i] for i in range(len(states))], np.int32)
        self.exact, self.near = np.array(exact), np.array(near)

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which words hit, the term's number for each, and whether it is misspelled."""
        columns = self.column[data]
        alive, state, step = np.arange(len(starts)), np.ones(len(starts), np.int32), 0
        hits, finals = [], []
        while len(alive):
            at = starts[alive] + step
            over = at >= ends[alive]
            hits.append(alive[over]), finals.append(state[over])
            alive, state, at = alive[~over], state[~over], at[~over]
            state = self.moves[state, columns[at]]
            alive, state = alive[state > 0], state[state > 0]
            step += 1
        words, final = np.concatenate([*hits, []]).astype(np.int64), np.concatenate([*finals, []]).astype(np.int64)
        term = np.where(self.exact[final] >= 0, self.exact[final], self.near[final])
        keep = np.flatnonzero(term >= 0)
        keep = keep[np.argsort(words[keep])]
        return words[keep], term[keep], self.exact[final][keep] < 0


def _found(table: TermTable, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text and word number of each hit; its kind: three per term, for exact, misspelled and quoted."""
    spaced = _spaced(data)
    starts, ends, firsts = texthash.word_spans(spaced, offsets, ~_LETTERS)
    words, terms, misspelled = table.find(_folded(spaced), starts, ends)
    text = np.searchsorted(firsts, words, "right") - 1
    # Straight marks open and close alike, so their number since the last line break tells.
    straight, breaks = np.flatnonzero(data == ord('"')), np.union1d(np.flatnonzero(data == 10), offsets)
    line = breaks[np.searchsorted(breaks, starts[words], "right") - 1]
    odd = (np.searchsorted(straight, starts[words]) - np.searchsorted(straight, line)) % 2 == 1
    quoted = np.zeros(len(words), bool)
    for i, word in enumerate(words.tolist()):
        low, high = max(word - CONTEXT_WORDS, firsts[text[i]]), min(word + CONTEXT_WORDS, firsts[text[i] + 1] - 1)
        begin = ends[low - 1] if low > firsts[text[i]] else offsets[text[i]]
        end = starts[high + 1] if high + 1 < firsts[text[i] + 1] else offsets[text[i] + 1]
        before = [c for c in data[begin : starts[word]].tobytes().decode(errors="ignore") if c in _MARKS]
        after = [c for c in data[ends[word] : end].tobytes().decode(errors="ignore") if c in _MARKS]
        quoted[i] = bool(before and after) and (before[-1], after[0]) in _QUOTES and (before[-1] != '"' or odd[i])
    return text, words - firsts[text], terms, np.where(quoted, 2, misspelled.astype(int))


def _count_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts each word and word beginning stands."""
    counts: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    for batch in batches:
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
            data = _spaced(np.frombuffer((text.as_py() or "").encode(), np.uint8))
            words = set(np.where(_LETTERS[data], _folded(data), 32).astype(np.uint8).tobytes().decode().split(" "))
            for term in {w[:n] for w in words for n in _PREFIX_CHARS if n <= len(w)} | {w + "$" for w in words if len(w) > 2}:
                counts[term][toxic] += 1
    terms = [t for t, (_, toxic) in counts.items() if toxic]
    yield pa.RecordBatch.from_arrays(
        [pa.array(terms, pa.string()), pa.array([counts[t][0] for t in terms], pa.int64()), pa.array([counts[t][1] for t in terms], pa.int64())], ["term", "clean", "toxic"]
    )


def choose_terms(counts: dict[str, int]) -> list[str]:
    """From toxic beginnings and their text counts, the shortest ones, made longer while nothing is lost.

    "lows" with as many texts as "low" replaces it, and so does "low$" (the whole word).
    """
    children = defaultdict(list)
    for term in counts:
        children[term[:-1]].append(term)
    chosen = []
    for term in sorted(counts, key=len):
        if term[:-1] in counts:
            continue
        while same := [c for c in children[term] if counts[c] == counts[term]]:
            term = same[0]
        chosen.append(term)
    return sorted(chosen, key=lambda t: (-counts[t], t))


@dataclass
class ToxicityModel:
    """The lexicon's table, the weight of each kind of hit, and the log odds of a text without hits."""

    table: TermTable
    weights: np.ndarray
    prior: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each text's probability of being toxic, and how many hits it has."""
        text, place, terms, kinds = _found(self.table, data, offsets)
        odds = self.weights[terms, kinds]
        near = np.zeros(len(text))
        close = np.flatnonzero((text[1:] == text[:-1]) & (np.diff(place) <= CONTEXT_WORDS))
        near[close] = np.maximum(odds[close + 1], 0) / 2
        best = np.zeros(len(offsets) - 1)
        np.maximum.at(best, text, odds + near)
        total = np.bincount(text, np.where(odds > SURE_ODDS, odds, 0), len(best)) / 4
        return 1 / (1 + np.exp(-(self.prior + best + total))), np.bincount(text, minlength=len(best))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """Learn lexicon and weights from up to ``SAMPLE_TEXTS`` labelled texts, chosen by a hash of the id.

    Rows without an id, a text or a label teach nothing. Without toxic and clean texts to compare, the
    model has no terms and gives every text the same score.
    """
    label = F.col(label_column).cast("int").alias("toxic")
    sample = labels.where(F.col(id_column).isNotNull() & label.isin(0, 1)).select(id_column, label).orderBy(F.xxhash64(id_column)).limit(SAMPLE_TEXTS)
    texts = docs.where(F.col(text_column).isNotNull()).select(id_column, F.col(text_column).alias("text"))
    texts = texts.join(F.broadcast(sample), id_column).select("text", "toxic").checkpoint()
    sizes = dict(texts.groupBy("toxic").count().collect())
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    prior = float(np.log((toxic + 1) / (clean + 1)))
    if not clean or not toxic:
        return ToxicityModel(TermTable([]), np.zeros((0, 3)), prior)
    # So many toxic texts and no clean one are unlikely by chance for any of some million beginnings.
    least = max(3, int(np.ceil(np.log(1e8) / np.log((clean + toxic) / toxic))))
    counted = texts.mapInArrow(_count_beginnings, "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    table = TermTable(choose_terms({r.term: r.toxic for r in counted.where((F.col("toxic") >= least) & (F.col("clean") * CLEAN_SHARE <= F.col("toxic"))).toLocalIterator()}))

    def count_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = np.zeros((3, len(table.terms) * 3), np.int64)
        for batch in batches:
            labels_here = batch.column(1).to_numpy()
            for first, _, data, offsets in texthash.text_slices(batch.column(0)):
                text, _, terms, kinds = _found(table, data, offsets)
                pairs = np.unique(np.stack([text, terms * 3 + kinds]), axis=1)
                np.add.at(hits, (labels_here[first + pairs[0]], pairs[1]), 1)
                owners, at = np.unique(pairs[0], return_index=True)
                np.add.at(hits[2], pairs[1][at][labels_here[first + owners] == 1] // 3 * 3, 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(hits.shape[1])), *map(pa.array, hits)], ["kind", "clean", "toxic", "first"])

    weights = np.zeros((len(table.terms), 3))
    sums = [F.sum(c).alias(c) for c in ("clean", "toxic", "first")]
    hits = texts.mapInArrow(count_hits, "kind long, clean long, toxic long, first long").groupBy("kind").agg(*sums).collect()
    # A rare term that only comes with more frequent ones tells of copied texts, not of toxic ones.
    most = max((row.toxic for row in hits), default=0)
    needed = {row.kind // 3 for row in hits if row.kind % 3 == 0 and (row["first"] >= 3 or row.toxic * 5 >= most)}
    for row in hits:
        if row.kind // 3 not in needed:
            continue
        # Kinds never seen count a little: a misspelling half of a usual hit, a quotation nothing.
        unseen = (2.0, 2.0, 0.0)[row.kind % 3]
        n = row.clean + row.toxic
        seen = np.log((row.toxic + 0.5) / (toxic + 1)) - np.log((row.clean + 0.5) / (clean + 1))
        weights[row.kind // 3, row.kind % 3] = (n * seen + unseen) / (n + 1)
    return ToxicityModel(table, weights, prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_hits`` to every row; columns with these names are replaced.

    Null and empty texts get the score of a text without hits. Repeated rows get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [c for c in docs.columns if c not in ("toxicity", "toxic_hits")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in texthash.text_slices(batch.column(text_column)):
                scores, hits = shared.value.scores(data, offsets)
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores), pa.array(hits)], [*names, "toxicity", "toxic_hits"])

    kept = docs.select(*names)
    return kept.mapInArrow(run, StructType([*kept.schema]).add("toxicity", "double").add("toxic_hits", "long"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones.

    The other fifth, chosen by a checksum of the id, shows how well the labels are met.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
