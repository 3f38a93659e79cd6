"""Passages of texts that nearly repeat an item of a benchmark.

An item counts as leaked where a passage differs from it in at most a fifth of its words (edits:
changed, added or left out words).

1. A passage that close shares three words in a row with the item. Only places where that is so are
   looked at further, as windows of item size.
2. Windows and items are embedded by a random walk (CGK): the walk repeats or advances in the words as
   a random function of the word says, so two sequences with few edits soon fall into step again and
   their embeddings agree in most places.
3. Sampled places of the embeddings are the keys of a hash table (bit sampling). Several walks and
   samples make it unlikely that a close pair shares no key.
4. The exact edit distance of each candidate decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlens.llm import texthash
from castlens.sources.tables import read_table

#: Benchmark items that one pass over the texts looks for; more items take more passes.
ITEMS_PER_PASS = 20_000
#: Words of the shortest item that tells a leak from common speech.
LEAST_WORDS = 8
GRAM = 3
#: Random walks, samples of each, and places per sample.
WALKS, SAMPLES, PLACES = 4, 12, 3
_TABLE_BITS = 20
_PAD = np.uint64(0x5555555555555555)


def allowed_edits(size):
    return size // 5


def _class_of(sizes: np.ndarray) -> np.ndarray:
    """Item sizes in steps of a half; items of one class are sampled at the same places."""
    return np.floor(np.log(sizes / LEAST_WORDS) / np.log(1.5) + 1e-9).astype(int)


class LeakFinder:
    """The hash table of some benchmark items, and the search for them in word sequences."""

    def __init__(self, names: list, items: list[np.ndarray]):
        kept = [i for i, words in enumerate(items) if len(words) >= LEAST_WORDS]
        self.names, self.items = [names[i] for i in kept], [items[i] for i in kept]
        self.sizes = np.array([len(i) for i in self.items], int)
        rng = np.random.default_rng(97)
        self.classes = np.unique(_class_of(self.sizes)).tolist() if kept else []
        longest = int(1.6 * LEAST_WORDS * 1.5 ** (max(self.classes, default=0) + 1)) + 1
        self.steps = rng.integers(1, 1 << 62, (WALKS, longest), np.uint64) * np.uint64(2) + np.uint64(1)
        # The walk is still within an item after 1.6 steps per word, nearly always.
        self.places = {c: rng.integers(0, int(1.6 * LEAST_WORDS * 1.5**c), (WALKS, SAMPLES, PLACES)) for c in self.classes}

        grams = [texthash.window_hashes(i, GRAM) for i in self.items]
        flat = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(flat, kind="stable")
        self.grams = flat[order]
        self.gram_item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.gram_place = np.concatenate([*map(np.arange, map(len, grams)), []]).astype(int)[order]
        self.gram_bits = self._bits(self.grams)

        words = np.concatenate([*self.items, np.zeros(0, np.uint64)])
        ends = np.cumsum(self.sizes).astype(int)
        walks = self._walk(words, ends - self.sizes, ends)
        self.keys: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for c in self.classes:
            own = np.flatnonzero(_class_of(self.sizes) == c)
            keys = self._keys(walks[:, own], c)
            order = np.argsort(keys.ravel(), kind="stable")
            self.keys[c] = keys.ravel()[order], np.repeat(own, keys.shape[1])[order], self._bits(keys.ravel())

    @staticmethod
    def _bits(hashes: np.ndarray) -> np.ndarray:
        """A small table that tells most hashes that are not in a set."""
        table = np.zeros(1 << _TABLE_BITS, bool)
        table[(hashes >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)] = True
        return table

    @staticmethod
    def _pairs(sought: np.ndarray, table: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in `sought` and in the sorted `table` that hold the same hash."""
        maybe = np.flatnonzero(bits[(sought >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)])
        low, high = np.searchsorted(table, sought[maybe]), np.searchsorted(table, sought[maybe], "right")
        sizes = high - low
        inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return np.repeat(maybe, sizes), np.repeat(low, sizes) + inner

    def _walk(self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Embeddings of the words from each start on; beyond the end they hold a filler."""
        out = np.empty((WALKS, len(starts), self.steps.shape[1]), np.uint64)
        padded = np.append(words, _PAD)
        for walk in range(WALKS):
            at = starts.copy()
            for step, factor in enumerate(self.steps[walk]):
                word = padded[np.where(at < ends, at, len(words))]
                out[walk, :, step] = word
                at += ((word * factor) >> np.uint64(63)).astype(np.int64)
        return out

    def _keys(self, walks: np.ndarray, c: int) -> np.ndarray:
        """One row per window: a key for each walk and sample."""
        parts = []
        for walk in range(WALKS):
            sampled = walks[walk][:, self.places[c][walk]]
            salt = np.arange(SAMPLES, dtype=np.uint64) + np.uint64(walk * SAMPLES + 1)
            parts.append(texthash.mix(sampled[..., 0] * np.uint64(3) + texthash.mix(sampled[..., 1] * np.uint64(5) + texthash.mix(sampled[..., 2] + salt))))
        return np.concatenate(parts, axis=1)

    def candidates(self, words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """(start, item) pairs whose embeddings share a key; `firsts` are the texts' first words."""
        if not self.items or len(words) < GRAM:
            return np.zeros((0, 2), int)
        place, gram = self._pairs(texthash.window_hashes(words, GRAM), self.grams, self.gram_bits)
        text = np.searchsorted(firsts, place, "right") - 1
        whole = place + GRAM <= firsts[text + 1]
        place, gram, text = place[whole], gram[whole], text[whole]
        begin, edits = place - self.gram_place[gram], allowed_edits(self.sizes[self.gram_item[gram]])
        # Every second start will do: a window that begins one word off is one edit further away.
        shifts = np.arange(-(edits.max(initial=0) // 2), edits.max(initial=0) // 2 + 1) * 2
        starts = begin[:, None] + shifts
        near = np.abs(shifts) <= edits[:, None] + 1
        starts = np.clip(starts, firsts[text][:, None], firsts[text + 1][:, None] - 1)[near]
        starts = np.unique(starts)
        found = []
        for low in range(0, len(starts), 2000):
            part = starts[low : low + 2000]
            walks = self._walk(words, part, firsts[np.searchsorted(firsts, part, "right")])
            for c in self.classes:
                keys, items, bits = self.keys[c]
                at, match = self._pairs(self._keys(walks, c).ravel(), keys, bits)
                found.append(np.stack([part[at // (WALKS * SAMPLES)], items[match]], axis=1))
        return np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), int)

    def leaks(self, words: np.ndarray, firsts: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """(text, item, first word, end, edits) of each passage that is close enough to an item."""
        out, done = [], {}
        for start, item in self.candidates(words, firsts).tolist():
            text = int(np.searchsorted(firsts, start, "right")) - 1
            if start < done.get((text, item), -1):
                continue
            size, edits = int(self.sizes[item]), allowed_edits(int(self.sizes[item]))
            low, high = max(start - edits - 2, firsts[text]), min(start + size + 2 * edits + 2, firsts[text + 1])
            distance, first, end = closest_passage(self.items[item], words[low:high])
            if distance <= edits:
                first, end = int(low + first - firsts[text]), int(low + end - firsts[text])
                if out and out[-1][:3] == (text, item, first):
                    continue
                out.append((text, item, first, end, distance))
                done[text, item] = int(firsts[text]) + end - edits
        return out


def closest_passage(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Fewest edits that turn the item into a run of the words, and that run's start and end."""
    unit = 1 << 32  # one edit outweighs every difference in length
    ramp = np.arange(len(words) + 1) * unit
    costs = -np.arange(len(words) + 1)
    for word in item:
        following = costs + unit
        following[1:] = np.minimum(following[1:], costs[:-1] + np.where(words == word, 0, unit))
        costs = np.minimum.accumulate(following - ramp) + ramp
    end = int(costs.argmin())
    edits = -(-int(costs[end]) // unit)
    return edits, edits * unit - int(costs[end]), end


def _item_words(texts: pa.Array) -> list[np.ndarray]:
    out = []
    for _, _, data, offsets in texthash.text_slices(texts):
        starts, ends, firsts = texthash.word_spans(data, offsets, texthash.WHITE_SPACE)
        words = texthash.span_hashes(data, starts, ends, texthash.FOLDED)
        out += [words[a:b] for a, b in zip(firsts[:-1], firsts[1:])]
    return out


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_id_column: str = "item_id", item_text_column: str = "text"
) -> DataFrame:
    """Find the passages that nearly repeat a benchmark item.

    Returns one row per passage: the text's id, the item's id, ``first_word`` and ``end_word`` (words
    without white space, counted from 0), and ``edits``, the number of differing words. A-Z is read as
    a-z. Items under ``LEAST_WORDS`` words, null items and null or empty texts match nothing. Repeated
    texts or items each get their rows; other columns are ignored.

    Items are broadcast ``ITEMS_PER_PASS`` at a time, and each pass reads all texts.
    """
    items = benchmark.select(F.col(item_id_column).alias("item"), F.col(item_text_column).alias("text")).where("text IS NOT NULL")
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    texts = docs.select(F.col(id_column), F.col(text_column))
    id_type, item_type = texts.schema[0].dataType.simpleString(), items.schema[0].dataType.simpleString()
    schema = f"id {id_type}, item {item_type}, first_word long, end_word long, edits int"

    def searched(part: int) -> DataFrame:
        table = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == part).toArrow()
        item_kind = table.schema.field(0).type
        shared = docs.sparkSession.sparkContext.broadcast((table.column(0).to_pylist(), _item_words(table.column(1))))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = LeakFinder(*shared.value)
            kinds = item_kind, pa.int64(), pa.int64(), pa.int32()
            for batch in batches:
                for first, _, data, offsets in texthash.text_slices(batch.column(1)):
                    starts, ends, firsts = texthash.word_spans(data, offsets, texthash.WHITE_SPACE)
                    leaks = finder.leaks(texthash.span_hashes(data, starts, ends, texthash.FOLDED), firsts)
                    if leaks:
                        text, item, *places = zip(*leaks)
                        columns = [pa.array(c, k) for c, k in zip([[finder.names[i] for i in item], *places], kinds)]
                        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array([first + t for t in text])), *columns], ["id", "item", "first_word", "end_word", "edits"])

        return texts.mapInArrow(run, schema)

    found = reduce(DataFrame.union, map(searched, range(passes)))
    return found.withColumnsRenamed({"id": id_column, "item": item_id_column})


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of the documents that nearly repeats an item of the stored benchmark."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
