"""Removal of runs of lines that an earlier place of the corpus already holds.

A line here is a line or a sentence: words up to a line feed or to a word ending in a full stop,
question mark or exclamation mark of any script, with or without closing quotes. Shared passages
often stand inside a longer paragraph, and sentences find them there. In scripts without spaces
each character counts as a word; Thai and Lao sentences end at a space.

1. From each line on, the shortest run of lines with at least ``noise_words`` words gets a hash. In
   each stretch of ``sure_words`` words the run with the smallest hash is its fingerprint (winnowing).
   Equal stretches choose equal runs, so any repeat of that length shares a fingerprint. A single line
   with ``noise_words`` words is always one.
2. The first place of each fingerprint in the corpus, by id and position, is kept as its source. A common
   sentence can be the fingerprint of a longer passage, and stand alone in an earlier text. So the first
   place with the same line before the fingerprint, and that with the same line after it, are sources, too.
3. Every later place is compared with its sources line by line, both ways, as far as they agree.
4. Those lines are deleted from the later text, as are runs that stand earlier in the same text. Each
   deleted line stands somewhere earlier, so the first copy always survives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlens.llm import texthash
from castlens.llm.disk import free_shuffle_files, stored
from castlens.sources.tables import read_table

#: Lines per chunk of matching places.
_CHUNK = 64
#: Marks that end a sentence: Latin, Chinese and Japanese, Indic, Arabic, Ethiopic, Burmese, Khmer, Armenian, Tibetan.
_ENDS = np.array(sorted(map(ord, ".!?。！？｡．।॥؟۔።፧။។៕։།")))
#: What can follow such a mark within the sentence, and what opens the next one.
_CLOSING = np.array(sorted(map(ord, "\"')]}”’»›」』）】》〉］\u3000")))
_OPENING = np.array(sorted(map(ord, "「『（【《〈［")))
#: First characters of scripts without spaces, and those after their last: Thai to Tibetan, Burmese, Khmer, kana, ideographs.
_UNSPACED = np.array([0x0E01, 0x0F00, 0x0F40, 0x0FBD, 0x1000, 0x104A, 0x1780, 0x17D4, 0x3041, 0x3100, 0x3400, 0xA000, 0xF900, 0xFB00, 0xFF66, 0xFFA0, 0x20000, 0x40000])
_ASCII_WORD = texthash.byte_table([(0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A)])


def _characters(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the characters that start at these bytes, and their sizes in bytes."""
    lead = data[at].astype(np.int64)
    size = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
    code = np.where(size > 1, lead & (0x7F >> size), lead)
    for i in (1, 2, 3):
        more = size > i
        code[more] = code[more] << 6 | data[at[more] + i] & 0x3F
    return code, size


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``texthash.word_spans``, with a word for each character of scripts without spaces."""
    starts, ends, firsts = texthash.word_spans(data, offsets, texthash.WHITE_SPACE)
    at = np.flatnonzero(data >= 0xE0)
    code, size = _characters(data, at)
    unspaced = np.searchsorted(_UNSPACED, code, "right") % 2 == 1
    if not unspaced.any():
        return starts, ends, firsts
    after = (at + size)[unspaced | np.isin(code, _ENDS) | np.isin(code, _CLOSING)]
    after = after[after < len(data)]
    cuts = np.unique(np.concatenate([starts, at[unspaced | np.isin(code, _OPENING)], after[_ASCII_WORD[data[after]]]]))
    span_end = ends[np.searchsorted(starts, cuts, "right") - 1]
    return cuts, np.minimum(span_end, np.append(cuts[1:], len(data))), np.searchsorted(cuts, offsets)


def _end_sentences(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which words end a sentence, by their last character before closing quotes and brackets."""
    found = np.zeros(len(starts), bool)
    left, end = np.arange(len(starts)), ends
    while len(left):
        at = end - 1
        for _ in range(3):
            at = at - ((data[at] & 0xC0) == 0x80)
        code, _ = _characters(data, at)
        found[left] = np.isin(code, _ENDS)
        if end is ends:
            spaced = np.append(starts[1:] > ends[:-1], True)
            found |= spaced & (code >= 0x0E01) & (code < 0x0F00)
        more = np.isin(code, _CLOSING) & (at > starts[left])
        left, end = left[more], at[more]
    return found


def _again(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes stand earlier in the same text."""
    order = np.lexsort((hashes, text))
    again = np.zeros(len(hashes), bool)
    again[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    return again


class _Lines:
    """The lines of a slice of texts: where they start, how many words they have, their hashes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        starts, ends, firsts = _words(data, offsets)
        words = texthash.span_hashes(data, starts, ends, texthash.EXACT)
        feeds = np.flatnonzero(data == 10)
        last = np.ones(len(words), bool)
        if len(words):
            last[:-1] = _end_sentences(data, starts, ends)[:-1] | (np.searchsorted(feeds, starts[1:]) > np.searchsorted(feeds, ends[:-1]))
            last[firsts[1:][firsts[1:] > 0] - 1] = True
        #: First word of each line, and one past the last word of the slice.
        self.first_word = np.concatenate([[0], np.flatnonzero(last) + 1])
        self.starts = starts[self.first_word[:-1]]
        #: Where each text's lines begin in these lists.
        self.firsts = np.searchsorted(self.first_word[:-1], firsts)
        self._up, self._down = texthash.power_table(len(words))
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * self._up[: len(words)], out=self._sums[1:])
        self.hashes = self.run_hashes(np.arange(len(self.starts)), np.arange(len(self.starts)) + 1)

    def run_hashes(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Hash of the words in lines low to high - 1."""
        first, end = self.first_word[low], self.first_word[high]
        return texthash.mix((self._sums[end] - self._sums[first]) * self._down[first])

    def fingerprints(self, noise_words: int, sure_words: int) -> tuple[np.ndarray, np.ndarray]:
        """First lines of the chosen runs, in order, and the lines after them."""
        count = len(self.starts)
        text_end = np.repeat(self.firsts[1:], np.diff(self.firsts))
        enough = np.searchsorted(self.first_word, self.first_word[:-1] + noise_words)
        begins = np.flatnonzero(enough <= text_end)
        if not len(begins):
            return begins, begins
        run_end = enough[begins]
        stretch_end = np.minimum(np.searchsorted(self.first_word, self.first_word[:-1] + sure_words), text_end)[begins]
        # Runs from this one to the last that ends within the stretch: ends grow with the starts.
        size = np.searchsorted(run_end, stretch_end, "right") - np.arange(len(begins))
        low_bits = np.uint64((1 << max(20, count.bit_length())) - 1)
        # The smallest hash wins, the rightmost of equal ones: its place is in the low bits.
        best = (self.run_hashes(begins, run_end) & ~low_bits) | (low_bits - np.arange(len(begins), dtype=np.uint64))
        chosen = np.zeros(len(begins), np.uint64)
        span = 1
        while True:
            here = np.flatnonzero((size >= span) & (size < 2 * span))
            chosen[here] = np.minimum(best[here], best[here + size[here] - span])
            if (size < 2 * span).all():
                break
            best = np.concatenate([np.minimum(best[:-span], best[span:]), best[-span:]])
            span *= 2
        alone = np.flatnonzero(run_end == begins + 1)
        picked = np.union1d(low_bits - (chosen & low_bits), alone).astype(np.int64)
        return begins[picked], run_end[picked]

    def runs(self, noise_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The shortest runs with enough words, from each line on and up to each line's end, in order.

        Returns their first lines, the lines after them, their hashes, and whether the same run stands
        earlier in the same text.
        """
        count = len(self.starts)
        at, sizes = np.arange(count), np.diff(self.firsts)
        onward = np.searchsorted(self.first_word, self.first_word[:-1] + noise_words)
        back = np.searchsorted(self.first_word, self.first_word[1:] - noise_words, "right") - 1
        whole = np.concatenate([onward <= np.repeat(self.firsts[1:], sizes), back >= np.repeat(self.firsts[:-1], sizes)])
        both = np.unique((np.concatenate([at, back]) * (count + 1) + np.concatenate([onward, at + 1]))[whole])
        low, high = both // (count + 1), both % (count + 1)
        hashes = self.run_hashes(low, high)
        text = np.searchsorted(self.firsts, low, "right")
        return low, high, hashes, _again(text, hashes)


def _marked(noise_words: int, sure_words: int):
    """Per text: its word count, whether it repeats itself, the hashes of its lines, and its fingerprints.

    Each fingerprint comes with its first line's number and with short hashes of the lines around it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in texthash.text_slices(batch.column(2)):
                lines = _Lines(data, offsets)
                at, _, _, again = lines.runs(noise_words)
                looped = np.diff(np.searchsorted(at[again], lines.firsts)) > 0
                low, high = lines.fingerprints(noise_words, sure_words)
                text, hashes = np.searchsorted(lines.firsts, low, "right") - 1, lines.run_hashes(low, high)
                new = ~_again(text, hashes)
                low, high, text, hashes = low[new], high[new], text[new], hashes[new]
                short = np.append(lines.hashes >> np.uint64(33), np.uint64(0)).astype(np.int32)
                cuts = pa.array(np.searchsorted(low, lines.firsts).astype(np.int32))
                marks = [
                    pa.array(hashes.view(np.int64)),
                    pa.array((low - lines.firsts[text]).astype(np.int32)),
                    pa.array(short[low - 1], mask=low == lines.firsts[text]),
                    pa.array(short[high], mask=high == lines.firsts[text + 1]),
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, end - first),
                        batch.column(1).slice(first, end - first),
                        pa.array(np.diff(lines.first_word[lines.firsts])),
                        pa.array(looped),
                        pa.ListArray.from_arrays(pa.array(lines.firsts.astype(np.int32)), pa.array(lines.hashes.view(np.int64))),
                        *[pa.ListArray.from_arrays(cuts, column) for column in marks],
                    ],
                    ["id", "version", "n_words", "looped", "lines", "mark", "at", "before", "after"],
                )

    return run


def _covered(low: np.ndarray, high: np.ndarray, count: int) -> np.ndarray:
    """Which of so many lines stand in any of the runs."""
    return np.cumsum(np.bincount(low, minlength=count + 1) - np.bincount(high, minlength=count + 1))[:count] > 0


def _repeated_lines(own: np.ndarray, repeats: list[dict]) -> dict[int, np.ndarray]:
    """For each source text, the lines that agree with it around the places where both have a fingerprint."""
    found: dict[int, np.ndarray] = {}
    for repeat in repeats:
        low, source = repeat["low"], np.array(repeat["source"], np.int64)
        same = own[low : low + len(source)] == source[: len(own) - low]
        run = np.cumsum(np.concatenate([[0], same[1:] != same[:-1]]))
        hit = np.isin(run, run[np.array(repeat["places"]) - low]) & same
        found.setdefault(repeat["text"], np.zeros(len(own), bool))[low : low + len(same)] |= hit
    return found


def _delete(batches: Iterator[pa.RecordBatch], noise_words: int) -> Iterator[pa.RecordBatch]:
    """Delete the repeated lines of each text that has some; the others pass as they are."""
    for batch in batches:
        rest, texts, repeats = batch.columns
        rows = np.flatnonzero(pc.is_valid(repeats).to_numpy(zero_copy_only=False))
        removed, copied, shorter = np.zeros(len(texts), np.int64), np.zeros(len(texts)), []
        for row in rows.tolist():
            ((_, _, data, offsets),) = texthash.text_slices(texts.slice(row, 1))
            lines, known = _Lines(data, offsets), repeats[row].as_py()
            words = np.diff(lines.first_word)
            by_source = _repeated_lines(lines.hashes.view(np.int64), known)
            sizes = {r["text"]: r["n_words"] for r in known}
            low, high, hashes, again = lines.runs(noise_words)
            if again.any():
                for mask in by_source.values():
                    before = np.concatenate([[0], np.cumsum(mask)])
                    same = np.isin(hashes, hashes[before[high] - before[low] == high - low])
                    mask |= _covered(low[same], high[same], len(mask))
            gone = np.logical_or.reduce([_covered(low[again], high[again], len(words)), *by_source.values()])
            copied[row] = max((words[mask].sum() / max(words.sum(), sizes[text]) for text, mask in by_source.items()), default=0)
            removed[row] = words[gone].sum()
            edges = np.concatenate([[0], lines.starts[1:], [len(data)]])
            shorter.append(data[np.repeat(~gone, np.diff(edges))].tobytes().decode())
        if len(rows):
            mask = np.zeros(len(texts), bool)
            mask[rows] = True
            texts = pc.replace_with_mask(texts, pa.array(mask), pa.array(shorter, texts.type))
        yield pa.RecordBatch.from_arrays([rest, texts, pa.array(removed), pa.array(copied)], ["rest", "text", "removed_words", "copied_share"])


def drop_repeated_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    noise_words: int = 20,
    sure_words: int = 30,
) -> DataFrame:
    """Delete runs of lines that already stand in a text with a smaller id, or earlier in the same text.

    Of a repeated run, no stretch of ``sure_words`` words is left, and no single line of ``noise_words``
    words. Runs under ``noise_words`` words stay, those between go often. Words are compared as written; white space does not matter. A character
    of a script without spaces is a word. Returns all columns of ``docs`` with the shorter text, and

    * ``removed_words``: how many words were deleted,
    * ``copied_share``: the largest share of this text and one earlier text that both have in
      common, from 0 to 1; a high value means a copy of a document, not one with a shared passage.

    Columns of ``docs`` with these two names are replaced. Null, empty and blank texts stay as they
    are; so does a row without an id, which is no source for others either. Equal rows are one text
    and get the same result. A text that is repeated as a whole becomes empty.
    """
    names = [c for c in docs.columns if c not in ("removed_words", "copied_share")]
    key, body = F.col(id_column).alias("id"), F.col(text_column).alias("text")
    version = F.xxhash64(F.col(text_column)).alias("version")
    id_type = docs.schema[id_column].dataType.simpleString()
    marked = stored(
        docs.select(key, version, body)
        .mapInArrow(
            _marked(noise_words, sure_words),
            f"id {id_type}, version long, n_words long, looped boolean, lines array<long>, mark array<long>, at array<int>, before array<int>, after array<int>",
        )
        .where("id IS NOT NULL")
    )
    elsewhere = _sources(marked)
    free_shuffle_files(docs.sparkSession)
    within = marked.where("looped").select("id", "version", F.lit(None).cast(elsewhere.schema["repeat"].dataType).alias("repeat"))
    repeats = elsewhere.union(within).groupBy("id", "version").agg(F.collect_list("repeat").alias("repeats"))
    rest = F.struct(*[F.col(c) for c in names if c != text_column] or [F.lit(0).alias("none")]).alias("rest")
    joined = docs.select(key, version, rest, body).join(repeats, ["id", "version"], "left").select("rest", "text", "repeats")
    schema = joined.drop("repeats").schema.add("removed_words", "long").add("copied_share", "double")
    return joined.mapInArrow(lambda batches: _delete(batches, noise_words), schema).select(
        *[F.col("text").alias(c) if c == text_column else F.col("rest").getField(c).alias(c) for c in names], "removed_words", "copied_share"
    )


def _sources(marked: DataFrame) -> DataFrame:
    """What each text is to be compared with: chunks of the lines of earlier texts that share a fingerprint."""
    marks = marked.select("id", "version", F.size("lines").alias("n_lines"), F.inline(F.arrays_zip("mark", "at", "before", "after")))
    # Most fingerprints stand in one place only; they are sorted out by their hashes before places are compared.
    repeated = marks.groupBy("mark").count().where("count > 1").select("mark")
    side = lambda number, line: F.struct(F.lit(number).alias("side"), line.alias("line"))
    sides = F.array(side(0, F.lit(0)), side(1, F.col("before")), side(2, F.col("after")))
    places = stored(marks.join(repeated, "mark").select("id", "version", "n_lines", "at", "mark", F.inline(sides)).where("line IS NOT NULL"))
    # Stored first, so that Spark can split a fingerprint that very many texts share over several tasks.
    firsts = places.groupBy("mark", "side", "line").agg(F.min(F.struct("id", "version", "at")).alias("first"), F.count("*").alias("n")).where("n > 1").checkpoint()
    # Places are taken in chunks, so that what is sent of a source stays small however long the texts.
    later = (
        places.join(firsts, ["mark", "side", "line"])
        .where(F.struct("id", "version") != F.struct("first.id", "first.version"))
        .groupBy(
            "id", "version", "n_lines",
            F.col("first.id").alias("from_id"), F.col("first.version").alias("from_version"),
            (F.col("at") - F.col("first.at")).alias("shift"), F.floor(F.col("at") / _CHUNK).cast("int").alias("chunk"),
        )
        .agg(F.collect_set("at").alias("places"))
        .checkpoint()
    )
    source = ["from_id", "from_version"]
    texts = marked.select(F.col("id").alias("from_id"), F.col("version").alias("from_version"), "n_words", "lines")
    sources = texts.join(later.select(source).distinct(), source, "left_semi").dropDuplicates(source).checkpoint()
    low = F.greatest(F.lit(0), F.col("shift"), (F.col("chunk") - 1) * _CHUNK)
    high = F.least("n_lines", (F.col("chunk") + 2) * _CHUNK)
    repeat = F.struct(F.xxhash64(*source).alias("text"), "n_words", "low", "places", "source").alias("repeat")
    return (
        later.join(sources, source)
        .withColumn("low", low)
        .withColumn("source", F.slice("lines", F.col("low") - F.col("shift") + 1, high - F.col("low")))
        .select("id", "version", repeat)
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, without passages that an earlier document or place already holds."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents"))
