"""Vectorised 64-bit hashing of words and word windows over Arrow string columns.

A batch of texts is one UTF-8 buffer. Words are found with a table of separator bytes, and each
word's hash comes from one running sum over the buffer, so no Python code runs per word. Equal
words always get equal hashes; different ones collide with a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed at once; a single longer text is hashed on its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_WINDOW = np.uint64(0xD6E8FEB86659FD93)


def byte_table(ranges: list[tuple[int, int]]) -> np.ndarray:
    """True for each byte in one of the closed ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = byte_table([(0x20, 0x20), (0x09, 0x0D)])

_values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
#: Value of each byte in a hash that ignores the case of A-Z, and in one that keeps it.
FOLDED = _values.copy()
FOLDED[ord("A") : ord("Z") + 1] = _values[ord("a") : ord("z") + 1]
EXACT = _values


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all bits; different values stay different."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[str, np.ndarray] = {}


def power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n + 1 powers of the base and of its inverse, modulo 2**64."""
    if "up" not in _powers or len(_powers["up"]) <= n:
        size = max(n, SLICE_BYTES) + 1
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    up, down = _powers["up"], _powers["down"]
    if len(up) > 4 * SLICE_BYTES:
        _powers.clear()
    return up, down


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hash of data[start:end] for each span."""
    up, down = power_table(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows: (first row, end row, their bytes, row offsets in them).

    A null text counts as an empty one.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, raw_offsets, raw = column.buffers()
    offsets = np.frombuffer(raw_offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        end = min(max(end, first + 1), len(column))
        low, high = offsets[first], offsets[end]
        yield first, end, data[low:high], offsets[first : end + 1] - low
        first = end


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and where each text's words begin in these lists.

    A word is a longest run of bytes that are not separators; it never spans two texts.
    """
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside])
    after = np.concatenate([inside, [False]])
    starts = np.flatnonzero(after & (edge | ~before))
    ends = np.flatnonzero(before & (edge | ~after))
    return starts, ends, np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of `width` neighbouring words, in order."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for i in range(1, width):
        out *= _WINDOW
        out += words[i : n + i]
    return mix(out)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its word windows, A-Z read as a-z.

    A text with fewer words than the width has its whole word sequence as its one window; a text
    without words, or a null, has none.
    """
    for _, _, data, offsets in text_slices(column):
        starts, ends, firsts = word_spans(data, offsets, WHITE_SPACE)
        words = span_hashes(data, starts, ends, FOLDED)
        windows = window_hashes(words, width)
        for low, high in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
            if high - low >= width:
                yield np.unique(windows[low : high - width + 1])
            else:
                yield window_hashes(words[low:high], max(high - low, 1))
