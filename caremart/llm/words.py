"""Word and shingle hashes of whole Arrow text batches, computed with numpy.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and carriage
return; A-Z counts as a-z. Hashing works on the bytes of many texts at once: a word's hash is a
polynomial over random 64-bit codes of its bytes, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
SLICE_BYTES = 4 << 20
_SPAN = 1 << 19

_rng = np.random.default_rng(20240607)


def _odd(n: int) -> np.ndarray:
    return _rng.integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(SPACES)] = True
_CODES = _odd(256)
_CODES[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]
_CODES[IS_SPACE] = 0
_BASE = int(_odd(1)[0])
_PLACES = _odd(64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    done = 1
    while done < n:
        more = min(done, n - done)
        out[done:done + more] = out[:more] * np.uint64(pow(base, done, 2**64))
        done += more
    return out


_UP = _powers(_BASE, 2 * _SPAN)
_DOWN = _powers(pow(_BASE, -1, 2**64), 2 * _SPAN)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes so that every bit depends on all input bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array and the offset of each text in them (nulls are empty)."""
    texts = texts.cast(pa.large_string()).fill_null("") if texts.null_count else texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``SLICE_BYTES`` of text, or one longer text."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def word_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins, and how many words precede each text."""
    inside = ~IS_SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | first[1:-1]
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of every text, in order, and the number of words before each text."""
    data, offsets = text_bytes(texts)
    starts, before = word_starts(data, offsets)
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        origin = starts[i]
        j = int(np.searchsorted(starts, origin + _SPAN))
        codes = _CODES[data[origin:starts[j] if j < len(starts) else len(data)]]
        up = _UP if len(codes) <= len(_UP) else _powers(_BASE, len(codes))
        codes *= up[:len(codes)]
        places = starts[i:j] - origin
        out[i:j] = np.add.reduceat(codes, places) * _DOWN[places]
        i = j
    return mix(out), before


def window_hashes(words: np.ndarray, before: np.ndarray, width: int) -> np.ndarray:
    """For each word, the hash of it and the next ``width - 1`` words of the same text."""
    ends = np.repeat(before[1:], np.diff(before))
    out = np.zeros(len(words), np.uint64)
    index = np.arange(len(words))
    for k in range(min(width, len(words))):
        term = words[k:] * _PLACES[k]
        term[index[k:] >= ends[:len(words) - k]] = 0
        out[:len(words) - k] += term
    return mix(out)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's sorted distinct shingles of ``width`` words.

    A text with fewer words has its whole word sequence as its only shingle; a null text or one
    without words has none.
    """
    words, before = word_hashes(texts)
    hashes = window_hashes(words, before, width)
    counts = np.diff(before)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    return [np.unique(hashes[a:a + n]) for a, n in zip(before, sizes)]
