"""Words of letters and digits of whole Arrow text batches, found with numpy.

A word is a run of 0-9, a-z, A-Z (read as a-z) and characters beyond ASCII. Texts become one byte
array in which every word is followed by one blank, or by a zero byte if it is the last of its text,
so a run of words is a plain slice and no run reaches over the end of a text.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caremart.llm.words import text_bytes

BLANK, END = 32, 0

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A"):ord("Z") + 1] += 32
_PLAIN[:ord("0")] = _PLAIN[ord("9") + 1:ord("A")] = _PLAIN[ord("Z") + 1:ord("a")] = _PLAIN[ord("z") + 1:128] = BLANK

_NEAR = 64


def _far_parts() -> np.ndarray:
    """What a byte adds to the checksum of a text in which ``d`` bytes follow it, by ``d`` and byte."""
    parts = [[zlib.crc32(bytes([b]) + bytes(d)) ^ zlib.crc32(bytes(d + 1)) for b in range(256)] for d in range(_NEAR)]
    return np.array(parts, np.uint32).ravel()


_PARTS = _far_parts()
_ZEROS = np.array([zlib.crc32(bytes(n)) for n in range(_NEAR + 1)], np.uint32)


@dataclass
class Words:
    """The words of several texts: word ``i`` is ``data[starts[i]:stops[i]]``.

    ``before[t]`` words precede text ``t``; ``lines[i]`` numbers the line of word ``i``.
    """

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    before: np.ndarray
    lines: np.ndarray

    def runs(self, width: int) -> np.ndarray:
        """The first word of every run of ``width`` words of one text."""
        first = np.arange(max(len(self.starts) - width + 1, 0))
        text_stop = np.repeat(self.before[1:], np.diff(self.before))
        return first[first + width <= text_stop[:len(first)]]


def find_words(texts: pa.Array) -> Words:
    """All words of a string array; a null text has none."""
    # With a closing line break, something follows every word within its text.
    nothing, line_break = (pa.scalar(c, pa.large_string()) for c in ("", "\n"))
    closed = pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(""), nothing, line_break)
    raw, offsets = text_bytes(closed)
    plain = _PLAIN[raw]
    inside = plain != BLANK
    ends = inside[:-1] & ~inside[1:]
    kept = inside.copy()
    kept[1:] |= ends
    last = np.flatnonzero(ends)
    before = np.searchsorted(last, offsets)
    data = plain[kept]
    stops = np.flatnonzero(data == BLANK)
    starts = np.concatenate([[0], stops[:-1] + 1])[:len(stops)]
    data[stops[before[1:][np.diff(before) > 0] - 1]] = END
    return Words(data, starts, stops, before, np.searchsorted(np.flatnonzero(raw == ord("\n")), last))


def checksums(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The CRC-32 of every slice ``data[start:stop]``, combined from parts that each byte adds."""
    lengths = stops - starts
    out = np.zeros(len(starts), np.uint32)
    near = (lengths <= _NEAR) & (lengths > 0)
    size, first = lengths[near], starts[near]
    if len(size):
        ends = np.cumsum(size)
        place = np.arange(ends[-1])
        byte = data[place + np.repeat(first - ends + size, size)]
        follow = np.repeat(ends, size) - place - 1
        out[near] = np.bitwise_xor.reduceat(_PARTS[follow * 256 + byte], ends - size) ^ _ZEROS[size]
    for i in np.flatnonzero(lengths > _NEAR):
        out[i] = zlib.crc32(data[starts[i]:stops[i]])
    return out
