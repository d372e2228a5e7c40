"""Find passages of benchmark items in documents, with a Wu-Manber search for many patterns at once.

A pattern is a run of consecutive words of an item. The search looks at the block of bytes where the
shortest pattern would end: a shift table tells how far it can move on because no pattern has that
block any nearer to its end. Where the shift is zero, the patterns with that block are looked up by
its hash and compared byte by byte. Many places of a text are searched side by side with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.llm.plain_words import BLANK, Words, find_words
from caremart.llm.scratch import arrow_map, stored
from caremart.llm.words import mix, slices

WINDOW = 10
PASS_CHARS = 4_000_000

_BLOCK = 8
_TABLE_BITS = 18
_STRETCH = 4096
_PAIRS = 1 << 20


def _padded(data: np.ndarray) -> np.ndarray:
    """The bytes with a block of zeros before and after them."""
    return np.concatenate([np.zeros(_BLOCK, np.uint8), data, np.zeros(_BLOCK, np.uint8)])


def _blocks(padded: np.ndarray) -> np.ndarray:
    """Element ``i + 1`` is the block of eight bytes that ends at byte ``i`` of the unpadded data."""
    return np.ndarray(len(padded) - _BLOCK + 1, "<u8", padded, strides=(1,))


class PatternTable:
    """Shift table and hash buckets for patterns whose lengths differ by less than a factor of two."""

    def __init__(self, padded: np.ndarray, starts: np.ndarray, stops: np.ndarray):
        self.length = int((stops - starts).min())
        self.block = min(_BLOCK, self.length)
        self.padded, self.starts, self.stops = padded, starts, stops
        blocks = _blocks(padded)
        self.shifts = np.full(1 << _TABLE_BITS, self.length - self.block + 1, np.int32)
        # Ever smaller shifts, so that each block keeps its smallest.
        for end in range(self.block, self.length + 1):
            self.shifts[self._slot(self._ending(blocks, starts + end - 1))] = self.length - end
        suffix = self._ending(blocks, starts + self.length - 1)
        self.order = np.argsort(suffix, kind="stable")
        self.suffixes = suffix[self.order]

    def _ending(self, blocks: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The last ``self.block`` bytes up to byte ``at``."""
        return blocks[at + 1] >> np.uint64(8 * (_BLOCK - self.block))

    @staticmethod
    def _slot(block: np.ndarray) -> np.ndarray:
        return (mix(block) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def _possible(self, blocks: np.ndarray, size: int) -> np.ndarray:
        """Every byte at which the first ``self.length`` bytes of some pattern may end."""
        at = np.arange(self.length - 1, size, _STRETCH)
        stop = np.minimum(at + _STRETCH, size)
        found = []
        while len(at):
            shift = self.shifts[self._slot(self._ending(blocks, at))]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            inside = at < stop
            at, stop = at[inside], stop[inside]
        return np.concatenate(found) if found else np.zeros(0, np.int64)

    def search(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Where patterns occur between word ends, and which: pairs of arrays (first byte, pattern)."""
        padded = _padded(data)
        blocks = _blocks(padded)
        ends = self._possible(blocks, len(data))
        suffix = self._ending(blocks, ends)
        low, high = np.searchsorted(self.suffixes, suffix), np.searchsorted(self.suffixes, suffix, "right")
        upto = np.cumsum(high - low)
        i = 0
        while i < len(ends):
            j = max(i + 1, int(np.searchsorted(upto, (upto[i - 1] if i else 0) + _PAIRS)))
            held = high[i:j] - low[i:j]
            pattern = self.order[np.arange(held.sum()) + np.repeat(low[i:j] - np.cumsum(held) + held, held)]
            first = np.repeat(ends[i:j], held) - self.length + 1
            yield self._compared(padded, blocks, first, pattern)
            i = j

    def _compared(self, padded: np.ndarray, blocks: np.ndarray, first: np.ndarray,
                  pattern: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of places and patterns that are equal in every byte and are whole words."""
        size = self.stops[pattern] - self.starts[pattern]
        room = first + size <= len(padded) - 2 * _BLOCK
        first, pattern, size = first[room], pattern[room], size[room]
        own = _blocks(self.padded)
        whole = (padded[first + _BLOCK - 1] <= BLANK) & (padded[first + size + _BLOCK] <= BLANK)
        first, pattern, size = first[whole], pattern[whole], size[whole]
        done = self.block
        while len(first):
            end = np.minimum(done, size) - 1
            same = self._ending(blocks, first + end) == self._ending(own, self.starts[pattern] + end)
            first, pattern, size = first[same], pattern[same], size[same]
            if not len(size) or done >= size.max():
                break
            done += self.block
        return first, pattern


class Patterns:
    """All windows of a set of items: ``width`` consecutive words, or a whole item that has fewer."""

    def __init__(self, texts: pa.Array, width: int = WINDOW):
        words = find_words(texts)
        held = np.diff(words.before)
        short = (held > 0) & (held < width)
        first = np.concatenate([words.runs(width), words.before[:-1][short]])
        last = np.concatenate([words.runs(width) + width, words.before[1:][short]]) - 1
        starts, stops = words.starts[first], words.stops[last]
        self.item = np.searchsorted(words.before, first, "right") - 1
        self.words = last - first + 1
        kind = np.log2(np.maximum(stops - starts, 1)).astype(int)
        self.groups = [np.flatnonzero(kind == k) for k in np.unique(kind)]
        padded = _padded(words.data)
        self.tables = [PatternTable(padded, starts[g], stops[g]) for g in self.groups]

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, number of words and item of every occurrence."""
        found = [(np.searchsorted(words.starts, first), group[pattern])
                 for group, table in zip(self.groups, self.tables) for first, pattern in table.search(words.data)]
        if not found:
            return (np.zeros(0, np.int64),) * 3
        at, pattern = (np.concatenate(part) for part in zip(*found))
        return at, self.words[pattern], self.item[pattern]


def _stretches(hit: np.ndarray, before: np.ndarray) -> pa.Array:
    """The first word of each stretch of hit words and the word after its last, by text."""
    edge = np.zeros(len(hit) + 1, bool)
    edge[before] = True
    start = np.flatnonzero(hit & (edge[:-1] | ~np.append(False, hit[:-1])))
    stop = np.flatnonzero(hit & (edge[1:] | ~np.append(hit[1:], False))) + 1
    upto = np.searchsorted(start, before)
    origin = np.repeat(before[:-1], np.diff(upto))
    spans = pa.StructArray.from_arrays([pa.array(start - origin), pa.array(stop - origin)], ["start", "stop"])
    return pa.ListArray.from_arrays(pa.array(upto, pa.int32()), spans)


def _searched(docs: DataFrame, texts: pa.Array, names: list, width: int, last: bool) -> DataFrame:
    """Add the hits and items of one pass over the documents; the last pass drops the texts."""
    patterns = docs.sparkSession.sparkContext.broadcast(Patterns(texts, width))
    kind = docs.schema["doc_id"].dataType.simpleString()
    types = {"doc_id": kind, "text": "string", "n_words": "long", "n_hit": "long",
             "hits": "array<struct<start:long,stop:long>>", "items": "array<string>"}
    if last:
        del types["text"]

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = find_words(batch.column("text"))
            first, held, item = patterns.value.occurrences(words)
            doc = np.searchsorted(words.before, first, "right") - 1
            earlier, of = batch.column("hits").flatten(), pc.list_parent_indices(batch.column("hits")).to_numpy()
            start, stop = (words.before[of] + edge.to_numpy(zero_copy_only=False) for edge in earlier.flatten())
            # A word is hit if more occurrences began than ended up to it.
            change = np.bincount(np.append(first, start), minlength=len(words.starts) + 1)
            change -= np.bincount(np.append(first + held, stop), minlength=len(words.starts) + 1)
            hit = np.cumsum(change)[:-1] > 0
            items = batch.column("items").to_pylist()
            for d, i in set(zip(doc.tolist(), item.tolist())):
                if names[i] is not None and names[i] not in items[d]:
                    items[d].append(names[i])
            known = dict(zip(batch.schema.names, batch.columns)) | {
                "n_words": pa.array(np.diff(words.before)),
                "n_hit": pa.array(np.diff(np.append(0, np.cumsum(hit))[words.before])),
                "hits": _stretches(hit, words.before), "items": pa.array(items, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_pydict({c: known[c] for c in types})

    return arrow_map(docs.select("doc_id", "text", "hits", "items"), per_batch,
                     ", ".join(f"{c} {t}" for c, t in types.items()))


def find_items(docs: DataFrame, items: DataFrame, width: int = WINDOW, pass_chars: int = PASS_CHARS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit``, ``hits`` and ``items`` of every row of ``docs`` (doc_id, text).

    ``items`` has (item_id, text). A window is ``width`` consecutive words of an item, or all words of
    an item that has fewer. ``n_hit`` document words lie in occurrences of windows; ``hits`` gives each
    stretch of them by its first word and the word after its last, counted from 0. ``items`` are the
    ids, as text, of the items found, sorted. Null and empty texts have no words; an item without an id marks words
    but isn't named. Repeated rows each get their result.

    The patterns of one pass are sent to every task. Items of more than ``pass_chars`` characters in
    all are searched in several passes over the documents, so what is sent has a fixed bound.
    """
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = int(chars) // pass_chars + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    none = [F.array().cast("array<struct<start:long,stop:long>>").alias("hits"), F.array().cast("array<string>").alias("items")]
    found = docs.select("doc_id", "text", *none)
    for i in range(passes):
        rows = items.where(part == i).select(F.col("item_id").cast("string"), "text").toArrow()
        last = i == passes - 1
        found = _searched(found, rows.column("text").combine_chunks(), rows.column("item_id").to_pylist(), width, last)
        if not last:
            found = stored(found, "searched")
    return found.withColumn("items", F.array_sort("items"))

