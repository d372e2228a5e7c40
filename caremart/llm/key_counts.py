"""Corpus-wide counts of hashed keys for blocks of documents that are too many to look up at once.

Documents are dealt to blocks of bounded size. Each block reports its distinct keys by hash range;
each range adds up what all blocks report and answers every block. A key that a third of all
documents hold thus travels once per block and not once per document.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_CHARS = 16_000_000
# Small inputs are cut further, down to this size, until every core has a block.
LEAST_CHARS = 1_000_000


def deal(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> tuple[DataFrame, int]:
    """Rows of (doc_id, text, ...) with a ``block``, shuffled so that each block is together."""
    chars = int(docs.agg(F.sum(F.length("text"))).first()[0] or 0)
    cores = docs.sparkSession.sparkContext.defaultParallelism
    blocks = max(chars // block_chars, min(chars // LEAST_CHARS, cores - 1)) + 1
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int")
    return docs.withColumn("block", block).repartition("block"), blocks


def _packed(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """One binary value for each run of ``values`` (rows of bytes) that begins at ``starts``."""
    offsets = np.append(starts, len(values)) * values.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(starts), [
        None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _unpacked(column: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values in rows of ``width``, and how many rows each value has."""
    parts, lengths = [np.zeros((0, width), np.uint8)], [np.zeros(0, np.int64)]
    for chunk in column.chunks:
        if len(chunk):
            offsets = np.frombuffer(chunk.buffers()[1], np.int32)[chunk.offset:chunk.offset + len(chunk) + 1]
            data = np.frombuffer(chunk.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
            parts.append(data.reshape(-1, width))
            lengths.append(np.diff(offsets) // width)
    return np.concatenate(parts), np.concatenate(lengths)


def _bytes(numbers: np.ndarray) -> np.ndarray:
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize)


def key_ranges(keys: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """The range of every 64-bit key, of ``ranges`` equal ones, and its place there scaled to 64 bits."""
    many, low = np.uint64(ranges), np.uint64(0xFFFFFFFF)
    half = np.uint64(32)
    return ((keys >> half) * many + ((keys & low) * many >> half) >> half).astype(np.int32), keys * many


def count_keys(dealt: DataFrame, blocks: int, keys_of: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
               width: int) -> DataFrame:
    """Sum of each key's counts over all blocks, in rows for :func:`answered`.

    ``keys_of`` gives a block's sorted distinct 64-bit keys and their counts. There are as many
    ranges as blocks, so a range's task does not grow with the corpus. A block writes only to ranges
    that hold one of its keys: never more messages than keys, however many blocks there are. Within its range a
    key is told apart by ``width`` bytes: of n keys in a range, about n / 256**width share the sum
    of another key.
    """

    def ask(table: pa.Table) -> pa.Table:
        keys, counts = keys_of(table)
        ranges, place = key_ranges(keys, blocks)
        starts = np.flatnonzero(np.diff(ranges, prepend=-1))
        return pa.table({
            "range": pa.array(ranges[starts]),
            "block": pa.array(np.full(len(starts), table.column("block")[0].as_py(), np.int32)),
            "keys": _packed(_bytes(place)[:, 8 - width:], starts),
            "counts": _packed(_bytes(counts.astype(np.uint32)), starts)})

    def answer(table: pa.Table) -> pa.Table:
        short, lengths = _unpacked(table.column("keys"), width)
        keys = np.zeros((len(short), 8), np.uint8)
        keys[:, 8 - width:] = short
        counts = _unpacked(table.column("counts"), 4)[0].view(np.uint32).ravel()
        _, place = np.unique(keys.view(np.uint64).ravel(), return_inverse=True)
        sums = np.bincount(place, counts)[place].astype(np.int64)
        return pa.table({"range": table.column("range"), "block": table.column("block"),
                         "counts": _packed(_bytes(sums), np.cumsum(lengths) - lengths)})

    asked = dealt.groupBy("block").applyInArrow(ask, "range int, block int, keys binary, counts binary")
    return asked.groupBy("range").applyInArrow(answer, "range int, block int, counts binary")


def answered(answers: pa.Table) -> np.ndarray:
    """The sums for a block's keys, in the order of its sorted keys."""
    return _unpacked(answers.sort_by("range").column("counts"), 8)[0].view(np.int64).ravel()
