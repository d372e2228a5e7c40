"""Pack documents into token-budget batches inside length buckets with the least padding.

The lengths of the whole corpus are counted in one histogram. Dynamic programming over it finds the
bucket boundaries that minimise padding. Inside each bucket, sequences are numbered and cut into
batches that hold as many padded sequences as the token budget allows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caremart.llm.scratch import stored
from caremart.llm.text import text_place, word_count

LONGEST = 4096
BUCKETS = 16
BATCH_TOKENS = 65_536
SLICE_ROWS = 2_000


def bucket_lengths(lengths: Sequence[int], counts: Sequence[int], buckets: int = BUCKETS) -> list[int]:
    """The at most ``buckets`` padded lengths with the least total padding.

    ``lengths`` are distinct and ascending. A sequence is padded to the smallest chosen length that
    holds it, so a bucket ending at length j after one ending at i costs
    ``lengths[j] * rows - tokens`` over the lengths between.
    """
    size = np.asarray(lengths, np.float64)
    rows = np.concatenate([[0.0], np.cumsum(counts, dtype=np.float64)])
    tokens = np.concatenate([[0.0], np.cumsum(size * np.asarray(counts, np.float64))])
    n = len(size)
    if not n:
        return []
    best = np.full(n + 1, np.inf)
    best[0] = 0.0
    cuts = []
    for _ in range(min(buckets, n)):
        longer, cut = best.copy(), np.arange(n + 1)
        for j in range(1, n + 1):
            cost = best[:j] + size[j - 1] * (rows[j] - rows[:j]) - (tokens[j] - tokens[:j])
            i = int(np.argmin(cost))
            if cost[i] < longer[j]:
                longer[j], cut[j] = cost[i], i
        best = longer
        cuts.append(cut)
    ends, j = [], n
    for cut in reversed(cuts):
        if cut[j] != j:
            ends.append(int(lengths[j - 1]))
            j = int(cut[j])
    return ends[::-1]


def sequences(docs: DataFrame, longest: int = LONGEST) -> DataFrame:
    """One row per training sequence: (doc_id, part, first_token, length, place).

    A token is a word, and one end token closes every document, so an empty or null text is a
    sequence of length 1. Documents over ``longest`` tokens continue in further parts.
    """
    tokens = word_count(F.col("text")) + 1
    rows = docs.select("doc_id", text_place(F.col("doc_id"), F.col("text")).alias("place"), tokens.alias("tokens"))
    parts = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.floor((F.col("tokens") - 1) / longest).cast("int"))))
    first = F.col("part").cast("long") * longest
    return parts.select("doc_id", "part", first.alias("first_token"),
                        F.least(F.lit(longest), F.col("tokens") - first).cast("int").alias("length"), "place")


def pack(docs: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Every sequence with its bucket, its batch in the bucket and its row in the batch.

    ``bucket`` is the padded length. A batch of a bucket holds ``batch_tokens // bucket`` rows, and
    only the last batch of a bucket may hold fewer. Repeated documents are packed as often as they
    occur. An empty table gives no rows.
    """
    if batch_tokens < longest:
        raise ValueError("a batch must hold at least one sequence of the longest length")
    rows = stored(sequences(docs, longest).withColumn("row", F.monotonically_increasing_id()), "sequences")
    # At most `longest` distinct lengths, whatever the corpus.
    histogram = sorted((r["length"], r["count"]) for r in rows.groupBy("length").count().collect())
    ends = bucket_lengths([n for n, _ in histogram], [c for _, c in histogram], buckets)
    bucket_of, slices_of, held = {}, {}, dict.fromkeys(ends, 0)
    for length, count in histogram:
        bucket_of[length] = next(e for e in ends if e >= length)
        held[bucket_of[length]] += count
    for length, end in bucket_of.items():
        slices_of[length] = held[end] // SLICE_ROWS + 1
    table = rows.sparkSession.createDataFrame(
        [(n, bucket_of[n], slices_of[n]) for n in bucket_of], "length int, bucket int, slices long")
    # Slices of a bucket are numbered apart and shifted by the rows of the slices before them.
    # Rows that repeat more often than a slice is long are dealt to all slices by their number.
    often = rows.groupBy("place", "part").count().where(F.col("count") > SLICE_ROWS).drop("count").withColumn("often", F.lit(True))
    dealt = F.when(F.col("often"), F.xxhash64("row")).otherwise(F.col("place"))
    sliced = (rows.join(F.broadcast(table), "length").join(often, ["place", "part"], "left")
              .withColumn("slice", F.pmod(dealt, "slices")))
    counts = sliced.groupBy("bucket", "slice").count()
    earlier = Window.partitionBy("bucket").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("bucket", "slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("shift"))
    inside = Window.partitionBy("bucket", "slice").orderBy("place", "doc_id", "part")
    number = F.col("shift") + F.row_number().over(inside) - 1
    per_batch = F.floor(F.lit(batch_tokens) / F.col("bucket"))
    return (sliced.join(shifts, ["bucket", "slice"]).withColumn("number", number)
            .select("doc_id", "part", "first_token", "length", "bucket",
                    F.floor(F.col("number") / per_batch).alias("batch"),
                    (F.col("number") % per_batch).cast("int").alias("batch_row")))
