"""Draw the documents that look most like a target collection, by importance weights of hashed words.

The features of a text are its runs of 1 to ``width`` consecutive words, hashed into buckets. A
bucket gains what the target's share of it exceeds the corpus's, and a document's weight is the mean
gain of its features. Adding Gumbel noise to the weights and taking the highest sums draws documents
without replacement in proportion to their importance.

Corpora repeat lines: licenses, menus, headers. Texts are therefore cut at line breaks, the features
of every distinct line are counted once and multiplied by how often it occurs, and only the runs
that cross a line break are counted text by text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.llm.plain_words import Words, checksums, find_words
from caremart.llm.scratch import arrow_map, stored
from caremart.llm.words import slices

BUCKETS = 10_000
WIDTH = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024


def _buckets(words: Words, first: np.ndarray, width: int, buckets: int) -> np.ndarray:
    return checksums(words.data, words.starts[first], words.stops[first + width - 1]) % np.uint32(buckets)


def _totals(rows: DataFrame, count: Callable[[pa.RecordBatch, np.ndarray], None], buckets: int) -> DataFrame:
    """(bucket, n) summed over what ``count`` adds to the totals of each task."""
    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in slices(batches, "text"):
            count(batch, totals)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(totals[used])], ["bucket", "n"])

    return arrow_map(rows, per_task, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def feature_counts(texts: DataFrame, width: int = WIDTH, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts (column ``text``) fall into each bucket."""
    def within_lines(batch: pa.RecordBatch, totals: np.ndarray) -> None:
        words, copies = find_words(batch.column("text")), batch.column("copies").to_numpy()
        held = np.repeat(copies, np.diff(words.before))
        for k in range(1, width + 1):
            first = words.runs(k)
            # Sums of one batch stay far below 2**53, where doubles are exact.
            totals += np.bincount(_buckets(words, first, k, buckets), held[first], buckets).astype(np.int64)

    def across_lines(batch: pa.RecordBatch, totals: np.ndarray) -> None:
        words = find_words(batch.column("text"))
        for k in range(2, width + 1):
            first = words.runs(k)
            first = first[words.lines[first] < words.lines[first + k - 1]]
            totals += np.bincount(_buckets(words, first, k, buckets), minlength=buckets)

    lines = texts.select(F.explode(F.split("text", "\n")).alias("text")).where("text != ''")
    parts = [_totals(lines.groupBy("text").agg(F.count("*").alias("copies")), within_lines, buckets)]
    if width > 1:
        parts.append(_totals(texts.select("text"), across_lines, buckets))
    counts = np.zeros(buckets, np.int64)
    for part in parts:
        for bucket, n in part.collect():
            counts[bucket] += n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of the target's share of each bucket over the corpus's, rounded down.

    One is added to every count, so buckets that either side lacks have a gain too.
    """
    s, t, n = corpus.astype(float), target.astype(float), len(corpus)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n)))).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, width: int = WIDTH) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the mean gain rounded down, of every document.

    Each text is read once where it lies: sending the results of its lines back to every document
    would move more data than reading the text again.
    """
    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = find_words(batch.column("text"))
            features, total = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for k in range(1, width + 1):
                first = words.runs(k)
                sums = np.concatenate([[0], np.cumsum(gains[_buckets(words, first, k, len(gains))])])
                at = np.searchsorted(first, words.before)
                features += np.diff(at)
                total += np.diff(sums[at])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(words.before)), pa.array(features),
                 pa.array(total // np.maximum(features, 1))], ["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return arrow_map(docs.select("doc_id", "text"), per_batch, f"doc_id {kind}, n_words long, n_features long, weight long")


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """1000 times a Gumbel variate, rounded down, that depends only on the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(2**32))
    return F.floor(-1000 * F.log(-F.log(uniform)))


def ranked(scored: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """Add ``rank``, from 1, to the ``percent`` highest scores of documents with ``least_words`` words or more.

    Documents are counted per score, of which there are few, so no task ever sorts them all: a
    document's rank is the number of higher scores plus its place by ``doc_id`` among equal ones.
    """
    long_enough = F.col("n_words") >= least_words
    per_score = {r[0]: r[1] for r in scored.where(long_enough).groupBy("score").count().collect()}
    take = sum(per_score.values()) * percent // 100
    before, higher = {}, 0
    for score in sorted(per_score, reverse=True):
        if higher >= take:
            break
        before[score] = higher
        higher += per_score[score]
    places = scored.sparkSession.createDataFrame(list(before.items()), "score long, higher long")
    joined = scored.join(F.broadcast(places), "score", "left").withColumn(
        "higher", F.when(long_enough, F.col("higher")))
    drawn = joined.where("higher is not null").selectExpr(
        "*", "higher + row_number() over (partition by score order by doc_id nulls last) as place")
    rest = joined.where("higher is null").withColumn("place", F.lit(None).cast("long"))
    return drawn.unionByName(rest).withColumn("rank", F.when(F.col("place") <= take, F.col("place"))).drop("higher", "place")


def draw(docs: DataFrame, target: DataFrame, percent: int = PERCENT, width: int = WIDTH, buckets: int = BUCKETS,
         least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Every document's ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` (null: not drawn).

    ``docs`` has (doc_id, text), ``target`` has (text); other columns are ignored. A null or empty
    text has no features and weight 0, and counts as too short. Repeated rows are documents of
    their own; equal scores are ranked by ``doc_id``, null last. With no documents, or too few for
    one to be drawn, every rank is null.
    """
    gains = bucket_gains(feature_counts(docs, width, buckets), feature_counts(target, width, buckets))
    scored = weigh(docs, gains, width).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    return ranked(stored(scored, "importance"), percent, least_words).select(
        "doc_id", "n_words", "n_features", "weight", "score", "rank")
