"""Score texts with a weighted backoff automaton over word pairs.

Every word seen in training is a state, with an arc for each word that followed it and a failure arc
to the root, whose arcs are the single words. A text is traversed once from left to right: each token
takes the arc of the current state or, failing that, the failure arc and the root's arc, and the
log-probabilities add up.

The automaton grows with the corpus, so no machine holds all of it. Documents are dealt to blocks of
bounded size, each block is told the corpus-wide counts of its own words and pairs, and then
traverses its texts with just the arcs it can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.llm.key_counts import BLOCK_CHARS, answered, count_keys, deal
from caremart.llm.scratch import arrow_map, ensure_importable
from caremart.llm.words import mix, slices, word_hashes

KEY_BYTES = 6
PAIR_SHARE = 0.1
_END = np.uint64(0x5851F42D4C957F2D)
_SHIFT = np.uint64(0xD1342543DE82EF95)
_PENDING = 1_000_000


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of every text followed by an end token, and where each text begins."""
    hashes, starts = [], [0]
    for part in slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text"):
        words, before = word_hashes(part.column("text"))
        out = np.full(len(words) + part.num_rows, _END)
        place = np.arange(len(words)) + np.repeat(np.arange(part.num_rows), np.diff(before))
        out[place] = words
        hashes.append(out)
        starts.extend(starts[-1] + before[1:] + np.arange(1, part.num_rows + 1))
    return np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), np.array(starts)


def _pairs(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of every token with the one before it; a text's first token has no pair and gives 0."""
    pairs = np.zeros(len(tokens), np.uint64)
    pairs[1:] = mix(tokens[:-1] * _SHIFT + tokens[1:])
    pairs[starts[:-1]] = 0
    return pairs


def _training_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct tokens with their counts, combined until about a million are pending."""
    held = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]

    def combined():
        words, place = np.unique(np.concatenate(held[0]), return_inverse=True)
        return words, np.bincount(place, np.concatenate(held[1]), len(words)).astype(np.int64)

    for batch in slices(batches, "text"):
        words, counts = np.unique(_tokens(batch.column("text"))[0], return_counts=True)
        held[0].append(words)
        held[1].append(counts)
        if sum(map(len, held[0])) > _PENDING:
            words, counts = combined()
            if len(words) > _PENDING // 2:
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])
                words, counts = words[:0], counts[:0]
            held = [words], [counts]
    words, counts = combined()
    yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def _asked(tokens: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys of a block, and the place in them of every token and pair."""
    keys, place = np.unique(np.concatenate([tokens, pairs]), return_inverse=True)
    return keys, place[:len(tokens)], place[len(tokens):]


def score_texts(docs: DataFrame, training: Column, pair_share: float = PAIR_SHARE,
                block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Log10-probability of every text under a model of the texts for which ``training`` is true.

    ``docs`` has ``doc_id`` and ``text``. Words are separated by blanks and ASCII line breaks, A-Z
    counts as a-z, and an end token closes every text; a null text is an empty one. Returns per row
    (doc_id, training, n_tokens, n_known, train_tokens, base_score, score): ``base_score`` uses
    single words with half a count added to each; ``score`` gives ``pair_share`` of the probability to the words that
    followed the previous one in training. Repeated rows count as often as they occur. Without
    training texts every word is equally unknown.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(training, F.lit(False)).alias("training"))
    words = arrow_map(rows.where("training").select("text"), _training_words, "word long, n long")
    total, kinds = words.groupBy("word").agg(F.sum("n").alias("n")).agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    def keys_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        tokens, starts = _tokens(table.column("text").combine_chunks())
        keys, token_at, pair_at = _asked(tokens, _pairs(tokens, starts))
        trained = np.repeat(table.column("training").to_numpy(), np.diff(starts)).astype(np.float64)
        return keys, np.bincount(token_at, trained, len(keys)) + np.bincount(pair_at, trained, len(keys))

    def traverse(table: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, starts = _tokens(table.column("text").combine_chunks())
        _, token_at, pair_at = _asked(tokens, _pairs(tokens, starts))
        counts = answered(answers)
        seen, followed = counts[token_at], counts[pair_at]
        root = (seen + 0.5) / (total + 0.5 * (kinds + 1))
        # The state before each token is the previous word; a text begins at the root.
        state = np.concatenate([[0], seen[:-1]])
        state[starts[:-1]] = 0
        followed[starts[:-1]] = 0
        weight = np.log10(root)
        base = np.add.reduceat(weight, starts[:-1])
        failing = (state > 0) & (followed == 0)
        weight[failing] += np.log10(1 - pair_share)
        arc = (state > 0) & (followed > 0)
        weight[arc] = np.log10(pair_share * followed[arc] / state[arc] + (1 - pair_share) * root[arc])
        return pa.table({
            "doc_id": table.column("doc_id"), "training": table.column("training"),
            "n_tokens": pa.array(np.diff(starts), pa.int64()),
            "n_known": pa.array(np.add.reduceat((seen > 0).astype(np.int64), starts[:-1])),
            "train_tokens": pa.array(np.full(len(table), total), pa.int64()),
            "base_score": pa.array(base), "score": pa.array(np.add.reduceat(weight, starts[:-1]))})

    # Both uses of the dealt texts share one shuffle.
    dealt, blocks = deal(rows, block_chars)
    answers = count_keys(dealt, blocks, keys_of, KEY_BYTES)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        traverse, f"doc_id {kind}, training boolean, n_tokens long, n_known long, train_tokens long, "
                  "base_score double, score double")
