"""Identify languages by prediction by partial matching over bytes.

Every language has a context tree: how often each byte followed the two bytes, the one byte or
nothing before it. The probability of a byte comes from the longest context; a byte new to a context
escapes to the next shorter one, and finally to a uniform choice. Statistics are frozen after
training, so the exact code length of a text is a sum of table entries, and the language that
codes a text in the fewest bits is the prediction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.llm.scratch import arrow_map
from caremart.llm.text import text_place
from caremart.llm.words import slices, text_bytes

SAMPLE_TEXTS = 2_000
UNKNOWN = "und"
ORDER = 2


def _symbols(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray, base: int) -> np.ndarray:
    """For every byte, the number (two bytes before, byte before, byte) in the given base; 0 pads the start."""
    own = classes[data].astype(np.int64)
    code = own.copy()
    for back in range(1, ORDER + 1):
        earlier = np.zeros_like(own)
        earlier[back:] = own[:-back]
        for lead in range(back):
            starts = offsets[:-1] + lead
            earlier[starts[starts < offsets[1:]]] = 0
        code += earlier * base ** back
    return code


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    classes = np.arange(1, 257)
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for lang in set(langs):
            rows = batch.filter(pa.array([x == lang for x in langs]))
            for part in slices(iter([rows]), "text"):
                code, count = np.unique(_symbols(*text_bytes(part.column("text")), classes, 257), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(code), pa.string()), pa.array(code), pa.array(count)], ["lang", "code", "n"])


def _blended(n: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Chance of every byte (column) after every context (row), given counts and the chances of the next shorter context."""
    total, kinds = n.sum(1, keepdims=True), (n > 0).sum(1, keepdims=True)
    return np.where(total == 0, shorter, np.where(n > 0, n, kinds * shorter) / np.maximum(total + kinds, 1))


def _tree(code: np.ndarray, n: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the code lengths of every two-byte context begin, and the code lengths in bits.

    Only contexts that were seen have entries of their own; the others use those of their last byte.
    """
    own, last = code % base, code // base % base
    seen, place = np.unique(code // base, return_inverse=True)

    def counted(context, contexts):
        return np.bincount(context * base + own, n, contexts * base).reshape(contexts, base)

    none = _blended(counted(0, 1), np.full((1, base), 1 / 256))
    one = _blended(counted(last, base), none)
    two = _blended(counted(place, len(seen)), one[seen % base])
    row = np.tile(np.arange(base), base)
    row[seen] = base + np.arange(len(seen))
    return (row * base).astype(np.int32), -np.log2(np.concatenate([one, two]).ravel()).astype(np.float32)


class ByteTrees:
    """Frozen code lengths, in bits, of every byte after every context, one tree per language.

    Bytes unseen in training share one symbol. The size of a tree follows the contexts seen in its
    language, a few megabytes at most for most languages.
    """

    def __init__(self, counts: pd.DataFrame):
        """``counts``: columns lang, code (base 257, see :func:`_symbols`) and n."""
        self.languages = sorted(counts["lang"].unique())
        digits = np.stack([counts["code"] // 257 ** k % 257 for k in range(ORDER + 1)])
        seen = np.unique(digits[0])
        self.classes = np.full(257, len(seen) + 1)
        self.classes[seen] = np.arange(1, len(seen) + 1)
        self.classes[0] = 0
        self.base = len(seen) + 2
        code = sum(self.classes[d] * self.base ** k for k, d in enumerate(digits))
        of_language = [(counts["lang"] == lang).to_numpy() for lang in self.languages]
        self.trees = [_tree(code[mine], counts["n"].to_numpy()[mine], self.base) for mine in of_language]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits that each language needs for each text: array (texts, languages)."""
        data, offsets = text_bytes(texts)
        out = np.zeros((len(texts), len(self.languages)))
        filled = np.flatnonzero(np.diff(offsets))
        if len(filled):
            code = _symbols(data, offsets, self.classes[1:], self.base)
            context, own = np.divmod(code, self.base)
            for i, (begins, bits) in enumerate(self.trees):
                out[filled, i] = np.add.reduceat(bits[begins[context] + own], offsets[filled], dtype=np.float64)
        return out


def train(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> ByteTrees | None:
    """Train on about ``sample_texts`` distinct texts of every language, chosen by hash.

    Copies of a text count once, so a text that is repeated often carries no extra weight.
    ``labelled`` has columns ``text`` and ``lang``; rows with a null in either are left out.
    Returns None if nothing is left.
    """
    rows = labelled.where("text is not null and lang is not null").select("lang", "text")
    place = text_place(F.col("text"))
    # One row per language.
    sizes = dict(rows.groupBy("lang").agg(F.count_distinct(place)).collect())
    if not sizes:
        return None
    part = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_texts / n))])
    sample = rows.where(place <= part[F.col("lang")] * float(2 ** 63)).distinct()
    counts = arrow_map(sample, _count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    counts = counts.toPandas()
    return ByteTrees(counts) if len(counts) else None


_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


def _has_letter(texts: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(texts)
    before = np.concatenate([[0], np.cumsum(_LETTER[data])])
    found = before[offsets[1:]] > before[offsets[:-1]]
    for i in np.flatnonzero(~found & (np.diff(offsets) > 0)):
        found[i] = any(c.isalpha() for c in texts[int(i)].as_py())
    return found


def with_letters(docs: DataFrame) -> DataFrame:
    """The rows whose ``text`` has a letter, which are those that trained trees give a language."""
    def keep(batches):
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(_has_letter(batch.column("text"))))

    return arrow_map(docs, keep, docs.schema)


def identify(docs: DataFrame, trees: ByteTrees | None, text: Column | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, replacing columns of these names.

    ``score`` is the probability of the predicted language if all are equally likely beforehand.
    A null text, a text without a letter, or any text without trained languages gives ``und``
    and 0. Languages that tie go to the first by name.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(trees)

    def predict(batches):
        model = shared.value
        for batch in slices(batches, "_text"):
            texts = batch.column("_text")
            names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if model is not None:
                bits = model.code_lengths(texts)
                known = _has_letter(texts)
                best = bits.argmin(1)
                odds = np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
                names[known] = np.array(model.languages, object)[best[known]]
                scores[known] = 1 / odds[known]
            keep = [c for i, c in enumerate(batch.columns) if batch.schema.names[i] != "_text"]
            kept = [n for n in batch.schema.names if n != "_text"]
            yield pa.RecordBatch.from_arrays(
                [*keep, pa.array(names, pa.string()), pa.array(scores)], [*kept, "lang_pred", "score"])

    rows = docs.drop("lang_pred", "score")
    schema = rows.schema.add("lang_pred", "string").add("score", "double")
    return arrow_map(rows.withColumn("_text", F.col("text") if text is None else text), predict, schema)
