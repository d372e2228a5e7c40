"""Fingerprints that keep every shingle hash below a fixed fraction of the hash range.

The number of kept hashes grows with the document, so fingerprints of very unequal documents can
still be compared, and the fingerprint of a union is the union of the fingerprints. The fraction is
large, as a text of a few dozen words has too few shingles to be thinned out much.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caremart.llm.text import WORD

WIDTH = 5
KEEP_ONE_IN = 2


def fingerprint(text: Column, keep_one_in: int = KEEP_ONE_IN, width: int = WIDTH) -> Column:
    """Sorted distinct hashes of the text's ``width``-word shingles below ``1 / keep_one_in`` of the range.

    A text with fewer words is one shingle. If no hash is below the threshold, the smallest one is
    kept, so only a text without words (or a null) has an empty fingerprint.
    """
    words = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))
    return F.transform(F.array(words), lambda w: _kept(w, keep_one_in, width))[0]


def _kept(words: Column, keep_one_in: int, width: int) -> Column:
    last = F.greatest(F.size(words) - width + 1, F.least(F.size(words), F.lit(1)))
    # Position 0 stands for no shingle and is filtered out, as a sequence cannot be empty.
    starts = F.filter(F.sequence(F.lit(0), last), lambda i: i > 0)
    hashes = F.transform(starts, lambda i: F.shiftrightunsigned(
        F.xxhash64(*[F.get(words, i + k - 1) for k in range(width)]), 1))
    return F.transform(F.array(hashes), lambda h: F.array_sort(F.array_distinct(F.when(
        F.array_min(h) < (1 << 63) // keep_one_in,
        F.filter(h, lambda x: x < (1 << 63) // keep_one_in)).otherwise(F.slice(F.array_sort(h), 1, 1)))))[0]


def merged(one: Column, other: Column, keep_one_in: int = KEEP_ONE_IN) -> Column:
    """Fingerprint of two texts taken together."""
    both = F.array_sort(F.array_union(one, other))
    below = F.filter(both, lambda x: x < (1 << 63) // keep_one_in)
    return F.when(F.size(below) > 0, below).otherwise(F.slice(both, 1, 1))


def likeness(one: Column, other: Column) -> Column:
    """Estimated Jaccard similarity, 0 to 1; two empty fingerprints are alike."""
    union = F.size(F.array_union(one, other))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / union).cast("double")


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of ``part``'s shingles that ``whole`` holds; an empty part is contained."""
    return F.when(F.size(part) == 0, 1.0).otherwise(F.size(F.array_intersect(part, whole)) / F.size(part)).cast("double")


def as_text(hashes: Column) -> Column:
    """The fingerprint as text: 16 hexadecimal digits per hash."""
    return F.lower(F.array_join(F.transform(hashes, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def with_next(rows: DataFrame, key: str, carried: list[str], bands: int) -> DataFrame:
    """Add ``next_<name>`` of the following row by descending ``key``; the first row follows the last.

    Null keys come last, and equal keys are ordered by the carried values. Rows are dealt to about
    ``bands`` ranges of keys. The row that opens a range is also sent to the range before it as a
    guest, so each range can be handled alone and no global sort is needed.
    """
    shares = [i / bands for i in range(1, bands)]
    cuts = sorted(set(rows.agg(F.percentile_approx(key, shares, 20 * bands)).first()[0] or [])) if shares else []
    bounds = F.array(*[F.lit(c) for c in cuts])
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(max(1, len(cuts)).bit_length()))])
    # Number of cuts below the key, by binary search; null counts as the lowest key.
    below = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step <= len(cuts)) & (F.get(bounds, at + step - 1) < F.col(key)), at + step).otherwise(at))
    banded = rows.withColumn("_band", below if cuts else F.lit(0))
    # One entry per range reaches the driver: the range and its largest key.
    tops = {r["_band"]: r["top"] for r in banded.groupBy("_band").agg(F.max(key).alias("top")).collect()}
    filled = sorted(tops)
    before = {band: filled[(i + 1) % len(filled)] for i, band in enumerate(filled)}
    kind = rows.schema[key].dataType
    top = F.array(*[F.lit(tops.get(b)).cast(kind) for b in range(len(cuts) + 1)])
    host = F.array(*[F.lit(before.get(b)).cast("int") for b in range(len(cuts) + 1)])
    own = F.struct(F.col("_band").alias("band"), F.lit(False).alias("guest"))
    guest = F.struct(F.get(host, F.col("_band")).alias("band"), F.lit(True).alias("guest"))
    opens = F.get(top, F.col("_band")).eqNullSafe(F.col(key))
    dealt = banded.withColumn("_to", F.explode(F.when(opens, F.array(own, guest)).otherwise(F.array(own)))).drop("_band")
    line = Window.partitionBy("_to.band").orderBy(
        F.col("_to.guest"), F.desc_nulls_last(key), *[F.xxhash64(c) for c in carried])
    return (dealt.select("*", *[F.lead(c).over(line).alias(f"next_{c}") for c in carried])
            .where(~F.col("_to.guest")).drop("_to"))
