"""Mix sources to target weights with hash thresholds.

Every source gets a target size. A source takes whole copies of all its documents as often as
they fit, and of what is left the documents whose hash lies at or below a threshold. The
threshold comes from a histogram of sizes by source and hash bucket: running sums find the bucket
in which the target is met, and only the documents of that bucket are looked at one by one. No
corpus-wide sort takes place, and a larger target always keeps what a smaller one took.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caremart.llm.scratch import stored
from caremart.llm.text import text_place, word_count

BUCKET_BITS = 12


def source_targets(totals: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add each source's ``target`` to rows of (source, source_size), one row per source.

    Sources in code-point order, null last, take the weights in turn. All targets together are
    ``share`` times all sizes. No target exceeds ``most`` times its source; the excess goes to
    the other sources by weight.
    """
    if share > most:
        raise ValueError("share may not exceed most: the targets could not be met")
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    ranked = totals.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        (F.row_number().over(by_name) - 1) % len(weights) + 1))
    # Sources reach their limit in order of limit per weight; `level` is what one unit of weight
    # gets once all earlier ones are full, and its maximum is the level at which filling ends.
    fill = Window.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("source_size").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    after = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(everything) - most * before) / after
    return (ranked.withColumn("level", level)
            .withColumn("target", F.least(most * F.col("source_size"),
                                          F.col("weight") * F.max("level").over(everything)))
            .select("source", "source_size", "target"))


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Left join of per-source columns; a null source matches the null source."""
    right = plan.withColumnRenamed("source", "plan_source")
    return rows.join(right, rows.source.eqNullSafe(right.plan_source), "left").drop("plan_source")


def mix_plan(units: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
             most: float = 2.0) -> DataFrame:
    """How much of every source to take: one row per source.

    ``units`` has a row per document: ``source``, ``place`` (see :func:`text_place`) and ``size``.
    A document is taken ``repeats`` times, and once more if its place is at most ``last_place``.
    Documents at the same place (repeated rows) are taken together. The last document is taken
    if that brings the sum nearer to the target.
    """
    totals = units.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = stored(
        source_targets(totals, weights, share, most)
        .withColumn("repeats", F.when(F.col("source_size") > 0,
                                      F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int"))
        .withColumn("rest", F.col("target") - F.col("repeats") * F.col("source_size")), "mix-targets")

    def running(rows, place):
        order = Window.partitionBy("source").orderBy(place)
        return rows.withColumn("upto", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))

    bucket = F.shiftright("place", 63 - BUCKET_BITS)
    histogram = units.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("size"))
    # The bucket in which the running sum passes the rest of the target.
    edge = stored(
        _with_plan(running(histogram, "bucket"), plan.select("source", "rest"))
        .where((F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("size") <= F.col("rest")))
        .groupBy("source").agg(F.min(F.struct("bucket", (F.col("rest") - F.col("upto") + F.col("size")).alias("room")))
                               .alias("edge"))
        .select("source", "edge.*"), "mix-edges")
    inside = (_with_plan(units.withColumn("own", bucket), edge).where(F.col("own") == F.col("bucket"))
              .groupBy("source", "bucket", "room", "place").agg(F.sum("size").alias("size")))
    last = (running(inside, "place")
            .where(F.col("upto") - F.col("size") / 2 <= F.col("room"))
            .groupBy("source").agg(F.max("place").alias("inner_place")))
    below = F.shiftleft(F.col("bucket"), 63 - BUCKET_BITS) - 1
    last_place = F.coalesce("inner_place", below, F.lit(-1)).cast("long")
    return stored(_with_plan(_with_plan(plan, edge), last)
                  .select("source", "source_size", "target", "repeats", last_place.alias("last_place")), "mix-plan")


def sized_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, source, place, size) of every document, size in words, as a stored table."""
    return stored(docs.select("doc_id", "source", text_place(F.col("doc_id"), F.col("text")).alias("place"),
                              word_count(F.col("text")).alias("size")), "mix-sizes")


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Join the plan to rows that have ``source`` and ``place``, and add how often each is taken."""
    return _with_plan(rows, plan).withColumn(
        "copies", F.col("repeats") + (F.col("place") <= F.col("last_place")).cast("int"))


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with its own columns.

    A null source counts as a source of its own, and a document without words costs nothing. An
    empty table gives an empty mix.
    """
    plan = mix_plan(sized_documents(docs), **settings)
    rows = docs.select(F.struct("*").alias("doc"), "source", text_place(F.col("doc_id"), F.col("text")).alias("place"))
    repeated = with_copies(rows, plan).where("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select("doc.*")
