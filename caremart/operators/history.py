"""Slowly changing provider history (type 2): one validity period per provider and state.

Tracked attributes are compared NULL-safely. A period opens when a provider first
appears, when a tracked attribute changes, or when a provider returns after missing a
snapshot; it closes (``valid_to`` = that snapshot's date) when a change is seen or when
the provider is absent from a snapshot. Open periods have ``valid_to`` NULL.

Two equivalent ways to build it:

- ``build_history`` replays every snapshot at once with window functions over each
  provider's snapshots (one shuffle by NPI; the list of snapshot dates is tiny).
- ``apply_snapshot`` folds one new snapshot into an existing history (a full outer join
  of the open periods with the snapshot); ``replay`` applies the snapshots not yet in a
  stored history, so a stopped job resumes at the first unapplied snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TRACKED = ["primary_taxonomy_code", "practice_state", "practice_zip5", "is_active", "entity_type"]
HISTORY_COLUMNS = ["scd_id", "npi", *TRACKED, "valid_from", "valid_to"]
HISTORY_SCHEMA = ("scd_id string, npi string, primary_taxonomy_code string, practice_state string, "
                  "practice_zip5 string, is_active boolean, entity_type string, valid_from date, "
                  "valid_to date")


def _scd_id(npi: Column, valid_from: Column) -> Column:
    return F.concat(npi, F.lit("|"), F.date_format(valid_from, "yyyy-MM-dd"))


def _changed(prev_prefix: str = "_prev_") -> Column:
    diffs = [~F.col(c).eqNullSafe(F.col(prev_prefix + c)) for c in TRACKED]
    out = diffs[0]
    for d in diffs[1:]:
        out = out | d
    return out


def snapshot_calendar(providers: DataFrame) -> DataFrame:
    """Each snapshot date with the previous and next snapshot dates of the whole registry.

    The frame has one row per snapshot (a handful per year), so ordering it in a single
    partition is cheap.
    """
    dates = providers.select("snapshot_date").distinct()
    w = Window.orderBy("snapshot_date")
    return dates.select("snapshot_date",
                        F.lag("snapshot_date").over(w).alias("_prev_snapshot"),
                        F.lead("snapshot_date").over(w).alias("_next_snapshot"))


def build_history(providers: DataFrame) -> DataFrame:
    """History from all registry snapshots (typed rows, one per NPI and snapshot)."""
    rows = providers.select("npi", "snapshot_date", *TRACKED)
    cal = F.broadcast(snapshot_calendar(providers))
    rows = rows.join(cal, "snapshot_date")
    w = Window.partitionBy("npi").orderBy("snapshot_date")
    with_prev = rows.select(
        "*", F.lag("snapshot_date").over(w).alias("_prev_seen"),
        *[F.lag(c).over(w).alias("_prev_" + c) for c in TRACKED])
    starts = (F.col("_prev_seen").isNull()
              | ~F.col("_prev_seen").eqNullSafe(F.col("_prev_snapshot"))
              | _changed())
    flagged = with_prev.withColumn("_start", starts.cast("int"))
    flagged = flagged.withColumn("_period", F.sum("_start").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    periods = flagged.groupBy("npi", "_period").agg(
        F.min("snapshot_date").alias("valid_from"),
        F.max_by(F.col("_next_snapshot"), F.col("snapshot_date")).alias("valid_to"),
        *[F.min_by(F.col(c), F.col("snapshot_date")).alias(c) for c in TRACKED])
    return periods.select(_scd_id(F.col("npi"), F.col("valid_from")).alias("scd_id"), "npi",
                          *TRACKED, "valid_from", "valid_to")


def empty_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], HISTORY_SCHEMA)


def apply_snapshot(history: DataFrame, snapshot: DataFrame, snapshot_date) -> DataFrame:
    """Fold one snapshot (typed rows of that date) into ``history``.

    The caller guarantees ``snapshot_date`` is later than every ``valid_from``;
    ``replay`` skips snapshots that are already applied.
    """
    d = F.lit(snapshot_date).cast("date")
    closed = history.where(F.col("valid_to").isNotNull())
    open_ = history.where(F.col("valid_to").isNull()).select(
        "npi", "valid_from", *[F.col(c).alias("_prev_" + c) for c in TRACKED])
    snap = snapshot.select("npi", *TRACKED).withColumn("_present", F.lit(True))
    j = open_.join(snap, "npi", "full_outer")
    had_open = F.col("valid_from").isNotNull()
    present = F.coalesce(F.col("_present"), F.lit(False))
    same = had_open & present & ~_changed()

    # Open periods that continue unchanged.
    kept = j.where(same).select("npi", *[F.col("_prev_" + c).alias(c) for c in TRACKED],
                                "valid_from", F.lit(None).cast("date").alias("valid_to"))
    # Open periods that end here (changed or absent).
    ended = j.where(had_open & ~same).select(
        "npi", *[F.col("_prev_" + c).alias(c) for c in TRACKED], "valid_from", d.alias("valid_to"))
    # New periods (new, changed or returning providers).
    opened = j.where(present & ~same).select(
        "npi", *TRACKED, d.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    out = kept.unionByName(ended).unionByName(opened)
    out = out.select(_scd_id(F.col("npi"), F.col("valid_from")).alias("scd_id"), *HISTORY_COLUMNS[1:])
    return closed.select(*HISTORY_COLUMNS).unionByName(out)


def _checkpointed(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def applied_through(history: DataFrame):
    """Latest snapshot date already folded into ``history`` (None when empty)."""
    row = history.agg(F.greatest(F.max("valid_from"), F.max("valid_to")).alias("d")).first()
    return row["d"] if row else None


def replay(providers: DataFrame, history: DataFrame | None = None, checkpoint=None) -> DataFrame:
    """Apply, in date order, every snapshot of ``providers`` later than ``history``.

    ``checkpoint`` (a callable taking and returning a DataFrame) cuts the lineage after
    each snapshot, e.g. by writing the version to storage and reading it back.
    """
    spark = providers.sparkSession
    history = history if history is not None else empty_history(spark)
    if checkpoint is None and spark.sparkContext.getCheckpointDir():
        # Each fold adds a join to the plan; a reliable checkpoint in the shared
        # checkpoint folder keeps the lineage (and a lost executor's recompute) short.
        checkpoint = _checkpointed
    done = applied_through(history)
    dates = [r.snapshot_date for r in
             providers.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    for snap_date in dates:
        if done is not None and snap_date <= done:
            continue
        snap = providers.where(F.col("snapshot_date") == F.lit(snap_date))
        history = apply_snapshot(history, snap, snap_date)
        if checkpoint is not None:
            history = checkpoint(history)
        done = snap_date
    return history


def update_stored(providers: DataFrame, folder: str) -> DataFrame:
    """Bring the history published under ``folder`` up to date with ``providers``.

    Each newly applied snapshot is published as a complete new version (readers always
    take the latest complete one), so a job stopped part-way resumes at the first
    snapshot it had not yet published. Returns the latest version.
    """
    from caremart.sources.sinks import publish_version, read_latest
    spark = providers.sparkSession
    stored = read_latest(spark, folder)
    history = stored.select(*HISTORY_COLUMNS) if stored is not None else empty_history(spark)
    done = applied_through(history) if stored is not None else None
    dates = [r.snapshot_date for r in
             providers.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    for snap_date in dates:
        if done is not None and snap_date <= done:
            continue
        snap = providers.where(F.col("snapshot_date") == F.lit(snap_date))
        history = apply_snapshot(history, snap, snap_date)
        publish_version(history, folder, {"applied_through": str(snap_date)}, skip_empty=False)
        history = read_latest(spark, folder).select(*HISTORY_COLUMNS)
        done = snap_date
    return history
