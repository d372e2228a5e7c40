"""Load-run audit: run history, data freshness, failure streaks, metric baselines and drift.

Loads emit events (start, progress, finish, error) into an append-only run log; these
operators fold that log into one row per run and answer the operational questions asked
of it. Run logs are small next to the data, but the operators still avoid ordering a
whole source's history in one task: latest-n questions use window top-k, which Spark
pre-filters on every partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Failure classes a retry can fix (network and server side); every other class is final.
RETRYABLE_CLASSES = ("connect", "timeout", "http_5xx", "load")

RUN_EVENT_COLUMNS = ("run_id", "ts", "source", "tiebreak", "is_error", "rows", "error_class")


def fold_runs(events: DataFrame) -> DataFrame:
    """One row per run from its events.

    ``events`` columns: run_id, ts, source, tiebreak (orders events with equal ``ts``),
    is_error, rows (rows written by the event, may be NULL) and error_class (for error
    events). The run's source is that of its earliest event; a run failed when any event
    is an error, and its failure class is that of its first error event.
    """
    order = F.struct("ts", "tiebreak")
    agg = events.groupBy("run_id").agg(
        F.min_by("source", order).alias("source"),
        F.min("ts").alias("started_at"), F.max("ts").alias("finished_at"),
        F.max(F.col("is_error").cast("int")).alias("_failed"),
        F.sum("rows").alias("_rows"),
        F.min_by(F.when(F.col("is_error"), F.coalesce("error_class", F.lit("unknown"))),
                 F.when(F.col("is_error"), order)).alias("_class"))
    failed = F.col("_failed") == 1
    return agg.select(
        F.col("run_id").cast("bigint").alias("run_id"), "source",
        F.col("started_at").cast("timestamp").alias("started_at"),
        F.col("finished_at").cast("timestamp").alias("finished_at"),
        F.timestamp_diff("SECOND", F.col("started_at"), F.col("finished_at")).cast("bigint")
        .alias("duration_seconds"),
        F.when(failed, "failed").otherwise("success").alias("status"),
        F.floor("_rows").cast("bigint").alias("rows_loaded"),
        F.when(failed, F.col("_class")).alias("error_class"),
        F.when(failed, F.col("_class").isin(list(RETRYABLE_CLASSES))).alias("retryable"))


def data_freshness(runs: DataFrame, as_of, stale_days: int = 7) -> DataFrame:
    """Per source: latest successful load, days since it, and whether it is stale."""
    ok = F.col("status") == "success"
    agg = runs.groupBy("source").agg(
        F.max(F.when(ok, F.col("finished_at"))).alias("last_success_at"),
        F.max("finished_at").alias("last_run_at"), F.count(F.lit(1)).alias("run_count"))
    ref = F.lit(as_of).cast(agg.schema["last_run_at"].dataType.simpleString())
    days = F.timestamp_diff("DAY", F.col("last_success_at"), ref).cast("bigint")
    out = agg.select("source", "last_success_at", "last_run_at", "run_count", days.alias("days_stale"))
    out = out.withColumn("is_stale", F.coalesce(F.col("days_stale") > stale_days, F.lit(True)))
    return out.orderBy(F.col("days_stale").desc_nulls_first(), F.col("source"))


def failure_streaks(runs: DataFrame, n: int = 5) -> DataFrame:
    """Sources whose latest ``n`` runs all failed (the circuit breaker is open)."""
    w = Window.partitionBy("source").orderBy(F.col("started_at").desc(), F.col("run_id").desc())
    latest = runs.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    recent = latest.groupBy("source").agg(F.count_if(F.col("status") == "failed").alias("recent_failures"))
    counts = runs.groupBy("source").agg(F.count(F.lit(1)).alias("run_count"))
    j = counts.join(recent, "source", "left")
    rf = F.coalesce("recent_failures", F.lit(0)).cast("bigint")
    return j.select("source", "run_count", rf.alias("recent_failures"),
                    ((F.col("run_count") >= n) & (rf == n)).alias("breaker_open"))


def recent_failed_runs(runs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most recent failed runs, newest first."""
    from caremart.plans.common import numbered_page
    failed = runs.where(F.col("status") == "failed")
    out = numbered_page(failed, [F.col("started_at").desc(), F.col("run_id").desc()], 0, k, "rank")
    return out.select(F.col("rank").cast("int").alias("rank"), "run_id", "source", "started_at", "error_class")


# ------------------------------------------------------------ metric baselines
CHECK_COLUMNS = ("rule_name", "ts", "check_id", "passed", "metric")


def _stats(df: DataFrame, prefix: str = "baseline_") -> list:
    m = F.col("metric")
    return [F.avg(m).alias(f"{prefix}mean"), F.stddev_samp(m).alias(f"{prefix}stddev"),
            F.min(m).alias(f"{prefix}min"), F.max(m).alias(f"{prefix}max"),
            F.count(m).alias("sample_count")]


def metric_baselines(checks: DataFrame, lookback_runs: int | None = None, min_samples: int = 3) -> DataFrame:
    """Per rule: mean, sample stddev, min, max and count of metrics of passed checks.

    With ``lookback_runs`` only each rule's latest that many passed checks count.
    """
    passed = checks.where(F.col("passed") & F.col("metric").isNotNull())
    if lookback_runs is not None:
        w = Window.partitionBy("rule_name").orderBy(F.col("ts").desc(), F.col("check_id").desc())
        passed = passed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= lookback_runs)
    agg = passed.groupBy("rule_name").agg(*_stats(passed))
    return agg.where(F.col("sample_count") >= min_samples).select(
        "rule_name", "baseline_mean", "baseline_stddev", "baseline_min", "baseline_max", "sample_count")


def baseline_drift(checks: DataFrame, z: float = 2.0, min_samples: int = 3) -> DataFrame:
    """Flag rules whose latest metric is more than ``z`` sample deviations from the baseline
    of the rule's other passed checks. Rules with fewer than ``min_samples`` are skipped.
    """
    current = checks.groupBy("rule_name").agg(
        F.max_by(F.struct("metric", "ts", "check_id"), F.struct("ts", "check_id")).alias("c"))
    current = current.select("rule_name", F.col("c.metric").alias("metric_value"),
                             F.col("c.ts").alias("_cts"), F.col("c.check_id").alias("_cid"))
    others = (checks.join(F.broadcast(current), "rule_name")
                    .where(F.col("passed") & ~((F.col("ts") == F.col("_cts")) & (F.col("check_id") == F.col("_cid")))))
    base = others.groupBy("rule_name").agg(
        F.avg("metric").alias("baseline_mean"), F.stddev_samp("metric").alias("baseline_stddev"),
        F.count("metric").alias("_n"))
    j = current.join(base.where(F.col("_n") >= min_samples), "rule_name", "inner")
    sd, mean, x = F.col("baseline_stddev"), F.col("baseline_mean"), F.col("metric_value")
    zscore = F.when(sd != 0, F.abs(x - mean) / sd)
    failed = F.coalesce(zscore > z, F.lit(False)) | ((sd == 0) & (x != mean))
    return j.select(F.concat(F.col("rule_name"), F.lit("_baseline")).alias("rule_name"), "metric_value",
                    "baseline_mean", "baseline_stddev", zscore.alias("z_score"), (~failed).alias("passed"),
                    F.lit("WARN").alias("severity"))


# --------------------------------------------------------------- source catalog
def upsert_sources(existing: DataFrame | None, definitions: DataFrame, key: str = "short_name") -> DataFrame:
    """Insert new definitions and update existing ones, keyed by ``key``."""
    if existing is None:
        return definitions
    new_cols = [c for c in definitions.columns if c != key]
    d = definitions.select(key, *[F.col(c).alias(f"_new_{c}") for c in new_cols])
    j = existing.join(d, key, "full_outer")
    return j.select(key, *[F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in existing.columns
                           else F.col(f"_new_{c}").alias(c) for c in new_cols])


def source_catalog(definitions: DataFrame, runs: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Source definitions by tier and name, with each source's last successful load and rows."""
    defs = upsert_sources(existing, definitions)
    ok = runs.where(F.col("status") == "success")
    last = ok.groupBy("source").agg(
        F.max_by(F.struct(F.col("finished_at").alias("last_loaded_at"),
                          F.col("rows_loaded").alias("last_row_count")), "finished_at").alias("l"),
        F.count(F.lit(1)).alias("successful_runs"))
    j = defs.join(last.withColumnRenamed("source", "run_source"),
                  defs["source_key"] == F.col("run_source"), "left")
    return (j.select(*defs.columns, F.col("l.last_loaded_at").alias("last_loaded_at"),
                     F.col("l.last_row_count").alias("last_row_count"),
                     F.coalesce("successful_runs", F.lit(0)).alias("successful_runs"))
             .orderBy("tier", "name", "short_name"))


# ---------------------------------------------------------------- change detection
def changed_files(manifest: DataFrame, recorded: DataFrame) -> DataFrame:
    """Landed files that need (re)processing.

    ``manifest``: source, period, path, sha256, etag, last_modified of landed files.
    ``recorded``: source, period, sha256, etag, last_modified of the last successful load.
    A file is new when no record exists for its source and period (a NULL period matches
    a NULL period); it is unchanged when an equal non-empty ETag or Last-Modified is
    recorded, or the hash is equal; otherwise it changed.
    """
    r = recorded.select(*[F.col(c).alias(f"_r_{c}") for c in recorded.columns])
    cond = (manifest["source"] == r["_r_source"]) & manifest["period"].eqNullSafe(r["_r_period"])
    j = manifest.join(r, cond, "left")
    same_etag = (F.coalesce(F.col("etag"), F.lit("")) != "") & (F.col("etag") == F.col("_r_etag"))
    same_mod = ((F.coalesce(F.col("last_modified"), F.lit("")) != "")
                & (F.col("last_modified") == F.col("_r_last_modified")))
    same_hash = F.col("sha256") == F.col("_r_sha256")
    unchanged = F.coalesce(same_etag, F.lit(False)) | F.coalesce(same_mod, F.lit(False)) | \
        F.coalesce(same_hash, F.lit(False))
    reason = (F.when(F.col("_r_source").isNull(), "new")
               .when(~unchanged, "changed"))
    return (j.withColumn("reason", reason).where(F.col("reason").isNotNull())
             .select(*manifest.columns, F.col("_r_sha256").alias("previous_sha256"), "reason"))


# ------------------------------------------------------------------ audit reports
def failed_checks_by_rule(validations: DataFrame) -> DataFrame:
    """Stored validation results: failed checks per rule and severity, most frequent first."""
    return (validations.where(~F.col("passed")).groupBy("source", "rule_name", "severity")
            .agg(F.count(F.lit(1)).alias("failures"), F.max("checked_at").alias("last_failed_at"))
            .orderBy(F.col("failures").desc(), "source", "rule_name"))


def audit_rows(source: str, rows: DataFrame, checks: list[tuple[str, str, Column]]) -> DataFrame:
    """Rows failing each check of one source: one result per (rule, severity, condition of failure).

    ``quarantined_rows`` credits every failing row to the first check that it fails. All checks are
    counted in one pass; without rows, every check passes.
    """
    failed = [(rule, severity, F.coalesce(mask, F.lit(True))) for rule, severity, mask in checks]
    results, earlier = [], F.lit(False)
    for rule, severity, mask in failed:
        results.append(F.struct(F.lit(rule).alias("rule_name"), F.lit(severity).alias("severity"), F.count_if(mask).alias("failing_rows"),
                                F.count_if(mask & ~earlier).alias("quarantined_rows")))
        earlier = earlier | mask
    counted = rows.agg(F.count("*").alias("rows_checked"), F.array(*results).alias("results"))
    return counted.select(F.lit(source).alias("source"), "rows_checked", F.inline("results")).select(
        "source", "rule_name", "severity", "rows_checked", "failing_rows", "quarantined_rows",
        (F.col("failing_rows") == 0).alias("passed"))


def quarantine_volume(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows per source and rule."""
    return (quarantine.groupBy("source", "rule_name").agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.col("rows").desc(), "source", "rule_name"))


def quarantined_field(quarantine: DataFrame, field: str) -> DataFrame:
    """One field pulled out of each quarantined raw row (kept as JSON)."""
    return quarantine.select("run_id", "source", "rule_name",
                             F.get_json_object("row_json", f"$.{field}").alias(field))
