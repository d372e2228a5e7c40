"""Run folding, freshness, failure streaks, baselines and drift on hand-made run logs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from caremart.operators import audit

T0 = dt.datetime(2024, 1, 1)


def _events(spark, rows):
    return spark.createDataFrame(rows, "run_id long, ts timestamp, source string, tiebreak long, "
                                       "is_error boolean, rows double, error_class string")


def test_fold_runs(spark):
    ev = _events(spark, [
        (1, T0, "a", 5, False, 10.5, None), (1, T0 + dt.timedelta(seconds=90.7), "b", 1, False, 5.0, None),
        (2, T0, "a", 1, False, None, None), (2, T0 + dt.timedelta(seconds=3), "a", 1, True, None, "http_4xx"),
        (2, T0 + dt.timedelta(seconds=2), "a", 1, True, None, "timeout"),
        (3, T0, "z", 9, False, None, None), (3, T0, "y", 2, False, None, None),
    ])
    out = {r.run_id: r for r in audit.fold_runs(ev).collect()}
    assert out[1].status == "success" and out[1].rows_loaded == 15 and out[1].duration_seconds == 90
    assert out[1].error_class is None and out[1].retryable is None
    assert out[2].status == "failed" and out[2].error_class == "timeout" and out[2].retryable
    assert out[2].rows_loaded is None
    assert out[3].source == "y"          # equal times: smaller tiebreak wins


def _runs(spark, rows):
    return spark.createDataFrame(rows, "run_id long, source string, started_at timestamp, finished_at timestamp, "
                                       "status string, rows_loaded long, error_class string")


def test_freshness_and_streaks(spark):
    rows = [(i, "a", T0 + dt.timedelta(days=i), T0 + dt.timedelta(days=i, hours=1), "failed", None, "connect")
            for i in range(1, 6)]
    rows += [(10, "b", T0, T0 + dt.timedelta(days=20), "success", 5, None),
             (11, "b", T0 + dt.timedelta(days=21), T0 + dt.timedelta(days=22), "failed", None, "load"),
             (12, "c", T0, T0, "failed", None, "unknown")]
    runs = _runs(spark, rows)
    fresh = audit.data_freshness(runs, dt.datetime(2024, 2, 1), stale_days=7).collect()
    assert [r.source for r in fresh][:2] in (["a", "c"], ["c", "a"])          # never succeeded: NULL first
    b = [r for r in fresh if r.source == "b"][0]
    assert b.days_stale == 11 and b.is_stale and b.run_count == 2          # Jan 21 to Feb 1
    streak = {r.source: r for r in audit.failure_streaks(runs, n=5).collect()}
    assert streak["a"].breaker_open and streak["a"].recent_failures == 5
    assert not streak["b"].breaker_open and not streak["c"].breaker_open
    recent = audit.recent_failed_runs(runs, k=3).collect()
    assert [r.rank for r in recent] == [1, 2, 3] and recent[0].run_id == 11


def _check_history(spark, metrics, passed=None):
    passed = passed or [True] * len(metrics)
    rows = [("r", T0 + dt.timedelta(days=i), i, p, m) for i, (m, p) in enumerate(zip(metrics, passed))]
    return spark.createDataFrame(rows, "rule_name string, ts timestamp, check_id long, passed boolean, metric double")


def test_baselines_need_three_samples(spark):
    assert audit.metric_baselines(_check_history(spark, [1.0, 2.0])).count() == 0
    b = audit.metric_baselines(_check_history(spark, [9.4e6, 9.5e6, 9.6e6, 1.0], [True, True, True, False])).first()
    assert b.sample_count == 3 and b.baseline_mean == pytest.approx(9.5e6) and b.baseline_min == 9.4e6
    lb = audit.metric_baselines(_check_history(spark, [1.0, 2.0, 3.0, 4.0, 5.0]), lookback_runs=3).first()
    assert lb.baseline_min == 3.0 and lb.sample_count == 3


def test_drift(spark):
    within = audit.baseline_drift(_check_history(spark, [9.3e6, 9.5e6, 9.7e6, 9.6e6])).first()
    assert within.passed and within.rule_name == "r_baseline" and within.severity == "WARN"
    out = audit.baseline_drift(_check_history(spark, [9.3e6, 9.5e6, 9.7e6, 5e6])).first()
    assert not out.passed and out.z_score > 2
    flat = audit.baseline_drift(_check_history(spark, [1.0, 1.0, 1.0, 1.1])).first()
    assert flat.z_score is None and not flat.passed
    assert audit.baseline_drift(_check_history(spark, [1.0, 1.0, 1.0])).count() == 0


def test_changed_files(spark):
    manifest = spark.createDataFrame(
        [("a", "2024", "p1", "h1", "e1", None), ("b", None, "p2", "h2", None, None), ("c", "2024", "p3", "h3", "", None),
         ("d", "2024", "p4", "h4", None, "Mon")],
        "source string, period string, path string, sha256 string, etag string, last_modified string")
    recorded = spark.createDataFrame(
        [("a", "2024", "old", "e1", None), ("b", None, "h2", None, None), ("c", "2024", "old", "", None),
         ("d", "2024", "old", None, "Mon")],
        "source string, period string, sha256 string, etag string, last_modified string")
    out = {r.source: r.reason for r in audit.changed_files(manifest, recorded).collect()}
    assert out == {"c": "changed"}
    fresh = audit.changed_files(manifest, recorded.where(F.col("source") != "a")).collect()
    assert {r.source: r.reason for r in fresh} == {"a": "new", "c": "changed"}


def test_source_catalog_lists_all_sources(spark):
    from caremart.sources import catalog
    runs = _runs(spark, [(1, "src_19", T0, T0, "success", 42, None)])
    out = audit.source_catalog(catalog.definitions(spark), runs).collect()
    assert len(out) == 48
    partb = [r for r in out if r.short_name == "partb"][0]
    assert partb.last_row_count == 42 and partb.successful_runs == 1
    assert [(r.tier, r.name) for r in out] == sorted((r.tier, r.name) for r in out)
    assert catalog.lagged_year(dt.date(2026, 4, 2), 24) == 2024
    assert catalog.lagged_year(dt.date(2026, 4, 2), 6) == 2025
    assert catalog.lagged_year(dt.date(2026, 4, 2), 0) == 2026
