"""Refreshing a warehouse: failures stay apart, and nothing is written twice."""

import datetime as dt
import os

import pytest

from caremart.plans import warehouse
from caremart.session import COMPILED_BYTES, METHOD_LIMIT
from caremart.sources import sinks

AS_OF = dt.date(2025, 1, 6)


def files_of(folder):
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns for at, _, names in os.walk(folder) for name in names}


@pytest.fixture(scope="module")
def broken_dir(spark, small_dir, tmp_path_factory):
    """The small tables without prescriptions, and with fee rows that lack their key column."""
    folder = tmp_path_factory.mktemp("broken")
    for name in os.listdir(small_dir):
        if name not in ("partd_prescriptions.parquet", "procedure_fees.parquet"):
            os.symlink(os.path.join(small_dir, name), folder / name)
    spark.read.parquet(f"{small_dir}/procedure_fees.parquet").drop("hcpcs_code").write.parquet(str(folder / "procedure_fees.parquet"))
    return str(folder)


def test_failures_stop_only_what_needs_them(spark, broken_dir, tmp_path):
    target = str(tmp_path / "warehouse")
    first = warehouse.refresh(spark, broken_dir, target, AS_OF).collect()
    failed = {r.table_name for r in first if r.status == "failed"}
    assert failed == {"load_partd_prescriptions", "load_procedure_fees", "provider_profile", "procedure_trends",
                      "state_health_summary", "national_kpis", "opioid_by_state", "opioid_prescriber_ranks"}
    assert all((r.rows_written is None) == (r.table_name in failed) for r in first) and len(first) == 26
    # Failed loads are tried and recorded again; everything else stays as it is.
    stored = {f: t for f, t in files_of(target).items() if "/_audit/" not in f}
    again = warehouse.refresh(spark, broken_dir, target, AS_OF).collect()
    assert again == first and {f: t for f, t in files_of(target).items() if "/_audit/" not in f} == stored
    events = spark.read.parquet(f"{target}/_audit/run_events")
    assert events.where("source = 'rvu' and error_class = 'validation'").count() == 2
    fresh = sinks.read_latest(spark, f"{target}/_audit/freshness")
    assert {"partb", "nppes", "geovar", "msdrg"} <= {r.source for r in fresh.collect()}
    assert spark.read.parquet(f"{target}/_audit/quarantine").where("reason is null or rule_name is null").count() == 0


def test_a_second_refresh_writes_nothing(spark, small_dir, tmp_path):
    target = str(tmp_path / "warehouse")
    first = warehouse.refresh(spark, small_dir, target, AS_OF).collect()
    stored = files_of(target)
    assert warehouse.refresh(spark, small_dir, target, AS_OF).collect() == first and files_of(target) == stored
    assert {r.status for r in first} == {"ok"}


def test_a_refresh_runs_in_methods_that_the_jvm_compiles(spark, small_dir, tmp_path, monkeypatch):
    def limit(refresh, name):
        return int(refresh.spark.conf.get(METHOD_LIMIT))

    monkeypatch.setattr(warehouse.Refresh, "load", limit)
    monkeypatch.setattr(warehouse.Refresh, "build", limit)
    report = warehouse.refresh(spark, small_dir, str(tmp_path), AS_OF).collect()
    assert {r.rows_written for r in report} == {COMPILED_BYTES}
    assert spark.conf.get(METHOD_LIMIT, None) is None
