"""Referential integrity, raw-header contracts, trend lookups and the snapshot archive."""

import datetime as dt
import os

from pyspark.sql import functions as F

from caremart.models import Models
from caremart.operators import quality as Q
from caremart.plans import serving
from caremart.sources import sinks


def _facts(spark):
    return spark.createDataFrame([("a",), ("a",), ("b",), ("z",), (None,)], "k string")


def test_referential_integrity_marks_orphans_only_when_failing(spark):
    parent = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    res, marked = Q.referential_integrity(_facts(spark), "k", parent, "k", min_match_rate=0.9)
    r = res.first()
    assert r.rule_name == "k_referential_integrity" and r.metric_value == "0.7500" and not r.passed
    assert r.rows_affected == 1
    assert sorted(x.k for x in marked.where("_orphan").collect()) == ["z"]
    res2, marked2 = Q.referential_integrity(_facts(spark), "k", parent, "k", min_match_rate=0.5)
    assert res2.first().passed and marked2.where("_orphan").count() == 0
    assert marked2.count() == 5


def test_contract_on_raw_headers(spark):
    df = spark.createDataFrame([("1", "x", 3)], "NPI string, Extra string, Count int")
    c = Q.Contract("partb", required=("NPI", "HCPCS"), optional=("Count",), min_rows=2)
    out = {r.rule_name: r for r in Q.validate_contract(df, c).collect()}
    assert not out["contract_required_columns"].passed and out["contract_required_columns"].metric_value == "['HCPCS']"
    assert out["contract_unexpected_columns"].metric_value == "['Extra']"
    assert out["contract_column_types"].metric_value == "['Count']"
    assert not out["row_count_range"].passed


def test_trend_lookups(spark, mid_dir):
    m = Models(spark, mid_dir)
    some = m.state_spending_variation.select("state_fips").first().state_fips
    years = [r.data_year for r in serving.state_trend(m.state_spending_variation, some).collect()]
    assert years == sorted(years) and years
    assert serving.national_kpi_years(m.national_kpis, 2021).count() == 1
    newest = [r.data_year for r in serving.national_kpi_years(m.national_kpis).collect()]
    assert newest == sorted(newest, reverse=True)
    ranked = serving.opioid_states_ranked(m.opioid_by_state, 2022).collect()
    shares = [r.opioid_claim_pct for r in ranked]
    assert shares == sorted(shares, key=lambda v: (v is None, -(v or 0)))
    assert serving.procedure_years(m.procedure_trends, " 99232 ").count() >= 1


def test_archive_snapshot(spark, scratch_dir):
    df = spark.createDataFrame([("1", dt.date(2024, 1, 8), True), ("2", dt.date(2024, 1, 8), False)],
                               "npi string, snapshot_date date, is_active boolean")
    counts = sinks.archive_snapshot(df, os.path.join(scratch_dir, "registry"))
    assert counts == {"all": 2, "active": 1, "archive": 2}
    back = spark.read.parquet(os.path.join(scratch_dir, "registry", "active"))
    assert back.count() == 1 and "snapshot_date" in back.columns
    assert back.where(F.col("npi") == "1").count() == 1
