"""Table-level helpers, SQL views over published marts, audit reports and charges."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from caremart.functions import frames
from caremart.operators import audit
from caremart.plans import hospitals
from caremart.sources import facilities, sinks


def test_cast_types_and_flags(spark):
    df = spark.createDataFrame([("3", "2.5", "y", "2020-01-05", " x "), ("3.5", "bad", "N", "1/5/2020", None),
                                ("", None, "maybe", "20200105", "z")], "a string, b string, c string, d string, e string")
    out = frames.cast_types(df, {"a": "int", "b": "float", "c": "bool", "d": "date", "e": "str"}).collect()
    assert [r.a for r in out] == [3, None, None] and [r.b for r in out] == [2.5, None, None]
    assert [r.c for r in out] == [True, False, None] and {str(r.d) for r in out} == {"2020-01-05"}
    assert [r.e for r in out] == ["x", None, "z"]
    flags = frames.standardize_flags(df, ["c"]).collect()
    assert [r.c for r in flags] == [True, False, None]
    two = frames.standardize_flags(df, ["c"], truthy=("Y", "TRUE", "1")).collect()
    assert [r.c for r in two] == [True, False, False]
    up = frames.clean_strings(df, ["e"]).collect()
    assert [r.e for r in up] == ["X", None, "Z"]


def test_totals_and_stamp(spark):
    df = spark.createDataFrame([("125.50", "150"), (None, "2"), ("0.125", "1")], "avg string, n string")
    out = frames.totals_from_averages(df, "avg", "n", "total").collect()
    assert [r.total for r in out] == [Decimal("18825.00"), None, Decimal("0.12")]
    stamped = frames.stamp_load(df, "partb", dt.datetime(2026, 4, 2), data_year=2024).first()
    assert stamped._source == "partb" and stamped.data_year == 2024
    assert frames.stamp_load(df.withColumn("data_year", F.lit(2020)), "x", dt.datetime(2026, 1, 1), 2024) \
        .first().data_year == 2020


def test_year_maps_and_unsafe_names(spark):
    df = spark.createDataFrame([("1", "CA", "California")],
                               "Rndrng_NPI string, Rndrng_Prvdr_St string, Rndrng_Prvdr_State_Abrvtn string")
    maps = {"default": {"Rndrng_NPI": "npi", "Rndrng_Prvdr_St": "provider_state",
                        "Rndrng_Prvdr_State_Abrvtn": "provider_state"},
            2019: {"Rndrng_NPI": "npi"}}
    out = frames.conform_headers_by_year(df, maps, 2022, keep=["npi", "provider_state", "missing"]).first()
    assert (out.npi, out.provider_state, out.missing) == ("1", "California", None)   # the later alias wins
    assert set(frames.conform_headers_by_year(df, maps, 2019).columns) == {"npi", "Rndrng_Prvdr_St", "Rndrng_Prvdr_State_Abrvtn"}
    with pytest.raises(ValueError):
        frames.check_name("data_year; drop")


def test_views_over_published_marts(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "marts")
    sinks.publish_version(spark.createDataFrame([("CA", 2)], "state string, n int"), f"{folder}/by_state")
    assert sinks.register_views(spark, folder, ["by_state", "absent"]) == ["by_state"]
    out = sinks.query(spark, "SELECT n FROM by_state WHERE state = :s", {"s": "CA"}).first()
    assert out.n == 2
    path = os.path.join(scratch_dir, "p")
    spark.range(3).write.parquet(path)
    assert sinks.scan_parquet(spark, path, "SELECT count(*) AS c FROM t").first().c == 3


def test_audit_reports(spark):
    val = spark.createDataFrame([("partb", "key_unique", "BLOCK", False, dt.datetime(2024, 1, 1)),
                                 ("partb", "key_unique", "BLOCK", False, dt.datetime(2024, 1, 2)),
                                 ("partb", "row_count_range", "WARN", True, dt.datetime(2024, 1, 2))],
                                "source string, rule_name string, severity string, passed boolean, checked_at timestamp")
    out = audit.failed_checks_by_rule(val).collect()
    assert len(out) == 1 and out[0].failures == 2
    q = spark.createDataFrame([(1, "partb", "r", '{"rendering_npi":"123","x":null}')],
                              "run_id long, source string, rule_name string, row_json string")
    assert audit.quarantine_volume(q).first().rows == 1
    assert audit.quarantined_field(q, "rendering_npi").first().rendering_npi == "123"


def test_charges_round_only_by_type(spark):
    raw = spark.createDataFrame([("1", "001 - X", None, "3", "$0.125", "$0.125", "$0.125", "CA", 2022, "N")],
                                "ccn string, drg_description string, drg_code string, total_discharges string, "
                                "avg_covered_charges string, avg_total_payments string, avg_medicare_payments string, "
                                "provider_state string, data_year int, facility_name string")
    stays = facilities.load_stays(raw).stays.first()
    charges = facilities.load_charges(raw).stays.first()
    assert stays.total_payments == Decimal("0.38") and charges.total_payments == Decimal("0.38")
    assert stays.drg_code == "001" and charges.ccn == "000001"
    parts = facilities.staffing_total_from_parts(
        spark.createDataFrame([("1.5", None, "2")], "rn_hours string, lpn_hours string, cna_hours string")).first()
    assert Decimal(parts.total_hours) == Decimal("3.50")


def test_financial_profile_follows_the_latest_reports(spark):

    reports = spark.createDataFrame(
        [(1, "a", 2020, 100.0, -5.0, Decimal("-0.0500")), (2, "a", 2022, 150.0, 3.0, Decimal("0.0200")), (3, "a", 2022, 120.0, 6.0, Decimal("0.0500")),
         (4, "b", 2021, None, None, None)],
        "rpt_rec_num long, ccn string, data_year int, total_operating_revenue double, net_income double, operating_margin decimal(10,4)")
    reports = reports.selectExpr("*", "0.5 as occupancy_rate", "'F' as facility_name", "'TX' as state")
    info = spark.createDataFrame([("a", 4, True)], "ccn string, overall_rating int, emergency_services boolean")
    out = {r.ccn: r for r in hospitals.financial_profile(reports, info).collect()}
    a, b = out["a"], out["b"]
    assert (a.latest_year, a.years_reported, a.operating_revenue, a.revenue_growth, a.margin_change, a.years_in_loss, a.stars) == (
        2022, 2, 120.0, 0.2, Decimal("0.1000"), 1, 4)
    assert (b.latest_year, b.revenue_growth, b.margin_change, b.years_in_loss, b.stars) == (2021, None, None, 0, None)
