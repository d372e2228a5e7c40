"""Values at the edge of rounding, thresholds and arrival order. All rows are made up for the tests."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from caremart.functions.numbers import pct, ratio, ratio_even, rounded_quotient
from caremart.operators import quality as Q
from caremart.plans import export, programs, serving
from caremart.sources.drug_concepts import ndc_crosswalk
from caremart.sources.ingest import frame_hash


def test_quotients_are_rounded_once(spark):
    rows = [(Decimal("124999998.00"), 10**9), (Decimal("125.00"), 1000), (Decimal("-125.00"), 1000), (Decimal("135.00"), 1000),
            (Decimal("1.00"), 0), (None, 5)]
    df = spark.createDataFrame(rows, "n decimal(28,2), d bigint")
    got = [tuple(r) for r in df.select(
        ratio("n", "d", 2, "decimal(10,2)"), ratio_even("n", "d", 2, "decimal(10,2)"), pct("n", "d", 0, "decimal(10,2)"),
        F.when(F.col("d") != 0, rounded_quotient("n", "d", 2)).cast("decimal(10,2)")).collect()]
    D = Decimal
    assert got == [(D("0.12"), D("0.12"), D("12.00"), D("0.12")), (D("0.13"), D("0.12"), D("13.00"), D("0.13")),
                   (D("-0.13"), D("-0.12"), D("-13.00"), D("-0.13")), (D("0.14"), D("0.14"), D("14.00"), D("0.14")),
                   (None,) * 4, (None,) * 4]


def test_rates_are_compared_before_rounding(spark):
    df = spark.range(100_000).select(F.when(F.col("id") >= 5004, F.col("id")).alias("k"))
    low, high = (Q.Suite("s", (Q.NullRate(column="k", max_rate=r),)).evaluate(df).first() for r in (0.05, 0.0501))
    assert not low.passed and high.passed and low.metric_value == "0.0500"
    parent = spark.range(5004, 100_000).withColumnRenamed("id", "k")
    result, _ = Q.referential_integrity(spark.range(100_000).withColumnRenamed("id", "k"), "k", parent, "k", 0.95)
    assert not result.first().passed


def test_text_nan_is_not_out_of_range(spark):
    df = spark.createDataFrame([("NaN",), ("3",), ("x",), (None,)], "v string")
    row = Q.Suite("s", (Q.ValueRange(column="v", min_val=1, max_val=5),)).evaluate(df).first()
    assert row.passed and row.rows_affected == 0


def test_compare_takes_only_text(spark):
    with pytest.raises(ValueError):
        serving.provider_compare(spark.range(1), [None])


def test_price_rows_carry_their_services(spark):
    price = spark.createDataFrame([("99213", "IN", 2022, Decimal(5), Decimal(4), Decimal(6), 3, Decimal("70.5"))],
                                  "hcpcs_code string, provider_state string, data_year int, avg_payment decimal(18,2), "
                                  "p25_payment decimal(18,2), p75_payment decimal(18,2), provider_count bigint, total_services decimal(22,1)")
    trend = spark.createDataFrame([("99213", 2022, 3, Decimal(90), None)],
                                  "hcpcs_code string, data_year int, provider_count bigint, total_services decimal(22,1), "
                                  "yoy_services_change_pct decimal(12,2)")
    got = {r.kind: r.total_services for r in serving.procedure_detail(price, trend, "99213").collect()}
    assert got == {"price": Decimal("70.5"), "trend": Decimal(90)}


def test_pairs_of_equal_rows_change_the_hash(spark):
    one = spark.createDataFrame([(1,), (2,), (2,)], "a int")
    other = spark.createDataFrame([(1,), (3,), (3,)], "a int")
    assert frame_hash(one) != frame_hash(other)
    assert frame_hash(one) == frame_hash(one.orderBy(F.desc("a")))


def test_every_agency_and_year_is_ranked(spark):
    def mart(volume, unit):
        rows = [(f"{i:06d}", y, "n", "IN", i % 90, Decimal(1)) for i in range(150) for y in (2020, 2021)]
        return spark.createDataFrame(rows, f"ccn string, data_year int, facility_name string, provider_state string, "
                                           f"{volume} bigint, {unit} decimal(18,2)")
    got = programs.postacute_rankings(mart("total_episodes", "avg_payment_per_episode"),
                                      mart("total_beneficiaries", "avg_payment_per_beneficiary")).collect()
    assert len(got) == 600
    some = sorted((r for r in got if r.kind == "hospice" and r.data_year == 2021), key=lambda r: r.position)
    assert [r.position for r in some] == list(range(1, 151))
    assert some == sorted(some, key=lambda r: (-r.volume, r.ccn))


def test_failed_marts_do_not_stop_the_others(spark, scratch_dir):
    class Some:
        data_dir = "made-up"
        fees = national_kpis = spark.range(3)

        def __init__(self):
            self.spark = spark

        @property
        def provider_profile(self):
            raise OSError("unreadable")

        services_by_year = active_providers = provider_profile

    got = dict(export.export_marts(Some(), scratch_dir, ("provider_profile", "fees", "national_kpis")).collect())
    assert got == {"provider_profile": -1, "fees": -1, "national_kpis": 3}


def test_dashes_tell_the_short_segment_of_a_package_code(spark):
    codes = {"1234-5678-90": "01234567890", "12345-678-90": "12345067890", "12345-6789-0": "12345678900",
             "1234567890": "12345678900", "12345678901": "12345678901"}
    sat = spark.createDataFrame([(c, "NDC", c) for c in codes], "rxcui string, atn string, atv string")
    assert dict(ndc_crosswalk(sat).collect()) == codes
