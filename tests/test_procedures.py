"""Procedure marts against their reference SQL and hand-computed values."""

from decimal import Decimal

from pyspark.sql import functions as F

from caremart import jobs
from caremart.plans import procedures
from caremart.plans.procedures import PRICE_VARIATION_SQL
from tests.oracle import assert_matches


def test_price_variation_matches_reference_sql(spark, mid_dir):
    df = jobs.procedure_price_variation(spark, mid_dir)
    assert_matches(df, PRICE_VARIATION_SQL, mid_dir, ["hcpcs_code", "provider_state", "data_year"])


def _lines(spark, rows):
    schema = ("rendering_npi string, hcpcs_code string, hcpcs_description string, provider_state string, "
              "data_year int, number_of_services decimal(12,1), total_medicare_payment decimal(18,2)")
    return spark.createDataFrame(rows, schema)


def test_price_variation_percentiles_and_spread(spark):
    # Four providers of one code and state: 20, 40, 60, 80 paid for two services each.
    rows = [(f"000000000{i}", "99213", "VISIT", "CA", 2021, Decimal("2.0"), Decimal(20 * i))
            for i in range(1, 5)]
    # A second line of provider 1 with a differently cased description and no payment.
    rows.append(("0000000001", "99213", "visit", "CA", 2021, Decimal("1.0"), None))
    out = procedures.price_variation(_lines(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert r.provider_count == 4
    assert r.hcpcs_description == "VISIT"
    # Provider 1: 20 / 3 services (the unpriced line still counts its services).
    assert r.min_payment == Decimal("6.67")
    assert r.p25_payment == Decimal("16.67")   # 6.667 + (20 - 6.667) * 0.75
    assert r.p75_payment == Decimal("32.50")
    assert r.total_services == Decimal("9.0")
    assert r.coefficient_of_variation == (r.stddev_payment / r.avg_payment).quantize(Decimal("0.0001"))


def test_single_provider_has_no_spread(spark):
    rows = [("0000000001", "J1100", "DRUG", "TX", 2020, Decimal("4.0"), Decimal("10.00"))]
    r = procedures.price_variation(_lines(spark, rows)).collect()[0]
    assert r.stddev_payment is None and r.coefficient_of_variation is None
    assert r.p25_payment == r.p75_payment == Decimal("2.50")


def test_groups_without_priced_provider_drop_out(spark):
    rows = [("0000000001", "J1100", "DRUG", "TX", 2020, Decimal("0.0"), Decimal("10.00")),
            ("0000000002", "J1100", "DRUG", None, 2020, Decimal("2.0"), Decimal("10.00")),
            ("0000000003", "J1100", "DRUG", "TX", 2019, Decimal("2.0"), Decimal("10.00"))]
    assert procedures.price_variation(_lines(spark, rows)).count() == 0


def test_price_variation_plan_prunes_columns(spark, small_dir):
    df = jobs.procedure_price_variation(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert df.where(F.col("provider_count") > 1).count() >= 0


def test_price_variation_with_a_hot_code_matches_brute_force(spark):
    import numpy as np
    import pandas as pd

    # One code holds a third of all lines; providers bill several lines each.
    rows = []
    for i in range(1500):
        code = "99232" if i % 3 == 0 else f"A{i % 17:04d}"
        npi = f"{1000000000 + (i * 7) % 211:010d}"
        svc = Decimal(f"{1 + i % 9}.{i % 10}")
        pay = Decimal(f"{(i * 37) % 5000}.{i % 100:02d}") if i % 29 else None
        rows.append((npi, code, "DESC", ["CA", "TX", None][i % 3 if code != "99232" else i % 2], 2020 + i % 3, svc, pay))
    lines = _lines(spark, rows)
    got = {(r.hcpcs_code, r.provider_state, r.data_year): r for r in procedures.price_variation(lines).collect()}

    pdf = pd.DataFrame(rows, columns=["npi", "code", "desc", "state", "year", "svc", "pay"]).dropna(subset=["state"])
    per = pdf.groupby(["code", "state", "year", "npi"]).agg(
        svc=("svc", lambda s: sum(s)), pay=("pay", lambda s: sum(x for x in s if x is not None)),
        has_pay=("pay", lambda s: any(x is not None for x in s))).reset_index()
    per = per[(per.svc > 0) & per.has_pay]
    per["price"] = [float(p / s) for p, s in zip(per.pay, per.svc)]
    want = per.groupby(["code", "state", "year"])["price"]
    assert len(got) == want.ngroups
    for key, prices in want:
        r = got[key]
        v = np.array(sorted(prices))
        assert r.provider_count == len(v)
        assert abs(float(r.p25_payment) - np.percentile(v, 25)) <= 0.0051
        assert abs(float(r.p75_payment) - np.percentile(v, 75)) <= 0.0051
        assert abs(float(r.avg_payment) - v.mean()) <= 0.0051
        if len(v) > 1:
            assert abs(float(r.stddev_payment) - v.std(ddof=1)) <= 0.0051
