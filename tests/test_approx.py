"""Approximate queries against exact brute-force answers."""

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from caremart import jobs
from caremart.models import Models
from caremart.plans import procedures


def test_deciles_within_one_percent_of_rank(spark, mid_dir):
    m = Models(spark, mid_dir)
    approx = jobs.procedure_price_quantiles_approx(spark, mid_dir)
    prices = procedures.provider_prices(m.partb_lines.where(F.col("data_year").between(2020, 2022)),
                                        ["hcpcs_code", "data_year"]).withColumn("price", F.col("price").cast("double"))
    w = Window.partitionBy("hcpcs_code", "data_year").orderBy("price")
    ranked = prices.select("hcpcs_code", "data_year", "price", F.rank().over(w).alias("lo"),
                           F.count(F.lit(1)).over(w).alias("hi"),
                           F.count(F.lit(1)).over(Window.partitionBy("hcpcs_code", "data_year")).alias("n"))
    j = approx.join(ranked, ["hcpcs_code", "data_year"]).where(F.abs(F.col("price") - F.col("payment_at_q")) < 1e-6)
    # For each decile, some position of the returned value (ties span lo..hi) lies within
    # max(1, 1% of n) of ceil(q * n).
    ok = j.select("hcpcs_code", "data_year", "q", "n",
                  ((F.greatest(F.col("lo") - F.ceil(F.col("q") * F.col("n")),
                               F.ceil(F.col("q") * F.col("n")) - F.col("hi"), F.lit(0)))
                   <= F.greatest(F.lit(1), F.col("n") * 0.01)).alias("ok"))
    per = ok.groupBy("hcpcs_code", "data_year", "q").agg(F.max(F.col("ok").cast("int")).alias("ok"))
    assert per.count() == approx.count()
    assert per.where(F.col("ok") == 0).count() == 0
    counts = prices.groupBy("hcpcs_code", "data_year").count()
    assert approx.join(counts, ["hcpcs_code", "data_year"]).where(F.col("provider_count") != F.col("count")).count() == 0
    assert {r.q for r in approx.select("q").distinct().collect()} == {round(0.1 * i, 1) for i in range(1, 10)}


def test_distinct_prescribers_within_five_percent(spark, mid_dir):
    approx = jobs.distinct_prescribers_approx(spark, mid_dir)
    lines = Models(spark, mid_dir).partd_lines.where(F.col("generic_name").isNotNull())
    exact = lines.groupBy(F.upper("generic_name").alias("generic_name"), "data_year").agg(
        F.countDistinct("prescriber_npi").alias("exact"), F.countDistinct("prescriber_state").alias("states"),
        F.sum("total_claim_count").alias("claims"))
    j = approx.join(exact, ["generic_name", "data_year"], "full_outer").collect()
    assert all(r.prescriber_count is not None and r.exact is not None for r in j)
    assert all(abs(r.prescriber_count - r.exact) <= max(1.0, 0.05 * r.exact) for r in j)
    assert all(r.state_count == r.states and r.total_claims == r.claims for r in j)
    assert not any(math.isnan(r.prescriber_count) for r in j)
