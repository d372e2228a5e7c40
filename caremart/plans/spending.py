"""How spending differs: between providers, between states and between counties."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caremart.functions import sql_text as S
from caremart.functions.numbers import MONEY, SUM_MONEY, double_to_decimal, ratio, rounded_quotient
from caremart.sources.geography import GEO_SQL
from caremart.sources.partb import PARTB_LINES_SQL

TOP_PERCENTS = (1, 5, 10, 25)
SHARE = "decimal(10,4)"


def concentration(lines: DataFrame) -> DataFrame:
    """How unevenly each year's payments spread over individual providers.

    A year is never sorted in one task. Providers are counted per distinct payment, payments fall into
    a few thousand bands of like size, and a payment's place is the number of providers in lower
    bands plus those before it in its own band.
    """
    paid = (lines.where(F.col("entity_type") == "I").groupBy("data_year", "rendering_npi")
            .agg(F.coalesce(F.sum("total_medicare_payment"), F.lit(0)).cast(SUM_MONEY).alias("x")))
    size = F.floor(64 * F.log2(1 + F.abs(F.col("x")).cast("double")))
    values = paid.groupBy("data_year", "x").agg(F.count("*").alias("held")).withColumn("band", F.signum("x").cast("int") * size)
    bands = values.groupBy("data_year", "band").agg(F.sum("held").alias("in_band"), F.sum(F.col("held") * F.col("x")).alias("band_sum"))
    year = Window.partitionBy("data_year")
    upto = year.orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = bands.select("data_year", "band", F.coalesce(F.sum("in_band").over(upto), F.lit(0)).alias("lower"),
                         F.sum("in_band").over(year).alias("n"), F.sum("band_sum").over(year).cast(SUM_MONEY).alias("total"))
    within = Window.partitionBy("data_year", "band").orderBy("x").rowsBetween(Window.unboundedPreceding, -1)
    placed = values.join(bands, ["data_year", "band"]).withColumn(
        "below", F.col("lower") + F.coalesce(F.sum("held").over(within), F.lit(0)))
    n, held, below, x = (F.col(c) for c in ("n", "held", "below", "x"))

    def top(percent):
        wanted = F.floor((n * percent + 99) / 100).cast("long")
        taken = F.least(held, F.greatest(wanted - (n - below - held), F.lit(0)))
        return F.sum(taken * x).cast(SUM_MONEY).alias(f"top_{percent}")

    # The two middle places are the same one for an odd number of providers.
    middle = [F.when((below < place) & (place <= below + held), x) for place in (F.floor((n + 1) / 2), F.floor(n / 2) + 1)]
    found = placed.groupBy("data_year").agg(
        F.first("n").alias("n"), F.first("total").alias("total"), *[top(p) for p in TOP_PERCENTS],
        (F.max(middle[0]) + F.max(middle[1])).alias("middle"),
        # Places below + 1 to below + held share one payment, so their weights add up to this.
        F.sum(held * (2 * below + held - n) * x).alias("spread"))
    return found.select(
        "data_year", F.col("n").alias("provider_count"), F.col("total").alias("total_payments"),
        rounded_quotient("middle", F.lit(2), 2).cast(MONEY).alias("median_payment"),
        *[ratio(f"top_{p}", "total", 4, SHARE).alias(f"top_{p}_share") for p in TOP_PERCENTS],
        ratio("spread", F.col("n") * F.col("total"), 4, SHARE).alias("gini"))


def state_decomposition(lines: DataFrame, geo: DataFrame) -> DataFrame:
    """Each state's payment per beneficiary against the nation's, split into price, utilization and mix.

    The three effects add up to the difference before they are rounded.
    """
    people = (geo.where((F.col("bene_geo_lvl") == "State") & F.col("state_fips").isNotNull())
              .groupBy("state_fips", "data_year").agg(F.max("total_beneficiaries_ffs").alias("people")).where("people > 0"))
    codes = (lines.where((F.col("entity_type") == "I") & F.col("total_medicare_payment").isNotNull()
                         & (F.col("number_of_services") > 0))
             .groupBy("state_fips", "data_year", "hcpcs_code")
             .agg(F.sum("total_medicare_payment").alias("paid"), F.sum("number_of_services").alias("services"))
             .join(people, ["state_fips", "data_year"]))
    prices = codes.groupBy("hcpcs_code", "data_year").agg(
        (F.sum("paid").cast("double") / F.sum("services").cast("double")).alias("price"))
    priced = codes.join(prices, (codes["data_year"] == prices["data_year"])
                        & codes["hcpcs_code"].eqNullSafe(prices["hcpcs_code"])).drop(prices["data_year"])
    states = priced.groupBy("state_fips", "data_year", "people").agg(
        F.sum("paid").cast("double").alias("paid"), F.sum("services").cast("double").alias("services"),
        F.sum(F.col("services").cast("double") * F.col("price")).alias("at_national_prices"))
    nation = people.groupBy("data_year").agg(F.sum("people").alias("all_people")).join(
        states.groupBy("data_year").agg(F.sum("paid").alias("all_paid"), F.sum("services").alias("all_services")), "data_year")
    j = states.join(nation, "data_year")
    paid, services, people_, expected = (F.col(c) for c in ("paid", "services", "people", "at_national_prices"))
    overall = F.col("all_paid") / F.col("all_services")
    effects = {
        "payment_per_beneficiary": paid / people_,
        "national_payment_per_beneficiary": F.col("all_paid") / F.col("all_people"),
        "price_effect": (paid - expected) / people_,
        "utilization_effect": (services / people_ - F.col("all_services") / F.col("all_people")) * overall,
        "mix_effect": (expected - services * overall) / people_,
    }
    return j.select("state_fips", "data_year", *[double_to_decimal(e, 2, MONEY).alias(name) for name, e in effects.items()])


def county_variation(geo: DataFrame) -> DataFrame:
    """Every county's spending against its state and the nation, with the spread of the state's counties."""
    cost = F.col("standardized_per_capita_costs")

    def mean_of(level, keys, name):
        rows = geo.where((F.col("bene_geo_lvl") == level) & cost.isNotNull())
        return rows.groupBy(*keys).agg(F.sum(cost).alias(f"{name}_sum"), F.count(cost).alias(f"{name}_n"))

    peers = Window.partitionBy("state_fips", "data_year")
    known = F.col("state_fips").isNotNull()
    counties = geo.where(F.col("bene_geo_lvl") == "County").withColumns({
        "rank": F.when(known & cost.isNotNull(), F.rank().over(peers.orderBy(cost.desc_nulls_last()))),
        "spread": F.when(known & (F.count(cost).over(peers) > 1) & (F.sum(cost).over(peers) > 0),
                         F.stddev_samp(cost).over(peers) / F.avg(cost.cast("double")).over(peers))})
    j = counties.join(mean_of("State", ["state_fips", "data_year"], "state"), ["state_fips", "data_year"], "left").join(
        mean_of("National", ["data_year"], "nation"), "data_year", "left")
    return j.select(
        "county_fips", "state_fips", F.col("bene_geo_desc").alias("county_name"), "data_year", "total_beneficiaries",
        "standardized_per_capita_costs",
        *[ratio(cost * F.col(f"{part}_n"), f"{part}_sum", 4, SHARE).alias(name)
          for part, name in (("state", "state_index"), ("nation", "national_index"))],
        F.col("rank").alias("rank_in_state"), double_to_decimal("spread", 4, SHARE).alias("state_variation"))


_SHARES = ",\n       ".join(f"""CAST(CASE WHEN max(total) > 0 THEN round(CAST(sum(x) FILTER (WHERE n - i < ceil(n * {p} / 100.0)) AS DOUBLE)
            / max(total), 4) END AS DECIMAL(10,4)) AS top_{p}_share""" for p in TOP_PERCENTS)

# Reference SQL (DuckDB, over the raw tables) of this module's results.
CONCENTRATION_SQL = f"""
WITH p AS (SELECT data_year, rendering_npi, coalesce(sum(total_medicare_payment), 0) AS x FROM ({PARTB_LINES_SQL})
           WHERE entity_type = 'I' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY data_year ORDER BY x) AS i, count(*) OVER (PARTITION BY data_year) AS n,
             sum(x) OVER (PARTITION BY data_year) AS total FROM p)
SELECT data_year, count(*) AS provider_count, CAST(sum(x) AS DECIMAL(28,2)) AS total_payments,
       CAST(round(avg(x) FILTER (WHERE i IN ((n + 1) // 2, n // 2 + 1)), 2) AS DECIMAL(18,2)) AS median_payment,
       {_SHARES},
       CAST(CASE WHEN max(total) > 0 THEN round(sum(CAST((2 * i - n - 1) * x AS DOUBLE)) / (max(n) * max(total)), 4) END
            AS DECIMAL(10,4)) AS gini
FROM r GROUP BY data_year
"""

STATE_DECOMPOSITION_SQL = f"""
WITH b AS (SELECT state_fips, data_year, max(total_beneficiaries_ffs) AS people FROM ({GEO_SQL})
           WHERE bene_geo_lvl = 'State' AND state_fips IS NOT NULL GROUP BY ALL HAVING max(total_beneficiaries_ffs) > 0),
l AS (SELECT l.state_fips, l.data_year, hcpcs_code, people, CAST(total_medicare_payment AS DOUBLE) AS paid,
             CAST(number_of_services AS DOUBLE) AS services
      FROM ({PARTB_LINES_SQL}) l JOIN b USING (state_fips, data_year)
      WHERE entity_type = 'I' AND total_medicare_payment IS NOT NULL AND number_of_services > 0),
c AS (SELECT hcpcs_code, data_year, sum(paid) / sum(services) AS price FROM l GROUP BY ALL),
s AS (SELECT l.state_fips, l.data_year, any_value(people) AS people, sum(paid) AS paid, sum(services) AS services,
             sum(services * price) AS expected
      FROM l JOIN c ON l.data_year = c.data_year AND l.hcpcs_code IS NOT DISTINCT FROM c.hcpcs_code GROUP BY ALL),
n AS (SELECT data_year, sum(people) AS all_people FROM b GROUP BY ALL),
t AS (SELECT data_year, sum(paid) AS all_paid, sum(services) AS all_services FROM l GROUP BY ALL)
SELECT state_fips, data_year, CAST(round(paid / people, 2) AS DECIMAL(18,2)) AS payment_per_beneficiary,
       CAST(round(all_paid / all_people, 2) AS DECIMAL(18,2)) AS national_payment_per_beneficiary,
       CAST(round((paid - expected) / people, 2) AS DECIMAL(18,2)) AS price_effect,
       CAST(round((services / people - all_services / all_people) * all_paid / all_services, 2) AS DECIMAL(18,2)) AS utilization_effect,
       CAST(round((expected - services * all_paid / all_services) / people, 2) AS DECIMAL(18,2)) AS mix_effect
FROM s JOIN n USING (data_year) JOIN t USING (data_year)
"""

COUNTY_VARIATION_SQL = f"""
WITH g AS (SELECT *, standardized_per_capita_costs AS cost FROM ({GEO_SQL})),
s AS (SELECT state_fips, data_year, sum(cost) / count(cost) AS mean FROM g WHERE bene_geo_lvl = 'State' GROUP BY ALL),
n AS (SELECT data_year, sum(cost) / count(cost) AS mean FROM g WHERE bene_geo_lvl = 'National' GROUP BY ALL),
p AS (SELECT state_fips, data_year, stddev_samp(cost) AS sd, avg(cost) AS mean FROM g WHERE bene_geo_lvl = 'County' GROUP BY ALL)
SELECT g.county_fips, g.state_fips, g.bene_geo_desc AS county_name, g.data_year, g.total_beneficiaries,
       g.standardized_per_capita_costs, {S.round_div('g.cost', 's.mean', 4, 'DECIMAL(10,4)')} AS state_index,
       {S.round_div('g.cost', 'n.mean', 4, 'DECIMAL(10,4)')} AS national_index,
       CAST(CASE WHEN g.state_fips IS NOT NULL AND g.cost IS NOT NULL THEN rank() OVER (
            PARTITION BY g.state_fips, g.data_year ORDER BY g.cost DESC NULLS LAST) END AS INTEGER) AS rank_in_state,
       {S.round_div('p.sd', 'p.mean', 4, 'DECIMAL(10,4)')} AS state_variation
FROM g LEFT JOIN s USING (state_fips, data_year) LEFT JOIN n ON n.data_year = g.data_year
LEFT JOIN p ON p.state_fips = g.state_fips AND p.data_year = g.data_year
WHERE g.bene_geo_lvl = 'County'
"""
