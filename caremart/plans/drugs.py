"""What prescriptions cost: per drug and year, and generic against brand drugs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caremart.functions import sql_text as S
from caremart.functions.numbers import MONEY, SUM_MONEY, double_to_decimal, ratio, rounded_quotient
from caremart.plans.common import mode_lowest
from caremart.sources.partd import PARTD_LINES_SQL


def spending_trends(lines: DataFrame) -> DataFrame:
    """Spending, prescribers and unit costs per drug and year, with the change from the year before.

    Prescribers are counted after lines are reduced to one row per drug, year and prescriber, so a
    common drug is spread over many tasks.
    """
    key = ["drug_name", "data_year"]
    named = lines.withColumns({"drug_name": F.upper("drug_name"), "generic_name": F.upper("generic_name")})
    sums = ("total_claim_count", "total_day_supply", "total_drug_cost")
    each = named.groupBy(*key, "prescriber_npi").agg(*[F.sum(c).alias(c) for c in sums])
    drugs = each.groupBy(*key).agg(
        F.count("prescriber_npi").alias("prescriber_count"), F.sum("total_claim_count").alias("total_claims"),
        F.sum("total_day_supply").alias("total_day_supply"), F.sum("total_drug_cost").cast(SUM_MONEY).alias("total_drug_cost"))
    names = named.groupBy(*key).agg(mode_lowest("generic_name").alias("generic_name"))
    before = drugs.select("drug_name", (F.col("data_year") + 1).alias("data_year"), F.col("total_drug_cost").alias("old_cost"),
                          F.col("total_day_supply").alias("old_days"))
    j = drugs.join(names, key).join(before, key, "left")
    cost, days = F.col("total_drug_cost").cast("double"), F.when(F.col("total_day_supply") > 0, F.col("total_day_supply"))
    old_day = F.col("old_cost").cast("double") / F.when(F.col("old_days") > 0, F.col("old_days"))
    old = F.when(F.col("old_cost") > 0, F.col("old_cost"))
    # One row per drug, and drugs are a code list.
    by_cost = Window.partitionBy("data_year").orderBy(F.col("total_drug_cost").desc_nulls_last())
    return j.select(
        *key, "generic_name", "prescriber_count", "total_claims", "total_day_supply", "total_drug_cost",
        ratio("total_drug_cost", "total_claims", 2, MONEY).alias("cost_per_claim"),
        ratio("total_drug_cost", "total_day_supply", 2, MONEY).alias("cost_per_day"),
        rounded_quotient(F.col("total_drug_cost") - old, old, 2, times=100).cast(MONEY).alias("cost_change_pct"),
        double_to_decimal(F.when(old_day > 0, 100 * (cost / days - old_day) / old_day), 2, MONEY).alias("cost_per_day_change_pct"),
        F.when(F.col("total_drug_cost").isNotNull(), F.rank().over(by_cost)).alias("cost_rank"))


def generic_use(lines: DataFrame) -> DataFrame:
    """Generic share of claims and cost, and unit costs, for the nation, specialties and states per year."""
    claims, cost = F.col("total_claim_count"), F.col("total_drug_cost")
    known = lines.where(claims.isNotNull() & cost.isNotNull())
    parts = known.groupBy(F.upper("specialty_description").alias("specialty"), F.upper("prescriber_state").alias("state"), "data_year").agg(
        F.sum(claims).alias("claims"), F.sum(cost).alias("cost"),
        *[F.sum(F.when(F.col(f"is_{kind}"), c)).alias(f"{kind}_{name}")
          for kind in ("generic", "brand") for name, c in (("claims", claims), ("cost", cost))])
    sums = [c for c in parts.columns if c not in ("specialty", "state", "data_year")]
    levels = parts.select("data_year", *sums, F.inline(F.array(*[
        F.struct(F.lit(level).alias("level"), name.cast("string").alias("name"))
        for level, name in (("nation", F.lit(None)), ("specialty", F.col("specialty")), ("state", F.col("state")))])))
    rows = levels.groupBy("level", "name", "data_year").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums])
    share = F.when(F.col("claims") > 0, 100 * F.col("generic_claims").cast("double") / F.col("claims"))
    by_year = Window.partitionBy("level", "name").orderBy("data_year").rangeBetween(-1, -1)
    return rows.withColumn("share", share).withColumn("old_share", F.max("share").over(by_year)).select(
        "level", "name", "data_year", F.col("claims").alias("total_claims"), F.col("cost").cast(SUM_MONEY).alias("total_drug_cost"),
        ratio(100 * F.col("generic_claims"), "claims", 2, MONEY).alias("generic_claim_pct"),
        ratio(100 * F.col("generic_cost"), "cost", 2, MONEY).alias("generic_cost_pct"),
        ratio("generic_cost", "generic_claims", 2, MONEY).alias("generic_cost_per_claim"),
        ratio("brand_cost", "brand_claims", 2, MONEY).alias("brand_cost_per_claim"),
        double_to_decimal(F.col("share") - F.col("old_share"), 2, MONEY).alias("generic_claim_change"))


# Reference SQL (DuckDB, over the raw tables) of this module's results.
SPENDING_TRENDS_SQL = f"""
WITH l AS (SELECT * REPLACE (upper(drug_name) AS drug_name, upper(generic_name) AS generic_name) FROM ({PARTD_LINES_SQL})),
{S.mode_cte("m", "l", ["drug_name", "data_year"], "generic_name")},
d AS (SELECT drug_name, data_year, count(DISTINCT prescriber_npi) AS prescribers, sum(total_claim_count) AS claims,
             sum(total_day_supply) AS days, sum(total_drug_cost) AS cost,
             CASE WHEN sum(total_day_supply) > 0 THEN CAST(sum(total_drug_cost) AS DOUBLE) / sum(total_day_supply) END AS per_day
      FROM l GROUP BY ALL)
SELECT d.drug_name, d.data_year, m.v AS generic_name, d.prescribers AS prescriber_count, CAST(d.claims AS BIGINT) AS total_claims,
       CAST(d.days AS BIGINT) AS total_day_supply, CAST(d.cost AS DECIMAL(28,2)) AS total_drug_cost,
       {S.round_div('d.cost', 'd.claims', 2, 'DECIMAL(18,2)')} AS cost_per_claim,
       {S.round_div('d.cost', 'd.days', 2, 'DECIMAL(18,2)')} AS cost_per_day,
       {S.round_div('(d.cost - o.cost)', 'o.cost', 2, 'DECIMAL(18,2)', '100')} AS cost_change_pct,
       {S.round_div('(d.per_day - o.per_day)', 'o.per_day', 2, 'DECIMAL(18,2)', '100')} AS cost_per_day_change_pct,
       CAST(CASE WHEN d.cost IS NOT NULL THEN rank() OVER (PARTITION BY d.data_year ORDER BY d.cost DESC NULLS LAST) END AS INTEGER)
         AS cost_rank
FROM d LEFT JOIN m USING (drug_name, data_year) LEFT JOIN d o ON o.drug_name = d.drug_name AND o.data_year = d.data_year - 1
"""

GENERIC_USE_SQL = f"""
WITH l AS (SELECT * FROM ({PARTD_LINES_SQL}) WHERE total_claim_count IS NOT NULL AND total_drug_cost IS NOT NULL),
v AS (SELECT 'nation' AS level, NULL AS name, * FROM l UNION ALL SELECT 'specialty', upper(specialty_description), * FROM l
      UNION ALL SELECT 'state', upper(prescriber_state), * FROM l),
g AS (SELECT level, name, data_year, sum(total_claim_count) AS n, sum(total_drug_cost) AS cost,
             coalesce(sum(total_claim_count) FILTER (WHERE is_generic), 0) AS gn, coalesce(sum(total_drug_cost) FILTER (WHERE is_generic), 0) AS gc,
             sum(total_claim_count) FILTER (WHERE is_brand) AS bn, sum(total_drug_cost) FILTER (WHERE is_brand) AS bc,
             CASE WHEN n > 0 THEN 100.0 * CAST(gn AS DOUBLE) / CAST(n AS DOUBLE) END AS share FROM v GROUP BY ALL)
SELECT g.level, g.name, g.data_year, CAST(g.n AS BIGINT) AS total_claims, CAST(g.cost AS DECIMAL(28,2)) AS total_drug_cost,
       {S.round_div('g.gn', 'g.n', 2, 'DECIMAL(18,2)', '100')} AS generic_claim_pct,
       {S.round_div('g.gc', 'g.cost', 2, 'DECIMAL(18,2)', '100')} AS generic_cost_pct,
       {S.round_div('g.gc', 'g.gn', 2, 'DECIMAL(18,2)')} AS generic_cost_per_claim,
       {S.round_div('g.bc', 'g.bn', 2, 'DECIMAL(18,2)')} AS brand_cost_per_claim,
       CAST(round(g.share - o.share, 2) AS DECIMAL(18,2)) AS generic_claim_change
FROM g LEFT JOIN g o ON o.level = g.level AND o.name IS NOT DISTINCT FROM g.name AND o.data_year = g.data_year - 1
"""
