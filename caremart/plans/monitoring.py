"""Trends to keep an eye on: telehealth use, and yearly alerts on spending and opioids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caremart.functions.numbers import MONEY, double_to_decimal
from caremart.functions.text import clean_upper
from caremart.sources.geography import GEO_SQL
from caremart.sources.partb import PARTB_LINES_SQL
from caremart.sources.partd import PARTD_LINES_SQL

FIRST_YEAR = 2019

# How far a figure may move from one year to the next before it raises an alert.
SPENDING_CHANGE = 0.05
SPREAD_RISE = 0.10
LEAST_OPIOID_DECLINE = 1.0
HIGH_OPIOID_FACTOR = 2.0


def telehealth_adoption(lines: DataFrame, codes: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """Telehealth's share of services per year for the nation, specialties and states, and its change since ``first_year``.

    Lines are first reduced to one row per provider, specialty, state and year.
    """
    listed = codes.select(clean_upper("hcpcs_code").alias("hcpcs_code")).distinct().withColumn("remote", F.lit(True))
    services = F.coalesce("number_of_services", F.lit(0))
    each = lines.where("entity_type = 'I'").join(listed, "hcpcs_code", "left").groupBy(
        F.upper("provider_type").alias("specialty"), F.col("provider_state").alias("state"), "data_year", "rendering_npi").agg(
        F.sum(services).alias("total"), F.sum(F.when(F.col("remote"), services).otherwise(0)).alias("telehealth"), F.max("remote").alias("remote"))
    levels = each.select("data_year", "rendering_npi", "total", "telehealth", "remote", F.inline(F.array(*[
        F.struct(F.lit(level).alias("level"), name.cast("string").alias("name"))
        for level, name in (("nation", F.lit(None)), ("specialty", F.col("specialty")), ("state", F.col("state")))])))
    # A provider may have several specialties or states, so providers are made distinct per level.
    people = levels.groupBy("level", "name", "data_year", "rendering_npi").agg(
        F.sum("total").alias("total"), F.sum("telehealth").alias("telehealth"), F.max("remote").alias("remote"))
    rows = people.groupBy("level", "name", "data_year").agg(
        F.sum("total").cast("decimal(28,1)").alias("total_services"), F.sum("telehealth").cast("decimal(28,1)").alias("telehealth_services"),
        F.count_if(F.col("remote") & F.col("rendering_npi").isNotNull()).alias("telehealth_providers"))
    share = F.when(F.col("total_services") > 0, 100 * F.col("telehealth_services").cast("double") / F.col("total_services").cast("double"))
    first = F.max(F.when(F.col("data_year") == first_year, F.col("share"))).over(Window.partitionBy("level", "name"))
    return rows.withColumn("share", share).withColumn("first", first).select(
        "level", "name", "data_year", "total_services", "telehealth_services", "telehealth_providers",
        double_to_decimal("share", 2, MONEY).alias("telehealth_pct"),
        double_to_decimal(F.col("share") - F.col("first"), 2, MONEY).alias(f"change_since_{first_year}"))


def trend_alerts(geo: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """One row per alert, state (null: the nation) and year whose ``value`` passed its threshold against ``baseline``."""
    cost = F.col("standardized_per_capita_costs")
    spending = geo.where((F.col("bene_geo_lvl") == "State") & (cost > 0)).groupBy(F.upper("bene_geo_desc").alias("state"), "data_year").agg(
        F.avg(cost.cast("double")).alias("value"))
    spread = spending.groupBy("data_year").agg((F.stddev_samp("value") / F.avg("value")).alias("value")).withColumn("state", F.lit(None).cast("string"))
    claims = prescriptions.groupBy(F.upper("prescriber_state").alias("state"), "data_year").agg(
        F.sum("total_claim_count").alias("n"), F.sum(F.when(F.col("is_opioid"), F.col("total_claim_count")).otherwise(0)).alias("opioids"))

    def rate(rows):
        return rows.where("n > 0").select("state", "data_year", (100 * F.col("opioids").cast("double") / F.col("n")).alias("value"))

    states = rate(claims.where("state is not null"))
    nation = rate(claims.groupBy("data_year").agg(F.sum("n").alias("n"), F.sum("opioids").alias("opioids")).withColumn("state", F.lit(None).cast("string")))

    def against(rows, baseline, same_place, passed):
        """Rows next to the baseline of their year and, if ``same_place``, their state."""
        base = baseline.select(F.col("state").alias("place"), F.col("data_year").alias("of_year"), F.col("value").alias("baseline"))
        match = F.col("data_year") == F.col("of_year")
        return rows.join(base, match & F.col("state").eqNullSafe(F.col("place")) if same_place else match).where(passed)

    def last_year(rows):
        return rows.withColumn("data_year", F.col("data_year") + 1)

    value, baseline = F.col("value"), F.col("baseline")
    alerts = {
        "spending_change": (spending, last_year(spending), True, F.abs(value - baseline) > SPENDING_CHANGE * baseline),
        "spending_spread": (spread, last_year(spread), True, value > (1 + SPREAD_RISE) * baseline),
        "opioid_rise": (states, last_year(states), True, value > baseline),
        "opioid_no_decline": (nation, last_year(nation), True, value > baseline - LEAST_OPIOID_DECLINE),
        "opioid_high": (states, nation, False, value > HIGH_OPIOID_FACTOR * baseline),
    }
    return reduce(DataFrame.unionByName, [
        against(*parts).select(F.lit(name).alias("alert"), "state", "data_year", "value", "baseline") for name, parts in alerts.items()])


# Reference SQL (DuckDB, over the raw tables) of this module's results.
TELEHEALTH_SQL = f"""
WITH l AS (SELECT l.*, coalesce(number_of_services, 0) AS s, upper(trim(hcpcs_code)) IN (SELECT upper(trim(hcpcs_code)) FROM telehealth_codes) AS t
           FROM ({PARTB_LINES_SQL}) l WHERE entity_type = 'I'),
v AS (SELECT 'nation' AS level, NULL AS name, * FROM l UNION ALL SELECT 'specialty', upper(provider_type), * FROM l
      UNION ALL SELECT 'state', provider_state, * FROM l),
g AS (SELECT level, name, data_year, sum(s) AS total, coalesce(sum(s) FILTER (WHERE t), 0) AS tele,
             count(DISTINCT rendering_npi) FILTER (WHERE t) AS people,
             CASE WHEN total > 0 THEN 100.0 * CAST(tele AS DOUBLE) / CAST(total AS DOUBLE) END AS share FROM v GROUP BY ALL)
SELECT g.level, g.name, g.data_year, CAST(g.total AS DECIMAL(28,1)) AS total_services, CAST(g.tele AS DECIMAL(28,1)) AS telehealth_services,
       g.people AS telehealth_providers, CAST(round(g.share, 2) AS DECIMAL(18,2)) AS telehealth_pct,
       CAST(round(g.share - o.share, 2) AS DECIMAL(18,2)) AS change_since_{FIRST_YEAR}
FROM g LEFT JOIN g o ON o.level = g.level AND o.name IS NOT DISTINCT FROM g.name AND o.data_year = {FIRST_YEAR}
"""

ALERTS_SQL = f"""
WITH s AS (SELECT upper(bene_geo_desc) AS state, data_year AS y, avg(standardized_per_capita_costs) AS v FROM ({GEO_SQL})
           WHERE bene_geo_lvl = 'State' AND standardized_per_capita_costs > 0 GROUP BY ALL),
d AS (SELECT y, stddev_samp(v) / avg(v) AS v FROM s GROUP BY ALL),
p AS (SELECT upper(prescriber_state) AS state, data_year AS y, total_claim_count AS n, is_opioid FROM ({PARTD_LINES_SQL})),
o AS (SELECT state, y, 100.0 * coalesce(sum(n) FILTER (WHERE is_opioid), 0) / sum(n) AS v FROM p WHERE state IS NOT NULL GROUP BY ALL HAVING sum(n) > 0),
n AS (SELECT y, 100.0 * coalesce(sum(n) FILTER (WHERE is_opioid), 0) / sum(n) AS v FROM p GROUP BY ALL HAVING sum(n) > 0)
SELECT 'spending_change' AS alert, a.state, a.y AS data_year, a.v AS value, b.v AS baseline
  FROM s a JOIN s b ON a.state = b.state AND a.y = b.y + 1 WHERE abs(a.v - b.v) > {SPENDING_CHANGE} * b.v
UNION ALL SELECT 'spending_spread', NULL, a.y, a.v, b.v FROM d a JOIN d b ON a.y = b.y + 1 WHERE a.v > {1 + SPREAD_RISE} * b.v
UNION ALL SELECT 'opioid_rise', a.state, a.y, a.v, b.v FROM o a JOIN o b ON a.state = b.state AND a.y = b.y + 1 WHERE a.v > b.v
UNION ALL SELECT 'opioid_no_decline', NULL, a.y, a.v, b.v FROM n a JOIN n b ON a.y = b.y + 1 WHERE a.v > b.v - {LEAST_OPIOID_DECLINE}
UNION ALL SELECT 'opioid_high', a.state, a.y, a.v, b.v FROM o a JOIN n b ON a.y = b.y WHERE a.v > {HIGH_OPIOID_FACTOR} * b.v
"""
