"""Leads for review: billing after deactivation, costs far above those of peers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.functions.numbers import MONEY, SUM_MONEY, double_to_decimal, parse_number, rounded_quotient
from caremart.functions.text import normalize_npi
from caremart.operators.networks import networks
from caremart.plans.providers import PRESCRIPTIONS_BY_YEAR_SQL, SERVICES_BY_YEAR_SQL
from caremart.sources.partb import PARTB_LINES_SQL
from caremart.sources.partd import PARTD_LINES_SQL
from caremart.sources.registry import REGISTRY_SQL

OUTLIER_THRESHOLD = 2
MIN_SHARE = 0.1


def activity_while_deactivated(providers: DataFrame, services: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Services and prescriptions of years in which the provider's registry number was inactive.

    Lines carry a year and no date, so the years of deactivation and reactivation are never suspect.
    """
    latest = providers.groupBy("npi").agg(F.max_by(F.struct("deactivation_date", "reactivation_date"), "snapshot_date").alias("d"))
    inactive = latest.select("npi", "d.*").where("deactivation_date is not null")

    def yearly(lines, source, npi, amount):
        return lines.groupBy(F.col(npi).alias("npi"), "data_year").agg(
            F.count("*").alias("line_count"), F.sum(amount).cast(SUM_MONEY).alias("amount")).withColumn("source", F.lit(source))

    active = yearly(services, "partb_services", "rendering_npi", "total_medicare_payment").unionByName(
        yearly(prescriptions, "partd_prescriptions", "prescriber_npi", "total_drug_cost"))
    came_back = F.coalesce(F.col("reactivation_date") >= F.col("deactivation_date"), F.lit(False))
    suspect = (F.col("data_year") > F.year("deactivation_date")) & (
        ~came_back | (F.col("data_year") < F.year("reactivation_date")))
    return active.join(inactive, "npi").where(suspect).select(
        "source", "npi", "data_year", "deactivation_date", "reactivation_date", "line_count", "amount")


def outliers(services: DataFrame, prescriptions: DataFrame, threshold: float = OUTLIER_THRESHOLD) -> DataFrame:
    """Every provider's yearly unit cost against all providers of its specialty, and whether it lies far above.

    Peers are reduced to one row per specialty and year before they are compared with, so a large
    specialty is never gathered in one task.
    """
    def rows(df, kind, npi, specialty, value):
        return df.select(F.lit(kind).alias("kind"), F.col(npi).alias("npi"), "data_year", F.col(specialty).alias("specialty"),
                         F.col(value).alias("value")).where("value is not null and specialty is not null")

    each = rows(services, "services", "rendering_npi", "provider_type", "payment_per_beneficiary").unionByName(
        rows(prescriptions, "prescriptions", "prescriber_npi", "specialty", "cost_per_claim"))
    peers = each.groupBy("kind", "specialty", "data_year").agg(
        F.count("*").alias("peer_count"), F.sum("value").alias("total"), (F.max("value") > F.min("value")).alias("differ"),
        F.stddev_samp("value").alias("deviation"))
    mean = F.col("total").cast("double") / F.col("peer_count")
    z = F.when(F.col("differ"), (F.col("value").cast("double") - mean) / F.col("deviation"))
    return each.join(peers, ["kind", "specialty", "data_year"]).select(
        "kind", "npi", "data_year", "specialty", "value", "peer_count",
        rounded_quotient("total", "peer_count", 2).cast(MONEY).alias("peer_mean"),
        double_to_decimal(z, 4, "decimal(18,4)").alias("z_score"), F.coalesce(z > threshold, F.lit(False)).alias("is_outlier"))


def referral_networks(equipment: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Equipment suppliers and referring providers that depend on each other, directly or through others.

    A supplier and a provider are linked if that provider's referrals bring at least ``min_share`` of
    the supplier's payments over all years. ``equipment`` are raw lines; repeated ones count once.
    """
    def number(c):
        return F.greatest(F.coalesce(parse_number(c), F.lit(0)), F.lit(0))

    paid = number("avg_medicare_payment").cast("decimal(24,12)") * number("number_of_services").cast("decimal(13,2)")
    pairs = equipment.distinct().select(normalize_npi("supplier_npi").alias("supplier"), normalize_npi("referring_npi").alias("referrer"),
                                        paid.alias("paid")).where("supplier is not null and referrer is not null")
    pairs = pairs.groupBy("supplier", "referrer").agg(F.sum("paid").alias("paid"))
    totals = pairs.groupBy("supplier").agg(F.sum("paid").alias("total"))
    links = pairs.join(totals, "supplier").where((F.col("paid") > 0) & (F.col("paid") >= F.col("total") * F.lit(Decimal(str(min_share)))))
    members = networks(links.select("supplier", "referrer"))
    return links.join(members, F.col("supplier") == F.col("node")).groupBy(F.col("network").alias("network_id")).agg(
        F.count_distinct("supplier").alias("supplier_count"), F.count_distinct("referrer").alias("referrer_count"),
        F.count("*").alias("link_count"), F.round(F.sum("paid"), 2).cast(SUM_MONEY).alias("total_payment"))


# Reference SQL (DuckDB, over the raw tables) of this module's results.
DEACTIVATED_ACTIVITY_SQL = f"""
WITH d AS (SELECT npi, deactivation_date, reactivation_date FROM ({REGISTRY_SQL})
           QUALIFY row_number() OVER (PARTITION BY npi ORDER BY snapshot_date DESC) = 1),
a AS (SELECT 'partb_services' AS source, rendering_npi AS npi, data_year, total_medicare_payment AS amount FROM ({PARTB_LINES_SQL})
      UNION ALL SELECT 'partd_prescriptions', prescriber_npi, data_year, total_drug_cost FROM ({PARTD_LINES_SQL}))
SELECT source, npi, data_year, deactivation_date, reactivation_date, count(*) AS line_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM a JOIN d USING (npi)
WHERE data_year > year(deactivation_date)
  AND (reactivation_date IS NULL OR reactivation_date < deactivation_date OR data_year < year(reactivation_date))
GROUP BY ALL
"""

OUTLIERS_SQL = f"""
WITH v AS (SELECT 'services' AS kind, rendering_npi AS npi, data_year, provider_type AS specialty,
                  payment_per_beneficiary AS value FROM ({SERVICES_BY_YEAR_SQL})
           UNION ALL SELECT 'prescriptions', prescriber_npi, data_year, specialty, cost_per_claim
           FROM ({PRESCRIPTIONS_BY_YEAR_SQL})),
p AS (SELECT *, count(*) OVER w AS peer_count, avg(value) OVER w AS mean,
             CASE WHEN max(value) OVER w > min(value) OVER w THEN stddev_samp(value) OVER w END AS sd
      FROM v WHERE value IS NOT NULL AND specialty IS NOT NULL WINDOW w AS (PARTITION BY kind, specialty, data_year))
SELECT kind, npi, data_year, specialty, value, peer_count, CAST(round(mean, 2) AS DECIMAL(18,2)) AS peer_mean,
       CAST(round((value - mean) / sd, 4) AS DECIMAL(18,4)) AS z_score,
       coalesce((value - mean) / sd > {OUTLIER_THRESHOLD}, false) AS is_outlier
FROM p
"""
