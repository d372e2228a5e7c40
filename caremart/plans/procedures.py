"""Procedure marts: utilization, price variation, specialty mix and trends.

All inputs are conformed service lines (``sources.partb``). Each mart aggregates at the
smallest useful grain before any further shuffle: provider-level sums come first, and
only those (one row per provider and group, not per line) reach the percentile window,
the specialty join or the trend window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caremart.functions.numbers import (MONEY, SUM_MONEY, SUM_SERVICES, double_to_decimal, pct, rounded_quotient,
                                        ratio)
from caremart.plans.common import YEAR_MAX, YEAR_MIN, in_years, mode_lowest

PRICE_GROUP = ["hcpcs_code", "provider_state", "data_year"]
# Exact type of a provider's unit price; leaves room for interpolation without rounding.
PRICE_TYPE = "decimal(30,11)"


def _ranked_prices(prices: DataFrame, group: list[str]) -> DataFrame:
    """Distinct prices of each group with the ranks they hold: ``_from`` up to, not including, ``_upto``.

    Ranks count providers from 0 by price. Prices are counted per cent and ordered only within
    their cent, so a group with very many providers is spread over many tasks.
    """
    cent = F.floor(F.col("price") * 100).alias("_cent")
    counts = prices.groupBy(*group, cent, "price").agg(F.count(F.lit(1)).alias("_held"))
    cents = counts.groupBy(*group, "_cent").agg(F.sum("_held").alias("_held"))
    lower = Window.partitionBy(*group).orderBy("_cent").rowsBetween(Window.unboundedPreceding, -1)
    shifts = cents.select(*group, "_cent", F.coalesce(F.sum("_held").over(lower), F.lit(0)).alias("_shift"))
    inside = Window.partitionBy(*group, "_cent").orderBy("price").rowsBetween(Window.unboundedPreceding, 0)
    upto = F.col("_shift") + F.sum("_held").over(inside)
    return (counts.join(shifts, [*group, "_cent"])
            .select(*group, "price", (upto - F.col("_held")).alias("_from"), upto.alias("_upto")))


def _quantile(q_num: int, q_den: int):
    """Continuous percentile (linear interpolation) at q_num/q_den from ranked prices.

    With n providers ranked from 0, position h = (n-1) * q; the value is
    v[floor(h)] + (v[ceil(h)] - v[floor(h)]) * frac(h), all in exact decimals.
    """
    h_num = (F.col("provider_count") - 1) * q_num

    def at(rank):
        return F.max(F.when((F.col("_from") <= rank) & (rank < F.col("_upto")), F.col("price")))
    lo, hi = at(F.floor(h_num / q_den)), at(F.ceil(h_num / q_den))
    return lo + (hi - lo) * F.first((h_num % q_den / F.lit(q_den)).cast("decimal(5,4)"))


def provider_prices(lines: DataFrame, group: list[str]) -> DataFrame:
    """Per provider and group: unrounded total payment / total services, when services > 0."""
    return (lines.groupBy(*group, "rendering_npi")
                 .agg(F.sum("total_medicare_payment").alias("_pay"),
                      F.sum("number_of_services").alias("_svc"))
                 .where((F.col("_svc") > 0) & F.col("_pay").isNotNull())
                 .select(*group, "rendering_npi",
                         (F.col("_pay") / F.col("_svc")).cast(PRICE_TYPE).alias("price")))


def price_variation(lines: DataFrame, year_min: int = YEAR_MIN, year_max: int = YEAR_MAX) -> DataFrame:
    """How much the payment per service of one procedure varies between providers.

    One row per procedure, state and year: provider count, mean, min, max, sample
    standard deviation, 25th and 75th continuous percentiles of provider unit prices
    (each rounded to cents), coefficient of variation, and totals and the modal
    description over all lines of the group. Groups without a priced provider and lines
    without a state are left out.
    """
    base = in_years(lines, year_min, year_max).where(F.col("provider_state").isNotNull())
    g = PRICE_GROUP

    totals = base.groupBy(*g).agg(
        F.sum("number_of_services").cast(SUM_SERVICES).alias("total_services"),
        F.sum("total_medicare_payment").cast(SUM_MONEY).alias("total_medicare_payment"),
        mode_lowest("hcpcs_description").alias("hcpcs_description"))

    prices = provider_prices(base, g)
    stats = prices.groupBy(*g).agg(
        F.count(F.lit(1)).alias("provider_count"),
        (F.sum("price") / F.count(F.lit(1))).alias("_mean"),
        F.min("price").alias("_min"), F.max("price").alias("_max"),
        F.stddev_samp(F.col("price").cast("double")).alias("_sd"))
    quartiles = (_ranked_prices(prices, g).join(stats.select(*g, "provider_count"), g)
                 .groupBy(*g).agg(_quantile(1, 4).alias("_p25"), _quantile(3, 4).alias("_p75")))
    stats = stats.join(quartiles, g)
    stats = stats.select(
        *g, "provider_count",
        F.round("_mean", 2).cast(MONEY).alias("avg_payment"),
        F.round("_min", 2).cast(MONEY).alias("min_payment"),
        F.round("_max", 2).cast(MONEY).alias("max_payment"),
        double_to_decimal(F.col("_sd"), 2, MONEY).alias("stddev_payment"),
        F.round("_p25", 2).cast(MONEY).alias("p25_payment"),
        F.round("_p75", 2).cast(MONEY).alias("p75_payment"))
    stats = stats.withColumn("coefficient_of_variation",
                             ratio(F.col("stddev_payment"), F.col("avg_payment"), 4, "decimal(10,4)"))
    return (stats.join(totals, g, "inner")
                 .select("hcpcs_code", "hcpcs_description", "provider_state", "data_year",
                         "provider_count", "total_services", "total_medicare_payment",
                         "avg_payment", "min_payment", "max_payment", "stddev_payment",
                         "p25_payment", "p75_payment", "coefficient_of_variation"))


def utilization(lines: DataFrame, year_min: int = YEAR_MIN, year_max: int = YEAR_MAX) -> DataFrame:
    """Per procedure and year: modal description, volumes, providers, unit payments, site mix."""
    base = in_years(lines, year_min, year_max)
    svc = F.col("number_of_services")
    agg = base.groupBy("hcpcs_code", "data_year").agg(
        mode_lowest("hcpcs_description").alias("hcpcs_description"),
        F.countDistinct("rendering_npi").alias("provider_count"),
        F.sum(svc).cast(SUM_SERVICES).alias("total_services"),
        F.sum("number_of_beneficiaries").alias("total_beneficiaries"),
        F.sum("total_submitted_charge").cast(SUM_MONEY).alias("total_submitted_charges"),
        F.sum("total_medicare_payment").cast(SUM_MONEY).alias("total_medicare_payments"),
        F.coalesce(F.sum(F.when(F.col("place_of_service") == "O", svc)), F.lit(0)).alias("_office"),
        F.coalesce(F.sum(F.when(F.col("place_of_service") == "F", svc)), F.lit(0)).alias("_facility"))
    return agg.select(
        "hcpcs_code", "data_year", "hcpcs_description", "provider_count", "total_services",
        "total_beneficiaries", "total_submitted_charges", "total_medicare_payments",
        ratio("total_medicare_payments", "total_services", 2, MONEY).alias("avg_payment_per_service"),
        ratio("total_submitted_charges", "total_services", 2, MONEY).alias("avg_charge_per_service"),
        ratio("total_medicare_payments", "total_beneficiaries", 2, MONEY).alias("payment_per_beneficiary"),
        pct("_office", "total_services", 1, "decimal(6,1)").alias("pct_office"),
        pct("_facility", "total_services", 1, "decimal(6,1)").alias("pct_facility"))


def by_specialty(lines: DataFrame, active_providers: DataFrame, year_min: int = YEAR_MIN,
                 year_max: int = YEAR_MAX) -> DataFrame:
    """Procedure volume and payments per specialty of active registry providers.

    Lines are first summed per procedure, year and provider, so the join to the provider
    table moves one row per provider and procedure instead of one per line.
    """
    per_provider = (in_years(lines, year_min, year_max)
                    .groupBy("hcpcs_code", "data_year", "rendering_npi")
                    .agg(F.sum("number_of_services").alias("svc"),
                         F.sum("number_of_beneficiaries").alias("bene"),
                         F.sum("total_medicare_payment").alias("pay")))
    specialties = (active_providers.where(F.col("specialty_classification").isNotNull())
                   .select(F.col("npi").alias("rendering_npi"), "specialty_classification"))
    joined = per_provider.join(specialties, "rendering_npi", "inner")
    agg = joined.groupBy("hcpcs_code", "specialty_classification", "data_year").agg(
        F.count(F.lit(1)).alias("provider_count"),
        F.sum("svc").cast(SUM_SERVICES).alias("total_services"),
        F.sum("bene").alias("total_beneficiaries"),
        F.sum("pay").cast(SUM_MONEY).alias("total_medicare_payments"))
    return agg.withColumn("avg_payment_per_service",
                          ratio("total_medicare_payments", "total_services", 2, MONEY))


def specialty_mix(by_spec: DataFrame) -> DataFrame:
    """Each specialty's share of a procedure's services and payments, ranked by services."""
    w = Window.partitionBy("hcpcs_code", "data_year")
    ranked = w.orderBy(F.col("total_services").desc_nulls_last(), F.col("specialty_classification").asc())
    return by_spec.select(
        "hcpcs_code", "specialty_classification", "data_year", "provider_count", "total_services",
        "total_medicare_payments",
        pct(F.col("total_services"), F.sum("total_services").over(w), 2, "decimal(6,2)")
        .alias("services_share_pct"),
        pct(F.col("total_medicare_payments"), F.sum("total_medicare_payments").over(w), 2, "decimal(6,2)")
        .alias("payment_share_pct"),
        F.row_number().over(ranked).alias("specialty_rank"))


def fee_rvus(fees: DataFrame) -> DataFrame:
    """One RVU row per procedure code: its fee row with an empty modifier (latest fee year)."""
    blank = fees.where(F.col("modifier") == "")
    return (blank.groupBy("hcpcs_code")
                 .agg(F.max_by(F.struct("work_rvu", "total_facility_rvu"), F.col("fee_year")).alias("r"))
                 .select("hcpcs_code", "r.work_rvu", "r.total_facility_rvu"))


def trends(util: DataFrame, fees: DataFrame) -> DataFrame:
    """Utilization with relative-value volume and change against exactly the prior year."""
    rvus = fee_rvus(fees)
    w = Window.partitionBy("hcpcs_code").orderBy("data_year")
    prev_year = F.lag("data_year").over(w)

    def yoy(c):
        prev = F.lag(c).over(w)
        ok = (prev_year == F.col("data_year") - 1) & (prev != 0)
        return F.when(ok, rounded_quotient(F.col(c) - prev, prev, 2, times=100)).cast("decimal(12,2)")

    j = util.join(rvus, "hcpcs_code", "left")
    return j.select(
        "hcpcs_code", "data_year", "hcpcs_description", "provider_count", "total_services",
        "total_medicare_payments", "pct_office", "work_rvu", "total_facility_rvu",
        F.round(F.col("total_services") * F.col("total_facility_rvu"), 2).cast(SUM_MONEY)
        .alias("total_rvu_volume"),
        yoy("total_services").alias("yoy_services_change_pct"),
        yoy("total_medicare_payments").alias("yoy_payment_change_pct"))


def price_quantiles_approx(lines: DataFrame, year_min: int = YEAR_MIN, year_max: int = YEAR_MAX,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of provider unit prices per procedure and year, states pooled.

    Uses Spark's mergeable quantile sketch (``percentile_approx``): each executor builds
    a partial sketch per group, so no group is ever gathered in one place. With
    ``accuracy`` = 10,000 the rank error is at most n / 10,000, well inside 1% of n.
    """
    base = in_years(lines, year_min, year_max)
    prices = provider_prices(base, ["hcpcs_code", "data_year"])
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    agg = prices.groupBy("hcpcs_code", "data_year").agg(
        F.count(F.lit(1)).alias("provider_count"),
        F.percentile_approx(F.col("price").cast("double"), qs, accuracy).alias("vals"))
    return agg.select(
        "hcpcs_code", "data_year",
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("vals").alias("v")))
        .alias("i", "qv"), "provider_count"
    ).select("hcpcs_code", "data_year", F.col("qv.q").cast("double").alias("q"),
             F.col("qv.v").cast("double").alias("payment_at_q"), "provider_count")


def _price_variation_sql() -> str:
    from caremart.sources.partb import PARTB_LINES_SQL
    return f"""
WITH lines AS ({PARTB_LINES_SQL}),
base AS (SELECT * FROM lines WHERE data_year BETWEEN 2020 AND 2022 AND provider_state IS NOT NULL),
prov AS (
  SELECT hcpcs_code, provider_state, data_year, rendering_npi,
         CAST(sum(total_medicare_payment) AS DOUBLE) / CAST(sum(number_of_services) AS DOUBLE) AS price
  FROM base GROUP BY ALL
  HAVING sum(number_of_services) > 0 AND sum(total_medicare_payment) IS NOT NULL),
stats AS (
  SELECT hcpcs_code, provider_state, data_year, count(*) AS provider_count,
         CAST(round(CAST(avg(price) AS DECIMAL(38,8)), 2) AS DECIMAL(18,2)) AS avg_payment,
         CAST(round(CAST(min(price) AS DECIMAL(38,8)), 2) AS DECIMAL(18,2)) AS min_payment,
         CAST(round(CAST(max(price) AS DECIMAL(38,8)), 2) AS DECIMAL(18,2)) AS max_payment,
         CAST(round(CAST(stddev_samp(price) AS DECIMAL(38,8)), 2) AS DECIMAL(18,2)) AS stddev_payment,
         CAST(round(CAST(quantile_cont(price, 0.25) AS DECIMAL(38,8)), 2) AS DECIMAL(18,2)) AS p25_payment,
         CAST(round(CAST(quantile_cont(price, 0.75) AS DECIMAL(38,8)), 2) AS DECIMAL(18,2)) AS p75_payment
  FROM prov GROUP BY ALL),
descs AS (
  SELECT hcpcs_code, provider_state, data_year, hcpcs_description,
         row_number() OVER (PARTITION BY hcpcs_code, provider_state, data_year
                            ORDER BY count(*) DESC, hcpcs_description) AS rn
  FROM base WHERE hcpcs_description IS NOT NULL
  GROUP BY hcpcs_code, provider_state, data_year, hcpcs_description),
totals AS (
  SELECT hcpcs_code, provider_state, data_year,
         CAST(sum(number_of_services) AS DECIMAL(22,1)) AS total_services,
         CAST(sum(total_medicare_payment) AS DECIMAL(28,2)) AS total_medicare_payment
  FROM base GROUP BY ALL)
SELECT s.hcpcs_code, d.hcpcs_description, s.provider_state, s.data_year, s.provider_count,
       t.total_services, t.total_medicare_payment, s.avg_payment, s.min_payment, s.max_payment,
       s.stddev_payment, s.p25_payment, s.p75_payment,
       CAST(CASE WHEN s.avg_payment > 0 THEN round(CAST(s.stddev_payment AS DOUBLE) / CAST(s.avg_payment AS DOUBLE), 4) END
            AS DECIMAL(10,4)) AS coefficient_of_variation
FROM stats s JOIN totals t USING (hcpcs_code, provider_state, data_year)
LEFT JOIN descs d ON d.hcpcs_code = s.hcpcs_code AND d.provider_state = s.provider_state
                 AND d.data_year = s.data_year AND d.rn = 1
"""


# Reference SQL (DuckDB, over the raw table ``partb_services``) of ``price_variation``.
PRICE_VARIATION_SQL = _price_variation_sql()


def _utilization_sql() -> str:
    from caremart.functions import sql_text as S
    from caremart.sources.partb import PARTB_LINES_SQL
    return f"""
WITH lines AS ({PARTB_LINES_SQL}),
base AS (SELECT * FROM lines WHERE data_year BETWEEN 2020 AND 2022),
{S.mode_cte('d', 'base', ['hcpcs_code', 'data_year'], 'hcpcs_description')},
a AS (
  SELECT hcpcs_code, data_year, count(DISTINCT rendering_npi) AS provider_count,
         CAST(sum(number_of_services) AS DECIMAL(22,1)) AS total_services,
         CAST(sum(number_of_beneficiaries) AS BIGINT) AS total_beneficiaries,
         CAST(sum(total_submitted_charge) AS DECIMAL(28,2)) AS total_submitted_charges,
         CAST(sum(total_medicare_payment) AS DECIMAL(28,2)) AS total_medicare_payments,
         coalesce(sum(number_of_services) FILTER (WHERE place_of_service = 'O'), 0) AS office,
         coalesce(sum(number_of_services) FILTER (WHERE place_of_service = 'F'), 0) AS facility
  FROM base GROUP BY hcpcs_code, data_year)
SELECT a.hcpcs_code, a.data_year, d.v AS hcpcs_description, provider_count, total_services, total_beneficiaries,
       total_submitted_charges, total_medicare_payments,
       {S.round_div('total_medicare_payments', 'total_services', 2, 'DECIMAL(18,2)')} AS avg_payment_per_service,
       {S.round_div('total_submitted_charges', 'total_services', 2, 'DECIMAL(18,2)')} AS avg_charge_per_service,
       {S.round_div('total_medicare_payments', 'total_beneficiaries', 2, 'DECIMAL(18,2)')} AS payment_per_beneficiary,
       {S.round_div('office', 'total_services', 1, 'DECIMAL(6,1)', '100.0')} AS pct_office,
       {S.round_div('facility', 'total_services', 1, 'DECIMAL(6,1)', '100.0')} AS pct_facility
FROM a LEFT JOIN d ON d.hcpcs_code = a.hcpcs_code AND d.data_year = a.data_year
"""


def _trends_sql() -> str:
    from caremart.sources.code_sets import FEES_SQL
    return f"""
WITH u AS ({UTILIZATION_SQL}),
fees AS ({FEES_SQL}),
rvu AS (SELECT hcpcs_code, arg_max(work_rvu, fee_year) AS work_rvu, arg_max(total_facility_rvu, fee_year) AS tfr
        FROM fees WHERE modifier = '' GROUP BY hcpcs_code),
t AS (SELECT u.*, rvu.work_rvu, rvu.tfr,
             lag(data_year) OVER w AS py, lag(total_services) OVER w AS ps, lag(total_medicare_payments) OVER w AS pp
      FROM u LEFT JOIN rvu USING (hcpcs_code) WINDOW w AS (PARTITION BY hcpcs_code ORDER BY data_year))
SELECT hcpcs_code, data_year, hcpcs_description, provider_count, total_services, total_medicare_payments, pct_office,
       work_rvu, tfr AS total_facility_rvu,
       CAST(round(total_services * tfr, 2) AS DECIMAL(28,2)) AS total_rvu_volume,
       CAST(CASE WHEN py = data_year - 1 AND ps <> 0 THEN round(100.0 * CAST(total_services - ps AS DOUBLE) / CAST(ps AS DOUBLE), 2) END
            AS DECIMAL(12,2)) AS yoy_services_change_pct,
       CAST(CASE WHEN py = data_year - 1 AND pp <> 0 THEN round(100.0 * CAST(total_medicare_payments - pp AS DOUBLE) / CAST(pp AS DOUBLE), 2) END
            AS DECIMAL(12,2)) AS yoy_payment_change_pct
FROM t
"""


# Reference SQL (DuckDB, over the raw tables) of ``utilization`` and ``trends``.
UTILIZATION_SQL = _utilization_sql()
TRENDS_SQL = _trends_sql()


def _by_specialty_sql() -> str:
    from caremart.plans.providers import ACTIVE_SQL
    from caremart.sources.partb import PARTB_LINES_SQL
    return f"""
WITH l AS (SELECT * FROM ({PARTB_LINES_SQL}) WHERE data_year BETWEEN 2020 AND 2022),
a AS (SELECT npi, specialty_classification FROM ({ACTIVE_SQL}) WHERE specialty_classification IS NOT NULL),
g AS (SELECT l.hcpcs_code, a.specialty_classification, l.data_year, count(DISTINCT l.rendering_npi) AS provider_count,
             CAST(sum(number_of_services) AS DECIMAL(22,1)) AS total_services,
             CAST(sum(number_of_beneficiaries) AS BIGINT) AS total_beneficiaries,
             CAST(sum(total_medicare_payment) AS DECIMAL(28,2)) AS total_medicare_payments
      FROM l JOIN a ON a.npi = l.rendering_npi GROUP BY 1, 2, 3)
SELECT *, CAST(CASE WHEN total_services > 0 THEN round(CAST(total_medicare_payments AS DOUBLE) / CAST(total_services AS DOUBLE), 2) END
               AS DECIMAL(18,2)) AS avg_payment_per_service
FROM g
"""


def _specialty_mix_sql() -> str:
    return f"""
WITH s AS ({BY_SPECIALTY_SQL}),
w AS (SELECT *, sum(total_services) OVER p AS ts, sum(total_medicare_payments) OVER p AS tp,
             row_number() OVER (PARTITION BY hcpcs_code, data_year ORDER BY total_services DESC NULLS LAST,
                                specialty_classification) AS r
      FROM s WINDOW p AS (PARTITION BY hcpcs_code, data_year))
SELECT hcpcs_code, specialty_classification, data_year, provider_count, total_services, total_medicare_payments,
       CAST(CASE WHEN ts > 0 THEN round(100.0 * CAST(total_services AS DOUBLE) / CAST(ts AS DOUBLE), 2) END AS DECIMAL(6,2))
         AS services_share_pct,
       CAST(CASE WHEN tp > 0 THEN round(100.0 * CAST(total_medicare_payments AS DOUBLE) / CAST(tp AS DOUBLE), 2) END AS DECIMAL(6,2))
         AS payment_share_pct,
       CAST(r AS INTEGER) AS specialty_rank
FROM w
"""


# Reference SQL (DuckDB, over the raw tables) of ``by_specialty`` and ``specialty_mix``.
BY_SPECIALTY_SQL = _by_specialty_sql()
SPECIALTY_MIX_SQL = _specialty_mix_sql()
