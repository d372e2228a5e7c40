"""State spending benchmarks, state summaries and national indicators.

State-level inputs are bounded by the number of states and years, so the windows and
joins here work on a few hundred rows; the provider summaries they join are aggregated
to state and year first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caremart.functions.geo_codes import census_region, state_fips, state_name
from caremart.functions.numbers import MONEY, SUM_MONEY, ratio, rounded_quotient
from caremart.plans.common import YEAR_MAX, YEAR_MIN, in_years
from caremart.sources.geography import CATEGORIES

INDEX = "decimal(10,4)"


def _national(geo: DataFrame) -> DataFrame:
    """One National row per year (the highest value if a year has several)."""
    nat = geo.where(F.col("bene_geo_lvl") == "National")
    return nat.groupBy("data_year").agg(
        F.max("actual_per_capita_costs").alias("national_actual_per_capita"),
        F.max("standardized_per_capita_costs").alias("national_standardized_per_capita"),
        F.max("ma_participation_rate").alias("_nat_rate"),
        F.max("total_beneficiaries").alias("_nat_benes"))


def _state_rows(geo: DataFrame, year_min: int, year_max: int) -> DataFrame:
    g = in_years(geo, year_min, year_max)
    states = g.where(F.col("bene_geo_lvl") == "State")
    j = states.join(F.broadcast(_national(g)), "data_year", "left")
    fips = F.col("state_fips")
    return j.select(
        "*", F.col("bene_geo_desc").alias("state"), state_name(fips).alias("state_name"),
        census_region(fips).alias("census_region"),
        ratio("actual_per_capita_costs", "national_actual_per_capita", 4, INDEX).alias("spending_index"),
        ratio("standardized_per_capita_costs", "national_standardized_per_capita", 4, INDEX)
        .alias("standardized_index"),
        ratio("ma_participation_rate", "_nat_rate", 4, INDEX).alias("ma_penetration_index"))


BENCHMARK_COLUMNS = [
    "state_fips", "state", "state_name", "census_region", "data_year", "total_beneficiaries",
    "ma_participation_rate", "actual_per_capita_costs", "standardized_per_capita_costs",
    "national_actual_per_capita", "spending_index", "standardized_index", "ma_penetration_index",
]


def spending_benchmarks(geo: DataFrame, year_min: int = YEAR_MIN, year_max: int = YEAR_MAX) -> DataFrame:
    """Each state's per-capita spending and managed-care share against the same year's nation."""
    return _state_rows(geo, year_min, year_max).select(*BENCHMARK_COLUMNS)


def _partb_by_state(services: DataFrame) -> DataFrame:
    return services.groupBy(F.col("provider_state_fips").alias("state_fips"), "data_year").agg(
        F.count(F.lit(1)).alias("partb_providers"),
        F.sum("total_services").alias("partb_services"),
        F.sum("total_medicare_payments").alias("partb_payments"))


def _partd_by_state(prescriptions: DataFrame) -> DataFrame:
    return prescriptions.groupBy(state_fips(F.col("state")).alias("state_fips"), "data_year").agg(
        F.count(F.lit(1)).alias("partd_prescribers"),
        F.sum("total_claims").alias("partd_claims"),
        F.sum("total_drug_cost").alias("partd_drug_cost"),
        F.sum("generic_pct").alias("_gsum"), F.count("generic_pct").alias("_gn"))


def state_health_summary(bench: DataFrame, services: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Benchmarks plus service and prescription totals of providers whose modal state it is."""
    keys = ["state_fips", "data_year"]
    j = (bench.join(_partb_by_state(services), keys, "left")
              .join(_partd_by_state(prescriptions), keys, "left"))
    z = F.lit(0)
    return j.select(
        "state_fips", "state_name", "data_year", "spending_index", "actual_per_capita_costs",
        F.coalesce("partb_providers", z).cast("bigint").alias("partb_providers"),
        F.coalesce("partb_services", z).cast("decimal(28,1)").alias("partb_services"),
        F.coalesce("partb_payments", z).cast(SUM_MONEY).alias("partb_payments"),
        F.coalesce("partd_prescribers", z).cast("bigint").alias("partd_prescribers"),
        F.coalesce("partd_claims", z).cast("bigint").alias("partd_claims"),
        F.coalesce("partd_drug_cost", z).cast(SUM_MONEY).alias("partd_drug_cost"),
        F.when(F.col("_gn") > 0, F.round(F.col("_gsum") / F.col("_gn"), 1))
        .cast("decimal(6,1)").alias("avg_generic_pct"))


def spending_variation(geo: DataFrame, services: DataFrame, year_min: int = YEAR_MIN,
                       year_max: int = YEAR_MAX) -> DataFrame:
    """Indices, per-capita category costs, national values and physicians per 1,000 beneficiaries."""
    rows = _state_rows(geo, year_min, year_max)
    supply = services.groupBy(F.col("provider_state_fips").alias("state_fips"), "data_year").agg(
        F.count(F.lit(1)).alias("provider_count"))
    j = rows.join(supply, ["state_fips", "data_year"], "left")
    per_1000 = F.when(F.col("provider_count").isNotNull() & (F.col("total_beneficiaries") > 0),
                      F.round(F.col("provider_count") * 1000 / F.col("total_beneficiaries"), 2))
    return j.select(
        "state_fips", "state_name", "census_region", "data_year", "spending_index", "standardized_index",
        *[f"{c}_per_capita_costs" for c in CATEGORIES],
        "national_actual_per_capita", "national_standardized_per_capita", "provider_count",
        per_1000.cast("decimal(12,2)").alias("providers_per_1000_beneficiaries"))


def spending_ranking(variation: DataFrame, year: int, region: str | None = None) -> DataFrame:
    """A year's states by spending index (at most one row per state and territory)."""
    rows = variation.where(F.col("data_year") == year)
    if region is not None:
        rows = rows.where(F.col("census_region") == region)
    w = Window.orderBy(F.col("spending_index").desc_nulls_last(), F.col("state_fips").asc())
    return rows.select(F.row_number().over(w).cast("int").alias("position"), "state_fips", "state_name",
                       "census_region", "spending_index", "providers_per_1000_beneficiaries")


def national_kpis(services: DataFrame, prescriptions: DataFrame, geo: DataFrame,
                  year_min: int = YEAR_MIN, year_max: int = YEAR_MAX) -> DataFrame:
    """National yearly indicators with change in payments and drug cost from the previous row."""
    sv = in_years(services, year_min, year_max).groupBy("data_year").agg(
        F.count(F.lit(1)).alias("total_providers"),
        F.sum("total_services").cast("decimal(28,1)").alias("total_services"),
        F.sum("total_medicare_payments").cast(SUM_MONEY).alias("total_medicare_payments"),
        F.count("total_medicare_payments").alias("_paid"))
    rx = in_years(prescriptions, year_min, year_max).groupBy("data_year").agg(
        F.count(F.lit(1)).alias("total_prescribers"),
        F.sum("total_claims").alias("total_claims"),
        F.sum("total_drug_cost").cast(SUM_MONEY).alias("total_drug_cost"),
        F.count_if(F.col("has_opioid_prescriptions")).alias("opioid_prescribers"),
        F.sum("opioid_claims").alias("total_opioid_claims"),
        F.sum("generic_pct").alias("_gsum"), F.count("generic_pct").alias("_gn"))
    nat = (in_years(geo, year_min, year_max).where(F.col("bene_geo_lvl") == "National")
           .groupBy("data_year").agg(F.max("total_beneficiaries").alias("total_beneficiaries"),
                                     F.max("actual_per_capita_costs").alias("actual_per_capita_costs")))
    j = sv.join(rx, "data_year", "full_outer").join(nat, "data_year", "full_outer")
    w = Window.orderBy("data_year")

    def change(c):
        prev = F.lag(c).over(w)
        return F.when(prev.isNotNull() & (prev != 0),
                      rounded_quotient(F.col(c) - prev, prev, 2, times=100)).cast("decimal(12,2)")

    return j.select(
        "data_year", "total_providers", "total_services", "total_medicare_payments",
        F.when(F.col("_paid") > 0, F.round(F.col("total_medicare_payments") / F.col("_paid"), 2))
        .cast(MONEY).alias("avg_payment_per_provider"),
        "total_prescribers", "total_claims", "total_drug_cost", "opioid_prescribers",
        "total_opioid_claims",
        F.when(F.col("_gn") > 0, F.round(F.col("_gsum") / F.col("_gn"), 1)).cast("decimal(6,1)")
        .alias("avg_generic_pct"),
        "total_beneficiaries", "actual_per_capita_costs",
        change("total_medicare_payments").alias("payment_change_pct"),
        change("total_drug_cost").alias("drug_cost_change_pct"))


def _benchmarks_sql(extra: str = "") -> str:
    from caremart.functions import sql_text as S
    from caremart.sources.geography import GEO_SQL
    fips = "s.state_fips"
    return f"""
WITH geo AS ({GEO_SQL}),
g AS (SELECT * FROM geo WHERE data_year BETWEEN 2020 AND 2022),
nat AS (SELECT data_year, max(actual_per_capita_costs) AS na, max(standardized_per_capita_costs) AS ns,
               max(ma_participation_rate) AS nr FROM g WHERE bene_geo_lvl = 'National' GROUP BY data_year),
s AS (SELECT * FROM g WHERE bene_geo_lvl = 'State')
SELECT s.state_fips, s.bene_geo_desc AS state, {S.census_case(fips, 0)} AS state_name,
       {S.census_case(fips, 1)} AS census_region, s.data_year, s.total_beneficiaries, s.ma_participation_rate,
       s.actual_per_capita_costs, s.standardized_per_capita_costs, nat.na AS national_actual_per_capita,
       {S.round_div('s.actual_per_capita_costs', 'nat.na', 4, 'DECIMAL(10,4)')} AS spending_index,
       {S.round_div('s.standardized_per_capita_costs', 'nat.ns', 4, 'DECIMAL(10,4)')} AS standardized_index,
       {S.round_div('s.ma_participation_rate', 'nat.nr', 4, 'DECIMAL(10,4)')} AS ma_penetration_index{extra}
FROM s LEFT JOIN nat USING (data_year)
"""


def _health_summary_sql() -> str:
    from caremart.functions import sql_text as S
    from caremart.plans.providers import PRESCRIPTIONS_BY_YEAR_SQL, SERVICES_BY_YEAR_SQL
    return f"""
WITH b AS ({BENCHMARKS_SQL}),
sv AS (SELECT provider_state_fips AS state_fips, data_year, count(*) AS n, sum(total_services) AS svc,
              sum(total_medicare_payments) AS pay FROM ({SERVICES_BY_YEAR_SQL}) GROUP BY 1, 2),
rx AS (SELECT {S.state_fips_case('state')} AS state_fips, data_year, count(*) AS n, sum(total_claims) AS claims,
              sum(total_drug_cost) AS cost, sum(generic_pct) AS gs, count(generic_pct) AS gn
       FROM ({PRESCRIPTIONS_BY_YEAR_SQL}) GROUP BY 1, 2)
SELECT b.state_fips, b.state_name, b.data_year, b.spending_index, b.actual_per_capita_costs,
       CAST(coalesce(sv.n, 0) AS BIGINT) AS partb_providers, CAST(coalesce(sv.svc, 0) AS DECIMAL(28,1)) AS partb_services,
       CAST(coalesce(sv.pay, 0) AS DECIMAL(28,2)) AS partb_payments, CAST(coalesce(rx.n, 0) AS BIGINT) AS partd_prescribers,
       CAST(coalesce(rx.claims, 0) AS BIGINT) AS partd_claims, CAST(coalesce(rx.cost, 0) AS DECIMAL(28,2)) AS partd_drug_cost,
       {S.round_div('rx.gs', 'rx.gn', 1, 'DECIMAL(6,1)')} AS avg_generic_pct
FROM b LEFT JOIN sv ON sv.state_fips = b.state_fips AND sv.data_year = b.data_year
LEFT JOIN rx ON rx.state_fips = b.state_fips AND rx.data_year = b.data_year
"""


def _variation_sql() -> str:
    from caremart.functions import sql_text as S
    from caremart.plans.providers import SERVICES_BY_YEAR_SQL
    from caremart.sources.geography import CATEGORIES
    cats = ", ".join(f"s.{c}_per_capita_costs" for c in CATEGORIES)
    base = _benchmarks_sql(extra=", " + cats + ", nat.ns AS national_standardized_per_capita")
    return f"""
WITH b AS ({base}),
sv AS (SELECT provider_state_fips AS state_fips, data_year, count(*) AS n FROM ({SERVICES_BY_YEAR_SQL}) GROUP BY 1, 2)
SELECT b.state_fips, b.state_name, b.census_region, b.data_year, b.spending_index, b.standardized_index,
       {', '.join('b.' + c + '_per_capita_costs' for c in CATEGORIES)},
       b.national_actual_per_capita, b.national_standardized_per_capita, sv.n AS provider_count,
       CAST(CASE WHEN sv.n IS NOT NULL AND b.total_beneficiaries > 0
                 THEN round(1000.0 * sv.n / b.total_beneficiaries, 2) END AS DECIMAL(12,2)) AS providers_per_1000_beneficiaries
FROM b LEFT JOIN sv ON sv.state_fips = b.state_fips AND sv.data_year = b.data_year
"""


def _national_sql() -> str:
    from caremart.functions import sql_text as S
    from caremart.plans.providers import PRESCRIPTIONS_BY_YEAR_SQL, SERVICES_BY_YEAR_SQL
    from caremart.sources.geography import GEO_SQL
    return f"""
WITH sv AS (SELECT data_year, count(*) AS total_providers, CAST(sum(total_services) AS DECIMAL(28,1)) AS total_services,
                   CAST(sum(total_medicare_payments) AS DECIMAL(28,2)) AS total_medicare_payments,
                   count(total_medicare_payments) AS paid
            FROM ({SERVICES_BY_YEAR_SQL}) GROUP BY data_year),
rx AS (SELECT data_year, count(*) AS total_prescribers, CAST(sum(total_claims) AS BIGINT) AS total_claims,
              CAST(sum(total_drug_cost) AS DECIMAL(28,2)) AS total_drug_cost,
              count(*) FILTER (WHERE has_opioid_prescriptions) AS opioid_prescribers,
              CAST(sum(opioid_claims) AS BIGINT) AS total_opioid_claims, sum(generic_pct) AS gs, count(generic_pct) AS gn
       FROM ({PRESCRIPTIONS_BY_YEAR_SQL}) GROUP BY data_year),
nat AS (SELECT data_year, max(total_beneficiaries) AS total_beneficiaries,
               max(actual_per_capita_costs) AS actual_per_capita_costs
        FROM ({GEO_SQL}) WHERE bene_geo_lvl = 'National' AND data_year BETWEEN 2020 AND 2022 GROUP BY data_year),
j AS (SELECT coalesce(sv.data_year, rx.data_year, nat.data_year) AS data_year, sv.*, rx.*, nat.*
      FROM sv FULL OUTER JOIN rx ON sv.data_year = rx.data_year
      FULL OUTER JOIN nat ON coalesce(sv.data_year, rx.data_year) = nat.data_year),
w AS (SELECT *, lag(total_medicare_payments) OVER (ORDER BY data_year) AS pp,
             lag(total_drug_cost) OVER (ORDER BY data_year) AS pc FROM j)
SELECT data_year, total_providers, total_services, total_medicare_payments,
       {S.round_div('total_medicare_payments', 'paid', 2, 'DECIMAL(18,2)')} AS avg_payment_per_provider,
       total_prescribers, total_claims, total_drug_cost, opioid_prescribers, total_opioid_claims,
       {S.round_div('gs', 'gn', 1, 'DECIMAL(6,1)')} AS avg_generic_pct, total_beneficiaries, actual_per_capita_costs,
       CAST(CASE WHEN pp <> 0 THEN round(100.0 * CAST(total_medicare_payments - pp AS DOUBLE) / CAST(pp AS DOUBLE), 2) END
            AS DECIMAL(12,2)) AS payment_change_pct,
       CAST(CASE WHEN pc <> 0 THEN round(100.0 * CAST(total_drug_cost - pc AS DOUBLE) / CAST(pc AS DOUBLE), 2) END
            AS DECIMAL(12,2)) AS drug_cost_change_pct
FROM w
"""


# Reference SQL (DuckDB, over the raw tables) of the state and national marts.
BENCHMARKS_SQL = _benchmarks_sql()
HEALTH_SUMMARY_SQL = _health_summary_sql()
VARIATION_SQL = _variation_sql()
NATIONAL_KPIS_SQL = _national_sql()


def _ranking_sql() -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY spending_index DESC NULLS LAST, state_fips) AS INTEGER) AS position,
       state_fips, state_name, census_region, spending_index, providers_per_1000_beneficiaries
FROM ({VARIATION_SQL}) WHERE data_year = 2022
"""


# Reference SQL (DuckDB, over the raw tables): 2022's states by spending index.
RANKING_SQL = _ranking_sql()
