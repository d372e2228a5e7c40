"""Parameterised queries over the marts: lookups, searches, rankings and pages.

Arguments are checked up front; an invalid argument raises ``ValueError``. Filters are
plain predicates so they push down, and every ranking breaks ties by key so results are
deterministic. Top-k and paging run as distributed ``orderBy().limit()`` (each partition
keeps only its best rows).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.plans.common import numbered_page, row_count, validate_choice, validate_range

NPI_PATTERN = re.compile(r"^[0-9]{10}$")


def _strip(value: str | None) -> str | None:
    return None if value is None else value.strip()


# ------------------------------------------------------------------ procedures
PROCEDURE_SORTS = {"services": "total_services", "payment": "total_medicare_payments",
                   "providers": "provider_count"}


def top_procedures(trends: DataFrame, year: int = 2022, sort_by: str = "services", page: int = 1,
                   page_size: int = 25) -> DataFrame:
    """One page of a year's procedures ranked by services, payments or provider count."""
    validate_choice(sort_by, PROCEDURE_SORTS, "sort_by")
    page = validate_range(page, 1, 1 << 31, "page")
    page_size = validate_range(page_size, 1, 100, "page_size")
    rows = trends.where(F.col("data_year") == year)
    order = [F.col(PROCEDURE_SORTS[sort_by]).desc_nulls_last(), F.col("hcpcs_code").asc()]
    out = numbered_page(rows, order, (page - 1) * page_size, page_size)
    total = row_count(rows)
    return out.select(
        F.col("position").cast("bigint").alias("position"), "hcpcs_code", "hcpcs_description",
        "total_services", "total_medicare_payments", "provider_count",
        total.alias("total"), (F.lit(page * page_size) < total).alias("has_next"))


def procedure_detail(price_variation: DataFrame, trends: DataFrame, code: str, year: int | None = None,
                     state: str | None = None) -> DataFrame:
    """A procedure's state price spread (most expensive first) and its yearly trend (newest first)."""
    code = (code or "").strip().upper()
    price = price_variation.where(F.col("hcpcs_code") == code)
    trend = trends.where(F.col("hcpcs_code") == code)
    if year is not None:
        price = price.where(F.col("data_year") == year)
        trend = trend.where(F.col("data_year") == year)
    if state is not None:
        price = price.where(F.col("provider_state") == state.strip().upper())
    n = F.lit(None)
    p = price.select(
        F.lit("price").alias("kind"), "hcpcs_code", "provider_state", "data_year", "avg_payment",
        "p25_payment", "p75_payment", "provider_count", "total_services",
        n.cast("decimal(12,2)").alias("yoy_services_change_pct"),
        F.lit(0).alias("_k"), F.col("avg_payment").alias("_s1"), F.col("provider_state").alias("_s2"))
    t = trend.select(
        F.lit("trend").alias("kind"), "hcpcs_code", n.cast("string").alias("provider_state"),
        "data_year", n.cast("decimal(18,2)").alias("avg_payment"),
        n.cast("decimal(18,2)").alias("p25_payment"), n.cast("decimal(18,2)").alias("p75_payment"),
        "provider_count", "total_services", "yoy_services_change_pct",
        F.lit(1).alias("_k"), n.cast("decimal(18,2)").alias("_s1"), n.cast("string").alias("_s2"))
    out = p.unionByName(t)
    return (out.orderBy("_k", F.col("_s1").desc_nulls_last(), F.col("_s2").asc(),
                        F.col("data_year").desc(), "provider_state")
               .drop("_k", "_s1", "_s2"))


# ------------------------------------------------------------------- providers
def provider_lookup(profile: DataFrame, npi: str) -> DataFrame:
    """The profile of one provider; the NPI must be exactly ten digits."""
    npi = _strip(npi) or ""
    if not NPI_PATTERN.match(npi):
        raise ValueError(f"invalid npi: {npi!r}; expected ten digits")
    return profile.where(F.col("npi") == npi).select(
        "npi", "display_name", "practice_state", "specialty_display_name", "provider_type",
        "total_medicare_payments", "total_drug_cost", "version_count")


def provider_compare(profile: DataFrame, npis: list[str]) -> DataFrame:
    """Profiles of 1-10 requested NPIs, with ``found`` false for NPIs without a profile."""
    if not isinstance(npis, (list, tuple)) or not 1 <= len(npis) <= 10:
        raise ValueError("npis must be a list of 1 to 10 identifiers")
    if not all(isinstance(n, str) for n in npis):
        raise ValueError("every identifier must be text")
    wanted = sorted({_strip(n) for n in npis})
    spark = profile.sparkSession
    req = spark.createDataFrame([(n,) for n in wanted], "npi string")
    prof = profile.where(F.col("npi").isin(wanted)).select(
        "npi", "display_name", "practice_state", "specialty_display_name", "total_medicare_payments",
        "total_drug_cost", F.lit(True).alias("_found"))
    j = req.join(prof, "npi", "left")
    return j.select("npi", F.coalesce("_found", F.lit(False)).alias("found"), "display_name",
                    "practice_state", "specialty_display_name", "total_medicare_payments",
                    "total_drug_cost")


def provider_search(profile: DataFrame, state: str | None = None, specialty: str | None = None,
                    name: str | None = None, entity_type: str | None = None, page: int = 1,
                    page_size: int = 25) -> DataFrame:
    """One page of matching profiles ordered by display name, with total and ``has_next``."""
    page = validate_range(page, 1, 1 << 31, "page")
    page_size = validate_range(page_size, 1, 100, "page_size")
    rows = profile
    if state is not None:
        rows = rows.where(F.col("practice_state") == state.strip().upper())
    if specialty is not None:
        rows = rows.where(F.lower("specialty_display_name").contains(specialty.lower()))
    if name is not None:
        rows = rows.where(F.lower("display_name").contains(name.lower()))
    if entity_type is not None:
        rows = rows.where(F.col("entity_type") == entity_type)
    order = [F.col("display_name").asc_nulls_last(), F.col("npi").asc()]
    out = numbered_page(rows, order, (page - 1) * page_size, page_size)
    total = row_count(rows)
    return out.select("npi", "display_name", "practice_state", "specialty_display_name",
                      "entity_type", total.alias("total"),
                      (F.lit(page * page_size) < total).alias("has_next"))


def providers_by_specialty(profile: DataFrame, specialty: str, state: str | None = None,
                           limit: int = 50) -> DataFrame:
    """Top providers of a specialty (substring match) by Medicare payments."""
    if not specialty:
        raise ValueError("specialty is required")
    limit = validate_range(limit, 1, 200, "limit")
    rows = profile.where(F.lower("specialty_display_name").contains(specialty.lower()))
    if state is not None:
        rows = rows.where(F.col("practice_state") == state.strip().upper())
    order = [F.col("total_medicare_payments").desc_nulls_last(), F.col("npi").asc()]
    out = numbered_page(rows, order, 0, limit, "rank")
    return out.select(F.col("rank").cast("int").alias("rank"), "npi", "display_name",
                      "practice_state", "specialty_display_name", "total_medicare_payments")


def specialty_summary(profile: DataFrame, min_providers: int = 10) -> DataFrame:
    """Per specialty: providers, services, payments and means, for large enough specialties."""
    agg = profile.where(F.col("provider_type").isNotNull()).groupBy("provider_type").agg(
        F.count(F.lit(1)).alias("provider_count"),
        F.sum("total_services").cast("decimal(28,1)").alias("total_services"),
        F.sum("total_medicare_payments").cast("decimal(28,2)").alias("total_payments"),
        F.count("total_medicare_payments").alias("_paid"),
        F.sum("total_drug_cost").cast("decimal(28,2)").alias("total_drug_cost"),
        F.sum("generic_pct").alias("_gsum"), F.count("generic_pct").alias("_gn"),
        F.count_if(F.col("opioid_claims") > 0).alias("opioid_prescribers"))
    return (agg.where(F.col("provider_count") >= min_providers)
               .select("provider_type", "provider_count", "total_services", "total_payments",
                       F.when(F.col("_paid") > 0, F.round(F.col("total_payments") / F.col("_paid"), 2))
                       .cast("decimal(18,2)").alias("avg_payment"),
                       "total_drug_cost",
                       F.when(F.col("_gn") > 0, F.round(F.col("_gsum") / F.col("_gn"), 1))
                       .cast("decimal(6,1)").alias("avg_generic_pct"),
                       "opioid_prescribers")
               .orderBy(F.col("total_payments").desc_nulls_last(), F.col("provider_type")))


def _top_procedures_sql() -> str:
    from caremart.plans.procedures import TRENDS_SQL
    return f"""
WITH t AS (SELECT * FROM ({TRENDS_SQL}) WHERE data_year = 2022),
r AS (SELECT *, row_number() OVER (ORDER BY total_services DESC NULLS LAST, hcpcs_code) AS position,
             count(*) OVER () AS total FROM t)
SELECT CAST(position AS BIGINT) AS position, hcpcs_code, hcpcs_description, total_services, total_medicare_payments,
       provider_count, total, 25 < total AS has_next
FROM r WHERE position <= 25
"""


# Reference SQL (DuckDB, over the raw tables): the first page of 2022's procedures by services.
TOP_PROCEDURES_SQL = _top_procedures_sql()


def _specialty_summary_sql() -> str:
    from caremart.plans.providers import PROFILE_SQL
    return f"""
WITH g AS (SELECT provider_type, count(*) AS provider_count, CAST(sum(total_services) AS DECIMAL(28,1)) AS total_services,
                  CAST(sum(total_medicare_payments) AS DECIMAL(28,2)) AS total_payments,
                  count(total_medicare_payments) AS paid, CAST(sum(total_drug_cost) AS DECIMAL(28,2)) AS total_drug_cost,
                  sum(generic_pct) AS gs, count(generic_pct) AS gn,
                  count(*) FILTER (WHERE opioid_claims > 0) AS opioid_prescribers
           FROM ({PROFILE_SQL}) WHERE provider_type IS NOT NULL GROUP BY provider_type)
SELECT provider_type, provider_count, total_services, total_payments,
       CAST(CASE WHEN paid > 0 THEN round(CAST(total_payments AS DOUBLE) / paid, 2) END AS DECIMAL(18,2)) AS avg_payment,
       total_drug_cost, CAST(CASE WHEN gn > 0 THEN round(CAST(gs AS DOUBLE) / gn, 1) END AS DECIMAL(6,1)) AS avg_generic_pct,
       opioid_prescribers
FROM g WHERE provider_count >= 10
"""


def _by_specialty_sql() -> str:
    from caremart.plans.providers import PROFILE_SQL
    return f"""
SELECT CAST(row_number() OVER (ORDER BY total_medicare_payments DESC NULLS LAST, npi) AS INTEGER) AS rank, npi,
       display_name, practice_state, specialty_display_name, total_medicare_payments
FROM ({PROFILE_SQL}) WHERE contains(lower(specialty_display_name), 'medicine')
ORDER BY rank LIMIT 50
"""


# Reference SQL (DuckDB, over the raw tables) of ``specialty_summary`` (at least ten
# providers) and ``providers_by_specialty`` ("medicine", top 50).
SPECIALTY_SUMMARY_SQL = _specialty_summary_sql()
PROVIDERS_BY_SPECIALTY_SQL = _by_specialty_sql()


def _lookup_sql() -> str:
    from caremart.plans.providers import ACTIVE_SQL, PROFILE_SQL
    return f"""
SELECT npi, display_name, practice_state, specialty_display_name, provider_type, total_medicare_payments,
       total_drug_cost, version_count
FROM ({PROFILE_SQL}) WHERE npi = (SELECT min(npi) FROM ({ACTIVE_SQL}))
"""


def _compare_sql() -> str:
    from caremart.plans.providers import ACTIVE_SQL, PROFILE_SQL
    return f"""
WITH req AS (SELECT npi FROM (SELECT npi FROM ({ACTIVE_SQL}) ORDER BY npi LIMIT 3) UNION SELECT '0000000000'),
p AS ({PROFILE_SQL})
SELECT req.npi, p.npi IS NOT NULL AS found, p.display_name, p.practice_state, p.specialty_display_name,
       p.total_medicare_payments, p.total_drug_cost
FROM req LEFT JOIN p ON p.npi = req.npi
"""


def _search_sql() -> str:
    from caremart.plans.providers import PROFILE_SQL
    return f"""
WITH m AS (SELECT * FROM ({PROFILE_SQL}) WHERE contains(lower(display_name), 'a')),
r AS (SELECT *, row_number() OVER (ORDER BY display_name COLLATE "C" NULLS LAST, npi) AS pos,
             count(*) OVER () AS total FROM m)
SELECT npi, display_name, practice_state, specialty_display_name, entity_type, total, 25 < total AS has_next
FROM r WHERE pos <= 25
"""


def _detail_sql() -> str:
    from caremart.plans.procedures import PRICE_VARIATION_SQL, TRENDS_SQL
    return f"""
SELECT 'price' AS kind, hcpcs_code, provider_state, data_year, avg_payment, p25_payment, p75_payment, provider_count,
       total_services, CAST(NULL AS DECIMAL(12,2)) AS yoy_services_change_pct
FROM ({PRICE_VARIATION_SQL}) WHERE hcpcs_code = '99232'
UNION ALL
SELECT 'trend', hcpcs_code, NULL, data_year, NULL, NULL, NULL, provider_count, total_services, yoy_services_change_pct
FROM ({TRENDS_SQL}) WHERE hcpcs_code = '99232'
"""


# Reference SQL (DuckDB, over the raw tables) of the parameterised queries as the named
# jobs call them: lookup of the smallest active NPI, comparison of the three smallest
# and an unknown NPI, the first page of names containing "a", and the detail of 99232.
LOOKUP_SQL = _lookup_sql()
COMPARE_SQL = _compare_sql()
SEARCH_SQL = _search_sql()
DETAIL_SQL = _detail_sql()


# --------------------------------------------------------------- trends and lookups
def _fips(value: str) -> str:
    value = (value or "").strip()
    return value.rjust(2, "0") if len(value) < 2 else value


def state_trend(variation: DataFrame, state_fips: str) -> DataFrame:
    """One state's spending rows by year."""
    return variation.where(F.col("state_fips") == _fips(state_fips)).orderBy("data_year")


def states_by_name(state_summary: DataFrame, year: int) -> DataFrame:
    """A year's state summaries in state-name order (binary order, NULL last)."""
    return state_summary.where(F.col("data_year") == year).orderBy(F.col("state_name").asc_nulls_last(), "state_fips")


def state_opioid_trend(opioid_states: DataFrame, state_fips: str) -> DataFrame:
    """One state's opioid prescribing rows by year."""
    return opioid_states.where(F.col("state_fips") == _fips(state_fips)).orderBy("data_year")


def opioid_states_ranked(opioid_states: DataFrame, year: int) -> DataFrame:
    """A year's states by opioid claim share, highest first."""
    return opioid_states.where(F.col("data_year") == year).orderBy(
        F.col("opioid_claim_pct").desc_nulls_last(), F.col("state"))


def national_kpi_years(kpis: DataFrame, year: int | None = None) -> DataFrame:
    """National indicators newest first, or the row of one year."""
    rows = kpis if year is None else kpis.where(F.col("data_year") == year)
    return rows.orderBy(F.col("data_year").desc())


def procedure_years(trends: DataFrame, code: str, year: int | None = None) -> DataFrame:
    """One procedure's yearly trend rows, newest first."""
    rows = trends.where(F.col("hcpcs_code") == (code or "").strip().upper())
    if year is not None:
        rows = rows.where(F.col("data_year") == year)
    return rows.orderBy(F.col("data_year").desc())


def snf_by_ccn(quality: DataFrame, ccn: str) -> DataFrame:
    """The nursing-home quality row of one facility."""
    key = (ccn or "").strip()
    return quality.where(F.col("ccn") == (key.rjust(6, "0") if len(key) < 6 else key))
