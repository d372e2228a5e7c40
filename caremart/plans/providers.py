"""Provider models and marts: active providers, yearly service and prescription summaries,
the provider profile and the numbered provider history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caremart.functions.geo_codes import census_division, census_region, state_name
from caremart.functions.numbers import MONEY, SUM_MONEY, SUM_SERVICES, pct, ratio
from caremart.plans.common import YEAR_MAX, YEAR_MIN, in_years, mode_lowest
from caremart.sources.registry import latest_snapshot


def active_providers(providers: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Active providers of the latest snapshot with specialty, state name and Census region."""
    latest = latest_snapshot(providers).where(F.col("is_active"))
    tax = taxonomy.select(
        F.col("taxonomy_code").alias("primary_taxonomy_code"),
        F.col("classification").alias("specialty_classification"),
        F.col("specialization").alias("specialty_specialization"),
        F.col("display_name").alias("specialty_display_name"),
        F.col("grouping").alias("specialty_grouping"))
    j = latest.join(tax, "primary_taxonomy_code", "left")
    gender = (F.when(F.col("provider_gender_code") == "M", "Male")
               .when(F.col("provider_gender_code") == "F", "Female").otherwise("Unknown"))
    fips = F.col("state_fips")
    return j.select(
        "npi", "entity_type", "display_name", gender.alias("gender"), "practice_state", "state_fips",
        state_name(fips).alias("state_name"), census_region(fips).alias("census_region"),
        census_division(fips).alias("census_division"), "practice_zip5", "primary_taxonomy_code",
        "specialty_classification", "specialty_specialization", "specialty_display_name",
        "specialty_grouping", "enumeration_date", "deactivation_date", "years_since_enumeration")


def services_by_year(lines: DataFrame, year_min: int = YEAR_MIN, year_max: int = YEAR_MAX) -> DataFrame:
    """Per provider and year: modal type and state, distinct codes, totals, category volumes.

    Categories compare the procedure code as text: E&M 99201-99499, imaging 70010-79999,
    surgery 10004-69990, drugs J-codes or lines flagged as drugs. They may overlap.
    """
    code, svc = F.col("hcpcs_code"), F.col("number_of_services")
    cats = {
        "em": code.between("99201", "99499"),
        "drug": code.startswith("J") | (F.col("hcpcs_drug_indicator") == "Y"),
        "imaging": code.between("70010", "79999"),
        "surgical": code.between("10004", "69990"),
    }
    zero = F.lit(0).cast(SUM_SERVICES)
    agg = in_years(lines, year_min, year_max).groupBy("rendering_npi", "data_year").agg(
        mode_lowest("provider_type").alias("provider_type"),
        mode_lowest("provider_state").alias("provider_state"),
        mode_lowest("state_fips").alias("provider_state_fips"),
        F.size(F.collect_set("hcpcs_code")).cast("bigint").alias("unique_hcpcs_count"),
        F.sum(svc).cast(SUM_SERVICES).alias("total_services"),
        F.sum("number_of_beneficiaries").alias("total_beneficiaries"),
        F.sum("total_submitted_charge").cast(SUM_MONEY).alias("total_submitted_charges"),
        F.sum("total_medicare_allowed").cast(SUM_MONEY).alias("total_medicare_allowed"),
        F.sum("total_medicare_payment").cast(SUM_MONEY).alias("total_medicare_payments"),
        F.sum("total_medicare_standardized").cast(SUM_MONEY).alias("total_medicare_standardized"),
        *[F.coalesce(F.sum(F.when(cond, svc)), zero).cast(SUM_SERVICES).alias(f"{k}_services")
          for k, cond in cats.items()])
    return agg.select(
        "rendering_npi", "data_year", "provider_type", "provider_state", "provider_state_fips",
        "unique_hcpcs_count", "total_services", "total_beneficiaries", "total_submitted_charges",
        "total_medicare_allowed", "total_medicare_payments", "total_medicare_standardized",
        ratio("total_medicare_payments", "total_beneficiaries", 2, MONEY).alias("payment_per_beneficiary"),
        "em_services", "drug_services", "imaging_services", "surgical_services",
        pct("em_services", "total_services", 1, "decimal(6,1)").alias("em_services_pct"),
        pct("drug_services", "total_services", 1, "decimal(6,1)").alias("drug_services_pct"))


def prescriptions_by_year(lines: DataFrame, year_min: int = YEAR_MIN, year_max: int = YEAR_MAX) -> DataFrame:
    """Per prescriber and year: totals, unit costs, brand/generic split, opioid volume and flag."""
    claims, cost = F.col("total_claim_count"), F.col("total_drug_cost")
    op, br, ge = F.col("is_opioid"), F.col("is_brand"), F.col("is_generic")

    def cond_sum(cond, c, dtype):
        return F.coalesce(F.sum(F.when(cond, c)), F.lit(0)).cast(dtype)

    agg = in_years(lines, year_min, year_max).groupBy("prescriber_npi", "data_year").agg(
        mode_lowest("specialty_description").alias("specialty"),
        mode_lowest("prescriber_state").alias("state"),
        F.size(F.collect_set("generic_name")).cast("bigint").alias("distinct_generics"),
        F.sum(claims).alias("total_claims"),
        F.sum("total_day_supply").alias("total_day_supply"),
        F.sum(cost).cast(SUM_MONEY).alias("total_drug_cost"),
        F.sum("total_beneficiary_count").alias("total_beneficiaries"),
        cond_sum(br, claims, "bigint").alias("brand_claims"),
        cond_sum(br, cost, SUM_MONEY).alias("brand_cost"),
        cond_sum(ge, claims, "bigint").alias("generic_claims"),
        cond_sum(ge, cost, SUM_MONEY).alias("generic_cost"),
        cond_sum(op, claims, "bigint").alias("opioid_claims"),
        cond_sum(op, cost, SUM_MONEY).alias("opioid_cost"),
        F.size(F.collect_set(F.when(op, F.col("drug_name")))).cast("bigint").alias("opioid_drugs"))
    tc, oc = F.col("total_claims"), F.col("opioid_claims")
    return agg.select(
        "prescriber_npi", "data_year", "specialty", "state", "distinct_generics", "total_claims",
        "total_day_supply", "total_drug_cost", "total_beneficiaries",
        ratio("total_drug_cost", "total_claims", 2, MONEY).alias("cost_per_claim"),
        ratio("total_drug_cost", "total_day_supply", 2, MONEY).alias("cost_per_day"),
        "brand_claims", "brand_cost", "generic_claims", "generic_cost",
        pct("generic_claims", "total_claims", 1, "decimal(6,1)").alias("generic_pct"),
        "opioid_claims", "opioid_cost", "opioid_drugs",
        pct("opioid_claims", "total_claims", 2, "decimal(6,2)").alias("opioid_pct"),
        (oc > 0).alias("has_opioid_prescriptions"),
        F.coalesce((tc > 0) & (oc * 5 > tc), F.lit(False)).alias("is_high_opioid_prescriber"))


def history_counts(history: DataFrame) -> DataFrame:
    """Per NPI: number of periods, first appearance, distinct states and taxonomies."""
    return history.groupBy("npi").agg(
        F.count(F.lit(1)).alias("version_count"),
        F.min("valid_from").alias("first_seen"),
        F.size(F.collect_set("practice_state")).cast("bigint").alias("state_count"),
        F.size(F.collect_set("primary_taxonomy_code")).cast("bigint").alias("specialty_count"))


def provider_profile(active: DataFrame, services: DataFrame, prescriptions: DataFrame,
                     history: DataFrame, year: int = YEAR_MAX) -> DataFrame:
    """One row per active provider with services and prescribing of ``year`` and history counts."""
    s = services.where(F.col("data_year") == year).select(
        F.col("rendering_npi").alias("npi"), F.col("provider_type").alias("_ptype"),
        "total_services", "total_medicare_payments", "unique_hcpcs_count", F.lit(True).alias("_b"))
    p = prescriptions.where(F.col("data_year") == year).select(
        F.col("prescriber_npi").alias("npi"), "total_claims", "total_drug_cost", "generic_pct",
        "opioid_claims", "is_high_opioid_prescriber", F.lit(True).alias("_d"))
    h = history_counts(history).withColumn("_h", F.lit(True))
    j = active.join(s, "npi", "left").join(p, "npi", "left").join(h, "npi", "left")
    one = F.lit(1).cast("bigint")
    return j.select(
        "npi", "display_name", "entity_type", "gender", "practice_state", "state_name",
        "specialty_display_name",
        F.coalesce("_ptype", "specialty_classification").alias("provider_type"),
        F.col("_b").isNotNull().alias("has_part_b"), F.col("_d").isNotNull().alias("has_part_d"),
        "total_services", "total_medicare_payments", "unique_hcpcs_count", "total_claims",
        "total_drug_cost", "generic_pct", "opioid_claims", "is_high_opioid_prescriber",
        F.when(F.col("_h"), F.col("version_count")).otherwise(one).alias("version_count"),
        "first_seen",
        F.when(F.col("_h"), F.col("state_count")).otherwise(one).alias("state_count"),
        F.when(F.col("_h"), F.col("specialty_count")).otherwise(one).alias("specialty_count"))


def history_profile(history: DataFrame, taxonomy: DataFrame, as_of) -> DataFrame:
    """Numbered history periods with what changed from the previous period and its length."""
    w = Window.partitionBy("npi").orderBy("valid_from")
    tax = taxonomy.select(F.col("taxonomy_code").alias("primary_taxonomy_code"),
                          F.col("display_name").alias("specialty_display_name"))
    prev_state = F.lag("practice_state").over(w)
    prev_tax = F.lag("primary_taxonomy_code").over(w)

    def changed(cur, prev):
        return F.coalesce(prev.isNotNull() & cur.isNotNull() & (cur != prev), F.lit(False))

    end = F.coalesce(F.col("valid_to"), F.lit(as_of).cast("date"))
    j = history.join(tax, "primary_taxonomy_code", "left")
    return j.select(
        "npi", F.row_number().over(w).cast("int").alias("version_number"), "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        F.datediff(end, F.col("valid_from")).cast("int").alias("days_in_version"),
        "practice_state", "primary_taxonomy_code", "specialty_display_name",
        prev_state.alias("previous_state"), prev_tax.alias("previous_taxonomy_code"),
        changed(F.col("practice_state"), prev_state).alias("state_changed"),
        changed(F.col("primary_taxonomy_code"), prev_tax).alias("taxonomy_changed"),
        "is_active")


def _services_sql() -> str:
    from caremart.functions import sql_text as S
    from caremart.sources.partb import PARTB_LINES_SQL
    keys = ["rendering_npi", "data_year"]
    cats = {"em": "hcpcs_code BETWEEN '99201' AND '99499'",
            "drug": "(starts_with(hcpcs_code, 'J') OR hcpcs_drug_indicator = 'Y')",
            "imaging": "hcpcs_code BETWEEN '70010' AND '79999'",
            "surgical": "hcpcs_code BETWEEN '10004' AND '69990'"}
    cat_sums = ", ".join(f"CAST(coalesce(sum(number_of_services) FILTER (WHERE {c}), 0) AS DECIMAL(22,1)) AS {k}_services"
                         for k, c in cats.items())
    return f"""
WITH lines AS ({PARTB_LINES_SQL}),
base AS (SELECT * FROM lines WHERE data_year BETWEEN 2020 AND 2022),
{S.mode_cte('mt', 'base', keys, 'provider_type')},
{S.mode_cte('ms', 'base', keys, 'provider_state')},
{S.mode_cte('mf', 'base', keys, 'state_fips')},
a AS (
  SELECT rendering_npi, data_year, count(DISTINCT hcpcs_code) AS unique_hcpcs_count,
         CAST(sum(number_of_services) AS DECIMAL(22,1)) AS total_services,
         CAST(sum(number_of_beneficiaries) AS BIGINT) AS total_beneficiaries,
         CAST(sum(total_submitted_charge) AS DECIMAL(28,2)) AS total_submitted_charges,
         CAST(sum(total_medicare_allowed) AS DECIMAL(28,2)) AS total_medicare_allowed,
         CAST(sum(total_medicare_payment) AS DECIMAL(28,2)) AS total_medicare_payments,
         CAST(sum(total_medicare_standardized) AS DECIMAL(28,2)) AS total_medicare_standardized, {cat_sums}
  FROM base GROUP BY rendering_npi, data_year)
SELECT a.rendering_npi, a.data_year, mt.v AS provider_type, ms.v AS provider_state, mf.v AS provider_state_fips,
       unique_hcpcs_count, total_services, total_beneficiaries, total_submitted_charges, total_medicare_allowed,
       total_medicare_payments, total_medicare_standardized,
       {S.round_div('total_medicare_payments', 'total_beneficiaries', 2, 'DECIMAL(18,2)')} AS payment_per_beneficiary,
       em_services, drug_services, imaging_services, surgical_services,
       {S.round_div('em_services', 'total_services', 1, 'DECIMAL(6,1)', '100.0')} AS em_services_pct,
       {S.round_div('drug_services', 'total_services', 1, 'DECIMAL(6,1)', '100.0')} AS drug_services_pct
FROM a LEFT JOIN mt USING (rendering_npi, data_year) LEFT JOIN ms USING (rendering_npi, data_year)
LEFT JOIN mf USING (rendering_npi, data_year)
"""


def _prescriptions_sql() -> str:
    from caremart.functions import sql_text as S
    from caremart.sources.partd import PARTD_LINES_SQL
    keys = ["prescriber_npi", "data_year"]
    return f"""
WITH lines AS ({PARTD_LINES_SQL}),
base AS (SELECT * FROM lines WHERE data_year BETWEEN 2020 AND 2022),
{S.mode_cte('msp', 'base', keys, 'specialty_description')},
{S.mode_cte('mst', 'base', keys, 'prescriber_state')},
a AS (
  SELECT prescriber_npi, data_year, count(DISTINCT generic_name) AS distinct_generics,
         CAST(sum(total_claim_count) AS BIGINT) AS total_claims, CAST(sum(total_day_supply) AS BIGINT) AS total_day_supply,
         CAST(sum(total_drug_cost) AS DECIMAL(28,2)) AS total_drug_cost,
         CAST(sum(total_beneficiary_count) AS BIGINT) AS total_beneficiaries,
         CAST(coalesce(sum(total_claim_count) FILTER (WHERE is_brand), 0) AS BIGINT) AS brand_claims,
         CAST(coalesce(sum(total_drug_cost) FILTER (WHERE is_brand), 0) AS DECIMAL(28,2)) AS brand_cost,
         CAST(coalesce(sum(total_claim_count) FILTER (WHERE is_generic), 0) AS BIGINT) AS generic_claims,
         CAST(coalesce(sum(total_drug_cost) FILTER (WHERE is_generic), 0) AS DECIMAL(28,2)) AS generic_cost,
         CAST(coalesce(sum(total_claim_count) FILTER (WHERE is_opioid), 0) AS BIGINT) AS opioid_claims,
         CAST(coalesce(sum(total_drug_cost) FILTER (WHERE is_opioid), 0) AS DECIMAL(28,2)) AS opioid_cost,
         count(DISTINCT drug_name) FILTER (WHERE is_opioid) AS opioid_drugs
  FROM base GROUP BY prescriber_npi, data_year)
SELECT a.prescriber_npi, a.data_year, msp.v AS specialty, mst.v AS state, distinct_generics, total_claims,
       total_day_supply, total_drug_cost, total_beneficiaries,
       {S.round_div('total_drug_cost', 'total_claims', 2, 'DECIMAL(18,2)')} AS cost_per_claim,
       {S.round_div('total_drug_cost', 'total_day_supply', 2, 'DECIMAL(18,2)')} AS cost_per_day,
       brand_claims, brand_cost, generic_claims, generic_cost,
       {S.round_div('generic_claims', 'total_claims', 1, 'DECIMAL(6,1)', '100.0')} AS generic_pct,
       opioid_claims, opioid_cost, opioid_drugs,
       {S.round_div('opioid_claims', 'total_claims', 2, 'DECIMAL(6,2)', '100.0')} AS opioid_pct,
       opioid_claims > 0 AS has_opioid_prescriptions,
       coalesce(total_claims > 0 AND opioid_claims * 5 > total_claims, false) AS is_high_opioid_prescriber
FROM a LEFT JOIN msp USING (prescriber_npi, data_year) LEFT JOIN mst USING (prescriber_npi, data_year)
"""


# Reference SQL (DuckDB, over the raw tables) of the yearly provider summaries.
SERVICES_BY_YEAR_SQL = _services_sql()
PRESCRIPTIONS_BY_YEAR_SQL = _prescriptions_sql()


def _active_sql() -> str:
    from caremart.functions import sql_text as S
    from caremart.sources.code_sets import TAXONOMY_SQL
    from caremart.sources.registry import REGISTRY_SQL
    f = "p.state_fips"
    return f"""
WITH p0 AS ({REGISTRY_SQL}),
p AS (SELECT * FROM p0 WHERE snapshot_date = (SELECT max(snapshot_date) FROM p0) AND is_active),
t AS ({TAXONOMY_SQL})
SELECT p.npi, p.entity_type, p.display_name,
       CASE p.provider_gender_code WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'Unknown' END AS gender,
       p.practice_state, p.state_fips, {S.census_case(f, 0)} AS state_name, {S.census_case(f, 1)} AS census_region,
       {S.census_case(f, 2)} AS census_division, p.practice_zip5, p.primary_taxonomy_code,
       t.classification AS specialty_classification, t.specialization AS specialty_specialization,
       t.display_name AS specialty_display_name, t.grouping AS specialty_grouping,
       p.enumeration_date, p.deactivation_date, p.years_since_enumeration
FROM p LEFT JOIN t ON t.taxonomy_code = p.primary_taxonomy_code
"""


def _history_sql() -> str:
    from caremart.sources.registry import REGISTRY_SQL
    tracked = ["primary_taxonomy_code", "practice_state", "practice_zip5", "is_active", "entity_type"]
    lags = ", ".join(f"lag({c}) OVER w AS prev_{c}" for c in tracked)
    changed = " OR ".join(f"{c} IS DISTINCT FROM prev_{c}" for c in tracked)
    firsts = ", ".join(f"first({c} ORDER BY snapshot_date) AS {c}" for c in tracked)
    return f"""
WITH p AS ({REGISTRY_SQL}),
cal AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_s,
               lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_s FROM (SELECT DISTINCT snapshot_date FROM p)),
r AS (SELECT p.npi, p.snapshot_date, {', '.join('p.' + c for c in tracked)}, cal.prev_s, cal.next_s,
             lag(p.snapshot_date) OVER w AS prev_seen, {lags}
      FROM p JOIN cal USING (snapshot_date) WINDOW w AS (PARTITION BY p.npi ORDER BY p.snapshot_date)),
g AS (SELECT *, sum(CASE WHEN prev_seen IS NULL OR prev_seen IS DISTINCT FROM prev_s OR {changed} THEN 1 ELSE 0 END)
                  OVER (PARTITION BY npi ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING) AS period FROM r)
SELECT npi || '|' || strftime(min(snapshot_date), '%Y-%m-%d') AS scd_id, npi, {firsts},
       min(snapshot_date) AS valid_from, last(next_s ORDER BY snapshot_date) AS valid_to
FROM g GROUP BY npi, period
"""


def _history_profile_sql() -> str:
    from caremart.sources.code_sets import TAXONOMY_SQL
    return f"""
WITH h AS ({HISTORY_SQL}), t AS ({TAXONOMY_SQL})
SELECT h.npi, CAST(row_number() OVER w AS INTEGER) AS version_number, h.valid_from, h.valid_to,
       h.valid_to IS NULL AS is_current,
       CAST(date_diff('day', h.valid_from, coalesce(h.valid_to, DATE '2025-01-06')) AS INTEGER) AS days_in_version,
       h.practice_state, h.primary_taxonomy_code, t.display_name AS specialty_display_name,
       lag(h.practice_state) OVER w AS previous_state, lag(h.primary_taxonomy_code) OVER w AS previous_taxonomy_code,
       coalesce(lag(h.practice_state) OVER w <> h.practice_state, false) AS state_changed,
       coalesce(lag(h.primary_taxonomy_code) OVER w <> h.primary_taxonomy_code, false) AS taxonomy_changed,
       h.is_active
FROM h LEFT JOIN t ON t.taxonomy_code = h.primary_taxonomy_code
WINDOW w AS (PARTITION BY h.npi ORDER BY h.valid_from)
"""


def _profile_sql() -> str:
    return f"""
WITH a AS ({ACTIVE_SQL}),
s AS (SELECT * FROM ({SERVICES_BY_YEAR_SQL}) WHERE data_year = 2022),
p AS (SELECT * FROM ({PRESCRIPTIONS_BY_YEAR_SQL}) WHERE data_year = 2022),
h AS (SELECT npi, count(*) AS version_count, min(valid_from) AS first_seen, count(DISTINCT practice_state) AS state_count,
             count(DISTINCT primary_taxonomy_code) AS specialty_count FROM ({HISTORY_SQL}) GROUP BY npi)
SELECT a.npi, a.display_name, a.entity_type, a.gender, a.practice_state, a.state_name, a.specialty_display_name,
       coalesce(s.provider_type, a.specialty_classification) AS provider_type, s.rendering_npi IS NOT NULL AS has_part_b,
       p.prescriber_npi IS NOT NULL AS has_part_d, s.total_services, s.total_medicare_payments, s.unique_hcpcs_count,
       p.total_claims, p.total_drug_cost, p.generic_pct, p.opioid_claims, p.is_high_opioid_prescriber,
       coalesce(h.version_count, 1) AS version_count, h.first_seen, coalesce(h.state_count, 1) AS state_count,
       coalesce(h.specialty_count, 1) AS specialty_count
FROM a LEFT JOIN s ON s.rendering_npi = a.npi LEFT JOIN p ON p.prescriber_npi = a.npi LEFT JOIN h ON h.npi = a.npi
"""


# Reference SQL (DuckDB, over the raw tables) of the active providers, the history, the
# numbered history and the provider profile.
ACTIVE_SQL = _active_sql()
HISTORY_SQL = _history_sql()
HISTORY_PROFILE_SQL = _history_profile_sql()
PROFILE_SQL = _profile_sql()
