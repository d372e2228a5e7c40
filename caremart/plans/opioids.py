"""Opioid prescribing marts: state shares and per-prescriber ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caremart.functions.geo_codes import state_fips, state_name
from caremart.functions.numbers import SUM_MONEY, pct, ratio
from caremart.plans.common import numbered_page, validate_range


def by_state(prescriptions: DataFrame) -> DataFrame:
    """Prescribers, opioid and high-opioid prescribers and opioid shares per state and year."""
    agg = prescriptions.where(F.col("state").isNotNull()).groupBy("state", "data_year").agg(
        F.count(F.lit(1)).alias("total_prescribers"),
        F.count_if(F.col("has_opioid_prescriptions")).alias("opioid_prescribers"),
        F.count_if(F.col("is_high_opioid_prescriber")).alias("high_opioid_prescribers"),
        F.sum("total_claims").alias("total_claims"),
        F.sum("opioid_claims").alias("opioid_claims"),
        F.sum("total_drug_cost").cast(SUM_MONEY).alias("total_drug_cost"),
        F.sum("opioid_cost").cast(SUM_MONEY).alias("opioid_cost"))
    fips = state_fips(F.col("state"))
    return agg.select(
        "state", fips.alias("state_fips"), state_name(fips).alias("state_name"), "data_year",
        "total_prescribers", "opioid_prescribers", "high_opioid_prescribers", "total_claims",
        "opioid_claims", "total_drug_cost", "opioid_cost",
        pct("opioid_prescribers", "total_prescribers", 2, "decimal(6,2)").alias("opioid_prescriber_pct"),
        pct("opioid_claims", "total_claims", 2, "decimal(6,2)").alias("opioid_claim_pct"),
        pct("opioid_cost", "total_drug_cost", 2, "decimal(6,2)").alias("opioid_cost_pct"),
        ratio("opioid_claims", "opioid_prescribers", 1, "decimal(12,1)").alias("claims_per_opioid_prescriber"))


def gapped_rank(df: DataFrame, group: list[str], value: str, out: str = "rank") -> DataFrame:
    """``1 + number of rows of the same group with a strictly larger value``.

    Computed over the distinct values of each group rather than its rows: rows are
    counted per (group, value), a running total over those few distinct values gives the
    rank, and it is joined back NULL-safely. A group holding most rows never has to be
    sorted in one task.
    """
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_cnt"))
    w = (Window.partitionBy(*group).orderBy(F.col(value).desc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, -1))
    ranks = counts.select(*[F.col(g).alias(f"_r_{g}") for g in group], F.col(value).alias("_r_v"),
                          (F.coalesce(F.sum("_cnt").over(w), F.lit(0)) + 1).cast("int").alias(out))
    cond = [df[g].eqNullSafe(ranks[f"_r_{g}"]) for g in group] + [df[value].eqNullSafe(ranks["_r_v"])]
    return df.join(ranks, cond, "inner").drop(*[f"_r_{g}" for g in group], "_r_v")


def prescriber_ranks(prescriptions: DataFrame, active: DataFrame) -> DataFrame:
    """Every opioid prescriber per year with identity and gapped rank by opioid claims in state."""
    rows = prescriptions.where(F.col("opioid_claims") > 0).select(
        "prescriber_npi", "data_year", "state", "opioid_claims", "opioid_cost", "opioid_pct",
        "total_claims", "is_high_opioid_prescriber")
    ident = active.select(F.col("npi").alias("prescriber_npi"), "display_name", "practice_state",
                          "specialty_display_name")
    ranked = gapped_rank(rows, ["state", "data_year"], "opioid_claims", "state_rank")
    j = ranked.join(ident, "prescriber_npi", "left")
    return j.select("prescriber_npi", "data_year", "state", "display_name", "practice_state",
                    "specialty_display_name", "opioid_claims", "opioid_cost", "opioid_pct",
                    "total_claims", "is_high_opioid_prescriber", "state_rank")


def top_prescribers(ranks: DataFrame, year: int, state: str | None = None, limit: int = 100) -> DataFrame:
    """A year's top opioid prescribers, optionally in one registry practice state."""
    limit = validate_range(limit, 1, 500, "limit")
    rows = ranks.where(F.col("data_year") == year)
    if state is not None:
        rows = rows.where(F.col("practice_state") == state.strip().upper())
    order = [F.col("opioid_claims").desc_nulls_last(), F.col("prescriber_npi").asc()]
    out = numbered_page(rows, order, 0, limit)
    return out.select(F.col("position").cast("int").alias("position"), "prescriber_npi", "display_name",
                      "practice_state", "opioid_claims", "opioid_pct", "state_rank")


def distinct_prescribers_approx(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct prescribers per drug (upper-cased generic name) and year.

    HyperLogLog++ sketches merge across executors; ``rsd`` = 0.01 keeps the error well
    within 5% at 95% confidence. State counts and claim totals are exact.
    """
    g = lines.where(F.col("generic_name").isNotNull()).withColumn("generic_name", F.upper("generic_name"))
    return g.groupBy("generic_name", "data_year").agg(
        F.approx_count_distinct("prescriber_npi", rsd).cast("double").alias("prescriber_count"),
        F.size(F.collect_set("prescriber_state")).cast("bigint").alias("state_count"),
        F.sum("total_claim_count").alias("total_claims"))


def _by_state_sql() -> str:
    from caremart.functions import sql_text as S
    from caremart.plans.providers import PRESCRIPTIONS_BY_YEAR_SQL
    fips = S.state_fips_case("state")
    return f"""
WITH p AS ({PRESCRIPTIONS_BY_YEAR_SQL}),
a AS (
  SELECT state, data_year, count(*) AS total_prescribers,
         count(*) FILTER (WHERE has_opioid_prescriptions) AS opioid_prescribers,
         count(*) FILTER (WHERE is_high_opioid_prescriber) AS high_opioid_prescribers,
         CAST(sum(total_claims) AS BIGINT) AS total_claims, CAST(sum(opioid_claims) AS BIGINT) AS opioid_claims,
         CAST(sum(total_drug_cost) AS DECIMAL(28,2)) AS total_drug_cost,
         CAST(sum(opioid_cost) AS DECIMAL(28,2)) AS opioid_cost
  FROM p WHERE state IS NOT NULL GROUP BY state, data_year)
SELECT state, {fips} AS state_fips, {S.census_case(fips, 0)} AS state_name, data_year, total_prescribers,
       opioid_prescribers, high_opioid_prescribers, total_claims, opioid_claims, total_drug_cost, opioid_cost,
       {S.round_div('opioid_prescribers', 'total_prescribers', 2, 'DECIMAL(6,2)', '100.0')} AS opioid_prescriber_pct,
       {S.round_div('opioid_claims', 'total_claims', 2, 'DECIMAL(6,2)', '100.0')} AS opioid_claim_pct,
       {S.round_div('opioid_cost', 'total_drug_cost', 2, 'DECIMAL(6,2)', '100.0')} AS opioid_cost_pct,
       {S.round_div('opioid_claims', 'opioid_prescribers', 1, 'DECIMAL(12,1)')} AS claims_per_opioid_prescriber
FROM a
"""


# Reference SQL (DuckDB, over the raw prescriptions) of ``by_state``.
OPIOID_BY_STATE_SQL = _by_state_sql()


def _ranks_sql() -> str:
    from caremart.plans.providers import ACTIVE_SQL, PRESCRIPTIONS_BY_YEAR_SQL
    return f"""
WITH p AS (SELECT * FROM ({PRESCRIPTIONS_BY_YEAR_SQL}) WHERE opioid_claims > 0),
a AS ({ACTIVE_SQL})
SELECT p.prescriber_npi, p.data_year, p.state, a.display_name, a.practice_state, a.specialty_display_name,
       p.opioid_claims, p.opioid_cost, p.opioid_pct, p.total_claims, p.is_high_opioid_prescriber,
       CAST(rank() OVER (PARTITION BY p.state, p.data_year ORDER BY p.opioid_claims DESC) AS INTEGER) AS state_rank
FROM p LEFT JOIN a ON a.npi = p.prescriber_npi
"""


def _top_sql() -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY opioid_claims DESC NULLS LAST, prescriber_npi) AS INTEGER) AS position,
       prescriber_npi, display_name, practice_state, opioid_claims, opioid_pct, state_rank
FROM ({RANKS_SQL}) WHERE data_year = 2022
ORDER BY position LIMIT 100
"""


# Reference SQL (DuckDB, over the raw tables) of the prescriber ranks and 2022's top 100.
RANKS_SQL = _ranks_sql()
TOP_PRESCRIBERS_SQL = _top_sql()
