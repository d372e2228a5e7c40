"""Prescriptions (Part D): prescriber x drug x year, with brand, opioid and unit-cost fields."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.functions.frames import distinct_rows
from caremart.functions.numbers import MONEY, count_of_clean, number_of_clean, ratio_even, round_even
from caremart.functions.text import NA_TOKENS, clean, clean_all, npi_of_clean
from caremart.operators import quality as Q

SOURCE = "partd"

# Flag spellings that mark an opioid drug line.
OPIOID_FLAGS = ("Y", "1", "True")

OUTPUT_COLUMNS = [
    "prescriber_npi", "prescriber_last_name", "prescriber_first_name", "prescriber_state",
    "specialty_description", "drug_name", "generic_name", "total_claim_count", "total_day_supply",
    "total_drug_cost", "total_beneficiary_count", "is_opioid", "is_generic", "is_brand",
    "cost_per_claim", "cost_per_day", "data_year",
]

QUARANTINE_REASONS = {
    "drug_name_not_null": "drug_name failed drug_name_not_null",
    "prescriber_npi_format": "prescriber_npi failed prescriber_npi_format",
}


def rule_suite(min_rows: int = 0, max_rows: int = 1 << 62) -> Q.Suite:
    return Q.Suite(SOURCE, (
        Q.RequiredColumns(expected=("prescriber_npi", "drug_name", "data_year")),
        Q.NotNull(column="drug_name", severity=Q.WARN),
        Q.Format(column="prescriber_npi", pattern=r"^\d{10}$", severity=Q.WARN),
        Q.RowCount(min_rows=min_rows, max_rows=max_rows, severity=Q.WARN),
    ))


def conform_cleaned(df: DataFrame) -> DataFrame:
    """Typed columns from lines whose text is already cleaned (``clean_all``)."""
    is_generic = F.coalesce(F.lower("drug_name") == F.lower("generic_name"), F.lit(False))
    # Numbers are parsed in a projection of their own, as the unit costs read them again.
    typed = df.withColumns({
        "total_claim_count": count_of_clean("total_claim_count"),
        "total_day_supply": count_of_clean("total_day_supply"),
        "total_drug_cost": round_even(number_of_clean("total_drug_cost"), 2, MONEY),
        "is_generic": is_generic,
    })
    cols = {c: F.col(c) for c in OUTPUT_COLUMNS if c in typed.columns} | {
        "prescriber_npi": npi_of_clean("prescriber_npi"),
        "prescriber_state": F.upper("prescriber_state"),
        "total_beneficiary_count": count_of_clean("total_beneficiary_count"),
        "is_opioid": F.coalesce(F.col("is_opioid_flag").isin(list(OPIOID_FLAGS)), F.lit(False)),
        "is_brand": ~F.col("is_generic"),
        "cost_per_claim": ratio_even("total_drug_cost", "total_claim_count", 2, MONEY),
        "cost_per_day": ratio_even("total_drug_cost", "total_day_supply", 2, MONEY),
        "data_year": F.col("data_year").cast("int"),
    }
    return typed.select(*[cols[c].alias(c) for c in OUTPUT_COLUMNS])


def conform_columns(df: DataFrame) -> DataFrame:
    """Typed, cleaned columns of raw lines (no row is dropped here)."""
    return conform_cleaned(clean_all(df, NA_TOKENS))


@dataclass
class PartDLoad:
    lines: DataFrame
    quarantined: DataFrame
    results: DataFrame


def load(raw: DataFrame, run_id: int = -1, min_rows: int = 0, max_rows: int = 1 << 62) -> PartDLoad:
    """Validate, quarantine (NULL drug or invalid NPI) and conform prescription lines."""
    stripped = raw.select(*[(clean(F.col(f.name)) if f.dataType.simpleString() == "string"
                             else F.col(f.name)).alias(f.name) for f in raw.schema.fields])
    results = rule_suite(min_rows, max_rows).evaluate(stripped)
    # Text is cleaned once; both the quarantine rules and the typed columns read the cleaned copies.
    prefix = "_c_"
    both = clean_all(distinct_rows(raw), NA_TOKENS, prefix=prefix, keep=raw.columns)
    masks = [("drug_name_not_null", F.col(prefix + "drug_name").isNull()),
             ("prescriber_npi_format", npi_of_clean(prefix + "prescriber_npi").isNull())]
    kept, bad = Q.quarantine(both, masks, run_id, SOURCE, raw_columns=raw.columns,
                             reasons=QUARANTINE_REASONS)
    cleaned = kept.select(*[F.col(prefix + c).alias(c) for c in raw.columns])
    return PartDLoad(conform_cleaned(cleaned), bad, results)


def _lines_sql() -> str:
    from caremart.functions import sql_text as S
    drug, generic = S.clean("drug_name", S.NA), S.clean("generic_name", S.NA)
    claims, days = S.count("total_claim_count"), S.count("total_day_supply")
    cost = f"CAST(round_even({S.number('total_drug_cost')}, 2) AS DECIMAL(18,2))"
    is_generic = f"coalesce(lower({drug}) = lower({generic}), false)"

    def unit(den):
        return (f"CAST(CASE WHEN {den} <> 0 THEN round_even(CAST({cost} AS DECIMAL(38,12)) / {den}, 2) END "
                f"AS DECIMAL(18,2))")
    return f"""
SELECT {S.npi('prescriber_npi')} AS prescriber_npi,
       {S.clean('prescriber_last_name', S.NA)} AS prescriber_last_name,
       {S.clean('prescriber_first_name', S.NA)} AS prescriber_first_name,
       {S.upper_clean('prescriber_state')} AS prescriber_state,
       {S.clean('specialty_description', S.NA)} AS specialty_description,
       {drug} AS drug_name, {generic} AS generic_name,
       {claims} AS total_claim_count, {days} AS total_day_supply, {cost} AS total_drug_cost,
       {S.count('total_beneficiary_count')} AS total_beneficiary_count,
       coalesce({S.clean('is_opioid_flag')} IN ('Y', '1', 'True'), false) AS is_opioid,
       {is_generic} AS is_generic, NOT {is_generic} AS is_brand,
       {unit(claims)} AS cost_per_claim, {unit(days)} AS cost_per_day,
       CAST(data_year AS INTEGER) AS data_year
FROM (SELECT DISTINCT * FROM partd_prescriptions) raw
WHERE {drug} IS NOT NULL AND {S.npi('prescriber_npi')} IS NOT NULL
"""


# Reference SQL (DuckDB, over the raw table ``partd_prescriptions``): the loaded lines.
PARTD_LINES_SQL = _lines_sql()
