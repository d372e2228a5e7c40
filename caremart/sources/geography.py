"""Geographic spending: national, state and county Medicare spending per year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.functions.numbers import MONEY, PARSE_TYPE, RATE, parse_count, round_even
from caremart.functions.text import clean, pad_left, title_case
from caremart.operators import quality as Q

LEVELS = ("National", "State", "County")
NULL_TOKENS = ("", "*")

PER_CAPITA = ["actual", "standardized", "ip", "op", "snf", "hh", "hospice", "em", "imaging", "dme"]
CATEGORIES = ["ip", "op", "snf", "hh", "hospice", "em", "imaging", "dme"]

OUTPUT_COLUMNS = [
    "data_year", "bene_geo_lvl", "bene_geo_desc", "state_fips", "county_fips", "total_beneficiaries",
    "total_beneficiaries_ffs", "total_beneficiaries_ma", "ma_participation_rate", "total_actual_costs",
    *[f"{p}_per_capita_costs" for p in PER_CAPITA], "readmission_rate", "er_visits_per_1000",
]


def _num(c: str):
    s = F.regexp_replace(clean(c, NULL_TOKENS), r"[$,]", "")
    return s.try_cast(PARSE_TYPE)


def _rate(c: str):
    """Rate text ("0.3512" or "35.1%") as a fraction with 4 places."""
    x = F.regexp_replace(clean(c, NULL_TOKENS), "%", "").try_cast(PARSE_TYPE)
    return round_even(F.when(x > 1, x / 100).otherwise(x), 4, RATE)


def conform(raw: DataFrame) -> DataFrame:
    level = title_case(clean("bene_geo_lvl", NULL_TOKENS))
    code = clean("bene_geo_cd", NULL_TOKENS)
    county = pad_left(code, 5)
    cols = {
        "data_year": F.col("data_year").cast("int"),
        "bene_geo_lvl": level,
        "bene_geo_desc": clean("bene_geo_desc", NULL_TOKENS),
        "state_fips": F.when(level == "State", pad_left(code, 2))
                       .when(level == "County", F.substring(county, 1, 2)),
        "county_fips": F.when(level == "County", county),
        "total_beneficiaries": parse_count("total_beneficiaries", NULL_TOKENS),
        "total_beneficiaries_ffs": parse_count("total_beneficiaries_ffs", NULL_TOKENS),
        "total_beneficiaries_ma": parse_count("total_beneficiaries_ma", NULL_TOKENS),
        "ma_participation_rate": _rate("ma_participation_rate"),
        "total_actual_costs": round_even(_num("total_actual_costs"), 2, MONEY),
        "readmission_rate": _rate("readmission_rate"),
        "er_visits_per_1000": round_even(_num("er_visits_per_1000"), 1, "decimal(10,1)"),
    }
    for p in PER_CAPITA:
        cols[f"{p}_per_capita_costs"] = round_even(_num(f"{p}_per_capita_costs"), 2, MONEY)
    return raw.select(*[cols[c].alias(c) for c in OUTPUT_COLUMNS])


def rule_suite() -> Q.Suite:
    return Q.Suite("geovar", (
        Q.RequiredColumns(expected=("bene_geo_lvl", "data_year")),
        Q.ValueSet(column="bene_geo_lvl", allowed=LEVELS, severity=Q.WARN),
    ))


def _geo_sql() -> str:
    from caremart.functions import sql_text as S
    tokens = NULL_TOKENS
    level = f"(CASE lower({S.clean('bene_geo_lvl', tokens)}) WHEN 'national' THEN 'National' WHEN 'state' THEN 'State' " \
            f"WHEN 'county' THEN 'County' ELSE {S.clean('bene_geo_lvl', tokens)} END)"
    code = S.clean("bene_geo_cd", tokens)
    county = S.pad(code, 5)

    def num(c):
        return f"TRY_CAST(regexp_replace({S.clean(c, tokens)}, '[$,]', '', 'g') AS DECIMAL(38,12))"

    def rate(c):
        x = f"TRY_CAST(replace({S.clean(c, tokens)}, '%', '') AS DECIMAL(38,12))"
        return f"CAST(round_even(CASE WHEN {x} > 1 THEN {x} / 100 ELSE {x} END, 4) AS DECIMAL(7,4))"

    def cnt(c):
        n = S.number(c, tokens)
        return f"(CASE WHEN {n} = floor({n}) THEN CAST({n} AS BIGINT) END)"
    per_capita = ", ".join(f"CAST(round_even({num(p + '_per_capita_costs')}, 2) AS DECIMAL(18,2)) AS {p}_per_capita_costs"
                           for p in PER_CAPITA)
    return f"""
SELECT CAST(data_year AS INTEGER) AS data_year, {level} AS bene_geo_lvl,
       {S.clean('bene_geo_desc', tokens)} AS bene_geo_desc,
       CASE WHEN {level} = 'State' THEN {S.pad(code, 2)} WHEN {level} = 'County' THEN substr({county}, 1, 2) END AS state_fips,
       CASE WHEN {level} = 'County' THEN {county} END AS county_fips,
       {cnt('total_beneficiaries')} AS total_beneficiaries, {cnt('total_beneficiaries_ffs')} AS total_beneficiaries_ffs,
       {cnt('total_beneficiaries_ma')} AS total_beneficiaries_ma, {rate('ma_participation_rate')} AS ma_participation_rate,
       CAST(round_even({num('total_actual_costs')}, 2) AS DECIMAL(18,2)) AS total_actual_costs, {per_capita},
       {rate('readmission_rate')} AS readmission_rate,
       CAST(round_even({num('er_visits_per_1000')}, 1) AS DECIMAL(10,1)) AS er_visits_per_1000
FROM geo_spending
"""


# Reference SQL (DuckDB, over the raw table ``geo_spending``) of the conformed rows.
GEO_SQL = _geo_sql()
