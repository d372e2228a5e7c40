"""Physician services (Part B): provider x procedure x place of service x year.

The publisher gives dollar amounts as **averages per service**; totals are rebuilt as
unrounded average x number of services, so they can be summed across providers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.functions.frames import distinct_rows
from caremart.functions.geo_codes import state_fips
from caremart.functions.numbers import (MONEY, SERVICES, UNROUNDED_TYPE, count_of_clean,
                                        number_of_clean, round_even)
from caremart.functions.text import NA_TOKENS, clean, clean_all, npi_of_clean
from caremart.operators import quality as Q

SOURCE = "partb"

RAW_COLUMNS = [
    "rendering_npi", "rendering_npi_name", "entity_type", "hcpcs_code", "hcpcs_description",
    "hcpcs_drug_indicator", "place_of_service", "number_of_services", "number_of_beneficiaries",
    "avg_submitted_charge", "avg_medicare_allowed", "avg_medicare_payment",
    "avg_medicare_standardized", "provider_type", "provider_state", "provider_zip5",
    "medicare_participation", "data_year",
]
REQUIRED_COLUMNS = ("rendering_npi", "hcpcs_code", "data_year")
KEY = ("rendering_npi", "hcpcs_code", "place_of_service", "data_year")
AVERAGES = ["submitted_charge", "medicare_allowed", "medicare_payment", "medicare_standardized"]

OUTPUT_COLUMNS = [
    "rendering_npi", "entity_type", "hcpcs_code", "hcpcs_description", "hcpcs_drug_indicator",
    "place_of_service", "number_of_services", "number_of_beneficiaries",
    "avg_submitted_charge", "avg_medicare_allowed", "avg_medicare_payment",
    "avg_medicare_standardized", "total_submitted_charge", "total_medicare_allowed",
    "total_medicare_payment", "total_medicare_standardized", "provider_type", "provider_state",
    "state_fips", "provider_zip5", "data_year",
]

# Row rules of the load, in the order a failing row is attributed.
QUARANTINE_REASONS = {
    "hcpcs_code_not_null": "hcpcs_code failed hcpcs_code_not_null",
    "rendering_npi_format": "rendering_npi failed rendering_npi_format",
}


def strip_text(raw: DataFrame) -> DataFrame:
    """Strip white space from every text column; empty text becomes NULL."""
    return raw.select(*[
        (clean(F.col(f.name)) if f.dataType.simpleString() == "string" else F.col(f.name)).alias(f.name)
        for f in raw.schema.fields])


def rule_suite(min_rows: int = 0, max_rows: int = 1 << 62, null_rate: float = 0.05) -> Q.Suite:
    """The service-line rule suite, in reporting order."""
    return Q.Suite(SOURCE, (
        Q.RequiredColumns(expected=REQUIRED_COLUMNS),
        Q.NotNull(column="hcpcs_code", severity=Q.BLOCK),
        Q.Format(column="rendering_npi", pattern=r"^\d{10}$", severity=Q.WARN),
        Q.Unique(columns=KEY, rule_name="key_unique", severity=Q.BLOCK),
        Q.RowCount(min_rows=min_rows, max_rows=max_rows, severity=Q.WARN),
        Q.NullRate(column="avg_medicare_payment", max_rate=null_rate, severity=Q.WARN),
    ))


def load_suite(min_rows: int = 0, max_rows: int = 1 << 62, null_rate: float = 0.05) -> Q.Suite:
    """Gate of the load: only missing headers block; row rules warn and their failing rows
    are quarantined, and repeated keys are reported while exact repeats load once."""
    return Q.Suite(SOURCE, (
        Q.RequiredColumns(expected=REQUIRED_COLUMNS),
        Q.NotNull(column="hcpcs_code", severity=Q.WARN),
        Q.Format(column="rendering_npi", pattern=r"^\d{10}$", severity=Q.WARN),
        Q.Unique(columns=KEY, rule_name="key_unique", severity=Q.WARN),
        Q.RowCount(min_rows=min_rows, max_rows=max_rows, severity=Q.WARN),
        Q.NullRate(column="avg_medicare_payment", max_rate=null_rate, severity=Q.WARN),
    ))


def validate(raw: DataFrame, min_rows: int = 0, max_rows: int = 1 << 62) -> DataFrame:
    """One result row per rule over the stripped raw lines."""
    return rule_suite(min_rows, max_rows).evaluate(strip_text(raw))


def raw_row_masks() -> list:
    """Quarantine masks on raw lines: missing procedure code, then malformed NPI."""
    code = clean(F.col("hcpcs_code"))
    npi = clean(F.col("rendering_npi"))
    return [("hcpcs_code_not_null", code.isNull()),
            ("rendering_npi_format", npi.isNull() | ~npi.rlike(r"^[0-9]{10}$"))]


def quarantine_rows(raw: DataFrame, run_id: int = -1, enabled: bool = True) -> DataFrame:
    """Raw lines failing a row rule, once each, under the first rule they fail."""
    _, bad = Q.quarantine(distinct_rows(raw), raw_row_masks(), run_id, SOURCE,
                          raw_columns=raw.columns, reasons=QUARANTINE_REASONS, enabled=enabled)
    return bad


def conform_cleaned(df: DataFrame) -> DataFrame:
    """Typed columns from lines whose text is already cleaned (``clean_all``)."""
    services_raw = number_of_clean("number_of_services")
    services_exact = services_raw.try_cast("decimal(13,2)")
    cols = {
        "rendering_npi": npi_of_clean("rendering_npi"),
        "entity_type": F.col("entity_type"),
        "hcpcs_code": F.upper("hcpcs_code"),
        "hcpcs_description": F.col("hcpcs_description"),
        "hcpcs_drug_indicator": F.col("hcpcs_drug_indicator"),
        "place_of_service": F.col("place_of_service"),
        "number_of_services": round_even(services_raw, 1, SERVICES),
        "number_of_beneficiaries": count_of_clean("number_of_beneficiaries"),
    }
    for name in AVERAGES:
        avg = number_of_clean(f"avg_{name}")
        cols[f"avg_{name}"] = round_even(avg, 2, MONEY)
        cols[f"total_{name}"] = round_even(avg.try_cast(UNROUNDED_TYPE) * services_exact, 2, MONEY)
    state = F.upper("provider_state")
    cols["provider_type"] = F.col("provider_type")
    cols["provider_state"] = state
    cols["state_fips"] = state_fips(state)
    cols["provider_zip5"] = F.col("provider_zip5")
    cols["data_year"] = F.col("data_year").cast("int")
    return df.select(*[cols[c].alias(c) for c in OUTPUT_COLUMNS])


def conform_columns(df: DataFrame) -> DataFrame:
    """Typed, cleaned columns of raw lines (no row is dropped here)."""
    return conform_cleaned(clean_all(df, NA_TOKENS))


@dataclass
class PartBLoad:
    """Result of loading service lines: typed rows, quarantined rows, rule results."""

    lines: DataFrame
    quarantined: DataFrame
    results: DataFrame


def load(raw: DataFrame, run_id: int = -1, min_rows: int = 0, max_rows: int = 1 << 62,
         quarantine_enabled: bool = True) -> PartBLoad:
    """Validate, quarantine and conform raw service lines (lazy; nothing is written).

    Exact repeated raw lines load once. Lines whose code or cleaned NPI is NULL are set
    aside under the first rule they fail.
    """
    missing = set(REQUIRED_COLUMNS) - set(raw.columns)
    results = validate(raw, min_rows, max_rows)
    if missing:
        raise Q.ValidationBlocked(f"{SOURCE}: missing required columns {sorted(missing)}")
    # Exact repeats are removed on the raw values; text is then cleaned once and both the
    # quarantine rules and the typed columns read the cleaned copies.
    prefix = "_c_"
    both = clean_all(distinct_rows(raw), NA_TOKENS, prefix=prefix, keep=raw.columns)
    masks = [("hcpcs_code_not_null", F.col(prefix + "hcpcs_code").isNull()),
             ("rendering_npi_format", npi_of_clean(F.col(prefix + "rendering_npi")).isNull())]
    kept, bad = Q.quarantine(both, masks, run_id, SOURCE, raw_columns=raw.columns,
                             reasons=QUARANTINE_REASONS, enabled=quarantine_enabled)
    cleaned = kept.select(*[F.col(prefix + c).alias(c) for c in raw.columns])
    return PartBLoad(conform_cleaned(cleaned), bad, results)


def conformed_lines(raw: DataFrame) -> DataFrame:
    """The typed, de-duplicated, quarantine-filtered service lines."""
    return load(raw).lines


def _lines_sql() -> str:
    from caremart.functions import sql_text as S
    svc = S.number("number_of_services")
    totals = ",\n       ".join(
        f"CAST(round_even(TRY_CAST({S.number('avg_' + n)} AS DECIMAL(24,12)) * "
        f"TRY_CAST({svc} AS DECIMAL(13,2)), 2) AS DECIMAL(18,2)) AS total_{n}" for n in AVERAGES)
    avgs = ",\n       ".join(
        f"CAST(round_even({S.number('avg_' + n)}, 2) AS DECIMAL(18,2)) AS avg_{n}" for n in AVERAGES)
    state = S.upper_clean("provider_state")
    return f"""
SELECT {S.npi('rendering_npi')} AS rendering_npi,
       {S.clean('entity_type', S.NA)} AS entity_type,
       {S.upper_clean('hcpcs_code')} AS hcpcs_code,
       {S.clean('hcpcs_description', S.NA)} AS hcpcs_description,
       {S.clean('hcpcs_drug_indicator', S.NA)} AS hcpcs_drug_indicator,
       {S.clean('place_of_service', S.NA)} AS place_of_service,
       CAST(round_even({svc}, 1) AS DECIMAL(12,1)) AS number_of_services,
       {S.count('number_of_beneficiaries')} AS number_of_beneficiaries,
       {avgs},
       {totals},
       {S.clean('provider_type', S.NA)} AS provider_type,
       {state} AS provider_state,
       {S.state_fips_case(state)} AS state_fips,
       {S.clean('provider_zip5', S.NA)} AS provider_zip5,
       CAST(data_year AS INTEGER) AS data_year
FROM (SELECT DISTINCT * FROM partb_services) raw
WHERE {S.upper_clean('hcpcs_code')} IS NOT NULL AND {S.npi('rendering_npi')} IS NOT NULL
"""


# Reference SQL (DuckDB, over the raw table ``partb_services``): the loaded service lines.
PARTB_LINES_SQL = _lines_sql()


def _quarantine_sql() -> str:
    from caremart.functions import sql_text as S
    code, npi = S.clean("hcpcs_code"), S.clean("rendering_npi")
    rule = (f"CASE WHEN {code} IS NULL THEN 'hcpcs_code_not_null' "
            f"WHEN {npi} IS NULL OR NOT regexp_full_match({npi}, '[0-9]{{10}}') THEN 'rendering_npi_format' END")
    fields = ", ".join(f"'{c}', {c}" for c in RAW_COLUMNS)
    return f"""
WITH r AS (SELECT DISTINCT * FROM partb_services), q AS (SELECT *, {rule} AS rule_name FROM r)
SELECT CAST(-1 AS BIGINT) AS run_id, 'partb' AS source, rule_name,
       CASE rule_name WHEN 'hcpcs_code_not_null' THEN 'hcpcs_code failed hcpcs_code_not_null'
            ELSE 'rendering_npi failed rendering_npi_format' END AS reason,
       CAST(json_object({fields}) AS VARCHAR) AS row_json, CAST(data_year AS INTEGER) AS data_year
FROM q WHERE rule_name IS NOT NULL
"""


# Reference SQL (DuckDB, over the raw table): raw lines set aside by the row rules.
QUARANTINE_SQL = _quarantine_sql()


def _validate_sql(min_rows: int = 0, max_rows: int = 1 << 62, null_rate: float = 0.05) -> str:
    from caremart.functions import sql_text as S
    c = {k: S.clean(k) for k in ("rendering_npi", "hcpcs_code", "place_of_service", "avg_medicare_payment")}
    key = f"{c['rendering_npi']}, {c['hcpcs_code']}, {c['place_of_service']}, data_year"
    required = str(list(REQUIRED_COLUMNS)).replace("'", "''")
    rng = f"[{min_rows:,}, {max_rows:,}]"
    return f"""
WITH s AS (SELECT {c['rendering_npi']} AS npi, {c['hcpcs_code']} AS code, {c['avg_medicare_payment']} AS pay
           FROM partb_services),
k AS (SELECT count(*) AS n FROM partb_services GROUP BY {key} HAVING count(*) > 1),
a AS (SELECT count(*) AS total, count(*) FILTER (WHERE code IS NULL) AS null_code,
             count(npi) AS npis, count(*) FILTER (WHERE npi IS NOT NULL AND NOT regexp_full_match(npi, '\\d{{10}}')) AS bad_npi,
             count(*) FILTER (WHERE pay IS NULL) AS null_pay FROM s),
r AS (
  SELECT 'required_columns' AS rule_name, 'BLOCK' AS severity, true AS passed, 'all_present' AS metric_value,
         '{required}' AS threshold, CAST(0 AS BIGINT) AS rows_affected FROM a
  UNION ALL SELECT 'hcpcs_code_not_null', 'BLOCK', null_code = 0, CAST(null_code AS VARCHAR), '0', null_code FROM a
  UNION ALL SELECT 'rendering_npi_format', 'WARN', bad_npi = 0, CAST(bad_npi AS VARCHAR), 'pattern=^\\d{{10}}$', bad_npi
            FROM a WHERE npis > 0
  UNION ALL SELECT 'key_unique', 'BLOCK', coalesce(sum(n), 0) = 0, CAST(coalesce(sum(n), 0) AS VARCHAR), '0',
            CAST(coalesce(sum(n), 0) AS BIGINT) FROM k
  UNION ALL SELECT 'row_count_range', 'WARN', total BETWEEN {min_rows} AND {max_rows}, CAST(total AS VARCHAR), '{rng}',
            CASE WHEN total BETWEEN {min_rows} AND {max_rows} THEN 0 ELSE total END FROM a
  UNION ALL SELECT 'avg_medicare_payment_null_rate', 'WARN',
            CASE WHEN total > 0 THEN round_even(CAST(null_pay AS DECIMAL(20,0)) / total, 4) ELSE 0 END <= {null_rate},
            printf('%.4f', CASE WHEN total > 0 THEN round_even(CAST(null_pay AS DECIMAL(20,0)) / total, 4) ELSE 0 END),
            '<={null_rate:.4f}', null_pay FROM a)
SELECT r.*, NOT bool_or(severity = 'BLOCK' AND NOT passed) OVER () AS suite_passed FROM r
"""


# Reference SQL (DuckDB, over the raw table): the service-line rule suite with default bounds.
VALIDATE_SQL = _validate_sql()
