"""Builders of SQL text (DuckDB dialect) for the reference queries that state what a job
returns independently of its Spark plan. They mirror the cleaning rules of
``caremart.functions.text`` and ``caremart.functions.numbers``.
"""

from __future__ import annotations

NA = ("", "NA", "N/A")


def strip(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def clean(c: str, tokens=("",)) -> str:
    s = strip(c)
    toks = ", ".join("'" + t.replace("'", "''") + "'" for t in tokens)
    return f"(CASE WHEN {s} IN ({toks}) THEN NULL ELSE {s} END)"


def upper_clean(c: str, tokens=NA) -> str:
    return f"upper({clean(c, tokens)})"


def npi(c: str, tokens=NA) -> str:
    s = clean(c, tokens)
    return (f"(CASE WHEN regexp_full_match({s}, '[0-9]{{1,9}}') THEN lpad({s}, 10, '0') "
            f"WHEN regexp_full_match({s}, '[0-9]{{10}}') THEN {s} END)")


def number(c: str, tokens=NA) -> str:
    return f"TRY_CAST({clean(c, tokens)} AS DECIMAL(38,12))"


def count(c: str, tokens=NA) -> str:
    n = number(c, tokens)
    return f"(CASE WHEN {n} = floor({n}) THEN CAST({n} AS BIGINT) END)"


def pad(c: str, width: int) -> str:
    return f"(CASE WHEN length({c}) < {width} THEN lpad({c}, {width}, '0') ELSE {c} END)"


def state_fips_case(c: str) -> str:
    from caremart.functions.geo_codes import STATE_FIPS
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in STATE_FIPS.items())
    return f"(CASE {c} {whens} END)"


def ratio(num: str, den: str, scale: int, dtype: str) -> str:
    return f"CAST(CASE WHEN {den} > 0 THEN round(CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE), {scale}) END AS {dtype})"


def pct(num: str, den: str, scale: int, dtype: str) -> str:
    return (f"CAST(CASE WHEN {den} > 0 THEN round(100.0 * CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE), {scale}) "
            f"END AS {dtype})")


def date_mdy(c: str) -> str:
    """MM/dd/yyyy text (one- or two-digit month and day) to a date; NULL when unparsable."""
    return f"CAST(try_strptime({clean(c)}, '%m/%d/%Y') AS DATE)"


def date_any(c: str) -> str:
    s = clean(c)
    return (f"coalesce(CAST(try_strptime({s}, '%Y-%m-%d') AS DATE), CAST(try_strptime({s}, '%m/%d/%Y') AS DATE), "
            f"CASE WHEN regexp_full_match({s}, '[0-9]{{8}}') THEN CAST(try_strptime({s}, '%Y%m%d') AS DATE) END)")


def money(c: str) -> str:
    """Dollar text ("$12,345.67", "Not Available") to a wide decimal."""
    s = f"trim(regexp_replace(regexp_replace({clean(c, NA)}, 'Not Available', '', 'g'), '[$,]', '', 'g'))"
    return f"TRY_CAST(CASE WHEN {s} <> '' THEN {s} END AS DECIMAL(38,12))"


def mode_cte(name: str, source: str, keys: list[str], col: str) -> str:
    """CTE ``name``(keys..., v): most frequent non-NULL ``col`` per keys, ties to the lowest."""
    k = ", ".join(keys)
    return (f"{name} AS (SELECT {k}, v FROM (SELECT {k}, {col} AS v, row_number() OVER "
            f"(PARTITION BY {k} ORDER BY count(*) DESC, {col}) AS rn FROM {source} WHERE {col} IS NOT NULL "
            f"GROUP BY {k}, {col}) WHERE rn = 1)")


def census_case(fips: str, field: int) -> str:
    """State name (0), Census region (1) or division (2) of a two-digit state FIPS code."""
    from caremart.functions.geo_codes import STATE_CENSUS
    whens = " ".join(f"WHEN '{k}' THEN '{v[field]}'" for k, v in STATE_CENSUS.items())
    return f"(CASE {fips} {whens} END)"


def round_div(num: str, den: str, scale: int, dtype: str, factor: str = "") -> str:
    """``factor * num / den`` rounded half away from zero; NULL unless ``den > 0``."""
    mult = f"{factor} * " if factor else ""
    return (f"CAST(CASE WHEN {den} > 0 THEN round({mult}CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE), {scale}) "
            f"END AS {dtype})")
