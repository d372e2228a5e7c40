"""Provider registry snapshots: identity, names, taxonomy slots, location and dates.

Each ``snapshot_date`` is one load of the registry. Rows are cleaned, exact repeats count
once, and NPIs that are missing or ambiguous within a snapshot (several differing rows)
are set aside rather than guessed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caremart.functions.dates import parse_date
from caremart.functions.frames import distinct_rows
from caremart.functions.geo_codes import state_fips
from caremart.functions.text import clean, normalize_npi
from caremart.operators import quality as Q

SOURCE = "nppes"

UPPER_COLUMNS = ("provider_last_name", "provider_first_name", "provider_organization_name",
                 "practice_city", "practice_state")

OUTPUT_COLUMNS = [
    "npi", "snapshot_date", "entity_type", "display_name", "provider_last_name",
    "provider_first_name", "provider_organization_name", "provider_gender_code",
    "practice_city", "practice_state", "state_fips", "practice_zip5", "primary_taxonomy_code",
    "taxonomy_count", "enumeration_date", "deactivation_date", "reactivation_date", "is_active",
    "years_since_enumeration",
]

QUARANTINE_REASONS = {
    "npi_not_null": "npi failed npi_not_null",
    "npi_unique": "npi failed npi_unique",
}


def clean_rows(raw: DataFrame) -> DataFrame:
    """Strip every text value (empty is NULL), normalise the NPI, upper-case names and place."""
    cols = []
    for f in raw.schema.fields:
        c = F.col(f.name)
        if f.name == "npi":
            c = normalize_npi(c, ("",))
        elif f.dataType.simpleString() == "string":
            c = clean(c)
            if f.name in UPPER_COLUMNS:
                c = F.upper(c)
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def _display_name() -> Column:
    last = F.coalesce(F.col("provider_last_name"), F.lit(""))
    first = F.coalesce(F.col("provider_first_name"), F.lit(""))
    cred = F.col("provider_credential")
    person = F.concat(last, F.lit(", "), first,
                      F.when(cred.isNotNull(), F.concat(F.lit(" "), cred)).otherwise(F.lit("")))
    code = F.col("entity_type_code")
    return (F.when(code == "1", person)
             .when(code == "2", F.coalesce(F.col("provider_organization_name"), F.lit("")))
             .otherwise(F.lit("")))


def _primary_taxonomy() -> Column:
    picks = [F.when(F.col(f"taxonomy_primary_switch_{i}") == "Y", F.col(f"taxonomy_code_{i}"))
             for i in (1, 2, 3)]
    return F.coalesce(*picks, F.col("taxonomy_code_1"))


def conform(rows: DataFrame) -> DataFrame:
    """Typed registry columns from cleaned rows."""
    enum = parse_date("enumeration_date")
    deact = parse_date("deactivation_date")
    days = F.datediff(F.col("snapshot_date"), enum)
    years = F.bround(days.cast("decimal(10,0)") / F.lit(365.25).cast("decimal(6,2)"), 1)
    code = F.col("entity_type_code")
    cols = {
        "npi": F.col("npi"),
        "snapshot_date": F.col("snapshot_date").cast("date"),
        "entity_type": F.when(code == "1", "Individual").when(code == "2", "Organization"),
        "display_name": _display_name(),
        "provider_last_name": F.col("provider_last_name"),
        "provider_first_name": F.col("provider_first_name"),
        "provider_organization_name": F.col("provider_organization_name"),
        "provider_gender_code": F.col("provider_gender_code"),
        "practice_city": F.col("practice_city"),
        "practice_state": F.col("practice_state"),
        "state_fips": state_fips(F.col("practice_state")),
        "practice_zip5": F.substring(F.col("practice_zip_full"), 1, 5),
        "primary_taxonomy_code": _primary_taxonomy(),
        "taxonomy_count": sum(F.col(f"taxonomy_code_{i}").isNotNull().cast("int") for i in (1, 2, 3)),
        "enumeration_date": enum,
        "deactivation_date": deact,
        "reactivation_date": parse_date("reactivation_date"),
        "is_active": deact.isNull(),
        "years_since_enumeration": years.cast("decimal(6,1)"),
    }
    return rows.select(*[cols[c].alias(c) for c in OUTPUT_COLUMNS])


@dataclass
class RegistryLoad:
    rows: DataFrame         # cleaned, de-duplicated rows kept by the rules (all raw columns)
    providers: DataFrame    # typed provider rows, one per npi and snapshot
    quarantined: DataFrame


def counted_rows(raw: DataFrame) -> DataFrame:
    """Cleaned distinct rows with ``_rows``, how many of them share the NPI and snapshot."""
    rows = distinct_rows(clean_rows(raw))
    # Rows without an NPI fail another rule, so they are spread out and not counted together.
    spread = F.when(F.col("npi").isNull(), F.xxhash64(*rows.columns))
    per_key = Window.partitionBy("npi", "snapshot_date", spread)
    return rows.withColumn("_rows", F.count(F.lit(1)).over(per_key))


def load(raw: DataFrame, run_id: int = -1) -> RegistryLoad:
    """Clean every snapshot, set aside NULL and ambiguous NPIs, and type the rest."""
    tagged = counted_rows(raw)
    masks = [("npi_not_null", F.col("npi").isNull()),
             ("npi_unique", F.col("_rows") > 1)]
    kept, bad = Q.quarantine(tagged, masks, run_id, SOURCE, raw_columns=raw.columns,
                             reasons=QUARANTINE_REASONS)
    kept = kept.drop("_rows")
    return RegistryLoad(kept, conform(kept), bad)


def taxonomies(rows: DataFrame) -> DataFrame:
    """One row per active provider, snapshot and non-empty taxonomy slot."""
    active = rows.where(parse_date("deactivation_date").isNull())
    slots = F.array(*[
        F.struct(F.lit(i).alias("taxonomy_slot"),
                 F.col(f"taxonomy_code_{i}").alias("taxonomy_code"),
                 F.coalesce(F.col(f"taxonomy_primary_switch_{i}") == "Y", F.lit(False)).alias("is_primary"),
                 (F.col("license_number_1") if i == 1 else F.lit(None).cast("string")).alias("license_number"),
                 (F.col("license_state_1") if i == 1 else F.lit(None).cast("string")).alias("license_state"))
        for i in (1, 2, 3)])
    exploded = active.select("npi", F.col("snapshot_date").cast("date").alias("snapshot_date"),
                             F.inline(slots))
    return (exploded.where(F.col("taxonomy_code").isNotNull())
                    .select("npi", "snapshot_date", "taxonomy_code",
                            F.col("taxonomy_slot").cast("int").alias("taxonomy_slot"),
                            "is_primary", "license_number", "license_state"))


def latest_snapshot(providers: DataFrame) -> DataFrame:
    """Rows of the latest snapshot date (a scalar subquery, evaluated once)."""
    latest = providers.agg(F.max("snapshot_date")).scalar()
    return providers.where(F.col("snapshot_date") == latest)



def _registry_sql() -> str:
    from caremart.functions import sql_text as S
    cols = ["entity_type_code", "provider_credential", "provider_gender_code", "practice_zip_full",
            "taxonomy_code_1", "taxonomy_primary_switch_1", "taxonomy_code_2", "taxonomy_primary_switch_2",
            "taxonomy_code_3", "taxonomy_primary_switch_3", "license_number_1", "license_state_1",
            "enumeration_date", "last_update_date", "deactivation_date", "reactivation_date"]
    cleaned = ", ".join([f"{S.npi('npi', ('',))} AS npi", "snapshot_date"]
                        + [f"upper({S.clean(c)}) AS {c}" for c in UPPER_COLUMNS]
                        + [f"{S.clean(c)} AS {c}" for c in cols])
    enum = "CAST(try_strptime(enumeration_date, '%m/%d/%Y') AS DATE)"
    deact = "CAST(try_strptime(deactivation_date, '%m/%d/%Y') AS DATE)"
    primary = ("coalesce(CASE WHEN taxonomy_primary_switch_1 = 'Y' THEN taxonomy_code_1 END, "
               "CASE WHEN taxonomy_primary_switch_2 = 'Y' THEN taxonomy_code_2 END, "
               "CASE WHEN taxonomy_primary_switch_3 = 'Y' THEN taxonomy_code_3 END, taxonomy_code_1)")
    person = ("coalesce(provider_last_name, '') || ', ' || coalesce(provider_first_name, '') || "
              "CASE WHEN provider_credential IS NOT NULL THEN ' ' || provider_credential ELSE '' END")
    return f"""
WITH c AS (SELECT DISTINCT {cleaned} FROM provider_registry),
k AS (SELECT *, count(*) OVER (PARTITION BY npi, snapshot_date) AS n FROM c WHERE npi IS NOT NULL)
SELECT npi, CAST(snapshot_date AS DATE) AS snapshot_date,
       CASE entity_type_code WHEN '1' THEN 'Individual' WHEN '2' THEN 'Organization' END AS entity_type,
       CASE WHEN entity_type_code = '1' THEN {person} WHEN entity_type_code = '2' THEN coalesce(provider_organization_name, '')
            ELSE '' END AS display_name,
       provider_last_name, provider_first_name, provider_organization_name, provider_gender_code, practice_city,
       practice_state, {S.state_fips_case('practice_state')} AS state_fips, substr(practice_zip_full, 1, 5) AS practice_zip5,
       {primary} AS primary_taxonomy_code,
       CAST((taxonomy_code_1 IS NOT NULL)::INT + (taxonomy_code_2 IS NOT NULL)::INT + (taxonomy_code_3 IS NOT NULL)::INT
            AS INTEGER) AS taxonomy_count,
       {enum} AS enumeration_date, {deact} AS deactivation_date,
       CAST(try_strptime(reactivation_date, '%m/%d/%Y') AS DATE) AS reactivation_date, {deact} IS NULL AS is_active,
       CAST(round_even(CAST(date_diff('day', {enum}, CAST(snapshot_date AS DATE)) AS DECIMAL(10,0)) / 365.25, 1)
            AS DECIMAL(6,1)) AS years_since_enumeration
FROM k WHERE n = 1
"""


def _taxonomies_sql() -> str:
    from caremart.functions import sql_text as S
    slots = " UNION ALL ".join(
        f"SELECT npi, CAST(snapshot_date AS DATE) AS snapshot_date, taxonomy_code_{i} AS taxonomy_code, {i} AS taxonomy_slot, "
        f"coalesce(taxonomy_primary_switch_{i} = 'Y', false) AS is_primary, "
        + ("license_number_1 AS license_number, license_state_1 AS license_state" if i == 1 else
           "CAST(NULL AS VARCHAR) AS license_number, CAST(NULL AS VARCHAR) AS license_state")
        + f" FROM k WHERE n = 1 AND taxonomy_code_{i} IS NOT NULL AND try_strptime(deactivation_date, '%m/%d/%Y') IS NULL"
        for i in (1, 2, 3))
    body = REGISTRY_SQL.split("SELECT npi, CAST(snapshot_date AS DATE) AS snapshot_date,\n       CASE entity_type_code")[0]
    return f"{body}{slots}"


# Reference SQL (DuckDB, over the raw table ``provider_registry``) of the typed provider
# rows and of the taxonomy-slot rows of active providers.
REGISTRY_SQL = _registry_sql()
TAXONOMIES_SQL = _taxonomies_sql()
