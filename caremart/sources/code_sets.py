"""Code lists and fee schedules: taxonomy, physician fees (RVUs), diagnosis-group weights.

These are small dimension tables (thousands of rows, fixed by the publisher rather than
growing with claims volume), so the marts join them without shuffling the fact side
whenever Spark's size estimate allows a broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.functions.numbers import MONEY, RVU, parse_number, round_even
from caremart.functions.text import clean, pad_left
from caremart.operators import quality as Q

# Words in a taxonomy grouping that mark an organization rather than an individual.
ORGANIZATION_WORDS = ("agencies", "suppliers", "group", "hospital", "laboratory", "pharmacy", "facility")

# Title words that make a diagnosis group surgical; all other groups are medical.
SURGICAL_KEYWORDS = ("surgery", "surgical", "procedure", "implant", "graft", "transplant",
                     "amputation", "craniotomy", "hip replacement", "knee replacement",
                     "appendectomy", "cholecystectomy")


def _contains_any(c, words) -> F.Column:
    return F.coalesce(F.lower(c).rlike("|".join(words)), F.lit(False))


def taxonomy_codes(raw: DataFrame) -> DataFrame:
    """Taxonomy list with a display name and an individual-versus-organization flag."""
    code, grouping = clean("code"), clean("grouping")
    classification, specialization = clean("classification"), clean("specialization")
    display = F.when(specialization.isNotNull(),
                     F.concat(classification, F.lit(" - "), specialization)).otherwise(classification)
    return raw.select(
        code.alias("taxonomy_code"), grouping.alias("grouping"),
        classification.alias("classification"), specialization.alias("specialization"),
        clean("definition").alias("definition"), display.alias("display_name"),
        (~_contains_any(grouping, ORGANIZATION_WORDS)).alias("is_individual"))


def taxonomy_rules(min_rows: int = 0, max_rows: int = 1 << 62) -> Q.Suite:
    return Q.Suite("taxonomy", (
        Q.RequiredColumns(expected=("code", "classification")),
        Q.NotNull(column="taxonomy_code"),
        Q.Unique(columns=("taxonomy_code",)),
        Q.RowCount(min_rows=min_rows, max_rows=max_rows, severity=Q.WARN),
    ))


def procedure_fees(raw: DataFrame) -> DataFrame:
    """Fee schedule with total facility and non-facility RVUs and payment amounts."""
    def rvu(c):
        return round_even(parse_number(c), 4, RVU)
    work, fpe, npe, mp = (rvu("work_rvu"), rvu("facility_pe_rvu"), rvu("nonfacility_pe_rvu"),
                          rvu("malpractice_rvu"))
    cf = rvu("conversion_factor")
    z = F.lit(0).cast(RVU)
    total_f = (F.coalesce(work, z) + F.coalesce(fpe, z) + F.coalesce(mp, z)).cast(RVU)
    total_n = (F.coalesce(work, z) + F.coalesce(npe, z) + F.coalesce(mp, z)).cast(RVU)
    return raw.select(
        F.upper(clean("hcpcs_code")).alias("hcpcs_code"),
        F.coalesce(clean("modifier"), F.lit("")).alias("modifier"),
        clean("description").alias("description"),
        clean("status_code").alias("status_code"),
        work.alias("work_rvu"), fpe.alias("facility_pe_rvu"), npe.alias("nonfacility_pe_rvu"),
        mp.alias("malpractice_rvu"), cf.alias("conversion_factor"),
        total_f.alias("total_facility_rvu"), total_n.alias("total_nonfacility_rvu"),
        round_even(total_f * F.coalesce(cf, z), 2, MONEY).alias("facility_payment"),
        round_even(total_n * F.coalesce(cf, z), 2, MONEY).alias("nonfacility_payment"),
        F.col("fee_year").cast("int").alias("fee_year"))


def drg_weights(raw: DataFrame) -> DataFrame:
    """Diagnosis-group weights: padded code, surgical/medical type from title words."""
    title = clean("drg_title")
    return raw.select(
        pad_left(clean("drg_code"), 3).alias("drg_code"),
        title.alias("drg_title"),
        F.when(_contains_any(title, SURGICAL_KEYWORDS), "Surgical").otherwise("Medical").alias("drg_type"),
        parse_number("weight").cast("double").alias("weight"),
        parse_number("geometric_mean_los").cast("double").alias("geometric_mean_los"),
        parse_number("arithmetic_mean_los").cast("double").alias("arithmetic_mean_los"),
        F.col("fiscal_year").cast("int").alias("fiscal_year"))


def _taxonomy_sql() -> str:
    from caremart.functions import sql_text as S
    spec, cls, grp = S.clean("specialization"), S.clean("classification"), S.clean("grouping")
    words = " OR ".join(f"contains(lower({grp}), '{w}')" for w in ORGANIZATION_WORDS)
    return f"""
SELECT {S.clean('code')} AS taxonomy_code, {grp} AS grouping, {cls} AS classification,
       {spec} AS specialization, {S.clean('definition')} AS definition,
       CASE WHEN {spec} IS NOT NULL THEN {cls} || ' - ' || {spec} ELSE {cls} END AS display_name,
       NOT coalesce({words}, false) AS is_individual
FROM taxonomy_codes
"""


def _fees_sql() -> str:
    from caremart.functions import sql_text as S

    def rvu(c):
        return f"CAST(round_even({S.number(c)}, 4) AS DECIMAL(10,4))"
    tf = f"CAST(coalesce({rvu('work_rvu')}, 0) + coalesce({rvu('facility_pe_rvu')}, 0) + coalesce({rvu('malpractice_rvu')}, 0) AS DECIMAL(10,4))"
    tn = f"CAST(coalesce({rvu('work_rvu')}, 0) + coalesce({rvu('nonfacility_pe_rvu')}, 0) + coalesce({rvu('malpractice_rvu')}, 0) AS DECIMAL(10,4))"
    cf = f"coalesce({rvu('conversion_factor')}, 0)"
    return f"""
SELECT upper({S.clean('hcpcs_code')}) AS hcpcs_code, coalesce({S.clean('modifier')}, '') AS modifier,
       {S.clean('description')} AS description, {S.clean('status_code')} AS status_code,
       {rvu('work_rvu')} AS work_rvu, {rvu('facility_pe_rvu')} AS facility_pe_rvu,
       {rvu('nonfacility_pe_rvu')} AS nonfacility_pe_rvu, {rvu('malpractice_rvu')} AS malpractice_rvu,
       {rvu('conversion_factor')} AS conversion_factor, {tf} AS total_facility_rvu, {tn} AS total_nonfacility_rvu,
       CAST(round_even({tf} * {cf}, 2) AS DECIMAL(18,2)) AS facility_payment,
       CAST(round_even({tn} * {cf}, 2) AS DECIMAL(18,2)) AS nonfacility_payment,
       CAST(fee_year AS INTEGER) AS fee_year
FROM procedure_fees
"""


def _drg_sql() -> str:
    from caremart.functions import sql_text as S
    title = S.clean("drg_title")
    words = " OR ".join(f"contains(lower({title}), '{w}')" for w in SURGICAL_KEYWORDS)
    return f"""
SELECT {S.pad(S.clean('drg_code'), 3)} AS drg_code, {title} AS drg_title,
       CASE WHEN coalesce({words}, false) THEN 'Surgical' ELSE 'Medical' END AS drg_type,
       CAST({S.number('weight')} AS DOUBLE) AS weight,
       CAST({S.number('geometric_mean_los')} AS DOUBLE) AS geometric_mean_los,
       CAST({S.number('arithmetic_mean_los')} AS DOUBLE) AS arithmetic_mean_los,
       CAST(fiscal_year AS INTEGER) AS fiscal_year
FROM drg_weights
"""


# Reference SQL (DuckDB) of the taxonomy list, fee schedule and diagnosis-group weights.
TAXONOMY_SQL = _taxonomy_sql()
FEES_SQL = _fees_sql()
DRG_WEIGHTS_SQL = _drg_sql()
