"""Conformers of the program files: facility quality (star ratings, patient surveys,
dialysis, readmissions, hospital information), post-acute and equipment utilization,
Medicaid drug use, drug and fee schedules, and Medicare Advantage enrollment and rates.

Each takes the raw frame after header renaming (``conform_headers``) and returns typed
columns. Identifiers stay text and are padded only when short; money is parsed from
dollar text to decimals. A year or quarter that the file itself does not carry is given
as a number for a file of one period, or as a column for files read together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.functions.dates import parse_date_any
from caremart.functions.geo_codes import state_fips
from caremart.functions.numbers import MONEY, PARSE_TYPE, RATE, parse_count, parse_money_text, round_even
from caremart.functions.text import NA_TOKENS, clean, normalize_npi, pad_left
from caremart.sources.drug_concepts import normalize_ndc

# Spellings that mean "yes" in hospital information flags.
YES_FLAGS = ("YES", "Y", "TRUE", "1")


def conform_headers(raw: DataFrame, aliases: dict[str, str], keep: list[str] | None = None) -> DataFrame:
    """Rename published headers to canonical names in one projection.

    Headers absent from ``aliases`` keep their name; headers that do not exist are
    ignored. When two published headers map to the same name, the later-listed alias
    wins. ``keep`` limits the output to the listed canonical columns that exist.
    """
    chosen: dict[str, str] = {}
    for src, dst in aliases.items():
        if src in raw.columns:
            chosen[dst] = src
    cols = []
    taken = set(chosen.values())
    for c in raw.columns:
        if c in taken or c in chosen:
            continue
        cols.append(F.col(c).alias(c))
    cols += [F.col(src).alias(dst) for dst, src in chosen.items()]
    out = raw.select(*cols)
    if keep:
        out = out.select(*[c for c in keep if c in out.columns])
    return out


def _ccn(c: str = "ccn") -> Column:
    return pad_left(clean(c), 6)


def _int(c: str) -> Column:
    return parse_count(c, NA_TOKENS + ("Not Available",)).cast("int")


def _money(c: str, scale: int = 2, dtype: str = MONEY) -> Column:
    return round_even(parse_money_text(c), scale, dtype)


def _num(c: str, scale: int, dtype: str) -> Column:
    return round_even(parse_money_text(c), scale, dtype)


def _rate_fraction(c: str) -> Column:
    """Rate text as a fraction: "%" stripped, values above 1 divided by 100, 4 places."""
    x = F.regexp_replace(parse_text(c), "%", "").try_cast(PARSE_TYPE)
    return round_even(F.when(x > 1, x / 100).otherwise(x), 4, RATE)


def parse_text(c: str) -> Column:
    return clean(c, NA_TOKENS + ("Not Available",))


# ---------------------------------------------------------------- facility quality
def five_star(raw: DataFrame, snapshot_date) -> DataFrame:
    """Nursing-home star ratings, penalties and fines per CCN."""
    return raw.select(
        _ccn().alias("ccn"), F.upper(parse_text("facility_name")).alias("facility_name"),
        F.upper(parse_text("provider_state")).alias("provider_state"),
        *[_int(c).alias(c) for c in ("overall_rating", "health_inspection_rating", "quality_rating",
                                     "staffing_rating", "rn_staffing_rating", "total_number_of_penalties")],
        _money("total_fine_amount").alias("total_fine_amount"),
        _num("total_weighted_health_survey_score", 2, "decimal(12,2)").alias("total_weighted_health_survey_score"),
        F.lit(snapshot_date).cast("date").alias("snapshot_date"))


def cahps(raw: DataFrame) -> DataFrame:
    """Hospital patient-survey scores per CCN and measure."""
    return raw.select(
        _ccn().alias("ccn"), parse_text("facility_name").alias("facility_name"),
        parse_text("measure_id").alias("measure_id"),
        _num("score", 4, "decimal(12,4)").alias("score"), _int("sample_size").alias("sample_size"),
        parse_date_any("start_date").alias("start_date"), parse_date_any("end_date").alias("end_date"))


def dialysis(raw: DataFrame) -> DataFrame:
    return raw.select(
        _ccn().alias("ccn"), parse_text("facility_name").alias("facility_name"),
        F.upper(parse_text("provider_state")).alias("provider_state"), parse_text("measure_id").alias("measure_id"),
        _num("score", 4, "decimal(12,4)").alias("score"),
        _num("national_average", 4, "decimal(12,4)").alias("national_average"),
        _int("patient_count").alias("patient_count"), _int("star_rating").alias("star_rating"))


def readmissions(raw: DataFrame, year: int | Column | None = None) -> DataFrame:
    """Readmission measures per CCN with the national comparison upper-cased.

    ``year`` is for files that carry no ``data_year`` of their own.
    """
    year = F.col("data_year") if year is None else F.lit(year)
    return raw.select(
        _ccn().alias("ccn"), F.upper(parse_text("provider_state")).alias("provider_state"),
        F.upper(parse_text("measure_id")).alias("measure_id"),
        _num("score", 4, "decimal(12,4)").alias("score"),
        _num("lower_estimate", 4, "decimal(12,4)").alias("lower_estimate"),
        _num("upper_estimate", 4, "decimal(12,4)").alias("upper_estimate"),
        _int("denominator").alias("denominator"),
        F.upper(parse_text("compared_to_national")).alias("compared_to_national"), year.cast("int").alias("data_year"))


def hospital_general(raw: DataFrame) -> DataFrame:
    def flag(c):
        return F.coalesce(F.upper(parse_text(c)).isin(list(YES_FLAGS)), F.lit(False))
    return raw.select(
        _ccn().alias("ccn"), F.upper(parse_text("facility_name")).alias("facility_name"),
        F.upper(parse_text("state")).alias("state"), parse_text("hospital_type").alias("hospital_type"),
        parse_text("hospital_ownership").alias("hospital_ownership"),
        _int("overall_rating").alias("overall_rating"), flag("emergency_services").alias("emergency_services"),
        flag("meets_interoperability").alias("meets_interoperability"))


# ------------------------------------------------------------ post-acute utilization
def _facility_head() -> list:
    state = F.upper(parse_text("provider_state"))
    return [_ccn().alias("ccn"), F.upper(parse_text("facility_name")).alias("facility_name"),
            state.alias("provider_state"), state_fips(state).alias("provider_state_fips")]


def snf_utilization(raw: DataFrame, year: int | Column) -> DataFrame:
    return raw.select(*_facility_head(), parse_count("total_stays").alias("total_stays"),
                      parse_count("total_covered_days").alias("total_covered_days"),
                      _money("total_snf_charge").alias("total_snf_charge"),
                      _money("total_snf_medicare_payment").alias("total_snf_medicare_payment"),
                      _num("avg_length_of_stay", 1, "decimal(10,1)").alias("avg_length_of_stay"),
                      F.lit(year).cast("int").alias("data_year"))


def hha_utilization(raw: DataFrame, year: int | Column) -> DataFrame:
    return raw.select(*_facility_head(), parse_count("total_episodes").alias("total_episodes"),
                      parse_count("total_hha_visits").alias("total_hha_visits"),
                      _money("total_hha_charge").alias("total_hha_charge"),
                      _money("total_hha_medicare_payment").alias("total_hha_medicare_payment"),
                      _num("avg_visits_per_episode", 1, "decimal(10,1)").alias("avg_visits_per_episode"),
                      F.lit(year).cast("int").alias("data_year"))


def hospice_utilization(raw: DataFrame, year: int | Column) -> DataFrame:
    return raw.select(*_facility_head(), parse_count("total_beneficiaries").alias("total_beneficiaries"),
                      parse_count("total_days").alias("total_days"),
                      _money("total_hospice_charge").alias("total_hospice_charge"),
                      _money("total_hospice_medicare_payment").alias("total_hospice_medicare_payment"),
                      F.lit(year).cast("int").alias("data_year"))


def equipment_claims(raw: DataFrame, year: int | Column) -> DataFrame:
    """Medical-equipment lines: referrer x supplier x code, both NPIs normalised, averages."""
    return raw.select(
        normalize_npi("referring_npi").alias("referring_npi"), normalize_npi("supplier_npi").alias("supplier_npi"),
        F.upper(parse_text("supplier_name")).alias("supplier_name"),
        F.upper(parse_text("hcpcs_code")).alias("hcpcs_code"),
        parse_text("hcpcs_description").alias("hcpcs_description"),
        round_even(parse_money_text("number_of_services"), 1, "decimal(12,1)").alias("number_of_services"),
        parse_count("number_of_beneficiaries").alias("number_of_beneficiaries"),
        _money("avg_submitted_charge").alias("avg_submitted_charge"),
        _money("avg_allowed_amount").alias("avg_allowed_amount"),
        _money("avg_payment_amount").alias("avg_payment_amount"),
        F.lit(year).cast("int").alias("data_year"))


# --------------------------------------------------------------- drugs and fees
def medicaid_drug_use(raw: DataFrame, year: int | Column) -> DataFrame:
    """State x package code x quarter; suppressed rows are kept (with their flag)."""
    state = F.upper(parse_text("state"))
    return raw.select(
        state.alias("state"), state_fips(state).alias("state_fips"), normalize_ndc(F.col("ndc")).alias("ndc"),
        parse_text("product_name").alias("product_name"), _int("quarter").alias("quarter"),
        parse_count("number_of_prescriptions").alias("number_of_prescriptions"),
        round_even(parse_money_text("units_reimbursed"), 3, "decimal(20,3)").alias("units_reimbursed"),
        _money("total_amount_reimbursed").alias("total_amount_reimbursed"),
        _money("medicaid_amount_reimbursed").alias("medicaid_amount_reimbursed"),
        parse_text("suppression_flag").alias("suppression_flag"), F.lit(year).cast("int").alias("data_year"))


def drug_prices(raw: DataFrame, quarter: int | Column, year: int | Column) -> DataFrame:
    """Quarterly drug payment limits per procedure code (not rounded to cents)."""
    return raw.select(
        F.upper(parse_text("hcpcs_code")).alias("hcpcs_code"),
        F.upper(parse_text("short_description")).alias("short_description"),
        parse_text("dosage").alias("dosage"),
        parse_money_text("payment_limit").cast("decimal(18,4)").alias("payment_limit"),
        F.lit(quarter).cast("int").alias("quarter"), F.lit(year).cast("int").alias("data_year"))


def lab_fees(raw: DataFrame, year: int | Column) -> DataFrame:
    return raw.select(F.upper(parse_text("hcpcs_code")).alias("hcpcs_code"),
                      F.upper(parse_text("short_description")).alias("short_description"),
                      _money("rate").alias("payment_limit"), _money("floor").alias("national_floor"),
                      F.lit(year).cast("int").alias("fee_year"))


def equipment_fees(raw: DataFrame, quarter: str) -> DataFrame:
    return raw.select(F.upper(parse_text("hcpcs_code")).alias("hcpcs_code"),
                      F.coalesce(F.upper(parse_text("modifier")), F.lit("")).alias("modifier"),
                      F.upper(parse_text("state")).alias("state"), _money("fee").alias("fee"),
                      F.lit(quarter).alias("quarter_label"))


def outpatient_groups(raw: DataFrame, year: int | Column) -> DataFrame:
    return raw.select(parse_text("apc").alias("apc"), F.upper(parse_text("group_title")).alias("group_title"),
                      _money("payment_rate").alias("payment_rate"),
                      _num("relative_weight", 4, "decimal(10,4)").alias("relative_weight"),
                      _money("minimum_copayment").alias("minimum_copayment"),
                      F.lit(year).cast("int").alias("effective_year"))


def nursing_rates(raw: DataFrame, year: int | Column) -> DataFrame:
    return raw.select(F.upper(parse_text("payment_group")).alias("payment_group"),
                      F.upper(parse_text("component")).alias("component"), _money("rate").alias("rate"),
                      _num("case_mix_index", 4, "decimal(10,4)").alias("case_mix_index"),
                      F.lit(year).cast("int").alias("fee_year"))


# ------------------------------------------------------------ Medicare Advantage
def ma_enrollment(raw: DataFrame, year: int | Column) -> DataFrame:
    """Contract x plan x county x month enrollment with the state prefix of the county."""
    county = pad_left(parse_text("county_fips"), 5)
    return raw.select(
        parse_text("contract_id").alias("contract_id"), parse_text("plan_id").alias("plan_id"),
        county.alias("county_fips"), F.substring(county, 1, 2).alias("state_fips"),
        F.upper(parse_text("state")).alias("state"), parse_text("year_month").alias("year_month"),
        parse_count("enrollment_count").alias("enrollment_count"),
        parse_count("eligible_count").alias("eligible_count"),
        _rate_fraction("penetration_rate").alias("penetration_rate"), F.lit(year).cast("int").alias("data_year"))


def ma_benchmarks(raw: DataFrame, year: int | Column) -> DataFrame:
    """County rate book: money to cents; percent signs stripped but not rescaled."""
    def pct_text(c):
        return F.regexp_replace(parse_text(c), "%", "").try_cast("decimal(10,4)")
    return raw.select(
        pad_left(parse_text("county_fips"), 5).alias("county_fips"), parse_text("county_name").alias("county_name"),
        _money("ffs_per_capita").alias("ffs_per_capita"), _money("ma_benchmark").alias("ma_benchmark"),
        pct_text("risk_score").alias("risk_score"), pct_text("quality_bonus_pct").alias("quality_bonus_pct"),
        F.lit(year).cast("int").alias("year"))
