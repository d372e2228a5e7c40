"""Conformers of the code and geography reference files: states, counties, ZIP-county
crosswalk, metro areas, rurality, referral regions, population, diagnosis and procedure
codes, HCPCS, the drug package directory, places of service, wage index, inpatient rates,
and provider enrollment lists.

All are small dimension tables; each conformer is one projection of native expressions.
"""

from __future__ import annotations

import datetime as dt
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.functions.geo_codes import NON_STATES, census_division, census_region
from caremart.functions.numbers import MONEY, parse_count, parse_money_text, round_even
from caremart.functions.text import clean, clean_upper, normalize_npi, pad_left, title_case, zip5
from caremart.sources.drug_concepts import dashed_ndc, normalize_ndc

# ICD-10-CM chapters with the titles of the official tabular list: first code, last code, number, title.
ICD10CM_CHAPTERS = [
    ("A00", "B99", "01", "Certain infectious and parasitic diseases"),
    ("C00", "D49", "02", "Neoplasms"),
    ("D50", "D89", "03", "Diseases of the blood and blood-forming organs and certain disorders involving the immune mechanism"),
    ("E00", "E89", "04", "Endocrine, nutritional and metabolic diseases"),
    ("F01", "F99", "05", "Mental, Behavioral and Neurodevelopmental disorders"),
    ("G00", "G99", "06", "Diseases of the nervous system"),
    ("H00", "H59", "07", "Diseases of the eye and adnexa"),
    ("H60", "H95", "08", "Diseases of the ear and mastoid process"),
    ("I00", "I99", "09", "Diseases of the circulatory system"),
    ("J00", "J99", "10", "Diseases of the respiratory system"),
    ("K00", "K95", "11", "Diseases of the digestive system"),
    ("L00", "L99", "12", "Diseases of the skin and subcutaneous tissue"),
    ("M00", "M99", "13", "Diseases of the musculoskeletal system and connective tissue"),
    ("N00", "N99", "14", "Diseases of the genitourinary system"),
    ("O00", "O9A", "15", "Pregnancy, childbirth and the puerperium"),
    ("P00", "P96", "16", "Certain conditions originating in the perinatal period"),
    ("Q00", "Q99", "17", "Congenital malformations, deformations and chromosomal abnormalities"),
    ("R00", "R99", "18", "Symptoms, signs and abnormal clinical and laboratory findings, not elsewhere classified"),
    ("S00", "T88", "19", "Injury, poisoning and certain other consequences of external causes"),
    ("V00", "Y99", "20", "External causes of morbidity"),
    ("Z00", "Z99", "21", "Factors influencing health status and contact with health services"),
]

# ICD-10-PCS sections (first character of the code).
ICD10PCS_SECTIONS = {
    "0": "Medical and Surgical", "1": "Obstetrics", "2": "Placement", "3": "Administration",
    "4": "Measurement and Monitoring", "5": "Extracorporeal or Systemic Assistance and Performance",
    "6": "Extracorporeal or Systemic Therapies", "7": "Osteopathic", "8": "Other Procedures",
    "9": "Chiropractic", "B": "Imaging", "C": "Nuclear Medicine", "D": "Radiation Therapy",
    "F": "Physical Rehabilitation and Diagnostic Audiology", "G": "Mental Health",
    "H": "Substance Abuse Treatment", "X": "New Technology",
}

# Rural-urban commuting area codes as the U.S. Department of Agriculture describes them.
RUCA_DESCRIPTIONS = {
    "1": "Metropolitan area core: primary flow within an urbanized area (UA)",
    "2": "Metropolitan area high commuting: primary flow 30% or more to a UA",
    "3": "Metropolitan area low commuting: primary flow 10% to 30% to a UA",
    "4": "Micropolitan area core: primary flow within an urban cluster of 10,000 to 49,999 (large UC)",
    "5": "Micropolitan high commuting: primary flow 30% or more to a large UC",
    "6": "Micropolitan low commuting: primary flow 10% to 30% to a large UC",
    "7": "Small town core: primary flow within an urban cluster of 2,500 to 9,999 (small UC)",
    "8": "Small town high commuting: primary flow 30% or more to a small UC",
    "9": "Small town low commuting: primary flow 10% to 30% to a small UC",
    "10": "Rural areas: primary flow to a tract outside a UA or UC",
    "99": "Not coded: Census tract has zero population and no rural-urban identifier information",
}

# Places of service billed at the facility rate.
FACILITY_POS_CODES = ("01", "02", "03", "04", "05", "06", "07", "08", "09", "21", "22", "23", "24", "25",
                      "26", "31", "32", "33", "34", "41", "42", "51", "52", "53", "54", "55", "56", "57",
                      "58", "59", "61", "62", "65", "71", "72")

# DEA schedules treated as opioid potential.
OPIOID_SCHEDULES = ("CII", "CIII")

# Truthy spellings of enrollment flags.
TRUTHY = ("Y", "TRUE", "1")


def _map(d: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(d.items())])


def _county_fips(county, state=None) -> Column:
    """Five-digit county FIPS; a three-digit county code gets its state prefix."""
    c = clean(county) if isinstance(county, str) else county
    if state is None:
        return pad_left(c, 5)
    s = pad_left(clean(state), 2)
    return F.when(F.length(c) <= 3, F.concat(s, F.lpad(c, 3, "0"))).otherwise(pad_left(c, 5))


def states(raw: DataFrame) -> DataFrame:
    abbrev = F.upper(clean("state_abbreviation"))
    fips = pad_left(clean("state_fips"), 2)
    return raw.select(fips.alias("state_fips"), abbrev.alias("state_abbreviation"),
                      clean("state_name").alias("state_name"), census_region(fips).alias("region"),
                      census_division(fips).alias("division"),
                      (~F.coalesce(abbrev.isin(list(NON_STATES)), F.lit(False))).alias("is_state"))


def counties(raw: DataFrame) -> DataFrame:
    county = _county_fips("county_fips", "state_fips")
    return raw.select(county.alias("county_fips"), F.substring(county, 1, 2).alias("state_fips"),
                      clean("county_name").alias("county_name"))


def zip_county(raw: DataFrame) -> DataFrame:
    county = _county_fips("county_fips")

    def r(c):
        return round_even(parse_money_text(c), 6, "decimal(10,6)")
    return raw.select(pad_left(clean("zip_code"), 5).alias("zip_code"), county.alias("county_fips"),
                      F.substring(county, 1, 2).alias("state_fips"),
                      F.upper(clean("state_abbreviation")).alias("state_abbreviation"),
                      r("residential_ratio").alias("residential_ratio"), r("business_ratio").alias("business_ratio"),
                      r("other_ratio").alias("other_ratio"), r("total_ratio").alias("total_ratio"))


def cbsa(raw: DataFrame) -> DataFrame:
    return raw.select(pad_left(clean("cbsa_code"), 5).alias("cbsa_code"), clean("cbsa_title").alias("cbsa_title"),
                      clean("cbsa_type").alias("cbsa_type"), clean("csa_code").alias("csa_code"),
                      _county_fips("county_fips", "state_fips").alias("county_fips"),
                      pad_left(clean("state_fips"), 2).alias("state_fips"))


def ruca(raw: DataFrame) -> DataFrame:
    code = clean("ruca_code")
    primary = F.substring_index(code, ".", 1)
    return raw.select(pad_left(clean("zip_code"), 5).alias("zip_code"), code.alias("ruca_code"),
                      primary.alias("ruca_primary"),
                      F.coalesce(F.try_element_at(_map(RUCA_DESCRIPTIONS), primary), F.lit("")).alias("ruca_description"),
                      (primary.try_cast("int") >= 4).alias("is_rural"))


def referral_regions(raw: DataFrame) -> DataFrame:
    return raw.select(zip5("zip_code").alias("zip_code"),
                      parse_count("hrr_number").alias("hrr_number"), parse_count("hsa_number").alias("hsa_number"),
                      title_case(clean("hrr_city")).alias("hrr_city"), F.upper(clean("hrr_state")).alias("hrr_state"),
                      title_case(clean("hsa_city")).alias("hsa_city"), F.upper(clean("hsa_state")).alias("hsa_state"))


def population(raw: DataFrame, year: int) -> DataFrame:
    state = pad_left(clean("state_fips"), 2)
    suffix = pad_left(clean("county_fips_suffix"), 3)
    county = F.concat(state, suffix)
    return raw.select(state.alias("state_fips"), county.alias("county_fips"),
                      F.when(suffix == "000", state).otherwise(county).alias("fips_code"),
                      clean("state_name").alias("state_name"), clean("county_name").alias("county_name"),
                      *[parse_count(c).alias(c) for c in ("total_population", "population_65_plus",
                                                          "population_under_18")],
                      F.lit(year).cast("int").alias("year"))


def icd10cm(raw: DataFrame, exact_ranges: bool = False) -> DataFrame:
    """Diagnosis codes: undotted and dotted forms, billable flag and chapter.

    By default chapters compare only the first letter of the code with the first letter
    of each range (so D50-D89 falls in chapter 02 and H60-H95 in 07); ``exact_ranges``
    compares the first three characters instead.
    """
    code = F.upper(F.regexp_replace(clean("icd10_cm_code"), r"\.", ""))
    dotted = F.when(F.length(code) > 3, F.concat(F.substring(code, 1, 3), F.lit("."), F.substring(code, 4, 10))) \
        .otherwise(code)
    key = F.substring(code, 1, 3) if exact_ranges else F.substring(code, 1, 1)
    chapter, title = None, None
    for lo, hi, num, name in reversed(ICD10CM_CHAPTERS):
        a, b = (lo, hi) if exact_ranges else (lo[0], hi[0])
        cond = key.between(a, b)
        chapter = F.when(cond, F.lit(num)).otherwise(chapter if chapter is not None else F.lit(""))
        title = F.when(cond, F.lit(name)).otherwise(title if title is not None else F.lit(""))
    return raw.select(code.alias("icd10_cm_code"), dotted.alias("icd10_cm_code_dotted"),
                      clean("description").alias("description"), (F.length(code) > 3).alias("is_billable"),
                      chapter.alias("chapter"), title.alias("chapter_description"))


def icd10pcs(raw: DataFrame) -> DataFrame:
    code = F.upper(clean("icd10_pcs_code"))
    section = F.substring(code, 1, 1)
    return raw.select(code.alias("icd10_pcs_code"), clean("description").alias("description"),
                      section.alias("section"),
                      F.coalesce(F.try_element_at(_map(ICD10PCS_SECTIONS), section), F.lit("")).alias("section_description"),
                      F.substring(code, 2, 1).alias("body_system"), (F.length(code) == 7).alias("is_billable"))


def hcpcs(raw: DataFrame) -> DataFrame:
    code = F.upper(clean("hcpcs_code"))
    return raw.select(code.alias("hcpcs_code"), clean("short_description").alias("short_description"),
                      F.coalesce(code.rlike(r"^J[0-9]{4}$"), F.lit(False)).alias("is_drug_code"),
                      clean("termination_date").isNull().alias("is_active"))


def ndc_directory(raw: DataFrame, as_of: dt.date) -> DataFrame:
    """Package codes as 11 digits and 5-4-2; opioid by schedule; active unless ended."""
    ndc = normalize_ndc(F.col("ndc_code"))
    end = F.to_date(F.try_to_timestamp(clean("marketing_end_date"), F.lit("yyyyMMdd")))
    return raw.select(ndc.alias("ndc"), dashed_ndc(ndc).alias("ndc_dashed"),
                      clean("proprietary_name").alias("proprietary_name"),
                      F.upper(clean("dea_schedule")).alias("dea_schedule"),
                      F.coalesce(F.upper(clean("dea_schedule")).isin(list(OPIOID_SCHEDULES)), F.lit(False))
                      .alias("is_opioid"),
                      (end.isNull() | (end > F.lit(as_of).cast("date"))).alias("is_active"))


def places_of_service(raw: DataFrame) -> DataFrame:
    code = pad_left(clean("pos_code"), 2)
    return raw.select(code.alias("pos_code"), clean("pos_name").alias("pos_name"),
                      F.coalesce(code.isin(list(FACILITY_POS_CODES)), F.lit(False)).alias("is_facility"),
                      F.lit(True).alias("is_active"))


def wage_index(raw: DataFrame) -> DataFrame:
    def idx(c):
        return round_even(parse_money_text(c), 4, "decimal(10,4)")
    return raw.select(pad_left(clean("cbsa_code"), 5).alias("cbsa_code"), clean("area_name").alias("area_name"),
                      pad_left(clean("state_fips"), 2).alias("state_fips"),
                      *[idx(c).alias(c) for c in ("wage_index", "geographic_adjustment_factor",
                                                   "reclassified_wage_index", "rural_floor_index",
                                                   "occupational_mix_index")])


def inpatient_rates(raw: DataFrame) -> DataFrame:
    return raw.select(pad_left(clean("drg_code"), 3).alias("drg_code"),
                      round_even(parse_money_text("weight"), 4, "decimal(10,4)").alias("weight"),
                      round_even(parse_money_text("geometric_mean_los"), 1, "decimal(6,1)").alias("geometric_mean_los"),
                      round_even(parse_money_text("arithmetic_mean_los"), 1, "decimal(6,1)").alias("arithmetic_mean_los"),
                      round_even(parse_money_text("avg_payment"), 2, MONEY).alias("avg_payment"),
                      parse_count("discharges").alias("discharges"))


def enrollment(raw: DataFrame) -> DataFrame:
    """Provider enrollment: NPI, assignment and participation flags, enrollment date."""
    def flag(c):
        return F.coalesce(F.upper(clean(c)).isin(list(TRUTHY)), F.lit(False))
    return raw.select(normalize_npi("npi").alias("npi"), clean("enrollment_id").alias("enrollment_id"),
                      F.upper(clean("provider_type")).alias("provider_type"),
                      F.upper(clean("state")).alias("state"), flag("accepts_assignment").alias("accepts_assignment"),
                      flag("participating").alias("participating"),
                      F.to_date(F.try_to_timestamp(clean("enrollment_date"), F.lit("yyyy-MM-dd")))
                      .alias("enrollment_date"))


def ordering_referring(raw: DataFrame) -> DataFrame:
    """Providers eligible to order and refer; every listed provider is eligible when the
    file carries no eligibility column."""
    eligible = (F.coalesce(F.upper(clean("eligible")).isin(list(TRUTHY)), F.lit(False))
                if "eligible" in raw.columns else F.lit(True))
    return raw.select(normalize_npi("npi").alias("npi"), F.upper(clean("last_name")).alias("last_name"),
                      F.upper(clean("first_name")).alias("first_name"), eligible.alias("is_eligible"))


def enrollment_records(raw: DataFrame) -> DataFrame:
    """Distinct enrollments: a provider may be enrolled under several types and states."""
    participating = F.coalesce(clean_upper("medicare_participation").isin("Y", "TRUE", "1"), F.lit(False))
    return raw.select(normalize_npi("rendering_npi", ("",)).alias("npi"), clean_upper("provider_type").alias("provider_type"),
                      clean_upper("provider_state").alias("state"), participating.alias("participating")).distinct()


def ordering_records(raw: DataFrame) -> DataFrame:
    """Distinct providers listed as eligible to order and refer."""
    return raw.select(normalize_npi("npi", ("",)).alias("npi"), clean_upper("provider_last_name").alias("last_name"),
                      clean_upper("provider_first_name").alias("first_name"), clean_upper("practice_state").alias("state"),
                      F.lit(True).alias("eligible")).distinct()
