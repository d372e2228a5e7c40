"""Source conformers on small hand-written rows with hand-computed expectations."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from caremart.sources import code_sets, facilities, geography, partd, programs as P
from caremart.sources import reference_codes as R


def _frame(spark, row: dict):
    cols = list(row)
    return spark.createDataFrame([tuple(row[c] for c in cols)], ", ".join(f"{c} string" for c in cols))


def test_facility_registry(spark):
    raw = _frame(spark, {"ccn": "50001", "facility_name": "general", "facility_type_code": "01",
                         "facility_type": "Hospital", "ownership_type": "Non-profit", "state": "ca", "city": "la",
                         "zip_full": "90210-1234", "bed_count": "bad", "certification_date": "19830130",
                         "termination_date": "2020-05-03", "medicare_participation_code": None,
                         "medicaid_participation_code": "D"})
    r = facilities.conform_facilities(raw).first()
    assert r.ccn == "050001" and r.bed_count is None and not r.is_active and r.state_fips == "06"
    assert r.certification_date == dt.date(1983, 1, 30) and r.zip5 == "90210"
    assert not r.medicare_participant and r.medicaid_participant


def test_prescriptions(spark):
    raw = _frame(spark, {"prescriber_npi": "123456789", "prescriber_last_name": "A", "prescriber_first_name": "B",
                         "prescriber_state": "ca", "specialty_description": "X", "drug_name": "LISINOPRIL",
                         "generic_name": "Lisinopril ", "total_claim_count": "500", "total_day_supply": "15000",
                         "total_drug_cost": "2500", "total_beneficiary_count": None, "is_opioid_flag": "True",
                         "data_year": "2022"}).withColumn("data_year", F.col("data_year").cast("int"))
    r = partd.conform_columns(raw).first()
    assert r.prescriber_npi == "0123456789" and r.cost_per_claim == Decimal("5.00")
    assert r.cost_per_day == Decimal("0.17") and r.is_generic and not r.is_brand and r.is_opioid


def test_geography_levels(spark):
    rows = [("2022", "NATIONAL", "National", None), ("2022", "state", "CA", "6"), ("2022", "County", "CA-LA", "6037")]
    raw = spark.createDataFrame(rows, "data_year string, bene_geo_lvl string, bene_geo_desc string, bene_geo_cd string")
    for c in geography.OUTPUT_COLUMNS:
        if c not in raw.columns and c not in ("state_fips", "county_fips"):
            raw = raw.withColumn(c, F.lit("35.1%" if c.endswith("rate") else "*"))
    out = {r.bene_geo_lvl: r for r in geography.conform(raw.withColumn("data_year", F.col("data_year").cast("int"))).collect()}
    assert out["County"].county_fips == "06037" and out["County"].state_fips == "06"
    assert out["State"].state_fips == "06" and out["National"].state_fips is None
    assert out["State"].ma_participation_rate == Decimal("0.3510") and out["State"].total_actual_costs is None


def test_discharges_from_dollar_text(spark):
    raw = _frame(spark, {"ccn": "10001", "facility_name": "X", "provider_state": "al", "drg_code": None,
                         "drg_description": "64 - STROKE", "total_discharges": "100",
                         "avg_covered_charges": "$50,000.00", "avg_total_payments": "Not Available",
                         "avg_medicare_payments": "9000.5", "data_year": "2022"}) \
        .withColumn("data_year", F.col("data_year").cast("int"))
    r = facilities.load_stays(raw).stays.first()
    assert r.drg_code == "064" and r.total_covered_charges == Decimal("5000000.00")
    assert r.total_payments is None and r.total_medicare_payments == Decimal("900050.00") and r.state_fips == "01"


def test_equipment_and_quality_files(spark):
    dme = P.equipment_claims(_frame(spark, {"referring_npi": "987654321", "supplier_npi": "1234567890",
                                            "supplier_name": "acme", "hcpcs_code": "e0100", "hcpcs_description": "CANE",
                                            "number_of_services": "3", "number_of_beneficiaries": "2",
                                            "avg_submitted_charge": "$10.005", "avg_allowed_amount": "5",
                                            "avg_payment_amount": "4"}), 2022).first()
    assert dme.referring_npi == "0987654321" and dme.hcpcs_code == "E0100" and dme.avg_submitted_charge == Decimal("10.00")
    star = P.five_star(_frame(spark, {"ccn": "5001", "facility_name": "x", "provider_state": "tx", "overall_rating": "4",
                                      "health_inspection_rating": "3", "quality_rating": "Not Available",
                                      "staffing_rating": "2", "rn_staffing_rating": "1",
                                      "total_number_of_penalties": "0", "total_fine_amount": "$1,000.50",
                                      "total_weighted_health_survey_score": "12.345"}), dt.date(2024, 1, 1)).first()
    assert star.ccn == "005001" and star.overall_rating == 4 and star.quality_rating is None
    assert star.total_fine_amount == Decimal("1000.50")
    dial = P.dialysis(_frame(spark, {"ccn": "9001", "facility_name": "d", "provider_state": "ca", "measure_id": "m",
                                     "score": "1.05", "national_average": "1", "patient_count": "30",
                                     "star_rating": "5"})).first()
    assert dial.ccn == "009001" and dial.score == Decimal("1.0500")
    rd = P.readmissions(_frame(spark, {"ccn": "1", "facility_name": "h", "provider_state": "ca", "measure_id": "m",
                                       "score": "0.9876", "lower_estimate": None, "upper_estimate": None,
                                       "denominator": "40", "compared_to_national": "worse than the national rate"}),
                        2022).first()
    assert rd.score == Decimal("0.9876") and rd.data_year == 2022
    assert rd.compared_to_national == "WORSE THAN THE NATIONAL RATE"
    hg = P.hospital_general(_frame(spark, {"ccn": "1", "facility_name": "h", "state": "ca", "hospital_type": "Acute",
                                           "hospital_ownership": "Gov", "overall_rating": "3",
                                           "emergency_services": "Yes", "meets_interoperability": None})).first()
    assert hg.emergency_services and not hg.meets_interoperability and hg.overall_rating == 3


def test_code_tables(spark):
    tax = code_sets.taxonomy_codes(_frame(spark, {"code": "207RC0000X", "grouping": "Allopathic Physicians",
                                                  "classification": "Internal Medicine",
                                                  "specialization": "Cardiovascular Disease", "definition": "d"})).first()
    assert tax.display_name == "Internal Medicine - Cardiovascular Disease" and tax.is_individual
    hosp = code_sets.taxonomy_codes(_frame(spark, {"code": "282N00000X", "grouping": "Hospitals",
                                                   "classification": "General Acute Care Hospital",
                                                   "specialization": None, "definition": None})).first()
    assert not hosp.is_individual and hosp.display_name == "General Acute Care Hospital"
    fee = code_sets.procedure_fees(_frame(spark, {"hcpcs_code": "99213", "modifier": None, "description": "v",
                                                  "status_code": "A", "work_rvu": "0.97", "facility_pe_rvu": "0.49",
                                                  "nonfacility_pe_rvu": "1.39", "malpractice_rvu": "0.07",
                                                  "conversion_factor": "33.2875", "fee_year": "2024"})
                                   .withColumn("fee_year", F.col("fee_year").cast("int"))).first()
    assert fee.total_facility_rvu == Decimal("1.5300") and fee.total_nonfacility_rvu == Decimal("2.4300")
    assert fee.modifier == "" and fee.facility_payment == Decimal("50.93")
    drg = code_sets.drg_weights(_frame(spark, {"drg_code": "1", "drg_title": "Heart Transplant", "drg_type": "MED",
                                               "weight": "26.3", "geometric_mean_los": "x", "arithmetic_mean_los": "30",
                                               "fiscal_year": "2024"}).withColumn("fiscal_year", F.col("fiscal_year").cast("int"))).first()
    assert drg.drg_code == "001" and drg.drg_type == "Surgical" and drg.geometric_mean_los is None
    pop = R.population(spark.createDataFrame([("6", "037", "CA", "LA", "100", "10", "20"),
                                              ("6", "0", "CA", None, "1000", "100", "200")],
                                             "state_fips string, county_fips_suffix string, state_name string, "
                                             "county_name string, total_population string, population_65_plus string, "
                                             "population_under_18 string"), 2023).collect()
    assert {(r.fips_code, r.county_fips) for r in pop} == {("06037", "06037"), ("06", "06000")}
    asp = P.drug_prices(_frame(spark, {"hcpcs_code": "j9999", "short_description": "x", "dosage": "1 mg",
                                       "payment_limit": "$1,234.5678"}), 1, 2024).first()
    assert asp.payment_limit == Decimal("1234.5678") and asp.hcpcs_code == "J9999"


def test_prescription_lines_trim_each_text_column_once(spark):
    """Unit costs and rules read cleaned columns: the plan names few trims for each column."""
    columns = ["prescriber_npi", "prescriber_last_name", "prescriber_first_name", "prescriber_state",
               "specialty_description", "drug_name", "generic_name", "total_claim_count", "total_day_supply",
               "total_drug_cost", "total_beneficiary_count", "is_opioid_flag"]
    raw = spark.createDataFrame([(" 12", "L", "F\t", "ca ", "S", " Drug", "dRUG", " 4", "8 ", "10.50", "NA", "Y\n", 2021)],
                                ", ".join(f"{c} string" for c in columns) + ", data_year int")
    lines = partd.load(raw).lines
    r = lines.first()
    assert (r.prescriber_npi, r.prescriber_first_name, r.prescriber_state, r.drug_name) == ("0000000012", "F", "CA", "Drug")
    assert (str(r.cost_per_claim), str(r.cost_per_day), r.is_generic, r.is_opioid) == ("2.62", "1.31", True, True)
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    # Two for each column, as test and as value, and some more in the filter of the row rules.
    assert plan.count("trim(") <= 3 * len(columns)


def test_strip_removes_white_space_at_both_ends_only(spark):
    from caremart.functions.text import WHITESPACE, strip
    values = [w + "a b" for w in WHITESPACE] + ["a b" + w for w in WHITESPACE] + [WHITESPACE + "a b" + WHITESPACE, "a b"]
    others = ["\x01a", "a\x01", "\u00a0a\u00a0", "\u00e9", "", None]
    rows = spark.createDataFrame([(v,) for v in values + others + [WHITESPACE]], "v string").select(strip("v")).collect()
    assert [r[0] for r in rows] == ["a b"] * len(values) + others + [""]
