"""Quality, post-acute, Medicaid drug and Medicare Advantage models on small made-up frames."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from caremart.plans import programs
from caremart.sources import programs as P
from caremart.sources import reference_codes as R


def _fac(spark):
    return spark.createDataFrame([("000001", "GENERAL", "TX", "Short Term Hospital")],
                                 "ccn string, facility_name string, state string, facility_type string")


def test_readmissions_against_the_nation(spark):
    raw = spark.createDataFrame(
        [("1", "M1", "15.0", "100", "Worse Than the National Rate"), ("1", "M2", "Not Available", "50", "Better than national rate"),
         ("1", "m3 ", "12.0", "300", "No Different Than the National Rate"), ("1", "M3", "12.0", "300", "No Different Than the National Rate"),
         ("1", "M4", "20.0", None, "WORSE THAN NATIONAL"), ("2", "M1", "12.0", "10", None), ("2", "M2", None, None, "Number of Cases Too Small")],
        "ccn string, measure_id string, score string, denominator string, compared_to_national string")
    for c in ("provider_state", "lower_estimate", "upper_estimate"):
        raw = raw.withColumn(c, F.lit(None).cast("string"))
    out = {r.ccn: r for r in programs.hospital_readmissions(P.readmissions(raw, 2022), _fac(spark)).collect()}
    a, b = out["000001"], out["000002"]
    assert (a.measures, a.worse, a.same, a.better, a.worst_measure, a.penalty_risk, a.hospital) == (4, 2, 1, 1, "M4", True, "GENERAL")
    # (15 x 100 + 12 x 300 + 20 x 1) / 401
    assert a.cases == 450 and a.mean_score == Decimal("12.7681")
    assert (b.measures, b.worse, b.penalty_risk, b.hospital, b.worst_measure) == (2, 0, False, None, None)


def test_patient_experience_families(spark):
    raw = spark.createDataFrame([("1", "H_COMP_1_A_P", "80", "100"), ("1", "H_NURSE_COMM_X", "90", "50"),
                                 ("1", "H_RECOMMEND_DY", "Not Available", "10"), ("1", "H_COMPX2", "70", None)],
                                "ccn string, measure_id string, score string, sample_size string")
    for c in ("facility_name", "start_date", "end_date"):
        raw = raw.withColumn(c, F.lit(None).cast("string"))
    r = programs.patient_experience(P.cahps(raw), _fac(spark)).first()
    assert r.nurse_communication_score == Decimal("90.0000") and r.recommend_hospital_score is None
    # "_" in the family patterns is a one-character wildcard, so COMPX2 counts as COMP_2.
    assert r.doctor_communication_score == Decimal("70.0000")
    assert r.total_measures_reported == 4 and r.max_survey_responses == 100


def test_quality_tiers_keep_either_side(spark):
    stars = spark.createDataFrame([("000001", 4, dt.date(2022, 7, 1)), ("000003", 2, dt.date(2022, 7, 1))],
                                  "ccn string, overall_rating int, snapshot_date date")
    readm = spark.createDataFrame([("000001", 2022, 0, 2), ("000001", 2021, 1, 0), ("000002", 2022, 1, 1)],
                                  "ccn string, data_year int, worse long, better long")
    out = {(r.ccn, r.data_year): r for r in programs.quality_tiers(stars, readm, _fac(spark)).collect()}
    assert {k: (r.star_tier, r.readmission_tier, r.has_stars, r.has_readmissions) for k, r in out.items()} == {
        ("000001", 2022): ("high", "better", True, True), ("000001", 2021): (None, "worse", False, True),
        ("000002", 2022): (None, "like the nation", False, True), ("000003", 2022): ("low", None, True, False)}
    assert out["000001", 2021].facility_type == "Short Term Hospital"


def test_nursing_homes_are_graded_by_their_nurses(spark):
    # Ten made-up homes whose nurse share in the latest quarter grows with their number.
    stars = spark.createDataFrame([(str(i), "H", "TX", 3, {0: 5, 9: 2}.get(i, 3) if i != 4 else None) for i in range(10)] + [("x", "H", "TX", 3, 3)],
                                  "ccn string, facility_name string, provider_state string, overall_rating int, staffing_rating int")
    quarters = spark.createDataFrame([(str(i), 2022, q, Decimal(i + 1 if q == 2 else 50) / 100) for i in range(10) for q in (1, 2)],
                                     "ccn string, year int, quarter int, rn_ratio decimal(10,4)").selectExpr(
        "*", "1.0 as avg_rn_hours", "2.0 as avg_total_hours")
    out = {r.ccn: (r.staffing_grade, r.finding, r.quarter) for r in programs.nursing_home_quality(stars, quarters).collect()}
    assert out["0"] == (1, "overrated", "2022Q2") and out["9"] == (5, "underrated", "2022Q2")
    assert out["5"] == (3, "in line", "2022Q2") and out["4"][1] is None and out["x"] == (None, None, None)


def test_postacute_facilities_are_all_listed(spark):
    facilities = spark.createDataFrame(
        [("1", "A", "TX", "Skilled Nursing Facility"), ("2", "B", "TX", "SKILLED NURSING FACILITY"), ("3", "C", "NY", "Home Health Agency"),
         ("4", "D", "TX", "Hospice"), ("5", "E", "TX", "Hospital"), ("6", "F", "TX", "Hospice")],
        "ccn string, facility_name string, state string, facility_type string")
    ratings = spark.createDataFrame([("1", None), ("2", 4), ("5", 5)], "ccn string, overall_rating int")
    agencies = spark.createDataFrame([("3", 2021, 8, Decimal(100)), ("3", 2022, 0, Decimal(5))],
                                     "ccn string, data_year int, total_episodes long, total_hha_medicare_payment decimal(18,2)")
    hospices = spark.createDataFrame([("4", 2022, 3, Decimal(10)), ("6", 2022, 3, None)],
                                     "ccn string, data_year int, total_beneficiaries long, total_hospice_medicare_payment decimal(18,2)")

    def listed(**filters):
        rows = programs.postacute_facilities(facilities, ratings, agencies, hospices, **filters).collect()
        return sorted(((r.kind, r.data_year or 0, r.position, r.ccn, r.measure, r.payment_per_unit) for r in rows), key=str)

    assert listed() == [
        ("hha", 2021, 1, "3", 8, Decimal("12.50")), ("hha", 2022, 1, "3", 0, None), ("hospice", 2022, 1, "4", 3, Decimal("3.33")),
        ("hospice", 2022, 2, "6", 3, None), ("snf", 0, 1, "2", 4, None), ("snf", 0, 2, "1", None, None)]
    assert [r[3] for r in listed(state="ny")] == ["3", "3"] and [r[3] for r in listed(min_rating=4, data_year=2022)] == ["3", "4", "6", "2"]


def test_medicaid_excludes_flagged_rows(spark):
    raw = spark.createDataFrame(
        [("ca", "0002-1433-01", "1", "10", "100", "$1,000.00", "$900.00", None),
         ("CA", "00021433001", "2", "5", "50", "$500.00", "$400.00", "false"),
         ("CA", "0002-1433-01", "3", "7", "70", "$700.00", "$600.00", "true"),
         ("CA", "0002-1433-01", "3", "7", "70", "$700.00", "$600.00", "Y")],
        "state string, ndc string, quarter string, number_of_prescriptions string, units_reimbursed string, "
        "total_amount_reimbursed string, medicaid_amount_reimbursed string, suppression_flag string") \
        .withColumn("product_name", F.lit("X"))
    pkg = programs.medicaid_drug_by_package(P.medicaid_drug_use(raw, 2022)).first()
    assert pkg.ndc == "00021433001" and pkg.total_prescriptions == 15 and pkg.quarters_reported == 2
    assert pkg.cost_per_prescription == Decimal("100.00") and pkg.state_name == "California"
    st = programs.medicaid_drug_by_state(programs.medicaid_drug_by_package(P.medicaid_drug_use(raw, 2022))).first()
    assert st.unique_drugs == 1 and st.medicaid_share_pct == Decimal("0.8667")


def test_ma_market_counts_months(spark):
    enr = spark.createDataFrame(
        [("H1", "001", "6037", "CA", "2022-01", "10", "100", "33.3%"),
         ("H1", "001", "06037", "CA", "2022-02", "12", "100", "0.333"),
         ("H2", "002", "06037", "CA", "2022-02", "3", "50", "0.5")],
        "contract_id string, plan_id string, county_fips string, state string, year_month string, "
        "enrollment_count string, eligible_count string, penetration_rate string")
    bench = spark.createDataFrame([("06037", "LA", "$10,000.00", "$10,500.00", "1.1", "5%")],
                                  "county_fips string, county_name string, ffs_per_capita string, ma_benchmark string, "
                                  "risk_score string, quality_bonus_pct string")
    m = programs.ma_market(P.ma_enrollment(enr, 2022), P.ma_benchmarks(bench, 2022)).first()
    assert m.county_fips == "06037" and m.state_fips == "06" and m.total_enrollment == 25
    assert m.months_reported == 2 and m.benchmark_to_ffs_ratio == Decimal("1.0500")
    assert m.quality_bonus_pct == Decimal("5.0000")


def test_code_sets(spark):
    icd = spark.createDataFrame([("E119",), ("D55",), ("Z00",), ("H65.1",)], "icd10_cm_code string") \
        .withColumn("description", F.lit("d"))
    default = {r.icd10_cm_code: r for r in R.icd10cm(icd).collect()}
    assert default["E119"].icd10_cm_code_dotted == "E11.9" and default["E119"].chapter == "04"
    assert not default["Z00"].is_billable and default["D55"].chapter == "02" and default["H651"].chapter == "07"
    exact = {r.icd10_cm_code: r.chapter for r in R.icd10cm(icd, exact_ranges=True).collect()}
    assert exact["D55"] == "03" and exact["H651"] == "08"
    ruca = spark.createDataFrame([("501", "1.0"), ("502", "10.1"), ("503", "99")], "zip_code string, ruca_code string")
    rr = {r.zip_code: r for r in R.ruca(ruca).collect()}
    assert not rr["00501"].is_rural and rr["00502"].is_rural and rr["00503"].is_rural
    st = spark.createDataFrame([("6", "CA", "California"), ("72", "PR", "Puerto Rico"), ("11", "DC", "DC")],
                               "state_fips string, state_abbreviation string, state_name string")
    ss = {r.state_abbreviation: r for r in R.states(st).collect()}
    assert ss["CA"].region == "West" and ss["CA"].is_state and not ss["PR"].is_state and not ss["DC"].is_state
    co = spark.createDataFrame([("6", "37", "LA")], "state_fips string, county_fips string, county_name string")
    assert R.counties(co).first().county_fips == "06037"
    ndc = spark.createDataFrame([("12345678901", "CII", "20990101"), ("1234567890", None, "20200101")],
                                "ndc_code string, dea_schedule string, marketing_end_date string") \
        .withColumn("proprietary_name", F.lit("x"))
    nd = R.ndc_directory(ndc, dt.date(2025, 1, 1)).collect()
    assert nd[0].ndc_dashed == "12345-6789-01" and nd[0].is_opioid and nd[0].is_active
    assert nd[1].ndc == "12345678900" and not nd[1].is_active
