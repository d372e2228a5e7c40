"""Conformers of code, fee and enrollment files, on small rows made up for the tests."""

import datetime as dt
from decimal import Decimal

from caremart.sources import programs, reference_codes


def _one(spark, conform, *args, **values):
    raw = spark.createDataFrame([tuple(values.values())], ", ".join(f"{c} string" for c in values))
    return conform(raw, *args).first().asDict()


def test_metro_areas_and_wage_index(spark):
    area = _one(spark, reference_codes.cbsa, cbsa_code="1180", cbsa_title=" Astoria ", cbsa_type="Micropolitan",
                csa_code=None, county_fips="7", state_fips="1")
    assert (area["cbsa_code"], area["cbsa_title"], area["county_fips"], area["state_fips"]) == ("01180", "Astoria", "01007", "01")
    wage = _one(spark, reference_codes.wage_index, cbsa_code="10180", area_name="Abilene", state_fips="48",
                wage_index="0.84565", geographic_adjustment_factor="0.9", reclassified_wage_index="", rural_floor_index="N/A",
                occupational_mix_index="1")
    assert wage["wage_index"] == Decimal("0.8456") and wage["reclassified_wage_index"] is None
    assert wage["rural_floor_index"] is None and wage["occupational_mix_index"] == 1


def test_procedure_codes_and_inpatient_rates(spark):
    code = _one(spark, reference_codes.icd10pcs, icd10_pcs_code="0dtj4zz", description="Resection of appendix")
    assert (code["icd10_pcs_code"], code["section_description"], code["body_system"], code["is_billable"]) == (
        "0DTJ4ZZ", "Medical and Surgical", "D", True)
    rate = _one(spark, reference_codes.inpatient_rates, drg_code="39", weight="1.12345", geometric_mean_los="1.25",
                arithmetic_mean_los="2", avg_payment="$7,001.50", discharges="1,200")
    assert (rate["drg_code"], rate["weight"], rate["geometric_mean_los"], rate["avg_payment"]) == (
        "039", Decimal("1.1234"), Decimal("1.2"), Decimal("7001.50"))


def test_enrollment_and_ordering_eligibility(spark):
    row = _one(spark, reference_codes.enrollment, npi=" 1234567893", enrollment_id="I1", provider_type="md", state="ny",
               accepts_assignment="y", participating=None, enrollment_date="2021-02-03")
    assert (row["npi"], row["state"], row["accepts_assignment"], row["participating"], row["enrollment_date"]) == (
        "1234567893", "NY", True, False, dt.date(2021, 2, 3))
    listed = dict(npi="1234567893", last_name="Doe", first_name="Jo")
    assert _one(spark, reference_codes.ordering_referring, **listed)["is_eligible"]
    assert not _one(spark, reference_codes.ordering_referring, **listed, eligible="N")["is_eligible"]


def test_fee_files(spark):
    lab = _one(spark, programs.lab_fees, 2022, hcpcs_code="80053", short_description="panel", rate="$10.56", floor="")
    assert (lab["payment_limit"], lab["national_floor"], lab["fee_year"]) == (Decimal("10.56"), None, 2022)
    gear = _one(spark, programs.equipment_fees, "2022Q1", hcpcs_code="e0100", modifier=None, state="tx", fee="21.005")
    assert (gear["hcpcs_code"], gear["modifier"], gear["state"], gear["fee"]) == ("E0100", "", "TX", Decimal("21.00"))
    group = _one(spark, programs.outpatient_groups, 2022, apc="5012", group_title="Clinic visits", payment_rate="$121.35",
                 relative_weight="1.4412", minimum_copayment="Not Available")
    assert (group["group_title"], group["payment_rate"], group["minimum_copayment"]) == ("CLINIC VISITS", Decimal("121.35"), None)
    nursing = _one(spark, programs.nursing_rates, 2022, payment_group="es1", component="nursing", rate="300", case_mix_index="4.06")
    assert (nursing["payment_group"], nursing["rate"], nursing["case_mix_index"]) == ("ES1", 300, Decimal("4.06"))


def test_post_acute_stays(spark):
    row = _one(spark, programs.snf_utilization, 2021, ccn="15009", facility_name="home", provider_state="in", total_stays="12",
               total_covered_days="x", total_snf_charge="$1,000", total_snf_medicare_payment="", avg_length_of_stay="20.25")
    assert (row["ccn"], row["provider_state_fips"], row["total_stays"], row["total_covered_days"]) == ("015009", "18", 12, None)
    assert row["total_snf_charge"] == 1000 and row["avg_length_of_stay"] == Decimal("20.2")
