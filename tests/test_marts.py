"""Provider, procedure, geographic, opioid and hospital marts on small frames and test tables."""

from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from caremart import jobs
from caremart.models import Models
from caremart.plans import geography, hospitals, opioids, procedures, providers
from caremart.sources import facilities as FAC


def test_services_by_year_categories(spark):
    rows = [("0000000001", "99213", "N", "Cardiology", "CA", "06", 2021, Decimal("10.0"), 5, Decimal("100.00")),
            ("0000000001", "70100", "N", "Cardiology", "CA", "06", 2021, Decimal("5.0"), 2, Decimal("50.00")),
            ("0000000001", "J1100", "Y", "Radiology", "NY", "36", 2021, Decimal("5.0"), 3, Decimal("20.00")),
            ("0000000001", "20000", "Y", "Radiology", "NY", "36", 2021, Decimal("0.0"), 3, None)]
    schema = ("rendering_npi string, hcpcs_code string, hcpcs_drug_indicator string, provider_type string, "
              "provider_state string, state_fips string, data_year int, number_of_services decimal(12,1), "
              "number_of_beneficiaries bigint, total_medicare_payment decimal(18,2)")
    df = spark.createDataFrame(rows, schema)
    for c in ("total_submitted_charge", "total_medicare_allowed", "total_medicare_standardized"):
        df = df.withColumn(c, F.col("total_medicare_payment"))
    r = providers.services_by_year(df).first()
    assert r.provider_type == "Cardiology" and r.provider_state == "CA"   # tie 2-2 goes to the lowest
    assert r.unique_hcpcs_count == 4 and r.total_services == Decimal("20.0")
    assert (r.em_services, r.imaging_services, r.drug_services, r.surgical_services) == (
        Decimal("10.0"), Decimal("5.0"), Decimal("5.0"), Decimal("0.0"))
    assert r.em_services_pct == Decimal("50.0") and r.drug_services_pct == Decimal("25.0")
    assert r.payment_per_beneficiary == Decimal("13.08")      # 170.00 / 13 beneficiaries


def test_prescriptions_by_year_flags(spark):
    rows = [("1", 2021, "Dr", "CA", "A", "a", 10, 100, Decimal("50.00"), True, True),
            ("1", 2021, "Dr", "CA", "B", "b", 3, 30, Decimal("60.00"), False, False),
            ("2", 2021, "Dr", "CA", "C", "c", 0, 0, Decimal("0.00"), True, True)]
    schema = ("prescriber_npi string, data_year int, specialty_description string, prescriber_state string, "
              "drug_name string, generic_name string, total_claim_count bigint, total_day_supply bigint, "
              "total_drug_cost decimal(18,2), is_opioid boolean, is_generic boolean")
    df = spark.createDataFrame(rows, schema).withColumn("is_brand", ~F.col("is_generic")) \
        .withColumn("total_beneficiary_count", F.lit(None).cast("bigint"))
    out = {r.prescriber_npi: r for r in providers.prescriptions_by_year(df).collect()}
    a = out["1"]
    assert a.total_claims == 13 and a.opioid_claims == 10 and a.opioid_drugs == 1
    assert a.is_high_opioid_prescriber and a.opioid_pct == Decimal("76.92") and a.generic_pct == Decimal("76.9")
    assert a.cost_per_claim == Decimal("8.46")
    b = out["2"]
    assert not b.is_high_opioid_prescriber and b.opioid_pct is None and b.cost_per_claim is None
    assert not b.has_opioid_prescriptions


def test_gapped_rank_matches_window_rank(spark, odd_dir):
    m = Models(spark, odd_dir)
    ranks = m.opioid_prescriber_ranks
    w = Window.partitionBy("state", "data_year").orderBy(F.col("opioid_claims").desc())
    brute = ranks.withColumn("_r", F.rank().over(w))
    assert brute.where(F.col("_r") != F.col("state_rank")).count() == 0
    assert ranks.select("prescriber_npi", "data_year").distinct().count() == ranks.count()


def test_profile_defaults_and_uniqueness(spark, mid_dir):
    prof = jobs.provider_profile(spark, mid_dir)
    assert prof.select("npi").distinct().count() == prof.count()
    assert prof.where((F.col("version_count") < 1) | F.col("version_count").isNull()).count() == 0
    assert prof.where(~F.col("has_part_b") & F.col("total_services").isNotNull()).count() == 0


def test_trends_change_only_against_prior_year(spark):
    util = spark.createDataFrame(
        [("A", 2020, Decimal("10.0"), Decimal("100.00")), ("A", 2022, Decimal("20.0"), Decimal("100.00")),
         ("B", 2020, Decimal("0.0"), Decimal("0.00")), ("B", 2021, Decimal("5.0"), Decimal("10.00"))],
        "hcpcs_code string, data_year int, total_services decimal(22,1), total_medicare_payments decimal(28,2)")
    for c, t in (("hcpcs_description", "string"), ("provider_count", "bigint"), ("pct_office", "decimal(6,1)")):
        util = util.withColumn(c, F.lit(None).cast(t))
    fees = spark.createDataFrame([("A", "", Decimal("1.5000"), Decimal("2.0000"), 2023)],
                                 "hcpcs_code string, modifier string, work_rvu decimal(10,4), "
                                 "total_facility_rvu decimal(10,4), fee_year int")
    out = {(r.hcpcs_code, r.data_year): r for r in procedures.trends(util, fees).collect()}
    assert out[("A", 2022)].yoy_services_change_pct is None          # 2021 missing
    assert out[("B", 2021)].yoy_services_change_pct is None          # previous is 0
    assert out[("A", 2020)].total_rvu_volume == Decimal("20.00")
    assert out[("B", 2020)].work_rvu is None


def test_specialty_mix_shares_sum_to_100(spark, mid_dir):
    mix = jobs.procedure_specialty_mix(spark, mid_dir)
    sums = mix.groupBy("hcpcs_code", "data_year").agg(F.sum("services_share_pct").alias("s"),
                                                      F.max("specialty_rank").alias("r"), F.count("*").alias("n"))
    assert sums.where((F.abs(F.col("s") - 100) > 1) & F.col("s").isNotNull()).count() == 0
    assert sums.where(F.col("r") != F.col("n")).count() == 0


def test_national_change_spans_gaps(spark):
    sv = spark.createDataFrame([(2020, Decimal("100.00")), (2022, Decimal("150.00"))],
                               "data_year int, total_medicare_payments decimal(28,2)") \
        .withColumn("total_services", F.lit(1).cast("decimal(22,1)"))
    rx = spark.createDataFrame([], "data_year int, total_claims bigint, total_drug_cost decimal(28,2), "
                                   "has_opioid_prescriptions boolean, opioid_claims bigint, generic_pct decimal(6,1)")
    geo = spark.createDataFrame([], "data_year int, bene_geo_lvl string, total_beneficiaries bigint, "
                                    "actual_per_capita_costs decimal(18,2)")
    out = {r.data_year: r for r in geography.national_kpis(sv, rx, geo).collect()}
    assert out[2020].payment_change_pct is None and out[2022].payment_change_pct == Decimal("50.00")
    assert out[2020].total_prescribers is None


def test_geo_conform(spark, mid_dir):
    geo = Models(spark, mid_dir).geo
    assert set(r.bene_geo_lvl for r in geo.select("bene_geo_lvl").distinct().collect()) <= {"National", "State", "County"}
    assert geo.where((F.col("bene_geo_lvl") == "County") & (F.substring("county_fips", 1, 2) != F.col("state_fips"))
                     ).count() == 0
    assert geo.where(F.col("ma_participation_rate") > 1).count() == 0
    assert geo.where((F.col("bene_geo_lvl") == "State") & (F.length("state_fips") != 2)).count() == 0


def test_cost_report_pivot(spark):
    reports = spark.createDataFrame([(1, "50001", "SNF", "1", "01/01/2022", "12/31/2022", "01/01/2023", "Y", 2022),
                                     (2, "50002", "HHA", "1", "01/01/2022", None, None, None, 2022)],
                                    "rpt_rec_num long, ccn string, report_kind string, report_status_code string, "
                                    "fiscal_year_begin string, fiscal_year_end string, process_date string, "
                                    "last_report string, data_year int")
    cells = spark.createDataFrame([(1, "S300001", "10", "20", 55e6), (1, "S300001", "0020", "0010", 48e6),
                                   (1, "S300001", "0020", "10", 47e6), (1, "S300001", "14", "80", 10.0),
                                   (1, "S300001", "14", "60", 3650.0), (1, "X", "1", "1", 1.0)],
                                  "rpt_rec_num long, wksht_cd string, line_num string, clmn_num string, "
                                  "itm_val_num double")
    out = {r.rpt_rec_num: r for r in FAC.conform_cost_reports(reports, cells).collect()}
    a = out[1]
    assert a.ccn == "050001" and a.is_last_report
    assert a.total_operating_expenses == 48e6                    # repeated cell keeps its largest value
    assert a.operating_margin == Decimal("0.1273") and a.occupancy_rate == Decimal("1.0000")
    assert out[2].total_operating_revenue is None and out[2].operating_margin is None


def test_staffing_quarterly(spark):
    days = spark.createDataFrame(
        [("000001", "2022-01-03", Decimal("10.00"), Decimal("40.00"), 50),
         ("000001", "2022-02-03", Decimal("20.00"), None, 70),
         ("000001", "2022-04-03", None, Decimal("10.00"), None)],
        "ccn string, work_date string, rn_hours decimal(10,2), total_hours decimal(10,2), mds_census bigint") \
        .withColumn("work_date", F.to_date("work_date"))
    for c in ("lpn_hours", "cna_hours"):
        days = days.withColumn(c, F.lit(None).cast("decimal(10,2)"))
    out = {(r.year, r.quarter): r for r in hospitals.staffing_quarterly(days).collect()}
    q1 = out[(2022, 1)]
    assert q1.days_reported == 2 and q1.avg_rn_hours == Decimal("15.00") and q1.avg_total_hours == Decimal("40.00")
    assert q1.rn_ratio == Decimal("0.7500") and q1.avg_census == Decimal("60.00")
    assert out[(2022, 2)].rn_ratio is None or out[(2022, 2)].total_rn_hours is None


def test_hospital_discharges_case_mix(spark):
    stays = spark.createDataFrame([("000001", "001", 2021, 10, "A", "CA"), ("000001", "002", 2021, 30, "A", "CA"),
                                   ("000002", "001", 2021, 0, "B", "NY")],
                                  "ccn string, drg_code string, data_year int, total_discharges bigint, "
                                  "facility_name string, provider_state string")
    for c in ("total_covered_charges", "total_payments", "total_medicare_payments"):
        stays = stays.withColumn(c, F.lit(Decimal("100.00")).cast("decimal(18,2)"))
    drg = spark.createDataFrame([("001", 2.0, 2023)], "drg_code string, weight double, fiscal_year int")
    fac = spark.createDataFrame([("000001", "REG NAME", "TX")], "ccn string, facility_name string, state string")
    out = {r.ccn: r for r in hospitals.discharges(stays, drg, fac).collect()}
    assert out["000001"].case_mix_index == Decimal("1.2500")      # (10*2 + 30*1) / 40
    assert out["000001"].facility_name == "REG NAME" and out["000001"].state == "TX"
    assert out["000002"].case_mix_index is None and out["000002"].facility_name == "B"


def test_opioid_by_state_shares(spark, mid_dir):
    m = Models(spark, mid_dir)
    st = opioids.by_state(m.prescriptions_by_year)
    assert st.where(F.col("opioid_prescribers") > F.col("total_prescribers")).count() == 0
    assert st.select("state", "data_year").distinct().count() == st.count()


def test_models_pass_their_data_tests(spark, mid_dir, odd_dir):
    from caremart.operators.model_tests import run_model_tests
    failed = [tuple(r) for r in run_model_tests(Models(spark, mid_dir)).where(~F.col("passed")).collect()]
    assert failed == []
    # The odd tables repeat State rows of one year and leave some State codes empty; the
    # benchmark mart keeps every State row, and the grain tests of the models on its rows
    # report exactly that.
    odd = {(r.model, r.test) for r in run_model_tests(Models(spark, odd_dir)).where(~F.col("passed")).collect()}
    assert odd <= {(model, test) for test in ("not_null", "unique") for model in
                   ("state_spending_benchmarks", "state_health_summary", "state_spending_variation")}
