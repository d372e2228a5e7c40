"""Quality, post-acute, Medicaid drug, drug price and Medicare Advantage models and marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caremart.functions.geo_codes import state_name
from caremart.functions.numbers import MONEY, SUM_MONEY, ratio
from caremart.plans.common import YEAR_MAX, YEAR_MIN, in_years, validate_range

# Survey measure families: measure ids containing any of the fragments ("_" is a wildcard).
SURVEY_SCORES = {
    "nurse_communication_score": ("COMP_1", "NURSE_COMM"),
    "doctor_communication_score": ("COMP_2", "DOCTOR_COMM"),
    "staff_responsiveness_score": ("COMP_5", "STAFF_RESP"),
    "discharge_information_score": ("COMP_6", "DISCHARGE"),
    "overall_hospital_rating": ("OVERALL", "HSP_RATING"),
    "recommend_hospital_score": ("RECOMMEND",),
}


def _facility_names(facilities: DataFrame) -> DataFrame:
    return facilities.select("ccn", F.col("facility_name").alias("_fac_name"), F.col("state").alias("_fac_state"))


# ------------------------------------------------------------------ readmissions
def comparison(label: str) -> Column:
    """``worse``, ``better`` or ``same`` from the wording of a comparison with the nation; null if it makes none."""
    text = F.lower(label)
    return (F.when(text.rlike(r"\bno different\b"), "same").when(text.rlike(r"\bworse\b"), "worse")
             .when(text.rlike(r"\bbetter\b"), "better"))


def hospital_readmissions(results: DataFrame, facilities: DataFrame) -> DataFrame:
    """One row per hospital and year: how its readmission measures compare with the nation.

    A measure reported more than once counts once, by its worst comparison. ``mean_score`` weighs each
    measure by its cases where they are known. ``worst_measure`` is the one with the highest score among
    those worse than the nation, and any such measure puts the hospital at risk of a penalty.
    """
    severity = F.when(F.col("verdict") == "worse", 3).when(F.col("verdict") == "same", 2).when(F.col("verdict") == "better", 1).otherwise(0)
    one = (results.withColumn("verdict", comparison("compared_to_national")).groupBy("ccn", "data_year", "measure_id")
           .agg(F.max(F.struct(severity.alias("severity"), "score", "denominator", "verdict")).alias("m")).select("*", "m.*"))
    cases = F.when(F.col("score").isNotNull(), F.coalesce("denominator", F.lit(1)))
    worse = F.col("verdict") == "worse"
    yearly = one.groupBy("ccn", "data_year").agg(
        F.count("*").alias("measures"), F.sum("denominator").alias("cases"),
        (F.sum(F.col("score") * cases) / F.nullif(F.sum(cases), F.lit(0))).cast("decimal(12,4)").alias("mean_score"),
        *[F.count_if(F.col("verdict") == v).alias(v) for v in ("worse", "same", "better")],
        F.max_by("measure_id", F.when(worse, F.struct("score", "measure_id"))).alias("worst_measure"))
    return yearly.join(_facility_names(facilities), "ccn", "left").select(
        "ccn", "data_year", F.col("_fac_name").alias("hospital"), F.col("_fac_state").alias("state"), "measures", "cases",
        "mean_score", "worse", "same", "better", "worst_measure", (F.col("worse") > 0).alias("penalty_risk"))


# ----------------------------------------------------------- patient experience
def patient_experience(surveys: DataFrame, facilities: DataFrame) -> DataFrame:
    """Survey measures reshaped to one row per hospital with the family scores."""
    m = F.col("measure_id")

    def family(fragments):
        cond = F.lit(False)
        for frag in fragments:
            cond = cond | m.like(f"%{frag}%")
        return F.max(F.when(cond, F.col("score")))

    agg = surveys.groupBy("ccn").agg(
        F.size(F.collect_set("measure_id")).cast("bigint").alias("total_measures_reported"),
        F.avg("score").cast("decimal(12,4)").alias("avg_score_across_measures"),
        *[family(frags).alias(name) for name, frags in SURVEY_SCORES.items()],
        F.max("sample_size").alias("max_survey_responses"))
    j = agg.join(_facility_names(facilities), "ccn", "left")
    return j.select("ccn", F.col("_fac_name").alias("facility_name"), F.col("_fac_state").alias("provider_state"),
                    "total_measures_reported", "avg_score_across_measures", *SURVEY_SCORES,
                    "max_survey_responses")


# ------------------------------------------------------------ nursing-home quality
def nursing_home_quality(stars: DataFrame, staffing_quarters: DataFrame) -> DataFrame:
    """Do nursing homes staff as well as their star rating says?

    Homes are graded from 1 to 5 by the share of nurses in their latest quarter's hours, a fifth of the
    reporting homes in each grade. A staffing rating two or more stars above that grade is ``overrated``, two or
    more below it ``underrated``. Homes without a rating or staffing are listed without a finding.
    """
    latest = staffing_quarters.groupBy("ccn").agg(F.max_by(
        F.struct(F.format_string("%dQ%d", "year", "quarter").alias("quarter"), "avg_rn_hours", "avg_total_hours", "rn_ratio"),
        F.struct("year", "quarter")).alias("actual"))
    share = F.col("actual.rn_ratio")
    fifths = latest.agg(F.percentile_approx(share, [0.2, 0.4, 0.6, 0.8])).scalar()
    graded = latest.withColumn("fifths", fifths).withColumn(
        "staffing_grade", F.when(share.isNotNull(), 1 + F.size(F.filter("fifths", lambda cut: cut < share)))).drop("fifths")
    gap = F.col("staffing_rating") - F.col("staffing_grade")
    return stars.join(graded, "ccn", "left").select(
        "ccn", "facility_name", F.col("provider_state").alias("state"), F.col("overall_rating").alias("overall_stars"),
        F.col("staffing_rating").alias("staffing_stars"), F.col("actual.quarter").alias("quarter"),
        F.col("actual.avg_rn_hours").alias("nurse_hours_per_day"), F.col("actual.avg_total_hours").alias("hours_per_day"),
        share.alias("nurse_share"), "staffing_grade",
        F.when(gap >= 2, "overrated").when(gap <= -2, "underrated").when(gap.isNotNull(), "in line").alias("finding"))


# ------------------------------------------------------------------ quality tiers
def quality_tiers(stars: DataFrame, readmissions: DataFrame, facilities: DataFrame) -> DataFrame:
    """Star and readmission tier of every facility and year that has either.

    ``readmissions`` are rows of :func:`hospital_readmissions`. Stars count for the year of their
    snapshot. The readmission tier says whether more measures are better or worse than the nation.
    """
    rated = stars.select("ccn", F.year("snapshot_date").alias("data_year"), F.col("overall_rating").alias("stars"), F.lit(True).alias("has_stars"))
    compared = readmissions.select("ccn", "data_year", (F.col("better") - F.col("worse")).alias("balance"), F.lit(True).alias("has_readmissions"))
    both = rated.unionByName(compared, allowMissingColumns=True).groupBy("ccn", "data_year").agg(
        F.max("stars").alias("stars"), F.max("balance").alias("balance"),
        *[F.coalesce(F.max(c), F.lit(False)).alias(c) for c in ("has_stars", "has_readmissions")])
    types = facilities.select("ccn", "facility_name", "facility_type", "state")
    return both.join(types, "ccn", "left").select(
        "ccn", "data_year", "facility_name", "facility_type", "state", "has_stars", "has_readmissions", "stars",
        F.when(F.col("stars") > 3, "high").when(F.col("stars") == 3, "middle").when(F.col("stars") < 3, "low").alias("star_tier"),
        F.when(F.col("balance") > 0, "better").when(F.col("balance") < 0, "worse").when(F.col("balance") == 0, "like the nation")
        .alias("readmission_tier"))


# ------------------------------------------------------------------ post-acute
def hha_quality(hha: DataFrame, facilities: DataFrame) -> DataFrame:
    """Home health utilization per agency and year; name and state fall back to the registry."""
    j = hha.join(_facility_names(facilities), "ccn", "left")
    return j.select("ccn", "data_year", F.coalesce("facility_name", "_fac_name").alias("facility_name"),
                    F.coalesce("provider_state", "_fac_state").alias("provider_state"), "total_episodes",
                    "total_hha_charge", "total_hha_medicare_payment", "total_hha_visits", "avg_visits_per_episode",
                    ratio("total_hha_medicare_payment", "total_episodes", 2, MONEY).alias("avg_payment_per_episode"))


def hospice_quality(hospice: DataFrame, facilities: DataFrame) -> DataFrame:
    j = hospice.join(_facility_names(facilities), "ccn", "left")
    return j.select("ccn", "data_year", F.coalesce("facility_name", "_fac_name").alias("facility_name"),
                    F.coalesce("provider_state", "_fac_state").alias("provider_state"), "total_beneficiaries",
                    "total_days", "total_hospice_charge", "total_hospice_medicare_payment",
                    ratio("total_hospice_medicare_payment", "total_beneficiaries", 2, MONEY)
                    .alias("avg_payment_per_beneficiary"))


def postacute_rankings(hha_mart: DataFrame, hospice_mart: DataFrame, year: int | None = None,
                       state: str | None = None) -> DataFrame:
    """Home health agencies by episodes and hospices by beneficiaries, ranked within each year.

    All agencies and years are listed unless ``year`` or ``state`` narrows them; ties in volume are
    ranked by certification number.
    """
    def listed(kind, mart, volume, unit):
        rows = mart.select(F.lit(kind).alias("kind"), "data_year", "ccn", "facility_name", "provider_state",
                           F.col(volume).alias("volume"), F.col(unit).alias("payment_per_unit"))
        if year is not None:
            rows = rows.where(F.col("data_year") == year)
        return rows if state is None else rows.where(F.col("provider_state") == state.strip().upper())

    rows = listed("home_health", hha_mart, "total_episodes", "avg_payment_per_episode").unionByName(
        listed("hospice", hospice_mart, "total_beneficiaries", "avg_payment_per_beneficiary"))
    # One row per agency and year, so a year's window stays small.
    by_volume = Window.partitionBy("kind", "data_year").orderBy(F.col("volume").desc_nulls_last(), "ccn")
    return rows.withColumn("position", F.row_number().over(by_volume))


POSTACUTE_TYPES = {"snf": "SKILLED NURSING FACILITY", "hha": "HOME HEALTH AGENCY", "hospice": "HOSPICE"}


def postacute_facilities(facilities: DataFrame, ratings: DataFrame, agencies: DataFrame, hospices: DataFrame,
                         data_year: int | None = None, state: str | None = None, min_rating: int | None = None) -> DataFrame:
    """Nursing homes by star rating, and home-health agencies and hospices by yearly volume.

    Every facility of these types is listed, with a null measure if it reported nothing. ``data_year``
    keeps that year's volumes, ``min_rating`` leaves out nursing homes below it; both keep the other kinds.
    """
    def listed(kind, data, measure, payment):
        measures = data.select("ccn", F.col("data_year") if payment else F.lit(None).cast("int").alias("data_year"),
                               F.col(measure).cast("bigint").alias("measure"),
                               (F.col(payment) if payment else F.lit(None)).cast(MONEY).alias("medicare_payment"))
        these = facilities.where(F.upper("facility_type") == POSTACUTE_TYPES[kind]).select("ccn", "facility_name", "state")
        return these.join(measures, "ccn", "left").withColumn("kind", F.lit(kind))

    rows = reduce(DataFrame.unionByName, [
        listed("snf", ratings, "overall_rating", None), listed("hha", agencies, "total_episodes", "total_hha_medicare_payment"),
        listed("hospice", hospices, "total_beneficiaries", "total_hospice_medicare_payment")])
    if data_year is not None:
        rows = rows.where((F.col("kind") == "snf") | (F.col("data_year") == data_year))
    if state is not None:
        rows = rows.where(F.upper("state") == state.strip().upper())
    if min_rating is not None:
        rows = rows.where((F.col("kind") != "snf") | (F.col("measure") >= min_rating))
    # One row per facility and year, so a year's window stays small.
    order = Window.partitionBy("kind", "data_year").orderBy(F.col("measure").desc_nulls_last(), "ccn")
    return rows.select("kind", "data_year", F.row_number().over(order).alias("position"), "ccn", "facility_name", "state", "measure",
                       "medicare_payment", ratio("medicare_payment", "measure", 2, MONEY).alias("payment_per_unit"))


# -------------------------------------------------------------- Medicaid drugs
def medicaid_drug_by_package(sdud: DataFrame) -> DataFrame:
    """State x package code x year; rows flagged exactly ``true`` or ``Y`` are excluded."""
    kept = sdud.where(F.col("suppression_flag").isNull() | ~F.col("suppression_flag").isin("true", "Y"))
    agg = kept.groupBy("state", "state_fips", "ndc", "data_year").agg(
        F.sum("number_of_prescriptions").alias("total_prescriptions"),
        F.sum("total_amount_reimbursed").cast(SUM_MONEY).alias("total_reimbursed"),
        F.sum("medicaid_amount_reimbursed").cast(SUM_MONEY).alias("total_medicaid_reimbursed"),
        F.sum("units_reimbursed").cast("decimal(30,3)").alias("total_units"),
        F.size(F.collect_set("quarter")).cast("bigint").alias("quarters_reported"))
    return agg.select("state", "state_fips", state_name(F.col("state_fips")).alias("state_name"), "ndc",
                      "data_year", "total_prescriptions", "total_reimbursed", "total_medicaid_reimbursed",
                      "total_units",
                      ratio("total_reimbursed", "total_prescriptions", 2, MONEY).alias("cost_per_prescription"),
                      ratio("total_reimbursed", "total_units", 4, "decimal(18,4)").alias("cost_per_unit"),
                      "quarters_reported")


def medicaid_drug_by_state(by_package: DataFrame) -> DataFrame:
    """State x year: distinct drugs, totals, cost per prescription, Medicaid share (a fraction)."""
    agg = by_package.groupBy("state", "state_fips", "state_name", "data_year").agg(
        F.count(F.lit(1)).alias("unique_drugs"),
        F.sum("total_prescriptions").alias("total_prescriptions"),
        F.sum("total_reimbursed").cast(SUM_MONEY).alias("total_reimbursed"),
        F.sum("total_medicaid_reimbursed").cast(SUM_MONEY).alias("total_medicaid_reimbursed"),
        F.sum("total_units").cast("decimal(30,3)").alias("total_units"))
    return agg.select("*", ratio("total_reimbursed", "total_prescriptions", 2, MONEY).alias("avg_cost_per_prescription"),
                      ratio("total_medicaid_reimbursed", "total_reimbursed", 4, "decimal(10,4)")
                      .alias("medicaid_share_pct"))


def medicaid_drug_ranking(by_state: DataFrame, year: int = 2022, state: str | None = None) -> DataFrame:
    rows = by_state.where(F.col("data_year") == year)
    if state is not None:
        rows = rows.where(F.col("state") == state.strip().upper())
    return rows.orderBy(F.col("total_reimbursed").desc_nulls_last(), F.col("state"))


# ------------------------------------------------------------------ drug prices
def drug_price_series(prices: DataFrame) -> DataFrame:
    """Quarterly payment limits per procedure code, in code, year and quarter order."""
    return (prices.select("hcpcs_code", "short_description", "dosage", "payment_limit", "data_year", "quarter")
                  .orderBy("hcpcs_code", "data_year", "quarter"))


def drug_price_lookup(series: DataFrame, code: str, year: int | None = None, limit: int = 100) -> DataFrame:
    limit = validate_range(limit, 1, 500, "limit")
    rows = series.where(F.col("hcpcs_code") == code.strip().upper())
    if year is not None:
        rows = rows.where(F.col("data_year") == year)
    return rows.orderBy("hcpcs_code", "data_year", "quarter").limit(limit)


# ------------------------------------------------------------ Medicare Advantage
def ma_market(enrollment: DataFrame, benchmarks: DataFrame, year_min: int = YEAR_MIN,
              year_max: int = YEAR_MAX) -> DataFrame:
    """County x year enrollment (summed over months: member-months), eligibles, penetration,
    months reported, and the benchmark-to-FFS ratio of the county rate book."""
    e = in_years(enrollment, year_min, year_max)
    agg = e.groupBy("county_fips", "state_fips", "data_year").agg(
        F.sum("enrollment_count").alias("total_enrollment"),
        F.avg("eligible_count").cast("decimal(18,2)").alias("avg_monthly_eligible"),
        F.avg("penetration_rate").cast("decimal(10,4)").alias("avg_penetration_rate"),
        F.size(F.collect_set("year_month")).cast("bigint").alias("months_reported"))
    b = benchmarks.select("county_fips", F.col("year").alias("data_year"), "ffs_per_capita", "ma_benchmark",
                          "risk_score", "quality_bonus_pct")
    j = agg.join(b, ["county_fips", "data_year"], "left")
    return j.select("county_fips", "state_fips", state_name(F.col("state_fips")).alias("state_name"), "data_year",
                    "total_enrollment", "avg_monthly_eligible", "avg_penetration_rate", "months_reported",
                    "ffs_per_capita", "ma_benchmark", "risk_score", "quality_bonus_pct",
                    ratio("ma_benchmark", "ffs_per_capita", 4, "decimal(10,4)").alias("benchmark_to_ffs_ratio"))


def ma_penetration(market: DataFrame) -> DataFrame:
    return market.drop("months_reported")
