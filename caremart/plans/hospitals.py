"""Hospital marts: discharges and case mix, performance, charge variation, cost-report
financials, and the rankings and lookups served from them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caremart.functions.numbers import MONEY, SUM_MONEY, ratio
from caremart.plans.common import YEAR_MAX, YEAR_MIN, in_years, numbered_page, validate_range

POST_ACUTE_KINDS = ("SNF", "HHA", "HOSPICE")


def drg_weight_per_code(drg: DataFrame) -> DataFrame:
    """One weight per diagnosis group: the row of the latest fiscal year."""
    return drg.groupBy("drg_code").agg(F.max_by("weight", "fiscal_year").alias("weight"))


def discharges(stays: DataFrame, drg: DataFrame, facilities: DataFrame, year_min: int = YEAR_MIN,
               year_max: int = YEAR_MAX) -> DataFrame:
    """Per hospital and year: discharges, case-mix index, distinct groups, totals.

    Case mix = sum(discharges x weight) / sum(discharges), with a missing weight counted
    as 1. Name and state come from the facility registry, else from the stays.
    """
    weights = drg_weight_per_code(drg)
    s = in_years(stays, year_min, year_max).join(weights, "drg_code", "left")
    w = F.coalesce(F.col("weight").cast("decimal(18,8)"), F.lit(1).cast("decimal(18,8)"))
    agg = s.groupBy("ccn", "data_year").agg(
        F.sum("total_discharges").alias("total_discharges"),
        F.sum(F.col("total_discharges") * w).alias("_weighted"),
        F.size(F.collect_set("drg_code")).cast("bigint").alias("drg_count"),
        F.sum("total_covered_charges").cast(SUM_MONEY).alias("total_covered_charges"),
        F.sum("total_payments").cast(SUM_MONEY).alias("total_payments"),
        F.sum("total_medicare_payments").cast(SUM_MONEY).alias("total_medicare_payments"),
        F.max("facility_name").alias("_stay_name"), F.max("provider_state").alias("_stay_state"))
    fac = facilities.select("ccn", F.col("facility_name").alias("_fac_name"), F.col("state").alias("_fac_state"))
    j = agg.join(fac, "ccn", "left")
    return j.select(
        "ccn", "data_year", F.coalesce("_fac_name", "_stay_name").alias("facility_name"),
        F.coalesce("_fac_state", "_stay_state").alias("state"), "total_discharges",
        ratio("_weighted", "total_discharges", 4, "decimal(10,4)").alias("case_mix_index"),
        "drg_count", "total_covered_charges", "total_payments", "total_medicare_payments",
        ratio("total_medicare_payments", "total_discharges", 2, MONEY).alias("medicare_payment_per_discharge"))


def performance(disch: DataFrame, facilities: DataFrame) -> DataFrame:
    """Case mix and payments with facility type, ownership and active flag."""
    fac = facilities.select("ccn", "facility_type", "ownership_type", "is_active")
    return disch.join(fac, "ccn", "left").select(
        "ccn", "data_year", "facility_name", "state", "facility_type", "ownership_type", "is_active",
        "total_discharges", "case_mix_index", "drg_count", "total_medicare_payments",
        "medicare_payment_per_discharge")


def charge_variation(stays: DataFrame) -> DataFrame:
    """How far billed charges exceed payments, and Medicare's share of payments, per stay line."""
    return stays.select(
        "ccn", "drg_code", "drg_description", "data_year", "provider_state", "total_discharges",
        "avg_covered_charges", "avg_total_payments", "avg_medicare_payments",
        ratio("avg_covered_charges", "avg_total_payments", 2, "decimal(12,2)").alias("charge_to_payment_ratio"),
        ratio("avg_medicare_payments", "avg_total_payments", 4, "decimal(10,4)").alias("medicare_share"))


def rankings(perf: DataFrame, charges: DataFrame, year: int = 2022, state: str | None = None,
             ccn: str | None = None, drg: str | None = None, limit: int = 100) -> DataFrame:
    """Top hospitals by discharges and top stay lines by charge-to-payment ratio."""
    limit = validate_range(limit, 1, 500, "limit")
    p = perf.where(F.col("data_year") == year)
    c = charges.where(F.col("data_year") == year)
    if state is not None:
        p = p.where(F.col("state") == state.strip().upper())
        c = c.where(F.col("provider_state") == state.strip().upper())
    if ccn is not None:
        key = ccn.strip().rjust(6, "0")
        p, c = p.where(F.col("ccn") == key), c.where(F.col("ccn") == key)
    if drg is not None:
        c = c.where(F.col("drg_code") == drg.strip().rjust(3, "0"))
    n = F.lit(None)
    top_p = numbered_page(p, [F.col("total_discharges").desc_nulls_last(), F.col("ccn")], 0, limit).select(
        F.lit("performance").alias("kind"), F.col("position").cast("int").alias("position"), "ccn",
        n.cast("string").alias("drg_code"), "state", "total_discharges", "case_mix_index",
        n.cast("decimal(12,2)").alias("charge_to_payment_ratio"))
    top_c = numbered_page(c, [F.col("charge_to_payment_ratio").desc_nulls_last(), F.col("ccn"),
                              F.col("drg_code")], 0, limit).select(
        F.lit("charges").alias("kind"), F.col("position").cast("int").alias("position"), "ccn", "drg_code",
        F.col("provider_state").alias("state"), "total_discharges",
        n.cast("decimal(10,4)").alias("case_mix_index"), "charge_to_payment_ratio")
    return top_p.unionByName(top_c)


# ------------------------------------------------------------------ financials
def financials(reports: DataFrame, facilities: DataFrame, kinds=POST_ACUTE_KINDS) -> DataFrame:
    """Per cost report: revenue per discharge, average daily census, occupancy and margins."""
    r = reports if kinds is None else reports.where(F.col("report_kind").isin(list(kinds)))
    fac = facilities.select("ccn", "facility_name", "state")
    j = r.join(fac, "ccn", "left")
    census = F.when(F.col("fiscal_year_begin").isNotNull() & F.col("fiscal_year_end").isNotNull(),
                    F.round(F.col("total_inpatient_days").cast("decimal(30,8)") / 365, 1))
    return j.select(
        "rpt_rec_num", "ccn", "report_kind", "facility_name", "state", "data_year", "is_last_report",
        "total_operating_revenue", "total_operating_expenses", "net_income", "total_discharges",
        F.when(F.col("total_discharges") > 0,
               F.round(F.col("total_operating_revenue").cast("decimal(30,8)")
                       / F.col("total_discharges").cast("decimal(30,8)"), 2))
        .cast(MONEY).alias("revenue_per_discharge"),
        census.cast("decimal(12,1)").alias("avg_daily_census"),
        "occupancy_rate", "operating_margin", "cost_to_charge_ratio")


def financial_ranking(fin: DataFrame, facilities: DataFrame, year: int | None = None,
                      state: str | None = None, ccn: str | None = None, limit: int = 100) -> DataFrame:
    """A year's cost reports by operating revenue, or every report of one facility."""
    limit = validate_range(limit, 1, 500, "limit")
    rows = fin.join(facilities.select("ccn", "facility_type", "ownership_type"), "ccn", "left")
    cols = ["rpt_rec_num", "ccn", "facility_name", "state", "facility_type", "ownership_type",
            "data_year", "total_operating_revenue", "operating_margin"]
    if ccn is not None:
        rows = rows.where(F.col("ccn") == ccn.strip().rjust(6, "0"))
        if year is not None:
            rows = rows.where(F.col("data_year") == year)
        w = Window.orderBy(F.col("data_year").desc(), F.col("rpt_rec_num"))
        return rows.select(F.row_number().over(w).cast("int").alias("position"), *cols)
    if year is None:
        raise ValueError("year is required unless ccn is given")
    rows = rows.where(F.col("data_year") == year)
    if state is not None:
        rows = rows.where(F.col("state") == state.strip().upper())
    out = numbered_page(rows, [F.col("total_operating_revenue").desc_nulls_last(), F.col("rpt_rec_num")],
                        0, limit)
    return out.select(F.col("position").cast("int").alias("position"), *cols)


def facility_lookup(facilities: DataFrame, fin_all: DataFrame, ccn: str) -> DataFrame:
    """The facility record of one CCN with its latest cost report year and margin."""
    key = (ccn or "").strip()
    key = key.rjust(6, "0") if len(key) < 6 else key
    fac = facilities.where(F.col("ccn") == key)
    latest = (fin_all.where(F.col("ccn") == key).groupBy("ccn").agg(
        F.max_by(F.struct(F.col("data_year").alias("y"), F.col("operating_margin").alias("m")),
                 F.struct("data_year", F.coalesce(F.col("is_last_report"), F.lit(False)), "rpt_rec_num"))
        .alias("r")))
    return fac.join(latest, "ccn", "left").select(
        "ccn", "facility_name", "facility_type", "state", "is_active", "bed_count",
        F.col("r.y").alias("latest_report_year"), F.col("r.m").alias("latest_operating_margin"))


def staffing_quarterly(days: DataFrame, year_min: int = YEAR_MIN, year_max: int = YEAR_MAX) -> DataFrame:
    """Per nursing home and quarter: days reported, mean daily hours by role, RN share."""
    d = days.withColumn("year", F.year("work_date")).where(F.col("year").between(year_min, year_max))
    d = d.withColumn("quarter", F.quarter("work_date"))

    def mean(c):
        return F.round(F.sum(c) / F.count(c), 2).cast("decimal(10,2)")

    agg = d.groupBy("ccn", "year", "quarter").agg(
        F.count(F.lit(1)).alias("days_reported"),
        mean("rn_hours").alias("avg_rn_hours"), mean("lpn_hours").alias("avg_lpn_hours"),
        mean("cna_hours").alias("avg_cna_hours"), mean("total_hours").alias("avg_total_hours"),
        mean("mds_census").alias("avg_census"),
        F.sum("rn_hours").cast("decimal(18,2)").alias("total_rn_hours"),
        F.sum("total_hours").cast("decimal(18,2)").alias("total_hours"))
    return agg.withColumn("rn_ratio", ratio("total_rn_hours", "total_hours", 4, "decimal(10,4)"))


def dashboard_rollups(variation: DataFrame, opioid_states: DataFrame, perf: DataFrame,
                      year: int = 2022) -> DataFrame:
    """Headline figures of one year's dashboards; missing values count as zero in means.

    Each part is a global aggregate of one row; they are combined with a union and one
    more aggregate, never a cross join.
    """
    z = F.lit(0)
    v = variation.where(F.col("data_year") == year).agg(
        F.count(F.lit(1)).alias("state_count"),
        F.when(F.count(F.lit(1)) > 0, F.round(F.avg(F.coalesce("spending_index", z)), 4)).alias("avg_spending_index"),
        F.count_if(F.col("spending_index") > 1.1).alias("high_spending_states"),
        F.count_if(F.col("spending_index") < 0.9).alias("low_spending_states"))
    o = opioid_states.where(F.col("data_year") == year).agg(
        F.coalesce(F.sum("opioid_prescribers"), z).alias("total_opioid_prescribers"),
        F.when(F.count(F.lit(1)) > 0, F.round(F.avg(F.coalesce("opioid_claim_pct", z)), 2)).alias("avg_opioid_claim_pct"))
    h = perf.where(F.col("data_year") == year).agg(
        F.count(F.lit(1)).alias("hospital_count"),
        F.coalesce(F.sum("total_discharges"), z).alias("total_discharges"),
        F.when(F.count(F.lit(1)) > 0, F.round(F.avg(F.coalesce("case_mix_index", z)), 4)).alias("avg_case_mix_index"))
    parts = {"v": v, "o": o, "h": h}
    cols = {"state_count": ("v", "bigint"), "avg_spending_index": ("v", "decimal(10,4)"),
            "high_spending_states": ("v", "bigint"), "low_spending_states": ("v", "bigint"),
            "total_opioid_prescribers": ("o", "bigint"), "avg_opioid_claim_pct": ("o", "decimal(6,2)"),
            "hospital_count": ("h", "bigint"), "total_discharges": ("h", "bigint"),
            "avg_case_mix_index": ("h", "decimal(10,4)")}
    aligned = [df.select(*[(F.col(c) if src == k else F.lit(None)).cast(t).alias(c)
                           for c, (src, t) in cols.items()]) for k, df in parts.items()]
    union = reduce(DataFrame.unionByName, aligned)
    return union.agg(F.lit(year).alias("data_year"), *[F.max(c).cast(t).alias(c) for c, (_, t) in cols.items()])


def _charge_variation_sql() -> str:
    from caremart.functions import sql_text as S
    from caremart.sources.facilities import STAYS_SQL
    return f"""
SELECT ccn, drg_code, drg_description, data_year, provider_state, total_discharges, avg_covered_charges,
       avg_total_payments, avg_medicare_payments,
       {S.round_div('avg_covered_charges', 'avg_total_payments', 2, 'DECIMAL(12,2)')} AS charge_to_payment_ratio,
       {S.round_div('avg_medicare_payments', 'avg_total_payments', 4, 'DECIMAL(10,4)')} AS medicare_share
FROM ({STAYS_SQL})
"""


def _discharges_sql() -> str:
    from caremart.functions import sql_text as S
    from caremart.sources.code_sets import DRG_WEIGHTS_SQL
    from caremart.sources.facilities import FACILITIES_SQL, STAYS_SQL
    return f"""
WITH s AS (SELECT * FROM ({STAYS_SQL}) WHERE data_year BETWEEN 2020 AND 2022),
w AS (SELECT drg_code, arg_max(weight, fiscal_year) AS weight FROM ({DRG_WEIGHTS_SQL}) GROUP BY drg_code),
f AS ({FACILITIES_SQL}),
a AS (SELECT s.ccn, s.data_year, CAST(sum(total_discharges) AS BIGINT) AS total_discharges,
             sum(total_discharges * coalesce(CAST(w.weight AS DECIMAL(18,8)), 1)) AS weighted,
             count(DISTINCT s.drg_code) AS drg_count,
             CAST(sum(total_covered_charges) AS DECIMAL(28,2)) AS total_covered_charges,
             CAST(sum(total_payments) AS DECIMAL(28,2)) AS total_payments,
             CAST(sum(total_medicare_payments) AS DECIMAL(28,2)) AS total_medicare_payments,
             max(facility_name) AS sn, max(provider_state) AS ss
      FROM s LEFT JOIN w USING (drg_code) GROUP BY s.ccn, s.data_year)
SELECT a.ccn, a.data_year, coalesce(f.facility_name, a.sn) AS facility_name, coalesce(f.state, a.ss) AS state,
       total_discharges, {S.round_div('weighted', 'total_discharges', 4, 'DECIMAL(10,4)')} AS case_mix_index,
       drg_count, total_covered_charges, total_payments, total_medicare_payments,
       {S.round_div('total_medicare_payments', 'total_discharges', 2, 'DECIMAL(18,2)')} AS medicare_payment_per_discharge
FROM a LEFT JOIN f USING (ccn)
"""


def _performance_sql() -> str:
    from caremart.sources.facilities import FACILITIES_SQL
    return f"""
SELECT d.ccn, d.data_year, d.facility_name, d.state, f.facility_type, f.ownership_type, f.is_active,
       d.total_discharges, d.case_mix_index, d.drg_count, d.total_medicare_payments, d.medicare_payment_per_discharge
FROM ({DISCHARGES_SQL}) d LEFT JOIN ({FACILITIES_SQL}) f USING (ccn)
"""


def _staffing_quarterly_sql() -> str:
    from caremart.sources.facilities import STAFFING_SQL

    def mean(c):
        return f"CAST(round(CAST(sum({c}) AS DOUBLE) / count({c}), 2) AS DECIMAL(10,2))"
    return f"""
WITH d AS (SELECT *, CAST(year(work_date) AS INTEGER) AS year, CAST(quarter(work_date) AS INTEGER) AS quarter
           FROM ({STAFFING_SQL}))
SELECT ccn, year, quarter, count(*) AS days_reported, {mean('rn_hours')} AS avg_rn_hours,
       {mean('lpn_hours')} AS avg_lpn_hours, {mean('cna_hours')} AS avg_cna_hours,
       {mean('total_hours')} AS avg_total_hours, {mean('mds_census')} AS avg_census,
       CAST(sum(rn_hours) AS DECIMAL(18,2)) AS total_rn_hours, CAST(sum(total_hours) AS DECIMAL(18,2)) AS total_hours,
       CAST(CASE WHEN sum(total_hours) > 0 THEN round(CAST(sum(rn_hours) AS DOUBLE) / CAST(sum(total_hours) AS DOUBLE), 4) END
            AS DECIMAL(10,4)) AS rn_ratio
FROM d WHERE year BETWEEN 2020 AND 2022 GROUP BY ccn, year, quarter
"""


def _financials_sql() -> str:
    from caremart.sources.facilities import COST_REPORTS_SQL, FACILITIES_SQL
    return f"""
SELECT r.rpt_rec_num, r.ccn, r.report_kind, f.facility_name, f.state, r.data_year, r.is_last_report,
       r.total_operating_revenue, r.total_operating_expenses, r.net_income, r.total_discharges,
       CAST(CASE WHEN r.total_discharges > 0 THEN round(CAST(r.total_operating_revenue AS DECIMAL(30,8))
            / CAST(r.total_discharges AS DECIMAL(30,8)), 2) END AS DECIMAL(18,2)) AS revenue_per_discharge,
       CAST(CASE WHEN r.fiscal_year_begin IS NOT NULL AND r.fiscal_year_end IS NOT NULL
            THEN round(CAST(r.total_inpatient_days AS DECIMAL(30,8)) / 365, 1) END AS DECIMAL(12,1)) AS avg_daily_census,
       r.occupancy_rate, r.operating_margin, r.cost_to_charge_ratio
FROM ({COST_REPORTS_SQL}) r LEFT JOIN ({FACILITIES_SQL}) f USING (ccn)
WHERE r.report_kind IN ('SNF', 'HHA', 'HOSPICE')
"""


# Reference SQL (DuckDB, over the raw tables) of the hospital and facility marts.
CHARGE_VARIATION_SQL = _charge_variation_sql()
DISCHARGES_SQL = _discharges_sql()
PERFORMANCE_SQL = _performance_sql()
STAFFING_QUARTERLY_SQL = _staffing_quarterly_sql()
FINANCIALS_SQL = _financials_sql()


def _rankings_sql() -> str:
    return f"""
WITH p AS (SELECT 'performance' AS kind,
                  CAST(row_number() OVER (ORDER BY total_discharges DESC NULLS LAST, ccn) AS INTEGER) AS position,
                  ccn, CAST(NULL AS VARCHAR) AS drg_code, state, total_discharges, case_mix_index,
                  CAST(NULL AS DECIMAL(12,2)) AS charge_to_payment_ratio
           FROM ({PERFORMANCE_SQL}) WHERE data_year = 2022),
c AS (SELECT 'charges' AS kind,
             CAST(row_number() OVER (ORDER BY charge_to_payment_ratio DESC NULLS LAST, ccn, drg_code) AS INTEGER) AS position,
             ccn, drg_code, provider_state AS state, total_discharges, CAST(NULL AS DECIMAL(10,4)) AS case_mix_index,
             charge_to_payment_ratio
      FROM ({CHARGE_VARIATION_SQL}) WHERE data_year = 2022)
SELECT * FROM p WHERE position <= 100 UNION ALL SELECT * FROM c WHERE position <= 100
"""


def _dashboard_sql() -> str:
    from caremart.plans.geography import VARIATION_SQL
    from caremart.plans.opioids import OPIOID_BY_STATE_SQL
    return f"""
WITH v AS (SELECT * FROM ({VARIATION_SQL}) WHERE data_year = 2022),
o AS (SELECT * FROM ({OPIOID_BY_STATE_SQL}) WHERE data_year = 2022),
h AS (SELECT * FROM ({PERFORMANCE_SQL}) WHERE data_year = 2022)
SELECT 2022 AS data_year,
       (SELECT count(*) FROM v) AS state_count,
       (SELECT CAST(round(avg(coalesce(spending_index, 0)), 4) AS DECIMAL(10,4)) FROM v) AS avg_spending_index,
       (SELECT count(*) FILTER (WHERE spending_index > 1.1) FROM v) AS high_spending_states,
       (SELECT count(*) FILTER (WHERE spending_index < 0.9) FROM v) AS low_spending_states,
       (SELECT CAST(coalesce(sum(opioid_prescribers), 0) AS BIGINT) FROM o) AS total_opioid_prescribers,
       (SELECT CAST(round(avg(coalesce(opioid_claim_pct, 0)), 2) AS DECIMAL(6,2)) FROM o) AS avg_opioid_claim_pct,
       (SELECT count(*) FROM h) AS hospital_count,
       (SELECT CAST(coalesce(sum(total_discharges), 0) AS BIGINT) FROM h) AS total_discharges,
       (SELECT CAST(round(avg(coalesce(case_mix_index, 0)), 4) AS DECIMAL(10,4)) FROM h) AS avg_case_mix_index
"""


# Reference SQL (DuckDB, over the raw tables) of 2022's hospital rankings (top 100 of
# each kind) and 2022's dashboard roll-ups.
RANKINGS_SQL = _rankings_sql()
DASHBOARD_SQL = _dashboard_sql()


def _financial_ranking_sql() -> str:
    from caremart.sources.facilities import FACILITIES_SQL
    return f"""
WITH r AS (SELECT f.*, fac.facility_type, fac.ownership_type
           FROM ({FINANCIALS_SQL}) f LEFT JOIN ({FACILITIES_SQL}) fac USING (ccn) WHERE f.data_year = 2022)
SELECT CAST(row_number() OVER (ORDER BY total_operating_revenue DESC NULLS LAST, rpt_rec_num) AS INTEGER) AS position,
       rpt_rec_num, ccn, facility_name, state, facility_type, ownership_type, data_year, total_operating_revenue,
       operating_margin
FROM r ORDER BY position LIMIT 100
"""


def _facility_lookup_sql() -> str:
    from caremart.sources.facilities import COST_REPORTS_SQL, FACILITIES_SQL
    return f"""
WITH f AS (SELECT * FROM ({FACILITIES_SQL}) WHERE ccn = (SELECT min(ccn) FROM ({FACILITIES_SQL}))),
r AS (SELECT ccn, data_year, operating_margin,
             row_number() OVER (PARTITION BY ccn ORDER BY data_year DESC, coalesce(is_last_report, false) DESC,
                                rpt_rec_num DESC) AS rn
      FROM ({COST_REPORTS_SQL}))
SELECT f.ccn, f.facility_name, f.facility_type, f.state, f.is_active, f.bed_count,
       r.data_year AS latest_report_year, r.operating_margin AS latest_operating_margin
FROM f LEFT JOIN r ON r.ccn = f.ccn AND r.rn = 1
"""


# Reference SQL (DuckDB, over the raw tables): 2022's post-acute reports by revenue
# (top 100) and the lookup of the facility with the smallest CCN.
FINANCIAL_RANKING_SQL = _financial_ranking_sql()
FACILITY_LOOKUP_SQL = _facility_lookup_sql()


def financial_profile(reports: DataFrame, hospital_info: DataFrame) -> DataFrame:
    """One row per facility: its latest cost report, how its finances moved since the one before, and its rating.

    ``reports`` are rows of :func:`financials`; the latest is the one of the last year, ties to the
    largest report number. ``years_in_loss`` counts the years whose latest report shows a loss.
    """
    figures = ("total_operating_revenue", "net_income", "operating_margin", "occupancy_rate", "facility_name", "state")
    yearly = reports.groupBy("ccn", "data_year").agg(F.max_by(F.struct(*figures), "rpt_rec_num").alias("r"))
    # A facility has a handful of years.
    history = yearly.groupBy("ccn").agg(F.sort_array(F.collect_list(F.struct("data_year", "r")), asc=False).alias("years"))
    last, before = F.col("years")[0], F.get("years", F.lit(1))
    growth = last["r"]["total_operating_revenue"] / before["r"]["total_operating_revenue"] - 1
    info = hospital_info.select("ccn", F.col("overall_rating").alias("stars"), F.col("emergency_services").alias("has_emergency_room"))
    return history.join(info, "ccn", "left").select(
        "ccn", last["r"]["facility_name"].alias("facility_name"), last["r"]["state"].alias("state"),
        last["data_year"].alias("latest_year"), F.size("years").alias("years_reported"),
        last["r"]["total_operating_revenue"].alias("operating_revenue"), last["r"]["operating_margin"].alias("operating_margin"),
        last["r"]["occupancy_rate"].alias("occupancy_rate"),
        F.when(before["r"]["total_operating_revenue"] > 0, F.round(growth, 4)).alias("revenue_growth"),
        (last["r"]["operating_margin"] - before["r"]["operating_margin"]).alias("margin_change"),
        F.size(F.filter("years", lambda y: y["r"]["net_income"] < 0)).alias("years_in_loss"), "stars", "has_emergency_room")
