"""Facility registry, hospital discharges, cost reports and daily nursing-home staffing.

All four are keyed by the six-character certification number (CCN), which some files
publish without its leading zero; it is padded only when shorter, never truncated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.functions.dates import parse_date, parse_date_any
from caremart.functions.frames import distinct_rows
from caremart.functions.geo_codes import state_fips
from caremart.functions.numbers import MONEY, parse_count, parse_money_text, parse_number, round_even
from caremart.functions.text import NA_TOKENS, clean, pad_left, zip5
from caremart.operators import quality as Q

# Participation codes that mean "participates" in Medicare and in Medicaid.
MEDICARE_CODES = ("1", "Y", "M")
MEDICAID_CODES = ("1", "Y", "D")


def ccn(c: str = "ccn"):
    return pad_left(clean(c), 6)


# --------------------------------------------------------------------- registry
FACILITY_COLUMNS = [
    "ccn", "facility_name", "facility_type_code", "facility_type", "ownership_type", "state",
    "state_fips", "city", "zip5", "bed_count", "certification_date", "termination_date",
    "is_active", "medicare_participant", "medicaid_participant",
]


def conform_facilities(raw: DataFrame) -> DataFrame:
    """Padded CCN, location codes, bed count, dates, active and participation flags."""
    state = F.upper(clean("state"))
    term = parse_date_any("termination_date")
    cols = {
        "ccn": ccn(),
        "facility_name": F.upper(clean("facility_name")),
        "facility_type_code": clean("facility_type_code"),
        "facility_type": clean("facility_type"),
        "ownership_type": clean("ownership_type"),
        "state": state,
        "state_fips": state_fips(state),
        "city": F.upper(clean("city")),
        "zip5": zip5("zip_full"),
        "bed_count": parse_count("bed_count"),
        "certification_date": parse_date_any("certification_date"),
        "termination_date": term,
        "is_active": term.isNull(),
        "medicare_participant": F.coalesce(clean("medicare_participation_code").isin(list(MEDICARE_CODES)),
                                           F.lit(False)),
        "medicaid_participant": F.coalesce(clean("medicaid_participation_code").isin(list(MEDICAID_CODES)),
                                           F.lit(False)),
    }
    return raw.select(*[cols[c].alias(c) for c in FACILITY_COLUMNS])


def facility_rules() -> Q.Suite:
    return Q.Suite("pos", (
        Q.RequiredColumns(expected=("ccn",)),
        Q.NotNull(column="ccn"),
        Q.Unique(columns=("ccn",)),
    ))


# ------------------------------------------------------------------- inpatient
STAY_COLUMNS = [
    "ccn", "facility_name", "provider_state", "state_fips", "drg_code", "drg_description",
    "total_discharges", "avg_covered_charges", "avg_total_payments", "avg_medicare_payments",
    "total_covered_charges", "total_payments", "total_medicare_payments", "data_year",
]
STAY_AVERAGES = {"avg_covered_charges": "total_covered_charges", "avg_total_payments": "total_payments",
                 "avg_medicare_payments": "total_medicare_payments"}


@dataclass
class StaysLoad:
    stays: DataFrame
    quarantined: DataFrame


def _drg_code():
    given = clean("drg_code", NA_TOKENS)
    derived = F.regexp_extract(clean("drg_description"), r"^([0-9]+)", 1)
    code = F.coalesce(given, F.when(derived != "", derived))
    return pad_left(code, 3)


def load_stays(raw: DataFrame, run_id: int = -1, source: str = "inpatient", round_totals: bool = True) -> StaysLoad:
    """Hospital discharge lines: DRG code from the code or the description, totals from averages."""
    masks = [("drg_code_not_null", _drg_code().isNull())]
    kept, bad = Q.quarantine(raw, masks, run_id, source, raw_columns=raw.columns,
                             reasons={"drg_code_not_null": "drg_code failed drg_code_not_null"})
    discharges = parse_count("total_discharges")
    state = F.upper(clean("provider_state"))
    cols = {
        "ccn": ccn(), "facility_name": clean("facility_name"), "provider_state": state,
        "state_fips": state_fips(state), "drg_code": _drg_code(),
        "drg_description": clean("drg_description"), "total_discharges": discharges,
        "data_year": F.col("data_year").cast("int"),
    }
    for avg, total in STAY_AVERAGES.items():
        v = parse_money_text(avg)
        cols[avg] = round_even(v, 2, MONEY)
        product = v.try_cast("decimal(24,12)") * discharges.cast("decimal(13,0)")
        cols[total] = round_even(product, 2, MONEY) if round_totals else product.cast(MONEY)
    return StaysLoad(kept.select(*[cols[c].alias(c) for c in STAY_COLUMNS]), bad)


# ---------------------------------------------------------------- cost reports
# Worksheet cell (worksheet, line, column) -> metric name.
COST_REPORT_CELLS = {
    ("S300001", "0010", "0010"): "total_patient_revenue",
    ("S300001", "0010", "0020"): "total_operating_revenue",
    ("S300001", "0020", "0010"): "total_operating_expenses",
    ("S300001", "0030", "0010"): "net_income",
    ("S300001", "0014", "0080"): "total_beds_available",
    ("S300001", "0014", "0150"): "total_discharges",
    ("S300001", "0014", "0060"): "total_inpatient_days",
    ("S300001", "0014", "0090"): "fte_employees",
    ("S100000", "0010", "0010"): "total_charges",
    ("S100000", "0010", "0030"): "total_costs",
}
METRICS = list(COST_REPORT_CELLS.values())

REPORT_COLUMNS = [
    "rpt_rec_num", "ccn", "report_kind", "report_status_code", "fiscal_year_begin", "fiscal_year_end",
    "is_last_report", "data_year", *METRICS, "operating_margin", "cost_to_charge_ratio", "occupancy_rate",
]


def _even_ratio(num, den):
    return F.when(den != 0, F.bround(num / den, 4)).cast("decimal(10,4)")


def conform_cost_reports(reports: DataFrame, cells: DataFrame) -> DataFrame:
    """One row per report with ten named worksheet metrics and three ratios.

    Cells are filtered to the ten wanted addresses before the pivot, so the shuffle moves
    at most ten values per report; a cell given twice keeps its largest value.
    """
    address = F.concat_ws("/", clean("wksht_cd"), pad_left(clean("line_num"), 4),
                          pad_left(clean("clmn_num"), 4))
    names = F.create_map(*[x for (w, line, col), name in COST_REPORT_CELLS.items()
                           for x in (F.lit(f"{w}/{line}/{col}"), F.lit(name))])
    wanted = (cells.select("rpt_rec_num", F.try_element_at(names, address).alias("metric"),
                           F.col("itm_val_num").cast("double").alias("value"))
                   .where(F.col("metric").isNotNull()))
    pivot = wanted.groupBy("rpt_rec_num").pivot("metric", METRICS).agg(F.max("value"))
    flag = clean("last_report")
    head = reports.select(
        F.col("rpt_rec_num").cast("bigint").alias("rpt_rec_num"), ccn().alias("ccn"),
        F.upper(clean("report_kind")).alias("report_kind"), clean("report_status_code").alias("report_status_code"),
        parse_date("fiscal_year_begin").alias("fiscal_year_begin"),
        parse_date("fiscal_year_end").alias("fiscal_year_end"),
        F.when(flag == "Y", True).when(flag == "N", False).alias("is_last_report"),
        F.col("data_year").cast("int").alias("data_year"))
    j = head.join(pivot, "rpt_rec_num", "left")
    c = F.col
    return j.select(
        *REPORT_COLUMNS[:8], *[c(m).cast("double").alias(m) for m in METRICS],
        _even_ratio(c("total_operating_revenue") - c("total_operating_expenses"),
                    c("total_operating_revenue")).alias("operating_margin"),
        _even_ratio(c("total_costs"), c("total_charges")).alias("cost_to_charge_ratio"),
        _even_ratio(c("total_inpatient_days"), c("total_beds_available") * 365).alias("occupancy_rate"))


def cost_report_rules() -> Q.Suite:
    return Q.Suite("cost_reports", (Q.NotNull(column="rpt_rec_num"), Q.Unique(columns=("rpt_rec_num",))))


# -------------------------------------------------------------------- staffing
STAFFING_COLUMNS = ["ccn", "state", "work_date", "mds_census", "rn_hours", "lpn_hours", "cna_hours",
                    "total_hours", "submitted_at", "data_year"]
HOURS = ["rn_hours", "lpn_hours", "cna_hours", "total_hours"]


@dataclass
class StaffingLoad:
    days: DataFrame
    quarantined: DataFrame


def conform_staffing(df: DataFrame, carry=()) -> DataFrame:
    work_date = parse_date("work_date", "yyyyMMdd")
    cols = {"ccn": ccn(), "state": F.upper(clean("state")), "work_date": work_date,
            "mds_census": parse_count("mds_census"), "submitted_at": F.col("submitted_at").cast("timestamp"),
            "data_year": F.year(work_date)}
    for h in HOURS:
        cols[h] = round_even(parse_number(h), 2, "decimal(10,2)")
    return df.select(*[cols[c].alias(c) for c in STAFFING_COLUMNS], *carry)


def load_staffing(raw: DataFrame, run_id: int = -1) -> StaffingLoad:
    """Daily staffing rows: exact repeats once; rows with an unparsable work date set aside."""
    masks = [("work_date_format", parse_date("work_date", "yyyyMMdd").isNull())]
    kept, bad = Q.quarantine(distinct_rows(raw), masks, run_id, "pbj", raw_columns=raw.columns,
                             reasons={"work_date_format": "work_date failed work_date_format"})
    return StaffingLoad(conform_staffing(kept), bad)


def _facilities_sql() -> str:
    from caremart.functions import sql_text as S
    state = f"upper({S.clean('state')})"
    term = S.date_any("termination_date")
    return f"""
SELECT {S.pad(S.clean('ccn'), 6)} AS ccn, upper({S.clean('facility_name')}) AS facility_name,
       {S.clean('facility_type_code')} AS facility_type_code, {S.clean('facility_type')} AS facility_type,
       {S.clean('ownership_type')} AS ownership_type, {state} AS state, {S.state_fips_case(state)} AS state_fips,
       upper({S.clean('city')}) AS city, substr({S.clean('zip_full')}, 1, 5) AS zip5,
       {S.count('bed_count')} AS bed_count, {S.date_any('certification_date')} AS certification_date,
       {term} AS termination_date, {term} IS NULL AS is_active,
       coalesce({S.clean('medicare_participation_code')} IN ('1', 'Y', 'M'), false) AS medicare_participant,
       coalesce({S.clean('medicaid_participation_code')} IN ('1', 'Y', 'D'), false) AS medicaid_participant
FROM facilities
"""


def _stays_sql() -> str:
    from caremart.functions import sql_text as S
    derived = f"regexp_extract({S.clean('drg_description')}, '^([0-9]+)', 1)"
    code = S.pad(f"coalesce({S.clean('drg_code', S.NA)}, CASE WHEN {derived} <> '' THEN {derived} END)", 3)
    disc = S.count("total_discharges")
    state = f"upper({S.clean('provider_state')})"
    avgs, totals = [], []
    for avg, total in STAY_AVERAGES.items():
        v = S.money(avg)
        avgs.append(f"CAST(round_even({v}, 2) AS DECIMAL(18,2)) AS {avg}")
        totals.append(f"CAST(round_even(TRY_CAST({v} AS DECIMAL(24,12)) * CAST({disc} AS DECIMAL(13,0)), 2) "
                      f"AS DECIMAL(18,2)) AS {total}")
    return f"""
SELECT {S.pad(S.clean('ccn'), 6)} AS ccn, {S.clean('facility_name')} AS facility_name, {state} AS provider_state,
       {S.state_fips_case(state)} AS state_fips, {code} AS drg_code, {S.clean('drg_description')} AS drg_description,
       {disc} AS total_discharges, {', '.join(avgs)}, {', '.join(totals)}, CAST(data_year AS INTEGER) AS data_year
FROM inpatient_stays WHERE {code} IS NOT NULL
"""


def _staffing_sql() -> str:
    from caremart.functions import sql_text as S
    wd = f"CAST(try_strptime({S.clean('work_date')}, '%Y%m%d') AS DATE)"
    hours = ", ".join(f"CAST(round_even({S.number(h)}, 2) AS DECIMAL(10,2)) AS {h}" for h in HOURS)
    return f"""
SELECT {S.pad(S.clean('ccn'), 6)} AS ccn, upper({S.clean('state')}) AS state, {wd} AS work_date,
       {S.count('mds_census')} AS mds_census, {hours}, submitted_at, CAST(year({wd}) AS INTEGER) AS data_year
FROM (SELECT DISTINCT * FROM staffing_days) raw WHERE {wd} IS NOT NULL
"""


def _cost_reports_sql() -> str:
    from caremart.functions import sql_text as S
    address = f"{S.clean('wksht_cd')} || '/' || {S.pad(S.clean('line_num'), 4)} || '/' || {S.pad(S.clean('clmn_num'), 4)}"
    cells = " ".join(f"WHEN '{w}/{line}/{col}' THEN '{name}'" for (w, line, col), name in COST_REPORT_CELLS.items())
    pivots = ", ".join(f"max(value) FILTER (WHERE metric = '{m}') AS {m}" for m in METRICS)
    flag = S.clean("last_report")

    def ratio(num, den):
        return f"CAST(CASE WHEN {den} <> 0 THEN round_even(({num}) / ({den}), 4) END AS DECIMAL(10,4))"
    return f"""
WITH cells AS (
  SELECT rpt_rec_num, CASE {address} {cells} END AS metric, CAST(itm_val_num AS DOUBLE) AS value
  FROM cost_report_cells),
wide AS (SELECT rpt_rec_num, {pivots} FROM cells WHERE metric IS NOT NULL GROUP BY rpt_rec_num),
head AS (
  SELECT CAST(rpt_rec_num AS BIGINT) AS rpt_rec_num, {S.pad(S.clean('ccn'), 6)} AS ccn,
         upper({S.clean('report_kind')}) AS report_kind, {S.clean('report_status_code')} AS report_status_code,
         {S.date_mdy('fiscal_year_begin')} AS fiscal_year_begin, {S.date_mdy('fiscal_year_end')} AS fiscal_year_end,
         CASE WHEN {flag} = 'Y' THEN true WHEN {flag} = 'N' THEN false END AS is_last_report,
         CAST(data_year AS INTEGER) AS data_year
  FROM cost_reports)
SELECT h.*, {', '.join('p.' + m for m in METRICS)},
       {ratio('p.total_operating_revenue - p.total_operating_expenses', 'p.total_operating_revenue')} AS operating_margin,
       {ratio('p.total_costs', 'p.total_charges')} AS cost_to_charge_ratio,
       {ratio('p.total_inpatient_days', 'p.total_beds_available * 365')} AS occupancy_rate
FROM head h LEFT JOIN wide p USING (rpt_rec_num)
"""


# Reference SQL (DuckDB, over the raw tables) of the facility, discharge, staffing and
# cost-report loads.
FACILITIES_SQL = _facilities_sql()
STAYS_SQL = _stays_sql()
STAFFING_SQL = _staffing_sql()
COST_REPORTS_SQL = _cost_reports_sql()


def load_charges(raw: DataFrame, run_id: int = -1) -> StaysLoad:
    """Inpatient charge lines: as the discharge load, but each total (unrounded average x
    discharges) is rounded only by its stored type rather than half-even beforehand."""
    return load_stays(raw, run_id, source="charges", round_totals=False)


def staffing_total_from_parts(df: DataFrame) -> DataFrame:
    """When a journal has no total-hours column, total = RN + LPN + CNA hours, NULL as 0."""
    if "total_hours" in df.columns:
        return df
    parts = [F.coalesce(clean(c).try_cast("decimal(10,2)"), F.lit(0)) for c in ("rn_hours", "lpn_hours", "cna_hours")]
    return df.withColumn("total_hours", (parts[0] + parts[1] + parts[2]).cast("string"))
