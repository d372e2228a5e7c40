"""The 48 source definitions: short name, title, tier, landing format, cadence, lag.

``source_key`` is the identifier loads write into the run log ("src_" + position in this
list), so the catalog joins to run history without a lookup table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# (short_name, name, tier, format, update_frequency, lag_months) of every source.
SOURCES = [
    ("nppes", "National Plan & Provider Enumeration System", 1, "csv_zip", "monthly", 0),
    ("pos", "Provider of Services - Current Files", 1, "csv", "quarterly", 3),
    ("pecos", "Provider Enrollment, Chain, and Ownership System", 2, "csv", "monthly", 1),
    ("ordering_referring", "Ordering and Referring Physicians", 2, "csv", "quarterly", 3),
    ("icd10cm", "ICD-10-CM Diagnosis Codes", 1, "zip_txt", "annual", 0),
    ("icd10pcs", "ICD-10-PCS Procedure Codes", 1, "zip_txt", "annual", 0),
    ("hcpcs", "HCPCS Level II Codes", 1, "zip_txt", "quarterly", 0),
    ("msdrg", "MS-DRG Grouper", 1, "zip_xlsx", "annual", 0),
    ("ndc", "National Drug Code Directory", 1, "zip_txt", "weekly", 0),
    ("taxonomy", "NUCC Health Care Provider Taxonomy", 1, "csv", "biannual", 0),
    ("pos_codes", "Place of Service Codes", 1, "csv", "annual", 0),
    ("apc", "Ambulatory Payment Classification", 2, "xlsx", "annual", 0),
    ("fips", "FIPS State and County Codes", 1, "csv", "decennial", 0),
    ("zip_county", "ZIP-County Crosswalk", 1, "xlsx", "quarterly", 1),
    ("cbsa", "Core-Based Statistical Areas", 1, "xlsx", "annual", 0),
    ("ruca", "Rural-Urban Commuting Area Codes", 1, "xlsx", "decennial", 0),
    ("hrr_hsa", "Hospital Referral Regions and Health Service Areas", 2, "csv", "static", 0),
    ("census", "Census Population Estimates", 2, "csv", "annual", 6),
    ("geovar", "Medicare Geographic Variation", 1, "csv", "annual", 24),
    ("partb", "Medicare Part B Physician/Supplier Utilization", 1, "csv", "annual", 24),
    ("partd", "Medicare Part D Prescribers", 1, "csv", "annual", 24),
    ("inpatient", "Medicare Inpatient Hospitals - by Provider and Service", 2, "csv", "annual", 24),
    ("snf", "Skilled Nursing Facility Utilization", 2, "csv", "annual", 24),
    ("hha", "Home Health Agency Utilization", 2, "csv", "annual", 24),
    ("hospice", "Hospice Utilization", 2, "csv", "annual", 24),
    ("rvu", "Physician Fee Schedule - Relative Value Units", 1, "zip_csv", "annual", 0),
    ("wage_index", "Hospital Wage Index", 1, "xlsx", "annual", 0),
    ("ipps", "Inpatient Prospective Payment System Rates", 1, "xlsx", "annual", 0),
    ("clfs", "Clinical Laboratory Fee Schedule", 2, "zip_csv", "annual", 0),
    ("dmepos_fees", "DMEPOS Fee Schedule", 2, "zip_csv", "quarterly", 0),
    ("snf_pps", "SNF Prospective Payment System", 2, "xlsx", "annual", 0),
    ("sdud", "State Drug Utilization Data (Medicaid)", 2, "csv", "quarterly", 6),
    ("rxnorm", "RxNorm Drug Names and Codes", 2, "zip_rrf", "monthly", 0),
    ("asp", "Average Sales Price Drug Pricing", 2, "xlsx", "quarterly", 2),
    ("five_star", "Nursing Home Five-Star Quality Rating", 2, "csv", "monthly", 3),
    ("pbj", "Payroll-Based Journal Staffing Data", 2, "csv", "quarterly", 6),
    ("cahps", "CAHPS Hospital Patient Experience", 2, "csv", "annual", 12),
    ("dialysis", "Dialysis Facility Quality", 2, "csv", "annual", 12),
    ("readmissions", "Hospital Readmissions Reduction Program", 2, "csv", "annual", 12),
    ("cost_reports", "Hospital Cost Reports (HCRIS)", 1, "csv_zip", "quarterly", 6),
    ("cost_reports_snf", "SNF Cost Reports", 2, "csv_zip", "quarterly", 6),
    ("cost_reports_hha", "HHA Cost Reports", 2, "csv_zip", "quarterly", 6),
    ("cost_reports_hospice", "Hospice Cost Reports", 2, "csv_zip", "quarterly", 6),
    ("hospital_general", "Hospital General Information", 2, "csv", "quarterly", 3),
    ("charges", "Inpatient Hospital Charge Data", 2, "csv", "annual", 24),
    ("dme", "DME Supplier Utilization", 2, "csv", "annual", 24),
    ("ma_enrollment", "Medicare Advantage Enrollment by County", 2, "csv", "monthly", 2),
    ("ma_benchmarks", "MA County Rate Books / Benchmarks", 2, "xlsx", "annual", 0),
]

SCHEMA = ("source_key string, short_name string, name string, tier int, format string, "
          "update_frequency string, lag_months int")


def definitions(spark: SparkSession) -> DataFrame:
    """The source definitions as a DataFrame (48 rows)."""
    rows = [(f"src_{i}", *s) for i, s in enumerate(SOURCES)]
    return spark.createDataFrame(rows, SCHEMA)


def lagged_year(run_date, lag_months: int) -> int:
    """Data year a load at ``run_date`` covers: year of run_date minus 30 x lag_months days."""
    import datetime as dt
    return (run_date - dt.timedelta(days=30 * lag_months)).year
