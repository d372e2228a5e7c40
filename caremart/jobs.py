"""Named jobs: each takes ``(spark, data_dir)`` and returns the job's result DataFrame.

``data_dir`` is a folder holding the raw landing tables (one Parquet dataset per source).
The returned frames are lazy; call an action or a writer from ``caremart.sources.sinks``
to run them. Parameters of the serving queries take their documented defaults here; call
the functions in ``caremart.plans`` directly for other values.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from caremart.models import Models, served_marts
from caremart.plans import serving
from caremart.session import shared_folder

# Default clock of the history profile: open periods run to this date.
DEFAULT_AS_OF = dt.date(2025, 1, 6)


# ----------------------------------------------------------------- Part B loads
def load_partb_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, validated service lines with totals rebuilt from per-service averages."""
    return Models(spark, data_dir).partb_lines


def validate_partb_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The service-line rule suite: one result row per rule."""
    from caremart.sources import partb
    return partb.validate(Models(spark, data_dir).raw.partb_services)


def quarantine_partb_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw service lines failing a row rule, once each, as JSON under the first failed rule."""
    from caremart.sources import partb
    return partb.quarantine_rows(Models(spark, data_dir).raw.partb_services, run_id=-1)


# ------------------------------------------------------------------ procedures
def procedure_price_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of provider payment per service for each procedure, state and year."""
    return Models(spark, data_dir).procedure_price_variation


def procedure_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per procedure and year: modal description, volumes, distinct providers, unit payments, office/facility mix."""
    return Models(spark, data_dir).procedure_utilization


def procedure_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per procedure, specialty of active providers and year: providers, services, payments, payment per service."""
    return Models(spark, data_dir).procedure_by_specialty


def procedure_specialty_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each specialty's share of a procedure's services and payments per year, ranked by services."""
    return Models(spark, data_dir).procedure_specialty_mix


def procedure_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Procedure volumes with relative-value volume and change against exactly the prior year."""
    return Models(spark, data_dir).procedure_trends


def top_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """First page (25 rows) of 2022's procedures by services."""
    return serving.top_procedures(served_marts(spark, data_dir, "procedure_trends").procedure_trends)


def procedure_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price spread and trend of the procedure billed on the most lines."""
    m = served_marts(spark, data_dir, "procedure_price_variation", "procedure_trends")
    return serving.procedure_detail(m.procedure_price_variation, m.procedure_trends, "99232")


def procedure_price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of provider unit prices per procedure and year (states pooled)."""
    from caremart.plans import procedures
    m = Models(spark, data_dir)
    return procedures.price_quantiles_approx(m.partb_lines, m.year_min, m.year_max)


# ------------------------------------------------------------------- providers
def load_provider_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed provider rows per NPI and registry snapshot (NULL and ambiguous NPIs set aside)."""
    return Models(spark, data_dir).providers


def load_provider_taxonomies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per active provider, snapshot and non-empty taxonomy slot."""
    return Models(spark, data_dir).provider_taxonomies


def load_taxonomy_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxonomy list with display name and individual-versus-organization flag."""
    return Models(spark, data_dir).taxonomy


def active_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active providers of the latest snapshot with specialty, state name and Census region."""
    return Models(spark, data_dir).active_providers


def provider_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity periods per provider from all registry snapshots (slowly changing history)."""
    return Models(spark, data_dir).provider_history


def provider_history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered history periods with previous values, change flags and days in each period."""
    from caremart.plans import providers
    m = Models(spark, data_dir)
    return providers.history_profile(m.provider_history, m.taxonomy, DEFAULT_AS_OF)


def provider_services_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider and year: modal type and state, distinct codes, totals, category volumes."""
    return Models(spark, data_dir).services_by_year


def provider_prescriptions_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per prescriber and year: totals, unit costs, brand/generic split, opioid volume and flag."""
    return Models(spark, data_dir).prescriptions_by_year


def provider_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per active provider: identity, latest-year services and prescribing, history counts."""
    return Models(spark, data_dir).provider_profile


def provider_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the provider with the smallest NPI of the latest registry snapshot."""
    from pyspark.sql import functions as F
    m = served_marts(spark, data_dir, "provider_profile")
    first = m.provider_profile.agg(F.min("npi")).first()[0] or "0000000000"
    return serving.provider_lookup(m.provider_profile, first)


def provider_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of three registry NPIs and one unknown NPI."""
    from pyspark.sql import functions as F
    m = served_marts(spark, data_dir, "provider_profile")
    some = [r.npi for r in m.provider_profile.select("npi").orderBy("npi").limit(3).collect()]
    return serving.provider_compare(m.provider_profile, some + ["0000000000"])


def provider_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """First page (25) of profiles whose name contains "a", ordered by name, with total and has_next."""
    return serving.provider_search(served_marts(spark, data_dir, "provider_profile").provider_profile, name="a")


def providers_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 50 providers of specialties containing "medicine", by Medicare payments."""
    return serving.providers_by_specialty(served_marts(spark, data_dir, "provider_profile").provider_profile, "medicine")


def specialty_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per specialty with at least ten providers: providers, services, payments and means."""
    return serving.specialty_summary(served_marts(spark, data_dir, "provider_profile").provider_profile)


# ------------------------------------------------------------- prescriptions
def load_partd_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed prescription lines with brand, generic, opioid and unit-cost fields."""
    return Models(spark, data_dir).partd_lines


# ------------------------------------------------------------- code tables
def load_procedure_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fee schedule with total facility and non-facility relative values and payments."""
    return Models(spark, data_dir).fees


def load_drg_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis-group weights with padded code and surgical/medical type."""
    return Models(spark, data_dir).drg_weights


def distinct_prescribers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct prescribers per drug and year, with exact state counts and claims."""
    from caremart.plans import opioids
    return opioids.distinct_prescribers_approx(Models(spark, data_dir).partd_lines)


# ------------------------------------------------------------------ geography
def load_geo_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed geographic spending rows (levels, FIPS codes, rates, per-capita costs)."""
    return Models(spark, data_dir).geo


def state_spending_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's per-capita spending and managed-care share against the nation, per year."""
    return Models(spark, data_dir).state_spending_benchmarks


def state_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """State benchmarks plus service and prescription totals of providers in that state."""
    return Models(spark, data_dir).state_health_summary


def state_spending_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """State indices, per-capita category costs, national values and physicians per 1,000."""
    return Models(spark, data_dir).state_spending_variation


def state_spending_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """2022's states ranked by spending index, all regions."""
    from caremart.plans import geography
    return geography.spending_ranking(
        served_marts(spark, data_dir, "state_spending_variation").state_spending_variation, 2022)


def national_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """National yearly indicators with change in payments and drug cost from the previous row."""
    return Models(spark, data_dir).national_kpis


# -------------------------------------------------------------------- opioids
def opioid_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opioid prescribing by state and year: prescribers and shares of prescribers, claims and cost."""
    return Models(spark, data_dir).opioid_by_state


def opioid_prescriber_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every opioid prescriber per year with identity and gapped rank within state."""
    return Models(spark, data_dir).opioid_prescriber_ranks


def opioid_top_prescribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """2022's top 100 opioid prescribers, all states."""
    from caremart.plans import opioids
    return opioids.top_prescribers(
        served_marts(spark, data_dir, "opioid_prescriber_ranks").opioid_prescriber_ranks, 2022)


# ------------------------------------------------------------------ integrity
def check_npi_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of service and prescription rows whose NPI is in the registry; orphan NPIs."""
    from caremart.operators import integrity
    raw = Models(spark, data_dir).raw
    return integrity.npi_references(
        {"partb_services": (raw.partb_services, "rendering_npi"),
         "partd_prescriptions": (raw.partd_prescriptions, "prescriber_npi")},
        raw.provider_registry)


def row_count_delta_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per service and prescription year against the nearest earlier year, with a 50% change flag."""
    from caremart.operators import integrity
    raw = Models(spark, data_dir).raw
    return integrity.row_count_delta({"partb_services": raw.partb_services,
                                      "partd_prescriptions": raw.partd_prescriptions})


# ---------------------------------------------------------------- facilities
def load_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed facility registry: padded CCN, location codes, beds, dates, participation flags."""
    return Models(spark, data_dir).facilities


def load_inpatient_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed discharge lines with DRG codes and totals rebuilt from dollar averages."""
    return Models(spark, data_dir).stays


def load_cost_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost report headers with ten pivoted worksheet metrics and three ratios."""
    return Models(spark, data_dir).cost_reports


def load_staffing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed daily nursing-home staffing rows (repeats once, bad dates set aside)."""
    return Models(spark, data_dir).staffing_days


def hospital_discharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hospital and year: discharges, case-mix index, distinct groups and payments."""
    return Models(spark, data_dir).hospital_discharges


def hospital_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital case mix and payments per year with facility type, ownership and status."""
    return Models(spark, data_dir).hospital_performance


def hospital_charge_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stay line: charge-to-payment ratio and Medicare share of payments."""
    return Models(spark, data_dir).hospital_charge_variation


def hospital_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """2022's top 100 hospitals by discharges and stay lines by charge ratio."""
    from caremart.plans import hospitals
    m = served_marts(spark, data_dir, "hospital_performance", "hospital_charge_variation")
    return hospitals.rankings(m.hospital_performance, m.hospital_charge_variation)


def facility_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post-acute cost reports with revenue per discharge, daily census, occupancy and margins."""
    return Models(spark, data_dir).facility_financials


def facility_financial_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """2022's post-acute cost reports by operating revenue."""
    from caremart.plans import hospitals
    m = served_marts(spark, data_dir, "facility_financials", "facilities")
    return hospitals.financial_ranking(m.facility_financials, m.facilities, year=2022)


def facility_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry record and latest cost report of the facility with the smallest CCN."""
    from pyspark.sql import functions as F
    from caremart.plans import hospitals
    m = served_marts(spark, data_dir, "facilities", "facility_financials_all")
    first = m.facilities.agg(F.min("ccn")).first()[0] or "000000"
    return hospitals.facility_lookup(m.facilities, m.facility_financials_all, first)


def nursing_home_staffing_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per nursing home and quarter: days reported, mean hours by role, RN share."""
    return Models(spark, data_dir).nursing_home_staffing_quarterly


def dashboard_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of 2022's dashboards: spending outliers, opioid totals, hospital totals."""
    from caremart.plans import hospitals
    m = served_marts(spark, data_dir, "state_spending_variation", "opioid_by_state", "hospital_performance")
    return hospitals.dashboard_rollups(m.state_spending_variation, m.opioid_by_state, m.hospital_performance)


# -------------------------------------------------------------- publishing
def export_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six served marts under the session's shared checkpoint folder."""
    from caremart.plans.export import export_marts as publish
    from caremart.session import checkpoint_dir
    base = checkpoint_dir(spark)
    if not base:
        raise ValueError("spark.checkpoint.dir is not set; it names the shared output folder")
    return publish(Models(spark, data_dir), f"{base.rstrip('/')}/exports/{uuid.uuid4().hex[:12]}")


def model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-null, unique and accepted-value tests of every built model and mart."""
    from caremart.operators.model_tests import run_model_tests
    return run_model_tests(Models(spark, data_dir))


def build_warehouse(spark: SparkSession, data_dir: str, warehouse: str) -> DataFrame:
    """Load every source of ``data_dir`` into ``warehouse`` and build every mart from the loads.

    ``Models(spark, data_dir, warehouse=warehouse)`` then reads the loaded tables. The provider
    registry is also published under ``registry``: all rows, active providers and a dated archive.
    """
    from caremart.plans.warehouse import refresh
    from caremart.sources.sinks import archive_snapshot
    report = refresh(spark, data_dir, warehouse, DEFAULT_AS_OF)
    if report.where("table_name = 'load_provider_registry' and status = 'ok'").count():
        archive_snapshot(spark.read.parquet(f"{warehouse}/nppes"), f"{warehouse}/registry")
    return report


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the warehouse of ``data_dir`` in the shared folder; one row per load and mart with its rows."""
    from caremart.plans.warehouse import refresh, shared_warehouse
    return refresh(spark, data_dir, shared_warehouse(spark, data_dir), DEFAULT_AS_OF)


def load_cost_reports_postacute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost reports of nursing homes, home-health agencies and hospices, each kind loaded into its own table."""
    from caremart.plans.warehouse import shared_warehouse
    from caremart.sources import ingest
    raw = Models(spark, data_dir).raw
    loads = {kind: (ingest.postacute_reports_spec(kind, raw.cost_report_cells), raw.cost_reports) for kind in ingest.POSTACUTE_KINDS}
    return ingest.load_tables(spark, loads, shared_warehouse(spark, data_dir), int(time.time() * 1000), "report_kind")


def load_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows failing each check of the main loads, and rows that each check sets aside."""
    from caremart.sources.load_checks import load_audit
    raw = Models(spark, data_dir).raw
    return load_audit(raw.partb_services, raw.partd_prescriptions, raw.provider_registry, raw.staffing_days)


# ------------------------------------------------------- spending and supply
def spending_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini coefficient and shares of the highest paid of each year's payments to individual providers."""
    from caremart.plans import spending
    return spending.concentration(Models(spark, data_dir).partb_lines)


def state_spending_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's payment per beneficiary against the nation's: price, utilization and service mix."""
    from caremart.plans import spending
    m = Models(spark, data_dir)
    return spending.state_decomposition(m.partb_lines, m.geo)


def county_spending_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every county's spending per beneficiary against its state and the nation."""
    from caremart.plans import spending
    return spending.county_variation(Models(spark, data_dir).geo)


def workforce_dynamics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Individual providers entering, leaving and active per state, specialty grouping and year."""
    from caremart.plans import workforce
    m = Models(spark, data_dir)
    return workforce.dynamics(m.providers, m.taxonomy)


def county_provider_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Individual providers per county and per thousand beneficiaries."""
    from caremart.plans import workforce
    m = Models(spark, data_dir)
    return workforce.county_supply(m.active_providers, m.raw.zip_counties, m.geo)


def drug_spending_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly spending, prescribers and unit costs per drug, with the change from the year before."""
    from caremart.plans import drugs
    return drugs.spending_trends(Models(spark, data_dir).partd_lines)


def generic_drug_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generic share of claims and cost for the nation, specialties and states per year."""
    from caremart.plans import drugs
    return drugs.generic_use(Models(spark, data_dir).partd_lines)


def hospital_market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How concentrated each state's inpatient market is per diagnosis group and year, and who leads it."""
    from caremart.plans import markets
    return markets.concentration(Models(spark, data_dir).stays)


def hospital_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each hospital's readmission measures compare with the nation, per year."""
    return Models(spark, data_dir).hospital_readmissions


def hospital_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospitals by adjusted cost per case, readmissions against the nation and operating margin."""
    from caremart.plans import markets
    m = Models(spark, data_dir)
    return markets.value(m.stays, m.drg_weights, m.raw.readmission_results, m.cost_reports)


# ------------------------------------------------------------------- oversight
def deactivated_provider_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Services and prescriptions of years in which the provider's registry number was inactive."""
    from caremart.plans import oversight
    m = Models(spark, data_dir)
    return oversight.activity_while_deactivated(m.providers, m.partb_lines, m.partd_lines)


def provider_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every provider's unit costs against its specialty peers, with those far above flagged."""
    from caremart.plans import oversight
    m = Models(spark, data_dir)
    return oversight.outliers(m.services_by_year, m.prescriptions_by_year)


# ------------------------------------------------------------- practice styles
def _styled_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers of the latest year with their practice style, from a stored table of their features."""
    from caremart.plans import practice_styles as P
    m = Models(spark, data_dir)
    folder = f"{shared_folder(spark)}/styles-{uuid.uuid4().hex}"
    P.features(m.active_providers, m.services_by_year, m.prescriptions_by_year, m.year_max).write.parquet(folder)
    return P.styles(P.scaled(spark.read.parquet(folder)))


def practice_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The practice style of every individual provider who bills and prescribes."""
    return _styled_providers(spark, data_dir).select(
        "npi", "style", "total_medicare_payments", "total_drug_cost")


def practice_style_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean features of each practice style."""
    from caremart.plans import practice_styles as P
    return P.report(_styled_providers(spark, data_dir))


def equipment_referral_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equipment suppliers and referring providers that depend on each other."""
    from caremart.plans import oversight
    return oversight.referral_networks(Models(spark, data_dir).raw.equipment_lines)


# ------------------------------------------------------------------ monitoring
def telehealth_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telehealth's share of physician services per year, specialty and state."""
    from caremart.plans import monitoring
    m = Models(spark, data_dir)
    return monitoring.telehealth_adoption(m.partb_lines, m.raw.telehealth_codes)


def yearly_trend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """States and years in which spending or opioid prescribing passed its monitoring threshold."""
    from caremart.plans import monitoring
    m = Models(spark, data_dir)
    return monitoring.trend_alerts(m.geo, m.partd_lines)
