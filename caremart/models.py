"""The model graph: conformed sources, intermediate models and marts of one data folder.

``Models(spark, data_dir)`` exposes every table as a lazily built DataFrame. Nothing runs
until an action is called on a result, so a mart is one Catalyst plan from raw scans to
output, and scans read only the columns the mart needs. Each attribute is built once per
``Models`` instance, so a plan that uses a model twice shares one subtree (and Spark
reuses its shuffle).
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from caremart.plans.common import YEAR_MAX, YEAR_MIN
from caremart.session import shared_folder
from caremart.sources.sinks import folder_state
from caremart.sources.tables import RAW_TABLES, RawTables, table_path

# Models that are looked up by a key when they are served.
LOOKUP_KEYS = {"provider_profile": "npi", "procedure_price_variation": "hcpcs_code", "procedure_trends": "hcpcs_code",
               "facilities": "ccn", "facility_financials_all": "ccn"}

WRITES_AT_ONCE = 4


class Models:
    """Models of one raw data folder.

    With ``warehouse`` (a folder written by ``caremart.plans.warehouse``), the loaded
    tables are read from there instead of conforming the raw files again: marts then scan
    only the columns they use and prune ``data_year`` partitions. A table missing from the
    warehouse is an error.
    """

    def __init__(self, spark: SparkSession, data_dir: str, year_min: int = YEAR_MIN,
                 year_max: int = YEAR_MAX, run_id: int = -1, warehouse: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.raw = RawTables(spark, data_dir)
        self.year_min = year_min
        self.year_max = year_max
        self.run_id = run_id
        self.warehouse = warehouse

    def _loaded(self, name: str) -> DataFrame | None:
        return self.spark.read.parquet(f"{self.warehouse}/{name}") if self.warehouse else None

    # ----------------------------------------------------------------- sources
    @cached_property
    def partb_load(self):
        from caremart.sources import partb
        return partb.load(self.raw.partb_services, run_id=self.run_id)

    @cached_property
    def partb_lines(self) -> DataFrame:
        loaded = self._loaded("partb")
        return loaded if loaded is not None else self.partb_load.lines

    @cached_property
    def partd_load(self):
        from caremart.sources import partd
        return partd.load(self.raw.partd_prescriptions, run_id=self.run_id)

    @cached_property
    def partd_lines(self) -> DataFrame:
        loaded = self._loaded("partd")
        return loaded if loaded is not None else self.partd_load.lines

    @cached_property
    def registry_load(self):
        from caremart.sources import registry
        return registry.load(self.raw.provider_registry, run_id=self.run_id)

    @cached_property
    def providers(self) -> DataFrame:
        loaded = self._loaded("nppes")
        return loaded if loaded is not None else self.registry_load.providers

    @cached_property
    def provider_taxonomies(self) -> DataFrame:
        from caremart.sources import registry
        loaded = self._loaded("provider_taxonomies")
        return loaded if loaded is not None else registry.taxonomies(self.registry_load.rows)

    @cached_property
    def taxonomy(self) -> DataFrame:
        from caremart.sources import code_sets
        loaded = self._loaded("taxonomy")
        return loaded if loaded is not None else code_sets.taxonomy_codes(self.raw.taxonomy_codes)

    @cached_property
    def fees(self) -> DataFrame:
        from caremart.sources import code_sets
        loaded = self._loaded("rvu")
        return loaded if loaded is not None else code_sets.procedure_fees(self.raw.procedure_fees)

    @cached_property
    def drg_weights(self) -> DataFrame:
        from caremart.sources import code_sets
        loaded = self._loaded("msdrg")
        return loaded if loaded is not None else code_sets.drg_weights(self.raw.drg_weights)

    # --------------------------------------------------------------- providers
    @cached_property
    def active_providers(self) -> DataFrame:
        from caremart.plans import providers
        return providers.active_providers(self.providers, self.taxonomy)

    @cached_property
    def provider_history(self) -> DataFrame:
        from caremart.operators import history
        return history.build_history(self.providers)

    @cached_property
    def services_by_year(self) -> DataFrame:
        from caremart.plans import providers
        return providers.services_by_year(self.partb_lines, self.year_min, self.year_max)

    @cached_property
    def prescriptions_by_year(self) -> DataFrame:
        from caremart.plans import providers
        return providers.prescriptions_by_year(self.partd_lines, self.year_min, self.year_max)

    @cached_property
    def provider_profile(self) -> DataFrame:
        from caremart.plans import providers
        return providers.provider_profile(self.active_providers, self.services_by_year,
                                          self.prescriptions_by_year, self.provider_history,
                                          self.year_max)

    # -------------------------------------------------------------- procedures
    @cached_property
    def procedure_price_variation(self) -> DataFrame:
        from caremart.plans import procedures
        return procedures.price_variation(self.partb_lines, self.year_min, self.year_max)

    @cached_property
    def procedure_utilization(self) -> DataFrame:
        from caremart.plans import procedures
        return procedures.utilization(self.partb_lines, self.year_min, self.year_max)

    @cached_property
    def procedure_by_specialty(self) -> DataFrame:
        from caremart.plans import procedures
        return procedures.by_specialty(self.partb_lines, self.active_providers,
                                       self.year_min, self.year_max)

    @cached_property
    def procedure_specialty_mix(self) -> DataFrame:
        from caremart.plans import procedures
        return procedures.specialty_mix(self.procedure_by_specialty)

    @cached_property
    def procedure_trends(self) -> DataFrame:
        from caremart.plans import procedures
        return procedures.trends(self.procedure_utilization, self.fees)

    # ------------------------------------------------------------- geography
    @cached_property
    def geo(self) -> DataFrame:
        from caremart.sources import geography
        loaded = self._loaded("geovar")
        return loaded if loaded is not None else geography.conform(self.raw.geo_spending)

    @cached_property
    def state_spending_benchmarks(self) -> DataFrame:
        from caremart.plans import geography
        return geography.spending_benchmarks(self.geo, self.year_min, self.year_max)

    @cached_property
    def state_health_summary(self) -> DataFrame:
        from caremart.plans import geography
        return geography.state_health_summary(self.state_spending_benchmarks, self.services_by_year,
                                              self.prescriptions_by_year)

    @cached_property
    def state_spending_variation(self) -> DataFrame:
        from caremart.plans import geography
        return geography.spending_variation(self.geo, self.services_by_year, self.year_min, self.year_max)

    @cached_property
    def national_kpis(self) -> DataFrame:
        from caremart.plans import geography
        return geography.national_kpis(self.services_by_year, self.prescriptions_by_year, self.geo,
                                       self.year_min, self.year_max)

    # ---------------------------------------------------------------- opioids
    @cached_property
    def opioid_by_state(self) -> DataFrame:
        from caremart.plans import opioids
        return opioids.by_state(self.prescriptions_by_year)

    @cached_property
    def opioid_prescriber_ranks(self) -> DataFrame:
        from caremart.plans import opioids
        return opioids.prescriber_ranks(self.prescriptions_by_year, self.active_providers)

    # ------------------------------------------------------------- facilities
    @cached_property
    def facilities(self) -> DataFrame:
        from caremart.sources import facilities
        loaded = self._loaded("pos")
        return loaded if loaded is not None else facilities.conform_facilities(self.raw.facilities)

    @cached_property
    def stays_load(self):
        from caremart.sources import facilities
        return facilities.load_stays(self.raw.inpatient_stays, run_id=self.run_id)

    @cached_property
    def stays(self) -> DataFrame:
        loaded = self._loaded("inpatient")
        return loaded if loaded is not None else self.stays_load.stays

    @cached_property
    def cost_reports(self) -> DataFrame:
        from caremart.sources import facilities
        loaded = self._loaded("cost_reports")
        return loaded if loaded is not None else facilities.conform_cost_reports(
            self.raw.cost_reports, self.raw.cost_report_cells)

    @cached_property
    def staffing_load(self):
        from caremart.sources import facilities
        return facilities.load_staffing(self.raw.staffing_days, run_id=self.run_id)

    @cached_property
    def staffing_days(self) -> DataFrame:
        loaded = self._loaded("pbj")
        return loaded.drop("year", "quarter") if loaded is not None else self.staffing_load.days

    @cached_property
    def hospital_discharges(self) -> DataFrame:
        from caremart.plans import hospitals
        return hospitals.discharges(self.stays, self.drg_weights, self.facilities, self.year_min, self.year_max)

    @cached_property
    def hospital_performance(self) -> DataFrame:
        from caremart.plans import hospitals
        return hospitals.performance(self.hospital_discharges, self.facilities)

    @cached_property
    def hospital_readmissions(self) -> DataFrame:
        from caremart.plans import programs
        from caremart.sources.programs import readmissions
        return programs.hospital_readmissions(readmissions(self.raw.readmission_results), self.facilities)

    @cached_property
    def hospital_charge_variation(self) -> DataFrame:
        from caremart.plans import hospitals
        return hospitals.charge_variation(self.stays)

    @cached_property
    def facility_financials(self) -> DataFrame:
        from caremart.plans import hospitals
        return hospitals.financials(self.cost_reports, self.facilities)

    @cached_property
    def facility_financials_all(self) -> DataFrame:
        from caremart.plans import hospitals
        return hospitals.financials(self.cost_reports, self.facilities, kinds=None)

    @cached_property
    def nursing_home_staffing_quarterly(self) -> DataFrame:
        from caremart.plans import hospitals
        return hospitals.staffing_quarterly(self.staffing_days, self.year_min, self.year_max)


def store_models(models: Models, folder: str, *names: str) -> Models:
    """Write the named models under ``folder``; ``models`` reads them from there from now on.

    The models of one call are written side by side. A model built later from a stored one starts at
    its table and not at the raw files, so store models before those that build on them. Tables that
    are looked up by a key are sorted by it, which lets a scan skip most of the file.
    """
    def write(name: str, model: DataFrame) -> None:
        if name in LOOKUP_KEYS:
            model = model.repartitionByRange(LOOKUP_KEYS[name]).sortWithinPartitions(LOOKUP_KEYS[name])
        model.write.parquet(f"{folder}/{name}")

    plans = [getattr(models, name) for name in names]
    with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
        list(pool.map(write, names, plans))
    for name in names:
        models.__dict__[name] = models.spark.read.parquet(f"{folder}/{name}")
    return models


# Marts that the serving queries of an application have stored, by application and data folder: the
# state of the raw files, the models that read the marts, and the folder of each mart.
_served: dict[tuple[str, str], tuple[tuple, Models, dict[str, str]]] = {}


def served_marts(spark: SparkSession, data_dir: str, *marts: str) -> Models:
    """Models whose named marts are tables in the shared folder.

    The first query that needs a mart builds and stores it; later ones only scan it. When a raw
    file changes, the marts are built anew.
    """
    key = (spark.sparkContext.applicationId, data_dir)
    state = tuple(folder_state(spark, table_path(data_dir, name)) for name in RAW_TABLES)
    if key not in _served or _served[key][0] != state:
        _served[key] = state, Models(spark, data_dir), {}
    _, models, folders = _served[key]
    missing = [m for m in marts if m not in folders or folder_state(spark, f"{folders[m]}/{m}") is None]
    if missing:
        folder = f"{shared_folder(spark)}/served-{uuid.uuid4().hex}"
        stored = store_models(Models(spark, data_dir), folder, *missing)
        for name in missing:
            models.__dict__[name] = stored.__dict__[name]
            folders[name] = folder
    return models
