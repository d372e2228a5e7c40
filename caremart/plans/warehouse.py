"""Refresh a warehouse: load every source with its audit trail, then build every mart from the loads.

Steps run side by side as soon as their inputs are there. A failure stops only the steps that need
the failed table. Every stored table records the state of the raw files behind it, so refreshing again
without a change in those files writes nothing.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import logging
import time
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from caremart.models import WRITES_AT_ONCE, Models
from caremart.session import compiled_methods, shared_folder
from caremart.sources import ingest
from caremart.sources.sinks import folder_state, publish_version, read_latest, read_lineage
from caremart.sources.tables import read_table, table_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Load:
    """A source to load: its table in the warehouse and the raw tables that it reads."""

    table: str
    raw: tuple[str, ...]


LOADS = {
    "load_provider_registry": Load("nppes", ("provider_registry",)),
    "load_provider_taxonomies": Load("provider_taxonomies", ("provider_registry",)),
    "load_facilities": Load("pos", ("facilities",)),
    "load_partb_services": Load("partb", ("partb_services",)),
    "load_partd_prescriptions": Load("partd", ("partd_prescriptions",)),
    "load_inpatient_stays": Load("inpatient", ("inpatient_stays",)),
    "load_staffing_days": Load("pbj", ("staffing_days",)),
    "load_cost_reports": Load("cost_reports", ("cost_reports", "cost_report_cells")),
    "load_geo_spending": Load("geovar", ("geo_spending",)),
    "load_taxonomy_codes": Load("taxonomy", ("taxonomy_codes",)),
    "load_procedure_fees": Load("rvu", ("procedure_fees",)),
    "load_drg_weights": Load("msdrg", ("drg_weights",)),
}

# Models that several marts build on; they are stored once and not reported.
SHARED = {
    "active_providers": ("load_provider_registry", "load_taxonomy_codes"),
    "services_by_year": ("load_partb_services",),
    "prescriptions_by_year": ("load_partd_prescriptions",),
}

MARTS = {
    "provider_history": ("load_provider_registry",),
    "provider_profile": ("active_providers", "services_by_year", "prescriptions_by_year", "provider_history"),
    "provider_history_profile": ("provider_history", "load_taxonomy_codes"),
    "procedure_price_variation": ("load_partb_services",),
    "procedure_specialty_mix": ("load_partb_services", "active_providers"),
    "procedure_trends": ("load_partb_services", "load_procedure_fees"),
    "state_health_summary": ("load_geo_spending", "services_by_year", "prescriptions_by_year"),
    "state_spending_variation": ("load_geo_spending", "services_by_year"),
    "national_kpis": ("load_geo_spending", "services_by_year", "prescriptions_by_year"),
    "opioid_by_state": ("prescriptions_by_year",),
    "opioid_prescriber_ranks": ("prescriptions_by_year", "active_providers"),
    "hospital_performance": ("load_inpatient_stays", "load_drg_weights", "load_facilities"),
    "hospital_charge_variation": ("load_inpatient_stays",),
    "facility_financials": ("load_cost_reports", "load_facilities"),
}


def _raw_tables(name: str) -> set[str]:
    """The raw tables that a load, model or mart goes back to."""
    if name in LOADS:
        return set(LOADS[name].raw)
    return set().union(*(_raw_tables(i) for i in (SHARED | MARTS)[name]))


class Refresh:
    """One refresh of ``warehouse`` from the raw tables of ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, warehouse: str, as_of: dt.date):
        self.spark, self.data_dir, self.warehouse, self.as_of = spark, data_dir, warehouse, as_of
        self.models = Models(spark, data_dir, warehouse=warehouse)
        self.run_id = int(time.time() * 1000)

    def _inputs(self, name: str) -> str:
        """The state of the raw files behind a table."""
        return json.dumps({t: folder_state(self.spark, table_path(self.data_dir, t)) for t in sorted(_raw_tables(name))})

    def load(self, name: str) -> int:
        """Load a source unless it is stored already; returns its rows."""
        table, inputs = LOADS[name].table, self._inputs(name)
        path = f"{self.warehouse}/{table}"
        if any(folder_state(self.spark, path) or ()):
            stored = self.spark.read.parquet(path)
            if read_lineage(stored).get("inputs") == inputs:
                return stored.count()
        first, *others = (read_table(self.spark, self.data_dir, t) for t in LOADS[name].raw)
        spec = ingest.SPECS[table](*others)
        number = self.run_id * 100 + list(LOADS).index(name)
        return ingest.ingest(self.spark, spec, first, self.warehouse, number, inputs=inputs).rows_loaded

    def build(self, name: str) -> int:
        """Build a model or mart from the stored loads unless it is stored already; returns its rows."""
        folder, inputs = f"{self.warehouse}/marts/{name}", self._inputs(name)
        stored = read_latest(self.spark, folder)
        if stored is None or read_lineage(stored).get("inputs") != inputs:
            if name == "provider_history_profile":
                from caremart.plans.providers import history_profile
                df = history_profile(self.models.provider_history, self.models.taxonomy, self.as_of)
            else:
                df = getattr(self.models, name)
            publish_version(df, folder, {"mart": name, "inputs": inputs}, skip_empty=False)
            stored = read_latest(self.spark, folder)
        # Marts that need this one read the stored table from here on.
        self.models.__dict__[name] = stored
        return stored.count()

    def run(self) -> dict[str, int | None]:
        """Rows of every table by name; None for those that failed or lack an input."""
        needs = dict.fromkeys(LOADS, ()) | SHARED | MARTS
        rows: dict[str, int | None] = {}
        running: dict[Future, str] = {}
        with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
            while len(rows) < len(needs):
                for name, inputs in needs.items():
                    if name in rows or name in running.values() or not all(i in rows for i in inputs):
                        continue
                    if any(rows[i] is None for i in inputs):
                        rows[name] = None
                    else:
                        running[pool.submit(self.load if name in LOADS else self.build, name)] = name
                for done in wait(running, return_when=FIRST_COMPLETED).done:
                    name = running.pop(done)
                    try:
                        rows[name] = done.result()
                    except Exception:
                        log.exception("%s failed", name)
                        rows[name] = None
        return rows


def shared_warehouse(spark: SparkSession, data_dir: str) -> str:
    """The folder of the warehouse of ``data_dir`` in the shared folder."""
    name = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_folder(spark)}/warehouse-{name}"


def refresh(spark: SparkSession, data_dir: str, warehouse: str, as_of: dt.date) -> DataFrame:
    """Refresh ``warehouse``; one row per load and mart with its status and rows.

    ``as_of`` is the date to which open periods of the provider history run.
    """
    with compiled_methods(spark):
        rows = Refresh(spark, data_dir, warehouse, as_of).run()
    report = [("load" if name in LOADS else "mart", name, "failed" if rows[name] is None else "ok", rows[name])
              for name in (*LOADS, *MARTS)]
    return spark.createDataFrame(report, "stage string, table_name string, status string, rows_written bigint")
