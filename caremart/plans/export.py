"""Build and publish the served marts, reporting rows written per mart."""

from __future__ import annotations

import copy
import datetime as dt
import uuid

from pyspark.sql import DataFrame

from caremart.models import store_models
from caremart.sources.sinks import publish_version, remove_folder

DEFAULT_MARTS = ("provider_profile", "national_kpis", "state_spending_variation", "state_health_summary",
                 "opioid_by_state", "opioid_prescriber_ranks")

# Everything that may be published.
MARTS = (*DEFAULT_MARTS, "provider_history", "procedure_price_variation", "procedure_specialty_mix", "procedure_trends",
         "state_spending_benchmarks", "hospital_performance", "hospital_charge_variation",
         "nursing_home_staffing_quarterly")


def export_marts(models, out_dir: str, marts=DEFAULT_MARTS) -> DataFrame:
    """Publish each requested mart of ``models`` under ``out_dir``/<mart>.

    Per mart: rows written; 0 for an empty mart (nothing is published); -1 when building
    or writing it fails, including names that are not marts. Other marts still publish.
    """
    # The served marts share provider-level models (one row per provider and year). Those are
    # written once, so no mart rebuilds them from the claim lines, and removed at the end.
    shared = f"{out_dir}/_shared-{uuid.uuid4().hex[:12]}"
    build = copy.copy(models)
    for name in SHARED_MODELS:
        try:
            store_models(build, shared, name)
        except Exception:
            # The marts that need this model report the failure.
            continue
    try:
        return _publish_all(build, models.spark, out_dir, marts)
    finally:
        remove_folder(models.spark, shared)


SHARED_MODELS = ("services_by_year", "prescriptions_by_year", "active_providers", "provider_history")


def _publish_all(models, spark, out_dir, marts) -> DataFrame:
    results = []
    for name in marts:
        try:
            if name not in MARTS:
                raise KeyError(f"not a mart: {name}")
            df = getattr(models, name)
            lineage = {"mart": name, "source_dir": models.data_dir,
                       "built_at": dt.datetime.now(dt.timezone.utc).isoformat()}
            rows = publish_version(df, f"{out_dir}/{name}", lineage)
        except Exception:
            rows = -1
        results.append((name, rows))
    return spark.createDataFrame(results, "mart string, rows_written bigint")
