"""Staging views: the conformed sources as SQL-queryable views.

Services, prescriptions, geography, discharges and Medicaid drug use keep only the
configured years; the provider and facility registries are not year-bounded. The views
are lazy, so a SQL query over them still compiles to one plan with the year filter
pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.plans.common import in_years

YEAR_BOUNDED = ("partb_lines", "partd_lines", "geo", "stays")
UNBOUNDED = ("providers", "facilities", "taxonomy", "fees", "drg_weights", "cost_reports", "staffing_days")

VIEW_NAMES = {
    "partb_lines": "stg_part_b_utilization", "partd_lines": "stg_part_d_prescribers",
    "geo": "stg_geographic_variation", "stays": "stg_inpatient", "providers": "stg_providers",
    "facilities": "stg_facilities", "taxonomy": "stg_taxonomy", "fees": "stg_procedure_fees",
    "drg_weights": "stg_drg_weights", "cost_reports": "stg_cost_reports", "staffing_days": "stg_staffing_days",
}


def staging_views(models) -> dict[str, DataFrame]:
    """View name -> DataFrame for every conformed source of ``models``."""
    views = {}
    for attr in YEAR_BOUNDED:
        views[VIEW_NAMES[attr]] = in_years(getattr(models, attr), models.year_min, models.year_max)
    for attr in UNBOUNDED:
        views[VIEW_NAMES[attr]] = getattr(models, attr)
    return views


def register_staging(models) -> list[str]:
    """Register the staging views as temporary views of the session; returns their names."""
    for name, df in staging_views(models).items():
        df.createOrReplaceTempView(name)
    return sorted(VIEW_NAMES.values())


def year_counts(models) -> DataFrame:
    """Rows per staging view and year, for the year-bounded views."""
    bounded = {VIEW_NAMES[a] for a in YEAR_BOUNDED}
    parts = [df.groupBy("data_year").agg(F.count(F.lit(1)).alias("rows")).withColumn("view", F.lit(name))
             for name, df in staging_views(models).items() if name in bounded]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("view", "data_year", "rows")
