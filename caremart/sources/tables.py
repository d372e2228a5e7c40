"""Raw landing tables: one Parquet dataset per source inside a data folder.

Every value arrives as published, mostly text; the conformers in this package type and
clean them. Reading goes through ``spark.read.parquet`` so column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "provider_registry", "partb_services", "partd_prescriptions", "facilities",
    "inpatient_stays", "staffing_days", "cost_reports", "cost_report_cells",
    "taxonomy_codes", "procedure_fees", "drg_weights", "geo_spending", "events",
    "readmission_results", "equipment_lines", "telehealth_codes", "zip_counties",
)


def table_path(data_dir: str, name: str) -> str:
    path = os.path.join(data_dir, f"{name}.parquet")
    if os.path.exists(path) or "://" in data_dir:
        return path
    return os.path.join(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


class RawTables:
    """Lazy accessor for the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
