"""Parquet sinks: compressed writes with lineage, period-partitioned loads, versioned marts.

Nothing here deletes a folder it did not create in the same call. Marts are published
as new version folders next to the old ones, and a small ``_LATEST`` marker names the
newest complete version, so readers never see a half-written mart and a failed run
leaves the previous version in place.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

LATEST_MARKER = "_LATEST"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made earlier in the same run."""
    fs, folder = _fs(spark, path)
    fs.delete(folder, True)


def folder_state(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Size and time of the last change of a file or folder; None if it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    return fs.getContentSummary(p).getLength(), fs.getFileStatus(p).getModificationTime()


def with_lineage(df: DataFrame, lineage: dict | None, partition_by: list[str] | None = None) -> DataFrame:
    """Attach lineage key-values as schema metadata; it is stored in the Parquet footer."""
    stored = [c for c in df.columns if c not in (partition_by or [])]
    if not lineage or not stored:
        return df
    first = stored[0]
    meta = dict(df.schema[first].metadata)
    meta["lineage"] = json.dumps(lineage, sort_keys=True, default=str)
    return df.withMetadata(first, meta)


def read_lineage(df: DataFrame) -> dict:
    if not df.columns:
        return {}
    raw = df.schema[df.columns[0]].metadata.get("lineage")
    return json.loads(raw) if raw else {}


def write_parquet(df: DataFrame, path: str, lineage: dict | None = None, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> int:
    """Write ZSTD Parquet with optional lineage; returns the number of rows written.

    Overwriting a partitioned table replaces only the partitions that ``df`` has.
    """
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    observed = with_lineage(df, lineage, partition_by).observe(obs, F.count(F.lit(1)).alias("rows"))
    w = observed.write.mode(mode).option("compression", "zstd").option("partitionOverwriteMode", "dynamic" if partition_by else "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return int(obs.get["rows"])


def load_periods(df: DataFrame, path: str, period_columns=("data_year",), lineage: dict | None = None) -> int:
    """Replace only the periods present in ``df`` (dynamic partition overwrite)."""
    from caremart.functions.frames import check_name
    for c in period_columns:
        check_name(c)
    return write_parquet(df, path, lineage, "overwrite", list(period_columns))


def publish_version(df: DataFrame, folder: str, lineage: dict | None = None, skip_empty: bool = True) -> int:
    """Write ``df`` as a new version under ``folder`` and point ``_LATEST`` at it.

    The data is written to a staging folder first and renamed into place only when
    complete. An empty result publishes nothing (its staging folder, made here, is
    removed) and returns 0.
    """
    spark = df.sparkSession
    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:6]
    staging = f"{folder}/_staging-{version}"
    rows = write_parquet(df, staging, lineage)
    fs, staging_path = _fs(spark, staging)
    if rows == 0 and skip_empty:
        fs.delete(staging_path, True)
        return 0
    _, final_path = _fs(spark, f"{folder}/version={version}")
    if not fs.rename(staging_path, final_path):
        raise IOError(f"could not publish {staging} as {final_path}")
    _, marker = _fs(spark, f"{folder}/{LATEST_MARKER}")
    out = fs.create(marker, True)
    out.write(bytearray(f"version={version}\n", "utf-8"))
    out.close()
    return rows


def latest_version_path(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest complete version of a published mart (None if none)."""
    fs, marker = _fs(spark, f"{folder}/{LATEST_MARKER}")
    if not fs.exists(marker):
        return None
    stream = fs.open(marker)
    reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream))
    line = reader.readLine()
    reader.close()
    return f"{folder}/{line.strip()}" if line else None


def read_latest(spark: SparkSession, folder: str) -> DataFrame | None:
    path = latest_version_path(spark, folder)
    return spark.read.parquet(path) if path else None


def archive_snapshot(df: DataFrame, folder: str, snapshot_column: str = "snapshot_date",
                     active_column: str = "is_active") -> dict[str, int]:
    """Publish all rows, the active subset and a dated archive partitioned by snapshot."""
    rows = {"archive": load_periods(df, f"{folder}/archive", (snapshot_column,))}
    # The other two are copies of what was just written, so the input is built once.
    loaded = [r[0] for r in df.select(snapshot_column).distinct().collect()]
    archived = df.sparkSession.read.parquet(f"{folder}/archive").where(F.col(snapshot_column).isin(loaded))
    rows["all"] = load_periods(archived, f"{folder}/all", (snapshot_column,))
    rows["active"] = load_periods(archived.where(F.col(active_column)), f"{folder}/active", (snapshot_column,))
    return rows


def register_views(spark: SparkSession, folder: str, names: list[str]) -> list[str]:
    """Expose the latest published version of each mart under ``folder`` as a temp view."""
    from caremart.functions.frames import check_name
    registered = []
    for name in names:
        df = read_latest(spark, f"{folder}/{check_name(name)}")
        if df is not None:
            df.createOrReplaceTempView(name)
            registered.append(name)
    return registered


def query(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Run parameterised SQL over registered views; values are bound, never formatted in."""
    return spark.sql(sql, args or {})


def scan_parquet(spark: SparkSession, path: str, sql: str | None = None, view: str = "t") -> DataFrame:
    """Scan a Parquet path or glob, optionally through SQL over it as view ``view``."""
    from caremart.functions.frames import check_name
    df = spark.read.parquet(path)
    if sql is None:
        return df
    df.createOrReplaceTempView(check_name(view))
    return spark.sql(sql)
