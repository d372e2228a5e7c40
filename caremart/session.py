"""Spark session settings the jobs rely on.

Every job assumes a UTC session clock (timestamps are stored naive in UTC), ANSI SQL
semantics (so bad arithmetic fails loudly and the jobs use ``try_*`` functions where
lenient parsing is intended) and adaptive query execution (runtime coalescing of shuffle
partitions and splitting of skewed join partitions).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings applied to every session the library creates or is handed.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


# The JVM only interprets methods with more bytes than this, which is many times slower.
METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
COMPILED_BYTES = 8000


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs depend on to an existing session."""
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "caremart",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings; for local runs and tests."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def compiled_methods(spark: SparkSession) -> Iterator[None]:
    """Run wide projections, such as the typing of raw lines, as methods that the JVM compiles.

    A limit that the session already has is left as it is.
    """
    if spark.conf.get(METHOD_LIMIT, None) is not None:
        yield
        return
    spark.conf.set(METHOD_LIMIT, str(COMPILED_BYTES))
    try:
        yield
    finally:
        spark.conf.unset(METHOD_LIMIT)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder; set ``fallback`` only when none is configured."""
    current = checkpoint_dir(spark)
    if current:
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def shared_folder(spark: SparkSession) -> str:
    """The configured checkpoint folder, which all machines share; a new temporary one only in local sessions."""
    import tempfile
    folder = checkpoint_dir(spark)
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    return ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="caremart-")).rstrip("/")


def ensure_importable(spark: SparkSession) -> None:
    """Ship this package to the Python workers (once per SparkContext).

    Jobs that run Python on executors (grouped-map state, Arrow readers) need the package
    importable there. When it is not installed on the cluster, it is zipped once into the
    shared checkpoint folder (a local temporary folder only when none is configured, as
    in local runs) and distributed with ``addPyFile``.
    """
    import io
    import os
    import tempfile
    import uuid
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_caremart_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    shared = checkpoint_dir(spark)
    if shared:
        target = f"{shared.rstrip('/')}/packages/caremart-{uuid.uuid4().hex[:8]}.zip"
        jpath = spark._jvm.org.apache.hadoop.fs.Path(target)
        out = jpath.getFileSystem(spark._jsc.hadoopConfiguration()).create(jpath, True)
        out.write(bytearray(buf.getvalue()))
        out.close()
    else:
        target = os.path.join(tempfile.mkdtemp(prefix="caremart-pkg-"), "caremart.zip")
        with open(target, "wb") as fh:
            fh.write(buf.getvalue())
    sc.addPyFile(target)
    sc._caremart_shipped = True
