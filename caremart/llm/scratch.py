"""Intermediate tables in the shared checkpoint folder.

A written table cuts the plan's lineage and outlives any executor, so a lost machine costs a
re-read and not a recomputation of every earlier pass.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from caremart.session import checkpoint_dir, ensure_checkpoint_dir, ensure_importable


def scratch_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; a temporary one only for local sessions."""
    folder = checkpoint_dir(spark)
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    return ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="caremart-")).rstrip("/")


# Lets Spark delete the shuffle files of a query as soon as it ends.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and return the table.

    Nothing needs the shuffle files of the query after that, so they are freed at once.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark)}/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def arrow_map(df: DataFrame, function, schema: str) -> DataFrame:
    """``mapInArrow`` with this package shipped to the Python workers first."""
    ensure_importable(df.sparkSession)
    return df.mapInArrow(function, schema)
