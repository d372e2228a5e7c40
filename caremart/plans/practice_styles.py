"""Group individual providers by what they bill and what they prescribe together."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STYLES = 6
SEED = 2022
LEAST_SERVICES = 50
LEAST_CLAIMS = 50
# Totals vary over orders of magnitude, so their logarithm is compared; shares are compared as they are.
TOTALS = ("total_services", "total_medicare_payments", "total_claims", "total_drug_cost")
PERCENTAGES = ("em_services_pct", "drug_services_pct", "generic_pct", "opioid_pct")
_ATTEMPTS = 10


def features(active: DataFrame, services: DataFrame, prescriptions: DataFrame, year: int) -> DataFrame:
    """One row per individual provider who bills and prescribes enough in ``year``: npi, totals and shares."""
    billed = services.where((F.col("data_year") == year) & (F.col("total_services") >= LEAST_SERVICES)).select(
        F.col("rendering_npi").alias("npi"), "total_services", "total_medicare_payments", "em_services_pct", "drug_services_pct")
    prescribed = prescriptions.where((F.col("data_year") == year) & (F.col("total_claims") >= LEAST_CLAIMS)).select(
        F.col("prescriber_npi").alias("npi"), "total_claims", "total_drug_cost", "generic_pct", "opioid_pct")
    return active.where("entity_type = 'Individual'").select("npi").join(billed, "npi").join(prescribed, "npi")


def scaled(providers: DataFrame) -> DataFrame:
    """Add ``position``: every feature with mean 0 and standard deviation 1; a constant one is 0."""
    def number(c):
        value = F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))
        return F.log1p(value) if c in TOTALS else value

    names = TOTALS + PERCENTAGES
    spread = providers.agg(F.struct(*[
        F.struct(F.avg(number(c)).alias("mean"), F.stddev_pop(number(c)).alias("deviation"),
                 (F.max(number(c)) > F.min(number(c))).alias("differs")).alias(c) for c in names])).scalar()
    each = [F.when(F.col(f"_spread.{c}.differs"), (number(c) - F.col(f"_spread.{c}.mean")) / F.col(f"_spread.{c}.deviation"))
            .otherwise(0.0) for c in names]
    return providers.withColumn("_spread", spread).withColumn("position", F.array(*each)).drop("_spread")


def styles(providers: DataFrame, count: int = STYLES, seed: int = SEED) -> DataFrame:
    """Add ``style``, a number from 0, to rows with a ``position``.

    There are ``count`` styles, or one per distinct position if those are fewer. A start that leaves
    a style empty is dropped for one with the next seed.
    """
    points = providers.withColumn("vector", array_to_vector("position")).cache()
    distinct = points.select("position").distinct().limit(count).count()
    if distinct < 2:
        points.unpersist()
        return providers.withColumn("style", F.lit(0))
    for attempt in range(_ATTEMPTS):
        model = KMeans(k=distinct, seed=seed + attempt, maxIter=200, tol=1e-9, featuresCol="vector", predictionCol="style").fit(points)
        if min(model.summary.clusterSizes) > 0 and len(model.clusterCenters()) == distinct:
            break
    points.unpersist()
    return model.transform(providers.withColumn("vector", array_to_vector("position"))).drop("vector")


def report(styled: DataFrame) -> DataFrame:
    """Each style's number of providers and mean features."""
    return styled.groupBy("style").agg(F.count("*").alias("provider_count"), *[
        F.avg(F.coalesce(c, F.lit(0))).cast("decimal(28,2)").alias(f"mean_{c}") for c in TOTALS + PERCENTAGES]).orderBy("style")
