"""Individual providers over time and by county."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caremart.functions import sql_text as S
from caremart.functions.text import clean, pad_left
from caremart.plans.providers import ACTIVE_SQL
from caremart.sources.code_sets import TAXONOMY_SQL
from caremart.sources.geography import GEO_SQL
from caremart.sources.registry import REGISTRY_SQL


def dynamics(providers: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Individual providers entering, leaving and active per state, specialty grouping and year.

    Deactivated records lose their details, so each detail is the provider's last known one. Years
    without a change are filled in up to the latest snapshot.
    """
    def last_known(c):
        return F.max_by(c, F.when(F.col(c).isNotNull(), F.col("snapshot_date"))).alias(c)

    people = providers.groupBy("npi").agg(
        F.max_by("deactivation_date", "snapshot_date").alias("deactivation_date"),
        *[last_known(c) for c in ("entity_type", "practice_state", "primary_taxonomy_code", "enumeration_date")])
    people = people.where((F.coalesce("entity_type", F.lit("")) != "Organization") & F.col("enumeration_date").isNotNull())
    groupings = taxonomy.select(F.col("taxonomy_code").alias("primary_taxonomy_code"), F.col("grouping").alias("specialty_grouping"))
    placed = people.join(groupings, "primary_taxonomy_code", "left")
    group = ["practice_state", "specialty_grouping"]
    moves = placed.select(*group, F.inline(F.array(
        F.struct(F.year("enumeration_date").alias("year"), F.lit(1).alias("entered"), F.lit(0).alias("departed")),
        F.struct(F.year("deactivation_date").alias("year"), F.lit(0).alias("entered"), F.lit(1).alias("departed")))))
    changes = moves.where("year is not null").groupBy(*group, "year").agg(
        F.sum("entered").alias("entered"), F.sum("departed").alias("departed"))
    # A group has one row per year from here on.
    by_year = Window.partitionBy(*group).orderBy("year")
    changes = changes.withColumn("last_year", providers.agg(F.year(F.max("snapshot_date"))).scalar())
    upto = F.least(F.coalesce(F.lead("year").over(by_year) - 1, F.col("last_year")), F.col("last_year"))
    filled = changes.withColumn("upto", upto).where("year <= last_year").withColumn(
        "each", F.explode(F.sequence("year", "upto")))
    changed = F.col("each") == F.col("year")
    rows = filled.select(*group, F.col("each").alias("year"), *[
        F.when(changed, F.col(c)).otherwise(0).alias(c) for c in ("entered", "departed")])
    net = F.col("entered") - F.col("departed")
    return rows.select(*group, "year", "entered", "departed", net.alias("net_change"),
                       F.sum(net).over(by_year).alias("active_at_year_end"))


def county_supply(active: DataFrame, zip_counties: DataFrame, geo: DataFrame) -> DataFrame:
    """Individual providers per county and per thousand beneficiaries.

    A provider in a ZIP code of several counties counts in each by its part of the ZIP code's business
    addresses, so the counts add up to the number of providers. Those that cannot be placed are in a
    row without a county.
    """
    def code(c):
        return pad_left(clean(c), 5)

    share = F.greatest(F.coalesce(clean("business_ratio").try_cast("double"), F.lit(0.0)), F.lit(0.0))
    share = F.when(F.isnan(share), 0.0).otherwise(share)
    pairs = zip_counties.groupBy(code("zip_code").alias("zip"), code("county_fips").alias("county_fips")).agg(
        F.sum(share).alias("part")).where("zip is not null and county_fips is not null")
    whole = pairs.groupBy("zip").agg(F.sum("part").alias("whole")).where("whole > 0")
    parts = pairs.where("part > 0").join(whole, "zip").select("zip", "county_fips", (F.col("part") / F.col("whole")).alias("part"))
    # Providers are counted per ZIP code before they are spread over counties.
    people = active.where("entity_type = 'Individual'").groupBy(F.col("practice_zip5").alias("zip")).agg(F.count("*").alias("n"))
    counts = people.join(parts, "zip", "left").groupBy("county_fips").agg(
        F.sum(F.col("n") * F.coalesce("part", F.lit(1.0))).alias("provider_count"))
    counties = geo.where("bene_geo_lvl = 'County' and county_fips is not null").groupBy("county_fips").agg(
        F.max(F.struct("data_year", "total_beneficiaries")).alias("latest")).select(
        "county_fips", F.col("latest.total_beneficiaries").alias("beneficiaries"))
    known = pairs.select("county_fips").union(counties.select("county_fips")).distinct()
    rows = known.join(counts, "county_fips", "left").unionByName(counts.where("county_fips is null"))
    n = F.coalesce("provider_count", F.lit(0.0))
    return rows.join(counties, "county_fips", "left").select(
        "county_fips", F.substring("county_fips", 1, 2).alias("state_fips"), n.alias("provider_count"), "beneficiaries",
        F.when(F.col("beneficiaries") > 0, 1000 * n / F.col("beneficiaries")).alias("providers_per_1000"))


# Reference SQL (DuckDB, over the raw tables) of this module's results.
DYNAMICS_SQL = f"""
WITH r AS ({REGISTRY_SQL}),
p AS (SELECT npi, arg_max_null(deactivation_date, snapshot_date) AS gone, arg_max(entity_type, snapshot_date) AS kind,
             arg_max(practice_state, snapshot_date) AS practice_state, arg_max(primary_taxonomy_code, snapshot_date) AS code,
             arg_max(enumeration_date, snapshot_date) AS came FROM r GROUP BY npi),
g AS (SELECT practice_state, t.grouping AS specialty_grouping, year(came) AS came, year(gone) AS gone
      FROM p LEFT JOIN ({TAXONOMY_SQL}) t ON t.taxonomy_code = p.code
      WHERE came IS NOT NULL AND kind IS DISTINCT FROM 'Organization'),
f AS (SELECT practice_state, specialty_grouping, min(least(came, coalesce(gone, came))) AS first FROM g GROUP BY ALL),
y AS (SELECT practice_state, specialty_grouping, CAST(unnest(range(first, (SELECT year(max(snapshot_date)) + 1 FROM r))) AS INTEGER) AS year FROM f)
SELECT y.practice_state, y.specialty_grouping, year, count(*) FILTER (WHERE came = year) AS entered,
       count(*) FILTER (WHERE gone = year) AS departed, entered - departed AS net_change,
       count(*) FILTER (WHERE came <= year) - count(*) FILTER (WHERE gone <= year) AS active_at_year_end
FROM y JOIN g ON g.practice_state IS NOT DISTINCT FROM y.practice_state AND g.specialty_grouping IS NOT DISTINCT FROM y.specialty_grouping
GROUP BY ALL
"""

COUNTY_SUPPLY_SQL = f"""
WITH z AS (SELECT {S.pad(S.clean('zip_code'), 5)} AS zip, {S.pad(S.clean('county_fips'), 5)} AS county_fips,
                  sum(greatest(coalesce(TRY_CAST(trim(business_ratio) AS DOUBLE), 0), 0)) AS part
           FROM zip_counties WHERE trim(zip_code) <> '' AND trim(county_fips) <> '' GROUP BY ALL),
s AS (SELECT zip, county_fips, part / sum(part) OVER (PARTITION BY zip) AS part FROM z WHERE part > 0),
c AS (SELECT s.county_fips, sum(coalesce(part, 1)) AS n FROM ({ACTIVE_SQL}) a LEFT JOIN s ON s.zip = a.practice_zip5
      WHERE a.entity_type = 'Individual' GROUP BY ALL),
b AS (SELECT county_fips, max(total_beneficiaries) AS beneficiaries FROM (
        SELECT *, max(data_year) OVER (PARTITION BY county_fips) AS last FROM ({GEO_SQL})
        WHERE bene_geo_lvl = 'County' AND county_fips IS NOT NULL) WHERE data_year = last GROUP BY ALL),
k AS (SELECT county_fips FROM z UNION SELECT county_fips FROM b UNION SELECT county_fips FROM c WHERE county_fips IS NULL)
SELECT k.county_fips, k.county_fips[1:2] AS state_fips, CAST(coalesce(n, 0) AS DOUBLE) AS provider_count, beneficiaries,
       CASE WHEN beneficiaries > 0 THEN 1000 * coalesce(n, 0) / beneficiaries END AS providers_per_1000
FROM k LEFT JOIN c ON k.county_fips IS NOT DISTINCT FROM c.county_fips LEFT JOIN b ON b.county_fips = k.county_fips
"""
