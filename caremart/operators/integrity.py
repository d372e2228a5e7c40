"""Cross-table checks: NPI referential integrity and year-over-year row-count changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caremart.functions.text import normalize_npi


def npi_references(facts: dict[str, tuple[DataFrame, str]], registry: DataFrame,
                   registry_column: str = "npi", min_match_rate: float = 0.95) -> DataFrame:
    """How many fact rows carry an NPI known to the registry, and which NPIs are orphans.

    ``facts`` maps a source name to (frame, NPI column). Fact rows are first counted per
    cleaned NPI (partial aggregation absorbs a hot NPI), so the anti-join moves one row
    per distinct NPI. Output: one row per orphan NPI, plus one summary row per source
    with ``npi`` NULL, the match rate and whether it meets ``min_match_rate``.
    """
    known = (registry.select(normalize_npi(registry_column, ("",)).alias("npi"))
             .where(F.col("npi").isNotNull()).distinct().withColumn("_known", F.lit(True)))
    parts = []
    for source, (df, column) in facts.items():
        per_npi = (df.select(normalize_npi(column, ("",)).alias("npi")).where(F.col("npi").isNotNull())
                     .groupBy("npi").agg(F.count(F.lit(1)).alias("rows")))
        j = per_npi.join(known, "npi", "left")
        orphans = j.where(F.col("_known").isNull()).select(
            F.lit(source).alias("source"), "npi", F.col("rows").alias("orphan_rows"),
            F.lit(None).cast("decimal(7,4)").alias("match_rate"), F.lit(None).cast("boolean").alias("passed"))
        total = F.coalesce(F.sum("rows"), F.lit(0))
        found = F.coalesce(F.sum(F.when(F.col("_known"), F.col("rows"))), F.lit(0))
        rate = F.when(total > 0, F.bround(found.cast("decimal(20,0)") / total, 4)).otherwise(F.lit(1))
        summary = j.agg(rate.cast("decimal(7,4)").alias("match_rate"),
                        (total - found).alias("orphan_rows")).select(
            F.lit(source).alias("source"), F.lit(None).cast("string").alias("npi"), "orphan_rows",
            "match_rate", (F.col("match_rate") >= F.lit(min_match_rate)).alias("passed"))
        parts += [orphans, summary]
    return reduce(DataFrame.unionByName, parts)


def row_count_delta(tables: dict[str, DataFrame], year_column: str = "data_year",
                    max_pct_change: float = 0.5) -> DataFrame:
    """Rows per source and year against the nearest earlier year present for that source."""
    counts = reduce(DataFrame.unionByName, [
        df.groupBy(F.col(year_column).cast("int").alias("data_year"))
          .agg(F.count(F.lit(1)).alias("row_count")).withColumn("source", F.lit(name))
        for name, df in tables.items()])
    w = Window.partitionBy("source").orderBy("data_year")
    prev = F.lag("row_count").over(w)
    pct = F.when(prev > 0, F.bround(F.abs(F.col("row_count") - prev).cast("decimal(20,0)") / prev, 4))
    out = counts.select("source", "data_year", "row_count", prev.alias("previous_count"),
                        pct.cast("decimal(10,4)").alias("pct_change"))
    return out.withColumn("passed", F.col("pct_change").isNull()
                          | (F.col("pct_change") <= F.lit(max_pct_change)))


def _row_count_delta_sql() -> str:
    return """
WITH c AS (SELECT 'partb_services' AS source, CAST(data_year AS INTEGER) AS data_year, count(*) AS row_count
           FROM partb_services GROUP BY 2
           UNION ALL
           SELECT 'partd_prescriptions', CAST(data_year AS INTEGER), count(*) FROM partd_prescriptions GROUP BY 2),
w AS (SELECT *, lag(row_count) OVER (PARTITION BY source ORDER BY data_year) AS previous_count FROM c)
SELECT source, data_year, row_count, previous_count,
       CAST(CASE WHEN previous_count > 0 THEN round_even(abs(row_count - previous_count) / CAST(previous_count AS DECIMAL(20,0)), 4) END
            AS DECIMAL(10,4)) AS pct_change,
       previous_count IS NULL OR previous_count = 0
         OR round_even(abs(row_count - previous_count) / CAST(previous_count AS DECIMAL(20,0)), 4) <= 0.5 AS passed
FROM w
"""


def _npi_references_sql() -> str:
    from caremart.functions import sql_text as S
    npi = S.npi
    return f"""
WITH known AS (SELECT DISTINCT {npi('npi', ('',))} AS npi FROM provider_registry),
facts AS (SELECT 'partb_services' AS source, {npi('rendering_npi', ('',))} AS npi FROM partb_services
          UNION ALL SELECT 'partd_prescriptions', {npi('prescriber_npi', ('',))} FROM partd_prescriptions),
f AS (SELECT facts.source, facts.npi, known.npi IS NOT NULL AS found FROM facts LEFT JOIN known USING (npi)
      WHERE facts.npi IS NOT NULL),
orphans AS (SELECT source, npi, count(*) AS orphan_rows, CAST(NULL AS DECIMAL(7,4)) AS match_rate,
                   CAST(NULL AS BOOLEAN) AS passed FROM f WHERE NOT found GROUP BY source, npi),
summary AS (SELECT s.source, CAST(NULL AS VARCHAR) AS npi, coalesce(count(*) FILTER (WHERE NOT f.found), 0) AS orphan_rows,
                   CAST(CASE WHEN count(f.npi) > 0 THEN round_even(CAST(count(*) FILTER (WHERE f.found) AS DECIMAL(20,0))
                        / count(f.npi), 4) ELSE 1 END AS DECIMAL(7,4)) AS match_rate
            FROM (VALUES ('partb_services'), ('partd_prescriptions')) s(source) LEFT JOIN f USING (source)
            GROUP BY s.source)
SELECT * FROM orphans
UNION ALL SELECT source, npi, orphan_rows, match_rate, match_rate >= 0.95 FROM summary
"""


# Reference SQL (DuckDB, over the raw tables) of the row-count and NPI reference checks.
ROW_COUNT_DELTA_SQL = _row_count_delta_sql()
NPI_REFERENCES_SQL = _npi_references_sql()
