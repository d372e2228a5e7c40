"""Drug concept files (pipe-delimited RRF): one name per concept and the concept-to-NDC
crosswalk, plus package-code (NDC) normalisation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.text import clean
from caremart.sources.files import read_rrf

# Column layout of the concept names file and of the concept attributes file.
CONSO_COLUMNS = ["rxcui", "lat", "ts", "lui", "stt", "sui", "ispref", "rxaui", "saui", "scui", "sdui",
                 "sab", "tty", "code", "str", "srl", "suppress", "cvf"]
SAT_COLUMNS = ["rxcui", "lui", "sui", "rxaui", "stype", "code", "atui", "satui", "atn", "sab", "atv",
               "suppress", "cvf"]


def normalize_ndc(c, dash_aware: bool = False) -> Column:
    """Eleven-digit package code.

    Dashes and spaces are dropped. By default a ten-digit code is read as 5-4-1 and a
    zero is inserted before its last digit; other lengths pass through. With
    ``dash_aware`` the dashed segments are padded to 5-4-2 instead (4-4-2, 5-3-2, 5-4-1).
    """
    s = clean(c)
    if dash_aware:
        parts = F.split(s, "-")
        padded = F.concat(F.lpad(parts.getItem(0), 5, "0"), F.lpad(parts.getItem(1), 4, "0"),
                          F.lpad(parts.getItem(2), 2, "0"))
        return F.when(F.size(parts) == 3, padded).otherwise(F.regexp_replace(s, r"[-\s]", ""))
    digits = F.regexp_replace(s, r"[-\s]", "")
    return F.when(F.length(digits) == 10,
                  F.concat(F.substring(digits, 1, 9), F.lit("0"), F.substring(digits, 10, 1))).otherwise(digits)


def dashed_ndc(c) -> Column:
    """5-4-2 display form of an eleven-digit code; other lengths pass through."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(F.length(x) == 11, F.concat_ws("-", F.substring(x, 1, 5), F.substring(x, 6, 4),
                                                 F.substring(x, 10, 2))).otherwise(x)


def concepts(conso: DataFrame) -> DataFrame:
    """One name per concept of the RXNORM vocabulary: the atom with the lowest atom id."""
    rx = conso.where(F.col("sab") == "RXNORM")
    order = F.struct(F.col("rxaui").try_cast("bigint"), F.col("rxaui"))
    best = rx.groupBy("rxcui").agg(F.min_by(F.struct("str", "tty", "rxaui", "suppress"), order).alias("b"))
    return best.select("rxcui", F.col("b.str").alias("drug_name"), F.col("b.tty").alias("term_type"),
                       F.col("b.rxaui").alias("rxaui"), F.col("b.suppress").alias("suppress"))


def ndc_crosswalk(sat: DataFrame) -> DataFrame:
    """Distinct (concept, normalised package code) pairs; de-duplicated after normalising.

    Dashes tell which segment of a ten-digit code is short, so they are used where present.
    """
    code = F.col("atv")
    ndc = F.when(F.contains(code, F.lit("-")), normalize_ndc(code, dash_aware=True)).otherwise(normalize_ndc(code))
    return (sat.where(F.col("atn") == "NDC")
               .select("rxcui", ndc.alias("ndc"))
               .where(F.col("ndc").isNotNull()).distinct())


def load_drug_concepts(spark: SparkSession, conso_path: str, sat_path: str) -> DataFrame:
    """Concept names joined to their package codes (one row per concept and code)."""
    names = concepts(read_rrf(spark, conso_path, CONSO_COLUMNS))
    xwalk = ndc_crosswalk(read_rrf(spark, sat_path, SAT_COLUMNS))
    return names.join(xwalk, "rxcui", "left").select(
        "rxcui", "drug_name", "term_type", "ndc", dashed_ndc("ndc").alias("ndc_dashed"))
