"""Table-level cleaning steps of the form ``(df, columns) -> df``.

Each builds one projection of native Column expressions, so several steps chained with
``DataFrame.transform`` still compile to a single stage of generated code.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.functions.numbers import PARSE_TYPE, to_whole
from caremart.functions.text import clean, col_

# Spellings read as true and false by the three-valued flag parser.
TRUE_FLAGS = ("Y", "y", "1")
FALSE_FLAGS = ("N", "n", "0")

# A split of compressed text takes many times its size in memory.
PARTS_OF_SPLIT = 8

_SAFE_NAME = re.compile(r"^[a-z_][a-z0-9_]{0,62}$")


def check_name(name: str) -> str:
    """Reject table or column names that are not plain lower-case identifiers."""
    if not _SAFE_NAME.match(name or ""):
        raise ValueError(f"unsafe name: {name!r}")
    return name


def conform_headers_by_year(df: DataFrame, mappings: dict, year, keep: list[str] | None = None) -> DataFrame:
    """Rename published headers with the map of ``year`` (else the ``"default"`` map).

    Headers that exist are renamed, others are ignored; when two headers map to one name
    the later-listed alias wins. ``keep`` limits the output to those canonical columns
    (absent ones are added as typed NULL text so the schema stays stable).
    """
    from caremart.sources.programs import conform_headers
    mapping = mappings.get(year, mappings.get(str(year), mappings.get("default", {})))
    out = conform_headers(df, mapping)
    if keep:
        out = out.select(*[F.col(c) if c in out.columns else F.lit(None).cast("string").alias(c) for c in keep])
    return out


def _cast(c: Column, kind: str) -> Column:
    s = clean(c)
    if kind == "str":
        return s
    if kind in ("int", "integer"):
        return to_whole(s.try_cast(PARSE_TYPE))
    if kind in ("float", "double"):
        return s.try_cast(PARSE_TYPE).cast("double")
    if kind == "decimal":
        return s.try_cast(PARSE_TYPE)
    if kind == "date":
        return F.coalesce(*[F.to_date(F.try_to_timestamp(s, F.lit(f))) for f in ("yyyy-MM-dd", "M/d/yyyy")],
                          F.to_date(F.try_to_timestamp(F.when(s.rlike(r"^[0-9]{8}$"), s), F.lit("yyyyMMdd"))))
    if kind == "bool":
        return F.when(s.isin(list(TRUE_FLAGS)), True).when(s.isin(list(FALSE_FLAGS)), False)
    raise ValueError(f"unknown type {kind!r}")


def cast_types(df: DataFrame, type_map: dict[str, str]) -> DataFrame:
    """Lenient casts of the listed columns (str, int, float, decimal, date, bool); bad values are NULL."""
    return df.select(*[(_cast(F.col(c), type_map[c]).alias(c) if c in type_map else F.col(c)) for c in df.columns])


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each row once, for wide rows that seldom repeat.

    ``distinct`` alone gathers the rows of each file split before it moves them, and then those of each
    shuffle partition. Here rows move first, and each split of the input adds ``PARTS_OF_SPLIT``
    partitions, so the rows that one task holds do not grow with the input.
    """
    parts = PARTS_OF_SPLIT * max(1, df.rdd.getNumPartitions())
    return df.repartition(parts, *[F.col(c) for c in df.columns]).distinct()


def clean_strings(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Strip and upper-case the given (default: all) text columns."""
    text = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    chosen = set(columns) & text if columns is not None else text
    return df.select(*[(F.upper(clean(F.col(c))).alias(c) if c in chosen else F.col(c)) for c in df.columns])


def standardize_flags(df: DataFrame, columns: list[str], truthy: tuple | None = None) -> DataFrame:
    """Y/y true, N/n false, else NULL; or, with ``truthy``, membership with NULL as false."""
    def flag(c):
        s = clean(F.col(c))
        if truthy is not None:
            return F.coalesce(F.upper(s).isin([t.upper() for t in truthy]), F.lit(False))
        return F.when(s.isin("Y", "y"), True).when(s.isin("N", "n"), False)
    return df.select(*[(flag(c).alias(c) if c in columns else F.col(c)) for c in df.columns])


def totals_from_averages(df: DataFrame, avg: str, count: str, total: str, scale: int = 2,
                         dtype: str = "decimal(18,2)") -> DataFrame:
    """``total = average x count`` from unrounded values, half-even; NULL if either is NULL."""
    a = col_(avg).cast("string").try_cast("decimal(24,12)")
    n = col_(count).cast("string").try_cast("decimal(13,2)")
    return df.withColumn(total, F.bround(a * n, scale).cast(dtype))


def stamp_load(df: DataFrame, source: str, loaded_at: dt.datetime, data_year: int | None = None) -> DataFrame:
    """Add ``_loaded_at`` and ``_source``, and ``data_year`` only when absent.

    The clock is a parameter so that reloading is reproducible.
    """
    out = df.withColumns({"_loaded_at": F.lit(loaded_at).cast("timestamp"), "_source": F.lit(source)})
    if data_year is not None and "data_year" not in df.columns:
        out = out.withColumn("data_year", F.lit(data_year).cast("int"))
    return out
