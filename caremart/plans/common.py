"""Plan-building helpers shared by the marts and serving queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

YEAR_MIN = 2020
YEAR_MAX = 2022


def in_years(df: DataFrame, year_min: int = YEAR_MIN, year_max: int = YEAR_MAX,
             column: str = "data_year") -> DataFrame:
    return df.where(F.col(column).between(year_min, year_max))


def mode_lowest(c: str) -> Column:
    """Most frequent non-NULL value; ties go to the lowest value in binary order."""
    return F.mode(F.col(c), deterministic=True)


def sum_or_zero(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0))


def numbered_page(df: DataFrame, order: list[Column], offset: int, limit: int,
                  position: str = "position") -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` of ``df`` in ``order``, numbered from ``offset+1``.

    The sort runs as a distributed top-k (each partition keeps its best ``offset+limit``
    rows); only that bounded result is numbered.
    """
    top = df.orderBy(*order).limit(offset + limit)
    numbered = top.withColumn(position, F.row_number().over(Window.orderBy(*order)))
    return numbered.where(F.col(position) > offset)


def row_count(df: DataFrame) -> Column:
    """The row count of ``df`` as a scalar-subquery column (evaluated once, not per row)."""
    return df.agg(F.count(F.lit(1))).scalar()


def validate_choice(value, allowed, what: str):
    if value not in allowed:
        raise ValueError(f"invalid {what}: {value!r}; expected one of {sorted(allowed)}")
    return value


def validate_range(value: int, low: int, high: int, what: str) -> int:
    if value is None or not (low <= int(value) <= high):
        raise ValueError(f"invalid {what}: {value!r}; expected {low}..{high}")
    return int(value)
