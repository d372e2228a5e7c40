"""Column expressions on whole texts, shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than blank, tab, line breaks and form feed (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_place(*columns: Column) -> Column:
    """A uniform position in [0, 2**63) that depends only on the given values."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 1)
