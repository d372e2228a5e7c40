"""Date parsing for files that mix layouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caremart.functions.text import clean


def parse_date(c, fmt: str = "MM/dd/yyyy") -> Column:
    """Parse text in one layout; unparsable text is NULL."""
    return F.to_date(F.try_to_timestamp(clean(c), F.lit(fmt)))


def parse_date_any(c, formats=("yyyy-MM-dd", "M/d/yyyy", "yyyyMMdd")) -> Column:
    """Try each layout in turn and keep the first that parses.

    ``M/d/yyyy`` accepts both padded (01/05/2020) and unpadded (1/5/2020) month and day.
    ``yyyyMMdd`` only applies to eight-digit text.
    """
    s = clean(c)
    parsed = []
    for fmt in formats:
        guard = s
        if fmt == "yyyyMMdd":
            guard = F.when(s.rlike(r"^[0-9]{8}$"), s)
        parsed.append(F.to_date(F.try_to_timestamp(guard, F.lit(fmt))))
    return F.coalesce(*parsed)


def whole_days(start, end) -> Column:
    """Whole days between two dates."""
    return F.datediff(end, start)
