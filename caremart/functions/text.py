"""Text cleaning and identifier normalisation as native Column expressions.

Identifiers (NPI, CCN, FIPS, DRG, ZIP) stay text so leading zeros survive. Padding is
applied only to values shorter than the target width: ``lpad`` truncates longer values,
which would turn an over-long identifier into a valid-looking one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that mean "no value" in published files, besides the empty string.
NA_TOKENS = ("", "NA", "N/A")


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters stripped from both ends of text values: space, tab, line feed, carriage
# return, form feed and vertical tab (the same set as the regular-expression class \s).
WHITESPACE = " \t\n\r\f\x0b"


def strip(c) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included.

    It is evaluated for every text value of every raw row, so it must stay cheap: only values that
    begin or end with white space are trimmed. Values that begin with it sort before "!".
    """
    x = col_(c)
    padded = reduce(Column.__or__, [x.endswith(w) for w in WHITESPACE], x < "!")
    return F.when(padded, F.btrim(x, F.lit(WHITESPACE))).otherwise(x)


def clean(c, null_tokens=("",)) -> Column:
    """Strip, then turn the given tokens (by default only the empty string) into NULL."""
    s = strip(c)
    return F.when(~s.isin(list(null_tokens)), s)


def clean_upper(c, null_tokens=("",)) -> Column:
    return F.upper(clean(c, null_tokens))


def pad_left(c, width: int, fill: str = "0") -> Column:
    """Left-pad with ``fill`` only when shorter than ``width``; never truncate."""
    x = col_(c)
    return F.when(F.length(x) < width, F.lpad(x, width, fill)).otherwise(x)


def normalize_npi(c, null_tokens=NA_TOKENS) -> Column:
    """Ten-digit NPI: strip, zero-pad short all-digit values, NULL unless exactly ten digits.

    No check-digit test is applied.
    """
    s = clean(c, null_tokens)
    return (F.when(s.rlike(r"^[0-9]{1,9}$"), F.lpad(s, 10, "0"))
             .when(s.rlike(r"^[0-9]{10}$"), s))


def npi_of_clean(c) -> Column:
    """``normalize_npi`` for text that is already stripped and NULL-for-empty."""
    s = col_(c)
    return (F.when(s.rlike(r"^[0-9]{1,9}$"), F.lpad(s, 10, "0"))
             .when(s.rlike(r"^[0-9]{10}$"), s))


def clean_all(df, null_tokens=NA_TOKENS, prefix: str = "", keep=()):
    """One projection that strips every text column (``null_tokens`` become NULL).

    Cleaned columns are named ``prefix + name``; columns in ``keep`` are carried as they
    are. Computing the cleaned text once, in its own projection, keeps later expressions
    (masks, parsing, derived columns) from repeating the trimming work.
    """
    cols = [F.col(c) for c in keep]
    for f in df.schema.fields:
        if f.dataType.simpleString() == "string":
            cols.append(clean(F.col(f.name), null_tokens).alias(prefix + f.name))
        elif prefix:
            cols.append(F.col(f.name).alias(prefix + f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def pad_digits(c, width: int) -> Column:
    """Zero-pad a code to ``width`` when shorter; longer values pass unchanged."""
    return pad_left(clean(c), width)


def zip5(c) -> Column:
    """First five characters of a ZIP or ZIP+4, unpadded."""
    return F.substring(clean(c), 1, 5)


def title_case(c) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    Unlike ``initcap`` this also capitalises after hyphens and apostrophes
    ("WINSTON-SALEM" -> "Winston-Salem"). Spark has no regex replacement callback, so
    the text is split at letter/non-letter boundaries and each piece capitalised.
    """
    x = F.lower(col_(c))
    parts = F.split(x, r"(?<=[^a-z])|(?=[^a-z])")
    return F.array_join(
        F.transform(parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))),
        "")


def null_safe_equal(a, b) -> Column:
    return col_(a).eqNullSafe(col_(b))
