"""Numeric parsing, rounding and guarded ratios.

Published files carry numbers as text with dollar signs, thousands separators, percent
signs and float tails. They are parsed straight to decimals (never through doubles), so
sums and products are exact and rounding is decided only once:

- conformers round half-even (``bround``), matching how the loaders round floats;
- marts round half away from zero (``round`` on decimals), matching SQL ``ROUND``.

Every division is guarded by ``when(divisor > 0)``: under ANSI mode a zero divisor would
otherwise fail the whole job.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from caremart.functions.text import NA_TOKENS, clean, col_

# Wide decimal used while parsing, before a value is rounded to its stored scale.
PARSE_TYPE = "decimal(38,12)"
# Exact type for per-unit averages kept unrounded for products: decimal(24,12) times a
# decimal(12,1) count fits in 38 digits without Spark trimming the scale.
UNROUNDED_TYPE = "decimal(24,12)"

MONEY = "decimal(18,2)"
SUM_MONEY = "decimal(28,2)"
SERVICES = "decimal(12,1)"
SUM_SERVICES = "decimal(22,1)"
RATE = "decimal(7,4)"
RVU = "decimal(10,4)"


def parse_number(c, null_tokens=NA_TOKENS, strip_chars: str = "") -> Column:
    """Text to a wide decimal; unparsable text is NULL. ``strip_chars`` are removed first."""
    s = clean(c, null_tokens)
    if strip_chars:
        s = F.regexp_replace(s, "[" + "".join("\\" + ch for ch in strip_chars) + "]", "")
    return s.try_cast(PARSE_TYPE)


def number_of_clean(c) -> Column:
    """Already-cleaned text to a wide decimal; unparsable text is NULL."""
    return col_(c).try_cast(PARSE_TYPE)


def count_of_clean(c) -> Column:
    return to_whole(number_of_clean(c))


def parse_money_text(c) -> Column:
    """Dollar text such as "$12,345.67" or "Not Available" to a wide decimal."""
    s = F.regexp_replace(clean(c, NA_TOKENS), r"Not Available", "")
    s = F.regexp_replace(s, r"[$,]", "")
    s = F.when(F.trim(s) != "", F.trim(s))
    return s.try_cast(PARSE_TYPE)


def round_even(x, scale: int, dtype: str) -> Column:
    """Half-even rounding to ``scale`` places, stored as ``dtype``."""
    return F.bround(col_(x), scale).cast(dtype)


def round_half_up(x, scale: int, dtype: str) -> Column:
    """Half-away-from-zero rounding to ``scale`` places, stored as ``dtype``."""
    return F.round(col_(x), scale).cast(dtype)


def to_whole(x) -> Column:
    """A parsed decimal to bigint when it is a whole number, else NULL."""
    d = col_(x)
    return F.when(d == F.floor(d), d.cast("bigint"))


def parse_count(c, null_tokens=NA_TOKENS) -> Column:
    """Count text to bigint; non-whole or unparsable text is NULL."""
    return to_whole(parse_number(c, null_tokens))


def rounded_quotient(num, den, scale: int, times: int = 1, half_even: bool = False) -> Column:
    """``times * num / den`` of exact numbers, rounded once, half away from zero or half-even.

    Decimal division keeps only a few places of wide operands, so rounding its result would round
    twice. Whole-number division of the doubled and scaled operands decides every tie exactly.
    """
    n, d = col_(num), col_(den)
    top = F.abs(n) * F.lit(Decimal(2 * times * 10 ** scale))
    bottom = F.abs(d) * F.lit(Decimal(1))
    units = F.call_function("div", top + bottom, bottom * F.lit(Decimal(2)))
    if half_even:
        tie = (top + bottom) % (bottom * F.lit(Decimal(2))) == 0
        units = units - (tie & (units % 2 == 1)).cast("int")
    sign = F.when((n < 0) != (d < 0), -1).otherwise(1)
    return units * sign * F.lit(Decimal(1).scaleb(-scale))


def ratio(num, den, scale: int, dtype: str) -> Column:
    """``num / den`` rounded half away from zero; NULL unless ``den > 0``."""
    return F.when(col_(den) > 0, rounded_quotient(num, den, scale)).cast(dtype)


def pct(num, den, scale: int, dtype: str) -> Column:
    """``100 * num / den`` rounded half away from zero; NULL unless ``den > 0``."""
    return F.when(col_(den) > 0, rounded_quotient(num, den, scale, times=100)).cast(dtype)


def ratio_even(num, den, scale: int, dtype: str) -> Column:
    """``num / den`` rounded half-even; NULL unless ``den`` is non-zero."""
    return F.when(col_(den) != 0, rounded_quotient(num, den, scale, half_even=True)).cast(dtype)


def double_to_decimal(x, scale: int, dtype: str, places: int = 8) -> Column:
    """Round a double statistic: fix it to ``places`` decimals first, then round half up."""
    return F.round(col_(x).cast(f"decimal(38,{places})"), scale).cast(dtype)
