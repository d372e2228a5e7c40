"""Column helpers: cleaning, identifiers, numbers, rounding, dates and state codes."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from caremart.functions import dates, geo_codes, numbers, text


def _one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("out")).first()["out"]


@pytest.mark.parametrize("raw,expected", [
    ("123456789", "0123456789"), ("  1234567890\t", "1234567890"), ("12345678901", None),
    ("12345A7890", None), ("", None), ("NA", None), (None, None), ("7", "0000000007"),
])
def test_normalize_npi(spark, raw, expected):
    assert _one(spark, text.normalize_npi, raw) == expected


@pytest.mark.parametrize("raw,width,expected", [
    ("50001", 6, "050001"), ("1234567", 6, "1234567"), ("6", 2, "06"), ("1001", 5, "01001"), (None, 3, None),
])
def test_pad_never_truncates(spark, raw, width, expected):
    assert _one(spark, lambda c: text.pad_digits(c, width), raw) == expected


def test_strip_removes_tabs_and_blank_is_null(spark):
    assert _one(spark, text.clean, "\t  CA \n") == "CA"
    assert _one(spark, text.clean, " \t ") is None


def test_zip5_takes_first_five(spark):
    assert _one(spark, text.zip5, "90210-1234") == "90210"
    assert _one(spark, text.zip5, "123456789") == "12345"


@pytest.mark.parametrize("raw,expected", [
    ("WINSTON-SALEM", "Winston-Salem"), ("o'fallon", "O'Fallon"), ("NEW YORK", "New York"), (None, None),
])
def test_title_case_capitalises_every_letter_run(spark, raw, expected):
    assert _one(spark, text.title_case, raw) == expected


def test_parse_number_through_decimal(spark):
    assert _one(spark, numbers.parse_number, "3.0") == Decimal("3.000000000000")
    assert _one(spark, numbers.parse_number, "N/A") is None
    assert _one(spark, numbers.parse_number, "nan") is None
    assert _one(spark, numbers.parse_count, "3.0") == 3
    assert _one(spark, numbers.parse_count, "3.5") is None


def test_money_text(spark):
    assert _one(spark, numbers.parse_money_text, "$12,345.67") == Decimal("12345.670000000000")
    assert _one(spark, numbers.parse_money_text, "Not Available") is None


def test_half_even_and_half_up_rounding(spark):
    df = spark.createDataFrame([(Decimal("2.125"),), (Decimal("2.135"),)], "v decimal(10,3)")
    out = df.select(numbers.round_even("v", 2, "decimal(10,2)").alias("e"),
                    numbers.round_half_up("v", 2, "decimal(10,2)").alias("u")).collect()
    assert [(r.e, r.u) for r in out] == [(Decimal("2.12"), Decimal("2.13")), (Decimal("2.14"), Decimal("2.14"))]


def test_ratio_guards_zero_and_null(spark):
    df = spark.createDataFrame([(Decimal("10"), Decimal("3")), (Decimal("1"), Decimal("0")), (None, Decimal("2"))],
                               "a decimal(10,0), b decimal(10,0)")
    out = [r.r for r in df.select(numbers.ratio("a", "b", 2, "decimal(10,2)").alias("r")).collect()]
    assert out == [Decimal("3.33"), None, None]
    pct = [r.p for r in df.select(numbers.pct("a", "b", 1, "decimal(6,1)").alias("p")).collect()]
    assert pct == [Decimal("333.3"), None, None]


def test_dates_in_mixed_layouts(spark):
    for raw in ("2020-05-03", "05/03/2020", "5/3/2020", "20200503"):
        assert str(_one(spark, dates.parse_date_any, raw)) == "2020-05-03"
    assert _one(spark, dates.parse_date_any, "bad") is None
    assert _one(spark, dates.parse_date_any, "02/30/2020") is None


def test_state_codes(spark):
    assert _one(spark, geo_codes.state_fips, "CA") == "06"
    assert _one(spark, geo_codes.state_fips, "GU") == "66"
    assert _one(spark, geo_codes.state_fips, "ZZ") is None
    assert _one(spark, geo_codes.census_region, "11") == "South"
    assert _one(spark, geo_codes.census_division, "11") == "South Atlantic"
    assert _one(spark, geo_codes.state_name, "72") is None
    assert len(geo_codes.STATE_FIPS) == 56
    assert len(geo_codes.STATE_CENSUS) == 51
