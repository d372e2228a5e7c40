"""Rule suites and quarantine, on small frames built here."""

import json

from pyspark.sql import functions as F

from caremart.operators import quality as Q
from caremart.sources import partb


def _frame(spark):
    rows = [("1234567890", "99213", "O", 2021), ("1234567890", "99213", "O", 2021),
            (None, "99214", "F", 2021), ("12345", None, "O", 2022), ("ABCDEFGHIJ", "J1100", "O", 2022)]
    return spark.createDataFrame(rows, "rendering_npi string, hcpcs_code string, place_of_service string, data_year int")


def test_suite_reports_each_rule_in_order(spark):
    suite = Q.Suite("t", (
        Q.RequiredColumns(expected=("rendering_npi", "hcpcs_code", "data_year")),
        Q.NotNull(column="hcpcs_code"),
        Q.Format(column="rendering_npi", pattern=r"^\d{10}$", severity=Q.WARN),
        Q.Unique(columns=("rendering_npi", "hcpcs_code", "place_of_service", "data_year"), rule_name="key_unique"),
        Q.RowCount(min_rows=10, max_rows=20),
        Q.NullRate(column="rendering_npi", max_rate=0.1),
        Q.ValueSet(column="place_of_service", allowed=("O",), severity=Q.WARN),
        Q.ValueRange(column="data_year", min_val=2022),
    ))
    out = {r.rule_name: r for r in suite.evaluate(_frame(spark)).collect()}
    assert list(out) == ["required_columns", "hcpcs_code_not_null", "rendering_npi_format", "key_unique",
                         "row_count_range", "rendering_npi_null_rate", "place_of_service_value_set",
                         "data_year_value_range"]
    assert out["required_columns"].metric_value == "all_present" and out["required_columns"].passed
    assert out["hcpcs_code_not_null"].rows_affected == 1 and not out["hcpcs_code_not_null"].passed
    assert out["rendering_npi_format"].rows_affected == 2
    assert out["key_unique"].rows_affected == 2
    assert out["row_count_range"].rows_affected == 5 and not out["row_count_range"].passed
    assert out["rendering_npi_null_rate"].metric_value == "0.2000" and not out["rendering_npi_null_rate"].passed
    assert out["place_of_service_value_set"].metric_value == "F"
    assert out["data_year_value_range"].rows_affected == 3
    assert all(not r.suite_passed for r in out.values())


def test_format_rule_is_skipped_when_all_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "rendering_npi string")
    out = Q.Suite("t", (Q.Format(column="rendering_npi", pattern=r"^\d{10}$"),)).evaluate(df).collect()
    assert out == []


def test_unique_treats_null_keys_as_equal(spark):
    df = spark.createDataFrame([(None, "a"), (None, "a"), ("x", "a")], "k string, v string")
    r = Q.Unique(columns=("k",)).evaluate(df).first()
    assert r.rows_affected == 2


def test_missing_column_fails_required_and_suite(spark):
    df = _frame(spark).drop("hcpcs_code")
    out = partb.rule_suite().evaluate(df).collect()
    first = out[0]
    assert first.rule_name == "required_columns" and not first.passed
    assert first.metric_value == "['hcpcs_code']"
    assert not first.suite_passed


def test_quarantine_attributes_first_rule_and_keeps_json(spark):
    raw = _frame(spark)
    kept, bad = Q.quarantine(raw.distinct(), partb.raw_row_masks(), 7, "partb",
                             reasons=partb.QUARANTINE_REASONS)
    rows = {r.row_json: r for r in bad.collect()}
    assert kept.count() + len(rows) == raw.distinct().count()
    by_rule = sorted((r.rule_name, r.reason) for r in rows.values())
    assert ("hcpcs_code_not_null", "hcpcs_code failed hcpcs_code_not_null") in by_rule
    # The row with a short NPI and no code is reported once, under the code rule.
    short = [r for r in rows.values() if json.loads(r.row_json)["rendering_npi"] == "12345"]
    assert len(short) == 1 and short[0].rule_name == "hcpcs_code_not_null"
    # NULL fields are written as null, not dropped.
    nulls = [json.loads(r.row_json) for r in rows.values() if json.loads(r.row_json)["rendering_npi"] is None]
    assert nulls and "rendering_npi" in nulls[0]
    assert all(r.run_id == 7 and r.source == "partb" for r in rows.values())


def test_quarantine_can_be_switched_off(spark):
    raw = _frame(spark)
    kept, bad = Q.quarantine(raw, partb.raw_row_masks(), 1, "partb", enabled=False)
    assert kept.count() == raw.count() and bad.count() == 0


def test_raise_if_blocked(spark):
    import pytest
    res = Q.Suite("t", (Q.NotNull(column="hcpcs_code"),)).evaluate(_frame(spark))
    with pytest.raises(Q.ValidationBlocked):
        Q.raise_if_blocked(res, "t")
    ok = Q.Suite("t", (Q.NotNull(column="data_year"),)).evaluate(_frame(spark))
    Q.raise_if_blocked(ok, "t")
    assert ok.where(F.col("passed")).count() == 1
