"""Service-line load: cleaning, totals from averages, quarantine and the load laws."""

from decimal import Decimal

from pyspark.sql import functions as F

from caremart import jobs
from caremart.sources import partb
from caremart.sources.partb import PARTB_LINES_SQL
from caremart.sources.tables import read_table
from caremart.operators import quality as Q
from tests.oracle import assert_same_rows

RAW_SCHEMA = ", ".join(f"{c} string" for c in partb.RAW_COLUMNS[:-1]) + ", data_year int"


def _raw(spark, rows):
    full = []
    for r in rows:
        base = dict.fromkeys(partb.RAW_COLUMNS)
        base.update(r)
        full.append(tuple(base[c] for c in partb.RAW_COLUMNS))
    return spark.createDataFrame(full, RAW_SCHEMA)


def test_totals_from_unrounded_averages(spark):
    raw = _raw(spark, [
        {"rendering_npi": "\t123456789 ", "hcpcs_code": "99213 ", "number_of_services": "150",
         "avg_medicare_payment": "125.50", "avg_submitted_charge": "68.00", "provider_state": "ca",
         "data_year": 2022},
        # 12.345 x 1.5 = 18.5175 -> 18.52 from the unrounded average (12.34 x 1.5 would give 18.51).
        {"rendering_npi": "1234567890", "hcpcs_code": "j1100", "number_of_services": "1.5",
         "avg_medicare_payment": "12.345", "avg_submitted_charge": "0.1235", "data_year": 2022},
        {"rendering_npi": "1234567890", "hcpcs_code": "j1101", "number_of_services": "NA",
         "avg_medicare_payment": "3.333333333", "data_year": 2022},
    ])
    out = {r.hcpcs_code: r for r in partb.load(raw).lines.collect()}
    a = out["99213"]
    assert a.rendering_npi == "0123456789" and a.provider_state == "CA" and a.state_fips == "06"
    assert a.total_medicare_payment == Decimal("18825.00")
    assert a.total_submitted_charge == Decimal("10200.00")
    b = out["J1100"]
    assert b.avg_medicare_payment == Decimal("12.34")          # half-even at the stored scale
    assert b.total_medicare_payment == Decimal("18.52")        # from the unrounded 12.345
    c = out["J1101"]
    assert c.number_of_services is None and c.total_medicare_payment is None


def test_load_laws_on_odd_rows(spark, odd_dir):
    raw = read_table(spark, odd_dir, "partb_services")
    load = partb.load(raw)
    loaded, quarantined = load.lines.count(), load.quarantined.count()
    assert loaded + quarantined == raw.distinct().count()
    assert load.lines.where(F.col("rendering_npi").isNull() | F.col("hcpcs_code").isNull()).count() == 0


def test_loading_twice_gives_the_same_table(spark, small_dir):
    raw = read_table(spark, small_dir, "partb_services")
    once = partb.load(raw).lines
    twice = partb.load(raw.unionByName(raw)).lines
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_lines_match_reference_sql(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        assert_same_rows(jobs.load_partb_services(spark, folder), PARTB_LINES_SQL, folder)


def test_validate_rules_contract_shape(spark, mid_dir):
    out = jobs.validate_partb_rules(spark, mid_dir).collect()
    assert [r.rule_name for r in out] == ["required_columns", "hcpcs_code_not_null", "rendering_npi_format",
                                          "key_unique", "row_count_range", "avg_medicare_payment_null_rate"]
    by = {r.rule_name: r for r in out}
    assert by["row_count_range"].rows_affected == 0
    assert len(by["avg_medicare_payment_null_rate"].metric_value.split(".")[1]) == 4
    assert len({r.suite_passed for r in out}) == 1


def test_quarantine_rows_law(spark, mid_dir):
    raw = read_table(spark, mid_dir, "partb_services")
    bad = jobs.quarantine_partb_rows(spark, mid_dir)
    kept, _ = Q.quarantine(raw.distinct(), partb.raw_row_masks(), -1, "partb")
    assert bad.count() + kept.count() == raw.distinct().count()
    assert bad.select("row_json").distinct().count() == bad.count()
