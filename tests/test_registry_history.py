"""Registry load, taxonomy unpivot, active providers and the SCD2 history."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from caremart.models import Models
from caremart.operators import history
from caremart.plans import providers
from caremart.sources import registry
from caremart.sources.tables import read_table

REG_COLS = ["npi", "snapshot_date", "entity_type_code", "provider_last_name", "provider_first_name",
            "provider_credential", "provider_organization_name", "provider_gender_code", "practice_city",
            "practice_state", "practice_zip_full", "taxonomy_code_1", "taxonomy_primary_switch_1",
            "taxonomy_code_2", "taxonomy_primary_switch_2", "taxonomy_code_3", "taxonomy_primary_switch_3",
            "license_number_1", "license_state_1", "enumeration_date", "last_update_date", "deactivation_date",
            "reactivation_date"]
SCHEMA = ", ".join(f"{c} {'date' if c == 'snapshot_date' else 'string'}" for c in REG_COLS)


def _reg(spark, rows):
    out = []
    for r in rows:
        base = dict.fromkeys(REG_COLS)
        base.update(r)
        out.append(tuple(base[c] for c in REG_COLS))
    return spark.createDataFrame(out, SCHEMA)


D1, D2, D3 = dt.date(2023, 1, 9), dt.date(2024, 1, 8), dt.date(2025, 1, 6)


def test_registry_conform(spark):
    raw = _reg(spark, [
        {"npi": " 123456789", "snapshot_date": D1, "entity_type_code": "1", "provider_last_name": "smith",
         "provider_first_name": "ann", "provider_credential": "MD", "practice_state": "ca ",
         "practice_zip_full": "90210-1234", "taxonomy_code_1": "A", "taxonomy_primary_switch_1": "N",
         "taxonomy_code_2": "B", "taxonomy_primary_switch_2": "Y", "enumeration_date": "05/23/2005",
         "last_update_date": "01/01/2020"},
        {"npi": "2222222222", "snapshot_date": D1, "entity_type_code": "2",
         "provider_organization_name": "Clinic", "taxonomy_code_1": "C", "enumeration_date": "01/01/2020",
         "deactivation_date": "06/01/2022", "last_update_date": "x"},
        # Ambiguous NPI: two different rows in one snapshot.
        {"npi": "3333333333", "snapshot_date": D1, "entity_type_code": "1", "last_update_date": "a"},
        {"npi": "3333333333", "snapshot_date": D1, "entity_type_code": "2", "last_update_date": "a"},
        # Exact repeat counts once.
        {"npi": "4444444444", "snapshot_date": D1, "entity_type_code": "9", "last_update_date": "a"},
        {"npi": "4444444444", "snapshot_date": D1, "entity_type_code": "9", "last_update_date": "a"},
        {"npi": "not-an-npi", "snapshot_date": D1, "last_update_date": "a"},
    ])
    load = registry.load(raw)
    rows = {r.npi: r for r in load.providers.collect()}
    assert set(rows) == {"0123456789", "2222222222", "4444444444"}
    a = rows["0123456789"]
    assert a.display_name == "SMITH, ANN MD" and a.entity_type == "Individual"
    assert a.primary_taxonomy_code == "B" and a.taxonomy_count == 2
    assert a.practice_state == "CA" and a.state_fips == "06" and a.practice_zip5 == "90210"
    assert float(a.years_since_enumeration) > 17 and a.is_active
    b = rows["2222222222"]
    assert b.display_name == "CLINIC" and not b.is_active and b.entity_type == "Organization"
    assert rows["4444444444"].display_name == "" and rows["4444444444"].entity_type is None
    assert sorted(r.rule_name for r in load.quarantined.collect()) == ["npi_not_null", "npi_unique", "npi_unique"]
    tax = registry.taxonomies(load.rows).collect()
    assert sorted((t.npi, t.taxonomy_slot, t.is_primary) for t in tax) == [
        ("0123456789", 1, False), ("0123456789", 2, True)]


def test_taxonomy_rows_equal_taxonomy_count(spark, mid_dir):
    m = Models(spark, mid_dir)
    counts = m.provider_taxonomies.groupBy("npi", "snapshot_date").count()
    active = m.providers.where("is_active and taxonomy_count > 0").select("npi", "snapshot_date", "taxonomy_count")
    j = active.join(counts, ["npi", "snapshot_date"], "full_outer")
    assert j.where(~F.col("count").eqNullSafe(F.col("taxonomy_count"))).count() == 0


def _snapshots(spark):
    base = {"entity_type_code": "1", "last_update_date": "a", "practice_state": "CA", "taxonomy_code_1": "T1"}
    rows = [
        dict(base, npi="1111111111", snapshot_date=D1),
        dict(base, npi="1111111111", snapshot_date=D2, practice_state="NY"),     # move
        dict(base, npi="1111111111", snapshot_date=D3, practice_state="NY", provider_last_name="X"),  # untracked
        dict(base, npi="2222222222", snapshot_date=D1),                          # leaves after D1
        dict(base, npi="2222222222", snapshot_date=D3),                          # returns
        dict(base, npi="3333333333", snapshot_date=D2, deactivation_date="01/01/2024"),
        dict(base, npi="3333333333", snapshot_date=D3),                          # reactivated
    ]
    return registry.load(_reg(spark, rows)).providers


def _as_set(df):
    return {(r.npi, r.valid_from, r.valid_to, r.practice_state, r.is_active) for r in df.collect()}


def test_history_periods(spark):
    hist = history.build_history(_snapshots(spark))
    assert _as_set(hist) == {
        ("1111111111", D1, D2, "CA", True), ("1111111111", D2, None, "NY", True),
        ("2222222222", D1, D2, "CA", True), ("2222222222", D3, None, "CA", True),
        ("3333333333", D2, D3, "CA", False), ("3333333333", D3, None, "CA", True)}
    assert {r.scd_id for r in hist.collect()} >= {"1111111111|2023-01-09"}


def test_replay_equals_batch_and_is_idempotent(spark, odd_dir):
    provs = Models(spark, odd_dir).providers
    batch = history.build_history(provs)
    replayed = history.replay(provs)
    assert _as_set(batch) == _as_set(replayed)
    again = history.replay(provs, replayed)
    assert _as_set(again) == _as_set(replayed)


def test_history_invariants(spark, mid_dir):
    hist = Models(spark, mid_dir).provider_history
    assert hist.groupBy("npi").agg(F.count_if(F.col("valid_to").isNull()).alias("o")).where("o > 1").count() == 0
    w = Window.partitionBy("npi").orderBy("valid_from")
    nxt = hist.withColumn("_next", F.lead("valid_from").over(w))
    assert nxt.where(F.col("_next").isNotNull() & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("_next")))
                     ).count() == 0
    assert hist.where(F.col("valid_to") <= F.col("valid_from")).count() == 0


def test_history_profile(spark):
    hist = history.build_history(_snapshots(spark))
    tax = spark.createDataFrame([("T1", "Family")], "taxonomy_code string, display_name string")
    prof = {(r.npi, r.version_number): r for r in providers.history_profile(hist, tax, D3).collect()}
    second = prof[("1111111111", 2)]
    assert second.previous_state == "CA" and second.state_changed and not second.taxonomy_changed
    assert second.is_current and second.days_in_version == (D3 - D2).days
    assert prof[("1111111111", 1)].days_in_version == (D2 - D1).days
    assert prof[("1111111111", 1)].specialty_display_name == "Family"


def test_active_providers_latest_snapshot(spark, mid_dir):
    m = Models(spark, mid_dir)
    act = m.active_providers
    latest = read_table(spark, mid_dir, "provider_registry").agg(F.max("snapshot_date")).first()[0]
    assert act.count() == m.providers.where((F.col("snapshot_date") == latest) & F.col("is_active")).count()
    assert act.select("npi").distinct().count() == act.count()
    assert set(r.gender for r in act.select("gender").distinct().collect()) <= {"Male", "Female", "Unknown"}
    assert act.where(F.col("state_fips").isin("72", "66") & F.col("census_region").isNotNull()).count() == 0
