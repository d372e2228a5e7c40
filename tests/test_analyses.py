"""Spending, workforce, drug, market and oversight analyses: laws and values worked out by hand.

All providers, hospitals and amounts are made up for the tests.
"""

import datetime as dt
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from caremart import jobs
from caremart.operators.networks import networks
from caremart.plans import drugs, monitoring, oversight, practice_styles, spending, workforce
from caremart.sources import load_checks
from tests.oracle import assert_same_rows

SQL = {
    "spending_concentration": spending.CONCENTRATION_SQL, "state_spending_decomposition": spending.STATE_DECOMPOSITION_SQL,
    "county_spending_variation": spending.COUNTY_VARIATION_SQL, "workforce_dynamics": workforce.DYNAMICS_SQL,
    "county_provider_supply": workforce.COUNTY_SUPPLY_SQL, "drug_spending_trends": drugs.SPENDING_TRENDS_SQL,
    "generic_drug_use": drugs.GENERIC_USE_SQL,
    "deactivated_provider_activity": oversight.DEACTIVATED_ACTIVITY_SQL,
    "provider_outliers": oversight.OUTLIERS_SQL, "telehealth_adoption": monitoring.TELEHEALTH_SQL, "yearly_trend_alerts": monitoring.ALERTS_SQL, "load_audit_report": load_checks.LOAD_AUDIT_SQL,
}


@pytest.mark.parametrize("name", SQL)
def test_jobs_match_reference_sql(spark, odd_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), SQL[name], odd_dir)


def lines(spark, rows):
    return spark.createDataFrame(rows, "rendering_npi string, data_year int, total_medicare_payment decimal(18,2)").withColumn("entity_type", F.lit("I"))


def test_concentration_of_payments(spark):
    # Payments 0, 0, 10 and 90; the null counts as 0.
    rows = [("a", 2020, D(0)), ("b", 2020, None), ("c", 2020, D(4)), ("c", 2020, D(6)), ("d", 2020, D(90)), ("e", 2021, D(0))]
    out = {r.data_year: r for r in spending.concentration(lines(spark, rows)).collect()}
    r = out[2020]
    # ((-3) 0 + (-1) 0 + 1 x 10 + 3 x 90) / (4 x 100)
    assert (r.provider_count, r.total_payments, r.median_payment, r.gini, r.top_1_share, r.top_25_share) == (
        4, D(100), D(5), D("0.7"), D("0.9"), D("0.9"))
    assert out[2021].gini is None and out[2021].median_payment == 0 and out[2021].top_1_share is None
    equal = spending.concentration(lines(spark, [(str(i), 2020, D("12.34")) for i in range(100)])).first()
    assert (equal.gini, equal.top_1_share, equal.top_25_share) == (0, D("0.01"), D("0.25"))


def test_effects_add_up_to_the_difference(spark):
    claims = [("06", "A", 100, 1000), ("06", "B", 10, 500), ("48", "A", 100, 800), ("48", "B", 40, 2400), ("99", "A", 5, 5)]
    rows = spark.createDataFrame([(s, 2020, c, D(n), D(p)) for s, c, n, p in claims],
                                 "state_fips string, data_year int, hcpcs_code string, number_of_services decimal(12,1), "
                                 "total_medicare_payment decimal(18,2)").withColumn("entity_type", F.lit("I"))
    geo = spark.createDataFrame([("State", "06", 2020, 100), ("State", "48", 2020, 50), ("State", "01", 2020, 50), ("State", "99", 2020, None)],
                                "bene_geo_lvl string, state_fips string, data_year int, total_beneficiaries_ffs long")
    out = {r.state_fips: r for r in spending.state_decomposition(rows, geo).collect()}
    assert set(out) == {"06", "48"}
    # The nation pays 4,700 for 200 people; code A costs 9 and code B 58 on average.
    assert out["06"].payment_per_beneficiary == 15 and out["06"].national_payment_per_beneficiary == D("23.5")
    assert out["06"].price_effect == D("0.2")
    for r in out.values():
        difference = r.payment_per_beneficiary - r.national_payment_per_beneficiary
        assert abs(r.price_effect + r.utilization_effect + r.mix_effect - difference) <= D("0.03")


def test_workforce_keeps_last_known_details(spark):
    d = dt.date
    rows = [("a", d(2022, 1, 1), "Individual", "TX", "X", d(2019, 5, 1), None), ("a", d(2024, 1, 1), None, None, None, None, d(2023, 2, 1)),
            ("b", d(2024, 1, 1), None, "TX", "X", d(2021, 5, 1), None), ("c", d(2024, 1, 1), "Organization", "TX", "X", d(2019, 5, 1), None),
            ("d", d(2024, 1, 1), None, None, None, None, None), ("e", d(2024, 1, 1), "Individual", None, "?", d(2024, 1, 1), None)]
    providers = spark.createDataFrame(rows, "npi string, snapshot_date date, entity_type string, practice_state string, "
                                            "primary_taxonomy_code string, enumeration_date date, deactivation_date date")
    taxonomy = spark.createDataFrame([("X", "Physicians")], "taxonomy_code string, grouping string")
    out = workforce.dynamics(providers, taxonomy).collect()
    assert len(out) == 7 and {tuple(r) for r in out} == {(None, None, 2024, 1, 0, 1, 1)} | {
        ("TX", "Physicians", *r) for r in [(2019, 1, 0, 1, 1), (2020, 0, 0, 0, 1), (2021, 1, 0, 1, 2), (2022, 0, 0, 0, 2), (2023, 0, 1, -1, 1), (2024, 0, 0, 0, 1)]}


def test_activity_counts_only_between_deactivation_and_return(spark):
    d = dt.date
    providers = spark.createDataFrame(
        [("a", d(2024, 1, 1), d(2019, 6, 1), d(2022, 3, 1)), ("b", d(2024, 1, 1), d(2019, 6, 1), d(2018, 1, 1)),
         ("c", d(2023, 1, 1), d(2019, 6, 1), None), ("c", d(2024, 1, 1), None, None)],
        "npi string, snapshot_date date, deactivation_date date, reactivation_date date")
    services = spark.createDataFrame([(n, y, D(5) if y != 2021 else None) for n in "abc" for y in range(2019, 2024)],
                                     "rendering_npi string, data_year int, total_medicare_payment decimal(18,2)")
    none = spark.createDataFrame([], "prescriber_npi string, data_year int, total_drug_cost decimal(18,2)")
    out = {(r.npi, r.data_year): r.amount for r in oversight.activity_while_deactivated(providers, services, none).collect()}
    assert out == {("a", 2020): 5, ("a", 2021): None, ("b", 2020): 5, ("b", 2021): None, ("b", 2022): 5, ("b", 2023): 5}


def test_outliers_among_peers(spark):
    values = [10] * 9 + [110]
    services = spark.createDataFrame([(str(i), 2020, "GP", D(v)) for i, v in enumerate(values)] + [("x", 2020, "SOLO", D(7)), ("y", 2020, None, D(7))],
                                     "rendering_npi string, data_year int, provider_type string, payment_per_beneficiary decimal(18,2)")
    none = spark.createDataFrame([], "prescriber_npi string, data_year int, specialty string, cost_per_claim decimal(18,2)")
    out = {r.npi: r for r in oversight.outliers(services, none).collect()}
    # Mean 20, sample deviation 31.6228.
    assert out["9"].z_score == D("2.8460") and out["9"].is_outlier and out["0"].z_score == D("-0.3162") and out["0"].peer_mean == 20
    assert out["x"].z_score is None and not out["x"].is_outlier and "y" not in out


def test_networks_are_connected_groups(spark):
    random.seed(9)
    links = [(f"{random.randrange(400):03d}", f"{random.randrange(400):03d}") for _ in range(230)]
    links += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(100)] + [("hub", f"h{i}") for i in range(300)] + [("x", "x"), ("x", None)]
    names = {n: n for link in links for n in link if n}
    for _ in range(len(names)):
        changed = False
        for a, b in links:
            if b and names[a] != names[b]:
                names[a] = names[b] = min(names[a], names[b])
                changed = True
        if not changed:
            break
    assert dict(networks(spark.createDataFrame(links, "a string, b string")).collect()) == names
    assert networks(spark.createDataFrame([], "a string, b string")).count() == 0


def test_referral_networks(spark):
    s1, s2, s3, r1, r2, r3 = (str(n) * 10 for n in (1, 2, 3, 4, 5, 6))
    rows = [(s1, r1, "10", "9.00", 2020), (s1, r1, "10", "9.00", 2020), (s1, r2, "1", "10", 2021), (s2, r2, " 2 ", "50", 2020), (s2, r3, "1", "5", 2020),
            (s3, r3, "NA", "5", 2020), (s3, None, "9", "5", 2020)]
    table = spark.createDataFrame(rows, "supplier_npi string, referring_npi string, number_of_services string, avg_medicare_payment string, data_year int")
    # The repeated row counts once, so the second provider brings a tenth of the first supplier's payments.
    assert [tuple(r) for r in oversight.referral_networks(table).collect()] == [(s1, 2, 2, 3, D("200.00"))]


def test_practice_styles_are_compact(spark):
    random.seed(4)
    names = practice_styles.TOTALS + practice_styles.PERCENTAGES
    centres = [[random.uniform(0, 90) for _ in names] for _ in range(6)]
    rows = [(str(i), *[max(c + random.gauss(0, 2), 0.0) for c in centres[i % 6][:-1]], 3.0) for i in range(120)]
    people = spark.createDataFrame(rows, "npi string, " + ", ".join(f"{c} double" for c in names))
    placed = practice_styles.scaled(people)
    assert {r.position[-1] for r in placed.collect()} == {0.0}          # the last feature is constant
    styles = {r.npi: r.style for r in practice_styles.styles(placed).collect()}
    assert len(set(styles.values())) == 6 and all(styles[str(i)] == styles[str(i % 6)] for i in range(120))
    assert {r.provider_count for r in practice_styles.report(practice_styles.styles(placed)).collect()} == {20}
    few = practice_styles.styles(practice_styles.scaled(people.where("npi in ('1', '2')"))).collect()
    assert len({r.style for r in few}) == 2 and practice_styles.styles(practice_styles.scaled(people.limit(0))).count() == 0
