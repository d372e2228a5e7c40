"""Parameterised queries: argument checks, paging, ranking and lookups."""

import pytest
from pyspark.sql import functions as F

from caremart.models import Models
from caremart.plans import geography, hospitals, opioids, serving


@pytest.fixture(scope="module")
def models(spark, mid_dir):
    return Models(spark, mid_dir)


def test_top_procedures_pages(models):
    t = models.procedure_trends
    p1 = serving.top_procedures(t, 2022, "services", 1, 10).collect()
    p2 = serving.top_procedures(t, 2022, "services", 2, 10).collect()
    assert [r.position for r in p1] == list(range(1, 11)) and [r.position for r in p2] == list(range(11, 21))
    total = t.where("data_year = 2022").count()
    assert p1[0].total == total and p1[0].has_next == (10 < total)
    values = [r.total_services for r in p1 + p2]
    assert values == sorted(values, key=lambda v: (v is None, -(v or 0)))
    with pytest.raises(ValueError):
        serving.top_procedures(t, sort_by="rank")
    with pytest.raises(ValueError):
        serving.top_procedures(t, page_size=101)


def test_provider_lookup_rejects_bad_npi(models):
    with pytest.raises(ValueError):
        serving.provider_lookup(models.provider_profile, "12345")
    assert serving.provider_lookup(models.provider_profile, " 0000000000 ").count() == 0


def test_provider_compare_marks_missing(models):
    npis = [r.npi for r in models.provider_profile.select("npi").limit(2).collect()]
    out = {r.npi: r.found for r in serving.provider_compare(models.provider_profile,
                                                            npis + [" 0000000000", "0000000000"]).collect()}
    assert out == {npis[0]: True, npis[1]: True, "0000000000": False}
    with pytest.raises(ValueError):
        serving.provider_compare(models.provider_profile, [])


def test_provider_search_total_and_order(models):
    out = serving.provider_search(models.provider_profile, name="a", page=1, page_size=5).collect()
    names = [r.display_name for r in out]
    assert names == sorted(names)
    expected = models.provider_profile.where(F.lower("display_name").contains("a")).count()
    assert all(r.total == expected for r in out)


def test_rankings_are_numbered_and_bounded(models):
    assert serving.providers_by_specialty(models.provider_profile, "medicine", limit=7).count() <= 7
    with pytest.raises(ValueError):
        serving.providers_by_specialty(models.provider_profile, "medicine", limit=201)
    top = opioids.top_prescribers(models.opioid_prescriber_ranks, 2022, limit=5).collect()
    assert [r.position for r in top] == list(range(1, len(top) + 1))
    rank = geography.spending_ranking(models.state_spending_variation, 2022).collect()
    idx = [r.spending_index for r in rank]
    assert idx == sorted(idx, key=lambda v: (v is None, -(v or 0)))


def test_specialty_summary_threshold(models):
    out = serving.specialty_summary(models.provider_profile, min_providers=10).collect()
    assert all(r.provider_count >= 10 for r in out)


def test_hospital_rankings_kinds(models):
    out = hospitals.rankings(models.hospital_performance, models.hospital_charge_variation, year=2022, limit=3)
    kinds = {r.kind for r in out.collect()}
    assert kinds <= {"performance", "charges"}
    assert out.groupBy("kind").agg(F.max("position").alias("m")).where("m > 3").count() == 0


def test_procedure_detail_unknown_code(models):
    assert serving.procedure_detail(models.procedure_price_variation, models.procedure_trends, "ZZZZZ").count() == 0


def test_staging_views_are_year_bounded(spark, models):
    from caremart.plans import staging
    names = staging.register_staging(models)
    assert "stg_part_b_utilization" in names
    years = {r.data_year for r in spark.sql("SELECT DISTINCT data_year FROM stg_part_b_utilization").collect()}
    assert years <= {2020, 2021, 2022} and years
    assert spark.sql("SELECT count(*) AS c FROM stg_providers").first().c == models.providers.count()
    assert staging.year_counts(models).where("data_year < 2020 OR data_year > 2022").count() == 0


def test_financial_ranking_of_one_facility(models):
    one = models.facility_financials.select("ccn").first().ccn
    out = hospitals.financial_ranking(models.facility_financials, models.facilities, ccn=one.lstrip("0")).collect()
    assert out and all(r.ccn == one for r in out)
    assert [r.position for r in out] == list(range(1, len(out) + 1))
    years = [r.data_year for r in out]
    assert years == sorted(years, reverse=True)
    with pytest.raises(ValueError):
        hospitals.financial_ranking(models.facility_financials, models.facilities)
