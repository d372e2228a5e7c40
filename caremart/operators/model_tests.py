"""Data tests on built models and marts: not-null, unique and accepted values.

``unique`` ignores NULL keys (a NULL key is never a duplicate), unlike the load-time
uniqueness rule. The single-column tests of one model run in one fused aggregation;
each uniqueness test is one keyed aggregation.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.models import store_models
from caremart.session import shared_folder

RESULT_SCHEMA = "model string, test string, column_name string, passed boolean, failures bigint"

# model -> tests: ("not_null", column), ("unique", (columns...)), ("accepted_values", column, values).
SOURCE_TESTS = {
    "taxonomy": [("not_null", "taxonomy_code"), ("unique", ("taxonomy_code",))],
    "fees": [("not_null", "hcpcs_code"), ("unique", ("hcpcs_code", "modifier", "fee_year"))],
    "drg_weights": [("not_null", "drg_code"), ("unique", ("drg_code", "fiscal_year")),
                    ("accepted_values", "drg_type", ("Medical", "Surgical"))],
    "partb_lines": [("not_null", "rendering_npi"), ("not_null", "hcpcs_code"), ("not_null", "data_year")],
    "partd_lines": [("not_null", "prescriber_npi"), ("not_null", "drug_name")],
    "providers": [("not_null", "npi"), ("unique", ("npi", "snapshot_date")),
                  ("accepted_values", "entity_type", ("Individual", "Organization"))],
    "provider_taxonomies": [("not_null", "taxonomy_code"), ("unique", ("npi", "snapshot_date", "taxonomy_slot"))],
    "geo": [("not_null", "data_year"), ("accepted_values", "bene_geo_lvl", ("National", "State", "County"))],
    "facilities": [("not_null", "ccn"), ("unique", ("ccn",))],
    "stays": [("not_null", "ccn"), ("not_null", "drg_code"), ("not_null", "data_year")],
    "cost_reports": [("not_null", "rpt_rec_num"), ("unique", ("rpt_rec_num",))],
    "staffing_days": [("not_null", "ccn"), ("not_null", "work_date")],
}
INTERMEDIATE_TESTS = {
    "active_providers": [("not_null", "npi"), ("unique", ("npi",)),
                         ("accepted_values", "gender", ("Male", "Female", "Unknown"))],
    "provider_history": [("not_null", "npi"), ("not_null", "valid_from"), ("unique", ("npi", "valid_from"))],
    "services_by_year": [("not_null", "rendering_npi"), ("unique", ("rendering_npi", "data_year"))],
    "prescriptions_by_year": [("not_null", "prescriber_npi"), ("unique", ("prescriber_npi", "data_year"))],
    "procedure_utilization": [("not_null", "hcpcs_code"), ("unique", ("hcpcs_code", "data_year"))],
    "procedure_by_specialty": [("not_null", "specialty_classification"),
                               ("unique", ("hcpcs_code", "specialty_classification", "data_year"))],
    "state_spending_benchmarks": [("not_null", "state_fips"), ("unique", ("state_fips", "data_year"))],
    "hospital_discharges": [("not_null", "ccn"), ("unique", ("ccn", "data_year"))],
}
MART_TESTS = {
    "provider_profile": [("not_null", "npi"), ("unique", ("npi",))],
    "procedure_price_variation": [("not_null", "hcpcs_code"),
                                  ("unique", ("hcpcs_code", "provider_state", "data_year"))],
    "procedure_specialty_mix": [("unique", ("hcpcs_code", "specialty_classification", "data_year"))],
    "procedure_trends": [("unique", ("hcpcs_code", "data_year"))],
    "state_health_summary": [("not_null", "state_fips"), ("unique", ("state_fips", "data_year"))],
    "state_spending_variation": [("not_null", "state_fips"), ("unique", ("state_fips", "data_year"))],
    "national_kpis": [("not_null", "data_year"), ("unique", ("data_year",))],
    "opioid_by_state": [("unique", ("state", "data_year"))],
    "opioid_prescriber_ranks": [("unique", ("prescriber_npi", "data_year"))],
    "hospital_performance": [("not_null", "ccn"), ("unique", ("ccn", "data_year"))],
    "hospital_readmissions": [("not_null", "ccn"), ("unique", ("ccn", "data_year"))],
    "hospital_charge_variation": [("not_null", "ccn"), ("not_null", "drg_code")],
    "facility_financials": [("not_null", "rpt_rec_num"), ("unique", ("rpt_rec_num",))],
    "nursing_home_staffing_quarterly": [("not_null", "ccn"), ("unique", ("ccn", "year", "quarter")),
                                        ("accepted_values", "quarter", (1, 2, 3, 4))],
}
# Models of a layer build on those of the layers before it.
MODEL_TESTS = (SOURCE_TESTS, INTERMEDIATE_TESTS, MART_TESTS)


def _single_column_tests(model: str, df: DataFrame, tests) -> DataFrame | None:
    exprs = []
    for t in tests:
        if t[0] == "not_null":
            n = F.count_if(F.col(t[1]).isNull())
        elif t[0] == "accepted_values":
            c = F.col(t[1])
            n = F.count_if(c.isNotNull() & ~c.isin(list(t[2])))
        else:
            continue
        exprs.append(F.struct(F.lit(model).alias("model"), F.lit(t[0]).alias("test"),
                              F.lit(t[1]).alias("column_name"), (n == 0).alias("passed"),
                              n.cast("bigint").alias("failures")))
    if not exprs:
        return None
    return df.agg(F.array(*exprs).alias("r")).select(F.inline("r"))


def _unique_test(model: str, df: DataFrame, columns) -> DataFrame:
    keyed = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]))
    dups = keyed.groupBy(*columns).count().where(F.col("count") > 1)
    n = F.coalesce(F.sum("count"), F.lit(0)).cast("bigint")
    return dups.agg(n.alias("failures")).select(
        F.lit(model).alias("model"), F.lit("unique").alias("test"),
        F.lit(",".join(columns)).alias("column_name"), (F.col("failures") == 0).alias("passed"), "failures")


def run_model_tests(models, layers: tuple[dict, ...] = MODEL_TESTS) -> DataFrame:
    """One result row per test of every listed model of ``models``.

    The models are first built in the shared folder, layer by layer and each from stored ones; the
    tests then read only the columns that they check.
    """
    folder = f"{shared_folder(models.spark)}/model-tests-{uuid.uuid4().hex}"
    parts = []
    for tests in layers:
        store_models(models, folder, *tests)
        for model, specs in tests.items():
            df = getattr(models, model)
            single = _single_column_tests(model, df, specs)
            if single is not None:
                parts.append(single)
            parts += [_unique_test(model, df, list(t[1])) for t in specs if t[0] == "unique"]
    return reduce(DataFrame.unionByName, parts)
