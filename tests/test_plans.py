"""Physical-plan properties: pruned scans, no Cartesian products, no row-at-a-time Python."""

import inspect
import re

import pytest

from caremart import jobs

# Every job of ``caremart.jobs`` that returns a query (the publishing jobs write files).
CORE = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
              if fn.__module__ == jobs.__name__ and name not in ("export_marts", "build_warehouse", "refresh_warehouse"))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_plans_have_no_cartesian_or_python(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_marts_over_a_loaded_table_read_only_needed_columns(spark, small_dir, scratch_dir):
    # Loading de-duplicates whole raw rows, so it reads every column once; marts built
    # from the loaded table then read only the columns they use.
    import os

    from caremart.plans import procedures
    path = os.path.join(scratch_dir, "partb")
    jobs.load_partb_services(spark, small_dir).write.partitionBy("data_year").parquet(path)
    plan = _plan(procedures.utilization(spark.read.parquet(path)))
    schema = [line for line in plan.splitlines() if "FileScan parquet" in line][0].split("ReadSchema:")[1]
    assert "avg_submitted_charge" not in schema and "provider_zip5" not in schema
    assert "PartitionFilters: [isnotnull(data_year" in plan and "data_year#" in plan


def test_year_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(jobs.procedure_utilization(spark, small_dir))
    assert "PushedFilters: [IsNotNull(data_year), GreaterThanOrEqual(data_year,2020)" in plan


def test_a_lookup_scans_one_stored_mart_by_its_key(spark, small_dir):
    plan = _plan(jobs.provider_lookup(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) == 1 and "EqualTo(npi," in scans[0] and "Exchange" not in plan


def test_stored_marts_follow_the_raw_files(spark, small_dir, scratch_dir):
    import os
    import shutil

    from caremart.models import served_marts
    folder = os.path.join(scratch_dir, "raw")
    shutil.copytree(small_dir, folder)
    before = served_marts(spark, folder, "facilities").facilities
    assert served_marts(spark, folder, "facilities").facilities is before
    os.chmod(folder, 0o755)
    some = spark.read.parquet(os.path.join(small_dir, "facilities.parquet")).limit(5)
    changed = os.path.join(scratch_dir, "changed")
    some.coalesce(1).write.parquet(changed)
    part = next(f for f in os.listdir(changed) if f.startswith("part-"))
    os.replace(os.path.join(changed, part), os.path.join(folder, "facilities.parquet"))
    assert served_marts(spark, folder, "facilities").facilities.count() == 5


def test_price_ranks_are_not_ordered_in_one_task_per_code(spark, small_dir):
    plan = _plan(jobs.procedure_price_variation(spark, small_dir))
    ordered = [line for line in plan.splitlines() if "Window [" in line and "price#" in line]
    assert ordered and all("_cent#" in line for line in ordered)


@pytest.mark.parametrize("name", ["load_partb_services", "load_audit_report"])
def test_whole_rows_are_gathered_only_after_they_move(spark, small_dir, name):
    # A task that gathers whole rows as it reads them holds its whole part of the file.
    lines = _plan(getattr(jobs, name)(spark, small_dir)).splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan parquet" in line and "rendering_npi_name" in line)
    move = max(i for i, line in enumerate(lines[:scan]) if "Exchange" in line)
    assert not any("Aggregate" in line for line in lines[move:scan])


def test_whole_rows_move_to_more_partitions_when_there_is_more_input(spark):
    from caremart.functions.frames import distinct_rows
    few, many = (distinct_rows(spark.range(0, 300, 1, n).selectExpr("id % 100 as k", "id % 50 as v")) for n in (1, 6))
    parts = [int(re.search(r", (\d+)\), REPARTITION", _plan(df))[1]) for df in (few, many)]
    assert parts[1] == 6 * parts[0] and many.count() == few.count() == 100
