"""File readers, sinks and the ingest runner, on files written by the tests."""

import hashlib
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from caremart.sources import drug_concepts, files, ingest, sinks
from caremart.sources.tables import read_table


def test_read_delimited_and_rrf(spark, scratch_dir):
    path = os.path.join(scratch_dir, "states.txt")
    with open(path, "w") as fh:
        fh.write("STATE|STUSAB|STATE_NAME|STATENS\n01|AL|Alabama|01779775\n02|AK|NA|01785533\n04|AZ||01779777\n")
    df = files.read_delimited(spark, path, sep="|", columns=["STATE", "STATE_NAME", "MISSING"])
    rows = [tuple(r) for r in df.orderBy("STATE").collect()]
    assert df.columns == ["STATE", "STATE_NAME"] and rows == [("01", "Alabama"), ("02", None), ("04", None)]
    rrf = os.path.join(scratch_dir, "c.rrf")
    with open(rrf, "w") as fh:
        fh.write("1|ENG|A|\n2|ENG||\n")
    r = files.read_rrf(spark, rrf, ["id", "lat", "name"]).orderBy("id").collect()
    assert [tuple(x) for x in r] == [("1", "ENG", "A"), ("2", "ENG", None)]


def test_read_zipped_skips_directories(spark, scratch_dir):
    with zipfile.ZipFile(os.path.join(scratch_dir, "a.zip"), "w") as zf:
        zf.writestr("data/", "")
        zf.writestr("data/one.csv", "npi,name\n1234567890,A\n0987654321,B\n")
        zf.writestr("data/notes.txt", "not a member\n")
    with zipfile.ZipFile(os.path.join(scratch_dir, "b.zip"), "w") as zf:
        zf.writestr("two.csv", "name,npi\nC,1111111111\n")
    out = files.read_zipped(spark, scratch_dir, ["npi", "name"]).orderBy("npi").collect()
    assert [(r.npi, r.name, r.member) for r in out] == [
        ("0987654321", "B", "data/one.csv"), ("1111111111", "C", "two.csv"), ("1234567890", "A", "data/one.csv")]


def test_workbook_reader(spark, scratch_dir):
    from tests._xlsx_writer import write_xlsx
    write_xlsx(os.path.join(scratch_dir, "w.xlsx"), "Rates", [["notes"], ["title", "rate"], ["A", "1.5"], ["B", None]])
    by_name = files.read_workbooks(spark, scratch_dir, ["rate", "title"], sheet="Rates", header_row=2)
    assert [(r.title, r.rate) for r in by_name.orderBy("row_number").collect()] == [("A", "1.5"), ("B", None)]
    by_index = files.read_workbooks(spark, scratch_dir, ["title"], sheet=1, header_row=1)
    assert by_index.count() == 0       # the second sheet does not exist


def test_landing_manifest(spark, scratch_dir):
    root = os.path.join(scratch_dir, "raw")
    os.makedirs(os.path.join(root, "partb", "2022", "nested"))
    os.makedirs(os.path.join(root, "taxonomy"))
    payload = {"partb/2022/big.csv": b"x" * 300, "partb/2022/small.csv": b"y" * 10,
               "partb/2022/nested/huge.csv": b"z" * 900, "taxonomy/codes.csv": b"c,d\n"}
    for rel, data in payload.items():
        with open(os.path.join(root, rel), "wb") as fh:
            fh.write(data)
    out = {os.path.basename(r.path): r for r in
           files.landing_manifest(spark, root, size_bounds={"partb": (100, 1000)}).collect()}
    assert out["big.csv"].is_data_file and not out["huge.csv"].is_data_file and not out["small.csv"].is_data_file
    assert out["codes.csv"].is_data_file and out["codes.csv"].period is None
    assert out["big.csv"].sha256 == hashlib.sha256(b"x" * 300).hexdigest()
    assert out["big.csv"].size_ok and not out["small.csv"].size_ok


def test_ndc_normalisation(spark):
    df = spark.createDataFrame([("0002-1433-01",), ("12345-6789-1",), ("12345678901",), ("1234-5678",)], "v string")
    plain = [r.n for r in df.select(drug_concepts.normalize_ndc(F.col("v")).alias("n")).collect()]
    assert plain == ["00021433001", "12345678901", "12345678901", "12345678"]
    aware = [r.n for r in df.select(drug_concepts.normalize_ndc(F.col("v"), dash_aware=True).alias("n")).collect()]
    assert aware[:2] == ["00002143301", "12345678901"]


def test_drug_concepts_lowest_atom(spark, scratch_dir):
    conso = os.path.join(scratch_dir, "conso.rrf")
    with open(conso, "w") as fh:
        for cui, aui, sab, name in (("1", "20", "RXNORM", "B"), ("1", "3", "RXNORM", "A"), ("1", "1", "MTH", "Z"),
                                    ("2", "5", "RXNORM", "C")):
            fh.write("|".join([cui, "ENG", "", "", "", "", "", aui, "", "", "", sab, "SCD", cui, name, "", "N", ""])
                     + "|\n")
    sat = os.path.join(scratch_dir, "sat.rrf")
    with open(sat, "w") as fh:
        for cui, ndc in (("1", "0002-1433-01"), ("1", "00002143301"), ("2", "12345-6789-1")):
            fh.write("|".join([cui, "", "", "", "", "", "", "", "NDC", "RXNORM", ndc, "N", ""]) + "|\n")
    out = drug_concepts.load_drug_concepts(spark, conso, sat).collect()
    names = {(r.rxcui, r.drug_name) for r in out}
    assert names == {("1", "A"), ("2", "C")}
    assert sorted(r.ndc for r in out if r.rxcui == "1") == ["00002143301"]


def test_publish_versions_and_lineage(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "mart")
    df = spark.range(5).withColumnRenamed("id", "k")
    assert sinks.publish_version(df, folder, {"mart": "m"}) == 5
    first = sinks.latest_version_path(spark, folder)
    assert sinks.publish_version(df.where("k < 2"), folder) == 2
    assert sinks.latest_version_path(spark, folder) != first and os.path.exists(first.replace("file:", ""))
    assert sinks.read_latest(spark, folder).count() == 2
    assert sinks.publish_version(df.where("k < 0"), folder) == 0
    assert sinks.read_latest(spark, folder).count() == 2
    assert sinks.read_lineage(spark.read.parquet(first)) == {"mart": "m"}


def test_load_periods_replaces_only_loaded_years(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    a = spark.createDataFrame([(1, 2020), (2, 2021)], "v int, data_year int")
    sinks.load_periods(a, path)
    sinks.load_periods(spark.createDataFrame([(3, 2021)], "v int, data_year int"), path)
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, 2020), (3, 2021)]


def test_ingest_twice_is_idempotent_and_failures_are_recorded(spark, scratch_dir, small_dir):
    from caremart.operators import audit, quality
    raw = read_table(spark, small_dir, "partb_services")
    r1 = ingest.ingest(spark, ingest.partb_spec(), raw, scratch_dir, run_id=1)
    r2 = ingest.ingest(spark, ingest.partb_spec(), raw, scratch_dir, run_id=2)
    table = spark.read.parquet(os.path.join(scratch_dir, "partb"))
    assert r1.rows_loaded == r2.rows_loaded == table.count()
    assert r1.rows_loaded + r1.rows_quarantined == raw.distinct().count()
    with pytest.raises(quality.ValidationBlocked):
        ingest.ingest(spark, ingest.partb_spec(), raw.drop("hcpcs_code"), scratch_dir, run_id=3)
    runs = {r.run_id: r for r in audit.fold_runs(ingest.run_events_for_folding(
        spark.read.parquet(os.path.join(scratch_dir, "_audit", "run_events")))).collect()}
    assert runs[3].status == "failed" and runs[3].error_class == "validation" and runs[1].status == "success"
    stored = spark.read.parquet(os.path.join(scratch_dir, "_audit", "validations"))
    assert stored.where("run_id = 3").count() > 0
    fresh = sinks.read_latest(spark, os.path.join(scratch_dir, "_audit", "freshness"))
    assert fresh.groupBy("source", "period").count().where("count > 1").count() == 0


def test_marts_from_a_built_warehouse_equal_marts_from_raw(spark, scratch_dir, small_dir):
    from caremart import jobs
    from caremart.models import Models
    summary = {r.table_name: r for r in jobs.build_warehouse(spark, small_dir, scratch_dir).collect()}
    assert len(summary) == 26 and {r.status for r in summary.values()} == {"ok"}
    raw_m, wh_m = Models(spark, small_dir), Models(spark, small_dir, warehouse=scratch_dir)
    for name in ("procedure_price_variation", "national_kpis", "hospital_performance", "active_providers",
                 "procedure_trends", "facility_financials", "nursing_home_staffing_quarterly"):
        a, b = getattr(raw_m, name), getattr(wh_m, name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    published = {kind: spark.read.parquet(os.path.join(scratch_dir, "registry", kind)) for kind in ("all", "active", "archive")}
    assert published["all"].count() == published["archive"].count() == summary["load_provider_registry"].rows_written
    assert published["active"].count() == published["all"].where("is_active").count() > 0
    reasons = spark.read.parquet(os.path.join(scratch_dir, "_audit", "quarantine")).where("source = 'nppes'")
    assert {r.reason for r in reasons.select("reason").distinct().collect()} <= {"npi failed not_null", "npi failed unique"}


def test_a_table_missing_from_the_warehouse_is_an_error(spark, scratch_dir, small_dir):
    from pyspark.errors import AnalysisException

    from caremart.models import Models
    with pytest.raises(AnalysisException):
        Models(spark, small_dir, warehouse=scratch_dir).facilities.count()


def test_quoted_line_breaks_stay_in_their_field(spark, scratch_dir):
    path = os.path.join(scratch_dir, "notes.csv")
    with open(path, "w") as fh:
        fh.write('id,note\n1,"two\nlines"\n2,one\n')
    rows = files.read_delimited(spark, path, line_breaks=True).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [("1", "two\nlines"), ("2", "one")]


def test_files_are_found_by_their_address(scratch_dir):
    path = os.path.join(scratch_dir, "a b.txt")
    with open(path, "w") as fh:
        fh.write("text")
    for address in (path, f"file:{path}", f"file://{path}"):
        with files.open_file(address) as stream:
            assert stream.read() == b"text"


def test_stored_history_resumes_after_a_stop(spark, scratch_dir, odd_dir):
    from caremart.models import Models
    from caremart.operators import history
    provs = Models(spark, odd_dir).providers
    first = provs.agg(F.min("snapshot_date")).first()[0]
    folder = os.path.join(scratch_dir, "history")
    history.update_stored(provs.where(F.col("snapshot_date") == first), folder)      # stopped after one
    resumed = history.update_stored(provs, folder)
    cols = ["npi", "valid_from", "valid_to", "practice_state", "is_active", "primary_taxonomy_code"]
    batch = history.build_history(provs).select(*cols)
    assert resumed.select(*cols).exceptAll(batch).count() == 0 and batch.exceptAll(resumed.select(*cols)).count() == 0
    assert history.update_stored(provs, folder).count() == resumed.count()           # nothing new to apply


def test_staffing_and_discharge_loads(spark, scratch_dir, small_dir):
    from caremart.sources.tables import read_table
    ingest.ingest(spark, ingest.staffing_spec(), read_table(spark, small_dir, "staffing_days"), scratch_dir, 7)
    parts = {os.path.basename(p) for p in os.listdir(os.path.join(scratch_dir, "pbj"))}
    assert any(p.startswith("year=") for p in parts)
    stays = read_table(spark, small_dir, "inpatient_stays")
    r = ingest.ingest(spark, ingest.inpatient_spec(), stays, scratch_dir, 8)
    assert r.rows_loaded + r.rows_quarantined == stays.count()
    cells = read_table(spark, small_dir, "cost_report_cells")
    rep = ingest.ingest(spark, ingest.cost_reports_spec(cells), read_table(spark, small_dir, "cost_reports"), scratch_dir, 9)
    assert rep.rows_loaded == read_table(spark, small_dir, "cost_reports").count()
