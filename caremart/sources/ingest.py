"""Load one landed source into the warehouse with its audit trail.

``ingest`` runs: record run start -> check required headers -> rename -> evaluate the rule
suite (stored before anything can stop the load) -> stop on a failed BLOCK rule ->
quarantine failing rows -> conform -> write (replacing only the loaded periods) ->
record run finish and data freshness. A failure is recorded with its class and raised.

Audit tables are append-only Parquet under ``<warehouse>/_audit``; freshness is
published as a new version each load (latest row per source and period).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import threading
from dataclasses import dataclass, field
from functools import reduce
from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caremart.functions.frames import distinct_rows
from caremart.functions.text import clean
from caremart.operators import quality as Q
from caremart.sources.programs import conform_headers
from caremart.sources.sinks import load_periods, publish_version, read_latest, write_parquet

RUN_EVENT_SCHEMA = ("run_id bigint, source string, ts timestamp, event string, rows bigint, "
                    "file_hash string, error_class string, error_message string")


# Loads may run side by side, but a folder takes the files of one write at a time.
_AUDIT = threading.Lock()


@dataclass(frozen=True)
class SourceSpec:
    """How to load one source."""

    name: str
    required_columns: tuple
    transform: Callable[[DataFrame], DataFrame]
    suite: Q.Suite | None = None
    masks: Callable[[], list] | None = None
    aliases: dict = field(default_factory=dict)
    period_columns: tuple | None = ("data_year",)
    dedupe: bool = True
    prepare: Callable[[DataFrame], DataFrame] | None = None     # adds what the masks look at
    checked: Callable[[DataFrame], DataFrame] | None = None     # brings stripped values to the form the rules expect


@dataclass
class IngestResult:
    run_id: int
    rows_loaded: int
    rows_quarantined: int
    results: DataFrame


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def record_event(spark: SparkSession, warehouse: str, run_id: int, source: str, event: str,
                 rows: int | None = None, file_hash: str | None = None, error_class: str | None = None,
                 error_message: str | None = None) -> None:
    row = (run_id, source, _now(), event, rows, file_hash, error_class, (error_message or "")[:4000] or None)
    with _AUDIT:
        spark.createDataFrame([row], RUN_EVENT_SCHEMA).write.mode("append").parquet(f"{warehouse}/_audit/run_events")


def run_events_for_folding(events: DataFrame) -> DataFrame:
    """Stored run events in the shape ``operators.audit.fold_runs`` takes."""
    return events.select("run_id", "ts", "source", F.lit(0).alias("tiebreak"),
                         (F.col("event") == "error").alias("is_error"), F.col("rows").cast("double").alias("rows"),
                         "error_class")


def classify_failure(exc: BaseException) -> str:
    """Failure class of an exception: validation, transform, load or unknown."""
    if isinstance(exc, Q.ValidationBlocked):
        return "validation"
    name = type(exc).__name__.lower()
    if "analysis" in name or "value" in name or "type" in name:
        return "transform"
    if "io" in name or "permission" in name or "file" in name:
        return "load"
    return "unknown"


def update_freshness(spark: SparkSession, warehouse: str, source: str, periods: list, file_hash: str | None,
                     loaded_at: dt.datetime) -> int:
    """Upsert the latest hash and load time per source and period (NULL period included)."""
    folder = f"{warehouse}/_audit/freshness"
    new = spark.createDataFrame([(source, p, file_hash, loaded_at) for p in (periods or [None])],
                                "source string, period int, file_hash string, last_loaded_at timestamp")
    w = Window.partitionBy("source", "period").orderBy(F.col("last_loaded_at").desc())
    with _AUDIT:
        previous = read_latest(spark, folder)
        allrows = new if previous is None else previous.unionByName(new)
        latest = allrows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
        return publish_version(latest, folder)


def frame_hash(df: DataFrame) -> str:
    """Order-independent content hash of a frame (sum of row hashes), for change detection."""
    row = df.select(F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("h"), F.count(F.lit(1)).alias("n")).first()
    return hashlib.sha256(f"{row['h']}:{row['n']}".encode()).hexdigest()


def _period(value) -> int | None:
    """A year as it is, a date as yyyymmdd."""
    return int(f"{value:%Y%m%d}") if isinstance(value, dt.date) else value


def _reason(rule: str) -> str:
    """``<column> failed <rule>`` of a rule named ``<column>_<rule>``."""
    for kind in ("not_null", "format", "unique"):
        if rule.endswith(f"_{kind}"):
            return f"{rule.removesuffix(f'_{kind}')} failed {kind}"
    return f"row failed {rule}"


def ingest(spark: SparkSession, spec: SourceSpec, raw: DataFrame, warehouse: str, run_id: int,
           quarantine_enabled: bool = True, inputs: str | None = None) -> IngestResult:
    """Load ``raw`` into ``warehouse``. ``inputs`` describes the raw files and is stored with the table."""
    lineage = {"source": spec.name, "run_id": run_id} | ({"inputs": inputs} if inputs else {})
    record_event(spark, warehouse, run_id, spec.name, "start")
    try:
        missing = sorted(set(spec.required_columns) - set(raw.columns))
        renamed = conform_headers(raw, spec.aliases) if spec.aliases else raw
        suite = spec.suite or Q.Suite(spec.name, (Q.RequiredColumns(expected=spec.required_columns),))
        stripped = renamed.select(*[(clean(F.col(f.name)) if f.dataType.simpleString() == "string"
                                     else F.col(f.name)).alias(f.name) for f in renamed.schema.fields])
        results = suite.evaluate(spec.checked(stripped) if spec.checked and not missing else stripped).withColumns({
            "run_id": F.lit(run_id).cast("bigint"), "source": F.lit(spec.name),
            "checked_at": F.lit(_now()).cast("timestamp")})
        results = results.persist(StorageLevel.MEMORY_AND_DISK)
        with _AUDIT:
            write_parquet(results, f"{warehouse}/_audit/validations", mode="append")
        if missing:
            raise Q.ValidationBlocked(f"{spec.name}: missing required columns {missing}")
        Q.raise_if_blocked(results, spec.name)

        base = distinct_rows(renamed) if spec.dedupe else renamed
        if spec.prepare:
            base = spec.prepare(base)
        base = base.persist(StorageLevel.MEMORY_AND_DISK)
        masks = spec.masks() if spec.masks else []
        kept, bad = Q.quarantine(base, masks, run_id, spec.name, raw_columns=renamed.columns,
                                 reasons={name: _reason(name) for name, _ in masks}, enabled=quarantine_enabled)
        n_bad = 0
        if masks:
            with _AUDIT:
                n_bad = write_parquet(bad, f"{warehouse}/_audit/quarantine", mode="append")
        typed = spec.transform(kept)
        target = f"{warehouse}/{spec.name}"
        if spec.period_columns:
            rows = load_periods(typed, target, spec.period_columns, lineage=lineage)
            periods = [_period(r[0]) for r in typed.select(spec.period_columns[0]).distinct().collect()]
        else:
            rows = write_parquet(typed, target, lineage)
            periods = []
        digest = frame_hash(base)
        record_event(spark, warehouse, run_id, spec.name, "finish", rows=rows, file_hash=digest)
        update_freshness(spark, warehouse, spec.name, periods, digest, _now())
        base.unpersist()
        return IngestResult(run_id, rows, n_bad, results)
    except Exception as exc:
        record_event(spark, warehouse, run_id, spec.name, "error", error_class=classify_failure(exc),
                     error_message=str(exc))
        raise


def partb_spec(min_rows: int = 0, max_rows: int = 1 << 62) -> SourceSpec:
    from caremart.functions.text import NA_TOKENS, clean, normalize_npi
    from caremart.sources import partb

    def masks():
        return [("hcpcs_code_not_null", F.upper(clean("hcpcs_code", NA_TOKENS)).isNull()),
                ("rendering_npi_format", normalize_npi("rendering_npi").isNull())]

    return SourceSpec("partb", partb.REQUIRED_COLUMNS, partb.conform_columns,
                      suite=partb.load_suite(min_rows, max_rows), masks=masks)


def partd_spec(min_rows: int = 0, max_rows: int = 1 << 62) -> SourceSpec:
    from caremart.functions.text import NA_TOKENS, clean, normalize_npi
    from caremart.sources import partd

    def masks():
        return [("drug_name_not_null", clean("drug_name", NA_TOKENS).isNull()),
                ("prescriber_npi_format", normalize_npi("prescriber_npi").isNull())]

    return SourceSpec("partd", ("prescriber_npi", "drug_name", "data_year"), partd.conform_columns,
                      suite=partd.rule_suite(min_rows, max_rows), masks=masks)


def registry_spec() -> SourceSpec:
    """Provider registry, written by snapshot; NULL and ambiguous NPIs are quarantined."""
    from caremart.sources import registry

    def masks():
        return [("npi_not_null", F.col("npi").isNull()), ("npi_unique", F.col("_rows") > 1)]

    return SourceSpec("nppes", ("npi", "snapshot_date"), registry.conform, masks=masks,
                      period_columns=("snapshot_date",), prepare=registry.counted_rows)


def fees_spec() -> SourceSpec:
    from caremart.sources import code_sets
    return SourceSpec("rvu", ("hcpcs_code", "fee_year"), code_sets.procedure_fees, period_columns=None, dedupe=False)


def geography_spec() -> SourceSpec:
    from caremart.sources import geography
    return SourceSpec("geovar", ("bene_geo_lvl", "data_year"), geography.conform, suite=geography.rule_suite(),
                      dedupe=False, checked=lambda df: df.withColumn("bene_geo_lvl", F.initcap("bene_geo_lvl")))


def taxonomy_spec(min_rows: int = 0, max_rows: int = 1 << 62) -> SourceSpec:
    from caremart.sources import code_sets
    return SourceSpec("taxonomy", ("code", "classification"), code_sets.taxonomy_codes,
                      suite=Q.Suite("taxonomy", (Q.RequiredColumns(expected=("code", "classification")),
                                                 Q.NotNull(column="code"), Q.Unique(columns=("code",)),
                                                 Q.RowCount(min_rows=min_rows, max_rows=max_rows))),
                      period_columns=None)


def facilities_spec() -> SourceSpec:
    from caremart.sources import facilities
    return SourceSpec("pos", ("ccn",), facilities.conform_facilities,
                      suite=Q.Suite("pos", (Q.RequiredColumns(expected=("ccn",)), Q.NotNull(column="ccn"),
                                            Q.Unique(columns=("ccn",)))),
                      period_columns=None, dedupe=False,
                      checked=lambda df: df.withColumn("ccn", facilities.ccn()))


def inpatient_spec() -> SourceSpec:
    from caremart.functions.text import NA_TOKENS, clean, pad_left
    from caremart.sources import facilities

    def masks():
        given = clean("drg_code", NA_TOKENS)
        derived = F.regexp_extract(clean("drg_description"), r"^([0-9]+)", 1)
        return [("drg_code_not_null", pad_left(F.coalesce(given, F.when(derived != "", derived)), 3).isNull())]

    def transform(df):
        return facilities.load_stays(df).stays

    return SourceSpec("inpatient", ("ccn", "data_year"), transform, masks=masks, dedupe=False)


def staffing_spec() -> SourceSpec:
    """Daily staffing journal, written by year and quarter of the work date (replacing
    only the loaded quarters)."""
    from caremart.functions.dates import parse_date
    from caremart.sources import facilities

    def masks():
        return [("work_date_format", parse_date("work_date", "yyyyMMdd").isNull())]

    def transform(df):
        days = facilities.conform_staffing(df)
        return days.withColumns({"year": F.year("work_date"), "quarter": F.quarter("work_date")})

    return SourceSpec("pbj", ("ccn", "work_date"), transform, masks=masks, period_columns=("year", "quarter"))


def cost_reports_spec(cells: DataFrame) -> SourceSpec:
    """Cost report headers with their pivoted cells, one partition per data year."""
    from caremart.sources import facilities
    return SourceSpec("cost_reports", ("rpt_rec_num", "ccn"),
                      lambda reports: facilities.conform_cost_reports(reports, cells),
                      suite=Q.Suite("cost_reports", (Q.RequiredColumns(expected=("rpt_rec_num", "ccn")),
                                                     Q.NotNull(column="rpt_rec_num"))), dedupe=False)


def taxonomies_spec() -> SourceSpec:
    """Taxonomy slots of active providers; their rows are set aside by the registry's own load."""
    from caremart.sources import registry
    return SourceSpec("provider_taxonomies", ("npi", "snapshot_date"),
                      lambda raw: registry.taxonomies(registry.load(raw).rows), period_columns=("snapshot_date",), dedupe=False)


def drg_weights_spec() -> SourceSpec:
    from caremart.sources import code_sets
    return SourceSpec("msdrg", ("drg_code", "drg_title"), code_sets.drg_weights, period_columns=None, dedupe=False)


POSTACUTE_KINDS = ("SNF", "HHA", "HOSPICE")
POSTACUTE_COLUMNS = (
    "rpt_rec_num", "ccn", "report_status_code", "fiscal_year_begin", "fiscal_year_end", "total_patient_revenue",
    "total_operating_expenses", "net_income", "total_beds_available", "total_patient_days", "total_discharges",
    "operating_margin", "cost_to_charge_ratio", "data_year",
)


def postacute_reports_spec(kind: str, cells: DataFrame) -> SourceSpec:
    """Cost reports of one kind of post-acute facility, in a table of their own."""
    from caremart.sources import facilities

    def transform(reports):
        typed = facilities.conform_cost_reports(reports, cells).where(F.col("report_kind") == kind)
        return typed.withColumnRenamed("total_inpatient_days", "total_patient_days").select(*POSTACUTE_COLUMNS)

    return SourceSpec(f"cost_reports_{kind.lower()}", ("rpt_rec_num", "ccn"), transform,
                      suite=Q.Suite("cost_reports", (Q.RequiredColumns(expected=("rpt_rec_num", "ccn")),
                                                     Q.NotNull(column="rpt_rec_num"))), dedupe=False)


def enrollment_spec() -> SourceSpec:
    """Enrollment records of billing providers; those without a valid NPI are quarantined."""
    from caremart.functions.text import normalize_npi
    from caremart.sources import reference_codes
    return SourceSpec("enrollment", ("rendering_npi", "medicare_participation"), reference_codes.enrollment_records,
                      masks=lambda: [("rendering_npi_format", normalize_npi("rendering_npi", ("",)).isNull())], period_columns=None)


def ordering_spec() -> SourceSpec:
    """Providers who may order and refer; those without a valid NPI are quarantined."""
    from caremart.functions.text import normalize_npi
    from caremart.sources import reference_codes
    return SourceSpec("ordering_referring", ("npi", "provider_last_name"), reference_codes.ordering_records,
                      masks=lambda: [("npi_format", normalize_npi("npi", ("",)).isNull())], period_columns=None)


def load_tables(spark: SparkSession, loads: dict[str, tuple[SourceSpec, DataFrame]], warehouse: str, run_id: int,
                label: str) -> DataFrame:
    """Load several sources, each into its own table, and return their rows with the key of each as ``label``."""
    parts = []
    for i, (name, (spec, raw)) in enumerate(loads.items()):
        schema = spec.transform(raw).schema
        rows = ingest(spark, spec, raw, warehouse, run_id + i).rows_loaded
        # A load without rows leaves no file to read.
        table = spark.read.parquet(f"{warehouse}/{spec.name}").select(schema.names) if rows else spark.createDataFrame([], schema)
        parts.append(table.select(F.lit(name).alias(label), "*"))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


# How to load each table of a warehouse. The cost reports take their cells as a second raw table.
SPECS = {
    "partb": partb_spec, "partd": partd_spec, "geovar": geography_spec, "taxonomy": taxonomy_spec, "pos": facilities_spec,
    "nppes": registry_spec, "provider_taxonomies": taxonomies_spec, "rvu": fees_spec, "msdrg": drg_weights_spec,
    "inpatient": inpatient_spec, "pbj": staffing_spec, "cost_reports": cost_reports_spec,
}
