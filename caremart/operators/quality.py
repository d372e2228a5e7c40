"""Data-quality rules, rule suites and quarantine.

A rule produces one result row: rule_name, severity (BLOCK, WARN or INFO), passed,
metric_value, threshold and rows_affected. Row-level rules also define a *mask*, the
boolean Column that marks failing rows, which quarantine uses to set rows aside.

All rules of a suite that only need counts are evaluated in **one fused aggregation**
(one scan, partial aggregation on every executor). Uniqueness needs a keyed shuffle and
referential integrity a join; each runs as its own small job. The column-presence check
reads only the schema and runs before any row is scanned.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK, WARN, INFO = "BLOCK", "WARN", "INFO"

RESULT_SCHEMA = ("rule_name string, severity string, passed boolean, metric_value string, "
                 "threshold string, rows_affected bigint")
RESULT_COLUMNS = ["rule_name", "severity", "passed", "metric_value", "threshold", "rows_affected"]


class ValidationBlocked(RuntimeError):
    """Raised after results are stored when a BLOCK rule failed."""


def _as_col(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def _result(rule_name, severity, passed, metric_value, threshold, rows_affected, skip=None) -> Column:
    lit = _as_col
    fields = [
        lit(rule_name).cast("string").alias("rule_name"),
        lit(severity).cast("string").alias("severity"),
        lit(passed).cast("boolean").alias("passed"),
        lit(metric_value).cast("string").alias("metric_value"),
        lit(threshold).cast("string").alias("threshold"),
        lit(rows_affected).cast("bigint").alias("rows_affected"),
        (lit(skip) if skip is not None else F.lit(False)).alias("_skip"),
    ]
    return F.struct(*fields)


@dataclass(frozen=True)
class Rule:
    """Base class: a named rule with a severity."""

    severity: str

    @property
    def name(self) -> str:
        raise NotImplementedError

    def result(self) -> Column:
        """Aggregate expression producing the result struct (for fused rules)."""
        raise NotImplementedError

    def mask(self) -> Column | None:
        """Row-level failure mask, or None when the rule does not quarantine."""
        return None

    fused = True


@dataclass(frozen=True)
class NotNull(Rule):
    column: str = ""
    severity: str = BLOCK

    @property
    def name(self):
        return f"{self.column}_not_null"

    def mask(self):
        return F.col(self.column).isNull()

    def result(self):
        n = F.count_if(self.mask())
        return _result(self.name, self.severity, n == 0, n, "0", n)


@dataclass(frozen=True)
class Format(Rule):
    """Non-NULL values must match ``pattern`` from the start of the text.

    No result row is produced when every value is NULL.
    """

    column: str = ""
    pattern: str = ""
    severity: str = BLOCK
    # When true, NULL values fail as well (used by quarantine of identifiers).
    null_fails: bool = False

    @property
    def name(self):
        return f"{self.column}_format"

    def mask(self):
        c = F.col(self.column)
        bad = ~c.rlike(f"^(?:{self.pattern})")
        if self.null_fails:
            return c.isNull() | bad
        return c.isNotNull() & bad

    def result(self):
        c = F.col(self.column)
        n = F.count_if(c.isNotNull() & ~c.rlike(f"^(?:{self.pattern})"))
        return _result(self.name, self.severity, n == 0, n, f"pattern={self.pattern}", n,
                       skip=F.count(c) == 0)


@dataclass(frozen=True)
class RowCount(Rule):
    min_rows: int = 0
    max_rows: int = 1 << 62
    severity: str = WARN

    @property
    def name(self):
        return "row_count_range"

    def result(self):
        n = F.count(F.lit(1))
        ok = n.between(self.min_rows, self.max_rows)
        return _result(self.name, self.severity, ok, n, f"[{self.min_rows:,}, {self.max_rows:,}]",
                       F.when(ok, F.lit(0)).otherwise(n))


@dataclass(frozen=True)
class NullRate(Rule):
    column: str = ""
    max_rate: float = 0.0
    severity: str = WARN

    @property
    def name(self):
        return f"{self.column}_null_rate"

    def result(self):
        nulls = F.count_if(F.col(self.column).isNull())
        total = F.count(F.lit(1))
        rate = F.when(total > 0, F.bround(nulls.cast("decimal(20,0)") / total, 4)).otherwise(F.lit(0))
        rate = rate.cast("decimal(10,4)")
        # The share itself is compared; only the reported metric is rounded.
        return _result(self.name, self.severity, nulls <= F.lit(Decimal(str(self.max_rate))) * total,
                       F.format_number(rate, 4).alias("m"), f"<={self.max_rate:.4f}", nulls)


@dataclass(frozen=True)
class ValueSet(Rule):
    column: str = ""
    allowed: tuple = ()
    severity: str = BLOCK

    @property
    def name(self):
        return f"{self.column}_value_set"

    def mask(self):
        c = F.col(self.column)
        return c.isNotNull() & ~c.isin(list(self.allowed))

    def result(self):
        n = F.count_if(self.mask())
        # The ten smallest offending values, as the metric.
        offenders = F.slice(F.array_sort(F.collect_set(F.when(self.mask(), F.col(self.column)))), 1, 10)
        metric = F.when(n == 0, F.lit("all_valid")).otherwise(F.array_join(offenders, ", "))
        return _result(self.name, self.severity, n == 0, metric, ", ".join(sorted(map(str, self.allowed))), n)


@dataclass(frozen=True)
class ValueRange(Rule):
    """Numeric values outside optional inclusive bounds; non-numbers are ignored. No mask."""

    column: str = ""
    min_val: float | None = None
    max_val: float | None = None
    severity: str = WARN

    @property
    def name(self):
        return f"{self.column}_value_range"

    def result(self):
        x = F.nanvl(F.col(self.column).cast("string").try_cast("double"), F.lit(None).cast("double"))
        bad = F.lit(False)
        if self.min_val is not None:
            bad = bad | (x < self.min_val)
        if self.max_val is not None:
            bad = bad | (x > self.max_val)
        n = F.count_if(F.coalesce(bad, F.lit(False)))
        return _result(self.name, self.severity, n == 0, n, f"[{self.min_val}, {self.max_val}]", n)


@dataclass(frozen=True)
class Unique(Rule):
    """Counts every row of a key that occurs more than once; NULL keys compare equal."""

    columns: tuple = ()
    severity: str = BLOCK
    rule_name: str | None = None
    fused = False

    @property
    def name(self):
        return self.rule_name or f"{'_'.join(self.columns)}_unique"

    def evaluate(self, df: DataFrame) -> DataFrame:
        dup = (df.groupBy(*self.columns).count().where(F.col("count") > 1)
                 .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n")))
        n = F.col("n")
        return dup.select(F.inline(F.array(_result(self.name, self.severity, n == 0, n, "0", n))))


@dataclass(frozen=True)
class RequiredColumns(Rule):
    """All expected columns exist; evaluated from the schema alone."""

    expected: tuple = ()
    severity: str = BLOCK
    fused = False

    @property
    def name(self):
        return "required_columns"

    def missing(self, df: DataFrame) -> list[str]:
        return sorted(set(self.expected) - set(df.columns))

    def evaluate(self, df: DataFrame) -> DataFrame:
        missing = self.missing(df)
        spark = df.sparkSession
        row = ("required_columns", self.severity, not missing,
               str(missing) if missing else "all_present", str(list(self.expected)),
               len(missing))
        return spark.createDataFrame([row], RESULT_SCHEMA)


@dataclass(frozen=True)
class Suite:
    """An ordered list of rules run against one frame."""

    source: str
    rules: tuple = field(default_factory=tuple)

    def evaluate(self, df: DataFrame) -> DataFrame:
        """One result row per rule in rule order, plus ``suite_passed`` on every row."""
        parts = []
        fused = [(i, r) for i, r in enumerate(self.rules) if r.fused]
        present = set(df.columns)
        runnable_fused = [(i, r) for i, r in fused if _columns_of(r) <= present]
        if runnable_fused:
            structs = [F.struct(F.lit(i).alias("_order"), r.result().alias("r")) for i, r in runnable_fused]
            agg = df.agg(F.array(*structs).alias("rs"))
            parts.append(agg.select(F.inline("rs")).select("_order", "r.*"))
        for i, r in enumerate(self.rules):
            if r.fused:
                continue
            if isinstance(r, Unique) and not set(r.columns) <= present:
                continue
            res = r.evaluate(df).withColumn("_skip", F.lit(False)) if isinstance(r, RequiredColumns) \
                else r.evaluate(df)
            parts.append(res.select(F.lit(i).alias("_order"), *RESULT_COLUMNS, "_skip"))
        out = reduce(DataFrame.unionByName, parts).where(~F.col("_skip"))
        blocked = F.max(F.when((F.col("severity") == BLOCK) & ~F.col("passed"), 1).otherwise(0)).over(
            _whole_frame())
        return (out.withColumn("suite_passed", blocked == 0)
                   .orderBy("_order").drop("_order", "_skip"))

    def masks(self) -> list[tuple[str, Column]]:
        return [(r.name, r.mask()) for r in self.rules if r.mask() is not None]


def _whole_frame():
    from pyspark.sql import Window
    return Window.partitionBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _columns_of(rule: Rule) -> set[str]:
    cols = set()
    for attr in ("column",):
        v = getattr(rule, attr, None)
        if v:
            cols.add(v)
    return cols


def raise_if_blocked(results: DataFrame, source: str) -> None:
    """Raise ``ValidationBlocked`` when a BLOCK rule failed (after results were stored)."""
    failed = (results.where((F.col("severity") == BLOCK) & ~F.col("passed"))
                     .select("rule_name").collect())
    if failed:
        names = ", ".join(r.rule_name for r in failed)
        raise ValidationBlocked(f"validation blocked for {source}: {names}")


def first_failing_rule(masks: list[tuple[str, Column]]) -> Column:
    """Name of the first rule (in suite order) whose mask marks the row, else NULL."""
    return F.coalesce(*[F.when(F.coalesce(m, F.lit(False)), F.lit(name)) for name, m in masks]) \
        if masks else F.lit(None).cast("string")


def quarantine(df: DataFrame, masks: list[tuple[str, Column]], run_id: int, source: str,
               raw_columns: list[str] | None = None, reasons: dict[str, str] | None = None,
               enabled: bool = True) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (kept rows, quarantined rows).

    Each failing row is kept once, under the first rule it fails, with the raw row as a
    JSON object (NULL fields written as null). When ``enabled`` is false nothing is set
    aside and the quarantine frame is empty.
    """
    raw_columns = raw_columns or df.columns
    rule = first_failing_rule(masks)
    tagged = df.withColumn("_rule", rule)
    if not enabled:
        empty = tagged.where(F.lit(False))
        return df, _quarantine_rows(empty, run_id, source, raw_columns, reasons)
    kept = tagged.where(F.col("_rule").isNull()).drop("_rule")
    bad = tagged.where(F.col("_rule").isNotNull())
    return kept, _quarantine_rows(bad, run_id, source, raw_columns, reasons)


def _quarantine_rows(bad: DataFrame, run_id: int, source: str, raw_columns, reasons) -> DataFrame:
    reasons = reasons or {}
    reason = F.coalesce(
        F.try_element_at(F.create_map(*[x for k, v in reasons.items() for x in (F.lit(k), F.lit(v))]),
                         F.col("_rule")) if reasons else F.lit(None).cast("string"),
        F.concat(F.lit("Failed validation rule: "), F.col("_rule")))
    row_json = F.to_json(F.struct(*[F.col(c) for c in raw_columns]), {"ignoreNullFields": "false"})
    cols = [F.lit(run_id).cast("bigint").alias("run_id"), F.lit(source).alias("source"),
            F.col("_rule").alias("rule_name"), reason.alias("reason"), row_json.alias("row_json")]
    if "data_year" in bad.columns:
        cols.append(F.col("data_year").cast("int").alias("data_year"))
    else:
        cols.append(F.lit(None).cast("int").alias("data_year"))
    return bad.select(*cols)


def empty_results(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], RESULT_SCHEMA)


# ----------------------------------------------------------- referential integrity
def referential_integrity(df: DataFrame, column: str, parent: DataFrame, parent_column: str,
                          min_match_rate: float, severity: str = WARN) -> tuple[DataFrame, DataFrame]:
    """Share of non-NULL ``column`` values found in the parent, and the rows to set aside.

    Returns (one result row, ``df`` with a boolean ``_orphan`` column). Orphans are
    marked only when the rate fails, so a passing check sets nothing aside. The parent's
    distinct keys are joined once; values are counted per key first so a hot key moves
    one row.
    """
    keys = parent.select(F.col(parent_column).alias("_k")).where(F.col("_k").isNotNull()).distinct() \
        .withColumn("_found", F.lit(True))
    per_key = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    j = per_key.join(keys, "_k", "left")
    total = F.coalesce(F.sum("_n"), F.lit(0))
    found = F.coalesce(F.sum(F.when(F.col("_found"), F.col("_n"))), F.lit(0))
    rate = F.when(total > 0, F.bround(found.cast("decimal(20,0)") / total, 4)).otherwise(F.lit(1)).cast("decimal(10,4)")
    name = f"{column}_referential_integrity"
    enough = found >= F.lit(Decimal(str(min_match_rate))) * total
    result = j.agg(rate.alias("rate"), enough.alias("enough"), (total - found).alias("unmatched")).select(F.inline(F.array(_result(
        name, severity, F.col("enough"), F.format_number(F.col("rate"), 4),
        f">={min_match_rate:.4f}", F.col("unmatched"))))).drop("_skip")
    marked = df.join(keys.select(F.col("_k").alias(column), "_found"), column, "left")
    fail_flag = result.select((~F.col("passed")).cast("int").alias("_f")).agg(F.max("_f")).scalar()
    marked = marked.withColumn("_orphan", F.col(column).isNotNull() & F.col("_found").isNull() & (fail_flag == 1)) \
        .drop("_found")
    return result, marked


# ------------------------------------------------------------------- contracts
@dataclass(frozen=True)
class Contract:
    """Expected raw headers of a published file: required and optional columns, row bounds."""

    source: str
    required: tuple
    optional: tuple = ()
    min_rows: int = 0
    max_rows: int = 1 << 62


def validate_contract(df: DataFrame, contract: Contract) -> DataFrame:
    """Check raw headers against a contract before any renaming.

    Missing required headers block; unexpected headers (the first ten, sorted) and
    non-text columns warn; the row count is checked against the contract's bounds.
    """
    spark = df.sparkSession
    cols = set(df.columns)
    missing = sorted(set(contract.required) - cols)
    unexpected = sorted(cols - set(contract.required) - set(contract.optional))
    typed = sorted(f.name for f in df.schema.fields if f.dataType.simpleString() != "string")
    rows = [
        ("contract_required_columns", BLOCK, not missing, str(missing) if missing else "all_present",
         str(list(contract.required)), len(missing)),
        ("contract_unexpected_columns", WARN, not unexpected, str(unexpected[:10]) if unexpected else "none",
         "[]", len(unexpected)),
        ("contract_column_types", WARN, not typed, str(typed[:10]) if typed else "all_text", "string", len(typed)),
    ]
    head = spark.createDataFrame(rows, RESULT_SCHEMA)
    bounds = Suite(contract.source, (RowCount(min_rows=contract.min_rows, max_rows=contract.max_rows),)).evaluate(df)
    return head.unionByName(bounds.drop("suite_passed"))
