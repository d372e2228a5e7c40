"""The row checks of the main loads, and how many raw rows fail each."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caremart.functions.dates import parse_date
from caremart.functions.frames import distinct_rows
from caremart.functions.sql_text import clean as sql_clean
from caremart.functions.text import clean_all
from caremart.operators.audit import audit_rows
from caremart.operators.quality import BLOCK, WARN


def _not_ten_digits(c: str) -> Column:
    return F.col(c).isNull() | ~F.col(c).rlike(r"^[0-9]{10}\z")


def load_audit(services: DataFrame, prescriptions: DataFrame, registry: DataFrame, staffing: DataFrame) -> DataFrame:
    """Per source and check: distinct raw rows that fail, and those that the check sets aside.

    Repeated raw rows count once; values are compared without surrounding white space.
    """
    def rows(raw):
        return clean_all(distinct_rows(raw), ("",))

    # Providers without a number fail another check; they are spread out and not counted together.
    alone = F.when(F.col("npi").isNull(), F.rand(0))
    counted = rows(registry).withColumn("_alone", alone).withColumn(
        "_same", F.count("*").over(Window.partitionBy("npi", "snapshot_date", "_alone")))
    audits = [
        audit_rows("partb_services", rows(services), [
            ("hcpcs_code_not_null", BLOCK, F.col("hcpcs_code").isNull()),
            ("rendering_npi_format", WARN, _not_ten_digits("rendering_npi"))]),
        audit_rows("partd_prescriptions", rows(prescriptions), [
            ("drug_name_not_null", BLOCK, F.col("drug_name").isNull()),
            ("prescriber_npi_format", WARN, _not_ten_digits("prescriber_npi"))]),
        audit_rows("provider_registry", counted, [
            ("npi_format", BLOCK, _not_ten_digits("npi")),
            ("npi_unique", BLOCK, F.col("npi").isNotNull() & (F.col("_same") > 1))]),
        audit_rows("staffing_days", rows(staffing), [
            ("work_date_format", WARN, parse_date("work_date", "yyyyMMdd").isNull())]),
    ]
    return reduce(DataFrame.unionByName, audits)


def _audit_sql(source: str, checks: list[tuple[str, str, str]], extra: str = "") -> str:
    parts, earlier = [], "false"
    for rule, severity, failed in checks:
        parts.append(f"""SELECT '{source}' AS source, '{rule}' AS rule_name, '{severity}' AS severity, count(*) AS rows_checked,
       count(*) FILTER (WHERE {failed}) AS failing_rows, count(*) FILTER (WHERE ({failed}) AND NOT ({earlier})) AS quarantined_rows,
       failing_rows = 0 AS passed FROM (SELECT *{extra} FROM (SELECT DISTINCT * FROM {source}))""")
        earlier += f" OR {failed}"
    return " UNION ALL ".join(parts)


def _number_sql(c: str) -> str:
    return f"NOT coalesce(regexp_full_match({sql_clean(c)}, '[0-9]{{10}}'), false)"


# Reference SQL (DuckDB, over the raw tables) of the audit.
LOAD_AUDIT_SQL = " UNION ALL ".join([
    _audit_sql("partb_services", [("hcpcs_code_not_null", BLOCK, f"{sql_clean('hcpcs_code')} IS NULL"),
                                  ("rendering_npi_format", WARN, _number_sql("rendering_npi"))]),
    _audit_sql("partd_prescriptions", [("drug_name_not_null", BLOCK, f"{sql_clean('drug_name')} IS NULL"),
                                       ("prescriber_npi_format", WARN, _number_sql("prescriber_npi"))]),
    _audit_sql("provider_registry", [("npi_format", BLOCK, _number_sql("npi")),
                                     ("npi_unique", BLOCK, f"({sql_clean('npi')} IS NOT NULL AND same > 1)")],
               f", count(*) OVER (PARTITION BY {sql_clean('npi')}, snapshot_date) AS same"),
    _audit_sql("staffing_days", [("work_date_format", WARN, f"try_strptime({sql_clean('work_date')}, '%Y%m%d') IS NULL")]),
])
