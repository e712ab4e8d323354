"""Bronze layer: raw company rows, report files and price files, loaded by full refresh."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarterdeck import schemas as S
from quarterdeck.plans.audit import AuditLog
from quarterdeck.sources.csv import TooManyRejects, parse_delimited
from quarterdeck.sources.storage import Table

BRONZE_TABLES = ["companies_info", "fin_reports", "key_metrics"]
BRONZE_SCHEMAS = {"companies_info": S.COMPANY_INFO, "fin_reports": S.FIN_REPORTS, "key_metrics": S.KEY_METRICS}
SUMMARY = "table_name string, rows_read bigint, rows_rejected bigint, rows_written bigint"


def bronze_tables(spark: SparkSession, root: str) -> dict[str, Table]:
    return {n: Table(spark, f"{root}/bronze/{n}", BRONZE_SCHEMAS[n]) for n in BRONZE_TABLES}


def run_bronze(
    spark: SparkSession,
    sources: dict[str, DataFrame | str],
    root: str,
    audit: AuditLog,
    max_errors: int = 10,
) -> DataFrame:
    """Refresh the three bronze tables; one summary row per table.

    Each source is either a DataFrame of rows taken as they are, or the path of a
    comma-separated file read by position with the table's declared schema, header skipped.
    A file with more than ``max_errors`` rejected lines fails the load and leaves that table as
    it was. Written rows equal the accepted source rows, repeats included.
    """
    tables = bronze_tables(spark, root)
    summary = []
    for name in BRONZE_TABLES:
        src = sources[name]
        if isinstance(src, str):
            read, rejected, written = _load_file(spark, src, name, tables[name], audit, max_errors)
        else:
            written = audit.write("bronze", name, tables[name], src.select(*BRONZE_SCHEMAS[name].fieldNames()))
            read, rejected = written, 0
        summary.append((name, read, rejected, written))
    return spark.createDataFrame(summary, SUMMARY)


def _load_file(spark: SparkSession, path: str, name: str, table: Table, audit: AuditLog, max_errors: int) -> tuple[int, int, int]:
    """Load one file in a single pass: lines read and rejected are counted as metrics of the
    staged write, and the table switches to the new rows only when the rejects are within the
    limit."""
    parsed = parse_delimited(spark, path, BRONZE_SCHEMAS[name])
    lines = Observation(f"lines_{name}_{uuid.uuid4().hex[:8]}")
    observed = parsed.observe(lines, F.count(F.lit(1)).alias("read"), F.count_if("_rejected").alias("rejected"))
    accepted = observed.where(~F.col("_rejected")).drop("_rejected")
    staged, written = audit.stage("bronze", name, table, accepted)
    read, rejected = int(lines.get["read"]), int(lines.get["rejected"])
    if rejected > max_errors:
        audit.failed("bronze", name, f"{path}: {rejected} rejected lines exceed the limit of {max_errors}")
        raise TooManyRejects(f"{path}: {rejected} rejected lines exceed the limit of {max_errors}")
    table.commit(staged)
    audit.committed("bronze", name)
    return read, rejected, written


def load_bronze_files(
    spark: SparkSession, company_rows: DataFrame, reports_csv: str, metrics_csv: str, root: str, max_errors: int = 10
) -> DataFrame:
    """Load company rows and the report and price files into the bronze layer under ``root``."""
    audit = AuditLog(spark, f"{root}/audit/load_audit")
    sources = {"companies_info": company_rows, "fin_reports": reports_csv, "key_metrics": metrics_csv}
    return run_bronze(spark, sources, root, audit, max_errors)
