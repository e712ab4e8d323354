"""Silver layer: typed and cleansed companies, reports and quarterly prices.

The three tables are written as one unit: each is staged completely, the company keys are
checked, and only then do readers switch to all three, in one step. A failure or a stop anywhere
leaves the previous silver tables as they were.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck import schemas as S
from quarterdeck.operators import cleanse, keys, model
from quarterdeck.plans.audit import AuditLog
from quarterdeck.plans.raw import raw_tables
from quarterdeck.session import warehouse_root
from quarterdeck.sources.releases import ReleasedTable, Releases

SILVER_TABLES = ["companies_info", "fin_reports", "key_metrics"]


@dataclass
class SilverFrames:
    """Lazily built silver tables and their quarantined rows."""

    companies: DataFrame
    companies_quarantine: DataFrame
    reports: DataFrame
    reports_quarantine: DataFrame
    prices: DataFrame
    prices_quarantine: DataFrame


def silver_companies_frames(company_info: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = cleanse.cleanse_companies(company_info)
    accepted = rows.where(F.col("reasons").isNull()).select(*S.SILVER_COMPANIES.fieldNames())
    quarantined = rows.where(F.col("reasons").isNotNull()).select(*S.SILVER_COMPANIES.fieldNames(), "reasons")
    return accepted, quarantined


def silver_reports_frames(fin_reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = cleanse.silver_report_rows(fin_reports)
    accepted = rows.where(F.col("reasons").isNull()).drop("reasons")
    # The filing as delivered: fitting it to the silver types erases an amount that overflows.
    checked = fin_reports.withColumn("_filing", F.struct(*fin_reports.columns)).transform(cleanse.conform_reports)
    quarantined = checked.where("rejected").select("_filing.*", "reasons").transform(cleanse.derive_quarter_end)
    return accepted, quarantined


def silver_prices_frames(key_metrics: DataFrame, reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    daily = model.latest_quotes(key_metrics)
    bars = model.ohlc_rollup(daily)
    accepted = model.silver_price_rows(bars, reports)
    quarantined = model.invalid_quote_dates(key_metrics).withColumn("reasons", F.lit("invalid_date"))
    return accepted, quarantined


def silver_frames(company_info: DataFrame, fin_reports: DataFrame, key_metrics: DataFrame) -> SilverFrames:
    companies, cq = silver_companies_frames(company_info)
    reports, rq = silver_reports_frames(fin_reports)
    prices, pq = silver_prices_frames(key_metrics, reports)
    return SilverFrames(companies, cq, reports, rq, prices, pq)


def silver_tables(spark: SparkSession, root: str) -> dict[str, ReleasedTable]:
    schemas = {"companies_info": S.SILVER_COMPANIES, "fin_reports": S.SILVER_REPORTS, "key_metrics": S.SILVER_PRICES}
    releases = Releases(spark, f"{root}/silver")
    return {name: releases.table(name, schemas[name]) for name in SILVER_TABLES}


def quarantine_table(table: ReleasedTable) -> ReleasedTable:
    """The rows refused by a silver table; they switch together with it."""
    return table.releases.table(f"quarantine/{table.name}")


def run_silver(
    spark: SparkSession, company_info: DataFrame, fin_reports: DataFrame, key_metrics: DataFrame, root: str, audit: AuditLog
) -> DataFrame:
    """Build and write the silver layer from the three raw relations; one summary row per table.

    Prices are built from the reports as staged, so they see exactly the rows being written.
    """
    tables = silver_tables(spark, root)
    frames = silver_frames(company_info, fin_reports, key_metrics)
    staged: dict[str, tuple[str, int]] = {}
    quarantined: dict[str, int] = {}

    staged["companies_info"] = audit.stage("silver", "companies_info", tables["companies_info"], frames.companies)
    keys.enforce_keys(spark.read.schema(S.SILVER_COMPANIES).parquet(staged["companies_info"][0]))
    reports_stage = audit.stage("silver", "fin_reports", tables["fin_reports"], frames.reports)
    staged["fin_reports"] = reports_stage
    staged_reports = spark.read.schema(S.SILVER_REPORTS).parquet(reports_stage[0])
    prices, _ = silver_prices_frames(key_metrics, staged_reports)
    staged["key_metrics"] = audit.stage("silver", "key_metrics", tables["key_metrics"], prices)

    quarantine = {
        "companies_info": frames.companies_quarantine,
        "fin_reports": frames.reports_quarantine,
        "key_metrics": frames.prices_quarantine,
    }
    folders = {name: staged[name][0] for name in SILVER_TABLES}
    for name, df in quarantine.items():
        refused = quarantine_table(tables[name])
        folders[refused.name] = refused.stage(df)
        quarantined[name] = spark.read.parquet(folders[refused.name]).count()

    tables["companies_info"].releases.publish(folders)
    for name in SILVER_TABLES:
        audit.committed("silver", name)

    rows = [(name, staged[name][1], quarantined[name]) for name in SILVER_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, rows_quarantined bigint")


def _write_one(spark: SparkSession, root: str, name: str, accepted: DataFrame, quarantined: DataFrame) -> DataFrame:
    table = silver_tables(spark, root)[name]
    refused = quarantine_table(table)
    staged = table.stage(accepted)
    if name == "companies_info":
        keys.enforce_keys(spark.read.schema(table.schema).parquet(staged))
    table.releases.publish({name: staged, refused.name: refused.stage(quarantined)})
    return table.read()


def silver_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the silver company table (and its quarantine) from the raw company rows."""
    raw = raw_tables(spark, source_dir)
    accepted, quarantined = silver_companies_frames(raw.company_info)
    return _write_one(spark, warehouse_root(spark, source_dir), "companies_info", accepted, quarantined)


def silver_financials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the silver report table (and its quarantine) from the raw filings."""
    raw = raw_tables(spark, source_dir)
    accepted, quarantined = silver_reports_frames(raw.fin_reports)
    return _write_one(spark, warehouse_root(spark, source_dir), "fin_reports", accepted, quarantined)


def silver_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the silver quarterly price table (and quotes with invalid dates to quarantine)."""
    raw = raw_tables(spark, source_dir)
    reports, _ = silver_reports_frames(raw.fin_reports)
    accepted, quarantined = silver_prices_frames(raw.key_metrics, reports)
    return _write_one(spark, warehouse_root(spark, source_dir), "key_metrics", accepted, quarantined)


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole silver layer from the raw tables; rows written and quarantined per table."""
    raw = raw_tables(spark, source_dir)
    root = warehouse_root(spark, source_dir)
    audit = AuditLog(spark, f"{root}/audit/load_audit")
    return run_silver(spark, raw.company_info, raw.fin_reports, raw.key_metrics, root, audit)
