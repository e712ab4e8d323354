"""Gold layer: the company dimension and the two padded, surrogate-keyed facts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quarterdeck.operators import model
from quarterdeck.plans.raw import raw_tables
from quarterdeck.plans.silver import silver_frames
from quarterdeck.session import warehouse_root
from quarterdeck.sources.storage import Table

GOLD_RELATIONS = ["dim_company", "fact_results", "fact_stockprice"]


@dataclass
class GoldFrames:
    dim_company: DataFrame
    fact_results: DataFrame
    fact_stockprice: DataFrame


def gold_frames(companies: DataFrame, reports: DataFrame, prices: DataFrame) -> GoldFrames:
    """Gold relations over silver ones. Numbering the facts materialises them (checkpoint)."""
    return GoldFrames(
        dim_company=model.dim_company(companies),
        fact_results=model.fact_results(companies, reports),
        fact_stockprice=model.fact_stockprice(companies, prices),
    )


def _gold_from_source(spark: SparkSession, source_dir: str) -> GoldFrames:
    raw = raw_tables(spark, source_dir)
    s = silver_frames(raw.company_info, raw.fin_reports, raw.key_metrics)
    return gold_frames(s.companies, s.reports, s.prices)


def write_gold(spark: SparkSession, frames: GoldFrames, root: str, audit=None) -> dict[str, Table]:
    """Write the three gold relations; each switches in only once completely written."""
    tables = {}
    for name in GOLD_RELATIONS:
        table = Table(spark, f"{root}/gold/{name}")
        df = getattr(frames, name)
        if audit is not None:
            audit.write("gold", name, table, df)
        else:
            table.overwrite(df)
        tables[name] = table
    return tables


def register_gold(spark: SparkSession, tables: dict[str, Table], root: str, namespace: str = "gold") -> DataFrame:
    """Register the gold relations as views ``<namespace>.<name>`` over their current content.

    The views read the committed Parquet files, so every query of ``gold.fact_results`` sees the
    whole relation as last published.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{root}/catalog/{namespace}.db'")
    rows = []
    for name, table in tables.items():
        paths = table.paths()
        sources = " UNION ALL ".join(f"SELECT * FROM parquet.`{p}`" for p in paths)
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS {sources}")
        rows.append((name, spark.table(f"{namespace}.{name}").count()))
    return spark.createDataFrame(rows, "relation string, row_count bigint")


def gold_dim_company(spark: SparkSession, source_dir: str) -> DataFrame:
    """The company dimension built from the raw tables."""
    raw = raw_tables(spark, source_dir)
    s = silver_frames(raw.company_info, raw.fin_reports, raw.key_metrics)
    return model.dim_company(s.companies)


def gold_fact_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quarterly results fact built from the raw tables."""
    raw = raw_tables(spark, source_dir)
    s = silver_frames(raw.company_info, raw.fin_reports, raw.key_metrics)
    return model.fact_results(s.companies, s.reports)


def gold_fact_stockprice(spark: SparkSession, source_dir: str) -> DataFrame:
    """The share-price fact built from the raw tables."""
    raw = raw_tables(spark, source_dir)
    s = silver_frames(raw.company_info, raw.fin_reports, raw.key_metrics)
    return model.fact_stockprice(s.companies, s.prices)


def publish_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the gold relations and register them in the ``gold`` namespace; row count per name."""
    root = warehouse_root(spark, source_dir)
    tables = write_gold(spark, _gold_from_source(spark, source_dir), root)
    return register_gold(spark, tables, root)


def cross_fact_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Result rows whose company has no row at all in the share-price fact (padded rows count).

    Because the price fact pads every dimension company, this is empty by construction; it
    keeps the warehouse's original audit query runnable.
    """
    raw = raw_tables(spark, source_dir)
    s = silver_frames(raw.company_info, raw.fin_reports, raw.key_metrics)
    priced = model.companies_of_price_fact(s.companies, s.prices)
    return model.cross_fact_audit(model.fact_results(s.companies, s.reports), model.dim_company(s.companies), priced)


def missing_market_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reports of companies with no real share-price bar at all; padded rows on either side
    do not count."""
    return _missing_market_data(spark, source_dir, "company_id")


def missing_market_data_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reports whose company has no share-price bar for that same quarter end."""
    return _missing_market_data(spark, source_dir, "company_id", "fiscal_period")


def _missing_market_data(spark: SparkSession, source_dir: str, *keys: str) -> DataFrame:
    # Silver bars are the price fact without padding and numbering, which do not matter here.
    raw = raw_tables(spark, source_dir)
    s = silver_frames(raw.company_info, raw.fin_reports, raw.key_metrics)
    return model.missing_market_data(model.fact_results(s.companies, s.reports), s.prices, keys)
