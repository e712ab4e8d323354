"""Dividends per share against prices and earnings, per company and sector."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.functions.dates import quarter_end_of_date, quarter_index
from quarterdeck.functions.text import trim_spaces
from quarterdeck.operators.analytics import HOME_CURRENCY, company_quarters
from quarterdeck.operators.ordering import asc, desc, keep_first


def announced_dividends(dividends: DataFrame, rates: DataFrame) -> DataFrame:
    """``company_id, ex_date, pln``: one dividend per company and ex-date, per share in PLN.

    The latest announcement counts; ties go to the greatest amount, then the smallest currency. The
    rate is that of the end of the ex-date's quarter. ``pln`` is NULL without an amount or a rate.
    """
    named = dividends.where(F.col("company_id").isNotNull()).withColumn("currency", F.upper(trim_spaces("currency")))
    latest = keep_first(named, ["company_id", "ex_date"], [desc("announced_at"), desc("amount_per_share"), asc("currency")])
    # One rate per currency and quarter end: a size fixed by the calendar.
    fx = F.broadcast(rates.select(F.col("currency").alias("_currency"), F.col("fiscal_eoq").alias("_eoq"), "pln_per_unit"))
    rated = latest.join(fx, (F.col("currency") == F.col("_currency")) & (quarter_end_of_date("ex_date") == F.col("_eoq")), "left")
    rate = F.when(F.col("currency") == HOME_CURRENCY, F.lit(1).cast("decimal(12,6)")).otherwise(F.col("pln_per_unit"))
    return rated.select("company_id", "ex_date", (F.col("amount_per_share") * rate).alias("pln"))


def trailing_dividends(dividends: DataFrame, rates: DataFrame, quarters: int = 4) -> DataFrame:
    """``company_id, q, dps``: dividends of the ``quarters`` calendar quarters ending with ``q``.

    NULL if one of them has no known value; quarters without any dividend have no row.
    """
    later = F.explode(F.sequence(quarter_index("ex_date"), quarter_index("ex_date") + quarters - 1))
    paid = announced_dividends(dividends, rates).select("company_id", later.alias("q"), "pln")
    total = F.when(F.count("pln") == F.count(F.lit(1)), F.sum("pln").cast("double"))
    return paid.groupBy("company_id", "q").agg(total.alias("dps"), F.lit(True).alias("_pays"))


def dividend_analysis(
    clean: DataFrame, companies: DataFrame, prices: DataFrame, shares: DataFrame, dividends: DataFrame, rates: DataFrame
) -> DataFrame:
    """Trailing dividends per share, dividend yield and payout ratio of every clean result.

    The yield relates to the share price at the quarter's end, the payout ratio to trailing earnings
    per share; each is NULL unless what it divides by is positive. ``sector_yield`` is the sector's
    (NULL as its own) dividends over its market capitalisation, over companies that have both.
    """
    close = prices.select("company_id", F.col("fiscal_period").alias("fiscal_eoq"), F.col("stock_price_close").alias("close"))
    rows = (
        company_quarters(clean, shares)
        .join(trailing_dividends(dividends, rates), ["company_id", "q"], "left")
        .join(close, ["company_id", "fiscal_eoq"], "left")
        .join(companies.select("company_id", "sector"), "company_id")
        .withColumn("dps", F.when(F.col("_pays").isNull(), F.lit(0.0)).otherwise(F.col("dps")))
    )
    cap = (F.col("close") * F.col("shares_mln")).cast("double")
    valued = F.col("dps").isNotNull() & (cap > 0)
    sectors = rows.where(valued).groupBy(F.col("sector").alias("_sector"), F.col("fiscal_eoq").alias("_eoq")).agg(
        (F.sum(F.col("dps") * F.col("shares_mln").cast("double")) / F.sum(cap)).alias("sector_yield")
    )
    same = F.col("sector").eqNullSafe(F.col("_sector")) & (F.col("fiscal_eoq") == F.col("_eoq"))
    return rows.join(sectors, same, "left").select(
        "company_id",
        "fiscal_eoq",
        "sector",
        "dps",
        F.when(F.col("close") > 0, F.col("dps") / F.col("close").cast("double")).alias("dividend_yield"),
        F.when(F.col("eps_ttm") > 0, F.col("dps") / F.col("eps_ttm")).alias("payout_ratio"),
        "sector_yield",
    )
