"""Share-price indices over groups of companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck.operators.analytics import shares_at_quarter_end


def price_moves(quotes: DataFrame, shares: DataFrame) -> DataFrame:
    """Each quote of ``quotes(company_id, sector, session_date, close)`` beside the company's
    previous one, however long ago, with the ``shares_mln`` in force on that earlier date.

    A company has at most one quote a day, so its timeline is bounded by the calendar.
    """
    in_force = shares_at_quarter_end(quotes.withColumnRenamed("session_date", "fiscal_eoq"), shares, keep=["sector", "close"])
    in_time = Window.partitionBy("company_id").orderBy("fiscal_eoq")
    return in_force.select(
        "company_id",
        "sector",
        F.col("fiscal_eoq").alias("session_date"),
        "close",
        F.lag("close").over(in_time).alias("previous_close"),
        F.lag("shares_mln").over(in_time).alias("shares_mln"),
    ).where("previous_close is not null")


def sector_index(quotes: DataFrame, shares: DataFrame, companies: DataFrame) -> DataFrame:
    """``sector, session_date, companies, level``: a daily index per sector, weighted by market value.

    A day's factor is the value of the companies quoted that day over their value at their previous
    quotes, both with the shares of that earlier date. So new shares, new companies and companies
    that stop trading never move the level; only prices do. It starts from 100. Quotes without a
    positive close and companies without shares take no part. A NULL sector is a sector of its own.
    """
    priced = quotes.where("stock_price_close > 0").select("company_id", "session_date", F.col("stock_price_close").alias("close"))
    moves = price_moves(priced.join(companies.select("company_id", "sector"), "company_id"), shares).where("shares_mln > 0")
    # Exact sums: equal prices give a factor of exactly 1.
    value = lambda price: F.sum(F.col("shares_mln") * F.col(price)).cast("double")
    days = moves.groupBy("sector", "session_date").agg(F.count(F.lit(1)).alias("companies"), (value("close") / value("previous_close")).alias("factor"))
    so_far = Window.partitionBy("sector").orderBy("session_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("sector", "session_date", "companies", (100 * F.exp(F.sum(F.log("factor")).over(so_far))).alias("level"))
