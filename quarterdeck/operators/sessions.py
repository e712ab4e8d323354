"""Daily quotes held against trades and against the trading calendar."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def reconcile_quotes(daily: DataFrame, bars: DataFrame, tolerance: Decimal = Decimal("0.02")) -> DataFrame:
    """Closing quotes of ``daily`` against the last trades in ``bars``, per company and session.

    Covers the days from the first to the last bar. ``status`` is ``no_quote``, ``no_trades``,
    ``differs`` (by more than the share ``tolerance`` of the traded price) or ``agrees``.
    """
    first, last = (bars.select(f("session_date")).scalar() for f in (F.min, F.max))
    key = ["company_id", "session_date"]
    quotes = daily.where(F.col("session_date").between(first, last)).select(*key, F.col("stock_price_close").alias("quote_close"))
    both = quotes.join(bars.select(*key, F.col("close").alias("trade_close")), key, "full")
    apart = F.abs(F.col("quote_close") - F.col("trade_close")) > F.lit(tolerance) * F.col("trade_close")
    status = F.when(F.col("quote_close").isNull(), "no_quote").when(F.col("trade_close").isNull(), "no_trades").when(apart, "differs").otherwise("agrees")
    return both.select(*key, "quote_close", "trade_close", status.alias("status"))


def trading_calendar(daily: DataFrame, share: float = 0.5) -> DataFrame:
    """``day, is_session, sessions`` for every day with a quote; ``sessions`` counts those up to it.

    A day is a session if at least ``share`` of the companies listed on it have a quote. A company is
    listed from its first quote to its last. Only one row per day is ever sorted in one place.
    """
    spans = daily.groupBy("company_id").agg(F.min("session_date").alias("first"), F.max("session_date").alias("last"))
    ends = F.inline(F.array(F.struct(F.col("first").alias("day"), F.lit(1).alias("listed")), F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).alias("listed"))))
    changes = spans.select(ends).withColumn("quoted", F.lit(0))
    quotes = daily.select(F.col("session_date").alias("day"), F.lit(0).alias("listed"), F.lit(1).alias("quoted"))
    days = changes.union(quotes).groupBy("day").agg(F.sum("listed").alias("listed"), F.sum("quoted").alias("quoted"))
    so_far = Window.orderBy("day")
    judged = days.withColumn("listed", F.sum("listed").over(so_far)).where("quoted > 0")
    judged = judged.select("day", (F.col("quoted") >= share * F.col("listed")).alias("is_session"))
    return judged.withColumn("sessions", F.count_if("is_session").over(so_far))


def quote_gaps(daily: DataFrame, share: float = 0.5) -> DataFrame:
    """``company_id, gap_start, gap_end, sessions``: runs of sessions without a quote of a company,
    between its first quote and its last.

    Days that are no sessions neither count nor break a run, whether the company has a quote or not.
    """
    calendar = trading_calendar(daily, share)
    # One row per calendar day, so the calendar may be sent to every task.
    days = daily.select("company_id", F.col("session_date").alias("day")).join(F.broadcast(calendar), "day")
    company = Window.partitionBy("company_id")
    # Runs lie between quotes on sessions; a first or last quote on another day bounds one as well.
    bounds = days.withColumn("_edge", F.col("day").isin(F.min("day").over(company), F.max("day").over(company))).where("is_session or _edge")
    following = lambda value: F.lead(value).over(company.orderBy("day"))
    runs = bounds.select("company_id", (F.col("sessions") + 1).alias("_first"), (following("sessions") - following(F.col("is_session").cast("int"))).alias("_last")).where("_first <= _last")
    session = calendar.where("is_session")
    starts, ends = (F.broadcast(session.select(F.col("sessions").alias(place), F.col("day").alias(name))) for place, name in [("_first", "gap_start"), ("_last", "gap_end")])
    return runs.join(starts, "_first").join(ends, "_last").select("company_id", "gap_start", "gap_end", (F.col("_last") - F.col("_first") + 1).alias("sessions"))
