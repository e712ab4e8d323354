"""Intraday trades: de-duplicated trades, daily bars and intraday price quantiles.

Trades are the largest input and one company can hold a large share of them, so every step is
an aggregation that combines partially before its shuffle: first per ``tick_id`` (spread evenly,
as ids are unique per trade), then per company and day, where each map task has already reduced
its rows to one partial bar per key.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck.functions.dates import close_time, utc_date

TRADE_FIELDS = ["company_id", "traded_at", "price", "volume", "venue"]
PAUSE_MINUTES = 30


def first_known(col: str, order: str = "received_at"):
    """The value of ``col`` from the earliest row (by ``order``) where it is not NULL."""
    return F.min_by(F.col(col), F.when(F.col(col).isNotNull(), F.col(order)))


def unique_trades(ticks: DataFrame) -> DataFrame:
    """One row per tick_id with its earliest ``received_at`` and number of copies.

    Copies of a trade may differ only in which fields a delivery left NULL, so each field is
    taken from the earliest copy that has it.
    """
    return (
        ticks.groupBy("tick_id")
        .agg(
            *[first_known(f).alias(f) for f in TRADE_FIELDS],
            F.min("received_at").alias("received_at"),
            F.count(F.lit(1)).alias("copies"),
        )
        .withColumn("session_date", utc_date("traded_at"))
    )


def priced(trades: DataFrame) -> DataFrame:
    """Trades with a positive price."""
    return trades.where(F.col("price").isNotNull() & (F.col("price") > 0))


def trade_sequence(traded_at: str = "traded_at", tick_id: str = "tick_id"):
    """One decimal ordering ``traded_at`` first and ``tick_id`` second.

    A single fixed-width value (instead of a struct) keeps ``min_by``/``max_by`` in Spark's hash
    aggregation, which combines map-side without sorting the trades.
    """
    micros = F.unix_micros(F.col(traded_at)).cast("decimal(38,0)")
    shifted_id = F.col(tick_id).cast("decimal(38,0)") + F.lit(Decimal(10**19))
    return (micros * F.lit(Decimal(10**20)) + shifted_id).cast("decimal(38,0)")


def bars_from_trades(trades: DataFrame) -> DataFrame:
    """Daily OHLC bars with volume per company and UTC session date from unique trades.

    Open is the earliest trade (ties to the smallest tick_id), close the latest (ties to the
    largest tick_id).
    """
    t = priced(trades).withColumn("_seq", trade_sequence())
    return t.groupBy("company_id", "session_date").agg(
        F.min_by("price", "_seq").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "_seq").alias("close"),
        F.sum("volume").cast("long").alias("volume"),
        F.count(F.lit(1)).cast("long").alias("trades"),
    )


def daily_bars(ticks: DataFrame) -> DataFrame:
    """Daily bars from raw ticks: every trade counts once, whenever it was received."""
    return bars_from_trades(unique_trades(ticks))


def time_slot(minutes: int = PAUSE_MINUTES) -> Column:
    """Number of the time slot of ``minutes`` that ``traded_at`` falls into."""
    return F.floor(F.unix_micros("traded_at") / F.lit(minutes * 60_000_000))


def trading_pauses(ticks: DataFrame, minutes: int = PAUSE_MINUTES) -> DataFrame:
    """``company_id, session_date, pause_start, pause_end``: successive trades of one company and UTC
    day that are more than ``minutes`` apart, whatever their prices.

    No such pause fits between two trades of one time slot of that length, so each slot is reduced to
    its first and last trade before any are put in order. Repeated rows of a trade change nothing.
    """
    slots = ticks.where(F.col("traded_at").isNotNull()).groupBy("company_id", utc_date("traded_at").alias("session_date"), time_slot(minutes).alias("_slot")).agg(
        F.min("traded_at").alias("pause_end"), F.max("traded_at").alias("_last")
    )
    day = Window.partitionBy("company_id", "session_date").orderBy("_slot")
    pauses = slots.withColumn("pause_start", F.lag("_last").over(day))
    apart = F.unix_micros("pause_end") - F.unix_micros("pause_start")
    return pauses.where(apart > minutes * 60_000_000).select("company_id", "session_date", "pause_start", "pause_end")


def price_summaries(ticks: DataFrame, size: int = 1024) -> DataFrame:
    """``company_id, session_date, sketch`` of the trade prices of each company and day.

    Sketches can be merged and stay small; ``size`` sets their accuracy, about 0.3 % of the rank at
    1024. Store them once, and any span of days can be answered without the trades.
    """
    trades = priced(unique_trades(ticks))
    return trades.groupBy("company_id", "session_date").agg(F.kll_sketch_agg_double(F.col("price").cast("double"), size).alias("sketch"))


def quantiles_of_periods(summaries: DataFrame, period_start: Column, probabilities: Sequence[float] = (0.05, 0.5, 0.95)) -> DataFrame:
    """Trades and price quantiles per company and period, from ``price_summaries`` alone.

    ``period_start`` maps ``session_date`` to the period that a day belongs to.
    """
    merged = summaries.groupBy("company_id", period_start.alias("period_start")).agg(F.kll_merge_agg_double("sketch").alias("sketch"))
    quantile = lambda p: F.kll_sketch_get_quantile_double("sketch", F.lit(p)).cast("decimal(12,4)").alias(f"p{round(p * 100):02d}")
    return merged.select("company_id", "period_start", F.kll_sketch_get_n_double("sketch").alias("trades"), *map(quantile, probabilities))


def on_time(trades: DataFrame, close_hour: int = 2) -> DataFrame:
    """Trades first received before their day closes: ``close_hour`` UTC on the next day."""
    return trades.where(F.col("received_at") < close_time("session_date", close_hour))


def intraday_price_quantiles(
    ticks: DataFrame, probabilities: Sequence[float] = (0.05, 0.5, 0.95), accuracy: int = 10_000
) -> DataFrame:
    """Approximate price quantiles per company and day over unique, positively priced trades."""
    t = priced(unique_trades(ticks))
    q = F.percentile_approx("price", list(probabilities), accuracy)
    agg = t.groupBy("company_id", "session_date").agg(F.count(F.lit(1)).cast("long").alias("trades"), q.alias("_q"))
    names = [f"p{int(round(p * 100)):02d}" for p in probabilities]
    return agg.select(
        "company_id", "session_date", "trades", *[F.col("_q")[i].cast("decimal(12,4)").alias(n) for i, n in enumerate(names)]
    )
