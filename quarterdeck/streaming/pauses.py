"""Streaming trading pauses: each trading day's pauses are emitted once, when the day closes.

Days close as they do for the daily bars, and late trades go to the same kind of side table. Once a
day has closed, its trades are not read again. Of a backlog's trades only those are stored between
which a pause can lie.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarterdeck.operators import ticks
from quarterdeck.session import checkpoint_root
from quarterdeck.streaming.bars import ClosedDaysSink
from quarterdeck.streaming.feeds import stream_path


class TradingPausesSink(ClosedDaysSink):
    """Trading pauses of closed days."""

    name = "pauses"
    schema = T.StructType([
        T.StructField("company_id", T.LongType()),
        T.StructField("session_date", T.DateType()),
        T.StructField("pause_start", T.TimestampType()),
        T.StructField("pause_end", T.TimestampType()),
    ])
    summarise = staticmethod(ticks.trading_pauses)

    @staticmethod
    def condense(judged: DataFrame) -> DataFrame:
        """Late trades as they are, and of the others only the times of the first and last in each time slot."""
        late = F.col("reason").isNotNull()
        details = ["tick_id", "price", "volume", "venue"]
        # Each late trade gets a slot of its own, so that it stays whole, as do its copies.
        slot = F.when(late, F.monotonically_increasing_id()).otherwise(ticks.time_slot())
        rows = judged.withColumns({"_slot": slot} | {c: F.when(late, F.col(c)) for c in details})
        slots = rows.groupBy("reason", "company_id", "session_date", "_slot", *details).agg(
            F.min("traded_at").alias("_first"), F.max("traded_at").alias("_last"), F.max("received_at").alias("received_at")
        )
        ends = F.explode(F.array_distinct(F.array("_first", "_last")))
        return slots.withColumn("traded_at", ends).select(*judged.columns)


def stream_trading_pauses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Times of more than half an hour within a day in which a company's shares did not trade.

    The feed ends with the table. Days close only then, since its files may come in any order.
    """
    base = f"{checkpoint_root(spark)}/streams/trading_pauses/{uuid.uuid4().hex}"
    sink = TradingPausesSink(spark, f"{base}/out", backlog=True)
    sink.run(stream_path(spark, source_dir, "quote_ticks"), f"{base}/checkpoint")
    sink.flush()
    return sink.results()
