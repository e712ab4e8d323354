"""Streaming daily bars: each trading day closes once the feed's clock passes its lateness
limit, its bar is emitted exactly once, and later arrivals go to a side table.

The feed's clock is the latest ``received_at`` seen. A trade counts when first received before
``close_hour`` UTC on the day after its session date. On-time trades land in a pending area
partitioned by session date, and a closing day is computed from its own partitions only, so the
work per batch is bounded by the days it closes. Bars are never revised: if files arrive out of
order, an on-time trade whose day has closed joins the late ones, with the reason beside it.

A backlog, such as a finished table, may have its files in any order. There every day stays open
until ``flush``, so that no on-time trade misses its bar. As ``flush`` reads all of its trades together,
they are stored as they come, in one pass over each batch, and not by day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarterdeck import schemas as S
from quarterdeck.functions.dates import close_time, utc_date
from quarterdeck.operators import ticks
from quarterdeck.session import checkpoint_root
from quarterdeck.streaming.feeds import batch_output, committed_batches, read_batches, read_feed, run_to_end, stream_path, write_batch
from quarterdeck.sources.storage import FileSystem

BAR_SCHEMA = T.StructType([
    T.StructField("company_id", T.LongType()),
    T.StructField("session_date", T.DateType()),
    T.StructField("open", T.DecimalType(12, 4)),
    T.StructField("high", T.DecimalType(12, 4)),
    T.StructField("low", T.DecimalType(12, 4)),
    T.StructField("close", T.DecimalType(12, 4)),
    T.StructField("volume", T.LongType()),
    T.StructField("trades", T.LongType()),
])
CLOCK_SCHEMA = T.StructType([T.StructField("clock", T.TimestampType())])
PENDING_SCHEMA = T.StructType(S.QUOTE_TICKS.fields + [T.StructField("session_date", T.DateType())])
LATE_SCHEMA = T.StructType(PENDING_SCHEMA.fields + [T.StructField("reason", T.StringType())])
# Files per day and batch in the pending area; a hot day is written by as many tasks.
FILES_PER_DAY = 8


class ClosedDaysSink:
    """The ``foreachBatch`` function of a stream that sums up each trading day once it closes.

    ``summarise`` turns the on-time rows of whole days into rows of ``schema``, which go to the
    folder ``name``. With ``backlog`` only ``flush`` closes days; until then ``condense`` decides what
    is stored of the trades.
    """

    name: str
    schema: T.StructType

    @staticmethod
    def summarise(ticks_of_days: DataFrame) -> DataFrame:
        raise NotImplementedError

    @staticmethod
    def condense(judged: DataFrame) -> DataFrame:
        """All late trades (those with a ``reason``), and of the others at least what ``summarise`` needs.

        The latest ``received_at`` must be among the rows, as it sets the feed's clock.
        """
        return judged

    def __init__(self, spark: SparkSession, out_dir: str, close_hour: int = 2, backlog: bool = False):
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self.close_hour = close_hour
        self.backlog = backlog
        self.fs = FileSystem(spark, self.out)

    def _previous_clock(self, batch_id: int) -> dt.datetime | None:
        clocks = read_batches(self.spark, f"{self.out}/_clock", CLOCK_SCHEMA, before=batch_id)
        return clocks.agg(F.max("clock")).first()[0]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.backlog:
            self._store_backlog(batch, batch_id)
            return
        # The batch is read by three writes and one aggregate: keep it for their duration.
        batch.persist()
        try:
            self._process(batch, batch_id)
        finally:
            batch.unpersist()

    def _judged(self, batch: DataFrame, closed_until: dt.datetime | None) -> DataFrame:
        """``batch`` with each trade's session date and, if it misses its bar, the ``reason``."""
        close_at = close_time("session_date", self.close_hour)
        on_time = F.col("received_at") < close_at
        closed = F.lit(False) if closed_until is None else close_at <= F.lit(closed_until)
        reason = F.when(on_time & closed, "day already closed").when(~on_time, "received late").when(on_time.isNull(), "no time")
        return batch.withColumn("session_date", utc_date("traded_at")).withColumn("reason", reason)

    def _store_backlog(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch of a backlog for ``flush``, and its late trades in the side table as well."""
        folder = f"{self.out}/_backlog"
        replayed = batch_output(self.spark, folder, batch_id) is not None
        seen, newest = Observation(), F.max("received_at").alias("newest")
        rows = self.condense(self._judged(batch, None)).observe(seen, newest)
        stored = write_batch(rows, folder, batch_id, ["reason"])
        trades = self.spark.read.schema(LATE_SCHEMA).parquet(stored)
        write_batch(trades.where("reason is not null"), f"{self.out}/late", batch_id)
        # A batch that an earlier attempt stored is not read again, so nothing is seen in it.
        latest = trades.agg(newest).first()[0] if replayed else seen.get["newest"]
        self._advance_clock(batch_id, self._previous_clock(batch_id), latest)

    def _advance_clock(self, batch_id: int, before: dt.datetime | None, newest: dt.datetime | None) -> dt.datetime | None:
        """Store and return the feed's clock after a batch whose latest arrival is ``newest``."""
        clock = max([c for c in (before, newest) if c is not None], default=None)
        write_batch(self.spark.createDataFrame([(clock,)], CLOCK_SCHEMA), f"{self.out}/_clock", batch_id)
        return clock

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        before = self._previous_clock(batch_id)
        rows = self._judged(batch, before)
        write_batch(rows.where("reason is not null"), f"{self.out}/late", batch_id)
        pending = rows.where("reason is null").drop("reason")
        pending = pending.repartition("session_date", F.pmod(F.xxhash64("tick_id"), F.lit(FILES_PER_DAY)))
        write_batch(pending, f"{self.out}/_pending", batch_id, ["session_date"])
        clock = self._advance_clock(batch_id, before, rows.agg(F.max("received_at")).first()[0])
        if clock is not None:
            self._close_days(batch_id, before, clock)

    def _pending(self) -> DataFrame:
        """The on-time trades so far, also those of a backlog that came before a live feed."""
        backlog = read_batches(self.spark, f"{self.out}/_backlog", LATE_SCHEMA).where("reason is null").drop("reason")
        return read_batches(self.spark, f"{self.out}/_pending", PENDING_SCHEMA).unionByName(backlog)

    def _close_days(self, batch_id: int, before: dt.datetime | None, clock: dt.datetime) -> None:
        """Emit the results of days whose close falls in (previous clock, clock]."""
        pending = self._pending()
        close_at = close_time("session_date", self.close_hour)
        closing = pending.where(close_at <= F.lit(clock))
        if before is not None:
            closing = closing.where(close_at > F.lit(before))
        write_batch(self.summarise(closing).select(*self.schema.fieldNames()), f"{self.out}/{self.name}", batch_id)

    def flush(self) -> None:
        """Close every still-open day, for a feed that has ended for good.

        The results go to their own area, keyed by the last batch seen, so flushing twice writes
        them once.
        """
        done = committed_batches(self.spark, f"{self.out}/_clock")
        last = max((int(d.rsplit("/bid=", 1)[1].split("-")[0]) for d in done), default=-1)
        clock = read_batches(self.spark, f"{self.out}/_clock", CLOCK_SCHEMA).agg(F.max("clock")).first()[0]
        open_days = self._pending()
        if clock is not None and not self.backlog:
            open_days = open_days.where(close_time("session_date", self.close_hour) > F.lit(clock))
        write_batch(self.summarise(open_days).select(*self.schema.fieldNames()), f"{self.out}/{self.name}_flushed", max(last, 0))

    def results(self) -> DataFrame:
        emitted = read_batches(self.spark, f"{self.out}/{self.name}", self.schema)
        return emitted.unionByName(read_batches(self.spark, f"{self.out}/{self.name}_flushed", self.schema))

    def late(self) -> DataFrame:
        return read_batches(self.spark, f"{self.out}/late", LATE_SCHEMA)

    def run(self, feed_path: str, checkpoint_dir: str, files_per_batch: int | None = None) -> None:
        """Process everything available in ``feed_path`` since the checkpoint, and stop."""
        feed = read_feed(self.spark, feed_path, S.QUOTE_TICKS, files_per_batch)
        run_to_end(feed.writeStream.foreachBatch(self).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


class DailyBarsSink(ClosedDaysSink):
    """Daily bars of closed days."""

    name = "bars"
    schema = BAR_SCHEMA

    @staticmethod
    def summarise(ticks_of_days: DataFrame) -> DataFrame:
        return ticks.daily_bars(ticks_of_days)

    def bars(self) -> DataFrame:
        return self.results()


def run_daily_bars(
    spark: SparkSession, feed_path: str, out_dir: str, checkpoint_dir: str, files_per_batch: int | None = None, close_hour: int = 2, backlog: bool = False
) -> DailyBarsSink:
    """Run the daily-bar stream over everything available in ``feed_path`` and stop."""
    sink = DailyBarsSink(spark, out_dir, close_hour, backlog)
    sink.run(feed_path, checkpoint_dir, files_per_batch)
    return sink


def stream_daily_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily bars of the trade feed in ``source_dir``, computed as a stream.

    The feed ends with the table. Days close only then, since its files may come in any order.
    """
    import uuid

    base = f"{checkpoint_root(spark)}/streams/daily_bars/{uuid.uuid4().hex}"
    sink = run_daily_bars(spark, stream_path(spark, source_dir, "quote_ticks"), f"{base}/out", f"{base}/checkpoint", backlog=True)
    sink.flush()
    return sink.bars()
