"""Streaming quality counts of the trade feed per trading day.

Each batch lands one summary row per trade id and day (copies, NULL price or volume, earliest
arrival), then recomputes the counts of just the days it touched from all summaries of those
days. The latest recomputation of each day is its current count, so the result stays exact
however the feed is cut into batches, and a replayed batch rewrites the same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarterdeck import schemas as S
from quarterdeck.functions.dates import close_time, utc_date
from quarterdeck.plans.raw import raw_tables
from quarterdeck.plans.silver import silver_companies_frames
from quarterdeck.session import checkpoint_root
from quarterdeck.sources.storage import FileSystem
from quarterdeck.streaming.feeds import read_batches, read_feed, run_to_end, stream_path, write_batch

SUMMARY_SCHEMA = T.StructType([
    T.StructField("tick_id", T.LongType()),
    T.StructField("company_id", T.LongType()),
    T.StructField("rows", T.LongType()),
    T.StructField("has_price", T.BooleanType()),
    T.StructField("has_volume", T.BooleanType()),
    T.StructField("first_received", T.TimestampType()),
    T.StructField("session_date", T.DateType()),
])
COUNTS = ["n_rows", "trades", "duplicate_rows", "null_price", "null_volume", "late_trades", "unknown_company"]
COUNT_SCHEMA = T.StructType([T.StructField("session_date", T.DateType())] + [T.StructField(c, T.LongType()) for c in COUNTS])


def day_counts(summaries: DataFrame, companies: DataFrame, close_hour: int = 2) -> DataFrame:
    """Quality counts per day from per-batch trade summaries (several per trade id possible)."""
    per_trade = summaries.groupBy("tick_id", "session_date").agg(
        F.sum("rows").alias("rows"),
        F.min_by("company_id", F.when(F.col("company_id").isNotNull(), F.col("first_received"))).alias("company_id"),
        (~F.bool_or("has_price")).alias("null_price"),
        (~F.bool_or("has_volume")).alias("null_volume"),
        F.min("first_received").alias("first_received"),
    )
    known = companies.select("company_id", F.lit(True).alias("_known"))
    t = per_trade.join(known, "company_id", "left")
    late = F.col("first_received") >= close_time("session_date", close_hour)
    return t.groupBy("session_date").agg(
        F.sum("rows").cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("trades"),
        (F.sum("rows") - F.count(F.lit(1))).cast("long").alias("duplicate_rows"),
        F.count_if("null_price").cast("long").alias("null_price"),
        F.count_if("null_volume").cast("long").alias("null_volume"),
        F.count_if(late).cast("long").alias("late_trades"),
        F.count_if(F.col("_known").isNull()).cast("long").alias("unknown_company"),
    )


class TickQualitySink:
    def __init__(self, spark: SparkSession, out_dir: str, companies: DataFrame, close_hour: int = 2):
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self.companies = companies
        self.close_hour = close_hour
        self.fs = FileSystem(spark, self.out)

    def _summaries(self) -> DataFrame:
        return read_batches(self.spark, f"{self.out}/_trades", SUMMARY_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        written = write_batch(self._summary(batch), f"{self.out}/_trades", batch_id, ["session_date"])
        # The batch's days: distinct calendar dates, a set bounded by the calendar.
        touched = self.spark.read.parquet(written).select("session_date").distinct()
        days = self._summaries().join(F.broadcast(touched), "session_date", "left_semi")
        counts = day_counts(days, self.companies, self.close_hour).withColumn("batch", F.lit(batch_id).cast("long"))
        write_batch(counts, f"{self.out}/counts", batch_id)

    def _summary(self, batch: DataFrame) -> DataFrame:
        """One row per trade id and day in the batch: copies, whether any copy has a price or a
        volume, and the earliest arrival."""
        return batch.withColumn("session_date", utc_date("traded_at")).groupBy("tick_id", "session_date").agg(
            F.min_by("company_id", F.when(F.col("company_id").isNotNull(), F.col("received_at"))).alias("company_id"),
            F.count(F.lit(1)).alias("rows"),
            (F.count("price") > 0).alias("has_price"),
            (F.count("volume") > 0).alias("has_volume"),
            F.min("received_at").alias("first_received"),
        ).select(*SUMMARY_SCHEMA.fieldNames())

    def counts(self) -> DataFrame:
        schema = T.StructType(COUNT_SCHEMA.fields + [T.StructField("batch", T.LongType())])
        allc = read_batches(self.spark, f"{self.out}/counts", schema)
        w = Window.partitionBy("session_date").orderBy(F.col("batch").desc())
        return allc.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(*COUNT_SCHEMA.fieldNames())


def run_tick_quality(
    spark: SparkSession, feed_path: str, companies: DataFrame, out_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> TickQualitySink:
    sink = TickQualitySink(spark, out_dir, companies)
    feed = read_feed(spark, feed_path, S.QUOTE_TICKS, files_per_batch)
    query = feed.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    run_to_end(query)
    return sink


def stream_tick_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    base = f"{checkpoint_root(spark)}/streams/tick_quality/{uuid.uuid4().hex}"
    companies, _ = silver_companies_frames(raw_tables(spark, source_dir).company_info)
    known = companies.select("company_id").checkpoint(eager=True)
    sink = run_tick_quality(spark, stream_path(spark, source_dir, "quote_ticks"), known, f"{base}/out", f"{base}/checkpoint")
    return sink.counts()
