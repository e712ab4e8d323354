"""Streaming ingestion of report filings and price deliveries, merged by key.

Each micro-batch is merged into a persistent keyed table (see
:class:`~quarterdeck.sources.upserts.UpsertedTable`). The checkpoint remembers which files were read.
Merging a replayed batch changes nothing, and because the latest row per key stays whatever the
order, a filing that arrives after a later one never overwrites it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quarterdeck import schemas as S
from quarterdeck.plans.upserts import keyed_quotes, keyed_reports, quote_table, report_table
from quarterdeck.session import checkpoint_root
from quarterdeck.sources.upserts import UpsertedTable
from quarterdeck.streaming.feeds import read_feed, run_to_end, stream_path


def _merge_sink(table: UpsertedTable, split):
    def merge(batch: DataFrame, batch_id: int) -> None:
        # Keyed and unkeyed rows both come from the batch: read it once.
        batch.persist()
        try:
            keyed, refused = split(batch)
            table.merge(keyed, f"{batch_id:012d}", {"refused": refused})
        finally:
            batch.unpersist()

    return merge


def run_keyed_stream(
    spark: SparkSession, feed_path: str, schema, table: UpsertedTable, split, checkpoint_dir: str, files_per_batch: int | None = None
) -> UpsertedTable:
    feed = read_feed(spark, feed_path, schema, files_per_batch)
    query = (
        feed.writeStream.foreachBatch(_merge_sink(table, split))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return table


def run_report_stream(spark: SparkSession, feed_path: str, table_dir: str, checkpoint_dir: str, files_per_batch: int | None = None) -> UpsertedTable:
    """Merge a stream of report filings into the keyed report table at ``table_dir``."""
    return run_keyed_stream(spark, feed_path, S.FIN_REPORTS, report_table(spark, table_dir), keyed_reports, checkpoint_dir, files_per_batch)


def run_quote_stream(spark: SparkSession, feed_path: str, table_dir: str, checkpoint_dir: str, files_per_batch: int | None = None) -> UpsertedTable:
    """Merge a stream of daily price deliveries into the keyed quote table at ``table_dir``."""
    return run_keyed_stream(spark, feed_path, S.KEY_METRICS, quote_table(spark, table_dir), keyed_quotes, checkpoint_dir, files_per_batch)


def stream_report_upserts(spark: SparkSession, source_dir: str) -> DataFrame:
    base = f"{checkpoint_root(spark)}/streams/report_upserts/{uuid.uuid4().hex}"
    path = stream_path(spark, source_dir, "fin_reports")
    return run_report_stream(spark, path, f"{base}/table", f"{base}/checkpoint").read()


def stream_quote_upserts(spark: SparkSession, source_dir: str) -> DataFrame:
    base = f"{checkpoint_root(spark)}/streams/quote_upserts/{uuid.uuid4().hex}"
    path = stream_path(spark, source_dir, "key_metrics")
    return run_quote_stream(spark, path, f"{base}/table", f"{base}/checkpoint").read()
