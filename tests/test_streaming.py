"""Streaming jobs: results do not depend on batch boundaries and survive a restart."""

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarterdeck import schemas as S
from quarterdeck.operators import ticks
from quarterdeck.operators.ordering import keep_first
from quarterdeck.plans import upserts
from quarterdeck.plans.raw import raw_tables
from quarterdeck.streaming import bars, feeds
from quarterdeck.streaming.bars import run_daily_bars
from quarterdeck.streaming.pauses import TradingPausesSink
from quarterdeck.streaming.upserts import run_quote_stream, run_report_stream
from tests.compare import spark_rows


def write_feed(spark, df, order_col, folder, parts):
    """Write ``df`` as ``parts`` files in ``order_col`` order, one file after another, so that a
    file stream picks them up in that order."""
    ranked = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy(order_col, "_tie")))
    for i in range(1, parts + 1):
        ranked.where(F.col("_slice") == i).drop("_slice", "_tie").coalesce(1).write.parquet(f"{folder}/part_{i:03d}")
    return [f"{folder}/part_{i:03d}" for i in range(1, parts + 1)]


def feed_dir(spark, tmp_path, df, order_col, parts):
    folder = str(tmp_path / f"feed-{uuid.uuid4().hex}")
    staged = write_feed(spark, df.withColumn("_tie", F.monotonically_increasing_id()), order_col, folder + "_staged", parts)
    os.makedirs(folder)
    return folder, staged


def move_in(paths, folder, start, stop):
    for p in paths[start:stop]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.rename(os.path.join(p, f), os.path.join(folder, f"{os.path.basename(p)}-{f}"))


def test_daily_bars_stream_equals_batch_over_on_time_trades(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    raw = raw_tables(spark, source).quote_ticks
    folder, staged = feed_dir(spark, tmp_path, raw, "received_at", 6)
    out, cp = str(tmp_path / "bars_out"), str(tmp_path / "bars_cp")
    move_in(staged, folder, 0, 3)
    run_daily_bars(spark, folder, out, cp, files_per_batch=1)
    move_in(staged, folder, 3, 6)
    sink = run_daily_bars(spark, folder, out, cp, files_per_batch=2)
    expected = ticks.bars_from_trades(ticks.on_time(ticks.unique_trades(raw)))
    assert spark_rows(sink.bars()) == spark_rows(expected.select(*sink.bars().columns))
    late = sink.late().select("tick_id").distinct().count()
    assert late > 0
    # Every day has closed by the end of this feed, so closing the remaining days adds nothing.
    sink.flush()
    assert spark_rows(sink.bars()) == spark_rows(expected.select(*sink.bars().columns))


def test_every_trade_of_a_shuffled_feed_is_in_a_bar_or_in_the_late_table(spark, data_dir, tmp_path):
    raw = raw_tables(spark, os.path.join(data_dir, "sf0.001")).quote_ticks
    folder, staged = feed_dir(spark, tmp_path, raw, "received_at", 2)
    out, cp = str(tmp_path / "shuffled_out"), str(tmp_path / "shuffled_cp")
    move_in(staged, folder, 1, 2)
    run_daily_bars(spark, folder, out, cp)
    move_in(staged, folder, 0, 1)
    sink = run_daily_bars(spark, folder, out, cp)
    sink.flush()
    reasons = {r.reason for r in sink.late().select("reason").distinct().collect()}
    assert "day already closed" in reasons
    in_bars = sink.bars().agg(F.sum("trades")).first()[0]
    missed = sink.late().select("tick_id").distinct().count()
    assert in_bars + missed >= ticks.priced(ticks.unique_trades(raw)).count()


def test_daily_bars_of_a_backlog_do_not_depend_on_the_order_of_its_files(spark, data_dir, tmp_path, monkeypatch):
    raw = raw_tables(spark, os.path.join(data_dir, "sf0.001")).quote_ticks
    # Newest trades first, one file a batch: the clock passes every day before its trades arrive.
    write_feed(spark, raw.withColumn("_tie", F.monotonically_increasing_id()), F.col("received_at").desc(), str(tmp_path / "quote_ticks.parquet"), 4)
    monkeypatch.setattr(bars, "stream_path", lambda *_: str(tmp_path / "quote_ticks.parquet" / "part_*"))
    monkeypatch.setattr(feeds, "BYTES_PER_BATCH", 1)
    found = bars.stream_daily_bars(spark, str(tmp_path))
    expected = ticks.bars_from_trades(ticks.on_time(ticks.unique_trades(raw)))
    assert spark_rows(found) == spark_rows(expected.select(*found.columns))


def odd_trades(spark, *rows):
    """Trades made up for the test: (tick_id, company_id, minute traded on 1 October, price, hours until received)."""
    midnight = dt.datetime(2025, 10, 1, tzinfo=dt.UTC)
    traded = lambda minute: None if minute is None else midnight + dt.timedelta(minutes=minute)
    received = lambda minute, hours: None if hours is None else midnight + dt.timedelta(minutes=minute or 0, hours=hours)
    values = [(t, c, traded(m), None if p is None else Decimal(p), 10, None, received(m, h)) for t, c, m, p, h in rows]
    return spark.createDataFrame(values, S.QUOTE_TICKS)


def odd_batches(spark):
    """Copies of one trade in two batches, NULLs in each field, a late trade that comes twice, and empty batches."""
    first = odd_trades(spark, (1, 7, 600, None, 0), (2, 7, 601, 5, 0), (3, None, 602, 6, 0), (4, 7, 700, 0, 1), (5, 7, 600, 9, 30), (5, 7, 600, 9, 30))
    second = odd_trades(spark, (1, 7, 600, 4, 1), (6, 7, None, 8, 0), (7, 7, 603, 8, None), (8, 8, 1439, 3, 2), (8, 8, 1439, 3, 2))
    return [first, odd_trades(spark), first.where("1 = 0"), second]


def test_odd_trades_of_a_backlog_reach_their_bar_or_the_late_table(spark, tmp_path):
    sink = bars.DailyBarsSink(spark, str(tmp_path / "out"), backlog=True)
    for i, batch in enumerate(odd_batches(spark)):
        sink(batch, i)
    sink.flush()
    day = dt.date(2025, 10, 1)
    found = {(r.company_id, r.session_date, r.open, r.close, r.volume, r.trades) for r in sink.bars().collect()}
    assert found == {(7, day, 4, 5, 20, 2), (None, day, 6, 6, 10, 1), (8, day, 3, 3, 10, 1)}
    late = sorted((r.tick_id, r.reason) for r in sink.late().collect())
    assert late == [(5, "received late"), (5, "received late"), (6, "no time"), (7, "no time")]


def test_pauses_of_a_backlog_need_only_the_ends_of_each_half_hour(spark, tmp_path):
    # Trades at 10:00 to 10:04, 10:29, 11:00 (31 minutes later) and 11:30 (30 minutes later), the first one again in a later batch.
    batches = [[(i, 7, 600 + i, 5, 0) for i in range(5)], [(5, 7, 629, None, 0), (6, 7, 660, 0, 0), (7, 7, 690, 5, 0), (0, 7, 600, 5, 1)]]
    sink = TradingPausesSink(spark, str(tmp_path / "out"), backlog=True)
    for i, rows in enumerate(batches):
        sink(odd_trades(spark, *rows), i)
    assert sink._pending().count() == 2 + 4
    sink.flush()
    found = [(r.company_id, r.pause_start.astimezone(dt.UTC), r.pause_end.astimezone(dt.UTC)) for r in sink.results().collect()]
    assert found == [(7, dt.datetime(2025, 10, 1, 10, 29, tzinfo=dt.UTC), dt.datetime(2025, 10, 1, 11, tzinfo=dt.UTC))]


def test_odd_trades_of_a_backlog_give_the_same_pauses_and_late_trades_as_a_batch(spark, tmp_path):
    sink = TradingPausesSink(spark, str(tmp_path / "out"), backlog=True)
    whole = odd_trades(spark)
    for i, batch in enumerate(odd_batches(spark)):
        sink(batch, i)
        whole = whole.union(batch)
    sink.flush()
    on_time = ticks.on_time(whole.withColumn("session_date", F.to_date("traded_at")))
    assert spark_rows(sink.results()) == spark_rows(ticks.trading_pauses(on_time))
    assert sink.results().count() > 0
    late = whole.where("tick_id in (5, 6, 7)")
    assert spark_rows(sink.late().select(*late.columns)) == spark_rows(late)
    assert sink._previous_clock(9) == whole.agg(F.max("received_at")).first()[0]


def test_a_backlog_is_stored_in_one_pass_over_each_batch(spark, data_dir, tmp_path, monkeypatch):
    plans = []

    def write(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return feeds.write_batch(df, *args)

    monkeypatch.setattr(bars, "write_batch", write)
    bars.DailyBarsSink(spark, str(tmp_path / "out"), backlog=True)(raw_tables(spark, os.path.join(data_dir, "sf0.001")).quote_ticks, 0)
    assert sum("quote_ticks.parquet" in plan for plan in plans) == 1
    assert not any("InMemoryTableScan" in plan or "Exchange" in plan for plan in plans)


def test_a_backlog_batch_cut_off_after_its_trades_were_stored_is_completed(spark, tmp_path, monkeypatch):
    batch = odd_batches(spark)[0]
    sink = bars.DailyBarsSink(spark, str(tmp_path / "out"), backlog=True)

    def cut_off(df, base, *args):
        if base.endswith("/late"):
            raise OSError("cut off")
        return feeds.write_batch(df, base, *args)

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(bars, "write_batch", cut_off)
        sink(batch, 0)
    sink(batch, 0)
    assert sink.late().count() == 2
    assert sink._previous_clock(1) == batch.agg(F.max("received_at")).first()[0]


def test_quote_upserts_stream_restart_equals_batch(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "odd")
    raw = raw_tables(spark, source).key_metrics
    folder, staged = feed_dir(spark, tmp_path, raw, "delivered_at", 5)
    table, cp = str(tmp_path / "quotes"), str(tmp_path / "quotes_cp")
    move_in(staged, folder, 0, 2)
    run_quote_stream(spark, folder, table, cp, files_per_batch=1)
    move_in(staged, folder, 2, 5)
    result = run_quote_stream(spark, folder, table, cp, files_per_batch=1).read()
    keyed, _ = upserts.keyed_quotes(raw)
    expected = keep_first(keyed, ["company_id", "session_date"], upserts.quote_order())
    assert spark_rows(result) == spark_rows(expected.select(*result.columns))


def test_report_upserts_out_of_order_batches(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.01")
    raw = raw_tables(spark, source).fin_reports
    # Feed the filings newest first: an earlier filing must never replace a later one.
    folder, staged = feed_dir(spark, tmp_path, raw, F.col("filed_at").desc(), 4)
    move_in(staged, folder, 0, 4)
    result = run_report_stream(spark, folder, str(tmp_path / "reports"), str(tmp_path / "reports_cp"), files_per_batch=1).read()
    keyed, _ = upserts.keyed_reports(raw)
    expected = keep_first(keyed, ["company_id", "fiscal_eoq"], upserts.report_order())
    assert spark_rows(result) == spark_rows(expected.select(*result.columns))
    assert result.count() == result.select("company_id", "fiscal_eoq").distinct().count()
    assert set(S.REPORT_FILINGS.fieldNames()) == set(result.columns)


def test_flush_closes_the_days_left_open_by_a_cut_feed(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    raw = raw_tables(spark, source).quote_ticks
    folder, staged = feed_dir(spark, tmp_path, raw, "received_at", 6)
    move_in(staged, folder, 0, 3)
    received = spark.read.schema(S.QUOTE_TICKS).parquet(folder)
    sink = run_daily_bars(spark, folder, str(tmp_path / "out"), str(tmp_path / "cp"), files_per_batch=1)
    before = sink.bars().count()
    sink.flush()
    sink.flush()
    expected = ticks.bars_from_trades(ticks.on_time(ticks.unique_trades(received)))
    assert sink.bars().count() > before
    assert spark_rows(sink.bars()) == spark_rows(expected.select(*sink.bars().columns))


def test_tick_quality_stream_restart_counts_each_row_once(spark, data_dir, tmp_path):
    from quarterdeck.plans.silver import silver_companies_frames
    from quarterdeck.streaming.quality import day_counts, run_tick_quality

    source = os.path.join(data_dir, "odd")
    raw = raw_tables(spark, source)
    companies, _ = silver_companies_frames(raw.company_info)
    known = companies.select("company_id")
    folder, staged = feed_dir(spark, tmp_path, raw.quote_ticks, "received_at", 5)
    out, cp = str(tmp_path / "q_out"), str(tmp_path / "q_cp")
    move_in(staged, folder, 0, 2)
    run_tick_quality(spark, folder, known, out, cp, files_per_batch=1)
    move_in(staged, folder, 2, 5)
    sink = run_tick_quality(spark, folder, known, out, cp, files_per_batch=2)
    whole = raw.quote_ticks.withColumn("session_date", F.to_date("traded_at")).groupBy("tick_id", "session_date").agg(
        F.first("company_id", ignorenulls=True).alias("company_id"),
        F.count(F.lit(1)).alias("rows"),
        (F.count("price") > 0).alias("has_price"),
        (F.count("volume") > 0).alias("has_volume"),
        F.min("received_at").alias("first_received"),
    )
    expected = day_counts(whole, known)
    got = sink.counts()
    assert spark_rows(got) == spark_rows(expected.select(*got.columns))
    assert got.agg(F.sum("n_rows")).first()[0] == raw.quote_ticks.count()
