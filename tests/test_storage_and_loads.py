"""Loading, storage and whole-layer jobs: rejects, atomic replacement, restarts and audits."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarterdeck import schemas as S
from quarterdeck.plans import checks, gold, refresh, silver
from quarterdeck.plans.checks import quality_report_frame
from quarterdeck.plans.raw import raw_tables
from quarterdeck.plans.refresh import RunState, _fingerprint, run_refresh
from quarterdeck.plans.silver import silver_frames
from quarterdeck.session import warehouse_root
from quarterdeck.sources.csv import TooManyRejects, csv_bulk_load
from quarterdeck.sources.storage import Table, append_rows, full_refresh

PRICE_HEADER = "company_id,fiscal_period,stock_price_open,stock_price_min,stock_price_max,stock_price_close,feed,delivered_at"


def write_lines(path, lines, final_newline=False):
    os.makedirs(path, exist_ok=True)
    text = "\r\n".join(lines) + ("\r\n" if final_newline else "")
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_csv_load_keeps_spaces_and_nulls_and_counts_rejects(spark, tmp_path):
    # Made-up price lines for the test, including a short line and a text price.
    lines = [
        PRICE_HEADER,
        "1,2024-01-02,10.5,9,11,10, x ,2024-01-02T18:00:00Z",
        "1,2024-01-03,,9,11,10,vendor_a,2024-01-03T18:00:00Z",
        "1,2024-01-03,,9,11,10,vendor_a,2024-01-03T18:00:00Z",
        "2,2024-01-03,1,2,3",
        "2,2024-01-04,n/a,2,3,4,vendor_b,2024-01-04T18:00:00Z",
    ]
    path = write_lines(str(tmp_path / "prices"), lines)
    load = csv_bulk_load(spark, path, S.KEY_METRICS, max_errors=10)
    rows = load.rows.orderBy("fiscal_period").collect()
    assert (load.rows_read, load.rows_rejected, len(rows)) == (5, 2, 3)
    assert rows[0].feed == " x " and rows[1].stock_price_open is None
    with pytest.raises(TooManyRejects):
        csv_bulk_load(spark, path, S.KEY_METRICS, max_errors=1)


def test_full_refresh_and_append(spark, tmp_path):
    df = spark.createDataFrame([(1, "I Q 2020"), (2, None)], "company_id bigint, fiscal_period string")
    target = str(tmp_path / "t")
    full_refresh(spark, df, target)
    assert full_refresh(spark, df, target).count() == 2
    schema = S.FIN_REPORTS
    t2 = str(tmp_path / "a")
    Table(spark, t2, schema).create_empty(schema)
    out = append_rows(spark, df, t2, schema)
    out = append_rows(spark, df, t2, schema)
    assert out.count() == 4 and out.where(F.col("revenue_pln_mln").isNull()).count() == 4


def test_failed_overwrite_keeps_previous_table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "keep"))
    table.overwrite(spark.range(3))
    bad = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        table.overwrite(bad)
    assert sorted(r.id for r in table.read().collect()) == [0, 1, 2]


def test_silver_load_is_all_or_nothing(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    raw = raw_tables(spark, source)
    root = str(tmp_path / "wh")
    from quarterdeck.plans.audit import AuditLog

    audit = AuditLog(spark, f"{root}/audit/load_audit")
    silver.run_silver(spark, raw.company_info, raw.fin_reports, raw.key_metrics, root, audit)
    before = {n: t.read().count() for n, t in silver.silver_tables(spark, root).items()}
    broken = raw.key_metrics.withColumn(
        "stock_price_close", F.when(F.lit(True), F.raise_error(F.lit("feed broke"))).cast("decimal(18,6)")
    )
    with pytest.raises(Exception):
        silver.run_silver(spark, raw.company_info.limit(1), raw.fin_reports.limit(1), broken, root, audit)
    after = {n: t.read().count() for n, t in silver.silver_tables(spark, root).items()}
    assert before == after
    failed = audit.rows().where(F.col("status") == "failed").count()
    assert failed == 1


def test_refresh_reruns_and_resumes_to_the_same_tables(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    root = str(tmp_path / "wh")
    first, run_id = refresh.refresh(spark, source, root)
    second, _ = refresh.refresh(spark, source, root)
    assert sorted(first.collect()) == sorted(second.collect())
    # A run that stopped after its silver step: the next run finishes it without redoing them.
    state = RunState(spark, root, _fingerprint(spark, source))
    state.mark("bronze")
    state.mark("silver")
    resumed = run_refresh(spark, raw_tables(spark, source), root, RunState(spark, root, _fingerprint(spark, source)))
    assert sorted(resumed.collect()) == sorted(first.collect())
    audit = refresh.load_audit(spark, source)
    rows = audit.collect()
    assert len(rows) == 6 and all(r.status == "ok" and r.error is None and r.seconds >= 0 for r in rows)
    assert spark.table("gold.fact_results").count() == first.where("relation = 'fact_results'").first().row_count


def test_quality_report_counts_each_check(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    raw = raw_tables(spark, source)
    s = silver_frames(raw.company_info, raw.fin_reports, raw.key_metrics)
    report = {(r.table_name, r.rule): r for r in quality_report_frame(raw, s).collect()}
    assert len(report) == 11
    for table_name, rule, checked, violations in checks.check_frames(raw, s):
        r = report[(table_name, rule)]
        assert r.rows_checked == checked.count()
        assert r.violations == violations.count()
        assert r.passed == (r.violations == 0)


def test_publish_gold_views_return_the_facts(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    counts = {r.relation: r.row_count for r in gold.publish_gold(spark, source).collect()}
    assert counts["fact_results"] == gold.gold_fact_results(spark, source).count()
    assert spark.table("gold.dim_company").count() == counts["dim_company"]


def test_warehouse_root_is_per_source(spark, data_dir):
    a = warehouse_root(spark, os.path.join(data_dir, "sf0.001"))
    b = warehouse_root(spark, os.path.join(data_dir, "sf0.01"))
    assert a != b


def test_merging_is_order_free_and_idempotent(spark, data_dir, tmp_path):
    from quarterdeck.operators.ordering import keep_first
    from quarterdeck.plans import upserts

    keyed, refused = upserts.keyed_reports(raw_tables(spark, os.path.join(data_dir, "odd")).fin_reports)
    table = upserts.report_table(spark, str(tmp_path / "k"))
    assert table.read().count() == 0
    slices = keyed.withColumn("_b", F.pmod(F.hash("fiscal_period", "filed_at"), F.lit(4)))
    for b in [2, 0, 3, 1, 0]:
        table.merge(slices.where(F.col("_b") == b).drop("_b"), f"b{b}", {"refused": refused.limit(b)})
    expected = keep_first(keyed, ["company_id", "fiscal_eoq"], upserts.report_order())
    assert sorted(map(str, table.read().collect())) == sorted(map(str, expected.select(*table.schema.fieldNames()).collect()))
    assert table.read_parts("refused", refused.schema).count() == 6


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_silver_accepted_plus_quarantined_is_the_input(spark, data_dir, folder):
    raw = raw_tables(spark, os.path.join(data_dir, folder))
    s = silver_frames(raw.company_info, raw.fin_reports, raw.key_metrics)
    assert s.reports.count() + s.reports_quarantine.count() == raw.fin_reports.count()
    companies_kept = raw.company_info.select("company_id").distinct().count()
    assert s.companies.count() + s.companies_quarantine.count() == companies_kept
    assert s.companies.count() == s.companies.select("company_id").distinct().count()


def test_small_appends_are_compacted(spark, tmp_path):
    table = Table(spark, str(tmp_path / "log"))
    for i in range(7):
        table.append(spark.range(i, i + 1), compact_at=3)
    assert sorted(r.id for r in table.read().collect()) == list(range(7))
    assert len(table.paths()) < 3


def test_bronze_file_load_refuses_too_many_rejects(spark, data_dir, tmp_path):
    from quarterdeck.plans.audit import AuditLog
    from quarterdeck.plans.bronze import bronze_tables, run_bronze

    raw = raw_tables(spark, os.path.join(data_dir, "sf0.001"))
    root = str(tmp_path / "wh")
    audit = AuditLog(spark, f"{root}/audit/load_audit")
    # Made-up price lines for the test: one good, two with text in a price column.
    lines = [PRICE_HEADER, "1,2024-01-02,10.5,9,11,10,vendor_a,2024-01-02T18:00:00Z",
             "1,2024-01-03,x,9,11,10,vendor_a,2024-01-03T18:00:00Z", "1,2024-01-04,y,9,11,10,vendor_a,2024-01-04T18:00:00Z"]
    prices = write_lines(str(tmp_path / "prices"), lines)
    sources = {"companies_info": raw.company_info, "fin_reports": raw.fin_reports, "key_metrics": prices}
    summary = {r.table_name: r for r in run_bronze(spark, sources, root, audit, max_errors=2).collect()}
    assert (summary["key_metrics"].rows_read, summary["key_metrics"].rows_rejected, summary["key_metrics"].rows_written) == (3, 2, 1)
    with pytest.raises(TooManyRejects):
        run_bronze(spark, sources, root, audit, max_errors=1)
    assert bronze_tables(spark, root)["key_metrics"].read().count() == 1
    assert audit.rows().where("status = 'failed'").count() == 1


def test_rows_that_arrive_later_on_a_merged_day_are_merged(spark, tmp_path):
    import datetime as dt

    from quarterdeck import schemas as S
    from quarterdeck.plans import upserts

    def deliver(name, rows):
        columns = S.RAW_TABLES["key_metrics"]
        spark.createDataFrame(rows, columns).coalesce(1).write.parquet(str(tmp_path / "raw" / name))

    def bar(company, session, close, hour):
        price = Decimal(close)
        return (company, session, price, price, price, price, "vendor_a", dt.datetime(2025, 1, 7, hour, tzinfo=dt.timezone.utc))

    table = upserts.quote_table(spark, str(tmp_path / "keyed"))

    def merge():
        raw = spark.read.schema(S.RAW_TABLES["key_metrics"]).option("recursiveFileLookup", "true").parquet(str(tmp_path / "raw"))
        return {(r.company_id, str(r.session_date)): int(r.stock_price_close) for r in upserts.merge_new_files(table, raw, upserts.keyed_quotes).collect()}

    deliver("morning", [bar(1, "2025-01-06", 10, 9), bar(2, "2025-01-06", 20, 9), bar(3, "not a date", 1, 9)])
    assert merge() == {(1, "2025-01-06"): 10, (2, "2025-01-06"): 20}
    deliver("afternoon", [bar(1, "2025-01-06", 11, 15), bar(2, "2024-12-30", 19, 8), bar(4, "no date either", 1, 15)])
    expected = {(1, "2025-01-06"): 11, (2, "2025-01-06"): 20, (2, "2024-12-30"): 19}
    assert merge() == expected
    assert merge() == expected
    assert table.read_parts("refused", S.KEY_METRICS).count() == 2


def test_bulk_load_reports_its_rejects(spark, tmp_path):
    (tmp_path / "in.csv").write_text("a,b\r\n1,2\r\nx,2\r\n3\r\n")
    load = csv_bulk_load(spark, str(tmp_path / "in.csv"), T.StructType.fromDDL("a long, b long"), report=str(tmp_path / "report"))
    assert load.rows.count() == 1
    assert [(r.rows_read, r.rows_rejected) for r in Table(spark, str(tmp_path / "report")).read().collect()] == [(3, 2)]
