"""Tables that switch together: a stop at any point leaves all old or shows all new tables."""

import os

import pytest
from pyspark.sql import functions as F

from quarterdeck.plans import analysis, publish, silver
from quarterdeck.plans.audit import AuditLog
from quarterdeck.plans.raw import raw_tables
from quarterdeck.sources.releases import ReleasedTable, Releases
from quarterdeck.sources.storage import FileSystem


class Stop(Exception):
    """Stands for the end of the driver process."""


def stopping_after(monkeypatch, calls):
    """Let so many writes of tables and files succeed, then stop every further one."""
    left = [calls]

    def counted(method):
        def run(*args, **kwargs):
            if not left[0]:
                raise Stop
            left[0] -= 1
            return method(*args, **kwargs)

        return run

    for owner, name in [(ReleasedTable, "stage"), (FileSystem, "write_text"), (FileSystem, "rename")]:
        monkeypatch.setattr(owner, name, counted(getattr(owner, name)))


def test_release_switches_all_tables_at_once(spark, tmp_path, monkeypatch):
    releases = Releases(spark, str(tmp_path / "r"))
    one, two = releases.table("one"), releases.table("two")
    assert not one.exists()
    with pytest.raises(FileNotFoundError):
        one.read()

    def replace(rows):
        releases.publish({t.name: t.stage(spark.range(rows)) for t in (one, two)})

    replace(1)
    held = one.read()
    for calls in range(4):
        with monkeypatch.context() as patch:
            stopping_after(patch, calls)
            with pytest.raises(Stop):
                replace(5)
        assert [one.read().count(), two.read().count()] == [1, 1]
    replace(5)
    assert [one.read().count(), two.read().count(), held.count()] == [5, 5, 1]
    one.commit(one.stage(spark.range(7)))
    assert [one.read().count(), two.read().count()] == [7, 5]


@pytest.fixture
def raw(spark, data_dir):
    return raw_tables(spark, os.path.join(data_dir, "sf0.001"))


@pytest.mark.parametrize("calls", [2, 7])
def test_stopped_silver_load_keeps_all_tables(spark, raw, tmp_path, monkeypatch, calls):
    root = str(tmp_path / "warehouse")
    audit = AuditLog(spark, f"{root}/audit")
    silver.run_silver(spark, raw.company_info, raw.fin_reports, raw.key_metrics, root, audit)
    state = lambda: {n: t.read().count() for n, t in silver.silver_tables(spark, root).items()}
    before = state()
    with monkeypatch.context() as patch:
        stopping_after(patch, calls)
        with pytest.raises(Stop):
            silver.run_silver(spark, raw.company_info.limit(3), raw.fin_reports.limit(3), raw.key_metrics.limit(3), root, audit)
    assert state() == before


def inputs_until(raw, last_quarter):
    s = silver.silver_frames(raw.company_info, raw.fin_reports, raw.key_metrics)
    clean = analysis.A.clean_results(raw.fin_reports, s.companies, raw.fx_rates).where(F.col("fiscal_eoq") <= last_quarter)
    return publish.Inputs(s.companies, clean, s.prices, raw.shares_history, raw.dividends, raw.fx_rates)


def test_stopped_analytics_keep_all_tables(spark, raw, tmp_path, monkeypatch):
    releases = Releases(spark, str(tmp_path / "analytics"))
    first = {r.relation: r.row_count for r in publish.publish_analytics(releases, inputs_until(raw, "2018-12-31")).collect()}
    assert list(first) == list(publish.ANALYTICS)
    state = lambda: {name: releases.table(name).read().count() for name in publish.ANALYTICS}
    assert state() == first
    everything = inputs_until(raw, "2025-12-31")
    for calls in (8, 20):  # among the tables, and between the new file and its name
        with monkeypatch.context() as patch:
            stopping_after(patch, calls)
            with pytest.raises(Stop):
                publish.publish_analytics(releases, everything)
        assert state() == first
    broken = publish.Inputs(**(vars(everything) | {"dividends": everything.dividends.withColumn("amount_per_share", F.raise_error(F.lit("no feed")).cast("decimal(18,6)"))}))
    with pytest.raises(Exception, match="no feed"):
        publish.publish_analytics(releases, broken)
    assert state() == first
    second = {r.relation: r.row_count for r in publish.publish_analytics(releases, everything).collect()}
    assert state() == second and second["profit_margins"] > first["profit_margins"]


def test_refreshed_analytics_equal_their_jobs(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    counts = {r.relation: r.row_count for r in publish.refresh_analytics(spark, source).collect()}
    assert sorted(publish.refresh_analytics(spark, source).collect()) == sorted(counts.items())
    assert publish.open_analytics(spark, source).count() == 13
    for name in publish.ANALYTICS:
        expected, found = getattr(analysis, name)(spark, source), spark.table(f"analytics_{name}")
        assert found.columns == expected.columns
        assert found.count() == expected.count() == counts[name]
        keys = [c for c in expected.columns if dict(expected.dtypes)[c] != "double"]
        assert found.select(keys).exceptAll(expected.select(keys)).isEmpty()
