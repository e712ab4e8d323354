"""The end-to-end warehouse refresh: bronze, silver, gold and the quality report.

Every step is a full refresh computed from the previous layer and switched in only once
complete, so rerunning with the same input leaves every table with the same content. A run
records its finished steps together with a fingerprint of its input; a run that starts after an
interrupted one with the same input skips the steps already done and ends with the same tables
as one uninterrupted run.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.plans import bronze, gold, silver
from quarterdeck.plans.audit import AuditLog
from quarterdeck.plans.checks import quality_report_frame
from quarterdeck.plans.raw import RawTables, raw_tables
from quarterdeck.plans.silver import SilverFrames
from quarterdeck.session import warehouse_root
from quarterdeck.sources.storage import Table, FileSystem

STEPS = ["bronze", "silver", "gold", "quality"]


def _fingerprint(spark: SparkSession, source_dir: str) -> str:
    fs = FileSystem(spark, source_dir)
    parts = []
    for name in ["company_info", "fin_reports", "key_metrics"]:
        for path, length, mtime in fs.listing(f"{source_dir.rstrip('/')}/{name}.parquet"):
            parts.append(f"{path}|{length}|{mtime}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()


class RunState:
    """Finished steps of the current run, kept next to the warehouse."""

    def __init__(self, spark: SparkSession, root: str, fingerprint: str):
        self.fs = FileSystem(spark, root)
        self.path = f"{root}/runs/state.json"
        self.fingerprint = fingerprint
        text = self.fs.read_text(self.path)
        state = json.loads(text) if text else {}
        resumable = state.get("fingerprint") == fingerprint and not state.get("finished", False)
        self.run_id = state["run_id"] if resumable else uuid.uuid4().hex[:16]
        self.done = list(state.get("done", [])) if resumable else []
        self._save(finished=False)

    def _save(self, finished: bool) -> None:
        payload = {"fingerprint": self.fingerprint, "run_id": self.run_id, "done": self.done, "finished": finished}
        self.fs.write_text(self.path, json.dumps(payload))

    def mark(self, step: str) -> None:
        self.done.append(step)
        self._save(finished=step == STEPS[-1])


def run_refresh(spark: SparkSession, raw: RawTables, root: str, state: RunState) -> DataFrame:
    audit = AuditLog(spark, f"{root}/audit/load_audit", run_id=state.run_id)
    b_tables = bronze.bronze_tables(spark, root)
    if "bronze" not in state.done:
        sources = {"companies_info": raw.company_info, "fin_reports": raw.fin_reports, "key_metrics": raw.key_metrics}
        bronze.run_bronze(spark, sources, root, audit)
        state.mark("bronze")
    b = {n: t.read() for n, t in b_tables.items()}
    if "silver" not in state.done:
        silver.run_silver(spark, b["companies_info"], b["fin_reports"], b["key_metrics"], root, audit)
        state.mark("silver")
    s_tables = silver.silver_tables(spark, root)
    s = {n: t.read() for n, t in s_tables.items()}
    g_tables = {n: Table(spark, f"{root}/gold/{n}") for n in gold.GOLD_RELATIONS}
    if "gold" not in state.done:
        frames = gold.gold_frames(s["companies_info"], s["fin_reports"], s["key_metrics"])
        g_tables = gold.write_gold(spark, frames, root)
        state.mark("gold")
    gold.register_gold(spark, g_tables, root)
    if "quality" not in state.done:
        # Checks read the tables as written: raw checks the bronze copies, silver checks silver.
        bronze_raw = replace(raw, company_info=b["companies_info"], fin_reports=b["fin_reports"], key_metrics=b["key_metrics"])
        written = SilverFrames(
            s["companies_info"], None, s["fin_reports"], None, s["key_metrics"], None
        )
        Table(spark, f"{root}/reports/quality_report").overwrite(quality_report_frame(bronze_raw, written).coalesce(1))
        state.mark("quality")
    counts = []
    for layer, tables in [("bronze", b_tables), ("silver", s_tables), ("gold", g_tables)]:
        for name, table in tables.items():
            counts.append(table.read().select(F.lit(layer).alias("layer"), F.lit(name).alias("relation"), F.count(F.lit(1)).alias("row_count")).groupBy("layer", "relation").agg(F.sum("row_count").alias("row_count")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select("layer", "relation", F.col("row_count").cast("long"))


def refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> tuple[DataFrame, str]:
    """Run (or resume) the refresh of the warehouse built from ``source_dir``.

    Returns the row counts per written relation and the run id of the audit rows.
    """
    root = root or warehouse_root(spark, source_dir)
    state = RunState(spark, root, _fingerprint(spark, source_dir))
    counts = run_refresh(spark, raw_tables(spark, source_dir), root, state)
    return spark.createDataFrame(counts.collect(), counts.schema), state.run_id


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh bronze, silver, gold and the quality report from the raw tables."""
    return refresh(spark, source_dir)[0]


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit rows of one complete refresh: one per bronze and silver table written."""
    root = warehouse_root(spark, source_dir)
    _, run_id = refresh(spark, source_dir, root)
    audit = AuditLog(spark, f"{root}/audit/load_audit", run_id=run_id)
    rows = audit.rows().where(F.col("layer").isin("bronze", "silver"))
    return rows.select("layer", "table_name", "rows_written", "seconds", "status", "error")
