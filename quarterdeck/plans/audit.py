"""The load audit: one appended row per table write, with rows written, duration and outcome."""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarterdeck.sources.storage import Table

AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("seconds", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
])


class AuditLog:
    """Appends audit rows for one run to the persistent table at ``path``."""

    def __init__(self, spark: SparkSession, path: str, run_id: str | None = None):
        self.spark = spark
        self.table = Table(spark, path, AUDIT_SCHEMA)
        self.run_id = run_id or uuid.uuid4().hex

    def _record(self, layer: str, name: str, rows: int | None, seconds: float, status: str, error: str | None, started: dt.datetime) -> None:
        row = [(self.run_id, layer, name, rows, max(0.0, seconds), status, error, started)]
        self.table.append(self.spark.createDataFrame(row, AUDIT_SCHEMA).coalesce(1), compact_at=64)

    def stage(self, layer: str, name: str, table: Table, df: DataFrame) -> tuple[str, int]:
        """Write ``df`` to a staging folder of ``table``, counting its rows on the way.

        The row count comes from an observed metric of the same write, so the data is not read
        a second time. A failed write is recorded and re-raised.
        """
        obs = Observation(f"rows_{layer}_{name}_{uuid.uuid4().hex[:8]}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        started = dt.datetime.now(dt.timezone.utc)
        t0 = time.monotonic()
        try:
            staged = table.stage(observed)
            rows = int(obs.get["rows"])
        except Exception as exc:
            self._record(layer, name, None, time.monotonic() - t0, "failed", str(exc), started)
            raise
        self._pending = getattr(self, "_pending", {})
        self._pending[(layer, name)] = (rows, time.monotonic() - t0, started)
        return staged, rows

    def failed(self, layer: str, name: str, error: str) -> None:
        """Record a staged write that was refused before it was switched in."""
        rows, seconds, started = self._pending.pop((layer, name))
        self._record(layer, name, rows, seconds, "failed", error, started)

    def committed(self, layer: str, name: str) -> None:
        rows, seconds, started = self._pending.pop((layer, name))
        self._record(layer, name, rows, seconds, "ok", None, started)

    def write(self, layer: str, name: str, table: Table, df: DataFrame) -> int:
        """Stage, commit and record one table write; returns the rows written."""
        staged, rows = self.stage(layer, name, table, df)
        table.commit(staged)
        self.committed(layer, name)
        return rows

    def rows(self) -> DataFrame:
        """This run's audit rows."""
        return self.table.read().where(F.col("run_id") == self.run_id)
