"""Session defaults and the storage root that jobs write to."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.quarterdeck.warehouse.dir"

# Settings the jobs rely on: UTC for every timestamp-to-date step, AQE to size shuffles and
# split skewed partitions at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "quarterdeck", **conf: str) -> SparkSession:
    """Create or reuse a session with the library defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set, because every executor has to reach it. Only a local-mode
    session without one gets a fresh temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="quarterdeck-")
        spark.conf.set("spark.checkpoint.dir", root)
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not current.isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def warehouse_root(spark: SparkSession, source_dir: str) -> str:
    """Where the layers built from ``source_dir`` live.

    ``spark.quarterdeck.warehouse.dir`` names the root; otherwise a ``warehouse`` folder under the
    checkpoint root is used. Each source gets its own subfolder, so warehouses built from
    different inputs never overwrite one another.
    """
    base = spark.conf.get(WAREHOUSE_CONF, None) or f"{checkpoint_root(spark)}/warehouse"
    tag = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]
    name = os.path.basename(os.path.normpath(source_dir)) or "source"
    return f"{base.rstrip('/')}/{name}-{tag}"


TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def sized_partitions(df, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Partitions for an explicit repartition of ``df``: one per ``target_bytes`` of its
    estimated size, and never fewer than ``spark.sql.shuffle.partitions``.

    Spark has no estimate for checkpoints and other RDDs and reports ``defaultSizeInBytes``; such
    an input keeps the partitions that it has.
    """
    spark = df.sparkSession
    floor = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    try:
        raw = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        size = raw if isinstance(raw, int) else int(raw.toString())
    except Exception:
        return floor
    if size >= int(spark._jsparkSession.sessionState().conf().defaultSizeInBytes()):
        return max(floor, df.rdd.getNumPartitions())
    return max(floor, -(-size // target_bytes))
