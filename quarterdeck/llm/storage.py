"""Reading corpus tables and cutting lineage with tables in the shared scratch folder."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from quarterdeck.session import checkpoint_root

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

ARCHIVE = "quarterdeck-code.zip"

# The folders of the tables that ``written`` made in this process.
FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def ship_code(spark: SparkSession) -> None:
    """Send this package to the executors, which may not have it installed; once per context."""
    context = spark.sparkContext
    if ARCHIVE not in context._python_includes:
        package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        target = os.path.join(tempfile.mkdtemp(prefix="quarterdeck-code-"), ARCHIVE)
        shutil.make_archive(target.removesuffix(".zip"), "zip", os.path.dirname(package), os.path.basename(package))
        context.addPyFile(target)


def prepare_texts(spark: SparkSession) -> None:
    """Ship the code, and let texts reach Python in batches of about ``BATCH_BYTES``.

    Spark's own limit is 64 MB, of which an executor holds several copies for each task. A limit
    that the session already sets is kept.
    """
    ship_code(spark)
    if BATCH_LIMIT not in spark.conf.getAll:
        spark.conf.set(BATCH_LIMIT, str(BATCH_BYTES))


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    ship_code(spark)
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str, instead_of: DataFrame | None = None) -> DataFrame:
    """Write ``df`` to a new table under ``spark.checkpoint.dir`` and read it back.

    The table survives lost executors, and the shuffle files behind it are dropped as soon as it
    is complete, so a job of several steps never holds the shuffles of all of them. Then the table
    ``instead_of`` goes, if an earlier call returned it; nothing may read it any more.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    FOLDERS[table] = path
    if instead_of is not None and instead_of in FOLDERS:
        old = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(FOLDERS.pop(instead_of))
        old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)
    return table
