"""Tables with atomic replacement and appends on plain Parquet folders.

A table is a folder of generations ``g=NNNNNN``; each generation holds segments ``s=NNNNNN``.
A segment counts only once Spark's commit has written its ``_SUCCESS`` marker, so a failed or
interrupted write is never readable. A full refresh starts a new generation, so readers switch
from the old content to the new one only after the new one is complete; an append adds a
segment to the current generation. Old generations are left in place for readers that still
hold them.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_GEN = re.compile(r"^g=(\d+)$")
_SEG = re.compile(r"^s=(\d+)$")


class FileSystem:
    """Minimal access to the Hadoop file system that the session's paths live on."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._path = jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _p(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._p(path)))

    def children(self, path: str) -> list[str]:
        p = self._p(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory()]

    def files(self, path: str) -> list[str]:
        p = self._p(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p) if s.isFile()]

    def is_dir(self, path: str) -> bool:
        return bool(self._fs.getFileStatus(self._p(path)).isDirectory())

    def listing(self, path: str) -> list[tuple[str, int, int]]:
        """(path, length, modification time) of the entries under ``path``, or of ``path``
        itself when it is a file."""
        p = self._p(path)
        if not self._fs.exists(p):
            return []
        return [(str(st.getPath()), int(st.getLen()), int(st.getModificationTime())) for st in self._fs.listStatus(p)]

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._p(path))

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs.rename(self._p(src), self._p(dst)))

    def write_text(self, path: str, text: str) -> None:
        out = self._fs.create(self._p(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str | None:
        p = self._p(path)
        if not self._fs.exists(p):
            return None
        stream = self._fs.open(p)
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()


class Table:
    """A named table stored under ``path``; see the module docstring for the layout."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.fs = FileSystem(spark, self.path)

    def _numbers(self, path: str, pattern: re.Pattern) -> list[int]:
        return sorted(int(m.group(1)) for name in self.fs.children(path) if (m := pattern.match(name)))

    def _committed(self, path: str) -> bool:
        return self.fs.exists(f"{path}/_SUCCESS")

    def _segments(self, gen: int) -> list[str]:
        base = f"{self.path}/g={gen:06d}"
        return [
            f"{base}/s={s:06d}" for s in self._numbers(base, _SEG) if self._committed(f"{base}/s={s:06d}")
        ]

    def current_generation(self) -> int | None:
        """The newest generation whose first segment was committed."""
        for gen in reversed(self._numbers(self.path, _GEN)):
            if self._committed(f"{self.path}/g={gen:06d}/s={0:06d}"):
                return gen
        return None

    def exists(self) -> bool:
        return self.current_generation() is not None

    def paths(self) -> list[str]:
        """Folders holding the current content."""
        gen = self.current_generation()
        return [] if gen is None else self._segments(gen)

    def read(self) -> DataFrame:
        paths = self.paths()
        if not paths:
            raise FileNotFoundError(f"table {self.path} has no committed content")
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(*paths)

    def _write(self, df: DataFrame, target: str, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)

    def stage(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` completely to a private staging folder; nothing becomes readable yet."""
        target = f"{self.path}/_staging/{uuid.uuid4().hex}"
        self._write(df, target, partition_by)
        return target

    def commit(self, staged: str) -> int:
        """Make a staged write the table's content by moving it in as a new generation."""
        gens = self._numbers(self.path, _GEN)
        gen = (gens[-1] + 1) if gens else 1
        self.fs.mkdirs(f"{self.path}/g={gen:06d}")
        if not self.fs.rename(staged, f"{self.path}/g={gen:06d}/s={0:06d}"):
            raise OSError(f"could not switch {self.path} to generation {gen}")
        return gen

    def overwrite(self, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Replace the whole content with ``df``; returns the new generation number.

        The old generation stays readable until the new one is complete, and stays intact if
        the write fails.
        """
        return self.commit(self.stage(df, partition_by))

    def append(self, df: DataFrame, partition_by: list[str] | None = None, compact_at: int | None = None) -> None:
        """Add ``df``'s rows as a new segment of the current generation.

        With ``compact_at``, a generation that reaches that many segments is rewritten as one
        new generation, so small appends do not pile up into many small files.
        """
        gen = self.current_generation()
        if gen is None:
            self.overwrite(df, partition_by)
            return
        base = f"{self.path}/g={gen:06d}"
        segs = self._numbers(base, _SEG)
        self._write(df, f"{base}/s={segs[-1] + 1:06d}", partition_by)
        if compact_at is not None and len(self.paths()) >= compact_at:
            self.overwrite(self.read().coalesce(max(1, len(self.paths()) // compact_at)), partition_by)

    def create_empty(self, schema: T.StructType) -> None:
        """Start an empty generation with ``schema``."""
        self.overwrite(self.spark.createDataFrame([], schema))


def full_refresh(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Replace table ``path`` with ``df`` and return the table as read back.

    Running it again with the same rows leaves the same table: nothing is appended.
    """
    table = Table(spark, path, df.schema)
    table.overwrite(df)
    return table.read()


def append_rows(spark: SparkSession, df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Append ``df`` to table ``path`` by column name; columns ``df`` lacks become NULL.

    Columns are matched by name against the table schema and cast to its types, so a batch
    with fewer columns lands with NULLs in the rest.
    """
    from pyspark.sql import functions as F

    present = set(df.columns)
    aligned = df.select(
        [
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
    table = Table(spark, path, schema)
    table.append(aligned)
    return table.read()
