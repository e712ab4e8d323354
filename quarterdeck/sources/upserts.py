"""A table with one row per key, into which batches are merged.

The rows lie in one Parquet folder per calendar year. A merge reads the years that the batch touches,
keeps the first row per key in a total order, writes those years anew and switches readers to them in
one step. Overwriting the folders in place would lose rows if the job stopped in between. Merging a
batch again changes nothing, and the final table does not depend on the order of the batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarterdeck.operators.ordering import keep_first
from quarterdeck.sources.releases import Releases


class UpsertedTable:
    """``order`` decides which row a key keeps; ``day`` is the date column that gives the year."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[Column], schema: T.StructType, day: str):
        self.spark, self.keys, self.order, self.schema, self.day = spark, list(keys), list(order), schema, day
        self.releases = Releases(spark, path)

    def _parts(self, kind: str) -> dict[str, str]:
        return {name: folder for name, folder in self.releases.folders().items() if name.startswith(f"{kind}/")}

    def read(self) -> DataFrame:
        folders = self._parts("year").values()
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def read_parts(self, kind: str, schema: T.StructType) -> DataFrame:
        """What the merges kept beside the table under ``kind``."""
        folders = self._parts(kind).values()
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def merge(self, batch: DataFrame, name: str, beside: dict[str, DataFrame] | None = None) -> None:
        """Merge the rows of ``batch``, and keep the frames ``beside`` them under the batch's ``name``.

        A batch that is merged again under its name replaces what was kept beside it.
        """
        year = F.year(self.day)
        touched = [f"year/{r[0]}" for r in batch.select(year).distinct().collect()]
        folders = {}
        if touched:
            known = [folder for part, folder in self._parts("year").items() if part in touched]
            rows = batch.select(*self.schema.fieldNames())
            if known:
                rows = rows.unionByName(self.spark.read.schema(self.schema).parquet(*known))
            target = f"{self.releases.path}/years/{uuid.uuid4().hex}"
            keep_first(rows, self.keys, self.order).withColumn("year", year).write.partitionBy("year").parquet(target)
            folders = {part: f"{target}/{part.replace('/', '=')}" for part in touched}
        for kind, rows in (beside or {}).items():
            part = self.releases.table(f"{kind}/{name}")
            folders[part.name] = part.stage(rows)
        self.releases.publish(folders)
