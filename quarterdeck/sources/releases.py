"""Several tables that readers see switch together.

Every table of a release is first written completely to a folder of its own. Then one small file
names the folder of each table, and readers follow the newest such file. Whenever a job stops, they
find all tables of the release before or all of the new one.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarterdeck.sources.storage import FileSystem

_NUMBERED = re.compile(r"^release-(\d{9})\.json$")


class Releases:
    """The releases of the tables under ``path``. Their folders stay for readers that hold them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.fs = FileSystem(spark, self.path)

    def _newest(self) -> int:
        return max((int(m.group(1)) for name in self.fs.files(self.path) if (m := _NUMBERED.match(name))), default=0)

    def folders(self) -> dict[str, str]:
        """The folder of each table in the newest release."""
        number = self._newest()
        return json.loads(self.fs.read_text(f"{self.path}/release-{number:09d}.json")) if number else {}

    def publish(self, folders: Mapping[str, str]) -> None:
        """Switch readers to ``folders`` in one step; tables that it does not name stay as they are."""
        text = json.dumps(self.folders() | dict(folders))
        number = self._newest() + 1
        draft = f"{self.path}/draft-{uuid.uuid4().hex}.json"
        self.fs.write_text(draft, text)
        if not self.fs.rename(draft, f"{self.path}/release-{number:09d}.json"):
            raise OSError(f"another job published release {number} of {self.path}")

    def table(self, name: str, schema: T.StructType | None = None) -> ReleasedTable:
        return ReleasedTable(self, name, schema)


class ReleasedTable:
    """One table of the releases."""

    def __init__(self, releases: Releases, name: str, schema: T.StructType | None = None):
        self.releases, self.name, self.schema = releases, name, schema

    def stage(self, df: DataFrame) -> str:
        """Write ``df`` completely to a new folder, which no reader sees yet."""
        folder = f"{self.releases.path}/{self.name}/{uuid.uuid4().hex}"
        df.write.parquet(folder)
        return folder

    def commit(self, folder: str) -> None:
        """Make a staged folder the content of this table alone."""
        self.releases.publish({self.name: folder})

    def exists(self) -> bool:
        return self.name in self.releases.folders()

    def read(self) -> DataFrame:
        folders = self.releases.folders()
        if self.name not in folders:
            raise FileNotFoundError(f"{self.releases.path} has no published table {self.name}")
        reader = self.releases.spark.read
        return (reader.schema(self.schema) if self.schema else reader).parquet(folders[self.name])
