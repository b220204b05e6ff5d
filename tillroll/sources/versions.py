"""Stored tables that are replaced as a whole but never lose their last good state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import fs


class VersionedTable:
    """A Parquet table published in numbered versions under ``path``.

    Readers get the newest version whose write finished. A version is computed
    from those below it, so publishing it again after a stop gives the same
    rows, and no write ever removes the version it reads.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _location(self, version: int) -> str:
        return f"{self.path}/version={version:08d}"

    def latest(self, below: int | None = None) -> int | None:
        """The newest complete version, or the newest of those under ``below``."""
        done = [
            number
            for name in fs.children(self.spark, self.path)
            if name.startswith("version=") and fs.has_success_marker(self.spark, f"{self.path}/{name}")
            for number in [int(name.split("=", 1)[1])]
            if below is None or number < below
        ]
        return max(done, default=None)

    def read(self, below: int | None = None) -> DataFrame:
        version = self.latest(below)
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._location(version))

    def publish(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self._location(version))
