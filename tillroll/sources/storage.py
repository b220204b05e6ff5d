"""Published datasets: Parquet writers and readers, the raw zone and its manifest.

A dataset is a folder of Parquet part files that Spark's committer
finishes with a ``_SUCCESS`` marker. Writing replaces the whole folder
(``mode("overwrite")``), so a rerun never appends to, or mixes with, the
output of an earlier or interrupted run. A reader treats a missing or empty
folder as an empty table, and a folder with files but no marker as an
unfinished write, which is an error rather than a silently partial table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources import fs
from tillroll.sources.replacing import current_location, replace_datasets
from tillroll.sources.tables import RAW_SCHEMAS, RAW_TABLES, read_all_raw


class IncompleteDatasetError(RuntimeError):
    """A dataset folder holds part files but its write never finished."""


def write_dataset(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing any earlier dataset there.

    A partitioned write is rebalanced by its partition columns first, so each
    task writes few partitions; adaptive execution splits a large partition
    (one month, or the kept rows) over several tasks and merges small ones.
    Files are compressed with zstd, about a third smaller than by default.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_dataset(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """A published dataset; empty (with ``schema``) when the folder is missing or empty.

    Part files may have been written with different columns: they are matched by
    name, and a part without a column has nulls there. The footer of every part
    is read first, in parallel, so a corrupt part raises here. A folder whose
    write did not finish raises :class:`IncompleteDatasetError`. Files that are
    not Parquet are ignored. With ``schema`` its columns are returned, in order.
    """
    if fs.exists(spark, f"{path.rstrip('/')}/_temporary"):
        raise IncompleteDatasetError(f"dataset at {path} holds files of a write that did not finish")
    if not fs.has_data_files(spark, path):
        if schema is None:
            raise FileNotFoundError(f"no dataset at {path} and no schema to stand in for it")
        return spark.createDataFrame([], schema)
    if not fs.has_success_marker(spark, path):
        raise IncompleteDatasetError(f"dataset at {path} has no _SUCCESS marker; its write did not finish")
    found = spark.read.options(pathGlobFilter="*.parquet", mergeSchema="true").parquet(path)
    if schema is None:
        return found
    fields = spark.createDataFrame([], schema).schema.fields
    return found.select(*((F.col(f.name) if f.name in found.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields))


def land_raw(spark: SparkSession, source: str, raw_zone: str) -> DataFrame:
    """Copy the six raw exports from ``source`` into ``raw_zone``, one folder each.

    Values and repeated rows are preserved exactly. All six are replaced
    together: if an export is missing or any part of one is corrupt, the raw
    zone stays as it was. Returns (table, row_count) read back from the copies.
    """
    replace_datasets(spark, raw_zone, read_all_raw(spark, source))
    return landed_row_counts(spark, raw_zone)


def read_landed(spark: SparkSession, raw_zone: str, name: str) -> DataFrame:
    """One landed table, also while a stopped replacement waits to be put in place."""
    return read_dataset(spark, current_location(spark, raw_zone, name), RAW_SCHEMAS[name])


def landed_row_counts(spark: SparkSession, raw_zone: str) -> DataFrame:
    """(table, row_count) of every landed table."""
    counts = [read_landed(spark, raw_zone, name).agg(F.lit(name).alias("table"), F.count(F.lit(1)).alias("row_count")) for name in RAW_TABLES]
    return reduce(DataFrame.unionByName, counts)


def raw_manifest(spark: SparkSession, raw_zone: str) -> DataFrame:
    """Files, bytes and rows of every landed table in ``raw_zone``.

    File sizes come from Spark's binary-file source with only the length
    selected, so no file content is read; rows come from Parquet footers.
    """
    base = raw_zone.rstrip("/")
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(base)
        .select("path", "length")
    )
    table = F.element_at(F.split(F.regexp_replace("path", "/[^/]*$", ""), "/"), -1)
    sizes = files.groupBy(table.alias("table")).agg(
        F.count(F.lit(1)).alias("file_count"), F.sum("length").alias("total_bytes")
    )
    rows = landed_row_counts(spark, raw_zone)
    return sizes.join(rows, "table").select("table", "file_count", F.col("total_bytes").cast("long"), "row_count")
