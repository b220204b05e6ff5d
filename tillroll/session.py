"""Session settings and the shared work folder the jobs write to."""

from __future__ import annotations

import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
CLEAN_SHUFFLES_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def use_utc(spark: SparkSession) -> None:
    """All calendar parts and text times are read in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Work files that must outlive a task (checkpoints, intermediate tables,
    outputs of jobs that are asked only for a result) go here, never to a
    machine-local temporary folder.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session has no cluster folder; use a fresh
        # private folder and record it as the checkpoint folder so later
        # calls share it.
        local = tempfile.mkdtemp(prefix="tillroll-")
        spark.sparkContext.setCheckpointDir(local)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor can reach")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/tillroll/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``SparkContext.checkpoint`` use the shared folder and return it."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write rows once to the shared folder and read them back.

    This cuts the lineage, so a lost executor never repeats earlier work, and
    gives the planner real sizes instead of estimates carried through joins.
    The shuffle files of the write go as soon as it is done, the folder when
    the session's JVM ends.
    """
    spark = df.sparkSession
    location = new_work_dir(spark, label)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(path)
    before = spark.conf.get(CLEAN_SHUFFLES_KEY)
    spark.conf.set(CLEAN_SHUFFLES_KEY, "true")
    try:
        df.write.option("compression", "zstd").parquet(location)
    finally:
        spark.conf.set(CLEAN_SHUFFLES_KEY, before)
    return spark.read.schema(df.schema).parquet(location)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal ``keys`` in one partition, and as many partitions as the session shuffles to.

    Adaptive execution merges partitions by their compressed size. For narrow
    rows that a task sorts, joins or counts this is a small part of the memory
    they take there, so such rows are better left unmerged.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def let_workers_import(spark: SparkSession) -> None:
    """Python workers of a local session find this package whatever folder it was started in."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[1]))
