"""Batch runs that are published whole and can be undone whole.

Each run writes its ten datasets to a folder of its own. A marker, written last,
makes it the current run for all readers at once; a second marker undoes it, and
the run before is current again. No dataset is ever copied or computed twice.
One run is published at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.pipeline import control_totals, run_pipeline
from tillroll.session import stored
from tillroll.sources import fs

PREFIX = "run="
FINISHED, UNDONE = "_FINISHED", "_UNDONE"


class NoEarlierRunError(RuntimeError):
    """There is no finished run to go back to."""


def _all_runs(spark: SparkSession, base: str) -> list[str]:
    return sorted(name for name in fs.children(spark, base) if name.startswith(PREFIX))


def standing_runs(spark: SparkSession, base: str) -> list[str]:
    """Folders of the finished runs that were not undone, oldest first; the last one is current."""
    folders = [f"{base.rstrip('/')}/{name}" for name in _all_runs(spark, base)]
    return [f for f in folders if fs.exists(spark, f"{f}/{FINISHED}") and not fs.exists(spark, f"{f}/{UNDONE}")]


def publish_run(spark: SparkSession, source: str | dict[str, DataFrame], base: str) -> str:
    """Run the batch job over ``source`` (a folder or the raw tables) and make it the current run under ``base``; its folder.

    A run that stops part-way stays unseen, and its folder is never used again.
    """
    before = _all_runs(spark, base)
    number = int(before[-1].removeprefix(PREFIX)) + 1 if before else 1
    folder = f"{base.rstrip('/')}/{PREFIX}{number:08d}"
    run_pipeline(spark, source, folder)
    fs.touch(spark, f"{folder}/{FINISHED}")
    return folder


def restore_earlier_run(spark: SparkSession, base: str) -> DataFrame:
    """Undo the current run, so that all ten datasets are those of the finished run before it.

    Returns (dataset, undone_count, row_count, control_total), the last two read
    from the restored datasets. The raw exports are not needed. Without an
    earlier finished run nothing changes and :class:`NoEarlierRunError` is raised.
    """
    runs = standing_runs(spark, base)
    if len(runs) < 2:
        raise NoEarlierRunError(f"no earlier finished run under {base}")
    # Both runs must be readable before anything changes.
    undone = stored(control_totals(spark, runs[-1]).select("dataset", "row_count").withColumnRenamed("row_count", "undone_count"), "undone")
    control_totals(spark, runs[-2])
    fs.touch(spark, f"{runs[-1]}/{UNDONE}")
    restored = control_totals(spark, standing_runs(spark, base)[-1])
    return undone.join(restored, "dataset")
