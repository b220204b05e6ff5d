"""Replacing several datasets of a folder together, so that a stop loses none.

New rows are first written whole to a folder beside the datasets. A marker there
is the moment of change: before it all datasets are as they were, after it
readers take the new rows from there until each dataset is in place. A stopped
replacement is put in place by the next one.

Datasets stay plain Parquet folders. Where one exists already its rows are
written twice, which is the price of never having a moment without a whole copy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import fs

PREFIX = "_replacing-"
READY, IN_PLACE = "_READY", "_IN_PLACE"


def _pending(spark: SparkSession, base: str) -> list[str]:
    """Folders of replacements that are decided but not all in place."""
    folders = [f"{base}/{name}" for name in fs.children(spark, base) if name.startswith(PREFIX)]
    return [f for f in folders if fs.exists(spark, f"{f}/{READY}") and not fs.exists(spark, f"{f}/{IN_PLACE}")]


def current_location(spark: SparkSession, base: str, name: str) -> str:
    """Where the rows of dataset ``name`` under ``base`` are now."""
    base = base.rstrip("/")
    waiting = [f"{folder}/{name}" for folder in _pending(spark, base)]
    return next((place for place in waiting if fs.exists(spark, place)), f"{base}/{name}")


def _put_in_place(spark: SparkSession, base: str, folder: str) -> None:
    for name in fs.children(spark, folder):
        if name in (READY, IN_PLACE):
            continue
        if fs.exists(spark, f"{base}/{name}"):
            spark.read.parquet(f"{folder}/{name}").write.mode("overwrite").parquet(f"{base}/{name}")
        else:
            fs.rename(spark, f"{folder}/{name}", f"{base}/{name}")
    fs.touch(spark, f"{folder}/{IN_PLACE}")


def finish_replacement(spark: SparkSession, base: str) -> None:
    """Put a replacement in place that was stopped after it was decided.

    Its folder is left behind, marked as done; it was made by another run.
    """
    for folder in _pending(spark, base.rstrip("/")):
        _put_in_place(spark, base.rstrip("/"), folder)


def replace_datasets(spark: SparkSession, base: str, datasets: dict[str, DataFrame]) -> None:
    """Replace the named Parquet datasets under ``base``, all of them or none.

    Rows may be read from the very datasets they replace. One writer at a time.
    """
    base = base.rstrip("/")
    finish_replacement(spark, base)
    folder = f"{base}/{PREFIX}{uuid.uuid4().hex[:12]}"
    try:
        for name, rows in datasets.items():
            rows.write.parquet(f"{folder}/{name}")
    except Exception:
        fs.remove_own(spark, folder)
        raise
    fs.touch(spark, f"{folder}/{READY}")
    _put_in_place(spark, base, folder)
    fs.remove_own(spark, folder)
