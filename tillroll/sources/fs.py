"""Small file-system queries through Hadoop's FileSystem, so any URI works."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path_and_fs(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return path, fs


def exists(spark: SparkSession, location: str) -> bool:
    path, fs = _path_and_fs(spark, location)
    return bool(fs.exists(path))


def is_dir(spark: SparkSession, location: str) -> bool:
    path, fs = _path_and_fs(spark, location)
    return bool(fs.exists(path)) and bool(fs.getFileStatus(path).isDirectory())


def data_files(spark: SparkSession, location: str) -> list[tuple[str, int]]:
    """(path, bytes) of the data files directly or nested under a folder.

    Hidden and marker files (names starting with '_' or '.') are skipped, as
    Spark's readers skip them.
    """
    path, fs = _path_and_fs(spark, location)
    if not fs.exists(path):
        return []
    found = []
    it = fs.listFiles(path, True)
    while it.hasNext():
        status = it.next()
        p = status.getPath()
        rel = str(p.toUri().getPath())[len(str(path.toUri().getPath())):]
        if any(part.startswith(("_", ".")) for part in rel.split("/") if part and "=" not in part):
            continue
        found.append((str(p), int(status.getLen())))
    return found


def has_success_marker(spark: SparkSession, location: str) -> bool:
    return exists(spark, location.rstrip("/") + "/_SUCCESS")


def has_data_files(spark: SparkSession, location: str) -> bool:
    """True when at least one Parquet file lies under ``location``; stops at the first.

    Hidden and marker files, and whatever lies in hidden folders, do not count.
    """
    path, fs = _path_and_fs(spark, location)
    if not fs.exists(path):
        return False
    base = str(path.toUri().getPath())
    it = fs.listFiles(path, True)
    while it.hasNext():
        rel = str(it.next().getPath().toUri().getPath())[len(base):]
        if rel.endswith(".parquet") and not any(part.startswith(("_", ".")) for part in rel.split("/") if part and "=" not in part):
            return True
    return False


def children(spark: SparkSession, location: str) -> list[str]:
    """Names of the files and folders directly under ``location``; none if it is missing."""
    path, fs = _path_and_fs(spark, location)
    return [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file."""
    path, fs = _path_and_fs(spark, location)
    fs.create(path, True).close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    path, fs = _path_and_fs(spark, source)
    if not fs.rename(path, _path_and_fs(spark, target)[0]):
        raise OSError(f"could not rename {source} to {target}")


def remove_own(spark: SparkSession, location: str) -> None:
    """Remove a folder that the caller made earlier in the same run."""
    path, fs = _path_and_fs(spark, location)
    fs.delete(path, True)
