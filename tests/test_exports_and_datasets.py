"""CSV exports of awkward text in small splits, column types, and datasets that survive stops and old writers."""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tillroll.operators.comparing import compare_tables
from tillroll.plans import pipeline
from tillroll.sources import replacing
from tillroll.sources.storage import IncompleteDatasetError, land_raw, read_dataset, read_landed
from tillroll.sources.tables import RAW_TABLES, read_raw


@pytest.fixture
def small_splits(spark):
    """Files are read in splits of 64 bytes, so records and quoted fields span several."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


PIECES = ['"', ",", "\n", "\r\n", "word", " ", "é🎉", "\\", "\ue000", "\ue0000", "\n\n\n", '""', "#", "long text " * 9]


def _texts(n):
    draw = random.Random(3)
    return [(i, *(draw.choice([None, "", "".join(draw.choices(PIECES, k=draw.randint(1, 6)))]) for _ in range(2))) for i in range(n)]


def test_parts_of_different_writers_read_as_one_table(spark, tmp_path):
    place, schema = str(tmp_path / "events"), "id long, kind string, at timestamp"
    assert read_dataset(spark, place, schema).count() == 0
    at = datetime(2024, 1, 1)
    spark.createDataFrame([(at, 1), (at, 1)], "at timestamp, id long").write.parquet(place)
    spark.createDataFrame([(2, "view", at)], schema).write.mode("append").parquet(place)
    (tmp_path / "events" / "notes.txt").write_text("not data")
    got = read_dataset(spark, place, schema)
    assert got.columns == ["id", "kind", "at"]
    assert sorted(map(tuple, got.collect()), key=str) == [(1, None, at), (1, None, at), (2, "view", at)]
    assert sorted(read_dataset(spark, place).columns) == ["at", "id", "kind"]
    # A part cut short, as by a failed copy.
    part = next((tmp_path / "events").glob("*.parquet"))
    (tmp_path / "events" / "part-cut.parquet").write_bytes(part.read_bytes()[:200])
    with pytest.raises(Exception, match="part-cut"):
        read_dataset(spark, place, schema)


def test_unfinished_writes_are_errors(spark, tmp_path):
    place = tmp_path / "table"
    (place / "_temporary" / "0").mkdir(parents=True)
    with pytest.raises(IncompleteDatasetError):
        read_dataset(spark, str(place), "id long")
    spark.range(3).write.parquet(str(tmp_path / "other"))
    (tmp_path / "other" / "_SUCCESS").unlink()
    with pytest.raises(IncompleteDatasetError):
        read_dataset(spark, str(tmp_path / "other"), "id long")


def _zone(spark, zone):
    return {name: sorted(map(str, read_landed(spark, zone, name).collect())) for name in RAW_TABLES}


def test_a_corrupt_part_leaves_the_raw_zone_unchanged(spark, small_dir, tmp_path):
    zone, exports = str(tmp_path / "zone"), tmp_path / "exports"
    land_raw(spark, small_dir, zone)
    before = _zone(spark, zone)
    for name in RAW_TABLES:
        read_raw(spark, small_dir, name).limit(9).repartition(3).write.parquet(str(exports / name))
    # Made corrupt for the test: the footer is whole, the pages are not.
    part = sorted((exports / "user_events").glob("*.parquet"))[1]
    data = bytearray(part.read_bytes())
    data[4:200] = bytes(196)
    part.write_bytes(data)
    for crc in (exports / "user_events").glob(".*.crc"):
        crc.unlink()
    with pytest.raises(Exception):
        land_raw(spark, str(exports), zone)
    assert _zone(spark, zone) == before


@pytest.mark.parametrize("stop", ["rename", "parquet", "touch"])
def test_a_stopped_replacement_is_whole_and_can_be_finished(spark, tmp_path, monkeypatch, stop):
    """Stops before a dataset is put in place, within it, and before the end is marked."""
    base = str(tmp_path / "base")
    replacing.replace_datasets(spark, base, {"a": spark.range(5), "b": spark.range(3)})
    real, calls = replacing._put_in_place, []

    def stopped(spark, base, folder):
        if stop == "parquet":
            spark.read.parquet(f"{folder}/a").where("id < 101").write.mode("overwrite").parquet(f"{base}/a")
        elif stop == "touch":
            monkeypatch.setattr(replacing.fs, "touch", lambda *_: calls.append(1) or (_ for _ in ()).throw(KeyboardInterrupt))
            real(spark, base, folder)
        raise KeyboardInterrupt

    monkeypatch.setattr(replacing, "_put_in_place", stopped)
    with pytest.raises(KeyboardInterrupt):
        replacing.replace_datasets(spark, base, {"a": spark.range(100, 104), "c": spark.range(1)})
    monkeypatch.undo()
    count = lambda name: spark.read.parquet(replacing.current_location(spark, base, name)).count()
    assert [count(name) for name in "abc"] == [4, 3, 1]
    replacing.finish_replacement(spark, base)
    assert [spark.read.parquet(f"{base}/{name}").count() for name in "abc"] == [4, 3, 1]
    assert replacing.current_location(spark, base, "a") == f"{base}/a"


def test_purge_completes_after_a_stop(spark, odd_dir, tmp_path, monkeypatch):
    zone = str(tmp_path / "zone")
    land_raw(spark, odd_dir, zone)
    whole = {row["table"]: (row["rows_before"], row["rows_deleted"]) for row in pipeline.purge_inactive_shoppers(spark, odd_dir).collect()}
    assert sum(deleted for _, deleted in whole.values()) > 0
    monkeypatch.setattr(replacing, "_put_in_place", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
    with pytest.raises(KeyboardInterrupt):
        pipeline.purge_raw_zone(spark, zone, "2024-07-01")
    monkeypatch.undo()
    again = {row["table"]: (row["rows_before"], row["rows_deleted"]) for row in pipeline.purge_raw_zone(spark, zone, "2024-07-01").collect()}
    assert again == {name: (before - deleted, 0) for name, (before, deleted) in whole.items()}


def test_comparing_tables_matches_null_keys(spark):
    schema = "a int, b string, x double, y string"
    old = spark.createDataFrame([(1, "k", 1.0, None), (None, "k", 2.0, "v"), (2, None, None, "w"), (3, "K", 1.0, "")], schema)
    new = spark.createDataFrame([(None, 1.0, "k", 1), ("v", 2.5, "k", None), ("w", None, None, 2), ("", 1.0, "k", 3)], "y string, x double, b string, a int")
    assert tuple(compare_tables(old, new, ["a", "b"]).first()) == (1, 1, 1, 2)
    assert tuple(compare_tables(old, new.limit(0), ["a", "b"]).first()) == (0, 4, 0, 0)


def test_compacted_orders_are_stored_once(spark, tmp_path):
    from tillroll.streaming.order_state import OrderStateTable

    table = OrderStateTable(spark, str(tmp_path / "orders"))
    orders = spark.range(50).selectExpr("id order_id", "id user_id", "'d' order_date", "'s' order_status", "1.0D total_amount", "timestamp'2024-01-01' updated_at")
    for day in range(3):
        table.upsert(orders.withColumn("updated_at", F.date_add("updated_at", day).cast("timestamp")))
    table.compact()
    stored = spark.read.parquet(str(tmp_path / "orders"))
    assert stored.count() == 50 and stored.select("updated_at").distinct().first()[0] == datetime(2024, 1, 3)
    table.upsert(orders.limit(1).withColumn("order_id", F.lit(99)))
    assert table.read().count() == 51
