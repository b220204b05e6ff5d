"""Streaming, incremental and CSV jobs on small rows built here: redelivered
events, events far behind the watermark, order versions arriving out of
order, a stop and restart between files, and text that CSV finds awkward."""

from __future__ import annotations

import pytest
from datetime import datetime, timedelta
from tillroll.sources.tables import RAW_SCHEMAS
from tillroll.streaming import jobs
from tillroll.streaming.order_state import OrderStateTable, apply_in_batches

T0 = datetime(2024, 3, 1, 10, 0, 0)


def _event(eid, user, etype, minutes, received_minutes=None, product=7):
    at = T0 + timedelta(minutes=minutes)
    received = at + timedelta(minutes=received_minutes if received_minutes is not None else 1)
    return (eid, user, product, etype, at, received)


def _append(spark, rows, table, folder):
    spark.createDataFrame(rows, RAW_SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)


def test_event_ingest_keeps_each_event_once_across_restart(spark, tmp_path):
    source, table, ckpt = str(tmp_path / "src"), str(tmp_path / "events"), str(tmp_path / "ckpt")
    first = [
        _event(1, 10, " View ", 0),
        _event(2, 10, "cart", 5),
        _event(2, 10, "cart", 5, received_minutes=9),  # a redelivery in the same file
        _event(3, None, "view", 6),  # no user: dropped
    ]
    _append(spark, first, "user_events", source)
    jobs.ingest_events(spark, source, table, ckpt)
    second = [_event(1, 10, "view", 0, received_minutes=30), _event(4, 11, "PURCHASE", 20)]
    _append(spark, second, "user_events", source)
    jobs.ingest_events(spark, source, table, ckpt)
    # A third run with nothing new changes nothing.
    jobs.ingest_events(spark, source, table, ckpt)
    got = {r.event_id: (r.event_type, r.received_at) for r in jobs.read_event_table(spark, table).collect()}
    assert got == {
        1: ("view", T0 + timedelta(minutes=1)),
        2: ("cart", T0 + timedelta(minutes=6)),
        4: ("purchase", T0 + timedelta(minutes=21)),
    }


def test_event_ingest_drops_old_ids_redelivered_among_new_ones(spark, tmp_path):
    source, table, ckpt = str(tmp_path / "src"), str(tmp_path / "events"), str(tmp_path / "ckpt")
    _append(spark, [_event(i, 1, "view", i) for i in range(100, 111)], "user_events", source)
    jobs.ingest_events(spark, source, table, ckpt)
    # One file with a lone redelivery, one mixing a redelivery with ids far
    # below and above the stored ones, and one with a null id only.
    _append(spark, [_event(105, 1, "view", 105, 90)], "user_events", source)
    jobs.ingest_events(spark, source, table, ckpt)
    _append(spark, [_event(5, 2, "cart", 1), _event(108, 1, "view", 108, 95), _event(9000, 3, "view", 2)], "user_events", source)
    jobs.ingest_events(spark, source, table, ckpt)
    _append(spark, [_event(None, 4, "view", 3)], "user_events", source)
    jobs.ingest_events(spark, source, table, ckpt)
    got = {r.event_id: r.received_at for r in jobs.read_event_table(spark, table).collect()}
    assert set(got) == {5, 9000, *range(100, 111)}
    assert got[105] == T0 + timedelta(minutes=106)
    assert got[108] == T0 + timedelta(minutes=109)


def test_streaming_funnel_counts_distinct_events(spark, tmp_path):
    source, table, ckpt = str(tmp_path / "src"), str(tmp_path / "funnel"), str(tmp_path / "ckpt")
    _append(spark, [_event(1, 1, "view", 0), _event(2, 1, "view", 1), _event(3, 2, "cart", 2)], "user_events", source)
    jobs.stream_event_funnel(spark, source, table, ckpt)
    _append(spark, [_event(2, 1, "view", 1, 50), _event(5, 3, "Cart ", 3)], "user_events", source)
    jobs.stream_event_funnel(spark, source, table, ckpt)
    got = {r.event_type: r.event_count for r in spark.read.parquet(table).collect()}
    assert got == {"view": 2, "cart": 2}


def test_windowed_counts_close_windows_and_drop_very_late_events(spark, tmp_path):
    source, table, ckpt = str(tmp_path / "src"), str(tmp_path / "windows"), str(tmp_path / "ckpt")
    first = [_event(i, i % 3, "view" if i % 2 else "cart", 7 * i) for i in range(1, 20)]
    _append(spark, first, "user_events", source)
    jobs.stream_windowed_event_counts(spark, source, table, ckpt)
    # Far behind the watermark (the latest event time minus one hour): dropped.
    late = _event(100, 1, "view", -120)
    # A redelivery of the newest event, still within the watermark: counted once.
    second = [late, _event(19, 1, "view", 133, 60), _event(200, 2, "view", 400)]
    _append(spark, second, "user_events", source)
    jobs.stream_windowed_event_counts(spark, source, table, ckpt)
    out = spark.read.parquet(table).collect()
    got = {(r.window_start, r.event_type): r.event_count for r in out}
    assert all(r.window_end - r.window_start == timedelta(minutes=10) for r in out)
    watermark = T0 + timedelta(minutes=400) - timedelta(hours=1)
    expected: dict = {}
    for _eid, _user, _p, etype, at, _received in first + [second[2]]:
        start = at.replace(minute=at.minute - at.minute % 10, second=0)
        if start + timedelta(minutes=10) <= watermark:
            expected[(start, etype)] = expected.get((start, etype), 0) + 1
    assert got == expected


def _versions():
    rows = []
    for order in range(1, 60):
        for v in range(order % 4 + 1):
            rows.append((order, 500 + order, f"2024-03-{1 + order % 28:02d} 08:00:00", ["PLACED", "SHIPPED", "RETURNED", "cancelled"][v],
                         float(order * 10 + v), T0 + timedelta(hours=v, minutes=order)))
    return rows


def test_order_state_keeps_newest_version_in_any_arrival_order(spark, tmp_path):
    versions = spark.createDataFrame(_versions(), RAW_SCHEMAS["shop_orders"])
    newest = {}
    for row in _versions():
        if row[0] not in newest or row[5] > newest[row[0]][5]:
            newest[row[0]] = row
    table = OrderStateTable(spark, str(tmp_path / "orders"))
    apply_in_batches(table, versions, 5)
    # Replaying every batch again changes nothing.
    apply_in_batches(table, versions, 3)
    got = {tuple(r) for r in table.read().collect()}
    assert got == set(newest.values())


def test_streaming_order_upsert_across_restart(spark, tmp_path):
    source, table, ckpt = str(tmp_path / "src"), str(tmp_path / "orders"), str(tmp_path / "ckpt")
    rows = sorted(_versions(), key=lambda r: r[5])
    half = len(rows) // 2
    _append(spark, rows[half:], "shop_orders", source)
    jobs.stream_order_upsert(spark, source, table, ckpt)
    _append(spark, rows[:half], "shop_orders", source)
    jobs.stream_order_upsert(spark, source, table, ckpt)
    newest = {}
    for row in rows:
        if row[0] not in newest or row[5] > newest[row[0]][5]:
            newest[row[0]] = row
    assert {tuple(r) for r in OrderStateTable(spark, table).read().collect()} == set(newest.values())


def test_daily_sales_survive_a_stop_and_touch_only_their_days(spark, small_dir, tmp_path, monkeypatch):
    from pyspark.sql import functions as F

    from tillroll.plans.shop import ShopTables
    from tillroll.streaming.daily import DailyTable
    from tillroll.streaming.incremental import DailySalesRefresher

    shop = ShopTables(spark, small_dir)
    refresher = DailySalesRefresher(spark, str(tmp_path / "daily"), shop.items, shop.products, shop.users)
    orders = shop.raw("shop_orders").where("order_date is not null")
    rows = lambda: sorted(map(str, refresher.read().collect()))
    refresher.apply(orders, 1)
    once = rows()
    refresher.apply(orders, 1)
    assert once and rows() == once

    # All orders of one day move to another; the first try stops before the days are rewritten.
    files = lambda: {p: p.stat().st_mtime_ns for p in (tmp_path / "daily" / "daily").rglob("*.parquet")}
    day, other = refresher.read().select("sales_date").distinct().orderBy("sales_date").limit(2).collect()
    later = F.col("updated_at") + F.expr("interval 1 year")
    moved = orders.where(F.col("order_date").startswith(str(day[0]))).withColumn("order_date", F.lit(str(other[0]))).withColumn("updated_at", later)
    before = files()
    monkeypatch.setattr(DailyTable, "replace_days", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
    with pytest.raises(KeyboardInterrupt):
        refresher.apply(moved, 2)
    monkeypatch.undo()
    refresher.apply(moved, 2)
    assert refresher.read().where(F.col("sales_date") == day[0]).isEmpty()
    total = lambda found: sum(row["lines"] for row in found.collect())
    assert total(refresher.read()) == sum(int(row.split("lines=")[1].split(",")[0]) for row in once)
    changed = {p.parent.name for p, at in files().items() if before.get(p) != at}
    assert changed == {f"day={day[0]}", f"day={other[0]}"}


def test_landing_leaves_the_raw_zone_alone_when_an_export_is_bad(spark, small_dir, tmp_path):
    import shutil
    from pathlib import Path

    from tillroll.sources.storage import land_raw
    from tillroll.sources.tables import RAW_TABLES

    source, zone = tmp_path / "exports", tmp_path / "raw"
    source.mkdir()
    for name in RAW_TABLES:
        shutil.copyfile(Path(small_dir) / f"{name}.parquet", source / f"{name}.parquet")
    # Deliberately corrupted for the test, then replaced by one with a renamed column.
    (source / "user_events.parquet").write_bytes(b"not parquet")
    with pytest.raises(Exception):
        land_raw(spark, str(source), str(zone))
    renamed = spark.read.parquet(f"{small_dir}/user_events.parquet").withColumnRenamed("event_type", "kind")
    (source / "user_events.parquet").rename(source / "broken")
    renamed.write.parquet(str(source / "user_events.parquet"))
    with pytest.raises(ValueError, match="event_type"):
        land_raw(spark, str(source), str(zone))
    assert not zone.exists()


def test_a_batch_takes_several_files(spark, tmp_path):
    source, table, ckpt = str(tmp_path / "src"), str(tmp_path / "events"), str(tmp_path / "ckpt")
    for i in range(4):
        _append(spark, [_event(i, 1, "view", i)], "user_events", source)
    jobs.ingest_events(spark, source, table, ckpt, files_per_batch=2)
    batches = spark.read.parquet(table).groupBy(jobs.BATCH_COLUMN).count().collect()
    assert sorted(r["count"] for r in batches) == [2, 2]
