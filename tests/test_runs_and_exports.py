"""Undoing a batch run, and the sales export without personal data."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest

from tillroll.operators.anonymising import anonymised_sales
from tillroll.plans import pipeline, runs
from tillroll.plans.shop import ShopTables
from tillroll.sources.tables import RAW_TABLES, read_raw


def _totals(frame) -> dict:
    return {r["dataset"]: (r["row_count"], r["control_total"]) for r in frame.collect()}


def test_a_run_is_undone_whole(spark, small_dir, tmp_path):
    base, exports = str(tmp_path / "published"), str(tmp_path / "exports")
    for table in RAW_TABLES:
        rows = read_raw(spark, small_dir, table)
        (rows.where("updated_at < '2024-06-01'") if table == "shop_orders" else rows).write.parquet(f"{exports}/{table}")
    first = runs.publish_run(spark, exports, base)
    want = _totals(pipeline.control_totals(spark, first))
    details = spark.read.parquet(f"{first}/order_details").count()
    with pytest.raises(runs.NoEarlierRunError):
        runs.restore_earlier_run(spark, base)
    assert runs.standing_runs(spark, base) == [first]

    # A run that stops part-way has some datasets and is never current.
    with pytest.raises(Exception):
        runs.publish_run(spark, str(tmp_path / "missing"), base)
    spark.range(1).write.parquet(f"{base}/run=00000002/order_details")
    second = runs.publish_run(spark, small_dir, base)
    assert second.endswith("run=00000003") and runs.standing_runs(spark, base) == [first, second]
    bad = _totals(pipeline.control_totals(spark, second))

    got = runs.restore_earlier_run(spark, base)
    assert _totals(got) == want != bad
    assert {r["dataset"]: r["undone_count"] for r in got.collect()} == {name: n for name, (n, _) in bad.items()}
    assert runs.standing_runs(spark, base) == [first]
    assert spark.read.parquet(f"{runs.standing_runs(spark, base)[-1]}/order_details").count() == details
    with pytest.raises(runs.NoEarlierRunError):
        runs.restore_earlier_run(spark, base)


def _coarsened(lines: list, least: int) -> Counter:
    """The export by the three steps in turn, each counting buyers anew."""

    def few(shown):
        buyers = defaultdict(set)
        for line, pair in zip(lines, shown, strict=True):
            buyers[pair].add(line["user_id"])
        return {pair for pair, ids in buyers.items() if len(ids) < least}

    shown = [(x["gender"], x["city"]) for x in lines]
    rare = few(shown)
    shown = [(None, city) if (gender, city) in rare else (gender, city) for gender, city in shown]
    rare = {pair for pair in few(shown) if pair[0] is None}
    shown = [(None, None) if pair in rare else pair for pair in shown]
    left_out = few(shown) & {(None, None)}
    code = lambda user: hashlib.sha256(f"s:{user}".encode()).hexdigest()
    return Counter(
        (code(x["user_id"]), *pair, x["order_date"] and x["order_date"].date().replace(day=1), x["product_id"], x["total_item_price"])
        for x, pair in zip(lines, shown, strict=True)
        if pair not in left_out
    )


@pytest.mark.parametrize("least", [1, 3, 10, 40, 100_000])
def test_export_shares_every_profile(spark, odd_dir, small_dir, least):
    for folder in (odd_dir, small_dir):
        details = ShopTables(spark, folder).details.checkpoint()
        exported = anonymised_sales(details, "s", least)
        got = Counter(tuple(r) for r in exported.drop("category", "quantity").collect())
        assert got == _coarsened(details.collect(), least)


def test_export_is_a_dataset_with_its_own_codes(spark, small_dir):
    one, two = (pipeline.anonymised_sales_export(spark, small_dir) for _ in range(2))
    assert one.columns == ["buyer_code", "gender", "city", "order_month", "product_id", "category", "quantity", "total_item_price"]
    assert one.count() == two.count() > 0
    assert one.join(two, "buyer_code").isEmpty()


def test_a_run_takes_tables_as_well_as_a_folder(spark, small_dir, tmp_path):
    tables = {name: read_raw(spark, small_dir, name) for name in RAW_TABLES}
    audits = [pipeline.run_pipeline(spark, source, str(tmp_path / name)) for name, source in (("a", small_dir), ("b", tables))]
    assert len({frozenset(map(tuple, audit.collect())) for audit in audits}) == 1
    del tables["reviews"]
    with pytest.raises(ValueError, match="reviews"):
        pipeline.run_pipeline(spark, tables, str(tmp_path / "c"))
    assert not (tmp_path / "c").exists()
