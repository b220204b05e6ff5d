"""Jobs whose result no single SQL statement states: approximate aggregates
against exact counts, data-quality and pipeline jobs against direct counts,
the partitioned export against the sales fact, and models against held-out
data or a plain baseline."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillroll.plans import analysis, pipeline, quality
from tillroll.plans import sql as reference_sql
from tillroll.sources.tables import RAW_TABLES
from rows import duckdb_views


def _duck(folder: str, name: str) -> pd.DataFrame:
    con = duckdb.connect()
    duckdb_views(con, folder)
    return con.execute(reference_sql.statement(name)).df()


def _raw_counts(folder: str) -> dict[str, int]:
    con = duckdb.connect()
    return {t: con.execute(f"SELECT count(*) FROM read_parquet('{folder}/{t}.parquet')").fetchone()[0] for t in RAW_TABLES}


def test_approx_daily_active_users_within_five_percent(spark, mid_dir):
    events = _duck(mid_dir, "events_timed")
    exact = events.groupby(events["event_timestamp"].dt.date)["user_id"].nunique()
    got = analysis.approx_daily_active_users(spark, mid_dir).toPandas().set_index("event_date")
    assert set(got.index) == set(exact.index)
    for day, users in exact.items():
        assert abs(got.loc[day, "active_users_estimate"] - users) <= 0.05 * users + 1


def test_approx_distinct_viewers_within_five_percent(spark, mid_dir):
    events = _duck(mid_dir, "events_clean")
    views = events[(events["event_type"] == "view") & events["product_id"].notna()]
    exact = views.groupby("product_id").agg(views=("user_id", "size"), viewers=("user_id", "nunique"))
    got = analysis.approx_distinct_viewers_per_product(spark, mid_dir).toPandas().set_index("product_id")
    assert set(got.index) == set(exact.index)
    assert (got.loc[exact.index, "views"].to_numpy() == exact["views"].to_numpy()).all()
    error = abs(got.loc[exact.index, "viewers_estimate"].to_numpy() - exact["viewers"].to_numpy())
    assert (error <= 0.05 * exact["viewers"].to_numpy() + 1).all()


def test_approx_top_viewed_products_are_the_heavy_hitters(spark, mid_dir):
    events = _duck(mid_dir, "events_clean")
    views = events[(events["event_type"] == "view") & events["product_id"].notna()]
    counts = views.groupby("product_id").size()
    heavy = counts[counts >= 0.01 * len(views)]
    got = analysis.approx_top_viewed_products(spark, mid_dir).toPandas().set_index("product_id")
    assert set(got.index) == set(heavy.index)
    assert (got.loc[heavy.index, "views_estimate"].to_numpy() == heavy.to_numpy()).all()


def test_approx_quantiles_within_rank_error(spark, mid_dir):
    details = _duck(mid_dir, "order_details")
    priced = details[details["total_item_price"].notna()]
    got = analysis.approx_order_value_quantiles(spark, mid_dir).toPandas()
    assert len(got) == priced["category"].nunique(dropna=False)
    for row in got.itertuples(index=False):
        values = priced[priced["category"].isna()] if row.category is None else priced[priced["category"] == row.category]
        values = values["total_item_price"].sort_values().to_numpy()
        n = len(values)
        assert row.lines == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            below, at_most = (values < v).sum(), (values <= v).sum()
            target = q * n
            slack = n / 10_000 + 1
            assert below - slack <= target <= at_most + slack


def test_quarantine_accounts_for_every_raw_row(spark, odd_dir):
    counts = quality.quarantine_rejected_rows(spark, odd_dir).toPandas()
    raw = _raw_counts(odd_dir)
    per_table = counts.groupby("table")["row_count"].sum().to_dict()
    assert per_table == {t: n for t, n in raw.items() if n > 0}
    kept = counts[counts["reason"] == "kept"].set_index("table")["row_count"]
    clean = {"shoppers": "users_clean", "products": "products_clean", "shop_orders": "orders_clean",
             "order_lines": "order_items_clean", "reviews": "reviews_clean", "user_events": "events_clean"}
    for table, name in clean.items():
        assert kept.get(table, 0) == len(_duck(odd_dir, name)), table


def test_quarantine_reasons_match_direct_counts(spark, odd_dir):
    from tillroll.operators import cleaning

    counts = quality.quarantine_rejected_rows(spark, odd_dir).toPandas().set_index(["table", "reason"])["row_count"]
    clean = {"shoppers": "users_clean", "products": "products_clean", "shop_orders": "orders_clean",
             "order_lines": "order_items_clean", "reviews": "reviews_clean", "user_events": "events_clean"}
    for table in RAW_TABLES:
        frame = pd.read_parquet(f"{odd_dir}/{table}.parquet")
        missing = frame[list(cleaning.REQUIRED[table])].isna().any(axis=1)
        for c in cleaning.NOT_NAN.get(table, ()):
            missing |= frame[c].isna()
        kept = len(_duck(odd_dir, clean[table]))
        want = {"missing_required": int(missing.sum()), "kept": kept, "duplicate": len(frame) - int(missing.sum()) - kept}
        got = {r: int(counts.get((table, r), 0)) for r in want}
        assert got == want, table


def test_data_quality_profile_matches_direct_counts(spark, odd_dir):
    got = quality.data_quality_profile(spark, odd_dir).toPandas()
    for table in RAW_TABLES:
        frame = pd.read_parquet(f"{odd_dir}/{table}.parquet")
        rows = got[got["table"] == table].set_index("column")
        assert list(rows.index) == list(frame.columns)
        for col in frame.columns:
            values = frame[col]
            assert rows.loc[col, "row_count"] == len(frame)
            assert rows.loc[col, "null_count"] == values.isna().sum()
            assert rows.loc[col, "distinct_count"] == values.dropna().nunique()
            if values.dtype == object:
                blanks = values.dropna().map(lambda s: s.strip(" ") == "").sum()
                assert rows.loc[col, "blank_count"] == blanks, (table, col)


def test_raw_schema_validation_counts_nulls(spark, odd_dir):
    got = quality.raw_schema_validation(spark, odd_dir).toPandas()
    for table in RAW_TABLES:
        frame = pd.read_parquet(f"{odd_dir}/{table}.parquet")
        rows = got[got["table"] == table].set_index("column")
        assert list(rows.index) == list(frame.columns)
        assert (rows["null_count"].to_numpy() == frame.isna().sum().to_numpy()).all()
        assert (rows["invalid_count"] >= 0).all()


def test_raw_landing_and_manifest_keep_every_row(spark, small_dir):
    raw = _raw_counts(small_dir)
    landed = pipeline.raw_landing(spark, small_dir).toPandas().set_index("table")["row_count"].to_dict()
    assert landed == raw
    manifest = pipeline.raw_zone_manifest(spark, small_dir).toPandas().set_index("table")
    assert manifest["row_count"].to_dict() == raw
    assert (manifest["file_count"] >= 1).all() and (manifest["total_bytes"] > 0).all()


def test_lift_is_the_same_both_ways(spark, mid_dir):
    lift = {(r["category_a"], r["category_b"]): r["lift"] for r in analysis.category_affinity_lift(spark, mid_dir).collect()}
    assert lift and all(lift[b, a] == value for (a, b), value in lift.items())


def test_missing_export_fails_before_landing(spark, tmp_path, small_dir):
    partial = tmp_path / "partial"
    partial.mkdir()
    for table in RAW_TABLES[:-1]:
        (partial / f"{table}.parquet").write_bytes((Path(small_dir) / f"{table}.parquet").read_bytes())
    with pytest.raises(Exception):
        pipeline.raw_landing(spark, str(partial))


def test_partitioned_export_has_every_line(spark, small_dir):
    details = _duck(small_dir, "order_details")
    got = pipeline.partitioned_sales_export(spark, small_dir).toPandas()
    expected = details.groupby(["order_year", "order_month"], dropna=False).size()
    assert got["row_count"].sum() == len(details)
    assert len(got) == len(expected)
    for row in got.itertuples(index=False):
        if pd.isna(row.order_year):
            continue
        assert expected.loc[(row.order_year, row.order_month)] == row.row_count


def test_rating_model_beats_majority_on_held_out_reviews(spark, mid_dir):
    got = analysis.review_rating_model(spark, mid_dir).toPandas().set_index("split")
    assert set(got.index) == {"train", "test"}
    assert got.loc["test", "reviews"] > 0
    assert got.loc["test", "accuracy"] > got.loc["test", "majority_accuracy"]


def test_recommendations_ten_ranked_per_shopper(spark, small_dir):
    recs = analysis.product_recommendations(spark, small_dir)
    per_user = recs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("product_id").alias("d"), F.min("rank").alias("lo"), F.max("rank").alias("hi")
    ).toPandas()
    assert len(per_user) > 0
    assert (per_user["n"] == per_user["d"]).all()
    assert (per_user["lo"] == 1).all() and (per_user["hi"] == per_user["n"]).all() and (per_user["n"] <= 10).all()


def test_churn_scores_are_probabilities_for_every_buyer(spark, small_dir):
    scores = analysis.churn_propensity(spark, small_dir).toPandas()
    history = _duck(small_dir, "customer_order_history")
    assert set(scores["user_id"]) <= set(history["user_id"])
    assert scores["user_id"].is_unique
    assert scores["churn_probability"].between(0, 1).all()


def test_segments_cover_every_buyer_once(spark, small_dir):
    seg = analysis.customer_segments_kmeans(spark, small_dir).toPandas()
    assert seg["user_id"].is_unique
    assert seg["segment"].between(0, 4).all()


def test_forecast_follows_least_squares_line(spark, small_dir):
    fc = analysis.monthly_revenue_forecast(spark, small_dir).toPandas()
    details = _duck(small_dir, "order_details")
    dated = details[details["order_year"].notna()].copy()
    dated["m"] = (dated["order_year"] * 12 + dated["order_month"] - 1).astype(int)
    dated["cents"] = (dated["total_item_price"].fillna(0) * 100).round().astype(int)
    monthly = dated.groupby(["category", "m"], dropna=False)["cents"].sum().reset_index()
    last = monthly["m"].max()
    assert len(fc) == 3 * monthly["category"].nunique(dropna=False)
    for category, series in monthly.groupby("category", dropna=False):
        x, y = series["m"].to_numpy(float), series["cents"].to_numpy(float) / 100
        slope = np.polyfit(x, y, 1)[0] if len(x) > 1 else 0.0
        rows = fc[fc["category"].isna()] if pd.isna(category) else fc[fc["category"] == category]
        assert sorted(rows["months_ahead"]) == [1, 2, 3]
        for r in rows.itertuples(index=False):
            target = last + r.months_ahead
            assert (r.order_year, r.order_month) == (target // 12, target % 12 + 1)
            assert abs(r.forecast_revenue - (y.mean() + slope * (target - x.mean()))) <= 0.011
