"""The batch job end to end: raw exports to ten published datasets, the
row-count audit, the dashboard refresh and the partitioned sales export.

``run_pipeline(spark, source, out)`` checks all six inputs and writes the
clean tables that several datasets are made of: events_clean is published,
orders and products go to the run's work folder under
``spark.checkpoint.dir``. The other clean tables flow straight into
order_details and reviews_with_products. The seven marts are made from the
*written* fact, order and event tables. Reading back what was just written
cuts the lineage, so no mart redoes a dedup shuffle or the three joins, and
each scans compact Parquet with column pruning.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import cents_to_amount, sum_cents
from tillroll.operators import anonymising, cleaning, comparing, marts, model, purging, reports
from tillroll.plans.shop import ShopTables
from tillroll.session import new_work_dir, stored, use_utc
from tillroll.sources.csv import read_raw_csv
from tillroll.sources.replacing import finish_replacement, replace_datasets
from tillroll.sources.storage import land_raw, raw_manifest, read_dataset, read_landed, write_dataset
from tillroll.sources.tables import RAW_SCHEMAS, RAW_TABLES, read_all_raw
from tillroll.sources.versions import VersionedTable

JOINED = ("order_details", "reviews_with_products")
PUBLISHED = ("order_details", "reviews_with_products", "events_clean", *marts.MART_NAMES)


#: The clean tables that more than one dataset is made of, or that are published.
SHARED = ("products_clean", "orders_clean", "events_clean")


def _raw_tables(spark: SparkSession, source: str | dict[str, DataFrame]) -> dict[str, DataFrame]:
    if isinstance(source, str):
        return read_all_raw(spark, source)
    missing = [name for name in RAW_TABLES if name not in source]
    if missing:
        raise ValueError(f"missing raw tables: {', '.join(missing)}")
    return {name: source[name].select(*RAW_SCHEMAS[name].names) for name in RAW_TABLES}


def _count(df: DataFrame, stage: str, dataset: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(stage).alias("stage"), F.lit(dataset).alias("dataset"), "row_count"
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_pipeline(spark: SparkSession, source: str | dict[str, DataFrame], out: str) -> DataFrame:
    """Run the whole batch job from ``source`` into ``out``; return the audit.

    ``source`` is the folder of the six raw exports, or the six raw tables by name,
    such as the part of them that belongs to a period.
    The audit has 21 rows (stage, dataset, row_count): six raw tables, six
    clean tables, the two joined tables and the seven marts. Published
    datasets are counted from what was written, and the audit itself is
    stored beside them as the last step.
    """
    use_utc(spark)
    out = out.rstrip("/")
    raw = _raw_tables(spark, source)
    # Clean tables with one use are not written: their rows move once less, and
    # counting them for the audit takes no more than their keys.
    work = new_work_dir(spark, "clean")
    clean = cleaning.clean_all(raw)
    for name in SHARED:
        path = f"{out}/{name}" if name in PUBLISHED else f"{work}/{name}"
        write_dataset(clean[name], path)
        clean[name] = spark.read.parquet(path)
    details = model.order_details(
        clean["order_items_clean"], clean["orders_clean"], clean["products_clean"], clean["users_clean"]
    )
    write_dataset(details, f"{out}/order_details")
    write_dataset(model.reviews_with_products(clean["reviews_clean"], clean["products_clean"]), f"{out}/reviews_with_products")

    published_details = spark.read.parquet(f"{out}/order_details")
    built = marts.build_marts(published_details, clean["orders_clean"], clean["events_clean"])
    for name, df in built.items():
        write_dataset(marts.in_display_order(df, name), f"{out}/{name}")

    parts = [_count(raw[name], "raw", name) for name in RAW_TABLES]
    parts += [_count(clean[name], "clean", name) for name in cleaning.CLEAN_NAMES.values()]
    parts += [_count(spark.read.parquet(f"{out}/{name}"), "joined", name) for name in JOINED]
    parts += [_count(spark.read.parquet(f"{out}/{name}"), "mart", name) for name in marts.MART_NAMES]
    audit = _audits(spark, out)
    audit.publish(_union(parts).coalesce(1), (audit.latest() or 0) + 1)
    return audit.read()


def run_pipeline_from_csv(spark: SparkSession, exports: str, out: str) -> DataFrame:
    """The whole batch job from six header CSV exports, one folder each under ``exports``.

    The exports are read whole into typed Parquet first, in the run's work folder.
    One that is missing, malformed or lacks a declared column fails there, before
    any published dataset is touched. Returns the audit.
    """
    use_utc(spark)
    typed = new_work_dir(spark, "typed-exports")
    tables = {name: read_raw_csv(spark, exports, name) for name in RAW_TABLES}
    for name, rows in tables.items():
        write_dataset(rows, f"{typed}/{name}")
    return run_pipeline(spark, typed, out)


#: The amount that each published dataset is controlled by; others have none.
CONTROLLED = {
    "order_details": "total_item_price",
    "monthly_sales": "total_revenue",
    "category_sales": "total_revenue",
    "top_products": "total_revenue",
    "city_sales": "total_revenue",
    "customer_summary": "total_spent",
    "order_status": "total_amount",
}


def control_totals(spark: SparkSession, out: str) -> DataFrame:
    """(dataset, row_count, control_total) of the ten published datasets, read from storage."""
    total = lambda name: cents_to_amount(sum_cents(CONTROLLED[name])) if name in CONTROLLED else F.lit(None).cast("double")
    counts = [
        read_dataset(spark, f"{out.rstrip('/')}/{name}").agg(F.lit(name).alias("dataset"), F.count(F.lit(1)).alias("row_count"), total(name).alias("control_total"))
        for name in PUBLISHED
    ]
    return _union(counts)


def compare_runs(spark: SparkSession, earlier: str, new: str) -> DataFrame:
    """Per mart, how many keys the run published at ``new`` added, removed, changed and left as ``earlier`` has them."""
    before, after = load_marts(spark, earlier), load_marts(spark, new)
    counts = [comparing.compare_tables(before[name], after[name], keys).select(F.lit(name).alias("dataset"), "*") for name, keys in marts.MART_KEYS.items()]
    return _union(counts)


def purge_raw_zone(spark: SparkSession, raw_zone: str, since: str) -> DataFrame:
    """Delete all rows of shoppers who have been inactive since the UTC time ``since``.

    The five tables that name shoppers are replaced together, so a stop loses no
    other row and the next run completes the deletion. Returns (table,
    rows_before, rows_deleted).
    """
    use_utc(spark)
    finish_replacement(spark, raw_zone)
    raw = {name: read_landed(spark, raw_zone, name) for name in purging.PERSONAL}
    gone = stored(purging.inactive_shoppers(raw, F.lit(since).cast("timestamp")), "inactive")
    before = stored(_union([_count(rows, "before", name) for name, rows in raw.items()]), "before")
    replace_datasets(spark, raw_zone, purging.without_shoppers(raw, gone))
    after = _union([_count(read_landed(spark, raw_zone, name), "after", name) for name in purging.PERSONAL])
    rows = lambda stage: F.sum(F.when(F.col("stage") == stage, F.col("row_count")))
    return before.unionByName(after).groupBy(F.col("dataset").alias("table")).agg(rows("before").alias("rows_before"), (rows("before") - rows("after")).alias("rows_deleted"))


def _audits(spark: SparkSession, out: str) -> VersionedTable:
    return VersionedTable(spark, f"{out.rstrip('/')}/row_counts", "stage string, dataset string, row_count long")


def last_run_row_counts(spark: SparkSession, out: str) -> DataFrame:
    """The audit stored by the last finished run into ``out``; no rows before one has finished."""
    return _audits(spark, out).read()


def published_row_counts(spark: SparkSession, out: str) -> DataFrame:
    """(dataset, row_count) of the ten published datasets, read from storage."""
    parts = [
        read_dataset(spark, f"{out.rstrip('/')}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("dataset"), "row_count")
        for name in PUBLISHED
    ]
    return _union(parts)


def load_marts(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The seven marts read back from ``out``; a missing folder reads as empty."""
    return {name: read_dataset(spark, f"{out.rstrip('/')}/{name}", marts.MART_SCHEMAS[name]) for name in marts.MART_NAMES}


def refresh_dashboard(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """Every dashboard table derived from the published marts alone, plus
    ``dataset_status`` (row count and emptiness per mart)."""
    m = load_marts(spark, out)
    summary = reports.kpi_summary(m["monthly_sales"], m["customer_summary"])
    return {
        "kpi_summary": summary,
        "kpi_cards": reports.kpi_cards(summary),
        "monthly_trend": reports.monthly_trend(m["monthly_sales"]),
        "category_ranking": reports.category_ranking(m["category_sales"]),
        "order_status_share": reports.order_status_share(m["order_status"]),
        "top_10_products": reports.best_products(m["top_products"], 10),
        "funnel_conversion": reports.funnel_conversion(m["event_funnel"]),
        "top_10_cities": reports.best_cities(m["city_sales"], 10),
        "top_20_customers": reports.best_customers(m["customer_summary"], 20),
        "dataset_status": reports.dataset_status(m),
    }


def export_partitioned_sales(spark: SparkSession, details: DataFrame, path: str) -> DataFrame:
    """Publish the sales fact partitioned by order_year and order_month.

    Lines without an order date land in the default (null) partition.
    Returns (order_year, order_month, row_count) read back from the export.
    """
    write_dataset(details, path, ["order_year", "order_month"])
    back = spark.read.parquet(path)
    return back.groupBy("order_year", "order_month").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.col("order_year").cast("int"), F.col("order_month").cast("int"), "row_count"
    )


# Jobs taking the folder of raw exports; outputs go to fresh folders under
# the session's shared folder, where they outlive the returned DataFrame.


def raw_landing(spark: SparkSession, source: str) -> DataFrame:
    """Land the six raw exports in a fresh raw zone; rows per table."""
    return land_raw(spark, source, new_work_dir(spark, "raw-zone"))


def raw_zone_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Land the raw exports, then report files, bytes and rows per landed table."""
    zone = new_work_dir(spark, "raw-zone")
    land_raw(spark, source, zone)
    return raw_manifest(spark, zone)


def purge_inactive_shoppers(spark: SparkSession, source: str, since: str = "2024-07-01") -> DataFrame:
    """Land the raw exports, then delete what they hold about shoppers inactive since ``since``."""
    zone = new_work_dir(spark, "raw-zone")
    land_raw(spark, source, zone)
    return purge_raw_zone(spark, zone, since)


def etl_full_run(spark: SparkSession, source: str) -> DataFrame:
    """The whole batch job into a fresh output folder; the 21-row audit."""
    return run_pipeline(spark, source, new_work_dir(spark, "processed"))


def dashboard_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Run the batch job, publish every dashboard table and report each mart's status."""
    out = new_work_dir(spark, "processed")
    run_pipeline(spark, source, out)
    tables = refresh_dashboard(spark, out)
    for name, rows in tables.items():
        write_dataset(rows, f"{out}/dashboard/{name}")
    return read_dataset(spark, f"{out}/dashboard/dataset_status", tables["dataset_status"].schema)


def partitioned_sales_export(spark: SparkSession, source: str) -> DataFrame:
    """Export the sales fact partitioned by month; rows per partition."""
    details = ShopTables(spark, source).details
    return export_partitioned_sales(spark, details, new_work_dir(spark, "sales-by-month"))


def anonymised_sales_export(spark: SparkSession, source: str, secret: str | None = None) -> DataFrame:
    """Publish the sales lines for outside analysts, without personal data.

    Buyers have the same code in two exports made with the same ``secret``; by
    default each export draws its own and forgets it.
    """
    path = new_work_dir(spark, "anonymised-sales")
    sold = stored(ShopTables(spark, source).details.select(*anonymising.USED), "sold-lines")
    write_dataset(anonymising.anonymised_sales(sold, secret or secrets.token_hex(32)), path)
    return read_dataset(spark, path)
