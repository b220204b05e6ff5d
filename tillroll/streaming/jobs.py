"""Structured Streaming jobs over the behaviour log and order versions.

Sources are folders of Parquet files that the shop's exporter appends to,
read with declared schemas. Every query keeps its progress in a checkpoint
folder, so stopping and restarting it resumes exactly where it stopped, and
each sink is idempotent per micro-batch, so a batch replayed after a crash
changes nothing. A micro-batch takes ``files_per_batch`` new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import exact_sum, parse_timestamp_text, round_amount, trim_spaces
from tillroll.sources import fs
from tillroll.sources.tables import RAW_SCHEMAS
from tillroll.streaming.daily import DailyTable, order_day, touched_days
from tillroll.streaming.order_state import OrderStateTable

BATCH_COLUMN = "_batch"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
CHANGELOG_KEY = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
WINDOW = "10 minutes"
LATE_LIMIT = "1 hour"


def _use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state off the JVM heap, unless a provider is chosen."""
    current = spark.conf.get(STATE_PROVIDER_KEY, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB)
        # A batch then stores what it changed, not all files of the state.
        if spark.conf.get(CHANGELOG_KEY, None) is None:
            spark.conf.set(CHANGELOG_KEY, "true")


def read_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """A folder of Parquet exports of ``table`` as a stream, oldest files first."""
    return (
        spark.readStream.schema(RAW_SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(folder)
    )


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def normalised_events(stream: DataFrame) -> DataFrame:
    """Events with event and user, event_type trimmed of ASCII spaces and lower-cased."""
    return stream.where(F.col("event_id").isNotNull() & F.col("user_id").isNotNull()).withColumn(
        "event_type", F.lower(trim_spaces("event_type"))
    )


# Event ingest.


def ingest_events(spark: SparkSession, source_folder: str, table: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Append new clean events from the stream to the event table at ``table``.

    The earliest-received copy of each event_id is stored, and a redelivery is
    dropped however late it comes. Ids seen before are known from checkpointed
    state keyed by event_id (RocksDB when no other store is configured), so a
    batch costs what its own events cost, whatever the table holds. Each batch
    overwrites its own partition, so a replay rewrites the same rows.
    """
    _use_rocksdb_state(spark)
    columns = RAW_SCHEMAS["user_events"].names
    copy = F.struct("received_at", *(c for c in columns if c != "received_at"))
    # The time of the micro-batch: an event is new if no copy came in an earlier one.
    arrived = F.current_timestamp()
    stream = normalised_events(read_stream(spark, source_folder, "user_events", files_per_batch))
    seen = stream.withColumn("arrived", arrived).groupBy("event_id").agg(
        F.min(copy).alias("first"), F.min("arrived").alias("since"), F.max("arrived").alias("last")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.where("since = last").select(*(f"first.{c}" for c in columns), F.lit(batch_id).alias(BATCH_COLUMN))
        writer = fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(BATCH_COLUMN).parquet(table.rstrip("/"))

    _run(seen.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)


def read_event_table(spark: SparkSession, table: str) -> DataFrame:
    """The ingested event table without its batch column."""
    columns = [f.name for f in RAW_SCHEMAS["user_events"].fields]
    if not fs.has_data_files(spark, table):
        return spark.createDataFrame([], RAW_SCHEMAS["user_events"])
    return spark.read.parquet(table).select(*columns)


# Event funnel.


def stream_event_funnel(spark: SparkSession, source_folder: str, table: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Keep event counts per type current; each event_id counts once.

    Deduplication and counts live in checkpointed streaming state (RocksDB
    when no other store is configured); every batch rewrites the small
    counts table whole.
    """
    _use_rocksdb_state(spark)
    stream = normalised_events(read_stream(spark, source_folder, "user_events", files_per_batch))
    counts = stream.dropDuplicates(["event_id"]).groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    _run(counts.writeStream.outputMode("complete").foreachBatch(write_batch), checkpoint)


# Windowed counts.


def stream_windowed_event_counts(
    spark: SparkSession, source_folder: str, table: str, checkpoint: str, late_limit: str = LATE_LIMIT, files_per_batch: int = 1
) -> None:
    """Ten-minute event-time windows of event counts per type.

    A watermark ``late_limit`` behind the latest event time closes windows;
    an event later than that is dropped, and a closed window is appended to
    the table once. Redeliveries within the watermark count once.
    """
    _use_rocksdb_state(spark)
    stream = normalised_events(read_stream(spark, source_folder, "user_events", files_per_batch)).where(
        F.col("event_timestamp").isNotNull()
    )
    watermarked = stream.withWatermark("event_timestamp", late_limit).dropDuplicatesWithinWatermark(["event_id"])
    windows = watermarked.groupBy(F.window("event_timestamp", WINDOW), "event_type").agg(
        F.count(F.lit(1)).alias("event_count")
    )
    out = windows.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "event_type", "event_count"
    )
    _run(out.writeStream.outputMode("append").format("parquet").option("path", table), checkpoint)


# Orders.


def stream_order_upsert(spark: SparkSession, source_folder: str, table: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Merge each micro-batch of order versions into the current-order table, then compact it."""
    state = OrderStateTable(spark, table)
    stream = read_stream(spark, source_folder, "shop_orders", files_per_batch)
    _run(stream.writeStream.foreachBatch(lambda batch, _id: state.upsert(batch)), checkpoint)
    state.compact()


def hourly_order_totals(current: DataFrame) -> DataFrame:
    """Orders and exact header amount per order hour, over clean current orders
    with an order time and a status other than CANCELLED."""
    rows = current.select(
        F.date_trunc("hour", parse_timestamp_text("order_date")).alias("order_hour"),
        F.upper(trim_spaces("order_status")).alias("_status"),
        "total_amount",
    ).where(F.col("order_hour").isNotNull() & ~F.coalesce(F.col("_status") == "CANCELLED", F.lit(False)))
    return rows.groupBy("order_hour").agg(
        F.count(F.lit(1)).alias("orders"), round_amount(exact_sum("total_amount")).alias("amount")
    )


def hourly_orders_table(spark: SparkSession, folder: str) -> DailyTable:
    """The table that :func:`stream_hourly_orders` keeps under ``folder``."""
    return DailyTable(spark, f"{folder.rstrip('/')}/hourly", "order_hour timestamp, orders bigint, amount double", "order_hour")


def stream_hourly_orders(spark: SparkSession, source_folder: str, folder: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Keep orders and amount per order hour current as order versions arrive.

    Versions without a buyer are skipped, as in the clean orders. Each batch
    first records the days its orders occupied before and after the batch
    (so a replay still knows the old days), upserts the current-order table,
    then recomputes the hours of just those days and rewrites them.
    """
    folder = folder.rstrip("/")
    state = OrderStateTable(spark, f"{folder}/current_orders")
    hourly = hourly_orders_table(spark, folder)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(F.col("order_id").isNotNull() & F.col("user_id").isNotNull())
        days = touched_days(state, batch, f"{folder}/touched/batch={batch_id}")
        state.upsert(batch)
        affected = state.read().join(days, order_day() == F.col("day"), "left_semi")
        hourly.replace_days(days, hourly_order_totals(affected))

    stream = read_stream(spark, source_folder, "shop_orders", files_per_batch)
    _run(stream.writeStream.foreachBatch(write_batch), checkpoint)

