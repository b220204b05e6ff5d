"""Data-quality jobs over the raw exports: type validation, column profiles
and the quarantine of rejected rows.

Each table is profiled in one aggregation pass whose per-column results are
then unpivoted with ``stack``, so the work is one scan per table however
many columns it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import decimal_text_to_double, is_blank, parse_timestamp_text
from tillroll.operators import cleaning
from tillroll.session import new_work_dir, stored, use_utc
from tillroll.sources.storage import read_dataset, write_dataset
from tillroll.sources.tables import RAW_TABLES, read_raw


def _invalid_rule(table: str, column: str, dtype: T.DataType) -> Column | None:
    """Condition for a non-null raw value that does not convert to its clean type."""
    c = F.col(column)
    if table == "products" and column == "rating":
        return decimal_text_to_double(c, trim=True).isNull()
    if table == "reviews" and column == "rating":
        return decimal_text_to_double(c).isNull()
    if (table, column) in {("shop_orders", "order_date"), ("reviews", "review_date")}:
        return parse_timestamp_text(c).isNull()
    if isinstance(dtype, T.DoubleType):
        return F.isnan(c)
    return None


def _stack(rows: list[list[Column]], names: list[str]) -> Column:
    """One output row per inner list, with columns ``names``."""
    return F.inline(F.array(*[F.struct(*[v.alias(n) for v, n in zip(row, names)]) for row in rows]))


def _one_table(spark: SparkSession, source: str, table: str, stats) -> DataFrame:
    df = read_raw(spark, source, table)
    aggs, rows = [], []
    for i, field in enumerate(df.schema.fields):
        cols, row = stats(table, field, i)
        aggs += cols
        rows.append(row)
    agg = df.agg(*aggs)
    names = rows[0][1]
    return agg.select(_stack([r[0] for r in rows], names))


def raw_schema_validation(spark: SparkSession, source: str) -> DataFrame:
    """Per raw column: the clean type, nulls, and non-null values that do not convert."""
    use_utc(spark)
    clean_types = {
        table: {f.name: f.dataType.simpleString() for f in cleaning.CLEANERS[table](read_raw(spark, source, table)).schema}
        for table in RAW_TABLES
    }

    def stats(table, field, i):
        rule = _invalid_rule(table, field.name, field.dataType)
        nulls = F.count(F.when(F.col(field.name).isNull(), 1)).alias(f"n{i}")
        bad = (F.count(F.when(F.col(field.name).isNotNull() & rule, 1)) if rule is not None else F.lit(0).cast("long"))
        cols = [nulls, bad.alias(f"b{i}")]
        row = [
            F.lit(table),
            F.lit(field.name),
            F.lit(clean_types[table][field.name]),
            F.col(f"n{i}"),
            F.col(f"b{i}").cast("long"),
        ]
        return cols, (row, ["table", "column", "target_type", "null_count", "invalid_count"])

    parts = [_one_table(spark, source, t, stats) for t in RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def data_quality_profile(spark: SparkSession, source: str) -> DataFrame:
    """Per raw column: rows, nulls, distinct non-null values and blank strings."""

    def stats(table, field, i):
        c = F.col(field.name)
        cols = [
            F.count(F.lit(1)).alias(f"r{i}"),
            F.count(F.when(c.isNull(), 1)).alias(f"n{i}"),
            F.countDistinct(c).alias(f"d{i}"),
        ]
        if isinstance(field.dataType, T.StringType):
            cols.append(F.count(F.when(is_blank(c), 1)).alias(f"k{i}"))
            blank = F.col(f"k{i}").cast("long")
        else:
            blank = F.lit(None).cast("long")
        row = [F.lit(table), F.lit(field.name), F.col(f"r{i}"), F.col(f"n{i}"), F.col(f"d{i}"), blank]
        return cols, (row, ["table", "column", "row_count", "null_count", "distinct_count", "blank_count"])

    parts = [_one_table(spark, source, t, stats) for t in RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def tag_rows(raw: DataFrame, table: str) -> DataFrame:
    """Every raw row with ``reason``: kept, missing_required or duplicate.

    Exactly one copy of each key's survivor is kept; other valid rows of the
    key (exact repeats, disagreeing copies, superseded versions) are
    duplicates. Rows get an id at the scan, which breaks the last ties between
    copies, so each key's survivor is known by its id: a partial aggregate, in
    which a key holding a large share of the table collapses before the
    shuffle. The ids of kept rows join back on the id, a key without repeats,
    so no key's rows have to meet in one task.
    """
    cols = raw.columns
    # Ids are only stable within one materialisation, so the numbered rows are
    # stored once and both branches below read the same ids.
    with_id = stored(raw.withColumn("_id", F.monotonically_increasing_id()), "numbered")
    kept_ids = cleaning.survivors(with_id, table).select(F.col("_id").alias("_kept"))
    joined = with_id.join(kept_ids, F.col("_id") == F.col("_kept"), "left")
    reason = (
        F.when(~_all_present(table), "missing_required")
        .when(F.col("_kept").isNotNull(), "kept")
        .otherwise("duplicate")
    )
    return joined.select(*cols, reason.alias("reason"))


def _all_present(table: str) -> Column:
    cond = F.lit(True)
    for c in cleaning.REQUIRED[table]:
        cond = cond & F.col(c).isNotNull()
    for c in cleaning.NOT_NAN.get(table, ()):
        cond = cond & ~F.isnan(F.col(c))
    return cond


def quarantine(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Split every raw table into clean rows and quarantined rejects.

    Rejects are written with their reason to ``out/quarantine/<table>``, and
    the kept rows, normalised, to ``out/<clean name>``. Returns (table,
    reason, row_count) read back from the written datasets.
    """
    use_utc(spark)
    out = out.rstrip("/")
    parts = []
    for table in RAW_TABLES:
        # Tagged once and stored, as both the rejects and the kept rows are read from it.
        tagged = stored(tag_rows(read_raw(spark, source, table), table), "tagged")
        write_dataset(tagged.where(F.col("reason") != "kept"), f"{out}/quarantine/{table}")
        # Kept rows are the survivors of their keys already.
        clean = cleaning.NORMALISERS[table](tagged.where(F.col("reason") == "kept").drop("reason"))
        clean_name = cleaning.CLEAN_NAMES[table]
        write_dataset(clean, f"{out}/{clean_name}")
        rejects = read_dataset(spark, f"{out}/quarantine/{table}", tagged.schema)
        parts.append(rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table"), "reason", "row_count"))
        parts.append(read_dataset(spark, f"{out}/{clean_name}", clean.schema).agg(
            F.count(F.lit(1)).alias("row_count")).select(F.lit(table).alias("table"), F.lit("kept").alias("reason"), "row_count"))
    outdf = parts[0]
    for p in parts[1:]:
        outdf = outdf.unionByName(p)
    return outdf.where(F.col("row_count") > 0)


def quarantine_rejected_rows(spark: SparkSession, source: str) -> DataFrame:
    """Quarantine rejected raw rows into a fresh folder; counts per table and reason."""
    return quarantine(spark, source, new_work_dir(spark, "quarantine"))

