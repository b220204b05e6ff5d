"""Removing chunks of lines that repeat across documents.

Every line has a hash, and a rolling hash runs over them, two lines at a time.
A chunk is a longest run of places whose rolling hash is found elsewhere too:
its boundaries lie where the content stops repeating, however far the lines
have shifted. The bytes of all its lines are then compared with those of the
first copy, and chunks that other documents had before are cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import stored

#: What tells a document's text apart; rows equal in both are cut alike.
KEY = ["doc", "version"]
#: Lines with a letter or digit that a chunk needs; closing brackets and blank lines are no content.
LEAST_LINES = 2


def _lines(text: str | Column) -> Column:
    return F.split(text, "\n", -1)


def _rolling_hashes(texts: DataFrame) -> DataFrame:
    """KEY, ``line`` and ``rolling``: the hash of that line and the next one."""
    hashes = texts.select(*KEY, F.transform(_lines("text"), lambda line: F.xxhash64(line)).alias("hashes"))
    pairs = F.transform(F.slice("hashes", F.lit(1), F.size("hashes") - 1), lambda h, i: F.xxhash64(h, F.get("hashes", i + 1)))
    return hashes.select(*KEY, F.posexplode(pairs).alias("line", "rolling"))


def _repeated_lines(texts: DataFrame) -> DataFrame:
    """KEY, ``line`` and whether it is ``solid``, for lines of later copies of two lines or more."""
    hashes = stored(_rolling_hashes(texts), "rolling-hashes")
    shared = hashes.groupBy("rolling").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    places = hashes.join(shared, "rolling", "left_semi").groupBy(*KEY).agg(F.collect_list("line").alias("places"))
    # Only here are texts moved: the few lines that may repeat are taken out, to compare their bytes.
    marked = texts.join(places, KEY).select(*KEY, _lines("text").alias("lines"), "places")
    pair = lambda i: F.struct(i.alias("line"), F.get("lines", i).alias("one"), F.get("lines", i + 1).alias("next"))
    pairs = stored(marked.select(*KEY, F.inline(F.transform("places", pair))), "shared-lines")
    place = F.struct(*KEY, "line")
    firsts = pairs.groupBy("one", "next").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    later = pairs.join(firsts, ["one", "next"]).where(place != F.col("first"))
    # In a run of one line over and over, the second pair begins within the first, which stays.
    within = (F.struct(*KEY) == F.struct("first.doc", "first.version")) & (F.col("line") == F.col("first.line") + 1)
    solid = lambda text: F.rlike(text, F.lit(r"[\p{L}\p{N}]")).alias("solid")
    one, following = F.struct("line", solid("one")), F.struct((F.col("line") + 1).alias("line"), solid("next"))
    return later.select(*KEY, F.inline(F.when(within, F.array(following)).otherwise(F.array(one, following)))).distinct()


def _chunks(lines: DataFrame) -> DataFrame:
    """KEY and ``chunks``, the first and last line of each run of lines that has content, from such a line to such a line."""
    run = F.col("line") - F.row_number().over(Window.partitionBy(*KEY).orderBy("line"))
    solid = F.when(F.col("solid"), F.col("line"))
    runs = lines.withColumn("run", run).groupBy(*KEY, "run").agg(F.min(solid).alias("start"), F.max(solid).alias("end"), F.count(solid).alias("solid"))
    return runs.where(F.col("solid") >= LEAST_LINES).groupBy(*KEY).agg(F.collect_list(F.struct("start", "end")).alias("chunks"))


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated chunks of two or more lines cut from ``text``, and how many lines went.

    Adds ``n_lines`` and ``n_removed``; all other columns and all rows stay,
    also a document of which nothing is left. The copy with the smallest
    ``doc_id``, and in it the first, is kept. Blank lines and lines of mere
    punctuation stay at the edges of a chunk, and go only between other lines.
    Null texts stay null. Documents without a ``doc_id`` are returned whole, and
    rows equal in id and text are cut alike. Columns that bear an added name
    are replaced, other names never clash. An empty table gives no rows.
    """
    row = F.struct(*(c for c in docs.columns if c not in ("n_lines", "n_removed"))).alias("row")
    keyed = docs.select(row, F.col("doc_id").alias("doc"), F.xxhash64("text").alias("version"))
    texts = keyed.where(F.col("doc").isNotNull() & F.contains("row.text", F.lit("\n"))).select(*KEY, F.col("row.text").alias("text"))
    cut = keyed.join(_chunks(_repeated_lines(texts)), KEY, "left")
    gone = F.flatten(F.transform("chunks", lambda chunk: F.sequence(chunk["start"], chunk["end"])))
    cut = cut.select("row", _lines("row.text").alias("lines"), gone.alias("gone"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    left = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n"))
    n_lines = F.when(F.col("row.text").isNull() | (F.col("row.text") == ""), 0).otherwise(F.size("lines"))
    return cut.select(
        *(left.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in cut.schema["row"].dataType.names),
        n_lines.cast("long").alias("n_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("n_removed"),
    )
