"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; its rows
are written as Parquet and read back as the next stage's ``docs``. All but
the last return the columns they were given, whatever their names, with
``n_chars`` kept true.

Empty tables give no rows. Null and empty texts are scored like others. Rows
equal in ``doc_id`` and text are cut alike and stay or go together; rows without
a ``doc_id`` are never taken for copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.line_chunks import remove_repeated_chunks
from tillroll.llm.packing import pack_documents
from tillroll.llm.quality import learn_quality, quality_score
from tillroll.llm.queries import table, tokenizer_file
from tillroll.llm.repeated_bytes import remove_repeated_bytes
from tillroll.llm.simhash import near_duplicate_groups
from tillroll.session import stored

#: Documents scored lower are rejected.
LEAST_QUALITY = 0.3
END_OF_DOCUMENT = 2


#: Stands for a replacement character that a text has itself, while those of cut characters are removed.
OWN, LITERAL = "\ue0000", "\ue0001"


def _with_text(cut: DataFrame, text: Column, others: str, like: DataFrame) -> DataFrame:
    """The columns of ``like`` with a new ``text`` and a count of its characters; the rest comes from the struct ``others``."""
    cut = cut.select(text.alias("text"), others)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*(new.get(c, F.col(f"{others}.`{c}`")).alias(c) for c in like.columns))


def _whole_characters(kept: Column) -> Column:
    """Bytes as text, without what cuts have left of characters."""
    text = kept.cast("string")
    marked = F.replace(F.replace(text, F.lit("\ue000"), F.lit(LITERAL)), F.lit("\ufffd"), F.lit(OWN))
    whole = F.replace(F.make_valid_utf8(marked), F.lit("\ufffd"), F.lit(""))
    return F.when(F.is_valid_utf8(text), text).otherwise(F.replace(F.replace(whole, F.lit(OWN), F.lit("\ufffd")), F.lit(LITERAL), F.lit("\ue000")))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, learned from ``labels``, does not reject."""
    model = learn_quality(docs, table(spark, folder, "labels"))
    return docs.where(quality_score(F.col("text"), model) >= LEAST_QUALITY)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the runs of lines that an earlier document has."""
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("others")
    return _with_text(remove_repeated_chunks(docs.select("doc_id", "text", others)), F.col("text"), "others", docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each near-duplicate group, and all without a ``doc_id``."""
    groups = near_duplicate_groups(docs)
    later = groups.where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the 50-byte strings that an earlier document has."""
    return _with_text(remove_repeated_bytes(docs), _whole_characters(F.col("kept")), "others", docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents laid out in training sequences, with their token ids."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", cut_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("repeated passage removal", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``; the result is the packed pieces."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
