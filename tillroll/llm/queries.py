"""Corpus jobs over a folder of tables: ``job(spark, folder) -> DataFrame``.

Each applies one operator of this package with its production parameters to
a whole table and reduces texts and token ids to counts and digests. The
text jobs take the folder of tokenizer files from ``TOKENIZER_DIR`` unless
it is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.context_mixing import score_documents
from tillroll.llm.curve_neighbours import nearest_by_cosine
from tillroll.llm.licence_scan import scan_licences
from tillroll.llm.line_chunks import remove_repeated_chunks
from tillroll.llm.packing import pack_documents
from tillroll.llm.quality import held_out, learn_quality, quality_score
from tillroll.llm.quality_rules import check_quality
from tillroll.llm.repeated_bytes import remove_repeated_bytes
from tillroll.llm.sentence_pieces import encode_and_decode
from tillroll.llm.simhash import near_duplicate_groups
from tillroll.llm.threshold_search import exact_top_products


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest inner products with any other vector, for every vector id divisible by 20."""
    return exact_top_products(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices found in each document, with the best covered share as score."""
    found = scan_licences(table(spark, folder, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    places, notices = F.col("phrases"), F.col("notices")
    return found.select(
        "doc_id",
        "n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places["first_word"]).alias("first_word"),
        F.array_max(places["first_word"]).alias("last_word"),
        joined(places["label"]).alias("base_labels"),
        joined(F.concat(places["label"], notices["label"])).alias("labels"),
        F.when(F.size(places) > 0, 1.0).otherwise(F.coalesce(F.array_max(notices["covered"]), F.lit(0.0))).alias("score"),
    )


def piece_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text decoded from them."""
    encoded = encode_and_decode(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    return encoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and decision for each document, learned outside the held-out fold."""
    docs = table(spark, folder, "documents")
    score = quality_score(F.col("text"), learn_quality(docs, table(spark, folder, "labels")))
    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 50-byte strings that earlier documents have."""
    cut = remove_repeated_bytes(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_pieces(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors by cosine, for every vector id divisible by 50."""
    return nearest_by_cosine(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document under the context-mixing model and a unigram base."""
    return score_documents(table(spark, folder, "documents"))


def lines_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without the runs of lines that an earlier document has."""
    return remove_repeated_chunks(table(spark, folder, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    groups = near_duplicate_groups(table(spark, folder, "documents"), shingle_words=3, bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the quality rules for each document, and whether it passes them all."""
    checked = check_quality(table(spark, folder, "documents"))
    failed = lambda *rules: F.arrays_overlap("failed", F.array(*map(F.lit, rules)))
    return checked.select(
        "doc_id",
        *(f"measures.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        failed("words", "repeated_words").alias("base_failed"),
        (F.size("failed") == 0).alias("kept"),
        F.array_join("failed", ",").alias("failed_rules"),
    )
