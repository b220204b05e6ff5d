"""Document texts as UTF-8 bytes, handed to text operators in bounded slices."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import let_workers_import

SLICE_BYTES = 1 << 20


def id_and_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the whole ``text`` as UTF-8 bytes; a null text is empty.

    Every other column is left out, so its name cannot clash with results.
    """
    let_workers_import(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def slices(batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[tuple[list, list[bytes]]]:
    """Ids and texts of consecutive documents, about ``limit`` bytes at a time.

    A document is never cut; one longer than the limit comes alone or last.
    """
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            ids.append(doc_id)
            texts.append(text.as_py())
            size += len(texts[-1])
            if size >= limit:
                yield ids, texts
                ids, texts, size = [], [], 0
        if ids:
            yield ids, texts
