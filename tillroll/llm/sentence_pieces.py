"""SentencePiece encoding and decoding of whole documents.

The model's pieces hold the whitespace marker only at their start, so no
merge crosses from a word into the next marker. A text is cut before each
run of markers, each distinct chunk is encoded once, and ids are joined back
by position; the result equals encoding the whole text.
"""

from __future__ import annotations

import re
import struct
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tillroll.llm.chunk_table import ChunkTable
from tillroll.llm.texts import id_and_bytes, slices

MARKER = "▁"
CHUNK = re.compile(f"[ {MARKER}]+[^ {MARKER}]*")


class PieceEncoder:
    """Encodes like the library does, with begin and end ids."""

    def __init__(self, model: bytes) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        if any(MARKER in piece.lstrip(MARKER) for piece in pieces):
            raise ValueError("the model has pieces that cross a whitespace marker")
        self.ends = [struct.pack("<I", i) for i in (self.processor.bos_id(), self.processor.eos_id())]
        self.alone = struct.pack("<I", self.processor.piece_to_id(MARKER))
        self.table = ChunkTable(self._encode)

    def _encode(self, chunks: list[str]) -> list[bytes]:
        # The library puts one marker before a text, so each chunk gives up its first.
        ids = self.processor.encode([chunk[1:] for chunk in chunks], num_threads=1)
        return [struct.pack(f"<{len(x)}I", *x) if x else self.alone for x in ids]

    def encode(self, texts: list[str]) -> list[bytes]:
        begin, end = self.ends
        return [begin + ids + end for ids in self.table.join([CHUNK.findall(" " + text) if text else [] for text in texts])]

    def decode(self, ids: bytes) -> str:
        return self.processor.decode(list(struct.unpack(f"<{len(ids) // 4}I", ids)))


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    """One encoder per worker process, so that later tasks find its table filled."""
    return PieceEncoder(model)


def encode_and_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``ids`` (packed little-endian 32-bit) and the text ``decoded`` from them.

    Null and empty texts give the begin and end ids and an empty text. Every
    row of the input gives one row, also where ids are null or repeat.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def encode(batches):
        encoder = _encoder(model.value)
        for ids, texts in slices(batches):
            packed = encoder.encode([text.decode() for text in texts])
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array(ids, pa.int64()), "ids": packed, "decoded": list(map(encoder.decode, packed))})

    return id_and_bytes(docs).mapInArrow(encode, "doc_id long, ids binary, decoded string")
