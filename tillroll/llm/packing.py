"""Packing tokenized documents into training sequences along a Hilbert curve.

Each document's hashed token counts are projected to a few dimensions. The
documents are range-sorted by the Hilbert key of that point and laid end to
end, so a sequence holds documents with alike vocabulary. A sequence is cut
wherever it is full; what is left at the end of a range is cut into lengths
that are powers of two, which need no padding.
"""

from __future__ import annotations

import gc
import json
import re
import struct
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillroll.llm.chunk_table import ChunkTable
from tillroll.llm.hilbert import hilbert_keys, to_cells
from tillroll.llm.texts import id_and_bytes, slices
from tillroll.llm.word_merges import WordMerges
from tillroll.session import stored

SEQUENCE_TOKENS = 4096
BUCKETS = 4096
DIMENSIONS = 4
BITS = 12
#: Letters that may combine with what follows. Lower-casing them first could change a token, as it could a special token.
COMBINING = re.compile(rb"[A-Z][\xcc-\xff]")
#: On each line a word of lower-case Latin letters, which normalising leaves as it is, and the marks after it, which are a word of their own; or anything else.
PLAIN = re.compile(rb"(?m)^(?:((?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+)([!-/:-@\[-`{-~]*)|.+)$")
PIECE = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=1)
def _table(tokenizer: str) -> ChunkTable:
    """One table per worker process, so that later tasks find it filled."""
    # The long lists of words below hold no cycles, so they need not be searched for any so often.
    gc.set_threshold(200_000)
    encoder, merges = Tokenizer.from_str(tokenizer), WordMerges(json.loads(tokenizer)["model"])

    def encode_any(chunks: list[bytes]) -> dict[bytes, bytes]:
        found = encoder.encode_batch_fast([chunk.decode() for chunk in chunks], add_special_tokens=False)
        return {chunk: struct.pack(f"<{len(x)}I", *x.ids) for chunk, x in zip(chunks, found, strict=True)}

    def encode(chunks: list[bytes]) -> list[bytes]:
        plain = PLAIN.findall(b"\n".join(chunks).decode().lower().encode())
        # Most words with a mark after them are known without it.
        words = {word for word, _ in plain if word}
        ids = {word: found for word in words if (found := table.known.get(word))}
        new = list(words - ids.keys())
        ids.update(zip(new, merges.encode(new), strict=True) if new else ())
        others = encode_any(list({marks if word else chunk for (word, marks), chunk in zip(plain, chunks, strict=True)}))
        return [ids[word] + others[marks] if word else others[chunk] for (word, marks), chunk in zip(plain, chunks, strict=True)]

    table = ChunkTable(encode)
    return table


def check_tokenizer(tokenizer: str) -> None:
    """Fail unless texts may be cut at white space, lower-cased, and encoded word by word."""
    sample = "The Harbour's lamps\n\twere LIT, été; 42 boats... came (home)!"
    ids = Tokenizer.from_str(tokenizer).encode(sample, add_special_tokens=False).ids
    ends = json.loads(tokenizer)["model"].get("end_of_word_suffix")
    if not ends or struct.pack(f"<{len(ids)}I", *ids) != _table(tokenizer).join([chunks_of(sample.encode())])[0]:
        raise ValueError("packing needs a tokenizer that ignores case and white space and marks the ends of words")


def chunks_of(text: bytes) -> list[bytes]:
    """The text's words; the tokenizer ignores case, so ASCII letters are lower-cased for fewer distinct ones."""
    cased = b"<|" in text or not text.isascii() and COMBINING.search(text)
    return (text if cased else text.lower()).split()


@lru_cache(maxsize=1)
def _axes() -> np.ndarray:
    return np.random.default_rng(0).normal(size=(BUCKETS, DIMENSIONS))


def curve_keys(documents: list[np.ndarray]) -> np.ndarray:
    """Hilbert keys of documents given as token ids, of which each has one at least."""
    first = np.arange(len(documents)) * BUCKETS
    counts = np.bincount(np.concatenate(documents) % BUCKETS + np.repeat(first, [len(ids) for ids in documents]), minlength=len(first) * BUCKETS)
    filled = np.flatnonzero(counts)
    starts, weights = np.searchsorted(filled, first), np.log1p(counts[filled])[:, None]
    sums = np.add.reduceat(weights * _axes()[filled % BUCKETS], starts)
    points = sums / np.sqrt(np.add.reduceat(weights**2, starts))
    return hilbert_keys(to_cells(points, BITS, -3, 3), BITS)


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``doc_id``, packed ``ids`` closed by ``end_id``, and the curve's ``key``."""
    content = Path(tokenizer_path).read_text()
    check_tokenizer(content)
    tokenizer = docs.sparkSession.sparkContext.broadcast(content)
    end = struct.pack("<I", end_id)

    def encode(batches):
        table = _table(tokenizer.value)
        for doc_ids, texts in slices(batches):
            packed = [ids + end for ids in table.join(list(map(chunks_of, texts)))]
            keys = [curve_keys([np.frombuffer(ids, "<u4") for ids in packed[i : i + 64]]) for i in range(0, len(packed), 64)]
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array(doc_ids, pa.int64()), "ids": packed, "key": np.concatenate(keys)})

    return id_and_bytes(docs).mapInArrow(encode, "doc_id long, ids binary, key long")


def lay_out(documents, first_sequence: int, size: int = SEQUENCE_TOKENS):
    """Rows of PIECE for (doc_id, packed ids) in order, without any gap."""
    sequence, held, filled = first_sequence, [], 0
    for doc_id, ids in documents:
        tokens, start = len(ids) // 4, 0
        while start < tokens:
            length = min(tokens - start, size - filled)
            held.append((doc_id, start, length, ids[start * 4 : (start + length) * 4], tokens, sequence, filled))
            start, filled = start + length, filled + length
            if filled == size:
                yield from held
                sequence, held, filled = sequence + 1, [], 0
    # The rest, under one sequence, is cut anew into powers of two.
    room, used = 1 << filled.bit_length() >> 1, 0
    for doc_id, start, length, ids, tokens, _, _ in held:
        while length:
            part = min(length, room - used)
            yield doc_id, start, part, ids[: part * 4], tokens, sequence, used
            ids, start, length, used = ids[part * 4 :], start + part, length - part, used + part
            if used == room:
                filled -= room
                room, used, sequence = 1 << filled.bit_length() >> 1, 0, sequence + 1


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence, and its ids.

    Null and empty texts are packed as their end id alone. Rows with null or
    repeated ids are packed like any other; an empty table gives no pieces.
    """

    def pack(batches):
        documents = ((i, x.as_py()) for b in batches for i, x in zip(b["doc_id"].to_pylist(), b["ids"], strict=True))
        rows, size = [], 0
        names = [x.split()[0] for x in PIECE.split(", ")]
        types = [pa.binary() if name == "ids" else pa.int64() for name in names]
        batch = lambda: pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types, strict=True)], names)
        for row in lay_out(documents, TaskContext.get().partitionId() << 32):
            rows.append(row)
            size += len(row[3])
            if size > 1 << 20:
                yield batch()
                rows, size = [], 0
        if rows:
            yield batch()

    # Range bounds are sampled first, so the tokens are stored and not computed twice.
    tokens = stored(tokenized(docs, tokenizer_path, end_id), "tokens")
    return tokens.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id").drop("key").mapInArrow(pack, PIECE)
