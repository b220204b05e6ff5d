"""Near-duplicate groups by SimHash fingerprints and a Gray-order index.

Fingerprints that differ in at most ``MAX_BITS`` bits of four 16-bit blocks
agree in at least two blocks, so each distinct fingerprint is sent to the
parts of its six block pairs and every link is found in one of them. A part
holds those that agree in one pair of blocks, has an index of its own, and
sorts its fingerprints by Gray rank, which puts those sharing bit patterns
side by side, and builds a tree: a node keeps the bits all its members share
and its parent does not have. A search adds up the differences on the way
down and leaves out a whole group once there are too many.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import id_and_bytes, slices
from tillroll.operators.components import connected_components
from tillroll.session import stored

SEED = 42
MAX_BITS = 2
SHINGLE_WORDS = 3
FAN_OUT = 8
QUERIES_AT_ONCE = 4096
HASHES_AT_ONCE = 1 << 15
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bits that are set in over half the hashes of all word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(64, np.int64)
    for start in range(0, last, HASHES_AT_ONCE):
        stop = min(last, start + HASHES_AT_ONCE)
        columns = [words[start + i : stop + i] for i in range(min(shingle_words, len(words)))]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(x), SEED) for x in zip(*columns, strict=True)], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > last, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and its 64-bit ``fingerprint`` as a long; zero for texts without words."""

    def compute(batches):
        for ids, texts in slices(batches):
            found = np.array([fingerprint(text, shingle_words) for text in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array(ids, pa.int64()), "fingerprint": found})

    return id_and_bytes(docs).mapInArrow(compute, "doc_id long, fingerprint long")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The place of each value in the sequence where neighbours differ in one bit."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """A tree over distinct fingerprints in Gray order, searched for whole arrays."""

    def __init__(self, values: np.ndarray) -> None:
        self.order = np.argsort(gray_rank(values), kind="stable")
        shared = np.full(len(values), ALL)
        pattern = values[self.order]
        levels = [(shared, pattern)]
        while len(pattern) > FAN_OUT:
            starts = np.arange(0, len(pattern), FAN_OUT)
            # A bit is shared if every child shares it with the same value.
            ones = np.bitwise_and.reduceat(pattern & shared, starts)
            zeros = np.bitwise_and.reduceat(~pattern & shared, starts)
            shared, pattern = ones | zeros, ones
            levels.append((shared, pattern))
        self.levels = []
        for depth, (shared, pattern) in enumerate(levels):
            above = np.repeat(levels[depth + 1][0], FAN_OUT)[: len(shared)] if depth + 1 < len(levels) else np.uint64(0)
            self.levels.insert(0, (shared & ~above, pattern))

    def near(self, queries: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions (query, value) of all pairs that differ in at most ``bits`` bits."""
        top = len(self.levels[0][1])
        query, node = np.repeat(np.arange(len(queries)), top), np.tile(np.arange(top), len(queries))
        gone = np.zeros(len(query), np.uint8)
        for depth, (residual, pattern) in enumerate(self.levels):
            if depth:
                query, gone = np.repeat(query, FAN_OUT), np.repeat(gone, FAN_OUT)
                node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                inside = node < len(pattern)
                query, node, gone = query[inside], node[inside], gone[inside]
            gone = gone + np.bitwise_count((queries[query] ^ pattern[node]) & residual[node])
            kept = gone <= bits
            query, node, gone = query[kept], node[kept], gone[kept]
        return query, self.order[node]


def spanning_links(values: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Positions of pairs within ``bits`` bits that connect all such values, without cycles."""
    index, root, links = GrayIndex(values), list(range(len(values))), []
    for start in range(0, len(values), QUERIES_AT_ONCE):
        query, value = index.near(values[start : start + QUERIES_AT_ONCE], bits)
        later = value > query + start
        for a, b in zip((query[later] + start).tolist(), value[later].tolist(), strict=True):
            while root[a] != a:
                root[a] = a = root[root[a]]
            while root[b] != b:
                root[b] = b = root[root[b]]
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((a, b))
    return links


def _link(bits: int):
    """Links within each part, from rows sorted by part."""

    def links(part: np.ndarray, values: np.ndarray, documents: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        ends = np.append(starts[1:], len(part))
        found = [np.empty((0, 2), np.int64)]
        for start, end in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist(), strict=True):
            near = spanning_links(values[start:end].view(np.uint64), bits)
            found.append(documents[start:end][np.array(near, np.int64).reshape(-1, 2)])
        return pa.RecordBatch.from_pydict(dict(zip("ab", np.concatenate(found).T.copy(), strict=True)))

    def link(batches):
        rest = [np.empty(0, np.int64)] * 3
        for batch in batches:
            if len(batch):
                columns = [np.concatenate([held, new.to_numpy()]) for held, new in zip(rest, batch.columns, strict=True)]
                # The last part may go on in the next batch.
                whole = int(np.searchsorted(columns[0], columns[0][-1]))
                yield links(*(x[:whole] for x in columns))
                rest = [x[whole:] for x in columns]
        yield links(*rest)

    return link


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` for every document.

    Documents link when their fingerprints differ in at most ``bits`` (0 to 2)
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links.
    Copies share a fingerprint and are handled as one. Null and empty texts
    have fingerprint zero and link like any other. Rows without a ``doc_id``
    keep a row, in the component of their fingerprint; a component of such
    rows alone has no id.
    """
    if not 0 <= bits <= MAX_BITS:
        raise ValueError(f"bits must be from 0 to {MAX_BITS}")
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "fingerprints")
    block = lambda i: F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(F.lit(0xFFFF))
    pairs = F.array(*(block(i) + F.shiftleft(block(j), 16) + F.lit((i * 4 + j) << 32) for i, j in combinations(range(4), 2)))
    dealt = distinct.where(F.col("doc_id").isNotNull()).select(F.explode(pairs).alias("part"), "fingerprint", "doc_id")
    links = dealt.repartition("part").sortWithinPartitions("part").mapInArrow(_link(bits), "a long, b long")
    groups = connected_components(links)
    named = distinct.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
