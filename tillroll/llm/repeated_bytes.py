"""Removing every long string that an earlier document already has.

A shard of the corpus gets all places where a given 24-byte gram is the one
of least hash in a window of 50 bytes. Equal windows have the same such
anchor, so they meet in one shard. Anchors that only one text has are left
out first, and equal segments around an anchor are combined, so that what is
sorted is a small part of the corpus. Each shard builds a suffix array of its
distinct segments by induced sorting; common prefixes of 50 bytes then tell
which windows are equal and which document has each first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.llm.suffix_array import common_prefixes, suffix_array
from tillroll.llm.texts import id_and_bytes, slices
from tillroll.session import stored

MATCH = 50
GRAM = 24
#: Places a text is searched for anchors at once; they must fit in POSITION.
STRETCH = 1 << 23
POSITION = np.uint64((1 << 24) - 1)
MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
#: Bytes of text whose anchors are gathered before they are dealt out.
GATHERED_BYTES = 1 << 24
#: Bytes of segments in one suffix array; small ones stay in a core's cache.
SHARD_BYTES = 1 << 18
ROWS_AT_ONCE = 20_000
CODE_BYTES = 5
KEY = ["doc_id", "text_id"]
CUT_COLUMNS = "doc_id long, text_id long, kept binary, n_bytes long, n_removed long, n_spans long"


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first and last + 1 of each run of windows that have the same anchor."""
    found = [(np.array([], np.uint64), np.array([], np.int64), np.array([], np.int64))]
    for base in range(0, len(text) - MATCH + 1, STRETCH):
        part = text[base : base + STRETCH + MATCH - 1]
        words = np.ndarray((len(part) - 7,), "<u8", part, 0, (1,))
        grams = len(part) - GRAM + 1
        hashes = sum(words[i * 8 : i * 8 + grams] * mixer for i, mixer in enumerate(MIXERS))
        hashes ^= hashes >> np.uint64(32)
        hashes *= MIXERS[0]
        # The least hash and, of equal ones, the leftmost; found by doubling the window.
        least, width, window = hashes & ~POSITION | np.arange(grams, dtype=np.uint64), 1, MATCH - GRAM + 1
        while width * 2 <= window:
            least, width = np.minimum(least[:-width], least[width:]), width * 2
        if width < window:
            least = np.minimum(least[: width - window], least[window - width :])
        first = np.append(0, np.flatnonzero(least[1:] != least[:-1]) + 1)
        own = hashes[(least[first] & POSITION).astype(np.int64)]
        found.append((own ^ own >> np.uint64(29), base + first, base + np.append(first[1:], len(least))))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _codes(hashes: np.ndarray) -> np.ndarray:
    """The upper 40 bits of anchor hashes; the lower ones deal them to parts."""
    return (hashes >> np.uint64(24)).view(np.int64)


def _packed(codes: np.ndarray) -> bytes:
    return np.ascontiguousarray(codes).view(np.uint8).reshape(-1, 8)[:, :CODE_BYTES].tobytes()


def _unpacked(codes: bytes) -> np.ndarray:
    wide = np.zeros((len(codes) // CODE_BYTES, 8), np.uint8)
    wide[:, :CODE_BYTES] = np.frombuffer(codes, np.uint8).reshape(-1, CODE_BYTES)
    return wide.view(np.int64).ravel()


def _deal(parts: int):
    """Rows of anchors by part, each naming the texts that have them.

    Anchors that several texts of a slice share need no further search, so
    they go to any part; one text stands for all of them in the search.
    """

    def rows(part, known, texts, hashes):
        order = np.lexsort((texts, part))
        part, texts, hashes = part[order], texts[order], hashes[order]
        bounds = np.searchsorted(part, np.arange(parts + 1))
        for i in np.flatnonzero(np.diff(bounds)):
            own = slice(bounds[i], bounds[i + 1])
            names, counts = np.unique(texts[own], return_counts=True)
            yield int(i), known, names.tobytes(), counts.astype(np.uint32).tobytes(), _packed(_codes(hashes[own]))

    def deal(batches):
        for ids, texts in slices(batches, GATHERED_BYTES):
            ids, texts = zip(*sorted(zip(ids, texts, strict=True), key=lambda x: x[0]), strict=True)
            own = [np.unique(anchors(text)[0]) for text in texts]
            hashes, names = np.concatenate(own), np.repeat(np.array(ids, np.int64), list(map(len, own)))
            order = np.argsort(hashes, kind="stable")  # the texts of one anchor stay in order
            hashes, names = hashes[order], names[order]
            new = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
            other = new | np.append(True, names[1:] != names[:-1])[: len(hashes)]
            hashes, names, new = hashes[other], names[other], new[other]
            shared = ~new | ~np.append(new[1:], True)[: len(new)]
            out = [*rows(((hashes[new] & POSITION) % np.uint64(parts)).astype(np.int64), False, names[new], hashes[new])]
            out += rows(names[shared] % parts, True, names[shared], hashes[shared])
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out, strict=True)], ["part", "known", "texts", "counts", "anchors"])

    return deal


def _shared(batches):
    """The anchors that at least two texts have, with each of these texts."""
    known, texts, hashes = [], [], []
    for batch in batches:
        for row in batch.to_pylist():
            own = _unpacked(row["anchors"])
            hashes.append(own)
            texts.append(np.repeat(np.frombuffer(row["texts"], np.int64), np.frombuffer(row["counts"], np.uint32)))
            known.append(np.full(len(own), row["known"]))
    if hashes:
        known, texts, hashes = map(np.concatenate, (known, texts, hashes))
        yield pa.RecordBatch.from_pydict({"text_id": texts[known], "anchor": hashes[known]})
        texts, hashes = texts[~known], hashes[~known]
        order = np.lexsort((texts, hashes))
        texts, hashes = texts[order], hashes[order]
        # Texts of one anchor are in order, so any difference shows between neighbours.
        first = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
        differs = ~first & np.append(True, texts[1:] != texts[:-1])[: len(hashes)]
        several = np.logical_or.reduceat(differs, np.flatnonzero(first))[np.cumsum(first) - 1] if len(first) else first
        yield pa.RecordBatch.from_pydict({"text_id": texts[several], "anchor": hashes[several]})


def _segments(batches):
    """The text around each shared anchor: all bytes of the windows it stands for."""
    names = [*KEY, "start", "anchor", "segment"]

    def gathered(held):
        columns = [np.concatenate(x) for x in zip(*(row[:4] for row in held), strict=True)]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array([x for row in held for x in row[4]], pa.binary())], names)

    for batch in batches:
        held, rows = [], 0
        keys = zip(*(batch[x].to_pylist() for x in KEY), strict=True)
        for key, text, wanted in zip(keys, batch["text"], batch["anchors"], strict=True):
            text = text.as_py()
            hashes, first, end = anchors(text)
            codes = _codes(hashes)
            wanted = np.sort(wanted.values.to_numpy())
            hit = wanted[np.searchsorted(wanted[:-1], codes)] == codes
            codes, first, end = codes[hit], first[hit], end[hit]
            pieces = [text[a : b + MATCH - 1] for a, b in zip(first.tolist(), end.tolist(), strict=True)]
            held.append((*(np.full(len(first), x, np.int64) for x in key), first, codes, pieces))
            rows += len(first)
            if rows > ROWS_AT_ONCE:
                yield gathered(held)
                held, rows = [], 0
        if held:
            yield gathered(held)


def first_holders(segments: list[bytes], documents: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs (segment, offset, windows, document) of windows first seen in the same document.

    ``documents`` has the smallest document that holds each segment; equal
    windows of different segments count for the smallest of theirs.
    """
    lengths = np.array([len(x) + 1 for x in segments])
    starts = np.cumsum(lengths) - lengths
    text = np.frombuffer(b"\0".join(segments) + b"\0", np.uint8).astype(np.uint16) + 1
    text[starts + lengths - 1] = 0
    owner = np.repeat(np.arange(len(segments)), lengths)
    order = suffix_array(text, int(lengths.max()))
    prefixes = common_prefixes(text, order, 0, int(lengths.max()))
    window = np.arange(len(text)) <= (starts + lengths - 1 - MATCH)[owner]
    places = order[window[order]]
    new = prefixes[places] < MATCH
    new[0] = True
    least = np.minimum.reduceat(documents[owner[places]], np.flatnonzero(new))[np.cumsum(new) - 1]
    holder = np.empty(len(text), np.int64)
    holder[places] = least
    places = np.flatnonzero(window)
    holder, owner = holder[places], owner[places]
    run = np.flatnonzero(np.append(True, (holder[1:] != holder[:-1]) | (owner[1:] != owner[:-1])))
    return owner[run], places[run] - starts[owner[run]], np.diff(run, append=len(places)), holder[run]


def _holders(batches):
    """Applies first_holders to whole anchors, about SHARD_BYTES of segments at a time."""

    def solve(held):
        table = pa.Table.from_batches(held).combine_chunks()
        new = np.append(True, np.diff(table["anchor"].to_numpy()) != 0)
        # The only segment of an anchor has no equal windows elsewhere.
        lone = new & np.append(new[1:], True)
        alone, several = np.flatnonzero(lone), np.flatnonzero(~lone)
        documents, segments = table["first_doc"].to_numpy(), table["segment"].take(pa.array(several)).to_pylist()
        sizes = pc.binary_length(table["segment"].take(pa.array(alone))).to_numpy() - (MATCH - 1)
        found = [(alone, np.zeros_like(alone), sizes.astype(np.int64), documents[alone])]
        if len(several):
            owner, *rest = first_holders(segments, documents[several])
            found.append((several[owner], *rest))
        owner, offset, windows, holder = (np.concatenate(x) for x in zip(*found, strict=True))
        own = table.select(["anchor", "segment_id"]).take(pa.array(owner))
        columns = [*(x.combine_chunks() for x in own.columns), pa.array(offset), pa.array(windows), pa.array(holder)]
        return pa.RecordBatch.from_arrays(columns, ["anchor", "segment_id", "offset", "windows", "holder"])

    held, size = [], 0
    for batch in batches:
        anchor = batch["anchor"].to_numpy()
        cuts, bytes_ = np.flatnonzero(np.diff(anchor)) + 1, batch["segment"].nbytes / max(1, len(batch))
        if held and len(batch) and held[-1]["anchor"][-1].as_py() != anchor[0]:
            cuts = np.append(0, cuts)
        at = 0
        while at < len(batch):
            wanted = at + max(0, SHARD_BYTES - size) / bytes_
            later = cuts[cuts >= wanted]
            end = int(later[0]) if len(later) else len(batch)
            if end > at:
                held.append(batch.slice(at, end - at))
                size += (end - at) * bytes_
            if len(later):
                yield solve(held)
                held, size, cuts = [], 0, cuts[cuts > end]
            at = end
    if held:
        yield solve(held)


def _cut(batches):
    """Texts without their removed ranges, and what was removed."""
    for batch in batches:
        rows = []
        keys = zip(*(batch[x].to_pylist() for x in KEY), strict=True)
        for key, text, gone in zip(keys, batch["text"], batch["gone"].to_pylist(), strict=True):
            text, at, kept, spans = text.as_py(), 0, [], []
            for start, end in sorted((x["start"], x["end"]) for x in gone or ()):
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(end, spans[-1][1])
                else:
                    spans.append([start, end])
            for start, end in spans:
                kept.append(text[at:start])
                at = end
            kept.append(text[at:])
            rows.append((*key, b"".join(kept), len(text), sum(b - a for a, b in spans), len(spans)))
        types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = [*KEY, "kept", "n_bytes", "n_removed", "n_spans"]
        if rows:
            columns = [pa.array(x, t) for x, t in zip(zip(*rows), types, strict=True)]
            yield pa.RecordBatch.from_arrays([*columns, batch["others"]], [*names, "others"])


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """The bytes ``kept`` of each document, ``n_bytes``, ``n_removed`` and ``n_spans``.

    ``others`` is a struct of all columns of ``docs`` but ``text``; rows equal in
    id and text share the smallest.

    Rows are named by ``doc_id`` and ``text_id``, the hash of the whole text.
    A byte goes if a string of 50 bytes over it also starts in a document with
    a smaller ``doc_id``. Strings are judged on the input, so the order of
    removal does not matter. Null texts count as empty. Rows without a
    ``doc_id`` are kept whole and make no other document shorter; rows that
    share an id do not shorten each other.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = id_and_bytes(docs).withColumn("text_id", F.xxhash64("text"))
    named = texts.where(F.col("doc_id").isNotNull())
    # Equal texts: only the first takes part, the others go whole.
    sizes = named.select(*KEY, F.md5("text").alias("digest"), F.length("text").cast("long").alias("end"))
    firsts = sizes.groupBy("text_id", "digest").agg(F.min("doc_id").alias("first_doc"))
    members = stored(sizes.join(firsts, ["text_id", "digest"]).drop("digest").where(F.col("end") >= MATCH), "texts")
    copies = members.where("doc_id > first_doc").select(*KEY, F.lit(0).cast("long").alias("start"), "end")

    searched = named.select(F.col("text_id").alias("doc_id"), "text").mapInArrow(_deal(parts), "part long, known boolean, texts binary, counts binary, anchors binary")
    shared = searched.repartition(parts, "part").mapInArrow(_shared, "text_id long, anchor long")
    originals = members.where("doc_id = first_doc").select(*KEY).distinct()
    wanted = stored(shared.groupBy("text_id").agg(F.collect_set("anchor").alias("anchors")).join(originals, "text_id"), "shared-anchors")
    segments = named.join(wanted, KEY).select(*KEY, "text", "anchors").mapInArrow(
        _segments, "doc_id long, text_id long, start long, anchor long, segment binary"
    )
    segment_id = F.xxhash64("segment").alias("segment_id")

    distinct = segments.groupBy("anchor", "segment").agg(F.min("doc_id").alias("first_doc"))
    sorted_ = distinct.repartition("anchor").select("anchor", segment_id, "segment", "first_doc").sortWithinPartitions("anchor")
    holders = stored(sorted_.mapInArrow(_holders, "anchor long, segment_id long, offset long, windows long, holder long"), "holders")
    first = F.col("start") + F.col("offset")
    repeats = segments.select(*KEY, "start", "anchor", segment_id).join(holders, ["anchor", "segment_id"]).where("holder < doc_id").select(
        *KEY, first.alias("start"), (first + F.col("windows") + (MATCH - 1)).alias("end")
    )
    gone = repeats.unionByName(copies).groupBy(*KEY).agg(F.collect_list(F.struct("start", "end")).alias("gone"))
    # The other columns come with the ranges, so that texts are moved once for both uses.
    others = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(F.coalesce("text", F.lit("")).cast("binary")).alias("text_id"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
        F.struct(*(F.col(c) for c in docs.columns if c != "text")).alias("others"),
    )
    added = others.where(F.col("doc_id").isNotNull()).groupBy(*KEY).agg(F.min("others").alias("others")).join(gone, KEY, "left")
    nothing = F.lit(None).cast(gone.schema["gone"].dataType).alias("gone")
    nameless = others.where(F.col("doc_id").isNull()).select(*KEY, "text", nothing, "others")
    cut = StructType([*StructType.fromDDL(CUT_COLUMNS).fields, others.schema["others"]])
    return named.join(added, KEY).select(*KEY, "text", "gone", "others").unionByName(nameless).mapInArrow(_cut, cut)
