"""Text operators against brute force and the tokenizer libraries, on rows built here.

All texts are invented for the tests, including the licence lines.
"""

from __future__ import annotations

import os
import random
import re
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from tillroll.llm.context_mixing import Spelling, score_documents, spelling_counts
from tillroll.llm.licence_scan import scan_licences
from tillroll.llm.line_chunks import remove_repeated_chunks
from tillroll.llm.packing import pack_documents
from tillroll.llm.quality import held_out, learn_quality, quality_score
from tillroll.llm.repeated_bytes import remove_repeated_bytes
from tillroll.llm.sentence_pieces import encode_and_decode
from tillroll.llm.simhash import near_duplicate_groups
from tillroll.llm.suffix_array import common_prefixes, suffix_array

SCHEMA = "doc_id long, text string, score string"
PASSAGE = "The quiet harbour kept its lamps lit long after the last boat had come home. "


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    draw = random.Random(3)
    words = ["amber", "Boat", "cedar", "dune's", "écho", "fjord,", "grain.", "日本語", "x́y", "Å", "9"]
    made = {i: " ".join(draw.choices(words, k=draw.randint(1, 90))) for i in range(10, 40)}
    return made | {
        1: None,
        2: "",
        3: "  leading and   inner  spaces ",
        4: "line one\nline two\n\ttabbed\r\nMIT License, Apache  License",
        5: PASSAGE * 3,
        6: "Other words first. " + PASSAGE + "And a tail with a \0 byte.",
        7: PASSAGE * 3,
        8: "<|endoftext|> ▁literal marker <s> 🎉🎉",
        9: "long " * 30_000,
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pieces_equal_the_library(docs, texts, empty):
    path = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = encode_and_decode(docs, path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert list(struct.unpack(f"<{len(row.ids) // 4}I", row.ids)) == ids
        assert row.decoded == library.decode(ids)
    assert encode_and_decode(empty, path).count() == 0


def test_packed_sequences_hold_every_token_once(docs, texts, empty):
    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pieces = pack_documents(docs, path, end_id=2).collect()
    whole: dict[int, bytes] = {}
    for piece in sorted(pieces, key=lambda x: (x.doc_id, x.start)):
        assert piece.start * 4 == len(whole.get(piece.doc_id, b""))
        assert len(piece.ids) == piece.length * 4
        whole[piece.doc_id] = whole.get(piece.doc_id, b"") + piece.ids
    for doc_id, text in texts.items():
        assert np.frombuffer(whole[doc_id], "<u4").tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 2]
    filled: dict[int, int] = {}
    for piece in sorted(pieces, key=lambda x: (x.sequence_id, x.offset)):
        assert piece.offset == filled.get(piece.sequence_id, 0)
        filled[piece.sequence_id] = piece.offset + piece.length
    assert all(size <= 4096 and size & (size - 1) == 0 for size in filled.values())
    assert pack_documents(empty, path, end_id=2).count() == 0


def test_words_are_encoded_as_by_the_library(spark):
    from tillroll.llm.packing import _table, chunks_of

    content = open(tokenizer("word_bpe_49k.json")).read()
    library, table = Tokenizer.from_str(content), _table(content)
    parts = "a B é É ß İ x́ Å 's 'S 日本 9 ½ - ### <|endoftext|> <| 🎉 ÷ Σ the Harbour ' \x85 \x1c \x1f".split(" ") + [" ", "\n", "\t", "\u3000", "\u0301", "aaaa"]
    draw = random.Random(5)
    for _ in range(1500):
        text = "".join(draw.choices(parts, k=draw.randint(1, 12)))
        packed = table.join([chunks_of(text.encode())])[0]
        assert np.frombuffer(packed, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, ascii(text)
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    with pytest.raises(ValueError, match="ends of words"):
        pack_documents(docs, tokenizer("byte_bpe_50k.json"), end_id=2)


def test_licence_phrases_and_changed_notices(spark, empty):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and ASSOCIATED documentation files (the Software) to deal in the Software without any restriction"
    rows = [(1, "apache license, MIT license; GNU general public\nlicense"), (2, notice), (3, None), (4, "the license of apache"), (5, "mit mit license license")]
    found = {r.doc_id: r for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(p.label, p.first_word) for p in found[1].phrases] == [("apache", 0), ("mit", 2), ("gpl", 4)]
    assert [n.label for n in found[2].notices] == ["mit-text"]
    assert not found[3].phrases and found[3].n_words == 0
    assert not found[4].phrases and not found[4].notices
    assert [(p.label, p.first_word) for p in found[5].phrases] == [("mit", 1)]
    assert scan_licences(empty).count() == 0


def test_near_duplicate_groups_match_all_pairs(docs, texts, empty):
    def mark(text: str | None) -> int:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum((sum(h >> bit & 1 for h in hashes) * 2 > len(hashes)) << bit for bit in range(64)) if hashes else 0

    marks = {i: mark(t) for i, t in texts.items()}
    group = {i: i for i in marks}
    for _ in marks:
        for a in marks:
            near = [group[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 2]
            group[a] = min(near)
    rows = near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in rows} == {i: (marks[i], group[i]) for i in marks}
    assert near_duplicate_groups(empty).count() == 0


def test_links_are_found_in_parts_that_span_batches():
    from tillroll.llm.simhash import _link

    draw = np.random.default_rng(9)
    part = np.sort(draw.choice([3, 4, 5, 900, 901], 200, p=[0.6, 0.2, 0.1, 0.05, 0.05]))
    values = np.unique(draw.choice(2**12, 400))[:200]
    draw.shuffle(values)
    table = pa.table({"part": part, "fingerprint": values, "doc_id": np.arange(200)})
    near = lambda a, b: part[a] == part[b] and int(values[a] ^ values[b]).bit_count() <= 2
    want = list(range(200))
    for a in range(200):
        for b in range(a):
            if near(a, b):
                want = [want[a] if x == want[b] else x for x in want]
    for rows in (1, 7, 200):
        root = list(range(200))
        for batch in _link(2)(iter([*table.to_batches(max_chunksize=rows), table.to_batches()[0][:0]])):
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
                assert want[a] == want[b]
                root = [root[a] if x == root[b] else x for x in root]
        assert len(set(root)) == len(set(want))


def test_near_fingerprints_link_across_blocks():
    from tillroll.llm.simhash import spanning_links

    draw = np.random.default_rng(5)
    values = draw.integers(0, 2**63, 400).astype(np.uint64)
    values = np.unique(np.concatenate([values, values[:150] ^ np.uint64(1) << draw.integers(0, 64, 150).astype(np.uint64)]))
    root = list(range(len(values)))
    for a, b in spanning_links(values, 2):
        root = [root[a] if x == root[b] else x for x in root]
    want = list(range(len(values)))
    for a in range(len(values)):
        for b in np.flatnonzero(np.bitwise_count(values ^ values[a]) <= 2).tolist():
            want = [want[a] if x == want[b] else x for x in want]
    assert len(set(root)) == len(set(want))
    assert len({*zip(root, want, strict=True)}) == len(set(want))


def test_suffix_arrays_match_sorting():
    draw = np.random.default_rng(1)
    for size, kinds in [(1, 1), (2, 1), (30, 1), (50, 2), (200, 3), (300, 20)]:
        text = draw.integers(0, kinds, size).astype(np.uint16)
        whole = text.astype(np.uint8).tobytes()
        order = suffix_array(text, size + 1)
        assert order.tolist() == sorted(range(size), key=lambda i: whole[i:])
        shared = common_prefixes(text, order, 0, size)
        for a, b in zip(order[:-1].tolist(), order[1:].tolist(), strict=True):
            same = 0
            while max(a, b) + same < size and whole[a + same] == whole[b + same] != 0:
                same += 1
            assert shared[b] == same


def test_repeated_strings_go_from_later_documents(docs, texts, empty):
    seen: set[bytes] = set()
    want = {}
    for doc_id in sorted(texts):
        text = (texts[doc_id] or "").encode()
        strings = [text[i : i + 50] for i in range(len(text) - 49)]
        gone = {i + j for i, x in enumerate(strings) if x in seen for j in range(50)}
        want[doc_id] = bytes(x for i, x in enumerate(text) if i not in gone), len(gone)
        seen.update(strings)
    rows = remove_repeated_bytes(docs).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed) for r in rows} == want
    assert want[7][1] == len(PASSAGE) * 3 and want[6][1] > 50
    assert remove_repeated_bytes(empty).count() == 0


def test_repeated_line_chunks_keep_their_first_copy(spark, empty):
    block = "\n".join(f"Shared line number {i} of a longer block" for i in range(12))
    rows = [(1, f"own one\n{block}\nend one"), (2, f"own two\nmore\n{block}\nend two"), (3, None), (4, ""), (5, "single"), (None, block)]
    found = {r.doc_id: r for r in remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].text == rows[0][1] and found[None].text == block
    assert found[2].n_removed > 0 and found[2].text.startswith("own two") and found[2].text.endswith("end two")
    assert found[2].text.count("\n") + 1 == found[2].n_lines - found[2].n_removed
    assert found[3].text is None and found[4].text == "" and found[5].text == "single"
    assert remove_repeated_chunks(empty).count() == 0


def test_repeated_runs_of_lines_go_whole_in_any_surroundings(spark):
    draw = random.Random(6)
    fresh = iter(range(10**6))
    own = lambda: [f"own line {next(fresh)}" for _ in range(draw.randint(1, 4))]
    runs = [[f"run {n}.{size} line {i}" for i in range(size)] for size in (2, 3, 5, 10) for n in range(10)]
    firsts = [[*own(), *run, *own()] for run in runs]
    surroundings = [(own(), own()) for _ in runs]
    texts = [*firsts, *([*before, *run, *after] for run, (before, after) in zip(runs, surroundings, strict=True)), ["same"] * 5]
    want = [*firsts, *([*before, *after] for before, after in surroundings), ["same"] * 2]
    docs = spark.createDataFrame([(i, "\n".join(x)) for i, x in enumerate(texts)], "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in remove_repeated_chunks(docs).collect()}
    assert [found[i].text.split("\n") for i in range(len(texts))] == want
    assert [found[i].n_removed for i in range(len(texts))] == [len(x) - len(y) for x, y in zip(texts, want, strict=True)]


def test_line_chunks_match_a_search(spark):
    """Code that shares only brackets and blank lines keeps them; odd columns and repeated rows are no trouble."""
    draw = random.Random(2)
    lines = ["a = 1", "b = 2", "c()", "}", "", "});", "d", "e f", "g", "h"]
    texts = {i: "\n".join(draw.choices(lines, k=draw.randint(1, 14))) for i in range(60)}
    texts[900] = "def one() {\n  x {\n}\n}\n\n\nend one"
    texts[901] = "def two() {\n  y {\n}\n}\n\n\nend two"
    texts[902], texts[903] = "\n".join(f"long {i}" for i in range(30_000)), "x\n" + "\n".join(f"long {i}" for i in range(30_000)) + "\n}"

    first: dict[tuple[str, str], tuple[int, int]] = {}
    want = {}
    for doc_id in sorted(texts):
        split, gone = texts[doc_id].split("\n"), set()
        for i, pair in enumerate(zip(split, split[1:])):
            place = first.setdefault(pair, (doc_id, i))
            if place != (doc_id, i):
                gone |= {i + 1} if place == (doc_id, i - 1) else {i, i + 1}
        for start in [i for i in gone if i - 1 not in gone]:
            end = next(i for i in range(start, len(split) + 1) if i not in gone)
            solid = [i for i in range(start, end) if re.search(r"\w", split[i])]
            gone -= set(range(start, end)) - set(range(solid[0], solid[-1] + 1)) if len(solid) > 1 else set(range(start, end))
        want[doc_id] = "\n".join(x for i, x in enumerate(split) if i not in gone), len(gone)
    assert want[901] == (texts[901], 0) and want[903] == ("x\n}", 30_000)

    rows = [(i, t, "c", 7) for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, lines string, n_lines int").repartition(4)
    found = remove_repeated_chunks(docs)
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
    got = found.collect()
    assert len(got) == len(rows) + 1 and all(r["lines"] == "c" for r in got)
    assert {r["doc_id"]: (r["text"], r["n_removed"]) for r in got if r["doc_id"] != 5} == {i: x for i, x in want.items() if i != 5}


def test_quality_is_learned_from_positives_alone(spark):
    draw = random.Random(9)
    good = lambda: " ".join(draw.choices("the sea was calm and a small boat came in with the tide".split(), k=60)).capitalize() + "."
    bad = lambda: " ".join(draw.choices("BUY!!! $$$ ### NOW!!! &&& %%%".split(), k=60))
    made = [(i, bad() if i % 5 == 4 else good()) for i in range(600)]
    docs = spark.createDataFrame([*made, (600, None), (601, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 != 4)) for i, _ in made if i % 2], "doc_id long, quality int")
    score = quality_score(docs["text"], learn_quality(docs, labels))
    rows = docs.select("doc_id", held_out(docs["doc_id"]).alias("held"), score.alias("score")).collect()
    assert len(rows) == 602 and all(0 <= r.score <= 1 for r in rows)
    judged = [(r.score >= 0.3) == (r.doc_id % 5 != 4) for r in rows if r.held and r.doc_id < 600]
    assert sum(judged) >= 0.95 * len(judged)


def test_mixing_scores_known_language_higher(spark, empty):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(40)]
    made = [(i, " ".join(draw.choices(words, weights=range(1, 41), k=80))) for i in range(300)]
    docs = spark.createDataFrame([*made, (300, "qzx jkv pfw " * 20), (301, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in score_documents(docs).collect()}
    usual = [r.score / r.n_tokens for r in rows.values() if r.held_out and r.doc_id < 300]
    assert min(usual) > -2.5 and rows[301].n_tokens == 1
    assert all(r.score < 0 and r.n_known <= r.n_tokens for r in rows.values())
    assert score_documents(empty).count() == 0


def test_mixing_learns_within_a_short_document(spark):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(40)]
    made = [(i, " ".join(draw.choices(words, k=80))) for i in range(300)]
    ids = [i for i in range(1000, 2000) if zlib.crc32(str(i).encode()) % 10 == 0]
    lengths = dict(zip(ids, (20, 60, 300, 340), strict=False))
    docs = spark.createDataFrame([*made, *((i, "w5 " * n) for i, n in lengths.items())], "doc_id long, text string")
    rows = {lengths[r.doc_id]: r for r in score_documents(docs).collect() if r.doc_id in lengths}
    assert all(r.held_out for r in rows.values())
    early, late = rows[60].score - rows[20].score, rows[340].score - rows[300].score
    assert early < 0 and late > 0.8 * early


def test_the_chance_of_a_range_of_endings_is_that_of_its_words():
    words = [b"boat", b"goat", b"at", b"\x01x", "écho".encode(), b"t" * 40]
    spelling = Spelling.from_counts(spelling_counts(words))
    for word, chance in zip(words, spelling.log10(words), strict=True):
        ending = word[::-1]
        # Only the word itself sorts between its letters and the same letters with a zero byte after them.
        alone = spelling.below(ending + b"\0") - spelling.below(ending)
        assert alone == pytest.approx(10**chance, rel=1e-3, abs=1e-12)
    edges = [spelling.below(w[::-1]) for w in sorted(words, key=lambda w: w[::-1])]
    assert edges == sorted(edges) and 0 <= edges[0] and edges[-1] < 1
