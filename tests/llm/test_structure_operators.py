"""Conversation repair, quality rules and the Merkle manifest against brute force, on rows built here.

All chat turns and texts are invented for the tests, also the faulty ones.
"""

from __future__ import annotations

import heapq
import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tillroll.llm.conversation_repair import Automaton, conversation_digests, find_faults, repaired_turns
from tillroll.llm.merkle_manifest import merkle_manifest, record_digest
from tillroll.llm.quality_rules import check_quality

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """Cost, edits and turns left, by searching all edits in order of cost and then of name."""
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, state, left = heapq.heappop(queue)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(turns) and state in ("", "a"):
            return cost, edits, left
        role, text, fault = turns[at] if at < len(turns) else ("", "", "end")
        sound, extra = fault in ("", "truncated"), 5 * (fault == "truncated")
        for to in set(NEXT[state]) & set(NAMES):
            heapq.heappush(queue, (cost + 5, edits + "I", at, to, (*left, f"{NAMES[to]}:")))
            if sound:
                heapq.heappush(queue, (cost + 1 + extra, edits + "R", at + 1, to, (*left, f"{NAMES[to]}:{text}")))
        if fault != "end":
            heapq.heappush(queue, (cost + 2, edits + "D", at + 1, state, left))
            if sound and role[:1] and role[0] in NEXT[state]:
                heapq.heappush(queue, (cost + extra, edits + "K", at + 1, role[0], (*left, f"{role}:{text}")))


def expected(rows):
    """What ``find_faults`` and the digest must give for one conversation's (turn, role, text)."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1], sha256(row[2].encode()).digest()))
    seen, turns = set(), []
    for _, role, text in rows:
        core = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not core else "duplicate" if (role, text) in seen else "truncated" if core[-1] not in ".!?" else ""
        seen.add((role, text))
        turns.append((role, text, fault))
    known = [t for t, _, _ in rows if t is not None]
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    faults = Counter(fault for *_, fault in turns)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    cost, audit, left = cheapest(turns)
    counts = (gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit)
    return counts, sha256("\n".join(left).encode()).hexdigest() if left else None


@pytest.fixture(scope="module")
def conversations():
    draw = random.Random(5)
    roles = ["user", "assistant", "system", "tool", None, ""]
    texts = ["Yes.", "No!", "Cut off", " \t", "", None, "Why? ", "C'est ça.\n", "日本。", "Done.\x85"]
    made = {i: [(draw.choice([None, *range(7)]), draw.choices(roles, [9, 9, 2, 1, 1, 1])[0], draw.choice(texts)) for _ in range(draw.randint(1, 12))] for i in range(150)}
    made[900] = [(i, ("user", "assistant")[i % 2], f"Line {i}.") for i in range(3000)]
    made[901] = [(1, "user", "Again.")] * 2000
    return made


def test_repairs_are_the_cheapest(spark, conversations):
    rows = [(c, t, r, x, "clash") for c, turns in conversations.items() for t, r, x in turns]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "Lost.", "")], "conv_id long, turn long, role string, text string, audit string").repartition(5)
    found = find_faults(turns)
    got = {row[0]: tuple(row)[1:] for row in found.collect()}
    digests = dict(map(tuple, conversation_digests(repaired_turns(turns, found)).collect()))
    want = {c: expected(rows) for c, rows in conversations.items()}
    assert got == {c: counts for c, (counts, _) in want.items()}
    assert digests == {c: digest for c, (_, digest) in want.items() if digest}


def test_no_conversations(spark):
    assert find_faults(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_signatures_that_end_alike_share_nodes():
    automaton = Automaton()
    assert automaton.repair("suaua") == (0, "KKKKK")
    before = len(automaton.nodes)
    assert automaton.repair("xua") == (2, "DKK")
    assert len(automaton.nodes) == before + 1


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_and_rules(spark):
    draw = random.Random(2)
    clean = "The keeper of the lamp wrote a letter to the town and went to bed with the tide."
    odd = [None, "", " ", "a b c d e a b c d e", "x x x x x x x", "a\n\na\n b\n", "\x85nbsp\xa0one", "🎉 é\r\n🎉 é", clean, clean + "\n" + clean, "#" * 50, clean.upper() + " " + clean[:20].upper()]
    texts = odd + [" ".join(draw.choices("abc", k=draw.randint(1, 60))) for _ in range(40)] + [clean * 3000]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)] + [(8, clean, 8)], "doc_id long, text string, measures long")
    rows = check_quality(docs).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        m = row["measures"]
        assert (m["n_words"], m["word_chars"], m["n_symbols"], m["n_dup_lines"], m["n_repeat_words"]) == counts(row["text"]), row["doc_id"]
        assert ("words" in row["failed"]) == (m["n_words"] < 10)
        assert ("repeated_words" in row["failed"]) == (m["n_repeat_words"] > 0.2 * m["n_words"])
    failed = {row["doc_id"]: row["failed"] for row in rows}
    assert failed[8] == []
    assert "repeated_lines" in failed[9] and "capitals" in failed[11]
    plan = check_quality(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
    kept = check_quality(docs).where(F.size("failed") == 0)
    assert {row["doc_id"] for row in kept.collect()} == {i for i, names in failed.items() if not names}
    count = lambda frame: frame._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all")
    assert count(kept) == count(check_quality(docs))


def merkle(digests):
    """Root over ``digests``, and for each the (left, right) siblings on its way up."""
    nodes, ways = [(d, [i]) for i, d in enumerate(digests)], [[] for _ in digests]
    while len(nodes) > 1:
        above = []
        for i in range(0, len(nodes), 2):
            run = nodes[i : i + 2]
            for j, (_, below) in enumerate(run):
                for leaf in below:
                    ways[leaf].append(("".join(d for d, _ in run[:j]), "".join(d for d, _ in run[j + 1 :])))
            above.append((sha256("".join(d for d, _ in run).encode()).hexdigest(), [x for _, below in run for x in below]))
        nodes = above
    return nodes[0][0], ways


@pytest.mark.parametrize("height", [2, 12])
def test_manifest_roots_and_folds(spark, height):
    rows = [(i, f"text {i % 40}", None if i % 50 == 0 else "é" if i % 3 else "b", i % 7 == 0) for i in range(90)]
    rows += [(200, None, "lone", False), (5, "text 5", "é", False)]
    frame = spark.createDataFrame(rows, "id long, value string, kind string, changed boolean").withColumn("leaf", F.lit("clash")).repartition(4)
    now = F.when(F.col("changed"), record_digest(F.col("id"), F.lit("changed"))).otherwise(record_digest(F.col("id"), F.col("value")))
    got = merkle_manifest(frame, "id", "kind", record_digest(F.col("id"), F.col("value")), now, height).collect()

    record = lambda *values: sha256("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values).encode()).hexdigest()
    parts = sorted({kind for _, _, kind, _ in rows}, key=lambda kind: (kind is not None, (kind or "").encode()))
    trees = []
    for part in parts:
        own = sorted((i, record(i, value), record(i, "changed" if changed else value)) for i, value, kind, changed in rows if kind == part)
        trees.append((own, *merkle([leaf for _, leaf, _ in own])))
    root, tops = merkle([subroot for _, subroot, _ in trees])
    want = []
    for (own, subroot, ways), top in zip(trees, tops, strict=True):
        for (i, leaf, digest), way in zip(own, ways, strict=True):
            for left, right in way + top:
                digest = sha256(f"{left}{digest}{right}".encode()).hexdigest()
            want.append((i, leaf, subroot, root, "".join(a + b for a, b in way + top), digest))
    assert sorted(map(tuple, got)) == sorted(want)
    assert sum(row["folded_root"] != root for row in got) == sum(changed for *_, changed in rows)


def test_empty_manifest(spark):
    empty = spark.createDataFrame([], "id long, kind string")
    assert merkle_manifest(empty, "id", "kind", record_digest(F.col("id")), record_digest(F.col("id"))).count() == 0
