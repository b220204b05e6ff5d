"""Finding and repairing faults in the structure of chat conversations.

A sound conversation is an optional system turn and then user and assistant
turns in alternation, none blank, repeated or cut off. Only the roles and
faults of the turns decide how to repair it, so each conversation is reduced to
a signature of one character per turn. Signatures that end alike share the
nodes of an automaton built from their ends; the cheapest way on is worked out
once per node and grammar state, for all conversations that pass it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.quality_rules import SPACE
from tillroll.session import let_workers_import, stored

KEEP, REROLE, DELETE, INSERT = 0, 1, 2, 5
#: What a cut-off turn costs unless it is deleted.
CUT_OFF = 5
#: Signature of a turn that must go. Others show their role's initial, as a capital if cut off.
MUST_GO = "x"
OTHER_ROLE = "o"
#: Grammar states are named by the last role; "" is the start. Each maps a role to the next state.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
STATES = list(NEXT)
ROLES = {"u": "user", "a": "assistant"}
SOUND = {"su", "ua", "au"}
#: Nodes an automaton holds before it starts afresh.
MAX_NODES = 1_000_000
FAULTS = ["blank", "duplicate", "truncated"]


class Node:
    """What is left of a signature: per state, the cost to its end and the first edit of the best way there.

    Edits are K(eep), R(erole), D(elete) and I(nsert). Of equally cheap ways the
    first in ASCII order is taken; two ways that start alike lead to the same
    node and state, so the first edit decides.
    """

    __slots__ = ("best", "symbol", "rest")

    def __init__(self, symbol: str, rest: Node | None) -> None:
        self.symbol, self.rest = symbol, rest
        plain = {state: self._without_insert(state) for state in STATES}
        # A turn is never inserted only to return to the same state, so two in a row are the most.
        once = {state: min([plain[state], *((INSERT + plain[role][0], "I") for role in NEXT[state] if role in ROLES)]) for state in STATES}
        self.best = {state: min([once[state], *((INSERT + once[role][0], "I") for role in NEXT[state] if role in ROLES)]) for state in STATES}

    def _without_insert(self, state: str) -> tuple[float, str]:
        if self.rest is None:
            return (0, "") if state in ("", "a") else (float("inf"), "")
        ways = [(DELETE + self.rest.best[state][0], "D")]
        if self.symbol != MUST_GO:
            role = self.symbol.lower()
            extra = CUT_OFF if role != self.symbol else 0
            if role in NEXT[state]:
                ways.append((extra + KEEP + self.rest.best[role][0], "K"))
            ways += [(extra + REROLE + self.rest.best[to][0], "R") for to in NEXT[state] if to in ROLES]
        return min(ways)


class Automaton:
    """Nodes of all signatures seen, each shared by those that end alike."""

    def __init__(self) -> None:
        self.end = Node("", None)
        self.nodes: dict[tuple[str, int], Node] = {}

    def repair(self, signature: str) -> tuple[int, str]:
        """Cost and edits of the cheapest repair."""
        if len(self.nodes) > MAX_NODES:
            self.nodes = {}
        node = self.end
        for symbol in reversed(signature):
            key = (symbol, id(node))
            # A node keeps the one behind it alive, so its id stays its own.
            node = self.nodes.get(key) or self.nodes.setdefault(key, Node(symbol, node))
        cost, edits, state = int(node.best[""][0]), [], ""
        while edit := node.best[state][1]:
            edits.append(edit)
            if edit in "RI":
                state = next(role for role in NEXT[state] if role in ROLES)
            elif edit == "K":
                state = node.symbol.lower()
            if edit != "I":
                node = node.rest
        return cost, "".join(edits)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns), strict=True) for batch in batches)


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Record batches of about ``size`` characters."""
    held, chars = [], 0
    make = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types, strict=True)], schema=schema)
    for row in rows:
        held.append(row)
        chars += 100 + sum(len(value) for value in row if isinstance(value, str))
        if chars > size:
            yield make()
            held, chars = [], 0
    if held:
        yield make()


def _named(turns: DataFrame) -> DataFrame:
    """The columns that count, a null role or text as one space, and what turns are ordered by."""
    value = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    known = turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), value("role"), value("text"))
    return known.withColumn("digest", F.unhex(F.sha2(F.col("text").cast("binary"), 256)))


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.asc_nulls_first("turn"), "role", "digest")


def signatures(turns: DataFrame) -> DataFrame:
    """Per conversation: its signature, how many turns are missing, how many have each fault, and illegal role changes."""
    blank = ~F.rlike("text", F.lit(f"[^{SPACE}]"))
    whole = F.rlike("text", F.lit(rf"[.!?][{SPACE}]*\z"))
    fault = F.when(blank, "blank").when(~whole, "truncated").otherwise("")
    # Copies are counted first, so a turn repeated without end is one row.
    same = ["conv_id", "role", "digest"]
    counted = turns.select(*same, "turn", fault.alias("fault")).groupBy(*same, "turn", "fault").agg(F.count(F.lit(1)).alias("copies"))
    counted = stored(counted, "turns")
    # False sorts before true, so a null turn is the earliest.
    place = F.struct(F.col("turn").isNotNull(), F.col("turn"))
    first = counted.groupBy(*same).agg(F.min(place).alias("first"))
    rows = counted.join(first, same).withColumn("again", place > F.col("first"))

    def read(batches):
        def conversations():
            for conv_id, group in groupby(_rows(batches), key=lambda row: row[0]):
                signature, counts = [], dict.fromkeys(FAULTS, 0)
                illegal, previous, low, high, distinct = 0, None, None, None, 0
                for _, turn, role, fault, copies, again in group:
                    if turn is not None and turn != high:
                        low, high, distinct = turn if low is None else low, turn, distinct + 1
                    initial = role[:1]
                    illegal += previous is not None and previous + initial not in SOUND
                    illegal += (copies - 1) * (initial + initial not in SOUND)
                    previous = initial
                    symbol = initial if initial in ("s", "u", "a") else OTHER_ROLE
                    for copy in range(copies):
                        found = fault if fault == "blank" else "duplicate" if again or copy else fault
                        if found:
                            counts[found] += 1
                        signature.append(symbol if not found else symbol.upper() if found == "truncated" else MUST_GO)
                gaps = high - low + 1 - distinct if distinct else 0
                yield conv_id, "".join(signature), gaps, *counts.values(), illegal

        names = ["conv_id", "signature", "gaps", *FAULTS, "illegal"]
        schema = pa.schema([(name, pa.string() if name == "signature" else pa.int64()) for name in names])
        yield from _batches(conversations(), schema)

    ordered = _in_order(rows).select("conv_id", "turn", "role", "fault", "copies", "again")
    return ordered.mapInArrow(read, f"conv_id long, signature string, gaps long, {' long, '.join(FAULTS)} long, illegal long")


def cheapest_repairs(found: DataFrame) -> DataFrame:
    """``signature``, ``cost`` and ``audit`` of each distinct signature; those that end alike meet in one task."""

    def repair(batches):
        automaton = Automaton()
        schema = pa.schema([("signature", pa.string()), ("cost", pa.int64()), ("audit", pa.string())])
        yield from _batches(((s, *automaton.repair(s)) for (s,) in _rows(batches)), schema)

    distinct = found.select("signature").distinct()
    ends = distinct.repartitionByRange(F.reverse("signature")).sortWithinPartitions(F.reverse("signature"))
    return ends.mapInArrow(repair, "signature string, cost long, audit string")


def find_faults(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``gaps``, ``blank``, ``duplicate``, ``truncated``, ``illegal``, ``cost`` and ``audit``.

    A turn's first fault counts: blank, then a role and text seen earlier, then
    a text that does not end a sentence. ``audit`` lists the edits of the
    cheapest repair in order.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    take no part. Turns are taken by number, nulls first, then by role and text.
    Rows without a ``conv_id`` belong to no conversation and are left out. A
    null role or text counts as one space. An empty table gives no rows.
    """
    let_workers_import(turns.sparkSession)
    found = stored(signatures(_named(turns)), "signatures")
    return found.join(cheapest_repairs(found), "signature").select("conv_id", "gaps", *FAULTS, "illegal", "cost", "audit")


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns after the edits in ``audits`` (conv_id, audit): ``conv_id``, ``role``, ``text``.

    Rows of one conversation follow one another in their partition, in order. An
    inserted turn has an empty text; a conversation of which nothing is left has no rows.
    """
    let_workers_import(turns.sparkSession)
    plans = audits.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(b"").alias("digest"))
    rows = _named(turns).withColumn("kind", F.lit(1)).select(*plans.columns).unionByName(plans)

    def edit(batches):
        def turns_left():
            for conv_id, group in groupby(_rows(batches), key=lambda row: row[0]):
                _, _, audit = next(group)
                state = ""
                for step in audit:
                    role, text = ("", "") if step == "I" else next(group)[1:]
                    if step == "D":
                        continue
                    if step != "K":
                        role = ROLES[next(to for to in NEXT[state] if to in ROLES)]
                    state = role[0]
                    yield conv_id, role, text

        yield from _batches(turns_left(), pa.schema([("conv_id", pa.int64()), ("role", pa.string()), ("text", pa.string())]))

    return _in_order(rows, "kind").select("conv_id", "role", "text").mapInArrow(edit, "conv_id long, role string, text string")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each conversation's ``role:text`` lines, for rows as ``repaired_turns`` orders them."""

    def digest(batches):
        def digests():
            for conv_id, group in groupby(_rows(batches), key=lambda row: row[0]):
                state = sha256()
                for i, (_, role, text) in enumerate(group):
                    state.update(f"{chr(10) if i else ''}{role}:{text}".encode())
                yield conv_id, state.hexdigest()

        yield from _batches(digests(), pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())]))

    return turns.mapInArrow(digest, "conv_id long, sha256 string")
