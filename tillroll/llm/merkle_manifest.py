"""A Merkle manifest of a table: one tree per part, and one over their roots.

A parent's digest is the SHA-256 of its children's digests, as hex text, one
after another. While a parent is computed, the hash state before each child is
copied and kept. To see what a changed child does to the root, the state before
it is resumed with the new digest and the children to its right; those to its
left are never hashed again.

A tree is cut into blocks of consecutive leaves, each a task's bounded group.
The blocks' roots are the leaves of the next, far smaller tree.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ranking import global_row_number
from tillroll.session import let_workers_import, stored

FANOUT = 2
#: Levels of the subtree that one task computes at a time.
HEIGHT = 12
#: Digests to the left and right of a node within its run, from the node's level up to the root.
PATH = "path array<struct<left: string, right: string>>"


class Run:
    """Children of one parent, with the hash state before each of them."""

    def __init__(self, children: list[bytes]) -> None:
        self.children, self.states, state = children, [], sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def fold(self, slot: int, digest: bytes) -> bytes:
        """The parent's digest with ``digest`` in ``slot``."""
        state = self.states[slot].copy()
        state.update(digest)
        for right in self.children[slot + 1 :]:
            state.update(right)
        return state.hexdigest().encode()

    def around(self, slot: int) -> tuple[bytes, bytes]:
        return b"".join(self.children[:slot]), b"".join(self.children[slot + 1 :])


def levels_of(nodes: list[bytes], height: int | None) -> list[list[Run]]:
    """Runs of each level over ``nodes``, ``height`` of them or, without it, up to a single node."""
    levels: list[list[Run]] = []
    while len(nodes) > 1 if height is None else len(levels) < height:
        levels.append([Run(nodes[i : i + FANOUT]) for i in range(0, len(nodes), FANOUT)])
        nodes = [run.digest for run in levels[-1]]
    return levels


def climb(levels: list[list[Run]], position: int):
    """The run and slot of the node at ``position`` on every level."""
    for runs in levels:
        position, slot = divmod(position, FANOUT)
        yield runs[position], slot


def _levels(group: pa.Table, height: int) -> tuple[pa.Table, list[list[Run]]]:
    group = group.sort_by("position")
    digests = [x.encode() for x in group["digest"].to_pylist()]
    # A block is cut short only where it is the whole tree.
    return group, levels_of(digests, None if group["total"][0].as_py() <= FANOUT**height else height)


def _block_roots(nodes: DataFrame, height: int) -> DataFrame:
    """One node per block of ``nodes`` (tree, position, total, digest): the next level of its tree."""

    def root(group: pa.Table) -> pa.Table:
        group, levels = _levels(group, height)
        top = levels[-1][0].digest.decode() if levels else group["digest"][0].as_py()
        total = -(-group["total"][0].as_py() // FANOUT**height)
        return pa.table({"tree": group["tree"][:1], "position": [group["block"][0].as_py()], "total": [total], "digest": [top]})

    return _blocks(nodes, height).applyInArrow(root, "tree string, position long, total long, digest string")


def _blocks(nodes: DataFrame, height: int):
    return nodes.withColumn("block", F.floor(F.col("position") / FANOUT**height)).groupBy("tree", "block")


def _paths(nodes: DataFrame, height: int) -> DataFrame:
    """``nodes`` (tree, position, total, digest) as tree, position, path and the tree's ``root``."""
    if nodes.where("total > 1").isEmpty():
        return nodes.select("tree", "position", F.expr(f"cast(array() as {PATH.removeprefix('path ')})").alias("path"), F.col("digest").alias("root"))
    above = _paths(stored(_block_roots(nodes, height), "block-roots"), height)

    def paths(group: pa.Table, block: pa.Table) -> pa.Table:
        group, levels = _levels(group, height)
        upper = block["path"][0].as_py()
        found = []
        for position in range(len(group)):
            steps = [run.around(slot) for run, slot in climb(levels, position)]
            found.append([{"left": a.decode(), "right": b.decode()} for a, b in steps] + upper)
        side = pa.struct([("left", pa.string()), ("right", pa.string())])
        roots = pa.array([block["root"][0].as_py()] * len(group), pa.string())
        return pa.table({"tree": group["tree"], "position": group["position"], "path": pa.array(found, pa.list_(side)), "root": roots})

    blocks = above.groupBy("tree", F.col("position").alias("block"))
    return _blocks(nodes, height).cogroup(blocks).applyInArrow(paths, f"tree string, position long, {PATH}, root string")


def record_digest(*columns: Column) -> Column:
    """SHA-256 of a record, as hex: each value as its UTF-8 length, a colon and itself, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def merkle_manifest(rows: DataFrame, key: str, part: str, leaf: Column, current: Column, height: int = HEIGHT) -> DataFrame:
    """What ties each row to the digest of the whole table, and whether it still fits.

    ``leaf`` is a row's digest when the manifest is made, ``current`` its digest
    now. Leaves of one ``part`` are ordered by ``key``, nulls first, and parts
    by UTF-8 bytes, a null part first. Returns ``key``, ``leaf``, its part's
    ``subroot``, the ``root``, the siblings on the way up as one ``proof``
    text, and ``folded_root``: the root with ``current`` in the leaf's place.

    Rows equal in ``key`` are ordered by digest, so repeated rows are leaves of
    their own and the result never depends on row order. Other columns take no
    part, whatever their names. An empty table gives no rows.
    """
    let_workers_import(rows.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))
    leaves = stored(rows.select(F.col(key).alias("key"), tree.alias("tree"), leaf.alias("digest"), current.alias("current")), "leaves")
    order = [F.asc("tree"), F.asc_nulls_first("key"), F.asc("digest"), F.asc("current")]
    numbered = global_row_number(leaves, order, "number")
    trees = numbered.groupBy("tree").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("total"))
    nodes = stored(numbered.join(trees, "tree").withColumn("position", F.col("number") - F.col("first")).drop("number", "first"), "nodes")

    within = stored(_paths(stored(_block_roots(nodes, height), "block-roots"), height), "paths")
    subroots = global_row_number(within.select("tree", F.col("root").alias("digest")).distinct(), [F.asc("tree")], "number")
    total = subroots.agg(F.count(F.lit(1)).alias("total"))
    top = stored(subroots.join(F.broadcast(total)).withColumn("position", F.col("number") - 1), "subroots")
    over = _paths(top.select(F.lit("").alias("tree"), "position", "total", "digest"), height)
    over = top.select("tree", "position").join(over.drop("tree"), "position").select("tree", F.col("path").alias("over"), F.col("root").alias("whole"))
    blocks = within.join(over, "tree").select(
        "tree", F.col("position").alias("block"), F.concat("path", "over").alias("path"), F.col("root").alias("subroot"), "whole"
    )

    def fold(group: pa.Table, block: pa.Table) -> pa.Table:
        group, levels = _levels(group, height)
        # The runs above the block, with the block in the slot after its left siblings.
        upper = [(Run([s["left"].encode(), b"", s["right"].encode()]), 1) for s in block["path"][0].as_py()]
        proofs, folded = [], []
        for position, digest in enumerate(group["current"].to_pylist()):
            digest, siblings = digest.encode(), []
            for run, slot in [*climb(levels, position), *upper]:
                siblings.extend(run.around(slot))
                digest = run.fold(slot, digest)
            proofs.append(b"".join(siblings).decode())
            folded.append(digest.decode())
        subroot, root = (pa.array([block[name][0].as_py()] * len(group), pa.string()) for name in ("subroot", "whole"))
        return pa.table({"key": group["key"], "leaf": group["digest"], "subroot": subroot, "root": root, "proof": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string())})

    kind = leaves.schema["key"].dataType.simpleString()
    schema = f"key {kind}, leaf string, subroot string, root string, proof string, folded_root string"
    return _blocks(nodes, height).cogroup(blocks.groupBy("tree", "block")).applyInArrow(fold, schema).withColumnRenamed("key", key)
