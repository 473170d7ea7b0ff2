"""A Merkle manifest of a dataset: a root for all rows, a proof for each row, and versions of the tree with changed rows.

Leaves stand in order within their group. Runs of ``RUN`` consecutive nodes
are hashed into one, level by level, until the group has one node; the groups'
nodes are then hashed into the root in the same way.

The tree is built in blocks of ``RUN ** BLOCK_LEVELS`` nodes that begin at
multiples of that size, so that no run crosses a block's edge and each block is
one task's small piece of work. A block's top node is a node of the next, much
smaller table, and so on up to the root.

A changed leaf makes a version of the tree by path copying: the version has
new nodes for the leaf's ancestors only and shares all others with the
original. Inside a block the ancestors are copied next to the block's nodes.
From there on each version goes its own way up, row by row, beside siblings
that all rows of the block share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.ids import sequential_ids
from ledgerflow.session import materialize

RUN = 2
BLOCK_LEVELS = 10

# Up to so many groups, their few columns are sent to all tasks instead of bringing each group's rows together.
SENT_GROUPS = 10_000

_STEPS = "array<struct<left: string, right: string>>"


def node(*inputs: str) -> str:
    return hashlib.sha256("".join(inputs).encode()).hexdigest()


class Block:
    """The nodes above a run of leaves, by level; they never change."""

    def __init__(self, leaves: Sequence[str], n_levels: int):
        self.levels = [list(leaves)]
        for _ in range(n_levels):
            below = self.levels[-1]
            self.levels.append([node(*below[at:at + RUN]) for at in range(0, len(below), RUN)])

    def steps(self, place: int) -> list[tuple[str, str]]:
        """For each level, what stands left and right of the leaf's ancestor in its run."""
        found = []
        for nodes in self.levels[:-1]:
            first = place - place % RUN
            found.append(("".join(nodes[first:place]), "".join(nodes[place + 1:first + RUN])))
            place //= RUN
        return found

    def version(self, place: int, leaf: str) -> list[str]:
        """The copied nodes of the version that has another leaf at ``place``: the leaf, then its ancestors."""
        copied = [leaf]
        for left, right in self.steps(place):
            copied.append(node(left, copied[-1], right))
        return copied


def _levels(n: int, most: int) -> int:
    """Levels above ``n`` nodes, up to the top of a block."""
    levels = 0
    while n > 1 and levels < most:
        n, levels = -(-n // RUN), levels + 1
    return levels


def _built(rows: pa.Table) -> pa.Table:
    """One block: its top node, and each row's steps to it and the top node of the row's version."""
    rows = rows.sort_by("place")
    levels = _levels(rows.column("n_nodes")[0].as_py(), rows.column("block_levels")[0].as_py())
    block = Block(rows.column("node").to_pylist(), levels)
    versions = [block.version(at, changed) for at, changed in enumerate(rows.column("changed").to_pylist())]
    steps = [[{"left": left, "right": right} for left, right in block.steps(at)] for at in range(len(rows))]
    return pa.table(
        {
            "part": rows.column("part"),
            "place": rows.column("place"),
            "n_nodes": rows.column("n_nodes"),
            "id": rows.column("id"),
            "node": rows.column("node"),
            "steps": pa.array(steps, pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))),
            "top": pa.array([block.levels[-1][0]] * len(rows)),
            "version": pa.array([copied[-1] for copied in versions]),
        }
    )


def _with_tops(nodes: DataFrame, block_levels: int) -> DataFrame:
    """``(part, place, id, node, steps, subroot, version)``: each node's whole way up to its part's last node.

    Takes ``nodes(part, place, n_nodes, id, node, changed)``; places count from 0 within a part of ``n_nodes``.
    """
    size = RUN**block_levels
    above = F.floor(F.col("place") / size)
    kept = nodes.schema["id"].dataType.simpleString()
    built = materialize(
        nodes.withColumns({"_block": above, "block_levels": F.lit(block_levels)})
        .groupBy("part", "_block")
        .applyInArrow(_built, f"part string, place long, n_nodes long, id {kept}, node string, steps {_STEPS}, top string, version string"),
        "manifest",
    )
    if built.filter(F.col("n_nodes") > size).isEmpty():
        return built.withColumnRenamed("top", "subroot")
    tops = built.filter(F.col("place") % size == 0).select(
        "part",
        above.alias("place"),
        F.ceil(F.col("n_nodes") / size).alias("n_nodes"),
        F.lit(None).cast("long").alias("id"),
        F.col("top").alias("node"),
        F.col("top").alias("changed"),
    )
    upper = _with_tops(tops, block_levels).select("part", F.col("place").alias("_above"), F.col("steps").alias("_steps"), "subroot")
    return built.withColumn("_above", above).join(upper, ["part", "_above"]).select(
        "part", "place", "id", "node", F.concat("steps", "_steps").alias("steps"), "subroot", climb(F.col("version"), F.col("_steps")).alias("version")
    )


def climb(start: Column, steps: Column) -> Column:
    """The node that a node's ancestors end in, given what stands beside them."""
    return F.aggregate(steps, start, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def leaf_hash(columns: Sequence[Column | str]) -> Column:
    """SHA-256 of the values, each as its number of UTF-8 bytes, a colon and its text, or ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def manifest(rows: DataFrame, group: str = "part", order: str = "id", leaf: str = "leaf", changed: str = "changed", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``(id, leaf, subroot, root, steps, version_root)`` for every row.

    ``leaf`` is the row's hash, ``changed`` the hash that it has in a version
    of its own (the same one if nothing changed), ``steps`` what stands left
    and right of the leaf and of each of its ancestors up to the root, and
    ``version_root`` the root of the version. An unchanged leaf's version
    ends in ``root``, which confirms its steps.

    Groups follow each other in the order of their UTF-8 bytes, null first.
    Within a group rows ascend by ``order``, null first; rows that share it
    ascend by their hash, so equal rows are leaves of their own side by side.
    An empty table has no rows and no root. Other columns are ignored.
    """
    # A prefix keeps a null group apart from an empty one, and before it.
    part = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(part.alias("part"), F.col(order).alias("id"), F.col(leaf).alias("node"), F.col(changed).alias("changed"))
    placed = sequential_ids(leaves, ["part", "id", "node", "changed"], "place", 0)
    spans = materialize(placed.groupBy("part").agg(F.min("place").alias("_first"), F.count(F.lit(1)).alias("n_nodes")), "manifest")
    n_groups = spans.count()
    sent = F.broadcast if n_groups <= SENT_GROUPS else lambda groups: groups
    below = _with_tops(placed.join(sent(spans), "part").withColumn("place", F.col("place") - F.col("_first")), block_levels)

    groups = below.filter("place = 0").select(F.col("part").alias("id"), F.col("subroot").alias("node"), F.col("subroot").alias("changed"))
    groups = sequential_ids(groups, ["id"], "place", 0).withColumn("part", F.lit(""))
    above = _with_tops(groups.withColumn("n_nodes", F.lit(n_groups).cast("long")), block_levels)
    above = above.select(F.col("id").alias("part"), F.col("steps").alias("_steps"), F.col("subroot").alias("root"))
    return below.join(sent(above), "part").select(
        "id",
        F.col("node").alias("leaf"),
        "subroot",
        "root",
        F.concat("steps", "_steps").alias("steps"),
        climb(F.col("version"), F.col("_steps")).alias("version_root"),
    )
