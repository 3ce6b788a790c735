"""A Merkle tree over a dataset's rows, and what becomes of its root when rows are tampered with.

Every row is hashed to a leaf. The leaves of a group (a language, a source) form a tree
in which two neighbours are hashed to their parent, and the groups' roots form one more
tree. Its root stands for the whole dataset: one changed value anywhere changes it.

The tree is persistent. A changed leaf does not rebuild it but starts a new version that
copies only the leaf's ancestors and shares every other node. Trees are worked on in
aligned blocks of 4,096 nodes: a block's nodes fit one task, its root is a leaf of the
tree above, and a version that leaves its block goes on from there with the siblings that
the upper trees hand down. So no task ever sees more than one block, however large a
group is.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.session import stored

#: Levels of a block that one task works on, which has 4,096 nodes.
BLOCK_LEVELS = 12
#: A node's place and its digest. ``tree`` is "" for a NULL group, else "=" and the group, which keeps their order.
_NODES = "tree string, at long, n long, digest string"
_ABOVE = "tree string, at long, siblings array<string>, subroot string"
#: A sibling's side is told by its first character; a node without one is hashed alone.
_LEFT, _RIGHT, _NONE = "<", ">", ""


def digest(nodes: list[str]) -> str:
    """The parent of neighbouring nodes."""
    return sha256("".join(nodes).encode()).hexdigest()


def encoded(value: Column) -> Column:
    """A value as its UTF-8 byte count, a colon and the value; a hyphen for NULL. No two rows run together alike."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(values: list[Column]) -> Column:
    """A row's digest."""
    return F.sha2(F.concat(*map(encoded, values)), 256)


def climb(leaves: list[str], levels: int) -> list[list[str]]:
    """The nodes above ``leaves``, level by level, the leaves first."""
    found = [leaves]
    for _ in range(levels):
        below = found[-1]
        found.append([digest(below[i : i + 2]) for i in range(0, len(below), 2)])
    return found


def siblings(levels: list[list[str]], at: int) -> list[str]:
    """The sibling of a leaf and of each of its ancestors below the last level."""
    found = []
    for nodes in levels[:-1]:
        other = at ^ 1
        found.append((_LEFT if at & 1 else _RIGHT) + nodes[other] if other < len(nodes) else _NONE)
        at >>= 1
    return found


def copied_path(changed: str, beside: list[str]) -> list[str]:
    """The nodes of the version that a changed leaf starts: itself and its ancestors. All others are shared."""
    path = [changed]
    for other in beside:
        path.append(digest([other[1:], path[-1]] if other[:1] == _LEFT else [path[-1], other[1:]]))
    return path


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``at``, every row's place in its ``tree`` from 0, and ``n``, the tree's number of rows.

    Rows are dealt by ranges and counted where they lie; the counts of the partitions before complete them.
    """
    width = len(rows.columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, seen = TaskContext.get().partitionId(), None, 0
        for b in batches:
            if not b.num_rows:
                continue
            code = pc.rank(b.column(0), tiebreaker="dense").to_numpy()
            starts = np.flatnonzero(np.r_[True, code[1:] != code[:-1]])
            at = np.arange(len(code)) - np.repeat(starts, np.diff(np.r_[starts, len(code)]))
            if b.column(0)[0].as_py() == last:
                at[: starts[1] if len(starts) > 1 else len(at)] += seen
            last, seen = b.column(0)[-1].as_py(), int(at[-1]) + 1
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:width], pa.array(at), pa.array(np.full(len(at), part))], [*b.schema.names[:width], "within", "part"]
            )

    ranges = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    dealt = stored(ranges.mapInArrow(run, rows.schema.add("within", "long").add("part", "long")), "manifest-dealt")
    in_tree = Window.partitionBy("tree")
    counts = dealt.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("rows")).select(
        "tree", "part", F.sum("rows").over(in_tree).alias("n"),
        F.coalesce(F.sum("rows").over(in_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
    )
    placed = dealt.join(stored(counts, "manifest-counts"), ["tree", "part"])
    return placed.select(*rows.columns, (F.col("before") + F.col("within")).alias("at"), "n")


def _levels(n: int, block_levels: int) -> int:
    """How many levels a block climbs: to its tree's root if it is the only one, else to the block's."""
    return min(block_levels, max(0, n - 1).bit_length())


def _in_blocks(nodes: DataFrame, block_levels: int):
    return nodes.withColumn("block", F.shiftright("at", block_levels)).groupBy("tree", "block")


def _stages(nodes: DataFrame, block_levels: int) -> list[DataFrame]:
    """``nodes``, the roots of their blocks, the roots of those, and so on until every tree is one node."""

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("at")
        n, block = group["n"][0].as_py(), group["block"][0].as_py()
        root = climb(group["digest"].to_pylist(), _levels(n, block_levels))[-1][0]
        return pa.table({"tree": group["tree"][:1], "at": [block], "n": [-(-n // (1 << block_levels))], "digest": [root]})

    stages = [nodes]
    while True:
        below = _in_blocks(stages[-1].select("tree", "at", "n", "digest"), block_levels)
        stages.append(stored(below.applyInArrow(run, _NODES), "manifest-roots"))
        if (stages[-1].agg(F.max("n")).first()[0] or 1) == 1:
            return stages


def _handed_down(stages: list[DataFrame], top: DataFrame, block_levels: int) -> DataFrame:
    """From ``top``, the siblings above each tree's root, to those above each node of the first of ``stages``."""

    def run(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("at")
        levels = climb(nodes["digest"].to_pylist(), _levels(nodes["n"][0].as_py(), block_levels))
        further = above["siblings"][0].as_py()
        return pa.table({
            "tree": nodes["tree"], "at": nodes["at"],
            "siblings": pa.array([siblings(levels, i) + further for i in range(nodes.num_rows)], pa.list_(pa.string())),
            "subroot": pa.array([above["subroot"][0].as_py()] * nodes.num_rows, pa.string()),
        })

    above = top
    for nodes in reversed(stages[:-1]):
        over = above.withColumnRenamed("at", "block").groupBy("tree", "block")
        above = stored(_in_blocks(nodes, block_levels).cogroup(over).applyInArrow(run, _ABOVE), "manifest-above")
    return above


def tampered(
    docs: DataFrame, columns: list[str], changes: dict[str, Column], where: Column, id_col: str = "doc_id", group_col: str = "lang",
    block_levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """The dataset's Merkle tree, and for every row the version in which that row alone is changed.

    ``columns`` are hashed in their order. Where ``where`` is true, ``changes`` replaces
    values; elsewhere (and where it is NULL) a row's version is the tree itself. Returns
    one row per input row: ``id_col``; ``leaf``, ``subroot`` (its group's root) and
    ``root`` of the untampered tree; ``siblings``, the proof that leads from the leaf to
    the root, each with ``<`` or ``>`` for its side, and "" where a node is hashed alone;
    ``proof_sha256``, their common digest; ``copied``, the nodes that the row's version
    does not share, NULL for unchanged rows; ``folded_root``, the version's root.

    Leaves of a group are in the order of ids, NULL first; rows with equal ids are in the
    order of their digests. Groups are in the order of their UTF-8 bytes, NULL first.
    NULL values and empty texts have digests of their own. No rows give no rows.
    """
    values = [F.col(c) for c in columns]
    after = leaf([changes.get(c, F.col(c)) for c in columns])
    leaves = stored(
        docs.select(
            F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("tree"),
            F.col(id_col).alias("id"), leaf(values).alias("digest"), F.when(where, after).alias("changed"),
        ),
        "manifest-leaves",
    )
    placed = stored(_numbered(leaves, ["id", "digest"]), "manifest-placed")
    stages = _stages(placed, block_levels)

    # The groups' roots are the leaves of the last tree.
    subroots = stages[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    groups = stored(_numbered(subroots, ["group"]), "manifest-groups")
    upper = _stages(groups, block_levels)
    over_all = upper[-1].select("tree", "at", F.array().cast("array<string>").alias("siblings"), F.col("digest").alias("subroot"))
    over_groups = _handed_down(upper, over_all, block_levels)
    top = groups.join(over_groups.withColumnRenamed("subroot", "root"), ["tree", "at"]).select(
        F.col("group").alias("tree"), F.lit(0).cast("long").alias("at"), "siblings", F.col("digest").alias("subroot"), "root"
    )
    top = stored(top, "manifest-top")
    above = _handed_down(stages[1:], top.drop("root"), block_levels).join(top.select("tree", "root"), "tree")

    schema = (
        f"id {placed.schema['id'].dataType.simpleString()}, leaf string, subroot string, root string, siblings array<string>, "
        "proof_sha256 string, copied array<string>, folded_root string"
    )

    def run(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("at")
        leaves, changed = nodes["digest"].to_pylist(), nodes["changed"].to_pylist()
        levels = climb(leaves, _levels(nodes["n"][0].as_py(), block_levels))
        further, subroot, root = (above[c][0].as_py() for c in ("siblings", "subroot", "root"))
        beside = [siblings(levels, i) + further for i in range(len(leaves))]
        versions = [copied_path(new or old, s) for old, new, s in zip(leaves, changed, beside)]
        return pa.table({
            "id": nodes["id"], "leaf": nodes["digest"],
            "subroot": pa.array([subroot] * len(leaves)), "root": pa.array([root] * len(leaves)),
            "siblings": pa.array(beside, pa.list_(pa.string())),
            "proof_sha256": pa.array([digest([x[1:] for x in s]) for s in beside]),
            "copied": pa.array([v if new else None for v, new in zip(versions, changed)], pa.list_(pa.string())),
            "folded_root": pa.array([v[-1] for v in versions]),
        })

    over = above.withColumnRenamed("at", "block").groupBy("tree", "block")
    return _in_blocks(placed, block_levels).cogroup(over).applyInArrow(run, schema).withColumnRenamed("id", id_col)
