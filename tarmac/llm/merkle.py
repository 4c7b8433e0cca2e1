"""Merkle manifest of a table: one digest for all rows, and a proof for each.

Rows are cut into aligned blocks of leaves, and every block hashes its own small tree.  Blocks then
find the rest of their proofs in a butterfly exchange: in each round, groups of as many blocks as a
node has children swap the roots they hold, and all of them hash the common ancestor.  After the
last round every block knows the digests beside its whole path to the root, so nothing has to be
handed down again.  No task sees more than one block of leaves or one such group.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import ArrayType, StructType

from tarmac.llm.frames import written

FANOUT = 2
#: Leaves in a block at most; blocks hold the highest power of the fanout below it.
BLOCK = 16_384
STEPS = ArrayType(StructType().add("before", "string").add("after", "string"))


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values: ``-`` for null, else the length in bytes, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def proof_digest(steps: Column | str) -> Column:
    """SHA-256 of all digests in a proof, from the leaf upwards and from left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def fold(leaf: Column | str, steps: Column | str) -> Column:
    """The root that a leaf leads to with the digests beside its path."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def levels_of(leaves: list[str], height: int, fanout: int) -> Iterator[list[str]]:
    """The nodes of every level from the leaves up to ``height``, where one node is left."""
    yield leaves
    for _ in range(height):
        leaves = [sha256("".join(leaves[i:i + fanout]).encode()).hexdigest() for i in range(0, len(leaves), fanout)]
        yield leaves


def _height(leaves: int, fanout: int) -> int:
    height = 0
    while fanout ** height < leaves:
        height += 1
    return height


def _neighbours(nodes: list[str], fanout: int) -> tuple[list[str], list[str]]:
    """What stands before and after every node in its run of children, joined."""
    runs = [nodes[i:i + fanout] for i in range(0, len(nodes), fanout)]
    return (["".join(run[:k]) for run in runs for k in range(len(run))],
            ["".join(run[k + 1:]) for run in runs for k in range(len(run))])


def number_rows(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with ``tree_`` and ``at_``: the rank of their tree, and their rank in it, both from 0.

    Rows are sorted over all tasks; counts per task and tree tell where each task's rows begin.
    The trees are ranked in one task, which sees one row of each.
    """
    ranged = written(rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
                     .withColumn("at_", F.monotonically_increasing_id())
                     .withColumn("task_", F.shiftright("at_", 33)), "sorted-leaves")
    runs = ranged.groupBy(tree, "task_").agg(F.min("at_").alias("first_"), F.count("*").alias("run_"))
    before = Window.partitionBy(tree).orderBy("task_").rowsBetween(Window.unboundedPreceding, -1)
    trees = (runs.groupBy(tree).agg(F.sum("run_").alias("leaves_"))
             .withColumn("tree_", F.row_number().over(Window.orderBy(tree)) - 1))
    starts = (runs.withColumn("start_", F.coalesce(F.sum("run_").over(before), F.lit(0)) - F.col("first_")).alias("r")
              .join(trees.alias("t"), F.col(f"r.{tree}").eqNullSafe(F.col(f"t.{tree}")))
              .select(F.col(f"r.{tree}").alias("key_"), F.col("task_").alias("part_"), "start_", "leaves_", "tree_"))
    return (ranged.join(starts, (F.col("task_") == F.col("part_")) & F.col(tree).eqNullSafe(F.col("key_")))
            .withColumn("at_", F.col("at_") + F.col("start_")).drop("task_", "part_", "key_", "start_"))


def exchange(nodes: DataFrame, most: int, fanout: int = FANOUT) -> DataFrame:
    """Roots and proofs of many trees at once, known to each of their nodes.

    ``nodes`` has ``tree``, ``node`` (its place from 0), ``nodes`` (how many the tree has, ``most``
    at most) and ``digest``.  Returns ``tree``, ``node``, ``digest`` (now the root's) and ``steps``.

    Places are filled up to a power of the fanout with nodes that hold nothing at first.  They
    take part like others, so every node finds a full group to swap with in every round.
    """
    height, full = F.lit(0), F.lit(1).cast("long")
    for r in range(_height(most, fanout)):
        higher = F.col("nodes") > fanout ** r
        height, full = F.when(higher, r + 1).otherwise(height), F.when(higher, fanout ** (r + 1)).otherwise(full)
    sized = nodes.withColumn("height", height).withColumn("steps", F.array().cast(STEPS))
    fill = (nodes.where("node = 0").withColumn("height", height).where(full > F.col("nodes"))
            .withColumn("node", F.explode(F.sequence(F.col("nodes"), full - 1)))
            .withColumn("digest", F.lit(None).cast("string")).withColumn("steps", F.array().cast(STEPS)))
    state = sized.unionByName(fill)
    for r in range(_height(most, fanout)):
        place = (F.floor(F.col("node") / fanout ** r) % fanout).cast("int")
        group = Window.partitionBy("tree", F.col("node") - place * fanout ** r)
        state = state.withColumn("place", place)
        held = [F.coalesce(F.max(F.when(F.col("place") == k, F.col("digest"))).over(group), F.lit(""))
                for k in range(fanout)]
        state = state.withColumn("held", F.array(*held))
        step = F.struct(F.array_join(F.slice("held", 1, F.col("place")), "").alias("before"),
                        F.array_join(F.slice("held", F.col("place") + 2, fanout), "").alias("after"))
        joined, climbs = F.array_join("held", ""), F.col("height") > r
        state = (state.withColumn("steps", F.when(climbs, F.array_append("steps", step)).otherwise(F.col("steps")))
                 .withColumn("digest", F.when(~climbs, F.col("digest")).when(joined != "", F.sha2(joined, 256))))
    return state.where("node < nodes").select("tree", "node", "digest", "steps")


def manifest(rows: DataFrame, tree: str, order: str, fanout: int = FANOUT, block: int = BLOCK) -> DataFrame:
    """The digests above every row: ``row`` (its columns), ``subroot``, ``root`` and ``steps``.

    ``rows`` has a column ``leaf``, a digest in hexadecimal, and should carry no long texts.  Rows
    with equal ``tree`` form a tree, in ascending ``order``, nulls first and ties by leaf; the roots
    of all trees, in ascending order, form the tree above them.  In both, ``fanout`` neighbours are
    hashed into one node, the last of a level being fewer, until one node is left.  ``steps`` holds
    the digests before and after the path on every level; ``fold`` takes a leaf up along them.
    Repeated rows are leaves of their own.  Without rows there is no root and no result.
    """
    size = fanout ** (_height(block + 1, fanout) - 1)
    keyed = rows.select(F.col(tree).alias("tree_key"), F.col(order).alias("order_key"),
                        F.col("leaf").alias("leaf_key"), F.struct("*").alias("row"))
    leaves = (number_rows(written(keyed, "leaves"), "tree_key", ["order_key", "leaf_key"])
              .select(F.col("tree_").alias("tree"), F.floor(F.col("at_") / size).alias("node"),
                      (F.col("at_") % size).alias("place"), F.col("leaves_").alias("leaves"), "row"))
    leaves = written(leaves, "placed-leaves")
    most = leaves.agg(F.max("node") + 1, F.max("tree") + 1).first()

    def nodes_of(table: pa.Table) -> list[list[str]]:
        table = table.sort_by("place")
        height = _height(min(size, table.column("leaves")[0].as_py()), fanout)
        return list(levels_of(pa.compute.struct_field(table.column("row"), "leaf").to_pylist(), height, fanout))

    def top(table: pa.Table) -> pa.Table:
        return pa.table({**{c: table.column(c)[:1] for c in ("tree", "node", "leaves")},
                         "digest": [nodes_of(table)[-1][0]]})

    blocks = written(leaves.groupBy("tree", "node").applyInArrow(top, "tree int, node long, leaves long, digest string")
                     .withColumn("nodes", F.ceil(F.col("leaves") / size)).drop("leaves"), "block-roots")
    inner = written(exchange(blocks, most[0] or 0, fanout), "block-proofs")
    subroots = inner.where("node = 0").select(F.lit(0).alias("tree"), F.col("tree").cast("long").alias("node"),
                                              F.lit(most[1] or 0).cast("long").alias("nodes"), "digest")
    outer = exchange(subroots, most[1] or 0, fanout).select(
        F.col("node").cast("int").alias("tree"), F.col("digest").alias("root"), F.col("steps").alias("more"))
    proofs = inner.join(outer, "tree").select("tree", "node", F.col("digest").alias("subroot"), "root",
                                              F.concat("steps", "more").alias("steps"))

    def prove(table: pa.Table, proof: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        levels = nodes_of(table)[:-1]
        above = proof.column("steps")[0].as_py()
        sides = [_neighbours(nodes, fanout) for nodes in levels] + [([s["before"]], [s["after"]]) for s in above]
        starts = np.cumsum([0] + [len(before) for before, _ in sides])[:-1]
        place = np.arange(len(table))[:, None]
        widths = np.array([fanout ** k for k in range(len(levels))] + [len(table)] * len(above), dtype=np.int64)
        at = pa.array((starts + place // widths).ravel().astype(np.int64))
        steps = pa.StructArray.from_arrays(
            [pa.array([d for side in sides for d in side[k]], pa.string()).take(at) for k in (0, 1)], ["before", "after"])
        ends = pa.array(np.arange(len(table) + 1) * len(sides), pa.int32())
        same = {c: pa.array([proof.column(c)[0].as_py()] * len(table), pa.string()) for c in ("subroot", "root")}
        return pa.table({"row": table.column("row"), **same, "steps": pa.ListArray.from_arrays(ends, steps)})

    shape = StructType([leaves.schema["row"]]).add("subroot", "string").add("root", "string").add("steps", STEPS)
    return (leaves.groupBy("tree", "node").cogroup(proofs.groupBy("tree", "node")).applyInArrow(prove, shape))
