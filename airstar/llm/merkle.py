"""Merkle trees over a dataset, with a proof for every row.

A row's leaf is a hash of its values. Each group of rows has a tree of its own; the groups' roots
are the leaves of one more tree, whose root stands for the whole dataset. Who knows that root can
check any row with the few digests of its proof, without the other rows.

A level's nodes find their siblings by joining the level with itself on shifted places; the first
node of each run then gives the parent. On the way down every node passes its siblings on to its
children. There are as many levels as the logarithm of the largest group, each a fraction of the
one below it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstar.llm.staging import stage
from airstar.operators.ids import positional_ids

ARITY = 3
_PATH = "array<struct<before:string,after:string>>"


def leaf_hash(*columns: str | Column) -> Column:
    """Hash a row's values: each as ``-`` if null, else its UTF-8 length, a colon and its text."""
    text = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(path, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def siblings(path: Column) -> Column:
    """All digests of a proof in a row, from the leaf's own siblings up to those below the root."""
    return F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), "")


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add ``before`` and ``after``, the digests on either side in a node's run of ``arity``."""
    slot, joined = F.col("place") % arity, nodes
    for k in range(1, arity):
        shifted = F.col("place") - slot + (slot + k) % arity
        other = nodes.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), F.col("digest").alias(f"_{k}"))
        same = (F.col("tree") == F.col("_tree")) & (shifted == F.col("_place"))
        joined = joined.join(other, same, "left").drop("_tree", "_place")
    before, after = F.lit(""), F.lit("")
    for own in range(arity):
        left = [F.col(f"_{k}") for k in range(arity - own, arity)]
        right = [F.coalesce(F.col(f"_{k}"), F.lit("")) for k in range(1, arity - own)]
        before = F.when(slot == own, F.concat(F.lit(""), *left)).otherwise(before)
        after = F.when(slot == own, F.concat(F.lit(""), *right)).otherwise(after)
    return joined.select(*nodes.columns, before.alias("before"), after.alias("after"))


def _proofs(leaves: DataFrame, arity: int) -> tuple[DataFrame, DataFrame]:
    """Build each tree of ``leaves``; return them with their tree's ``top`` and their ``path``.

    The second table has each ``tree`` with its ``top``.

    ``leaves`` has ``tree``, ``place`` (from 0 without gaps), ``left`` (the tree's leaves) and
    ``digest``; other columns are kept.
    """
    most = leaves.agg(F.max("left")).first()[0] or 1
    levels, tops, nodes = [], [], leaves
    while True:
        tops.append(nodes.where("left = 1"))
        if most == 1:
            break
        level = stage(_with_siblings(nodes.where("left > 1"), arity), "level")
        levels.append(level)
        nodes = level.where(F.col("place") % arity == 0).select(
            "tree",
            F.floor(F.col("place") / arity).alias("place"),
            F.ceil(F.col("left") / arity).alias("left"),
            F.sha2(F.concat("digest", "after"), 256).alias("digest"),
        )
        most = -(-most // arity)

    ended = [top.withColumn("top", F.col("digest")).withColumn("path", F.array().cast(_PATH)) for top in tops]
    found = ended.pop()
    while levels:
        level = levels.pop()
        above = found.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), "top", F.col("path").alias("_path"))
        own = F.array(F.struct("before", "after"))
        found = (
            level.join(above, (F.col("tree") == F.col("_tree")) & (F.floor(F.col("place") / arity) == F.col("_place")))
            .withColumn("path", F.concat(own, "_path"))
            .drop("before", "after", "_tree", "_place", "_path")
            .unionByName(ended.pop())
        )
    return found, reduce(DataFrame.unionByName, (top.select("tree", F.col("digest").alias("top")) for top in tops))


def prove(
    leaves: DataFrame, id_col: str = "doc_id", group_col: str = "source", leaf_col: str = "leaf",
    keep: tuple[str, ...] = (), arity: int = ARITY,
) -> DataFrame:
    """Build the dataset's tree and return a proof for every row.

    Groups are ordered by ``group_col`` and their rows by ``id_col``, null first, each ``arity``
    neighbours having one parent. Returns one row per input row: ``id_col``, ``leaf_col``,
    ``subroot`` (of its group), ``root`` (of the dataset), ``path`` (per level, the digests
    ``before`` and ``after`` the node in its run) and the columns named in ``keep``. A group or
    dataset of one row has that row's leaf for its root. Rows that repeat an id are ordered by
    their leaves. An empty table has no root and gives no row.
    """
    rows = leaves.select(
        F.col(group_col).alias("of"), F.col(id_col).alias("id"), F.col(leaf_col).alias("digest"),
        F.struct(F.lit(0), *(F.col(c) for c in keep)).alias("kept"),
    )
    placed = positional_ids(stage(rows, "rows"), "n", [F.col("of"), F.col("id"), F.col("digest")])
    groups = placed.groupBy("of").agg(F.min("n").alias("first"), F.count(F.lit(1)).alias("left"))
    groups = positional_ids(groups, "tree", [F.col("first")]).withColumnRenamed("of", "group")
    nodes = placed.join(groups, F.col("of").eqNullSafe(F.col("group"))).select(
        "tree", (F.col("n") - F.col("first")).alias("place"), "left", "digest", "id", "kept"
    )
    proven, tops = _proofs(stage(nodes, "leaves"), arity)
    roots = tops.select(
        F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"),
        F.lit(groups.count()).cast("long").alias("left"), F.col("top").alias("digest"),
    )
    upper = _proofs(stage(roots, "roots"), arity)[0].select(
        (F.col("place") + 1).alias("_tree"), F.col("top").alias("root"), F.col("path").alias("_path")
    )
    return proven.join(upper, F.col("tree") == F.col("_tree")).select(
        F.col("id").alias(id_col), F.col("digest").alias(leaf_col), F.col("top").alias("subroot"), "root",
        F.concat("path", "_path").alias("path"), *(F.col("kept")[c].alias(c) for c in keep),
    )
