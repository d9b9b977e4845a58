"""A tamper-proof manifest of a dataset: hash trees with a proof for every row.

Every row is a leaf.  The leaves of a group form a tree in which each run of
RUN neighbours becomes one node; the groups' roots form one more tree, whose
root stands for the whole dataset.  A row's proof is the other nodes of its
runs from the leaf to that root.

Trees are cut into superblocks of BLOCK leaves.  A first pass reduces each
superblock to its top node.  Then the leaves of a superblock meet the nodes
that they need from outside it, and one task finishes its proofs and folds
the presented leaves.  The outer nodes come from the same exchange one storey
up, so no task or driver ever holds a tree.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from sellerlens.session import scratch_path

#: Nodes hashed together, and levels that a superblock spans.
RUN, LEVELS = 16, 3
BLOCK = RUN**LEVELS


def row_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each as its UTF-8 byte count, a colon and its text, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def digest(nodes: str) -> str:
    return hashlib.sha256(nodes.encode()).hexdigest()


def storeys(nodes: list[str], levels: int) -> list[list[str]]:
    """The given nodes and ``levels`` levels above them."""
    rows = [nodes]
    for _ in range(levels):
        rows.append([digest("".join(rows[-1][i : i + RUN])) for i in range(0, len(rows[-1]), RUN)])
    return rows


def saved(rows: DataFrame, name: str) -> DataFrame:
    """The rows from a table written below the shared folder."""
    path = scratch_path(rows.sparkSession, f"manifest-{name}")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``place`` in their ``tree`` by the given order, from 0, and the tree's ``levels``.

    Rows are sorted across partitions and counted for each, so a large tree is spread over many tasks.
    """
    rows = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("n", F.monotonically_increasing_id())
    rows = saved(rows.withColumn("part", F.shiftright("n", 33)), "sorted")
    tree = Window.partitionBy("tree")
    counts = rows.groupBy("tree", "part").agg(F.min("n").alias("first"), F.count("*").alias("size"))
    counts = counts.withColumn("before", F.sum("size").over(tree.orderBy("part")) - F.col("size")).withColumn("total", F.sum("size").over(tree))
    levels = sum((F.col("total") > RUN**k).cast("int") for k in range(15))
    placed = rows.join(counts.withColumn("levels", levels), ["tree", "part"])
    return placed.withColumn("place", F.col("n") - F.col("first") + F.col("before")).drop("n", "part", "first", "before", "size", "total")


def top_nodes(nodes: DataFrame) -> DataFrame:
    """``tree, place, levels, node``: one node for every superblock."""

    def reduce(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        levels = int(rows["levels"].iloc[0])
        top = storeys(rows.sort_values("place")["node"].tolist(), min(LEVELS, levels))[-1]
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "levels": [max(0, levels - LEVELS)], "node": top})

    rows = nodes.select("tree", "place", "levels", "node")
    return rows.groupBy("tree", block()).applyInPandas(reduce, "tree string, place long, levels int, node string")


def block() -> Column:
    return F.floor(F.col("place") / BLOCK).alias("block")


def runs_above(nodes: pd.DataFrame, outer: pd.DataFrame) -> list[list[tuple[str, str]]]:
    """For each node of a superblock, what stands before and after it in its runs, up to the root."""
    rows = storeys(nodes["node"].tolist(), min(LEVELS, int(nodes["levels"].iloc[0])))
    above = [list(zip(outer["before"].iloc[0], outer["after"].iloc[0]))]
    for row in reversed(rows[:-1]):
        start = [i - i % RUN for i in range(len(row))]
        above = [[("".join(row[s:i]), "".join(row[i + 1 : s + RUN])), *above[i // RUN]] for i, s in enumerate(start)]
    return above


def inner_nodes(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """The runs above the nodes of one superblock, for the storey below."""
    nodes = nodes.sort_values("place")
    above = runs_above(nodes, outer)
    out = nodes[["tree", "place", "node"]].assign(before=[[b for b, _ in runs] for runs in above], after=[[a for _, a in runs] for runs in above])
    return out.assign(subroot=outer["subroot"].iloc[0], root=outer["root"].iloc[0])


def proven_leaves(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Proofs of one superblock's leaves, and the roots that the presented leaves lead to."""
    nodes = nodes.sort_values("place")
    proofs, folded = [], []
    for node, runs in zip(nodes["presented"], runs_above(nodes, outer)):
        proofs.append("".join([before + after for before, after in runs]))
        for before, after in runs:
            node = digest(before + node + after)
        folded.append(node)
    out = nodes[["row_key", "node"]].rename(columns={"node": "leaf"})
    return out.assign(subroot=outer["subroot"].iloc[0], root=outer["root"].iloc[0], proof=proofs, folded_root=folded)


OUTER = "tree string, place long, node string, before array<string>, after array<string>, subroot string, root string"


def climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Every storey of superblocks from ``nodes`` up, and the node that each tree ends in."""
    storey, height = [], nodes.agg(F.max("levels")).first()[0] or 0
    while height > 0:
        storey.append(nodes)
        nodes = saved(top_nodes(nodes), "nodes")
        height -= LEVELS
    return storey, nodes


def descend(storey: list[DataFrame], outer: DataFrame) -> DataFrame:
    """The runs above each node of the lowest storey, from those above each tree's end."""
    for nodes in reversed(storey):
        outer = nodes.select("tree", "place", "levels", "node").groupBy("tree", block()).cogroup(outer.groupBy("tree", "place")).applyInPandas(inner_nodes, OUTER)
    return outer


def prove(leaves: DataFrame, group: str, key: str) -> DataFrame:
    """``key, leaf, subroot, root, proof, folded_root`` for each row of ``leaves``.

    ``leaves`` has the columns ``group`` and ``key``, the digest ``leaf`` and
    the digest ``presented`` that is to be verified against the root; others
    are ignored.  Leaves ascend by key within their group, groups by their
    text in bytes, nulls come first, and repeated keys go by their leaf.  A
    repeated row is a leaf of its own.  ``proof`` joins the 64-digit nodes of
    the row's runs from the leaf upward, left to right, without its own;
    ``folded_root`` is the root that the presented leaf gives with them.  A
    null ``presented`` stands for the leaf itself.  No rows give no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.col(key).alias("row_key"), F.col("leaf").alias("node"), F.coalesce("presented", "leaf").alias("presented"))
    rows = saved(numbered(saved(rows, "leaves"), ["row_key", "node", "presented"]), "leaves")
    storey, ends = climb(rows)
    groups = ends.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "node")
    groups = saved(numbered(groups, ["group"]), "groups")
    group_storey, end = climb(groups)
    nothing = F.array().cast("array<string>")
    root = end.select("tree", F.lit(0).cast("long").alias("place"), "node", nothing.alias("before"), nothing.alias("after"), F.col("node").alias("subroot"), F.col("node").alias("root"))
    outer = descend(group_storey, root).join(groups.select("place", "group"), "place")
    outer = outer.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "node", "before", "after", F.col("node").alias("subroot"), "root")
    outer = descend(storey[1:], outer)
    kind = leaves.select(key).schema[0].dataType.simpleString()
    proven = rows.groupBy("tree", block()).cogroup(outer.groupBy("tree", "place")).applyInPandas(
        proven_leaves, f"row_key {kind}, leaf string, subroot string, root string, proof string, folded_root string"
    )
    return proven.withColumnRenamed("row_key", key)
