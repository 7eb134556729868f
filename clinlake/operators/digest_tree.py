"""Finds the records in which two copies of a table differ, by trees of digests.

Keys are hashed, and each node of a tree sums up the rows whose key hash begins with
the node's hex digits.  Two trees are compared from the top: only below nodes that
differ are further nodes read, and only the rows of differing leaves are compared.
A stored tree thus replaces a second copy until something differs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.functions import fingerprint as fp

# Hex digits that name a leaf: 4096 leaves.  Each more makes 16 times as many.
DEPTH = 3

_LANES = [f"lane{i}" for i in range(fp.LANES)]


def leaf_of(key: str, depth: int = DEPTH) -> Column:
    """The leaf a row belongs to; NULL keys share one with empty ones."""
    return F.substring(F.sha2(F.coalesce(F.col(key).cast("string"), F.lit("")), 256), 1, depth)


def digest_tree(df: DataFrame, key: str, depth: int = DEPTH) -> DataFrame:
    """``(level, node, rows, fingerprint)`` for every node with rows; level 0 is the whole table.

    Rows are read once and reduced to leaves before the shuffle; upper levels are
    sums of these.  An empty table has no nodes.
    """
    leaves = (df.select(leaf_of(key, depth).alias("node"), fp.row_digest(df).alias("_d")).groupBy("node")
              .agg(F.count(F.lit(1)).alias("rows"), *fp.fingerprint_aggs(F.col("_d"))))
    level = F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("level")
    sums = (leaves.select(level, "node", "rows", *_LANES).withColumn("node", F.expr("substring(node, 1, level)"))
            .groupBy("level", "node").agg(*(F.sum(c).alias(c) for c in ("rows", *_LANES))))
    return sums.select("level", "node", "rows", fp.fingerprint_text(F.col("rows"), [F.col(c) for c in _LANES]).alias("fingerprint"))


def differing_nodes(left: DataFrame, right: DataFrame, depth: int = DEPTH) -> list[DataFrame]:
    """Per level, the nodes (``node``) in which two trees differ, found from the top down."""
    found: list[DataFrame] = []
    for level in range(depth + 1):
        sides = []
        for tree in (left, right):
            nodes = tree.where(F.col("level") == level).select("node", "fingerprint")
            if found:
                above = found[-1].select(F.col("node").alias("_above"))
                nodes = nodes.join(above, F.substring("node", 1, level - 1) == F.col("_above"), "left_semi")
            sides.append(nodes)
        a, b = sides[0], sides[1].withColumnRenamed("fingerprint", "_other")
        found.append(a.join(b, "node", "full").where(~F.col("fingerprint").eqNullSafe(F.col("_other"))).select("node"))
    return found


def changed_keys(before: DataFrame, after: DataFrame, key: str, leaves: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``(key, change)`` for records of the given leaves: added, removed or changed between the two copies."""
    def digests(df: DataFrame, side: str) -> DataFrame:
        near = df.join(leaves.select(F.col("node").alias("_leaf")), leaf_of(key, depth) == F.col("_leaf"), "left_semi")
        sums = (near.select(F.col(key), fp.row_digest(df).alias("_d")).groupBy(key)
                .agg(F.count(F.lit(1)).alias("rows"), *fp.fingerprint_aggs(F.col("_d"))))
        return sums.select(F.col(key).alias(f"_{side}"), fp.fingerprint_text(F.col("rows"), [F.col(c) for c in _LANES]).alias(side))

    both = digests(before, "before").join(digests(after, "after"), F.col("_before").eqNullSafe(F.col("_after")), "full")
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    return (both.where(~F.col("before").eqNullSafe(F.col("after")))
            .select(F.coalesce("_before", "_after").alias(key), change.alias("change")))
