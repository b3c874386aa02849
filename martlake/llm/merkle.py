"""Merkle manifest of a dataset: one root for all rows, and a witness that proves each row.

Leaves are appended in order.  The rows appended so far form a few complete
subtrees, each open until a sibling of its size stands beside it, and every open
subtree carries the partial witnesses of its leaves.  When its sibling is complete,
both are joined, and each side's witnesses get the digest of the other side.

Aligned blocks of leaves are appended apart, each in one task.  The roots of the
blocks are then appended the same way, and what their witnesses gain extends those
of their leaves, so no task ever sees more than one block.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.common import stored
from martlake.operators.ranking import rank_rows

LEVELS = 10
LEFT, RIGHT, ALONE = "<", ">", "-"


def row_digest(*fields: Column) -> Column:
    """SHA-256 (hex) of the fields, each written as its UTF-8 byte count, a colon and its value; ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Appender:
    """Open subtrees from left to right: height, digest and the partial witnesses of the leaves."""

    def __init__(self) -> None:
        self.open: list[tuple[int, str, list[list[str]]]] = []

    def append(self, digest: str, height: int = 0, witnesses: list[list[str]] | None = None) -> None:
        """Add a complete subtree, and join it with its left sibling as long as there is one."""
        witnesses = [[]] if witnesses is None else witnesses
        while self.open and self.open[-1][0] == height:
            _, left, before = self.open.pop()
            for w in before:
                w.append(RIGHT + digest)
            for w in witnesses:
                w.append(LEFT + left)
            digest, height, witnesses = sha256((left + digest).encode()).hexdigest(), height + 1, before + witnesses
        self.open.append((height, digest, witnesses))

    def close(self, height: int = 0) -> tuple[str, list[list[str]]]:
        """Root and witnesses; a last node without a sibling is hashed alone until the tree has this height."""
        while len(self.open) > 1 or self.open[0][0] < height:
            level, digest, witnesses = self.open.pop()
            for w in witnesses:
                w.append(ALONE)
            self.append(sha256(digest.encode()).hexdigest(), level + 1, witnesses)
        return self.open[0][1:]


def _same(a: DataFrame, b: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda x, y: x & y, [a[k].eqNullSafe(b[k]) for k in keys])


def grow(nodes: DataFrame) -> DataFrame:
    """Add root and witness to nodes that have tree, place (from 0), size (nodes of the tree) and digest."""
    blocks = nodes.withColumn("block", F.call_function("shiftright", F.col("place"), F.lit(LEVELS)))
    shape = blocks.withColumns({"top": F.lit(""), "witness": F.lit(None).cast("array<string>")}).schema

    def append(block: pa.Table) -> pa.Table:
        block, tree = block.sort_by("place"), Appender()
        for digest in block["digest"].to_pylist():
            tree.append(digest)
        top, witnesses = tree.close(LEVELS if block["size"][0].as_py() > 1 << LEVELS else 0)
        return block.append_column("top", pa.array([top] * len(block))).append_column(
            "witness", pa.array(witnesses, pa.list_(pa.string())))

    grown = stored(blocks.groupBy("tree", "block").applyInArrow(append, shape))
    if (grown.agg(F.max("size")).first()[0] or 0) <= 1 << LEVELS:
        return grown.withColumnRenamed("top", "root").drop("block")
    tops = grown.where(F.col("place") % (1 << LEVELS) == 0).select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("size") / (1 << LEVELS)).alias("size"),
        F.col("top").alias("digest"))
    above = grow(tops).select("tree", F.col("place").alias("block"), "root", F.col("witness").alias("above"))
    return (grown.join(above, _same(grown, above, ["tree", "block"]))
            .select(*[grown[c] for c in nodes.columns], above["root"], F.concat(grown["witness"], "above").alias("witness")))


def manifest(leaves: DataFrame, tree: str, order: str) -> DataFrame:
    """Add subroot, root and witness to rows that have a digest each.

    Rows of one value of ``tree`` form a subtree, in ascending ``order``, nulls
    first and ties by digest.  The subtrees' roots, in ascending order of
    ``tree``, nulls first, form the top of the tree.  Every two consecutive nodes
    are joined; a last one without a sibling is hashed alone; a single node stays
    as it is.

    ``witness`` lists what to join a digest with on its way up: ``<`` and the
    digest on its left, ``>`` and the one on its right, or ``-`` for none.  See
    ``fold``.  Other columns pass through, except ones named subroot, root or
    witness, which are replaced.  Repeated rows are leaves of their own.  A null
    digest counts as empty.  An empty table gives an empty result.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "witness")]
    rows = stored(leaves.select(F.col(tree).alias("tree"), F.coalesce("digest", F.lit("")).alias("digest"),
                                F.col(order).alias("order"), F.struct(*kept).alias("row")))
    ranked = rank_rows(rows, [F.col("order").asc_nulls_first(), F.col("digest")], ["tree"], rank_col="place", size_col="size")
    lower = grow(ranked.select("tree", (F.col("place") - 1).alias("place"), "size", "digest", "row"))
    subroots = stored(lower.where("place = 0").select(F.col("tree").alias("part"), F.col("root").alias("digest")))
    ranked = rank_rows(subroots, [F.col("part").asc_nulls_first()], rank_col="place", size_col="size")
    upper = grow(ranked.select(F.lit(0).alias("tree"), (F.col("place") - 1).alias("place"), "size", "digest", "part"))
    upper = upper.select("part", F.col("root").alias("whole"), F.col("witness").alias("above"))
    return (lower.join(upper, lower["tree"].eqNullSafe(upper["part"]))
            .select("row.*", F.col("root").alias("subroot"), F.col("whole").alias("root"),
                    F.concat("witness", "above").alias("witness")))


def fold(digest: Column, witness: Column) -> Column:
    """The root that a row's digest leads to by its witness; any other digest leads to another root."""
    other = lambda step: F.substring(step, 2, 64)
    return F.aggregate(witness, digest, lambda done, step: F.sha2(
        F.when(step.startswith(LEFT), F.concat(other(step), done)).otherwise(F.concat(done, other(step))), 256))


def witness_digest(witness: Column) -> Column:
    """SHA-256 (hex) of the digests in a witness, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.substring(step, 2, 64)), ""), 256)
