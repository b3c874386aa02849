"""Helpers shared by the corpus operators: written intermediates, streams of whole groups, components."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.session import scratch_path

BROADCAST_ROWS = 1_000_000
ONE_TASK_EDGES = 1_000_000
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
WORD = r"[^\x20\x09-\x0D]+"
_stored: list[str] = []


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _write(df: DataFrame, path: str) -> None:
    """Write a table and have Spark delete what it shuffled for that, which nothing reads again."""
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame) -> DataFrame:
    """The same rows read back from a table in the shared scratch folder.

    Cuts the lineage, so a lost executor costs a read and not a recomputation.
    """
    path = scratch_path(df.sparkSession, "llm", unique=True)
    _write(df, path)
    _stored.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_tables() -> int:
    """How many tables of this process lie in the scratch folder, to give to ``keep_last_stored``."""
    return len(_stored)


def keep_last_stored(spark: SparkSession, before: int) -> None:
    """Delete the tables stored after the first ``before`` ones, except the last; nothing may read them any more."""
    for path in _stored[before:-1]:
        _delete(spark, path)
    del _stored[before:-1]


def _delete(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, dict[str, str]]:
    """docs with new names for all columns but the used ones, so that an operator's own columns can't clash with them.

    Also returns the new name of each column, for ``put_back``.
    """
    names = {c: c if c in used else f"_aside{i}" for i, c in enumerate(docs.columns)}
    return docs.select(*[F.col(c).alias(n) for c, n in names.items()]), names


def put_back(df: DataFrame, names: dict[str, str], *added: str) -> DataFrame:
    """The columns that were set aside under their own names, but for those that an added column replaces."""
    return df.select(*[F.col(n).alias(c) for c, n in names.items() if c not in added and n in df.columns], *added)


@contextmanager
def short_lived(df: DataFrame) -> Iterator[DataFrame]:
    """The same rows in a table of the shared scratch folder that is gone after the block.

    For large intermediates; nothing that outlives the block may read them.
    """
    path = scratch_path(df.sparkSession, "llm", unique=True)
    _write(df, path)
    try:
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        _delete(df.sparkSession, path)


def beside_texts(keys: DataFrame) -> DataFrame:
    """Let a table of keys be sent to every executor if it has at most ``BROADCAST_ROWS`` rows.

    The texts it is joined with then stay where they are.  A larger table is
    joined as Spark sees fit.
    """
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables that each hold all rows of some keys, from batches sorted by these keys.

    Only the last key of a batch can go on in the next one, so it alone is held back.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        last = batch.num_rows - 1
        same = None
        for k in keys:
            equal = pc.equal(batch[k], batch[k][last])
            same = equal if same is None else pc.and_(same, equal)
        cut = batch.num_rows - pc.sum(same).as_py()
        if held and all(held[-1][k][0] == batch[k][0] for k in keys):
            if cut == 0:
                held.append(batch)
                continue
            first = None
            for k in keys:
                equal = pc.equal(batch[k], batch[k][0])
                first = equal if first is None else pc.and_(first, equal)
            n = pc.sum(first).as_py()
            yield pa.Table.from_batches([*held, batch.slice(0, n)])
            batch, cut = batch.slice(n), cut - n
        elif held:
            yield pa.Table.from_batches(held)
        if cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held)


def _join_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, root) of a graph whose edges a, b all reach this one task."""
    edges = pa.Table.from_batches(list(batches), schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))
    nodes, at = np.unique(np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]), return_inverse=True)
    a, b = at[:len(edges)], at[len(edges):]
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[root])], names=["node", "root"])


def components(edges: DataFrame, a: str = "a", b: str = "b", one_task: int = ONE_TASK_EDGES) -> DataFrame:
    """Connected components of an undirected graph: (node, root), one row per node that has an edge.

    Every round each node joins its smallest neighbour, and the edges are
    carried over to the joined nodes.  The first round takes the smallest id, so
    a star around its smallest node is done at once; the next ones order the
    nodes by a new hash each, so long chains shrink by a constant share.  Once
    at most ``one_task`` edges are left, one task joins their nodes, which saves
    the many rounds that a few long chains would take.
    """
    live = stored(edges.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b"))
                  .where("a != b").distinct())
    roots = live.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    step = 0
    while live.count() > one_task:
        rank = F.struct((F.lit(0) if step == 0 else F.xxhash64(F.lit(step), "to")).alias("h"), F.col("to").alias("id"))
        own = F.struct((F.lit(0) if step == 0 else F.xxhash64(F.lit(step), "node")).alias("h"), F.col("node").alias("id"))
        both = live.select(F.explode(F.array(
            F.struct(F.col("a").alias("node"), F.col("b").alias("to")),
            F.struct(F.col("b").alias("node"), F.col("a").alias("to")))).alias("e")).select("e.*")
        moved = stored(both.groupBy("node").agg(F.min(rank).alias("low"))
                       .select("node", F.least("low", own)["id"].alias("to")))
        roots = stored(roots.join(moved.select(F.col("node").alias("root"), "to"), "root", "left")
                       .select("node", F.coalesce("to", "root").alias("root")))
        live = stored(live.join(moved.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
                      .join(moved.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
                      .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                      .where("a != b").distinct())
        step += 1
    rest = live.coalesce(1).mapInArrow(_join_nodes, "node long, root long")
    if step == 0:
        return stored(rest)
    return stored(roots.join(rest.select(F.col("node").alias("root"), F.col("root").alias("to")), "root", "left")
                  .select("node", F.coalesce("to", "root").alias("root")))
