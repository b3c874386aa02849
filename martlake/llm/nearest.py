"""Nearest vectors by inner product, through multi-index hashing.

Several learned rotations turn each vector into 256 signs, so that near vectors
differ in few bits.  The code is cut into 32 substrings, each with an index from
its value to the rows that have it.  If two codes differ in at most r bits, some
substring differs in at most its share of r (the pigeonhole principle), so
looking up all values that near in every substring finds every code within the
radius.  The vectors found are then ranked by their exact inner products.

Rows are dealt out in blocks, each with its own indexes, and blocks of queries
are sent to them, so no task holds more than two blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.llm.common import stored

BITS = 256
PARTS = BITS // 8
SAMPLE_ROWS = 10_000
ROTATION_STEPS = 20
TRIED_QUERIES = 256
COVERED = 0.99
BLOCK_ROWS = 8192
QUERY_ROWS = 4096
LEAST_BLOCKS = 64
PAIRS_AT_ONCE = 1 << 17


def learn_rotations(sample: np.ndarray, seed: int = 7) -> np.ndarray:
    """Projections (dimensions x 256) whose signs keep most of the sample's directions.

    Each rotation starts at random and is turned, step by step, to bring the
    vectors closest to their own signs.
    """
    rng = np.random.default_rng(seed)
    width = sample.shape[1]
    made = []
    while sum(r.shape[1] for r in made) < BITS:
        turn = np.linalg.qr(rng.standard_normal((width, width)))[0]
        for _ in range(ROTATION_STEPS):
            u, _, v = np.linalg.svd(sample.T @ np.sign(sample @ turn), full_matrices=False)
            turn = u @ v
        made.append(turn)
    return np.hstack(made)[:, :BITS]


def lift(vectors: np.ndarray, longest: float | None) -> np.ndarray:
    """Add a coordinate that gives all rows the same length, so that angles order them as inner products do.

    Queries (``longest`` is None) get 0 there.
    """
    extra = np.zeros(len(vectors)) if longest is None else np.sqrt(
        np.maximum(longest ** 2 - (vectors ** 2).sum(1), 0))
    return np.hstack([vectors, extra[:, None]])


def codes(lifted: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """32 bytes of signs per row."""
    return np.packbits(lifted @ rotations > 0, axis=1)


def probe(rows: np.ndarray, queries: np.ndarray, radius: int) -> np.ndarray:
    """Mask (queries x rows) of the codes that share a near substring, a superset of those within the radius."""
    found = np.zeros((len(queries), -(-len(rows) // 8)), np.uint8)
    values = np.arange(256, dtype=np.uint8)
    weight = np.bitwise_count(values)
    for part in range(PARTS):
        near = (radius - part) // PARTS
        if near < 0:
            continue
        index = np.packbits(rows[:, part][None, :] == values[:, None], axis=1)
        reach = np.zeros_like(index)
        for flip in values[weight <= near]:
            reach |= index[values ^ flip]
        found |= reach[queries[:, part]]
    return np.unpackbits(found, axis=1, count=len(rows)).astype(bool)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def _distinct(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Each vec_id once, with its vector; all rows of a vec_id are in one block."""
    ids, once = np.unique(rows["vec_id"].to_numpy(), return_index=True)
    return ids, _matrix(rows["e"])[once]


def nearest(vectors: DataFrame, is_query, k: int = 20, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """For each row that ``is_query`` (a condition) selects, its k nearest other rows.

    vectors has vec_id and embedding (array of numbers); other columns are
    ignored.  Returns query_id, rank (from 1), vec_id and score, the inner
    product in double precision; ties go to the smaller vec_id.

    The radius covers ``COVERED`` of the true neighbours of ``TRIED_QUERIES`` queries,
    which are first searched among all rows with the widest radius.  So recall
    doesn't depend on the size of the table.  A query with fewer than k finds is
    searched again with the widest radius, so every query gets k rows if there are
    as many.  Rotations are learned from at most ``sample_rows`` vectors.

    Vectors that are null, empty, all zero, of another length than most, or that
    hold a null or non-finite number take no part.  Rows that repeat a vec_id count
    once.  Equal vectors under different vec_ids are rows of their own; an empty
    table gives an empty result.
    """
    usable = F.expr("size(e) > 0 and forall(e, x -> x is not null and abs(x) < double('infinity'))"
                    " and exists(e, x -> x != 0)")
    rows = (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("e"), is_query.alias("is_query"))
            .where("vec_id is not null and e is not null").where(usable))
    result = "query_id long, rank int, vec_id long, score double"
    widths = rows.groupBy(F.size("e").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if widths is None:
        return vectors.sparkSession.createDataFrame([], result)
    width, total = widths["width"], widths["count"]
    rows = stored(rows.where(F.size("e") == width))
    longest = rows.agg(F.max(F.expr("sqrt(aggregate(e, 0D, (a, x) -> a + x * x))"))).first()[0]
    sample = _matrix(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("e").toArrow()["e"])
    rotations = learn_rotations(lift(sample, longest))
    blocks = max(-(-total // BLOCK_ROWS), min(LEAST_BLOCKS, -(-total // 128)))
    tried = stored(rows.where("is_query").orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRIED_QUERIES))
    apart = _search(rows, tried, blocks, rotations, longest, BITS, k).select("apart").toArrow()["apart"].to_numpy()
    radius = int(np.quantile(apart, COVERED, method="higher")) if len(apart) else BITS
    found = stored(_search(rows, rows.where("is_query"), blocks, rotations, longest, radius, k))
    full = found.groupBy("query_id").count().where(F.col("count") >= min(k, total - 1)).select(F.col("query_id").alias("vec_id"))
    short = stored(rows.where("is_query").join(full, "vec_id", "left_anti"))
    if not short.isEmpty():
        found = found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(
            _search(rows, short, blocks, rotations, longest, BITS, k))
    return found.drop("apart")


def _search(rows: DataFrame, queries: DataFrame, blocks: int, rotations: np.ndarray, longest: float, radius: int,
            k: int) -> DataFrame:
    """The k best rows within the radius of each query, and in how many bits (apart) their codes differ."""
    groups = max(1, -(-queries.count() // QUERY_ROWS))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select(block(groups).alias("i"), every(blocks).alias("j"), "vec_id", "e")
    right = rows.select(every(groups).alias("i"), block(blocks).alias("j"), "vec_id", "e")

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = []
        if len(asked) and len(held):
            (q_ids, q), (x_ids, x) = _distinct(asked), _distinct(held)
            q_codes, x_codes = codes(lift(q, None), rotations), codes(lift(x, longest), rotations)
            step = max(1, PAIRS_AT_ONCE // len(x))
            for at in range(0, len(q), step):
                part = slice(at, at + step)
                a, b = np.nonzero(probe(x_codes, q_codes[part], radius) & (q_ids[part][:, None] != x_ids[None, :]))
                apart = np.bitwise_count(q_codes[part].view(np.uint64)[a] ^ x_codes.view(np.uint64)[b]).sum(1)
                a, b, apart = a[apart <= radius], b[apart <= radius], apart[apart <= radius]
                score = np.einsum("ij,ij->i", q[part][a], x[b])
                order = np.lexsort([x_ids[b], -score, a])
                a, b, score, apart = a[order], b[order], score[order], apart[order]
                best = np.arange(len(a)) - np.searchsorted(a, a) < k
                out.append((q_ids[part][a[best]], x_ids[b[best]], score[best], apart[best]))
        ids, others, scores, bits = (np.concatenate(c) for c in zip(*out, strict=True)) if out else ([], [], [], [])
        return pa.table({"query_id": pa.array(ids, pa.int64()), "vec_id": pa.array(others, pa.int64()),
                         "score": pa.array(scores, pa.float64()), "apart": pa.array(bits, pa.int32())})

    found = left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInArrow(
        search, "query_id long, vec_id long, score double, apart int")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score", "apart"))
