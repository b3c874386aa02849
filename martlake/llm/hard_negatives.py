"""Hard negatives for contrastive training, through threshold joins with a pruned inverted index.

An anchor's positives are its nearest rows of the same label.  Its hard negatives
are the nearest rows of other labels among those whose score lies in a window below
the positive's.  Both are joins of anchors and rows whose scores reach a threshold:

1. Rows are indexed dimension by dimension, but only as long as the rest of a row
   could reach the threshold by itself.  The norm of the rest bounds what it can add,
   so the last dimensions of all rows, and short rows altogether, are left out.
2. The index entries add up to partial scores.  Pairs whose partial score and rest
   norms stay below the threshold are dropped; only the others are finished.
3. Thresholds start high, where a sample suggests that the windows just fill, and
   are lowered for windows that don't, at last to the window's end.

The sample and the order of the dimensions only affect speed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.llm.common import stored

SAMPLE_ROWS = 4096
FIRST_EXPECTED = 4
LOWERING = 16
STEP = 8
BATCH = 128
BLOCK_ROWS = 8192
ANCHOR_ROWS = 4096
LEAST_BLOCKS = 32
ROUNDING = 1e-9

ASKED = "vec_id long, e array<double>, label long, low array<double>, high array<double>, start array<double>"


def _matrix(lists: pa.ChunkedArray | pa.Array) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _rest_norms(vectors: np.ndarray) -> np.ndarray:
    """Norm of what is left of each row from every ``STEP``-th dimension on; the last column is 0."""
    cuts = np.arange(0, vectors.shape[1], STEP)
    parts = np.add.reduceat(vectors ** 2, cuts, axis=1)
    rest = np.cumsum(parts[:, ::-1], axis=1)[:, ::-1]
    return np.hstack([np.sqrt(rest), np.zeros((len(vectors), 1))]) * (1 + ROUNDING)


class Index:
    """Rows by how many steps of dimensions they are indexed for, most first, so each step's entries are a prefix."""

    def __init__(self, rows: np.ndarray, threshold: float, longest: float):
        rest = _rest_norms(rows)
        steps = (rest * longest >= threshold).sum(1) if threshold > 0 else np.full(len(rows), rest.shape[1] - 1)
        steps = np.minimum(steps, rest.shape[1] - 1)
        self.order = np.argsort(-steps, kind="stable")
        self.rows, self.steps = rows[self.order], steps[self.order]
        self.rest = rest[self.order, self.steps]
        self.held = [int((self.steps > k).sum()) for k in range(rest.shape[1] - 1)]

    def reach(self, anchors: np.ndarray, thresholds: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, ...]:
        """(anchor, row, score) of the allowed pairs whose score reaches the anchor's threshold."""
        scores = np.zeros((len(anchors), len(self.rows)))
        for k, n in enumerate(self.held):
            part = slice(k * STEP, (k + 1) * STEP)
            scores[:, :n] += anchors[:, part] @ self.rows[:n, part].T
        bound = scores + _rest_norms(anchors)[:, self.steps] * self.rest
        a, b = np.nonzero((bound >= thresholds[:, None]) & allowed[:, self.order])
        scores, steps = scores[a, b], self.steps[b]
        for k in np.unique(steps):
            mine = np.flatnonzero(steps == k)
            scores[mine] += np.einsum("ij,ij->i", anchors[a[mine], k * STEP:], self.rows[b[mine], k * STEP:])
        found = scores >= thresholds[a]
        return a[found], self.order[b[found]], scores[found]


def _first_of_windows(a: np.ndarray, ids: np.ndarray, scores: np.ndarray, low: np.ndarray, high: np.ndarray,
                      k: int) -> Iterator[tuple[np.ndarray, int]]:
    """(pairs, window): the k highest pairs of each anchor between low and high, ties to smaller ids."""
    order = np.lexsort([ids, -scores, a])
    for w in range(low.shape[1]):
        among = order[(scores[order] >= low[a[order], w]) & (scores[order] <= high[a[order], w])]
        owner = a[among]
        yield among[np.arange(len(owner)) - np.searchsorted(owner, owner) < k], w


def _search(rows: DataFrame, asked: DataFrame, same_label: bool, k: int, order: np.ndarray, blocks: int) -> DataFrame:
    """The k best rows of each window that reach its start, from blocks of anchors sent to blocks of rows."""
    groups = max(1, -(-asked.count() // ANCHOR_ROWS))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.select("*", block(groups).alias("i"), every(blocks).alias("j"))
    right = rows.select("*", every(groups).alias("i"), block(blocks).alias("j"))

    def search(anchors: pa.Table, held: pa.Table) -> pa.Table:
        out = []
        if len(anchors) and len(held):
            q, x = _matrix(anchors["e"])[:, order], _matrix(held["e"])[:, order]
            q_ids, x_ids = anchors["vec_id"].to_numpy(), held["vec_id"].to_numpy()
            q_labels, x_labels = anchors["label"].to_numpy(), held["label"].to_numpy()
            widest = max(map(len, anchors["low"]))
            low, high, start = (np.array([v + [np.inf] * (widest - len(v)) for v in anchors[c].to_pylist()])
                                for c in ("low", "high", "start"))
            threshold = start.min(1)
            by_threshold = np.argsort(-threshold)
            for at in range(0, len(q), BATCH):
                part = by_threshold[at:at + BATCH]
                part = part[threshold[part] < np.inf]
                if not len(part):
                    continue
                index = Index(x, threshold[part].min(), _rest_norms(q[part])[:, 0].max())
                allowed = (q_labels[part][:, None] == x_labels[None, :]) == same_label
                allowed &= q_ids[part][:, None] != x_ids[None, :]
                a, b, score = index.reach(q[part], threshold[part], allowed)
                for pairs, w in _first_of_windows(a, x_ids[b], score, np.maximum(low, start)[part], high[part], k):
                    out.append((q_ids[part][a[pairs]], np.full(len(pairs), w), x_ids[b[pairs]], score[pairs]))
        anchor, window, found, score = (np.concatenate(c) for c in zip(*out, strict=True)) if out else ([], [], [], [])
        return pa.table({"anchor_id": pa.array(anchor, pa.int64()), "window": pa.array(window, pa.int32()),
                         "vec_id": pa.array(found, pa.int64()), "score": pa.array(score, pa.float64())})

    found = left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInArrow(
        search, "anchor_id long, window int, vec_id long, score double")
    return _best(found, k).drop("rank")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def fill_windows(rows: DataFrame, asked: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The first k rows in each window of each anchor: anchor_id, window (from 0), rank, vec_id, score.

    rows has vec_id, e and label; asked also has low and high, the ends of the
    anchor's windows.  Rows of the anchor's own label count, or only those of others.
    """
    total = rows.count()
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
    points, labels = _matrix(sample["e"]), sample["label"].to_numpy()
    order = np.argsort(-(points ** 2).sum(0), kind="stable")
    blocks = max(-(-total // BLOCK_ROWS), min(LEAST_BLOCKS, -(-total // 128)))

    def lower(expected: float):
        """Set each open window's start so that about ``expected`` rows lie above it."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                starts = []
                for at in range(0, len(batch), BATCH):
                    part = batch.slice(at, BATCH)
                    scores = _matrix(part["e"]) @ points.T
                    allowed = (part["label"].to_numpy()[:, None] == labels[None, :]) == same_label
                    for row, may, low, high, start in zip(scores, allowed, *(part[c].to_pylist() for c in ("low", "high", "start")),
                                                          strict=True):
                        usable = np.sort(row[may])[::-1]
                        for w, begin in enumerate(start):
                            if begin < np.inf:
                                place = int((usable > high[w]).sum() + np.ceil(expected * len(points) / total))
                                start[w] = max(low[w], usable[place]) if place < len(usable) else low[w]
                        starts.append(start)
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in batch.schema.names if c != "start"),
                                                  pa.array(starts, pa.list_(pa.float64()))],
                                                 names=[*(c for c in batch.schema.names if c != "start"), "start"])
        return run

    waiting = asked.withColumn("start", F.transform("low", lambda x: F.lit(0.0))).select(
        "vec_id", "e", "label", "low", "high", "start")
    expected, found = FIRST_EXPECTED * k, None
    while True:
        waiting = stored(waiting.mapInArrow(lower(expected), ASKED))
        hits = stored(_search(rows, waiting, same_label, k, order, blocks))
        found = hits if found is None else found.union(hits)
        filled = hits.groupBy("anchor_id", "window").count().where(F.col("count") >= k).groupBy(
            F.col("anchor_id").alias("vec_id")).agg(F.collect_set("window").alias("filled"))
        closed = lambda start, w: (start <= F.get("low", w)) | F.coalesce(F.array_contains("filled", w), F.lit(False))
        waiting = stored(waiting.join(filled, "vec_id", "left").withColumn("start", F.transform(
            "start", lambda start, w: F.when(closed(start, w), float("inf")).otherwise(start))).drop("filled")
            .where(F.exists("start", lambda start: start < float("inf"))))
        if waiting.isEmpty():
            return _best(found.distinct(), k)
        expected *= LOWERING


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   least: int = 30, most: int = 90) -> DataFrame:
    """Hard negatives for each positive of the rows that ``is_anchor`` (a condition) selects.

    vectors has vec_id (unique), embedding (array of numbers) and label (a whole
    number); other columns are ignored.  The score of two rows is their inner
    product, exact if all components are whole numbers and scores stay below 2^53.
    An anchor's positives are its ``positives`` best other rows of the same label.
    Returned are, per anchor and positive, the best ``negatives`` rows of other
    labels with a score from ``least`` to ``most`` percent of the positive's:
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.  Ties go to the smaller vec_id.

    Rows with a null id or label, or with a vector that is null, empty, of another
    length than most, or holds a null or non-finite number, take no part.  Copies
    of a vector are rows of their own.  Below a negative positive score no window
    exists.  An empty table gives an empty result.
    """
    usable = F.expr("size(e) > 0 and forall(e, x -> x is not null and abs(x) < double('infinity'))")
    rows = (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("e"),
                           F.col("label").cast("long").alias("label"), is_anchor.alias("is_anchor"))
            .where("vec_id is not null and label is not null and e is not null").where(usable))
    width = rows.groupBy(F.size("e").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                        "positive_score double, negative_score double")
    rows = stored(rows.where(F.size("e") == width["width"]))
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    everything = {"low": F.array(F.lit(float("-inf"))), "high": F.array(F.lit(float("inf")))}
    near = stored(fill_windows(rows, anchors.withColumns(everything), True, positives).select(
        "anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    ends = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(
        F.struct("window", "positive_score"))).alias("p"))
    share = lambda percent: F.transform("p.positive_score", lambda score: score * percent / 100)
    asked = stored(anchors.join(ends, "vec_id").select("vec_id", "e", "label", share(least).alias("low"), share(most).alias("high")))
    found = fill_windows(rows, asked, False, negatives)
    return found.join(near, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
