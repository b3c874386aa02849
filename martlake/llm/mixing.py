"""Mix sources to target weights by entropy balancing.

Each document has a base rate, a little lower for very short texts.  Among all
rates that give every source its target number of words, entropy balancing picks
those closest to the base rates (in relative entropy).  The solution is the base
rate times exp(dual variable of the source), cut off at the cap, and the dual
variables maximise a concave function, which Newton steps find.

Base rates take few values, so a source enters its Newton iteration as a short
histogram summed by the cluster; sources are solved apart, each where it lies.
The rates then become whole copies by running sums within the source, so that the
words taken differ from the target by less than half of the source's longest
document, and by far less where there are many documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.common import WORD, beside_texts, put_back, set_aside, stored
from martlake.operators.ranking import rank_rows

LEVELS = 64
SHORT_TEXT = 50
UNIT = 1 << 20
OFFSETS = 32


def source_targets(sources: DataFrame, weights: tuple[int, ...], cap: int) -> DataFrame:
    """Add each source's target: all sizes shared by weight, none above ``cap`` times its own.

    What a capped source leaves is shared again among the others, until none is
    above its cap.  sources has source_size and weight; only sums are collected.
    """
    total, share = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level, before = (total or 0) / (share or 1), -1.0
    while level != before:
        free = F.col("source_size") * cap > F.col("weight") * level
        full, share = sources.agg(F.sum(F.when(free, 0).otherwise(F.col("source_size") * cap)),
                                  F.sum(F.when(free, F.col("weight")).otherwise(0))).first()
        before, level = level, ((total - full) / share if share else level)
    return sources.withColumn("target", F.least(F.col("source_size") * cap * F.lit(1.0), F.col("weight") * level))


def solve_tilts(words: np.ndarray, base: np.ndarray, target: np.ndarray, cap: float) -> np.ndarray:
    """exp(dual variable) of each source, from its words per base rate (one row per source)."""
    tilt = np.zeros(len(target))
    for _ in range(4 * words.shape[1]):
        open_ = base[None, :] * tilt[:, None] < cap
        taken = (words * np.minimum(cap, base[None, :] * tilt[:, None])).sum(1)
        slope = (words * base[None, :] * open_).sum(1)
        step = np.where(slope > 0, (target - taken) / np.maximum(slope, 1e-300), 0)
        tilt = tilt + step
        if (np.abs(step) <= 1e-12 * tilt).all():
            break
    return tilt


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), cap: int = 3) -> DataFrame:
    """Choose how often to take each document so that sources reach their targets.

    docs has doc_id, source and text; other columns are ignored.  Sources in
    code-point order, null last, weigh ``weights`` in turn.  Returns per row:
    doc_id, size (words), source_size, target (of its source), copies (0 to
    ``cap``) and taken (copies times size).

    A null or wordless text has size 0 and is taken never.  Null is a source of
    its own.  Equal rows are documents of their own, and ties are broken by a
    hash of doc_id, so reruns agree.  An empty table gives an empty result.
    """
    return _choose_copies(docs, weights, cap, [])


def _choose_copies(docs: DataFrame, weights: tuple[int, ...], cap: int, keys: list[str]) -> DataFrame:
    """The result of ``mix_sources`` with the columns ``keys`` of docs, which also break ties between equal doc_ids."""
    size = F.size(F.regexp_extract_all(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(WORD), F.lit(0)))
    sized = stored(docs.select("doc_id", *keys, F.col("source").cast("string").alias("source"), size.cast("long").alias("size"))
                   .withColumn("level", F.ceil(LEVELS * F.col("size") / (F.col("size") + SHORT_TEXT)).cast("int")))
    cells = sized.groupBy("source", "level").agg(F.sum("size").alias("words"))
    sources = cells.groupBy("source").agg(F.sum("words").alias("source_size"),
                                          F.map_from_entries(F.collect_list(F.struct("level", "words"))).alias("cells"))
    ranked = rank_rows(sources, [F.col("source").asc_nulls_last()], rank_col="place")
    weighted = stored(ranked.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), ((F.col("place") - 1) % len(weights) + 1).cast("int"))).drop("place"))
    base = np.arange(1, LEVELS + 1) / LEVELS

    def tilts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            words = np.array([[cells.get(k, 0) for k in range(1, LEVELS + 1)] for cells in frame["cells"]], float)
            yield frame[["source", "source_size", "target"]].assign(
                tilt=solve_tilts(words.reshape(len(frame), LEVELS), base, frame["target"].to_numpy(float), cap))

    solved = stored(source_targets(weighted, weights, cap).select("source", "source_size", "target", "cells")
                    .mapInPandas(tilts, "source string, source_size long, target double, tilt double"))
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    full = F.col("target") >= F.col("source_size") * cap
    rated = sized.join(solved, same(sized, solved)).select(sized["*"], "source_size", "target", F.when(
        F.col("size") == 0, 0).when(full, cap * UNIT).otherwise(
        F.round(F.least(F.lit(float(cap)), F.col("level") / LEVELS * F.col("tilt")) * UNIT)).cast("long").alias("rate"))
    summed = stored(rank_rows(rated, [F.col("size").desc(), F.xxhash64("doc_id"), F.col("doc_id"), *map(F.col, keys)],
                              ["source"],
                              running={"total": "rate"}))

    copies = lambda shift: (F.floor((F.col("total") + shift) / UNIT) - F.floor((F.col("total") - F.col("rate") + shift) / UNIT))
    tries = [k * UNIT // OFFSETS for k in range(OFFSETS)]
    errors = [F.struct(F.abs(F.sum(copies(F.lit(s)) * F.col("size")) - F.first("target")).alias("error"),
                       F.lit(s).cast("long").alias("shift"),
                       (F.first("target") - F.sum(copies(F.lit(s)) * F.col("size"))).alias("short")) for s in tries]
    shifts = stored(summed.groupBy("source").agg(F.least(*errors).alias("best")).select("source", "best.shift", "best.short"))
    chosen = summed.join(shifts, same(summed, shifts)).select(summed["*"], "short", copies(F.col("shift")).alias("copies"))

    # One document more or less, of about the size that is still short, closes most of the gap.
    more = F.col("short") > 0
    able = (F.col("rate") > 0) & F.when(more, F.col("copies") < cap).otherwise(F.col("copies") > 0)
    gap = F.abs(F.abs("short") - F.col("size"))
    last = stored(chosen.where(able & (gap < F.abs("short"))).groupBy("source")
                  .agg(F.min(F.struct(gap.alias("gap"), F.col("total"))).alias("best")).select("source", "best.total"))
    step = F.when(last["total"].isNull(), 0).when(more, 1).otherwise(-1)
    return (chosen.join(last, same(chosen, last) & (chosen["total"] == last["total"]) & (chosen["rate"] > 0), "left")
            .select("doc_id", *keys, "size", "source_size", "target", (F.col("copies") + step).alias("copies"))
            .withColumn("taken", F.col("copies") * F.col("size")))


def take_copies(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), cap: int = 3) -> DataFrame:
    """The mixed corpus: every row of docs as often as its copies say, with all its columns.

    Rows are written once with a number each, so that repeated and missing
    doc_ids don't matter.
    """
    docs, names = set_aside(docs, "doc_id", "source", "text")
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    plan = stored(_choose_copies(rows.withColumn("_text", F.xxhash64("text")), weights, cap, ["_text", "_row"])
                  .where("copies > 0").select("_row", F.col("copies").cast("int").alias("_copies")))
    return put_back(rows.join(beside_texts(plan), "_row").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))), names)
