"""Exact ranks, running sums and quantiles without a single-task window.

A window with no PARTITION BY (or partitioned by a hot key such as a tier
holding a third of all rows) sends every row of that frame to one task.  The
operators here instead range-partition the rows on (group, order) keys, so
even one giant group is split over many tasks, and stitch the pieces together
with per-partition counts:

1. ``repartitionByRange`` + ``sortWithinPartitions`` on the full key;
2. tag each row with its partition id and position inside the partition and
   checkpoint (reliably, in the shared checkpoint folder) so the tags are
   fixed even if a task is recomputed after an executor loss;
3. aggregate counts and sums per (group, partition) -- at most one row per
   partition plus one per group -- and turn them into offsets with a window
   over that small table;
4. join the offsets back: rank = offset + position - first position + 1.

The order keys must be a total order (add a unique tie-break column) for the
rank to be deterministic.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.session import checkpoint_root

_PID, _POS = "_rk_pid", "_rk_pos"


def _as_sort(c) -> Column:
    return F.col(c).asc() if isinstance(c, str) else c


def rank_rows(df: DataFrame, order_by: list, partition_by: list[str] | tuple = (),
              rank_col: str = "rank", size_col: str | None = None,
              running: dict[str, str] | None = None,
              totals: dict[str, str] | None = None) -> DataFrame:
    """1-based row_number within ``partition_by`` in ``order_by`` order, distributed.

    running: {output: value column} adds a running sum in rank order.
    totals: {output: value column} adds the group total of a column.
    size_col: adds the group row count.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    running = running or {}
    totals = totals or {}
    part = list(partition_by)
    keys = [F.col(c).asc_nulls_first() for c in part] + [_as_sort(c) for c in order_by]
    tagged = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_POS, F.monotonically_increasing_id()
                          - F.shiftleft(F.col(_PID).cast("long"), 33)))
    tagged = tagged.checkpoint(eager=True)

    value_cols = dict(running)
    value_cols.update(totals)
    stats = tagged.groupBy(*part, _PID).agg(
        F.count(F.lit(1)).alias("_rk_n"), F.min(_POS).alias("_rk_first"),
        *[F.sum(src).alias(f"_rk_s_{out}") for out, src in value_cols.items()])
    before = (Window.partitionBy(*part).orderBy(_PID)
              .rowsBetween(Window.unboundedPreceding, -1))
    whole = Window.partitionBy(*part)
    stats = stats.select(
        *part, _PID, "_rk_first",
        F.coalesce(F.sum("_rk_n").over(before), F.lit(0)).alias("_rk_off"),
        F.sum("_rk_n").over(whole).alias("_rk_size"),
        *[F.coalesce(F.sum(f"_rk_s_{out}").over(before), F.lit(0)).alias(f"_rk_o_{out}")
          for out in running],
        *[F.sum(f"_rk_s_{out}").over(whole).alias(f"_rk_t_{out}") for out in totals])

    if part:
        stats_r = stats.withColumnsRenamed({**{c: f"_rk_g_{c}" for c in part},
                                            _PID: "_rk_gpid"})
        cond = [tagged[c].eqNullSafe(stats_r[f"_rk_g_{c}"]) for c in part]
        cond.append(tagged[_PID] == stats_r["_rk_gpid"])
        joined = tagged.join(stats_r, on=reduce(lambda a, b: a & b, cond), how="inner")
        joined = joined.drop(*[f"_rk_g_{c}" for c in part], "_rk_gpid")
    else:
        joined = tagged.join(F.broadcast(stats), on=_PID, how="inner")

    out = joined.withColumn(rank_col, F.col("_rk_off") + F.col(_POS) - F.col("_rk_first") + 1)
    if running:
        within = (Window.partitionBy(*part, _PID).orderBy(_POS)
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        out = out.withColumns({o: F.col(f"_rk_o_{o}") + F.sum(src).over(within)
                               for o, src in running.items()})
    if totals:
        out = out.withColumns({o: F.col(f"_rk_t_{o}") for o in totals})
    if size_col:
        out = out.withColumn(size_col, F.col("_rk_size"))
    return out.drop(_PID, _POS, "_rk_first", "_rk_off", "_rk_size",
                    *[f"_rk_o_{o}" for o in running], *[f"_rk_t_{o}" for o in totals])


def exact_quantiles(df: DataFrame, value: str, probs: dict[str, float],
                    group_by: list[str] | tuple = ()) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    Same definition as pandas ``quantile`` / DuckDB ``quantile_cont``: with n
    values and h = (n - 1) * p, interpolate between the values at 0-based
    positions floor(h) and ceil(h).  Nulls are ignored.  One row per group;
    each output column is named by a key of ``probs``.  Equal values are
    counted before anything is sorted, so a value that most rows share is one
    row of the ranking, and no task ever holds a whole group.
    """
    part = list(group_by)
    vals = df.select(*part, F.col(value).cast("double").alias("_q_v")).where(F.col("_q_v").isNotNull())
    counted = vals.groupBy(*part, "_q_v").agg(F.count(F.lit(1)).alias("_q_c"))
    ranked = rank_rows(counted, ["_q_v"], part, running={"_q_r": "_q_c"}, totals={"_q_n": "_q_c"})
    h = {k: (F.col("_q_n") - 1) * F.lit(float(p)) for k, p in probs.items()}
    lo = {k: F.floor(e) + 1 for k, e in h.items()}
    hi = {k: F.ceil(e) + 1 for k, e in h.items()}

    def holds(position: Column) -> Column:
        return (F.col("_q_r") - F.col("_q_c") < position) & (position <= F.col("_q_r"))

    needed = reduce(lambda a, b: a | b, [holds(lo[k]) | holds(hi[k]) for k in probs])
    picked = ranked.where(needed)
    aggs = []
    for k in probs:
        aggs += [F.max(F.when(holds(lo[k]), F.col("_q_v"))).alias(f"_lo_{k}"),
                 F.max(F.when(holds(hi[k]), F.col("_q_v"))).alias(f"_hi_{k}"),
                 F.max(h[k]).alias(f"_h_{k}")]
    grouped = picked.groupBy(*part).agg(*aggs)
    return grouped.select(*part, *[
        (F.col(f"_lo_{k}") + (F.col(f"_h_{k}") - F.floor(f"_h_{k}"))
         * (F.col(f"_hi_{k}") - F.col(f"_lo_{k}"))).alias(k) for k in probs])
