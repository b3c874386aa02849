"""Line and order grain tables shared by the analytics jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.functions.columns import clean_status, line_net
from martlake.session import checkpoint_root

BROADCAST_IDS = 2_000_000


def _per_line(lines: DataFrame, combine: Callable[[DataFrame], DataFrame], most: int) -> tuple[DataFrame, DataFrame | None]:
    """The lines whose txn_id occurs once, and those of all other ids combined by ``combine``, if there are any.

    Only the latter are shuffled, unless more than ``most`` ids occur repeatedly; then all lines are combined.
    """
    checkpoint_root(lines.sparkSession)
    repeated = (lines.groupBy("txn_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
                .select("txn_id", F.lit(True).alias("_again")).checkpoint())
    n = repeated.count()
    if n == 0:
        return lines, None
    if n > most:
        return lines.where("false"), combine(lines)
    known = F.broadcast(repeated.where("txn_id is not null"))
    once = lines.where("txn_id is not null").join(known, "txn_id", "left_anti").select(*lines.columns)
    several = lines.join(known, "txn_id", "left").where("txn_id is null or _again").select(*lines.columns)
    return once, combine(several)


def distinct_lines(lines: DataFrame, most: int = BROADCAST_IDS) -> DataFrame:
    """One row per txn_id.  Rows equal in txn_id are exact re-sent copies.

    Copies are combined before the shuffle, so even a txn_id re-sent millions of
    times is no burden to one task.
    """
    once, several = _per_line(lines, lambda some: some.dropDuplicates(["txn_id"]), most)
    return once if several is None else once.unionByName(several)


def counted_lines(lines: DataFrame, most: int = BROADCAST_IDS) -> DataFrame:
    """``distinct_lines`` with the number of ``copies`` of each."""
    rest = [c for c in lines.columns if c != "txn_id"]
    once, several = _per_line(lines, lambda some: some.groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("copies"), F.first(F.struct(*rest)).alias("_line")).select("txn_id", "copies", "_line.*"), most)
    once = once.withColumn("copies", F.lit(1).cast("long"))
    return once if several is None else once.unionByName(several)


def order_values(lines: DataFrame) -> DataFrame:
    """One row per order from its distinct lines.

    order_ts is the earliest line time; customer, merchant and clean status
    come from the earliest line (ties by txn_id); value is the unrounded sum
    of line net values.  Lines of retried orders all count.
    """
    first = F.struct("order_ts_utc", "txn_id")
    return (distinct_lines(lines)
            .groupBy("order_id")
            .agg(F.min("order_ts_utc").alias("order_ts"),
                 F.min_by(F.struct("customer_id", "merchant_id", "status", "cust_region",
                                   "cust_channel"), first).alias("_first"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum("qty").alias("units"),
                 F.sum(line_net()).alias("value"))
            .select("order_id", "order_ts",
                    F.col("_first.customer_id").alias("customer_id"),
                    F.col("_first.merchant_id").alias("merchant_id"),
                    clean_status("_first.status").alias("status"),
                    "lines", "units", "value",
                    F.col("_first.cust_region").alias("region"),
                    F.col("_first.cust_channel").alias("channel")))


ORDER_VALUE_COLUMNS = ["order_id", "order_ts", "customer_id", "merchant_id", "status", "lines",
                       "units", "value"]


def order_headers(lines: DataFrame) -> DataFrame:
    """Order time (earliest line) and customer region per order_id.

    The region is the customer's region on the order's lines (an order has
    one customer); the largest non-null value is taken if exports disagree.
    """
    return lines.groupBy("order_id").agg(F.min("order_ts_utc").alias("order_ts"),
                                         F.max("cust_region").alias("region"),
                                         F.max("cust_channel").alias("channel"),
                                         F.min_by("merchant_id", F.struct("order_ts_utc", "txn_id"))
                                         .alias("merchant_id"))
