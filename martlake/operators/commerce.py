"""Merchant payouts, customer features, and what channels and campaigns are worth.

Results per customer are first reduced to one row per customer and month or
snapshot, so a customer with very many lines never fills one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.columns import clean_status, line_net, month_start, quarter_start, whole_days_between
from martlake.operators.forecast import dedupe_retried_orders
from martlake.operators.orders import distinct_lines, order_values
from martlake.operators.ranking import exact_quantiles

COMMISSION = 0.11
WINDOW_DAYS = 90


def merchant_settlement(orders: DataFrame, returns: DataFrame, on_hold: DataFrame,
                        commission: float = COMMISSION) -> DataFrame:
    """What each merchant is owed per month: sales less returned orders and commission.

    ``orders`` are order values, of which only delivered ones count.  An order is
    taken back once and in full, in the month of its first return.  ``on_hold``
    lists merchants whose payouts wait for a review; their amounts don't change.
    """
    sold = orders.where("status = 'delivered'").select("order_id", "merchant_id", "order_ts", "value")
    first = returns.groupBy("order_id").agg(F.min("return_ts").alias("return_ts"))
    sales = sold.select("merchant_id", month_start("order_ts").alias("month"), F.col("value").alias("sold"))
    taken_back = sold.join(first, "order_id").select(
        "merchant_id", month_start("return_ts").alias("month"), F.col("value").alias("returned"))
    months = sales.unionByName(taken_back, allowMissingColumns=True).groupBy("merchant_id", "month").agg(
        F.count("sold").alias("orders"), F.coalesce(F.sum("sold"), F.lit(0.0)).alias("sales"),
        F.count("returned").alias("returned_orders"),
        F.coalesce(F.sum("returned"), F.lit(0.0)).alias("returned_value"))
    net = F.col("sales") - F.col("returned_value")
    held = on_hold.select("merchant_id").distinct().withColumn("_held", F.lit(True))
    return months.join(held, "merchant_id", "left").select(
        "merchant_id", "month", "orders", "sales", "returned_orders", "returned_value",
        (net * commission).alias("commission"), (net * (1 - commission)).alias("payout"),
        F.coalesce("_held", F.lit(False)).alias("on_hold"))


def snapshot_days(lines: DataFrame, days: int = WINDOW_DAYS) -> list:
    """First days of the months with orders that lie at least ``days`` before the latest order."""
    latest = lines.agg(F.max("order_ts_utc").alias("latest"))
    months = lines.select(month_start("order_ts_utc").alias("day")).distinct()
    full = F.timestamp_add("DAY", F.lit(days), F.col("day").cast("timestamp_ntz")) <= F.col("latest")
    return sorted(r["day"] for r in months.crossJoin(latest).where(full).select("day").collect())


def customer_features(lines: DataFrame, returns: DataFrame, days: int = WINDOW_DAYS,
                      snapshots: list | None = None) -> DataFrame:
    """Features of every customer at the start of each month, and whether they buy in the next ``days`` days.

    ``snapshots`` names other days, in ascending order, to work them out for.

    A feature only uses lines ordered and exported before its snapshot, so a
    line that arrives late never changes it.  Cancelled lines don't count.

    Each line is counted at the first snapshot that knows it, and running sums
    over a customer's snapshots give the features.  Only the two windows of
    ``days`` days repeat a line, for the few snapshots that they hold.  Snapshots
    at which nothing changes are filled in last, from the one before them.
    """
    found = snapshot_days(lines, days) if snapshots is None else snapshots
    snapshots = F.array(*[F.lit(d).cast("timestamp_ntz") for d in found]).cast("array<timestamp_ntz>")
    span = F.expr(f"INTERVAL {days} DAYS")

    def since(moment: Column) -> Column:
        return F.try_element_at(F.filter(snapshots, lambda s: s > moment), F.lit(1))

    bought = (distinct_lines(lines).where(~clean_status("status").isin("cancelled", "canceled"))
              .select("customer_id", "order_id", "order_ts_utc", "exported_at", line_net().alias("net"),
                      since(F.greatest("order_ts_utc", "exported_at")).alias("snapshot"))
              .checkpoint())
    known = bought.where("snapshot is not null")
    customer = ["customer_id", "snapshot"]
    spent = known.groupBy(*customer).agg(F.sum("net").alias("value"), F.max("order_ts_utc").alias("latest"))
    orders = known.groupBy("customer_id", "order_id").agg(F.min("snapshot").alias("snapshot"))
    first_return = returns.groupBy("order_id").agg(F.min("return_ts").alias("return_ts"))
    returned = orders.join(first_return, "order_id").select(
        "customer_id", F.greatest("snapshot", since(F.col("return_ts"))).alias("snapshot"),
        since(F.col("return_ts")).alias("_seen")).where("_seen is not null")
    recent = (known.select("customer_id", "order_id", F.explode(F.filter(
        snapshots, lambda s: (s >= F.col("snapshot")) & (F.col("order_ts_utc") >= s - span))).alias("snapshot"))
        .distinct())
    following = bought.select("customer_id", F.explode(F.filter(
        snapshots, lambda s: (s <= F.col("order_ts_utc")) & (F.col("order_ts_utc") < s + span))).alias("snapshot"))

    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(*customer).agg(F.count(F.lit(1)).alias(name))

    parts = [spent, counted(orders, "orders"), counted(returned, "returned_orders"), counted(recent, "orders_90d"),
             counted(following, "next")]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy(*customer).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("value", "orders", "returned_orders", "orders_90d", "next")],
        F.max("latest").alias("latest"))
    so_far = Window.partitionBy("customer_id").orderBy("snapshot")
    changes = merged.select(
        *customer, F.sum("orders").over(so_far).alias("orders"), "orders_90d", F.sum("value").over(so_far).alias("value"),
        F.max("latest").over(so_far).alias("latest"), F.sum("returned_orders").over(so_far).alias("returned_orders"), "next",
        F.lead("snapshot").over(so_far).alias("_until")).where("orders > 0")
    until = F.col("_until")
    filled = changes.withColumn("_at", F.explode(F.filter(
        snapshots, lambda s: (s >= F.col("snapshot")) & (until.isNull() | (s < until)))))
    changed = F.col("_at") == F.col("snapshot")
    return filled.select(
        F.col("_at").cast("date").alias("snapshot"), "customer_id", "orders",
        F.when(changed, F.col("orders_90d")).otherwise(0).alias("orders_90d"), "value",
        whole_days_between("latest", "_at").alias("recency_days"), "returned_orders",
        (changed & (F.col("next") > 0)).alias("buys_next_90d"))


def channel_value(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Delivered value per customer by acquisition channel and months since the first order.

    A customer counts at an age only if the data reach that far for them, and then
    also if they bought nothing.  The channel is the one on their earliest line
    that names one.
    """
    channels = (lines.where("cust_channel is not null").groupBy("customer_id")
                .agg(F.min_by("cust_channel", "txn_id").alias("channel")))
    monthly = (orders.where("status = 'delivered'").groupBy("customer_id", month_start("order_ts").alias("month"))
               .agg(F.sum("value").alias("value")))
    started = monthly.withColumn("start", F.min("month").over(Window.partitionBy("customer_id")))
    cohorts = (started.join(channels, "customer_id", "left")
               .withColumn("age", F.months_between("month", "start").cast("int"))
               .groupBy("channel", "start", "age").agg(F.count(F.lit(1)).alias("buyers"), F.sum("value").alias("value"))
               .groupBy("channel", "start").agg(F.max(F.when(F.col("age") == 0, F.col("buyers"))).alias("customers"),
                                                F.collect_list(F.struct("age", "value")).alias("ages")))
    end = monthly.agg(F.max("month").alias("end"))
    observed = cohorts.crossJoin(end).select("channel", "customers", "ages", F.explode(
        F.sequence(F.lit(0), F.months_between("end", "start").cast("int"))).alias("age"))
    value = F.aggregate("ages", F.lit(0.0), lambda total, x: total + F.when(x["age"] <= F.col("age"), x["value"])
                        .otherwise(0.0))
    out = observed.withColumn("value", value).groupBy("channel", "age").agg(
        F.sum("customers").alias("customers"), F.sum("value").alias("value"))
    return out.withColumn("value_per_customer", F.col("value") / F.col("customers"))


def campaign_repeat_rate(enrollments: DataFrame, orders: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Per campaign: sign-ups, buyers after sign-up, and buyers who ordered again within ``days`` days.

    Buyers whose ``days`` days aren't over yet are left out.
    """
    signed = enrollments.groupBy("campaign_code", "customer_id").agg(F.min("enrolled_at").alias("enrolled_at"))
    sold = orders.where("status = 'delivered'").select("customer_id", "order_id", "order_ts")
    # The first two orders decide; Spark drops the others before it shuffles them.
    nth = F.row_number().over(Window.partitionBy("campaign_code", "customer_id").orderBy("order_ts", "order_id"))
    bought = (signed.join(sold, "customer_id").where("order_ts >= enrolled_at").withColumn("nth", nth).where("nth <= 2")
              .groupBy("campaign_code", "customer_id").agg(F.min("order_ts").alias("first"),
                                                           F.max(F.when(F.col("nth") == 2, F.col("order_ts")))
                                                           .alias("second")))
    until = F.col("first") + F.expr(f"INTERVAL {days} DAYS")
    judged = bought.crossJoin(sold.agg(F.max("order_ts").alias("latest"))).where(until <= F.col("latest"))
    buyers = judged.groupBy("campaign_code").agg(F.count(F.lit(1)).alias("buyers"),
                                                 F.count_if(F.col("second") <= until).alias("repeaters"))
    return (signed.groupBy("campaign_code").agg(F.count(F.lit(1)).alias("enrolled"))
            .join(buyers, "campaign_code", "left").fillna(0, ["buyers", "repeaters"])
            .withColumn("repeat_pct", F.try_divide(F.lit(100.0) * F.col("repeaters"), F.col("buyers"))))


def day_completeness(lines: DataFrame) -> DataFrame:
    """Per order day: share of its lines exported within 0, 1, 7 and 30 days, and days until 99% were."""
    late = F.greatest(F.lit(0), F.datediff(F.col("exported_at").cast("date"), F.col("day")))
    counts = (distinct_lines(lines).withColumn("day", F.col("order_ts_utc").cast("date"))
              .groupBy("day", late.alias("late")).agg(F.count(F.lit(1)).alias("n")))
    day = Window.partitionBy("day")
    sums = counts.withColumns({"lines": F.sum("n").over(day), "arrived": F.sum("n").over(day.orderBy("late"))})
    return sums.groupBy("day").agg(
        F.max("lines").alias("lines"),
        *[(F.lit(100.0) * F.coalesce(F.sum(F.when(F.col("late") <= n, F.col("n"))), F.lit(0)) / F.max("lines"))
          .alias(f"pct_{n}d") for n in (0, 1, 7, 30)],
        F.min(F.when(100 * F.col("arrived") >= 99 * F.col("lines"), F.col("late"))).cast("long").alias("days_to_99"))


def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products in the same order, and how much more often than by chance (lift above 1).

    Cancelled orders don't count.  An order is as many pairs as its products
    make, so the work follows the size of the result.
    """
    orders = order_values(lines).where(~F.col("status").isin("cancelled", "canceled")).select("order_id")
    baskets = lines.select("order_id", "product_id").distinct().join(orders, "order_id")
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("sold"))
    pairs = (baskets.withColumnRenamed("product_id", "product_a")
             .join(baskets.withColumnRenamed("product_id", "product_b"), "order_id").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")))
    return (pairs.join(sold.select(F.col("product_id").alias("product_a"), F.col("sold").alias("orders_a")), "product_a")
            .join(sold.select(F.col("product_id").alias("product_b"), F.col("sold").alias("orders_b")), "product_b")
            .crossJoin(orders.agg(F.count(F.lit(1)).alias("_all")))
            .select("product_a", "product_b", "orders", "orders_a", "orders_b",
                    (F.col("orders") * F.col("_all") / (F.col("orders_a").cast("double") * F.col("orders_b")))
                    .alias("lift")))


def match_payments(lines: DataFrame, payments: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """What every order owes and what was paid for it, with the outcome to act on.

    The second copy of a retried order isn't owed, unless one payment alone covers
    both copies: then the customer meant to buy twice.  Payments for unknown
    orders are kept, with nothing due.
    """
    single = payments.dropDuplicates(["pmt_ref"])
    paid = single.groupBy("order_id").agg(F.count(F.lit(1)).alias("payments"), F.sum("amount_reported").alias("paid"))
    retries = dedupe_retried_orders(lines)
    owed = retries["kept"].groupBy("order_id").agg(F.sum(line_net()).alias("owed"))
    orders = order_values(lines).select("order_id", "status", "value")
    meant = (single.join(retries["dropped"].select("order_id").distinct(), "order_id").join(orders, "order_id")
             .where(F.abs(F.col("amount_reported") - F.col("value")) <= tolerance)
             .select("order_id", F.lit(True).alias("_meant")).distinct())
    due = (F.when(F.col("status").isin("cancelled", "canceled"), 0.0)
           .when(F.col("_meant"), F.col("value")).otherwise(F.col("owed")))
    both = (orders.join(owed, "order_id").join(meant, "order_id", "left")
            .select("order_id", due.alias("due"), F.lit(True).alias("_known")).join(paid, "order_id", "full")
            .select("order_id", F.coalesce("payments", F.lit(0)).alias("payments"),
                    F.coalesce("due", F.lit(0.0)).alias("due"), F.coalesce("paid", F.lit(0.0)).alias("paid"), "_known"))
    difference = F.col("paid") - F.col("due")
    outcome = (F.when(F.col("_known").isNull(), "unknown_order").when(F.abs(difference) < tolerance, "settled")
               .when(F.col("payments") == 0, "unpaid").when(difference > 0, "overpaid").otherwise("underpaid"))
    return both.select("order_id", "payments", "due", "paid", difference.alias("difference"), outcome.alias("outcome"))


def merchant_scorecard(orders: DataFrame, returns: DataFrame, changes: DataFrame) -> DataFrame:
    """Sales, growth, cancellations, returns and delivery time of each merchant per quarter.

    ``orders`` are order values and ``changes`` the log of their status.  Growth
    needs sales in the calendar quarter before; the median delivery time leaves
    out orders whose delivery isn't logged.
    """
    arrived = changes.where(clean_status("status") == "delivered").groupBy("order_id").agg(
        F.min("changed_at").alias("_arrived"))
    returned = returns.select("order_id", F.lit(True).alias("_returned")).distinct()
    delivered = F.col("status") == "delivered"
    days = F.timestamp_diff("MICROSECOND", F.col("order_ts"), F.col("_arrived")) / F.lit(86400e6)
    rated = (orders.join(arrived, "order_id", "left").join(returned, "order_id", "left")
             .select("merchant_id", quarter_start("order_ts").alias("quarter"), "status", "value", "_returned",
                     F.when(delivered, days).alias("days")).checkpoint())
    quarters = rated.groupBy("merchant_id", "quarter").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(delivered).alias("delivered"),
        F.coalesce(F.sum(F.when(delivered, F.col("value"))), F.lit(0.0)).alias("sales"),
        F.count_if(F.col("status").isin("cancelled", "canceled")).alias("_cancelled"),
        F.count_if(delivered & F.col("_returned").isNotNull()).alias("_returned"))
    earlier = Window.partitionBy("merchant_id").orderBy("quarter")
    previous = F.when((F.lag("quarter").over(earlier) == F.add_months("quarter", -3))
                      & (F.lag("sales").over(earlier) > 0), F.lag("sales").over(earlier))
    medians = exact_quantiles(rated, "days", {"median_days": 0.5}, ["merchant_id", "quarter"])
    return quarters.withColumn("_previous", previous).join(medians, ["merchant_id", "quarter"], "left").select(
        "merchant_id", "quarter", "orders", "delivered", "sales",
        (100 * (F.col("sales") - F.col("_previous")) / F.col("_previous")).alias("growth_pct"),
        (100 * F.col("_cancelled") / F.col("orders")).alias("cancelled_pct"),
        F.try_divide(100 * F.col("_returned"), F.col("delivered")).alias("returned_pct"), "median_days")
