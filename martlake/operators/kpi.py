"""Board KPIs per period from order-grain rows, and the scorecard built from them.

Every metric is computed for every period in one ``groupBy(period)``; the
scorecard then picks the last period present and the one before it.  All
per-period tables are small (one row per period, or k rows per period for
the top-merchant list), so the scorecard assembly never touches raw rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.columns import month_start, quarter_start, safe_pct
from martlake.operators.ranking import exact_quantiles

TAKE_RATE = 0.11
BULK_MERCHANTS = ("M0007",)
PEAK_MONTHS = (11, 12)
RETURN_RATE_AMBER = 6.0

# Metric name, kind of change (pct, points or none) and definition.
METRICS = (
    ("gmv", "pct", "Net value of delivered orders in the quarter"),
    ("net_revenue", "pct", "Delivered GMV times the 11% take rate"),
    ("orders", "pct", "Distinct delivered orders"),
    ("active_buyers", "pct", "Distinct customers with a delivered order"),
    ("aov", "pct", "Mean delivered order value without the bulk outlier merchant"),
    ("return_rate_pct", "points", "Return rows on delivered orders per 100 delivered orders"),
    ("repeat_pct", "points", "Share of buyers with two or more delivered orders in the quarter"),
    ("top10_pct", "none", "Share of delivered GMV held by the ten largest merchants"),
)


def _period(orders: DataFrame, grain: str = "quarter") -> DataFrame:
    fn = quarter_start if grain == "quarter" else month_start
    return orders.withColumn(grain, fn("order_ts"))


def _delivered(orders: DataFrame) -> F.Column:
    return F.col("status") == "delivered"


def kpi_gmv(orders: DataFrame, returns: DataFrame) -> DataFrame:
    returned = returns.select("order_id").distinct().withColumn("_ret", F.lit(True))
    o = _period(orders).join(returned, "order_id", "left")
    d = _delivered(orders)
    g = o.groupBy("quarter").agg(
        F.coalesce(F.sum(F.when(d, F.col("value"))), F.lit(0.0)).alias("gmv"),
        F.sum("value").alias("all_status"),
        F.coalesce(F.sum(F.when(d & F.col("_ret").isNotNull(), F.col("value"))), F.lit(0.0))
        .alias("returned_value"))
    return g.select("quarter", "gmv", "all_status",
                    safe_pct(F.col("all_status") - F.col("gmv"), "gmv").alias("inflation_pct"),
                    "returned_value", safe_pct("returned_value", "gmv").alias("returned_pct"))


def kpi_net_revenue(gmv: DataFrame, take_rate: float = TAKE_RATE) -> DataFrame:
    return gmv.select("quarter", (F.col("gmv") * F.lit(take_rate)).alias("net_revenue"))


def kpi_orders_and_buyers(orders: DataFrame) -> DataFrame:
    d = _period(orders).where(_delivered(orders))
    return d.groupBy("quarter").agg(F.count_distinct("order_id").alias("orders"),
                                    F.count_distinct("customer_id").alias("active_buyers"))


def kpi_aov(orders: DataFrame, exclude=BULK_MERCHANTS) -> DataFrame:
    d = _period(orders).where(_delivered(orders))
    kept = d.where(~F.coalesce(F.col("merchant_id").isin(*exclude), F.lit(False)))
    means = d.groupBy("quarter").agg(
        F.avg(F.when(~F.coalesce(F.col("merchant_id").isin(*exclude), F.lit(False)),
                     F.col("value"))).alias("aov"),
        F.avg("value").alias("naive_aov"))
    med = exact_quantiles(kept, "value", {"median_value": 0.5}, ["quarter"])
    out = means.join(med, "quarter", "left")
    return out.select("quarter", "aov", "median_value", "naive_aov",
                      F.try_divide(F.lit(100.0) * (F.col("naive_aov") - F.col("aov")), F.col("aov"))
                      .alias("distortion_pct"))


def kpi_return_rate(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Return rows (known orders, in the order's quarter) over delivered orders."""
    o = _period(orders).select("order_id", "quarter", "status")
    per_order = returns.groupBy("order_id").agg(F.count(F.lit(1)).alias("_r"))
    j = o.join(per_order, "order_id", "left").withColumn("_r", F.coalesce("_r", F.lit(0)))
    d = _delivered(orders)
    g = j.groupBy("quarter").agg(
        F.sum("_r").alias("returns"),
        F.count_if(d).alias("delivered"),
        F.sum(F.when(d, F.col("_r")).otherwise(0)).alias("_rd"),
        F.count(F.lit(1)).alias("_all"))
    return g.select("quarter", F.col("returns").cast("long"), F.col("delivered").cast("long"),
                    safe_pct("_rd", "delivered").alias("return_rate_pct"),
                    safe_pct("returns", "_all").alias("naive_rate_pct"))


def kpi_repeat_rate(orders: DataFrame) -> DataFrame:
    d = _period(orders).where(_delivered(orders))
    per = d.groupBy("quarter", "customer_id").agg(F.count_distinct("order_id").alias("_n"))
    g = per.groupBy("quarter").agg(F.count(F.lit(1)).alias("buyers"),
                                   F.count_if(F.col("_n") >= 2).alias("repeaters"))
    return g.withColumn("repeat_pct", safe_pct("repeaters", "buyers"))


def kpi_merchant_concentration(orders: DataFrame, k: int = 15, top: int = 10) -> DataFrame:
    """Top-k merchants per quarter by delivered GMV with shares and the top-10 share.

    ``row_number() <= k`` per quarter is planned with a window group limit,
    so each map task forwards at most k rows per quarter.
    """
    d = _period(orders).where(_delivered(orders))
    per = d.groupBy("quarter", "merchant_id").agg(F.sum("value").alias("gmv"))
    totals = per.groupBy("quarter").agg(F.sum("gmv").alias("_q"))
    w = Window.partitionBy("quarter").orderBy(F.col("gmv").desc(), F.col("merchant_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    ranked = ranked.join(totals, "quarter").withColumn(
        "share_pct", F.lit(100.0) * F.col("gmv") / F.col("_q"))
    top_share = ranked.where(F.col("rank") <= top).groupBy("quarter").agg(
        F.sum("share_pct").alias("top10_pct"))
    return ranked.join(top_share, "quarter").select(
        "quarter", F.col("rank").cast("int"), "merchant_id", "gmv", "share_pct", "top10_pct")


def kpi_monthly_trend(orders: DataFrame, peak_months=PEAK_MONTHS) -> DataFrame:
    d = _period(orders, "month").where(_delivered(orders))
    per = d.groupBy("month").agg(F.sum("value").alias("gmv"))
    peak = F.month("month").isin(*peak_months)
    stats = per.agg(F.max_by("month", F.struct(F.col("gmv"), -F.unix_date("month")))
                    .alias("_top"), F.max("gmv").alias("_max"),
                    F.avg(F.when(~peak, F.col("gmv"))).alias("_base"))
    return per.crossJoin(stats).select(
        "month", "gmv", peak.alias("is_peak_season"), (F.col("month") == F.col("_top"))
        .alias("is_top"), F.try_divide(F.col("_max"), F.col("_base")).alias("peak_ratio"))


def metric_table(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """All eight scorecard metrics per quarter, long: (quarter, metric, value)."""
    gmv = kpi_gmv(orders, returns)
    parts = [
        gmv.select("quarter", F.lit("gmv").alias("metric"), F.col("gmv").alias("value")),
        kpi_net_revenue(gmv).select("quarter", F.lit("net_revenue").alias("metric"),
                                    F.col("net_revenue").alias("value")),
    ]
    ob = kpi_orders_and_buyers(orders)
    parts += [ob.select("quarter", F.lit("orders").alias("metric"),
                        F.col("orders").cast("double").alias("value")),
              ob.select("quarter", F.lit("active_buyers").alias("metric"),
                        F.col("active_buyers").cast("double").alias("value"))]
    parts.append(kpi_aov(orders).select("quarter", F.lit("aov").alias("metric"),
                                        F.col("aov").alias("value")))
    parts.append(kpi_return_rate(orders, returns).select(
        "quarter", F.lit("return_rate_pct").alias("metric"),
        F.col("return_rate_pct").alias("value")))
    parts.append(kpi_repeat_rate(orders).select(
        "quarter", F.lit("repeat_pct").alias("metric"), F.col("repeat_pct").alias("value")))
    conc = kpi_merchant_concentration(orders).select("quarter", "top10_pct").distinct()
    parts.append(conc.select("quarter", F.lit("top10_pct").alias("metric"),
                             F.col("top10_pct").alias("value")))
    return reduce(DataFrame.unionByName, parts)


def kpi_scorecard(orders: DataFrame, returns: DataFrame, period: str | None = None) -> DataFrame:
    """The eight metrics for a quarter (default: the last with any order) and the prior one.

    Change is in % for amounts and counts (0 when the prior is 0), in points
    for rates and absent for concentration.  Return rate is amber above 6.
    """
    long = metric_table(orders, returns)
    quarters = _period(orders).select("quarter").distinct()
    if period is None:
        last = quarters.agg(F.max("quarter").alias("_last"))
    else:
        last = quarters.sparkSession.range(1).select(F.to_date(F.lit(period)).alias("_last"))
    prior = quarters.crossJoin(last).where(F.col("quarter") < F.col("_last")).agg(
        F.max("quarter").alias("_prior"))
    bounds = last.crossJoin(prior)
    kinds = long.sparkSession.createDataFrame(
        [(i, m, k, d) for i, (m, k, d) in enumerate(METRICS)],
        "position INT, metric STRING, kind STRING, definition STRING")
    j = long.crossJoin(F.broadcast(bounds))
    pivot = j.groupBy("metric").agg(
        F.max(F.when(F.col("quarter") == F.col("_last"), F.col("value"))).alias("value"),
        F.max(F.when(F.col("quarter") == F.col("_prior"), F.col("value"))).alias("prior"),
        F.first("_last").alias("quarter"))
    out = kinds.join(pivot, "metric", "left")
    change = (F.when(F.col("kind") == "pct",
                     F.coalesce(F.try_divide(F.lit(100.0) * (F.col("value") - F.col("prior")),
                                             F.col("prior")), F.lit(0.0)))
              .when(F.col("kind") == "points", F.col("value") - F.col("prior")))
    status = F.when((F.col("metric") == "return_rate_pct") & (F.col("value") > RETURN_RATE_AMBER),
                    F.lit("amber")).otherwise(F.lit("green"))
    return out.select("position", "metric", "quarter", "value", "prior",
                      change.alias("change"), status.alias("status"), "definition")
