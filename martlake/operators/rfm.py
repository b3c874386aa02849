"""RFM segmentation: recency, frequency and monetary scores and named segments.

Quintile edges are exact (distributed) quantiles of all customers, computed
for recency and monetary value in one ranking pass; the frequency score bins
each customer's distributed rank, so ties in frequency are broken by
customer id and equal frequencies may land in different bins, as intended.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.columns import month_start, whole_days_between
from martlake.operators.ranking import exact_quantiles, rank_rows
from martlake.session import written

REFERENCE_TIME = "2026-07-01 00:00:00"
EDGE_PROBS = {"e1": 0.2, "e2": 0.4, "e3": 0.6, "e4": 0.8}

# Segment rules, first match wins: (name, condition on R, F, M, FM).
SEGMENT_RULES = (
    ("Champions", lambda r, f, m, fm: (r >= 4) & (fm >= 4)),
    ("Can't Lose Them", lambda r, f, m, fm: (r <= 2) & (m >= 4)),
    ("At Risk", lambda r, f, m, fm: (r <= 2) & (fm >= 3)),
    ("Loyal Customers", lambda r, f, m, fm: fm >= 4),
    ("New Customers", lambda r, f, m, fm: (r >= 4) & (f <= 1)),
    ("Potential Loyalist", lambda r, f, m, fm: (r >= 3) & (fm >= 2)),
    ("Promising", lambda r, f, m, fm: (r >= 3) & (fm <= 2)),
    ("Need Attention", lambda r, f, m, fm: r == 3),
    ("About to Sleep", lambda r, f, m, fm: r == 2),
    ("Hibernating", lambda r, f, m, fm: (r <= 2) & (fm <= 2)),
)
FALLBACK_SEGMENT = "Lost"


def rfm_base(orders: DataFrame, ref_time: str = REFERENCE_TIME,
             status: str | None = "delivered") -> DataFrame:
    """Per customer: whole days since the last order, distinct orders, value."""
    o = orders if status is None else orders.where(F.col("status") == status)
    ref = F.to_timestamp_ntz(F.lit(ref_time))
    return o.groupBy("customer_id").agg(
        whole_days_between(F.max("order_ts"), ref).alias("recency_days"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum("value").alias("monetary"))


def measure_histograms(rows: DataFrame, measures: tuple[str, ...], bins: int = 40) -> DataFrame:
    """Rows per bin of equal width between the smallest and largest value of each measure.

    Empty bins are included.  If all values are equal, the range is one wide
    around them.  A measure without values has no bins.
    """
    values = rows.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in measures])).alias("m")).select("m.*")
    spread = values.groupBy("measure").agg(F.min("v").alias("low"), F.max("v").alias("high")).where("low is not null")
    half = F.when(F.col("low") == F.col("high"), 0.5).otherwise(0.0)
    spread = spread.select("measure", (F.col("low") - half).alias("low"), (F.col("high") + half).alias("high"))
    place = 1 + F.floor(bins * (F.col("v") - F.col("low")) / (F.col("high") - F.col("low")))
    counts = (values.join(F.broadcast(spread), "measure").where("v is not null")
              .groupBy("measure", F.least(place, F.lit(bins)).cast("int").alias("bin"))
              .agg(F.count(F.lit(1)).alias("customers")))
    width = (F.col("high") - F.col("low")) / bins
    grid = spread.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    return grid.join(counts, ["measure", "bin"], "left").select(
        "measure", "bin", (F.col("low") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("low") + F.col("bin") * width).alias("upper"), F.coalesce("customers", F.lit(0)).alias("customers"))


def rfm_scores(base: DataFrame, by: tuple[str, ...] = (), tolerance: float = 0.0) -> DataFrame:
    """R, F, M in 1..5 and FM = ceil((F + M) / 2).

    ``by`` scores each group of customers on its own, such as those of one
    snapshot.  An edge within ``tolerance`` of a value counts as equal to it.
    """
    long = base.select(*by, F.explode(F.array(
        F.struct(F.lit("r").alias("metric"), F.col("recency_days").cast("double").alias("v")),
        F.struct(F.lit("m").alias("metric"), F.col("monetary").cast("double").alias("v")))
    ).alias("e")).select(*by, "e.*")
    edges = exact_quantiles(long, "v", EDGE_PROBS, [*by, "metric"])
    wide = edges.groupBy(*by).pivot("metric", ["r", "m"]).agg(
        *[F.first(k).alias(k) for k in EDGE_PROBS])
    ranked = rank_rows(base, [F.col("frequency").asc(), F.col("customer_id").asc()],
                       by, rank_col="_k", size_col="_n")
    j = ranked.join(F.broadcast(wide), list(by)) if by else ranked.crossJoin(F.broadcast(wide))

    def below(value, prefix):
        return reduce(lambda a, b: a + b, [F.when(F.col(f"{prefix}_{k}") < F.col(value) - tolerance, 1)
                                           .otherwise(0) for k in EDGE_PROBS])
    m = (F.lit(1) + below("monetary", "m")).cast("int")
    r = (F.lit(5) - below("recency_days", "r")).cast("int")
    n, k = F.col("_n"), F.col("_k")
    f = F.when(n == 1, F.lit(1)).otherwise(
        F.greatest(F.lit(1), ((F.lit(5) * (k - 1) + n - 2) / (n - 1)).cast("long"))).cast("int")
    out = j.select(*by, "customer_id", "recency_days", "frequency", "monetary",
                   r.alias("r_score"), f.alias("f_score"), m.alias("m_score"))
    return out.withColumn("fm_score", ((F.col("f_score") + F.col("m_score") + 1) / 2)
                          .cast("int"))


def segment_expr(rules=SEGMENT_RULES, fallback: str = FALLBACK_SEGMENT) -> F.Column:
    r, f, m, fm = (F.col(c) for c in ("r_score", "f_score", "m_score", "fm_score"))
    expr = None
    for name, cond in rules:
        expr = F.when(cond(r, f, m, fm), F.lit(name)) if expr is None else \
            expr.when(cond(r, f, m, fm), F.lit(name))
    return expr.otherwise(F.lit(fallback))


def rfm_segments(scores: DataFrame, rules=SEGMENT_RULES) -> DataFrame:
    return scores.withColumn("segment", segment_expr(rules))


def monthly_base(orders: DataFrame, end: str = REFERENCE_TIME) -> DataFrame:
    """``rfm_base`` of delivered orders at the first of every month up to ``end``, with the month as ``snapshot``.

    An order counts from the first snapshot after it.  Orders are summed per
    customer and month first, and running totals give the rest.
    """
    last = F.to_timestamp_ntz(F.lit(end)).cast("date")
    months = (orders.where("status = 'delivered'")
              .groupBy("customer_id", F.add_months(month_start("order_ts"), 1).alias("snapshot"))
              .agg(F.max("order_ts").alias("latest"), F.count_distinct("order_id").alias("frequency"),
                   F.sum("value").alias("monetary")).where(F.col("snapshot") <= last))
    months = written(months, "customer_months")
    present = months.groupBy("customer_id").agg(F.min("snapshot").alias("_first")).select(
        "customer_id", F.explode(F.sequence("_first", last, F.expr("INTERVAL 1 MONTH"))).alias("snapshot"))
    so_far = Window.partitionBy("customer_id").orderBy("snapshot")
    return present.join(months, ["customer_id", "snapshot"], "left").select(
        "snapshot", "customer_id",
        whole_days_between(F.max("latest").over(so_far), F.col("snapshot").cast("timestamp_ntz")).alias("recency_days"),
        F.sum("frequency").over(so_far).alias("frequency"), F.sum("monetary").over(so_far).alias("monetary"))


def segment_moves(segments: DataFrame) -> DataFrame:
    """Customers and their value by month and by segment before and after.

    Takes the segments of every customer at each monthly snapshot.  Customers in
    their first month come from no segment.
    """
    before = F.lag("segment").over(Window.partitionBy("customer_id").orderBy("snapshot"))
    return segments.withColumn("from_segment", before).groupBy(
        "snapshot", "from_segment", F.col("segment").alias("to_segment")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").alias("value"))


def segment_summary(segments: DataFrame) -> DataFrame:
    per = segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").alias("revenue"),
        F.avg("monetary").alias("mean_value"), F.avg("recency_days").alias("mean_recency"),
        F.avg("frequency").alias("mean_frequency"))
    tot = segments.agg(F.count(F.lit(1)).alias("_c"), F.sum("monetary").alias("_r"))
    return per.crossJoin(tot).select(
        "segment", "customers", "revenue", "mean_value", "mean_recency", "mean_frequency",
        (F.lit(100.0) * F.col("customers") / F.col("_c")).alias("customer_pct"),
        (F.lit(100.0) * F.col("revenue") / F.col("_r")).alias("revenue_pct"))


def customer_concentration(base: DataFrame, frac: float = 0.05) -> DataFrame:
    """Cumulative revenue share against cumulative customer share, and the top-frac value.

    Customers are ranked by value (compared at 1e-6, so sums that differ only
    by floating-point summation order tie) and then by customer id.
    """
    base = base.withColumn("_mkey", F.round("monetary", 6))
    ranked = rank_rows(base, [F.col("_mkey").desc(), F.col("customer_id").asc()],
                       running={"_cum": "monetary"}, totals={"_tot": "monetary"}, size_col="_n")
    top = ranked.where(F.col("rank") <= F.floor(F.lit(frac) * F.col("_n"))).agg(
        F.coalesce(F.sum("monetary"), F.lit(0.0)).alias("top_value"))
    return ranked.crossJoin(top).select(
        "customer_id", F.col("rank").cast("long"),
        (F.lit(100.0) * F.col("rank") / F.col("_n")).alias("cum_customer_pct"),
        (F.lit(100.0) * F.col("_cum") / F.col("_tot")).alias("cum_revenue_pct"),
        "top_value", (F.lit(100.0) * F.col("top_value") / F.col("_tot")).alias("top_pct"))


def rf_grid(scores: DataFrame) -> DataFrame:
    spark = scores.sparkSession
    cells = spark.createDataFrame([(r, f) for r in range(1, 6) for f in range(1, 6)],
                                  "r_score INT, f_score INT")
    counts = scores.groupBy("r_score", "f_score").agg(F.count(F.lit(1)).alias("customers"))
    return cells.join(counts, ["r_score", "f_score"], "left").select(
        "r_score", "f_score", F.concat(F.col("r_score").cast("string"),
                                       F.col("f_score").cast("string")).alias("code"),
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"))


def customer_attribute(lines: DataFrame, column: str, name: str) -> DataFrame:
    """One value per customer (the largest non-null one on its lines)."""
    return lines.groupBy("customer_id").agg(F.max(column).alias(name))


def _ns_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    r = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def segment_channel_mix(segments: DataFrame, lines: DataFrame) -> DataFrame:
    """Each channel's share of a segment's customers, zero-filled over all channels."""
    channels = customer_attribute(lines, "cust_channel", "channel")
    seg = segments.join(channels, "customer_id", "left")
    counts = seg.groupBy("segment", "channel").agg(F.count(F.lit(1)).alias("customers"))
    grid = (segments.select("segment").distinct()
            .crossJoin(lines.select(F.col("cust_channel").alias("channel")).distinct()))
    out = _ns_join(grid, counts, ["segment", "channel"], "left").withColumn(
        "customers", F.coalesce("customers", F.lit(0)).cast("long"))
    return out.withColumn("share_pct", F.lit(100.0) * F.col("customers")
                          / F.sum("customers").over(Window.partitionBy("segment")))


def cohort_reactivation(segments: DataFrame, flagged_ids: DataFrame) -> DataFrame:
    flags = flagged_ids.select("customer_id").distinct().withColumn("_f", F.lit(True))
    s = segments.join(flags, "customer_id", "left").withColumn(
        "enrolled", F.col("_f").isNotNull())
    return s.groupBy("enrolled").agg(
        F.count(F.lit(1)).alias("customers"),
        (F.lit(100.0) * F.count_if(F.col("r_score") >= 4) / F.count(F.lit(1))).alias("active_pct"),
        F.avg("monetary").alias("mean_value"),
        F.count_if(F.col("r_score") <= 2).alias("lapsed"),
        F.coalesce(F.sum(F.when(F.col("r_score") <= 2, F.col("monetary"))), F.lit(0.0))
        .alias("lapsed_value"))


def segment_recovery(segments: DataFrame, labels: DataFrame, label: str = "label") -> DataFrame:
    """Row-normalised crosstab: share of each label's customers in each segment."""
    s = segments.join(labels, "customer_id", "left")
    counts = s.groupBy(label, "segment").agg(F.count(F.lit(1)).alias("customers"))
    return counts.withColumn("share_pct", F.lit(100.0) * F.col("customers")
                             / F.sum("customers").over(Window.partitionBy(label)))


def retention_priorities(segments: DataFrame, base: DataFrame, orders: DataFrame,
                         returns: DataFrame, lines: DataFrame, promos: DataFrame,
                         frac: float = 0.05) -> DataFrame:
    """Value at stake per retention lever, ranked by value."""
    conc = customer_concentration(base, frac)
    top = conc.agg(F.floor(F.lit(frac) * F.count(F.lit(1))).alias("customers"),
                   F.max("top_value").alias("value")).select(
        F.lit("top_customers").alias("lever"), F.lit("top 5% of customers by value")
        .alias("detail"), "customers", "value")

    def seg(name):
        return segments.where(F.col("segment") == name).agg(
            F.count(F.lit(1)).alias("customers"),
            F.coalesce(F.sum("monetary"), F.lit(0.0)).alias("value")).select(
            F.lit(name).alias("lever"), F.lit("segment").alias("detail"), "customers", "value")
    returned = (orders.where(F.col("status") == "delivered")
                .join(returns.select("order_id").distinct(), "order_id", "left_semi")
                .agg(F.count_distinct("customer_id").alias("customers"),
                     F.coalesce(F.sum("value"), F.lit(0.0)).alias("value"))
                .select(F.lit("returned_orders").alias("lever"),
                        F.lit("delivered orders later returned").alias("detail"),
                        "customers", "value"))
    channels = customer_attribute(lines, "cust_channel", "channel")
    dormant = (segments.where(F.col("r_score") <= 2).join(channels, "customer_id", "left")
               .groupBy("channel").agg(F.count(F.lit(1)).alias("customers"),
                                       F.sum("monetary").alias("value"))
               .orderBy(F.col("value").desc(), F.col("channel").asc_nulls_last()).limit(1)
               .select(F.lit("dormant_channel").alias("lever"),
                       F.concat(F.lit("channel "), F.coalesce("channel", F.lit("unknown")))
                       .alias("detail"), "customers", "value"))
    enrolled = promos.select("customer_id").distinct()
    lapsed = (segments.where(F.col("r_score") <= 2).join(enrolled, "customer_id", "left_semi")
              .agg(F.count(F.lit(1)).alias("customers"),
                   F.coalesce(F.sum("monetary"), F.lit(0.0)).alias("value"))
              .select(F.lit("lapsed_campaign_cohort").alias("lever"),
                      F.lit("campaign sign-ups with R <= 2").alias("detail"),
                      "customers", "value"))
    parts = [top, seg("Can't Lose Them"), seg("At Risk"), returned, dormant, lapsed]
    allp = reduce(DataFrame.unionByName, parts)
    return allp.withColumn("priority", F.row_number().over(
        Window.orderBy(F.col("value").desc(), F.col("lever")))).select(
        "priority", "lever", "detail", F.col("customers").cast("long"), "value")
