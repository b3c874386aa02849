"""Profiling, forensics and exploratory analysis over lines, orders and payments.

All operators aggregate in Spark; medians and quartiles use the distributed
exact quantiles (no group is ever held by one task), rankings use the
distributed rank.  Windows over daily spines are bounded by the number of
days, not by the number of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.columns import (CANONICAL_CATEGORIES, clean_category, clean_status,
                                        hours_between, line_net, month_start, weekday)
from martlake.operators.calendar import date_range
from martlake.operators.orders import distinct_lines, order_headers
from martlake.operators.ranking import exact_quantiles, rank_rows

NUMERIC_TYPES = ("bigint", "int", "double", "float", "smallint", "tinyint")


# ---------------------------------------------------------------- profiles

def _as_text(col: str, dtype: str) -> F.Column:
    c = F.col(col)
    if dtype.startswith("timestamp"):
        whole = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
        frac = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        return F.when(F.date_format(c, "SSSSSS") == "000000", whole).otherwise(frac)
    return c.cast("string")


def column_profile(df: DataFrame, exact: bool = True) -> DataFrame:
    """Per column: rows, nulls, distinct non-null values, most frequent value, numeric summary.

    The frame is unpivoted to (column, value) once; one aggregate over
    (column, value) gives distinct counts and the mode (ties to the smallest
    text) with map-side combining, and the numeric summary comes from the
    distributed exact quantiles (``exact=False`` switches to
    ``percentile_approx``).
    """
    dtypes = dict(df.dtypes)
    cols = df.columns
    numeric = [c for c in cols if dtypes[c] in NUMERIC_TYPES]
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _as_text(c, dtypes[c]).alias("value"),
                 (F.col(c).cast("double") if c in numeric else F.lit(None).cast("double"))
                 .alias("num"))
        for c in cols])).alias("e")).select("e.*")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    per_col = counts.groupBy("column_name").agg(
        F.sum("_n").alias("n"),
        F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.min_by(F.when(F.col("value").isNotNull(), F.col("value")),
                 F.struct(F.col("value").isNull(), -F.col("_n"), F.col("value"))).alias("top_value"))
    nums = long.where(F.col("num").isNotNull())
    moments = nums.groupBy("column_name").agg(
        F.min("num").alias("min"), F.max("num").alias("max"), F.avg("num").alias("mean"),
        F.stddev_samp("num").alias("stddev"))
    probs = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    if exact:
        quart = exact_quantiles(nums, "num", probs, ["column_name"])
    else:
        quart = nums.groupBy("column_name").agg(*[
            F.percentile_approx("num", p, 10000).alias(k) for k, p in probs.items()])
    out = per_col.join(moments, "column_name", "left").join(quart, "column_name", "left")
    return out.select("column_name", F.col("n").cast("long"), F.col("nulls").cast("long"),
                      F.col("distinct_values").cast("long"), "top_value", "min", "q1", "median",
                      "q3", "max", "mean", "stddev")


def table_health(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, % exact duplicate rows beyond the first, % rows with any null."""
    parts = []
    for name, df in tables.items():
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in df.columns])
        grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_k"))
        stats = grouped.agg(F.sum("_k").alias("rows"), F.count(F.lit(1)).alias("_distinct"),
                            F.sum(F.when(any_null, F.col("_k")).otherwise(0)).alias("_nullrows"))
        parts.append(stats.select(
            F.lit(name).alias("table_name"), F.col("rows").cast("long"),
            F.try_divide(F.lit(100.0) * (F.col("rows") - F.col("_distinct")), F.col("rows"))
            .alias("dup_pct"),
            F.try_divide(F.lit(100.0) * F.col("_nullrows"), F.col("rows")).alias("null_row_pct")))
    return reduce(DataFrame.unionByName, parts)


def null_rates(tables: dict[str, DataFrame]) -> DataFrame:
    """% null per (table, column), columns without nulls included at 0."""
    parts = []
    for name, df in tables.items():
        stats = df.agg(F.count(F.lit(1)).alias("_rows"),
                       *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        parts.append(stats.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.try_divide(F.lit(100.0) * F.col(c), F.col("_rows")).alias("null_pct"))
            for c in df.columns])).alias("e")).select("e.*"))
    return reduce(DataFrame.unionByName, parts)


def null_patterns(df: DataFrame) -> DataFrame:
    """Row count per set of null columns (sorted names; the empty set included)."""
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in df.columns])
    pattern = F.sort_array(F.filter(names, lambda x: x.isNotNull()))
    return (df.select(pattern.alias("null_columns")).groupBy("null_columns")
            .agg(F.count(F.lit(1)).alias("rows")))


def duplicate_rows(lines: DataFrame) -> DataFrame:
    """Extra copies of identical rows per order day, zero-filled over the order dates."""
    groups = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("_k"))
    extras = (groups.where(F.col("_k") > 1)
              .select(F.col("order_ts_utc").cast("date").alias("day"),
                      (F.col("_k") - 1).alias("_x"), ((F.col("_k") - 1) * line_net()).alias("_v"))
              .groupBy("day").agg(F.sum("_x").alias("extra_rows"), F.sum("_v").alias("extra_value")))
    spine = date_range(lines, "order_ts_utc", "day")
    return (spine.join(extras, "day", "left")
            .select("day", F.coalesce("extra_rows", F.lit(0)).cast("long").alias("extra_rows"),
                    F.coalesce("extra_value", F.lit(0.0)).alias("extra_value")))


def status_exclusion(lines: DataFrame, excluded=("cancelled",)) -> DataFrame:
    dl = distinct_lines(lines).withColumn("status", clean_status("status"))
    return dl.groupBy("status").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"),
        F.sum(line_net()).alias("value")).withColumn(
        "kept", ~F.coalesce(F.col("status").isin(*excluded), F.lit(False)))


def orphan_impact(lines: DataFrame, products: DataFrame, merchants: DataFrame,
                  payments: DataFrame, returns: DataFrame) -> DataFrame:
    """Orphan rows, share and value for each relationship between the exports."""
    catalog = products.select("product_id").distinct().withColumn("_p", F.lit(True))
    masters = merchants.select(F.col("legacy_id").alias("merchant_id")).distinct() \
        .withColumn("_m", F.lit(True))
    ann = lines.join(catalog, "product_id", "left").join(masters, "merchant_id", "left")
    net = line_net()
    line_stats = ann.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("_p").isNull()).alias("p_rows"),
        F.sum(F.when(F.col("_p").isNull(), net).otherwise(0.0)).alias("p_val"),
        F.count_if(F.col("_m").isNull()).alias("m_rows"),
        F.sum(F.when(F.col("_m").isNull(), net).otherwise(0.0)).alias("m_val"),
        F.count_if(F.col("cust_signup_ts").isNull()).alias("c_rows"),
        F.sum(F.when(F.col("cust_signup_ts").isNull(), net).otherwise(0.0)).alias("c_val"))
    orders = lines.select("order_id").distinct().withColumn("_o", F.lit(True))
    pay_stats = payments.join(orders, "order_id", "left").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("_o").isNull()).alias("rows"),
        F.sum(F.when(F.col("_o").isNull(), F.col("amount_reported")).otherwise(0.0)).alias("val"))
    ret_stats = returns.join(orders, "order_id", "left").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("_o").isNull()).alias("rows"),
        F.lit(0.0).alias("val"))

    def row(stats, name, n, rows, val):
        return stats.select(F.lit(name).alias("relationship"), F.col(n).cast("long")
                            .alias("child_rows"), F.col(rows).cast("long").alias("orphan_rows"),
                            F.try_divide(F.lit(100.0) * F.col(rows), F.col(n)).alias("orphan_pct"),
                            F.coalesce(F.col(val), F.lit(0.0)).cast("double").alias("orphan_value"))
    parts = [row(line_stats, "line_product", "n", "p_rows", "p_val"),
             row(line_stats, "line_merchant", "n", "m_rows", "m_val"),
             row(line_stats, "line_customer", "n", "c_rows", "c_val"),
             row(pay_stats, "payment_order", "n", "rows", "val"),
             row(ret_stats, "return_order", "n", "rows", "val")]
    return reduce(DataFrame.unionByName, parts)


def label_variant_impact(lines: DataFrame) -> DataFrame:
    dl = distinct_lines(lines)
    grouped = dl.groupBy("category_raw").agg(F.count(F.lit(1)).alias("lines"),
                                             F.sum(line_net()).alias("revenue"))
    clean = clean_category("category_raw")
    variant = (~F.coalesce(F.col("category_raw") == clean, F.lit(False))
               | ~F.coalesce(clean.isin(*CANONICAL_CATEGORIES), F.lit(False)))
    return grouped.select(F.col("category_raw").alias("raw_label"), clean.alias("clean_label"),
                          variant.alias("is_variant"), "lines", "revenue")


def price_drift(lines: DataFrame, products: DataFrame, tol: float = 0.01) -> DataFrame:
    """Share of joinable lines priced away from catalog per month, and the signed loss."""
    prices = products.groupBy("product_id").agg(F.min("catalog_price").alias("catalog_price"))
    j = (distinct_lines(lines).join(prices, "product_id", "inner")
         .where(F.col("catalog_price").isNotNull()))
    drift = F.abs(F.col("unit_price") - F.col("catalog_price")) > tol
    loss = (F.col("catalog_price") - F.col("unit_price")) * F.col("qty") * (1 - F.col("discount"))
    return j.groupBy(month_start("order_ts_utc").alias("month")).agg(
        F.count(F.lit(1)).alias("joinable"),
        (F.lit(100.0) * F.count_if(drift) / F.count(F.lit(1))).alias("drift_pct"),
        F.coalesce(F.sum(F.when(drift, loss)), F.lit(0.0)).alias("loss"))


def latency_profile(payments: DataFrame, lines: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Order-to-payment hours per (region, stage) before and after the clock repair."""
    headers = order_headers(lines).select("order_id", "order_ts", "region")
    fixed = cleaned.dropDuplicates(["pmt_ref"]).select("pmt_ref", "paid_ts_utc")
    pays = (payments.dropDuplicates(["pmt_ref"]).join(headers, "order_id", "inner")
            .join(fixed, "pmt_ref", "left"))
    long = pays.select("region", "amount_reported", F.explode(F.array(
        F.struct(F.lit("raw").alias("stage"), hours_between("order_ts", "paid_at").alias("h")),
        F.struct(F.lit("fixed").alias("stage"),
                 hours_between("order_ts", "paid_ts_utc").alias("h")))).alias("e")
    ).select("region", "amount_reported", "e.stage", "e.h")
    stats = long.groupBy("region", "stage").agg(
        F.count(F.lit(1)).alias("payments"), F.count_if(F.col("h") < 0).alias("negative"),
        F.coalesce(F.sum(F.when(F.col("h") < 0, F.col("amount_reported"))), F.lit(0.0))
        .alias("negative_amount"))
    med = exact_quantiles(long, "h", {"median_hours": 0.5}, ["region", "stage"])
    out = _join_ns(stats, med, ["region", "stage"])
    return out.select("region", "stage", "payments", "median_hours", "negative",
                      (F.lit(100.0) * F.col("negative") / F.col("payments")).alias("negative_pct"),
                      "negative_amount")


def _join_ns(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on keys that may be null, with nulls equal."""
    r = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def benford_digits(payments: DataFrame, amount: str = "amount_reported") -> DataFrame:
    """Observed % of first significant digits 1-9 against 100 * log10(1 + 1/d)."""
    pos = payments.where(F.col(amount) > 0)
    d = F.regexp_extract(F.col(amount).cast("string"), "[1-9]", 0).cast("int")
    counts = pos.groupBy(d.alias("digit")).agg(F.count(F.lit(1)).alias("_n"))
    total = pos.agg(F.count(F.lit(1)).alias("_t"))
    digits = payments.sparkSession.range(1, 10).select(F.col("id").cast("int").alias("digit"))
    return (digits.join(counts, "digit", "left").crossJoin(total)
            .select("digit",
                    F.coalesce(F.try_divide(F.lit(100.0) * F.col("_n"), F.col("_t")), F.lit(0.0))
                    .alias("observed_pct"),
                    (F.lit(100.0) * F.log10(F.lit(1.0) + F.lit(1.0) / F.col("digit")))
                    .alias("expected_pct")))


def payment_merchants(payments: DataFrame, lines: DataFrame) -> DataFrame:
    """Payments with their order's merchant (payments of unknown orders drop)."""
    headers = order_headers(lines).select("order_id", "merchant_id")
    return payments.join(headers, "order_id", "inner")


def round_amount_ranking(payments: DataFrame, lines: DataFrame, min_n: int = 30,
                         k: int = 12, unit: int = 100) -> DataFrame:
    pm = payment_merchants(payments, lines)
    is_round = (F.col("amount_reported") > 0) & ((F.col("amount_reported") % unit) == 0)
    per = (pm.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("n"),
                                         F.count_if(is_round).alias("_r"))
           .where(F.col("n") >= min_n)
           .withColumn("round_pct", F.lit(100.0) * F.col("_r") / F.col("n")))
    order = [F.col("round_pct").desc(), F.col("merchant_id").asc()]
    top = per.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "merchant_id", "n", "round_pct")


def duplicate_identity_by_channel(identity_groups: DataFrame, cost: float = 50.0) -> DataFrame:
    """Extra records (group ids - 1) per channel, share of the channel's ids, nominal cost."""
    groups = identity_groups.groupBy("cust_signup_ts", "cust_channel", "cust_region").agg(
        F.count(F.lit(1)).alias("_ids"))
    extra = groups.groupBy(F.col("cust_channel").alias("channel")).agg(
        F.sum(F.col("_ids") - 1).alias("extra"))
    customers = identity_groups.groupBy(F.col("cust_channel").alias("channel")).agg(
        F.count_distinct("customer_id").alias("customers"))
    out = _join_ns(customers, extra, ["channel"])
    return out.select("channel", "customers", F.coalesce("extra", F.lit(0)).cast("long")
                      .alias("extra"),
                      (F.lit(100.0) * F.coalesce("extra", F.lit(0)) / F.col("customers"))
                      .alias("extra_pct"),
                      (F.lit(float(cost)) * F.coalesce("extra", F.lit(0))).alias("cost"))


def missing_method_by_channel(payments: DataFrame, lines: DataFrame) -> DataFrame:
    headers = order_headers(lines).select("order_id", "channel")
    pays = payments.dropDuplicates(["pmt_ref"]).join(headers, "order_id", "left")
    null_m = F.col("method").isNull()
    return pays.groupBy("channel").agg(
        F.count(F.lit(1)).alias("payments"), F.count_if(null_m).alias("null_method"),
        (F.lit(100.0) * F.count_if(null_m) / F.count(F.lit(1))).alias("null_pct"),
        F.coalesce(F.sum(F.when(null_m, F.col("amount_reported"))), F.lit(0.0))
        .alias("null_amount"))


# ----------------------------------------------------------- revenue views

def merchant_pareto(orders: DataFrame, top: int = 20) -> DataFrame:
    """Merchants by revenue (not cancelled) with cumulative share and the top-N share."""
    rev = (orders.where(F.col("status") != "cancelled").groupBy("merchant_id")
           .agg(F.sum("value").alias("revenue")))
    ranked = rank_rows(rev, [F.col("revenue").desc(), F.col("merchant_id").asc()],
                       running={"_cum": "revenue"}, totals={"_tot": "revenue"}, size_col="_n")
    ranked = ranked.withColumn("cum_pct", F.lit(100.0) * F.col("_cum") / F.col("_tot"))
    at = ranked.where(F.col("rank") == F.least(F.lit(top), F.col("_n"))).select(
        F.col("cum_pct").alias("top20_pct"))
    return ranked.crossJoin(F.broadcast(at)).select(
        F.col("rank").cast("long"), "merchant_id", "revenue", "cum_pct", "top20_pct")


def merchant_outlier_profile(orders: DataFrame) -> DataFrame:
    kept = orders.where(F.col("status") != "cancelled")
    per = kept.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("orders"),
                                          F.sum("value").alias("_rev"))
    med = exact_quantiles(kept, "value", {"median_value": 0.5}, ["merchant_id"])
    glob = exact_quantiles(kept, "value", {"_gmed": 0.5})
    total = kept.agg(F.sum("value").alias("_tot"))
    out = _join_ns(per, med, ["merchant_id"]).crossJoin(glob).crossJoin(total)
    return out.select("merchant_id", "orders", "median_value",
                      F.try_divide(F.col("median_value"), F.col("_gmed")).alias("median_ratio"),
                      (F.lit(100.0) * F.col("_rev") / F.col("_tot")).alias("revenue_share_pct"))


def order_value_histogram(orders: DataFrame, bins: int = 40) -> DataFrame:
    """Counts in geometric bins between the smallest and largest positive value."""
    pos = orders.where(F.col("value") > 0)
    bounds = pos.agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    ratio = F.col("_hi") / F.col("_lo")
    edges = pos.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    edges = edges.crossJoin(bounds).select(
        "bin", (F.col("_lo") * F.pow(ratio, (F.col("bin") - 1) / F.lit(float(bins)))).alias("lower"),
        (F.col("_lo") * F.pow(ratio, F.col("bin") / F.lit(float(bins)))).alias("upper"))
    # Bin by the same edge formula so edge values land exactly as defined.
    raw = F.floor(F.lit(float(bins)) * F.log(F.col("value") / F.col("_lo")) / F.log(ratio)) + 1
    guess = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.greatest(raw, F.lit(1)), F.lit(bins))).cast("int")
    tagged = pos.crossJoin(bounds).withColumn("_g", guess)
    lo_e = F.col("_lo") * F.pow(ratio, (F.col("_g") - 1) / F.lit(float(bins)))
    hi_e = F.col("_lo") * F.pow(ratio, F.col("_g") / F.lit(float(bins)))
    fixed = (F.when((F.col("value") < lo_e) & (F.col("_g") > 1), F.col("_g") - 1)
             .when((F.col("value") >= hi_e) & (F.col("_g") < bins), F.col("_g") + 1)
             .otherwise(F.col("_g")))
    counts = tagged.groupBy(fixed.alias("bin")).agg(F.count(F.lit(1)).alias("orders"))
    return (edges.join(counts, "bin", "left")
            .select("bin", "lower", "upper", F.coalesce("orders", F.lit(0)).cast("long")
                    .alias("orders")))


def value_distribution(orders: DataFrame, group: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts of order value per group."""
    q = exact_quantiles(orders, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}, [group])
    j = _join_ns(orders.select(group, "value"), q, [group])
    iqr = F.col("q3") - F.col("q1")
    lo, hi = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    stats = j.groupBy(group).agg(
        F.count(F.lit(1)).alias("orders"),
        F.min(F.when(F.col("value") >= lo, F.col("value"))).alias("low_whisker"),
        F.max(F.when(F.col("value") <= hi, F.col("value"))).alias("high_whisker"),
        F.count_if((F.col("value") < lo) | (F.col("value") > hi)).alias("outliers"))
    out = _join_ns(stats, q, [group])
    return out.select(group, "orders", "q1", "median", "q3", "low_whisker", "high_whisker",
                      "outliers")


CORRELATION_VARS = ("value", "units", "hour", "weekday", "mean_discount")


def order_correlations(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Pairwise-complete Pearson r at order grain; null when a side has zero variance."""
    disc = distinct_lines(lines).groupBy("order_id").agg(F.avg("discount").alias("mean_discount"))
    o = orders.join(disc, "order_id", "left").select(
        F.col("value").cast("double").alias("value"), F.col("units").cast("double").alias("units"),
        F.hour("order_ts").cast("double").alias("hour"),
        weekday("order_ts").cast("double").alias("weekday"), "mean_discount")
    aggs = []
    for a in CORRELATION_VARS:
        for b in CORRELATION_VARS:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
            aggs.append(F.try_divide(F.covar_samp(xa, xb),
                                     F.stddev_samp(xa) * F.stddev_samp(xb)).alias(f"{a}__{b}"))
    wide = o.agg(*aggs)
    rows = [F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"),
                     F.when(F.col(f"{a}__{b}").isNaN(), F.lit(None))
                     .otherwise(F.col(f"{a}__{b}")).alias("r"))
            for a in CORRELATION_VARS for b in CORRELATION_VARS]
    return wide.select(F.explode(F.array(*rows)).alias("e")).select("e.*")


def daily_orders(orders: DataFrame) -> DataFrame:
    """Distinct orders per day of order_ts, zero-filled from the first to the last date."""
    per = orders.groupBy(F.col("order_ts").cast("date").alias("day")).agg(
        F.count_distinct("order_id").alias("y"))
    spine = date_range(orders, "order_ts", "day")
    return spine.join(per, "day", "left").select("day", F.coalesce("y", F.lit(0)).cast("long")
                                                 .alias("y"))


def seasonal_decompose(daily: DataFrame, period: int = 7) -> DataFrame:
    """Classical additive split: centred moving-average trend, slot means, residual.

    The windows run over the daily spine (one row per day), whose size is
    bounded by the calendar, not by the data volume.
    """
    half = period // 2
    order = Window.orderBy("day")
    frame = order.rowsBetween(-half, half)
    first = daily.agg(F.min("day").alias("_d0"))
    d = daily.crossJoin(first).withColumns({
        "_idx": F.datediff("day", "_d0"),
        "_cnt": F.count("y").over(frame),
        "_ma": F.avg("y").over(frame)})
    d = d.withColumn("trend", F.when(F.col("_cnt") == period, F.col("_ma")))
    d = d.withColumn("slot", F.col("_idx") % period)
    slots = (d.where(F.col("trend").isNotNull()).groupBy("slot")
             .agg(F.avg(F.col("y") - F.col("trend")).alias("_sm")))
    centre = slots.agg(F.avg("_sm").alias("_c"))
    s = slots.crossJoin(centre).select("slot", (F.col("_sm") - F.col("_c")).alias("seasonal"))
    out = d.join(F.broadcast(s), "slot", "left")
    return out.select("day", "y", "trend", "seasonal",
                      (F.col("y") - F.col("trend") - F.col("seasonal")).alias("residual"))


def period_lift(daily: DataFrame, orders: DataFrame, month: int = 11) -> DataFrame:
    in_m = F.month("day") == month
    stats = daily.agg(F.avg(F.when(in_m, F.col("y"))).alias("nov_daily"),
                      F.avg(F.when(~in_m, F.col("y"))).alias("other_daily"))
    rev = (orders.where((F.col("status") != "cancelled") & (F.month("order_ts") == month))
           .agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("nov_revenue")))
    return stats.crossJoin(rev).select(
        "nov_daily", "other_daily",
        F.try_divide(F.col("nov_daily"), F.col("other_daily")).alias("lift"), "nov_revenue")


def weekday_hour_counts(orders: DataFrame) -> DataFrame:
    return orders.groupBy(weekday("order_ts").alias("weekday"),
                          F.hour("order_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"))


def monthly_category_revenue(lines: DataFrame) -> DataFrame:
    dl = distinct_lines(lines).where(clean_status("status") != "cancelled")
    return dl.groupBy(month_start("order_ts_utc").alias("month"),
                      clean_category("category_raw").alias("category")).agg(
        F.sum(line_net()).alias("revenue"))


def revenue_by_region(orders: DataFrame) -> DataFrame:
    kept = orders.where(F.col("status") != "cancelled")
    per = kept.groupBy("region").agg(F.count(F.lit(1)).alias("orders"),
                                     F.sum("value").alias("revenue"))
    total = kept.agg(F.sum("value").alias("_t"))
    return per.crossJoin(total).select(
        "region", "orders", "revenue",
        (F.lit(100.0) * F.col("revenue") / F.col("_t")).alias("revenue_pct"))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Distinct buyers per (first-order month cohort, months of age), as % of age 0."""
    kept = orders.where(F.col("status") != "cancelled").select(
        "customer_id", month_start("order_ts").alias("_m"))
    first = kept.groupBy("customer_id").agg(F.min("_m").alias("cohort"))
    j = kept.join(first, "customer_id", "inner").select(
        "cohort", "customer_id",
        F.months_between("_m", "cohort").cast("int").alias("age"))
    cells = j.groupBy("cohort", "age").agg(F.count_distinct("customer_id").alias("buyers"))
    base = cells.where(F.col("age") == 0).select("cohort", F.col("buyers").alias("_b0"))
    out = cells.join(base, "cohort", "left").withColumn(
        "retention_pct", F.lit(100.0) * F.col("buyers") / F.col("_b0"))
    mean1 = out.where(F.col("age") == 1).agg(F.avg("retention_pct").alias("mean_age1_pct"))
    return out.crossJoin(mean1).select("cohort", "age", "buyers", "retention_pct",
                                       "mean_age1_pct")


def orders_with_tier(orders: DataFrame, merchants: DataFrame) -> DataFrame:
    tiers = merchants.select(F.col("legacy_id").alias("merchant_id"), "tier")
    return orders.join(tiers, "merchant_id", "inner")


def return_rate_by_tier(orders: DataFrame, merchants: DataFrame, returns: DataFrame) -> DataFrame:
    delivered = orders_with_tier(orders.where(F.col("status") == "delivered"), merchants)
    returned = returns.select("order_id").distinct().withColumn("_r", F.lit(True))
    j = delivered.join(returned, "order_id", "left")
    ret = F.col("_r").isNotNull()
    return j.groupBy("tier").agg(
        F.count(F.lit(1)).alias("delivered"), F.count_if(ret).alias("returned"),
        (F.lit(100.0) * F.count_if(ret) / F.count(F.lit(1))).alias("return_pct"),
        F.coalesce(F.sum(F.when(ret, F.col("value"))), F.lit(0.0)).alias("returned_value"))


def return_reason_mix(returns: DataFrame, orders: DataFrame, merchants: DataFrame) -> DataFrame:
    tiered = orders_with_tier(orders, merchants).select("order_id", "tier")
    j = returns.join(tiered, "order_id", "inner").withColumn(
        "reason", F.lower(F.trim("reason")))
    cnt = j.groupBy("tier", "reason").agg(F.count(F.lit(1)).alias("returns"))
    return cnt.withColumn("share_pct", F.lit(100.0) * F.col("returns")
                          / F.sum("returns").over(Window.partitionBy("tier")))


def seeded_sample(df: DataFrame, n: int = 4000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows, the same for the same seed and input.

    Rows are ordered by a hash of the seed and all their values, so the
    choice never depends on partitioning; ``orderBy().limit(n)`` is a
    distributed top-n.
    """
    h1 = F.xxhash64(F.lit(seed), *df.columns)
    h2 = F.md5(F.concat_ws("\u0001", F.lit(str(seed)),
                           *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000"))
                             for c in df.columns]))
    return df.orderBy(h1, h2).limit(n)
