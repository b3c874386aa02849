"""Exploratory and forensic jobs over the raw exports.

Each job takes a session and the folder holding the exports and returns a
lazy DataFrame.  The ``*_SQL`` constants state the same results in DuckDB SQL
over views named like the source tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions.columns import line_net
from martlake.operators import explore as ex
from martlake.operators import quality as q
from martlake.operators import warehouse as wh
from martlake.operators.orders import ORDER_VALUE_COLUMNS, counted_lines, order_values
from martlake.plans.warehouse import sql_clean_category
from martlake.session import written
from martlake.sources.exports import Tables, column_names

PROFILED_TABLES = ("raw_transactions", "product_export", "merchant_extract", "payment_export",
                   "return_log", "promo_enrollment")

# ---------------------------------------------------------------- SQL

DL_CTE = "dl AS (SELECT * FROM raw_transactions QUALIFY row_number() OVER (PARTITION BY txn_id) = 1)"

ORDER_VALUES_CTE = DL_CTE + """,
ov AS (SELECT order_id, min(order_ts_utc) AS order_ts,
              arg_min_null(customer_id, (order_ts_utc, txn_id)) AS customer_id,
              arg_min_null(merchant_id, (order_ts_utc, txn_id)) AS merchant_id,
              lower(trim(arg_min_null(status, (order_ts_utc, txn_id)))) AS status,
              count(*) AS lines, sum(qty) AS units,
              sum(qty * unit_price * (1 - discount)) AS value,
              arg_min_null(cust_region, (order_ts_utc, txn_id)) AS region
       FROM dl GROUP BY 1)
"""

ORDER_VALUES_SQL = "WITH " + ORDER_VALUES_CTE + """
SELECT order_id, order_ts, customer_id, merchant_id, status, lines, units, value FROM ov
"""

BENFORD_DIGITS_SQL = """
WITH p AS (SELECT CAST(regexp_extract(CAST(amount_reported AS VARCHAR), '[1-9]') AS INT) AS d
           FROM payment_export WHERE amount_reported > 0),
t AS (SELECT count(*) AS n FROM p),
digits AS (SELECT CAST(range AS INT) AS digit FROM range(1, 10))
SELECT digit, coalesce(100.0 * (SELECT count(*) FROM p WHERE d = digit) / nullif(n, 0), 0.0)
         AS observed_pct,
       100.0 * log10(1 + 1.0 / digit) AS expected_pct
FROM digits, t
"""

_HDR = """
hdr AS (SELECT order_id, min(order_ts_utc) AS order_ts, max(cust_region) AS region,
               max(cust_channel) AS channel,
               arg_min(merchant_id, (order_ts_utc, txn_id)) AS merchant_id
        FROM raw_transactions GROUP BY 1)
"""

ROUND_AMOUNT_RANKING_SQL = "WITH " + _HDR + """,
per AS (SELECT h.merchant_id, count(*) AS n,
               count(*) FILTER (WHERE amount_reported > 0 AND amount_reported % 100 = 0) AS r
        FROM payment_export p JOIN hdr h USING (order_id) GROUP BY 1 HAVING count(*) >= 30)
SELECT CAST(row_number() OVER (ORDER BY 100.0 * r / n DESC, merchant_id) AS INT) AS rank,
       merchant_id, n, 100.0 * r / n AS round_pct
FROM per QUALIFY rank <= 12
"""

DUPLICATE_IDENTITY_BY_CHANNEL_SQL = """
WITH ids AS (SELECT DISTINCT customer_id, cust_signup_ts, cust_channel, cust_region
             FROM raw_transactions WHERE cust_signup_ts IS NOT NULL),
g AS (SELECT cust_signup_ts, cust_channel, cust_region, count(*) AS k FROM ids GROUP BY ALL),
e AS (SELECT cust_channel AS channel, sum(k - 1) AS extra FROM g GROUP BY 1),
c AS (SELECT cust_channel AS channel, count(DISTINCT customer_id) AS customers FROM ids GROUP BY 1)
SELECT c.channel, customers, CAST(coalesce(extra, 0) AS BIGINT) AS extra,
       100.0 * coalesce(extra, 0) / customers AS extra_pct, 50.0 * coalesce(extra, 0) AS cost
FROM c LEFT JOIN e ON c.channel IS NOT DISTINCT FROM e.channel
"""

MERCHANT_PARETO_SQL = "WITH " + ORDER_VALUES_CTE + """,
r AS (SELECT merchant_id, sum(value) AS revenue FROM ov WHERE status <> 'cancelled' GROUP BY 1),
k AS (SELECT row_number() OVER (ORDER BY revenue DESC, merchant_id) AS rank, merchant_id, revenue,
             100.0 * sum(revenue) OVER (ORDER BY revenue DESC, merchant_id
                                        ROWS UNBOUNDED PRECEDING) / sum(revenue) OVER () AS cum_pct
      FROM r)
SELECT rank, merchant_id, revenue, cum_pct,
       (SELECT cum_pct FROM k WHERE rank = least(20, (SELECT count(*) FROM k))) AS top20_pct
FROM k
"""

MERCHANT_OUTLIER_PROFILE_SQL = "WITH " + ORDER_VALUES_CTE + """,
kept AS (SELECT * FROM ov WHERE status <> 'cancelled'),
g AS (SELECT quantile_cont(value, 0.5) AS gmed, sum(value) AS tot FROM kept)
SELECT merchant_id, count(*) AS orders, quantile_cont(value, 0.5) AS median_value,
       quantile_cont(value, 0.5) / any_value(gmed) AS median_ratio,
       100.0 * sum(value) / any_value(tot) AS revenue_share_pct
FROM kept, g GROUP BY merchant_id
"""

ORDER_VALUE_HISTOGRAM_SQL = "WITH " + ORDER_VALUES_CTE + """,
pos AS (SELECT value FROM ov WHERE value > 0),
b AS (SELECT min(value) AS lo, max(value) AS hi FROM pos),
e AS (SELECT CAST(i AS INT) AS bin, lo * pow(hi / lo, (i - 1) / 40.0) AS lower,
             lo * pow(hi / lo, i / 40.0) AS upper, hi
      FROM b, range(1, 41) t(i))
SELECT bin, lower, upper,
       (SELECT count(*) FROM pos WHERE (value >= lower AND value < upper)
          OR (bin = 40 AND value = hi) OR (bin = 1 AND value < lower)) AS orders
FROM e
"""

VALUE_DISTRIBUTION_BY_TIER_SQL = "WITH " + ORDER_VALUES_CTE + """,
o AS (SELECT ov.value, m.tier FROM ov JOIN merchant_extract m ON m.legacy_id = ov.merchant_id
      WHERE ov.status <> 'cancelled'),
q AS (SELECT tier, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM o GROUP BY 1)
SELECT tier, count(*) AS orders, any_value(q1) AS q1, any_value(median) AS median,
       any_value(q3) AS q3,
       min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS low_whisker,
       max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS high_whisker,
       count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1))
         AS outliers
FROM o JOIN q USING (tier) GROUP BY tier
"""

_CORR_VARS = ("value", "units", "hour", "weekday", "mean_discount")
ORDER_CORRELATIONS_SQL = "WITH " + ORDER_VALUES_CTE + """,
disc AS (SELECT order_id, avg(discount) AS mean_discount FROM dl GROUP BY 1),
o AS (SELECT CAST(value AS DOUBLE) AS value, CAST(units AS DOUBLE) AS units,
             CAST(hour(order_ts) AS DOUBLE) AS hour, CAST(isodow(order_ts) - 1 AS DOUBLE) AS weekday,
             mean_discount FROM ov LEFT JOIN disc USING (order_id))
""" + " UNION ALL ".join(
    f"""SELECT '{a}' AS var_a, '{b}' AS var_b,
       CASE WHEN stddev_samp({a}) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL)
               * stddev_samp({b}) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) > 0
            THEN covar_samp({a}, {b}) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL)
               / (stddev_samp({a}) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL)
                  * stddev_samp({b}) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL)) END AS r
       FROM o""" for a in _CORR_VARS for b in _CORR_VARS)

_DAILY_ORDERS = ORDER_VALUES_CTE + """,
bounds AS (SELECT min(CAST(order_ts AS DATE)) AS lo, max(CAST(order_ts AS DATE)) AS hi FROM ov),
spine AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds),
per AS (SELECT CAST(order_ts AS DATE) AS day, count(DISTINCT order_id) AS y FROM ov GROUP BY 1),
d AS (SELECT day, coalesce(y, 0) AS y FROM spine LEFT JOIN per USING (day))
"""

SEASONAL_DECOMPOSITION_SQL = "WITH " + _DAILY_ORDERS + """,
t AS (SELECT day, y, CASE WHEN count(y) OVER w = 7 THEN avg(y) OVER w END AS trend,
             datediff('day', min(day) OVER (), day) % 7 AS slot
      FROM d WINDOW w AS (ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)),
s AS (SELECT slot, avg(y - trend) AS sm FROM t WHERE trend IS NOT NULL GROUP BY 1),
c AS (SELECT slot, sm - avg(sm) OVER () AS seasonal FROM s)
SELECT day, y, trend, seasonal, y - trend - seasonal AS residual FROM t LEFT JOIN c USING (slot)
"""

NOVEMBER_LIFT_SQL = "WITH " + _DAILY_ORDERS + """
SELECT avg(y) FILTER (WHERE month(day) = 11) AS nov_daily,
       avg(y) FILTER (WHERE month(day) <> 11) AS other_daily,
       avg(y) FILTER (WHERE month(day) = 11) / avg(y) FILTER (WHERE month(day) <> 11) AS lift,
       (SELECT coalesce(sum(value), 0.0) FROM ov WHERE status <> 'cancelled'
          AND month(order_ts) = 11) AS nov_revenue
FROM d
"""

WEEKDAY_HOUR_COUNTS_SQL = "WITH " + ORDER_VALUES_CTE + """
SELECT CAST(isodow(order_ts) - 1 AS INT) AS weekday, CAST(hour(order_ts) AS INT) AS hour,
       count(*) AS orders FROM ov GROUP BY ALL
"""

MONTHLY_CATEGORY_REVENUE_SQL = "WITH " + DL_CTE + f"""
SELECT CAST(date_trunc('month', order_ts_utc) AS DATE) AS month,
       {sql_clean_category('category_raw')} AS category,
       sum(qty * unit_price * (1 - discount)) AS revenue
FROM dl WHERE lower(trim(status)) <> 'cancelled' GROUP BY ALL
"""

REVENUE_BY_REGION_SQL = "WITH " + ORDER_VALUES_CTE + """,
k AS (SELECT * FROM ov WHERE status <> 'cancelled')
SELECT region, count(*) AS orders, sum(value) AS revenue,
       100.0 * sum(value) / (SELECT sum(value) FROM k) AS revenue_pct
FROM k GROUP BY region
"""

COHORT_RETENTION_SQL = "WITH " + ORDER_VALUES_CTE + """,
k AS (SELECT customer_id, CAST(date_trunc('month', order_ts) AS DATE) AS m FROM ov
      WHERE status <> 'cancelled'),
f AS (SELECT customer_id, min(m) AS cohort FROM k GROUP BY 1),
c AS (SELECT cohort, CAST(datediff('month', cohort, m) AS INT) AS age,
             count(DISTINCT customer_id) AS buyers
      FROM k JOIN f USING (customer_id) GROUP BY ALL),
r AS (SELECT c.*, 100.0 * buyers / (SELECT b.buyers FROM c b WHERE b.cohort = c.cohort
                                    AND b.age = 0) AS retention_pct FROM c)
SELECT *, (SELECT avg(retention_pct) FROM r WHERE age = 1) AS mean_age1_pct FROM r
"""

RETURN_RATE_BY_TIER_SQL = "WITH " + ORDER_VALUES_CTE + """,
o AS (SELECT ov.*, m.tier, ov.order_id IN (SELECT order_id FROM return_log) AS ret
      FROM ov JOIN merchant_extract m ON m.legacy_id = ov.merchant_id WHERE status = 'delivered')
SELECT tier, count(*) AS delivered, count(*) FILTER (WHERE ret) AS returned,
       100.0 * count(*) FILTER (WHERE ret) / count(*) AS return_pct,
       coalesce(sum(value) FILTER (WHERE ret), 0.0) AS returned_value
FROM o GROUP BY tier
"""

RETURN_REASON_MIX_SQL = "WITH " + ORDER_VALUES_CTE + """,
r AS (SELECT m.tier, lower(trim(reason)) AS reason FROM return_log r JOIN ov USING (order_id)
      JOIN merchant_extract m ON m.legacy_id = ov.merchant_id)
SELECT tier, reason, returns, 100.0 * returns / sum(returns) OVER (PARTITION BY tier) AS share_pct
FROM (SELECT tier, reason, count(*) AS returns FROM r GROUP BY ALL)
"""

TABLE_HEALTH_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows,
       100.0 * ((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))
         / (SELECT count(*) FROM {t}) AS dup_pct,
       100.0 * (SELECT count(*) FROM {t} WHERE {" OR ".join(
           f"{c} IS NULL" for c in column_names(t))})
         / (SELECT count(*) FROM {t}) AS null_row_pct"""
    for t in PROFILED_TABLES)

NULL_PATTERNS_SQL = """
SELECT list_sort(list_filter([
  CASE WHEN txn_id IS NULL THEN 'txn_id' END, CASE WHEN order_id IS NULL THEN 'order_id' END,
  CASE WHEN order_ts_utc IS NULL THEN 'order_ts_utc' END, CASE WHEN status IS NULL THEN 'status' END,
  CASE WHEN customer_id IS NULL THEN 'customer_id' END,
  CASE WHEN cust_signup_ts IS NULL THEN 'cust_signup_ts' END,
  CASE WHEN cust_channel IS NULL THEN 'cust_channel' END,
  CASE WHEN cust_region IS NULL THEN 'cust_region' END,
  CASE WHEN merchant_id IS NULL THEN 'merchant_id' END,
  CASE WHEN category_raw IS NULL THEN 'category_raw' END,
  CASE WHEN product_id IS NULL THEN 'product_id' END, CASE WHEN qty IS NULL THEN 'qty' END,
  CASE WHEN unit_price IS NULL THEN 'unit_price' END, CASE WHEN discount IS NULL THEN 'discount' END,
  CASE WHEN exported_at IS NULL THEN 'exported_at' END], lambda x: x IS NOT NULL)) AS null_columns,
  count(*) AS rows
FROM raw_transactions GROUP BY 1
"""

MISSING_METHOD_BY_CHANNEL_SQL = "WITH " + _HDR + """,
p AS (SELECT * FROM payment_export QUALIFY row_number() OVER (PARTITION BY pmt_ref) = 1)
SELECT h.channel, count(*) AS payments, count(*) FILTER (WHERE method IS NULL) AS null_method,
       100.0 * count(*) FILTER (WHERE method IS NULL) / count(*) AS null_pct,
       coalesce(sum(amount_reported) FILTER (WHERE method IS NULL), 0.0) AS null_amount
FROM p LEFT JOIN hdr h USING (order_id) GROUP BY 1
"""

DUPLICATE_ROWS_SQL = """
WITH g AS (SELECT *, count(*) AS k FROM raw_transactions GROUP BY ALL),
e AS (SELECT CAST(order_ts_utc AS DATE) AS day, sum(k - 1) AS extra_rows,
             sum((k - 1) * qty * unit_price * (1 - discount)) AS extra_value
      FROM g WHERE k > 1 GROUP BY 1),
b AS (SELECT min(CAST(order_ts_utc AS DATE)) AS lo, max(CAST(order_ts_utc AS DATE)) AS hi
      FROM raw_transactions),
s AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b)
SELECT day, CAST(coalesce(extra_rows, 0) AS BIGINT) AS extra_rows,
       coalesce(extra_value, 0.0) AS extra_value
FROM s LEFT JOIN e USING (day)
"""

STATUS_EXCLUSION_SQL = "WITH " + DL_CTE + """
SELECT lower(trim(status)) AS status, count(*) AS lines, count(DISTINCT order_id) AS orders,
       sum(qty * unit_price * (1 - discount)) AS value,
       coalesce(lower(trim(status)) <> 'cancelled', true) AS kept
FROM dl GROUP BY 1
"""

ORPHAN_IMPACT_SQL = """
WITH l AS (SELECT *, qty * unit_price * (1 - discount) AS v,
                  product_id NOT IN (SELECT product_id FROM product_export) AS op,
                  merchant_id NOT IN (SELECT legacy_id FROM merchant_extract) AS om,
                  cust_signup_ts IS NULL AS oc
           FROM raw_transactions),
ids AS (SELECT DISTINCT order_id FROM raw_transactions)
SELECT 'line_product' AS relationship, count(*) AS child_rows, count(*) FILTER (WHERE op) AS orphan_rows,
       100.0 * count(*) FILTER (WHERE op) / count(*) AS orphan_pct,
       coalesce(sum(v) FILTER (WHERE op), 0.0) AS orphan_value FROM l
UNION ALL SELECT 'line_merchant', count(*), count(*) FILTER (WHERE om),
       100.0 * count(*) FILTER (WHERE om) / count(*), coalesce(sum(v) FILTER (WHERE om), 0.0) FROM l
UNION ALL SELECT 'line_customer', count(*), count(*) FILTER (WHERE oc),
       100.0 * count(*) FILTER (WHERE oc) / count(*), coalesce(sum(v) FILTER (WHERE oc), 0.0) FROM l
UNION ALL SELECT 'payment_order', count(*),
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM ids)),
       100.0 * count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM ids)) / count(*),
       coalesce(sum(amount_reported) FILTER (WHERE order_id NOT IN (SELECT order_id FROM ids)), 0.0)
  FROM payment_export
UNION ALL SELECT 'return_order', count(*),
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM ids)),
       100.0 * count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM ids)) / count(*), 0.0
  FROM return_log
"""

LABEL_VARIANT_IMPACT_SQL = "WITH " + DL_CTE + f"""
SELECT category_raw AS raw_label, any_value({sql_clean_category('category_raw')}) AS clean_label,
       coalesce(category_raw = any_value({sql_clean_category('category_raw')}), false) = false
       OR coalesce(any_value({sql_clean_category('category_raw')}) IN (
           'Home & Living', 'Electronics', 'Apparel', 'Beauty', 'Sports & Outdoor',
           'Toys & Kids', 'Grocery', 'Pet Supplies'), false) = false AS is_variant,
       count(*) AS lines, sum(qty * unit_price * (1 - discount)) AS revenue
FROM dl GROUP BY category_raw
"""

PRICE_DRIFT_SQL = "WITH " + DL_CTE + """,
p AS (SELECT product_id, min(catalog_price) AS catalog_price FROM product_export GROUP BY 1),
j AS (SELECT dl.*, p.catalog_price, abs(unit_price - catalog_price) > 0.01 AS drift
      FROM dl JOIN p USING (product_id) WHERE p.catalog_price IS NOT NULL)
SELECT CAST(date_trunc('month', order_ts_utc) AS DATE) AS month, count(*) AS joinable,
       100.0 * count(*) FILTER (WHERE drift) / count(*) AS drift_pct,
       coalesce(sum((catalog_price - unit_price) * qty * (1 - discount)) FILTER (WHERE drift), 0.0)
         AS loss
FROM j GROUP BY 1
"""

LATENCY_PROFILE_SQL = "WITH " + _HDR + """,
p AS (SELECT p.*, h.order_ts, h.region FROM
        (SELECT * FROM payment_export QUALIFY row_number() OVER (PARTITION BY pmt_ref) = 1) p
      JOIN hdr h USING (order_id)),
l AS (SELECT region, amount_reported, 'raw' AS stage, epoch_us(paid_at - order_ts) / 3.6e9 AS h FROM p
      UNION ALL
      SELECT region, amount_reported, 'fixed',
             epoch_us(CASE WHEN region = 'PH' THEN paid_at + INTERVAL 8 HOUR ELSE paid_at END
                      - order_ts) / 3.6e9 FROM p)
SELECT region, stage, count(*) AS payments, quantile_cont(h, 0.5) AS median_hours,
       count(*) FILTER (WHERE h < 0) AS negative,
       100.0 * count(*) FILTER (WHERE h < 0) / count(*) AS negative_pct,
       coalesce(sum(amount_reported) FILTER (WHERE h < 0), 0.0) AS negative_amount
FROM l GROUP BY ALL
"""


# ---------------------------------------------------------------- jobs

def _orders(t: Tables) -> DataFrame:
    return order_values(t.lines)


def order_values_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per order: time, customer, merchant, clean status, lines, units, value."""
    return _orders(Tables(spark, root)).select(*ORDER_VALUE_COLUMNS)


def benford_digits(spark: SparkSession, root: str) -> DataFrame:
    return ex.benford_digits(Tables(spark, root).payments)


def round_amount_ranking(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ex.round_amount_ranking(t.payments, t.lines)


def duplicate_identity_by_channel(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ex.duplicate_identity_by_channel(q.identity_groups(t.lines))


def merchant_pareto(spark: SparkSession, root: str) -> DataFrame:
    return ex.merchant_pareto(_orders(Tables(spark, root)))


def merchant_outlier_profile(spark: SparkSession, root: str) -> DataFrame:
    return ex.merchant_outlier_profile(_orders(Tables(spark, root)))


def order_value_histogram(spark: SparkSession, root: str) -> DataFrame:
    return ex.order_value_histogram(_orders(Tables(spark, root)))


def value_distribution_by_tier(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    orders = ex.orders_with_tier(_orders(t).where(F.col("status") != "cancelled"), t.merchants)
    return ex.value_distribution(orders, "tier")


def order_correlations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ex.order_correlations(_orders(t), t.lines)


def seasonal_decomposition(spark: SparkSession, root: str) -> DataFrame:
    return ex.seasonal_decompose(ex.daily_orders(_orders(Tables(spark, root))))


def november_lift(spark: SparkSession, root: str) -> DataFrame:
    orders = _orders(Tables(spark, root))
    return ex.period_lift(ex.daily_orders(orders), orders)


def weekday_hour_counts(spark: SparkSession, root: str) -> DataFrame:
    return ex.weekday_hour_counts(_orders(Tables(spark, root)))


def monthly_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    return ex.monthly_category_revenue(Tables(spark, root).lines)


def revenue_by_region(spark: SparkSession, root: str) -> DataFrame:
    return ex.revenue_by_region(_orders(Tables(spark, root)))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return ex.cohort_retention(_orders(Tables(spark, root)))


def return_rate_by_tier(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ex.return_rate_by_tier(_orders(t), t.merchants, t.returns)


def return_reason_mix(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ex.return_reason_mix(t.returns, _orders(t), t.merchants)


def seeded_sample(spark: SparkSession, root: str, n: int = 4000, seed: int = 42) -> DataFrame:
    return ex.seeded_sample(Tables(spark, root).lines, n, seed)


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile every column of the lines joined to their catalog price."""
    t = Tables(spark, root)
    prices = t.products.groupBy("product_id").agg(F.min("catalog_price").alias("catalog_price"))
    return ex.column_profile(t.lines.join(prices, "product_id", "left").select(
        *t.lines.columns, "catalog_price"))


def table_health(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ex.table_health({n: t[n] for n in PROFILED_TABLES})


def null_rates(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ex.null_rates({n: t[n] for n in PROFILED_TABLES})


def null_patterns(spark: SparkSession, root: str) -> DataFrame:
    return ex.null_patterns(Tables(spark, root).lines)


def missing_method_by_channel(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ex.missing_method_by_channel(t.payments, t.lines)


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return ex.duplicate_rows(Tables(spark, root).lines)


def status_exclusion(spark: SparkSession, root: str) -> DataFrame:
    return ex.status_exclusion(Tables(spark, root).lines)


def orphan_impact(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ex.orphan_impact(t.lines, t.products, t.merchants, t.payments, t.returns)


def label_variant_impact(spark: SparkSession, root: str) -> DataFrame:
    return ex.label_variant_impact(Tables(spark, root).lines)


def price_drift(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ex.price_drift(t.lines, t.products)


def latency_profile(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ex.latency_profile(t.payments, t.lines, wh.clean_payments(t.payments, t.lines))


def rank_findings(spark: SparkSession, root: str) -> DataFrame:
    """Every integrity finding with its dollar impact, ranked (largest first).

    Impacts: value of lines with orphan products, with unknown customers and
    with unknown merchants; payments of unknown orders; net value lost to
    off-catalog prices; value of exact re-sent rows; amounts of payments
    stamped before their order; amounts of heaping merchants on hold; the
    nominal acquisition cost of duplicate identities; payments with no
    method; and the value of retried order copies.

    Each line is written once with its number of copies,
    and all findings are worked out from that table, so a re-sent row counts in
    its own finding only.
    """
    t = Tables(spark, root)
    once = written(counted_lines(t.lines), "findings")
    lines = once.drop("copies")
    orphans = ex.orphan_impact(lines, t.products, t.merchants, t.payments, t.returns).where(
        F.col("relationship") != "return_order").select(
        F.concat(F.lit("orphan_"), F.col("relationship")).alias("finding"),
        F.col("orphan_value").alias("impact"), F.col("orphan_rows").alias("rows"))
    drift = ex.price_drift(lines, t.products).agg(
        F.sum("loss").alias("impact"),
        F.sum(F.col("joinable") * F.col("drift_pct") / 100).cast("long").alias("rows")
    ).select(F.lit("off_catalog_price").alias("finding"), "impact", "rows")
    dups = once.where("copies > 1").agg(F.sum((F.col("copies") - 1) * line_net()).alias("impact"),
                                        F.sum(F.col("copies") - 1).alias("rows")).select(
        F.lit("resent_rows").alias("finding"), "impact", "rows")
    ap = q.annotate_payments(t.payments, lines)
    neg = ap.where("fail_event_order").agg(
        F.sum("amount_reported").alias("impact"), F.count(F.lit(1)).alias("rows")).select(
        F.lit("payment_before_order").alias("finding"), "impact", "rows")
    held = q.finance_hold(t.payments, lines, t.products).agg(
        F.sum("amount_reported").alias("impact"), F.count(F.lit(1)).alias("rows")).select(
        F.lit("round_amount_heaping").alias("finding"), "impact", "rows")
    ident = ex.duplicate_identity_by_channel(q.identity_groups(lines)).agg(
        F.sum("cost").alias("impact"), F.sum("extra").alias("rows")).select(
        F.lit("duplicate_identity").alias("finding"), "impact", "rows")
    method = ex.missing_method_by_channel(t.payments, lines).agg(
        F.sum("null_amount").alias("impact"), F.sum("null_method").alias("rows")).select(
        F.lit("missing_payment_method").alias("finding"), "impact", "rows")
    from martlake.operators.forecast import dedupe_retried_orders
    dropped = dedupe_retried_orders(lines)["dropped"]
    retried = dropped.join(lines.select("txn_id", "qty", "unit_price", "discount"), "txn_id").agg(
        F.sum(line_net()).alias("impact"), F.count(F.lit(1)).alias("rows")).select(
        F.lit("retried_order_copies").alias("finding"), "impact", "rows")
    parts = [orphans, drift, dups, neg, held, ident, method, retried]
    allf = parts[0]
    for p in parts[1:]:
        allf = allf.unionByName(p)
    allf = allf.select("finding", F.coalesce(F.col("impact").cast("double"), F.lit(0.0))
                       .alias("impact"), F.coalesce(F.col("rows").cast("long"), F.lit(0))
                       .alias("rows"))
    from pyspark.sql import Window
    return allf.withColumn("rank", F.row_number().over(
        Window.orderBy(F.abs(F.col("impact")).desc(), F.col("finding")))).select(
        "rank", "finding", "impact", "rows")
