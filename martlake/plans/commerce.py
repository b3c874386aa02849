"""Jobs on merchants, payments, prices, baskets, channels, campaigns and what customers will buy.

Each job takes a session and the folder holding the exports.  The ``*_SQL``
constants state the same results in DuckDB SQL over views named like the
source tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators import commerce as c
from martlake.operators import pricing
from martlake.operators import propensity
from martlake.operators import quality as q
from martlake.operators.forecast import dedupe_retried_orders
from martlake.operators.orders import order_values
from martlake.plans import quality as gate
from martlake.plans.explore import ORDER_VALUES_CTE
from martlake.plans.forecast import _DEDUPE_CTE
from martlake.plans.warehouse import sql_clean_category
from martlake.session import scratch_path
from martlake.sources.exports import Tables

MERCHANT_SETTLEMENT_SQL = "WITH " + _DEDUPE_CTE + f""",
o AS (SELECT order_id, min(order_ts_utc) AS order_ts, arg_min(merchant_id, (order_ts_utc, txn_id)) AS merchant_id,
             lower(trim(arg_min(status, (order_ts_utc, txn_id)))) AS status,
             sum(qty * unit_price * (1 - discount)) AS value FROM kept GROUP BY 1),
d AS (SELECT * FROM o WHERE status = 'delivered'),
r AS (SELECT order_id, min(return_ts) AS return_ts FROM return_log GROUP BY 1),
e AS (SELECT merchant_id, date_trunc('month', order_ts) AS month, value AS s, NULL AS b FROM d
      UNION ALL SELECT merchant_id, date_trunc('month', return_ts), NULL, value FROM d JOIN r USING (order_id)),
m AS (SELECT merchant_id, CAST(month AS DATE) AS month, count(s) AS orders, coalesce(sum(s), 0) AS sales,
             count(b) AS returned_orders, coalesce(sum(b), 0) AS returned_value FROM e GROUP BY ALL)
SELECT *, 0.11 * (sales - returned_value) AS commission, 0.89 * (sales - returned_value) AS payout,
       merchant_id IN (SELECT merchant_id FROM ({gate.CHECK_HEAPING_SQL}) WHERE flagged) AS on_hold FROM m
"""

CUSTOMER_FEATURES_SQL = """
WITH dl AS (SELECT * FROM raw_transactions QUALIFY row_number() OVER (PARTITION BY txn_id) = 1),
s AS (SELECT DISTINCT date_trunc('month', order_ts_utc)::TIMESTAMP AS snapshot FROM dl
      WHERE date_trunc('month', order_ts_utc)::TIMESTAMP + INTERVAL 90 DAY
            <= (SELECT max(order_ts_utc) FROM dl)),
l AS (SELECT * FROM dl WHERE lower(trim(status)) NOT IN ('cancelled', 'canceled')),
k AS (SELECT snapshot, l.* FROM s JOIN l ON order_ts_utc < snapshot AND exported_at < snapshot)
SELECT CAST(snapshot AS DATE) AS snapshot, customer_id, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (WHERE order_ts_utc >= snapshot - INTERVAL 90 DAY) AS orders_90d,
       sum(qty * unit_price * (1 - discount)) AS value,
       CAST(floor(epoch_us(snapshot - max(order_ts_utc)) / 86400e6) AS BIGINT) AS recency_days,
       count(DISTINCT order_id) FILTER (WHERE EXISTS (SELECT 1 FROM return_log r
           WHERE r.order_id = k.order_id AND r.return_ts < k.snapshot)) AS returned_orders,
       (snapshot, customer_id) IN (SELECT (snapshot, customer_id) FROM s JOIN l
           ON order_ts_utc >= snapshot AND order_ts_utc < snapshot + INTERVAL 90 DAY) AS buys_next_90d
FROM k GROUP BY k.snapshot, customer_id
"""

CHANNEL_VALUE_SQL = "WITH " + ORDER_VALUES_CTE + """,
d AS (SELECT *, date_trunc('month', order_ts) AS month FROM ov WHERE status = 'delivered'),
ch AS (SELECT customer_id, arg_min(cust_channel, txn_id) AS channel FROM raw_transactions
       WHERE cust_channel IS NOT NULL GROUP BY 1),
c AS (SELECT customer_id, any_value(channel) AS channel, min(month) AS start
      FROM d LEFT JOIN ch USING (customer_id) GROUP BY 1),
a AS (SELECT c.*, CAST(unnest(range(0, datediff('month', start, (SELECT max(month) FROM d)) + 1)) AS INT) AS age FROM c),
v AS (SELECT a.channel, a.age, a.customer_id, sum(d.value) AS value FROM a JOIN d
      ON d.customer_id = a.customer_id AND datediff('month', a.start, d.month) <= a.age GROUP BY ALL)
SELECT channel, age, count(*) AS customers, sum(value) AS value, sum(value) / count(*) AS value_per_customer
FROM v GROUP BY ALL
"""

CAMPAIGN_REPEAT_RATE_SQL = "WITH " + ORDER_VALUES_CTE + """,
d AS (SELECT * FROM ov WHERE status = 'delivered'),
e AS (SELECT campaign_code, customer_id, min(enrolled_at) AS since FROM promo_enrollment GROUP BY ALL),
f AS (SELECT campaign_code, customer_id, min((order_ts, order_id)) AS p FROM e JOIN d USING (customer_id)
      WHERE order_ts >= since GROUP BY ALL),
b AS (SELECT campaign_code, customer_id, EXISTS (SELECT 1 FROM d WHERE d.customer_id = f.customer_id
             AND d.order_id <> p[2] AND d.order_ts BETWEEN p[1] AND p[1] + INTERVAL 90 DAY) AS again
      FROM f WHERE p[1] + INTERVAL 90 DAY <= (SELECT max(order_ts) FROM d))
SELECT campaign_code, count(*) AS enrolled, count(again) AS buyers, count(*) FILTER (WHERE again) AS repeaters,
       CASE WHEN count(again) > 0 THEN 100.0 * count(*) FILTER (WHERE again) / count(again) END AS repeat_pct
FROM e LEFT JOIN b USING (campaign_code, customer_id) GROUP BY 1
"""

DAY_COMPLETENESS_SQL = """
WITH d AS (SELECT txn_id, CAST(any_value(order_ts_utc) AS DATE) AS day, any_value(exported_at) AS arrived
           FROM raw_transactions GROUP BY 1),
l AS (SELECT day, greatest(0, datediff('day', day, CAST(arrived AS DATE))) AS late FROM d)
SELECT day, count(*) AS lines, 100.0 * count(*) FILTER (WHERE late <= 0) / count(*) AS pct_0d,
       100.0 * count(*) FILTER (WHERE late <= 1) / count(*) AS pct_1d,
       100.0 * count(*) FILTER (WHERE late <= 7) / count(*) AS pct_7d,
       100.0 * count(*) FILTER (WHERE late <= 30) / count(*) AS pct_30d,
       list_sort(list(late))[CAST((99 * count(*) + 99) // 100 AS BIGINT)] AS days_to_99
FROM l GROUP BY 1
"""

BOUGHT_TOGETHER_SQL = "WITH " + ORDER_VALUES_CTE + """,
o AS (SELECT order_id FROM ov WHERE status NOT IN ('cancelled', 'canceled')),
b AS (SELECT DISTINCT order_id, product_id FROM dl JOIN o USING (order_id)),
s AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT product_a, product_b, orders, sa.n AS orders_a, sb.n AS orders_b,
       orders * (SELECT count(*) FROM o) / (sa.n * sb.n) AS lift
FROM p JOIN s sa ON sa.product_id = product_a JOIN s sb ON sb.product_id = product_b
"""

MATCH_PAYMENTS_SQL = "WITH " + _DEDUPE_CTE + """,
o AS (SELECT order_id, lower(trim(arg_min(status, (order_ts_utc, txn_id)))) AS status,
             sum(qty * unit_price * (1 - discount)) AS total FROM dl GROUP BY 1),
w AS (SELECT order_id, sum(qty * unit_price * (1 - discount)) AS owed FROM kept GROUP BY 1),
p AS (SELECT DISTINCT ON (pmt_ref) order_id, amount_reported AS amount FROM payment_export),
a AS (SELECT order_id, count(*) AS payments, sum(amount) AS paid FROM p GROUP BY 1),
d AS (SELECT order_id, CASE WHEN status IN ('cancelled', 'canceled') THEN 0
             WHEN EXISTS (SELECT 1 FROM p WHERE p.order_id = o.order_id AND abs(amount - total) <= 0.01) THEN total
             ELSE owed END AS due FROM o JOIN w USING (order_id)),
m AS (SELECT order_id, coalesce(payments, 0) AS payments, coalesce(due, 0) AS due, coalesce(paid, 0) AS paid,
             coalesce(paid, 0) - coalesce(due, 0) AS difference, due IS NOT NULL AS known
      FROM d FULL JOIN a USING (order_id))
SELECT * EXCLUDE known, CASE WHEN NOT known THEN 'unknown_order' WHEN abs(difference) < 0.01 THEN 'settled'
       WHEN payments = 0 THEN 'unpaid' WHEN difference > 0 THEN 'overpaid' ELSE 'underpaid' END AS outcome FROM m
"""

MERCHANT_SCORECARD_SQL = "WITH " + _DEDUPE_CTE + """,
o AS (SELECT order_id, min(order_ts_utc) AS order_ts, arg_min(merchant_id, (order_ts_utc, txn_id)) AS merchant_id,
             lower(trim(arg_min(status, (order_ts_utc, txn_id)))) AS status,
             sum(qty * unit_price * (1 - discount)) AS value FROM kept GROUP BY 1),
a AS (SELECT order_id, min(changed_at) AS arrived FROM order_status_log
      WHERE lower(trim(status)) = 'delivered' GROUP BY 1),
q AS (SELECT merchant_id, CAST(date_trunc('quarter', order_ts) AS DATE) AS quarter, count(*) AS orders,
             count(*) FILTER (status = 'delivered') AS delivered,
             coalesce(sum(value) FILTER (status = 'delivered'), 0) AS sales,
             100.0 * count(*) FILTER (status IN ('cancelled', 'canceled')) / count(*) AS cancelled_pct,
             100.0 * count(*) FILTER (status = 'delivered' AND order_id IN (SELECT order_id FROM return_log))
                 / nullif(count(*) FILTER (status = 'delivered'), 0) AS returned_pct,
             quantile_cont(epoch_us(arrived - order_ts) / 86400e6, 0.5) FILTER (status = 'delivered') AS median_days
      FROM o LEFT JOIN a USING (order_id) GROUP BY ALL)
SELECT q.*, CASE WHEN p.sales > 0 THEN 100 * (q.sales - p.sales) / p.sales END AS growth_pct
FROM q LEFT JOIN q p ON p.merchant_id = q.merchant_id AND p.quarter = q.quarter - INTERVAL 3 MONTH
"""

PRICE_HISTORY_SQL = """
WITH m AS (SELECT product_id, order_ts_utc AS t, arg_max(unit_price, txn_id) AS unit_price,
                  count(DISTINCT txn_id) AS n FROM raw_transactions WHERE unit_price > 0 GROUP BY ALL),
c AS (SELECT *, unit_price IS DISTINCT FROM lag(unit_price) OVER (PARTITION BY product_id ORDER BY t) AS begins FROM m),
g AS (SELECT *, sum(begins::INT) OVER (PARTITION BY product_id ORDER BY t) AS period FROM c),
p AS (SELECT product_id, period, min(t) AS valid_from, any_value(unit_price) AS unit_price,
             CAST(sum(n) AS BIGINT) AS lines FROM g GROUP BY ALL)
SELECT product_id, valid_from, lead(valid_from) OVER (PARTITION BY product_id ORDER BY period) AS valid_to,
       unit_price, lines FROM p
"""

REVENUE_BRIDGE_SQL = "WITH " + _DEDUPE_CTE + f""",
c AS (SELECT legacy_id AS merchant_id, arg_min({sql_clean_category("category")}, merchant_key) AS category
      FROM merchant_extract GROUP BY 1),
s AS (SELECT category, product_id, CAST(date_trunc('quarter', order_ts_utc) AS DATE) AS quarter,
             sum(qty * unit_price * (1 - discount)) AS sales, sum(qty) AS units
      FROM kept LEFT JOIN c USING (merchant_id) WHERE lower(trim(status)) = 'delivered' AND qty >= 1 GROUP BY ALL),
b AS (SELECT coalesce(n.quarter, CAST(o.quarter + INTERVAL 3 MONTH AS DATE)) AS quarter,
             CASE WHEN n.quarter IS NULL THEN o.category ELSE n.category END AS category,
             n.sales AS s1, n.units AS u1, o.sales AS s0, o.units AS u0
      FROM s n FULL JOIN s o ON n.category IS NOT DISTINCT FROM o.category AND n.product_id = o.product_id
           AND n.quarter = CAST(o.quarter + INTERVAL 3 MONTH AS DATE))
SELECT quarter, category, coalesce(sum(s1), 0) AS sales, coalesce(sum(s0), 0) AS previous_sales,
       coalesce(sum((s1 / u1 - s0 / u0) * u1), 0) AS price_effect, coalesce(sum((u1 - u0) * s0 / u0), 0) AS volume_effect,
       coalesce(sum(s1) FILTER (u0 IS NULL), 0) AS gained, coalesce(-sum(s0) FILTER (u1 IS NULL), 0) AS lost
FROM b WHERE quarter <= (SELECT max(quarter) FROM s) GROUP BY ALL
"""


def merchant_settlement(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Monthly payout statements, written as a table under ``target``, which a rerun replaces."""
    t = Tables(spark, root)
    target = target or scratch_path(spark, "settlement", unique=True)
    orders = order_values(dedupe_retried_orders(t.lines)["kept"]).checkpoint()
    c.merchant_settlement(orders, t.returns, q.flagged_merchants(t.lines, t.payments)).write.mode(
        "overwrite").parquet(target)
    return spark.read.parquet(target)


def customer_features(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Training table of monthly customer features, written under ``target`` by snapshot."""
    t = Tables(spark, root)
    target = target or scratch_path(spark, "features", unique=True)
    features = c.customer_features(t.lines, t.returns)
    features.hint("rebalance", "snapshot").write.mode("overwrite").partitionBy("snapshot").parquet(target)
    return spark.read.schema(features.schema).parquet(target).select(*features.columns)


def channel_value(spark: SparkSession, root: str) -> DataFrame:
    """What a customer of each acquisition channel has brought in by each month of age."""
    lines = Tables(spark, root).lines
    return c.channel_value(lines, order_values(lines))


def campaign_repeat_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of each campaign's buyers who buy again within 90 days."""
    t = Tables(spark, root)
    return c.campaign_repeat_rate(t.promos, order_values(t.lines))


def day_completeness(spark: SparkSession, root: str) -> DataFrame:
    """How long after an order day its lines keep arriving."""
    return c.day_completeness(Tables(spark, root).lines)


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Which products are bought in the same order more often than by chance, for bundles and recommendations."""
    return c.bought_together(Tables(spark, root).lines)


def match_payments(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every order with what it owes and what was paid, written as a table under ``target``, which a rerun replaces."""
    t = Tables(spark, root)
    target = target or scratch_path(spark, "receivables", unique=True)
    c.match_payments(t.lines, t.payments).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def merchant_scorecard(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Quarterly review of all merchants, written as a table under ``target``, which a rerun replaces."""
    t = Tables(spark, root)
    target = target or scratch_path(spark, "scorecard", unique=True)
    orders = order_values(dedupe_retried_orders(t.lines)["kept"])
    c.merchant_scorecard(orders, t.returns, t["order_status_log"]).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def price_history(spark: SparkSession, root: str) -> DataFrame:
    """The price of every product at any time, to check lines against the price of their day."""
    return pricing.price_history(Tables(spark, root).lines)


def revenue_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Why each category's delivered revenue changed from quarter to quarter."""
    t = Tables(spark, root)
    return pricing.revenue_bridge(dedupe_retried_orders(t.lines)["kept"], t.merchants)


def predict_purchases(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Chance of every customer to buy within 90 days, for a past month as a test and for today.

    The test month is rated by a model that only saw labels complete by then.
    Today's customers are rated by one that learned from all labelled months.
    ``target`` gets the features, that last model, a report on the test and the
    ratings; a rerun replaces them.  Raises ValueError if no snapshot lies 90
    days before the test month.
    """
    t = Tables(spark, root)
    target = target or scratch_path(spark, "purchases", unique=True)
    labelled = c.snapshot_days(t.lines)
    today = t.lines.agg(F.date_add(F.max("order_ts_utc").cast("date"), 1).alias("day")).first()["day"]
    c.customer_features(t.lines, t.returns, snapshots=[*labelled, today]).withColumn(
        "buys_next_90d", F.when(F.col("snapshot") != F.lit(today), F.col("buys_next_90d"))).write.mode(
        "overwrite").parquet(f"{target}/features")
    features = spark.read.parquet(f"{target}/features")
    test = features.where("buys_next_90d is not null").agg(F.max("snapshot").alias("day")).first()["day"]
    if test is None:
        raise ValueError("no snapshot is old enough to learn from")
    before = propensity.fit_purchases(features.where(F.col("snapshot") <= F.date_sub(F.lit(test), c.WINDOW_DAYS)))
    model = propensity.fit_purchases(features)
    model.write().overwrite().save(f"{target}/model")
    tested = propensity.rate_purchases(before, features.where(F.col("snapshot") == F.lit(test)))
    rated = propensity.rate_purchases(model, features.where(F.col("snapshot") == F.lit(today)))
    tested.unionByName(rated).write.mode("overwrite").parquet(f"{target}/ratings")
    ratings = spark.read.parquet(f"{target}/ratings")
    propensity.rating_report(ratings).write.mode("overwrite").parquet(f"{target}/report")
    return ratings
