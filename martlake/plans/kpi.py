"""KPI jobs: quarterly board metrics and the scorecard.

Each job takes a session and the folder holding the exports.  The ``*_SQL``
constants state the same results in DuckDB SQL over views named like the
source tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlake.operators import kpi as k
from martlake.operators.orders import order_values
from martlake.plans.explore import ORDER_VALUES_CTE
from martlake.session import scratch_path
from martlake.sources.exports import Tables

_Q = ORDER_VALUES_CTE + """,
o AS (SELECT *, CAST(date_trunc('quarter', order_ts) AS DATE) AS quarter FROM ov),
d AS (SELECT * FROM o WHERE status = 'delivered')
"""

KPI_GMV_SQL = "WITH " + _Q + """,
g AS (SELECT quarter, coalesce(sum(value) FILTER (WHERE status = 'delivered'), 0.0) AS gmv,
             sum(value) AS all_status,
             coalesce(sum(value) FILTER (WHERE status = 'delivered'
                       AND order_id IN (SELECT order_id FROM return_log)), 0.0) AS returned_value
      FROM o GROUP BY 1)
SELECT quarter, gmv, all_status,
       CASE WHEN gmv = 0 THEN 0.0 ELSE 100.0 * (all_status - gmv) / gmv END AS inflation_pct,
       returned_value, CASE WHEN gmv = 0 THEN 0.0 ELSE 100.0 * returned_value / gmv END AS returned_pct
FROM g
"""

KPI_NET_REVENUE_SQL = "WITH " + _Q + """
SELECT quarter, 0.11 * coalesce(sum(value) FILTER (WHERE status = 'delivered'), 0.0) AS net_revenue
FROM o GROUP BY 1
"""

KPI_ORDERS_AND_BUYERS_SQL = "WITH " + _Q + """
SELECT quarter, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS active_buyers
FROM d GROUP BY 1
"""

KPI_AOV_SQL = "WITH " + _Q + """,
a AS (SELECT quarter, avg(value) FILTER (WHERE coalesce(merchant_id <> 'M0007', true)) AS aov,
             quantile_cont(value, 0.5) FILTER (WHERE coalesce(merchant_id <> 'M0007', true))
               AS median_value,
             avg(value) AS naive_aov FROM d GROUP BY 1)
SELECT *, 100.0 * (naive_aov - aov) / aov AS distortion_pct FROM a
"""

KPI_RETURN_RATE_SQL = "WITH " + _Q + """,
r AS (SELECT order_id, count(*) AS n FROM return_log GROUP BY 1),
j AS (SELECT o.quarter, o.status, coalesce(r.n, 0) AS n FROM o LEFT JOIN r USING (order_id)),
g AS (SELECT quarter, sum(n) AS returns, count(*) FILTER (WHERE status = 'delivered') AS delivered,
             sum(n) FILTER (WHERE status = 'delivered') AS rd, count(*) AS allo FROM j GROUP BY 1)
SELECT quarter, CAST(returns AS BIGINT) AS returns, delivered,
       CASE WHEN delivered = 0 THEN 0.0 ELSE 100.0 * rd / delivered END AS return_rate_pct,
       CASE WHEN allo = 0 THEN 0.0 ELSE 100.0 * returns / allo END AS naive_rate_pct
FROM g
"""

KPI_REPEAT_RATE_SQL = "WITH " + _Q + """,
c AS (SELECT quarter, customer_id, count(DISTINCT order_id) AS n FROM d GROUP BY ALL)
SELECT quarter, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeaters,
       100.0 * count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_pct
FROM c GROUP BY 1
"""

KPI_MERCHANT_CONCENTRATION_SQL = "WITH " + _Q + """,
m AS (SELECT quarter, merchant_id, sum(value) AS gmv FROM d GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY quarter ORDER BY gmv DESC, merchant_id)
                     AS INT) AS rank,
             100.0 * gmv / sum(gmv) OVER (PARTITION BY quarter) AS share_pct FROM m)
SELECT quarter, rank, merchant_id, gmv, share_pct,
       sum(share_pct) FILTER (WHERE rank <= 10) OVER (PARTITION BY quarter) AS top10_pct
FROM r WHERE rank <= 15
"""

KPI_MONTHLY_TREND_SQL = "WITH " + ORDER_VALUES_CTE + """,
m AS (SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month, sum(value) AS gmv
      FROM ov WHERE status = 'delivered' GROUP BY 1),
s AS (SELECT arg_max(month, (gmv, -epoch(month))) AS top, max(gmv) AS mx,
             avg(gmv) FILTER (WHERE month(month) NOT IN (11, 12)) AS base FROM m)
SELECT month, gmv, month(month) IN (11, 12) AS is_peak_season, month = top AS is_top,
       mx / base AS peak_ratio FROM m, s
"""


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return order_values(Tables(spark, root).lines)


def kpi_gmv(spark: SparkSession, root: str) -> DataFrame:
    return k.kpi_gmv(_orders(spark, root), Tables(spark, root).returns)


def kpi_net_revenue(spark: SparkSession, root: str) -> DataFrame:
    return k.kpi_net_revenue(kpi_gmv(spark, root))


def kpi_orders_and_buyers(spark: SparkSession, root: str) -> DataFrame:
    return k.kpi_orders_and_buyers(_orders(spark, root))


def kpi_aov(spark: SparkSession, root: str) -> DataFrame:
    return k.kpi_aov(_orders(spark, root))


def kpi_return_rate(spark: SparkSession, root: str) -> DataFrame:
    return k.kpi_return_rate(_orders(spark, root), Tables(spark, root).returns)


def kpi_repeat_rate(spark: SparkSession, root: str) -> DataFrame:
    return k.kpi_repeat_rate(_orders(spark, root))


def kpi_merchant_concentration(spark: SparkSession, root: str) -> DataFrame:
    return k.kpi_merchant_concentration(_orders(spark, root))


def kpi_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return k.kpi_monthly_trend(_orders(spark, root))


def _scorecard(spark: SparkSession, orders: DataFrame, returns: DataFrame,
               target: str) -> DataFrame:
    # Every metric reads the order table, so it is built once; the card (eight
    # rows) is materialised so the JSON write and the caller share one result.
    orders = orders.checkpoint(eager=True)
    card = k.kpi_scorecard(orders, returns).checkpoint(eager=True)
    card.orderBy("position").write.mode("overwrite").json(target)
    return card.select("metric", "value", "prior", "change", "status")


def kpi_scorecard(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Eight board metrics for the last quarter against the prior one.

    The full tiles (quarter, value, prior, change, status and definition)
    are written as JSON under ``target``.
    """
    target = target or scratch_path(spark, "scorecard", "raw", unique=True)
    return _scorecard(spark, _orders(spark, root), Tables(spark, root).returns, target)


def kpi_scorecard_deduplicated(spark: SparkSession, root: str,
                               target: str | None = None) -> DataFrame:
    """The scorecard on orders rebuilt after removing retried order copies."""
    from martlake.operators.forecast import dedupe_retried_orders
    t = Tables(spark, root)
    kept = dedupe_retried_orders(t.lines)["kept"]
    target = target or scratch_path(spark, "scorecard", "deduplicated", unique=True)
    return _scorecard(spark, order_values(kept), t.returns, target)
