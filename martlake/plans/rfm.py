"""RFM jobs: customer base, scores, segments and the retention views built on them.

Each job takes a session and the folder holding the exports.  The ``*_SQL``
constants state the same results in DuckDB SQL over views named like the
source tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlake.operators import rfm as r
from martlake.operators.orders import order_values
from martlake.plans.explore import ORDER_VALUES_CTE
from martlake.session import written
from martlake.sources.exports import Tables

_SEGMENTS_CTE = """segs AS (SELECT *, CASE
    WHEN r_score >= 4 AND fm_score >= 4 THEN 'Champions'
    WHEN r_score <= 2 AND m_score >= 4 THEN 'Can''t Lose Them'
    WHEN r_score <= 2 AND fm_score >= 3 THEN 'At Risk'
    WHEN fm_score >= 4 THEN 'Loyal Customers'
    WHEN r_score >= 4 AND f_score <= 1 THEN 'New Customers'
    WHEN r_score >= 3 AND fm_score >= 2 THEN 'Potential Loyalist'
    WHEN r_score >= 3 AND fm_score <= 2 THEN 'Promising'
    WHEN r_score = 3 THEN 'Need Attention'
    WHEN r_score = 2 THEN 'About to Sleep'
    WHEN r_score <= 2 AND fm_score <= 2 THEN 'Hibernating'
    ELSE 'Lost' END AS segment FROM seg)"""

RFM_CTE = ORDER_VALUES_CTE + """,
base AS (SELECT customer_id,
                CAST(floor(epoch_us(TIMESTAMP '2026-07-01 00:00:00' - max(order_ts)) / 86400e6)
                     AS BIGINT) AS recency_days,
                count(DISTINCT order_id) AS frequency, sum(value) AS monetary
         FROM ov WHERE status = 'delivered' GROUP BY 1),
edges AS (SELECT quantile_cont(CAST(recency_days AS DOUBLE), 0.2) AS r1,
                 quantile_cont(CAST(recency_days AS DOUBLE), 0.4) AS r2,
                 quantile_cont(CAST(recency_days AS DOUBLE), 0.6) AS r3,
                 quantile_cont(CAST(recency_days AS DOUBLE), 0.8) AS r4,
                 quantile_cont(monetary, 0.2) AS m1, quantile_cont(monetary, 0.4) AS m2,
                 quantile_cont(monetary, 0.6) AS m3, quantile_cont(monetary, 0.8) AS m4,
                 count(*) AS n FROM base),
sc AS (SELECT b.*,
              CAST(5 - ((r1 < recency_days)::INT + (r2 < recency_days)::INT
                        + (r3 < recency_days)::INT + (r4 < recency_days)::INT) AS INT) AS r_score,
              CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ceil(5.0 * (row_number() OVER (
                   ORDER BY frequency, customer_id) - 1) / (n - 1))) END AS INT) AS f_score,
              CAST(1 + (m1 < monetary)::INT + (m2 < monetary)::INT + (m3 < monetary)::INT
                   + (m4 < monetary)::INT AS INT) AS m_score
       FROM base b, edges),
seg AS (SELECT *, CAST(ceil((f_score + m_score) / 2.0) AS INT) AS fm_score FROM sc),
""" + _SEGMENTS_CTE

RFM_BASE_SQL = "WITH " + RFM_CTE + " SELECT * FROM base"

RFM_HISTOGRAMS_SQL = "WITH " + RFM_CTE + """,
v AS (UNPIVOT (SELECT recency_days::DOUBLE AS recency_days, frequency::DOUBLE AS frequency, monetary FROM base)
      ON recency_days, frequency, monetary INTO NAME measure VALUE v),
r AS (SELECT measure, min(v) - if(min(v) = max(v), 0.5, 0) AS lo, max(v) + if(min(v) = max(v), 0.5, 0) AS hi
      FROM v GROUP BY 1),
c AS (SELECT measure, least(40, 1 + floor(40 * (v - lo) / (hi - lo))) AS bin, count(*) AS n
      FROM v JOIN r USING (measure) GROUP BY ALL),
b AS (SELECT *, CAST(unnest(range(1, 41)) AS INT) AS bin FROM r)
SELECT measure, b.bin, lo + (b.bin - 1) * (hi - lo) / 40 AS lower, lo + b.bin * (hi - lo) / 40 AS upper,
       coalesce(n, 0) AS customers FROM b LEFT JOIN c USING (measure, bin)
"""

RFM_SCORES_SQL = "WITH " + RFM_CTE + """
SELECT customer_id, r_score, f_score, m_score, fm_score FROM seg
"""

RFM_SEGMENTS_SQL = "WITH " + RFM_CTE + """
SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score, fm_score, segment
FROM segs
"""

SEGMENT_SUMMARY_SQL = "WITH " + RFM_CTE + """
SELECT segment, count(*) AS customers, sum(monetary) AS revenue, avg(monetary) AS mean_value,
       avg(recency_days) AS mean_recency, avg(frequency) AS mean_frequency,
       100.0 * count(*) / (SELECT count(*) FROM segs) AS customer_pct,
       100.0 * sum(monetary) / (SELECT sum(monetary) FROM segs) AS revenue_pct
FROM segs GROUP BY 1
"""

CUSTOMER_CONCENTRATION_SQL = "WITH " + RFM_CTE + """,
k AS (SELECT customer_id, monetary,
             row_number() OVER (ORDER BY round(monetary, 6) DESC, customer_id) AS rank,
             sum(monetary) OVER (ORDER BY round(monetary, 6) DESC, customer_id
                                 ROWS UNBOUNDED PRECEDING) AS cum,
             sum(monetary) OVER () AS tot, count(*) OVER () AS n FROM base),
t AS (SELECT coalesce(sum(monetary) FILTER (WHERE rank <= floor(0.05 * n)), 0.0) AS top_value FROM k)
SELECT customer_id, rank, 100.0 * rank / n AS cum_customer_pct, 100.0 * cum / tot AS cum_revenue_pct,
       top_value, 100.0 * top_value / tot AS top_pct
FROM k, t
"""

RF_GRID_SQL = "WITH " + RFM_CTE + """,
cells AS (SELECT CAST(r AS INT) AS r_score, CAST(f AS INT) AS f_score
          FROM range(1, 6) a(r), range(1, 6) b(f)),
c AS (SELECT r_score, f_score, count(*) AS customers FROM seg GROUP BY ALL)
SELECT r_score, f_score, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) AS code,
       coalesce(customers, 0) AS customers
FROM cells LEFT JOIN c USING (r_score, f_score)
"""

SEGMENT_CHANNEL_MIX_SQL = "WITH " + RFM_CTE + """,
ch AS (SELECT customer_id, max(cust_channel) AS channel FROM raw_transactions GROUP BY 1),
allch AS (SELECT DISTINCT cust_channel AS channel FROM raw_transactions),
grid AS (SELECT DISTINCT s.segment, a.channel FROM segs s, allch a),
c AS (SELECT segment, channel, count(*) AS customers FROM segs LEFT JOIN ch USING (customer_id)
      GROUP BY ALL),
g AS (SELECT grid.segment, grid.channel, coalesce(c.customers, 0) AS customers FROM grid
      LEFT JOIN c ON grid.segment = c.segment AND grid.channel IS NOT DISTINCT FROM c.channel)
SELECT segment, channel, customers,
       100.0 * customers / sum(customers) OVER (PARTITION BY segment) AS share_pct
FROM g
"""

PROMO_COHORT_REACTIVATION_SQL = "WITH " + RFM_CTE + """,
s AS (SELECT *, customer_id IN (SELECT customer_id FROM promo_enrollment) AS enrolled FROM segs)
SELECT enrolled, count(*) AS customers,
       100.0 * count(*) FILTER (WHERE r_score >= 4) / count(*) AS active_pct,
       avg(monetary) AS mean_value, count(*) FILTER (WHERE r_score <= 2) AS lapsed,
       coalesce(sum(monetary) FILTER (WHERE r_score <= 2), 0.0) AS lapsed_value
FROM s GROUP BY 1
"""

SEGMENT_MOVES_SQL = "WITH " + ORDER_VALUES_CTE + f""",
d AS (SELECT * FROM ov WHERE status = 'delivered'),
t AS (SELECT unnest(range(date_trunc('month', (SELECT min(order_ts) FROM d))::TIMESTAMP + INTERVAL 1 MONTH,
                          TIMESTAMP '2026-07-02 00:00:00', INTERVAL 1 MONTH)) AS s),
base AS (SELECT s, customer_id, floor(epoch_us(s - max(order_ts)) / 86400e6) AS recency_days, count(*) AS frequency,
                sum(value) AS monetary FROM t JOIN d ON order_ts < s GROUP BY s, customer_id),
edges AS (SELECT s, quantile_cont(recency_days::DOUBLE, [0.2, 0.4, 0.6, 0.8]) AS re,
                 quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS me, count(*) AS n FROM base GROUP BY 1),
sc AS (SELECT s, customer_id, monetary, 5 - len(list_filter(re, lambda e: e < recency_days - 1e-6)) AS r_score,
              CASE WHEN n = 1 THEN 1 ELSE greatest(1, ceil(5.0 * (row_number() OVER (
                   PARTITION BY s ORDER BY frequency, customer_id) - 1) / (n - 1))) END AS f_score,
              1 + len(list_filter(me, lambda e: e < monetary - 1e-6)) AS m_score FROM base JOIN edges USING (s)),
seg AS (SELECT *, ceil((f_score + m_score) / 2) AS fm_score FROM sc),
{_SEGMENTS_CTE},
f AS (SELECT s, segment, monetary, lag(segment) OVER (PARTITION BY customer_id ORDER BY s) AS from_segment FROM segs)
SELECT CAST(s AS DATE) AS snapshot, from_segment, segment AS to_segment, count(*) AS customers, sum(monetary) AS value
FROM f GROUP BY ALL
"""


def _segments(t: Tables) -> DataFrame:
    return r.rfm_segments(r.rfm_scores(r.rfm_base(order_values(t.lines))))


def rfm_base(spark: SparkSession, root: str) -> DataFrame:
    return r.rfm_base(order_values(Tables(spark, root).lines))


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    return r.rfm_scores(rfm_base(spark, root)).select(
        "customer_id", "r_score", "f_score", "m_score", "fm_score")


def rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    return _segments(Tables(spark, root))


def segment_summary(spark: SparkSession, root: str) -> DataFrame:
    return r.segment_summary(_segments(Tables(spark, root)))


def customer_concentration(spark: SparkSession, root: str) -> DataFrame:
    return r.customer_concentration(rfm_base(spark, root))


def rf_grid(spark: SparkSession, root: str) -> DataFrame:
    return r.rf_grid(r.rfm_scores(rfm_base(spark, root)))


def segment_channel_mix(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return r.segment_channel_mix(_segments(t), t.lines)


def promo_cohort_reactivation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return r.cohort_reactivation(_segments(t), t.promos)


def segment_recovery(spark: SparkSession, root: str, label: str = "cust_region") -> DataFrame:
    """Row-normalised crosstab of a customer attribute (default region) against segments."""
    t = Tables(spark, root)
    labels = r.customer_attribute(t.lines, label, "label")
    return r.segment_recovery(_segments(t), labels, "label")


def retention_priorities(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    orders = written(order_values(t.lines).select("order_id", "order_ts", "customer_id", "status", "value"), "orders")
    base = written(r.rfm_base(orders), "rfm_base")
    segments = r.rfm_segments(r.rfm_scores(base))
    return r.retention_priorities(segments, base, orders, t.returns, t.lines, t.promos)


def rfm_histograms(spark: SparkSession, root: str) -> DataFrame:
    """How recency, frequency and spend are spread over customers."""
    base = r.rfm_base(order_values(Tables(spark, root).lines)).checkpoint()
    return r.measure_histograms(base, ("recency_days", "frequency", "monetary"))


def segment_moves(spark: SparkSession, root: str) -> DataFrame:
    """Monthly moves of customers between segments, to see which valuable ones are slipping away."""
    base = r.monthly_base(order_values(Tables(spark, root).lines)).checkpoint()
    return r.segment_moves(r.rfm_segments(r.rfm_scores(base, by=("snapshot",), tolerance=1e-6)))
