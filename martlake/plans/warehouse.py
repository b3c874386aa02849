"""Warehouse jobs: raw exports to a queryable star schema and its reports.

Each job takes a session and the folder holding the exports and returns a
lazy DataFrame.  ``build_star_schema`` writes the star as named tables.
The ``*_SQL`` constants state the same results in DuckDB SQL over views
named like the source tables; the test suite compares the two.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions.columns import CANONICAL_CATEGORIES, CATEGORY_MAP, clean_status
from martlake.operators import warehouse as wh
from martlake.session import scratch_path
from martlake.sources.exports import Tables, checked_exports, ingest_raw_exports
from martlake.sources.lake import write_order_lake as _write_lake

# ---------------------------------------------------------------- SQL helpers

_CASE_CATEGORY = "CASE lower(trim({c})) " + " ".join(
    f"WHEN '{k}' THEN '{v}'" for k, v in CATEGORY_MAP.items()) + " END"


def sql_clean_category(c: str) -> str:
    """DuckDB expression for the category clean-up."""
    return f"coalesce({_CASE_CATEGORY.format(c=c)}, trim({c}))"


CANONICAL_SQL_LIST = ", ".join(f"'{c}'" for c in CANONICAL_CATEGORIES)

CROSSWALK_CTE = """
ids AS (SELECT DISTINCT customer_id, cust_signup_ts, cust_channel, cust_region
        FROM raw_transactions WHERE cust_signup_ts IS NOT NULL),
canon AS (SELECT cust_signup_ts, cust_channel, cust_region, min(customer_id) AS canonical_id
          FROM ids GROUP BY ALL),
xw AS (SELECT i.customer_id AS raw_customer_id, c.canonical_id, i.cust_signup_ts AS signup_ts,
              i.cust_channel AS channel, i.cust_region AS region
       FROM ids i JOIN canon c ON i.cust_signup_ts = c.cust_signup_ts
        AND i.cust_channel IS NOT DISTINCT FROM c.cust_channel
        AND i.cust_region IS NOT DISTINCT FROM c.cust_region)
"""

FACT_CTE = CROSSWALK_CTE + """,
dl AS (SELECT * FROM raw_transactions QUALIFY row_number() OVER (PARTITION BY txn_id) = 1),
prod AS (SELECT product_id, min(catalog_price) AS catalog_price FROM product_export GROUP BY 1),
fact AS (
  SELECT d.txn_id, d.order_id, d.order_ts_utc AS order_ts, CAST(d.order_ts_utc AS DATE) AS date_key,
         lower(trim(d.status)) AS status, x.canonical_id AS customer_id, d.merchant_id,
         p.product_id, d.qty, d.unit_price, p.catalog_price,
         round(d.unit_price - p.catalog_price, 2) AS price_gap, d.discount,
         round(d.qty * d.unit_price * (1 - d.discount), 2) AS net_amount,
         p.product_id IS NULL AS is_orphan_product, x.canonical_id IS NULL AS is_orphan_customer
  FROM dl d
  LEFT JOIN xw x ON d.customer_id = x.raw_customer_id AND d.cust_signup_ts = x.signup_ts
       AND d.cust_channel IS NOT DISTINCT FROM x.channel
       AND d.cust_region IS NOT DISTINCT FROM x.region
  LEFT JOIN prod p ON d.product_id = p.product_id)
"""

MERCHANT_DIM_CTE = f"""
mdim AS (SELECT row_number() OVER (ORDER BY legacy_id, merchant_key) AS merchant_sk,
                legacy_id AS merchant_id, merchant_key AS source_key,
                {sql_clean_category('category')} AS category, tier,
                TRY_CAST(substr(trim(onboarded), 1, 10) AS DATE) AS onboarded_at
         FROM merchant_extract)
"""

MERCHANT_DIMENSION_SQL = "WITH " + MERCHANT_DIM_CTE + " SELECT * FROM mdim"

CUSTOMER_CROSSWALK_SQL = "WITH " + CROSSWALK_CTE + " SELECT * FROM xw"

CUSTOMER_DIMENSION_SQL = "WITH " + CROSSWALK_CTE + """,
g AS (SELECT canonical_id AS customer_id, signup_ts, channel, region, count(*) AS merged_source_ids
      FROM xw GROUP BY ALL)
SELECT row_number() OVER (ORDER BY customer_id, signup_ts, channel NULLS FIRST, region NULLS FIRST)
       AS customer_sk, * FROM g
"""

PRODUCT_DIMENSION_SQL = """
SELECT row_number() OVER (ORDER BY product_id) AS product_sk, product_id,
       min(merchant_id) AS merchant_id, min(catalog_price) AS catalog_price
FROM product_export GROUP BY product_id
"""

DATE_DIMENSION_SQL = """
WITH b AS (SELECT min(CAST(order_ts_utc AS DATE)) AS lo, max(CAST(order_ts_utc AS DATE)) AS hi
           FROM raw_transactions),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_key FROM b)
SELECT date_key, year(date_key) AS year, month(date_key) AS month,
       strftime(date_key, '%B') AS month_name, dayofweek(date_key) AS dow,
       dayofweek(date_key) IN (0, 6) AS is_weekend, month(date_key) = 11 AS is_november
FROM d
"""

CLEAN_PAYMENTS_SQL = """
WITH r AS (SELECT order_id, max(cust_region) AS region FROM raw_transactions GROUP BY 1)
SELECT p.pmt_ref, p.order_id, p.method, p.amount_reported,
       CASE WHEN r.region = 'PH' THEN p.paid_at + INTERVAL 8 HOUR ELSE p.paid_at END AS paid_ts_utc
FROM payment_export p LEFT JOIN r USING (order_id)
"""

FACT_ORDER_LINES_SQL = "WITH " + FACT_CTE + " SELECT * FROM fact"

LINEAGE_COUNTS_SQL = "WITH " + FACT_CTE + f"""
SELECT (SELECT count(*) FROM raw_transactions) AS raw_rows,
       count(*) AS fact_rows,
       count(*) FILTER (WHERE is_orphan_product) AS orphan_product_rows,
       count(*) FILTER (WHERE is_orphan_customer) AS orphan_customer_rows,
       100.0 * count(*) FILTER (WHERE is_orphan_product) / count(*) AS orphan_product_pct,
       100.0 * count(*) FILTER (WHERE is_orphan_customer) / count(*) AS orphan_customer_pct,
       (SELECT count(DISTINCT customer_id) FROM raw_transactions) AS raw_customer_ids,
       (SELECT count(DISTINCT canonical_id) FROM xw) AS canonical_customers,
       (SELECT count(DISTINCT category_raw) FROM raw_transactions) AS raw_labels,
       (SELECT count(DISTINCT {sql_clean_category('category_raw')}) FROM raw_transactions)
         AS clean_labels
FROM fact
"""

REVENUE_BY_CATEGORY_SQL = "WITH " + FACT_CTE + "," + MERCHANT_DIM_CTE + """
SELECT m.category, round(sum(f.net_amount), 2) AS revenue
FROM fact f JOIN mdim m USING (merchant_id)
WHERE NOT f.is_orphan_product AND f.status <> 'cancelled'
GROUP BY 1
"""

TOP_MERCHANTS_SQL = "WITH " + FACT_CTE + "," + MERCHANT_DIM_CTE + """,
g AS (SELECT f.merchant_id, m.category, m.tier, round(sum(f.net_amount), 2) AS revenue
      FROM fact f JOIN mdim m USING (merchant_id)
      WHERE NOT f.is_orphan_product AND f.status <> 'cancelled' GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, merchant_id) AS INT) AS rank, *
FROM g QUALIFY rank <= 6
"""

RECONCILE_PAYMENTS_SQL = "WITH " + FACT_CTE + """,
mo AS (SELECT order_id, sum(net_amount) AS modelled,
              arg_min(merchant_id, (order_ts, txn_id)) AS merchant_id FROM fact GROUP BY 1),
rp AS (SELECT order_id, sum(amount_reported) AS reported FROM
         (SELECT * FROM payment_export QUALIFY row_number() OVER (PARTITION BY pmt_ref) = 1)
       GROUP BY 1),
pm AS (SELECT merchant_id, round(sum(reported), 2) AS reported, round(sum(modelled), 2) AS modelled
       FROM mo JOIN rp USING (order_id) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY round(abs(reported - modelled), 2) DESC, merchant_id) AS INT)
       AS rank, merchant_id, reported, modelled, round(abs(reported - modelled), 2) AS gap
FROM pm QUALIFY rank <= 8
"""

RAW_VS_MODELED_SQL = "WITH " + FACT_CTE + f""",
hdr AS (SELECT order_id, min(order_ts_utc) AS order_ts FROM raw_transactions GROUP BY 1),
r AS (SELECT order_id, max(cust_region) AS region FROM raw_transactions GROUP BY 1),
cp AS (SELECT p.order_id, CASE WHEN r.region = 'PH' THEN p.paid_at + INTERVAL 8 HOUR
                              ELSE p.paid_at END AS paid_ts_utc
       FROM payment_export p LEFT JOIN r USING (order_id))
SELECT 'label_count' AS measure,
       CAST((SELECT count(DISTINCT category_raw) FROM raw_transactions) AS DOUBLE) AS naive,
       CAST((SELECT count(DISTINCT {sql_clean_category('category_raw')}) FROM raw_transactions)
            AS DOUBLE) AS modelled
UNION ALL SELECT 'customer_count',
       (SELECT count(DISTINCT customer_id) FROM raw_transactions),
       (SELECT count(DISTINCT canonical_id) FROM xw)
UNION ALL SELECT 'wrong_key_rows',
       (SELECT count(*) FROM raw_transactions t JOIN merchant_extract m ON m.merchant_key = t.merchant_id),
       (SELECT count(*) FROM raw_transactions t JOIN merchant_extract m ON m.legacy_id = t.merchant_id)
UNION ALL SELECT 'negative_latency_payments',
       (SELECT count(*) FROM payment_export p JOIN hdr USING (order_id) WHERE p.paid_at < hdr.order_ts),
       (SELECT count(*) FROM cp JOIN hdr USING (order_id) WHERE cp.paid_ts_utc < hdr.order_ts)
UNION ALL SELECT 'revenue_non_cancelled',
       (SELECT sum(qty * unit_price * (1 - discount)) FROM raw_transactions),
       (SELECT sum(qty * unit_price * (1 - discount)) FROM fact WHERE status <> 'cancelled')
"""

INGEST_RAW_EXPORTS_SQL = """
SELECT 'raw_transactions' AS source, count(*) AS rows, CAST([] AS VARCHAR[]) AS missing
FROM raw_transactions
UNION ALL SELECT 'product_export', count(*), CAST([] AS VARCHAR[]) FROM product_export
UNION ALL SELECT 'merchant_extract', count(*), CAST([] AS VARCHAR[]) FROM merchant_extract
UNION ALL SELECT 'payment_export', count(*), CAST([] AS VARCHAR[]) FROM payment_export
"""

WRITE_ORDER_LAKE_SQL = """
SELECT CAST(year(order_ts_utc) AS INT) AS y, CAST(month(order_ts_utc) AS INT) AS m, count(*) AS rows
FROM raw_transactions GROUP BY ALL
"""


# ------------------------------------------------------------------- jobs

def ingest(spark: SparkSession, root: str) -> DataFrame:
    """Header check and typed read of the four raw exports, with row counts."""
    return ingest_raw_exports(spark, root)


def merchant_dimension(spark: SparkSession, root: str) -> DataFrame:
    return wh.merchant_dimension(Tables(spark, root).merchants)


def product_dimension(spark: SparkSession, root: str) -> DataFrame:
    return wh.product_dimension(Tables(spark, root).products)


def customer_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    return wh.customer_crosswalk(Tables(spark, root).lines)


def customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    return wh.customer_dimension(wh.customer_crosswalk(Tables(spark, root).lines))


def date_dimension(spark: SparkSession, root: str) -> DataFrame:
    return wh.date_dimension(Tables(spark, root).lines)


def clean_payments(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return wh.clean_payments(t.payments, t.lines)


def fact_order_lines(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return wh.fact_order_lines(t.lines, t.products, wh.customer_crosswalk(t.lines))


def lineage_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    xw = wh.customer_crosswalk(t.lines)
    return wh.lineage_counts(t.lines, wh.fact_order_lines(t.lines, t.products, xw), xw)


def _revenue_fact(t: Tables) -> DataFrame:
    """Fact rows of lines that are not cancelled.

    Cancelled lines never carry revenue, so they are dropped before the
    txn_id dedupe and the customer join rather than after them (re-sent
    copies share their status, so the dedupe is unchanged).  The crosswalk
    still sees every line, since canonical ids depend on all of them.
    """
    live = t.lines.where(clean_status("status") != "cancelled")
    return wh.fact_order_lines(live, t.products, wh.customer_crosswalk(t.lines))


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Net revenue per clean merchant category (orphan products and cancellations out)."""
    t = Tables(spark, root)
    return wh.revenue_by_category(_revenue_fact(t), wh.merchant_dimension(t.merchants))


def top_merchants(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return wh.top_merchants(_revenue_fact(t), wh.merchant_dimension(t.merchants))


def reconcile_payments(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    fact = wh.fact_order_lines(t.lines, t.products, wh.customer_crosswalk(t.lines))
    return wh.reconcile_payments(fact, t.payments)


def raw_vs_modeled(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    xw = wh.customer_crosswalk(t.lines)
    fact = wh.fact_order_lines(t.lines, t.products, xw)
    return wh.raw_vs_modeled(t.lines, t.merchants, t.payments, fact, xw,
                             wh.clean_payments(t.payments, t.lines))


def write_order_lake(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Stage all raw lines into a y/m partitioned Parquet lake; reruns replace partitions."""
    target = target or scratch_path(spark, "lake", "order_lines", unique=True)
    return _write_lake(Tables(spark, root).lines, "order_ts_utc", target)


STAR_TABLES = ("merchant_dimension", "customer_crosswalk", "customer_dimension",
               "product_dimension", "date_dimension", "clean_payments", "fact_order_lines")


def latest_star(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The tables of the newest complete star below ``target``, by name."""
    version = spark.read.schema("version STRING").json(f"{target.rstrip('/')}/commits").agg(F.max("version")).first()[0]
    return {n: spark.read.parquet(f"{target.rstrip('/')}/versions/{version}/{n}") for n in STAR_TABLES}


def build_star_schema(spark: SparkSession, root: str, target: str | None = None,
                      database: str | None = None) -> DataFrame:
    """Whole warehouse job: checked typed read, star tables, order lake, contract check.

    All tables are written below a new version folder of ``target``, then one line
    in ``target/commits`` makes that version the valid one.  So readers, who use
    :func:`latest_star` or the views and tables registered at the end, see either
    the old star or the new one, also when a run stops halfway.  Returns one row
    per written table.  The violations of the fact's data contract are written
    beside the tables; they don't stop the job.
    """
    target = (target or scratch_path(spark, "star", unique=True)).rstrip("/")
    checked_exports(spark, root)
    version = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    t, folder = Tables(spark, root), f"{target}/versions/{version}"

    def write(name: str, frame: DataFrame) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    xw = write("customer_crosswalk", wh.customer_crosswalk(t.lines))
    star = {"customer_crosswalk": xw} | {name: write(name, frame) for name, frame in {
        "merchant_dimension": wh.merchant_dimension(t.merchants),
        "customer_dimension": wh.customer_dimension(xw),
        "product_dimension": wh.product_dimension(t.products),
        "date_dimension": wh.date_dimension(t.lines),
        "clean_payments": wh.clean_payments(t.payments, t.lines),
        "fact_order_lines": wh.fact_order_lines(t.lines, t.products, xw)}.items()}
    lake = _write_lake(t.lines, "order_ts_utc", f"{folder}/lake")
    counts = [(name, star[name].count()) for name in STAR_TABLES]
    counts.append(("order_lake", int(lake.agg(F.sum("rows")).first()[0] or 0)))
    from martlake.plans.quality import contract_violations
    contract_violations(star).write.parquet(f"{folder}/contract_check")
    spark.createDataFrame([(version,)], "version STRING").coalesce(1).write.mode("append").json(f"{target}/commits")
    for name, frame in star.items():
        frame.createOrReplaceTempView(name)
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
            spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
            spark.catalog.createTable(f"{database}.{name}", path=f"{folder}/{name}", source="parquet")
    return spark.createDataFrame(counts, "table_name STRING, rows BIGINT")
