"""Quality-gate jobs: checks on the raw load, the repair run and its ledger.

Each job takes a session and the folder holding the exports.  The ``*_SQL``
constants state the checkable results in DuckDB SQL over views named like
the source tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions.columns import CANONICAL_CATEGORIES
from martlake.operators import quality as q
from martlake.operators import warehouse as wh
from martlake.operators.orders import order_headers
from martlake.session import scratch_path
from martlake.sources.exports import Tables, checked_exports, find_format, source_path
from martlake.sources.sinks import file_sha256, write_result

GATE_TABLES = ("raw_transactions", "product_export", "merchant_extract", "payment_export",
               "return_log")

_ALLOWED = ", ".join(f"'{c}'" for c in CANONICAL_CATEGORIES)

_RATE = ("CASE WHEN rows_checked > 0 THEN rows_failed / rows_checked ELSE 0.0 END AS error_rate, "
         "rows_failed = 0 AS passed")

CHECK_STRUCTURE_SQL = f"""
SELECT 'structure' AS check_name, 'validity' AS dimension, 'raw_transactions' AS table_name,
       'BLOCKER' AS severity, rows_checked, rows_failed, {_RATE}
FROM (SELECT count(*) AS rows_checked, count(*) FILTER (WHERE
        txn_id IS NULL OR order_id IS NULL OR customer_id IS NULL OR merchant_id IS NULL
        OR product_id IS NULL OR qty IS NULL OR unit_price IS NULL OR discount IS NULL
        OR qty < 1 OR unit_price <= 0 OR discount < 0 OR discount > 0.9) AS rows_failed
      FROM raw_transactions)
"""

CHECK_COMPLETENESS_SQL = f"""
SELECT 'completeness' AS check_name, 'completeness' AS dimension, 'raw_transactions' AS table_name,
       'BLOCKER' AS severity, rows_checked, rows_failed, {_RATE}, keys_affected
FROM (SELECT count(*) AS rows_checked,
             count(*) FILTER (WHERE cust_signup_ts IS NULL OR cust_channel IS NULL
                              OR cust_region IS NULL) AS rows_failed,
             count(DISTINCT customer_id) FILTER (WHERE cust_signup_ts IS NULL
                              OR cust_channel IS NULL OR cust_region IS NULL) AS keys_affected
      FROM raw_transactions)
"""

CHECK_ACCEPTED_VALUES_SQL = f"""
WITH f AS (SELECT category_raw, coalesce(category_raw IN ({_ALLOWED}), false) = false AS bad
           FROM raw_transactions),
t AS (SELECT count(*) AS rows_checked, count(*) FILTER (WHERE bad) AS rows_failed FROM f)
SELECT 'accepted_values' AS check_name, 'BLOCKER' AS severity, rows_checked, rows_failed,
       category_raw AS label, count(*) AS label_rows
FROM f, t WHERE bad GROUP BY ALL
"""

CHECK_FOREIGN_KEYS_SQL = f"""
SELECT 'product_fk' AS check_name, 'raw_transactions' AS table_name, 'BLOCKER' AS severity,
       rows_checked, rows_failed, {_RATE}
FROM (SELECT count(*) AS rows_checked,
             count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM product_export))
               AS rows_failed FROM raw_transactions)
UNION ALL
SELECT 'order_fk', 'payment_export', 'BLOCKER', rows_checked, rows_failed, {_RATE}
FROM (SELECT count(*) AS rows_checked,
             count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM raw_transactions))
               AS rows_failed FROM payment_export)
"""

CHECK_KEY_CONFORMITY_SQL = f"""
SELECT 'key_conformity' AS check_name, 'merchant_extract' AS table_name, 'BLOCKER' AS severity,
       rows_checked, rows_failed, {_RATE}
FROM (SELECT count(*) AS rows_checked,
             count(*) FILTER (WHERE merchant_id NOT IN (SELECT merchant_key FROM merchant_extract))
               AS rows_failed FROM raw_transactions)
"""

_HEADERS_CTE = """
hdr AS (SELECT order_id, min(order_ts_utc) AS order_ts, max(cust_region) AS region,
               arg_min(merchant_id, (order_ts_utc, txn_id)) AS merchant_id
        FROM raw_transactions GROUP BY 1)
"""

CHECK_EVENT_ORDER_SQL = "WITH " + _HEADERS_CTE + """,
p AS (SELECT p.*, h.region, coalesce(p.paid_at < h.order_ts, false) AS bad
      FROM payment_export p LEFT JOIN hdr h USING (order_id)),
t AS (SELECT count(*) AS rows_checked, count(*) FILTER (WHERE bad) AS rows_failed FROM p)
SELECT 'event_order' AS check_name, region, 'BLOCKER' AS severity, rows_checked,
       count(*) AS rows_failed
FROM p, t WHERE bad GROUP BY ALL
UNION ALL SELECT 'event_order', 'ALL', 'BLOCKER', rows_checked, rows_failed FROM t
"""

CHECK_FRESHNESS_SQL = """
WITH m AS (SELECT 'transactions' AS feed, max(order_ts_utc) AS newest FROM raw_transactions
           UNION ALL SELECT 'payments', max(paid_at) FROM payment_export
           UNION ALL SELECT 'returns', max(return_ts) FROM return_log),
l AS (SELECT max(newest) AS line FROM m)
SELECT feed, newest, epoch_us(line - newest) / 3.6e9 AS lag_hours,
       epoch_us(line - newest) / 3.6e9 > 24 AS stale, 'BLOCKER' AS severity
FROM m, l
"""

_IDENTITY_CTE = """
ids AS (SELECT DISTINCT customer_id, cust_signup_ts, cust_channel, cust_region
        FROM raw_transactions WHERE cust_signup_ts IS NOT NULL),
g AS (SELECT cust_signup_ts, cust_channel, cust_region, count(*) AS group_ids,
             min(customer_id) AS survivor FROM ids GROUP BY ALL),
j AS (SELECT i.*, g.group_ids, g.survivor FROM ids i JOIN g
        ON i.cust_signup_ts = g.cust_signup_ts
       AND i.cust_channel IS NOT DISTINCT FROM g.cust_channel
       AND i.cust_region IS NOT DISTINCT FROM g.cust_region)
"""

CHECK_DUPLICATE_IDENTITY_SQL = "WITH " + _IDENTITY_CTE + """
SELECT 'duplicate_identity' AS check_name, 'uniqueness' AS dimension, 'WARN' AS severity,
       count(DISTINCT customer_id) AS rows_checked,
       count(DISTINCT customer_id) FILTER (WHERE group_ids >= 2) AS rows_failed,
       count(DISTINCT customer_id) FILTER (WHERE group_ids >= 2) = 0 AS passed
FROM j
"""

# Needs hdr.
_HEAPING_CTE = """
pm AS (SELECT h.merchant_id, p.amount_reported % 100 = 0 AS is_round
       FROM payment_export p JOIN hdr h USING (order_id)
       WHERE h.merchant_id IS NOT NULL AND p.amount_reported IS NOT NULL),
per AS (SELECT merchant_id, count(*) AS n, count(*) FILTER (WHERE is_round) AS r,
               count(*) FILTER (WHERE is_round) / count(*) AS round_share FROM pm GROUP BY 1),
fl AS (SELECT *, n >= 30 AND round_share >= 0.5 AS flagged FROM per),
peer AS (SELECT sum(r) / sum(n) AS peer_rate FROM fl WHERE NOT flagged)
"""

CHECK_HEAPING_SQL = "WITH " + _HEADERS_CTE + "," + _HEAPING_CTE + """
SELECT merchant_id, n, round_share, flagged, coalesce(peer_rate, 0.0) AS peer_rate,
       CASE WHEN peer_rate > 0 THEN n * round_share * log10(peer_rate) END AS evidence
FROM fl, peer WHERE n >= 30
"""

_QUARANTINE_CTE = """
dl AS (SELECT * FROM raw_transactions QUALIFY row_number() OVER (PARTITION BY txn_id) = 1),
ql AS (SELECT txn_id, order_id, customer_id, qty, unit_price, discount,
              CASE WHEN cust_signup_ts IS NULL THEN 'missing_customer'
                   WHEN product_id NOT IN (SELECT product_id FROM product_export)
                     THEN 'orphan_product' END AS reason
       FROM dl),
po AS (SELECT order_id, count(*) FILTER (WHERE reason IS NULL) AS kept FROM ql GROUP BY 1)
"""

QUARANTINE_LINES_SQL = "WITH " + _QUARANTINE_CTE + """
SELECT txn_id, order_id, reason IS NOT NULL AS quarantined, reason FROM ql
"""

CASCADE_PAYMENT_QUARANTINE_SQL = "WITH " + _QUARANTINE_CTE + """,
dp AS (SELECT * FROM payment_export QUALIFY row_number() OVER (PARTITION BY pmt_ref) = 1)
SELECT dp.pmt_ref, dp.order_id, coalesce(po.kept = 0, false) AS quarantined
FROM dp LEFT JOIN po USING (order_id)
"""

# Needs hdr.
_CLOCK_CTE = """
dp AS (SELECT p.*, h.order_ts, h.region, h.merchant_id FROM
         (SELECT * FROM payment_export QUALIFY row_number() OVER (PARTITION BY pmt_ref) = 1) p
       JOIN hdr h USING (order_id)),
coh AS (SELECT region FROM dp WHERE region IS NOT NULL GROUP BY 1
        HAVING avg(CASE WHEN paid_at < order_ts THEN 1.0 ELSE 0.0 END) >= 0.9),
cc AS (SELECT dp.*, coh.region IS NOT NULL AS shifted,
              CASE WHEN coh.region IS NOT NULL THEN paid_at + INTERVAL 8 HOUR ELSE paid_at END
                AS paid_fixed
       FROM dp LEFT JOIN coh USING (region))
"""

CORRECT_CLOCK_COHORTS_SQL = "WITH " + _HEADERS_CTE + "," + _CLOCK_CTE + """
SELECT pmt_ref, region, shifted, paid_fixed, paid_fixed < order_ts AS quarantined FROM cc
"""

MERGE_IDENTITIES_SQL = """
WITH ids AS (SELECT DISTINCT customer_id, cust_signup_ts, cust_channel, cust_region
             FROM raw_transactions WHERE cust_signup_ts IS NOT NULL
               AND cust_channel IS NOT NULL AND cust_region IS NOT NULL),
g AS (SELECT cust_signup_ts, cust_channel, cust_region, count(*) AS n, min(customer_id) AS survivor
      FROM ids GROUP BY ALL HAVING count(*) >= 2),
l AS (SELECT i.customer_id, min(g.survivor) AS new_id FROM ids i JOIN g USING
        (cust_signup_ts, cust_channel, cust_region)
      WHERE i.customer_id <> g.survivor GROUP BY 1),
c AS (SELECT customer_id, count(DISTINCT txn_id) AS lines_rewritten FROM raw_transactions GROUP BY 1)
SELECT l.customer_id AS old_id, new_id, coalesce(lines_rewritten, 0) AS lines_rewritten
FROM l LEFT JOIN c USING (customer_id)
"""

_HOLD_CTE = """
held AS (SELECT dp.pmt_ref, dp.merchant_id, dp.amount_reported FROM dp
         LEFT JOIN po USING (order_id) JOIN cc USING (pmt_ref)
         WHERE dp.merchant_id IN (SELECT merchant_id FROM fl WHERE flagged)
           AND coalesce(po.kept = 0, false) = false AND NOT (cc.paid_fixed < cc.order_ts))
"""

FINANCE_HOLD_SQL = "WITH " + ",".join([_HEADERS_CTE, _HEAPING_CTE, _QUARANTINE_CTE, _CLOCK_CTE,
                                       _HOLD_CTE]) + """
SELECT pmt_ref, merchant_id, amount_reported, true AS on_hold FROM held
"""

DEFECT_EXPOSURE_SQL = "WITH " + ",".join([_HEADERS_CTE, _HEAPING_CTE, _QUARANTINE_CTE,
                                          _CLOCK_CTE, _HOLD_CTE]) + """,
ids AS (SELECT DISTINCT customer_id, cust_signup_ts, cust_channel, cust_region
        FROM raw_transactions WHERE cust_signup_ts IS NOT NULL
          AND cust_channel IS NOT NULL AND cust_region IS NOT NULL),
g AS (SELECT cust_signup_ts, cust_channel, cust_region, min(customer_id) AS survivor
      FROM ids GROUP BY ALL HAVING count(*) >= 2),
losers AS (SELECT count(DISTINCT i.customer_id) AS n FROM ids i JOIN g USING
             (cust_signup_ts, cust_channel, cust_region) WHERE i.customer_id <> g.survivor),
known AS (SELECT count(DISTINCT customer_id) AS n FROM raw_transactions
          WHERE cust_signup_ts IS NOT NULL)
SELECT coalesce((SELECT sum(qty * unit_price * (1 - discount)) FROM ql WHERE reason IS NOT NULL),
                0.0) AS quarantined_value,
       coalesce((SELECT sum(amount_reported) FROM held), 0.0) AS held_amount,
       100.0 * (SELECT n FROM losers) / (SELECT n FROM known) AS merged_id_pct,
       100.0 * (SELECT count(*) FILTER (WHERE shifted) FROM cc) / (SELECT count(*) FROM cc)
         AS shifted_payment_pct
"""

QUALITY_GATE_SQL = "WITH " + _HEADERS_CTE + "," + _HEAPING_CTE + "," + _IDENTITY_CTE + """,
lt AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE txn_id IS NULL OR order_id IS NULL OR customer_id IS NULL
        OR merchant_id IS NULL OR product_id IS NULL OR qty IS NULL OR unit_price IS NULL
        OR discount IS NULL OR qty < 1 OR unit_price <= 0 OR discount < 0 OR discount > 0.9) AS s,
  count(*) FILTER (WHERE cust_signup_ts IS NULL OR cust_channel IS NULL OR cust_region IS NULL) AS c,
  count(*) FILTER (WHERE coalesce(category_raw IN (""" + _ALLOWED + """), false) = false) AS a,
  count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM product_export)) AS pf,
  count(*) FILTER (WHERE merchant_id NOT IN (SELECT merchant_key FROM merchant_extract)) AS kc
  FROM raw_transactions),
pt AS (SELECT count(*) AS n, count(*) FILTER (WHERE h.order_id IS NULL) AS ofk,
              count(*) FILTER (WHERE p.paid_at < h.order_ts) AS eo
       FROM payment_export p LEFT JOIN hdr h USING (order_id)),
m AS (SELECT max(order_ts_utc) AS newest FROM raw_transactions
      UNION ALL SELECT max(paid_at) FROM payment_export
      UNION ALL SELECT max(return_ts) FROM return_log),
fr AS (SELECT count(*) AS n, count(*) FILTER (WHERE epoch_us((SELECT max(newest) FROM m) - newest)
         / 3.6e9 > 24) AS st FROM m),
du AS (SELECT count(DISTINCT customer_id) AS n,
              count(DISTINCT customer_id) FILTER (WHERE group_ids >= 2) AS f FROM j),
he AS (SELECT sum(n) AS n, coalesce(sum(n) FILTER (WHERE flagged), 0) AS f FROM fl),
checks AS (
  SELECT 'validity' AS dim, 'BLOCKER' AS sev, s / n AS rate, s AS failed FROM lt
  UNION ALL SELECT 'completeness', 'BLOCKER', c / n, c FROM lt
  UNION ALL SELECT 'validity', 'BLOCKER', a / n, a FROM lt
  UNION ALL SELECT 'consistency', 'BLOCKER', pf / n, pf FROM lt
  UNION ALL SELECT 'consistency', 'BLOCKER', ofk / n, ofk FROM pt
  UNION ALL SELECT 'consistency', 'BLOCKER', kc / n, kc FROM lt
  UNION ALL SELECT 'consistency', 'BLOCKER', eo / n, eo FROM pt
  UNION ALL SELECT 'timeliness', 'BLOCKER', st / n, st FROM fr
  UNION ALL SELECT 'uniqueness', 'WARN', f / n, f FROM du
  UNION ALL SELECT 'accuracy', 'WARN', f / n, f FROM he),
d AS (SELECT dim, round(100 * (1 - max(rate)), 2) AS score FROM checks GROUP BY 1)
SELECT (SELECT score FROM d WHERE dim = 'validity') AS validity,
       (SELECT score FROM d WHERE dim = 'completeness') AS completeness,
       (SELECT score FROM d WHERE dim = 'consistency') AS consistency,
       (SELECT score FROM d WHERE dim = 'timeliness') AS timeliness,
       (SELECT score FROM d WHERE dim = 'uniqueness') AS uniqueness,
       (SELECT score FROM d WHERE dim = 'accuracy') AS accuracy,
       (SELECT avg(score) FROM d) AS overall,
       CASE WHEN (SELECT bool_or(failed > 0) FROM checks WHERE sev = 'BLOCKER') THEN 'BLOCKED'
            WHEN (SELECT bool_or(failed > 0) FROM checks WHERE sev = 'WARN') THEN 'SHIP WITH HOLDS'
            ELSE 'SHIP' END AS verdict
"""


# ------------------------------------------------------------------- jobs

def check_structure(spark: SparkSession, root: str) -> DataFrame:
    return q.check_structure(Tables(spark, root).lines)


def check_completeness(spark: SparkSession, root: str) -> DataFrame:
    return q.check_completeness(Tables(spark, root).lines)


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    return q.check_accepted_values(Tables(spark, root).lines)


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return q.check_foreign_keys(t.lines, t.products, t.payments).select(
        "check_name", "table_name", "severity", "rows_checked", "rows_failed", "error_rate",
        "passed")


def check_key_conformity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return q.check_key_conformity(t.lines, t.merchants).select(
        "check_name", "table_name", "severity", "rows_checked", "rows_failed", "error_rate",
        "passed")


def check_event_order(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return q.check_event_order(q.annotate_payments(t.payments, t.lines))


def check_freshness(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return q.feed_freshness({"transactions": (t.lines, "order_ts_utc"),
                             "payments": (t.payments, "paid_at"),
                             "returns": (t.returns, "return_ts")})


def check_duplicate_identity(spark: SparkSession, root: str) -> DataFrame:
    return q.check_duplicate_identity(Tables(spark, root).lines).select(
        "check_name", "dimension", "severity", "rows_checked", "rows_failed", "passed")


def check_heaping(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return q.heaping_scan(q.annotate_payments(t.payments, t.lines)).where(
        F.col("n") >= q.HEAPING_MIN_PAYMENTS)


def quality_gate(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Whole gate on the raw load: ten checks, six dimension scores and a verdict.

    Writes the check rows (with up to five failing sample rows each) and the
    scores as JSON under ``target``; returns the score row.
    """
    checked_exports(spark, root, GATE_TABLES)
    target = (target or scratch_path(spark, "gate", "raw", unique=True)).rstrip("/")
    t = Tables(spark, root)
    checks = q.gate_checks(t.lines, t.products, t.merchants, t.payments, t.returns)
    samples = q.check_samples(t.lines, t.products, t.merchants, t.payments, t.returns)
    with_samples = checks.join(samples, "check_name", "left").withColumn(
        "sample", F.coalesce("sample", F.array().cast("array<string>")))
    with_samples.orderBy("check_order").write.mode("overwrite").json(f"{target}/checks")
    written = spark.read.json(f"{target}/checks")
    scores = q.quality_score(written)
    scores.write.mode("overwrite").json(f"{target}/scores")
    return q.quality_score(spark.read.json(f"{target}/checks").select(
        "dimension", "error_rate", "severity", "passed"))


def quarantine_lines(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return q.quarantine_lines(t.lines, t.products).select("txn_id", "order_id", "quarantined",
                                                           "reason")


def cascade_payment_quarantine(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return q.cascade_quarantine(t.payments, q.quarantine_lines(t.lines, t.products)).select(
        "pmt_ref", "order_id", "quarantined")


def correct_clock_cohorts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return q.correct_clock_cohorts(t.payments, t.lines).select(
        "pmt_ref", "region", "shifted", "paid_fixed", "quarantined")


def merge_identities(spark: SparkSession, root: str) -> DataFrame:
    return q.merge_identities(Tables(spark, root).lines)


def finance_hold(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return q.finance_hold(t.payments, t.lines, t.products)


def remediation_ledger(spark: SparkSession, root: str, target: str | None = None,
                       on_unmapped: str = "quarantine") -> DataFrame:
    """Whole repair job: fixed lines and payments and the ledger, written as Parquet.

    With ``on_unmapped="fail"`` the job stops when a category label has no
    mapping; by default such lines are quarantined and ledgered instead.
    Returns the ledger read back from what was written.
    """
    target = (target or scratch_path(spark, "repair", unique=True)).rstrip("/")
    t = Tables(spark, root)
    fixed = q.remediate(t.lines, t.products, t.merchants, t.payments, on_unmapped)
    fixed["lines"].write.mode("overwrite").parquet(f"{target}/lines")
    fixed["payments"].write.mode("overwrite").parquet(f"{target}/payments")
    fixed["merchants"].write.mode("overwrite").parquet(f"{target}/merchants")
    fixed["ledger"].write.mode("overwrite").parquet(f"{target}/ledger")
    return spark.read.parquet(f"{target}/ledger")


def reconcile_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Run the repair and prove from its written tables that no row was lost."""
    t = Tables(spark, root)
    target = scratch_path(spark, "repair", unique=True)
    ledger = remediation_ledger(spark, root, target)
    return q.reconcile_ledger(t.lines, t.payments, spark.read.parquet(f"{target}/lines"),
                              spark.read.parquet(f"{target}/payments"), ledger)


def failing_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every row that fails a check of the gate, for its owner to repair."""
    t = Tables(spark, root)
    return q.failing_rows(t.lines, t.products, t.merchants, t.payments, t.returns)


def gate_before_after(spark: SparkSession, root: str) -> DataFrame:
    """Gate on the raw load and again on the repaired tables, per check and dimension.

    Per check: PASS when it passes after repair, HOLD when only a warning
    still fails (held rows are flagged, never altered), FAIL when a blocker
    still fails.  Per dimension: PASS when it was never dirty, FIXED when
    every check now passes, else the worst check status.
    """
    t = Tables(spark, root)
    fixed = q.remediate(t.lines, t.products, t.merchants, t.payments, "quarantine")
    before = q.gate_checks(t.lines, t.products, t.merchants, t.payments, t.returns)
    fixed_lines = fixed["lines"].select(*t.lines.columns)
    after = q.gate_checks(fixed_lines, t.products, fixed["merchants"], fixed["payments"],
                          t.returns)
    b = before.select("check_order", "check_name", "dimension", "severity",
                      F.col("rows_failed").alias("before_failed"),
                      F.col("error_rate").alias("before_rate"),
                      F.col("passed").alias("before_passed"))
    a = after.select("check_name", F.col("rows_checked").alias("after_checked"),
                     F.col("rows_failed").alias("after_failed"),
                     F.col("error_rate").alias("after_rate"),
                     F.col("passed").alias("after_passed"))
    j = b.join(a, "check_name")
    status = (F.when(F.col("after_passed"), F.lit("PASS"))
              .when(F.col("severity") == "WARN", F.lit("HOLD")).otherwise(F.lit("FAIL")))
    j = j.withColumn("status", status)
    from pyspark.sql import Window
    w = Window.partitionBy("dimension")
    dim_status = (F.when(F.min(F.col("before_passed").cast("int")).over(w) == 1, F.lit("PASS"))
                  .when(F.min(F.col("after_passed").cast("int")).over(w) == 1, F.lit("FIXED"))
                  .when(F.max((F.col("status") == "FAIL").cast("int")).over(w) == 1, F.lit("FAIL"))
                  .otherwise(F.lit("HOLD")))
    return j.withColumn("dimension_status", dim_status).select(
        "check_order", "check_name", "dimension", "severity", "before_failed", "before_rate",
        "after_checked", "after_failed", "after_rate", "status", "dimension_status")


def quality_gate_repaired(spark: SparkSession, root: str) -> DataFrame:
    """The gate's six dimension scores and verdict recomputed on the repaired load.

    The same ten checks run on the fixed lines, payments and merchants that
    the repair job produces.  Quarantined rows have left the load and
    corrected rows are fixed, but held payments stay in it (flagged, never
    altered), so an unresolved warning keeps the verdict at SHIP WITH HOLDS.
    """
    checked_exports(spark, root, GATE_TABLES)
    t = Tables(spark, root)
    fixed = q.remediate(t.lines, t.products, t.merchants, t.payments, "quarantine")
    after = q.gate_checks(fixed["lines"].select(*t.lines.columns), t.products,
                          fixed["merchants"], fixed["payments"], t.returns)
    return q.quality_score(after)


def defect_exposure(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return q.defect_exposure(t.lines, t.products, t.payments)


def contract_violations(star: dict[str, DataFrame]) -> DataFrame:
    """Violations per rule of the fact's data contract (null optional values pass)."""
    fact = star["fact_order_lines"]
    mdim = star["merchant_dimension"]
    pdim = star["product_dimension"]
    pays = star["clean_payments"]
    cdim = star["customer_dimension"]
    dup_txn = fact.groupBy("txn_id").agg(F.count(F.lit(1)).alias("_n"))
    unique_viol = dup_txn.agg(F.sum(F.when(F.col("txn_id").isNull() | (F.col("_n") > 1),
                                           F.col("_n")).otherwise(0)).alias("v"))
    statuses = ("delivered", "shipped", "paid", "cancelled")
    known_m = mdim.select("merchant_id").distinct().withColumn("_m", F.lit(True))
    known_p = pdim.select("product_id").distinct().withColumn("_p", F.lit(True))
    f2 = (fact.join(known_m, "merchant_id", "left").join(known_p, "product_id", "left"))
    fact_rules = f2.agg(
        F.count_if(F.col("order_id").isNull()).alias("order_id_not_null"),
        F.count_if(F.col("order_ts").isNull()).alias("order_ts_not_null"),
        F.count_if(F.col("status").isNull()).alias("status_not_null"),
        F.count_if(F.col("merchant_id").isNull()).alias("merchant_id_not_null"),
        F.count_if(F.col("status").isNotNull() & ~F.col("status").isin(*statuses))
        .alias("status_accepted"),
        F.count_if(F.col("merchant_id").isNotNull() & F.col("_m").isNull())
        .alias("merchant_id_in_dimension"),
        F.count_if(F.col("qty") < 1).alias("qty_min_1"),
        F.count_if(F.col("net_amount") < 0).alias("net_amount_min_0"),
        F.count_if(~F.col("is_orphan_product") & F.col("_p").isNull())
        .alias("product_id_in_dimension"))
    headers = fact.groupBy("order_id").agg(F.min("order_ts").alias("_ots"))
    pay_rule = (pays.join(headers, "order_id", "inner")
                .agg(F.count_if(F.col("paid_ts_utc") < F.col("_ots")).alias("payment_after_order")))
    cat_rule = mdim.agg(F.count_if(F.col("category").isNotNull()
                                   & ~F.col("category").isin(*CANONICAL_CATEGORIES))
                        .alias("category_canonical"))
    fp = cdim.groupBy("signup_ts", "channel", "region").agg(F.count(F.lit(1)).alias("_n"))
    fp_rule = fp.agg(F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0))
                     .alias("customer_fingerprint_unique"))
    wide = (unique_viol.withColumnRenamed("v", "txn_id_unique_not_null").crossJoin(fact_rules)
            .crossJoin(pay_rule).crossJoin(cat_rule).crossJoin(fp_rule))
    rules = ["txn_id_unique_not_null", "order_id_not_null", "order_ts_not_null",
             "status_not_null", "merchant_id_not_null", "status_accepted",
             "merchant_id_in_dimension", "qty_min_1", "net_amount_min_0",
             "product_id_in_dimension", "payment_after_order", "category_canonical",
             "customer_fingerprint_unique"]
    stacked = wide.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"),
                 F.lit("warn" if r == "customer_fingerprint_unique" else "error").alias("severity"),
                 F.coalesce(F.col(r), F.lit(0)).cast("long").alias("violations"))
        for r in rules])).alias("r"))
    return stacked.select("r.rule", "r.severity", "r.violations")


def validate_fact_contract(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    xw = wh.customer_crosswalk(t.lines)
    star = {"fact_order_lines": wh.fact_order_lines(t.lines, t.products, xw),
            "merchant_dimension": wh.merchant_dimension(t.merchants),
            "product_dimension": wh.product_dimension(t.products),
            "clean_payments": wh.clean_payments(t.payments, t.lines),
            "customer_dimension": wh.customer_dimension(xw)}
    return contract_violations(star)


def evidence_snapshot(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """As-received payments of flagged heaping merchants, each with the SHA-256 of the file it came in.

    One evidence folder per flagged merchant is written under ``target``.
    """
    target = (target or scratch_path(spark, "evidence", unique=True)).rstrip("/")
    t = Tables(spark, root)
    source = source_path(root, "payment_export", find_format(spark, root, "payment_export"))
    received = t.payments.withColumn("path", F.input_file_name())
    headers = order_headers(t.lines).select("order_id", "merchant_id")
    flagged = q.flagged_merchants(t.lines, t.payments)
    snap = received.join(headers, "order_id").join(flagged, "merchant_id", "left_semi")
    # Both sides name files by URI, but one may write file:/ and the other file:///.
    same = F.regexp_replace("path", "^file:/+", "file:/")
    sums = file_sha256(spark, source).withColumn("path", same)
    out = snap.withColumn("path", same).join(sums, "path").select(
        "pmt_ref", "order_id", "method", "amount_reported", "paid_at", "merchant_id", "source_sha256")
    out.write.mode("overwrite").partitionBy("merchant_id").option("header", True).csv(target)
    return out


def export_results(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the ledger as CSV and the gate checks and scorecard as JSON; count rows."""
    from martlake.plans.kpi import kpi_scorecard
    target = (target or scratch_path(spark, "exports", unique=True)).rstrip("/")
    t = Tables(spark, root)
    # The ledger names rows and reasons, which don't depend on these columns.
    lines = t.lines.drop("status", "qty", "unit_price", "discount", "exported_at")
    ledger = q.remediate(lines, t.products, t.merchants, t.payments, "quarantine")["ledger"]
    checks = q.gate_checks(t.lines, t.products, t.merchants, t.payments, t.returns)
    card = kpi_scorecard(spark, root)
    rows = [("remediation_ledger", "csv", write_result(ledger, f"{target}/ledger", "csv")),
            ("quality_checks", "json", write_result(checks, f"{target}/checks", "json")),
            ("kpi_scorecard", "json", write_result(card, f"{target}/scorecard", "json"))]
    return spark.createDataFrame(rows, "output STRING, format STRING, rows BIGINT")
