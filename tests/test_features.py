"""Customer features over a few lines made up for these tests."""

from __future__ import annotations

from martlake.operators.commerce import customer_features

LINES = """SELECT * FROM VALUES
    (1L, 'o1', 'a', timestamp_ntz'2025-01-10 00:00:00', 10D), (2L, 'o2', 'a', timestamp_ntz'2025-07-10 00:00:00', 5D),
    (3L, 'o3', 'b', timestamp_ntz'2025-12-31 00:00:00', 1D) AS t(txn_id, order_id, customer_id, order_ts_utc, unit_price)"""


def features(spark):
    lines = spark.sql(f"SELECT *, order_ts_utc AS exported_at, 'paid' AS status, 1L AS qty, 0D AS discount FROM ({LINES})")
    returns = spark.createDataFrame([], "order_id string, return_ts timestamp_ntz")
    days = [r.day for r in spark.sql("SELECT explode(sequence(date'2025-02-01', date'2025-09-01', interval 1 month)) AS day").collect()]
    return customer_features(lines, returns, snapshots=days)


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_quiet_snapshots_are_filled_in_after_all_grouping(spark):
    found = features(spark)
    rows = [(r.snapshot.month, r.orders, r.orders_90d, r.value, r.recency_days, r.buys_next_90d)
            for r in found.orderBy("snapshot").collect()]
    assert rows == [(2, 1, 1, 10, 22, False), (3, 1, 1, 10, 50, False), (4, 1, 1, 10, 81, False), (5, 1, 0, 10, 111, True),
                    (6, 1, 0, 10, 142, True), (7, 1, 0, 10, 172, True), (8, 2, 1, 15, 22, False), (9, 2, 1, 15, 53, False)]
    assert plan(found).index("Generate") < plan(found).index("Window")


def test_lines_are_read_once_for_all_features(spark):
    assert "txn_id" not in plan(features(spark))
