"""Work that large tables need only once, on rows made up for these tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from martlake.operators import quality as q
from martlake.operators import rfm
from martlake.operators.orders import counted_lines, distinct_lines
from martlake.plans.rfm import retention_priorities
from martlake.sources.exports import SCHEMAS, load_text_exports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def lines_of(spark, ids):
    return spark.createDataFrame([(i, f"o{i}", 2) for i in ids], "txn_id long, order_id string, qty long")


def test_lines_without_copies_are_not_shuffled(spark):
    lines = lines_of(spark, range(50))
    assert "Exchange" not in plan(distinct_lines(lines)) and distinct_lines(lines).count() == 50


def test_copies_of_lines_are_counted_and_kept_once(spark):
    ids = [*range(9), 3, 3, 5, None, None]
    copies = {i: ids.count(i) for i in ids}
    for most in (0, 100):
        counted = counted_lines(lines_of(spark, ids), most).collect()
        assert {(r.txn_id, r.order_id, r.copies) for r in counted} == {(i, f"o{i}", n) for i, n in copies.items()}
        once = distinct_lines(lines_of(spark, ids), most)
        assert sorted(r.order_id for r in once.collect()) == sorted(f"o{i}" for i in copies)
        assert once.columns == ["txn_id", "order_id", "qty"]


def test_one_line_without_id_stays(spark):
    assert distinct_lines(lines_of(spark, [1, 1, None])).count() == 2


def test_monthly_base_sums_orders_once(spark):
    orders = spark.range(20).select(
        (F.col("id") % 4).cast("string").alias("customer_id"), F.col("id").cast("string").alias("order_id"),
        F.lit("delivered").alias("status"), F.lit(5.0).alias("value"),
        F.to_timestamp_ntz(F.lit("2026-03-05 10:00:00")).alias("order_ts"))
    base = rfm.monthly_base(orders)
    assert "Range (" not in plan(base)
    assert {(r.snapshot.month, r.frequency, r.monetary) for r in base.collect()} == {(m, 5, 25.0) for m in (4, 5, 6, 7)}


def test_repair_reads_only_the_columns_an_output_needs(spark, sf0001):
    read = {n: spark.read.parquet(f"{sf0001}/{n}.parquet")
            for n in ("raw_transactions", "product_export", "merchant_extract", "payment_export")}
    fixed = q.remediate(*read.values(), "quarantine")
    quarantined = fixed["ledger"].where("table_name = 'lines' and action = 'quarantined'")
    assert "unit_price" not in plan(quarantined) and "ExistingRDD" not in plan(quarantined)


def test_text_exports_are_counted_column_by_column(spark, tmp_path):
    columns = [c for c, _ in SCHEMAS["product_export"]]
    rows = [("p1", "m1", "1.5"), ("p2", "m1", "0.0"), ("p2", None, "-0.0"), ("p3", "m2", "much")]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)).write.option("header", True).csv(
        f"{tmp_path}/product_export.csv")
    counts = load_text_exports(spark, str(tmp_path), f"{tmp_path}/typed", tables=("product_export",))
    assert "Generate" not in plan(counts)
    assert {tuple(r) for r in counts.collect()} == {
        ("product_export", "product_id", 4, 0, 0, 3), ("product_export", "merchant_id", 4, 1, 0, 2),
        ("product_export", "catalog_price", 4, 0, 1, 3)}


def test_retention_priorities_work_out_orders_once(spark, sf0001):
    made = retention_priorities(spark, sf0001)
    assert "order_ts_utc" not in plan(made) and made.count() == 6
