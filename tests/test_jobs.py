"""Whole jobs: failure on missing columns, ledger balance, idempotent merges,
restartable streams and written outputs read back."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from martlake.plans import kpi, quality
from martlake.sources.exports import MissingColumnsError, ingest_raw_exports, schema_of


def _copy_without(spark, src_root, dst_root, table, drop):
    df = spark.read.parquet(f"{src_root}/{table}.parquet")
    df.drop(*drop).write.mode("overwrite").parquet(f"{dst_root}/{table}.parquet")


def test_ingest_names_table_and_missing_columns(spark, sf0001):
    root = tempfile.mkdtemp(prefix="ingest-")
    for name in ("raw_transactions", "merchant_extract", "payment_export"):
        _copy_without(spark, sf0001, root, name, [])
    _copy_without(spark, sf0001, root, "product_export", ["catalog_price", "merchant_id"])
    with pytest.raises(MissingColumnsError) as err:
        ingest_raw_exports(spark, root)
    assert err.value.table == "product_export"
    assert sorted(err.value.missing) == ["catalog_price", "merchant_id"]


def test_ingest_counts_every_row(spark, odd):
    got = {r["source"]: r for r in ingest_raw_exports(spark, odd).collect()}
    for name, row in got.items():
        assert row["rows"] == spark.read.parquet(f"{odd}/{name}.parquet").count()
        assert row["missing"] == []


def test_ledger_balances_every_row(spark, odd):
    rows = {r["table_name"]: r for r in quality.reconcile_ledger(spark, odd).collect()}
    assert set(rows) == {"lines", "payments"}
    for r in rows.values():
        assert r["balanced"] and r["rows_in"] == r["loaded"] + r["quarantined"]
    lines = spark.read.parquet(f"{odd}/raw_transactions.parquet")
    assert rows["lines"]["rows_in"] == lines.select("txn_id").distinct().count()


def test_remediation_ledger_has_one_row_per_key(spark, odd):
    ledger = quality.remediation_ledger(spark, odd, target=tempfile.mkdtemp(prefix="repair-"))
    assert ledger.count() == ledger.select("table_name", "row_id", "action").distinct().count()
    assert {r[0] for r in ledger.select("action").distinct().collect()} <= {
        "quarantined", "corrected", "merged", "finance_hold"}


def test_export_results_round_trip(spark, sf0001):
    target = tempfile.mkdtemp(prefix="exports-")
    out = {r["output"]: r for r in quality.export_results(spark, sf0001, target).collect()}
    ledger = spark.read.option("header", True).csv(f"{target}/ledger")
    assert out["remediation_ledger"]["rows"] == ledger.count()
    assert set(ledger.columns) == {"table_name", "row_id", "action", "reason"}
    card = spark.read.json(f"{target}/scorecard")
    assert out["kpi_scorecard"]["rows"] == card.count() == kpi.kpi_scorecard(spark, sf0001).count()


def _fact_batch(spark, rows):
    return spark.createDataFrame(
        rows, "txn_id BIGINT, order_id STRING, status STRING, net_amount DOUBLE, "
              "is_orphan_product BOOLEAN, batch_date DATE, order_month DATE")


def _land(folder, name, pdf):
    os.makedirs(folder, exist_ok=True)
    pdf = pdf.astype({c: "datetime64[us]" for c in pdf.select_dtypes("datetime").columns})
    pdf.to_parquet(os.path.join(folder, name), index=False)


def _txn(i, exported, order="o1"):
    return {"txn_id": i, "order_id": order, "order_ts_utc": pd.Timestamp("2026-01-01 10:00"),
            "status": "delivered", "customer_id": "c1", "cust_signup_ts": None,
            "cust_channel": None, "cust_region": None, "merchant_id": "M0001",
            "category_raw": None, "product_id": "p1", "qty": 1, "unit_price": 2.0,
            "discount": 0.0, "exported_at": pd.Timestamp(exported)}


def _frame(rows):
    pdf = pd.DataFrame(rows)
    for c in ("order_ts_utc", "cust_signup_ts", "exported_at"):
        pdf[c] = pd.to_datetime(pdf[c]).astype("datetime64[us]")
    return pdf[[f.name for f in schema_of("raw_transactions").fields]]


def test_scorecard_agrees_with_the_single_kpis(spark, sf001):
    card = {r["metric"]: r for r in kpi.kpi_scorecard(spark, sf001).collect()}
    sources = {"gmv": kpi.kpi_gmv, "net_revenue": kpi.kpi_net_revenue, "orders": kpi.kpi_orders_and_buyers,
               "active_buyers": kpi.kpi_orders_and_buyers, "aov": kpi.kpi_aov,
               "return_rate_pct": kpi.kpi_return_rate, "repeat_pct": kpi.kpi_repeat_rate,
               "top10_pct": kpi.kpi_merchant_concentration}
    assert set(card) == set(sources)
    for metric, job in sources.items():
        column = job(spark, sf001).select("quarter", metric).distinct().orderBy(F.col("quarter").desc()).take(2)
        assert (card[metric]["value"], card[metric]["prior"]) == pytest.approx((column[0][metric], column[1][metric]))


def test_scorecard_covers_a_last_quarter_without_deliveries(spark):
    from martlake.operators.kpi import kpi_scorecard
    orders = spark.sql("""SELECT * FROM VALUES
        ('o1', TIMESTAMP_NTZ '2026-02-01 00:00:00', 'c1', 'm1', 'delivered', 1L, 1L, 10.0D),
        ('o2', TIMESTAMP_NTZ '2026-05-01 00:00:00', 'c1', 'm1', 'shipped', 1L, 1L, 20.0D)
        AS t(order_id, order_ts, customer_id, merchant_id, status, lines, units, value)""")
    returns = spark.createDataFrame([], schema_of("return_log"))
    gmv = kpi_scorecard(orders, returns).where("metric = 'gmv'").first()
    assert str(gmv["quarter"]) == "2026-04-01" and gmv["prior"] == 10.0 and not gmv["value"]


def test_a_row_lost_by_the_repair_unbalances_the_ledger(spark):
    from martlake.operators.quality import reconcile_ledger
    lines = spark.range(1, 5).withColumnRenamed("id", "txn_id")
    pays = spark.sql("SELECT * FROM VALUES ('p1'), ('p2') AS t(pmt_ref)")
    ledger = spark.sql("SELECT 'lines' AS table_name, '4' AS row_id, 'quarantined' AS action")

    def balanced(loaded):
        return {r["table_name"]: r["balanced"] for r in reconcile_ledger(lines, pays, loaded, pays, ledger).collect()}

    assert balanced(lines.where("txn_id < 4")) == {"lines": True, "payments": True}
    assert balanced(lines.where("txn_id < 3")) == {"lines": False, "payments": True}


def test_failing_rows_add_up_to_the_checks_and_every_failing_check_has_samples(spark, odd):
    from martlake.operators import quality as q
    from martlake.sources.exports import Tables
    t = Tables(spark, odd)
    tables = (t.lines, t.products, t.merchants, t.payments, t.returns)
    failed = {r["check_name"]: r["rows_failed"] for r in q.gate_checks(*tables).where("rows_failed > 0").collect()}
    rows = quality.failing_rows(spark, odd)
    assert {r[0]: r[1] for r in rows.groupBy("check_name").agg(F.sum("copies")).collect()} == failed
    assert rows.count() == rows.select("check_name", "row_id").distinct().count()
    samples = {r["check_name"]: len(r["sample"]) for r in q.check_samples(*tables).collect()}
    assert samples == {name: min(5, n) for name, n in failed.items()}


def test_evidence_keeps_each_payment_once_with_the_hash_of_its_own_file(spark):
    import hashlib
    root = tempfile.mkdtemp(prefix="evidence-")
    spark.createDataFrame(_frame([_txn(i, "2026-01-01 11:00", f"o{i}") for i in range(40)]),
                          schema_of("raw_transactions")).write.parquet(f"{root}/raw_transactions.parquet")
    hashes = {}
    for part in range(2):
        rows = [{"pmt_ref": f"p{i}", "order_id": f"o{i}", "method": "card", "amount_reported": 200.0,
                 "paid_at": pd.Timestamp("2026-01-02")} for i in range(part * 20, part * 20 + 20)]
        _land(f"{root}/payment_export.parquet", f"{part}.parquet", pd.DataFrame(rows))
        with open(f"{root}/payment_export.parquet/{part}.parquet", "rb") as fh:
            hashes[part] = hashlib.sha256(fh.read()).hexdigest()
    got = quality.evidence_snapshot(spark, root).collect()
    assert sorted(r["pmt_ref"] for r in got) == sorted(f"p{i}" for i in range(40))
    assert all(r["source_sha256"] == hashes[int(r["pmt_ref"][1:]) // 20] for r in got)


def test_superset_ddl_is_accepted_by_spark(spark):
    from martlake.operators.estate import superset_ddl
    types = ["DATETIME", "BIT", "NVARCHAR(20)", "NUMERIC(10,2)", "DECIMAL(5, 1)", "INT", "STRING"]
    rows = [("t1", i, f"c{i}", t) for i, t in enumerate(types)]
    ddl = superset_ddl(spark.createDataFrame(rows, "logical_id STRING, position INT, column_name STRING, "
                                                   "target_type STRING")).first()["ddl"]
    parsed = spark._jsparkSession.sessionState().sqlParser().parseTableSchema(ddl[ddl.index("(") + 1:-1])
    assert parsed.simpleString() == ("struct<c0:timestamp,c1:boolean,c2:string,c3:decimal(10,2),"
                                     "c4:decimal(5,1),c5:int,c6:string>")


def test_repaired_gate_scores_follow_the_after_rates(spark, sf0001):
    score = quality.quality_gate_repaired(spark, sf0001).first().asDict()
    rows = quality.gate_before_after(spark, sf0001).collect()
    worst: dict[str, float] = {}
    for r in rows:
        worst[r["dimension"]] = max(worst.get(r["dimension"], 0.0), r["after_rate"] or 0.0)
    for dim, rate in worst.items():
        assert score[dim] == pytest.approx(round(100 * (1 - rate), 2))
    statuses = {r["status"] for r in rows}
    expected = "BLOCKED" if "FAIL" in statuses else (
        "SHIP WITH HOLDS" if "HOLD" in statuses else "SHIP")
    assert score["verdict"] == expected


def test_csv_export_reads_like_parquet(spark, odd):
    from martlake.sources.exports import read_export
    root = tempfile.mkdtemp(prefix="csv-")
    for name in ("raw_transactions", "payment_export"):
        src = spark.read.parquet(f"{odd}/{name}.parquet")
        (src.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(f"{root}/{name}.csv"))
        got = read_export(spark, root, name, fmt="csv")
        want = read_export(spark, odd, name)
        assert got.schema == want.schema
        assert got.count() == want.count()
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_json_array_export_reads_with_declared_types(spark):
    import json
    from martlake.sources.exports import read_export
    root = tempfile.mkdtemp(prefix="json-")
    records = [{"product_id": "P1", "merchant_id": "M0001", "catalog_price": 12.5},
               {"product_id": "P2", "merchant_id": "M0002", "catalog_price": None},
               {"product_id": "P2", "merchant_id": "M0002", "catalog_price": 13, "extra": 1}]
    with open(os.path.join(root, "product_export.json"), "w") as fh:
        json.dump(records, fh, indent=2)
    got = read_export(spark, root, "product_export", fmt="json")
    assert got.columns == ["product_id", "merchant_id", "catalog_price"]
    assert sorted(r["catalog_price"] or 0 for r in got.collect()) == [0, 12.5, 13.0]
    with open(os.path.join(root, "product_export.json"), "w") as fh:
        json.dump([{"product_id": "P1"}], fh)
    with pytest.raises(MissingColumnsError) as err:
        read_export(spark, root, "product_export", fmt="json")
    assert err.value.missing == ["merchant_id", "catalog_price"]
