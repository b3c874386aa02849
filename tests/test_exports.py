"""Text exports, written contracts and whole replacement of the star, on tables made here or given."""

from __future__ import annotations

import json
import warnings

import pytest
from pyspark.sql import functions as F
from martlake.plans import quality, warehouse
from martlake.sources import exports


def write_text(spark, folder, target, names):
    for name in names:
        rows = spark.read.parquet(f"{folder}/{name}.parquet")
        text = rows.select(*[F.col(c).cast("string").alias(c) for c in rows.columns])
        (text.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(f"{target}/{name}.csv"))


def test_gate_gives_the_same_result_on_csv_as_on_parquet(spark, odd, tmp_path):
    write_text(spark, odd, tmp_path, quality.GATE_TABLES)
    assert quality.quality_gate(spark, str(tmp_path)).collect() == quality.quality_gate(spark, odd).collect()


def test_jobs_run_on_exports_with_names_of_their_own(spark, odd, tmp_path):
    own = {"raw_transactions": {"txn_id": "Transaction no.", "status": "order_id", "order_id": "status", "qty": "pieces"},
           "payment_export": {"amount_reported": "amount"}}
    for name in quality.GATE_TABLES:
        rows = spark.read.parquet(f"{odd}/{name}.parquet")
        names = own.get(name, {})
        text = rows.select(*[F.col(c).cast("string").alias(names.get(c, c)) for c in rows.columns], F.lit("x").alias("amount_reported")
                           if name == "payment_export" else F.lit("y").alias("note"))
        text.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option(
            "ignoreTrailingWhiteSpace", False).csv(f"{tmp_path}/{name}.csv")
    with pytest.raises(exports.MissingColumnsError, match="txn_id"):
        quality.quality_gate(spark, str(tmp_path))
    (tmp_path / "columns.json").write_text(json.dumps(own))
    assert quality.quality_gate(spark, str(tmp_path)).collect() == quality.quality_gate(spark, odd).collect()
    held, expected = (quality.evidence_snapshot(spark, folder).drop("source_sha256") for folder in (str(tmp_path), odd))
    assert held.exceptAll(expected).isEmpty() and expected.exceptAll(held).isEmpty()
    (tmp_path / "columns.json").write_text(json.dumps({"raw_transactions": {"txn": "id"}}))
    with pytest.raises(ValueError, match="raw_transactions.txn"):
        exports.read_export(spark, str(tmp_path), "raw_transactions")


def test_text_survives_and_misfits_are_counted(spark, tmp_path):
    # Made-up values: quotes, breaks, spaces, nothing and empty text.
    labels = ['say "hi"', "two\nlines", " spaced ", "", None, "comma, back\\slash", "日本", "a}b"]
    rows = [(f"P{i}", label, "12.5" if i % 2 else "n/a") for i, label in enumerate(labels)]
    frame = spark.createDataFrame(rows, "product_id string, merchant_id string, catalog_price string")
    (frame.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(f"{tmp_path}/csv/product_export.csv"))
    (tmp_path / "json").mkdir()
    with open(tmp_path / "json" / "product_export.json", "w") as out:
        json.dump([r.asDict() for r in frame.collect()], out, indent=1)
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        for kind in ("csv", "json"):
            counts = exports.load_text_exports(spark, f"{tmp_path}/{kind}", f"{tmp_path}/{kind}/out", tables=["product_export"])
            assert {r.column_name: (r.rows, r.nulls, r.unparsed, r.distinct_values) for r in counts.collect()} == {
                "product_id": (8, 0, 0, 8), "merchant_id": (8, 1, 0, 7), "catalog_price": (8, 0, 4, 1)}
            loaded = spark.read.parquet(f"{tmp_path}/{kind}/out/product_export").orderBy("product_id").collect()
            assert [r.merchant_id for r in loaded] == labels
            assert [r.catalog_price for r in loaded] == [None, 12.5] * 4


def test_one_json_array_is_read_by_many_tasks(spark, tmp_path):
    records = [{"product_id": f"P{i}", "merchant_id": "M", "catalog_price": i / 4} for i in range(20_000)]
    (tmp_path / "product_export.json").write_text(json.dumps(records, indent=2))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        with warnings.catch_warnings():
            warnings.simplefilter("error")
            found = exports.read_export(spark, str(tmp_path), "product_export")
        tasks = found.select(F.spark_partition_id()).distinct().count()
        assert tasks > 4 and found.agg(F.count("*"), F.sum("catalog_price")).first() == (20_000, sum(range(20_000)) / 4)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    (tmp_path / "product_export.json").write_text(json.dumps([{**records[0], "merchant_id": "}"}]))
    with pytest.warns(UserWarning, match="can't be split"):
        assert exports.read_export(spark, str(tmp_path), "product_export").first()["merchant_id"] == "}"


def test_a_stopped_build_leaves_the_old_star(spark, sf0001, odd, tmp_path, monkeypatch):
    target = str(tmp_path / "star")
    rows = {r.table_name: r.rows for r in warehouse.build_star_schema(spark, sf0001, target).collect()}
    monkeypatch.setattr(warehouse.wh, "clean_payments", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        warehouse.build_star_schema(spark, odd, target)
    star = warehouse.latest_star(spark, target)
    assert {n: t.count() for n, t in star.items()} == {n: rows[n] for n in warehouse.STAR_TABLES}
    monkeypatch.undo()
    warehouse.build_star_schema(spark, odd, target)
    lines = spark.read.parquet(f"{odd}/raw_transactions.parquet").select("txn_id").distinct().count()
    assert warehouse.latest_star(spark, target)["fact_order_lines"].count() == spark.table("fact_order_lines").count() == lines
