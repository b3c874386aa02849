"""Reports that have no SQL, against plain Python on small tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from martlake.operators import explore as ex
from martlake.operators import rfm
from martlake.plans import estate, explore, forecast, kpi, quality


def test_null_rates_count_every_column(spark):
    rows = spark.createDataFrame([(1, None), (None, None), (3, "x"), (4, "y")], "a int, b string")
    assert {tuple(r) for r in ex.null_rates({"t": rows, "none": rows.limit(0)}).collect()} == {
        ("t", "a", 25.0), ("t", "b", 50.0), ("none", "a", None), ("none", "b", None)}


def test_segment_shares_add_up_per_label(spark):
    segments = spark.createDataFrame([(f"c{i}", "loyal" if i % 4 else "lost") for i in range(12)], "customer_id string, segment string")
    labels = spark.createDataFrame([(f"c{i}", "x" if i < 8 else None) for i in range(12)], "customer_id string, label string")
    assert {tuple(r) for r in rfm.segment_recovery(segments, labels).collect()} == {
        ("x", "loyal", 6, 75.0), ("x", "lost", 2, 25.0), (None, "loyal", 3, 75.0), (None, "lost", 1, 25.0)}


def test_contract_violations_are_counted_per_rule(spark):
    at = dt.datetime(2026, 1, 1)
    fact = [(1, "o1", at, "paid", "M1", "P1", 1, 5.0, False), (1, "o1", at, "paid", "M1", "P1", 1, 5.0, False),
            (2, None, None, "lost", "M9", "P9", 0, -1.0, False), (3, "o3", at, None, None, "P9", None, None, True)]
    star = {
        "fact_order_lines": spark.createDataFrame(fact, "txn_id long, order_id string, order_ts timestamp_ntz, status string, "
                                                  "merchant_id string, product_id string, qty long, net_amount double, "
                                                  "is_orphan_product boolean"),
        "merchant_dimension": spark.createDataFrame([("M1", "no such category")], "merchant_id string, category string"),
        "product_dimension": spark.createDataFrame([("P1",)], "product_id string"),
        "clean_payments": spark.createDataFrame([("o1", dt.datetime(2025, 1, 1)), ("o3", at), ("o9", None)],
                                                "order_id string, paid_ts_utc timestamp_ntz"),
        "customer_dimension": spark.createDataFrame([(at, "a", None), (at, "a", None), (at, "b", None)],
                                                    "signup_ts timestamp_ntz, channel string, region string")}
    assert {r.rule: r.violations for r in quality.contract_violations(star).collect()} == {
        "txn_id_unique_not_null": 2, "order_id_not_null": 1, "order_ts_not_null": 1, "status_not_null": 1,
        "merchant_id_not_null": 1, "status_accepted": 1, "merchant_id_in_dimension": 1, "qty_min_1": 1, "net_amount_min_0": 1,
        "product_id_in_dimension": 1, "payment_after_order": 1, "category_canonical": 1, "customer_fingerprint_unique": 2}


def test_findings_are_ranked_and_count_lines_once(spark, odd):
    found = explore.rank_findings(spark, odd).orderBy("rank").collect()
    impacts = [abs(r.impact) for r in found]
    assert impacts == sorted(impacts, reverse=True) and [r["rank"] for r in found] == list(range(1, len(found) + 1))
    lines = spark.read.parquet(f"{odd}/raw_transactions.parquet").toPandas()
    once = lines.drop_duplicates("txn_id")
    value = lambda t: (t.qty * t.unit_price * (1 - t.discount)).sum()
    catalog = spark.read.parquet(f"{odd}/product_export.parquet").toPandas().product_id
    orphans = once[~once.product_id.isin(catalog)]
    by_name = {r.finding: (r.rows, r.impact) for r in found}
    assert by_name["resent_rows"] == (len(lines) - len(once), pytest.approx(value(lines) - value(once)))
    assert by_name["orphan_line_product"] == (len(orphans), pytest.approx(value(orphans)))


def test_scorecard_without_retried_copies_has_the_same_orders_and_less_value(spark, sf001):
    raw, clean = ({r["metric"]: r for r in f(spark, sf001).collect()} for f in (kpi.kpi_scorecard, kpi.kpi_scorecard_deduplicated))
    # The retries fall into the quarter before the last one.
    assert len(raw) == 8 and clean["orders"] == raw["orders"] and clean["return_rate_pct"] == raw["return_rate_pct"]
    assert clean["gmv"][2] < raw["gmv"][2] and clean["gmv"][1] <= raw["gmv"][1]


def test_registered_copies_are_merged_without_losing_rows_or_columns(spark, tmp_path):
    copies = {"s1": [("ID", "INT"), ("NAME", "VARCHAR(9)")], "s2": [("ID", "BIGINT"), ("NOTE", "VARCHAR(9)")], "s3": [("ID", "INT")]}
    columns = [(s, "L1", c, t) for s, cs in copies.items() for c, t in cs] + [("s4", "L1", "ID", "INT")]
    spark.createDataFrame(columns, "schema_name string, logical_id string, column_name string, dtype string").write.parquet(
        f"{tmp_path}/estate_columns.parquet")
    spark.createDataFrame([(s, "t", "L1", "things", "d", 1) for s in (*copies, "s4")],
                          "schema_name string, physical_name string, logical_id string, logical_name string, domain string, "
                          "n_columns long").write.parquet(f"{tmp_path}/estate_tables.parquet")
    spark.createDataFrame([(1, "a"), (2, "b")], "ID int, NAME string").createOrReplaceTempView("s1_t")
    spark.createDataFrame([(3, "c")], "ID long, NOTE string").createOrReplaceTempView("s2_t")
    spark.createDataFrame([(4,), (4,)], "ID int").createOrReplaceTempView("s3_t")
    merged = estate.merge_registered_copies(spark, str(tmp_path), f"{tmp_path}/out", "{schema_name}_{physical_name}")
    assert {(r.schema_name, r.rows) for r in merged.collect()} == {("s1", 2), ("s2", 1), ("s3", 2), ("s4", None)}
    rows = spark.read.parquet(f"{tmp_path}/out/L1")
    assert set(rows.columns) == {"server_source", "ID", "NAME", "NOTE"}
    assert sorted(json.dumps(r.asDict(), sort_keys=True) for r in rows.collect()) == sorted(json.dumps(r) for r in (
        {"ID": "1", "NAME": "a", "NOTE": None, "server_source": "s1"}, {"ID": "2", "NAME": "b", "NOTE": None, "server_source": "s1"},
        {"ID": "3", "NAME": None, "NOTE": "c", "server_source": "s2"}, {"ID": "4", "NAME": None, "NOTE": None, "server_source": "s3"},
        {"ID": "4", "NAME": None, "NOTE": None, "server_source": "s3"}))


def test_planning_jobs_go_on_from_a_saved_plan(spark, sf0001, tmp_path):
    commits = forecast.demand_forecast_plan(spark, sf0001, str(tmp_path / "plan"))
    by_series = {r.series: r.asDict() for r in commits.collect()}
    written = spark.read.option("header", True).csv(f"{tmp_path}/plan/commitments").collect()
    assert by_series and {r.series for r in written} == set(by_series)
    saved = f"{tmp_path}/plan/inputs"
    # The folder of exports doesn't exist, so nothing but the saved inputs can be read.
    again = forecast.inventory_commitment(spark, "/no/exports", saved)
    assert {r.series: r.asDict() for r in again.collect()} == by_series
    quantiles = forecast.demand_quantiles(spark, "/no/exports", saved)
    assert {r.series for r in quantiles.collect()} >= set(by_series)
    for job in (forecast.service_level_cost_curve, forecast.sensitivity_sweeps, forecast.commitment_tranches, forecast.weekly_staging):
        assert job(spark, "/no/exports", saved).count() > 0
