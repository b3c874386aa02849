"""The purchase model: how well it ranks customers, and that it never learns from the future."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from martlake.operators.propensity import fit_purchases, rate_purchases
from martlake.plans.commerce import customer_features, predict_purchases


def _ranking(rows, score):
    """Share of (buyer, other) pairs with the buyer ahead, ties counting half, by comparing all pairs."""
    con = duckdb.connect()
    con.execute("CREATE TABLE r (score DOUBLE, bought BOOLEAN)")
    con.executemany("INSERT INTO r VALUES (?, ?)", [(float(r[score]), r["bought"]) for r in rows])
    return con.sql("""SELECT avg(CASE WHEN a.score > b.score THEN 1 WHEN a.score = b.score THEN 0.5 ELSE 0 END)
                      FROM r a, r b WHERE a.bought AND NOT b.bought""").fetchall()[0][0]


def test_ratings_of_a_past_month_and_of_today(spark, sf001, tmp_path):
    target = str(tmp_path / "purchases")
    ratings = predict_purchases(spark, sf001, target)
    features = customer_features(spark, sf001)
    test_day = features.agg(F.max("snapshot")).first()[0]
    tested = (ratings.where("bought is not null").join(features.drop("value"), ["snapshot", "customer_id"])
              .select("snapshot", "probability", "orders", "bought", "buys_next_90d").collect())
    assert len(tested) == features.where(F.col("snapshot") == F.lit(test_day)).count() >= 1000
    assert {r["snapshot"] for r in tested} == {test_day}
    assert all(r["bought"] == r["buys_next_90d"] and 0 <= r["probability"] <= 1 for r in tested)
    ranking, bought = _ranking(tested, "probability"), sum(r["bought"] for r in tested) / len(tested)
    assert ranking >= _ranking(tested, "orders") - 0.02
    assert abs(sum(r["probability"] for r in tested) / len(tested) - bought) <= 0.15
    today = ratings.where("bought is null")
    assert today.select("snapshot").distinct().count() == 1 and today.count() >= len(tested)
    assert ratings.select("snapshot", "customer_id").distinct().count() == ratings.count()

    report = spark.read.parquet(f"{target}/report").collect()
    assert len(report) == 1 and report[0]["customers"] == len(tested)
    assert report[0]["ranking"] == pytest.approx(ranking, abs=1e-6)
    saved = rate_purchases(PipelineModel.load(f"{target}/model"), spark.read.parquet(f"{target}/features"))
    both = today.join(saved.select("snapshot", "customer_id", F.col("probability").alias("again")),
                      ["snapshot", "customer_id"])
    assert both.where("abs(probability - again) > 1e-9").count() == 0 and both.count() == today.count()


def test_later_orders_do_not_change_past_ratings(spark, sf0001, tmp_path):
    first = predict_purchases(spark, sf0001, str(tmp_path / "first")).where("bought is not null")
    test_day = first.agg(F.max("snapshot")).first()[0]
    lines = spark.read.parquet(f"{sf0001}/raw_transactions.parquet")
    folder = tmp_path / "tables"
    # Made up for the test: from the test month on, one new customer orders everything.
    lines.withColumn("customer_id", F.when(F.col("order_ts_utc") < F.lit(test_day), F.col("customer_id"))
                     .otherwise("new customer")).write.parquet(str(folder / "raw_transactions.parquet"))
    spark.read.parquet(f"{sf0001}/return_log.parquet").write.parquet(str(folder / "return_log.parquet"))
    second = predict_purchases(spark, str(folder), str(tmp_path / "second")).where(
        F.col("snapshot") == F.lit(test_day))
    both = first.join(second.select("customer_id", F.col("probability").alias("again")), "customer_id")
    assert both.count() == first.count() == second.count()
    assert both.where("abs(probability - again) > 1e-6").count() == 0


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "snapshot date, customer_id string, orders long, orders_90d long, value double, "
                                      "recency_days long, returned_orders long, buys_next_90d boolean")
    with pytest.raises(ValueError, match="old enough"):
        fit_purchases(empty)
