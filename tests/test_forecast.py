"""Forecasting and planning on series made here, whose trend, season and spikes are known."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlake.operators import forecast as fc

SLOPE = 0.001
FIRST = dt.date(2024, 7, 1)


def normal(k: int) -> float:
    """Demand of day k without spikes: a trend, and a factor per weekday."""
    return 100 * math.exp(SLOPE * k) * (1 + 0.1 * ((FIRST + dt.timedelta(k)).weekday()))


@pytest.fixture(scope="module")
def series(spark):
    """730 days in which November sells twice as much as its trend says."""
    rows = []
    for k in range(730):
        day = FIRST + dt.timedelta(k)
        rows.append(("TOTAL", day, normal(k) * (2 if day.month == 11 else 1)))
    return spark.createDataFrame(rows, "series STRING, day DATE, units DOUBLE").checkpoint()


def test_loglinear_fit_finds_trend_and_season(series):
    found = fc.forecast_loglinear(series).orderBy("day").collect()
    assert [r.fitted for r in found] == pytest.approx([normal(k) for k in range(730)])
    assert found[0].monthly_trend == pytest.approx(math.exp(30 * SLOPE) - 1)


def test_spikes_are_sized_and_imputed(series):
    imputed = fc.impute_spikes(series).orderBy("day").collect()
    assert [r.imputed for r in imputed] == pytest.approx([normal(k) for k in range(730)])
    assert {r.was_imputed for r in imputed if r.day.month == 11} == {True}
    sized = fc.spike_uplift(series).orderBy("month").collect()
    assert [(r.month.year, r.uplift, r.mape_if_ignored) for r in sized] == [
        (2024, pytest.approx(2), pytest.approx(50)), (2025, pytest.approx(2), pytest.approx(50))]
    assert sized[0].extra_units == pytest.approx(sized[0].baseline)
    assert list(fc.uplift_interval(series, 50).first()) == pytest.approx([2, 2, 2, 0])


def test_rolling_means_mark_inflated_days(spark, series):
    clean = series.where("day < '2024-08-01'")
    raw = clean.withColumn("units", F.when(F.col("day") == "2024-07-15", F.col("units") * 2).otherwise(F.col("units")))
    found = fc.rolling_mean_check(raw, clean).orderBy("day").collect()
    assert [r.day.day for r in found if r.inflated] == list(range(12, 19))
    assert found[2].raw_mean is None and found[3].clean_mean == pytest.approx(np.mean([normal(k) for k in range(7)]))


def test_the_true_model_wins_the_backtests(spark, series):
    calm = spark.createDataFrame([("TOTAL", FIRST + dt.timedelta(k), normal(k)) for k in range(730)], series.schema)
    folds = fc.rolling_origin_folds(calm).where("fold > 20 and fold < 24")
    scores = fc.backtest(calm, folds, models=("naive", "loglinear")).checkpoint()
    by_model = {r.model: r for r in scores.where("fold = 22").collect()}
    assert by_model["loglinear"].mape == pytest.approx(0, abs=1e-6) and by_model["naive"].mape > 5
    assert {r.model for r in scores.where("winner").collect()} == {"loglinear"}
    lead = fc.lead_time_error(calm, folds, scores).collect()
    assert sorted(r.lead for r in lead) == list(range(1, 29))
    assert [r.mape for r in lead] + [lead[0].slope_per_day] == pytest.approx([0] * 29, abs=1e-6)
    long = fc.backtest_long(series, models=("naive", "loglinear"))["summary"].collect()
    assert {r.model: r.winner for r in long} == {"naive": False, "loglinear": True}
    assert [r.bias for r in long if r.winner] == pytest.approx([0], abs=1e-6)


def test_a_month_ahead_is_projected_from_normal_demand(series):
    found = fc.project_period(series, "2026-07-10", "2026-07-19", models=("loglinear",)).first()
    assert (found.days, found.baseline) == (10, pytest.approx(sum(normal(k) for k in range(739, 749))))
    assert fc.project_period(series, "2026-05-01", "2026-05-31", models=("loglinear",)).isEmpty()


def test_a_phantom_spike_vanishes_in_clean_demand(series):
    raw = series.withColumn("units", F.when(F.trunc("day", "month") == "2026-03-01", F.col("units") * 1.5).otherwise(F.col("units")))
    found = {r.version: r for r in fc.phantom_spike(raw, series).collect()}
    assert (found["raw"].uplift, found["clean"].uplift) == (pytest.approx(1.5), pytest.approx(1))
    assert found["raw"].defect_units == pytest.approx(found["clean"].units / 2)


@pytest.fixture(scope="module")
def demand(spark):
    """One hundred and one draws per series: A from 1 to 101, TOTAL three times that."""
    rows = [(s, float(k * f)) for s, f in (("A", 1), ("TOTAL", 3)) for k in range(1, 102)]
    return spark.createDataFrame(rows, "series STRING, demand DOUBLE")


@pytest.fixture(scope="module")
def prices(spark):
    return spark.createDataFrame([("A", 10.0), ("TOTAL", 10.0)], "series STRING, median_price DOUBLE")


def test_quantiles_commitments_and_tranches(spark, demand, prices):
    a = fc.demand_quantiles(demand).where("series = 'A'").first()
    assert (a.draws, a.p05, a.p50, a.p90, a.mean) == (101, pytest.approx(6), 51, pytest.approx(91), 51)
    commits = fc.inventory_commitment(demand, prices, 0.3, 0.1)
    a = commits.where("series = 'A'").first()
    assert (a.service_level, a.commit_units, a.buffer_units) == pytest.approx((0.75, 76, 25))
    assert (a.retail_value, a.cost_value) == pytest.approx((760, 532))
    own = fc.inventory_commitment(demand, prices, 0.3, 0.1, {"A": (0.1, 0.1)}).where("series = 'A'").first()
    assert own.commit_units == pytest.approx(51)
    t = fc.commitment_tranches(commits, spark.createDataFrame([("A", 40.0), ("TOTAL", 120.0)], "series STRING, baseline DOUBLE")).first()
    assert (t.firm_units, t.option_units, t.pooling_gap_units, t.spike_units, t.spike_cash, t.p50_p90_band) == pytest.approx(
        (51, 25, 76 - 228, 36, 252, 40))


def test_cheapest_service_level_is_the_cost_ratio(demand, prices):
    curve = fc.service_level_cost_curve(demand, prices, 0.3, 0.1).where("series = 'A'").collect()
    for r in curve:
        cost = np.mean([0.3 * max(k - r.units, 0) + 0.1 * max(r.units - k, 0) for k in range(1, 102)]) * 10
        assert r.expected_cost == pytest.approx(cost)
    assert len(curve) == 96 and [r.service_level for r in curve if r.cheapest] == [pytest.approx(0.75, abs=0.006)]


def test_draws_combine_error_uplift_and_noise(spark, prices):
    errors = spark.createDataFrame([(-0.5,)], "signed_error DOUBLE")
    ratios = spark.range(200).select(F.col("id").alias("draw"), F.lit(2.0).alias("ratio"))
    draws = fc.draw_table(errors, ratios, 200).checkpoint()
    base = spark.createDataFrame([("A", 10.0)], "series STRING, baseline DOUBLE")
    assert {r.demand for r in fc.demand_draws(base, draws, 0.0).collect()} == {40.0}
    noisy = fc.demand_draws(base, draws, 0.5).select(F.stddev(F.log(F.col("demand") / 40)), F.avg(F.log(F.col("demand") / 40))).first()
    assert noisy[0] == pytest.approx(0.5, rel=0.2) and noisy[1] == pytest.approx(0, abs=0.12)
    sweeps = {r.scenario: r for r in fc.sensitivity_sweeps(base, draws, prices).collect()}
    assert sweeps["sigma 0.00"].commit_units == pytest.approx(40) and sweeps["sigma 0.00"].commit_cost == pytest.approx(320)
    wide, narrow = (sweeps[f"sigma {s}"].p90 - sweeps[f"sigma {s}"].p50 for s in ("0.50", "0.10"))
    assert wide > narrow > 0
    assert sweeps["margin 25%, overstock 25%"].commit_units == pytest.approx(sweeps["margin 25%, overstock 25%"].p50)


def test_commitments_are_staged_by_last_novembers_weeks(spark):
    rows = [("A", dt.date(y, 11, d), float(u)) for y, weeks in ((2024, (9, 9, 9, 9, 9)), (2025, (1, 1, 2, 4, 0)))
            for u, d in zip(weeks, (1, 8, 15, 22, 29), strict=True)]
    series = spark.createDataFrame(rows, "series STRING, day DATE, units DOUBLE")
    staged = fc.weekly_staging(series, spark.createDataFrame([("A", 80.0)], "series STRING, commit_units DOUBLE")).orderBy("week")
    assert [(r.week, r.units, r.cumulative_units) for r in staged.collect()] == [
        (1, 10, 10), (2, 10, 20), (3, 20, 40), (4, 40, 80), (5, 0, 80)]


def test_smoothing_weights_are_found_and_never_worse_than_the_grid():
    rng = np.random.default_rng(2)
    truth = np.array([0.37, 0.06, 0.22])
    level, trend, season, y = 100.0, 0.3, 10 * np.sin(np.arange(7)), []
    for k in range(4000):
        error = rng.normal(0, 3)
        y.append(level + trend + season[k % 7] + error)
        raised = level + trend + truth[0] * error
        trend += truth[1] * truth[0] * error
        season[k % 7] += truth[2] * (1 - truth[0]) * error
        level = raised
    y = np.array(y)
    found = fc.fit_weights(y)
    assert found == pytest.approx(truth, abs=0.05)
    grid = np.array([(a, b, g) for a in fc.HW_ALPHAS for b in fc.HW_BETAS for g in fc.HW_GAMMAS])
    for part in (y, y[:60], rng.uniform(0, 9, 40), np.full(30, 5.0)):
        assert fc.smooth(part, fc.fit_weights(part)[None])[0][0] <= fc.smooth(part, grid)[0].min() + 1e-9
