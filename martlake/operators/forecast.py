"""Demand forecasting and inventory planning over many daily series at once.

Order lines are reduced once to long daily series ``(series, day, units)``;
after that, backtest folds, models and Monte Carlo draws are just more key
columns, so the work scales with series x folds x draws rather than looping
on the Spark driver.  Only Holt-Winters smoothing crosses into Python
(``applyInPandas`` per (series, fold), whose input is one series' training
window -- bounded by the calendar, not by the data volume).

Conventions: ``t`` is the day index from the first day of the range; the
weekday is Monday = 0; spike months are calendar months (November by
default); predictions are floored at 1 in backtests and projections.
"""

from __future__ import annotations

import sys
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.columns import (clean_category, clean_status, hashed_normal,
                                        hashed_uniform, month_start, weekday)
from martlake.operators.calendar import date_range
from martlake.operators.orders import distinct_lines
from martlake.operators.ranking import exact_quantiles, rank_rows

TOTAL = "TOTAL"
SPIKE_MONTHS = (11,)
HORIZON = 28
MIN_TRAIN = 182
FOLD_STEP = 21
LONG_HORIZON = 120
LONG_STEP = 31
LONG_MIN_TRAIN_DAYS = 120
LONG_MIN_TEST_DAYS = 40
MIN_FIT_DAYS = 8
MIN_IMPUTE_DAYS = 60
SEASON = 7
MODELS = ("naive", "seasonal_naive", "ma28", "holt_winters", "loglinear")
MARGIN_RATE = 0.20
OVERSTOCK_RATE = 0.08
YOY_SIGMA = 0.25
SIGMA_SWEEP = (0.0, 0.10, 0.20, 0.25, 0.35, 0.50)
# Alternative (margin, overstock) cost rates for the sensitivity sweep.
COST_SCENARIOS = ((0.20, 0.08), (0.25, 0.25), (0.35, 0.20), (0.40, 0.10), (0.45, 0.05))
SEED = 42


# ------------------------------------------------------------ preparation

def dedupe_retried_orders(lines: DataFrame) -> dict[str, DataFrame]:
    """Remove the second copy of retried orders.

    An order is retried when it has at least two distinct lines and every
    (product, qty, price, discount) tuple occurs an even number of times; it
    keeps the half of its lines with the smallest txn_id.  Only the lines of
    retried orders are ranked, with the distributed rank, so a huge order
    never lands in one task.  Returns ``kept`` (all columns) and ``dropped``
    (txn_id, order_id, month).
    """
    dl = distinct_lines(lines)
    tuples = dl.groupBy("order_id", "product_id", "qty", "unit_price", "discount").agg(
        F.count(F.lit(1)).alias("_k"))
    per_order = tuples.groupBy("order_id").agg(
        F.sum("_k").alias("_n"), F.bool_and((F.col("_k") % 2) == 0).alias("_even"))
    retried = per_order.where((F.col("_n") >= 2) & F.col("_even")).select("order_id", "_n")
    cand = dl.join(retried, "order_id", "inner").select("txn_id", "order_id", "order_ts_utc", "_n")
    ranked = rank_rows(cand, [F.col("txn_id").asc()], ["order_id"], rank_col="_r")
    dropped = ranked.where(F.col("_r") > F.col("_n") / 2).select(
        "txn_id", "order_id", month_start("order_ts_utc").alias("month"))
    kept = dl.join(dropped.select("txn_id"), "txn_id", "left_anti")
    return {"kept": kept, "dropped": dropped}


def merchant_categories(merchants: DataFrame) -> DataFrame:
    return merchants.select(F.col("legacy_id").alias("merchant_id"),
                            clean_category("category").alias("category")).dropDuplicates(
        ["merchant_id"])


def delivered_lines(lines: DataFrame, merchants: DataFrame, dedupe: bool = True) -> DataFrame:
    """Delivered lines (after retry dedupe) with their merchant's clean category."""
    base = dedupe_retried_orders(lines)["kept"] if dedupe else distinct_lines(lines)
    d = base.where(clean_status("status") == "delivered")
    return d.join(merchant_categories(merchants), "merchant_id", "left").withColumn(
        "day", F.col("order_ts_utc").cast("date"))


def daily_demand(lines: DataFrame, merchants: DataFrame, dedupe: bool = True,
                 start: str | None = None, end: str | None = None,
                 categories: bool = True) -> DataFrame:
    """Delivered units per (series, day), zero-filled over the global date range.

    Series are TOTAL and each merchant category present; lines of unknown
    merchants count only in TOTAL.  The range is the first to the last order
    date over all input lines unless given.
    """
    d = delivered_lines(lines, merchants, dedupe)
    if start and end:
        spine = lines.sparkSession.range(1).select(F.explode(F.sequence(
            F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("day"))
    else:
        spine = date_range(lines, "order_ts_utc", "day")
    return series_from_delivered(d, spine, categories)


def series_from_delivered(d: DataFrame, spine: DataFrame, categories: bool = True) -> DataFrame:
    """Zero-filled units per (series, day) from delivered lines (day, category, qty)."""
    total = d.groupBy("day").agg(F.sum("qty").alias("units")).withColumn("series", F.lit(TOTAL))
    parts = [total]
    if categories:
        parts.append(d.where(F.col("category").isNotNull()).groupBy(
            F.col("category").alias("series"), "day").agg(F.sum("qty").alias("units")))
    sums = reduce(DataFrame.unionByName, parts)
    keys = sums.select("series").distinct()
    grid = keys.crossJoin(spine)
    return (grid.join(sums, ["series", "day"], "left")
            .select("series", "day", F.coalesce("units", F.lit(0)).cast("long").alias("units")))


def with_index(series: DataFrame) -> DataFrame:
    """Add t (days since the first day of the range) and the weekday."""
    first = series.agg(F.min("day").alias("_d0"))
    return series.crossJoin(F.broadcast(first)).withColumns({
        "t": F.datediff("day", "_d0"), "wd": weekday("day")}).drop("_d0")


def median_prices(d: DataFrame) -> DataFrame:
    """Exact median unit price of delivered lines per series (TOTAL and each category)."""
    long = d.select(F.explode(F.array(F.lit(TOTAL), F.col("category"))).alias("series"),
                    "unit_price").where(F.col("series").isNotNull())
    return exact_quantiles(long, "unit_price", {"median_price": 0.5}, ["series"])


def demand_context(lines: DataFrame, merchants: DataFrame, returns: DataFrame,
                   dedupe: bool = True) -> DataFrame:
    """Span, units, top merchant share, returned share and median line price per series."""
    d = delivered_lines(lines, merchants, dedupe)
    long = d.select(F.explode(F.array(F.lit(TOTAL), F.col("category"))).alias("series"),
                    "day", "qty", "unit_price", "merchant_id", "order_id").where(
        F.col("series").isNotNull())
    returned = returns.select("order_id").distinct().withColumn("_ret", F.lit(True))
    long = long.join(returned, "order_id", "left")
    per = long.groupBy("series").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.sum("qty").alias("units"),
        F.sum(F.when(F.col("_ret").isNotNull(), F.col("qty")).otherwise(0)).alias("_ret_units"))
    by_m = long.groupBy("series", "merchant_id").agg(F.sum("qty").alias("_mu"))
    top = by_m.groupBy("series").agg(
        F.min_by("merchant_id", F.struct(-F.col("_mu"), F.col("merchant_id"))).alias("top_merchant"),
        F.max("_mu").alias("_top_units"))
    med = exact_quantiles(long, "unit_price", {"median_price": 0.5}, ["series"])
    out = per.join(top, "series").join(med, "series", "left")
    return out.select(
        "series", "first_day", "last_day", F.col("units").cast("long"), "top_merchant",
        (F.lit(100.0) * F.col("_top_units") / F.col("units")).alias("top_share_pct"),
        (F.lit(100.0) * F.col("_ret_units") / F.col("units")).alias("returned_pct"),
        "median_price")


def weekday_profile(series: DataFrame, spike_months=SPIKE_MONTHS,
                    name: str = TOTAL) -> DataFrame:
    s = series.where((F.col("series") == name) & ~F.month("day").isin(*spike_months))
    per = s.groupBy(weekday("day").alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"), F.avg("units").alias("mean_units"))
    lift = per.agg((F.avg(F.when(F.col("weekday") >= 5, F.col("mean_units")))
                    / F.avg(F.when(F.col("weekday") < 5, F.col("mean_units"))) - 1)
                   .alias("weekend_lift"))
    return per.crossJoin(lift).select(F.col("weekday").cast("int"), "days", "mean_units",
                                      "weekend_lift")


def seasonal_evidence(series: DataFrame, name: str = TOTAL) -> DataFrame:
    s = series.where(F.col("series") == name)
    g = s.groupBy(F.month("day").alias("month_of_year"), weekday("day").alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"), F.sum("units").alias("units"),
        F.count_distinct(F.year("day")).alias("distinct_years"))
    return g.select(F.col("month_of_year").cast("int"), F.col("weekday").cast("int"), "days",
                    F.col("units").cast("long"), "distinct_years",
                    (F.col("distinct_years") >= 2).alias("validatable"))


def rolling_mean_check(raw: DataFrame, clean: DataFrame, n: int = SEASON,
                       threshold: float = 1.02) -> DataFrame:
    """Centred n-day means of raw and clean TOTAL demand; flags raw above clean by 2%.

    The window runs over one row per day (bounded by the calendar).
    """
    half = n // 2
    w = Window.orderBy("day").rowsBetween(-half, half)

    def centred(df, name):
        s = df.where(F.col("series") == TOTAL)
        return s.select("day", F.when(F.count("units").over(w) == n, F.avg("units").over(w))
                        .alias(name))
    j = centred(raw, "raw_mean").join(centred(clean, "clean_mean"), "day", "full")
    return j.select("day", "raw_mean", "clean_mean",
                    F.coalesce(F.col("raw_mean") > F.lit(threshold) * F.col("clean_mean"),
                               F.lit(False)).alias("inflated"))


# ---------------------------------------------------------- log-linear fit

def loglinear_fit(train: DataFrame, keys: list[str], min_days: int = MIN_FIT_DAYS) -> DataFrame:
    """Least squares of ln(y) on a common slope in t and one intercept per weekday.

    With an intercept and six weekday indicators, the least-squares slope is
    the pooled within-weekday slope: sum(Sxy_w) / sum(Sxx_w); each weekday's
    intercept is mean(z_w) - slope * mean(t_w).  These are plain grouped
    aggregates, so any number of (series, fold) fits run in one pass.
    ``train`` must hold only the fitting days (y > 0).  A fit with fewer than
    ``min_days`` days, or no spread in t, gives null coefficients.
    """
    z = F.log(F.col("y"))
    per_w = train.groupBy(*keys, "wd").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("t").alias("_mt"), F.avg(z).alias("_mz"),
        F.regr_sxx(z, F.col("t")).alias("_sxx"), F.regr_sxy(z, F.col("t")).alias("_sxy"))
    pooled = per_w.groupBy(*keys).agg(
        F.sum("_n").alias("n_fit"),
        F.try_divide(F.sum("_sxy"), F.sum("_sxx")).alias("_slope"),
        *[F.max(F.when(F.col("wd") == k, F.struct("_mz", "_mt"))).alias(f"_w{k}")
          for k in range(7)])
    ok = (F.col("n_fit") >= min_days) & F.col("_slope").isNotNull()
    slope = F.when(ok, F.col("_slope"))
    return pooled.select(*keys, "n_fit", slope.alias("slope"), *[
        F.when(ok, F.col(f"_w{k}._mz") - F.col("_slope") * F.col(f"_w{k}._mt")).alias(f"i{k}")
        for k in range(7)])


def loglinear_predict(rows: DataFrame, coefs: DataFrame, keys: list[str],
                      out: str = "fitted") -> DataFrame:
    """exp(intercept[weekday] + slope * t) for rows with (keys, t, wd).

    A weekday never seen in the fit uses the Monday intercept (its indicator
    would be an all-zero column, whose minimum-norm coefficient is 0).
    """
    j = rows.join(coefs, keys, "left")
    icpt = F.coalesce(F.element_at(F.array(*[F.col(f"i{k}") for k in range(7)]),
                                   (F.col("wd") + 1).cast("int")), F.col("i0"))
    return j.withColumn(out, F.exp(icpt + F.col("slope") * F.col("t"))).drop(
        "n_fit", "slope", *[f"i{k}" for k in range(7)])


def fit_days(df: DataFrame, exclude_months=SPIKE_MONTHS, exclude_periods=()) -> F.Column:
    """Days usable for the log fit: positive demand outside the excluded months."""
    cond = (F.col("y") > 0) & ~F.month("day").isin(*exclude_months)
    for p in exclude_periods:
        cond = cond & (month_start("day") != F.to_date(F.lit(p)))
    return cond


def forecast_loglinear(series: DataFrame, exclude_months=SPIKE_MONTHS,
                       exclude_periods=()) -> DataFrame:
    """Per series: fitted demand for every day and the monthly trend exp(30 slope) - 1."""
    s = with_index(series).withColumn("y", F.col("units").cast("double"))
    coefs = loglinear_fit(s.where(fit_days(s, exclude_months, exclude_periods)), ["series"])
    pred = loglinear_predict(s, coefs, ["series"])
    trend = coefs.select("series", (F.exp(F.lit(30.0) * F.col("slope")) - 1).alias("monthly_trend"))
    return pred.join(trend, "series", "left").select("series", "day", "units", "fitted",
                                                     "monthly_trend")


def impute_spikes(series: DataFrame, spike_months=SPIKE_MONTHS,
                  min_days: int = MIN_IMPUTE_DAYS) -> DataFrame:
    """Replace spike-month days with the log-linear fit on the other days.

    A series with fewer than ``min_days`` positive non-spike days is left as it is.
    """
    fitted = forecast_loglinear(series, spike_months)
    clean_days = series.where((F.col("units") > 0) & ~F.month("day").isin(*spike_months)) \
        .groupBy("series").agg(F.count(F.lit(1)).alias("_clean"))
    j = fitted.join(clean_days, "series", "left")
    do = (F.month("day").isin(*spike_months) & (F.coalesce("_clean", F.lit(0)) >= min_days)
          & F.col("fitted").isNotNull())
    return j.select("series", "day", "units",
                    F.when(do, F.col("fitted")).otherwise(F.col("units").cast("double"))
                    .alias("imputed"), do.alias("was_imputed"))


# ------------------------------------------------------------ folds

def rolling_origin_folds(series: DataFrame, min_train: int = MIN_TRAIN, h: int = HORIZON,
                         step: int = FOLD_STEP, spike_months=SPIKE_MONTHS,
                         name: str = TOTAL) -> DataFrame:
    """Expanding-window folds over one series: origin o = min_train + k * step, o + h <= n."""
    s = with_index(series.where(F.col("series") == name))
    n = s.agg(F.count(F.lit(1)).alias("n"), F.min("day").alias("d0"))
    kmax = F.floor((F.col("n") - h - min_train) / step).cast("int")
    k = F.when(kmax >= 0, F.sequence(F.lit(0), kmax)).otherwise(F.array().cast("array<int>"))
    folds = n.select("d0", F.explode(k).alias("k")).select(
        (F.col("k") + 1).cast("int").alias("fold"),
        (F.lit(min_train) + F.col("k") * step).cast("int").alias("origin"), "d0")
    folds = folds.select("fold", "origin",
                         F.date_add("d0", F.col("origin") - 1).alias("train_end"),
                         F.date_add("d0", F.col("origin")).alias("test_start"),
                         F.date_add("d0", F.col("origin") + h - 1).alias("test_end"))
    test_days = F.sequence("test_start", "test_end")
    spike = F.exists(test_days, lambda d: F.month(d).isin(*spike_months))
    return folds.withColumn("spike", spike)


# ------------------------------------------------------------ models

def _train_test(s: DataFrame, folds: DataFrame, h: int) -> tuple[DataFrame, DataFrame]:
    """Training rows (t < origin) and horizon rows (lead 1..h) per (series, fold)."""
    f = F.broadcast(folds.select("fold", "origin"))
    train = s.join(f, s["t"] < f["origin"], "inner")
    horizon = s.select("series").distinct().crossJoin(f).select(
        "series", "fold", "origin", F.explode(F.sequence(F.lit(1), F.lit(h))).alias("lead"))
    first = s.agg(F.min("day").alias("_d0"))
    horizon = horizon.crossJoin(F.broadcast(first)).withColumns({
        "t": F.col("origin") + F.col("lead") - 1}).withColumn(
        "day", F.date_add("_d0", F.col("t"))).withColumn("wd", weekday("day")).drop("_d0")
    return train, horizon


def baseline_forecasts(train: DataFrame, horizon: DataFrame, keys: list[str]) -> DataFrame:
    """Naive, seasonal naive and 28-day moving average, as (keys, lead, model, pred)."""
    last = train.groupBy(*keys).agg(F.max("t").alias("_L"),
                                    F.max_by("y", "t").alias("_naive"))
    tail = train.join(last, keys).where(F.col("t") > F.col("_L") - 28)
    ma = tail.groupBy(*keys).agg(F.avg("y").alias("_ma"))
    week = train.join(last, keys).where(F.col("t") > F.col("_L") - SEASON).select(
        *keys, (F.col("t") - (F.col("_L") - SEASON + 1)).alias("_slot"),
        F.col("y").alias("_sn"))
    hz = horizon.join(last, keys).join(ma, keys).withColumn(
        "_slot", (F.col("lead") - 1) % SEASON)
    hz = hz.join(week, [*keys, "_slot"], "left")
    return hz.select(*keys, "lead", "day", F.explode(F.array(
        F.struct(F.lit("naive").alias("model"), F.col("_naive").alias("pred")),
        F.struct(F.lit("seasonal_naive").alias("model"), F.col("_sn").alias("pred")),
        F.struct(F.lit("ma28").alias("model"), F.col("_ma").alias("pred")))).alias("m")
    ).select(*keys, "lead", "day", "m.model", "m.pred")


def loglinear_forecasts(train: DataFrame, horizon: DataFrame, keys: list[str],
                        exclude_months=()) -> DataFrame:
    coefs = loglinear_fit(train.where(fit_days(train, exclude_months)), keys)
    p = loglinear_predict(horizon, coefs, keys, "pred")
    return p.select(*keys, "lead", "day", F.lit("loglinear").alias("model"), "pred")


# Smoothing weights (alpha, beta, gamma) from which each fit starts its search.
HW_ALPHAS = (0.05, 0.1, 0.2, 0.3, 0.5, 0.7)
HW_BETAS = (0.01, 0.05, 0.1, 0.2)
HW_GAMMAS = (0.05, 0.1, 0.2, 0.3)
HW_FIRST_STEP, HW_LAST_STEP = 0.1, 0.002


def smooth(y: np.ndarray, weights: np.ndarray, m: int = SEASON) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Run additive smoothing once per row of weights, side by side: squared one-step error, level, trend, seasonals.

    Level from the first season's mean, trend from the change between the
    first two seasons' means, seasonals from the first season.
    """
    a, b, g = weights.T
    level = np.full(len(weights), y[:m].mean())
    trend = np.full(len(weights), (y[m:2 * m].mean() - y[:m].mean()) / m)
    season = np.tile(y[:m] - y[:m].mean(), (len(weights), 1))
    sse = np.zeros(len(weights))
    for i in range(m, len(y)):
        before = season[:, i % m]
        sse += (y[i] - level - trend - before) ** 2
        raised = a * (y[i] - before) + (1 - a) * (level + trend)
        trend = b * (raised - level) + (1 - b) * trend
        season[:, i % m] = g * (y[i] - raised) + (1 - g) * before
        level = raised
    return sse, level, trend, season


def fit_weights(y: np.ndarray, m: int = SEASON) -> np.ndarray:
    """The weights with the smallest one-step error: the best of the grid, then a local search around it.

    All 26 neighbours of the best point are tried at once; the search moves on to a
    better one, and halves its step where there is none.  The error never rises.
    """
    grid = np.array([(a, b, g) for a in HW_ALPHAS for b in HW_BETAS for g in HW_GAMMAS])
    errors = smooth(y, grid, m)[0]
    best, error, step = grid[np.argmin(errors)], errors.min(), HW_FIRST_STEP
    around = np.stack(np.meshgrid(*[(-1, 0, 1)] * 3), -1).reshape(-1, 3)
    while step > HW_LAST_STEP:
        near = np.clip(best + step * around, 0, 1)
        errors = smooth(y, near, m)[0]
        if errors.min() < error * (1 - 1e-9):
            best, error = near[np.argmin(errors)], errors.min()
        else:
            step /= 2
    return best


def holt_winters_path(y: np.ndarray, h: int, m: int = SEASON) -> np.ndarray:
    """Additive Holt-Winters forecast of h steps with fitted weights; the mean if there are under two seasons."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n < 2 * m:
        return np.full(h, y.mean() if n else np.nan)
    _, level, trend, season = smooth(y, fit_weights(y, m)[None, :], m)
    steps = np.arange(1, h + 1)
    return level[0] + steps * trend[0] + season[0, (n + steps - 1) % m]


def holt_winters_forecasts(train: DataFrame, horizon: DataFrame, keys: list[str],
                           value: str = "y") -> DataFrame:
    """Holt-Winters per key group via ``applyInPandas``; one group is one series window."""
    h_max = horizon.groupBy(*keys).agg(F.max("lead").alias("_h"))
    data = train.select(*keys, "t", F.col(value).alias("_y")).join(h_max, keys)
    key_types = {f.name: f.dataType.simpleString() for f in train.schema.fields if f.name in keys}
    schema = ", ".join([f"{k} {key_types[k]}" for k in keys] + ["lead INT", "pred DOUBLE"])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        h = int(pdf["_h"].iloc[0])
        path = holt_winters_path(pdf["_y"].to_numpy(), h)
        out = pd.DataFrame({"lead": np.arange(1, h + 1, dtype=np.int32), "pred": path})
        for key in keys:
            out[key] = pdf[key].iloc[0]
        return out[[*keys, "lead", "pred"]]

    # Ship this module's functions by value so executors need not have the
    # package installed to run the smoothing kernel.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    preds = data.groupBy(*keys).applyInPandas(run, schema)
    return horizon.select(*keys, "lead", "day").join(preds, [*keys, "lead"], "left").select(
        *keys, "lead", "day", F.lit("holt_winters").alias("model"), "pred")


def all_forecasts(train: DataFrame, horizon: DataFrame, keys: list[str], models=MODELS,
                  floor: float | None = 1.0) -> DataFrame:
    """Every model's forecast for the horizon rows of each key group.

    Training and horizon rows (series x folds x days, bounded by the
    calendar) are checkpointed once: each model family reads them several
    times, and without the cut every read would re-plan and re-run the whole
    chain from the raw lines.
    """
    train = train.checkpoint(eager=True)
    horizon = horizon.checkpoint(eager=True)
    parts = []
    if {"naive", "seasonal_naive", "ma28"} & set(models):
        parts.append(baseline_forecasts(train, horizon, keys).where(F.col("model").isin(*models)))
    if "loglinear" in models:
        parts.append(loglinear_forecasts(train, horizon, keys))
    if "holt_winters" in models:
        parts.append(holt_winters_forecasts(train, horizon, keys))
    out = reduce(DataFrame.unionByName, parts)
    if floor is not None:
        out = out.withColumn("pred", F.greatest(F.col("pred"), F.lit(floor)))
    return out


def forecast_baselines(series: DataFrame, h: int = HORIZON) -> DataFrame:
    """Naive, seasonal naive and 28-day mean forecasts for the h days after each series ends."""
    s = with_index(series).withColumn("y", F.col("units").cast("double"))
    last = s.groupBy("series").agg((F.max("t") + 1).alias("origin"))
    train = s.withColumn("fold", F.lit(0))
    horizon = last.select("series", F.lit(0).alias("fold"), "origin",
                          F.explode(F.sequence(F.lit(1), F.lit(h))).alias("lead"))
    first = s.agg(F.min("day").alias("_d0"))
    horizon = horizon.crossJoin(first).withColumn("t", F.col("origin") + F.col("lead") - 1) \
        .withColumn("day", F.date_add("_d0", F.col("t"))).drop("_d0")
    out = baseline_forecasts(train, horizon, ["series", "fold"])
    return out.select("series", "model", "day", F.col("pred").alias("forecast"))


# ------------------------------------------------------------ backtests

def _indexed(series: DataFrame, value: str = "units") -> DataFrame:
    return with_index(series).withColumn("y", F.col(value).cast("double"))


def backtest(series: DataFrame, folds: DataFrame, h: int = HORIZON, models=MODELS,
             spike_months=SPIKE_MONTHS) -> DataFrame:
    """Per (series, model, fold): MAPE (actual > 0), MAE, RMSE on the h test days.

    Also returns each model's mean MAPE over non-spike folds and the winner
    (lowest such mean) per series.
    """
    s = _indexed(series)
    train, horizon = _train_test(s, folds, h)
    preds = all_forecasts(train, horizon, ["series", "fold"], models)
    actual = s.select("series", "day", F.col("y").alias("actual"))
    j = preds.join(actual, ["series", "day"], "inner")
    err = F.col("pred") - F.col("actual")
    per = j.groupBy("series", "model", "fold").agg(
        F.avg(F.when(F.col("actual") > 0, F.abs(err) / F.col("actual") * 100)).alias("mape"),
        F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"))
    per = per.join(F.broadcast(folds.select("fold", "spike")), "fold")
    means = per.where(~F.col("spike")).groupBy("series", "model").agg(
        F.avg("mape").alias("mean_mape_non_spike"))
    best = means.groupBy("series").agg(F.min_by("model", F.struct("mean_mape_non_spike", "model"))
                                       .alias("_winner"))
    out = per.join(means, ["series", "model"], "left").join(best, "series", "left")
    return out.select("series", "model", "fold", "spike", "mape", "mae", "rmse",
                      "mean_mape_non_spike", (F.col("model") == F.col("_winner")).alias("winner"))


def backtest_predictions(series: DataFrame, folds: DataFrame, h: int = HORIZON,
                         models=MODELS) -> DataFrame:
    s = _indexed(series)
    train, horizon = _train_test(s, folds, h)
    preds = all_forecasts(train, horizon, ["series", "fold"], models)
    actual = s.select("series", "day", F.col("y").alias("actual"))
    return preds.join(actual, ["series", "day"], "inner")


def lead_time_error(series: DataFrame, folds: DataFrame, scores: DataFrame,
                    h: int = HORIZON) -> DataFrame:
    """The winning model's mean absolute % error per lead day, and its linear slope."""
    winners = scores.where("winner").select("series", "model").distinct()
    preds = backtest_predictions(series, folds, h).join(winners, ["series", "model"], "inner")
    ape = F.when(F.col("actual") > 0, F.abs(F.col("pred") - F.col("actual")) / F.col("actual") * 100)
    per = preds.groupBy("series", "model", "lead").agg(F.avg(ape).alias("mape"))
    slope = per.groupBy("series").agg(F.regr_slope("mape", "lead").alias("slope_per_day"))
    return per.join(slope, "series").select("series", "model", F.col("lead").cast("int"),
                                            "mape", "slope_per_day")


def _impute_train(train: DataFrame, keys: list[str], spike_months=SPIKE_MONTHS,
                  min_days: int = MIN_IMPUTE_DAYS) -> DataFrame:
    """Impute spike-month days of each training window from a fit on the rest of it."""
    fitrows = train.where(fit_days(train, spike_months))
    coefs = loglinear_fit(fitrows, keys)
    clean = fitrows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_clean"))
    p = loglinear_predict(train, coefs, keys, "_fit").join(clean, keys, "left")
    do = (F.month("day").isin(*spike_months) & (F.coalesce("_clean", F.lit(0)) >= min_days)
          & F.col("_fit").isNotNull())
    return p.withColumn("y", F.when(do, F.col("_fit")).otherwise(F.col("y"))).drop("_fit", "_clean")


def long_folds(series: DataFrame, h: int = LONG_HORIZON, step: int = LONG_STEP,
               min_train: int = MIN_TRAIN, name: str = TOTAL) -> DataFrame:
    return rolling_origin_folds(series, min_train, h, step, name=name)


def backtest_long(series: DataFrame, h: int = LONG_HORIZON, step: int = LONG_STEP,
                  models=MODELS, spike_months=SPIKE_MONTHS, name: str = TOTAL) -> dict:
    """Long-horizon race on imputed training data, scored on non-spike test days.

    Folds need 120+ training days and 40+ non-spike test days.  Per model:
    mean MAPE, mean signed total error (pred - actual) / actual, mean absolute
    bias, fold count and the effective number of folds (distinct test days
    over mean test days per fold).  Returns ``summary`` and per-fold ``errors``.
    """
    s = _indexed(series.where(F.col("series") == name))
    folds = long_folds(series, h, step, name=name)
    train, horizon = _train_test(s, folds, h)
    train = _impute_train(train, ["series", "fold"], spike_months)
    preds = all_forecasts(train, horizon, ["series", "fold"], models)
    actual = s.select("series", "day", F.col("y").alias("actual"))
    test = preds.join(actual, ["series", "day"]).where(~F.month("day").isin(*spike_months))
    sizes = test.where(F.col("model") == models[0]).groupBy("series", "fold").agg(
        F.count(F.lit(1)).alias("_test_days"))
    train_sizes = train.groupBy("series", "fold").agg(F.count(F.lit(1)).alias("_train_days"))
    ok = sizes.join(train_sizes, ["series", "fold"]).where(
        (F.col("_test_days") >= LONG_MIN_TEST_DAYS)
        & (F.col("_train_days") >= LONG_MIN_TRAIN_DAYS)).select("series", "fold", "_test_days")
    # Scored test rows (series x folds x days) feed the errors, the summary and
    # the effective fold count; materialise them so the models run once.
    t = test.join(ok, ["series", "fold"], "inner").checkpoint(eager=True)
    ape = F.when(F.col("actual") > 0, F.abs(F.col("pred") - F.col("actual")) / F.col("actual") * 100)
    errors = t.groupBy("series", "model", "fold").agg(
        F.avg(ape).alias("mape"),
        ((F.sum("pred") - F.sum("actual")) / F.sum("actual")).alias("signed_error"))
    eff = t.where(F.col("model") == models[0]).groupBy("series").agg(
        (F.count_distinct("day") / F.avg("_test_days")).alias("_eff"))
    summary = errors.groupBy("series", "model").agg(
        F.avg("mape").alias("mape"), F.avg("signed_error").alias("bias"),
        F.avg(F.abs("signed_error")).alias("abs_bias"), F.count(F.lit(1)).alias("folds"))
    best = summary.groupBy("series").agg(F.min_by("model", F.struct("mape", "model"))
                                         .alias("_winner"))
    summary = summary.join(eff, "series", "left").join(best, "series").select(
        "series", "model", "mape", "bias", "abs_bias", "folds",
        F.col("_eff").alias("effective_folds"), (F.col("model") == F.col("_winner")).alias("winner"))
    return {"summary": summary, "errors": errors, "folds": folds}


def project_period(series: DataFrame, start: str, end: str, models=MODELS,
                   spike_months=SPIKE_MONTHS) -> DataFrame:
    """Each model's total for [start, end] from the spike-imputed series (floored at 1).

    Empty once the series reach the end of the period: nothing is left to project.
    """
    imp = impute_spikes(series, spike_months).select("series", "day", F.col("imputed").alias("y"))
    s = with_index(imp)
    last = s.agg(F.max("t").alias("_L"), F.min("day").alias("_d0"))
    row = last.select(
        (F.col("_L") + 1).alias("origin"),
        (F.datediff(F.to_date(F.lit(end)), "_d0") - F.col("_L")).alias("_h"), "_d0").where("_h >= 1")
    h_rows = row.select("origin", "_d0", F.explode(F.sequence(F.lit(1), F.col("_h"))).alias("lead"))
    horizon = s.select("series").distinct().crossJoin(h_rows).withColumn(
        "t", F.col("origin") + F.col("lead") - 1).withColumn(
        "day", F.date_add("_d0", F.col("t"))).withColumn("wd", weekday("day")).withColumn(
        "fold", F.lit(0)).drop("_d0")
    train = s.withColumn("fold", F.lit(0))
    preds = all_forecasts(train, horizon, ["series", "fold"], models)
    in_period = (F.col("day") >= F.to_date(F.lit(start))) & (F.col("day") <= F.to_date(F.lit(end)))
    return preds.where(in_period).groupBy("series", "model").agg(
        F.sum("pred").alias("baseline"), F.count(F.lit(1)).alias("days"))


# ------------------------------------------------------------ spike sizing

def spike_uplift(series: DataFrame, spike_months=SPIKE_MONTHS) -> DataFrame:
    """Per (series, spike month present): actual over a baseline fitted without any spike month."""
    fitted = forecast_loglinear(series, spike_months)
    sp = fitted.where(F.month("day").isin(*spike_months)).withColumn("month", month_start("day"))
    ape = F.when(F.col("units") > 0, F.abs(F.col("fitted") - F.col("units")) / F.col("units") * 100)
    g = sp.groupBy("series", "month").agg(
        F.sum("units").cast("double").alias("actual"), F.sum("fitted").alias("baseline"),
        F.avg(ape).alias("mape_if_ignored"))
    return g.select("series", "month", "actual", "baseline",
                    F.try_divide(F.col("actual"), F.col("baseline")).alias("uplift"),
                    (F.col("actual") - F.col("baseline")).alias("extra_units"), "mape_if_ignored")


def latest_spike_days(series: DataFrame, name: str = TOTAL,
                      spike_months=SPIKE_MONTHS) -> DataFrame:
    """(day index k, units, fitted) for the latest spike month of one series."""
    fitted = forecast_loglinear(series, spike_months).where(F.col("series") == name)
    sp = fitted.where(F.month("day").isin(*spike_months)).withColumn("month", month_start("day"))
    latest = sp.agg(F.max("month").alias("_m"))
    days = sp.join(latest, sp["month"] == latest["_m"]).select("day", "units", "fitted")
    w = Window.orderBy("day")
    return days.withColumn("k", F.row_number().over(w) - 1)


def bootstrap_ratios(pairs: DataFrame, draws: int, seed: int = SEED,
                     purpose: str = "uplift") -> DataFrame:
    """Ratio of sums over resampled day pairs, one row per draw.

    Each draw picks k days with replacement by hashed uniforms of
    (seed, purpose, draw, slot): the draws do not depend on partitioning.
    The pair table has one row per day of one month, so it is broadcast.
    """
    spark = pairs.sparkSession
    n = pairs.agg(F.count(F.lit(1)).alias("_k"))
    slots = spark.range(draws).select(F.col("id").alias("draw")).crossJoin(F.broadcast(n)) \
        .select("draw", "_k", F.explode(F.sequence(F.lit(0), F.col("_k") - 1)).alias("slot"))
    pick = F.floor(hashed_uniform(F.lit(str(seed)), F.lit(purpose), F.col("draw"),
                                  F.col("slot")) * F.col("_k")).cast("int")
    chosen = slots.withColumn("k", pick).join(F.broadcast(pairs.select("k", "units", "fitted")),
                                              "k")
    return chosen.groupBy("draw").agg((F.sum("units") / F.sum("fitted")).alias("ratio"))


def uplift_interval(series: DataFrame, draws: int = 4000, seed: int = SEED) -> DataFrame:
    ratios = bootstrap_ratios(latest_spike_days(series), draws, seed)
    q = ratios.agg(F.percentile("ratio", [0.05, 0.5, 0.95]).alias("_q"))
    return q.select(F.col("_q")[0].alias("p5"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p95"),
                    ((F.col("_q")[2] - F.col("_q")[0]) / F.col("_q")[1]).alias("spread"))


def phantom_spike(raw: DataFrame, clean: DataFrame, month: str = "2026-03-01",
                  spike_months=SPIKE_MONTHS) -> DataFrame:
    """A suspect month's uplift on raw and deduplicated TOTAL demand, with defect units."""
    parts = []
    for version, df in (("raw", raw), ("clean", clean)):
        f = forecast_loglinear(df.where(F.col("series") == TOTAL), spike_months, (month,))
        m = f.where(month_start("day") == F.to_date(F.lit(month))).agg(
            F.sum("units").cast("double").alias("units"), F.sum("fitted").alias("baseline"))
        parts.append(m.withColumn("version", F.lit(version)))
    both = parts[0].unionByName(parts[1])
    pivot = both.agg(F.max(F.when(F.col("version") == "raw", F.col("units"))).alias("_r"),
                     F.max(F.when(F.col("version") == "clean", F.col("units"))).alias("_c"))
    return both.crossJoin(pivot).select(
        "version", "units", "baseline", (F.col("units") / F.col("baseline")).alias("uplift"),
        (F.col("_r") - F.col("_c")).alias("defect_units"))


# ------------------------------------------------------------ planning

def draw_table(errors: DataFrame, ratios: DataFrame, draws: int, seed: int = SEED) -> DataFrame:
    """Common random numbers: (draw, e, u, z) shared by every series and every sweep.

    e is a backtest fold's signed error picked by a hashed uniform, u an
    uplift bootstrap ratio, z a hashed standard normal.
    """
    spark = errors.sparkSession
    e = errors.select(F.col("signed_error").alias("e")).withColumn(
        "_i", F.row_number().over(Window.orderBy("e")) - 1)
    ne = e.agg(F.count(F.lit(1)).alias("_ne"))
    base = spark.range(draws).select(F.col("id").alias("draw")).crossJoin(F.broadcast(ne))
    base = base.withColumn("_i", F.floor(hashed_uniform(F.lit(str(seed)), F.lit("error"),
                                                        F.col("draw")) * F.col("_ne")).cast("int"))
    base = base.join(F.broadcast(e), "_i", "left").drop("_i", "_ne")
    base = base.join(ratios.select("draw", F.col("ratio").alias("u")), "draw", "left")
    return base.withColumn("z", hashed_normal(F.lit(str(seed)), F.lit("noise"), F.col("draw")))


def demand_draws(baselines: DataFrame, draws: DataFrame, sigma: float | None = YOY_SIGMA
                 ) -> DataFrame:
    """Demand per (series, draw) = baseline / (1 + e) * u * exp(sigma * z).

    With ``sigma=None`` the frame must carry a ``sigma`` column (sweeps).
    """
    sig = F.col("sigma") if sigma is None else F.lit(float(sigma))
    return baselines.crossJoin(draws).withColumn("demand", F.col("baseline") / (1 + F.coalesce("e", F.lit(0.0)))
                        * F.coalesce("u", F.lit(1.0)) * F.exp(sig * F.col("z")))


def sorted_draws(demand: DataFrame, keys: list[str]) -> DataFrame:
    """One sorted array of draws per key (its length is the number of draws)."""
    return demand.groupBy(*keys).agg(F.array_sort(F.collect_list("demand")).alias("_arr"))


def array_quantile(arr: F.Column, level: F.Column) -> F.Column:
    """Linear-interpolation quantile of a sorted array at a per-row level."""
    n = F.size(arr)
    h = (n - 1) * level
    lo = F.floor(h).cast("int")
    hi = F.least(lo + 1, n - 1)
    v_lo = F.element_at(arr, lo + 1)
    v_hi = F.element_at(arr, hi + 1)
    return v_lo + (h - lo) * (v_hi - v_lo)


def demand_quantiles(demand: DataFrame, probs=(0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95)
                     ) -> DataFrame:
    s = sorted_draws(demand, ["series"])
    return s.select("series", F.size("_arr").alias("draws"),
                    *[array_quantile(F.col("_arr"), F.lit(p)).alias(f"p{int(round(p * 100)):02d}")
                      for p in probs],
                    F.aggregate("_arr", F.lit(0.0), lambda a, x: a + x).alias("_sum")).withColumn(
        "mean", F.col("_sum") / F.col("draws")).drop("_sum")


def inventory_commitment(demand: DataFrame, prices: DataFrame, margin: float = MARGIN_RATE,
                         overstock: float = OVERSTOCK_RATE,
                         overrides: dict | None = None) -> DataFrame:
    """Newsvendor: commit the margin / (margin + overstock) quantile of each series' demand.

    ``overrides`` maps a series to its own (margin, overstock); value and cost
    use each series' own rates and median price.
    """
    spark = demand.sparkSession
    rates = spark.createDataFrame([(k, float(m), float(o)) for k, (m, o) in
                                   (overrides or {}).items()] or [("", 0.0, 0.0)],
                                  "series STRING, _m DOUBLE, _o DOUBLE")
    s = sorted_draws(demand, ["series"]).join(F.broadcast(rates), "series", "left")
    m = F.coalesce("_m", F.lit(margin))
    o = F.coalesce("_o", F.lit(overstock))
    s = s.withColumns({"margin": m, "overstock": o, "service_level": m / (m + o)})
    s = s.withColumns({
        "p50": array_quantile(F.col("_arr"), F.lit(0.5)),
        "p90": array_quantile(F.col("_arr"), F.lit(0.9)),
        "commit_units": array_quantile(F.col("_arr"), F.col("service_level"))})
    s = s.join(prices.select("series", F.col("median_price").alias("price")), "series", "left")
    return s.select("series", "service_level", "margin", "overstock", "p50", "p90",
                    "commit_units", (F.col("commit_units") - F.col("p50")).alias("buffer_units"),
                    "price", (F.col("commit_units") * F.col("price")).alias("retail_value"),
                    (F.col("commit_units") * F.col("price") * (1 - F.col("margin")))
                    .alias("cost_value"))


def service_level_cost_curve(demand: DataFrame, prices: DataFrame, margin: float = MARGIN_RATE,
                             overstock: float = OVERSTOCK_RATE) -> DataFrame:
    """Expected shortage plus overstock cost at service levels 0.50..0.975 (step 0.005)."""
    spark = demand.sparkSession
    levels = spark.range(96).select((F.lit(0.5) + F.col("id") * 0.005).alias("level"))
    q = sorted_draws(demand, ["series"]).crossJoin(F.broadcast(levels)).select(
        "series", "level", array_quantile(F.col("_arr"), F.col("level")).alias("q"))
    j = demand.select("series", "demand").join(q, "series")
    price = prices.select("series", F.col("median_price").alias("price"))
    cost = j.groupBy("series", "level", "q").agg(
        F.avg(F.lit(margin) * F.greatest(F.col("demand") - F.col("q"), F.lit(0.0))
              + F.lit(overstock) * F.greatest(F.col("q") - F.col("demand"), F.lit(0.0)))
        .alias("_unit_cost")).join(price, "series", "left")
    cost = cost.withColumn("expected_cost", F.col("_unit_cost") * F.col("price"))
    best = cost.groupBy("series").agg(F.min_by("level", F.struct("expected_cost", "level"))
                                      .alias("_best"))
    return cost.join(best, "series").select(
        "series", F.round("level", 3).alias("service_level"), F.col("q").alias("units"),
        "expected_cost", (F.abs(F.col("level") - F.col("_best")) < 1e-9).alias("cheapest"))


def sensitivity_sweeps(baselines: DataFrame, draws: DataFrame, prices: DataFrame,
                       sigmas=SIGMA_SWEEP, scenarios=COST_SCENARIOS,
                       margin: float = MARGIN_RATE, overstock: float = OVERSTOCK_RATE
                       ) -> DataFrame:
    """Commitments under alternative noise levels and cost pairs, reusing the same draws."""
    spark = baselines.sparkSession
    sig = spark.createDataFrame([(float(s),) for s in sigmas], "sigma DOUBLE")
    d = baselines.crossJoin(F.broadcast(sig)).crossJoin(draws).withColumn(
        "demand", F.col("baseline") / (1 + F.coalesce("e", F.lit(0.0)))
        * F.coalesce("u", F.lit(1.0)) * F.exp(F.col("sigma") * F.col("z")))
    level = margin / (margin + overstock)
    by_sigma = sorted_draws(d, ["series", "sigma"]).select(
        F.lit("sigma").alias("sweep"), F.format_string("sigma %.2f", "sigma").alias("scenario"),
        "series", "sigma", F.lit(margin).alias("margin"), F.lit(overstock).alias("overstock"),
        F.lit(level).alias("service_level"),
        array_quantile(F.col("_arr"), F.lit(0.5)).alias("p50"),
        array_quantile(F.col("_arr"), F.lit(level)).alias("commit_units"),
        array_quantile(F.col("_arr"), F.lit(0.9)).alias("p90"))
    sc = spark.createDataFrame([(f"margin {m:.0%}, overstock {o:.0%}", float(m), float(o)) for m, o in scenarios],
                               "scenario STRING, margin DOUBLE, overstock DOUBLE")
    base = sorted_draws(d.where(F.abs(F.col("sigma") - YOY_SIGMA) < 1e-12), ["series"])
    lvl = F.col("margin") / (F.col("margin") + F.col("overstock"))
    by_cost = base.crossJoin(F.broadcast(sc)).select(
        F.lit("cost").alias("sweep"), "scenario", "series", F.lit(YOY_SIGMA).alias("sigma"),
        "margin", "overstock", lvl.alias("service_level"),
        array_quantile(F.col("_arr"), F.lit(0.5)).alias("p50"),
        array_quantile(F.col("_arr"), lvl).alias("commit_units"),
        array_quantile(F.col("_arr"), F.lit(0.9)).alias("p90"))
    out = by_sigma.unionByName(by_cost).join(
        prices.select("series", F.col("median_price").alias("price")), "series", "left")
    return out.withColumn("commit_cost", F.col("commit_units") * F.col("price")
                          * (1 - F.col("margin"))).drop("price")


def commitment_tranches(commitments: DataFrame, baselines: DataFrame) -> DataFrame:
    """Category totals: firm (P50) and option tranches, pooling gap, spike-riding units, band."""
    cats = commitments.where(F.col("series") != TOTAL)
    pooled = commitments.where(F.col("series") == TOTAL).select(
        F.col("commit_units").alias("_pooled"))
    base = baselines.where(F.col("series") != TOTAL).select("series", "baseline")
    j = cats.join(base, "series", "left")
    agg = j.agg(
        F.sum("commit_units").alias("commit_units"), F.sum("p50").alias("firm_units"),
        F.sum("p90").alias("_p90"), F.sum("cost_value").alias("commit_cost"),
        F.sum((F.col("commit_units") - F.col("baseline")) * F.col("price") * (1 - F.col("margin")))
        .alias("spike_cash"),
        F.sum(F.col("commit_units") - F.col("baseline")).alias("spike_units"))
    return agg.crossJoin(pooled).select(
        "commit_units", "commit_cost", "firm_units",
        (F.col("commit_units") - F.col("firm_units")).alias("option_units"),
        (F.col("commit_units") - F.col("_pooled")).alias("pooling_gap_units"),
        "spike_units", "spike_cash", (F.col("_p90") - F.col("firm_units")).alias("p50_p90_band"))


def category_mix(delivered: DataFrame, prices: DataFrame, month: int = 11) -> DataFrame:
    """Category shares of units in the latest spike month and overall, and their gap."""
    d = delivered.where(F.col("category").isNotNull())
    latest = d.where(F.month("day") == month).agg(F.max(month_start("day")).alias("_m"))
    j = d.crossJoin(latest)
    in_m = month_start("day") == F.col("_m")
    per = j.groupBy(F.col("category").alias("category")).agg(
        F.sum(F.when(in_m, F.col("qty")).otherwise(0)).alias("_nov"), F.sum("qty").alias("_all"))
    w = Window.partitionBy()
    per = per.withColumns({
        "nov_share_pct": F.lit(100.0) * F.col("_nov") / F.sum("_nov").over(w),
        "all_share_pct": F.lit(100.0) * F.col("_all") / F.sum("_all").over(w)})
    per = per.withColumn("gap_pts", F.col("nov_share_pct") - F.col("all_share_pct"))
    per = per.join(prices.select(F.col("series").alias("category"), "median_price"), "category",
                   "left")
    return per.select(
        "category", "nov_share_pct", "all_share_pct", "gap_pts", "median_price",
        F.max(F.abs("gap_pts")).over(w).alias("max_gap_pts"),
        (F.sum(F.col("nov_share_pct") * F.col("median_price")).over(w) / 100)
        .alias("weighted_price"))


def weekly_staging(series: DataFrame, commitments: DataFrame, month: int = 11) -> DataFrame:
    """Spread each series' commitment over weeks of the month by the observed daily shape.

    Week = (day of month - 1) // 7 + 1 of the latest observed spike month;
    each week's units are rounded half to even, then accumulated.
    """
    s = series.where(F.month("day") == month)
    latest = s.groupBy("series").agg(F.max(month_start("day")).alias("_m"))
    s = s.join(latest, "series").where(month_start("day") == F.col("_m"))
    wk = s.groupBy("series", ((F.dayofmonth("day") - 1) / 7).cast("int").alias("_w")).agg(
        F.sum("units").alias("_u"))
    wk = wk.withColumn("share_pct", F.lit(100.0) * F.col("_u")
                       / F.sum("_u").over(Window.partitionBy("series")))
    j = wk.join(commitments.select("series", "commit_units"), "series")
    j = j.withColumn("units", F.bround(F.col("share_pct") / 100 * F.col("commit_units"), 0))
    return j.select("series", (F.col("_w") + 1).cast("int").alias("week"), "share_pct", "units",
                    F.sum("units").over(Window.partitionBy("series").orderBy("_w")
                                        .rowsBetween(Window.unboundedPreceding, 0))
                    .alias("cumulative_units"))
