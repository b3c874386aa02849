"""Forecast jobs: validated order history to daily demand, model races, spike sizing,
and a stock commitment per category.

Each job takes a session and the folder holding the exports.  Jobs that
reuse the daily series many times checkpoint it once (in the shared
checkpoint folder) so the line-level dedupe is not recomputed per branch.
The ``*_SQL`` constants state results that have an exact definition in DuckDB
SQL over views named like the source tables; the test suite compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators import forecast as fc
from martlake.operators.calendar import date_range
from martlake.session import checkpoint_root, scratch_path
from martlake.sources.exports import Tables, checked_exports
from martlake.sources.sinks import write_result

PLAN_START = "2026-11-01"
PLAN_END = "2026-11-30"
SUSPECT_MONTH = "2026-03-01"
DRAWS = 10000
BOOTSTRAP_DRAWS = 4000
PLAN_TABLES = ("series", "summary", "baselines", "draws", "prices")

# Retried orders and delivered lines with their merchant category, as DuckDB CTEs.
_DEDUPE_CTE = """
dl AS (SELECT * FROM raw_transactions QUALIFY row_number() OVER (PARTITION BY txn_id) = 1),
tup AS (SELECT order_id, count(*) AS k FROM dl GROUP BY order_id, product_id, qty, unit_price, discount),
ro AS (SELECT order_id, sum(k) AS n FROM tup GROUP BY 1 HAVING sum(k) >= 2 AND bool_and(k % 2 = 0)),
rk AS (SELECT dl.txn_id, dl.order_id, dl.order_ts_utc, ro.n,
              row_number() OVER (PARTITION BY dl.order_id ORDER BY dl.txn_id) AS r
       FROM dl JOIN ro USING (order_id)),
dropped AS (SELECT txn_id, order_id, CAST(date_trunc('month', order_ts_utc) AS DATE) AS month
            FROM rk WHERE r > n / 2),
kept AS (SELECT * FROM dl WHERE txn_id NOT IN (SELECT txn_id FROM dropped))
"""

DEDUPE_RETRIED_ORDERS_SQL = "WITH " + _DEDUPE_CTE + " SELECT * FROM dropped"

_MCAT = """
mcat AS (SELECT legacy_id AS merchant_id, any_value(coalesce(CASE lower(trim(category))
    WHEN 'electronics' THEN 'Electronics' WHEN 'beauty' THEN 'Beauty' WHEN 'grocery' THEN 'Grocery'
    WHEN 'grocary' THEN 'Grocery' WHEN 'apparel' THEN 'Apparel' WHEN 'home & living' THEN 'Home & Living'
    WHEN 'toys & kids' THEN 'Toys & Kids' WHEN 'toys and kids' THEN 'Toys & Kids'
    WHEN 'sports & outdoor' THEN 'Sports & Outdoor' WHEN 'pet supplies' THEN 'Pet Supplies' END,
    trim(category))) AS category FROM merchant_extract GROUP BY 1)
"""

_DAILY_CTE = _DEDUPE_CTE + "," + _MCAT + """,
dv AS (SELECT k.*, m.category, CAST(k.order_ts_utc AS DATE) AS day FROM kept k
       LEFT JOIN mcat m USING (merchant_id) WHERE lower(trim(k.status)) = 'delivered'),
sums AS (SELECT 'TOTAL' AS series, day, sum(qty) AS units FROM dv GROUP BY ALL
         UNION ALL SELECT category, day, sum(qty) FROM dv WHERE category IS NOT NULL GROUP BY ALL),
b AS (SELECT min(CAST(order_ts_utc AS DATE)) AS lo, max(CAST(order_ts_utc AS DATE)) AS hi
      FROM raw_transactions),
spine AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
daily AS (SELECT s.series, sp.day, CAST(coalesce(u.units, 0) AS BIGINT) AS units
          FROM (SELECT DISTINCT series FROM sums) s CROSS JOIN spine sp
          LEFT JOIN sums u ON u.series = s.series AND u.day = sp.day)
"""

DAILY_DEMAND_SQL = "WITH " + _DAILY_CTE + " SELECT * FROM daily"

DEMAND_CONTEXT_SQL = "WITH " + _DAILY_CTE + """,
l AS (SELECT 'TOTAL' AS series, * FROM dv UNION ALL SELECT category, * FROM dv
      WHERE category IS NOT NULL),
mu AS (SELECT series, merchant_id, sum(qty) AS u FROM l GROUP BY ALL),
top AS (SELECT series, arg_min(merchant_id, (-u, merchant_id)) AS top_merchant, max(u) AS tu
        FROM mu GROUP BY 1)
SELECT series, min(day) AS first_day, max(day) AS last_day, CAST(sum(qty) AS BIGINT) AS units,
       any_value(top_merchant) AS top_merchant, 100.0 * any_value(tu) / sum(qty) AS top_share_pct,
       100.0 * coalesce(sum(qty) FILTER (WHERE order_id IN (SELECT order_id FROM return_log)), 0)
         / sum(qty) AS returned_pct,
       quantile_cont(unit_price, 0.5) AS median_price
FROM l JOIN top USING (series) GROUP BY series
"""

WEEKDAY_PROFILE_SQL = "WITH " + _DAILY_CTE + """,
p AS (SELECT CAST(isodow(day) - 1 AS INT) AS weekday, count(*) AS days, avg(units) AS mean_units
      FROM daily WHERE series = 'TOTAL' AND month(day) <> 11 GROUP BY 1)
SELECT *, (SELECT avg(mean_units) FILTER (WHERE weekday >= 5) / avg(mean_units)
           FILTER (WHERE weekday < 5) - 1 FROM p) AS weekend_lift FROM p
"""

SEASONAL_EVIDENCE_SQL = "WITH " + _DAILY_CTE + """
SELECT CAST(month(day) AS INT) AS month_of_year, CAST(isodow(day) - 1 AS INT) AS weekday,
       count(*) AS days, CAST(sum(units) AS BIGINT) AS units,
       count(DISTINCT year(day)) AS distinct_years, count(DISTINCT year(day)) >= 2 AS validatable
FROM daily WHERE series = 'TOTAL' GROUP BY ALL
"""

FORECAST_BASELINES_SQL = "WITH " + _DAILY_CTE + """,
lst AS (SELECT series, max(day) AS L FROM daily GROUP BY 1),
h AS (SELECT series, L, CAST(i AS INT) AS h FROM lst, range(1, 29) t(i))
SELECT h.series, 'naive' AS model, L + h.h AS day,
       CAST((SELECT units FROM daily d WHERE d.series = h.series AND d.day = L) AS DOUBLE) AS forecast
FROM h
UNION ALL
SELECT h.series, 'seasonal_naive', L + h.h,
       (SELECT units FROM daily d WHERE d.series = h.series AND d.day = L - 6 + (h.h - 1) % 7)
FROM h
UNION ALL
SELECT h.series, 'ma28', L + h.h,
       (SELECT avg(units) FROM daily d WHERE d.series = h.series AND d.day > L - 28) FROM h
"""

ROLLING_ORIGIN_FOLDS_SQL = "WITH " + _DAILY_CTE + """,
t AS (SELECT count(*) AS n, min(day) AS d0 FROM daily WHERE series = 'TOTAL'),
o AS (SELECT CAST(k + 1 AS INT) AS fold, CAST(182 + 21 * k AS INTEGER) AS origin, d0
      FROM t, range(0, 1000) r(k) WHERE 182 + 21 * k + 28 <= n)
SELECT fold, CAST(d0 + (origin - 1) AS DATE) AS train_end, CAST(d0 + origin AS DATE) AS test_start,
       CAST(d0 + (origin + 27) AS DATE) AS test_end,
       EXISTS (SELECT 1 FROM range(0, 28) q(j)
               WHERE month(d0 + CAST(origin + j AS INTEGER)) = 11) AS spike
FROM o
"""

CATEGORY_MIX_SQL = "WITH " + _DAILY_CTE + """,
c AS (SELECT * FROM dv WHERE category IS NOT NULL),
lm AS (SELECT max(date_trunc('month', day)) AS m FROM c WHERE month(day) = 11),
s AS (SELECT category, coalesce(sum(qty) FILTER (WHERE date_trunc('month', day) = (SELECT m FROM lm)), 0)
               AS nov, sum(qty) AS al FROM c GROUP BY 1),
med AS (SELECT category, quantile_cont(unit_price, 0.5) AS median_price FROM c GROUP BY 1),
r AS (SELECT category, 100.0 * nov / sum(nov) OVER () AS nov_share_pct,
             100.0 * al / sum(al) OVER () AS all_share_pct, median_price
      FROM s JOIN med USING (category))
SELECT category, nov_share_pct, all_share_pct, nov_share_pct - all_share_pct AS gap_pts, median_price,
       max(abs(nov_share_pct - all_share_pct)) OVER () AS max_gap_pts,
       sum(nov_share_pct * median_price) OVER () / 100 AS weighted_price
FROM r
"""


# ------------------------------------------------------------------- jobs

def _series(spark: SparkSession, root: str, dedupe: bool = True) -> DataFrame:
    t = Tables(spark, root)
    return fc.daily_demand(t.lines, t.merchants, dedupe)


def _series_checkpointed(spark: SparkSession, root: str, dedupe: bool = True) -> DataFrame:
    checkpoint_root(spark)
    return _series(spark, root, dedupe).checkpoint(eager=True)


def dedupe_retried_orders(spark: SparkSession, root: str, target: str | None = None
                          ) -> DataFrame:
    """Drop the second copy of retried orders; write the kept lines; return dropped lines.

    A summary (dropped rows, orders and months) is written beside the lines.
    """
    target = (target or scratch_path(spark, "forecast", "dedupe", unique=True)).rstrip("/")
    out = fc.dedupe_retried_orders(Tables(spark, root).lines)
    dropped = out["dropped"].checkpoint(eager=True)
    out["kept"].write.mode("overwrite").parquet(f"{target}/lines")
    dropped.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("orders"),
                F.count_distinct("month").alias("months")).write.mode("overwrite").json(
        f"{target}/summary")
    return dropped


def daily_demand(spark: SparkSession, root: str) -> DataFrame:
    return _series(spark, root)


def demand_context(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fc.demand_context(t.lines, t.merchants, t.returns)


def weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    return fc.weekday_profile(_series_checkpointed(spark, root))


def seasonal_evidence(spark: SparkSession, root: str) -> DataFrame:
    return fc.seasonal_evidence(_series_checkpointed(spark, root))


def rolling_mean_check(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    raw = fc.daily_demand(t.lines, t.merchants, dedupe=False, categories=False)
    clean = fc.daily_demand(t.lines, t.merchants, dedupe=True, categories=False)
    return fc.rolling_mean_check(raw.checkpoint(eager=True), clean.checkpoint(eager=True))


def forecast_loglinear(spark: SparkSession, root: str) -> DataFrame:
    return fc.forecast_loglinear(_series_checkpointed(spark, root)).select("series", "day", "fitted",
                                                               "monthly_trend")


def impute_spikes(spark: SparkSession, root: str) -> DataFrame:
    return fc.impute_spikes(_series_checkpointed(spark, root))


def forecast_baselines(spark: SparkSession, root: str) -> DataFrame:
    return fc.forecast_baselines(_series_checkpointed(spark, root))


def rolling_origin_folds(spark: SparkSession, root: str) -> DataFrame:
    return fc.rolling_origin_folds(_series_checkpointed(spark, root)).select(
        "fold", "train_end", "test_start", "test_end", "spike")


def forecast_holt_winters(spark: SparkSession, root: str) -> DataFrame:
    """Holt-Winters forecasts for every series and every backtest fold (fold 0 = after the data).

    Each (series, fold) is one ``applyInPandas`` group holding that series'
    training window.
    """
    s = fc._indexed(_series_checkpointed(spark, root))
    folds = fc.rolling_origin_folds(s.select("series", "day", "units"))
    n = s.agg((F.max("t") + 1).alias("origin"))
    full = n.select(F.lit(0).alias("fold"), F.col("origin").cast("int").alias("origin"))
    all_folds = folds.select("fold", "origin").unionByName(full)
    train, horizon = fc._train_test(s, all_folds, fc.HORIZON)
    preds = fc.holt_winters_forecasts(train, horizon, ["series", "fold"])
    return preds.select("series", "fold", "day", F.col("pred").alias("forecast"))


def backtest_models(spark: SparkSession, root: str) -> DataFrame:
    """28-day rolling-origin race of five models on the TOTAL series."""
    s = _series_checkpointed(spark, root).where(F.col("series") == fc.TOTAL)
    return fc.backtest(s, fc.rolling_origin_folds(s))


def lead_time_error(spark: SparkSession, root: str) -> DataFrame:
    s = _series_checkpointed(spark, root).where(F.col("series") == fc.TOTAL)
    folds = fc.rolling_origin_folds(s)
    scores = fc.backtest(s, folds).checkpoint(eager=True)
    return fc.lead_time_error(s, folds, scores)


def spike_uplift(spark: SparkSession, root: str) -> DataFrame:
    return fc.spike_uplift(_series_checkpointed(spark, root))


def uplift_interval(spark: SparkSession, root: str, draws: int = BOOTSTRAP_DRAWS) -> DataFrame:
    return fc.uplift_interval(_series_checkpointed(spark, root), draws)


def backtest_long(spark: SparkSession, root: str) -> DataFrame:
    return fc.backtest_long(_series_checkpointed(spark, root))["summary"]


def project_month(spark: SparkSession, root: str, start: str = PLAN_START,
                  end: str = PLAN_END) -> DataFrame:
    return fc.project_period(_series_checkpointed(spark, root), start, end)


def plan_inputs(spark: SparkSession, root: str, draws: int = DRAWS,
                start: str = PLAN_START, end: str = PLAN_END, saved: str | None = None) -> dict[str, DataFrame]:
    """Shared planning inputs, each checkpointed once, or read from the folder where a plan saved them.

    The long backtest on TOTAL picks the model and supplies its fold errors;
    that model's plan-month projection is every series' baseline; the latest
    spike month's bootstrap supplies the uplift draws.
    """
    if saved:
        p = {name: spark.read.parquet(f"{saved.rstrip('/')}/{name}") for name in PLAN_TABLES}
        return p | {"demand": fc.demand_draws(p["baselines"], p["draws"])}
    t = Tables(spark, root)
    # Deduplicated delivered lines, narrowed to what the series and the prices
    # need, are computed once and feed both.
    delivered = fc.delivered_lines(t.lines, t.merchants).select(
        "day", "category", "qty", "unit_price").checkpoint(eager=True)
    spine = date_range(t.lines, "order_ts_utc", "day")
    series = fc.series_from_delivered(delivered, spine).checkpoint(eager=True)
    long = fc.backtest_long(series)
    summary = long["summary"].checkpoint(eager=True)
    winner = summary.where("winner").select("model")
    errors = long["errors"].join(winner, "model", "inner").checkpoint(eager=True)
    baselines = (fc.project_period(series, start, end).join(winner, "model", "inner")
                 .select("series", "baseline")).checkpoint(eager=True)
    ratios = fc.bootstrap_ratios(fc.latest_spike_days(series), draws)
    draw_tab = fc.draw_table(errors, ratios, draws).checkpoint(eager=True)
    prices = fc.median_prices(delivered).checkpoint(eager=True)
    demand = fc.demand_draws(baselines, draw_tab)
    return {"series": series, "summary": summary, "baselines": baselines,
            "draws": draw_tab, "prices": prices, "demand": demand}


def save_plan_inputs(inputs: dict[str, DataFrame], target: str) -> None:
    """Write planning inputs below ``target``, to give to the planning jobs as ``saved``."""
    for name in PLAN_TABLES:
        inputs[name].write.mode("overwrite").parquet(f"{target.rstrip('/')}/{name}")


def demand_quantiles(spark: SparkSession, root: str, saved: str | None = None) -> DataFrame:
    return fc.demand_quantiles(plan_inputs(spark, root, saved=saved)["demand"])


def inventory_commitment(spark: SparkSession, root: str, saved: str | None = None) -> DataFrame:
    p = plan_inputs(spark, root, saved=saved)
    return fc.inventory_commitment(p["demand"], p["prices"])


def service_level_cost_curve(spark: SparkSession, root: str, saved: str | None = None) -> DataFrame:
    p = plan_inputs(spark, root, saved=saved)
    return fc.service_level_cost_curve(p["demand"], p["prices"])


def sensitivity_sweeps(spark: SparkSession, root: str, saved: str | None = None) -> DataFrame:
    p = plan_inputs(spark, root, saved=saved)
    return fc.sensitivity_sweeps(p["baselines"], p["draws"], p["prices"])


def commitment_tranches(spark: SparkSession, root: str, saved: str | None = None) -> DataFrame:
    p = plan_inputs(spark, root, saved=saved)
    return fc.commitment_tranches(fc.inventory_commitment(p["demand"], p["prices"]),
                                  p["baselines"])


def category_mix(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    prices = fc.demand_context(t.lines, t.merchants, t.returns)
    return fc.category_mix(fc.delivered_lines(t.lines, t.merchants), prices)


def phantom_spike(spark: SparkSession, root: str, month: str = SUSPECT_MONTH) -> DataFrame:
    t = Tables(spark, root)
    raw = fc.daily_demand(t.lines, t.merchants, dedupe=False, categories=False)
    clean = fc.daily_demand(t.lines, t.merchants, dedupe=True, categories=False)
    return fc.phantom_spike(raw.checkpoint(eager=True), clean.checkpoint(eager=True), month)


def weekly_staging(spark: SparkSession, root: str, saved: str | None = None) -> DataFrame:
    p = plan_inputs(spark, root, saved=saved)
    commits = fc.inventory_commitment(p["demand"], p["prices"])
    return fc.weekly_staging(p["series"], commits)


def demand_forecast_plan(spark: SparkSession, root: str, target: str | None = None
                         ) -> DataFrame:
    """Whole forecast job, ending in a written stock commitment per category.

    Checks the required columns of the three inputs, deduplicates retried
    orders, builds the daily series, races the models on the long backtest,
    sizes the spike by bootstrap, and writes the commitments (CSV), the
    weekly staging (CSV) and the model race (JSON) under ``target``.  The
    planning inputs lie in its folder ``inputs``, so that the other planning
    jobs can go on from them.
    """
    checked_exports(spark, root, ("raw_transactions", "merchant_extract", "return_log"))
    target = (target or scratch_path(spark, "forecast", "plan", unique=True)).rstrip("/")
    save_plan_inputs(plan_inputs(spark, root), f"{target}/inputs")
    p = plan_inputs(spark, root, saved=f"{target}/inputs")
    commits = fc.inventory_commitment(p["demand"], p["prices"]).checkpoint(eager=True)
    write_result(commits, f"{target}/commitments", "csv")
    write_result(fc.weekly_staging(p["series"], commits), f"{target}/weekly_staging", "csv")
    write_result(p["summary"], f"{target}/model_race", "json")
    return commits
