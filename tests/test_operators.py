"""Operators checked against brute-force pandas / numpy versions on small built rows.

The rows are made up for the tests; each set includes odd rows (nulls, ties,
repeated keys, one group holding a third of all rows).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from martlake.operators import estate as es
from martlake.operators import explore as ex
from martlake.operators import forecast as fc
from martlake.operators.ranking import exact_quantiles, rank_rows


def _skewed_rows(n: int = 300, seed: int = 7) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    groups = np.where(np.arange(n) % 3 == 0, "hot", rng.choice(["a", "b", "c", None], n))
    vals = rng.integers(0, 20, n).astype(float)  # many ties
    vals[rng.choice(n, 15, replace=False)] = np.nan
    return pd.DataFrame({"g": groups, "v": vals, "id": np.arange(n)})


def test_rank_rows_matches_pandas(spark):
    pdf = _skewed_rows()
    df = spark.createDataFrame(pdf.astype({"v": "object"}).where(pdf.notna(), None),
                               "g STRING, v DOUBLE, id BIGINT")
    got = rank_rows(df, [F.col("v").desc_nulls_last(), "id"], ["g"], rank_col="r",
                    running={"run": "v"}, size_col="n").toPandas()
    exp = pdf.sort_values(["v", "id"], ascending=[False, True], na_position="last")
    exp["r"] = exp.groupby("g", dropna=False).cumcount() + 1
    # a running sum skips nulls and carries the total forward
    exp["run"] = exp.assign(v=exp["v"].fillna(0)).groupby("g", dropna=False)["v"].cumsum()
    merged = got.merge(exp[["id", "r", "run"]], on="id", suffixes=("", "_exp"))
    assert len(merged) == len(pdf)
    assert (merged["r"] == merged["r_exp"]).all()
    assert np.allclose(merged["run"].fillna(0), merged["run_exp"].fillna(0))
    sizes = pdf.groupby("g", dropna=False).size()
    assert got.groupby("g", dropna=False)["n"].first().sort_index().tolist() == \
        sizes.sort_index().tolist()


def test_exact_quantiles_match_numpy(spark):
    pdf = _skewed_rows()
    df = spark.createDataFrame(pdf.astype({"v": "object"}).where(pdf.notna(), None),
                               "g STRING, v DOUBLE, id BIGINT")
    probs = {"p10": 0.1, "median": 0.5, "p90": 0.9}
    got = {r["g"]: r for r in exact_quantiles(df, "v", probs, ["g"]).collect()}
    for g, part in pdf.groupby("g", dropna=False):
        key = None if (isinstance(g, float) and math.isnan(g)) or g is None else g
        vals = part["v"].dropna().to_numpy()
        for name, p in probs.items():
            assert got[key][name] == pytest.approx(np.quantile(vals, p))


def test_holt_winters_recovers_trend_and_season():
    t = np.arange(140)
    season = np.array([5.0, -2.0, 0.0, 3.0, -4.0, 1.0, -3.0])
    y = 100 + 0.5 * t + season[t % 7]
    path = fc.holt_winters_path(y, 14)
    t_new = np.arange(140, 154)
    assert np.allclose(path, 100 + 0.5 * t_new + season[t_new % 7], atol=0.5)


def test_holt_winters_forecasts_per_group_equal_the_kernel(spark):
    rng = np.random.default_rng(3)
    rows, horizon = [], []
    for key, n in (("x", 60), ("y", 45), ("z", 10)):
        y = 50 + rng.normal(0, 3, n) + np.tile([4, 0, -1, 2, -3, 1, -3], n // 7 + 1)[:n]
        rows += [(key, 0, i, float(v)) for i, v in enumerate(y)]
        horizon += [(key, 0, lead, f"2026-01-{lead:02d}") for lead in range(1, 8)]
    train = spark.createDataFrame(rows, "series STRING, fold INT, t INT, y DOUBLE")
    hz = spark.createDataFrame(horizon, "series STRING, fold INT, lead INT, day STRING")
    got = fc.holt_winters_forecasts(train, hz, ["series", "fold"]).toPandas()
    for key, part in pd.DataFrame(rows, columns=["series", "fold", "t", "y"]).groupby("series"):
        exp = fc.holt_winters_path(part.sort_values("t")["y"].to_numpy(), 7)
        g = got[got["series"] == key].sort_values("lead")["pred"].to_numpy()
        assert np.allclose(g, exp)


def test_seeded_sample_is_exact_and_reproducible(spark):
    rows = [(i % 50, f"o{i % 7}", None if i % 11 == 0 else float(i)) for i in range(500)]
    rows += rows[:5]  # exact repeats may both be drawn
    df = spark.createDataFrame(rows, "a BIGINT, b STRING, c DOUBLE").repartition(7)
    first = ex.seeded_sample(df, 120, seed=9).collect()
    again = ex.seeded_sample(df.repartition(3), 120, seed=9).collect()
    assert len(first) == 120
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, again), key=str)
    pool = pd.Series([str(r) for r in rows]).value_counts()
    drawn = pd.Series([str(tuple(r)) for r in first]).value_counts()
    assert all(drawn[k] <= pool[k] for k in drawn.index)
    other = ex.seeded_sample(df, 120, seed=10).collect()
    assert sorted(map(tuple, other), key=str) != sorted(map(tuple, first), key=str)
    assert ex.seeded_sample(df, 10_000).count() == len(rows)


def test_consolidate_tables_keeps_every_row_and_column(spark):
    a = spark.createDataFrame([(1, "x", 2.5), (2, None, None)], "id INT, name STRING, amt DOUBLE")
    b = spark.createDataFrame([("3", "y", "extra")], "id STRING, name STRING, note STRING")
    spec = [("id", "VARCHAR(20)"), ("name", "VARCHAR(50)"), ("amt", "DECIMAL(18,2)"),
            ("note", "VARCHAR(10)")]
    out = es.consolidate_tables({"srv1": a, "srv2": b}, spec)
    assert out.columns == [es.SOURCE_COLUMN, "id", "name", "amt", "note"]
    rows = sorted(out.collect(), key=lambda r: r["id"])
    assert [r["id"] for r in rows] == ["1", "2", "3"]
    assert rows[2]["amt"] is None and rows[2]["note"] == "extra"
    assert rows[0]["note"] is None and float(rows[0]["amt"]) == 2.5
    assert [r[es.SOURCE_COLUMN] for r in rows] == ["srv1", "srv1", "srv2"]


def test_column_profile_matches_pandas(spark):
    pdf = pd.DataFrame({"k": ["a", "b", "a", None, "c", "a"],
                        "q": [1.0, 2.0, 2.0, None, 10.0, 4.0]})
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "k STRING, q DOUBLE")
    got = {r["column_name"]: r for r in ex.column_profile(df).collect()}
    assert got["k"]["n"] == 6 and got["k"]["nulls"] == 1
    assert got["k"]["distinct_values"] == 3 and got["k"]["top_value"] == "a"
    q = pdf["q"].dropna()
    assert got["q"]["nulls"] == 1 and got["q"]["distinct_values"] == q.nunique()
    for name, value in (("min", q.min()), ("max", q.max()), ("mean", q.mean()),
                        ("stddev", q.std()), ("median", q.median()), ("q1", q.quantile(0.25)),
                        ("q3", q.quantile(0.75))):
        assert got["q"][name] == pytest.approx(value)


def test_leading_digit_of_amounts_below_one(spark):
    rows = spark.createDataFrame([(0.3,), (0.6,), (0.07,), (312.5,)], "amount_reported double")
    found = {r.digit: r.observed_pct for r in ex.benford_digits(rows).collect()}
    assert (found[3], found[6], found[7]) == (50.0, 25.0, 25.0)
