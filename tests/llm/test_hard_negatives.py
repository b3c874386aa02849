"""Mined negatives against a search of all pairs, on small vectors made here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlake.llm import hard_negatives as mining


@pytest.mark.parametrize("spread", [1, 40])
def test_negatives_equal_those_of_all_pairs(spark, spread):
    rng = np.random.default_rng(spread)
    points = np.floor(rng.standard_normal((900, 20)) * rng.uniform(1, spread, (900, 1)) * 4)
    points[50:250] = points[50]
    labels = rng.integers(0, 4, 900)
    labels[:3] = 9
    data = [(i, p.tolist(), int(c), 0) for i, (p, c) in enumerate(zip(points, labels, strict=True))]
    odd = [(1000, None, 1, 0), (1010, [1.0] * 20, None, 0), (1020, [float("nan")] * 20, 1, 0), (1030, [1.0], 1, 0),
           (1040, [None] * 20, 1, 0), (None, [1.0] * 20, 1, 0)]
    frame = spark.createDataFrame(data + odd, "vec_id long, embedding array<double>, label int, window int")
    found = mining.hard_negatives(frame, F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    expected = set()
    for a in range(0, 900, 10):
        score = points @ points[a]
        order = [i for i in np.lexsort([np.arange(900), -score]) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:3]:
            fits = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            expected |= {(a, int(p), k + 1, int(n), score[p], score[n]) for k, n in enumerate(fits[:4])}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(expected) and set(rows) == expected
    assert mining.hard_negatives(frame.limit(0), F.lit(True)).count() == 0
