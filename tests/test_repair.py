"""The repair run on one line and one payment made up for this test."""

from __future__ import annotations

from datetime import datetime

from martlake.operators.quality import remediate
from martlake.sources.exports import schema_of


def test_merged_ids_are_worked_out_once(spark):
    day = datetime(2025, 1, 1)
    rows = {"raw_transactions": (1, "o", day, "paid", "c", day, "web", "US", "m", "Toys", "p", 1, 2.0, 0.0, day),
            "product_export": ("p", "m", 2.0), "merchant_extract": ("k", "m", "Toys", "gold", "2024-01-01"),
            "payment_export": ("r", "o", "card", 2.0, day)}
    fixed = remediate(*[spark.createDataFrame([row], schema_of(name)) for name, row in rows.items()], "quarantine")
    assert "Aggregate" not in fixed["lines"]._jdf.queryExecution().optimizedPlan().toString()
