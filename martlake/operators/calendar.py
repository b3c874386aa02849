"""Date spines: dense calendars and zero-filled daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def date_range(df: DataFrame, ts: str, name: str = "day") -> DataFrame:
    """Every calendar day from the first to the last date of ``ts``, inclusive.

    The spine has one row per day, so its size is bounded by the date range,
    not by the number of input rows.
    """
    bounds = df.agg(F.min(F.col(ts).cast("date")).alias("_lo"),
                    F.max(F.col(ts).cast("date")).alias("_hi"))
    return bounds.select(F.explode(F.sequence("_lo", "_hi")).alias(name))


def explicit_range(spark, start: str, end: str, name: str = "day") -> DataFrame:
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias(name))


def zero_fill(values: DataFrame, spine: DataFrame, keys: DataFrame | None, day: str,
              fill: dict) -> DataFrame:
    """Left-join values onto (keys x spine), filling missing measures.

    ``keys`` is a small frame of series keys (one row per series); the grid
    is series x days, which is what the output must hold anyway.
    """
    grid = spine if keys is None else keys.crossJoin(spine)
    on = [day] + ([] if keys is None else keys.columns)
    out = grid.join(values, on=on, how="left")
    return out.fillna(fill)
