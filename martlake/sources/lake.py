"""The order lake: raw lines as Parquet partitioned by year and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_order_lake(lines: DataFrame, ts: str, path: str) -> DataFrame:
    """Write every row once under ``y=YYYY/m=M`` partitions of ``path``.

    Dynamic partition overwrite replaces exactly the partitions this input
    touches, so a rerun over the same input leaves the same contents and
    never doubles rows; other months already in the lake are kept.  Rows are
    rebalanced on (y, m): small months get one file each, and a large month is
    split over several tasks.
    Returns rows per written partition, read back from the lake.
    """
    staged = lines.withColumns({"y": F.year(ts).cast("int"), "m": F.month(ts).cast("int")})
    (staged.hint("rebalance", "y", "m").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("y", "m").parquet(path))
    touched = staged.select("y", "m").distinct()
    lake = lines.sparkSession.read.parquet(path)
    return (lake.join(F.broadcast(touched), on=["y", "m"], how="left_semi")
            .groupBy("y", "m").agg(F.count(F.lit(1)).alias("rows")))
