"""Result sinks: headered CSV, JSON records, and checksummed evidence files."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20


def write_result(df: DataFrame, path: str, fmt: str) -> int:
    """Write a result as headered CSV or JSON records (replacing the folder).

    Array and struct columns are rendered as JSON text for CSV.  Returns the
    number of rows read back from what was written.
    """
    spark = df.sparkSession
    if fmt == "csv":
        flat = df.select(*[F.to_json(c).alias(c) if t.startswith(("array", "struct", "map"))
                           else F.col(c) for c, t in df.dtypes])
        flat.write.mode("overwrite").option("header", True).csv(path)
        return spark.read.option("header", True).csv(path).count()
    if fmt == "json":
        df.write.mode("overwrite").json(path)
        return spark.read.json(path).count()
    raise ValueError(f"unknown format {fmt!r}")


def file_sha256(spark: SparkSession, path: str) -> DataFrame:
    """Lower-case hex SHA-256 of the bytes of each file under ``path``: (path, source_sha256).

    Each file is read in blocks by one task, so its size doesn't matter.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = []
            for name in batch["path"].to_pylist():
                source, inner = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", name).replace("s3a://", "s3://", 1))
                total = hashlib.sha256()
                with source.open_input_stream(inner) as stream:
                    while block := stream.read(BLOCK_BYTES):
                        total.update(block)
                sums.append(total.hexdigest())
            yield pa.RecordBatch.from_arrays([batch["path"], pa.array(sums, pa.string())], names=["path", "source_sha256"])

    files = spark.read.format("binaryFile").load(path).select("path")
    return files.repartition("path").mapInArrow(digest, "path string, source_sha256 string")
