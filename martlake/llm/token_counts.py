"""Token counts of documents in flat token files.

Such a file is nothing but token ids of fixed width, with an end-of-document id
after each document and no index.  The files are read in blocks; each block finds
its separators in one vectorised search.  A prefix scan over the blocks of a file
(separators so far, and where the last one was) stitches the documents that
cross block borders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.llm.common import stored

BLOCK_TOKENS = 1 << 20


def _separators(separator: int, kind: str):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for block in batch.to_pylist():
                files, path = FileSystem.from_uri(block["path"])
                with files.open_input_file(path) as file:
                    ids = np.frombuffer(file.read_at(block["tokens"] * np.dtype(kind).itemsize,
                                                     block["start"] * np.dtype(kind).itemsize), kind)
                found.append(np.flatnonzero(ids == separator) + block["start"])
            yield pa.RecordBatch.from_arrays(
                [batch["path"], batch["start"], batch["tokens"], pa.array(found, pa.list_(pa.int64()))],
                names=["path", "start", "tokens", "ends"])
    return scan


def count_tokens(spark: SparkSession, folder: str, separator: int, kind: str = "<u2",
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document of every file below ``folder``.

    kind: the ids' numpy type, by default unsigned 16 bit, low byte first.
    Returns path, document (from 0 in its file), first_token (its position in
    the file), n_tokens (without the separator) and closed (false for tokens
    after the last separator).  Separators in a row give documents of 0 tokens;
    an empty file gives no row.  Bytes after the last whole id are ignored.
    """
    width = np.dtype(kind).itemsize
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
             .select("path", F.floor(F.col("length") / width).alias("length")).where("length > 0"))
    blocks = files.select("path", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(block_tokens)))
                          .alias("start")).select(
        "path", "start", F.least(F.lit(block_tokens), F.col("length") - F.col("start")).cast("long").alias("tokens"))
    scanned = stored(blocks.repartition("path", "start").mapInArrow(
        _separators(separator, kind), "path string, start long, tokens long, ends array<long>"))

    so_far = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    following = F.lead("start").over(Window.partitionBy("path").orderBy("start"))
    scan = scanned.select("path", "start", F.size("ends").alias("n"), F.element_at(
        F.when(F.size("ends") > 0, F.col("ends")), -1).alias("last")).select(
        "path", "start", F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("before"),
        F.coalesce(F.max("last").over(so_far), F.lit(-1)).alias("open"), following.isNull().alias("at_end"))
    tail = F.expr("start + tokens - 1 > coalesce(try_element_at(ends, -1), open)")
    ends = F.when(F.col("at_end") & tail, F.concat("ends", F.array(F.col("start") + F.col("tokens")))).otherwise(F.col("ends"))
    return (scanned.join(scan, ["path", "start"]).withColumns({"all": ends, "closed_here": F.size("ends")})
            .select("path", "before", "open", "all", "closed_here", F.posexplode("all").alias("k", "end"))
            .withColumn("first_token", F.coalesce(F.get("all", F.col("k") - 1), F.col("open")) + 1)
            .select("path", (F.col("before") + F.col("k")).alias("document"), "first_token",
                    (F.col("end") - F.col("first_token")).alias("n_tokens"),
                    (F.col("k") < F.col("closed_here")).alias("closed")))
