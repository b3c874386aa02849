"""Shards of nearly equal bytes by a k-d tree over metadata.

All parts of the tree are split level by level.  Each part is cut across its
widest dimension at the weighted median of the bytes, found exactly by summing
bytes per slice of the value range and looking closer at the slice that holds
the median.  So a shard covers few languages and a narrow range of lengths, and
no rows are sorted or collected; only one line per part reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.llm.common import stored
from martlake.operators.ranking import rank_rows

DIGIT = 13
PLACES = 20
TOLERANCE = 0.002
MOVED_KEYS = 3


def _median_cuts(rows: DataFrame, goals: dict[int, tuple[float, float]]) -> dict[int, tuple[int, int, list[int]]]:
    """(key, tie, early keys) per part: about as many bytes as its goal lie before the cut or have an early key.

    goals holds the bytes wanted before the cut and those of one shard.  Rows of
    one key stay together: if they are heavy and the median falls among them, they
    go before the cut, which moves down by their weight, up to ``MOVED_KEYS`` times.  Only a key that
    outweighs a whole shard is cut between its ties.
    """
    spark = rows.sparkSession
    start = {"key": 0, "tie": 0, "before": 0, "bits": PLACES + 32, "field": "key"}
    state = {part: start | {"goal": goal, "slack": TOLERANCE * goal, "shard": shard, "early": []}
             for part, (goal, shard) in goals.items()}
    done: dict[int, tuple[int, int, list[int]]] = {}
    while state:
        table = spark.createDataFrame(
            [(p, s["field"] == "tie", s["key"], s["tie"], max(0, s["bits"] - DIGIT), s["bits"], s["before"], s["goal"])
             for p, s in state.items()],
            "part int, on_tie boolean, at long, tie_at long, shift int, bits int, before long, goal double")
        value = F.when(F.col("on_tie"), F.col("tie") - F.col("tie_at")).otherwise(F.col("key") - F.col("at"))
        inside = ((~F.col("on_tie") | (F.col("key") == F.col("at"))) & (F.col("value") >= 0)
                  & (F.call_function("shiftright", F.col("value"), F.col("bits")) == 0))
        slices = (rows.join(F.broadcast(table), "part").withColumn("value", value).where(inside)
                  .groupBy("part", "shift", "before", "goal",
                           F.call_function("shiftright", F.col("value"), F.col("shift")).alias("slice"))
                  .agg(F.sum("size").alias("bytes")))
        upto = F.sum("bytes").over(Window.partitionBy("part").orderBy("slice"))
        found = (slices.withColumn("upto", F.col("before") + upto).where(F.col("upto") >= F.col("goal"))
                 .groupBy("part").agg(F.min(F.struct("slice", "upto", "bytes")).alias("hit")).collect())
        for part, hit in found:
            s = state[part]
            s["bits"] = max(0, s["bits"] - DIGIT)
            s[s["field"]] += hit["slice"] << s["bits"]
            s["before"] = hit["upto"] - hit["bytes"]
            if s["bits"]:
                continue
            after = hit["upto"] - s["goal"] < s["goal"] - s["before"]
            if s["field"] == "tie":
                done[part] = (s["key"], s["tie"] + after, s["early"])
            elif hit["bytes"] > s["shard"]:
                s["field"], s["bits"] = "tie", 2 * DIGIT
                continue
            elif s["slack"] < hit["bytes"] <= s["goal"] and len(s["early"]) < MOVED_KEYS:
                s |= start | {"goal": s["goal"] - hit["bytes"], "early": [*s["early"], s["key"]]}
                continue
            else:
                done[part] = (s["key"] + after, 0, s["early"])
            del state[part]
        for part in set(state) - {part for part, _ in found}:
            s = state.pop(part)
            done[part] = (s["key"] + 1, 0, s["early"])
    return done


def kd_shards(docs: DataFrame, dimensions: dict[str, Column], shards: int | None = None,
              target_bytes: int | None = None) -> DataFrame:
    """Deal the texts of docs into shards of nearly equal bytes.

    dimensions: named numeric columns of metadata; those that follow from the
    text keep copies of a text together.  Give the number of shards, or the bytes
    that a shard should reach.  Returns per row: doc_id, size (UTF-8 bytes plus
    1), text_crc32, shard and slot (position in the shard, by doc_id, from 0).

    A null text counts as empty, a null dimension as 0.  Copies of a text share a
    shard, unless they alone outweigh one.  Repeated rows keep
    a slot each; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    slim = stored(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"),
                              *[F.coalesce(c.cast("double"), F.lit(0.0)).alias(f"d{i}")
                                for i, c in enumerate(dimensions.values())]))
    names = [f"d{i}" for i in range(len(dimensions))]
    ranges = slim.agg(F.sum("size"), *[f(n) for n in names for f in (F.min, F.max)]).first()
    if shards is None:
        shards = max(1, round((ranges[0] or 0) / (target_bytes or 1 << 30)))
    places = []
    for i, n in enumerate(names):
        low, high = ranges[1 + 2 * i] or 0.0, ranges[2 + 2 * i] or 0.0
        places.append(F.floor((F.col(n) - low) / ((high - low) or 1.0) * ((1 << PLACES) - 1)).cast("long"))
    rows = slim.select("doc_id", "size", "text_crc32", F.array(*places).alias("places"), F.lit(0).alias("part"))
    tie = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 2 * DIGIT))
    parts, leaves = {0: (0, shards)}, {}
    while parts:
        spans = rows.groupBy("part").agg(F.sum("size").alias("bytes"), *[
            (F.max(F.get("places", F.lit(i))) - F.min(F.get("places", F.lit(i)))).alias(n)
            for i, n in enumerate(names)]).collect()
        spans = {r["part"]: r for r in spans}
        live = {p: v for p, v in parts.items() if v[1] > 1 and p in spans}
        leaves |= {p: v[0] for p, v in parts.items() if p not in live}
        if not live:
            break
        widest = {p: max(range(len(names)), key=lambda i, r=spans[p]: (r[names[i]], -i)) for p in live}
        plan = rows.sparkSession.createDataFrame([(p, widest[p]) for p in live], "part int, widest int")
        keyed = rows.join(F.broadcast(plan), "part", "left").withColumns({
            "key": F.call_function("shiftleft", F.get("places", F.col("widest")), F.lit(32)) + F.col("text_crc32"),
            "tie": tie})
        cuts = _median_cuts(keyed.where("widest is not null").select("part", "key", "tie", "size"),
                            {p: (spans[p]["bytes"] * (n // 2) / n, spans[p]["bytes"] / n) for p, (_, n) in live.items()})
        fresh = max([*parts, *leaves]) + 1
        children = {p: (fresh + 2 * i, fresh + 2 * i + 1) for i, p in enumerate(live)}
        table = rows.sparkSession.createDataFrame(
            [(p, *children[p], *cuts[p]) for p in live],
            "part int, left_part int, right_part int, at long, tie_at long, early array<long>")
        left = ((F.col("key") < F.col("at")) | ((F.col("key") == F.col("at")) & (F.col("tie") < F.col("tie_at")))
                | F.array_contains("early", F.col("key")))
        rows = stored(keyed.join(F.broadcast(table), "part", "left").select(
            "doc_id", "size", "text_crc32", "places",
            F.when(F.col("at").isNull(), F.col("part")).when(left, F.col("left_part"))
            .otherwise(F.col("right_part")).alias("part")))
        parts = {c: v for p, (first, n) in live.items()
                 for c, v in zip(children[p], ((first, n // 2), (first + n // 2, n - n // 2)), strict=True)}
    table = rows.sparkSession.createDataFrame(list(leaves.items()), "part int, shard int")
    placed = rows.join(F.broadcast(table), "part").select("doc_id", "size", "text_crc32", "shard")
    return rank_rows(placed, [F.col("doc_id")], ["shard"], rank_col="slot").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("slot") - 1).alias("slot"))
