"""Exact Jaccard join of documents on word shingles by vertical partitioning.

The hashes of all shingles have one global order.  Cutting it into fragments
cuts every document's shingle set into segments, which are worked on apart:

1. *Candidates.*  Two sets of sizes x and y that reach the threshold p differ
   in at most d = (x + y)(100 - p) / (100 + p) shingles.  With more than d
   fragments, some segment of both is the same, so only documents that share a
   whole segment can link.  Shingles known to be frequent form one more fragment,
   which is not compared, so documents that merely quote the same passage or
   line are no candidates.
2. *Near copies.*  Candidates are gathered into clusters.  In a cluster of more
   than one block, every set is first compared with one of them, the cluster's
   first.  Sets close enough to it are settled, as their distances to it bound
   those between them.
3. *Overlaps.*  The sets that are left meet all of their cluster, dealt out as
   pairs of blocks.  Each block pair counts the partial overlaps fragment by
   fragment and sums them per pair.

Equal sets are joined once, whatever their number of copies, and a block pair
returns one row for each of its sets instead of all its pairs.  So neither a
group of copies nor one of near copies is ever listed pairwise, sent to one
task, capped or sampled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.llm.common import beside_texts, components, put_back, set_aside, short_lived, stored, whole_groups
from martlake.llm.words import mix, shingle_sets, text_slices

SAMPLE_ROWS = 5000
FREQUENT = 8
BLOCK_SETS = 96
BLOCK_SHINGLES = 1 << 20
FRAGMENT_COLUMNS = 4096
KEY_PARTS = 4
KEY_COLUMNS = [f"keys{k}" for k in range(KEY_PARTS)]
_SCHEME = np.uint64(0xA24BAED4963EE407)


def size_classes(percent: int, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smallest set size of each class, the number of fragments for its pairs, and how many may be empty.

    Sets of one pair lie in the same class or in neighbouring ones.  The number
    of fragments is the largest possible difference plus one, and more for empty
    segments, which the smallest sets of a class have by chance.  It is 0 where
    only equal sets can link.
    """
    low = [1]
    while low[-1] <= most:
        low.append(100 * low[-1] // percent + 1)
    low.append(100 * low[-1] // percent + 1)
    smallest, largest = np.array(low[:-1]), np.array(low[1:]) - 1
    differing = (largest + 100 * largest // percent) * (100 - percent) // (100 + percent)
    empty = (differing + 1) * np.exp(-smallest / (differing + 1))
    spare = 2 + np.ceil(2 * empty + 2 * np.sqrt(empty)).astype(np.int64)
    return smallest, np.where(differing > 0, differing + 1 + spare, 0), spare


def _segment_keys(values: np.ndarray, owner: np.ndarray, sizes: np.ndarray,
                  scheme: np.ndarray, fragments: np.ndarray, spare: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(key, set) of each segment that is not empty, when set i is cut into fragments[i] parts.

    The rare sets with more than spare[i] empty segments get one more key, which they all share.
    """
    parts = fragments[owner].astype(np.uint64)
    keep = parts > 0
    values, owner, parts = values[keep], owner[keep], parts[keep]
    part = ((values >> np.uint64(32)) * parts) >> np.uint64(32)
    new = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(part, prepend=part[:1]) != 0))
    total = np.add.reduceat(mix(values ^ _SCHEME), new) if len(new) else np.zeros(0, np.uint64)
    who = owner[new]
    keys = mix(total + mix(part[new] * _SCHEME + scheme[who].astype(np.uint64)))
    sparse = np.flatnonzero((fragments > 0) & (fragments - np.bincount(who, minlength=len(sizes)) > spare))
    return (np.concatenate([keys, mix(scheme[sparse].astype(np.uint64) * _SCHEME)]),
            np.concatenate([who, sparse]))


def _set_ids(sets: list[np.ndarray]) -> np.ndarray:
    totals = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64)
    return mix(totals + np.array([len(s) for s in sets], np.uint64)).view(np.int64)


def _lists(values: np.ndarray, owner: np.ndarray, rows: int) -> pa.ListArray:
    order = np.argsort(owner, kind="stable")
    ends = np.searchsorted(owner[order], np.arange(rows + 1))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values[order], pa.int64()))


def frequent_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """Shingles that many texts share, sorted: those in ``FREQUENT`` or more of about ``SAMPLE_ROWS`` texts.

    They only choose the fragments.  Any choice gives the same links, so a sample will do.
    """
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {s.tobytes(): s for s in shingle_sets(batch["text"], width)}
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(list(found.values())).view(np.int64))],
                                                 names=["shingle"])

    every = max(1, docs.count() // SAMPLE_ROWS)
    counted = (docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).mapInArrow(sets, "shingle long")
               .groupBy("shingle").count().where(F.col("count") >= FREQUENT))
    return np.sort(counted.select("shingle").toArrow()["shingle"].to_numpy().astype(np.int64).view(np.uint64))


def _row_key() -> Column:
    """Hash of a row's doc_id and text; never null, and the same for rows that repeat both."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def _cut_documents(width: int, percent: int, frequent: np.ndarray):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, _, _ in text_slices(batch["text"]):
                part = batch.slice(first, stop - first)
                sets = list(shingle_sets(part["text"], width))
                sizes = np.array([len(s) for s in sets], np.int64)
                ids = _set_ids(sets)
                _, once = np.unique(ids, return_index=True)
                once = once[sizes[once] > 0]
                low, fragments, spare = size_classes(percent, int(sizes.max(initial=1)))
                level = np.searchsorted(low, sizes[once], side="right") - 1
                values = np.concatenate([sets[i] for i in once]) if len(once) else np.zeros(0, np.uint64)
                owner = np.repeat(np.arange(len(once)), sizes[once])
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, values), len(frequent) - 1)
                    rare = frequent[at] != values
                    values, owner = values[rare], owner[rare]
                upper = np.where(level > 0, fragments[level - 1], 0)
                both = [_segment_keys(values, owner, sizes[once], level, fragments[level], spare[level]),
                        _segment_keys(values, owner, sizes[once], level - 1, upper, spare[level - 1])]
                keys = np.concatenate([k for k, _ in both]).view(np.int64)
                who = once[np.concatenate([w for _, w in both])]
                _, at, back = np.unique(keys, return_index=True, return_inverse=True)
                hub = who[at][back]
                shared = hub != who
                near = np.unique(np.stack([who[shared], hub[shared]], 1), axis=0)
                dealt = [at[keys[at] % KEY_PARTS == k] for k in range(KEY_PARTS)]
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], part["row_key"], pa.array(sizes), pa.array(ids),
                    _lists(ids[near[:, 1]], near[:, 0], len(sets)), *[_lists(keys[a], who[a], len(sets)) for a in dealt]],
                    names=["doc_id", "row_key", "n_shingles", "set_id", "near", *KEY_COLUMNS])
    return cut


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of each set with the first one of its key, from rows sorted by key."""
    key = hub = None
    for batch in batches:
        keys, sets = (batch[c].to_numpy(zero_copy_only=False) for c in ("key", "set_id"))
        if not len(keys):
            continue
        new = np.concatenate([[keys[0] != key], keys[1:] != keys[:-1]])
        start = np.maximum.accumulate(np.where(new, np.arange(len(keys)), -1))
        first = np.where(start < 0, hub if hub is not None else 0, sets[start])
        key, hub = keys[-1], first[-1]
        pairs = np.stack([first, sets], 1)[first != sets]
        pairs = np.unique(pairs, axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def _shingles(width: int, columns: list[str]):
    """Shingles of each set beside the given columns, once per task however many of its rows repeat the text."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            new = []
            for i in batch["set_id"].to_pylist():
                new.append(i not in seen)
                seen.add(i)
            batch = batch.filter(pa.array(new, pa.bool_()))
            for first, stop, _, _ in text_slices(batch["text"]):
                part = batch.slice(first, stop - first)
                sets = list(shingle_sets(part["text"], width))
                ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                 pa.array(np.concatenate(sets).view(np.int64)))
                made = pa.RecordBatch.from_arrays([*(part[c] for c in columns), lists], names=[*columns, "shingles"])
                yield made.filter(pa.array(_set_ids(sets) == part["set_id"].to_numpy()))
    return read


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common values for every pair of sorted sets, summed over fragments of the value order."""
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    common = np.cumsum(count > 1) - 1
    keep = (count > 1)[column]
    column, owner = common[column[keep]], owner[keep]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    total = np.zeros((len(sets), len(sets)), np.float64)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, FRAGMENT_COLUMNS):
        a, b = np.searchsorted(column, [low, low + FRAGMENT_COLUMNS])
        part = np.zeros((len(sets), FRAGMENT_COLUMNS), np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        total += part @ part.T
    return total.astype(np.int64)


def _set_groups(table: pa.Table, keys: list[str]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """All shingles of a table, where each row's begin, and the rows of each group, one per set, of two sets or more."""
    key = np.stack([table[k].to_numpy() for k in keys], 1)
    cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1).tolist(), len(key)]
    ids, shingles = table["set_id"].to_numpy(), table["shingles"].combine_chunks()
    groups = [lo + np.unique(ids[lo:hi], return_index=True)[1] for lo, hi in zip(cuts[:-1], cuts[1:], strict=True)]
    return (shingles.flatten().to_numpy().view(np.uint64),
            np.concatenate([[0], np.cumsum(shingles.value_lengths().to_numpy())]), [g for g in groups if len(g) > 1])


def _close_to_first(percent: int, parts: int):
    """Sets whose distance to their cluster's first set is at most the allowed one divided by ``parts``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["cluster", "block"]
        for table in whole_groups(batches, keys):
            table = table.combine_chunks()
            ids, cluster = table["set_id"].to_numpy(), table["cluster"].to_numpy()
            values, ends, groups = _set_groups(table, keys)
            for rows in groups:
                heads, others = rows[ids[rows] == cluster[rows]], rows[ids[rows] != cluster[rows]]
                for head in heads:
                    first = values[ends[head]:ends[head + 1]]
                    common = np.array([np.isin(values[ends[r]:ends[r + 1]], first, assume_unique=True).sum() for r in others])
                    union = len(first) + ends[others + 1] - ends[others] - common
                    close = parts * 100 * (union - common) <= (100 - percent) * union
                    yield pa.RecordBatch.from_arrays([pa.array(ids[others[close]])], names=["set_id"])
    return compare


def _links(percent: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["cluster", "i", "j"]
        for table in whole_groups(batches, keys):
            table = table.combine_chunks()
            ids, copies, block, i, j = (table[c].to_numpy() for c in ("set_id", "copies", "block", "i", "j"))
            values, ends, groups = _set_groups(table, keys)
            out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            for rows in groups:
                common = overlaps([values[ends[r]:ends[r + 1]] for r in rows])
                size = np.diff(ends)[rows]
                linked = 100 * common >= percent * (size[:, None] + size[None, :] - common)
                if i[rows[0]] != j[rows[0]]:
                    linked &= block[rows][:, None] != block[rows][None, :]
                np.fill_diagonal(linked, False)
                label = np.arange(len(rows))
                while True:
                    low = np.minimum(label, np.where(linked, label[None, :], len(rows)).min(1))
                    low = low[low]
                    if (low == label).all():
                        break
                    label = low
                out.append((ids[rows], ids[rows][label], linked @ copies[rows]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)],
                                                 names=["set_id", "to", "n_links"])
    return count


def similarity_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    docs needs doc_id (long) and text; other columns are ignored.  Returns, per
    row: doc_id, n_shingles (size of its set), component_id (smallest doc_id
    reachable over links, itself included) and n_links (rows it links with).

    Words are runs of anything but the six ASCII white-space characters, with
    A-Z as a-z.  A text of fewer than ``width`` words is one shingle.  A null
    or wordless text has none and links with nothing, so it stands alone.
    Repeated rows are copies that link with each other.  A row without doc_id
    takes the component of its text; an empty table gives an empty result.
    Sets are compared by 64-bit hashes of their shingles.
    """
    return _similar_rows(docs, width, percent).select("doc_id", "n_shingles", "component_id", "n_links")


def _blocks(chosen: Column) -> Column:
    """Number of blocks for the chosen sets of a cluster, by their count and size."""
    shingles = F.coalesce(F.sum(F.when(chosen, F.col("n_shingles"))), F.lit(0))
    return F.ceil(F.greatest(F.count_if(chosen) / BLOCK_SETS, shingles / BLOCK_SHINGLES)).cast("int")


def _with_shingles(docs: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """The members of clusters with their shingles, read from the texts again."""
    columns = [c for c in members.columns if c != "row_key"]
    schema = ", ".join(f"{c} {members.schema[c].dataType.simpleString()}" for c in columns)
    return (docs.join(beside_texts(members), "row_key").select("text", *columns)
            .mapInArrow(_shingles(width, columns), schema + ", shingles array<long>"))


def _settle(docs: DataFrame, members: DataFrame, width: int, percent: int, parts: int) -> DataFrame:
    """Members with ``settled``: whether their links to each other follow from their distance to the cluster's first set.

    Each set is sent to one task, and only the first set to all tasks of its
    cluster, so the rows sent grow with the members.
    """
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    dealt = (_with_shingles(docs, members.where("blocks > 1").select("row_key", "set_id", "cluster", "blocks"), width)
             .withColumn("block", F.explode(F.when(F.col("set_id") == F.col("cluster"), F.sequence(
                 F.lit(0).cast("long"), F.col("blocks").cast("long") - 1)).otherwise(F.array(own)))))
    close = stored(dealt.repartition("cluster", "block").sortWithinPartitions("cluster", "block")
                   .mapInArrow(_close_to_first(percent, parts), "set_id long"))
    head = (F.col("set_id") == F.col("cluster")) & (F.col("blocks") > 1)
    return (members.join(close.withColumn("close", F.lit(True)), "set_id", "left")
            .withColumn("settled", head | F.col("close").isNotNull()).drop("close"))


def _similar_rows(docs: DataFrame, width: int, percent: int, count_links: bool = True) -> DataFrame:
    """The result of ``similarity_components`` with each row's row_key and root, which names its component.

    Two components can have the same smallest doc_id if it is repeated, but not the same root.
    Without ``count_links``, n_links is of no use, but near copies of one text need no comparison with each other.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), _row_key().alias("row_key"))
    segments = docs.mapInArrow(_cut_documents(width, percent, frequent_shingles(docs, width)), ", ".join([
        "doc_id long, row_key long, n_shingles long, set_id long, near array<long>", *[f"{c} array<long>" for c in KEY_COLUMNS]]))
    with short_lived(segments) as segments:
        cut = stored(segments.select("doc_id", "row_key", "n_shingles", "set_id"))
        # Keys are by far the most rows, so only a part of them is on the way between tasks at any time.
        stars = [stored(segments.select("set_id", F.explode(c).alias("key")).repartition("key").sortWithinPartitions("key")
                        .mapInArrow(_stars, "a long, b long").distinct()) for c in KEY_COLUMNS]
        near = stored(segments.select(F.explode("near").alias("a"), F.col("set_id").alias("b")))
    candidates = reduce(DataFrame.union, stars, near)
    sets = (cut.where("n_shingles > 0").groupBy("set_id")
            .agg(F.min("doc_id").alias("doc_id"),
                 F.coalesce(F.min(F.when(F.col("doc_id").isNotNull(), F.col("row_key"))), F.min("row_key")).alias("row_key"),
                 F.count(F.lit(1)).alias("copies"),
                 F.max("n_shingles").alias("n_shingles")))
    clusters = components(candidates).select(F.col("node").alias("set_id"), F.col("root").alias("cluster"))

    members = clusters.join(sets, "set_id").select("row_key", "set_id", "cluster", "copies", "n_shingles")
    members = stored(members.join(members.groupBy("cluster").agg(_blocks(F.lit(True)).alias("blocks")), "cluster"))
    # Two sets within half the allowed distance of a third one link.  One that links with it is in its component.
    if members.where("blocks > 1").isEmpty():
        members = members.withColumn("settled", F.lit(False))
    else:
        members = stored(_settle(docs, members, width, percent, 2 if count_links else 1))
    sizes = members.groupBy("cluster").agg(
        _blocks(~F.col("settled")).alias("open_blocks"), _blocks(F.col("settled")).alias("settled_blocks"),
        F.sum(F.when(F.col("settled"), F.col("copies"))).alias("settled_copies"))
    members = stored(members.drop("blocks", "n_shingles").join(sizes, "cluster"))
    settled = members.where("settled").select("set_id", F.col("cluster").alias("to"),
                                              (F.col("settled_copies") - F.col("copies")).alias("n_links"))

    # Open sets fill the first blocks of their cluster and meet every block; settled ones meet the open blocks only.
    own = F.pmod(F.xxhash64("set_id"), F.when(F.col("settled"), F.col("settled_blocks")).otherwise(F.col("open_blocks")))
    last = F.col("open_blocks") - 1 + F.when(F.col("settled"), 0).otherwise(F.col("settled_blocks"))
    dealt = (_with_shingles(docs, members.where("open_blocks > 0").drop("settled_copies"), width)
             .withColumn("block", (own + F.when(F.col("settled"), F.col("open_blocks")).otherwise(0)).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), last)))
             .select("cluster", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                     "block", "set_id", "copies", "shingles"))
    links = stored(dealt.repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j")
                   .mapInArrow(_links(percent), "set_id long, to long, n_links long").union(settled))

    roots = components(links, "set_id", "to").select(F.col("node").alias("set_id"), "root")
    joined = (sets.join(roots, "set_id", "left")
              .join(links.groupBy("set_id").agg(F.sum("n_links").alias("others")), "set_id", "left")
              .select("set_id", "doc_id", F.coalesce("root", "set_id").alias("root"),
                      (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    lowest = joined.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    joined = joined.join(lowest, "root").select("set_id", "root", "component_id", "n_links")
    return (cut.select("doc_id", "row_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
            .join(joined, "set_id", "left")
            .select("doc_id", "row_key", "root", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keep one row of each group of near copies: the one with the smallest doc_id.

    All columns of docs stay.  Texts without a word are no copies of each other
    and stay, as do rows without a doc_id.  Rows that share a doc_id but not
    their text are documents of their own.
    """
    docs, names = set_aside(docs, "doc_id", "text")
    keys = ["doc_id", "_row_key"]
    groups = stored(_similar_rows(docs, width, percent, count_links=False).withColumnRenamed("row_key", "_row_key")
                    .where("doc_id is not null and root is not null")
                    .select(*keys, "root", "component_id"))
    first = stored(groups.where("doc_id = component_id").groupBy("root", *keys).count()
                   .withColumn("place", F.row_number().over(Window.partitionBy("root").orderBy("_row_key"))))
    copies = stored(groups.where("doc_id != component_id").select(*keys)
                    .union(first.where("place > 1").select(*keys)).distinct())
    kept = docs.withColumn("_row_key", _row_key()).join(beside_texts(copies), keys, "left_anti")
    repeated = first.where("place = 1 and count > 1").select(*keys)
    if not repeated.isEmpty():
        once = kept.join(beside_texts(repeated), keys, "left_semi").dropDuplicates(keys)
        kept = kept.join(beside_texts(repeated), keys, "left_anti").unionByName(once)
    return put_back(kept, names)
