"""The Merkle manifest against a tree built level by level, on small rows made here."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from martlake.llm import merkle


def sha(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def root_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[k:k + 2])) for k in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("levels", [1, 3, 10])
def test_witnesses_lead_every_row_to_the_root(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    parts = {None: 1, "a": 2, "b": 37, "c": 8, "é": 5}
    rows = [(i, part, sha(f"{part}{i}"), "clash") for part, n in parts.items() for i in range(n)]
    rows += [(None, "b", sha("no id"), "clash"), (3, "b", sha("repeated"), "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, digest string, root string")
    made = merkle.manifest(docs.repartition(4), "lang", "doc_id").withColumns({
        "led": merkle.fold(F.col("digest"), F.col("witness")),
        "astray": merkle.fold(F.sha2("digest", 256), F.col("witness"))}).collect()
    subroots = [root_of([d for *_, d in sorted((i is not None, i or 0, d) for i, lang, d, _ in rows if lang == part)])
                for part in parts]
    assert len(made) == len(rows)
    assert {(r.lang, r.subroot) for r in made} == set(zip(parts, subroots, strict=True))
    assert {r.root for r in made} == {r.led for r in made} == {root_of(subroots)}
    assert root_of(subroots) not in {r.astray for r in made}


def test_manifest_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([(1, None, "d")], "doc_id long, lang string, digest string")
    assert merkle.manifest(one, "lang", "doc_id").select("subroot", "root", "witness").first() == ("d", "d", [])
    assert merkle.manifest(one.limit(0), "lang", "doc_id").count() == 0


def test_row_digest_tells_nulls_and_borders_apart(spark):
    rows = spark.createDataFrame([("a", "bc"), ("ab", "c"), (None, "-"), ("-", None), ("", "é"), (None, None)], "x string, y string")
    assert [r[0] for r in rows.select(merkle.row_digest(F.col("x"), F.col("y"))).collect()] == [
        sha(t) for t in ("1:a2:bc", "2:ab1:c", "-1:-", "1:--", "0:2:é", "--")]
