"""Shards, Merkle proofs and hard negatives against brute force."""

from __future__ import annotations

import hashlib
import sys
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).resolve().parent))

from airstar.llm import hard_negatives, merkle, sharding
from rows import ODD, documents


def odd_documents(spark):
    """The odd texts three times over: some ids are null, one row is repeated whole."""
    docs = documents(spark, ODD * 3, sources=[None, "b", "a"] * len(ODD))
    docs = docs.withColumn("doc_id", F.when(F.col("doc_id") % 7 > 0, F.col("doc_id")))
    return docs.unionByName(docs.where("doc_id = 8")).unionByName(docs.where("doc_id = 8"))


@pytest.mark.parametrize("shards", [1, 4, 100])
def test_shards_are_contiguous_and_balanced(spark, shards):
    docs = odd_documents(spark)
    rows = sorted(sharding.balanced_shards(docs, shards).collect(), key=lambda r: (r.shard, r.slot))
    texts = [(r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in docs.collect()]
    order = [(r.doc_id is not None, r.doc_id or 0) for r in rows]
    assert order == sorted(order)
    assert sorted(map(repr, texts)) == sorted(repr((r.doc_id, r.size, r.text_crc32)) for r in rows)
    for shard in {r.shard for r in rows}:
        own = [r for r in rows if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own))) and 0 <= shard < shards
        total, most = sum(r.size for r in rows), max(r.size for r in rows)
        assert abs(sum(r.size for r in own) - total / shards) <= most


def test_shards_of_an_empty_table(spark):
    assert sharding.balanced_shards(documents(spark, ODD).where("false")).count() == 0


def test_written_shards_hold_every_row_in_order(spark, tmp_path):
    docs = odd_documents(spark)
    sharding.write_shards(docs, str(tmp_path / "shards"), 4)
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert written.select(docs.columns).exceptAll(docs).count() == 0 and written.count() == docs.count()
    sizes = written.groupBy("shard").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("n")).collect()
    planned = sharding.balanced_shards(docs, 4).groupBy("shard").agg(F.sum("size").alias("n")).collect()
    assert sorted(map(tuple, sizes)) == sorted(map(tuple, planned))
    with pytest.raises(ValueError):
        sharding.write_shards(written, str(tmp_path / "again"), 4)


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str], arity: int) -> tuple[str, list[list[str]]]:
    """The root of a list of leaves, and each leaf's siblings up to it."""
    proofs, below = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + arity, len(nodes))) for k in range(0, len(nodes), arity)]
        for run in runs:
            for own in run:
                for leaf in below[own]:
                    proofs[leaf] += [nodes[k] for k in run if k != own]
        nodes, below = [digest(*(nodes[k] for k in run)) for run in runs], [sum((below[k] for k in run), []) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("arity", [2, 3])
def test_proofs_match_brute_force(spark, arity):
    docs = odd_documents(spark)
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups: dict = {}
    for r in docs.collect():
        groups.setdefault(r.source, []).append(((r.doc_id is not None, r.doc_id or 0), digest(value(r.doc_id), value(r.text))))
    trees = [tree([leaf for _, leaf in sorted(groups[g])], arity) for g in (None, "a", "b")]
    root, upper = tree([top for top, _ in trees], arity)
    want = []
    for g, (top, proofs), above in zip((None, "a", "b"), trees, upper, strict=True):
        want += [(leaf, top, root, "".join(own + above), root) for (_, leaf), own in zip(sorted(groups[g]), proofs, strict=True)]
    leaves = docs.withColumn("leaf", merkle.leaf_hash("doc_id", "text"))
    found = merkle.prove(leaves, keep=("size",), arity=arity)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "path", "size"]
    path = F.col("path")
    got = found.select("leaf", "subroot", "root", merkle.siblings(path), merkle.fold(F.col("leaf"), path)).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert found.where(merkle.fold(merkle.leaf_hash(F.lit("other")), path) == F.col("root")).count() == 0


def test_proofs_of_one_row_and_of_none(spark):
    leaves = documents(spark, ["a"]).withColumn("leaf", merkle.leaf_hash("text"))
    (only,) = merkle.prove(leaves).collect()
    assert only.leaf == only.subroot == only.root == digest("1:a") and only.path == []
    assert merkle.prove(leaves.where("false")).count() == 0


def embeddings(spark, count: int, width: int, skew: float):
    """Made-up vectors of very different lengths, with copies, zeros and rows that take no part."""
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, width)) * draw.lognormal(0, skew, (12, 1))
    vectors = centres[draw.integers(12, size=count)] + draw.normal(size=(count, width)) * 0.2
    vectors[3::50] = vectors[3]
    vectors[7::90] = 0
    rows = [(k, [float(x) for x in v], int(draw.integers(4))) for k, v in enumerate(vectors)]
    nan, infinite = float("nan"), float("inf")
    rows += [(count, None, 1), (count + 1, [nan] * width, 1), (count + 2, [infinite] * width, 1), (None, [1.0], 1)]
    rows += [(count + 3, [1.0, None], 1), (count + 4, [1.0] * width, None), (count + 5, [], 2), (count + 6, [9.0], 2), rows[20]]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")


def expected_negatives(rows, step: int):
    usable = {
        r.vec_id: (r.label, np.floor(256 * np.array(r.embedding, float)))
        for r in rows
        if None not in (r.vec_id, r.label, r.embedding) and None not in r.embedding and np.isfinite(r.embedding).all()
    }
    width = max(len(v) for _, v in usable.values())
    ids = np.array(sorted(usable))
    labels = np.array([usable[k][0] for k in ids])
    vectors = np.array([np.pad(usable[k][1], (0, width - len(usable[k][1]))) for k in ids]).astype(int)
    found = set()
    for at in np.flatnonzero(ids % step == 0):
        score = vectors @ vectors[at]
        best = np.lexsort((ids, -score))
        for p in [k for k in best if labels[k] == labels[at] and k != at][:5]:
            fits = [k for k in best if labels[k] != labels[at] and 30 * score[p] <= 100 * score[k] <= 90 * score[p]]
            found |= {(int(ids[at]), int(ids[p]), n + 1, int(ids[k]), int(score[p]), int(score[k])) for n, k in enumerate(fits[:10])}
    return found


@pytest.mark.parametrize("width,skew,block", [(2, 1.0, 4096), (8, 1.0, 20), (40, 0.0, 4096)])
def test_hard_negatives_match_brute_force(spark, monkeypatch, width, skew, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rows = embeddings(spark, 900, width, skew)
    found = hard_negatives.mine_hard_negatives(rows.repartition(3), F.col("id") % 15 == 0).collect()
    want = expected_negatives(rows.collect(), 15)
    assert len(found) == len(want) > 100 and set(map(tuple, found)) == want


def test_hard_negatives_without_anchors(spark):
    rows = embeddings(spark, 20, 4, 0.0)
    assert hard_negatives.mine_hard_negatives(rows, F.lit(False)).count() == 0
    assert hard_negatives.mine_hard_negatives(rows.where("false"), F.lit(True)).count() == 0


def test_pruning_keeps_every_vector_that_reaches_the_score():
    draw = np.random.default_rng(2)
    values = (draw.normal(size=(1500, 3)) * draw.lognormal(0, 1, (1500, 1)) * 100).astype(np.int64)
    rows = hard_negatives.Vectors(np.arange(1500), np.zeros(1500, np.int64), values)
    scores = values[:50] @ values.T
    needed = np.sort(scores, axis=1)[:, -7]
    a, v, found = hard_negatives.Bucket(rows).reach(rows.take(slice(0, 50)), needed)
    want = {(int(i), int(j)) for i, j in zip(*np.nonzero(scores >= needed[:, None]), strict=True)}
    assert set(zip(a.tolist(), v.tolist(), strict=True)) == want and (found == scores[a, v]).all()
