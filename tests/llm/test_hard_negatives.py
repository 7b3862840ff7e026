"""Mined negatives against scores of all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gearwatch.llm import hard_negatives as hn


def plain(rows, is_anchor, least=80):
    out = []
    rows = [(i, label, v) for i, label, v in rows if None not in (i, label, v) and None not in v]
    for anchor in {r[0]: r for r in rows if is_anchor(r[0])}.values():
        scored = sorted((-sum(x * y for x, y in zip(anchor[2], v)), i, label) for i, label, v in rows)
        positives = [(-s, i) for s, i, label in scored if label == anchor[1] and i != anchor[0]][:5]
        for top, positive in positives:
            near = [(-s, i) for s, i, label in scored if label != anchor[1] and least * top <= -100 * s <= 100 * top][:5]
            out += [(anchor[0], positive, rank, i, top, s) for rank, (s, i) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_vectors_equal_all_pairs(spark, data_dir, folder):
    rows = []
    for r in spark.read.parquet(f"{data_dir}/{folder}/embeddings.parquet").collect():
        if r["label"] is not None and r["embedding"] is not None and all(x is not None and math.isfinite(x) for x in r["embedding"]):
            rows.append((r["vec_id"], (r["label"] + 1) % 10 if r["vec_id"] % 7 == 0 else r["label"], [math.floor(256 * x) for x in r["embedding"]]))
    got = sorted(map(tuple, hn.hard_negatives(spark, f"{data_dir}/{folder}").collect()))
    assert got and got == plain(rows, lambda i: i % 100 == 0)


def test_ties_copies_blocks_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(hn, "ANCHOR_BLOCK", 7)
    random = np.random.default_rng(3)
    rows = [(i, int(random.integers(3)), random.integers(-3, 4, size=70).tolist()) for i in range(300)]
    rows += [(i, i % 3, rows[5][2]) for i in range(300, 400)]
    rows += [(900, None, [1]), (901, 1, None), (902, 1, [1, None]), (910, 1, []), (920, 2, [5, 5]), (30, 1, rows[7][2])]
    df = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>").repartition(5).selectExpr("*", "1 AS code", "2 AS score")
    got = sorted(map(tuple, hn.mine_hard_negatives(df.where("vec_id <> 30"), F.col("vec_id") % 10 == 0).collect()))
    assert got == plain([r for r in rows if r[0] != 30], lambda i: i % 10 == 0)
    assert hn.mine_hard_negatives(df, F.col("vec_id") % 10 == 0).where("anchor_id = 30").count() <= 25


def test_no_rows(spark):
    assert hn.mine_hard_negatives(spark.createDataFrame([], "vec_id long, label int, vector array<long>"), F.lit(True)).count() == 0


def test_bounds_hold_every_score():
    random = np.random.default_rng(1)
    vectors = random.integers(-200, 200, size=(500, 128))
    turned = vectors @ hn.rotation(128)
    alignment = np.abs(turned).sum(axis=1) / np.sqrt(128)
    residual = np.sqrt((turned ** 2).sum(axis=1) - alignment ** 2)
    anchors = hn.Anchors(np.arange(50), np.zeros(50), vectors[:50])
    low, high = anchors.bounds(np.arange(50), np.packbits(turned > 0, axis=1, bitorder="little").view(np.uint64), alignment, residual)
    exact = vectors[:50] @ vectors.T
    assert (low <= exact).all() and (exact <= high).all()
    assert (high - low).mean() < 1.3 * np.linalg.norm(vectors, axis=1).mean() ** 2
