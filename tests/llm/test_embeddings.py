"""Embedding jobs against plain numpy versions, over made-up vectors with gaps, ties and repeated rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stormline.llm import hard_negatives as H
from stormline.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int, score string, n string"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, 24))
    rows = []
    for i in range(1200):
        v = centres[i % 6] + 0.6 * rng.standard_normal(24)
        v = [float(x) for x in v / np.linalg.norm(v)]
        if i % 10 == 3 and i > 3:
            v = rows[3][1]  # a very common vector
        if i % 97 == 0:
            v = None
        elif i % 89 == 0:
            v = [*v[:5], [None, math.nan, math.inf][i % 3], *v[6:]]
        elif i % 83 == 0:
            v = v[:7]
        rows.append((i, v, None if i % 71 == 0 else (i % 6 + (i % 7 == 0)) % 6, "clash", "clash"))
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def whole(rows):
    return [r for r in rows if r["embedding"] and len(r["embedding"]) == 24 and all(x is not None and math.isfinite(x) for x in r["embedding"])]


@pytest.mark.parametrize("per_pass", [10_000, 9])
def test_hard_negatives_equal_a_full_search(vectors, monkeypatch, per_pass):
    monkeypatch.setattr(H, "ANCHORS_PER_PASS", per_pass)
    monkeypatch.setattr(H, "ROW_SLICE", 100)
    monkeypatch.setattr(H, "ANCHOR_SLICE", 8)
    got = {tuple(r) for r in H.hard_negatives(vectors, F.col("vec_id") % 50 == 0).collect()}
    rows = [r for r in whole(vectors.collect()) if r["label"] is not None]
    x = {r["vec_id"]: np.floor(256 * np.array(r["embedding"])).astype(int) for r in rows}
    wanted = set()
    for a in (r for r in rows if r["vec_id"] % 50 == 0):
        scored = sorted((-int(x[a["vec_id"]] @ x[r["vec_id"]]), r["vec_id"], r["label"] == a["label"]) for r in rows if r["vec_id"] != a["vec_id"])
        for ps, p, _ in [s for s in scored if s[2]][:5]:
            near = [(-s, i) for s, i, same in scored if not same and 50 * -ps <= 100 * -s <= 95 * -ps]
            wanted |= {(a["vec_id"], p, k + 1, i, -ps, s) for k, (s, i) in enumerate(near[:3])}
    assert len(wanted) > 100 and got == wanted


def test_intervals_hold_every_score():
    rng = np.random.default_rng(1)
    x = np.floor(256 * rng.standard_normal((300, 70)))
    turned = x @ H.rotation(70)
    alignment = np.abs(turned).sum(axis=1) / math.sqrt(70)
    rest = np.sqrt((x * x).sum(axis=1) - alignment**2)
    anchors = H.Anchors(np.arange(40), np.zeros(40), x[:40])
    anchors.prepare()
    low, high = anchors.intervals(slice(0, 40), H.packed(turned > 0), alignment, rest)
    scores = x[:40] @ x.T
    assert np.all(low <= scores) and np.all(scores <= high)
    assert np.mean(high - low) < 1.5 * np.mean(np.outer(np.linalg.norm(x[:40], axis=1), np.linalg.norm(x, axis=1)))


def test_whitened_rows_are_uncorrelated_components(vectors):
    got = whiten(vectors).collect()
    rows = whole(vectors.collect())
    ids = [r["vec_id"] for r in rows]
    x = np.floor(1024 * np.array([r["embedding"] for r in rows])) + 100_000
    n, centred = len(x), x - x.mean(axis=0)
    values, parts = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 8 * n and {r["n"] for r in got} == {n}
    by = {(r["vec_id"], r["component"]): r for r in got}
    for c in range(1, 9):
        wanted = centred @ parts[:, -c] / math.sqrt(values[-c])
        found = np.array([by[i, c]["whitened"] for i in ids])
        assert min(np.abs(found - wanted).max(), np.abs(found + wanted).max()) < 1e-8
        assert by[ids[0], c]["explained"] == pytest.approx(values[-c] / values.sum(), rel=1e-9)
    sums = x.sum(axis=0)
    assert all(by[i, 1]["deviation"] == int(((n * v - sums) ** 2).sum()) for i, v in zip(ids, x))
    assert got[0]["identity_error"] < 1e-9


@pytest.mark.parametrize("rows, varying", [([], 0), ([[1.0, 2.0]], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 2.0], [2.0, 2.0]], 1), ([None, [0.0, math.nan]], 0)])
def test_few_or_equal_vectors(spark, rows, varying):
    table = spark.createDataFrame([(i, v, 1, "", "") for i, v in enumerate(rows)], SCHEMA)
    out = whiten(table).collect()
    assert len(out) == (2 * len(rows) if rows and rows[0] else 0)
    assert all((r["whitened"] is None) == (r["component"] > varying) for r in out)
    assert all(r["identity_error"] < 1e-9 for r in out)
    assert H.hard_negatives(table, F.lit(True)).count() == 0
