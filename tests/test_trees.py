import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stormline.operators import trees
from stormline.operators.scoring import score_with
from stormline.operators.trees import Ensemble, Node, add_leaf_attributions, leaf_tables, load_ensembles, with_shapley


def _example_model():
    # x0 <= 0.5 -> -1 (cover 60); else x1 <= 0.5 -> 0.5 (cover 30); else 2 (cover 10)
    nodes = {
        0: Node(0, "x0", 0.5, 1, 2, True, None, 100.0),
        1: Node(1, None, None, None, None, None, -1.0, 60.0),
        2: Node(2, "x1", 0.5, 3, 4, True, None, 40.0),
        3: Node(3, None, None, None, None, None, 0.5, 30.0),
        4: Node(4, None, None, None, None, None, 2.0, 10.0),
    }
    return Ensemble("t", 0.0, {0: nodes})


def _random_model(rng, n_trees=3, features=("a", "b", "c", "k=x")):
    trees = {}
    for t in range(n_trees):
        nodes, next_id = {}, [1]

        def grow(node_id, depth, cover):
            if depth == 3 or rng.random() < 0.2:
                nodes[node_id] = Node(node_id, None, None, None, None, None, float(rng.normal()), cover)
                return
            left, right = next_id[0], next_id[0] + 1
            next_id[0] += 2
            share = float(rng.uniform(0.2, 0.8))
            f = str(rng.choice(features))
            thr = 0.5 if "=" in f else float(rng.normal())
            nodes[node_id] = Node(node_id, f, thr, left, right, bool(rng.random() < 0.5), None, cover)
            grow(left, depth + 1, cover * share)
            grow(right, depth + 1, cover * (1 - share))

        grow(0, 0, 100.0)
        trees[t] = nodes
    return Ensemble("r", float(rng.normal()), trees)


def _value(row, feature):
    if "=" in feature:
        col, level = feature.split("=", 1)
        return 1.0 if row.get(col) == level else 0.0
    return row.get(feature)


def _expected(nodes, node_id, row, known):
    n = nodes[node_id]
    if n.is_leaf:
        return n.leaf_value
    if n.is_fixed:
        return _expected(nodes, n.fixed_child, row, known)
    if n.feature in known:
        v = _value(row, n.feature)
        left = n.missing_left if v is None else v <= n.threshold
        return _expected(nodes, n.left if left else n.right, row, known)
    l, r = nodes[n.left], nodes[n.right]
    return (l.cover * _expected(nodes, n.left, row, known) + r.cover * _expected(nodes, n.right, row, known)) / n.cover


def _brute_shapley(model, row):
    feats = model.features()
    m = len(feats)
    out = {}
    for f in feats:
        others = [g for g in feats if g != f]
        total = 0.0
        for size in range(m):
            for subset in itertools.combinations(others, size):
                w = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
                s = set(subset)
                for nodes in model.trees.values():
                    total += w * (_expected(nodes, 0, row, s | {f}) - _expected(nodes, 0, row, s))
        out[f] = total
    return out


def _shap_map(df_row):
    return {e["feature"]: e["shap_value"] for e in df_row["shap"]}


@pytest.mark.parametrize("tabulated", [10, 0])  # 0: every tree is summed leaf by leaf
def test_example_tree(spark, monkeypatch, tabulated):
    monkeypatch.setattr(trees, "LOOKUP_MAX_INTERNAL", tabulated)
    model = _example_model()
    df = spark.createDataFrame([(1.0, 1.0)], "x0 double, x1 double")
    assert model.base_value() == pytest.approx(-0.25)
    got = _shap_map(with_shapley(df, model).first())
    assert got["x0"] == pytest.approx(1.4625) and got["x1"] == pytest.approx(0.7875)


@pytest.mark.parametrize("tabulated", [10, 0])
def test_random_trees_match_brute_force(spark, monkeypatch, tabulated):
    monkeypatch.setattr(trees, "LOOKUP_MAX_INTERNAL", tabulated)
    rng = np.random.default_rng(11)
    model = _random_model(rng)
    rows = []
    for i in range(12):
        rows.append(
            {
                "id": i,
                "a": None if i % 5 == 0 else float(rng.normal()),
                "b": float(rng.normal()),
                "c": None if i % 3 == 0 else float(rng.normal()),
                "k": ["x", "y", None][i % 3],
            }
        )
    df = spark.createDataFrame(rows, "id int, a double, b double, c double, k string")
    scored = score_with(df, model)
    kernel = {r["id"]: r for r in with_shapley(scored, model, keep=["id", "margin"]).collect()}
    for row in rows:
        expected = _brute_shapley(model, row)
        got = _shap_map(kernel[row["id"]])
        for f, v in expected.items():
            assert got[f] == pytest.approx(v, abs=1e-9)
        assert model.base_value() + sum(got.values()) == pytest.approx(kernel[row["id"]]["margin"], abs=1e-9)


def test_scoring_matches_tree_walk(spark, small_dir):
    registry = spark.read.parquet(f"{small_dir}/model_registry.parquet")
    nodes = spark.read.parquet(f"{small_dir}/model_nodes.parquet")
    models = load_ensembles(registry, nodes)
    rows = []
    rng = np.random.default_rng(5)
    numeric = sorted({f for m in models.values() for f in m.features() if "=" not in f})
    for i in range(40):
        r = {f: (None if rng.random() < 0.2 else float(rng.normal() * 1000)) for f in numeric}
        r.update({"id": i, "season": ["summer", "winter", None][i % 3], "month": ["7", "1", None][i % 3], "cause_category": "severe weather" if i % 2 else "islanding", "climate_category": "warm", "climate_region": "Northeast", "nerc_region": "WECC" if i % 4 else " WECC"})
        rows.append(r)
    schema = "id int, " + ", ".join(f"{f} double" for f in numeric) + ", season string, month string, cause_category string, climate_category string, climate_region string, nerc_region string"
    df = spark.createDataFrame(rows, schema)
    for version, model in models.items():
        got = {r["id"]: r["margin"] for r in score_with(df, model).select("id", "margin").collect()}
        for row in rows:
            total = model.base_margin
            for tree in model.trees.values():
                n = tree[0]
                while not n.is_leaf:
                    v = _value(row, n.feature)
                    n = tree[n.left] if (n.missing_left if v is None else v <= n.threshold) else tree[n.right]
                total += n.leaf_value
            assert got[row["id"]] == pytest.approx(total, abs=1e-9), version


def test_damaged_tree_is_read_leniently(spark):
    from stormline.operators.trees import normalize_tree

    raw = {
        0: Node(0, "a", 0.0, 1, 2, None, None, 100.0),  # missing_left NULL: missing values go right
        1: Node(1, None, None, 3, 4, True, None, 60.0),  # no feature: every row goes left (the missing side)
        2: Node(2, "b", 1.0, 5, None, False, None, 40.0),  # right child missing
        3: Node(3, None, None, None, None, None, 1.5, 35.0),
        4: Node(4, None, None, None, None, None, None, 25.0),  # leaf without a value
        5: Node(5, None, None, None, None, None, -2.0, 30.0),
    }
    model = Ensemble("d", 0.5, {0: normalize_tree(raw)})
    assert model.features() == ["a", "b"]
    rows = [{"id": 1, "a": -1.0, "b": 0.0}, {"id": 2, "a": None, "b": 3.0}, {"id": 3, "a": 2.0, "b": None}]
    df = spark.createDataFrame(rows, "id int, a double, b double")
    scored = {r["id"]: r for r in with_shapley(score_with(df, model), model, keep=["id", "margin"]).collect()}
    assert scored[1]["margin"] == pytest.approx(2.0)  # left, fixed left, leaf 1.5
    assert scored[2]["margin"] == pytest.approx(0.5)  # a missing -> right; b > 1 -> synthetic leaf 0
    assert scored[3]["margin"] == pytest.approx(0.5)  # b missing, missing_left False -> synthetic leaf 0
    for row in rows:
        expected = _brute_shapley(model, row)
        got = _shap_map(scored[row["id"]])
        for f, v in expected.items():
            assert got[f] == pytest.approx(v, abs=1e-9)
        assert model.base_value() + sum(got.values()) == pytest.approx(scored[row["id"]]["margin"], abs=1e-9)


def test_leaf_tables_hold_what_the_leaf_formula_gives():
    """A large tree's rows look up each leaf's attributions by the features that lead them there."""
    path = [(0, 0.5, [(0, True), (2, False)]), (3, 0.2, [(1, True)]), (1, 0.9, [(3, False)])]
    games = [(1.5, path), (-2.0, path[:1])]
    left = np.array([[bool(row >> k & 1) for k in range(4)] for row in range(16)])
    looked_up, computed = np.zeros((16, 4)), np.zeros((16, 4))
    add_leaf_attributions(looked_up, left, games, leaf_tables(games))
    add_leaf_attributions(computed, left, games, [None, None])
    assert np.array_equal(looked_up, computed) and looked_up[:, [0, 1, 3]].any(axis=0).all() and not looked_up[:, 2].any()
