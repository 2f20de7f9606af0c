import pytest

from stormline.operators.metrics import brier, calibration_bins, quality, ranking_metrics, threshold_sweep


def _df(spark, labels, scores):
    return spark.createDataFrame(list(zip(labels, scores)), "high_impact int, probability double")


def test_known_answers(spark):
    df = _df(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    r = ranking_metrics(df).first()
    assert r["roc_auc"] == pytest.approx(0.75)
    assert r["pr_auc"] == pytest.approx(0.833333, abs=1e-6)
    assert brier(df).first()["brier"] == pytest.approx(0.158125)


def test_ties(spark):
    r = ranking_metrics(_df(spark, [0, 1, 0, 1], [0.5] * 4)).first()
    assert r["roc_auc"] == pytest.approx(0.5) and r["pr_auc"] == pytest.approx(0.5)


def test_one_class_gives_null(spark):
    r = ranking_metrics(_df(spark, [0, 0], [0.2, 0.3])).first()
    assert r["roc_auc"] is None and r["pr_auc"] is None


def _brute_auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    return sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))


def _brute_ap(labels, scores):
    P = sum(labels)
    total, prev_r = 0.0, 0.0
    for t in sorted(set(scores), reverse=True):
        tp = sum(1 for y, s in zip(labels, scores) if s >= t and y == 1)
        fp = sum(1 for y, s in zip(labels, scores) if s >= t and y == 0)
        r = tp / P
        total += (r - prev_r) * tp / (tp + fp)
        prev_r = r
    return total


@pytest.fixture(params=["true", "false"], ids=["one range", "several ranges"])
def merged_partitions(spark, request):
    """With partitions left unmerged, even a small table is ordered in several ranges."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, request.param)
    yield
    spark.conf.set(setting, before)


@pytest.mark.parametrize("seed", [1, 2])
def test_grouped_matches_brute_force(spark, seed, merged_partitions):
    import numpy as np

    rng = np.random.default_rng(seed)
    rows = []
    for g in ("a", "b", None):
        n = 200
        y = rng.integers(0, 2, size=n)
        s = np.round(rng.random(n) * 0.3 + y * 0.2, 2)  # rounded: many ties
        rows += [(g, int(a), float(b)) for a, b in zip(y, s)]
    df = spark.createDataFrame(rows, "g string, high_impact int, probability double").repartition(5)
    got = {r["g"]: r for r in quality(df, ["g"]).collect()}
    for g in ("a", "b", None):
        ys = [y for gg, y, _ in rows if gg == g]
        ss = [s for gg, _, s in rows if gg == g]
        assert got[g]["roc_auc"] == pytest.approx(_brute_auc(ys, ss), abs=1e-12)
        assert got[g]["pr_auc"] == pytest.approx(_brute_ap(ys, ss), abs=1e-12)
        assert got[g]["n_rows"] == len(ys)


def test_calibration_edges_go_to_lower_bin(spark):
    scores = [i / 16 for i in range(16)]
    df = _df(spark, [i % 2 for i in range(16)], scores)
    bins = {r["bin"]: r["n_rows"] for r in calibration_bins(df).collect()}
    assert sum(bins.values()) == 16 and set(bins) <= set(range(8))


def test_threshold_sweep(spark):
    df = _df(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    rows = {r["cutoff"]: r for r in threshold_sweep(df, [0.3, 0.5, 0.9]).collect()}
    assert (rows[0.3]["tp"], rows[0.3]["fp"], rows[0.3]["fn"], rows[0.3]["tn"]) == (2, 1, 0, 1)
    assert rows[0.9]["precision"] is None and rows[0.9]["recall"] == 0.0


def test_calibration_bins_on_real_scores(spark, small_dir):
    import numpy as np

    from stormline.plans import model_queries as Q

    scores = Q.score_events(spark, small_dir).select("probability", "high_impact").toPandas()
    p = scores["probability"].to_numpy()
    edges = np.quantile(p, [k / 8 for k in range(1, 8)])  # linear interpolation at q * (n - 1)
    bins = (p[:, None] > edges[None, :]).sum(axis=1)
    got = {r["bin"]: r for r in Q.calibration_bins(spark, small_dir).collect()}
    for b in np.unique(bins):
        sel = bins == b
        assert got[int(b)]["n_rows"] == int(sel.sum())
        assert got[int(b)]["mean_score"] == pytest.approx(float(p[sel].mean()), abs=1e-12)
        assert got[int(b)]["observed_rate"] == pytest.approx(float(scores["high_impact"].to_numpy()[sel].mean()), abs=1e-12)
    assert set(got) == {int(b) for b in np.unique(bins)}
