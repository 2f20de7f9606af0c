import numpy as np
import pytest
from pyspark.sql import functions as F

from stormline.operators.ordered import exact_percentiles, running_totals, value_counts, value_ranges


def _numpy_quantile(values, q):
    xs = np.sort(np.array([v for v in values if v is not None], dtype=float))
    if len(xs) == 0:
        return None
    h = q * (len(xs) - 1)
    lo = int(np.floor(h))
    hi = min(lo + 1, len(xs) - 1)
    return xs[lo] + (h - lo) * (xs[hi] - xs[lo])


def test_known_answer(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    row = exact_percentiles(df, [], "v", [0.75]).first()
    assert row["quantile"] == pytest.approx(3.25)
    assert row["n_values"] == 4


@pytest.mark.parametrize("partitions,n_ranges", [(1, 16), (3, 5), (8, 16), (8, None)])
def test_matches_numpy_with_ties_and_skew(spark, partitions, n_ranges):
    rng = np.random.default_rng(7)
    rows = []
    for g in ("a", "b", "c"):
        vals = list(rng.normal(size=300)) + [5.0] * 400 + list(rng.integers(-3, 3, size=200).astype(float))
        if g == "c":
            vals = [1e12, -1e12, 0.0]
        rows += [(g, float(v)) for v in vals] + [(g, None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(partitions)
    probs = [0.0, 0.05, 0.5, 0.75, 0.95, 1.0]
    got = {(r["g"], r["prob"]): r["quantile"] for r in exact_percentiles(df, ["g"], "v", probs, n_ranges=n_ranges).collect()}
    for g in ("a", "b", "c"):
        values = [v for gg, v in rows if gg == g]
        for q in probs:
            assert got[(g, q)] == pytest.approx(_numpy_quantile(values, q), rel=1e-12, abs=1e-12)


@pytest.mark.parametrize("n_ranges", [8, None])
def test_running_totals_prefix_sums(spark, n_ranges):
    rng = np.random.default_rng(3)
    vals = rng.integers(0, 50, size=500).astype(float)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    counts = value_counts(df, [], "v")
    rows = running_totals(counts, [], "v", ["n"], n_ranges=n_ranges).collect()
    for r in rows:
        assert r["n_below"] == int((vals < r["v"]).sum())
        assert r["n_total"] == len(vals)
        larger = vals[vals > r["v"]]
        assert r["next_value"] == (larger.min() if len(larger) else None)


@pytest.mark.parametrize("n_ranges", [8, None])
def test_null_group_is_a_group(spark, n_ranges):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("x", 2.0)], "g string, v double")
    got = {r["g"]: r["quantile"] for r in exact_percentiles(df, ["g"], "v", [0.5], n_ranges=n_ranges).collect()}
    assert got == {None: 2.0, "x": 2.0}


def test_outliers_leave_the_ranges_even(spark):
    values = spark.range(20_000).select((F.col("id") / 20_000).alias("v"), F.lit(1).alias("n"))
    outliers = spark.createDataFrame([(1e300, 1), (-1e300, 1)], "v double, n int")
    sizes = [r["count"] for r in value_ranges(values.unionByName(outliers), [], "v", 8).groupBy("_range").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * 20_002 / 8
