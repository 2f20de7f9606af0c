import numpy as np
import pytest
from pyspark.sql import functions as F

from stormline.functions.stats import chi2_sf, ks_pvalue, normal_two_sided
from stormline.operators import drift as DR
from stormline.plans.drift_queries import retrain_decision


def _numeric_counts(spark, ref, cur):
    rd = spark.createDataFrame([(v,) for v in ref], "x double")
    cd = spark.createDataFrame([(v,) for v in cur], "x double")
    return DR.value_counts(rd, cd, numeric=("x",), categorical=())


def _level_counts(spark, ref, cur):
    rd = spark.createDataFrame([(v,) for v in ref], "c string")
    cd = spark.createDataFrame([(v,) for v in cur], "c string")
    return DR.value_counts(rd, cd, numeric=(), categorical=("c",))


def test_ks_and_wasserstein(spark):
    counts = _numeric_counts(spark, [1.0, 2.0, 3.0, 4.0, None, float("nan")], [3.0, 4.0, 5.0, 6.0])
    cdf = DR.cdf_statistics(counts)
    ks = DR.ks_table(cdf).first()
    assert ks["statistic"] == pytest.approx(0.5)
    ws = DR.wasserstein_table(cdf, DR.reference_spread(counts)).first()
    assert ws["distance"] == pytest.approx(2.0) and ws["normalized"] == pytest.approx(1.788854, abs=1e-6)


def test_level_tests(spark):
    counts = _level_counts(spark, ["a"] * 50 + ["b"] * 50, ["a"] * 70 + ["b"] * 30)
    stats = DR.level_statistics(counts)
    assert DR.chi_square_table(stats).first()["statistic"] == pytest.approx(16.0)
    assert DR.proportion_table(stats).first()["abs_z"] == pytest.approx(2.886751, abs=1e-6)
    assert DR.jensen_shannon_table(stats).first()["distance"] == pytest.approx(0.144934, abs=1e-6)


def test_new_level_gives_zero_p(spark):
    counts = _level_counts(spark, ["a"] * 5 + ["b"] * 5, ["a", "c"])
    assert DR.chi_square_table(DR.level_statistics(counts)).first()["p_value"] == 0.0


def test_mean_shift_statuses(spark):
    stats = spark.createDataFrame([("x", 10.0, 2.0)], "feature string, mean double, std double")
    cur = spark.createDataFrame([(1, 13.9), (2, 14.0), (3, 17.0), (4, None)], "g int, x double")
    got = {r["g"]: (r["z"], r["status"]) for r in DR.mean_shift(stats, cur, ("x",), ["g"]).collect()}
    assert [got[g][1] for g in (1, 2, 3, 4)] == ["ok", "warn", "alert", "ok"]
    assert got[4][0] is None


def test_no_drift_from_itself(spark, small_dir):
    events = spark.read.parquet(f"{small_dir}/outage_events.parquet").withColumn("month", F.col("month"))
    from stormline.plans.datasets import with_derived_features

    side = with_derived_features(events)
    table = DR.drift_table(DR.value_counts(side, side), side.count())
    assert table.where("drift_detected").count() == 0


def test_retrain_threshold(spark):
    def decision(k):
        rows = [(f"f{i}", i < k) for i in range(30)]
        return retrain_decision(spark.createDataFrame(rows, "feature string, drift_detected boolean")).first()

    assert decision(8)["should_retrain"] is False
    assert decision(9)["should_retrain"] is True
    assert decision(9)["drifted_features"] == sorted(f"f{i}" for i in range(9))


def test_p_values():
    assert chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-9)
    assert normal_two_sided(1.959963984540054) == pytest.approx(0.05, abs=1e-9)
    assert ks_pvalue(0.0, 10) == 1.0
    # both series forms agree where they meet
    assert ks_pvalue(1.17, 1.0) == pytest.approx(0.129390042, abs=1e-8)


def _ks_and_w(ref, cur):
    import numpy as np

    ref, cur = np.sort(ref), np.sort(cur)
    grid = np.unique(np.concatenate([ref, cur]))
    fr = np.searchsorted(ref, grid, side="right") / len(ref)
    fc = np.searchsorted(cur, grid, side="right") / len(cur)
    d = float(np.max(np.abs(fr - fc)))
    w = float(np.sum(np.abs(fr - fc)[:-1] * np.diff(grid)))
    return d, w / max(float(np.std(ref)), 0.001)


def test_tables_match_numpy(spark, small_dir):
    from stormline.plans import drift_queries as DQ
    from stormline.plans.datasets import labelled_features
    from stormline.plans.request_queries import valid_requests
    from stormline.spec import NUMERIC_FEATURES

    ref = labelled_features(spark, small_dir).select(*NUMERIC_FEATURES).toPandas()
    cur = valid_requests(spark, small_dir).select(*NUMERIC_FEATURES).toPandas()
    ks = {r["feature"]: r["statistic"] for r in DQ.ks_drift(spark, small_dir).collect()}
    ws = {r["feature"]: r["normalized"] for r in DQ.wasserstein_drift(spark, small_dir).collect()}
    for f in NUMERIC_FEATURES:
        a, b = ref[f].dropna().to_numpy(), cur[f].dropna().to_numpy()
        if len(a) == 0 or len(b) == 0:
            assert f not in ks
            continue
        d, w = _ks_and_w(a, b)
        assert ks[f] == pytest.approx(d, abs=1e-12)
        assert ws[f] == pytest.approx(w, rel=1e-9, abs=1e-12)


def test_approximate_statistics_within_bounds(spark, small_dir):
    import numpy as np

    from stormline.plans import drift_queries as DQ
    from stormline.plans import event_queries as EQ
    from stormline.plans.datasets import cleaned_events

    exact = {r["feature"]: r["statistic"] for r in DQ.ks_drift(spark, small_dir).collect()}
    approx = {r["feature"]: r["statistic"] for r in DQ.approx_ks_drift(spark, small_dir).collect()}
    assert set(exact) == set(approx)
    for f, d in exact.items():
        assert abs(approx[f] - d) <= 0.01

    thresholds = EQ.approx_impact_thresholds(spark, small_dir).first()
    cleaned = cleaned_events(spark, small_dir).select("customers_affected", "outage_duration").toPandas()
    for col, got in (("customers_affected", thresholds["customers_threshold"]), ("outage_duration", thresholds["duration_threshold"])):
        values = np.sort(cleaned[col].dropna().to_numpy())
        n = len(values)
        target = 0.75 * (n - 1)
        ranks = np.nonzero(values == got)[0]
        # A returned value sits at a whole rank; below 1,000 values 0.001 * n is under one rank,
        # so there the nearest whole rank (at most one step from the position) is the bound.
        bound = max(0.001 * n, 1.0)
        assert len(ranks) > 0 and np.min(np.abs(ranks - target)) <= bound


def test_numeric_histograms_match_pandas(spark, small_dir):
    import numpy as np

    from stormline.plans import drift_queries as DQ
    from stormline.plans.datasets import labelled_features
    from stormline.plans.request_queries import valid_requests

    feature = "res_price"
    ref = labelled_features(spark, small_dir).select(feature).toPandas()[feature].dropna().to_numpy()
    cur = valid_requests(spark, small_dir).select(feature).toPandas()[feature].dropna().to_numpy()
    lo, hi = min(ref.min(), cur.min()), max(ref.max(), cur.max())
    got = {(r["side"], r["bucket"]): r for r in DQ.drift_histograms(spark, small_dir).where(f"feature = '{feature}'").collect()}
    for side, values in (("reference", ref), ("current", cur)):
        idx = np.minimum(np.floor(10 * (values - lo) / (hi - lo)), 9).astype(int)
        for b in np.unique(idx):
            row = got[(side, str(b))]
            assert row["n_values"] == int((idx == b).sum())
            assert row["share"] == pytest.approx((idx == b).mean(), abs=1e-12)
            assert row["lower"] == pytest.approx(lo + b * (hi - lo) / 10, abs=1e-9)
        assert sum(1 for k in got if k[0] == side) == len(np.unique(idx))


def test_later_data_is_compared_with_the_stored_statistics(spark, small_dir, tmp_path):
    """Against pandas; then all later events and the requests change, and the reference must not."""
    import pandas as pd

    from stormline.plans import datasets, drift_queries
    from stormline.sources.tables import read_table, table_path

    got = {(r["source"], r["year"], r["feature"]): r for r in drift_queries.stored_reference_drift(spark, small_dir).collect()}
    events = datasets.labelled_features(spark, small_dir).where("event_ts is not null").select("event_ts", "res_price", "demand_per_1k_cust").toPandas()
    old = events[events["event_ts"] < pd.Timestamp("2014-01-01")]
    for feature in ("res_price", "demand_per_1k_cust"):
        for year, rows in events[events["event_ts"] >= pd.Timestamp("2014-01-01")].groupby(events["event_ts"].dt.year):
            r = got["events", year, feature]
            z = abs(rows[feature].mean() - old[feature].mean()) / old[feature].std()
            assert r["z"] == pytest.approx(z, rel=1e-9) and r["status"] == ("alert" if z >= 3.5 else "warn" if z >= 2 else "ok")
    assert {s for s, _, _ in got} == {"events", "requests"}

    moved = read_table(spark, small_dir, "outage_events").withColumn("res_price", F.expr("if(event_ts >= '2014-01-01', res_price + 1000, res_price)"))
    moved.write.parquet(table_path(str(tmp_path), "outage_events"))
    for name in ("risk_requests", "model_registry"):
        read_table(spark, small_dir, name).write.parquet(table_path(str(tmp_path), name))
    after = {(r["source"], r["year"], r["feature"]): r for r in drift_queries.stored_reference_drift(spark, str(tmp_path)).collect()}
    assert all(after[k]["z"] == pytest.approx(r["z"], rel=1e-9) for k, r in got.items() if k[0] == "requests" and r["z"] is not None)
    assert all(after[k]["status"] == "alert" for k in got if k[0] == "events" and k[2] == "res_price")


def test_drift_reports_pile_up(spark, tmp_path):
    from datetime import datetime

    from stormline.plans.drift_queries import archive_drift_table

    table = spark.createDataFrame([("res_price", True)], "feature string, drift_detected boolean")
    for hour in (1, 2):
        archive_drift_table(table, str(tmp_path / "reports"), datetime(2025, 1, 1, hour))
    assert spark.read.json(str(tmp_path / "reports")).select("run_ts").distinct().count() == 2


def test_daily_reports_equal_a_drift_table_of_each_day(spark, small_dir, tmp_path):
    from stormline.plans import drift_queries as DQ
    from stormline.plans.datasets import labelled_features
    from stormline.plans.request_queries import valid_requests

    reference = labelled_features(spark, small_dir)
    requests = valid_requests(spark, small_dir).withColumn("day", F.to_date("sent_ts"))
    days = [r["day"] for r in requests.select("day").distinct().orderBy("day").limit(2).collect()]
    root = str(tmp_path / "reports")
    columns = ["feature", "kind", "test", "score", "threshold", "drift_detected"]
    for day in days:
        report = {r["feature"]: r for r in DQ.daily_drift_report(spark, small_dir, [day], root).collect()}
        alone = DR.drift_table(DR.value_counts(reference, requests.where(F.col("day") == day)), reference.count()).collect()
        assert len(alone) == len(report) == 30
        for row in alone:
            got = report[row["feature"]]
            assert [got[c] for c in columns if c != "score"] == [row[c] for c in columns if c != "score"]
            assert got["score"] == (None if row["score"] is None else pytest.approx(row["score"], abs=1e-12))
        drifted = sum(r["drift_detected"] for r in alone)
        assert {(r["n_drifted"], r["should_retrain"]) for r in report.values()} == {(drifted, drifted >= 9)}
    DQ.daily_drift_report(spark, small_dir, days[:1], root)  # the same day once more
    assert DQ.archived_daily_reports(spark, root).groupBy("day").count().orderBy("day").collect() == [(day, 30) for day in days]


def test_few_reference_rows_choose_the_tests_for_small_samples(spark):
    reference = spark.createDataFrame([(float(k), "a" if k % 2 else "b", str(k % 4)) for k in range(40)], "x double, two string, four string")
    current = spark.createDataFrame([(float(k + 30), "a", str(k % 3)) for k in range(40)], "x double, two string, four string")
    table = DR.drift_table(DR.value_counts(reference, current, ["x"], ["two", "four"]), 40, ["x"], ["two", "four"])
    got = {r["feature"]: r for r in table.collect()}
    assert {f: r["test"] for f, r in got.items()} == {"x": "ks", "two": "z", "four": "chisquare"}
    assert all(r["threshold"] == 0.05 and r["drift_detected"] for r in got.values())


def test_numbers_are_counted_without_their_text(spark):
    side = spark.createDataFrame([(0.1, "a"), (0.1, "b"), (0.25, None)], "x double, c string")
    counts = DR.value_counts(side, side.limit(0), ["x"], ["c"]).collect()
    assert {(r["num"], r["level"], r["n_ref"], r["n_cur"]) for r in counts} == {(0.1, None, 2, 0), (0.25, None, 1, 0), (None, "a", 1, 0), (None, "b", 1, 0)}


def test_one_reference_serves_all_groups(spark):
    """Distances of several groups equal the area between the two distribution functions, computed with numpy."""
    rng = np.random.default_rng(3)
    reference = rng.integers(0, 40, 500) / 4
    groups = {1: rng.integers(-20, 60, 70) / 4, 2: rng.normal(5, 1, 33), 3: np.array([4.0]), 4: reference, 5: np.array([-9.0, 99.0])}
    ref = DR.side_counts(spark.createDataFrame([(float(x),) for x in reference], "x double"), ["x"], [])
    cur = spark.createDataFrame([(g, float(x)) for g, values in groups.items() for x in values], "day int, x double")
    got = {r["day"]: r["distance"] for r in DR.group_distances(ref, DR.side_counts(cur, ["x"], [], ["day"]), ["day"]).collect()}
    for g, values in groups.items():
        grid = np.unique(np.concatenate([reference, values]))
        below = [np.searchsorted(np.sort(side), grid[:-1], side="right") / len(side) for side in (reference, values)]
        assert got[g] == pytest.approx(float(np.sum(np.abs(below[0] - below[1]) * np.diff(grid))), abs=1e-9)
