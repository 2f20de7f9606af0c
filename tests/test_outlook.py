"""The regional outlook and the drift between versions, recomputed with pandas."""

import numpy as np
import pytest

TIERS = ["LOW", "MODERATE", "HIGH", "CRITICAL"]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_region_outlook(spark, request, folder):
    from stormline.plans import request_queries as R

    d = request.getfixturevalue(folder)
    regions = R.valid_requests(spark, d).select("request_id", "nerc_region").toPandas()
    rows = R.scored_requests(spark, d).where("event_id is not null").toPandas().merge(regions, on="request_id")
    rows["day"] = rows["sent_ts"].dt.date
    latest = rows.sort_values(["sent_ts", "request_id"]).groupby(["event_id", "day"]).tail(1)
    got = {(r["nerc_region"], r["day"]): r for r in R.region_risk_outlook(spark, d).collect()}
    groups = {(None if region != region else region, day): g for (region, day), g in latest.groupby(["nerc_region", "day"], dropna=False)}
    assert set(got) == set(groups)
    for key, g in groups.items():
        r = got[key]
        assert r["n_events"] == len(g) and r["expected_high_impact"] == pytest.approx(g["probability"].sum())
        assert r["n_high_or_critical"] == g["risk_tier"].isin(["HIGH", "CRITICAL"]).sum()
        assert r["highest_tier"] == max(g["risk_tier"], key=TIERS.index)


def test_version_drift(spark, small_dir):
    from stormline.operators.scoring import score_with
    from stormline.plans.datasets import labelled_features
    from stormline.plans.drift_queries import version_drift
    from stormline.plans.model_queries import load_models
    from stormline.plans.request_queries import valid_requests

    models = load_models(spark, small_dir)
    got = {r["version"]: r for r in version_drift(spark, small_dir).collect()}
    assert set(got) == set(models.ensembles)
    columns = ["probability", "risk_tier"]

    def scored(rows, version, key):
        return score_with(rows, models.ensembles[version]).select(key, *columns).toPandas().sort_values(key)

    active = scored(valid_requests(spark, small_dir), models.active, "request_id")
    for version, r in got.items():
        history = scored(labelled_features(spark, small_dir), version, "event_id")["probability"].to_numpy()
        live = scored(valid_requests(spark, small_dir), version, "request_id")
        p = live["probability"].to_numpy()
        grid = np.unique(np.concatenate([history, p]))
        below = [np.searchsorted(np.sort(side), grid, side="right") / len(side) for side in (history, p)]
        distance = float(np.sum(np.abs(below[0] - below[1])[:-1] * np.diff(grid)))
        assert r["distance"] == pytest.approx(distance, abs=1e-9)
        assert r["normalized"] == pytest.approx(distance / max(history.std(), 0.001), abs=1e-9)
        assert r["drift_detected"] == (r["normalized"] >= 0.1)
        assert (r["n_requests"], r["reference_mean"], r["current_mean"]) == (len(p), pytest.approx(history.mean()), pytest.approx(p.mean()))
        assert r["n_tier_changed"] == (live["risk_tier"].to_numpy() != active["risk_tier"].to_numpy()).sum()
