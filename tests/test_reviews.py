"""Yearly thresholds and regional factors against pandas."""

import numpy as np
import pytest

from stormline.plans import datasets, event_queries, model_queries


def test_threshold_review(spark, small_dir):
    events = datasets.labelled_events(spark, small_dir).select("year", "customers_affected", "outage_duration", "high_impact").toPandas()
    found = {r["year"]: r for r in event_queries.threshold_review(spark, small_dir).collect()}
    assert found.keys() == set(events["year"])
    for year, rows in events.groupby("year"):
        c, d, r = rows["customers_affected"], rows["outage_duration"], found[year]
        own = ((c >= c.quantile(0.75)) | c.isna()) & ((d >= d.quantile(0.75)) | d.isna())
        fixed = ((c > 100_000) | c.isna()) & ((d > 1440) | d.isna())
        counts = len(rows), rows["high_impact"].sum(), own.sum(), (own != (rows["high_impact"] == 1)).sum(), fixed.sum()
        assert (r["n_events"], r["n_high_impact"], r["n_high_impact_own"], r["n_changed"], r["n_high_impact_abs"]) == counts
        assert np.allclose([r["customers_threshold"], r["duration_threshold"]], [c.quantile(0.75), d.quantile(0.75)])


def test_regional_factors(spark, small_dir):
    events = model_queries.scored_events(spark, small_dir).select("event_id", "nerc_region", "season").toPandas()
    shap = model_queries.shapley_attributions(spark, small_dir).toPandas().merge(events, on="event_id")
    shap["strength"] = shap["shap_value"].abs()
    found = model_queries.explain_events_topk(spark, small_dir, k=3).toPandas().sort_values("rank")
    wanted = shap.groupby(["nerc_region", "season", "feature"], dropna=False).agg(strength=("strength", "mean"), n=("strength", "size")).reset_index()
    best = wanted.sort_values("strength", ascending=False).groupby(["nerc_region", "season"], dropna=False).head(3)
    assert len(found) == len(best)
    assert sorted(found["mean_abs_shap"]) == pytest.approx(sorted(best["strength"])) and sorted(found["n_events"]) == sorted(best["n"])
