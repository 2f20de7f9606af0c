import pytest

from stormline.plans import model_queries as Q


def test_rankings_match_pandas(spark, small_dir):
    attr = Q.shapley_attributions(spark, small_dir).toPandas()
    attr["abs"] = attr["shap_value"].abs()

    imp = attr.groupby("feature")["abs"].mean().reset_index().sort_values(["abs", "feature"], ascending=[False, True])
    got = Q.global_importance(spark, small_dir).orderBy("rank").collect()
    assert [r["feature"] for r in got] == list(imp["feature"][:10])
    assert [r["rank"] for r in got] == list(range(1, 11))

    top = {(r["event_id"], r["rank"]): r for r in Q.top_factors(spark, small_dir).collect()}
    for event_id, g in attr.groupby("event_id"):
        ordered = g.sort_values(["abs", "feature"], ascending=[False, True]).head(8)
        for rank, (_, row) in enumerate(ordered.iterrows(), start=1):
            r = top[(event_id, rank)]
            assert r["feature"] == row["feature"]
            assert r["shap_value"] == pytest.approx(round(row["shap_value"], 4), abs=1e-12)
            assert r["direction"] == ("risk ↑" if row["shap_value"] > 0 else "risk ↓")


def test_briefing_text_and_request_explanations(spark, small_dir):
    from stormline.plans import request_queries as R

    scored = {r["request_id"]: r for r in R.scored_requests(spark, small_dir).collect()}
    explained = {r["request_id"]: r for r in R.explain_requests(spark, small_dir).collect()}
    briefs = {r["request_id"]: r["briefing"] for r in R.risk_briefing(spark, small_dir).collect()}
    assert set(explained) == set(scored) == set(briefs)
    for rid, e in list(explained.items())[:200]:
        s = scored[rid]
        assert e["probability"] == round(s["probability"], 4) and e["risk_tier"] == s["risk_tier"]
        assert 1 <= len(e["factors"]) <= 8
        lines = briefs[rid].split("\n")
        assert lines[0] == f"Risk Tier: {s['risk_tier']}"
        assert lines[1] == f"Probability of high-impact outage: {s['probability'] * 100:.1f}%"
        for line, f in zip(lines[2:], e["factors"]):
            assert line == f"| {f['feature']} | {f['shap_value']:+.4f} | {f['direction']} |"
        assert len(lines) == 2 + len(e["factors"])


def test_proxy_audit_matches_pandas(spark, small_dir):
    from stormline.spec import PROXY_FEATURES

    attr = Q.shapley_attributions(spark, small_dir).toPandas()
    imp = attr.assign(a=attr["shap_value"].abs()).groupby("feature")["a"].mean()
    got = Q.proxy_audit(spark, small_dir).first()
    assert got["proxy_share"] == pytest.approx(imp[imp.index.isin(PROXY_FEATURES)].sum() / imp.sum(), abs=1e-12)
    assert got["n_proxy_used"] == sum(1 for p in PROXY_FEATURES if p in imp.index)
    top = imp.reset_index().sort_values(["a", "feature"], ascending=[False, True]).iloc[0]["feature"]
    assert got["top_is_proxy"] == (top in PROXY_FEATURES)
