import pandas as pd
import pytest

from stormline.plans import monitor_queries as MQ


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_late_arrivals_match_pandas(spark, request, folder):
    d = request.getfixturevalue(folder)
    rows = pd.read_parquet(f"{d}/risk_requests.parquet")  # one file: pandas keeps file order
    ts = rows["sent_ts"]
    newest = ts.cummax().shift(1)
    gap = (newest - ts).dt.total_seconds() / 3600.0
    late = gap > 24
    expected = (
        pd.DataFrame({"day": ts.dt.date, "late": late, "gap": gap.where(late)})
        .groupby("day")
        .agg(n_rows=("late", "size"), n_late=("late", "sum"), max_delay_hours=("gap", "max"))
    )
    got = {r["day"]: r for r in MQ.late_arrival_audit(spark, d).collect()}
    assert set(got) == set(expected.index)
    for day, e in expected.iterrows():
        g = got[day]
        assert g["n_rows"] == e["n_rows"] and g["n_late"] == e["n_late"]
        if pd.isna(e["max_delay_hours"]):
            assert g["max_delay_hours"] is None
        else:
            assert g["max_delay_hours"] == pytest.approx(e["max_delay_hours"], abs=1e-9)


def test_client_usage_totals(spark, small_dir):
    usage = MQ.client_usage(spark, small_dir)
    totals = usage.groupBy().sum("n_requests", "n_rejected", "n_scored").first()
    n = spark.read.parquet(f"{small_dir}/risk_requests.parquet").select("request_id").distinct().count()
    assert totals[0] == n and totals[1] + totals[2] == n


def test_prediction_drift_and_range_check_match_pandas(spark, small_dir):
    import numpy as np

    from stormline.plans import drift_queries as DQ
    from stormline.plans import model_queries as Q
    from stormline.plans.request_queries import scored_requests, valid_requests

    def summary(p):
        p = np.asarray(p, dtype=float)
        with np.errstate(divide="ignore", invalid="ignore"):
            h = -(np.where(p > 0, p * np.log2(p), 0.0) + np.where(p < 1, (1 - p) * np.log2(1 - p), 0.0))
        return p.mean(), (p >= 0.5).mean(), h.mean()

    base = summary(Q.score_events(spark, small_dir).toPandas()["probability"])
    req = scored_requests(spark, small_dir).select("sent_ts", "probability").toPandas()
    req["day"] = req["sent_ts"].dt.tz_localize(None).dt.date if req["sent_ts"].dt.tz is None else req["sent_ts"].dt.tz_convert("UTC").dt.date
    got = {r["day"]: r for r in MQ.prediction_drift(spark, small_dir).collect()}
    for day, g in req.groupby("day"):
        m, rate, ent = summary(g["probability"])
        r = got[day]
        assert r["mean_p"] == pytest.approx(m, abs=1e-12) and r["entropy"] == pytest.approx(ent, abs=1e-12)
        assert r["mean_shift_alert"] == (abs(m - base[0]) > 0.15)
        assert r["rate_alert"] == (rate > 2 * base[1] or rate < 0.5 * base[1])
        assert r["entropy_alert"] == (ent < 0.7 * base[2])

    ref = {r["feature"]: r for r in DQ.drift_reference(spark, small_dir).collect()}
    values = valid_requests(spark, small_dir).toPandas()
    for r in MQ.range_check(spark, small_dir).collect():
        lo_hi = ref[r["feature"]]
        mid, half = (lo_hi["min"] + lo_hi["max"]) / 2, 1.5 * (lo_hi["max"] - lo_hi["min"])
        v = values[r["feature"]].dropna()
        assert r["n_values"] == len(v)
        assert r["n_out_of_range"] == int(((v < mid - half) | (v > mid + half)).sum())


def test_outcome_feedback_matches_pandas(spark, small_dir):
    from stormline.plans.datasets import labelled
    from stormline.plans.request_queries import scored_requests

    req = scored_requests(spark, small_dir).select("request_id", "sent_ts", "event_id", "probability").toPandas()
    req = req[req["event_id"].notna()].sort_values(["event_id", "sent_ts", "request_id"])
    latest = req.groupby("event_id").tail(1).set_index("event_id")
    outcomes = MQ.merge_outcomes(spark, small_dir).toPandas().set_index("event_id")
    t = labelled(spark, small_dir).thresholds
    n_pending = int((~latest.index.isin(outcomes.index)).sum())
    matched = latest.join(outcomes, how="inner")
    matched = matched[matched["customers_affected"].notna() | matched["outage_duration"].notna()]

    def label(r):
        c, d = r["customers_affected"], r["outage_duration"]
        if pd.notna(c) and pd.notna(d):
            return int(c >= t.customers and d >= t.duration)
        return int(c >= t.customers) if pd.notna(c) else int(d >= t.duration)

    y = matched.apply(label, axis=1)
    got = MQ.outcome_feedback(spark, small_dir).first()
    assert got["n_matched"] == len(matched) and got["n_pending"] == n_pending
    assert got["brier"] == pytest.approx(((matched["probability"] - y) ** 2).mean(), abs=1e-12)


def test_daily_monitors_match_pandas(spark, small_dir):
    from stormline.plans import drift_queries as DQ
    from stormline.plans.request_queries import valid_requests
    from stormline.spec import NUMERIC_FEATURES, TRACKED_FEATURES

    v = valid_requests(spark, small_dir).toPandas()
    v["day"] = v["sent_ts"].dt.tz_convert("UTC").dt.date if v["sent_ts"].dt.tz is not None else v["sent_ts"].dt.date
    ref = {r["feature"]: r for r in DQ.drift_reference(spark, small_dir).collect()}

    nulls = {(r["day"], r["feature"]): r for r in MQ.null_rate_check(spark, small_dir).collect()}
    for day, g in v.groupby("day"):
        for f in TRACKED_FEATURES:
            r = nulls[(day, f)]
            assert r["n_rows"] == len(g) and r["null_rate"] == pytest.approx(g[f].isna().mean(), abs=1e-12)

    drift = {(r["day"], r["feature"]): r for r in MQ.windowed_drift(spark, small_dir).collect()}
    for day, g in v.groupby("day"):
        for f in NUMERIC_FEATURES:
            if f not in ref or not ref[f]["std"] or ref[f]["std"] <= 0:
                continue
            r = drift[(day, f)]
            values = g[f].dropna()
            if len(values) == 0:
                assert r["z"] is None and r["status"] == "ok"
                continue
            z = abs(values.mean() - ref[f]["mean"]) / ref[f]["std"]
            assert r["z"] == pytest.approx(z, rel=1e-9, abs=1e-12)
            assert r["status"] == ("alert" if z >= 3.5 else "warn" if z >= 2 else "ok")


def test_client_usage_matches_pandas(spark, odd_dir):
    from stormline.plans.request_queries import checked_requests, scored_requests

    checked = checked_requests(spark, odd_dir).select("request_id", "client_id", "sent_ts", "valid").toPandas()
    scored = scored_requests(spark, odd_dir).select("request_id", "probability", "risk_tier").toPandas()
    df = checked.merge(scored, on="request_id", how="left")
    df["day"] = df["sent_ts"].dt.tz_convert("UTC").dt.date if df["sent_ts"].dt.tz is not None else df["sent_ts"].dt.date
    df["p4"] = df["probability"].round(4)
    got = {(r["client_id"], r["day"]): r for r in MQ.client_usage(spark, odd_dir).collect()}
    assert len(got) == df.groupby(["client_id", "day"]).ngroups
    for (client, day), g in df.groupby(["client_id", "day"]):
        r = got[(client, day)]
        assert r["n_requests"] == len(g) and r["n_rejected"] == int((~g["valid"]).sum())
        assert r["n_scored"] == int(g["probability"].notna().sum())
        assert r["n_high_or_critical"] == int(g["risk_tier"].isin(["HIGH", "CRITICAL"]).sum())
        if g["probability"].notna().any():
            assert r["mean_probability"] == pytest.approx(g["p4"].mean(), abs=1e-9)
        else:
            assert r["mean_probability"] is None


def test_target_drift_matches_pandas(spark, small_dir):
    import math

    from stormline.plans.datasets import labelled_events

    ref = labelled_events(spark, small_dir).select("high_impact").toPandas()["high_impact"]
    cur = MQ.live_labels(spark, small_dir).select("high_impact").toPandas()["high_impact"]
    got = MQ.target_drift(spark, small_dir).first()
    assert got["n_reference"] == len(ref) and got["n_current"] == len(cur)
    assert got["reference_rate"] == pytest.approx(ref.mean()) and got["current_rate"] == pytest.approx(cur.mean())
    if len(ref) > 1000:
        p = [1 - ref.mean(), ref.mean()]
        q = [1 - cur.mean(), cur.mean()]
        m = [(a + b) / 2 for a, b in zip(p, q)]
        def kl(x):
            return sum(a * math.log(a / b) for a, b in zip(x, m) if a > 0)

        assert got["test"] == "jensenshannon" and got["score"] == pytest.approx(math.sqrt((kl(p) + kl(q)) / 2), abs=1e-12)
    else:
        assert got["test"] == "z"
