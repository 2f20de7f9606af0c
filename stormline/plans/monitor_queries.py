"""Monitoring queries over the request log and late outcome reports.

Each query takes (spark, tables_dir) and returns a DataFrame; days and hours
are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormline.operators import drift as DR
from stormline.operators import metrics as M
from stormline.operators import monitor as MO
from stormline.operators.labelling import outcome_label
from stormline.operators.outcomes import current_outcomes, latest_requests_per_event
from stormline.plans import datasets as D
from stormline.plans.model_queries import load_models, scored_events
from stormline.plans.request_queries import checked_requests, scored_requests, valid_requests
from stormline.sources.requests import distinct_requests
from stormline.sources.tables import read_table
from stormline.spec import NUMERIC_FEATURES, TRACKED_FEATURES


def _valid_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_requests(spark, tables_dir).withColumn("day", F.to_date("sent_ts"))


def null_rate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MO.null_rates(_valid_by_day(spark, tables_dir), TRACKED_FEATURES)


def range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request values beyond the midpoint +- 1.5 x the training range of each numeric feature."""
    ref = DR.drift_reference(D.labelled_features(spark, tables_dir)).collect()
    bounds = []
    for r in ref:
        mid = (r["min"] + r["max"]) / 2.0
        half = 1.5 * (r["max"] - r["min"])
        bounds.append((r["feature"], mid - half, mid + half))
    return MO.range_counts(valid_requests(spark, tables_dir), bounds)


def volume_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = distinct_requests(read_table(spark, tables_dir, "risk_requests").select("request_id", "sent_ts"))
    return MO.hourly_volume(MO.hourly_counts(requests)).select("hour_start", "n_requests", "baseline", "status")


def _training_score_baseline(spark: SparkSession, tables_dir: str) -> dict:
    row = MO.score_summary(scored_events(spark, tables_dir)).first()
    return {k: row[k] for k in ("mean_p", "positive_rate", "entropy")}


def prediction_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = scored_requests(spark, tables_dir).withColumn("day", F.to_date("sent_ts"))
    daily = MO.score_summary(scored, ["day"])
    return MO.prediction_shift(daily, _training_score_baseline(spark, tables_dir))


def windowed_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean-shift drift of each numeric feature per day of requests (batch form of the stream monitor)."""
    stats = DR.drift_reference(D.labelled_features(spark, tables_dir))
    return DR.mean_shift(stats, _valid_by_day(spark, tables_dir), NUMERIC_FEATURES, ["day"])


def alert_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    drift = windowed_drift(spark, tables_dir).groupBy("day").agg(F.sum((F.col("status") == "alert").cast("int")).cast("bigint").alias("n_drifted"))
    shifts = prediction_drift(spark, tables_dir).select("day", "mean_shift_alert")
    days = distinct_requests(read_table(spark, tables_dir, "risk_requests").select("request_id", "sent_ts")).select(F.to_date("sent_ts").alias("day")).distinct()
    j = days.join(drift, "day", "left").join(shifts, "day", "left")
    n = F.coalesce("n_drifted", F.lit(0)).cast("bigint")
    alert = F.coalesce("mean_shift_alert", F.lit(False))
    return j.select("day", n.alias("n_drifted"), alert.alias("mean_shift_alert"), MO.severity(n, alert).alias("severity"))


def client_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily usage per client from one pass over checked and scored requests (no join)."""
    checked = checked_requests(spark, tables_dir).select(
        "client_id", F.to_date("sent_ts").alias("day"), F.lit(1).alias("_req"), (~F.col("valid")).cast("int").alias("_rej"),
        F.lit(0).alias("_scored"), F.lit(None).cast("double").alias("_p"), F.lit(0).alias("_hi"),
    )
    scored = scored_requests(spark, tables_dir).select(
        "client_id", F.to_date("sent_ts").alias("day"), F.lit(0).alias("_req"), F.lit(0).alias("_rej"), F.lit(1).alias("_scored"),
        F.round("probability", 4).alias("_p"), F.col("risk_tier").isin("HIGH", "CRITICAL").cast("int").alias("_hi"),
    )
    return checked.unionByName(scored).groupBy("client_id", "day").agg(
        F.sum("_req").cast("bigint").alias("n_requests"),
        F.sum("_rej").cast("bigint").alias("n_rejected"),
        F.sum("_scored").cast("bigint").alias("n_scored"),
        F.avg("_p").alias("mean_probability"),
        F.sum("_hi").cast("bigint").alias("n_high_or_critical"),
    )


def late_arrival_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests arriving more than a day behind the newest send time already seen, per day (all rows, table order)."""
    rows = read_table(spark, tables_dir, "risk_requests").select(
        "sent_ts", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    return MO.late_arrivals(rows)


# --- Outcomes ---------------------------------------------------------------------


def merge_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_outcomes(read_table(spark, tables_dir, "outage_outcomes"))


def live_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live events with an outcome, labelled by the training thresholds, with their latest request's probability."""
    thresholds = D.labelled(spark, tables_dir).thresholds
    outcomes = current_outcomes(read_table(spark, tables_dir, "outage_outcomes"))
    labelled = outcomes.where(F.col("customers_affected").isNotNull() | F.col("outage_duration").isNotNull()).withColumn(
        "high_impact",
        outcome_label(
            F.col("customers_affected"),
            F.col("outage_duration"),
            F.lit(thresholds.customers).cast("double"),
            F.lit(thresholds.duration).cast("double"),
        ),
    )
    latest = latest_requests_per_event(scored_requests(spark, tables_dir))
    return latest.join(labelled.select("event_id", "high_impact", "customers_affected", "outage_duration"), "event_id")


def outcome_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    matched = live_labels(spark, tables_dir)
    latest = latest_requests_per_event(scored_requests(spark, tables_dir))
    reported = read_table(spark, tables_dir, "outage_outcomes").select("event_id").distinct()
    pending = latest.join(reported, "event_id", "left_anti").agg(F.count(F.lit(1)).alias("n_pending"))
    q = M.quality(matched)
    ref = load_models(spark, tables_dir)
    reference_pr = ref.registry.where(F.col("version") == ref.active).select("test_pr_auc").first()[0]
    return M.side_by_side(q, pending).select(
        F.col("n_rows").cast("bigint").alias("n_matched"),
        F.col("n_pending").cast("bigint"),
        "roc_auc",
        "pr_auc",
        "brier",
        F.lit(reference_pr).alias("reference_pr_auc"),
        (F.col("pr_auc") < 0.8 * F.lit(reference_pr)).alias("review_needed"),
    )


def target_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-impact rate of live events (once outcomes arrive) against the historical label."""
    reference = D.labelled_events(spark, tables_dir).select(F.col("high_impact").cast("string").alias("label"))
    current = live_labels(spark, tables_dir).select(F.col("high_impact").cast("string").alias("label"))
    counts = DR.value_counts(reference, current, numeric=(), categorical=("label",))
    stats = DR.level_statistics(counts)
    n_ref = reference.count()
    if n_ref <= DR.SMALL_REFERENCE_ROWS:
        test = DR.proportion_table(stats).select(F.lit("z").alias("test"), F.col("p_value").alias("score"), F.lit(DR.P_VALUE_THRESHOLD).alias("threshold"), "drift_detected")
    else:
        test = DR.jensen_shannon_table(stats).select(F.lit("jensenshannon").alias("test"), F.col("distance").alias("score"), F.lit(DR.DISTANCE_THRESHOLD).alias("threshold"), "drift_detected")
    label = F.col("level").cast("double")
    rates = counts.agg(
        F.coalesce(F.sum("n_ref"), F.lit(0)).alias("n_reference"),
        F.coalesce(F.sum("n_cur"), F.lit(0)).alias("n_current"),
        (F.sum(label * F.col("n_ref")) / F.nullif(F.sum("n_ref"), F.lit(0))).alias("reference_rate"),
        (F.sum(label * F.col("n_cur")) / F.nullif(F.sum("n_cur"), F.lit(0))).alias("current_rate"),
    )
    return M.side_by_side(test, rates)


def target_association(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label against features on each side: Cramer's V per categorical feature, label rate per numeric bucket.

    Reference: labelled events. Current: live events with an outcome label
    and the features of their latest valid request.
    """
    reference = D.labelled_features(spark, tables_dir)
    latest = live_labels(spark, tables_dir).select("request_id", "high_impact")
    current = valid_requests(spark, tables_dir).join(latest, "request_id")
    ref_long = _with_label(reference, DR.REFERENCE)
    cur_long = _with_label(current, DR.CURRENT)
    values = ref_long.unionByName(cur_long)
    bounds = values.where(F.col("kind") == "num").groupBy("feature").agg(F.min("num").alias("_min"), F.max("num").alias("_max"))
    j = values.join(F.broadcast(bounds), "feature", "left")  # one row per tracked feature
    idx = F.when(F.col("_max") > F.col("_min"), F.least(F.floor(10 * (F.col("num") - F.col("_min")) / (F.col("_max") - F.col("_min"))), F.lit(9))).otherwise(F.lit(0))
    bucket = F.when(F.col("kind") == "num", idx.cast("string")).otherwise(F.col("level"))
    cells = j.groupBy("feature", "kind", "side", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("_y").alias("n_positive")
    )
    # Cramer's V of a level x label table: sqrt(chi2 / n) for a 2-column table
    side_tot = cells.groupBy("feature", "side").agg(F.sum("n_rows").alias("_n"), F.sum("n_positive").alias("_p"))
    c = cells.join(side_tot, ["feature", "side"])
    e_pos = F.col("n_rows") * F.col("_p") / F.col("_n")
    e_neg = F.col("n_rows") * (F.col("_n") - F.col("_p")) / F.col("_n")
    chi_cell = F.when(e_pos > 0, F.pow(F.col("n_positive") - e_pos, 2) / e_pos).otherwise(0.0) + F.when(
        e_neg > 0, F.pow((F.col("n_rows") - F.col("n_positive")) - e_neg, 2) / e_neg
    ).otherwise(0.0)
    v = c.groupBy("feature", "side").agg((F.sqrt(F.sum(chi_cell) / F.max("_n"))).alias("cramers_v"))
    return cells.join(v, ["feature", "side"]).select(
        "feature",
        "kind",
        "side",
        "bucket",
        "n_rows",
        (F.col("n_positive") / F.col("n_rows")).alias("label_rate"),
        F.when(F.col("kind") == "cat", F.col("cramers_v")).alias("cramers_v"),
    )


def _with_label(df: DataFrame, side: str) -> DataFrame:
    entries = [F.struct(F.lit(f).alias("feature"), F.lit("num").alias("kind"), F.col(f).cast("double").alias("num"), F.lit(None).cast("string").alias("level")) for f in NUMERIC_FEATURES] + [
        F.struct(F.lit(f).alias("feature"), F.lit("cat").alias("kind"), F.lit(None).cast("double").alias("num"), F.col(f).cast("string").alias("level"))
        for f in ("climate_region", "climate_category", "cause_category", "nerc_region", "month", "season")
    ]
    return df.select(F.col("high_impact").alias("_y"), F.inline(F.array(*entries))).select(
        "feature", "kind", F.lit(side).alias("side"), "num", "level", "_y"
    ).where(F.col("num").isNotNull() | F.col("level").isNotNull())


# --- Reference SQL (DuckDB) ------------------------------------------------------

MERGE_OUTCOMES_SQL = """
WITH d AS (SELECT DISTINCT * FROM outage_outcomes),
n AS (SELECT event_id, count(DISTINCT report_id) AS n_reports FROM d GROUP BY event_id),
l AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY reported_ts DESC, report_id DESC) = 1)
SELECT l.event_id, l.report_id, l.reported_ts, l.report_status, l.customers_affected, l.outage_duration, n.n_reports
FROM l JOIN n USING (event_id)
"""

VOLUME_ANOMALY_SQL = """
WITH r AS (SELECT DISTINCT request_id, sent_ts FROM risk_requests),
c AS (SELECT date_trunc('hour', sent_ts) AS hour_start, count(*) AS n FROM r GROUP BY 1),
h AS (SELECT unnest(generate_series((SELECT min(hour_start) FROM c), (SELECT max(hour_start) FROM c), INTERVAL 1 HOUR)) AS hour_start),
f AS (SELECT h.hour_start, coalesce(c.n, 0) AS n_requests FROM h LEFT JOIN c USING (hour_start)),
b AS (SELECT sum(CASE WHEN hour_start >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND hour_start < TIMESTAMPTZ '2025-02-01 00:00:00+00'
                      THEN n_requests ELSE 0 END) / 744.0 AS baseline FROM f)
SELECT hour_start, n_requests, baseline,
  CASE WHEN n_requests < 0.1 * baseline THEN 'low' WHEN n_requests > 5 * baseline THEN 'high' ELSE 'ok' END AS status
FROM f, b
"""
