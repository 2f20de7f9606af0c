"""Drift queries: training history (labelled events) against scoring requests.

Reference side: labelled events with derived features. Current side: valid
requests, one per request_id, typed and with the same derived features.
Each query takes (spark, tables_dir) and returns a DataFrame.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormline.operators import drift as DR
from stormline.operators.scoring import score_with
from stormline.operators.split import temporal_split
from stormline.plans import datasets as D
from stormline.plans.model_queries import load_models
from stormline.plans.request_queries import valid_requests
from stormline.plans.training import new_version
from stormline.session import ensure_checkpoint_dir, materialize, shared_table, work_dir
from stormline.sources.bundle import Bundle, load_bundle, save_bundle
from stormline.sources.tables import table_path
from stormline.spec import NUMERIC_FEATURES


@dataclass
class Sides:
    reference: DataFrame
    current: DataFrame
    counts: DataFrame
    reference_rows: int


def sides(spark: SparkSession, tables_dir: str) -> Sides:
    reference = D.labelled_features(spark, tables_dir)
    current = valid_requests(spark, tables_dir)

    def build():
        return DR.value_counts(reference, current), reference.count()

    inputs = [table_path(tables_dir, t) for t in ("outage_events", "risk_requests", "model_registry")]
    counts, n_ref = shared_table(spark, "drift-counts", inputs, build)
    return Sides(reference, current, counts, n_ref)


def drift_reference(spark: SparkSession, tables_dir: str) -> DataFrame:
    return DR.drift_reference(D.labelled_features(spark, tables_dir))


def mean_shift_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    stats = DR.drift_reference(D.labelled_features(spark, tables_dir))
    return DR.mean_shift(stats, valid_requests(spark, tables_dir))


def stored_reference_drift(spark: SparkSession, tables_dir: str, cut_ts: str = "2014-01-01 00:00:00") -> DataFrame:
    """Mean-shift drift of later events and of requests, per year, against statistics stored with a model bundle.

    The statistics cover the events before ``cut_ts`` and are read back from the
    bundle, so data that arrives later never changes them.
    """
    split = temporal_split(D.labelled_features(spark, tables_dir), cut_ts)
    root, version = work_dir(spark, "bundles"), new_version()
    save_bundle(spark, root, Bundle(version, drift_reference=DR.drift_reference(split.where("split = 'train'"))))
    reference = load_bundle(spark, root, version).drift_reference
    events = split.where("split = 'test'").withColumn("year", F.year("event_ts"))
    requests = valid_requests(spark, tables_dir).withColumn("year", F.year("sent_ts"))
    found = [DR.mean_shift(reference, rows, keys=["year"]).select(F.lit(source).alias("source"), "*") for source, rows in (("events", events), ("requests", requests))]
    return found[0].unionByName(found[1])


def ks_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return DR.ks_table(DR.cdf_statistics(sides(spark, tables_dir).counts))


def wasserstein_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = sides(spark, tables_dir).counts
    return DR.wasserstein_table(DR.cdf_statistics(counts), DR.reference_spread(counts))


def _categorical_levels(counts: DataFrame) -> DataFrame:
    return DR.level_statistics(counts.where(F.col("kind") == "cat"))


def chi_square_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return DR.chi_square_table(_categorical_levels(sides(spark, tables_dir).counts))


def jensen_shannon_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return DR.jensen_shannon_table(_categorical_levels(sides(spark, tables_dir).counts))


def proportion_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return DR.proportion_table(DR.level_statistics(sides(spark, tables_dir).counts))


def drift_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = sides(spark, tables_dir)
    return DR.drift_table(s.counts, s.reference_rows)


def _reference_counts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    """How often each value occurs in the labelled events, and their number."""
    reference = D.labelled_features(spark, tables_dir)
    return shared_table(spark, "reference-counts", [table_path(tables_dir, "outage_events")], lambda: (DR.side_counts(reference), reference.count()))


def daily_drift_report(
    spark: SparkSession, tables_dir: str, days: list[date] | None = None, report_root: str | None = None, share: float = 0.30
) -> DataFrame:
    """Each day's requests against the training data: the drift table of the day and whether to retrain.

    ``days`` limits a run to certain UTC days, as a nightly run names the day
    before; by default every day with a valid request is reported. A day's rows
    depend on its own requests alone. Every run adds its reports to the archive;
    ``archived_daily_reports`` reads the newest one of each day.
    """
    requests = valid_requests(spark, tables_dir).withColumn("day", F.to_date("sent_ts"))
    if days is not None:
        requests = requests.where(F.col("day").isin(days))
    found = sorted(r["day"] for r in requests.select("day").distinct().collect())
    reference, reference_rows = _reference_counts(spark, tables_dir)
    # typed, so that no day at all gives an empty report
    reported = F.array(*map(F.lit, found)).cast("array<date>")
    counts = materialize(DR.side_counts(requests, keys=["day"]), "daily-counts")
    table = DR.group_drift_table(reference, counts, reference_rows, spark.range(1).select(F.explode(reported).alias("day")))
    of_day = Window.partitionBy("day")  # one row per tracked feature
    n_drifted = F.sum(F.col("drift_detected").cast("bigint")).over(of_day)
    retrain = n_drifted / F.count(F.lit(1)).over(of_day) >= share
    report = table.select("*", n_drifted.alias("n_drifted"), retrain.alias("should_retrain"))
    root = report_root or os.path.join(ensure_checkpoint_dir(spark), "daily-drift-reports")
    path = os.path.join(root, f"run_ts={datetime.now(timezone.utc):%Y%m%d_%H%M%S_%f}")
    report.write.parquet(path)
    return spark.read.parquet(path)


def archived_daily_reports(spark: SparkSession, report_root: str) -> DataFrame:
    """The newest report of every day in the archive."""
    reports = spark.read.parquet(report_root)
    newest = reports.groupBy("day").agg(F.max("run_ts").alias("run_ts"))
    return reports.join(newest, ["day", "run_ts"], "left_semi")


def version_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each stored version's probabilities of the same requests differ from those of its training history.

    Also counts the requests whose tier differs from the active version's. Each
    version scores the rows in its own projection, so one model is compiled at a time.
    """
    models = load_models(spark, tables_dir)
    # a request names a version of its own, which plays no part here
    requests = score_with(valid_requests(spark, tables_dir).drop("model_version"), models.active_model)
    requests = materialize(requests.withColumnRenamed("risk_tier", "active_tier").drop("margin", "probability", "prediction", "model_version"), "active-tiers")

    def scores(rows: DataFrame, *columns: Column) -> DataFrame:
        parts = [score_with(rows, m).select(F.col("model_version").alias("version"), "probability", *columns) for m in models.ensembles.values()]
        return materialize(reduce(DataFrame.unionByName, parts), "version-scores")

    history = scores(D.labelled_features(spark, tables_dir))
    live = scores(requests, (F.col("risk_tier") != F.col("active_tier")).cast("bigint").alias("tier_changed"))
    key = ["version"]
    counts = materialize(DR.pair_counts(*[DR.side_counts(side, ["probability"], [], key) for side in (history, live)], key), "score-counts")
    distance = DR.wasserstein_table(DR.cdf_statistics(counts, key), DR.reference_spread(counts, key), key).drop("feature")
    means = live.groupBy(key).agg(F.count(F.lit(1)).alias("n_requests"), F.avg("probability").alias("current_mean"), F.sum("tier_changed").alias("n_tier_changed"))
    versions = models.registry.select("version").join(means, key, "left")
    return (
        versions.join(history.groupBy(key).agg(F.avg("probability").alias("reference_mean")), key, "left")
        .join(distance, key, "left")
        .select(
            "version",
            F.coalesce("n_requests", F.lit(0)).alias("n_requests"),
            "reference_mean",
            "current_mean",
            "distance",
            "normalized",
            F.coalesce("drift_detected", F.lit(False)).alias("drift_detected"),
            F.coalesce("n_tier_changed", F.lit(0)).alias("n_tier_changed"),
        )
    )


def drift_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return DR.histograms(sides(spark, tables_dir).counts)


def summarize_drift(table: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    drifted = F.sum(F.when(F.col("drift_detected"), 1).otherwise(0))
    return table.agg(n.cast("bigint").alias("n_features"), drifted.cast("bigint").alias("n_drifted")).select(
        "n_features",
        "n_drifted",
        (F.col("n_drifted") / F.col("n_features")).alias("share_drifted"),
        (F.col("n_drifted") / F.col("n_features") >= 0.5).alias("dataset_drift"),
    )


def dataset_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summarize_drift(drift_table(spark, tables_dir))


def retrain_decision(table: DataFrame, share: float = 0.30) -> DataFrame:
    """Retrain when at least ``share`` of the tracked features drifted."""
    return table.agg(
        F.sum(F.when(F.col("drift_detected"), 1).otherwise(0)).cast("bigint").alias("n_drifted"),
        F.count(F.lit(1)).cast("bigint").alias("n_tracked"),
        F.array_sort(F.collect_list(F.when(F.col("drift_detected"), F.col("feature")))).alias("drifted_features"),
    ).select(
        "n_drifted",
        "n_tracked",
        (F.col("n_drifted") / F.greatest(F.col("n_tracked"), F.lit(1))).alias("fraction"),
        (F.col("n_drifted") / F.greatest(F.col("n_tracked"), F.lit(1)) >= share).alias("should_retrain"),
        "drifted_features",
    )


def archive_drift_table(table: DataFrame, root: str, now: datetime | None = None) -> str:
    """Append the drift table under a UTC run stamp (%Y%m%d_%H%M%S); returns the stamp."""
    stamp = (now or datetime.now(timezone.utc)).strftime("%Y%m%d_%H%M%S")
    table.withColumn("run_ts", F.lit(stamp)).write.mode("append").partitionBy("run_ts").json(root)
    return stamp


def drift_retrain_check(spark: SparkSession, tables_dir: str, report_root: str | None = None) -> DataFrame:
    """The monitoring job: drift table archived under a run stamp, then the retrain decision.

    All runs append to one archive, by default a folder below the shared checkpoint folder.
    """
    table = materialize(drift_table(spark, tables_dir), "drift-table")
    archive_drift_table(table, report_root or os.path.join(ensure_checkpoint_dir(spark), "drift-reports"))
    return retrain_decision(table)


def approx_ks_drift(spark: SparkSession, tables_dir: str, grid: int = 1000, accuracy: int = 100_000) -> DataFrame:
    """KS statistics from mergeable quantile sketches, for sides too large to count exactly.

    Each side's CDF is read from ``grid`` approximate quantiles per feature
    (one ``percentile_approx`` pass); the statistic is the largest CDF gap at
    the union of the grid points. Sketch rank error 1/accuracy plus grid step
    1/grid bounds the error well below 0.01.
    """
    from bisect import bisect_right

    from stormline.functions.stats import ks_pvalue

    probs = [i / grid for i in range(grid + 1)]
    by = {}
    for side, rows in ((DR.REFERENCE, D.labelled_features(spark, tables_dir)), (DR.CURRENT, valid_requests(spark, tables_dir))):
        values = DR.side_values(rows, categorical=()).groupBy("feature")
        for r in values.agg(F.percentile_approx("num", probs, accuracy).alias("q"), F.count(F.lit(1)).alias("n")).collect():
            by[r["feature"], side] = list(r["q"]), r["n"]
    rows = []
    for f in NUMERIC_FEATURES:
        if (f, DR.REFERENCE) not in by or (f, DR.CURRENT) not in by:
            continue
        (qr, n1), (qc, n2) = by[(f, DR.REFERENCE)], by[(f, DR.CURRENT)]

        def cdf(qs: list[float], x: float) -> float:
            return (bisect_right(qs, x) - 1) / grid if x >= qs[0] else 0.0

        d = max(abs(min(1.0, max(0.0, cdf(qr, x))) - min(1.0, max(0.0, cdf(qc, x)))) for x in sorted(set(qr) | set(qc)))
        p = ks_pvalue(d, n1 * n2 / (n1 + n2))
        rows.append((f, float(d), bool(p <= DR.P_VALUE_THRESHOLD)))
    return spark.createDataFrame(rows, "feature string, statistic double, drift_detected boolean")
