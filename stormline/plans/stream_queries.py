"""Queries answered by running the stream jobs to the end of their input.

Each runs its stream with an available-now trigger into a fresh folder under
the checkpoint folder, then reads the final tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormline.operators import drift as DR
from stormline.operators import monitor as MO
from stormline.plans import datasets as D
from stormline.session import work_dir
from stormline.spec import NUMERIC_FEATURES
from stormline.streaming import outcomes as OS
from stormline.streaming import requests as RS
from stormline.streaming import volume as VS


def score_stream(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    root = out_root or work_dir(spark, "request-stream")
    RS.run_request_stream(spark, tables_dir, root)
    return RS.predictions(spark, root)


def windowed_drift_stream(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Daily mean-shift drift from the stream's per-batch partial sums."""
    root = out_root or work_dir(spark, "request-stream")
    RS.run_request_stream(spark, tables_dir, root)
    stats = DR.drift_reference(D.labelled_features(spark, tables_dir))
    means = RS.daily_means(spark, root)
    long = means.select("day", F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("batch_mean")) for f in NUMERIC_FEATURES])))
    ref = stats.where(F.col("std") > 0).select("feature", "mean", "std")
    z = F.abs(F.col("batch_mean") - F.col("mean")) / F.col("std")
    status = F.when(z >= 3.5, "alert").when(z >= 2, "warn").otherwise("ok")
    return long.join(ref, "feature").select("day", "feature", "batch_mean", z.alias("z"), F.coalesce(status, F.lit("ok")).alias("status"))


def volume_anomaly_stream(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Hourly volume from the counts in the stream's state, with empty hours filled."""
    root = out_root or work_dir(spark, "volume-stream")
    VS.run_volume_stream(spark, tables_dir, root)
    return MO.hourly_volume(VS.counted_hours(spark, root)).select("hour_start", "n_requests", "baseline", "status")


def merge_outcomes_stream(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    root = out_root or work_dir(spark, "outcome-stream")
    OS.run_outcome_stream(spark, tables_dir, root)
    return OS.outcome_store(spark, root)
