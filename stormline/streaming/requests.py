"""The request intake stream: dedupe, validate, quarantine, score, and monitor partials.

Each micro-batch:
1. drops redelivered copies, within the batch and against requests accepted
   by earlier batches on the same send days (a partition-pruned lookup);
2. types and validates the bodies; rejected requests go to ``quarantine``;
3. scores valid requests with the models loaded once when the stream starts;
4. appends per-day sums and counts of each numeric feature (``daily``), which
   the drift monitor adds up.
All outputs are written per batch id, so restarts never lose or double rows.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormline.plans.datasets import with_derived_features
from stormline.plans.request_queries import named_or_active
from stormline.sources.requests import REQUEST_KEYS, typed_requests, with_validity
from stormline.spec import NUMERIC_FEATURES
from stormline.streaming.common import earlier_batches, stream_source, write_batch


@dataclass
class IntakePaths:
    root: str

    def __getattr__(self, name: str) -> str:
        return os.path.join(self.root, name)


def _score(valid: DataFrame, models) -> DataFrame:
    from stormline.operators.scoring import score_with

    columns = [*REQUEST_KEYS, "day", "probability", "prediction", "risk_tier"]
    parts = [
        score_with(valid.where(named_or_active(v, models.active)), models.ensembles[v]).select(*columns)
        for v in sorted(models.ensembles)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, paths: IntakePaths, models, versions: list[str]) -> None:
    batch = batch.dropDuplicates(["request_id"]).withColumn("day", F.to_date("sent_ts")).persist()
    try:
        seen = earlier_batches(spark, paths.accepted, batch_id)
        fresh = batch
        if seen is not None:
            days = [r["day"] for r in batch.select("day").distinct().collect()]
            prior = seen.where(F.col("day").isin(days)).select("request_id")
            fresh = batch.join(prior, "request_id", "left_anti")
        checked = with_validity(typed_requests(fresh), versions).withColumn("day", F.to_date("sent_ts"))
        checked = checked.persist()
        write_batch(checked.select("request_id", "sent_ts", "client_id", "valid", "day"), paths.accepted, batch_id, ["day"])
        write_batch(checked.where(~F.col("valid")).select(*REQUEST_KEYS, "violations", "day"), paths.quarantine, batch_id)
        valid = with_derived_features(checked.where(F.col("valid")).drop("violations", "valid"))
        write_batch(_score(valid, models), paths.predictions, batch_id)
        sums = valid.groupBy("day").agg(
            *[F.sum(F.col(f)).alias(f"{f}__sum") for f in NUMERIC_FEATURES],
            *[F.count(F.col(f)).alias(f"{f}__n") for f in NUMERIC_FEATURES],
        )
        write_batch(sums, paths.daily, batch_id)
        checked.unpersist()
    finally:
        batch.unpersist()


def run_request_stream(spark: SparkSession, tables_dir: str, out_root: str, models=None) -> None:
    """Run the intake stream over the request log until it has consumed what is there (restartable)."""
    from stormline.plans.model_queries import load_models

    models = models or load_models(spark, tables_dir)
    versions = sorted(models.ensembles)
    paths = IntakePaths(out_root)
    source = stream_source(spark, tables_dir, "risk_requests")
    query = (
        source.writeStream.foreachBatch(lambda df, bid: process_batch(spark, df, bid, paths, models, versions))
        .option("checkpointLocation", os.path.join(out_root, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def predictions(spark: SparkSession, out_root: str) -> DataFrame:
    """The prediction table written by the stream (probability to 4 decimals)."""
    p = spark.read.parquet(IntakePaths(out_root).predictions)
    return p.select("request_id", F.round("probability", 4).alias("probability"), "prediction", "risk_tier", "model_version")


def daily_means(spark: SparkSession, out_root: str) -> DataFrame:
    """Per day, the mean of each numeric feature over the stream's valid requests so far."""
    d = spark.read.parquet(IntakePaths(out_root).daily).groupBy("day").agg(
        *[F.sum(f"{f}__sum").alias(f"{f}__sum") for f in NUMERIC_FEATURES], *[F.sum(f"{f}__n").alias(f"{f}__n") for f in NUMERIC_FEATURES]
    )
    return d.select("day", *[F.when(F.col(f"{f}__n") > 0, F.col(f"{f}__sum") / F.col(f"{f}__n")).alias(f) for f in NUMERIC_FEATURES])
