"""The outcome merge stream: upsert late reports into the per-event outcome store.

Each micro-batch drops exact copies and reports already merged, appends the
new reports to a log, and writes the updated events' current rows to a delta
folder for the batch. The store is the newest delta row of every event; all
writes are per batch id, so a replayed batch replaces itself.

``compact_outcome_store`` writes the current store as a snapshot; readers then
start from the newest snapshot and only add the deltas written after it, so
reads do not grow with the number of batches. Nothing is deleted.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormline.operators.outcomes import OUTCOME_COLUMNS
from stormline.streaming.common import earlier_batches, stream_source, write_batch


def _latest_store(deltas: DataFrame) -> DataFrame:
    """Newest row per event. A window per event: each event has one row per batch that touched it."""
    w = Window.partitionBy("event_id").orderBy(F.desc("batch"))
    return deltas.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch")


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def _latest_snapshot(spark: SparkSession, root: str) -> tuple[int, str] | None:
    jpath, fs = _fs(spark, os.path.join(root, "snapshots"))
    if not fs.exists(jpath):
        return None
    done = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append((int(name.split("=", 1)[1]), status.getPath().toString()))
    return max(done) if done else None


def _store_rows(spark: SparkSession, root: str, before_batch: int | None = None) -> DataFrame | None:
    """Snapshot rows (tagged with their batch) plus the deltas written after it (and before ``before_batch``)."""
    store_root = os.path.join(root, "store")
    limit = before_batch if before_batch is not None else 2**62
    deltas = earlier_batches(spark, store_root, limit)
    snap = _latest_snapshot(spark, root)
    if snap is not None and snap[0] < limit:
        base = spark.read.parquet(snap[1]).withColumn("batch", F.lit(snap[0]))
        later = deltas.where(F.col("batch") > snap[0]) if deltas is not None else None
        return base.unionByName(later) if later is not None else base
    return deltas


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    log_root, store_root = os.path.join(root, "reports"), os.path.join(root, "store")
    held = batch.dropDuplicates(["report_id"]).persist()
    new = held
    try:
        events = new.select("event_id").distinct()
        log = earlier_batches(spark, log_root, batch_id)
        if log is not None:
            new = new.join(log.select("report_id"), "report_id", "left_anti")
        write_batch(new, log_root, batch_id)
        fresh = new.groupBy("event_id").agg(
            F.max_by(F.struct(*[F.col(c) for c in OUTCOME_COLUMNS]), F.struct("reported_ts", "report_id")).alias("_r"),
            F.countDistinct("report_id").alias("n_reports"),
        ).select("event_id", *[F.col(f"_r.{c}").alias(c) for c in OUTCOME_COLUMNS], "n_reports")
        deltas = _store_rows(spark, root, batch_id)
        if deltas is not None:
            prior = _latest_store(deltas.join(events, "event_id", "left_semi"))
            both = prior.select("event_id", *OUTCOME_COLUMNS, "n_reports").unionByName(fresh)
            fresh = both.groupBy("event_id").agg(
                F.max_by(F.struct(*[F.col(c) for c in OUTCOME_COLUMNS]), F.struct("reported_ts", "report_id")).alias("_r"),
                F.sum("n_reports").alias("n_reports"),
            ).select("event_id", *[F.col(f"_r.{c}").alias(c) for c in OUTCOME_COLUMNS], "n_reports")
        write_batch(fresh, store_root, batch_id)
    finally:
        held.unpersist()


def run_outcome_stream(spark: SparkSession, tables_dir: str, root: str) -> None:
    source = stream_source(spark, tables_dir, "outage_outcomes")
    query = (
        source.writeStream.foreachBatch(lambda df, bid: merge_batch(spark, df, bid, root))
        .option("checkpointLocation", os.path.join(root, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def outcome_store(spark: SparkSession, root: str) -> DataFrame:
    rows = _store_rows(spark, root)
    return _latest_store(rows).select("event_id", *OUTCOME_COLUMNS, F.col("n_reports").cast("bigint"))


def compact_outcome_store(spark: SparkSession, root: str) -> str | None:
    """Write the current store as a snapshot covering every delta written so far."""
    deltas = earlier_batches(spark, os.path.join(root, "store"), 2**62)
    if deltas is None:
        return None
    upto = deltas.agg(F.max("batch")).first()[0]
    path = os.path.join(root, "snapshots", f"upto={upto}")
    outcome_store(spark, root).write.mode("overwrite").parquet(path)
    return path
