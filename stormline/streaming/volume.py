"""Hourly request counts kept by the stream's own state.

Spark remembers the ids of the requests counted so far and each hour's count in
the checkpoint. A micro-batch reads new rows only and writes the hours whose
count changed. No watermark drops late rows: they count in their own hour
however late they are. The ids therefore stay in the state for good, which the
RocksDB state store of ``session.REQUIRED_CONF`` keeps on disk.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormline.operators.monitor import hourly_counts
from stormline.streaming.common import stream_source, write_batch


def run_volume_stream(spark: SparkSession, tables_dir: str, out_root: str, files_per_batch: int = 200) -> None:
    """Count the requests that arrived since the last run (restartable)."""
    requests = stream_source(spark, tables_dir, "risk_requests", files_per_batch).select("request_id", "sent_ts")
    query = (
        hourly_counts(requests.dropDuplicates(["request_id"]))
        .writeStream.outputMode("update")
        .foreachBatch(lambda changed, batch_id: write_batch(changed, os.path.join(out_root, "hours"), batch_id))
        .option("checkpointLocation", os.path.join(out_root, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def counted_hours(spark: SparkSession, out_root: str) -> DataFrame:
    """(hour_start, n): the count each hour had when it last changed."""
    written = spark.read.parquet(os.path.join(out_root, "hours"))
    return written.groupBy("hour_start").agg(F.max_by("n", "batch").alias("n"))
