"""Helpers shared by the stream jobs: sources and idempotent per-batch outputs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

#: New files a micro-batch takes in at most.
FILES_PER_BATCH = 200


def stream_source(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A file stream over table ``name`` of a folder; a single-file table is matched by a glob."""
    path = os.path.join(tables_dir, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    source = path if fs.getFileStatus(jvm_path).isDirectory() else os.path.join(tables_dir, f"{name}*.parquet")
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows under ``root/batch=<id>``, replacing an earlier attempt of that batch.

    A batch replayed after a failure rewrites its own folder, so every batch
    lands exactly once however often it runs.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(os.path.join(root, f"batch={batch_id}"))


def earlier_batches(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """Rows written by batches before ``batch_id`` (None when there are none yet)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return None
    done = []
    for status in fs.listStatus(jvm_path):
        name = status.getPath().getName()
        if name.startswith("batch="):
            n = int(name.split("=", 1)[1])
            if n < batch_id and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                done.append(status.getPath().toString())
    if not done:
        return None
    return spark.read.option("basePath", root).parquet(*done)
