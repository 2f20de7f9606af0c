"""Column handling shared by the corpus jobs."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormline.session import work_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def corpus_table(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only ``doc_id`` and ``text`` (NULL becomes empty), so that no other column can clash with a job's own."""
    return docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else; texts of ASCII only take the faster ``lower``."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def stored(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back, which cuts its lineage."""
    path = work_dir(df.sparkSession, name)
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row_key`` (doc_id and a hash of the text), which tells rows apart that share a doc_id or have none."""
    return docs.withColumn("_row_key", F.struct("doc_id", F.xxhash64("text").alias("hash")))


def keep_rows(docs: DataFrame, decide: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``decide`` keeps, all columns as they were.

    ``decide`` gets a table of doc_id (the row key) and text and returns the doc_id of each row to keep.
    """
    marked = with_row_key(docs)
    kept = decide(marked.select(F.col("_row_key").alias("doc_id"), "text")).toDF("_row_key").distinct()
    return marked.join(kept, "_row_key", "left_semi").select(*docs.columns)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that a step holds few documents as Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


class Memory(dict):
    """Results by text that a task has computed before. They are forgotten when they take more than ``limit`` bytes."""

    def __init__(self, limit: int) -> None:
        self.limit, self.held = limit, 0

    def keep(self, text: str, result, result_bytes: int) -> None:
        self.held += 200 + len(text) + result_bytes  # with what the entry and both objects take besides
        if self.held > self.limit:
            self.clear()
        self[text] = result

    def clear(self) -> None:
        super().clear()
        self.held = 0


def tokenizer_dir() -> str:
    """Folder of the public vocabulary files, as the environment names it."""
    return os.environ["TOKENIZER_DIR"]
