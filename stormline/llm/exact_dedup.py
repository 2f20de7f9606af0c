"""Exact duplicates through an extendible-hash index on shared files.

Texts are equal when identical after lower-casing A-Z only (NULL counts as
empty). Of equal texts the row with the largest doc_id stays.

1. Every text is hashed to 64 bits, and the distinct hashes are counted.
2. The directory has one slot per hash prefix. It doubles (one more bit of
   prefix) until no bucket is overfull; slots whose buckets are small enough to
   stay together share one, as in any extendible hash table.
3. Each text goes to the bucket that the directory names. There texts are compared
   byte by byte: those that merely share a hash become separate entries of one
   chain. Copies are combined before the shuffle, so a text that makes up a third
   of the corpus costs no task more than the others.
4. The task that owns a bucket chains its entries and writes its files to the
   shared folder. Each document looks itself up in its bucket's chain.

Everything is DataFrame expressions. Rows that repeat a doc_id are answered
one by one, and an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stormline.llm.frames import corpus_table, id_and_text, lower_ascii, stored

#: Entries a bucket may hold before the directory doubles.
BUCKET_CAPACITY = 200_000
#: A hash has no further bits to split on beyond this depth.
MAX_DEPTH = 62


Hash = Callable[[Column], Column]


def slot(hash_col: str, depth: int) -> Column:
    """Directory slot of a hash: its first ``depth`` bits."""
    return F.shiftrightunsigned(F.col(hash_col), 64 - depth) if depth else F.lit(0).cast("bigint")


def directory(hashes: DataFrame, capacity: int = BUCKET_CAPACITY) -> tuple[DataFrame, int]:
    """(slot, bucket) rows for the distinct ``hashes`` and the global depth: the shortest prefixes whose buckets hold at most ``capacity``.

    A bucket is named by its own prefix with a leading 1 bit, so names of different lengths never meet.
    """
    total = hashes.count()
    depth = max(1, math.ceil(math.log2(max(total, 1) / capacity)))
    while True:
        sizes = hashes.groupBy(slot("hash", depth).alias("slot")).agg(F.count("*").alias("n"))
        if depth >= MAX_DEPTH or sizes.where(F.col("n") > capacity).isEmpty():
            break
        depth += 1
    levels = sizes.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("level"))
    named = levels.withColumn("name", F.expr(f"shiftright(slot, {depth} - level) + shiftleft(1L, level)"))
    fits = named.groupBy("name", "level").agg(F.sum("n").alias("held")).where((F.col("held") <= capacity) | (F.col("level") == depth))
    slots = named.join(fits, ["name", "level"]).groupBy("slot").agg(F.min_by("name", "level").alias("bucket"))
    return slots, depth


def build_index(docs: DataFrame, capacity: int = BUCKET_CAPACITY, hash_of: Hash = F.xxhash64) -> DataFrame:
    """The index on shared files: bucket, hash, chain (place among the texts of one hash), digest, keep_id, group_size."""
    content = lower_ascii(F.col("text"))
    keyed = docs.select("doc_id", content.alias("content")).withColumn("hash", hash_of(F.col("content")))
    slots, depth = directory(stored(keyed.select("hash").distinct(), "dedup-hashes"), capacity)
    # the directory has at most a few rows per full bucket
    placed = keyed.withColumn("slot", slot("hash", depth)).join(F.broadcast(stored(slots, "dedup-directory")), "slot")
    groups = placed.groupBy("bucket", "hash", "content").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    entries = groups.select("bucket", "hash", F.sha2(F.col("content"), 256).alias("digest"), "keep_id", "group_size")
    chain = F.row_number().over(Window.partitionBy("bucket", "hash").orderBy("digest"))
    return stored(entries.repartition("bucket").withColumn("chain", chain), "dedup-index", ["bucket"])


def assign_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = BUCKET_CAPACITY, hash_of: Hash = F.xxhash64) -> DataFrame:
    """Per row: doc_id, keep_id, group_size, kept and text_sha256 (of the lower-cased text)."""
    plain = id_and_text(docs, id_col, text_col)
    index = build_index(plain, capacity, hash_of).select("hash", "digest", "keep_id", "group_size")
    content = lower_ascii(F.col("text"))
    asked = plain.select("doc_id", content.alias("content")).select(
        "doc_id", hash_of(F.col("content")).alias("hash"), F.sha2(F.col("content"), 256).alias("digest")
    )
    return asked.join(index, ["hash", "digest"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were.

    Of rows that repeat both doc_id and text, one stays. The join key holds digest and
    doc_id, so the copies of one text spread over all tasks.
    """
    kept = build_index(id_and_text(docs)).select(F.concat_ws(":", "digest", "keep_id").alias("_kept"))
    digest = F.sha2(lower_ascii(F.coalesce(F.col("text"), F.lit(""))), 256)
    marked = docs.withColumn("_kept", F.concat_ws(":", digest, F.col("doc_id").cast("string")))
    repeat = F.row_number().over(Window.partitionBy("_kept").orderBy("_kept"))
    return marked.join(kept, "_kept").withColumn("_repeat", repeat).where("_repeat = 1").select(*docs.columns)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact-copy groups of every document."""
    return assign_copies(corpus_table(spark, tables_dir))
