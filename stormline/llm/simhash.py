"""SimHash fingerprints and near-duplicate groups, with a pigeonring filter.

A fingerprint has 64 bits. Each shingle (three words, repeats included) is
hashed, and a bit is 1 when it is set in more than half of the hashes. Texts
without words get fingerprint zero and link like any other.

Finding pairs within ``max_bits`` differing bits:

* The fingerprint is a ring of ``max_bits + 1`` segments. If two fingerprints
  differ in at most ``max_bits`` bits, some segment starts a chain in which the
  first ``l`` segments together differ in at most ``l - 1`` bits, for every
  ``l``: the proportional share of the whole budget, rounded down. So the first
  segment is equal, and of the second, which differs in one bit at most, one
  half is equal. Start, segment and half make the join key.
* Candidates must meet the budget of every chain length before the full
  Hamming distance is computed.
* Buckets with many fingerprints are linked without pairs. Two fingerprints
  within two bits share a neighbour that is at most one bit away from each, and
  all fingerprints around one neighbour are within two bits of each other, so a
  link from each to the smallest one there keeps the same groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stormline.llm.components import connected_components
from stormline.llm.frames import corpus_table, id_and_text, slices, stored, with_row_key

BITS = 64
SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 2
#: Beyond so many fingerprints in a bucket, links go through shared neighbours.
PAIRED_BUCKET = 24
#: Hashes whose bits are unpacked at a time, so that a long text needs no more memory.
BLOCK = 1 << 14


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of one text."""
    words = text.encode().lower().split()  # bytes: only A-Z change, only ASCII blanks split
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    hashes = np.frombuffer(b"".join([xxhash.xxh64_digest(s, HASH_SEED) for s in shingles]), np.uint8).reshape(-1, BITS // 8)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), BLOCK):
        ones += np.unpackbits(hashes[start : start + BLOCK], axis=1).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fp`` (bigint) for each row of doc_id and text."""
    schema = docs.select("doc_id").withColumn("fp", F.lit(0).cast("bigint")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = pa.array([fingerprint(t, shingle_words) for t in part.column("text").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), found], ["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def segments(max_bits: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of each segment of the ring."""
    edges = [BITS * k // (max_bits + 1) for k in range(max_bits + 2)]
    return [(low, high - low) for low, high in zip(edges, edges[1:])]


def _bits(value: Column, low: int, width: int) -> Column:
    return F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << width) - 1)) if width < BITS else value


def chain_keys(fp: Column, max_bits: int) -> Column:
    """Array of join keys: chain start, its whole segment, and one half of the segment after it."""
    ring = segments(max_bits)
    if max_bits == 0:
        return F.array(fp)
    keys = []
    for start, (low, width) in enumerate(ring):
        next_low, next_width = ring[(start + 1) % len(ring)]
        half = next_width // 2
        for part, (at, size) in enumerate(((next_low, half), (next_low + half, next_width - half))):
            keys.append(F.xxhash64(F.lit(2 * start + part), _bits(fp, low, width), _bits(fp, at, size)))
    return F.array(*keys)


def within_budgets(diff: Column, max_bits: int) -> Column:
    """Whether some chain of consecutive segments of the ring stays within every proportional budget."""
    ring = segments(max_bits)
    counts = [F.bit_count(_bits(diff, low, width)) for low, width in ring]
    chains = []
    for start in range(len(ring)):
        sums = [reduce(lambda a, b: a + b, [counts[(start + k) % len(ring)] for k in range(length)]) for length in range(1, len(ring) + 1)]
        chains.append(reduce(lambda a, b: a & b, [total <= length * max_bits // len(ring) for length, total in enumerate(sums, 1)]))
    return reduce(lambda a, b: a | b, chains)


def link_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints (column fp, no repeats) within ``max_bits`` differing bits."""
    keyed = distinct.select("fp", F.explode(chain_keys(F.col("fp"), max_bits)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n"), F.bit_and("fp").alias("all_ones"), F.bit_or("fp").alias("any_ones")).where("n > 1")
    sizes = stored(sizes, "simhash-buckets")
    paired = keyed.join(sizes.where(F.col("n") <= PAIRED_BUCKET), "key").select("key", "fp")
    pairs = paired.select("key", F.col("fp").alias("a")).join(paired.select("key", F.col("fp").alias("b")), "key").where("a < b")
    diff = F.col("a").bitwiseXOR(F.col("b"))
    near = pairs.where(within_budgets(diff, max_bits)).where(F.bit_count(diff) <= max_bits).select("a", "b")
    crowded = keyed.join(sizes.where(F.col("n") > PAIRED_BUCKET), "key")
    return near.union(_link_crowded(crowded, max_bits)).distinct()


def _link_crowded(crowded: DataFrame, max_bits: int) -> DataFrame:
    """Links within crowded buckets: through neighbours at half the distance, over the bits that vary in the bucket."""
    if max_bits > 2:
        raise ValueError("crowded buckets are linked through neighbours one bit away, which covers two differing bits at most")
    varying = F.col("all_ones").bitwiseXOR(F.col("any_ones"))
    spread = crowded.groupBy("fp").agg(F.bit_or(varying).alias("varying"))
    flips = F.filter(F.array(F.lit(0).cast("bigint"), *[F.expr(f"shiftleft(1L, {k})") for k in range(BITS)]), lambda bit: bit.bitwiseAND(F.col("varying")) == bit)
    around = spread.select("fp", F.explode(F.transform(flips, lambda bit: bit.bitwiseXOR(F.col("fp")))).alias("middle"))
    least = around.groupBy("middle").agg(F.min("fp").alias("a"), F.count("*").alias("n")).where("n > 1").select("middle", "a")
    return around.join(least, "middle").select("a", F.col("fp").alias("b")).where("a != b")


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per row: doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id its links reach.

    NULL and empty texts have fingerprint zero. Rows that repeat a doc_id are
    answered one by one; a group whose ids are all NULL has a NULL component_id.
    """
    prints = stored(fingerprints(id_and_text(docs, id_col, text_col), shingle_words), "simhash")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("least_id")), "simhash-distinct")
    members = connected_components(link_fingerprints(distinct.select("fp"), max_bits)).toDF("fp", "root")
    rooted = distinct.join(members, "fp", "left").select("fp", "least_id", F.coalesce("root", "fp").alias("root"))
    named = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    classes = rooted.join(named, "root").select("fp", "component_id")
    return prints.join(classes, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row, the one with the smallest doc_id, of each near-duplicate group; all columns as they were."""
    marked = with_row_key(docs)
    kept = near_groups(marked, "_row_key").where("doc_id = component_id").select(F.col("doc_id").alias("_row_key")).distinct()
    repeat = F.row_number().over(Window.partitionBy("_row_key").orderBy("_row_key"))
    return marked.join(kept, "_row_key").withColumn("_repeat", repeat).where("_repeat = 1").select(*docs.columns)


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of every document."""
    return near_groups(corpus_table(spark, tables_dir))
