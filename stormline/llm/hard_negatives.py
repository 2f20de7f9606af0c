"""Hard negatives of embeddings: rows of another label that are nearly as close as the positives.

Every row is indexed by a one-bit code: its vector is rotated at random and only
the signs are kept, together with the alignment of vector and code and the
length of what the code misses. For an anchor, population counts of the code
against the bits of the rotated anchor give the code's share of the inner
product. What is missing is bounded by Cauchy and Schwarz, so every row has a
certain interval for its score. Only rows whose interval can still enter a
result are scored, in whole numbers: the filter never changes a result.

Anchors are searched a bounded group at a time, each group against all rows.
Tasks keep the best rows per anchor, which are then merged over the tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormline.llm.frames import corpus_table, stored
from stormline.llm.vectors import finite_vectors, matrix

SCALE = 256.0
# Components are whole numbers below this, so that sums of products are exact in doubles.
LARGEST = 2.0**20
ANCHORS_PER_PASS = 10_000
ANCHOR_SLICE, ROW_SLICE = 1024, 2048
ANCHOR_BITS = 6
NONE = np.iinfo(np.int64).min


def rotation(length: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    return np.linalg.qr(np.random.default_rng(length).standard_normal((length, length)))[0]


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words."""
    padded = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), dtype=bool)
    padded[:, : bits.shape[1]] = bits
    return np.packbits(padded, axis=1).view(np.uint64)


def index_codes(rows: DataFrame, vector: str, length: int) -> DataFrame:
    """vec_id, label, the vector in whole numbers, its code, its alignment with the code and the length of the rest."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(length)
        for batch in batches:
            x = np.floor(SCALE * matrix(batch.column(2), length))
            turned = x @ turn
            alignment = np.abs(turned).sum(axis=1) / math.sqrt(length)
            rest = np.sqrt(np.maximum((x * x).sum(axis=1) - alignment**2, 0.0))
            codes = packed(turned > 0)
            fits = np.abs(x).max(axis=1) < LARGEST
            out = [batch.column(0), batch.column(1), [v.tobytes() for v in x.astype(np.int32)], [c.tobytes() for c in codes], alignment, rest]
            made = pa.RecordBatch.from_arrays([pa.array(c) if not isinstance(c, pa.Array) else c for c in out], names=["vec_id", "label", "x", "code", "alignment", "rest"])
            yield made.filter(pa.array(fits))

    schema = "vec_id long, label long, x binary, code binary, alignment double, rest double"
    return rows.select("vec_id", F.col("label").cast("long"), vector).mapInArrow(encode, schema)


def words(column: pa.Array, dtype: type, n_rows: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(n_rows, -1)


@dataclass
class Anchors:
    """A group of anchors, and their rotated vectors cut into bits for counting."""

    ids: np.ndarray
    labels: np.ndarray
    x: np.ndarray

    def prepare(self) -> None:
        length = self.x.shape[1]
        turned = self.x @ rotation(length)
        self.low = turned.min(axis=1)
        self.step = np.maximum(turned.max(axis=1) - self.low, 1e-9) / (2**ANCHOR_BITS - 1)
        steps = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.int64)
        self.planes = [packed((steps >> b) & 1 == 1) for b in range(ANCHOR_BITS)]
        error = turned - self.low[:, None] - steps * self.step[:, None]
        self.root = math.sqrt(length)
        self.total = turned.sum(axis=1)
        self.doubt = np.abs(error).sum(axis=1) / self.root
        self.squared = (self.x * self.x).sum(axis=1)

    def intervals(self, some: slice, code: np.ndarray, alignment: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bound of the score of each anchor (down) with each row (across)."""
        counted = np.zeros((some.stop - some.start, len(code)))
        for b, plane in enumerate(self.planes):
            common = np.bitwise_count(plane[some, None, :] & code[None]).sum(axis=2, dtype=np.int32)
            counted += common * float(2**b)
        ones = np.bitwise_count(code).sum(axis=1, dtype=np.int64)
        along = (2 * (self.low[some, None] * ones + self.step[some, None] * counted) - self.total[some, None]) / self.root
        doubt = 2 * self.doubt[some, None]
        across = np.sqrt(np.maximum(self.squared[some, None] - np.maximum(np.abs(along) - doubt, 0.0) ** 2, 0.0))
        reach = alignment * doubt + rest * across
        reach += 1e-9 * (np.abs(alignment * along) + reach) + 1e-6
        return alignment * along - reach, alignment * along + reach


def best_rows(scores: np.ndarray, ids: np.ndarray, wanted: np.ndarray, held: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per anchor the k best of the rows held so far and the wanted new ones: higher scores first, then smaller ids."""
    all_scores = np.concatenate([held[0], np.where(wanted, scores, NONE)], axis=1)
    all_ids = np.concatenate([held[1], np.broadcast_to(ids, scores.shape)], axis=1)
    order = np.lexsort((all_ids, -all_scores.astype(np.float64)), axis=1)[:, :k]
    return np.take_along_axis(all_scores, order, 1), np.take_along_axis(all_ids, order, 1)


def search(index: DataFrame, anchors: Anchors, same_label: bool, k: int, ranges: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """anchor, place, vec_id, score: the k best rows of each task per anchor and score range.

    ``ranges`` holds the least and the greatest score allowed, one column per range (place).
    """
    lows, highs = ranges
    n_anchors, n_ranges = lows.shape

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors.prepare()
        held = [(np.full((n_anchors, k), NONE), np.zeros((n_anchors, k), dtype=np.int64)) for _ in range(n_ranges)]
        for batch in (b.slice(i, ROW_SLICE) for b in batches for i in range(0, b.num_rows, ROW_SLICE)):
            n = batch.num_rows
            ids, labels = (batch.column(c).to_numpy() for c in ("vec_id", "label"))
            alignment, rest = (batch.column(c).to_numpy() for c in ("alignment", "rest"))
            x, code = words(batch.column("x"), np.int32, n).astype(np.float64), words(batch.column("code"), np.uint64, n)
            for start in range(0, n_anchors, ANCHOR_SLICE):
                some = slice(start, min(start + ANCHOR_SLICE, n_anchors))
                allowed = (anchors.labels[some, None] == labels) == same_label
                allowed &= anchors.ids[some, None] != ids
                low, high = anchors.intervals(some, code, alignment, rest)
                for place in range(n_ranges):
                    kept = held[place]
                    least = np.maximum(lows[some, place], kept[0][some, -1])[:, None]
                    open_pairs = allowed & (high >= least) & (low <= highs[some, place, None])
                    rows, columns = np.flatnonzero(open_pairs.any(axis=1)), np.flatnonzero(open_pairs.any(axis=0))
                    if not len(rows):
                        continue
                    scores = (anchors.x[some][rows] @ x[columns].T).astype(np.int64)
                    fits = open_pairs[np.ix_(rows, columns)] & (scores >= least[rows]) & (scores <= highs[some, place][rows, None])
                    hit = np.flatnonzero(fits.any(axis=0))
                    at = start + rows
                    found = best_rows(scores[:, hit], ids[columns][hit], fits[:, hit], (kept[0][at], kept[1][at]), k)
                    kept[0][at], kept[1][at] = found
        for place, (scores, ids) in enumerate(held):
            at, rank = np.nonzero(scores != NONE)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors.ids[at]), pa.array(np.full(len(at), place, dtype=np.int32)), pa.array(ids[at, rank]), pa.array(scores[at, rank])],
                names=["anchor_id", "place", "vec_id", "score"],
            )

    found = index.mapInArrow(best, "anchor_id long, place int, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    table: DataFrame, is_anchor: Column, vector: str = "embedding", n_positives: int = 5, n_negatives: int = 3, percent: tuple[int, int] = (50, 95)
) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives whose score is within ``percent`` of the positive's.

    ``table`` needs vec_id, label and the vector. Rows without label or with a
    broken vector take no part (see ``finite_vectors``), nor do components of 4096
    and more. Ties go to the smaller vec_id. Anchors without positives or without
    negatives in range give no rows; so does an empty table.
    """
    rows, length = finite_vectors(table.where("label is not null and vec_id is not null"), vector)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark = table.sparkSession
    if not length:
        return spark.createDataFrame([], schema)
    index = stored(index_codes(rows, vector, length), "vector-codes")
    anchors = index.where(is_anchor).select("vec_id", "label", "x")
    n_groups = math.ceil(anchors.count() / ANCHORS_PER_PASS)
    results = None
    for group in range(n_groups):
        members = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(n_groups)) == group).toArrow().combine_chunks()
        if not members.num_rows:
            continue
        x = words(members["x"], np.int32, members.num_rows).astype(np.float64)
        some = Anchors(members["vec_id"].to_numpy(), members["label"].to_numpy(), x)
        n = len(some.ids)
        anything = np.full((n, 1), NONE + 1), np.full((n, 1), np.iinfo(np.int64).max)
        positives = stored(search(index, some, True, n_positives, anything), "positives")
        place_of = {v: i for i, v in enumerate(some.ids.tolist())}
        lows, highs = np.ones((n, n_positives), dtype=np.int64), np.zeros((n, n_positives), dtype=np.int64)
        for r in positives.select("anchor_id", "rank", "score").toLocalIterator():
            lows[place_of[r["anchor_id"]], r["rank"] - 1] = -(-percent[0] * r["score"] // 100)
            highs[place_of[r["anchor_id"]], r["rank"] - 1] = percent[1] * r["score"] // 100
        negatives = search(index, some, False, n_negatives, (lows, highs))
        pairs = negatives.join(
            positives.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), ["anchor_id", "place"]
        )
        part = stored(pairs.select("anchor_id", "positive_id", F.col("rank").cast("int"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")), "hard-negatives")
        results = part if results is None else results.unionByName(part)
    return spark.createDataFrame([], schema) if results is None else results


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding. Every seventh label is moved on by one, so that near rows of other labels exist."""
    table = corpus_table(spark, tables_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(table.withColumn("label", label), F.col("vec_id") % 50 == 0)
