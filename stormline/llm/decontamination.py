"""Benchmark passages in training documents, found through an FM-index per shard.

Words are runs of digits, lower-cased letters and anything beyond ASCII. A
window is 13 consecutive words of a benchmark item; an item of fewer words is one
window as a whole. Document words inside any occurrence of a window are hit.

Each task gathers documents into shards of bounded size, indexes a shard's words,
searches all windows backwards at once, locates the occurrences and merges them
into spans per document. A word that no item contains can't be part of an
occurrence, so it only separates runs in the index, and runs shorter than the
shortest window are left out. Documents never move between tasks.

The benchmark is the stated query set. It is sent to the tasks in blocks of
bounded size; each block takes one pass, and the spans are merged per row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormline.llm.fm_index import FMIndex
from stormline.llm.frames import corpus_table, id_and_text, keep_rows, slices, stored, with_row_key

WINDOW_WORDS = 13
#: A document is contaminated when hit words are at least one in so many.
HIT_SHARE = 20
#: Bytes of benchmark text sent to the tasks at a time.
BLOCK_BYTES = 4 << 20
#: Words after which a task closes a shard (a document is never cut).
SHARD_WORDS = 1 << 20

_WORD_BYTES = {*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)}
_CLEAN = bytes(b if b in _WORD_BYTES else 0x20 for b in bytes(range(256)).lower())

_SCHEMA = "n_words bigint, spans array<struct<first:int,until:int>>, items array<string>"


def words(text: str | None) -> list[bytes]:
    """Words of a text; None has none."""
    return text.encode().translate(_CLEAN).split() if text else []


class Windows:
    """Distinct windows of a block of items, as rows of word ids (0 behind the end of a short one), and the items that own them."""

    def __init__(self, items: list[tuple[str | None, str | None]], size: int) -> None:
        self.ids: dict[bytes, int] = {}
        self.names = sorted({item for item, _ in items if item is not None})
        number = {name: k for k, name in enumerate(self.names)}
        found, owners = [np.zeros((0, size), np.int32)], [np.zeros(0, np.int32)]
        for item, text in items:
            ids = np.array([self.ids.setdefault(w, len(self.ids) + 1) for w in words(text)], np.int32)
            if len(ids):
                padded = np.concatenate((ids, np.zeros(max(0, size - len(ids)), np.int32)))
                found.append(np.lib.stride_tricks.sliding_window_view(padded, size))
                owners.append(np.full(len(found[-1]), number.get(item, -1), np.int32))
        self.phrases, place = np.unique(np.concatenate(found), axis=0, return_inverse=True)
        self.lengths = (self.phrases != 0).sum(axis=1)
        self.shortest = int(self.lengths.min()) if len(self.lengths) else 0
        owner = np.concatenate(owners)
        owned = np.unique(np.stack((place.ravel()[owner >= 0], owner[owner >= 0]), axis=1), axis=0)
        self.owners, self.starts = owned[:, 1], np.searchsorted(owned[:, 0], np.arange(len(self.lengths) + 1))

    def items_of(self, window: int) -> list[str]:
        """Ids of the items that have a window. Items without an id own nothing."""
        return [self.names[k] for k in self.owners[self.starts[window] : self.starts[window + 1]]]


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching (first, until) spans joined, in order."""
    merged: list[tuple[int, int]] = []
    for first, until in sorted(spans):
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], until))
        else:
            merged.append((first, until))
    return merged


def _runs(ids: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all runs of known words that can hold a window, each followed by 0, and their places in ``ids``."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], ids != 0, [0]))))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= shortest
    starts, ends = starts[long], ends[long] + 1  # with the separator behind the run
    sizes = ends - starts
    places = np.arange(sizes.sum()) + np.repeat(starts - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes)
    return np.concatenate((ids, [0]))[places], places


def search_shard(texts: list[list[int]], windows: Windows) -> list[tuple[list[tuple[int, int]], list[str]]]:
    """Merged hit spans and item ids for each document of a shard, given as word ids (0: unknown word)."""
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    items: list[set[str]] = [set() for _ in texts]
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    starts = np.cumsum(sizes) - sizes
    ids = np.zeros(int(sizes.sum()), np.int64)
    for start, text in zip(starts, texts):
        ids[start : start + len(text)] = text
    text, places = _runs(ids, windows.shortest) if len(windows.lengths) else (ids[:0], ids[:0])
    if len(text):
        index = FMIndex(text, len(windows.ids))
        low, high = index.search(windows.phrases, windows.lengths)
        counts = high - low
        window = np.repeat(np.arange(len(low)), counts)
        rows = np.arange(counts.sum()) + np.repeat(low - np.concatenate(([0], np.cumsum(counts)[:-1])), counts)
        at = places[index.locate(rows)]
        doc = np.searchsorted(starts, at, side="right") - 1
        for d, first, w in zip(doc.tolist(), (at - starts[doc]).tolist(), window.tolist()):
            spans[d].append((first, first + int(windows.lengths[w])))
            items[d].update(windows.items_of(w))
    return [(merge_spans(s), sorted(i)) for s, i in zip(spans, items)]


def _search_block(docs: DataFrame, items: list[tuple[str | None, str | None]], size: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(Windows(items, size))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = shared.value
        known = windows.ids.get
        keys: list = []
        texts: list[list[int]] = []
        held = 0

        def closed() -> pa.RecordBatch:
            found = search_shard(texts, windows)
            spans = [[{"first": a, "until": b} for a, b in s] for s, _ in found]
            kinds = [pa.int64(), pa.list_(pa.struct([("first", pa.int32()), ("until", pa.int32())])), pa.list_(pa.string())]
            columns = [[len(t) for t in texts], spans, [i for _, i in found]]
            return pa.RecordBatch.from_arrays(
                [pa.concat_arrays(keys), *map(pa.array, columns, kinds)], ["doc_id", "n_words", "spans", "items"]
            )

        for part in slices(batches):
            for row, text in enumerate(part.column("text").to_pylist()):
                keys.append(part.column("doc_id").slice(row, 1))
                texts.append(np.array([known(w, 0) for w in words(text)], np.int32))
                held += len(texts[-1])
                if held >= SHARD_WORDS:
                    yield closed()
                    keys, texts, held = [], [], 0
        if texts:
            yield closed()

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, {_SCHEMA}")


def _merge_all(spans: pd.Series) -> pd.Series:
    return spans.map(lambda s: [{"first": a, "until": b} for a, b in merge_spans([(x["first"], x["until"]) for x in s])])


def find_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Per row: doc_id, n_words, spans (merged word spans to remove) and items (ids of the items found in it).

    NULL or empty texts have no words and no spans, and an empty benchmark hits
    nothing. Items without an id are searched too, but have no place in ``items``.
    """
    plain = id_and_text(docs, id_col, text_col)
    asked = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    total = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-total // block_bytes) or 1
    if n_blocks == 1:
        return _search_block(plain, [tuple(r) for r in asked.collect()], size)
    keyed = with_row_key(plain)
    rows = keyed.select(F.col("_row_key").alias("doc_id"), "text")
    parts = []
    for k in range(n_blocks):  # written one by one, so that only one block is in memory
        block = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == k)
        parts.append(stored(_search_block(rows, [tuple(r) for r in block.collect()], size), "benchmark-spans"))
    every = reduce(DataFrame.union, parts)
    merged = F.pandas_udf(_merge_all, "array<struct<first:int,until:int>>")
    found = every.groupBy(F.col("doc_id").alias("_row_key")).agg(
        F.max("n_words").alias("n_words"),
        merged(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
    )
    return keyed.select("_row_key", "doc_id").join(found, "_row_key").drop("_row_key")


def contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Per document: n_words, n_hit, n_items, items_sha256 and whether a twentieth of its words or more are hit."""
    found = find_passages(docs, benchmark, **options)
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["until"] - s["first"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        ((n_hit > 0) & (HIT_SHARE * n_hit >= F.col("n_words"))).alias("contaminated"),
        "spans",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without contaminated documents, all columns as they were."""
    return keep_rows(docs, lambda rows: contamination(rows, benchmark).where("NOT contaminated").select("doc_id"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contamination of every document by the benchmark table."""
    return contamination(corpus_table(spark, tables_dir), corpus_table(spark, tables_dir, "benchmark"))
