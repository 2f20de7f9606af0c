"""Passages that repeat across documents, found as runs of consecutive sentences.

A text is cut into sentences at closing marks and line ends, and within them before
every word whose hash is the smallest among its neighbours. Such a cut depends on
the words around it alone, so a passage is cut alike wherever it stands, also in
the middle of a line. Where no hash stands out for long, a cut follows every few
words. In scripts without blanks every character is a word of half the weight.

A span starts at each sentence and takes in the next ones until it has three
sentences and enough words to be telling. Spans are hashed over lower-cased words,
and the hashes of the whole corpus meet in one aggregation. The first place of a
span, by doc_id and position, stays. Sentences covered by a span anywhere else are
removed.

Most spans occur once. So hashes are counted alone first, and only places of
repeated spans go on. Places of the few most frequent spans are never shuffled:
each task finds the first ones that it holds, and gets the first ones of all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from stormline.llm.frames import corpus_table, id_and_text, slices, stored

SPAN_SENTENCES = 3
SPAN_WORDS = 20
#: Longer sentences are cut, so that a passage of few long sentences has spans as well.
SENTENCE_WORDS = 12
#: Words on either side that a word's hash must undercut to start a sentence.
NEIGHBOURS = 3

#: A span with more than one in so many of all repeated places is handled in every task.
MOST_FREQUENT = 5_000

#: Thai to Burmese, Khmer, Chinese and Japanese with their punctuation: written without blanks.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3001-\u30ff\u3400-\u9fff\uf900-\ufaff\uff01-\uff65\U00020000-\U0003ffff"
_WORD = re.compile(rf"\n|[{_UNSPACED}]|[^\s{_UNSPACED}]+")
_ALONE = re.compile(f"[{_UNSPACED}]")
_CLOSING = (".", "!", "?", "…", "。", "！", "？")


def cut_sentences(text: str) -> tuple[list[str], np.ndarray]:
    """Words of a text, lower-cased, and the number of the first word of each sentence."""
    words: list[str] = []
    closed: list[bool] = []
    for word in _WORD.findall(text.lower()):
        if word != "\n":
            words.append(word)
            closed.append(word.endswith(_CLOSING))
        elif closed:
            closed[-1] = True
    n = len(words)
    if not n:
        return words, np.zeros(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, n)
    starts = np.array([True, *closed[:-1]])
    sentence = np.cumsum(starts)
    lowest = np.zeros(n, bool)
    lowest[NEIGHBOURS : n - NEIGHBOURS] = True
    for k in range(1, NEIGHBOURS + 1):
        together = sentence[k:] == sentence[:-k]
        lowest[k:] &= together & (hashes[k:] < hashes[:-k])
        lowest[:-k] &= together & (hashes[:-k] <= hashes[k:])
    starts |= lowest
    since = np.arange(n) - np.flatnonzero(starts)[np.cumsum(starts) - 1]
    return words, np.flatnonzero(since % SENTENCE_WORDS == 0)


def span_ends(sizes: np.ndarray) -> list[int]:
    """For each sentence the end of the span that starts there, or 0 where too little text follows."""
    total = np.concatenate(([0], np.cumsum(sizes)))
    enough = np.searchsorted(total, total[:-1] + SPAN_WORDS)
    ends = np.maximum(enough, np.arange(len(sizes)) + SPAN_SENTENCES)
    return np.where(ends <= len(sizes), ends, 0).tolist()


def hash_spans(text: str) -> tuple[np.ndarray, np.ndarray, int]:
    """Hash and length in sentences of each span (length 0: no span starts there), and the number of sentences."""
    words, starts = cut_sentences(text)
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.int32), 0
    weights = np.ones(len(words))
    if not text.isascii():
        weights[[k for k, word in enumerate(words) if _ALONE.match(word)]] = 0.5
    ends = span_ends(np.add.reduceat(weights, starts))
    edges = [*starts.tolist(), len(words)]
    digests = [xxhash.xxh3_64_digest(" ".join(words[a:b])) for a, b in zip(edges, edges[1:])]
    hashes = b"".join([xxhash.xxh3_64_digest(b"".join(digests[k:end])) for k, end in enumerate(ends)])
    lengths = np.array([end - k if end else 0 for k, end in enumerate(ends)], np.int32)
    return np.frombuffer(hashes, ">i8").astype(np.int64), lengths, len(starts)


def drop_sentences(text: str, starts: np.ndarray, removed: np.ndarray) -> str:
    """The text without the marked sentences (``starts`` as from ``cut_sentences``) and the blanks behind them, up to the line's end."""
    untils: list[int] = []  # where the next word of the line or the next line begins, for each word
    open_ = False
    for spot in _WORD.finditer(text):
        line_end = spot[0] == "\n"
        if open_:
            untils.append(spot.end() if line_end else spot.start())
        open_ = not line_end
    if open_:
        untils.append(len(text))
    edges = [0, *(untils[k - 1] for k in starts[1:].tolist()), untils[-1]]
    return "".join(text[a:b] for a, b, gone in zip(edges, edges[1:], removed.tolist()) if not gone) + text[edges[-1] :]


def repeated_places(spans: DataFrame) -> DataFrame:
    """key and (at, length) of every place of a repeated span but its first; a document can have two rows."""
    places = spans.select("key", F.posexplode(F.arrays_zip("hashes", "lengths")).alias("at", "found")).where("found.lengths > 0")
    places = places.select(F.col("found.hashes").alias("span"), "key", "at", F.col("found.lengths").alias("length"))
    counts = stored(places.groupBy("span").count().where("count > 1"), "repeated-spans")
    total = counts.agg(F.sum("count")).first()[0] or 0
    frequent = counts.where(F.col("count") * MOST_FREQUENT > total).select("span")  # fewer than MOST_FREQUENT rows

    others = places.join(F.broadcast(frequent), "span", "left_anti").join(counts, "span")
    place = F.struct("key", "at")
    others = others.withColumn("first", F.min(place).over(Window.partitionBy("span"))).where(place != F.col("first"))
    others = others.groupBy("key").agg(F.collect_set(F.struct("at", "length")).alias("spans"))
    return others.unionByName(frequent_places(spans, np.sort([r["span"] for r in frequent.collect()])))


def frequent_places(spans: DataFrame, frequent: np.ndarray) -> DataFrame:
    """key and (at, length) of every place but the first of the given spans, a row per document that has some."""
    key_type = spans.schema["key"].dataType.simpleString()

    def hits(batch: pa.RecordBatch) -> Iterator[tuple[int, tuple, list[tuple[int, int, int]]]]:
        """Row, comparable key, and (span, at, length) of each frequent span in it."""
        hashes, lengths = batch.column("hashes"), batch.column("lengths").flatten().to_numpy()
        values, starts = hashes.flatten().to_numpy(), np.cumsum(np.concatenate(([0], pa.compute.list_value_length(hashes).to_numpy())))
        found = np.flatnonzero(np.isin(values, frequent) & (lengths > 0))
        rows = np.searchsorted(starts, found, side="right") - 1
        for row in np.unique(rows).tolist():
            own = found[np.searchsorted(rows, row) : np.searchsorted(rows, row, side="right")]
            key = batch.column("key")[row].as_py()
            places = zip(values[own].tolist(), (own - starts[row]).tolist(), lengths[own].tolist())
            yield row, (key["doc_id"] is not None, key["doc_id"], key["hash"]), list(places)

    def find_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first: dict[int, tuple] = {}
        for batch in batches:
            for _, key, places in hits(batch):
                for span, at, _ in places:
                    if span not in first or (key, at) < first[span]:
                        first[span] = (key, at)
        keys = [{"doc_id": key[1], "hash": key[2]} for key, _ in first.values()]
        kind = pa.struct([("doc_id", arrow_type), ("hash", pa.int64())])
        yield pa.RecordBatch.from_arrays([pa.array(list(first), pa.int64()), pa.array(keys, kind), pa.array([at for _, at in first.values()], pa.int32())], ["span", "key", "at"])

    arrow_type = to_arrow_type(spans.schema["key"].dataType["doc_id"].dataType)
    found = spans.mapInArrow(find_first, f"span bigint, key {key_type}, at int")
    firsts = found.groupBy("span").agg(F.min(F.struct("key", "at")).alias("first")).collect()  # fewer than MOST_FREQUENT rows
    first = {r["span"]: ((r["first"]["key"]["doc_id"] is not None, r["first"]["key"]["doc_id"], r["first"]["key"]["hash"]), r["first"]["at"]) for r in firsts}

    def all_but_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lists = [], []
            for row, key, places in hits(batch):
                if kept := [{"at": at, "length": length} for span, at, length in places if first[span] != (key, at)]:
                    rows.append(row)
                    lists.append(kept)
            kind = pa.list_(pa.struct([("at", pa.int32()), ("length", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(rows, pa.int32())), pa.array(lists, kind)], ["key", "spans"])

    return spans.mapInArrow(all_but_first, f"key {key_type}, spans array<struct<at:int,length:int>>")


def drop_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, n_sentences, n_removed, and text without the sentences of repeated spans.

    Texts too short for a span stay whole. NULL and empty texts have no sentences.
    Rows that repeat a doc_id and its text count as one place each, so none of them is
    removed for the other's sake.
    """
    plain = id_and_text(docs, id_col, text_col).withColumn("key", F.struct("doc_id", F.xxhash64("text").alias("hash")))
    key_type = plain.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [hash_spans(t) for t in part.column("text").to_pylist()]
            columns = [pa.array([f[k] for f in found], t) for k, t in ((0, pa.list_(pa.int64())), (1, pa.list_(pa.int32())))]
            yield pa.RecordBatch.from_arrays([part.column("key"), *columns], ["key", "hashes", "lengths"])

    hashed = plain.select("key", "text").mapInArrow(run, f"key {key_type}, hashes array<bigint>, lengths array<int>")
    spans = stored(hashed, "sentence-spans")
    removed = repeated_places(spans).groupBy("key").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    joined = plain.join(removed, "key", "left")

    def clean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(batch["doc_id"], batch["text"], batch["spans"]):
                _, starts = cut_sentences(text)
                marks = np.zeros(len(starts), bool)
                for span in found if found is not None else ():
                    marks[span["at"] : span["at"] + span["length"]] = True
                rows.append((doc_id, len(marks), int(marks.sum()), drop_sentences(text, starts, marks) if marks.any() else text))
            yield pd.DataFrame(rows, columns=["doc_id", "n_sentences", "n_removed", "text"])

    id_type = plain.schema["doc_id"].dataType.simpleString()
    return joined.select("doc_id", "text", "spans").mapInPandas(clean, f"doc_id {id_type}, n_sentences bigint, n_removed bigint, text string")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that repeat elsewhere."""
    return drop_repeated_spans(corpus_table(spark, tables_dir))
