"""Removal of every byte inside a 200-byte string that also starts anywhere else.

Only equal strings need to meet, so the corpus is dealt into groups first:

1. Every 200-byte window is named by the smallest hash among the 40-byte strings
   in it. Equal windows have equal names. Neighbouring windows mostly share a
   name and form one piece of text, so a document has about one piece for every 80 bytes.
2. Pieces whose name occurs once in the corpus hold nothing repeated (unless the
   name recurs within the piece). Equal
   pieces are counted before the shuffle, and one of them stands for all.
3. The distinct pieces of a name are joined into one text, and its suffixes are
   sorted in two stages (``suffix_order``). A suffix that shares 200 bytes with
   its neighbour, or whose piece has copies, starts a repeated string.
4. Names with very many distinct pieces (a passage with other text around it in
   every document) are not gathered in one task. Longer names cut them into short
   parts, most of which lie within the passage and are equal. The windows of the
   other parts are compared one by one, through hashes counted before the shuffle.

Strings are judged on the input, overlaps count, and no string crosses documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormline.llm.frames import corpus_table, id_and_text, slices, stored
from stormline.llm.suffix_order import adjacent_prefixes, suffix_array

LENGTH = 200
NAME_BYTES = 40
#: Length of the names that cut crowded pieces: parts have at most 13 neighbouring windows around a border.
FINE_NAME_BYTES = 188
#: Distinct pieces of one name that are sorted together; beyond, windows are compared by hash.
SORTED_PIECES = 2000
#: Bytes of pieces sorted as one text.
TEXT_BYTES = 1 << 20
#: Windows named at a time, so that a long text needs no more memory, and most windows in a piece.
BLOCK, PIECE_WINDOWS = 1 << 18, 1 << 12

_SYMBOLS = np.random.default_rng(40).integers(1 << 62, size=256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def rolling_hash(raw: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` bytes, put together from hashes of doubled lengths."""
    part, size = _SYMBOLS[raw], 1
    whole, done = np.zeros(len(raw) + 1, np.uint64), 0
    while done < length:
        shift = np.uint64(pow(_BASE, size, 1 << 64))
        if length & size:
            n = len(raw) - done - size + 1
            whole, done = whole[:n] * shift + part[done : done + n], done + size
        if done < length:
            part = part[:-size] * shift + part[size:]
            size *= 2
    mixed = whole * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def slide(values: np.ndarray, span: int, choose: np.ufunc) -> np.ndarray:
    """Least or greatest of every ``span`` neighbours, from results for doubled spans."""
    n, size = len(values) - span + 1, 1
    while size * 2 <= span:
        values = choose(values[:-size], values[size:])
        size *= 2
    return choose(values[:n], values[span - size : span - size + n])


def pieces(raw: np.ndarray, name_bytes: int = NAME_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Name, first window and last window of each piece of a text, and whether it may repeat within itself."""
    found = []
    n_windows, span = len(raw) - LENGTH + 1, LENGTH - name_bytes + 1
    for start in range(0, max(0, n_windows), BLOCK):
        until = min(start + BLOCK, n_windows)
        hashes = rolling_hash(raw[start : until + LENGTH - 1], name_bytes)
        least = slide(hashes, span, np.minimum)
        cuts = np.union1d(np.flatnonzero(least[1:] != least[:-1]) + 1, np.arange(0, until - start, PIECE_WINDOWS))
        # a window that starts twice in a piece has its name there twice, so look for names that recur at once
        edge = np.zeros(span - 1, np.uint64)
        naming = hashes[slide(np.concatenate((edge, least, edge)), span, np.maximum) == hashes]
        recurring = np.isin(least[cuts], naming[1:][naming[1:] == naming[:-1]])
        found.append((least[cuts].view(np.int64), cuts + start, np.append(cuts[1:], until - start) - 1 + start, recurring))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    return tuple(map(np.concatenate, zip(*found)))


def repeated_windows(texts: list[bytes], copies: list[bool]) -> list[list[tuple[int, int]]]:
    """For each piece the (first, last) windows that start anywhere else among the pieces, or in a copy of this one."""
    sizes = np.array([len(t) + 1 for t in texts])
    starts = np.cumsum(sizes) - sizes
    joined = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.int64) + 2
    joined[starts + sizes - 1] = 1  # a sign between pieces
    order = suffix_array(np.append(joined, 0), LENGTH)
    equal = adjacent_prefixes(np.append(joined, 0), order, LENGTH)
    shared = np.zeros(len(joined) + 1, bool)
    shared[order] = equal | np.append(equal[1:], False)
    found = []
    for start, text, copied in zip(starts.tolist(), texts, copies):
        own = np.ones(len(text) - LENGTH + 1, bool) if copied else shared[start : start + len(text) - LENGTH + 1]
        found.append(true_runs(own))
    return found


def true_runs(marks: np.ndarray) -> list[tuple[int, int]]:
    """(first, last) of each run of true marks."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], marks, [False])).astype(np.int8)))
    return list(zip(edges[::2].tolist(), (edges[1::2] - 1).tolist()))


_RUNS = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))


def _runs_array(runs: list[list[tuple[int, int]]]) -> pa.Array:
    return pa.array([[{"first": a, "last": b} for a, b in own] for own in runs], _RUNS)


def _name_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, 128):
        names, prints, ends, recurs = [], [], [], []
        for text in part.column("text").to_pylist():
            raw = text.encode()
            name, first, last, recurring = pieces(np.frombuffer(raw, np.uint8))
            digests = [xxhash.xxh3_64_digest(raw[a : b + LENGTH]) for a, b in zip(first.tolist(), last.tolist())]
            names.append(name)
            prints.append(np.frombuffer(b"".join(digests), "<i8"))
            ends.append(np.stack((first, last), 1).ravel())
            recurs.append(recurring)
        lists = [pa.array(x, pa.list_(pa.int64())) for x in (names, prints, ends)] + [pa.array(recurs, pa.list_(pa.bool_()))]
        yield pa.RecordBatch.from_arrays([part.column("key"), *lists], ["key", "names", "prints", "ends", "recurs"])


def _sort_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces arrive in order of their names; those of one name are always sorted together."""
    keys: list[pa.Array] = []
    held: list[tuple[int, int, bytes, bool]] = []
    size = 0

    def sorted_now() -> pa.RecordBatch:
        runs = repeated_windows([h[2] for h in held], [h[3] for h in held])
        moved = [[(a + h[1], b + h[1]) for a, b in own] for h, own in zip(held, runs)]
        return pa.RecordBatch.from_arrays([pa.concat_arrays(keys), _runs_array(moved)], ["key", "runs"])

    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("name", "first", "piece", "copied")]
        for row, piece in enumerate(zip(*columns)):
            if size >= TEXT_BYTES and piece[0] != held[-1][0]:
                yield sorted_now()
                keys, held, size = [], [], 0
            keys.append(batch.column("key").slice(row, 1))
            held.append(piece)
            size += len(piece[2])
    if held:
        yield sorted_now()


def _cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the pieces asked for, one row each."""
    for part in slices(batches, 64):
        owner, out = [], []
        for row, (text, asked) in enumerate(zip(part.column("text").to_pylist(), part.column("asked").to_pylist())):
            raw = text.encode()
            for a in asked or ():
                owner.append(row)
                out.append((a["name"], a["first"], raw[a["first"] : a["last"] + LENGTH], a["copied"], a["crowded"]))
        columns = list(zip(*out)) if out else [[]] * 5
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.bool_(), pa.bool_())
        arrays = [pa.array(c, t) for c, t in zip(columns, kinds)]
        yield pa.RecordBatch.from_arrays([part.column("key").take(pa.array(owner, pa.int32())), *arrays], ["key", "name", "first", "piece", "copied", "crowded"])


def _cut_crowded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Short parts of crowded pieces, each with a hash of its text and of every window."""
    for part in slices(batches, 256):
        owner, firsts, prints, windows = [], [], [], []
        for row, (start, text) in enumerate(zip(part.column("first").to_pylist(), part.column("piece").to_pylist())):
            hashes = np.frombuffer(b"".join([xxhash.xxh3_64_digest(text[k : k + LENGTH]) for k in range(len(text) - LENGTH + 1)]), "<i8")
            _, first, last, _ = pieces(np.frombuffer(text, np.uint8), FINE_NAME_BYTES)
            for a, b in zip(first.tolist(), last.tolist()):
                owner.append(row)
                firsts.append(start + a)
                prints.append(xxhash.xxh3_64_intdigest(text[a : b + LENGTH]) - (1 << 63))
                windows.append(hashes[a : b + 1])
        own = part.select(["key", "copied"]).take(pa.array(owner, pa.int32()))
        lists = [pa.array(firsts, pa.int64()), pa.array(prints, pa.int64()), pa.array(windows, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays([*own.columns, *lists], ["key", "copied", "first", "print", "windows"])


def _crowded_runs(parts: DataFrame) -> DataFrame:
    """(key, runs) of the repeated windows among parts of crowded pieces."""
    place = F.struct("key", "first")
    counts = parts.groupBy("print").agg((F.count("*") > 1).alias("again"), F.max("copied").alias("any_copied"), F.min(place).alias("sample"))
    met = parts.join(counts, "print").withColumn("sure", F.col("again") | F.col("any_copied"))
    whole = met.where("sure").select("key", "first", (F.col("first") + F.size("windows") - 1).alias("last"))
    # of equal parts one is enough to compare the others with
    single = met.where(~F.col("sure") | (place == F.col("sample"))).select("key", "first", "sure", F.posexplode("windows").alias("at", "window"))
    repeated = single.groupBy("window").agg(F.count("*").alias("n"), F.max("sure").alias("known")).where("n > 1 OR known").select("window")
    at = F.col("first") + F.col("at")
    compared = single.where("NOT sure").join(repeated, "window").select("key", at.alias("first"), at.alias("last"))
    return whole.union(compared).groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("runs"))


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text, runs in zip(batch["doc_id"], batch["text"], batch["runs"]):
            raw = text.encode()
            cover = np.zeros(len(raw) + 1, np.int32)
            for run in runs if runs is not None else ():
                cover[run["first"]] += 1
                cover[run["last"] + LENGTH] -= 1
            gone = np.cumsum(cover[:-1]) > 0
            kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
            rows.append((doc_id, len(raw), int(gone.sum()), len(true_runs(gone)), hashlib.sha256(kept).hexdigest(), kept))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def drop_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 and kept (the remaining bytes).

    NULL counts as empty. Texts under 200 bytes stay whole. A row that repeats a
    doc_id and its text is a document of its own, so both lose what they share.
    """
    plain = id_and_text(docs, id_col, text_col).withColumn("key", F.struct("doc_id", F.xxhash64("text").alias("hash")))
    key_type, id_type = (plain.schema[c].dataType.simpleString() for c in ("key", "doc_id"))
    listed = "names array<bigint>, prints array<bigint>, ends array<bigint>, recurs array<boolean>"
    named = stored(plain.select("key", "text").mapInArrow(_name_pieces, f"key {key_type}, {listed}"), "suffix-pieces")
    place = F.arrays_zip("names", "prints", "recurs")
    every = named.select("key", "ends", F.posexplode(place).alias("at", "piece")).select(
        "key", F.col("piece.names").alias("name"), F.col("piece.prints").alias("print"), F.col("piece.recurs").alias("recurs"),
        F.get("ends", 2 * F.col("at")).alias("first"), F.get("ends", 2 * F.col("at") + 1).alias("last"),
    )
    distinct = every.groupBy("name", "print").agg(F.count("*").alias("n"), F.max("recurs").alias("recurs"), F.min(F.struct("key", "first")).alias("sample"))
    groups = distinct.groupBy("name").agg(F.sum("n").alias("in_name"), F.count("*").alias("n_distinct"), F.max("recurs").alias("recurs")).where("in_name > 1 OR recurs")
    shared = stored(distinct.drop("recurs").join(groups, "name").select("name", "print", "n", "sample", (F.col("n_distinct") > SORTED_PIECES).alias("crowded")), "suffix-shared")
    met = every.join(shared, ["name", "print"])
    sample = F.struct("key", "first") == F.col("sample")
    asked = F.when(sample, F.struct("name", "first", "last", (F.col("n") > 1).alias("copied"), "crowded"))
    copied = F.when(F.col("n") > 1, F.struct("first", "last"))
    marks = stored(met.groupBy("key").agg(F.collect_list(asked).alias("asked"), F.collect_list(copied).alias("runs")), "suffix-marks")

    wanted = marks.where(F.size("asked") > 0).select("key", "asked")
    texts = stored(plain.select("key", "text").join(wanted, "key").mapInArrow(_cut_pieces, f"key {key_type}, name bigint, first bigint, piece binary, copied boolean, crowded boolean"), "suffix-texts")
    runs = "runs array<struct<first:bigint,last:bigint>>"
    dealt = texts.where("NOT crowded").repartition("name").sortWithinPartitions("name")
    ordered = dealt.select("key", "name", "first", "piece", "copied").mapInArrow(_sort_pieces, f"key {key_type}, {runs}")
    fine = f"key {key_type}, copied boolean, first bigint, print bigint, windows array<bigint>"
    parts = stored(texts.where("crowded").select("key", "copied", "first", "piece").mapInArrow(_cut_crowded, fine), "suffix-parts")
    found = ordered.union(_crowded_runs(parts)).union(marks.select("key", "runs")).where(F.size("runs") > 0)
    removed = found.groupBy("key").agg(F.flatten(F.collect_list("runs")).alias("runs"))
    result = f"doc_id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    return plain.join(removed, "key", "left").select("doc_id", "text", "runs").mapInPandas(_remove, result)


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without repeated strings, as counts and a digest."""
    return drop_repeated_bytes(corpus_table(spark, tables_dir)).drop("kept")
