"""Byte-level BPE over whole documents, long ones in overlapping chunks.

1. A long text is cut into chunks that each reach some characters into the next,
   so that several tasks can share one document. Every chunk is pre-tokenised on
   its own by the split pattern.
2. The first pre-tokens of a chunk can be wrong, since it starts anywhere. The
   pattern looks at nothing before a pre-token, so from the first boundary that a
   chunk shares with its predecessor on, both agree. There the two are stitched.
   Where an overlap has no common boundary (a run of letters longer than it), the
   two chunks are pre-tokenised again as one text.
3. Each pre-token is encoded by merge ranks. Tokens decode to bytes, and a text
   is the concatenation of its tokens' bytes.

NULL counts as empty and encodes to no tokens.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormline.llm.frames import Memory, corpus_table, id_and_text, slices, tokenizer_dir

RANK_FILE = "byte_bpe_50k.tiktoken"
#: The split pattern that belongs to the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 40_000
OVERLAP_CHARS = 400
#: Characters at a chunk's end that the pattern may still need to see ('ll is the longest look ahead).
MARGIN = 3
#: Bytes that a task may use to remember pre-tokens.
MEMORY_BYTES = 32 << 20

_SPLIT = regex.compile(SPLIT_PATTERN)


def read_ranks(path: str) -> bytes:
    """The rank file's bytes, to be sent to the tasks."""
    with open(path, "rb") as file:
        return file.read()


class Codec:
    """Encoder and decoder of one rank file."""

    def __init__(self, rank_file: bytes) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        build = tiktoken.Encoding
        self.encoding = build("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        single = {bytes([b]): b for b in range(256)}
        self.letters = build("letters", pat_str=r"\p{L}", mergeable_ranks=single, special_tokens={})
        self.numbers = build("numbers", pat_str=r"\p{N}", mergeable_ranks=single, special_tokens={})
        self.pieces = _Pieces(self.encoding)
        self.table = {rank: token for token, rank in ranks.items()}

    def stand_in(self, char: str) -> str:
        """A settled character of the same class, for one that Unicode versions class differently."""
        return "é" if self.letters.encode_ordinary(char) else "²" if self.numbers.encode_ordinary(char) else "¤"

    def split(self, text: str) -> list[str]:
        """Pre-tokens of a text, as the encoder's own regular expressions would cut it."""
        new = [] if text.isascii() else [c for c in set(text) if unicodedata.category(c) == "Cn"]
        if not new:
            return _SPLIT.findall(text)
        settled = text.translate({ord(c): self.stand_in(c) for c in new})
        return [text[m.start() : m.end()] for m in _SPLIT.finditer(settled)]

    def encode(self, pre_tokens: list[str]) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.pieces.__getitem__, pre_tokens))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.table.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class _Pieces(Memory):
    """Ids of each pre-token, computed at first use."""

    def __init__(self, encoding: tiktoken.Encoding) -> None:
        super().__init__(MEMORY_BYTES)
        self.encoding = encoding

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.encoding.encode_ordinary(piece), "<u4").tobytes()
        if len(piece) <= 64:
            self.keep(piece, ids, len(ids))
        return ids


_CODEC: dict[int, Codec] = {}


def codec(rank_file: bytes) -> Codec:
    """One codec per worker and rank file, without what earlier tasks remembered."""
    key = hash(rank_file)
    if key not in _CODEC:
        _CODEC.clear()
        _CODEC[key] = Codec(rank_file)
    _CODEC[key].pieces.clear()
    return _CODEC[key]


def chunk_table(docs: DataFrame, chunk_chars: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Chunks of each text: row (numbers the document), doc_id, chunk, own (its characters without the overlap) and text."""
    parts = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk_chars}}}"), F.lit(0))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", parts.alias("parts"))
    pairs = F.transform("parts", lambda part, k: F.struct(part.alias("own"), F.left(F.coalesce(F.get("parts", k + 1), F.lit("")), F.lit(overlap)).alias("ahead")))
    return rows.select("row", "doc_id", F.posexplode(pairs).alias("chunk", "pair")).select(
        "row", "doc_id", "chunk", F.char_length("pair.own").alias("own"), F.concat("pair.own", "pair.ahead").alias("text")
    )


def stitch(texts: list[str], owns: list[int], pre_tokens: list[list[str]], split) -> list[str]:
    """Pre-tokens of a whole text from those of its overlapping chunks."""
    done: list[str] = []
    text, own, tokens = texts[0], owns[0], pre_tokens[0]
    for k in range(1, len(texts)):
        ends = np.cumsum([len(t) for t in tokens])
        next_ends = np.cumsum([0, *map(len, pre_tokens[k])])
        usable = ends[(ends >= own) & (ends <= len(text) - MARGIN)] - own
        common = np.intersect1d(usable, next_ends)
        if len(common):
            here = int(np.searchsorted(ends, common[0] + own)) + 1
            there = int(np.searchsorted(next_ends, common[0]))
            done += tokens[:here]
            skipped = int(common[0])
            text, own, tokens = texts[k][skipped:], owns[k] - skipped, pre_tokens[k][there:]
        else:
            text = text[:own] + texts[k]
            own, tokens = own + owns[k], split(text)
    return done + tokens


def encode_documents(docs: DataFrame, rank_file: str | None = None, id_col: str = "doc_id", text_col: str = "text", chunk_chars: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Per row: doc_id and ids (binary, little-endian unsigned 32-bit integers)."""
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(rank_file or os.path.join(tokenizer_dir(), RANK_FILE)))
    plain = id_and_text(docs, id_col, text_col)
    id_type = plain.schema["doc_id"].dataType.simpleString()

    def encode_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks.value)
        for part in slices(batches):
            ids = [own.encode(own.split(t)) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])
        own.pieces.clear()  # the worker may idle for long

    def split_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks.value)
        for part in slices(batches, 16):
            split = [own.split(t) for t in part.column("text").to_pylist()]
            lengths = pa.array([np.array([len(x) for x in t], "<u4").tobytes() for t in split], pa.binary())
            names = ["row", "doc_id", "chunk", "own", "text"]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), lengths], [*names, "lengths"])

    def join_chunks(group: pd.DataFrame) -> pd.DataFrame:
        own = codec(ranks.value)
        group = group.sort_values("chunk")
        texts, pre_tokens = group["text"].tolist(), []
        for text, lengths in zip(texts, group["lengths"]):
            ends = np.cumsum(np.frombuffer(lengths, "<u4")).tolist()
            pre_tokens.append([text[a:b] for a, b in zip([0, *ends], ends)])
        whole = stitch(texts, group["own"].tolist(), pre_tokens, own.split)
        return pd.DataFrame({"doc_id": group["doc_id"].iloc[:1], "ids": [own.encode(whole)]})

    result = f"doc_id {id_type}, ids binary"
    whole = plain.where(F.char_length("text") <= chunk_chars).mapInArrow(encode_whole, result)
    chunks = chunk_table(plain.where(F.char_length("text") > chunk_chars), chunk_chars, overlap).repartition("row", "chunk")
    split = chunks.mapInArrow(split_chunks, f"row bigint, doc_id {id_type}, chunk int, own int, text string, lengths binary")
    return whole.union(split.groupBy("row").applyInPandas(join_chunks, result))


def decode_tokens(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``encoded`` with the column ``decoded``: the bytes of its ids, concatenated."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_file or os.path.join(tokenizer_dir(), RANK_FILE)))
    schema = encoded.select("doc_id", "ids").withColumn("decoded", F.lit(None).cast("binary")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks.value)
        for part in slices(batches):
            decoded = pa.array([own.decode(i) for i in part.column("ids").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), decoded], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, schema)


def encoded_texts(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Per row: doc_id, ids (as ``encode_documents`` returns them) and the digest of the text decoded from them."""
    decoded = decode_tokens(encode_documents(docs, rank_file), rank_file)
    return decoded.select("doc_id", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


def token_digests(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Per row: doc_id, n_tokens, and digests of the ids and of the text decoded from them."""
    return encoded_texts(docs, rank_file).select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        "decoded_sha256",
    )


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and round-trip digests of every document."""
    return token_digests(corpus_table(spark, tables_dir))
