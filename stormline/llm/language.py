"""Language of whole texts from averaged subword embeddings.

Every run of three or four bytes (letters lower-cased, other ASCII signs as one
blank) is hashed to a row of an embedding table. A text is the average of its
rows, and a linear softmax over that average gives the language. Table and
softmax are trained together by stochastic gradient descent on a bounded sample
of labelled documents. Since both are linear, a prediction needs only their
product: one small vector per hash.

A fifth of the sample calibrates the result: a temperature makes the scores
match how often predictions are right, and ``accepted`` tells whether the score
reaches the level from which nearly all of them were.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormline.llm.frames import corpus_table, id_and_text, slices

TABLE_BITS = 16
DIMENSIONS = 12
NGRAMS = (3, 4)
#: Most labelled documents of each language that the model is trained on.
SAMPLE_PER_LANGUAGE = 600
EPOCHS, LEARNING_RATE = 6, 0.5
#: Share of right predictions that accepted scores must reach on the calibration part.
ACCEPTED_PRECISION = 0.99
FOLDS, HELD_OUT_FOLD = 4, 2
UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")
_CLEAN = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower()], np.uint32)
#: Bytes hashed at a time, so that a long text needs no more memory.
BLOCK = 1 << 18


def hashed_ngrams(text: str) -> Iterator[np.ndarray]:
    """Table rows of all subwords of a text, in blocks."""
    raw = np.frombuffer(f" {text} ".encode(), np.uint8)
    for start in range(0, len(raw), BLOCK):
        part = _CLEAN[raw[start : start + BLOCK + max(NGRAMS) - 1]]
        for n in NGRAMS:
            size = min(len(part) - n + 1, BLOCK)
            if size > 0:
                code = np.zeros(size, np.uint32)
                for k in range(n):
                    code = code * np.uint32(257) + part[k : k + size]
                yield (code * np.uint32(2654435761)) >> np.uint32(32 - TABLE_BITS)


@dataclass
class Model:
    """Languages, score vector of each table row, bias, and the score from which a prediction is accepted."""

    languages: list[str]
    rows: np.ndarray
    bias: np.ndarray
    accept_from: float

    def predict(self, text: str) -> tuple[str, float]:
        if not self.languages or not _LETTER.search(text):
            return UNKNOWN, 0.0
        total, n = np.zeros(len(self.languages)), 0
        for rows in hashed_ngrams(text):
            total += self.rows[rows].sum(axis=0, dtype=np.float64)
            n += len(rows)
        chance = softmax(total / n + self.bias)
        best = int(np.argmax(chance))
        return self.languages[best], float(chance[best])


def softmax(logits: np.ndarray) -> np.ndarray:
    grown = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return grown / grown.sum(axis=-1, keepdims=True)


def labelled_sample(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """(text, lang) of about ``per_language`` documents of each language outside the held-out fold, drawn by a hash of doc_id."""
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    known = known.where(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(FOLDS)) != HELD_OUT_FOLD)
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.coalesce(*[F.when(F.col("lang") == lang, F.lit(min(1.0, per_language / n))) for lang, n in sizes.items()], F.lit(0.0))
    return known.where(draw < share).select("text", "lang")


def subword_shares(sample: DataFrame) -> DataFrame:
    """Per sampled document: lang, its distinct table rows and the share of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 64):
            rows, shares = [], []
            for text in part.column("text").to_pylist():
                counts = np.zeros(1 << TABLE_BITS, np.float32)
                for found in hashed_ngrams(text):
                    counts += np.bincount(found, minlength=len(counts))
                seen = np.flatnonzero(counts).astype(np.int32)
                rows.append(seen)
                shares.append(counts[seen] / max(1.0, counts.sum()))
            columns = [part.column("lang"), pa.array(rows, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "rows", "shares"])

    return sample.mapInArrow(run, "lang string, rows array<int>, shares array<float>").where("size(rows) > 0")


def train(rows: list[np.ndarray], shares: list[np.ndarray], langs: list[str], seed: int = 0) -> Model:
    """Train on four fifths of the documents and calibrate on the rest."""
    languages = sorted(set(langs))
    label = np.array([languages.index(x) for x in langs], np.int64)
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.1, (1 << TABLE_BITS, DIMENSIONS)).astype(np.float32)
    weights, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    order = rng.permutation(len(label))
    tuning, training = order[: len(order) // 5], order[len(order) // 5 :]
    for epoch in range(EPOCHS):
        rate = LEARNING_RATE * (1 - epoch / EPOCHS)
        for k in rng.permutation(training):
            mean = shares[k] @ table[rows[k]]
            error = softmax(mean @ weights + bias)
            error[label[k]] -= 1
            back = weights @ error
            weights -= rate * np.outer(mean, error)
            bias -= rate * 0.1 * error
            # each table row gets the full step of its document: shares are tiny, and rows of one document differ
            table[rows[k]] -= rate * np.outer(shares[k] / shares[k].max(), back)
    product = table @ weights
    logits = np.array([shares[k] @ product[rows[k]] + bias for k in tuning]).reshape(len(tuning), len(languages))
    temperature, accept_from = calibrate(logits, label[tuning])
    return Model(languages, (product / temperature).astype(np.float32), bias / temperature, accept_from)


def calibrate(logits: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Temperature of least log loss, and the lowest score from which predictions are right often enough."""
    if not len(label):
        return 1.0, 0.0
    options = np.geomspace(0.1, 10, 41)
    loss = [-np.log(softmax(logits / t)[np.arange(len(label)), label] + 1e-9).mean() for t in options]
    temperature = float(options[int(np.argmin(loss))])
    chance = softmax(logits / temperature)
    order = np.argsort(-chance.max(axis=1))
    right = np.cumsum((chance.argmax(axis=1) == label)[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(right >= ACCEPTED_PRECISION)
    return temperature, float(chance.max(axis=1)[order][good[-1]]) if len(good) else 1.0


def train_on(docs: DataFrame) -> Model:
    """The model of a table with doc_id, text and lang; without any language it predicts ``und`` alone."""
    sample = subword_shares(labelled_sample(docs)).toArrow()
    if not sample.num_rows:
        return Model([], np.zeros((0, 0)), np.zeros(0), 1.0)
    rows, shares = ([found.values.to_numpy() for found in sample[column]] for column in ("rows", "shares"))
    return train(rows, shares, sample["lang"].to_pylist())


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, held_out, lang_pred (``und`` with score 0 for texts without letters), score and accepted."""
    plain = id_and_text(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kinds = plain.select("doc_id").withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "accepted": F.lit(True)}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for part in slices(batches):
            found = [own.predict(t) for t in part.column("text").to_pylist()]
            columns = [[lang for lang, _ in found], [s for _, s in found], [lang != UNKNOWN and s >= own.accept_from for lang, s in found]]
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *arrays], kinds.names)

    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(FOLDS)) == HELD_OUT_FOLD
    found = plain.mapInArrow(run, kinds)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "accepted")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = corpus_table(spark, tables_dir)
    return identify(docs, train_on(docs))
