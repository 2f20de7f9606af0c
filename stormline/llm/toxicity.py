"""Toxicity of whole documents, read through disguises.

Writers hide insults from word lists: ``1d10t``, ``s t u p i d``, ``looooser``.
Here a disguised word is a noisy copy of a plain one:

1. Letter statistics (how often a letter follows two others) are counted over
   every document.
2. A disguised token is a lattice. Each symbol stands for the letters it can
   imitate, a repeated one for one or two of them. Signs behind a word may also be
   punctuation, signs before it are read both ways, and between letters spaced out
   one by one a word may end. Viterbi decoding picks the reading that is likeliest
   under the letter statistics. A plain word has one path: itself.
3. The restored words are scored by a sum of weights, one for each learned word
   or word beginning that the document contains, and a logistic function.

Weights are learned by boosting: each step weighs the one word or beginning that
best separates the labelled documents as the steps before have left them, and the
chosen ones are then fitted together. So words that merely stand near insults, or come from a document with many copies,
get no weight. Long documents have no handicap, since absent weights add nothing.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormline.llm.frames import Memory, corpus_table, id_and_text, keep_rows, slices, stored

#: Letters that a digit or sign can imitate.
IMITATED = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "(": "c",
    "*": "aeiou",
}
#: Log-probability of writing an imitation or a repeated letter.
NOISE_COST = 1.5
#: Most labelled documents of each class that the weights are learned from.
SAMPLE_PER_CLASS = 4000
#: Boosting steps, and the least number of documents that must share a learned word.
STEPS = 120
MIN_DOCUMENTS = 3
#: Pull of the weights towards zero when they are fitted together.
RIDGE = 0.05
BEGINNINGS = (4, 5, 6)
#: A beginning counts anew when so many distinct words of a document share it.
LEVELS = (1, 2, 4)
FOLDS, HELD_OUT_FOLD = 5, 0

#: Letter classes of the statistics: a-z are 1 to 26, every byte beyond ASCII is 27, all else is 0.
CLASSES = 28
_CLASS = np.zeros(256, np.int64)
_CLASS[ord("a") : ord("z") + 1] = np.arange(1, 27)
_CLASS[ord("A") : ord("Z") + 1] = np.arange(1, 27)
_CLASS[128:] = 27

_EDGES = ".,;:?\"'()[]{}<>|!*-_/\\"
#: Those of them that imitate no letter.
_SILENT = "".join(c for c in _EDGES if c not in IMITATED)
_SYMBOL = r"(?:[^\W_]|[@$!|+(])"
_SPACED = re.compile(rf"(?<![^\s\"'(\[]){_SYMBOL}(?:[ .\-_*]{{1,3}}{_SYMBOL}){{2,}}(?!\w)")
#: Letters with digits or signs, signs of two kinds, or a repeated symbol.
_DISGUISED = re.compile(r"[0-9@$!|+(*].*[a-z]|[a-z].*[0-9@$!|+(*]|([@$!|+(*])\1*[@$!|+(*]*(?!\1)[@$!|+(*]|([a-z])\2|(.)\3\3", re.S)
#: Bytes that a task may use to remember tokens and words.
MEMORY_BYTES = 64 << 20


def letter_statistics(docs: DataFrame) -> DataFrame:
    """How often each triple of letter classes occurs in all texts: (triple, n), at most 28 ** 3 rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**3, np.int64)
        for part in slices(batches):
            text = np.frombuffer(" ".join(["", *part.column("text").to_pylist(), ""]).encode(), np.uint8)
            for start in range(0, len(text) - 2, 1 << 20):
                kind = _CLASS[text[start : start + (1 << 20) + 2]]
                total += np.bincount((kind[:-2] * CLASSES + kind[1:-1]) * CLASSES + kind[2:], minlength=CLASSES**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["triple", "n"])

    return docs.select("text").mapInArrow(run, "triple bigint, n bigint").groupBy("triple").agg(F.sum("n").alias("n"))


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log-probability of a letter class after two others, smoothed by how often it occurs at all."""
    counts = np.zeros(CLASSES**3)
    for triple, n in letter_statistics(docs).collect():
        counts[triple] = n
    counts = counts.reshape(CLASSES, CLASSES, CLASSES)
    single = (counts.sum(axis=(0, 1)) + 1) / (counts.sum() + CLASSES)
    pair = (counts.sum(axis=0) + 5 * single) / (counts.sum(axis=(0, 2))[:, None] + 5)
    return np.log((counts + 5 * pair[None]) / (counts.sum(axis=2, keepdims=True) + 5))


class Restorer:
    """Viterbi decoder of disguised tokens under the letter statistics."""

    def __init__(self, model: np.ndarray) -> None:
        self.model = model.tolist()

    def lattice(self, token: str) -> list[tuple[str, int]]:
        """(letters a symbol can stand for, length of its run) for each run of equal symbols."""
        runs: list[tuple[str, int]] = []
        for match in re.finditer(r"(.)\1*", token, re.S):
            letters = match[1] if match[1].isalpha() else IMITATED.get(match[1], "")
            if letters:
                runs.append((letters, len(match[0])))
        return runs

    def restore(self, token: str, spaced: bool = False) -> str:
        """The likeliest plain word behind a lower-case token, or the likeliest words behind ``spaced`` letters."""
        model, runs = self.model, self.lattice(token)
        closing = len(self.lattice(token.rstrip(_EDGES))) if token[-1:] in _EDGES else len(runs)  # signs from here on may be punctuation
        best: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
        for k, (letters, length) in enumerate(runs):
            after = dict(best) if k >= closing else {}
            begun = [(a, b, score, path) for (a, b), (score, path) in best.items()]
            if spaced and k:
                begun += [(b, 0, score + model[a][b][0], (path, " ")) for a, b, score, path in begun if b]
            for a, b, score, path in begun:
                for letter in letters:
                    kind = ord(letter) - 96 if "a" <= letter <= "z" else 27
                    once = score + model[a][b][kind]
                    # a run of one is one letter; of a longer run, all but the letters read are noise
                    options = [((b, kind), once - NOISE_COST * (1 + (length == 2)) * (length > 1), letter)]
                    if length > 1:
                        noise = NOISE_COST * (length > 2)
                        options.append(((kind, kind), once + model[b][kind][kind] - noise, letter * 2))
                        if spaced:
                            options.append(((0, kind), once + model[b][kind][0] + model[kind][0][kind] - noise, f"{letter} {letter}"))
                    for state, total, text in options:
                        if state not in after or total > after[state][0]:
                            after[state] = (total, (path, text))
            best = after
        path = max(((score + model[a][b][0], path) for (a, b), (score, path) in best.items()), key=lambda x: x[0])[1]
        pieces = []
        while path:
            path, text = path
            pieces.append(text)
        return "".join(reversed(pieces))


class _Plain(Memory):
    """The plain words that each token can stand for, decoded at first use."""

    def __init__(self, model: np.ndarray) -> None:
        super().__init__(MEMORY_BYTES)
        self.restorer = Restorer(model)

    def __missing__(self, token: str) -> tuple[str, ...]:
        bare = token.strip(_EDGES)
        signed = token.strip(_SILENT)
        behind = signed.lstrip(_EDGES)  # without signs before the word
        if bare.isdecimal() or not _DISGUISED.search(signed):
            plain = (bare,)
        elif signed != token:
            plain = self[signed]
        else:
            plain = tuple(self.restorer.restore(t) for t in {behind, signed if behind else ""})
        if len(token) <= 64:
            self.keep(token, plain, 60 + len(token))
        return plain

    def spaced(self, letters: str) -> list[str]:
        """The words behind letters that were spaced out one by one."""
        parts = letters.split()
        joined = "".join(parts) if all(len(p) == 1 for p in parts) else re.sub(r"[ .\-_*]", "", letters)
        return [] if joined.isdecimal() else self.restorer.restore(joined, spaced=True).split()


def restored_words(text: str, plain: _Plain) -> set[str]:
    """Distinct words of a text, lower-cased, with disguises undone."""
    text = text.lower()
    words = set(chain.from_iterable(map(plain.__getitem__, set(text.split()))))
    for match in _SPACED.finditer(text):
        words.update(plain.spaced(match[0]))
    words.discard("")
    return words


def _beginnings(word: str) -> list[str]:
    """A word as a whole (marked by a closing blank) and its beginnings."""
    return [word + " ", *(word[:k] for k in BEGINNINGS if len(word) >= k)]


def _features(counts: Counter[str]) -> list[str]:
    """Each beginning with every level that its number of distinct words reaches, as in ``trai 2``."""
    return [f"{name}\t{level}" for name, n in counts.items() for level in LEVELS if n >= level]


class _Learned(Memory):
    """The beginnings of each word that carry a weight, looked up at first use."""

    def __init__(self, weights: dict[str, float]) -> None:
        super().__init__(MEMORY_BYTES)
        self.names = {feature.split("\t")[0] for feature in weights}

    def __missing__(self, word: str) -> tuple[str, ...]:
        found = tuple(b for b in _beginnings(word) if b in self.names)
        self.keep(word, found, 0)
        return found


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """(text, label) of about ``per_class`` labelled documents of each class, drawn by a hash of doc_id.

    A document with both labels counts as toxic.
    """
    known = labels.select("doc_id", F.col("toxic").alias("label")).where("label IS NOT NULL AND doc_id IS NOT NULL")
    known = known.where(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(FOLDS)) != HELD_OUT_FOLD).groupBy("doc_id").agg(F.max("label").alias("label"))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.coalesce(*[F.when(F.col("label") == label, F.lit(min(1.0, per_class / n))) for label, n in sizes.items()], F.lit(0.0))
    return docs.join(F.broadcast(known.where(draw < share)), "doc_id").select("text", "label")


def learn_weights(sample: DataFrame, model: np.ndarray, steps: int = STEPS) -> tuple[float, dict[str, float]]:
    """Bias and weights of words and beginnings, by boosting one of them at a time."""
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = _Plain(shared.value)
        for part in slices(batches):
            words = (restored_words(t, plain) for t in part.column("text").to_pylist())
            found = [_features(Counter(b for w in own for b in _beginnings(w))) for own in words]
            labels = part.column("label").cast(pa.int32())
            yield pa.RecordBatch.from_arrays([labels, pa.array(found, pa.list_(pa.string()))], ["label", "features"])

    seen = sample.mapInArrow(run, "label int, features array<string>").select(F.monotonically_increasing_id().alias("row"), "label", "features")
    rows = seen.select("row", "label", F.xxhash64(F.array_sort("features")).alias("copy"), "features").dropDuplicates(["copy"])
    return boost(rows, steps)


def boost(rows: DataFrame, steps: int) -> tuple[float, dict[str, float]]:
    """Fit on the bounded sample (columns label and features); words seen in one class alike are left out first."""
    rows = stored(rows, "toxicity-sample")
    counts = rows.select("label", F.explode("features").alias("feature")).groupBy("feature").agg(F.count("*").alias("n"), F.sum("label").alias("toxic"))
    totals = rows.agg(F.count("*"), F.sum("label")).first()
    n_rows, n_toxic = totals[0], totals[1] or 0
    if not n_toxic or n_toxic == n_rows:
        return (-3.0 if not n_toxic else 3.0), {}
    telling = counts.where((F.col("toxic") >= MIN_DOCUMENTS) & (F.col("toxic") * n_rows > 2 * F.col("n") * n_toxic)).select("feature")
    pairs = rows.select("row", F.explode("features").alias("feature")).join(telling, "feature").toPandas()
    labels = rows.select("row", "label").toPandas()
    names, feature = np.unique(pairs["feature"].to_numpy(str), return_inverse=True)
    order = {row: k for k, row in enumerate(labels["row"])}
    doc = pairs["row"].map(order).to_numpy(np.int64)
    label = labels["label"].to_numpy(np.int64)
    by_feature = np.argsort(feature, kind="stable")
    starts = np.searchsorted(feature[by_feature], np.arange(len(names) + 1))
    bias, weights = min(-2.0, math.log((n_toxic + 1) / (n_rows - n_toxic + 1))), {}
    margin = np.full(n_rows, bias)
    for _ in range(steps if len(names) else 0):
        chance = 1 / (1 + np.exp(-margin))
        pull = np.bincount(feature, (label - chance)[doc], len(names))
        spread = np.bincount(feature, (chance * (1 - chance))[doc], len(names))
        gain = np.where(pull > 0, pull, 0) ** 2 / (spread + 1)
        best = int(np.argmax(gain))
        if gain[best] < 1.5:
            break
        step = min(3.0, pull[best] / (spread[best] + 1))
        weights[str(names[best])] = weights.get(str(names[best]), 0.0) + float(step)
        margin[doc[by_feature[starts[best] : starts[best + 1]]]] += step
    chosen = np.searchsorted(names, sorted(weights))
    present = np.zeros((n_rows, len(chosen)))
    for column, k in enumerate(chosen):
        present[doc[by_feature[starts[k] : starts[k + 1]]], column] = 1
    return bias, dict(zip(sorted(weights), refit(present, label, bias).tolist()))


def refit(present: np.ndarray, label: np.ndarray, bias: float, rounds: int = 30) -> np.ndarray:
    """Weights of the chosen features fitted together (Newton steps with a small ridge), the bias held."""
    weights = np.zeros(present.shape[1])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-(bias + present @ weights)))
        slope = present.T @ (label - chance) - RIDGE * weights
        bend = (present * (chance * (1 - chance))[:, None]).T @ present + (RIDGE + 0.1) * np.eye(len(weights))
        weights += np.linalg.solve(bend, slope)
    return weights


def score_documents(docs: DataFrame, model: np.ndarray, bias: float, weights: dict[str, float]) -> DataFrame:
    """Per row of doc_id and text: doc_id and score, the chance that the label is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast((model, bias, weights))
    schema = docs.select("doc_id").withColumn("score", F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, start, own = shared.value
        plain, learned = _Plain(letters), _Learned(own)
        for part in slices(batches):
            scores = []
            for text in part.column("text").to_pylist():
                counts = Counter(chain.from_iterable(map(learned.__getitem__, restored_words(text, plain))))
                total = start + sum(own.get(f, 0.0) for f in _features(counts))
                scores.append(1 / (1 + math.exp(-min(30.0, total))))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def learn(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float, dict[str, float]]:
    """Letter statistics of all documents, and bias and weights from the labelled ones outside the held-out fold."""
    model = letter_model(docs)
    return model, *learn_weights(labelled_sample(docs, labels), model)


def toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, held_out (its label was not used), score and predicted (1 from a score of one half).

    NULL and empty texts get the score of a text without any learned word. Without
    labels of both classes every document gets one and the same score.
    """
    plain = id_and_text(docs, id_col, text_col)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(FOLDS)) == HELD_OUT_FOLD
    return score_documents(plain, *learn(plain, labels)).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents predicted toxic, all columns as they were."""
    learned = learn(id_and_text(docs), labels)
    return keep_rows(docs, lambda rows: score_documents(id_and_text(rows), *learned).where("score < 0.5").select("doc_id"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels table."""
    return toxicity(corpus_table(spark, tables_dir), corpus_table(spark, tables_dir, "labels"))
