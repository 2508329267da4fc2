"""Language of a text from its character n-grams.

Character runs of one to three, hashed to a fixed number of features and weighted by
TF-IDF, feed a multinomial logistic regression.  Training follows the regularised
leader (FTRL-proximal) with an elastic net, which leaves most weights at zero; a
temperature fitted on documents set aside turns its scores into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.llm.quality_classifier import held_out
from questlog.llm.words import TO_LOWER, text_bytes, text_chunks

FEATURES = 1 << 13
TRAINING_DOCUMENTS = 8000      # to learn weights from, chosen by a hash of their id
UNKNOWN = "und"
CHUNK = {"max_bytes": 1 << 20, "max_rows": 128}
SPREAD = np.uint32(2654435761)


def gram_counts(column: pa.Array) -> np.ndarray:
    """How often each hashed run of one to three characters occurs in each text; A-Z count as a-z."""
    data, offsets = text_bytes(column)
    if not len(data):
        return np.zeros((len(column), FEATURES), np.float32)
    place = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
    chars = np.frombuffer(TO_LOWER[data].tobytes().decode().encode("utf-32-le"), np.uint32)
    row = np.repeat(np.arange(len(column)) * FEATURES, np.diff(place))
    counts, code = np.zeros(len(column) * FEATURES, np.int64), np.zeros(len(chars), np.uint32)
    for n in range(1, 4):
        code = (code[:len(chars) - n + 1] * np.uint32(31) + chars[n - 1:] + np.uint32(n)) * SPREAD
        same_text = row[:len(code)] == row[n - 1:]
        counts += np.bincount((row[:len(code)] + (code >> np.uint32(32 - 13)))[same_text], minlength=len(counts))
    return counts.reshape(len(column), FEATURES).astype(np.float32)


def has_letter(column: pa.Array) -> np.ndarray:
    return np.array([t is not None and any(map(str.isalpha, t)) for t in column.to_pylist()], bool)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, rows = np.zeros(FEATURES, np.int64), 0
    for chunk in text_chunks(batches, **CHUNK):
        total += np.count_nonzero(gram_counts(chunk.column("text")), axis=0)
        rows += chunk.num_rows
    yield pa.record_batch([pa.array([hash(total.tobytes()) % 64]), pa.array([total.tobytes()], pa.binary()),
                           pa.array([rows])], ["part", "counts", "n"])


def _add_counts(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(c, np.int64) for c in table["counts"].to_pylist())
    return pa.table([pa.array([total.tobytes()], pa.binary()), pa.array([sum(table["n"].to_pylist())])], ["counts", "n"])


def inverse_frequencies(documents: DataFrame) -> np.ndarray:
    """Logarithmic inverse document frequency of every feature over all documents."""
    parts = documents.select("text").mapInArrow(_document_frequencies, "part long, counts binary, n long")
    parts = parts.groupBy("part").applyInArrow(_add_counts, "counts binary, n long").collect()
    total = sum((np.frombuffer(p.counts, np.int64) for p in parts), np.zeros(FEATURES, np.int64))
    return (np.log((1 + sum(p.n for p in parts)) / (1 + total)) + 1).astype(np.float32)


@dataclass
class LanguageModel:
    languages: list[str]
    frequencies: np.ndarray
    weights: np.ndarray          # features x languages, mostly zero
    temperature: float = 1.0

    def features(self, counts: np.ndarray) -> np.ndarray:
        x = np.log1p(counts) * self.frequencies
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return softmax(x @ self.weights / self.temperature)


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def follow_the_leader(x: np.ndarray, label: np.ndarray, classes: int, l1: float = 0.02, l2: float = 0.02,
                      alpha: float = 1.0, beta: float = 1.0, epochs: int = 2, seed: int = 5) -> np.ndarray:
    """Weights by FTRL-proximal updates, one document at a time, over the features it has."""
    z = np.zeros((x.shape[1], classes), np.float32)
    n = np.zeros_like(z)

    def solve(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))

    draw = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in draw.permutation(len(x)):
            used = np.flatnonzero(x[i])
            now = solve(z[used], n[used])
            miss = softmax(x[i, used] @ now)
            miss[label[i]] -= 1
            slope = np.outer(x[i, used], miss)
            step = (np.sqrt(n[used] + slope ** 2) - np.sqrt(n[used])) / alpha
            z[used] += slope - step * now
            n[used] += slope ** 2
    return solve(z, n).astype(np.float32)


def fit_temperature(scores: np.ndarray, label: np.ndarray) -> float:
    """The temperature with the least log loss."""
    if not len(label):
        return 1.0
    choices = np.geomspace(0.02, 5, 60)
    loss = [-np.log(softmax(scores / t)[np.arange(len(label)), label] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def _counts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, **CHUNK):
        counts = gram_counts(chunk.column("text"))
        used = [np.flatnonzero(row).astype(np.uint16) for row in counts]
        yield pa.record_batch([
            chunk.column("doc_id"), chunk.column("lang"), pa.array([u.tobytes() for u in used], pa.binary()),
            pa.array([row[u].tobytes() for row, u in zip(counts, used)], pa.binary())], ["doc_id", "lang", "used", "counts"])


def fit_language_model(documents: DataFrame, limit: int = TRAINING_DOCUMENTS) -> LanguageModel | None:
    """Learn from ``text`` and non-null ``lang`` of the documents; None if there are none.

    Frequencies come from all of them, weights from at most ``limit``, one in five of
    which serves to fit the temperature.
    """
    known = documents.where("lang is not null and text is not null")
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    last = known.select("doc_id").orderBy(*order).limit(limit).agg(
        F.max(F.struct(order[0].alias("h"), "doc_id")).alias("last")).first().last
    if last is None:
        return None
    chosen = (order[0] < last.h) | ((order[0] == last.h) & (F.col("doc_id") <= last.doc_id))
    sample = known.where(chosen).select("doc_id", "text", "lang")
    rows = sample.mapInArrow(_counts_of, "doc_id long, lang string, used binary, counts binary").toArrow().sort_by("doc_id")
    languages = sorted(set(rows["lang"].to_pylist()))
    label = np.searchsorted(languages, rows["lang"].to_pylist())
    counts = np.zeros((rows.num_rows, FEATURES), np.float32)
    for row, used, values in zip(counts, rows["used"].to_pylist(), rows["counts"].to_pylist()):
        row[np.frombuffer(used, np.uint16)] = np.frombuffer(values, np.float32)
    model = LanguageModel(languages, inverse_frequencies(known), np.zeros((FEATURES, len(languages)), np.float32))
    for at in range(0, len(counts), 512):
        counts[at:at + 512] = model.features(counts[at:at + 512])
    aside = np.arange(len(counts)) % 5 == 4
    model.weights = follow_the_leader(counts[~aside], label[~aside], len(languages))
    model.temperature = fit_temperature(counts[aside] @ model.weights, label[aside])
    return model


def identify_language(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The columns of ``documents`` with ``lang_pred`` and its probability ``score``.

    Texts that are null or have no letter, and all texts without a model, are ``und``
    with score 0.  Columns of these two names are replaced.
    """
    documents = documents.drop("lang_pred", "score")
    if model is None:
        return documents.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    names = np.array(model.languages, object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, **CHUNK):
            column = chunk.column("text")
            chance = model.probabilities(model.features(gram_counts(column)))
            known = has_letter(column)
            yield (chunk.append_column("lang_pred", pa.array(np.where(known, names[chance.argmax(1)], UNKNOWN), pa.string()))
                   .append_column("score", pa.array(np.where(known, chance.max(1), 0).astype(np.float64))))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(run, f"{schema}, lang_pred string, score double")


def identified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language of the whole ``documents`` table, learned from three quarters of it."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_language_model(documents.where(~held_out()))
    return identify_language(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
