"""Document quality learned from labelled documents, by attention over passages.

A document is a bag of passages of up to 50 words, of which few may decide whether
it is good: half a page of menu entries spoils an article.  Every passage is encoded
from how its characters follow each other and how much it repeats; gated attention
weighs the passages, and the weighted sum gives the score.  Only documents carry
labels; which passages matter is learned (multiple-instance learning).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.llm.words import MIX_A, hash_runs, hash_words, ranges, run_starts, split_words, text_chunks

PASSAGE_WORDS = 50
TRAINING_DOCUMENTS = 6000      # labelled documents to learn from, chosen by a hash of their id
KEEP_SCORE = 0.7
HIDDEN, GATES = 24, 12

# Kinds of bytes: other, lower case, upper case, digit, space, newline, sentence end,
# comma-like, quotes and brackets, symbols, bars and angles, first byte of a non-ASCII
# character, its further bytes.
KINDS = 13
KIND = np.zeros(256, np.int64)
for number, members in enumerate([
        b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r",
        b".!?", b",;:-'", b"\"()[]{}", b"#*$%&@+=~^_/\\", b"|<>", bytes(range(0xC0, 0x100)),
        bytes(range(0x80, 0xC0))], 1):
    KIND[list(members)] = number
FEATURES = KINDS * KINDS + 4


def passage_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the index of each text's first one.

    A text without words has one passage, whose features are all zero.
    """
    words = split_words(column)
    counts = words.counts
    passages = np.maximum(-(-counts // PASSAGE_WORDS), 1)
    first = np.append(0, np.cumsum(passages))
    out = np.zeros((first[-1], FEATURES), np.float32)
    if not len(words.starts):
        return out, first
    row = np.repeat(np.arange(len(counts)), counts)
    passage = first[row] + ranges(counts) // PASSAGE_WORDS
    n_words = np.bincount(passage, minlength=len(out))
    begin = np.flatnonzero(np.append(True, passage[1:] != passage[:-1]))
    filled = passage[begin]
    stops = words.ends[np.append(begin[1:], len(passage)) - 1]
    length = stops - words.starts[begin]
    at = np.repeat(words.starts[begin], length) + ranges(length)
    kind = KIND[words.data[at]]
    before = np.append(0, kind[:-1])
    before[length.cumsum() - length] = 0    # a passage does not depend on what stands before it
    pairs = before * KINDS + kind
    owner = np.repeat(np.arange(len(begin)), length)
    table = np.bincount(owner * KINDS * KINDS + pairs, minlength=len(begin) * KINDS * KINDS)
    out[filled, :KINDS * KINDS] = table.reshape(len(begin), -1) / length[:, None]

    hashes = hash_words(words) + row.astype(np.uint64) * MIX_A
    runs = run_starts(words, 3)
    repeated_runs = np.zeros(len(words.starts))
    repeated_runs[runs] = _repeated(hash_runs(hashes, 3)[runs])
    for i, values in enumerate([words.ends - words.starts, 10 * _repeated(hashes), 10 * repeated_runs]):
        out[filled, KINDS * KINDS + i] = np.bincount(passage, values, len(out))[filled] / n_words[filled] / 10
    out[filled, -1] = n_words[filled] / PASSAGE_WORDS
    return out, first


def _repeated(hashes: np.ndarray) -> np.ndarray:
    """1 for values that occur more than once."""
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    out = np.zeros(len(hashes))
    out[order[1:]] = same
    out[order[:-1]] = np.maximum(out[order[:-1]], same)
    return out


class AttentionModel:
    """Passage encoder, gated attention and document score; trained with Adam."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, prior: float, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.mean, self.scale = mean, scale
        self.weights = {
            "encode": draw.normal(0, 1 / np.sqrt(FEATURES), (FEATURES, HIDDEN)), "shift": np.zeros(HIDDEN),
            "value": draw.normal(0, 0.2, (HIDDEN, GATES)), "gate": draw.normal(0, 0.2, (HIDDEN, GATES)),
            "attend": draw.normal(0, 0.2, GATES), "score": np.zeros(HIDDEN),
            "bias": np.array(np.log(prior / (1 - prior)))}

    def forward(self, features: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w, doc = self.weights, np.repeat(np.arange(len(first) - 1), np.diff(first))
        x = np.clip((features - self.mean) / self.scale, -5, 5)
        h = np.tanh(x @ w["encode"] + w["shift"])
        value, gate = np.tanh(h @ w["value"]), 1 / (1 + np.exp(-h @ w["gate"]))
        raw = (value * gate) @ w["attend"]
        weight = np.exp(raw - np.maximum.reduceat(raw, first[:-1])[doc])
        weight /= np.add.reduceat(weight, first[:-1])[doc]
        bag = np.add.reduceat(weight[:, None] * h, first[:-1])
        score = 1 / (1 + np.exp(-(bag @ w["score"] + w["bias"])))
        return {"doc": doc, "x": x, "h": h, "value": value, "gate": gate, "weight": weight, "bag": bag, "score": score}

    def gradients(self, features: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self.forward(features, first)
        miss = (f["score"] - label) / len(label)
        to_bag = np.outer(miss, w["score"])[f["doc"]]
        to_weight = (f["h"] * to_bag).sum(1)
        mean = np.add.reduceat(f["weight"] * to_weight, first[:-1])[f["doc"]]
        to_raw = f["weight"] * (to_weight - mean)
        both = np.outer(to_raw, w["attend"])
        to_value = both * f["gate"] * (1 - f["value"] ** 2)
        to_gate = both * f["value"] * f["gate"] * (1 - f["gate"])
        to_h = f["weight"][:, None] * to_bag + to_value @ w["value"].T + to_gate @ w["gate"].T
        to_h *= 1 - f["h"] ** 2
        return {"encode": f["x"].T @ to_h, "shift": to_h.sum(0), "value": f["h"].T @ to_value,
                "gate": f["h"].T @ to_gate, "attend": (f["value"] * f["gate"]).T @ to_raw,
                "score": f["bag"].T @ miss, "bias": miss.sum()}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 30, batch: int = 64,
            rate: float = 0.005, decay: float = 1e-4, seed: int = 7) -> None:
        draw, step = np.random.default_rng(seed), 0
        first_moment = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second_moment = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for _ in range(epochs):
            order = draw.permutation(len(bags))
            for at in range(0, len(order), batch):
                chosen = order[at:at + batch]
                first = np.append(0, np.cumsum([len(bags[i]) for i in chosen]))
                step += 1
                for name, slope in self.gradients(np.concatenate([bags[i] for i in chosen]), first, labels[chosen]).items():
                    slope = slope + decay * self.weights[name]
                    first_moment[name] = 0.9 * first_moment[name] + 0.1 * slope
                    second_moment[name] = 0.999 * second_moment[name] + 0.001 * slope ** 2
                    self.weights[name] = self.weights[name] - rate * (first_moment[name] / (1 - 0.9 ** step)) / (
                        np.sqrt(second_moment[name] / (1 - 0.999 ** step)) + 1e-8)


def _features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        features, first = passage_features(chunk.column("text"))
        packed = [features[a:b].astype(np.float32).tobytes() for a, b in zip(first[:-1], first[1:])]
        yield pa.record_batch([chunk.column("doc_id"), chunk.column("quality"), pa.array(packed, pa.binary())],
                              ["doc_id", "quality", "features"])


def fit_quality_model(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> AttentionModel | None:
    """Learn from at most ``limit`` of the labelled documents; None if there is none.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; rows with null are ignored).
    The documents are those of the smallest hashes of their ids, so reruns agree.
    """
    chosen = (labels.where("doc_id is not null and quality in (0, 1)")
              .select("doc_id", F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(limit))
    rows = documents.select("doc_id", "text").join(chosen, "doc_id").mapInArrow(
        _features_of, "doc_id long, quality int, features binary").toArrow().sort_by([("doc_id", "ascending")])
    if not rows.num_rows:
        return None
    bags = [np.frombuffer(f, np.float32).reshape(-1, FEATURES) for f in rows["features"].to_pylist()]
    known = rows["quality"].to_numpy().astype(float)
    everything = np.concatenate(bags)
    model = AttentionModel(everything.mean(0), everything.std(0) + 1e-3, float(np.clip(known.mean(), 0.01, 0.99)))
    model.fit(bags, known)
    return model


def score_quality(documents: DataFrame, model: AttentionModel | None) -> DataFrame:
    """The columns of ``documents`` with ``score``, from 0 to 1; higher is better.

    Null and empty texts are scored as one passage without content.  Without a
    model every document gets 0.5.  A column named ``score`` is replaced.
    """
    documents = documents.drop("score")
    if model is None:
        return documents.withColumn("score", F.lit(0.5))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            score = model.forward(*passage_features(chunk.column("text")))["score"] if chunk.num_rows else np.zeros(0)
            yield chunk.append_column("score", pa.array(score))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(run, f"{schema}, score double")


def held_out() -> Column:
    """Documents that no model learns from: a quarter, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def train_on_tables(spark: SparkSession, folder: str) -> AttentionModel | None:
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return fit_quality_model(documents, labels.where(~held_out()))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the whole ``documents`` table."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = score_quality(documents, train_on_tables(spark, folder))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
