"""Removal of passages that an earlier document already holds.

A passage of at least 13 words that also occurs in a document with a smaller id
is removed.  Repeats are found by seed and extend:

* Every window of 13 words has an anchor, the smallest hash among its four-word
  runs (winnowing).  Equal windows have equal anchors, so only documents that
  share an anchor can share a window; neighbouring windows mostly have the same
  one, which leaves about one anchor for five words.
* Around the anchors that two or more documents hold, a match is extended to
  both sides over all windows with that anchor, and a window counts as repeated
  if its words also start in an earlier document.  Adjacent repeated windows form
  one maximal repeat.

A task settles on its own what its documents repeat from each other and sends
each anchor and window only once, so a passage that a third of all documents
share does not gather in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.llm.buckets import BUCKETS_PER_PARTITION, bucket_count, pack, unpack
from questlog.llm.staging import Scratch
from questlog.llm.words import MIX_A, Words, hash_runs, hash_words, ranges, run_starts, split_words, text_chunks

WINDOW_WORDS = 13
ANCHOR_WORDS = 4
FLUSH_ENTRIES = 2_000_000


def window_anchors(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window, and the window's anchor hash."""
    starts = run_starts(words, WINDOW_WORDS)
    lowest = hash_runs(hashes, ANCHOR_WORDS)
    span, width = WINDOW_WORDS - ANCHOR_WORDS + 1, 1
    while 2 * width <= span:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if len(starts):
        rest = span - width
        lowest = np.minimum(lowest[:len(lowest) - rest], lowest[rest:])
    return starts, lowest[starts]


def first_of_run(*columns: np.ndarray) -> np.ndarray:
    """Whether a row of sorted columns differs from the one before."""
    out = np.ones(len(columns[0]), bool)
    out[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return out


def smallest_doc(code: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For rows sorted by code and document, the first document of each row's code."""
    begin = np.flatnonzero(first_of_run(code))
    return np.repeat(doc[begin], np.diff(np.append(begin, len(code))))


class Entries:
    """Hashed values of a task: (code, document, word position), packed by bucket.

    ``decide`` tells from the rows sorted by code and document which are settled
    within the task; of the rest, only what other tasks need is left open.
    """

    def __init__(self, buckets: int, decide):
        self.buckets, self.decide, self.parts, self.size = buckets, decide, [], 0

    def add(self, code: np.ndarray, doc: np.ndarray, at: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.parts.append((code, doc, at.astype(np.int32)))
        self.size += len(code)
        if self.size >= FLUSH_ENTRIES:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.size:
            code, doc, at = (np.concatenate(c) for c in zip(*self.parts))
            self.parts, self.size = [], 0
            order = np.lexsort((at, doc, code))
            code, doc, at = code[order], doc[order], at[order]
            for settled, keep in enumerate(self.decide(code, doc)):
                spread = doc.view(np.uint64) if settled else code
                # the hash of a settled window is of no more use; zeros cost no space
                hashes = np.zeros_like(code) if settled and self.decide is windows_held_earlier else code
                batch = pack(spread[keep], self.buckets, code=hashes[keep], doc=doc[keep], at=at[keep])
                yield batch.append_column("settled", pa.array(np.full(batch.num_rows, bool(settled))))


ENTRY_COLUMNS = "bucket int, code binary, doc binary, at binary, settled boolean"


def anchors_held_twice(code: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Open: one document for each anchor.  Settled: anchors of two documents or more."""
    other = doc != smallest_doc(code, doc)
    begin = np.flatnonzero(first_of_run(code))
    size = np.diff(np.append(begin, len(code)))
    return first_of_run(code), np.repeat(np.logical_or.reduceat(other, begin), size)


def windows_held_earlier(code: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Open: the windows of the smallest document of each.  Settled: those of the others."""
    other = doc != smallest_doc(code, doc)
    return ~other, other


def decide_open(found, buckets: int):
    """Bucket task: settle the open entries against those of all tasks.

    Returns all settled ones, packed by document: the anchor hashes or the positions.
    """

    def run(table: pa.Table) -> pa.Table:
        parts = []
        for settled in (False, True):
            rows = table.filter(pa.compute.equal(table["settled"], settled))
            code, doc = unpack(rows["code"], np.uint64), unpack(rows["doc"], np.int64)
            at = unpack(rows["at"], np.int32)
            if not settled and len(code):
                order = np.lexsort((at, doc, code))
                code, doc, at = code[order], doc[order], at[order]
                keep = found(code, doc)[1]
                code, doc, at = code[keep], doc[keep], at[keep]
            parts.append((doc, code if found is anchors_held_twice else at))
        doc, value = (np.concatenate(c) for c in zip(*parts))
        return pa.Table.from_batches([pack(doc.view(np.uint64), buckets, doc=doc, value=value)])

    return run


def list_by_document(kind):
    """Bucket task: one row per document with all of its values."""

    def run(table: pa.Table) -> pa.Table:
        doc, value = unpack(table["doc"], np.int64), unpack(table["value"], kind)
        order = np.argsort(doc, kind="stable")
        doc, value = doc[order], value[order]
        begin = np.flatnonzero(first_of_run(doc)) if len(doc) else np.zeros(0, np.int64)
        offsets = (np.append(begin, len(doc)) * value.itemsize).astype(np.int32)
        packed = pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(value)])
        return pa.table([pa.array(doc[begin]), packed], ["doc_id", "found"])

    return run


def settle(entries: DataFrame, found, kind, buckets: int) -> DataFrame:
    """Compare the entries of all tasks: ``doc_id`` and its packed anchors or positions."""
    receivers = buckets // BUCKETS_PER_PARTITION      # one packed row for each task that reads them
    by_document = entries.groupBy("bucket").applyInArrow(
        decide_open(found, receivers), "bucket int, doc binary, value binary")
    return by_document.groupBy("bucket").applyInArrow(list_by_document(kind), "doc_id long, found binary")


def pack_anchors(buckets: int):
    """Task that packs the distinct anchors of its documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = Entries(buckets, anchors_held_twice)
        for chunk in text_chunks(batches):
            words = split_words(chunk.column("text"))
            starts, anchor = window_anchors(words, hash_words(words))
            row = np.searchsorted(words.first, starts, side="right") - 1
            keep = first_of_run(anchor, row)
            yield from entries.add(anchor[keep], chunk.column("doc_id").to_numpy()[row[keep]], np.zeros(keep.sum()))
        yield from entries.flush()

    return run


def pack_windows(buckets: int):
    """Task that packs all windows around the anchors that other documents hold too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = Entries(buckets, windows_held_earlier)
        for chunk in text_chunks(batches):
            words = split_words(chunk.column("text"))
            hashes = hash_words(words)
            starts, anchor = window_anchors(words, hashes)
            row = np.searchsorted(words.first, starts, side="right") - 1
            seeds = [np.frombuffer(s, np.uint64) for s in chunk.column("seeds").to_pylist()]
            owner = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
            near = np.isin(anchor + row.astype(np.uint64) * MIX_A, np.concatenate(seeds) + owner.astype(np.uint64) * MIX_A)
            starts, row = starts[near], row[near]
            window = hash_runs(hashes, WINDOW_WORDS)[starts]
            yield from entries.add(window, chunk.column("doc_id").to_numpy()[row], starts - words.first[row])
        yield from entries.flush()

    return run


def cut_repeats(single_spaces: bool):
    """Task that removes the words of repeated windows and counts them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            column = chunk.column("text")
            words = split_words(column)
            repeats = [np.frombuffer(s or b"", np.int32) for s in chunk.column("repeats").to_pylist()]
            row = np.repeat(np.arange(len(repeats)), [len(r) for r in repeats])
            at = words.first[row] + np.concatenate(repeats)
            at = at[at + WINDOW_WORDS <= words.first[row + 1]]
            cover = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(cover, at, 1)
            np.add.at(cover, at + WINDOW_WORDS, -1)
            gone = np.cumsum(cover[:-1]) > 0
            removed = np.concatenate([[0], np.cumsum(gone)])
            removed = removed[words.first[1:]] - removed[words.first[:-1]]
            if single_spaces:
                text = join_words(words, ~gone)
            else:
                text = [t if not n else _without(t, words, gone, i)
                        for i, (t, n) in enumerate(zip(column.to_pylist(), removed))]
            columns = {n: chunk.column(n) for n in chunk.schema.names if n != "repeats"}
            columns |= {"text": pa.array(text, pa.string()), "n_words": pa.array(words.counts.astype(np.int64)),
                        "n_removed": pa.array(removed)}
            yield pa.record_batch(list(columns.values()), list(columns))

    return run


def join_words(words: Words, keep: np.ndarray) -> list[str]:
    """Each text's kept words, joined by one space."""
    starts, ends = words.starts[keep], words.ends[keep]
    size = ends - starts + 1
    data = np.append(words.data, np.uint8(0x20))
    out = data[np.repeat(starts, size) + ranges(size)]
    stops = np.cumsum(size)
    out[stops - 1] = 0x20
    kept = np.concatenate([[0], np.cumsum(keep)])[words.first]
    at = np.append(0, stops)[kept]
    return [out[a:max(a, b - 1)].tobytes().decode() for a, b in zip(at[:-1], at[1:])]


def _without(text: str, words: Words, gone: np.ndarray, row: int) -> str:
    """The text without the words that go and the space after each."""
    first, last = words.first[row], words.first[row + 1]
    begin = words.starts[first]
    stops = np.append(words.starts[first + 1:last], words.ends[last - 1])
    keep = np.repeat(~gone[first:last], stops - words.starts[first:last])
    return words.data[begin:stops[-1]][keep].tobytes().decode()


def remove_repeats(documents: DataFrame, single_spaces: bool = False) -> DataFrame:
    """Documents without the passages of 13 words or more that an earlier one holds.

    All windows are judged on the texts as given.  Returns the columns of
    ``documents`` with what is left of ``text``, and ``n_words`` and ``n_removed``,
    which replace columns of these names.  Spacing stays, or with
    ``single_spaces`` becomes one space between words.  Null texts have no words
    and become empty only with ``single_spaces``; texts shorter than a window stay
    as they are.  Rows with a null ``doc_id`` neither lose words nor count as
    earlier documents.  Rows that repeat a ``doc_id`` are taken for copies: all
    lose the positions at which one of them repeats an earlier document.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "repeats")
    buckets = bucket_count(spark)
    documents = documents.drop("n_words", "n_removed", "repeats")
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    anchors = texts.mapInArrow(pack_anchors(buckets), ENTRY_COLUMNS)
    seeds = scratch.stage(settle(anchors, anchors_held_twice, np.uint64, buckets).toDF("doc_id", "seeds"), "seeds")
    windows = texts.join(seeds, "doc_id").mapInArrow(pack_windows(buckets), ENTRY_COLUMNS)
    repeats = scratch.stage(settle(windows, windows_held_earlier, np.int32, buckets).toDF("doc_id", "repeats"), "repeats")
    scratch.drop("seeds")

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.join(repeats, "doc_id", "left").select(*documents.columns, "repeats").mapInArrow(
        cut_repeats(single_spaces), f"{schema}, n_words long, n_removed long")


def cleaned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What the removal of repeated passages leaves of the whole ``documents`` table, as digests."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeats(documents, single_spaces=True).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
