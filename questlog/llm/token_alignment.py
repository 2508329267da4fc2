"""Alignment of the tokens that two tokenizers cut the same texts into.

Both tokenizers cover a text byte for byte, so their tokens fall into groups between the
places where a token of each ends.  Most groups hold one token of each side.  The walk
over the two arrays of ends therefore compares whole stretches at the current index
shift, twice as many ends each time, and jumps over them; only where the ends part is
a group resolved token by token, which sets the shift for the next stretch.

Tokens of one group are linked.  How many documents link two token ids tells which
tokens of the vocabularies stand for each other.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.llm.staging import Scratch
from questlog.llm.words import ranges, text_chunks

ID_BITS = 23                    # of a token id: at most seven digits; two ids and a row of a chunk fit in 63 bits
CHUNK_BYTES, CHUNK_ROWS = 1 << 19, 4096
PROBE = 64                      # bytes of ends compared first
WIDE_GROUP = 4096               # links, above which a group's repeated ids are counted first
KNOWN_WORDS = 1 << 17           # kept with their ids between chunks of texts
FREQUENT_PAIRS = 1 << 20        # at most so many pair counts are sent to every executor

# How byte-level vocabularies split a text before merging, and the bytes they print as themselves.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PRINTED_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def digits_of(count: int) -> np.ndarray:
    """Decimal digits of every id below ``count`` as bytes of one number; the highest byte is free for a mark."""
    return np.frombuffer(b"".join(str(i).encode().ljust(8, b"\0") for i in range(count)), np.uint64)


class ByteLevelTokenizer:
    """A byte-level BPE vocabulary, given as the content of its JSON file.

    Ids rise in merge order, as ranks do.  Special tokens are left out, so their strings in a text are plain text.
    """

    def __init__(self, vocabulary: bytes):
        content = json.loads(vocabulary)
        special = {token["content"] for token in content["added_tokens"]}
        others = [b for b in range(256) if b not in PRINTED_BYTES]
        byte_of = {chr(b): b for b in PRINTED_BYTES} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(map(byte_of.__getitem__, token)): rank
                 for token, rank in content["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[list(ranks.values())] = list(map(len, ranks))

    def encode_all(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of a space and each text.  Every byte has a token, so they always restore it."""
        return (self.encoding.encode_to_numpy(" " + text).astype(np.int64) for text in texts)


class PieceTokenizer:
    """A sentence-piece model, given as its file's content; it puts a space before a text itself.

    No piece joins a space to a character before it, so texts are encoded word by word,
    and words seen before are looked up.  A space that ends a text leaves an empty word,
    which the model would give no token; its token is the space itself.
    """

    CUT = re.compile(r"(?<=[^ ]) ")     # spaces in a row stay with the word after them

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes = [bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("\u2581", " ").encode()
                      for i in range(self.model.get_piece_size()) for piece in [self.model.id_to_piece(i)]]
        self.lengths = np.array(list(map(len, self.bytes)), np.int64)
        self.space = self.model.piece_to_id("\u2581")
        self.known = {}

    def words(self, text: str) -> list[str]:
        words = text.split(" ")
        return words if "" not in words else self.CUT.split(text)

    def encode_all(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each text; none where they do not restore a space and the text."""
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        cut = list(map(self.words, texts))
        new = list(set(chain.from_iterable(cut)) - self.known.keys())
        for word, ids in zip(new, self.model.encode(new, num_threads=1)):
            ids = ids or [self.space]
            restored = b"".join(map(self.bytes.__getitem__, ids)) == b" " + word.encode()
            self.known[word] = array("i", ids).tobytes() if restored else None
        for words in cut:
            ids = list(map(self.known.__getitem__, words))
            yield np.frombuffer(b"" if None in ids else b"".join(ids), np.int32).astype(np.int64)


def group_stops(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index after the last token of each group, for both sides; the last ends are equal."""
    # ends of no token close both sides, so that no stretch runs past them
    a, b = (np.append(ends, mark).astype(np.int32).tobytes() for ends, mark in ((ends_a, -1), (ends_b, -2)))
    list_a, list_b = ends_a.tolist(), ends_b.tolist()
    runs, groups, i, j = [], [], 0, 0
    while True:
        at, other, width = 4 * i, 4 * j, PROBE
        while a[at:at + width] == b[other:other + width]:
            at, other, width = at + width, other + width, 2 * width
        differ = int.from_bytes(a[at:at + width], "little") ^ int.from_bytes(b[other:other + width], "little")
        run = (at + ((differ & -differ).bit_length() - 1) // 8) // 4 - i
        runs.append((i, j, run))
        i, j = i + run, j + run
        if i == len(list_a):
            break
        end_a, end_b = list_a[i], list_b[j]
        while end_a != end_b:
            if end_a < end_b:
                i += 1
                end_a = list_a[i]
            else:
                j += 1
                end_b = list_b[j]
        i, j = i + 1, j + 1
        groups.append((i, j))
    first_a, first_b, run = np.array(runs).T
    inside = ranges(run) + 1
    return tuple(np.sort(np.concatenate([np.repeat(first, run) + inside, np.array([g[side] for g in groups], np.int64)]))
                 for side, first in enumerate((first_a, first_b)))


def group_text(ids_a: np.ndarray, ids_b: np.ndarray, stops_a: np.ndarray, stops_b: np.ndarray, digits: np.ndarray) -> str:
    """The groups as text: ids of a group joined by commas, its sides by a bar, groups by semicolons."""
    out = np.empty(len(ids_a) + len(ids_b), np.uint64)
    for ids, stops, before, mark in ((ids_a, stops_a, np.append(0, stops_b[:-1]), "|"), (ids_b, stops_b, stops_a, ";")):
        place = np.arange(len(ids)) + np.repeat(before, np.diff(stops, prepend=0))
        marks = np.full(len(ids), ord(","), np.uint64)
        marks[stops - 1] = ord(mark)
        out[place] = digits[ids] | marks << np.uint64(56)
    return out.tobytes().translate(None, b"\0")[:-1].decode()


def group_links(ids_a: np.ndarray, ids_b: np.ndarray, stops_a: np.ndarray, stops_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Linked id pairs, as one number each, and how often; a pair may appear several times."""
    first_a, size_a, size_b = np.append(0, stops_a[:-1]), np.diff(stops_a, prepend=0), np.diff(stops_b, prepend=0)
    first_b, links = stops_b - size_b, size_a * size_b
    single, narrow = links == 1, np.flatnonzero((links > 1) & (links <= WIDE_GROUP))
    place, group = ranges(links[narrow]), np.repeat(narrow, links[narrow])
    pairs = [ids_a[first_a[single]] << ID_BITS | ids_b[first_b[single]],
             ids_a[first_a[group] + place // size_b[group]] << ID_BITS | ids_b[first_b[group] + place % size_b[group]]]
    times = [np.ones(len(pairs[0]) + len(pairs[1]), np.int64)]
    for g in np.flatnonzero(links > WIDE_GROUP):
        a, times_a = np.unique(ids_a[first_a[g]:stops_a[g]], return_counts=True)
        b, times_b = np.unique(ids_b[first_b[g]:stops_b[g]], return_counts=True)
        pairs.append((a[:, None] << ID_BITS | b).ravel())
        times.append(np.outer(times_a, times_b).ravel())
    return np.concatenate(pairs), np.concatenate(times)


def align_documents(documents: DataFrame, byte_level_file: str, piece_file: str, text: str = "text") -> DataFrame:
    """Align the tokens of every text, keeping all columns but the text.

    Adds ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of tokens within a
    group), ``groups`` (see ``group_text``) and ``links``: the distinct linked id pairs as
    arrays ``a`` and ``b`` with the number of their links, ``times``.  A text that is null,
    empty, or not restored byte for byte by either tokenizer has no tokens: zeros, no
    groups, no links.  Columns of these names are replaced.  Repeated rows are aligned each by itself.
    """
    with open(byte_level_file, "rb") as a, open(piece_file, "rb") as b:
        files = a.read(), b.read()
    added = {"n_a": "bigint", "n_b": "bigint", "n_groups": "bigint", "n_links": "bigint", "groups": "string",
             "a": "array<int>", "b": "array<int>", "times": "array<bigint>"}
    kept = [c for c in documents.columns if c != text and c not in added]
    schema = ", ".join([*(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in kept),
                        *(f"{c} {t}" for c, t in added.items())])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer_a, tokenizer_b = ByteLevelTokenizer(files[0]), PieceTokenizer(files[1])
        digits = digits_of(max(len(tokenizer_a.lengths), len(tokenizer_b.lengths)))
        for batch in text_chunks(batches, text, CHUNK_BYTES, CHUNK_ROWS):
            counts, groups = np.zeros((4, batch.num_rows), np.int64), [""] * batch.num_rows
            pairs, times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            texts = batch.column(text).fill_null("").to_pylist()
            for row, a, b in zip(range(len(texts)), tokenizer_a.encode_all(texts), tokenizer_b.encode_all(texts)):
                if not texts[row] or not len(b):
                    continue
                stops = group_stops(tokenizer_a.lengths[a].cumsum(), tokenizer_b.lengths[b].cumsum())
                linked, often = group_links(a, b, *stops)
                counts[:, row] = len(a), len(b), len(stops[0]), often.sum()
                groups[row] = group_text(a, b, *stops, digits)
                pairs.append(linked | row << 2 * ID_BITS)
                times.append(often)
            keys, times = np.concatenate(pairs), np.concatenate(times)
            order = np.argsort(keys, kind="stable")
            keys, times = keys[order], times[order]
            begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
            keys, times = keys[begins], np.add.reduceat(times, begins) if len(begins) else times
            offsets = pa.array(np.searchsorted(keys, np.arange(batch.num_rows + 1) << 2 * ID_BITS), pa.int32())
            mask = (1 << ID_BITS) - 1
            lists = [(keys >> ID_BITS & mask).astype(np.int32), (keys & mask).astype(np.int32), times]
            yield pa.record_batch([*(batch.column(c) for c in kept), *map(pa.array, counts), pa.array(groups, pa.string()),
                                   *(pa.ListArray.from_arrays(offsets, pa.array(x)) for x in lists)], [*kept, *added])

    return documents.select(text, *kept).mapInArrow(align, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Linked id pairs: ``pair`` (both ids as one number), ``documents`` that link them, and ``best``.

    ``best`` marks the pairs, ties included, that most documents link among those with the same first id.
    """
    pair = F.shiftleft(F.col("l.a").cast("bigint"), ID_BITS).bitwiseOR(F.col("l.b").cast("bigint"))
    counts = (aligned.select(F.explode(F.arrays_zip("a", "b")).alias("l")).groupBy(pair.alias("pair"))
              .agg(F.count("*").alias("documents")))
    first = F.shiftright("pair", ID_BITS)
    most = counts.groupBy(first.alias("first")).agg(F.max("documents").alias("most"))
    return counts.join(most, first == F.col("first")).select(
        "pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def count_links(aligned: DataFrame, counts: DataFrame, row: str) -> DataFrame:
    """Per row id with links: ``n_best``, its links of best pairs, and ``count_sum``, the documents of all its links' pairs.

    Pairs linked in many documents would gather a large part of all links in a few tasks.
    Their counts go to every executor instead: among pairs in at least every n-th part of
    all links there can be no more than n, which bounds what is sent.  The others are joined by shuffle.
    """
    pair = F.shiftleft(F.col("l.a").cast("bigint"), ID_BITS).bitwiseOR(F.col("l.b").cast("bigint"))
    links = aligned.select(row, F.explode(F.arrays_zip("a", "b", "times")).alias("l")).select(
        row, pair.alias("pair"), F.col("l.times").alias("times"))
    total = counts.agg(F.sum("documents")).first()[0] or 0
    often = F.col("documents") * FREQUENT_PAIRS >= total
    frequent = F.broadcast(counts.where(often))
    rare = links.join(frequent, "pair", "left_anti").join(counts.where(~often), "pair")
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("documents")).alias("count_sum")]
    found = [part.groupBy(row).agg(*sums) for part in (links.join(frequent, "pair"), rare)]
    return found[0].union(found[1]).groupBy(row).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def aligned_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of every document's byte-level BPE and sentence-piece tokens, with corpus-wide counts of their links."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    scratch = Scratch(spark, "token-alignment")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    aligned = align_documents(documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"),
                              f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = scratch.stage(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    counts = scratch.stage(pair_counts(aligned), "counts")
    counted = count_links(aligned, counts, "row")
    return aligned.join(counted, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
