"""Packing documents into training sequences of several permitted lengths.

Best fit over bins of variable capacity: pieces go, longest first, to the open bin
with the least room that still holds them.  Where none does, a bin is opened in the
permitted length that costs least for the words it is likely to carry, judged by the
pieces still to come.  In the end every bin shrinks to the shortest permitted length
that holds its contents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.llm.staging import Scratch

LENGTHS = (512, 1024, 2048, 4096)
SEQUENCE_COST = 32       # of one more sequence, in words of padding
SHARD_WORDS = 500_000    # packed together in one task


def fit_pieces(sizes: np.ndarray, lengths: Sequence[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin, offset and bin length of every piece; no piece is longer than the last length."""
    lengths = np.array(sorted(lengths))
    order = np.argsort(-sizes, kind="stable")
    to_come = np.append(np.cumsum(sizes[order][::-1])[::-1], 0)
    ascending = -sizes[order]
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    filled, capacity = [], []
    by_room: dict[int, list[int]] = {}
    rooms = 0                                  # bit r: some open bin has room r
    for k, i in enumerate(order):
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            options = lengths[lengths >= size]
            later = np.maximum(np.searchsorted(ascending, size - options), k + 1)
            carried = size + np.minimum(options - size, to_come[later])
            room = int(options[np.argmin((options + SEQUENCE_COST) / np.maximum(carried, 1))])
            chosen = len(filled)
            filled.append(0)
            capacity.append(room)
        bins[i], offsets[i] = chosen, filled[chosen]
        filled[chosen] += size
        left = room - size
        if left:
            by_room.setdefault(left, []).append(chosen)
            rooms |= 1 << left
    final = lengths[np.searchsorted(lengths, np.array(filled, np.int64))] if filled else np.zeros(0, np.int64)
    return bins, offsets, final[bins] if filled else final


def pack_sequences(documents: DataFrame, size: str | None = None, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """Place every document in training sequences.

    ``size`` names the column with each document's length in tokens; without it the
    words of ``text`` are counted.  Documents longer than the longest sequence are cut.
    Returns one row per piece: ``doc_id``, ``start`` and ``length`` of the piece in its
    document, ``sequence_id``, ``sequence_length`` and the piece's ``offset`` in it.
    Null and empty texts have one piece of length 0 in no sequence.  Repeated rows are
    placed separately.
    """
    scratch = Scratch(documents.sparkSession, "packing")
    count = F.col(size) if size else F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    longest = max(lengths)
    sized = documents.select("doc_id", F.greatest(F.coalesce(count, F.lit(0)), F.lit(0)).cast("long").alias("n"))
    pieces = sized.select("doc_id", "n", F.explode(F.expr(f"sequence(0L, greatest(n - 1, 0L), {longest}L)")).alias("start"))
    pieces = scratch.stage(pieces.select("doc_id", "start", F.least(F.col("n") - F.col("start"), F.lit(longest)).alias("length")),
                           "pieces")
    shards = -(-(pieces.agg(F.sum("length")).first()[0] or 0) // SHARD_WORDS) or 1

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("length", "ascending")])
        bins, offsets, final = fit_pieces(table["length"].to_numpy(), lengths)
        shard = table["shard"].to_numpy()
        return pa.table([table["doc_id"], table["start"], table["length"], pa.array((shard << 32) + bins),
                         pa.array(final.astype(np.int32)), pa.array(offsets.astype(np.int32))],
                        ["doc_id", "start", "length", "sequence_id", "sequence_length", "offset"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    placed = pieces.where("length > 0").withColumn("shard", F.pmod(F.xxhash64("doc_id", "start"), F.lit(shards))).groupBy(
        "shard").applyInArrow(place, f"doc_id {kind}, start long, length long, sequence_id long, sequence_length int, offset int")
    return placed.unionByName(pieces.where("length = 0"), allowMissingColumns=True)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of the whole ``documents`` table."""
    return pack_sequences(spark.read.parquet(f"{folder}/documents.parquet"))
