"""Near-duplicate vectors by an inverted multi-index.

Each half of a unit vector has a codebook of its own; the pair of nearest codes is the
vector's cell in a product grid.  A vector visits cells in order of distance, nearest
pairs of codes first (multi-sequence traversal), and is compared in double precision
with the vectors that live there.  How many cells it takes to meet nearly all links
is measured on a sample of vectors that is compared with all others.  Every linked
vector of the sample weighs the same, so a large group does not outweigh small ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from questlog.llm.buckets import bucket_count, pack, unpack
from questlog.llm.components import connected_components
from questlog.llm.staging import Scratch

LINK_COSINE = 0.95
SAMPLE = 8192             # vectors that train the codebooks and measure how far to search
LEAST_LINKED = 500        # of these, to measure by their own links alone
CELL_VECTORS = 32         # aimed at in a cell
MAX_CODES = 512
TARGET_RECALL = 0.999     # of the links of a vector, on average
BLOCK = 1024


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def distances(x: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (x ** 2).sum(1, keepdims=True) - 2 * x @ codes.T + (codes ** 2).sum(1)


def train_codes(x: np.ndarray, count: int, steps: int = 12, seed: int = 3) -> np.ndarray:
    """Distinct k-means centres; codes that lose all their vectors stay where they were."""
    codes = x[np.random.default_rng(seed).choice(len(x), min(count, len(x)), replace=False)]
    for _ in range(steps):
        near = distances(x, codes).argmin(1)
        size = np.bincount(near, minlength=len(codes))
        total = np.zeros_like(codes)
        np.add.at(total, near, x)
        codes = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], codes)
    return np.unique(codes, axis=0)


class MultiIndex:
    """Two codebooks and the order in which a vector visits their grid of cells."""

    def __init__(self, left: np.ndarray, right: np.ndarray):
        self.left, self.right, self.visits = left, right, 1

    def cells(self, x: np.ndarray, visits: int) -> np.ndarray:
        """The nearest cells of every vector, in order of distance.

        The n nearest pairs of codes lie among pairs (i, j) with (i + 1) * (j + 1) <= n
        in the two sorted lists, so only these are ranked.
        """
        half = self.left.shape[1]
        near = [distances(part, codes) for part, codes in ((x[:, :half], self.left), (x[:, half:], self.right))]
        order = [np.argsort(d, axis=1, kind="stable") for d in near]
        i, j = np.divmod(np.arange(len(self.left) * len(self.right)), len(self.right))
        keep = (i + 1) * (j + 1) <= visits
        i, j = i[keep], j[keep]
        a, b = (np.take_along_axis(d, o, 1) for d, o in zip(near, order))
        best = np.argsort(a[:, i] + b[:, j], axis=1, kind="stable")[:, :visits]
        return (np.take_along_axis(order[0], i[best], 1) * len(self.right) + np.take_along_axis(order[1], j[best], 1))

    def ranks(self, x: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """How many cells each vector visits before the one given for it."""
        half = self.left.shape[1]
        a, b = distances(x[:, :half], self.left), np.sort(distances(x[:, half:], self.right), axis=1)
        i, j = np.divmod(cells, len(self.right))
        row = np.arange(len(x))
        reach = a[row, i] + distances(x[:, half:], self.right)[row, j] - 1e-12
        return np.array([np.searchsorted(q, d - p).sum() for p, q, d in zip(a, b, reach)], np.int64)


def read_vectors(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def nearest_strangers(x: np.ndarray, seed: int = 4) -> np.ndarray:
    """For each vector, one in a random direction that is only just linked with it."""
    aside = np.random.default_rng(seed).normal(size=x.shape)
    aside = unit(aside - (aside * x).sum(1, keepdims=True) * x)
    return LINK_COSINE * x + np.sqrt(1 - LINK_COSINE ** 2) * aside


def fit_index(vectors: DataFrame, width: int) -> MultiIndex:
    """Codebooks from a sample, and the number of cells to visit from the links of the sample."""
    sample = vectors.orderBy(F.xxhash64("first_id"), "first_id").limit(SAMPLE).select("first_id", "embedding").toArrow()
    x = unit(read_vectors(sample["embedding"].combine_chunks(), width))
    probe_ids, probes = sample["first_id"].to_numpy(), x.astype(np.float32)
    codes = int(np.clip(np.sqrt(vectors.count() / CELL_VECTORS), 1, MAX_CODES))
    half = width // 2
    index = MultiIndex(train_codes(x[:, :half], codes), train_codes(x[:, half:], codes))
    all_cells = len(index.left) * len(index.right)

    def linked_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                y = unit(read_vectors(part.column("embedding"), width))
                other, probe = np.nonzero(y.astype(np.float32) @ probes.T >= LINK_COSINE)
                apart = part.column("first_id").to_numpy()[other] != probe_ids[probe]
                pairs, links = np.unique(probe[apart] * all_cells + index.cells(y, 1)[other[apart], 0], return_counts=True)
                yield pa.record_batch([pa.array(pairs // all_cells), pa.array(pairs % all_cells), pa.array(links)],
                                      ["probe", "cell", "links"])

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                rank = index.ranks(x[part.column("probe").to_numpy()], part.column("cell").to_numpy())
                yield pa.record_batch([pa.array(rank), part.column("weight")], ["rank", "weight"])

    links = vectors.select("first_id", "embedding").mapInArrow(linked_cells, "probe long, cell long, links long").groupBy(
        "probe", "cell").agg(F.sum("links").alias("links"))
    weight = F.col("links") / F.sum("links").over(Window.partitionBy("probe"))
    found = links.select("probe", "cell", weight.alias("weight")).mapInArrow(ranked, "rank long, weight double").groupBy(
        "rank").agg(F.sum("weight").alias("weight")).collect()
    reached = np.bincount([r.rank for r in found], [r.weight for r in found], minlength=all_cells)
    if reached.sum() < LEAST_LINKED:
        reached += np.bincount(index.ranks(x, index.cells(nearest_strangers(x), 1)[:, 0]), minlength=all_cells)
    reached = np.cumsum(reached)
    index.visits = min(all_cells, 2 * int(np.searchsorted(reached, TARGET_RECALL * reached[-1])) + 4)
    return index


def visit_cells(index: MultiIndex, width: int, buckets: int):
    """Task that sends every vector to its own cell and to those it visits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                raw = np.ascontiguousarray(read_vectors(part.column("embedding"), width))
                cells = index.cells(unit(raw), index.visits)
                row = np.repeat(np.arange(len(raw)), cells.shape[1])
                packed = raw.view(f"V{raw.itemsize * width}").ravel()
                home = np.repeat(cells[:, 0], cells.shape[1])
                cells = cells.ravel()
                yield pack(cells.astype(np.uint64), buckets, cell=cells, id=part.column("first_id").to_numpy()[row],
                           n=part.column("n").to_numpy()[row], home=home, vector=packed[row])

    return run


def unreturned(linked: np.ndarray, homes: np.ndarray, visited: np.ndarray) -> np.ndarray:
    """Links of guests (rows) with residents (columns) that do not visit the guest's home in turn."""
    places, place = np.unique(homes, return_inverse=True)
    at = np.minimum(np.searchsorted(places, visited), len(places) - 1)
    resident, n = np.nonzero(places[at] == visited)
    returned = np.zeros((len(places), len(visited)), bool)
    returned[at[resident, n], resident] = True
    return linked & ~returned[place]


def compare_cells(index: MultiIndex, kind: np.dtype, width: int):
    """Bucket task: links of each cell, counted for both vectors, and a few that connect them all.

    A link is met where its first vector visits the second, and again where the second
    visits the first.  Each visitor counts its own; a resident counts those it does not
    meet on its own visits.
    """

    def run(table: pa.Table) -> pa.Table:
        cell, ids, n, home = (unpack(table[c], np.int64) for c in ("cell", "id", "n", "home"))
        x = unit(unpack(table["vector"], kind).reshape(-1, width))
        order = np.argsort(cell, kind="stable")
        out = []
        for rows in np.split(order, np.flatnonzero(np.diff(cell[order])) + 1):
            own = rows[home[rows] == cell[rows]]
            visited, met = None, np.zeros(len(own), np.int64)
            for at in range(0, len(rows) if len(own) else 0, BLOCK):
                guests = rows[at:at + BLOCK]
                linked = x[guests] @ x[own].T >= LINK_COSINE
                linked |= ids[guests][:, None] == ids[own]
                foreign = (home[guests] != cell[guests]) & linked.any(1)
                if foreign.any():
                    if visited is None:
                        visited = np.concatenate([index.cells(x[own[k:k + BLOCK]], index.visits)
                                                  for k in range(0, len(own), BLOCK)])
                    met += n[guests[foreign]] @ unreturned(linked[foreign], home[guests[foreign]], visited)
                part, mine = ids[guests], ids[own]
                while True:       # the smallest id that links reach within the cell
                    low = np.where(linked, part[:, None], np.iinfo(np.int64).max).min(0)
                    low = np.minimum(mine, low)
                    new = np.minimum(part, np.where(linked, low, np.iinfo(np.int64).max).min(1))
                    if (new == part).all() and (low == mine).all():
                        break
                    part, mine = new, low
                out.append((ids[guests], part, linked @ n[own]))
                out.append((ids[own], mine, np.zeros(len(own), np.int64)))
            out.append((ids[own], ids[own], met))
        a, b, links = (np.concatenate(c) for c in zip(*out)) if out else [np.zeros(0, np.int64)] * 3
        keep = (links > 0) | (a != b)
        return pa.table([pa.array(a[keep]), pa.array(b[keep]), pa.array(links[keep])], ["a", "b", "links"])

    return run


def links_of_equal_length(vectors: DataFrame, width: int, kind: str) -> DataFrame:
    """Links of distinct vectors (``first_id``, ``embedding``, ``n``), and pairs that connect them: a, b, links."""
    index, buckets = fit_index(vectors, width), bucket_count(vectors.sparkSession)
    columns = "bucket int, cell binary, id binary, n binary, home binary, vector binary"
    return vectors.mapInArrow(visit_cells(index, width, buckets), columns).groupBy("bucket").applyInArrow(
        compare_cells(index, np.dtype(np.float64 if kind == "double" else np.float32), width), "a long, b long, links long")


def link_vectors(embeddings: DataFrame) -> DataFrame:
    """Links and groups of vectors whose cosine is at least 0.95.

    Reads ``vec_id`` and ``embedding``.  Returns per row ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (smallest id reachable by links) and
    ``kept``, true for that vector.  Equal vectors are compared once and count as often
    as they occur.  Vectors that are null, empty or zero, hold a null or non-finite
    value link with nothing, and so do vectors of different lengths.  Each length that
    occurs has an index of its own, so a table should hold few of them.
    """
    spark = embeddings.sparkSession
    scratch = Scratch(spark, "embedding-links")
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    kind = "double" if rows.schema["embedding"].dataType.elementType.simpleString() == "double" else "float"
    rows = rows.withColumn("embedding", F.col("embedding").cast(f"array<{kind}>"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = finite & F.exists("embedding", lambda v: v != 0)
    classes = scratch.stage(rows.where("vec_id is not null").where(usable).groupBy("embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("n")), "vectors")
    found = spark.createDataFrame([], "a long, b long, links long")
    for (width,) in classes.select(F.size("embedding")).distinct().collect():
        part = classes.where(F.size("embedding") == width)
        if width == 1:      # an index needs two halves
            part = part.withColumn("embedding", F.array_append("embedding", F.lit(0).cast(kind)))
        found = found.union(scratch.stage(links_of_equal_length(part, max(width, 2), kind), f"links-{width}"))
    counts = found.groupBy(F.col("a").alias("first_id")).agg((F.sum("links") - 1).alias("n_links"))
    parts = connected_components(found.select("a", "b"), scratch).withColumnRenamed("node", "first_id")
    known = classes.join(counts, "first_id").join(parts, "first_id", "left").select(
        "embedding", "n_links", F.coalesce("component", "first_id").alias("root"))
    component = F.coalesce("root", "vec_id")
    return rows.join(known, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links within the whole ``embeddings`` table."""
    return link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
