"""Near-duplicate documents by the Jaccard similarity of their word shingles.

The join finds every pair of documents that share at least 80 % of their
distinct five-word shingles, without comparing all pairs, by signatures that any
two such documents have in common (PartEnum):

* Documents are banded by set size, each band twice as wide as the one before.
  Two sets of sizes a and b that are similar enough differ in at most
  ``(a + b) / 9`` shingles.
* The shingles' hash domain is cut into equal parts, a number fixed per band,
  and a set's content in a part (small sets: in each pair out of three
  neighbouring parts) is one signature.  Every shingle that differs spoils a
  known number of signatures, so of a known number of them at least one agrees.
* Only that many are kept, those of the fullest parts first: an order that
  depends on the content alone, so both documents keep the common one.

Equal sets are one node throughout.  Nodes that share a signature are compared in
blocks of bounded size by parity sketches, which tell a least number of differing
shingles.  Pairs that pass are compared on the whole sets: first only as many as
connect the nodes of a group, then what passes between components, so large
groups of copies never expand into all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.llm.buckets import bucket_count, pack, unpack
from questlog.llm.components import connected_components
from questlog.llm.staging import Scratch
from questlog.llm.words import MIX_A, hash_runs, hash_words, mix, ranges, run_starts, split_words, text_chunks

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
FLUSH_SIGNATURES = 2_000_000    # of a task, before it packs them
GROUP_BLOCK = 512               # sets compared with as many others in one task
HASH_BITS = 52          # shingle hashes; the other bits number the texts of a chunk
SMALL_SET = 64          # below, signatures span two of three parts
HASH_MASK = np.uint64((1 << HASH_BITS) - 1)
ORDER_BITS = 4          # leading bits of a signature: how full its parts are


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, and where each text's begin.

    A text of fewer than five words has one shingle, its whole word sequence.
    """
    words = split_words(column, lower=True)
    hashes = hash_words(words)
    row = np.repeat(np.arange(len(column)), np.maximum(words.counts - SHINGLE_WORDS + 1, 0))
    rows, values = [row], [hash_runs(hashes, SHINGLE_WORDS)[run_starts(words, SHINGLE_WORDS)]]
    for n in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(words.counts == n)
        rows.append(short)
        values.append(hash_runs(hashes, n)[words.first[short]] + np.uint64(n))
    packed = np.concatenate(rows).astype(np.uint64) << np.uint64(HASH_BITS)
    packed |= np.concatenate(values) >> np.uint64(64 - HASH_BITS)
    packed.sort()
    keep = np.ones(len(packed), bool)
    keep[1:] = packed[1:] != packed[:-1]
    packed = packed[keep]
    bounds = np.arange(len(column) + 1, dtype=np.uint64) << np.uint64(HASH_BITS)
    first = np.searchsorted(packed, bounds[:-1])
    return packed & HASH_MASK, np.append(first, len(packed))


def set_sums(values: np.ndarray, first: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit fingerprint of each set, as signed integers; 0 for empty sets."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(values + np.uint64(seed)), dtype=np.uint64)])
    return (total[first[1:]] - total[first[:-1]]).view(np.int64)


def signatures(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of every set: (index of the set, signature)."""
    sizes = np.diff(first)
    sets = np.flatnonzero(sizes)
    bands = np.floor(np.log2(sizes[sets])).astype(np.int64)
    # sets just above a band can be similar to its largest ones
    near = (bands > 0) & (((1 << bands) - 1) * 5 >= sizes[sets] * 4)
    sets, bands = np.append(sets, sets[near]), np.append(bands, bands[near] - 1)
    found = [_band_signatures(values, first, sets[bands == band], int(band)) for band in np.unique(bands)]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _band_signatures(values: np.ndarray, first: np.ndarray, sets: np.ndarray,
                     band: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of the given sets within one size band."""
    sizes, largest = first[sets + 1] - first[sets], (2 << band) - 1
    partner = np.where(sizes > largest, largest, sizes * 5 // 4)
    differ = (sizes + partner) // 9
    shingles = values[np.repeat(first[sets], sizes) + ranges(sizes)]
    owner = np.repeat(np.arange(len(sets)), sizes)
    paired = largest < SMALL_SET
    parts = 3 * -(-9 * (1 << band) // 20) if paired else 3 * (1 << band) // 4
    spoils = 2 if paired else 1
    part = ((shingles >> np.uint64(HASH_BITS - 32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    part += owner * parts
    begin = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
    part, count = part[begin], np.diff(np.append(begin, len(part)))
    content = np.add.reduceat(mix(shingles), begin)
    if paired:
        sums = np.zeros(len(sets) * parts, np.uint64)
        counts = np.zeros(len(sets) * parts, np.int64)
        sums[part], counts[part] = content, count
        sums, counts = sums.reshape(-1, 3), counts.reshape(-1, 3)
        content = (sums.sum(1, keepdims=True, dtype=np.uint64) - sums).ravel()
        count = (counts.sum(1, keepdims=True) - counts).ravel()
        part = np.flatnonzero(count)
        content, count = content[part], count[part]
    owner = part // parts
    code = mix(content * MIX_A + np.uint64(band << 40) + (part % parts).astype(np.uint64))
    order = (15 - np.minimum(count, 15)).astype(np.uint64) << np.uint64(HASH_BITS - ORDER_BITS)
    packed = owner.astype(np.uint64) << np.uint64(HASH_BITS) | order | code >> np.uint64(64 - HASH_BITS + ORDER_BITS)
    packed.sort()
    owner = (packed >> np.uint64(HASH_BITS)).astype(np.int64)
    counts, needed = np.bincount(owner, minlength=len(sets)), spoils * differ + 1
    keep = ranges(counts) < needed[owner]
    # Too few filled parts to promise a common one: the first shingles that two such sets must share.
    few = np.flatnonzero(counts < needed)
    lead = sizes[few] // 5 + 1
    extra = mix(values[np.repeat(first[sets[few]], lead) + ranges(lead)] + MIX_A) | np.uint64(15 << 60)
    return (np.append(sets[owner[keep]], np.repeat(sets[few], lead)),
            np.append(packed[keep] & HASH_MASK, extra >> np.uint64(64 - HASH_BITS)))


def parity_sketch(shingles: np.ndarray) -> bytes:
    """Bits that tell which remainders of the hashes occur an odd number of times.

    There are four to eight bits for a shingle.  Every shingle that two sets do not
    share flips one bit, so two sketches differ in no more bits than the sets in shingles.
    """
    width = 64 << max(0, int(len(shingles) - 1).bit_length() - 4)
    return np.packbits(np.bincount((shingles & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1).tobytes()


def describe_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, fingerprint and parity sketch of each document's shingle set."""
    for chunk in text_chunks(batches):
        values, first = shingle_sets(chunk.column("text"))
        sketches = [parity_sketch(values[a:b]) for a, b in zip(first[:-1], first[1:])]
        yield pa.record_batch(
            [chunk.column("doc_id"), pa.array(np.diff(first)), pa.array(set_sums(values, first, 1)),
             pa.array(set_sums(values, first, 2)), pa.array(sketches, pa.binary())],
            ["doc_id", "n_shingles", "print_a", "print_b", "sketch"])


def pack_signatures(buckets: int):
    """Task that packs (signature, set fingerprint) by bucket; equal sets of one task count once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, codes, prints, held = np.zeros(0, np.int64), [], [], 0
        for chunk in text_chunks(batches):
            values, first = shingle_sets(chunk.column("text"))
            own = set_sums(values, first, 1)
            fresh = np.zeros(len(own), bool)
            fresh[np.unique(own, return_index=True)[1]] = True
            fresh &= ~np.isin(own, seen)
            owner, code = signatures(values, first)
            keep = fresh[owner]
            seen = np.append(seen, own[fresh])
            codes.append(code[keep])
            prints.append(own[owner[keep]])
            held += len(codes[-1])
            if held >= FLUSH_SIGNATURES:
                yield pack(np.concatenate(codes), buckets, code=np.concatenate(codes), node=np.concatenate(prints))
                seen, codes, prints, held = np.zeros(0, np.int64), [], [], 0
        if held:
            yield pack(np.concatenate(codes), buckets, code=np.concatenate(codes), node=np.concatenate(prints))

    return run


def shared_groups(table: pa.Table) -> pa.Table:
    """Sets that share a signature, each combination of sets once per bucket."""
    code, node = unpack(table["code"], np.uint64), unpack(table["node"], np.int64)
    order = np.lexsort((node, code))
    code, node = code[order], node[order]
    keep = np.append(True, (code[1:] != code[:-1]) | (node[1:] != node[:-1]))
    code, node = code[keep], node[keep]
    begin = np.flatnonzero(np.append(True, code[1:] != code[:-1]))
    size = np.diff(np.append(begin, len(code)))
    name = np.add.reduceat(mix(node.view(np.uint64)), begin)
    shared = np.flatnonzero(size > 1)
    shared = shared[np.unique(name[shared], return_index=True)[1]]
    names, blocks, others, members = [], [], [], []
    for i in shared:
        nodes = node[begin[i]:begin[i] + size[i]]
        cuts = [nodes[at:at + GROUP_BLOCK] for at in range(0, len(nodes), GROUP_BLOCK)]
        for a in range(len(cuts)):
            for b in range(a, len(cuts)):
                for side in {a, b}:
                    names.append(name[i])
                    blocks.append(a)
                    others.append(b)
                    members.append(cuts[side])
    offsets = np.append(0, np.cumsum([len(m) for m in members])).astype(np.int32)
    flat = np.concatenate(members) if members else np.zeros(0, np.int64)
    return pa.table([pa.array(np.array(names, np.uint64).view(np.int64)), pa.array(blocks, pa.int32()),
                     pa.array(others, pa.int32()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))],
                    ["name", "block", "other", "nodes"])


def pack_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle hashes of each document as a binary column."""
    for chunk in text_chunks(batches):
        values, first = shingle_sets(chunk.column("text"))
        packed = pa.Array.from_buffers(pa.binary(), chunk.num_rows, [
            None, pa.py_buffer((first * 8).astype(np.int32)), pa.py_buffer(values)])
        yield pa.record_batch([chunk.column("doc_id"), packed], ["doc_id", "shingles"])


def close_pairs(sizes: np.ndarray, sketches: list[bytes]) -> Iterator[tuple[int, np.ndarray]]:
    """For each set, the later sets whose sketches allow them to be similar; sizes ascend."""
    widths = np.array([len(s) for s in sketches])
    for width in np.unique(widths):
        # a sketch of twice the width is folded to this one
        rows = np.flatnonzero((widths == width) | (widths == 2 * width))
        bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(sketches[i], np.uint64).reshape(-1, width // 8))
                         for i in rows])
        for at in range(np.count_nonzero(widths == width)):
            last = int(np.searchsorted(sizes[rows], sizes[rows[at]] * 5 // 4, side="right"))
            differ = np.bitwise_count(bits[at + 1:last] ^ bits[at]).sum(1, dtype=np.int64)
            near = differ * 9 <= sizes[rows[at]] + sizes[rows[at + 1:last]]
            yield rows[at], rows[at + 1:last][near]


def propose_links(table: pa.Table) -> pa.Table:
    """Pairs of one group to compare on the whole sets.

    Without components, as few as connect all nodes that may be similar; with
    them, every pair that may be similar and lies in two components.
    """
    table = table.sort_by("n_shingles")
    docs, sizes = table["doc_id"].to_numpy(), table["n_shingles"].to_numpy()
    known = "component" in table.column_names
    part = table["component"].to_numpy().copy() if known else np.arange(len(docs))
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i, near in close_pairs(sizes, table["sketch"].to_pylist()):
        near = near[part[near] != part[i]]
        if not known and len(near):
            near = near[np.unique(part[near], return_index=True)[1]]
            part[np.isin(part, part[near])] = part[i]
        left.append(np.full(len(near), docs[i]))
        right.append(docs[near])
    left, right = np.concatenate(left), np.concatenate(right)
    return pa.table([pa.array(np.minimum(left, right)), pa.array(np.maximum(left, right))], ["a", "b"])


def keep_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose whole sets are similar enough."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("set_a").to_pylist(), batch.column("set_b").to_pylist()):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            common = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * common >= SIMILAR_PERCENT * (len(x) + len(y) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def similar_pairs(pairs: DataFrame, texts: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """The proposed pairs that hold on the whole shingle sets of their documents."""
    pairs = scratch.stage(pairs.where("a != b").distinct(), f"{name}-pairs")
    wanted = scratch.stage(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), f"{name}-wanted")
    sets = scratch.stage(texts.join(wanted, "doc_id").mapInArrow(pack_sets, "doc_id long, shingles binary")
                         .distinct(), f"{name}-sets")
    both = (pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
            .select("a", "b", "set_a", "set_b"))
    links = scratch.stage(both.mapInArrow(keep_similar, "a long, b long"), f"{name}-links")
    for done in ("pairs", "wanted", "sets"):
        scratch.drop(f"{name}-{done}")
    return links


def jaccard_components(documents: DataFrame) -> DataFrame:
    """Groups of documents connected by shingle sets at least 80 % alike.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    row of ``documents``: ``doc_id``, ``n_shingles`` (distinct shingles) and
    ``component_id``, the smallest ``doc_id`` that can be reached over similar
    documents.  Null texts and texts without a word have no shingle and are alone.
    Rows that repeat a ``doc_id`` with another text count as one document with the
    links of both.  Rows with a null ``doc_id`` keep their size and get a null component.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "jaccard-join")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sizes = scratch.stage(texts.mapInArrow(
        describe_sets, "doc_id long, n_shingles long, print_a long, print_b long, sketch binary"), "sizes")
    same_set = ["print_a", "print_b", "n_shingles"]
    classes = scratch.stage(sizes.where("n_shingles > 0 and doc_id is not null").groupBy(*same_set)
                            .agg(F.min("doc_id").alias("doc_id")), "classes")

    packed = texts.where("doc_id is not null").mapInArrow(
        pack_signatures(bucket_count(spark)), "bucket int, code binary, node binary")
    group = ["name", "block", "other"]
    groups = packed.groupBy("bucket").applyInArrow(shared_groups, "name long, block int, other int, nodes array<long>")
    members = scratch.stage(groups.select(*group, F.explode("nodes").alias("print_a")).distinct()
                            .join(classes, "print_a").select(*group, "doc_id", *same_set), "members")
    sketches = sizes.join(members.select("doc_id", *same_set).distinct(), ["doc_id", *same_set], "left_semi")
    sketches = scratch.stage(sketches.dropDuplicates(["doc_id", *same_set]), "sketches")
    members = members.join(sketches, ["doc_id", *same_set]).select(*group, "doc_id", "n_shingles", "sketch")

    links = similar_pairs(members.groupBy(*group).applyInArrow(propose_links, "a long, b long"), texts, scratch, "first")
    parts = connected_components(links, scratch, "first")
    members = members.join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    more = similar_pairs(members.groupBy(*group).applyInArrow(propose_links, "a long, b long"), texts, scratch, "more")
    parts = connected_components(links.union(more), scratch, "all")

    roots = classes.join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        *same_set, F.coalesce("component", "doc_id").alias("root"))
    return sizes.join(roots, same_set, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id")).alias("component_id"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return jaccard_components(spark.read.parquet(f"{folder}/documents.parquet"))
