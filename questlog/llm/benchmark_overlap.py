"""Benchmark passages in documents, found by a prefix-filtered join of word shingles.

An item's passages are its windows of ten consecutive words.  A document holds a window
only if it holds all of the window's shingles, so it is enough to join each window by the
one that is rarest in the documents; windows with a shingle that no document holds drop
out.  Where the window would begin and end must then lie inside the document, and its
words are compared one by one.

Documents are read once.  A bit table of the benchmark's shingles, of bounded size, tells
which of a document's positions go on to the join, each with the few words around it.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from questlog.llm.staging import Scratch

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"     # between words, once A-Z are lower case
LEAST_BITS, MOST_BITS = 16, 27                      # of the bit table's size, as powers of two: at most 16 MB
BITS_PER_SHINGLE = 32


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter as it is."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words_of(text: Column) -> Column:
    """Runs of digits, letters a-z and characters beyond ASCII; none for null."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NO_WORD), "")


def shingle(words: Column, at: Column, size: int) -> Column:
    """Hash of so many words from a position on, counted from 0."""
    return F.xxhash64(F.lit(size), *(F.get(words, at + i) for i in range(size)))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows with their ``words`` and ``holders``, the sorted ids of the items that hold them.

    An item of fewer than ten words is one window; items without words have none.  Rows
    that repeat an id are one item.  An item without an id has windows but is not named.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("all"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - WINDOW_WORDS + 1, F.lit(1)))
    windows = items.where(F.size("all") > 0).select("item", "all", F.explode(starts).alias("start"))
    return windows.groupBy(F.slice("all", F.col("start"), WINDOW_WORDS).alias("words")).agg(
        F.array_sort(F.collect_set("item")).alias("holders"))


def window_shingles(windows: DataFrame) -> DataFrame:
    """Every window's shingles: five words each, or the whole window if it is shorter."""
    parts = []
    for size in range(1, SHINGLE_WORDS + 1):
        fits = F.size("words") == size if size < SHINGLE_WORDS else F.size("words") >= size
        at = F.explode(F.sequence(F.lit(0), F.size("words") - size)).alias("offset")
        parts.append(windows.where(fits).select("*", at).select(
            "*", shingle(F.col("words"), F.col("offset"), size).alias("shingle"), F.lit(size).alias("size")))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def bit_table(shingles: DataFrame, bits: int) -> DataFrame:
    """One row: an array of 64-bit numbers with a bit set for every shingle, 2 to the ``bits`` in all."""
    place = F.col("shingle").bitwiseAND((1 << bits) - 1)
    numbers = shingles.groupBy(F.shiftright(place, 6).alias("id")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(shingle & 63 AS int))")).alias("number"))
    every = shingles.sparkSession.range(1 << (bits - 6)).join(numbers, "id", "left")
    ordered = F.array_sort(F.collect_list(F.struct("id", F.coalesce("number", F.lit(0)).alias("number"))))
    return every.agg(ordered["number"].alias("numbers"))


def shingled_positions(documents: DataFrame, shingles: DataFrame) -> DataFrame:
    """The documents' positions at which a benchmark shingle may begin, with the words of any window around it.

    Every document has a row besides, without a shingle.
    """
    count, sizes = shingles.agg(F.count_distinct("shingle"), F.collect_set("size")).first()
    bits = min(max((BITS_PER_SHINGLE * count).bit_length(), LEAST_BITS), MOST_BITS)
    numbers = bit_table(shingles, bits).scalar()
    words = documents.select("row", "id", words_of(F.col("text")).alias("words"))
    places = words.select("row", "id", "words", F.size("words").alias("n_words"), F.posexplode_outer("words").alias("at", "word"))
    held = [F.when(F.col("at") + size <= F.col("n_words"), shingle(F.col("words"), F.col("at"), size)) for size in sorted(sizes)]
    places = places.withColumn("shingle", held[0]) if len(held) == 1 else places.withColumn(
        "shingle", F.explode(F.array(*held))) if held else places.withColumn("shingle", F.lit(None).cast("bigint"))
    known = F.getbit(F.get(numbers, F.shiftright(F.col("shingle").bitwiseAND((1 << bits) - 1), 6).cast("int")),
                     F.col("shingle").bitwiseAND(63).cast("int")) == 1
    first = F.greatest(F.col("at") - (WINDOW_WORDS - SHINGLE_WORDS), F.lit(0))
    around = F.slice("words", first + 1, 2 * WINDOW_WORDS - SHINGLE_WORDS)
    known = F.coalesce(known, F.lit(False))
    head = F.coalesce(F.col("at") == 0, F.lit(True))
    return places.where(known | head).select(
        "row", "id", "n_words", "at", F.when(known, F.col("shingle")).alias("shingle"), F.when(known, first).alias("first"),
        F.when(known, around).alias("around"))


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, scratch: Scratch) -> DataFrame:
    """Words of every document that lie in a benchmark window, and the items they come from.

    ``documents`` has the columns ``id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; others are ignored.  Returns ``id``, ``n_words``, ``n_hit`` (words inside any
    occurrence of a window) and ``items`` (sorted ids of the items with such a window), one
    row per document: repeated and null ids are rows of their own.  Null, empty and
    wordless texts have no words and no hits, and so has everything if the benchmark is empty.
    """
    documents = documents.select(F.monotonically_increasing_id().alias("row"), "id", "text")
    windows = scratch.stage(benchmark_windows(benchmark), "windows")
    shingles = scratch.stage(window_shingles(windows), "shingles")
    positions = scratch.stage(shingled_positions(documents, shingles), "positions")
    found = positions.where(F.col("shingle").isNotNull())

    # the rarest shingle of every window that has all its shingles in the documents
    frequency = found.groupBy("shingle").agg(F.count("*").alias("times"))
    rarest = shingles.join(frequency, "shingle", "left").groupBy("words", "holders").agg(
        F.min_by(F.struct("shingle", "offset"), F.struct("times", "shingle", "offset")).alias("rarest"),
        F.bool_and(F.col("times").isNotNull()).alias("complete"))
    prefixes = rarest.where("complete").select("words", "holders", "rarest.shingle", "rarest.offset")

    start = F.col("at") - F.col("offset")
    inside = (start >= 0) & (start + F.size("words") <= F.col("n_words"))
    same = F.slice("around", F.greatest(start - F.col("first") + 1, F.lit(1)), F.size("words")) == F.col("words")
    hits = scratch.stage(found.join(prefixes, "shingle").where(inside & same).select(
        "row", start.alias("start"), (start + F.size("words")).alias("end"), "holders"), "hits")

    before = F.max("end").over(Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    new = F.greatest(F.col("end") - F.greatest("start", F.coalesce(before, F.lit(0))), F.lit(0))
    covered = hits.select("row", "start", "end").distinct().select("row", new.alias("new")).groupBy("row").agg(
        F.sum("new").alias("n_hit"))
    items = hits.select("row", "holders").distinct().groupBy("row").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("holders")))).alias("items"))
    heads = positions.where(F.coalesce(F.col("at") == 0, F.lit(True))).select("row", "id", "n_words").distinct()
    return heads.join(covered, "row", "left").join(items, "row", "left").select(
        "id", F.greatest("n_words", F.lit(0)).cast("bigint").alias("n_words"), F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's overlap with the benchmark: its words in ten-word windows of items, and which items those are."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = benchmark_overlap(documents, benchmark, Scratch(spark, "benchmark-overlap"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
