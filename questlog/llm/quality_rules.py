"""Quality rules whose thresholds follow each language and source.

Fixed cutoffs suit one source and fail another: a code forum has more symbols
than a novel.  Here every measure of a text is sketched per language and source
(KLL quantile sketches, which merge), and a document fails where a measure lies
far outside the middle half of its own group.  To every group its language adds the
weight of a few documents, which steadies small groups and fades in large ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.llm.staging import Scratch

SPACE = r"[\\x20\\x09-\\x0D]"
SYMBOLS = "[^#*$%&|<>]+"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
PRIOR = 30             # documents that a language counts as in each of its groups
POINTS = 100           # quantiles that stand for a sketch where sketches are weighed
FENCE = 3.0            # spreads beyond the middle half that are still accepted
SKETCH_SIZE = 1024

# Each measure per word or line, and the least spread assumed for it, so that groups
# whose documents are all alike accept small deviations.
MEASURES = {
    "word_length": ("word_chars / greatest(n_words, 1)", 0.5),
    "symbol_rate": ("n_symbols / greatest(n_words, 1)", 0.03),
    "repeat_rate": ("n_repeat_words / greatest(n_words, 1)", 0.05),
    "dup_line_rate": ("n_dup_lines / greatest(n_lines, 1)", 0.05),
    "capital_rate": ("n_capitals / greatest(word_chars, 1)", 0.05),
}

# Word positions inside three-word windows that occur at least twice.  Windows are
# compared by hash: sorted with their positions, equal ones are neighbours.
REPEATED_POSITIONS = """
size(array_distinct(flatten(transform(
  filter(
    transform(array(sort_array(transform(windows, (h, i) -> struct(h, i)))), s ->
      transform(s, (e, k) -> if((k > 0 and s[greatest(k - 1, 0)].h = e.h)
                                or (k + 1 < size(s) and s[least(k + 1, size(s) - 1)].h = e.h), e.i, -1)))[0],
    i -> i >= 0),
  i -> array(i, i + 1, i + 2)))))
"""


def text_measures(documents: DataFrame) -> DataFrame:
    """Counts of each document's words, symbols and repeats; null texts have none."""
    text = F.coalesce("text", F.lit(""))
    words = documents.select("doc_id", "lang", "source", text.alias("text")).withColumns({
        "words": F.expr(f"array_remove(split(text, '{SPACE}+'), '')"),
        "lines": F.expr(f"filter(split(text, '\\\\n'), l -> l rlike '[^\\\\x20\\\\x09-\\\\x0D]')"),
    })
    counted = words.select(
        "doc_id", "lang", "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", SYMBOLS, "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        F.length(F.regexp_replace("text", r"[^\p{Lu}]+", "")).cast("long").alias("n_capitals"),
        F.expr("""if(size(words) < 3, array(), transform(slice(words, 1, greatest(size(words) - 2, 0)),
                  (w, i) -> xxhash64(w, words[i + 1], words[i + 2])))""").alias("windows"))
    repeats = F.when(F.size(F.array_distinct("windows")) == F.size("windows"), 0).otherwise(
        F.expr(REPEATED_POSITIONS))
    return counted.withColumn("n_repeat_words", repeats.cast("long")).drop("windows")


def _points(sketch: Column, weight: Column) -> Column:
    """Even quantiles of a sketch, each with its part of the weight."""
    ranks = F.array(*[F.lit((k + 0.5) / POINTS) for k in range(POINTS)])
    return F.transform(F.kll_sketch_get_quantile_double(sketch, ranks), lambda v: F.struct(
        v.alias("value"), (weight / POINTS).cast("double").alias("weight")))


def _quantile(points: Column, reach: Column) -> Column:
    """The value at which the summed weight of ordered points reaches the given one."""
    start = F.struct(F.lit(0.0).alias("weight"), F.lit(None).cast("double").alias("value"))
    return F.aggregate(points, start, lambda done, p: F.when(done["weight"] >= reach, done).otherwise(
        F.struct((done["weight"] + p["weight"]).alias("weight"), p["value"].alias("value"))))["value"]


def group_thresholds(measured: DataFrame) -> DataFrame:
    """Accepted range of every measure per language and source."""
    rates = {name: F.round(F.expr(rate), 3) for name, (rate, _) in MEASURES.items()}
    sketches = measured.where("n_words > 0").groupBy("lang", "source").agg(
        F.count("*").alias("n"),
        *[F.kll_sketch_agg_double(rate, F.lit(SKETCH_SIZE)).alias(name) for name, rate in rates.items()])
    merged = [F.kll_merge_agg_double(name, F.lit(SKETCH_SIZE)).alias(name) for name in MEASURES]
    by_lang = sketches.groupBy("lang").agg(F.sum("n").alias("n"), *merged)
    overall = by_lang.agg(F.sum("n").alias("n"), *merged)

    def packed(df: DataFrame, name: str, *keys: str) -> DataFrame:
        return df.select(*keys, F.struct("n", *MEASURES).alias(name))

    own, lang = packed(sketches, "own", "lang", "source"), packed(by_lang, "in_lang", "lang").alias("l")
    levels = own.alias("o").join(lang, F.col("o.lang").eqNullSafe(F.col("l.lang"))).crossJoin(
        F.broadcast(packed(overall, "in_all")))
    # a language with few documents shares its weight with all documents in the same way
    in_lang = PRIOR * F.col("in_lang.n") / (F.col("in_lang.n") + PRIOR)
    weights = {"own": F.col("own.n"), "in_lang": in_lang, "in_all": PRIOR - in_lang}
    mixed = levels.select("o.lang", "o.source", (F.col("own.n") + PRIOR).alias("weight"), *[
        F.array_sort(F.concat(*[_points(F.col(f"{level}.{name}"), w) for level, w in weights.items()])).alias(name)
        for name in MEASURES])
    bounds = []
    for name, (_, least) in MEASURES.items():
        q1, q3 = (_quantile(F.col(name), q * F.col("weight")) for q in (0.25, 0.75))
        spread = FENCE * F.greatest(q3 - q1, F.lit(least))
        bounds += [(q1 - spread).alias(f"{name}_from"), (q3 + spread).alias(f"{name}_to")]
    return mixed.select("lang", "source", *bounds)


def _accepted() -> Column:
    inside = F.lit(True)
    for name, (rate, _) in MEASURES.items():
        inside &= F.round(F.expr(rate), 3).between(F.col(f"{name}_from"), F.col(f"{name}_to"))
    return inside


def judge_documents(documents: DataFrame) -> DataFrame:
    """Measures of every document and whether it passes.

    Reads ``doc_id``, ``text``, ``lang`` and ``source``; null languages and sources are
    groups of their own.  ``base_failed`` marks documents of fewer than 50 words or
    with over half of their words in repeated three-word windows, null and empty
    texts among them; ``kept`` is false for these and for documents outside the
    range of their group.  One row per row of ``documents``.
    """
    scratch = Scratch(documents.sparkSession, "quality-rules")
    measured = scratch.stage(text_measures(documents), "measures")
    limits = scratch.stage(group_thresholds(measured), "limits").alias("t")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    joined = measured.alias("m").join(
        limits, F.col("m.lang").eqNullSafe(F.col("t.lang")) & F.col("m.source").eqNullSafe(F.col("t.source")), "left")
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.coalesce(_accepted(), F.lit(False))).alias("kept"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict for the whole ``documents`` table."""
    return judge_documents(spark.read.parquet(f"{folder}/documents.parquet"))
