"""Words that differ by one character, and the usual form of rare spellings.

Compared as asymmetric chunks.  The shorter word of a pair is cut into two disjoint
chunks of half its length, one at its start and one at its end.  One edit spoils at most
one of them, and the other is found in the longer word at the same place or one
further on.  The longer word therefore gives its grams of that size at these places.
Half a word is shared by far too many others in a large vocabulary.  What is left beside
the kept chunk holds the edit and is cut by the same rule once more, so that words meet
only where they share about three quarters of their characters.  Every pair that meets
is then verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questlog.llm.staging import Scratch

LEAST_LENGTH = 7
LEAST_COUNT = 2
TIMES_AS_COMMON = 10    # a word's usual form, compared with the word


def kept_parts(word: Column, length: Column, shorter: Column) -> Column:
    """Chunks that a pair may have kept, with half of the rest: an array of (place, text).

    ``shorter`` is the length of the pair's shorter word, which sets the chunks' sizes.
    """
    half = F.floor(shorter / 2).cast("int")
    quarter = F.floor((shorter - half) / 2).cast("int")
    parts = []
    for chunk, rest in ((F.left(word, half), F.right(word, length - half)), (F.right(word, half), F.left(word, length - half))):
        for piece in (F.left(rest, quarter), F.right(rest, quarter)):
            parts.append(F.struct(F.lit(len(parts)).alias("place"), F.concat(chunk, piece).alias("kept")))
    return F.array(*parts)


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """Pairs of words exactly one inserted, deleted or replaced character apart, in both directions.

    ``vocabulary`` has distinct words of four characters or more and their counts ``n``.
    Returns ``word``, ``near`` and the count of the latter, ``near_n``.
    """
    length = F.length("word")
    chunks = vocabulary.select("word", "n", length.alias("shorter"), F.inline(kept_parts(F.col("word"), length, length)))
    grams = vocabulary.select("word", "n", length.alias("length"), F.explode(F.array(length, length - 1)).alias("shorter"))
    grams = grams.select(F.col("word").alias("other"), F.col("n").alias("other_n"), "length", "shorter",
                         F.inline(kept_parts(F.col("word"), F.col("length"), F.col("shorter"))))
    once = (F.col("length") > F.col("shorter")) | (F.col("word") < F.col("other"))
    met = chunks.join(grams, ["shorter", "place", "kept"]).where(once & (F.levenshtein("word", "other", 1) == 1))
    both = F.array(F.struct("word", F.col("other").alias("near"), F.col("other_n").alias("near_n")),
                   F.struct(F.col("other").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return met.select("word", "n", "other", "other_n").distinct().select(F.inline(both))


def last_forms(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """Follow ``form`` from every ``word`` to the last one, ``root``, twice as far in each step.

    Every form is at least ten times as common as its word, so chains are short and have no loops.
    """
    now, step = scratch.stage(forms.select("word", F.col("form").alias("root")), "roots-0"), 0
    while True:
        on = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if now.join(on, "root", "left_semi").isEmpty():
            return now
        step += 1
        now = scratch.stage(now.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root")), f"roots-{step}")
        scratch.drop(f"roots-{step - 1}")


def spelling_variants(words: DataFrame, scratch: Scratch) -> DataFrame:
    """Group the spellings of a text collection's words.

    ``words`` has a column ``word`` with one row per occurrence; others are ignored, and so
    are nulls.  Counts words of at least seven characters that occur twice or more.
    Returns, for each, ``word``, ``form`` (the most common word one character apart, if ten
    times as common; of equally common ones the first in code-point order; else null),
    ``root`` (where following forms ends; without a form the word itself), ``n`` (occurrences),
    ``n_near`` (words one character apart) and ``form_n`` (occurrences of the form).
    """
    vocabulary = words.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = scratch.stage(vocabulary.where(F.col("n") >= LEAST_COUNT), "vocabulary")
    nearest = near_pairs(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("top"))
    usual = -F.col("top.minus_n") >= TIMES_AS_COMMON * F.col("n")
    judged = scratch.stage(vocabulary.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("top.near")).alias("form"),
        F.when(usual, -F.col("top.minus_n")).alias("form_n")), "judged")
    roots = last_forms(judged.where(F.col("form").isNotNull()), scratch)
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
