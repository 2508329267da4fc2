"""From raw documents to training sequences, in five stages.

Each stage reads what the one before kept, and all but the last return the columns of
the documents table.  ``run`` writes every stage as Parquet in the shared checkpoint
folder and continues from there, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.llm import jaccard_join, quality_classifier, repeated_passages, sequence_packing, source_mix
from questlog.llm.staging import Scratch


DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def carry_columns(stage: Stage) -> Stage:
    """Let a stage return any further columns, and ids that are not whole numbers, as they were.

    The operators add columns of their own and compare ids as numbers.  Further columns
    therefore have other names while a stage works, and other ids are replaced by a hash.
    """
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        names = {c: f"carried_{i}" for i, c in enumerate(docs.columns) if c not in DOCUMENT_COLUMNS}
        given = docs.withColumnsRenamed(names)
        numbered = docs.schema["doc_id"].dataType.typeName() in ("byte", "short", "integer", "long")
        if not numbered:
            number = F.when(F.col("doc_id").isNotNull(), F.shiftrightunsigned(F.xxhash64("doc_id"), 2))
            given = given.withColumn("carried_id", F.col("doc_id")).withColumn("doc_id", number)
        kept = stage(spark, given, sf_dir)
        if not numbered:
            kept = kept.drop("doc_id").withColumnRenamed("carried_id", "doc_id")
        return kept.withColumnsRenamed({new: old for old, new in names.items()}).select(*docs.columns)

    return run


@carry_columns
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; without labels to learn from, none."""
    model = quality_classifier.train_on_tables(spark, sf_dir)
    if model is None:
        return docs
    scored = quality_classifier.score_quality(docs, model)
    return scored.where(F.col("score") >= quality_classifier.KEEP_SCORE).select(*docs.columns)


@carry_columns
def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates.

    Rows that repeat an id with the same text count as one document.  Documents without
    an id are compared like all others and come last in their group.
    """
    scratch = Scratch(spark, "near-copies")
    key = source_mix.document_key(docs)
    groups = jaccard_join.jaccard_components(docs.select(key.alias("doc_id"), "text"))
    copies = scratch.stage(groups.where("doc_id != component_id").select(F.col("doc_id").alias("key")), "ids")
    kept = docs.withColumn("key", key).join(copies, "key", "left_anti")
    repeated = scratch.stage(docs.groupBy(key.alias("key")).count().where("count > 1").select("key"), "repeated")
    if not repeated.isEmpty():
        once = kept.join(repeated, "key", "left_semi").dropDuplicates(["key", "text"])
        kept = kept.join(repeated, "key", "left_anti").unionByName(once)
    return kept.select(*docs.columns)


@carry_columns
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document holds, and documents of which nothing is left."""
    cut = repeated_passages.remove_repeats(docs)
    changed = F.col("n_removed") > 0
    cut = cut.where(~changed | (F.col("n_removed") < F.col("n_words")))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast("long"))
    return cut.select(*docs.columns)


@carry_columns
def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights."""
    return source_mix.take_documents(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in training sequences."""
    return sequence_packing.pack_sequences(docs)


STAGES = [
    ("keep good documents", keep_good_documents),
    ("keep one of near copies", keep_one_of_near_copies),
    ("cut repeated passages", cut_repeated_passages),
    ("mix by source", mix_by_source),
    ("pack into sequences", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table of a folder."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.stage(stage(spark, docs, sf_dir), f"stage-{number}")
        if number:
            scratch.drop(f"stage-{number - 1}")
    return docs
