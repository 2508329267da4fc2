"""Queries over landed buy files: counts, per-item statistics and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ITEM = "sword"


def filter_item_type(buys: DataFrame, item: str = DEFAULT_ITEM) -> DataFrame:
    """Rows whose item_type equals ``item`` exactly (case and spaces count; NULL never matches)."""
    return buys.where(F.col("item_type") == F.lit(item))


def count_item_purchases(buys: DataFrame, item: str = DEFAULT_ITEM) -> DataFrame:
    """One row with the number of stored rows of ``item``; 0 when none match."""
    return filter_item_type(buys, item).agg(F.count(F.lit(1)).alias("purchases"))


def item_purchase_counts(buys: DataFrame) -> DataFrame:
    """Purchases (rows) and distinct non-null buyers per exact item_type, NULL its own group."""
    return buys.groupBy("item_type").agg(
        F.count(F.lit(1)).alias("purchases"), F.count_distinct("username").alias("buyers"))


def approx_distinct_buyers(buys: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per (day, item_type).

    The sketch is merged map-side, so a day or item holding most of the rows
    costs no more than any other group.  ``relative_sd`` 0.01 keeps estimates
    well inside 5% of the exact count.
    """
    return buys.where(F.col("item_type").isNotNull()).groupBy(
        F.substring("timestamp", 1, 10).alias("day"), "item_type",
    ).agg(F.approx_count_distinct("username", relative_sd).cast("double").alias("buyers"))


def compact(buys: DataFrame, target: str) -> DataFrame:
    """Rewrite rows into right-sized files at ``target``; returns the rewritten table.

    ``rebalance`` lets adaptive execution size the output partitions to
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes``, so a folder of many small
    files becomes a few large ones at any scale.  Rows, repeats included, are
    kept exactly.  The caller switches readers to ``target`` only after the
    write committed, so readers see either the old files or the new ones.
    """
    buys.hint("rebalance").write.mode("errorifexists").option("compression", "snappy").parquet(target)
    return buys.sparkSession.read.schema(buys.schema).parquet(target)
