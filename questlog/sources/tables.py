"""Parquet tables of the game, read by name from a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

GAME_REQUESTS = "game_requests"
EVENT_RECORDS = "event_records"
STATE_EXPORT = "state_export"
LANDED_BUYS = "landed_buys"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def stream_path(folder: str, name: str) -> str:
    """Pattern that matches only the table, for streaming reads, be it one file or a folder of part files."""
    return os.path.join(folder, f"{name}[.]parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, GAME_REQUESTS)


def read_topic_dump(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, EVENT_RECORDS)


def read_state_export(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STATE_EXPORT)


def read_landed_buys(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LANDED_BUYS)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it yields fewer partitions than the cluster has.

    A table stored as a few unsplittable files (one row group each) is read by
    a few tasks; CPU-heavy parsing after it would then run on a few cores.  At
    cluster scale scans yield far more splits than cores and this is a no-op.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
