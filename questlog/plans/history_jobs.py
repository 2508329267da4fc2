"""Past states of players and sessions, written once and then looked up at any number of times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.operators import history
from questlog.operators import requests as req_ops
from questlog.operators.replay import Replay
from questlog.session import prepare, work_folder
from questlog.sources import tables


def write_histories(spark: SparkSession, folder: str, target: str) -> tuple[DataFrame, DataFrame]:
    """Replay the log once and write the players' and the sessions' history tables under ``target``."""
    prepare(spark)
    replay = Replay(req_ops.prepared_requests(tables.read_requests(spark, folder)))
    written = []
    for name, rows in (("players", history.player_history(replay)), ("sessions", history.session_history(replay))):
        rows.write.mode("errorifexists").parquet(f"{target}/{name}")
        written.append(spark.read.parquet(f"{target}/{name}"))
    replay.release()
    return tuple(written)


def player_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Every player's guild and activity over time: one row per unbroken run of equal values."""
    return write_histories(spark, folder, target or work_folder(spark, "history"))[0]


def daily_session_status(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Every session's holder and activity at the end of each day of the log, all from one replay."""
    players, sessions = write_histories(spark, folder, target or work_folder(spark, "history"))
    days = players.agg(F.min("valid_from").cast("date").alias("first"), F.max("valid_from").cast("date").alias("last"))
    ends = days.where(F.col("first").isNotNull()).select(
        F.explode(F.sequence(F.date_add("first", 1), F.date_add("last", 1))).alias("day")).select(
        F.col("day").cast("timestamp_ntz").alias("as_of"))
    return history.session_status_at(players, sessions, ends)


def peak_players(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Most players active at the same moment of each day of the log, and when."""
    ends = tables.read_requests(spark, folder).agg(F.min("ts").cast("date"), F.max("ts").cast("date")).first()
    players, _ = write_histories(spark, folder, target or work_folder(spark, "history"))
    return history.daily_peaks(players, *ends)
