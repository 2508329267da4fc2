"""Streaming jobs over the request log (``game_requests.parquet`` read as a file stream)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from questlog.operators import events
from questlog.session import prepare, work_folder
from questlog.sources import tables
from questlog.streaming import stateful


def _run(spark: SparkSession, folder: str) -> tuple[str, str]:
    prepare(spark)
    base = work_folder(spark, "request-stream")
    ckpt = work_folder(spark, "request-stream-checkpoint")
    src = stateful.request_file_source(spark, tables.stream_path(folder, tables.GAME_REQUESTS))
    q = stateful.start_request_stream(src, base, ckpt)
    q.awaitTermination()
    return base, ckpt


def stream_request_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Decide requests as they stream in; the appended decisions table."""
    return stateful.read_decisions(spark, _run(spark, folder)[0])


def stream_player_state(spark: SparkSession, folder: str) -> DataFrame:
    """Player profiles kept current as requests stream in; the state after the last batch."""
    return events.profile_rows(stateful.read_players(spark, _run(spark, folder)[1]))
