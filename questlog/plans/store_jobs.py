"""Jobs over the key-value export of the player store (``state_export.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.functions import clock
from questlog.operators import requests as req_ops
from questlog.operators import store
from questlog.operators.replay import Replay
from questlog.session import prepare
from questlog.sources import tables

DEFAULT_AS_OF = "2026-06-29 00:00:00"

# Plain SQL of the key split, for an independent check in DuckDB.
SPLIT_STATE_KEYS_SQL = (
    "SELECT key, CASE WHEN regexp_full_match(key, '[0-9]+') THEN 'session' ELSE 'user' END AS kind "
    "FROM state_export")


def _export(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return tables.read_state_export(spark, folder)


def _as_of(as_of: str):
    return clock.epoch_seconds(F.lit(as_of).cast("timestamp_ntz"))


def split_state_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each key labelled session (ASCII digits only) or user."""
    return store.split_keys(_export(spark, folder))


def parse_session_time(spark: SparkSession, folder: str) -> DataFrame:
    """Stored profile times parsed back into zoneless timestamps."""
    p = store.profiles(_export(spark, folder))
    return p.select("username", F.col("session_text").alias("session_datetime"), "clock")


def idle_seconds(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Whole seconds each stored profile has been idle at ``as_of``, plain and modulo one day."""
    return store.idle_seconds(store.profiles(_export(spark, folder)), _as_of(as_of))


def join_user_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored session with its owner's profile, flagging owners without one."""
    s = store.sessions_with_profiles(_export(spark, folder), user_rows_only=False)
    has = F.col("p_username").isNotNull()
    return s.select(
        "session_id", F.col("owner").alias("username"), has.alias("has_profile"),
        F.when(has, F.col("session_text")).alias("session_datetime"),
        F.when(has, F.col("inventory_size")).cast("int").alias("inventory_size"))


def status_report_snapshot(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The status page from the export: users with profiles, sessions with owner and activity."""
    return store.status_snapshot(_export(spark, folder), _as_of(as_of))


def format_status_lines(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The export rendered as the status page's text lines."""
    return store.status_lines(store.status_snapshot(_export(spark, folder), _as_of(as_of)))


def append_inventory(spark: SparkSession, folder: str, item: str = "sword") -> DataFrame:
    """Every stored profile's inventory with one item appended."""
    return store.append_item(store.profiles(_export(spark, folder)), item)


def reconcile_state_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The export compared with the state replayed from the request log, per username."""
    export = _export(spark, folder)
    replayed = Replay(req_ops.prepared_requests(tables.spread(tables.read_requests(spark, folder)))).users
    return store.reconcile(export, replayed)
