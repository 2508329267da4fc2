"""Streaming replay of the request log: decisions and player state kept current as requests arrive.

Requests that need state pass the keyed steps of ``streaming.players``; all others are
decided from their own columns.  Decisions are appended by Spark's file sink, each once
across restarts, and the players are read from the stream's state store.
"""

from __future__ import annotations

import os
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from questlog.functions import clock, http
from questlog.operators import replay
from questlog.operators import requests as req_ops
from questlog.streaming.players import FIELDS, PACKED, Names, Players, Sessions, unpacked

REQUEST_SCHEMA = (
    "request_id bigint, ts timestamp_ntz, url string, headers map<string,string>, issued_session_id string"
)
SPREAD = 1000
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def request_file_source(spark: SparkSession, folder: str, file_filter: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of request-log Parquet files in ``folder``."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def decided_requests(requests: DataFrame, idle_rule: str = clock.ELAPSED, catalog=http.CATALOG_ITEMS) -> DataFrame:
    """One decision per streamed request id: request_id, ts, action, username, outcome."""
    # the partition number keeps filters on parsed fields behind the parsing, which they would repeat
    parsed = req_ops.parse_requests(requests).withColumn("part", F.spark_partition_id())
    signs_in = F.col("action").isin(http.SIGNUP, http.LOGIN)
    complete = F.col("q_username").isNotNull() & F.col("q_password").isNotNull()
    in_session = F.col("action").isin(http.BUY, http.JOIN_GUILD) & F.col("session_id").isNotNull()
    missing = (F.when(signs_in & F.col("q_username").isNull(), replay.MISSING_USERNAME)
               .when(signs_in, replay.MISSING_PASSWORD)
               .when(F.col("action").isin(http.BUY, http.JOIN_GUILD), replay.NO_SESSION)
               .when(F.col("action") == http.NOT_FOUND, replay.NOT_FOUND).otherwise(replay.OK))
    stateful = (signs_in & complete) | in_session
    at = F.timestamp_diff("MICROSECOND", clock.zoneless_epoch(), F.col("ts"))
    # a signup's session id is the one it is granted, not the one it sends
    session = F.when(F.col("action") == http.SIGNUP, F.col("issued_session_id")).otherwise(F.col("session_id"))
    columns = {"at": at, "username": F.when(signs_in, F.col("q_username")), "password": F.col("q_password"), "session_id": session,
               "valid": F.coalesce(http.is_catalog_item("param", catalog), F.lit(False)),
               "outcome": F.when(~stateful, missing)}

    def taken(condition) -> DataFrame:
        # every kind of request drops its own logged copies, so no id is kept twice
        rows = parsed.where(condition & (F.col("part") >= 0)).select(*(columns.get(name, F.col(name)).alias(name) for name in FIELDS))
        return rows.dropDuplicates(["request_id"])

    def keyed(rows: DataFrame, key, processor) -> DataFrame:
        # rows without a key are spread instead of forming one large group
        alone = F.when(key.isNull(), F.col("request_id") % SPREAD)
        groups = rows.withColumns({"key": key, "alone": alone}).groupBy("key", "alone")
        return groups.transformWithState(processor, PACKED, "append", "none").select(unpacked())

    signups = keyed(taken((F.col("action") == http.SIGNUP) & complete), F.col("username"), Names())
    granted = F.when((F.col("action") != http.SIGNUP) | (F.col("outcome") == replay.OK), F.col("session_id"))
    owned = keyed(signups.union(taken(in_session)), granted, Sessions())
    logins = taken((F.col("action") == http.LOGIN) & complete)
    decided = keyed(owned.union(logins), F.col("username"), Players(idle_rule)).union(taken(~stateful))
    return decided.select("request_id", F.timestamp_add("MICROSECOND", F.col("at"), clock.zoneless_epoch()).alias("ts"),
                          "action", "username", "outcome")


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]):
    """SQL settings for the duration of a block; a stream keeps those it was started with."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def decisions_path(base: str) -> str:
    return os.path.join(base, "decisions")


def start_request_stream(requests_stream: DataFrame, base: str, checkpoint: str,
                         idle_rule: str = clock.ELAPSED, available_now: bool = True,
                         processing_time: str = "10 seconds",
                         state_partitions: int | None = None) -> StreamingQuery:
    """Start deciding streamed requests into the decisions table under ``base``.

    The state is split into ``state_partitions`` (default: the cluster's cores).  Spark
    fixes that number in the checkpoint at the first start.
    """
    spark = requests_stream.sparkSession
    writer = (decided_requests(requests_stream, idle_rule).writeStream.format("parquet").outputMode("append")
              .option("path", decisions_path(base)).option("checkpointLocation", checkpoint).queryName("decide_requests"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    partitions = state_partitions or spark.sparkContext.defaultParallelism
    with _settings(spark, {**STATE_STORE, "spark.sql.shuffle.partitions": str(partitions)}):
        return writer.start()


def read_decisions(spark: SparkSession, base: str) -> DataFrame:
    """The decisions table: one row per decided request of the committed batches."""
    return spark.read.parquet(decisions_path(base))


def read_players(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Every player after the last committed batch, from the stream's state store.

    username, password, clock_sec (last accepted action, whole seconds), last_active,
    inventory (accepted purchases in order) and guild.
    """
    operators = spark.read.format("state-metadata").load(checkpoint)
    operator = operators.where(F.col("operatorProperties").contains('"inventory"')).agg(F.max("operatorId")).first()[0]
    state = (spark.read.format("statestore").option("operatorId", operator).option("stateVarName", name).load(checkpoint)
             for name in ("player", "inventory"))
    players, items = (part.withColumn("username", F.col("key.key")).drop("key") for part in state)
    items = items.groupBy("username").agg(F.array_sort(F.collect_list(
        F.struct("user_map_key.position", "user_map_value.items"))).alias("bought"))
    none = F.array().cast("array<string>")
    return players.join(items, "username", "left").select(
        "username", "value.password", F.col("value.clock").alias("clock_sec"),
        F.timestamp_add("MICROSECOND", F.col("value.active_at"), clock.zoneless_epoch()).alias("last_active"),
        F.coalesce(F.flatten("bought.items"), none).alias("inventory"), "value.guild")
