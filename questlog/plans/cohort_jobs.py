"""How players stay, play and change guilds, and whom reissued session ids serve, from the replayed request logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.functions import clock, http
from questlog.operators import requests as req_ops
from questlog.operators import returns
from questlog.operators.prefix import Running, prefix_scan
from questlog.operators.replay import OK, Replay
from questlog.session import prepare
from questlog.sources import tables

SHARD_REQUESTS = "shard_requests"


def _replayed(spark: SparkSession, folder: str, table: str) -> Replay:
    prepare(spark)
    return Replay(req_ops.prepared_requests(tables.read_table(spark, folder, table)))


def signup_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each day's new players are active on each later day, days without any included."""
    replay = _replayed(spark, folder, tables.GAME_REQUESTS)
    days = replay.accepted_actions.groupBy("username", F.col("ts").cast("date").alias("day")).agg(
        F.max(F.col("action") == http.SIGNUP).alias("joined"))
    joined = days.where("joined").select("username", F.col("day").alias("signup_day"))
    active = days.join(joined, "username").groupBy(
        "signup_day", F.date_diff("day", "signup_day").alias("day_number")).agg(F.count("*").alias("active_players"))
    last = replay.requests.agg(F.max("ts").cast("date").alias("last_day"))
    grid = joined.groupBy("signup_day").agg(F.count("*").alias("new_players")).crossJoin(F.broadcast(last)).select(
        "signup_day", "new_players", F.explode(F.sequence(F.lit(0), F.date_diff("last_day", "signup_day"))).alias("day_number"))
    players = F.coalesce("active_players", F.lit(0)).cast("long")
    return grid.join(active, ["signup_day", "day_number"], "left").select(
        "signup_day", "day_number", "new_players", players.alias("active_players"),
        (players / F.col("new_players")).alias("retention"))


def session_id_reuse_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per reissued session id: requests served to another user than the first who held it."""
    decisions = _replayed(spark, folder, SHARD_REQUESTS).decisions
    grants = decisions.where((F.col("action") == http.SIGNUP) & (F.col("outcome") == OK)
                             & F.col("granted_session_id").isNotNull())
    reissued = grants.groupBy(F.col("granted_session_id").alias("session_id")).agg(
        F.min_by("username", F.struct("ts", "request_id")).alias("first_username"), F.count("*").alias("n")).where("n > 1")
    served = decisions.where(F.col("action").isin(http.BUY, http.JOIN_GUILD)).groupBy("session_id", "username").agg(
        F.count("*").alias("requests"), F.count_if(F.col("outcome") == OK).alias("accepted"))
    other = F.col("username") != F.col("first_username")
    return reissued.join(served, "session_id", "left").groupBy("session_id", "first_username").agg(
        F.coalesce(F.sum(F.when(other, F.col("requests"))), F.lit(0)).alias("requests"),
        F.coalesce(F.sum(F.when(other, F.col("accepted"))), F.lit(0)).alias("accepted"))


def play_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Every player's accepted actions, split into visits wherever more than two hours pass between two of them."""
    replay = _replayed(spark, folder, tables.GAME_REQUESTS)
    place = F.struct("ts", "request_id", "sec")
    order = ["ts", "request_id"]
    actions = replay.accepted_actions.select("username", *order, "sec", "action").withColumn(
        "bucket", F.floor(F.col("sec") / replay.bucket_seconds))
    actions = prefix_scan(actions, "username", "bucket", order, [Running("previous", place, inclusive=False)])
    begins = F.col("previous").isNull() | (F.col("sec") - F.col("previous.sec") > clock.SESSION_TIMEOUT_SECONDS)
    actions = prefix_scan(actions, "username", "bucket", order, [Running("visit", F.when(begins, place))])
    return actions.groupBy("username", "visit").agg(
        F.min("ts").alias("started"), F.max("ts").alias("ended"), F.count("*").alias("actions"),
        F.count_if(F.col("action") == http.BUY).alias("purchases")).drop("visit")


def guild_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Per guild: accepted joins, how often players left it for another guild, and how many players did."""
    replay = _replayed(spark, folder, tables.GAME_REQUESTS)
    joins = replay.accepted_actions.where(F.col("action") == http.JOIN_GUILD).select(
        "username", "ts", "request_id", F.col("guild_name").alias("guild"),
        F.floor(F.col("sec") / replay.bucket_seconds).alias("bucket"))
    moves = prefix_scan(joins, "username", "bucket", ["ts", "request_id"], [
        Running("previous", F.struct("ts", "request_id", "guild"), inclusive=False)])
    left = moves.where(F.col("previous.guild") != F.col("guild")).groupBy(
        F.col("previous.guild").alias("guild"), "username").agg(F.count("*").alias("times"))
    left = left.groupBy("guild").agg(F.sum("times").alias("departures"), F.count("*").alias("leavers"))
    return joins.groupBy("guild").agg(F.count("*").alias("joins")).join(left, "guild", "left").na.fill(
        0, ["departures", "leavers"])


def return_forecast(spark: SparkSession, folder: str, cutoff: str = "2026-06-22 00:00:00") -> DataFrame:
    """Chance that each player signed up by the cutoff comes back within a week, and whether they did."""
    return returns.return_forecast(_replayed(spark, folder, tables.GAME_REQUESTS).accepted_actions, cutoff)
