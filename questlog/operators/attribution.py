"""Whose event is it: guilds of purchases and players of logins, by what the topic held before them.

Events are ordered by record time, then topic, partition and offset.  The latest earlier
event is carried forward in time buckets, so a player or session with a large part of
all events is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questlog.functions import http
from questlog.operators import topic
from questlog.operators.prefix import Running, prefix_scan
from questlog.session import materialize

PLACE = ["timestamp", "topic", "partition", "offset"]
BUCKET_SECONDS = 3600
TRACKED = topic.EventFamily("tracked", topic.BUY.event_types + topic.GUILD.event_types + ("login",), ())


def _latest(events: DataFrame, key: str, out: str, value: str, where: Column) -> DataFrame:
    """Add ``out``: ``value`` of the key's latest event up to each one for which ``where`` holds."""
    bucketed = events.withColumn("_bucket", F.floor(F.unix_seconds("timestamp") / F.lit(BUCKET_SECONDS)))
    scanned = prefix_scan(bucketed, key, "_bucket", PLACE, [Running("_latest", F.when(where, F.struct(*PLACE, value)))])
    return scanned.withColumn(out, F.col("_latest")[value]).drop("_latest", "_bucket")


def guild_item_sales(records: DataFrame) -> DataFrame:
    """Purchases and distinct buyers per item and guild, by the guild each buyer had joined last before buying.

    Purchases with equal payload bytes are one purchase, at its earliest place.  ``guild``
    is null for buyers that had joined none.  Events without a text username, item or
    guild name are left out.
    """
    buys = topic.family_records(records, topic.BUY).select(
        F.sha2("value", 256).alias("payload"), topic.text_field("username").alias("username"),
        topic.text_field("item_type").alias("item_type"), F.struct(*PLACE).alias("place")).where(
        "username is not null and item_type is not null")
    buys = buys.groupBy("payload", "username", "item_type").agg(F.min("place").alias("place")).select(
        "username", "item_type", "place.*")
    joins = topic.family_records(records, topic.GUILD).select(
        topic.text_field("username").alias("username"), topic.text_field("guild_name").alias("joined"), *PLACE).where(
        "username is not null and joined is not null")
    events = materialize(buys.unionByName(joins, allowMissingColumns=True), "guild-sales")
    sales = _latest(events, "username", "guild", "joined", F.col("joined").isNotNull()).where("item_type is not null")
    per_buyer = sales.groupBy("guild", "item_type", "username").agg(F.count("*").alias("purchases"))
    return per_buyer.groupBy("guild", "item_type").agg(
        F.sum("purchases").alias("purchases"), F.count("*").alias("buyers"))


def login_players(records: DataFrame) -> DataFrame:
    """Every login event with its session id and the player who used that session.

    Login events carry no username.  The player is the one of the latest purchase or guild
    join with the session id before the login; if there is none before it, of the earliest
    after it; null if the session id is missing or never used.
    """
    cookies = F.create_map(F.lit("Cookie"), topic.text_field("Cookie"))
    events = topic.family_records(records, TRACKED).select(
        *PLACE, (F.col("ev.event_type") == "login").alias("is_login"), http.session_cookie(cookies).alias("session_id"),
        topic.text_field("username").alias("player"))
    events = materialize(events.where("is_login or (player is not null and session_id is not null)"), "session-uses")
    uses = ~F.col("is_login")
    # written first, so that Spark sees its size and can split a session with very many logins
    first = materialize(events.where(uses).groupBy("session_id").agg(
        F.min(F.struct(*PLACE, "player"))["player"].alias("first_player")), "first-uses")
    known = _latest(events.where("session_id is not null"), "session_id", "latest_player", "player", uses).where("is_login")
    named = known.join(first, "session_id", "left").withColumn("username", F.coalesce("latest_player", "first_player"))
    unknown = events.where("is_login and session_id is null").withColumn("username", F.lit(None).cast("string"))
    columns = ["topic", "partition", "offset", "timestamp", "session_id", "username"]
    return named.select(columns).union(unknown.select(columns))
