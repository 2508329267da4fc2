"""Jobs that land more of each topic event, rebuild players from events and count sales live."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.operators import attribution, catalog, purchases, topic
from questlog.session import materialize, prepare, work_folder
from questlog.sources import tables
from questlog.streaming import archive, extract_jobs, sales

INVENTORY_TABLE = "events_buy_inventory"


def _stream(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return extract_jobs.record_file_source(spark, tables.stream_path(folder, tables.EVENT_RECORDS))


def land_buy_inventories(spark: SparkSession, folder: str) -> DataFrame:
    """Buy events with the inventory each purchase left, landed and declared as a catalog table."""
    out = work_folder(spark, "events-buy-inventory")
    extract_jobs.land_until_caught_up(_stream(spark, folder), topic.BUY_WITH_INVENTORY, out, f"{out}-checkpoint")
    return catalog.register_table(spark, out, topic.BUY_WITH_INVENTORY, INVENTORY_TABLE)


def land_masked_accounts(spark: SparkSession, folder: str, mask: bool = True) -> DataFrame:
    """Signup and login events with guild and return code; passwords are masked before anything is written."""
    out = work_folder(spark, "events-account")
    accounts = topic.extract_accounts(_stream(spark, folder), mask)
    extract_jobs.start_landing(accounts, out, f"{out}-checkpoint", "land_accounts", available_now=True).awaitTermination()
    return spark.read.schema(topic.ACCOUNT.ddl).parquet(out)


def restore_players(spark: SparkSession, folder: str) -> DataFrame:
    """Every player's inventory and guild as the topic's events show them, and purchases whose events are missing.

    The longest inventory of a player is the last one.  It is chosen by its length and
    place in the topic, so that only chosen inventories are moved between tasks.
    """
    prepare(spark)
    records = tables.read_topic_dump(spark, folder)
    place = F.struct("timestamp", "topic", "partition", "offset").alias("place")
    buys = materialize(topic.family_records(records, topic.BUY).select(
        topic.text_field("username").alias("username"), place, topic.text_list_field("inventory").alias("inventory"),
        topic.text_field("item_type").alias("item_type")).where(
        "username is not null and inventory is not null and item_type is not null").select(
        "username", "place", F.size("inventory").alias("items"), "inventory"), "purchases")
    # an inventory's length is the number of the purchase that led to it
    numbers = buys.groupBy("username", "items").agg(F.max("place").alias("place"))
    latest = numbers.groupBy("username").agg(
        F.max(F.struct("items", "place")).alias("last"), F.count_if(F.col("items") > 0).alias("seen"))
    latest = latest.select("username", "last.place", (F.col("last.items") - F.col("seen")).alias("missing_purchases"))
    inventories = latest.join(buys.select("username", "place", "inventory"), ["username", "place"]).dropDuplicates(["username"])

    guilds = topic.family_records(records, topic.GUILD).select(
        topic.text_field("username").alias("username"), place, topic.text_field("guild_name").alias("guild")).where(
        "username is not null and guild is not null").groupBy("username").agg(
        F.max(F.struct("place", "guild"))["guild"].alias("guild"))
    return materialize(inventories.join(guilds, "username", "full").select(
        "username", F.coalesce("inventory", F.array().cast("array<string>")).alias("inventory"), "guild",
        F.coalesce("missing_purchases", F.lit(0)).cast("long").alias("missing_purchases")), "restored-players")


def stream_item_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per item and hour from the topic read as a stream, each purchase once however often it was sent."""
    base = work_folder(spark, "item-sales")
    sales.start_sales_job(_stream(spark, folder), base, f"{base}-checkpoint").awaitTermination()
    return sales.current_sales(spark, base)


def undeclared_event_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and types of landed events that their declared schemas drop, so that new game data is noticed."""
    prepare(spark)
    return topic.undeclared_fields(tables.read_topic_dump(spark, folder))


def guild_item_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases per item and guild, by the guild each buyer belonged to at the time."""
    prepare(spark)
    return attribution.guild_item_sales(tables.read_topic_dump(spark, folder))


def login_players(spark: SparkSession, folder: str) -> DataFrame:
    """The player behind each login event, through the session ids of purchases and guild joins."""
    prepare(spark)
    return attribution.login_players(tables.read_topic_dump(spark, folder))


def purchase_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """One table of all purchases in the landed buy files and the event topic, each once, with its inventory."""
    prepare(spark)
    target = target or work_folder(spark, "purchase-history")
    landed = purchases.landed_records(tables.read_landed_buys(spark, folder))
    purchases.add_purchases(landed.union(tables.read_topic_dump(spark, folder).select("value", "timestamp")), target)
    return purchases.read_purchases(spark, target)


def archive_topic(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The event topic archived by UTC day up to its present end."""
    target = target or work_folder(spark, "topic-archive")
    archive.archive_new_records(_stream(spark, folder), f"{target}/records", f"{target}/checkpoint")
    return archive.read_archive(spark, f"{target}/records")
