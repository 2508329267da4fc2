"""One table of all purchases, gathered from landed buy files and the event topic.

The same purchase may lie in both, and several times in each.  Its payload names it:
inventories grow with every purchase, so no two purchases have equal payloads.  The
table has two parts under one folder.  ``purchases`` holds every payload once and is only
appended to; ``times`` holds the times at which a purchase was seen, so that an earlier
copy found later moves no payload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.operators import topic
from questlog.session import materialize, remove_folder

PURCHASES = "purchase_id string, raw_event string, username string, item_type string, inventory array<string>"
TIMES = "purchase_id string, purchased_at timestamp"


def landed_records(landed: DataFrame) -> DataFrame:
    """Landed buys as records; their times are UTC text, null where it cannot be read."""
    return landed.select(F.col("raw_event").cast("binary").alias("value"),
                         F.concat("timestamp", F.lit("Z")).try_cast("timestamp").alias("timestamp"))


def _part(spark: SparkSession, target: str, name: str, schema: str) -> DataFrame:
    """A part of the table, made empty when it does not exist yet."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{target}/{name}")
    return spark.read.schema(schema).parquet(f"{target}/{name}")


def add_purchases(records: DataFrame, target: str) -> None:
    """Add the purchases among ``records`` (value, timestamp) that the table in ``target`` lacks.

    Running again with the same records, also after a failure, adds nothing twice.  One
    run at a time may write to a table.
    """
    spark, made = records.sparkSession, []
    buys = topic.family_records(records.select("value", "timestamp"), topic.BUY)
    seen = buys.groupBy("value").agg(F.min("timestamp").alias("purchased_at")).withColumn("purchase_id", F.sha2("value", 256))
    seen = materialize(seen, "purchases", made)

    known = _part(spark, target, "purchases", PURCHASES).select("purchase_id")
    new = topic.classify(seen.join(known, "purchase_id", "left_anti"))
    new.select("purchase_id", F.col("value").cast("string").alias("raw_event"),
               topic.text_field("username").alias("username"), topic.text_field("item_type").alias("item_type"),
               topic.text_list_field("inventory").alias("inventory")).write.mode("append").parquet(f"{target}/purchases")

    times = _part(spark, target, "times", TIMES).groupBy("purchase_id").agg(F.min("purchased_at").alias("known_at"))
    earlier = seen.join(times, "purchase_id", "left").where(
        "purchased_at is not null and (known_at is null or purchased_at < known_at)")
    earlier.select("purchase_id", "purchased_at").write.mode("append").parquet(f"{target}/times")
    for folder in made:
        remove_folder(spark, folder)


def read_purchases(spark: SparkSession, target: str) -> DataFrame:
    """Every purchase once with the earliest time of its copies, null if none has a readable one."""
    times = _part(spark, target, "times", TIMES).groupBy("purchase_id").agg(F.min("purchased_at").alias("purchased_at"))
    return _part(spark, target, "purchases", PURCHASES).join(times, "purchase_id", "left").select(
        "raw_event", "purchased_at", "username", "item_type", "inventory")
