"""Sales per item and hour, kept current while the event topic streams in.

Producers send some events again, at any later time, so a purchase is known by a hash
of its payload.  Each micro-batch looks its purchases up in the ledger of earlier
batches and appends two things: the new ledger entries and the resulting changes of the
sales per hour.  Both carry the batch number, and a batch that runs again after a
restart appends the same rows again, which readers count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from questlog.operators import topic

LEDGER_SCHEMA = "batch long, purchase binary, item_type string, sold_at timestamp, counted_at timestamp"
CHANGE_SCHEMA = "batch long, hour_start timestamp, item_type string, change long"


def purchases(records: DataFrame) -> DataFrame:
    """One row per distinct buy payload with an item: its hash, item and earliest record time."""
    buys = topic.family_records(records, topic.BUY).select(
        F.unhex(F.sha2("value", 256)).alias("purchase"), topic.text_field("item_type").alias("item_type"), "timestamp")
    return buys.where(F.col("item_type").isNotNull()).groupBy("purchase", "item_type").agg(
        F.min("timestamp").alias("sold_at"))


def start_sales_job(records: DataFrame, base: str, checkpoint_path: str,
                    processing_time: str | None = None) -> StreamingQuery:
    """Start counting sales from a streaming records source into tables under ``base``.

    Without ``processing_time`` the job stops once it has counted everything available.
    """
    ledger, changes = f"{base}/ledger", f"{base}/changes"
    for path, schema in ((ledger, LEDGER_SCHEMA), (changes, CHANGE_SCHEMA)):
        records.sparkSession.createDataFrame([], schema).write.mode("append").parquet(path)

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.col("batch") < batch_id)
        known = earlier.groupBy("purchase").agg(F.min("sold_at").alias("counted_at"))
        found = purchases(batch).join(known, "purchase", "left").where("counted_at is null or sold_at < counted_at")
        found.select(F.lit(batch_id).cast("long").alias("batch"), "purchase", "item_type", "sold_at", "counted_at"
                     ).write.mode("append").parquet(ledger)
        # a copy with an earlier time moves its purchase to that hour
        moved = F.array(F.struct(F.col("sold_at").alias("at"), F.lit(1).alias("change")),
                        F.struct(F.col("counted_at").alias("at"), F.lit(-1).alias("change")))
        written = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.col("batch") == batch_id).distinct()
        written.select("batch", "item_type", F.inline(moved)).where("at is not null").groupBy(
            "batch", F.date_trunc("hour", "at").alias("hour_start"), "item_type").agg(
            F.sum("change").alias("change")).write.mode("append").parquet(changes)

    writer = records.writeStream.foreachBatch(count_batch).option("checkpointLocation", checkpoint_path)
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.queryName("item_sales").trigger(**trigger).start()


def current_sales(spark: SparkSession, base: str) -> DataFrame:
    """Purchases per hour and item, as counted so far."""
    changes = spark.read.schema(CHANGE_SCHEMA).parquet(f"{base}/changes").distinct()
    return changes.groupBy("hour_start", "item_type").agg(F.sum("change").alias("purchases")).where("purchases > 0")
