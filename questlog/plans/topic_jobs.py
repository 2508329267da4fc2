"""Jobs over the event topic dump and the landed buy files.

Every function takes ``(spark, folder)``: the session and the folder holding
``event_records.parquet`` / ``landed_buys.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.functions import payload
from questlog.operators import catalog, landed, topic
from questlog.session import prepare, work_folder
from questlog.sources import tables
from questlog.streaming import extract_jobs
from questlog.streaming.progress import ProgressTable

RECORD_KEY = ["topic", "partition", "offset"]

# Plain SQL statements of what some jobs return, over the tables registered
# under their own names; the tests run them in DuckDB as an independent check.
COUNT_SWORD_PURCHASES_SQL = "SELECT count(*) AS purchases FROM landed_buys WHERE item_type = 'sword'"
PURCHASES_AND_BUYERS_PER_ITEM_SQL = (
    "SELECT item_type, count(*) AS purchases, count(DISTINCT username) AS buyers "
    "FROM landed_buys GROUP BY item_type")
BUY_TABLE_SHAPE_SQL = "SELECT 'events_buy' AS table_name, 11 AS columns, count(*) AS rows FROM landed_buys"
DROPPED_BUY_TABLE_SQL = (
    "SELECT 'events_buy' AS table_name, false AS \"exists\", count(*) AS folder_rows FROM landed_buys")

# The analysts' question the buy table was built for, as run through the catalog.
SWORD_COUNT_SQL = "SELECT count(*) AS purchases FROM events_buy WHERE item_type = 'sword'"


def _records(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return tables.spread(tables.read_topic_dump(spark, folder))


# ---------------------------------------------------------------- record level
def decode_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's payload bytes as text."""
    r = _records(spark, folder)
    return r.select(*RECORD_KEY, payload.payload_text("value").alias("payload"))


def record_time_string(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's broker time as UTC text, fraction trimmed."""
    r = _records(spark, folder)
    return r.select(*RECORD_KEY, payload.utc_time_text("timestamp").alias("time_text"))


def extract_event_type(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's event_type (exact JSON string) and whether the payload is malformed."""
    c = topic.classify(_records(spark, folder))
    return c.select(*RECORD_KEY, F.col("ev.event_type").alias("event_type"), F.col("ev.malformed").alias("malformed"))


def _family_keys(spark: SparkSession, folder: str, family: topic.EventFamily) -> DataFrame:
    return topic.family_records(_records(spark, folder), family).select(*RECORD_KEY)


def filter_buy_events(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the buy family (event_type exactly buy_item)."""
    return _family_keys(spark, folder, topic.BUY)


def filter_guild_events(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the guild family (event_type exactly join_guild)."""
    return _family_keys(spark, folder, topic.GUILD)


def filter_user_events(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the user family (event_type exactly signup or login)."""
    return _family_keys(spark, folder, topic.USER)


def project_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Payload text and record time of every record."""
    return topic.envelope(_records(spark, folder))


def username_with_space(text):
    """Example predicate: the payload is one JSON object whose username is a string containing a space."""
    doc = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"\\u0001end"]')))
    single = (F.try_variant_get(doc, "$[1]", "string") == F.lit(payload.SENTINEL)) & F.try_variant_get(doc, "$[2]", "variant").isNull()
    user = F.try_variant_get(doc, "$[0].username", "variant")
    is_object = F.substring(F.ltrim(text, F.lit(" \t\r\n")), 1, 1) == F.lit("{")
    is_string = F.schema_of_variant(user) == F.lit("STRING")
    return F.when(F.is_valid_utf8(text) & single & is_object & is_string,
                  F.try_variant_get(user, "$", "string").contains(" "))


def filter_custom_predicate(spark: SparkSession, folder: str, predicate=None, on_malformed: str = topic.DROP) -> DataFrame:
    """Records whose payload satisfies a caller-supplied predicate (default: a username with a space)."""
    r = _records(spark, folder)
    return topic.filter_payload(r, predicate or username_with_space, on_malformed).select(*RECORD_KEY)


def event_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per (event_type, malformed)."""
    return topic.event_type_counts(_records(spark, folder))


def malformed_event_quarantine(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Malformed records with their reason, written to their own folder and read back."""
    q = topic.quarantine(_records(spark, folder))
    target = target or work_folder(spark, "quarantine")
    q.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def topic_offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """First/last offset, count and time range per topic partition."""
    return topic.offset_ranges(_records(spark, folder))


def source_event_replay(spark: SparkSession, folder: str, ranges: dict | None = None) -> DataFrame:
    """Bounded read between offsets per partition; by default every record."""
    return topic.bounded_replay(_records(spark, folder), ranges)


# ------------------------------------------------------------- stream landing
def land_buy_events(spark: SparkSession, records_folder: str):
    """Run the buy stream job over topic record files into a fresh folder; returns (path, query)."""
    prepare(spark)
    out = work_folder(spark, "events-buy")
    ckpt = work_folder(spark, "events-buy-checkpoint")
    src = extract_jobs.record_file_source(spark, records_folder)
    q = extract_jobs.land_until_caught_up(src, topic.BUY, out, ckpt)
    return out, q


def sword_count_from_topic_files(spark: SparkSession, records_folder: str) -> DataFrame:
    """Land buy events from topic record files, declare events_buy over them and count swords through the catalog."""
    out, _ = land_buy_events(spark, records_folder)
    catalog.register_table(spark, out)
    return spark.sql(SWORD_COUNT_SQL)


def sword_count_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """The buy job over the topic dump in ``folder``, then the sword count through the catalog."""
    return sword_count_from_topic_files(spark, tables.stream_path(folder, tables.EVENT_RECORDS))


def stream_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch progress of the buy landing job over the topic dump."""
    prepare(spark)
    out = work_folder(spark, "events-buy")
    ckpt = work_folder(spark, "events-buy-checkpoint")
    src = extract_jobs.record_file_source(spark, tables.stream_path(folder, tables.EVENT_RECORDS))
    with ProgressTable(spark, work_folder(spark, "stream-progress")) as progress:
        query = extract_jobs.land_until_caught_up(src, topic.BUY, out, ckpt)
    return progress.read(query)


def _landed_family(spark: SparkSession, folder: str, family: topic.EventFamily, **job) -> DataFrame:
    prepare(spark)
    out = work_folder(spark, f"events-{family.name}")
    ckpt = work_folder(spark, f"events-{family.name}-checkpoint")
    src = extract_jobs.record_file_source(spark, tables.stream_path(folder, tables.EVENT_RECORDS))
    q = extract_jobs.start_family_job(src, family, out, ckpt, **job)
    if job.get("available_now", True):
        q.awaitTermination()
    else:
        q.processAllAvailable()
        q.stop()
    return spark.read.schema(family.ddl).parquet(out)


def pipeline_buy_events(spark: SparkSession, folder: str) -> DataFrame:
    """The buy stream job run until caught up; its landed table (11 columns)."""
    return _landed_family(spark, folder, topic.BUY, available_now=True)


def pipeline_guild_events(spark: SparkSession, folder: str) -> DataFrame:
    """The guild stream job run until caught up; its landed table (9 columns)."""
    return _landed_family(spark, folder, topic.GUILD, available_now=True)


def pipeline_user_events(spark: SparkSession, folder: str) -> DataFrame:
    """The signup/login stream job run until caught up; its landed table (8 columns)."""
    return _landed_family(spark, folder, topic.USER, available_now=True)


def stream_trigger(spark: SparkSession, folder: str, processing_time: str = "1 second") -> DataFrame:
    """The buy stream job on a processing-time trigger, stopped once it has processed all input."""
    return _landed_family(spark, folder, topic.BUY, available_now=False, processing_time=processing_time)


def source_event_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The topic read as a stream and passed through unchanged to Parquet: the records as received."""
    prepare(spark)
    out = work_folder(spark, "topic-copy")
    ckpt = work_folder(spark, "topic-copy-checkpoint")
    src = extract_jobs.record_file_source(spark, tables.stream_path(folder, tables.EVENT_RECORDS))
    q = (src.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(topic.RECORD_SCHEMA).parquet(out)


def sink_parquet_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each micro-batch of envelopes (payload text, record time) appended to a Parquet folder."""
    prepare(spark)
    out = work_folder(spark, "envelopes")
    ckpt = work_folder(spark, "envelopes-checkpoint")
    src = extract_jobs.record_file_source(spark, tables.stream_path(folder, tables.EVENT_RECORDS))
    q = (topic.envelope(src).writeStream.format("parquet").outputMode("append").option("path", out)
         .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema("raw_event string, timestamp string").parquet(out)


def stream_checkpoint_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Land buys from the first half of the topic, restart on the same checkpoint with all of it.

    The records are split by offset into two files written by Spark; the second
    run reads only the new file, so the landed table has each buy record once.
    """
    prepare(spark)
    records = tables.read_topic_dump(spark, folder)
    staged = work_folder(spark, "topic-halves")
    middle = records.agg(F.percentile_approx("offset", 0.5).alias("m")).first()["m"]
    records.where(F.col("offset") <= middle).write.parquet(f"{staged}/part=1")
    out = work_folder(spark, "events-buy")
    ckpt = work_folder(spark, "events-buy-checkpoint")
    extract_jobs.land_until_caught_up(extract_jobs.record_file_source(spark, staged), topic.BUY, out, ckpt)
    records.where(F.col("offset") > middle).write.parquet(f"{staged}/part=2")
    extract_jobs.land_until_caught_up(extract_jobs.record_file_source(spark, staged), topic.BUY, out, ckpt)
    return spark.read.schema(topic.BUY.ddl).parquet(out)


def project_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """The buy family parsed and flattened in batch: the same columns the stream job lands."""
    return topic.extract_family(_records(spark, folder), topic.BUY)


def parse_event_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every well-formed record with its payload parsed into one declared nested struct."""
    return topic.parse_events(_records(spark, folder))


def union_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """The buy, guild and user family tables merged into one log, duplicates kept."""
    return topic.extract_families(_records(spark, folder))


# ---------------------------------------------------------------- landed buys
def _landed_location(folder: str) -> str:
    return tables.table_path(folder, tables.LANDED_BUYS)


def register_buy_table(spark: SparkSession, folder: str) -> DataFrame:
    """Re-declare events_buy over the landed buy files and report its shape."""
    catalog.register_table(spark, _landed_location(folder))
    return catalog.table_shape(spark)


def catalog_create_external(spark: SparkSession, folder: str) -> DataFrame:
    """Declare events_buy over the landed files and read it back."""
    return catalog.register_table(spark, _landed_location(folder))


def catalog_drop_table(spark: SparkSession, folder: str) -> DataFrame:
    """Drop events_buy and confirm the files are still readable."""
    location = _landed_location(folder)
    catalog.register_table(spark, location)
    catalog.drop_table(spark)
    exists = spark.catalog.tableExists(catalog.BUY_TABLE)
    rows = spark.read.parquet(location).agg(F.count(F.lit(1)).alias("folder_rows"))
    return rows.select(F.lit(catalog.BUY_TABLE).alias("table_name"), F.lit(exists).alias("exists"), "folder_rows")


def catalog_show_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Tables of the default database after events_buy is declared."""
    catalog.register_table(spark, _landed_location(folder))
    return catalog.show_tables(spark)


def catalog_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of events_buy: position, lower-cased name, type."""
    catalog.register_table(spark, _landed_location(folder))
    return catalog.describe(spark)


def events_buy_view(spark: SparkSession, folder: str) -> DataFrame:
    """The landed buy rows in the published column order."""
    return catalog.published_view(tables.read_landed_buys(spark, folder))


def scan_event_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed buy row through the catalog table, nested column included."""
    return catalog.register_table(spark, _landed_location(folder))


def count_item_purchases(spark: SparkSession, folder: str, item: str = landed.DEFAULT_ITEM) -> DataFrame:
    """Landed buy rows of one item (default sword)."""
    return landed.count_item_purchases(tables.read_landed_buys(spark, folder), item)


def filter_item_type(spark: SparkSession, folder: str, item: str = landed.DEFAULT_ITEM) -> DataFrame:
    """The landed buy rows of one item type."""
    return landed.filter_item_type(tables.read_landed_buys(spark, folder), item)


def item_purchase_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and distinct buyers per item type."""
    return landed.item_purchase_counts(tables.read_landed_buys(spark, folder))


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct buyers per day and item."""
    return landed.approx_distinct_buyers(tables.read_landed_buys(spark, folder))


def compact_landed_buys(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the landed buys into a fresh folder of right-sized files and switch events_buy to it."""
    target = work_folder(spark, "events-buy-compacted")
    out = landed.compact(tables.read_landed_buys(spark, folder), target)
    catalog.switch_location(spark, target)
    return out
