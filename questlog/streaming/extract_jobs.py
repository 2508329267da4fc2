"""Stream jobs that land one event family from the topic into Parquet.

Source records come from Kafka (``kafka_source``) or, offline, from Parquet
files with the broker record columns (``record_file_source``).  The transform
is ``operators.topic.extract_family``: no Python runs per record and nothing is
shuffled, so each micro-batch is one narrow stage per topic partition.  The
Parquet sink with its checkpoint makes the landing exactly-once across
restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from questlog.operators import topic
from questlog.operators.topic import EventFamily


def kafka_source(spark: SparkSession, bootstrap_servers: str, subscribe: str = "events",
                 starting_offsets: str = "earliest", min_partitions: int | None = None) -> DataFrame:
    """Streaming read of the event topic."""
    reader = spark.readStream.format("kafka")
    for k, v in topic.kafka_reader_options(bootstrap_servers, subscribe, starting_offsets).items():
        reader = reader.option(k, v)
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load()


def record_file_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                       file_filter: str | None = None) -> DataFrame:
    """Streaming read of Parquet files holding broker records in folder ``path``.

    ``file_filter`` (a glob on file names) restricts the read to matching files.
    """
    reader = spark.readStream.schema(topic.RECORD_SCHEMA)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def start_family_job(records: DataFrame, family: EventFamily, output_path: str, checkpoint_path: str,
                     processing_time: str | None = "10 seconds", available_now: bool = False,
                     on_malformed: str = topic.DROP, query_name: str | None = None) -> StreamingQuery:
    """Start landing ``family`` from a streaming records source; returns the running query.

    ``available_now`` processes what is available and stops (backfills,
    tests); otherwise a micro-batch runs every ``processing_time``.
    """
    return start_landing(topic.extract_family(records, family, on_malformed), output_path, checkpoint_path,
                         query_name or f"land_{family.name}_events", processing_time, available_now)


def start_landing(rows: DataFrame, output_path: str, checkpoint_path: str, query_name: str,
                  processing_time: str | None = "10 seconds", available_now: bool = False) -> StreamingQuery:
    """Append streamed rows to a Parquet folder, each once across restarts; returns the running query."""
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", output_path).option("checkpointLocation", checkpoint_path)
              .queryName(query_name))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def land_until_caught_up(records: DataFrame, family: EventFamily, output_path: str, checkpoint_path: str,
                         on_malformed: str = topic.DROP) -> StreamingQuery:
    """Run the family job on everything available, wait for it to finish and return it."""
    q = start_family_job(records, family, output_path, checkpoint_path, available_now=True,
                         on_malformed=on_malformed)
    q.awaitTermination()
    return q


def kafka_range(spark: SparkSession, bootstrap_servers: str, subscribe: str = "events",
                starting_offsets: str = "earliest", ending_offsets: str = "latest") -> DataFrame:
    """One bounded read of the event topic between two offsets per partition (names or the connector's JSON)."""
    options = topic.kafka_reader_options(bootstrap_servers, subscribe, starting_offsets, ending_offsets)
    return spark.read.format("kafka").options(**options).load()
