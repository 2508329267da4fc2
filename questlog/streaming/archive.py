"""Archive of the event topic by UTC day, kept before the broker deletes old records.

A run reads each partition from where the last one stopped up to the end it finds when it
starts, and then stops.  The checkpoint holds the last offsets, and the Parquet sink's log
names the files of finished batches, so a repeated or failed run neither loses a record
nor archives one twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from questlog.functions import payload
from questlog.operators import topic

ARCHIVE_SCHEMA = f"{topic.RECORD_SCHEMA}, day date"


def archive_new_records(records: DataFrame, archive: str, checkpoint: str) -> StreamingQuery:
    """Append what a streamed topic holds beyond the last run to the archive; returns the finished query."""
    by_day = records.select(*topic.RECORD_COLUMNS, payload.utc_wall_clock("timestamp").cast("date").alias("day"))
    query = (by_day.writeStream.format("parquet").partitionBy("day").outputMode("append")
             .option("path", archive).option("checkpointLocation", checkpoint)
             .queryName("archive_topic").trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archived records; a condition on ``day`` reads only that day's files."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive)
