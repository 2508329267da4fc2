"""Progress of every micro-batch as a table that outlives the query and its restarts.

A running query remembers only its latest batches.  ``ProgressTable`` listens to the
session's streams instead and writes one small JSON file per batch, named after the query
and the batch.  A batch that is repeated after a failure replaces its own file, so the
table has one row per batch however often the query was restarted.
"""

from __future__ import annotations

import json
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryListener, StreamingQueryProgress

PROGRESS_SCHEMA = (
    "query_id string, run_id string, batch_id bigint, started string, num_input_rows bigint, "
    "input_rows_per_second double, processed_rows_per_second double, start_offset string, end_offset string, "
    "add_batch_ms bigint, wal_commit_ms bigint, query_planning_ms bigint, "
    "get_batch_ms bigint, latest_offset_ms bigint, trigger_execution_ms bigint, sink_rows bigint"
)
PHASES = {"add_batch_ms": "addBatch", "wal_commit_ms": "walCommit", "query_planning_ms": "queryPlanning",
          "get_batch_ms": "getBatch", "latest_offset_ms": "latestOffset", "trigger_execution_ms": "triggerExecution"}


def progress_row(p: StreamingQueryProgress) -> dict:
    """A batch's progress; offsets of several sources are separated by line breaks."""
    return {
        "query_id": str(p.id), "run_id": str(p.runId), "batch_id": p.batchId, "started": p.timestamp,
        "num_input_rows": p.numInputRows, "input_rows_per_second": p.inputRowsPerSecond,
        "processed_rows_per_second": p.processedRowsPerSecond,
        "start_offset": "\n".join(str(s.startOffset) for s in p.sources),
        "end_offset": "\n".join(str(s.endOffset) for s in p.sources),
        "sink_rows": p.sink.numOutputRows if p.sink is not None else None,
        **{column: p.durationMs.get(phase) for column, phase in PHASES.items()}}


class ProgressTable(StreamingQueryListener):
    """Records the progress of all streams of a session while the ``with`` block runs.

    Queries started inside must end before the block does; it then waits until
    their last batch is recorded.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.running, self.changed = set(), threading.Condition()

    def __enter__(self) -> "ProgressTable":
        self.spark.streams.addListener(self)
        return self

    def __exit__(self, *error) -> None:
        with self.changed:
            self.changed.wait_for(lambda: not self.running, timeout=60)
        self.spark.streams.removeListener(self)

    def onQueryStarted(self, event) -> None:
        with self.changed:
            self.running.add(event.runId)

    def onQueryProgress(self, event) -> None:
        row = progress_row(event.progress)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{row['query_id']}-{row['batch_id']:012d}.json")
        out = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).create(path, True)
        # written by a single call, so a row is never torn
        out.write(bytearray(json.dumps(row).encode()))
        out.close()

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        with self.changed:
            self.running.discard(event.runId)
            self.changed.notify_all()

    def read(self, query: StreamingQuery | None = None) -> DataFrame:
        """One row per recorded batch, of one query or of all."""
        rows = self.spark.read.schema(PROGRESS_SCHEMA).json(self.folder)
        return rows if query is None else rows.where(rows.query_id == str(query.id))
