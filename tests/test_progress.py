"""Every micro-batch leaves one row, beyond what a query remembers and across restarts."""

import os
import tempfile

from questlog.streaming.progress import ProgressTable


def test_one_row_per_batch_after_many_batches_and_a_restart(spark):
    work = tempfile.mkdtemp(prefix="questlog-progress-test-")
    incoming, ckpt, table = (os.path.join(work, name) for name in ("in", "ckpt", "progress"))
    os.mkdir(incoming)

    def run(files):
        for i in files:
            with open(os.path.join(incoming, f"{i:03d}.txt"), "w") as f:
                f.write("a line\n" * (i + 1))
        stream = spark.readStream.option("maxFilesPerTrigger", "1").text(incoming)
        with ProgressTable(spark, table) as progress:
            query = stream.writeStream.format("noop").option("checkpointLocation", ckpt).trigger(availableNow=True).start()
            query.awaitTermination()
        return query, progress

    first, _ = run(range(110))
    assert len(first.recentProgress) < 110
    second, progress = run(range(110, 113))
    rows = progress.read(second).orderBy("batch_id").collect()
    assert [r.batch_id for r in rows] == list(range(113))
    assert sorted(r.num_input_rows for r in rows) == list(range(1, 114))
    assert len({r.run_id for r in rows}) == 2 and all(r.trigger_execution_ms > 0 for r in rows)
