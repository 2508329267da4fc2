"""The command-line runner drives the same jobs."""

import os
import tempfile

from game_data import data_dir
from questlog.cli import main


def test_job_command_writes_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="questlog-cli-"), "count")
    main(["job", "count_item_purchases", "--folder", data_dir("sf0.01"), "--output", out])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0].purchases > 0


def test_land_command_lands_a_family(spark):
    work = tempfile.mkdtemp(prefix="questlog-cli-")
    main(["land", "--family", "guild", "--records", data_dir("sf0.01"), "--file-filter", "event_records.parquet",
          "--output", os.path.join(work, "guild"), "--checkpoint", os.path.join(work, "ckpt"), "--available-now"])
    landed = spark.read.parquet(os.path.join(work, "guild"))
    assert landed.count() > 0 and landed.where("event_type != 'join_guild'").count() == 0
