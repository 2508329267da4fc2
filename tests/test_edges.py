"""Inputs that ordinary logs rarely hold; all rows are made up for the tests."""

import datetime as dt

from game_data import data_dir
from pyspark.sql import functions as F

from questlog.functions import clock, payload
from questlog.operators import requests as req_ops
from questlog.operators.replay import Replay
from questlog.plans import topic_jobs
from questlog.streaming.stateful import REQUEST_SCHEMA

HOST = "http://game.example.com"


def test_a_later_login_of_the_same_second_does_not_revive_a_buy(spark):
    start = dt.datetime(2026, 6, 1)
    at = [0, 10000.1, 10000.5, 10000.9]
    urls = ["/signup?username=ann&password=p", "/buy/sword", "/login?username=ann&password=p", "/buy/sword"]
    rows = [(i, start + dt.timedelta(seconds=s), HOST + u, {"Cookie": "session_id=123"}, "123" if not i else None)
            for i, (s, u) in enumerate(zip(at, urls))]
    log = req_ops.parse_requests(spark.createDataFrame(rows, REQUEST_SCHEMA))
    outcome = {r.request_id: (r.outcome, r.idle) for r in Replay(log).decisions.collect()}
    assert outcome[1] == ("expired", 10000)
    assert outcome[3] == ("ok", 0)


def test_topic_stored_as_part_files_is_read_whole(spark, tmp_path):
    records = spark.read.parquet(f"{data_dir('sf0.001')}/event_records.parquet")
    records.repartition(3).write.parquet(f"{tmp_path}/event_records.parquet")
    whole = topic_jobs.sword_count_end_to_end(spark, data_dir("sf0.001")).collect()
    assert topic_jobs.sword_count_end_to_end(spark, str(tmp_path)).collect() == whole and whole[0][0] > 0


def test_white_space_before_json_and_line_breaks_after_values(spark):
    texts = spark.createDataFrame([('\n\t{"event_type":"buy_item"}',)], "value string").select(
        payload.classify_payload(F.encode("value", "UTF-8")).alias("c"))
    assert texts.select("c.event_type", "c.malformed").first() == ("buy_item", False)
    times = spark.createDataFrame([("2026-06-28 23:00:00\n",), ("2026-06-28 23:00:00",)], "t string")
    assert [r[0] is None for r in times.select(clock.parse_session_time("t")).collect()] == [True, False]
