"""Landing, catalog and record-level jobs on the topic dump and landed buy files."""

import json

from pyspark.sql import functions as F

from game_data import data_dir
from test_payload import python_classify
from questlog.plans import topic_jobs


def python_sword_count(spark, folder):
    n = 0
    for r in spark.read.parquet(folder + "/event_records.parquet").select("value").collect():
        et, bad = python_classify(bytes(r.value))
        if not bad and et == "buy_item" and json.loads(bytes(r.value).decode()).get("item_type") == "sword":
            n += 1
    return n


def test_sword_count_end_to_end(spark):
    folder = data_dir("sf0.001")
    got = topic_jobs.sword_count_end_to_end(spark, folder).collect()
    assert got[0].purchases == python_sword_count(spark, folder)
    assert [r.tableName for r in spark.sql("SHOW TABLES").where("not isTemporary").collect()] == ["events_buy"]


def test_describe_and_view(spark):
    folder = data_dir("sf0.01")
    d = topic_jobs.catalog_describe(spark, folder).orderBy("position").collect()
    assert [r.col_name for r in d][:5] == ["raw_event", "timestamp", "accept", "host", "user_agent"]
    assert d[-1].data_type == "struct<password:string,session_datetime:string,inventory:array<string>>"
    v = topic_jobs.events_buy_view(spark, folder)
    assert v.columns[:6] == ["raw_event", "accept", "host", "user_agent", "event_type", "timestamp"]


def test_compaction_keeps_rows(spark):
    folder = data_dir("odd")
    original = spark.read.parquet(folder + "/landed_buys.parquet")
    compacted = topic_jobs.compact_landed_buys(spark, folder)
    assert compacted.exceptAll(original).count() == 0 and original.exceptAll(compacted).count() == 0


def test_approx_buyers_within_five_percent(spark):
    folder = data_dir("sf0.01")
    approx = {(r.day, r.item_type): r.buyers for r in topic_jobs.approx_distinct_buyers(spark, folder).collect()}
    exact = spark.read.parquet(folder + "/landed_buys.parquet").where("item_type is not null").groupBy(
        "item_type", F.substring("timestamp", 1, 10).alias("day")).agg(F.count_distinct("username").alias("n"))
    for r in exact.collect():
        assert abs(approx[(r.day, r.item_type)] - r.n) <= 0.05 * r.n


def test_bounded_replay(spark):
    folder = data_dir("sf0.01")
    recs = spark.read.parquet(folder + "/event_records.parquet")
    p = recs.select("partition", "offset").orderBy("partition", "offset").first()
    got = topic_jobs.source_event_replay(spark, folder, {p.partition: (p.offset, p.offset + 5)})
    assert got.where(f"partition = {p.partition}").count() == recs.where(
        f"partition = {p.partition} and offset >= {p.offset} and offset < {p.offset + 5}").count()
    assert got.where(f"partition != {p.partition}").count() == recs.where(f"partition != {p.partition}").count()
