"""Stream landing jobs against their batch equivalents and exact round trips."""

from game_data import data_dir
from questlog.plans import topic_jobs


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streamed_families_equal_batch_extraction(spark):
    folder = data_dir("odd")
    buy = topic_jobs.pipeline_buy_events(spark, folder)
    assert buy.columns == ["raw_event", "timestamp", "accept", "host", "user_agent", "event_type",
                           "username", "item_type", "cookie", "item_quality", "user_info"]
    assert same_rows(buy, topic_jobs.project_flatten(spark, folder))
    assert same_rows(topic_jobs.stream_checkpoint_resume(spark, folder), buy)
    assert same_rows(topic_jobs.stream_trigger(spark, folder), buy)
    guild = topic_jobs.pipeline_guild_events(spark, folder)
    user = topic_jobs.pipeline_user_events(spark, folder)
    assert len(guild.columns) == 9 and len(user.columns) == 8
    union = topic_jobs.union_event_log(spark, folder)
    assert union.count() == buy.count() + guild.count() + user.count()
    assert union.where("event_type = 'buy_item'").count() == buy.count()


def test_pass_through_stream_round_trips_records(spark):
    folder = data_dir("odd")
    records = spark.read.parquet(folder + "/event_records.parquet")
    assert same_rows(topic_jobs.source_event_stream(spark, folder), records)
    assert same_rows(topic_jobs.sink_parquet_stream(spark, folder), topic_jobs.project_envelope(spark, folder))


def test_parse_event_json_keeps_nesting(spark):
    folder = data_dir("sf0.01")
    parsed = topic_jobs.parse_event_json(spark, folder)
    assert parsed.count() == topic_jobs.extract_event_type(spark, folder).where("not malformed").count()
    logins = parsed.where("event.event_type = 'login' and event.user_info.inventory is not null")
    assert logins.count() > 0
