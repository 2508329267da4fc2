"""Physical-plan properties the jobs rely on for scale."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from game_data import data_dir
from questlog.operators import topic
from questlog.plans import request_jobs, topic_jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filtered_count_pushes_predicate_and_prunes_columns(spark):
    plan = plan_text(topic_jobs.count_item_purchases(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(item_type), EqualTo(item_type,sword)]" in plan
    assert "ReadSchema: struct<item_type:string>" in plan


def test_family_extraction_is_narrow_and_stays_in_the_jvm(spark):
    records = spark.read.parquet(data_dir("sf0.01") + "/event_records.parquet")
    for family in (topic.BUY, topic.GUILD, topic.USER):
        plan = plan_text(topic.extract_family(records, family))
        assert "Exchange" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fail_mode_stops_on_malformed_payloads(spark):
    # a malformed payload made up for the test
    records = spark.createDataFrame([(b"{bad",), (b'{"event_type": "buy_item"}',)], "value binary").select(
        F.lit("events").alias("topic"), F.lit(0).alias("partition"), F.lit(1).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"), "value")
    assert topic.extract_family(records, topic.BUY).count() == 1
    with pytest.raises(PySparkException):
        topic.extract_family(records, topic.BUY, on_malformed=topic.FAIL).collect()


def test_login_profiles_are_built_after_the_last_join(spark):
    logins = request_jobs.replay_logins(spark, data_dir("sf0.001"))
    plan = logins._jdf.queryExecution().optimizedPlan().toString()
    # a plan lists its last step first
    assert -1 < plan.find("slice(") < plan.find("Join ")
