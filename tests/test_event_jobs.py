"""Landing, restoring and counting topic events, against a direct reading; all events are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from questlog.operators import topic
from questlog.plans import event_jobs
from questlog.streaming import extract_jobs, sales

START = dt.datetime(2026, 6, 1, 9, 55, tzinfo=dt.timezone.utc)


def buy(name, item, inventory):
    return json.dumps({"event_type": "buy_item", "username": name, "item_type": item, "inventory": inventory, "Host": "h"})


EVENTS = [
    (0, buy("ann", "sword", ["sword"])),
    (10, buy("ann", "sword", ["sword", "axe", "sword"])),
    (4, buy("ann", "sword", ["sword", "axe", "sword"])),
    (11, buy("bob", 5, [])),
    (12, '{"event_type": "join_guild", "username": "bob", "guild_name": "tide"}'),
    (13, '{"event_type": "join_guild", "username": "bob", "guild_name": "ember"}'),
    (14, '{"event_type": "signup", "return_code": "0", "user_info": {"password": "old", "password": "secret", "guild": null}}'),
    (15, '{"event_type": "login", "user_info": {"password": null, "inventory": ["a"], "guild": "tide"}, "n": [1, {"b": null}]}'),
    (16, "{bad"),
]


@pytest.fixture
def folder(spark, tmp_path):
    rows = [(None, text.encode(), "events", 0, i, START + dt.timedelta(minutes=m), 0) for i, (m, text) in enumerate(EVENTS)]
    spark.createDataFrame(rows, topic.RECORD_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/event_records.parquet")
    return str(tmp_path)


def test_landed_buys_show_the_inventory(spark, folder):
    event_jobs.land_buy_inventories(spark, folder)
    rows = spark.sql(f"SELECT inventory FROM {event_jobs.INVENTORY_TABLE} ORDER BY size(inventory)").collect()
    spark.sql(f"DROP TABLE {event_jobs.INVENTORY_TABLE}")     # other tests list the catalog of this session
    assert [r.inventory for r in rows] == [[], ["sword"], ["sword", "axe", "sword"], ["sword", "axe", "sword"]]


def test_no_password_is_landed(spark, folder):
    signup, login = event_jobs.land_masked_accounts(spark, folder).orderBy("timestamp").collect()
    assert json.loads(signup.raw_event) == {
        "event_type": "signup", "return_code": "0", "user_info": {"password": "***", "guild": None}}
    assert json.loads(login.raw_event) == json.loads(EVENTS[7][1])
    assert (signup.user_info.password, signup.return_code) == ("***", "0")
    assert (login.user_info.password, login.user_info.inventory, login.user_info.guild) == (None, ["a"], "tide")
    plain = event_jobs.land_masked_accounts(spark, folder, mask=False).where("event_type = 'signup'").first()
    assert plain.raw_event == EVENTS[6][1] and plain.user_info.password == "secret"


def test_players_restored_from_events(spark, folder):
    rows = {r.username: tuple(r)[1:] for r in event_jobs.restore_players(spark, folder).collect()}
    assert rows == {"ann": (["sword", "axe", "sword"], None, 1), "bob": ([], "ember", 0)}


def test_sales_count_repeated_events_once_over_batches_and_restarts(spark, folder, tmp_path):
    expected = [(START.replace(minute=0), "sword", 2)]
    def shown(df):
        return [(r.hour_start.astimezone(dt.timezone.utc), r.item_type, r.purchases) for r in df.collect()]

    assert shown(event_jobs.stream_item_sales(spark, folder)) == expected
    records = spark.read.parquet(f"{folder}/event_records.parquet")
    for part in ("offset < 2", "offset >= 2"):
        records.where(part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/parts")
        source = extract_jobs.record_file_source(spark, f"{tmp_path}/parts")
        sales.start_sales_job(source, f"{tmp_path}/sales", f"{tmp_path}/checkpoint").awaitTermination()
    assert shown(sales.current_sales(spark, f"{tmp_path}/sales")) == expected
    assert spark.read.parquet(f"{tmp_path}/sales/ledger").where(F.col("counted_at").isNotNull()).count() == 1


def test_undeclared_fields_are_reported_with_type_and_first_time(spark):
    # made-up payloads with keys and types that the landing schemas lack
    payloads = ["""{"event_type": "buy_item", "username": 7, "item_type": "axe", "Inventory": [1], "user_info": {"age": 3, "inventory": []}}""",
                """{"event_type": "buy_item", "username": 8.5, "gift": true, "gift": null, "user_info": "text"}""",
                """{"event_type": "join_guild", "user_info": {"password": 1}, "host": "h", "Host": "h"}""",
                """{"event_type": "login", "user_info": {"password": 1, "session_datetime": null, "deep": {"er": 1}}}""",
                """{"event_type": "default", "other": 1}""", "{bad", "[1]"]
    rows = [(p, f"2026-06-01 00:00:0{i}") for i, p in enumerate(payloads)]
    records = spark.createDataFrame(rows, "value string, timestamp string").selectExpr("encode(value, 'UTF-8') value", "timestamp(timestamp) timestamp")
    found = {(r.event_type, r.parent, r.field, r.json_type, r.records, r.first_seen.second)
             for r in topic.undeclared_fields(records).collect()}
    assert found == {
        ("buy_item", "", "username", "number", 2, 0), ("buy_item", "", "Inventory", "array", 1, 0),
        ("buy_item", "user_info", "age", "number", 1, 0), ("buy_item", "", "user_info", "string", 1, 1),
        ("join_guild", "", "user_info", "object", 1, 2), ("join_guild", "", "host", "string", 1, 2),
        ("login", "user_info", "password", "number", 1, 3), ("login", "user_info", "deep", "object", 1, 3)}
