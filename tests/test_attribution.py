"""Guilds of purchases, players of logins and the purchase table, against a direct reading of every record in order."""

import collections
import datetime as dt
import json
import re

import pytest
from game_data import data_dir
from pyspark.sql import functions as F

from questlog.operators import attribution, purchases, topic
from questlog.plans import event_jobs
from questlog.session import prepare
from questlog.sources import tables


def place(r):
    return r.timestamp, r.topic, r.partition, r.offset


def parsed(records):
    """(record, payload) of every well-formed event in order of time."""
    found = []
    for r in sorted(records.collect(), key=place):
        try:
            event = json.loads(r.value.decode())
        except ValueError:
            continue
        if isinstance(event, dict):
            found.append((r, event))
    return found


def session_id(event):
    cookie = event.get("Cookie")
    match = re.search(r'(?:^|;)\s*session_id="?([^;"]*)"?\s*(?:;|$)', cookie) if isinstance(cookie, str) else None
    return match and match[1]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def records(spark, request):
    return tables.read_topic_dump(prepare(spark), data_dir(request.param))


def test_sales_by_the_guild_of_the_time(spark, records):
    guild, seen, sales = {}, set(), collections.defaultdict(list)
    for r, event in parsed(records):
        name = event.get("username")
        if event.get("event_type") == "join_guild" and isinstance(name, str) and isinstance(event.get("guild_name"), str):
            guild[name] = event["guild_name"]
        if event.get("event_type") == "buy_item" and isinstance(name, str) and isinstance(event.get("item_type"), str):
            if bytes(r.value) not in seen:
                seen.add(bytes(r.value))
                sales[guild.get(name), event["item_type"]].append(name)
    found = {(r.guild, r.item_type): (r.purchases, r.buyers) for r in attribution.guild_item_sales(records).collect()}
    assert found == {k: (len(v), len(set(v))) for k, v in sales.items()} and len(found) > 5


def test_players_of_logins(spark, records):
    first, latest, logins = {}, {}, []
    for r, event in parsed(records):
        sid, name = session_id(event), event.get("username")
        if event.get("event_type") in ("buy_item", "join_guild") and isinstance(name, str) and sid is not None:
            first.setdefault(sid, name)
            latest[sid] = name
        if event.get("event_type") == "login":
            logins.append((r.partition, r.offset, sid, latest.get(sid)))
    expected = sorted((p, o, str(sid), str(name or first.get(sid))) for p, o, sid, name in logins)
    found = sorted((r.partition, r.offset, str(r.session_id), str(r.username))
                   for r in attribution.login_players(records).collect())
    assert found == expected and len(found) > 5


def test_a_session_passes_from_one_player_to_another(spark):
    # made-up events: a login before any use, one between two holders, one of an unused session and one without a cookie
    def use(name):
        return {"event_type": "buy_item", "username": name, "item_type": "axe", "Cookie": "a=b; session_id=7"}
    events = [{"event_type": "login", "Cookie": "session_id=7"}, use("ann"), {"event_type": "login", "Cookie": "session_id=7"},
              use("bob"), {"event_type": "login", "Cookie": "session_id=7"}, {"event_type": "login", "Cookie": "session_id=8"},
              {"event_type": "login"}, {"event_type": "login", "Cookie": None}]
    start = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    rows = [(None, json.dumps(e).encode(), "events", 0, i, start + dt.timedelta(hours=i), 0) for i, e in enumerate(events)]
    found = attribution.login_players(spark.createDataFrame(rows, topic.RECORD_SCHEMA)).collect()
    assert {r.offset: r.username for r in found} == {0: "ann", 2: "ann", 4: "bob", 5: None, 6: None, 7: None}


def test_purchases_of_both_sources_once_and_again(spark, records, tmp_path):
    earliest = {}
    for r, event in parsed(records):
        if event.get("event_type") == "buy_item":
            earliest.setdefault(r.value.decode(), r.timestamp)
    some = sorted(earliest)[0]
    # made-up landed copies: one earlier than the topic's, one unreadable time of a purchase that only lies here
    alone = '{"event_type": "buy_item", "username": "zed", "item_type": null, "inventory": ["a", "a"]}'
    landed = spark.createDataFrame([(some, "2026-01-01 00:00:00.5"), (alone, "yesterday"), ("{bad", "2026-01-01 00:00:00")],
                                   "raw_event string, timestamp string")
    target = str(tmp_path / "purchases")
    source = records.select("value", "timestamp")
    for part in (source, purchases.landed_records(landed), source):
        purchases.add_purchases(part, target)
    rows = purchases.read_purchases(spark, target).withColumn("at", F.unix_micros("purchased_at")).collect()
    found = {r.raw_event: r for r in rows}
    assert len(rows) == len(found) == len(earliest) + 1
    assert (found[alone].purchased_at, found[alone].username, found[alone].item_type, found[alone].inventory) == (None, "zed", None, ["a", "a"])
    assert found[some].at == 1767225600_500000
    assert all(found[text].purchased_at == at for text, at in earliest.items() if text != some)
    assert all(found[text].inventory == json.loads(text).get("inventory") for text in earliest)


def test_archive_in_several_runs_holds_every_record_once(spark, records, tmp_path):
    from questlog.streaming import archive, extract_jobs
    folder, out = f"{tmp_path}/topic", f"{tmp_path}/archive"
    for part in ("partition % 2 = 0", "partition % 2 = 1", None):
        if part:
            records.where(part).write.mode("append").parquet(folder)
        archive.archive_new_records(extract_jobs.record_file_source(spark, folder), out, f"{tmp_path}/checkpoint")
    kept = archive.read_archive(spark, out)
    assert kept.drop("day").exceptAll(records).isEmpty() and kept.count() == records.count()
    assert kept.where("day != to_date(timestamp)").isEmpty()


def test_jobs_read_the_whole_tables(spark):
    folder = data_dir("sf0.001")
    total = tables.read_topic_dump(spark, folder).count()
    assert event_jobs.archive_topic(spark, folder).count() == total
    bought = event_jobs.purchase_history(spark, folder)
    landed = tables.read_landed_buys(spark, folder).select("raw_event").distinct().count()
    assert bought.count() == bought.select("raw_event").distinct().count() >= landed
