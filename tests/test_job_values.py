"""Values that jobs return, against the sequential model of the rules and a direct reading of the tables."""

import json
from collections import Counter, defaultdict
from functools import reduce

import pytest

import sequential_model
from game_data import data_dir
from questlog.operators import topic
from questlog.operators.requests import prepared_requests
from questlog.plans import request_jobs, store_jobs, topic_jobs
from questlog.session import prepare

EVENT_TYPES = {"default": "default", "signup": "signup", "login": "login", "buy": "buy_item", "join_guild": "join_guild"}


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def log(spark, folder):
    requests = prepared_requests(prepare(spark).read.parquet(f"{folder}/game_requests.parquet"), keep=["headers"])
    return sorted((r.asDict(recursive=True) for r in requests.collect()), key=lambda r: (r["ts"], r["request_id"]))


def test_inventories_after_each_purchase(spark, folder, log):
    expected = {i: e["inventory"] for i, e in sequential_model.events(log).items() if e["event_type"] == "buy_item"}
    found = request_jobs.running_inventory(spark, folder).collect()
    assert {r.request_id: r.inventory for r in found} == expected and len(found) == len(expected) > 50


def test_stored_profiles_as_json(spark, folder, log):
    users = sequential_model.replay(log)[1]
    found = {r.username: json.loads(r.profile_json) for r in request_jobs.serialize_event_json(spark, folder).collect()}
    assert {n: (p["password"], p["inventory"], p.get("guild")) for n, p in found.items()} == {
        n: (u["password"], u["inventory"], u["guild"]) for n, u in users.items()}
    assert {n: p["session_datetime"] for n, p in found.items()} == {
        n: f"{u['last_active']:%Y-%m-%d %H:%M:%S}" for n, u in users.items()}


def test_first_signups_and_reissued_sessions(spark, folder, log):
    first, grants = {}, defaultdict(list)
    for r in log:
        if r["action"] == "signup" and None not in (r["q_username"], r["q_password"]) and r["q_username"] not in first:
            first[r["q_username"]] = r["request_id"], r["ts"], r["q_password"]
            if r["issued_session_id"] is not None:
                grants[r["issued_session_id"]].append(r["q_username"])
    assert {r.username: tuple(r)[1:] for r in request_jobs.antijoin_new_signups(spark, folder).collect()} == first
    assert {r.session_id: (r.grants, r.usernames) for r in request_jobs.session_id_collisions(spark, folder).collect()} == {
        s: (len(names), names) for s, names in grants.items() if len(names) > 1}


def test_credentials_are_checked_in_order(spark, folder, log):
    expected = {r["request_id"]: "missing_username" if r["q_username"] is None else
                "missing_password" if r["q_password"] is None else "present" for r in log if r["action"] in ("signup", "login")}
    found = {r.request_id: r.check for r in request_jobs.filter_credentials_present(spark, folder).collect()}
    assert found == expected and len(set(found.values())) > 1


def test_events_of_requests(spark, folder, log):
    hits = {r.request_id: json.loads(r.event) for r in request_jobs.replay_default_hits(spark, folder).collect()}
    assert hits == {r["request_id"]: {"event_type": "default"} | r["headers"] for r in log if r["action"] == "default"}
    merged = {r.request_id: dict(r.fields) for r in request_jobs.merge_request_headers(spark, folder).collect()}
    assert merged == {r["request_id"]: {"event_type": EVENT_TYPES[r["action"]]} | r["headers"]
                      for r in log if r["action"] in EVENT_TYPES}


def test_published_records(spark, folder, log, tmp_path):
    expected = sequential_model.events(log)
    found = {r.request_id: json.loads(r.value) for r in
             request_jobs.publish_request_events(spark, folder, f"{tmp_path}/events").collect()}
    assert found == expected
    records = request_jobs.sink_event_publish(spark, folder, f"{tmp_path}/records").collect()
    assert {(r.key, r.topic) for r in records} == {(None, "events")}
    as_text = lambda events: Counter(json.dumps(e, sort_keys=True) for e in events)
    assert as_text(json.loads(bytes(r.value)) for r in records) == as_text(expected.values())


def test_sessions_with_their_owners_profile(spark, folder):
    export = {r.key: r.value for r in spark.read.parquet(f"{folder}/state_export.parquet").collect()}
    found = store_jobs.join_user_profile(spark, folder).collect()
    assert len(found) > 5 and {r.has_profile for r in found} == {True, False}
    for r in found:
        assert export[r.session_id] == r.username
        if r.has_profile:
            assert r.inventory_size == len(json.loads(export[r.username])["inventory"])
        else:
            assert (r.session_datetime, r.inventory_size) == (None, None)


def test_catalog_table_holds_the_files_rows(spark, folder):
    files = spark.read.parquet(f"{folder}/landed_buys.parquet")
    for job in (topic_jobs.catalog_create_external, topic_jobs.scan_event_table):
        table = job(spark, folder)
        assert table.columns == files.columns
        assert table.exceptAll(files).isEmpty() and files.exceptAll(table).isEmpty()
    assert "events_buy" in str(topic_jobs.catalog_show_tables(spark, folder).collect())


def test_one_parse_gives_the_rows_that_the_streams_land(spark, folder):
    streams = (topic_jobs.pipeline_buy_events, topic_jobs.pipeline_guild_events, topic_jobs.pipeline_user_events)
    landed = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [job(spark, folder) for job in streams])
    once = topic_jobs.union_event_log(spark, folder)
    assert once.columns == landed.columns and once.count() > 100
    assert once.exceptAll(landed).isEmpty() and landed.exceptAll(once).isEmpty()


def test_payload_fields_by_their_names(spark, folder):
    payloads = {(r.partition, r.offset): bytes(r.value) for r in spark.read.parquet(f"{folder}/event_records.parquet").collect()}
    found = topic_jobs.parse_event_json(spark, folder).collect()
    for r in found:
        event = json.loads(payloads[r.partition, r.offset])
        for column, key in (("username", "username"), ("item_type", "item_type"), ("guild_name", "guild_name"),
                            ("cookie", "Cookie"), ("inventory", "inventory")):
            if isinstance(event.get(key), (str, list, type(None))):
                assert r.event[column] == event.get(key)
        info = event.get("user_info")
        assert (r.event.user_info and r.event.user_info.session_datetime) == (info and info.get("session_datetime"))
    spaced = {(r.partition, r.offset) for r in topic_jobs.filter_custom_predicate(spark, folder).collect()}
    names = {(r.partition, r.offset): json.loads(payloads[r.partition, r.offset]).get("username") for r in found}
    assert spaced == {place for place, name in names.items() if isinstance(name, str) and " " in name}


def test_families_keep_to_their_own_columns(spark):
    # a made-up login with a field that only purchases declare
    rows = [(None, b'{"event_type": "login", "username": "ann", "Cookie": "a"}', "events", 0, 0, None, 0)]
    row, = topic.extract_families(spark.createDataFrame(rows, topic.RECORD_SCHEMA)).collect()
    assert (row.event_type, row.username, row.cookie) == ("login", None, "a")
