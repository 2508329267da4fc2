"""The player-store export: key kinds, clock parsing, statuses and status lines."""

from pyspark.sql import functions as F

from questlog.functions import clock
from questlog.operators import store



def as_of():
    return clock.epoch_seconds(F.lit("2026-06-29 00:00:00").cast("timestamp_ntz"))


def export(spark):
    # Store rows made up for the test, including broken ones.
    rows = [
        ("alice", '{"password": "p", "session_datetime": "2026-06-28 23:00:00", "inventory": ["sword"]}'),
        ("bob", '{"password": "q", "session_datetime": "2026-06-27 23:30:00", "inventory": [], "guild": "g"}'),
        ("carol", '{"password": "r", "session_datetime": null, "inventory": null}'),
        ("dave", '{"password": "s", "session_datetime": "2026-06-28T20:00:00", "inventory": []}'),
        ("eve", '{"password": "t", "session_datetime": "2026-06-2'),
        ("123", '{"password": "u", "session_datetime": "2026-06-28 23:59:00", "inventory": []}'),
        ("1", "alice"), ("2", "bob"), ("3", "carol"), ("4", "dave"), ("5", "eve"), ("6", "123"), ("7", "nobody"),
        (" 8", "x"),
    ]
    return spark.createDataFrame(rows, "key string, value string")


def test_split_keys(spark):
    got = {r.key: r.kind for r in store.split_keys(export(spark)).collect()}
    assert got["123"] == "session" and got["1"] == "session" and got[" 8"] == "user" and got["alice"] == "user"


def test_profiles_and_idle(spark):
    p = store.profiles(export(spark))
    got = {r.username: r for r in p.collect()}
    assert "eve" not in got and got["dave"].clock is None and got["carol"].session_text is None
    idle = {r.username: (r.idle, r.idle_day_wrapped) for r in store.idle_seconds(p, as_of()).collect()}
    assert idle["alice"] == (3600, 3600)
    assert idle["bob"] == (88200, 1800)


def test_status_snapshot_and_lines(spark):
    snap = store.status_snapshot(export(spark), as_of())
    st = {r.key: (r.status, r.status_day_wrapped) for r in snap.where("kind = 'session'").collect()}
    assert st["1"] == ("active", "active")
    assert st["2"] == ("inactive", "active")
    assert st["3"] == ("inactive", "inactive")
    assert st["4"] == (None, None)
    assert st["5"][0] == "no_profile" and st["6"][0] == "no_profile" and st["7"][0] == "no_profile"
    lines = {r.key: r.line for r in store.status_lines(snap).collect()}
    assert lines["2"] == "\t2 : bob (active)"
    assert lines["alice"].startswith("\talice : {")
    assert lines["7"] is None


def test_append_item(spark):
    got = {r.username: r.inventory for r in store.append_item(store.profiles(export(spark)), "potion").collect()}
    assert got["alice"] == ["sword", "potion"] and got["carol"] == ["potion"] and got["bob"] == ["potion"]
