"""The distributed replay against the sequential model, on whole tables and on hand-built edge cases.

The hand-built requests (names, passwords, session ids) are made up for the tests.
"""

import datetime as dt

import pytest

import sequential_model
from game_data import data_dir
from questlog.operators.requests import prepared_requests
from questlog.operators.replay import Replay

BASE = "http://game.example.com"
T0 = dt.datetime(2026, 6, 1, 0, 0, 0)


def req(rid, seconds, path, session=None, issued=None):
    headers = {"Host": "game.example.com"}
    if session is not None:
        headers["Cookie"] = f"session_id={session}"
    return (rid, T0 + dt.timedelta(seconds=seconds), BASE + path, headers, issued)


def frame(spark, rows):
    return spark.createDataFrame(
        rows, "request_id bigint, ts timestamp_ntz, url string, headers map<string,string>, issued_session_id string")


def decide(spark, rows, rule):
    r = Replay(prepared_requests(frame(spark, rows)), rule)
    return {d.request_id: d.outcome for d in r.decisions.collect()}, r


def check_against_model(spark, reqs, rule):
    rows = [r.asDict() for r in reqs.collect()]
    expected, users, _ = sequential_model.replay(rows, rule)
    r = Replay(reqs, rule)
    got = {d.request_id: d for d in r.decisions.collect()}
    assert set(got) == set(expected)
    for k, e in expected.items():
        g = got[k]
        assert (g.action, g.username, g.outcome) == (e["action"], e["username"], e["outcome"]), (k, e, g)
        if e["idle"] is not None:
            assert g.idle == e["idle"], (k, e, g)
    got_users = {u.username: u for u in r.users.collect()}
    assert set(got_users) == set(users)
    for name, u in users.items():
        g = got_users[name]
        assert (g.inventory, g.guild, g.clock_sec) == (u["inventory"], u["guild"], u["clock"]), name


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("rule", ["elapsed", "day_wrapped"])
def test_whole_log_matches_sequential_model(spark, scale, rule):
    reqs = prepared_requests(spark.read.parquet(data_dir(scale) + "/game_requests.parquet"))
    check_against_model(spark, reqs, rule)


def signup(rid, s, name, sid):
    return req(rid, s, f"/signup?username={name}&password=pw", issued=sid)


def test_timeout_boundary_and_flooring(spark):
    rows = [
        signup(1, 0, "a", "11"), req(2, 7200, "/buy/sword", "11"),
        signup(3, 0, "b", "12"), req(4, 7201, "/buy/sword", "12"),
        signup(5, 0.9, "c", "13"), req(6, 7201.1, "/buy/sword", "13"),
    ]
    got, _ = decide(spark, rows, "elapsed")
    assert (got[2], got[4], got[6]) == ("ok", "expired", "expired")


def test_day_wrapped_revival(spark):
    rows = [
        signup(1, 0, "a", "11"), req(2, 86400, "/buy/sword", "11"),
        signup(3, 0, "b", "12"), req(4, 93600, "/join_guild/g", "12"),
        signup(5, 0, "c", "13"), req(6, 93601, "/buy/sword", "13"),
    ]
    elapsed, _ = decide(spark, rows, "elapsed")
    wrapped, _ = decide(spark, rows, "day_wrapped")
    assert (elapsed[2], elapsed[4], elapsed[6]) == ("expired", "expired", "expired")
    assert (wrapped[2], wrapped[4], wrapped[6]) == ("ok", "ok", "expired")


def test_rejections_do_not_refresh_and_expiry_wins(spark):
    rows = [signup(1, 0, "a", "11"), req(2, 7000, "/buy/axe", "11"), req(3, 8000, "/buy/sword", "11"),
            req(4, 9000, "/buy/Sword", "11")]
    got, _ = decide(spark, rows, "elapsed")
    assert (got[2], got[3], got[4]) == ("invalid_item", "expired", "expired")


def test_login_revives_old_cookie_and_login_checks(spark):
    rows = [signup(1, 0, "a", "11"), req(2, 10000, "/buy/sword", "11"),
            req(3, 20000, "/login?username=a&password=pw"), req(4, 20001, "/buy/potion", "11"),
            req(5, 20002, "/login?username=a&password=nope"), req(6, 20003, "/login?username=zz&password=pw"),
            req(7, 20004, "/login?password=pw"), req(8, 20005, "/login?username=a")]
    got, r = decide(spark, rows, "elapsed")
    assert [got[i] for i in range(2, 9)] == [
        "expired", "ok", "ok", "wrong_password", "unknown_user", "missing_username", "missing_password"]
    assert {u.username: u.inventory for u in r.users.collect()} == {"a": ["potion"]}


def test_reissued_session_id_moves_to_the_new_owner(spark):
    rows = [signup(1, 0, "a", "11"), req(2, 10, "/buy/sword", "11"), signup(3, 20, "b", "11"),
            req(4, 30, "/buy/shield", "11"), req(5, 40, "/buy/sword", "99"), req(6, 50, "/buy/sword"),
            signup(7, 60, "a", "12"), req(8, 70, "/signup?username=&password=")]
    got, r = decide(spark, rows, "elapsed")
    assert (got[5], got[6], got[7], got[8]) == ("invalid_session", "no_session", "username_taken", "ok")
    d = {x.request_id: x.username for x in r.decisions.collect()}
    assert (d[2], d[4]) == ("a", "b")
    inv = {u.username: u.inventory for u in r.users.collect()}
    assert inv["a"] == ["sword"] and inv["b"] == ["shield"]


def test_second_guild_join_replaces_the_first(spark):
    rows = [signup(1, 0, "a", "11"), req(2, 10, "/join_guild/ember", "11"), req(3, 20, "/join_guild/EMBER", "11")]
    _, r = decide(spark, rows, "elapsed")
    assert [u.guild for u in r.users.collect()] == ["EMBER"]


def test_incremental_merge_equals_whole_log(spark):
    reqs = prepared_requests(spark.read.parquet(data_dir("sf0.001") + "/game_requests.parquet"))
    boundary = "2026-06-15 00:00:00"
    first = reqs.where(f"ts < timestamp_ntz'{boundary}'")
    second = reqs.where(f"ts >= timestamp_ntz'{boundary}'")
    whole = Replay(reqs)
    merged = Replay(second, prior=Replay(first).state)
    cols = ["username", "password", "clock_sec", "inventory", "guild"]
    assert sorted(merged.users.select(*cols).collect()) == sorted(whole.users.select(*cols).collect())
    assert sorted(merged.sessions.collect()) == sorted(whole.sessions.collect())


def test_daily_outcome_counts_match_model(spark):
    from collections import Counter

    from questlog.plans import request_jobs

    folder = data_dir("odd")
    reqs = prepared_requests(spark.read.parquet(folder + "/game_requests.parquet"))
    rows = {r.request_id: r.asDict() for r in reqs.collect()}
    expected, _, _ = sequential_model.replay(list(rows.values()))
    exp = Counter((rows[k]["ts"].date(), e["action"], e["outcome"]) for k, e in expected.items())
    got = {(r.day, r.action, r.outcome): r.requests for r in request_jobs.daily_outcome_counts(spark, folder).collect()}
    assert got == dict(exp)


@pytest.mark.parametrize("bucket_seconds", [60, 7200, 40 * 86400])
def test_bucket_size_does_not_change_decisions(spark, bucket_seconds):
    reqs = prepared_requests(spark.read.parquet(data_dir("sf0.001") + "/game_requests.parquet"))
    rows = [r.asDict() for r in reqs.collect()]
    for rule in ("elapsed", "day_wrapped"):
        expected, users, _ = sequential_model.replay(rows, rule)
        r = Replay(reqs, rule, bucket_seconds=bucket_seconds)
        got = {d.request_id: (d.username, d.outcome) for d in r.decisions.collect()}
        assert got == {k: (e["username"], e["outcome"]) for k, e in expected.items()}
        positions = {p.request_id: p.position for p in r.purchase_positions.collect()}
        inventories = {u.username: u.inventory for u in r.users.collect()}
        assert inventories == {n: u["inventory"] for n, u in users.items()}
        assert sorted(positions.values()) == sorted(
            i + 1 for u in users.values() for i in range(len(u["inventory"])))


def test_outcome_counts_under_both_rules_match_model(spark):
    from collections import Counter

    from questlog.plans import request_jobs

    folder = data_dir("odd")
    rows = [r.asDict() for r in prepared_requests(spark.read.parquet(folder + "/game_requests.parquet")).collect()]
    counts = {}
    for rule in ("elapsed", "day_wrapped"):
        decided, _, _ = sequential_model.replay(rows, rule)
        counts[rule] = Counter((d["action"], d["outcome"]) for d in decided.values())
    got = {(r.action, r.outcome): (r.elapsed, r.day_wrapped)
           for r in request_jobs.request_outcome_counts(spark, folder).collect()}
    keys = set(counts["elapsed"]) | set(counts["day_wrapped"])
    assert got == {k: (counts["elapsed"][k], counts["day_wrapped"][k]) for k in keys}
    status = {r.session_id: (r.username, r.status, r.status_day_wrapped)
              for r in request_jobs.report_session_status(spark, folder).collect()}
    as_of = int((dt.datetime(2026, 6, 29) - dt.datetime(1970, 1, 1)).total_seconds())
    _, users_e, sessions = sequential_model.replay(rows, "elapsed")
    _, users_w, _ = sequential_model.replay(rows, "day_wrapped")

    def state(idle):
        return "inactive" if idle > 7200 else "active"

    expected = {sid: (u, state(as_of - users_e[u]["clock"]), state((as_of - users_w[u]["clock"]) % 86400))
                for sid, u in sessions.items()}
    assert status == expected


def test_hot_player_share_matches_model(spark):
    from collections import Counter

    from questlog.plans import request_jobs

    folder = data_dir("odd")
    rows = [r.asDict() for r in prepared_requests(spark.read.parquet(folder + "/game_requests.parquet")).collect()]
    decided, _, _ = sequential_model.replay(rows)
    requests = Counter(d["username"] for d in decided.values() if d["username"] is not None)
    accepted = Counter(d["username"] for d in decided.values() if d["username"] is not None and d["outcome"] == "ok")
    got = {r.username: (r.requests, r.accepted, r.share) for r in request_jobs.hot_player_share(spark, folder).collect()}
    assert got == {u: (n, accepted[u], n / len(decided)) for u, n in requests.items()}
