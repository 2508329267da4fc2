"""Randomly generated request logs replayed by Spark and by the sequential model.

Every name, password and session id here is made up for the test.
"""

import datetime as dt
import random

import pytest

import sequential_model
from questlog.operators.replay import Replay
from questlog.operators.requests import prepared_requests

BASE = "http://game.example.com"
T0 = dt.datetime(2026, 6, 1)
GAPS = [0, 1, 30, 600, 7199, 7200, 7201, 10000, 86399, 86400, 90000, 93600, 93601, 200000]


def random_log(seed: int, n: int = 1500, players: int = 25, sessions: int = 20):
    rng = random.Random(seed)
    names = [f"p{i}" for i in range(players)] + ["P0", "p 1", "123"]
    session_pool = [str(10_000 + i) for i in range(sessions)]
    t = 0.0
    rows = []
    for rid in range(1, n + 1):
        t += rng.choice(GAPS) + rng.choice([0, 0.25, 0.9])
        name = rng.choice(names)
        sid = rng.choice(session_pool)
        kind = rng.random()
        headers = {"Host": "game.example.com"}
        if rng.random() < 0.9:
            headers["Cookie"] = f"session_id={sid}"
        issued = None
        if kind < 0.15:
            path = f"/signup?username={name}&password=pw{name[-1]}"
            issued = sid if rng.random() < 0.95 else None
        elif kind < 0.3:
            pw = f"pw{name[-1]}" if rng.random() < 0.8 else "nope"
            path = f"/login?username={name}&password={pw}"
        elif kind < 0.75:
            path = "/buy/" + rng.choice(["sword", "potion", "shield", "axe", "Sword"])
        elif kind < 0.9:
            path = "/join_guild/" + rng.choice(["ember", "EMBER", "tide"])
        else:
            path = rng.choice(["/", "/status", "/nope"])
        rows.append((rid, T0 + dt.timedelta(seconds=t), BASE + path, headers, issued))
    # a few logged copies
    rows += [rows[i] for i in rng.sample(range(len(rows)), 15)]
    return rows


@pytest.mark.parametrize("log", [{"seed": 1}, {"seed": 2}, {"seed": 3, "players": 900, "sessions": 1}],
                         ids=["first", "second", "one id issued to hundreds"])
def test_random_log_matches_model(spark, log):
    df = spark.createDataFrame(
        random_log(**log),
        "request_id bigint, ts timestamp_ntz, url string, headers map<string,string>, issued_session_id string")
    reqs = prepared_requests(df)
    rows = [r.asDict() for r in reqs.collect()]
    for rule in ("elapsed", "day_wrapped"):
        expected, users, _ = sequential_model.replay(rows, rule)
        r = Replay(reqs, rule, bucket_seconds=3600)
        got = {d.request_id: (d.username, d.outcome, d.idle) for d in r.decisions.collect()}
        assert got == {k: (e["username"], e["outcome"], e["idle"]) for k, e in expected.items()}
        got_users = {u.username: (u.inventory, u.guild, u.clock_sec) for u in r.users.collect()}
        assert got_users == {n: (u["inventory"], u["guild"], u["clock"]) for n, u in users.items()}
