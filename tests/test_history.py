"""History tables against each player's state worked out second by second from a sequential replay."""

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

import sequential_model
from game_data import data_dir
from questlog.operators import history
from questlog.operators.replay import Replay
from questlog.operators.requests import prepared_requests
from questlog.plans import history_jobs

EPOCH = dt.datetime(1970, 1, 1)


def accepted(spark, log):
    """Accepted actions per player in order, (second, guild joined or None), and who was granted which session when."""
    requests = prepared_requests(log)
    rows = [r.asDict() for r in requests.collect()]
    outcomes = sequential_model.replay(rows)[0]
    actions, grants = {}, {}
    for r in sorted(rows, key=lambda r: (r["ts"], r["request_id"])):
        decision = outcomes[r["request_id"]]
        user, outcome = decision["username"], decision["outcome"]
        if outcome == "ok" and r["action"] in ("signup", "login", "buy", "join_guild"):
            actions.setdefault(user, []).append((r["sec"], r["param"] if r["action"] == "join_guild" else None))
            if r["action"] == "signup" and r["issued_session_id"] is not None:
                grants.setdefault(r["issued_session_id"], []).append((r["sec"], user))
    return requests, actions, grants


def state(actions, second):
    past = [a for a in actions if a[0] <= second]
    guilds = [g for _, g in past if g is not None]
    return guilds[-1] if guilds else None, "active" if past and second - past[-1][0] <= 7200 else "inactive"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_histories_equal_the_state_of_every_second(spark, scale):
    requests, actions, grants = accepted(spark, spark.read.parquet(data_dir(scale) + "/game_requests.parquet"))
    replay = Replay(requests)
    players, sessions = (df.persist() for df in (history.player_history(replay), history.session_history(replay)))
    expected = set()
    for user, done in actions.items():
        moments = sorted({s for s, _ in done} | {s + 7201 for s, _ in done})
        runs = [(m, *state(done, m)) for m in moments]
        runs = [r for i, r in enumerate(runs) if i == 0 or r[1:] != runs[i - 1][1:]]
        expected |= {(user, r[0], after[0], *r[1:]) for r, after in zip(runs, [*runs[1:], (None,)])}

    def second(t):
        return None if t is None else int((t - EPOCH).total_seconds())

    found = [(r.username, second(r.valid_from), second(r.valid_to), r.guild, r.status) for r in players.collect()]
    assert len(found) == len(expected) and set(found) == expected

    times = [dt.datetime(2026, 6, 1), dt.datetime(2026, 6, 3, 5), dt.datetime(2026, 6, 3, 5), dt.datetime(2026, 6, 20, 23, 59, 59),
             dt.datetime(2027, 1, 1)]
    asked = spark.createDataFrame([(t,) for t in times], "as_of timestamp_ntz")
    held = {(t, sid): [u for s, u in g if s <= second(t)][-1:] for t in times for sid, g in grants.items()}
    at = {(t, sid, u[0], state(actions[u[0]], second(t))[1]) for (t, sid), u in held.items() if u}
    got = [tuple(r) for r in history.session_status_at(players, sessions, asked).collect()]
    assert len(got) == len(at) and set(got) == at
    assert history.at_times(players, asked.limit(0)).count() == 0


def test_daily_status_covers_every_day_and_session(spark):
    daily = history_jobs.daily_session_status(spark, data_dir("sf0.001")).groupBy("as_of").agg(
        F.count("*").alias("sessions"), F.count_distinct("session_id").alias("ids"), F.count_if(F.col("status") == "active").alias("active"))
    rows = daily.orderBy("as_of").collect()
    assert all(b.as_of - a.as_of == dt.timedelta(days=1) for a, b in zip(rows, rows[1:]))
    assert all(r.sessions == r.ids for r in rows) and rows[-1].sessions == max(r.sessions for r in rows)
    assert any(r.active for r in rows)


def test_peaks_equal_counting_every_second(spark):
    # made-up runs of activity: overlapping, over midnight, touching, and a day without any
    runs = [("ann", "2026-06-01 10:00:00", "2026-06-01 12:00:01"), ("bob", "2026-06-01 11:00:00", "2026-06-01 13:00:01"),
            ("bob", "2026-06-01 13:00:01", "2026-06-01 14:00:00"), ("cat", "2026-06-01 23:30:00", "2026-06-02 01:30:01"),
            ("dan", "2026-06-04 23:59:59", "2026-06-05 02:00:00")]
    players = spark.createDataFrame([(*r, "active") for r in runs] + [("ann", runs[0][2], None, "inactive")],
                                    "username string, a string, b string, status string").selectExpr(
        "username", "cast(a as timestamp_ntz) valid_from", "cast(b as timestamp_ntz) valid_to", "status")
    found = history.daily_peaks(players, dt.date(2026, 6, 1), dt.date(2026, 6, 4)).orderBy("day").collect()
    expected = []
    for day in range(4):
        counts = collections.Counter()
        midnight = dt.datetime(2026, 6, 1 + day)
        for _, a, b in runs:
            a, b = (int((dt.datetime.fromisoformat(x) - midnight).total_seconds()) for x in (a, b))
            counts.update(range(max(a, 0), min(b, 86400)))
        most = max(counts.values(), default=0)
        at = midnight + dt.timedelta(seconds=min(s for s, n in counts.items() if n == most)) if most else None
        expected.append((midnight.date(), most, at))
    assert [tuple(r) for r in found] == expected
