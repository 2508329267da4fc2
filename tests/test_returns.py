"""The forecast of returning players: its snapshots, what it may know, and how well it ranks. All players are made up."""

import datetime as dt
import random

import pytest

from questlog.operators import returns

CUTOFF = dt.datetime(2026, 6, 22, 12)
SCHEMA = "username string, ts timestamp_ntz, action string"


def log(players=600, seed=3):
    """Players act daily with a chance of their own and stop for good after a while."""
    rng, rows = random.Random(seed), []
    for p in range(players):
        joined, life, chance = rng.uniform(-27, 5), rng.expovariate(1 / 12), rng.uniform(0.1, 0.9)
        rows.append((f"p{p}", CUTOFF + dt.timedelta(days=joined), "signup"))
        rows += [(f"p{p}", CUTOFF + dt.timedelta(days=joined + d + rng.random() / 2), "buy")
                 for d in range(1, 34) if d < life and rng.random() < chance]
    return rows


def test_week_after_the_cutoff_begins_after_it_and_ends_with_its_last_moment(spark):
    tick, week = dt.timedelta(microseconds=1), dt.timedelta(days=7)
    times = {"at": CUTOFF, "after": CUTOFF + tick, "end": CUTOFF + week, "late": CUTOFF + week + tick}
    rows = [(name, CUTOFF - week, "signup") for name in times] + [(name, ts, "login") for name, ts in times.items()]
    rows += [("now", CUTOFF, "signup"), ("new", CUTOFF + tick, "signup")]
    found = returns.return_forecast(spark.createDataFrame(rows, SCHEMA), CUTOFF).collect()
    assert {r.username: r.returned for r in found} == {"at": False, "after": True, "end": True, "late": False, "now": False}
    assert all(0 <= r.probability <= 1 for r in found)


def test_later_requests_change_no_probability_and_ranking_is_good(spark):
    rows = log()
    whole = {r.username: r for r in returns.return_forecast(spark.createDataFrame(rows, SCHEMA), CUTOFF).collect()}
    past = returns.return_forecast(spark.createDataFrame([r for r in rows if r[1] <= CUTOFF], SCHEMA), CUTOFF).collect()
    assert {r.username: r.probability for r in past} == pytest.approx({n: r.probability for n, r in whole.items()}, abs=1e-6)
    back = [r.probability for r in whole.values() if r.returned]
    gone = [r.probability for r in whole.values() if not r.returned]
    assert sum((b > g) + (b == g) / 2 for b in back for g in gone) / len(back) / len(gone) > 0.8
    share = len(back) / len(whole)
    assert sum((1 - b) ** 2 for b in back) + sum(g ** 2 for g in gone) < share * (1 - share) * len(whole)


def test_no_players(spark):
    assert returns.return_forecast(spark.createDataFrame([], SCHEMA), CUTOFF).count() == 0
