"""Retention and reissued session ids over a made-up log."""

import datetime as dt

from questlog.plans import cohort_jobs
from questlog.streaming.stateful import REQUEST_SCHEMA


def write_log(spark, folder, table):
    day = dt.datetime(2026, 6, 1, 12)
    steps = [(0, "/signup?username=ann&password=p", "7"), (60, "/buy/sword", None), (120, "/signup?username=bob&password=p", "7"),
             (180, "/buy/sword", None), (240, "/buy/axe", None), (2 * 86400, "/login?username=ann&password=p", None),
             (3 * 86400, "/", None)]
    rows = [(i, day + dt.timedelta(seconds=s), "http://game.example.com" + u, {"Cookie": "session_id=7"}, g)
            for i, (s, u, g) in enumerate(steps)]
    spark.createDataFrame(rows, REQUEST_SCHEMA).write.parquet(f"{folder}/{table}.parquet")


def test_retention_lists_every_day_up_to_the_last(spark, tmp_path):
    write_log(spark, tmp_path, "game_requests")
    rows = sorted(cohort_jobs.signup_retention(spark, str(tmp_path)).collect())
    assert [tuple(r)[1:] for r in rows] == [(0, 2, 2, 1.0), (1, 2, 0, 0.0), (2, 2, 1, 0.5), (3, 2, 0, 0.0)]


def test_requests_under_a_reissued_id_count_for_its_new_owner(spark, tmp_path):
    write_log(spark, tmp_path, "shard_requests")
    rows = cohort_jobs.session_id_reuse_impact(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in rows] == [("7", "ann", 2, 1)]


def test_visits_and_guild_changes(spark, tmp_path):
    day = dt.datetime(2026, 6, 1, 12)
    steps = [(0, "/signup?username=ann&password=p"), (7200, "/join_guild/tide"), (7300, "/join_guild/tide"),
             (7400, "/join_guild/ember"), (7500, "/buy/axe"), (14601, "/login?username=ann&password=p"),
             (14602, "/join_guild/tide"), (14603, "/join_guild/ember"), (14604, "/buy/sword")]
    rows = [(i, day + dt.timedelta(seconds=s), "http://game.example.com" + u, {"Cookie": "session_id=7"}, None if i else "7")
            for i, (s, u) in enumerate(steps)]
    spark.createDataFrame(rows, REQUEST_SCHEMA).write.parquet(f"{tmp_path}/game_requests.parquet")
    visits = sorted(cohort_jobs.play_visits(spark, str(tmp_path)).collect())
    assert [((r.started - day).seconds, (r.ended - day).seconds, r.actions, r.purchases) for r in visits] == [
        (0, 7400, 4, 0), (14601, 14604, 4, 1)]
    churn = {tuple(r) for r in cohort_jobs.guild_churn(spark, str(tmp_path)).collect()}
    assert churn == {("tide", 3, 2, 1), ("ember", 2, 1, 1)}
