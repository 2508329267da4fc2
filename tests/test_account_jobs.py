"""Jobs that read signups and logins only give what the replay of the whole log gives."""

from game_data import data_dir
from questlog.operators.replay import Replay
from questlog.operators.requests import prepared_requests
from questlog.plans import request_jobs


def test_jobs_on_signups_equal_whole_replay(spark):
    folder = data_dir("sf0.001")
    whole = Replay(prepared_requests(spark.read.parquet(f"{folder}/game_requests.parquet")))
    same = lambda got, want: sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    signups = ["request_id", "username", "outcome", "granted_session_id"]
    assert same(request_jobs.replay_signups(spark, folder), whole.signups.select(*signups))
    owners = whole.sessions.select("session_id", "username")
    assert same(request_jobs.build_sessions_table(spark, folder).select(*owners.columns), owners)
    assert same(request_jobs.upsert_session_grants(spark, folder).select(*owners.columns), owners)
    whole.release()
    assert not whole.staged
