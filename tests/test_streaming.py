"""Streamed request decisions over several micro-batches and a restart equal the batch replay."""

import os
import tempfile

from pyspark.sql import functions as F

from game_data import data_dir
from questlog.operators.requests import prepared_requests
from questlog.operators.replay import Replay
from questlog.streaming import players, stateful


def test_stream_in_slices_with_restart_equals_batch(spark):
    log = spark.read.parquet(data_dir("sf0.001") + "/game_requests.parquet")
    work = tempfile.mkdtemp(prefix="questlog-stream-test-")
    src = os.path.join(work, "incoming")
    bounds = ["2026-06-01", "2026-06-10", "2026-06-20", "2026-07-01"]
    for i in range(3):
        part = log.where((F.col("ts") >= F.lit(bounds[i]).cast("timestamp_ntz"))
                         & (F.col("ts") < F.lit(bounds[i + 1]).cast("timestamp_ntz")))
        part.coalesce(1).write.parquet(os.path.join(src, f"slice{i}"))
    base, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    stream = stateful.request_file_source(spark, src + "/slice[01]", max_files_per_trigger=1)
    stateful.start_request_stream(stream, base, ckpt).awaitTermination()
    # restart on the same checkpoint with the last slice present as well
    stream = stateful.request_file_source(spark, src + "/slice*", max_files_per_trigger=1)
    stateful.start_request_stream(stream, base, ckpt).awaitTermination()

    got = stateful.read_decisions(spark, base)
    assert got.count() == got.select("request_id").distinct().count()
    batch = Replay(prepared_requests(log)).decisions.select("request_id", "ts", "action", "username", "outcome")
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0
    users = stateful.read_players(spark, ckpt)
    cols = ["username", "inventory", "guild", "clock_sec"]
    assert sorted(users.select(*cols).collect()) == sorted(Replay(prepared_requests(log)).users.select(*cols).collect())


def write_requests(spark, folder, rows):
    """Made-up requests: (id, second, path, cookie session, issued session)."""
    spark.createDataFrame(
        [(i, f"2026-06-01 00:00:{s:02d}", f"http://game.example.com{path}", {"Cookie": f"session_id={cookie}"} if cookie else {}, issued)
         for i, s, path, cookie, issued in rows],
        "request_id long, ts string, url string, headers map<string,string>, issued_session_id string",
    ).withColumn("ts", F.col("ts").cast("timestamp_ntz")).coalesce(1).write.parquet(folder)


def test_late_requests_by_session_and_by_player(spark):
    work = tempfile.mkdtemp(prefix="questlog-stream-test-")
    src, base, ckpt = (os.path.join(work, name) for name in ("in", "out", "ckpt"))
    write_requests(spark, src + "/a", [
        (1, 10, "/signup?username=ann&password=x", None, "77"), (2, 40, "/signup?username=bob&password=y", None, "77"),
        (3, 20, "/buy/sword", "77", None), (4, 50, "/login?username=ann&password=x", None, None),
        *((100 + i, 30, f"/signup?username=p{i}&password=z", None, str(1000 + i)) for i in range(40))])
    stateful.start_request_stream(stateful.request_file_source(spark, src + "/*"), base, ckpt).awaitTermination()
    write_requests(spark, src + "/b", [
        (5, 35, "/buy/shield", "77", None),             # older than the id's last grant, though its player is newer still
        (6, 45, "/login?username=ann&password=x", None, None), (7, 55, "/buy/potion", "77", None),
        (3, 20, "/buy/sword", "77", None)])             # logged again
    query = stateful.start_request_stream(stateful.request_file_source(spark, src + "/*"), base, ckpt)
    query.awaitTermination()
    outcomes = {r.request_id: (r.username, r.outcome) for r in stateful.read_decisions(spark, base).where("request_id < 100").collect()}
    assert outcomes == {1: ("ann", "ok"), 2: ("bob", "ok"), 3: ("ann", "ok"), 4: ("ann", "ok"), 5: ("bob", "late"),
                        6: ("ann", "late"), 7: ("bob", "ok")}
    found = {r.username: r for r in stateful.read_players(spark, ckpt).collect()}
    assert len(found) == 42 and found["ann"].inventory == ["sword"] and found["bob"].inventory == ["potion"]
    # the second batch names two players and one session; the other forty cost nothing
    steps = [s for p in query.recentProgress for s in p.stateOperators if s.operatorName.startswith("transformWithState")]
    assert sum(s.numRowsUpdated for s in steps) <= 6


def test_requests_of_one_key_are_kept_as_numbers():
    content = dict.fromkeys(players.CONTENT) | {"action": "buy", "param": "sword"}      # made up
    requests = [{"request_id": i, "at": i // 2 * -1, **content} for i in range(50_000)]
    ids, times, numbers, contents = players.pack(requests)
    assert len(contents) == 1 and all(a.itemsize * len(a) <= 8 * 50_000 for a in (ids, times, numbers))
    ordered = list(players.in_order(requests))
    assert ordered == sorted(requests, key=lambda r: (r["at"], r["request_id"]))
    packed = list(players.packed_rows(iter(ordered)))
    assert len(packed) == 4 and [i for row in packed for i in row.request_id] == [r["request_id"] for r in ordered]
