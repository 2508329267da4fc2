"""Strict classification of topic payloads, checked against Python's own JSON parser."""

import json

from pyspark.sql import functions as F

from game_data import data_dir
from questlog.functions import payload
from questlog.operators import topic


def python_classify(value: bytes):
    """(event_type, malformed) by Python's strict JSON reading; the last repeated key wins."""
    def reject(_):
        raise ValueError("not JSON")
    try:
        text = value.decode("utf-8")
        doc = json.loads(text, parse_constant=reject)
    except (UnicodeDecodeError, ValueError):
        return None, True
    if not isinstance(doc, dict) or "event_type" not in doc:
        return None, True
    et = doc["event_type"]
    return (et if isinstance(et, str) else None), False


# Payloads made up for the test, covering each malformed shape.
CASES = [
    b'{"event_type": "buy_item"}', b'{"event_type":"a","event_type":"b"}', b'{"a":1} x', b'{"a":1}]',
    b'{"event_type":"x"}{"y":1}', b"{'event_type':'x'}", b"", b"null", b"[1]", b"{}", b"{bad",
    b'  {"event_type": null} ', b'{"event_type": 5}', b'{"event_type":"\\u00e9"}', b'\xff\xfe{',
    b'{"event_type":" buy_item"}', b'{"event_type":"buy_item","inventory":["sword","potion"]}',
    b'{"event_type":"login"}\n', b'{"event_type":"x"},{"y":1}',
]


def test_crafted_payloads(spark):
    df = spark.createDataFrame([(v,) for v in CASES], "value binary")
    got = {r.value: (r.et, r.bad) for r in df.select(
        "value", payload.classify_payload("value")["event_type"].alias("et"),
        payload.classify_payload("value")["malformed"].alias("bad")).collect()}
    for v in CASES:
        assert got[bytes(v)] == python_classify(v), v


def test_whole_topic_matches_python(spark):
    for scale in ("sf0.01", "odd"):
        recs = spark.read.parquet(data_dir(scale) + "/event_records.parquet")
        c = topic.classify(recs).select("value", F.col("ev.event_type").alias("et"), F.col("ev.malformed").alias("bad"))
        rows = c.collect()
        assert rows
        for r in rows:
            assert (r.et, r.bad) == python_classify(bytes(r.value)), r.value


def test_quarantine_reasons(spark):
    df = spark.createDataFrame(
        [(b"[1]", 0), (b"null", 1), (b"{}", 2), (b"{bad", 3), (b'{"event_type": 1}', 4), (b"\xff", 5)],
        "value binary, offset bigint").select(
        F.lit("events").alias("topic"), F.lit(0).alias("partition"), "offset",
        F.current_timestamp().alias("timestamp"), "value")
    got = {r.offset: (r.reason, r.raw_event) for r in topic.quarantine(df).collect()}
    assert got[0][0] == "not_object" and got[1][0] == "not_object"
    assert got[2][0] == "no_event_type" and got[3][0] == "invalid_json"
    assert 4 not in got
    assert got[5] == ("invalid_json", None)


def test_record_time_text_ignores_session_zone(spark):
    df = spark.sql("SELECT timestamp'2026-06-01 00:33:24.770 UTC' AS timestamp, "
                   "timestamp'2026-06-01 00:33:24 UTC' AS t2")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        r = df.select(payload.utc_time_text("timestamp").alias("a"), payload.utc_time_text("t2").alias("b")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert r.a == "2026-06-01 00:33:24.77" and r.b == "2026-06-01 00:33:24"
