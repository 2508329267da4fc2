"""Store-export jobs over whole tables against a direct Python reading of the export."""

import datetime as dt
import json
import re

import pytest

from game_data import data_dir
from questlog.plans import store_jobs

AS_OF = dt.datetime(2026, 6, 29)


def obj(v):
    def reject(_):
        raise ValueError("not JSON")
    try:
        d = json.loads(v, parse_constant=reject)
    except (ValueError, TypeError):
        return None
    return d if isinstance(d, dict) else None


def is_session(key):
    return re.fullmatch(r"[0-9]+", key) is not None


def clock_of(profile):
    sd = profile.get("session_datetime")
    if not isinstance(sd, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", sd):
        return None
    try:
        return dt.datetime.strptime(sd, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def status(profile, wrapped):
    if profile is None:
        return "no_profile"
    if profile.get("session_datetime") is None:
        return "inactive"
    c = clock_of(profile)
    if c is None:
        return None
    idle = int((AS_OF - c).total_seconds())
    if wrapped:
        idle %= 86400
    return "inactive" if idle > 7200 else "active"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_status_snapshot_and_idle(spark, scale):
    folder = data_dir(scale)
    rows = {r.key: r.value for r in spark.read.parquet(folder + "/state_export.parquet").collect()}
    snap = {r.key: r for r in store_jobs.status_report_snapshot(spark, folder).collect()}
    assert set(snap) == set(rows)
    for k, v in rows.items():
        s = snap[k]
        if not is_session(k):
            assert (s.kind, s.username, s.profile, s.status) == ("user", k, v, None)
            continue
        owner = obj(rows[v]) if (v in rows and not is_session(v)) else None
        assert (s.kind, s.username) == ("session", v)
        assert (s.status, s.status_day_wrapped) == (status(owner, False), status(owner, True)), k
    idle = {r.username: (r.idle, r.idle_day_wrapped) for r in store_jobs.idle_seconds(spark, folder).collect()}
    expected = {}
    for k, v in rows.items():
        o = obj(v)
        if o is not None and clock_of(o) is not None:
            secs = int((AS_OF - clock_of(o)).total_seconds())
            expected[k] = (secs, secs % 86400)
    assert idle == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_append_inventory(spark, scale):
    folder = data_dir(scale)
    rows = {r.key: r.value for r in spark.read.parquet(folder + "/state_export.parquet").collect()}
    got = {r.username: r.inventory for r in store_jobs.append_inventory(spark, folder, "sword").collect()}
    for k, v in rows.items():
        o = obj(v)
        if o is None:
            assert k not in got
            continue
        inv = o.get("inventory")
        if inv is None:
            assert got[k] == ["sword"]
        elif isinstance(inv, list) and all(isinstance(x, str) for x in inv):
            assert got[k] == inv + ["sword"]
