"""Past states of players and sessions as tables with validity intervals.

The replay gives what every player and session is at the end of the log.  These tables
hold when each state began and ended, so that any number of moments can be looked up, or
other tables joined, without replaying the log again.  Time runs in whole seconds;
``valid_to`` is the first second after the interval, null while it lasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlog.functions import clock, http
from questlog.operators.prefix import Running, prefix_scan
from questlog.operators.replay import Replay

ACTIVE, INACTIVE = "active", "inactive"
IDLE_AFTER = clock.SESSION_TIMEOUT_SECONDS + 1      # first second at which a session has expired
BIN_SECONDS = clock.SECONDS_PER_DAY


def _until_next(starts: DataFrame, key: str, bucket_seconds: int) -> DataFrame:
    """Add ``valid_to``: the key's next ``valid_from``.  Scanned backwards in time buckets, so no key fills one task."""
    back = starts.withColumn("_back", -F.col("valid_from")).withColumn(
        "_bucket", F.floor(F.col("_back") / F.lit(bucket_seconds)))
    nearest = prefix_scan(back, key, "_bucket", ["_back"], [Running("_next", F.col("_back"), "max", inclusive=False)])
    return nearest.withColumn("valid_to", -F.col("_next")).drop("_back", "_bucket", "_next")


def _timestamps(df: DataFrame) -> DataFrame:
    return df.withColumns({c: clock.from_epoch_seconds(c) for c in ("valid_from", "valid_to")})


def player_history(r: Replay) -> DataFrame:
    """Every player's unbroken runs of equal guild and status, from their signup on.

    A player is active from each accepted action until the session timeout later,
    both ends included.  The last run is inactive and has no end.
    Columns: username, valid_from, valid_to, guild, status.
    """
    joined = F.when(F.col("action") == http.JOIN_GUILD, F.struct("ts", "request_id", "guild_name"))
    seconds = r.accepted_actions.groupBy("username", "sec").agg(F.max(joined).alias("_joined")).withColumn(
        "_bucket", F.floor(F.col("sec") / F.lit(r.bucket_seconds)))
    held = prefix_scan(seconds, "username", "_bucket", ["sec"], [Running("_held", F.col("_joined"))])
    held = held.select("username", "_bucket", "sec", F.col("_held.guild_name").alias("guild"))
    steps = prefix_scan(held, "username", "_bucket", ["sec"],
                        [Running("_before", F.struct("sec", "guild"), "max", inclusive=False)])

    idle_from = F.col("_before.sec") + IDLE_AFTER
    was_idle = F.coalesce(F.col("sec") > idle_from, F.lit(False))
    begins = F.col("_before").isNull() | was_idle | ~F.col("guild").eqNullSafe(F.col("_before.guild"))

    def run(start, guild, status):
        return F.struct(start.alias("valid_from"), guild.alias("guild"), F.lit(status).alias("status"))

    starts = F.array_compact(F.array(
        F.when(was_idle, run(idle_from, F.col("_before.guild"), INACTIVE)),
        F.when(begins, run(F.col("sec"), F.col("guild"), ACTIVE))))
    last = held.groupBy("username").agg(F.max(F.struct("sec", "guild")).alias("_last"))
    runs = steps.select("username", F.inline(starts)).union(
        last.select("username", F.col("_last.sec") + IDLE_AFTER, "_last.guild", F.lit(INACTIVE)))
    return _timestamps(_until_next(runs, "username", r.bucket_seconds)).select(
        "username", "valid_from", "valid_to", "guild", "status")


def session_history(r: Replay) -> DataFrame:
    """Who held each session id from when to when: session_id, username, valid_from, valid_to.

    Of several grants in one second the last one counts.
    """
    grants = r.grants.groupBy("session_id", clock.epoch_seconds("ts").alias("valid_from")).agg(
        F.max_by("username", F.struct("ts", "request_id")).alias("username"))
    return _timestamps(_until_next(grants, "session_id", r.bucket_seconds)).select(
        "session_id", "username", "valid_from", "valid_to")


def at_times(history: DataFrame, times: DataFrame) -> DataFrame:
    """The rows of a history that hold at each of ``times`` (a column ``as_of``), with that column.

    Intervals and times meet by day: an interval is sent to the days it touches between
    the first and the last time asked for, and compared there with the times of that day.
    """
    def day(moment):
        return F.floor(clock.epoch_seconds(moment) / F.lit(BIN_SECONDS))

    asked = times.select("as_of").distinct().withColumn("_day", day("as_of"))
    first, last = asked.agg(F.min("_day"), F.max("_day")).first()
    if first is None:
        return history.withColumn("as_of", F.lit(None).cast("timestamp_ntz")).limit(0)
    begin = F.greatest(day("valid_from"), F.lit(first))
    end = F.least(F.coalesce(day("valid_to"), F.lit(last)), F.lit(last))
    binned = history.where(begin <= end).withColumn("_day", F.explode(F.sequence(begin, end)))
    holds = (F.col("valid_from") <= F.col("as_of")) & (F.col("valid_to").isNull() | (F.col("as_of") < F.col("valid_to")))
    return binned.join(asked, "_day").where(holds).drop("_day")


def session_status_at(players: DataFrame, sessions: DataFrame, times: DataFrame) -> DataFrame:
    """Every session granted by then, its holder and whether they are active, at each of many times."""
    holders = at_times(sessions, times).select("as_of", "session_id", "username")
    states = at_times(players, times).select("as_of", "username", "status")
    return holders.join(states, ["as_of", "username"]).select("as_of", "session_id", "username", "status")


def daily_peaks(players: DataFrame, first, last) -> DataFrame:
    """The most players active in one second of each day from ``first`` to ``last``, and the first such second.

    Every run of activity adds one player at its start and takes one away at its end.  The
    changes are summed per second, and the running total is scanned by day.
    Columns: day, peak_players, peak_at (null on days without an active player).
    """
    def change(second, players):
        return F.struct(second.alias("sec"), F.lit(players).cast("long").alias("change"))

    runs = players.where(F.col("status") == ACTIVE).select(F.inline(F.array(
        change(clock.epoch_seconds("valid_from"), 1), change(clock.epoch_seconds("valid_to"), -1))))
    days = players.sparkSession.range(1).select(F.explode(F.sequence(
        F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day"))
    midnights = days.select(F.inline(F.array(change(clock.epoch_seconds(F.col("day").cast("timestamp_ntz")), 0))))
    seconds = runs.union(midnights).groupBy("sec").agg(F.sum("change").alias("change")).withColumns(
        {"_all": F.lit(0), "_day": F.floor(F.col("sec") / F.lit(BIN_SECONDS))})
    totals = prefix_scan(seconds, "_all", "_day", ["sec"], [Running("active", F.col("change"), "sum")])
    peaks = totals.groupBy("_day").agg(F.max(F.struct("active", -F.col("sec"))).alias("peak"))
    second = clock.from_epoch_seconds(-F.col("peak.col2"))
    return peaks.select(second.cast("date").alias("day"), F.col("peak.active").alias("peak_players"),
                        F.when(F.col("peak.active") > 0, second).alias("peak_at")).where(
        F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
