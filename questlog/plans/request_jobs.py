"""Jobs over the game's HTTP request log.

Every function takes ``(spark, folder)`` with ``game_requests.parquet`` in the
folder.  Parsing jobs are narrow (one pass, no shuffle beyond removing logged
copies); the rule jobs share the distributed replay of ``operators.replay``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.functions import clock, http
from questlog.operators import events, requests as req_ops
from questlog.operators.replay import OK, Replay
from questlog.session import prepare, work_folder
from questlog.sources import tables

DEFAULT_AS_OF = "2026-06-29 00:00:00"
SLICE_BOUNDARY = "2026-06-15 00:00:00"

# Plain SQL of two parsing jobs, for an independent check in DuckDB.
WHOLE_SECOND_TIMES_SQL = (
    "SELECT DISTINCT request_id, strftime(ts, '%Y-%m-%d %H:%M:%S') AS session_time FROM game_requests")
LATE_REQUESTS_SQL = (
    "SELECT request_id, ts, coalesce(max(ts) OVER (ORDER BY request_id "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > ts, false) AS late "
    "FROM (SELECT DISTINCT request_id, ts FROM game_requests)")


def _prepared(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    prepare(spark)
    return req_ops.prepared_requests(tables.spread(tables.read_requests(spark, folder)), keep)


def _parsed(spark: SparkSession, folder: str, raw: list[str]) -> DataFrame:
    prepare(spark)
    return req_ops.parsed_columns(tables.spread(tables.read_requests(spark, folder)), raw)


def _replay(spark: SparkSession, folder: str, rule: str = clock.ELAPSED) -> Replay:
    return Replay(_prepared(spark, folder), rule)


def _accounts_replay(spark: SparkSession, folder: str, *actions: str) -> Replay:
    """Replay for results that depend on signups and the named actions only; no other request is staged."""
    return Replay(_prepared(spark, folder).where(F.col("action").isin(http.SIGNUP, *actions)))


def _as_of_seconds(as_of: str):
    return clock.epoch_seconds(F.lit(as_of).cast("timestamp_ntz"))


# ------------------------------------------------------------------ parsing
def classify_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The route each request reaches."""
    return _parsed(spark, folder, ["url"]).select("request_id", "action")


def extract_session_cookie(spark: SparkSession, folder: str) -> DataFrame:
    """The session id carried by each request's Cookie header."""
    return _parsed(spark, folder, ["headers"]).select("request_id", "session_id")


def extract_query_params(spark: SparkSession, folder: str) -> DataFrame:
    """Username and password of signup and login requests."""
    p = _parsed(spark, folder, ["url"])
    return p.where(F.col("action").isin(http.SIGNUP, http.LOGIN)).select(
        "request_id", "action", F.col("q_username").alias("username"), F.col("q_password").alias("password"))


def extract_path_params(spark: SparkSession, folder: str) -> DataFrame:
    """Item or guild name of buy and join_guild requests."""
    p = _parsed(spark, folder, ["url"])
    return p.where(F.col("action").isin(http.BUY, http.JOIN_GUILD)).select("request_id", "action", "param")


def filter_valid_items(spark: SparkSession, folder: str) -> DataFrame:
    """Buy requests split by whether the item is in the catalog."""
    p = _parsed(spark, folder, ["url"]).where(F.col("action") == http.BUY)
    return p.select("request_id", F.col("param").alias("item"),
                    F.coalesce(http.is_catalog_item("param"), F.lit(False)).alias("valid"))


def filter_credentials_present(spark: SparkSession, folder: str) -> DataFrame:
    """Whether signup/login requests carry a username, then a password."""
    p = _parsed(spark, folder, ["url"]).where(F.col("action").isin(http.SIGNUP, http.LOGIN))
    check = (F.when(F.col("q_username").isNull(), F.lit("missing_username"))
             .when(F.col("q_password").isNull(), F.lit("missing_password"))
             .otherwise(F.lit("present")))
    return p.select("request_id", "action", check.alias("check"))


def format_session_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each request time as whole-second text."""
    return _parsed(spark, folder, ["ts"]).select("request_id", clock.session_time_text("ts").alias("session_time"))


def label_late_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests logged after a request that happened later."""
    prepare(spark)
    return req_ops.late_requests(tables.read_requests(spark, folder))


# ------------------------------------------------------------------- replay
def replay_request_log(spark: SparkSession, folder: str, idle_rule: str = clock.ELAPSED,
                       target: str | None = None) -> DataFrame:
    """Decide every request; the decisions table is written and read back."""
    d = _replay(spark, folder, idle_rule).decisions.select("request_id", "ts", "action", "username", "outcome")
    target = target or work_folder(spark, f"decisions-{idle_rule}")
    d.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def validate_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Session check of every buy and join request."""
    d = _replay(spark, folder).decisions.where(F.col("action").isin(http.BUY, http.JOIN_GUILD))
    check = F.when(F.col("outcome").isin("no_session", "invalid_session", "expired"), F.col("outcome")).otherwise(
        F.lit("valid"))
    return d.select("request_id", check.alias("session_check"), F.col("username").alias("owner"))


def replay_signups(spark: SparkSession, folder: str) -> DataFrame:
    """Signup decisions: the first complete signup of a name wins and is granted its session id."""
    s = _accounts_replay(spark, folder).signups
    return s.select("request_id", "username", "outcome", "granted_session_id")


def replay_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Login decisions; accepted logins carry the profile's inventory and guild at that moment."""
    r = _replay(spark, folder)
    logins = r.logins.select("request_id", "ts", "sec", "username", "outcome")
    ok = logins.where(F.col("outcome") == OK)
    profiles = events.profile_at(r, ok.select("request_id", "ts", "sec", "username"),
                                 onto=logins.select("request_id", "username", "outcome"))
    return profiles.select("request_id", "username", "outcome", "inventory", "guild")


def replay_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Buy decisions with the inventory size after each accepted one."""
    r = _replay(spark, folder)
    d = r.decisions.where(F.col("action") == http.BUY).select("request_id", "username", "item", "outcome")
    pos = r.purchase_positions.select("request_id", F.col("position").cast("int").alias("inventory_size"))
    return d.join(pos, "request_id", "left")


def replay_guild_joins(spark: SparkSession, folder: str) -> DataFrame:
    """Guild-join decisions."""
    d = _replay(spark, folder).decisions.where(F.col("action") == http.JOIN_GUILD)
    return d.select("request_id", "username", "guild_name", "outcome")


def replay_default_hits(spark: SparkSession, folder: str) -> DataFrame:
    """A default event for every hit on the root page, headers merged in."""
    p = _prepared(spark, folder, keep=["headers"]).where(F.col("action") == http.DEFAULT)
    return p.select("request_id", "ts", events.default_event_json("headers").alias("event"))


def _expiry(spark: SparkSession, folder: str, rule: str) -> DataFrame:
    t = _replay(spark, folder, rule).timeline.where(F.col("kind") != "E")
    return t.select("request_id", "username", "idle", clock.is_expired(F.col("idle"), rule).alias("expired"))


def session_expiry(spark: SparkSession, folder: str) -> DataFrame:
    """Idle time and expiry of buys and joins on mapped sessions, elapsed rule."""
    return _expiry(spark, folder, clock.ELAPSED)


def session_expiry_day_wrapped(spark: SparkSession, folder: str) -> DataFrame:
    """Idle time and expiry under the day-wrapped rule, from the day-wrapped replay."""
    return _expiry(spark, folder, clock.DAY_WRAPPED)


def request_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per (action, outcome) under both idle rules."""
    elapsed = _replay(spark, folder, clock.ELAPSED)
    wrapped = elapsed.with_idle_rule(clock.DAY_WRAPPED)
    counts = []
    for r in (elapsed, wrapped):
        counts.append(r.decisions.groupBy("action", "outcome").agg(F.count(F.lit(1)).alias(r.idle_rule)))
    j = counts[0].join(counts[1], ["action", "outcome"], "full")
    return j.select("action", "outcome", *[F.coalesce(F.col(r), F.lit(0)).alias(r) for r in clock.IDLE_RULES])


def join_session_user(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's session id resolved to the user holding it at request time."""
    r = _replay(spark, folder)
    withs = r.requests.where(F.col("session_id").isNotNull()).select("request_id", "ts", "session_id")
    res = r.resolve_owner(withs)
    return res.select("request_id", "session_id", F.col("owner").alias("username"), "granted_by")


def join_login_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Complete logins checked against the account of the earlier accepted signup."""
    lg = _accounts_replay(spark, folder, http.LOGIN).logins
    lg = lg.where(F.col("username").isNotNull() & F.col("password").isNotNull())
    return lg.select("request_id", "username", "outcome")


def antijoin_new_signups(spark: SparkSession, folder: str) -> DataFrame:
    """For each username, its first complete signup."""
    p = _prepared(spark, folder).where(
        (F.col("action") == http.SIGNUP) & F.col("q_username").isNotNull() & F.col("q_password").isNotNull())
    first = p.groupBy(F.col("q_username").alias("username")).agg(
        F.min_by(F.struct("request_id", "ts", F.col("q_password").alias("password")), F.struct("ts", "request_id"))
        .alias("f"))
    return first.select("username", "f.request_id", "f.ts", "f.password")


def session_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Session ids granted more than once, with the users in grant order."""
    g = _accounts_replay(spark, folder).grants
    per = g.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("grants"),
        F.sort_array(F.collect_list(F.struct("ts", "request_id", "username"))).alias("_g"))
    return per.where(F.col("grants") > 1).select(
        "session_id", "grants", F.transform("_g", lambda x: x["username"]).alias("usernames"))


def build_sessions_table(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Current owner of every granted session id; the sessions table is written and read back."""
    s = _accounts_replay(spark, folder).sessions
    target = target or work_folder(spark, "sessions")
    s.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


# ------------------------------------------------------------ player reports
def _registered(r: Replay) -> DataFrame:
    return r.users


def user_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Each registered player's accepted purchases in order."""
    return _registered(_replay(spark, folder)).select("username", "inventory")


def user_current_guild(spark: SparkSession, folder: str) -> DataFrame:
    """Each registered player's guild: the last accepted join."""
    return _registered(_replay(spark, folder)).select("username", "guild")


def user_last_activity(spark: SparkSession, folder: str) -> DataFrame:
    """When each registered player last had an action accepted."""
    u = _registered(_replay(spark, folder))
    return u.select("username", "last_active", clock.seconds_text("clock_sec").alias("session_datetime"))


def report_registered_users(spark: SparkSession, folder: str) -> DataFrame:
    """Every registered player with the profile the store holds at the end of the log."""
    return events.profile_rows(_registered(_replay(spark, folder)))


def report_session_status(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every granted session with its owner and activity at ``as_of`` under both idle rules."""
    elapsed = _replay(spark, folder, clock.ELAPSED)
    wrapped = elapsed.with_idle_rule(clock.DAY_WRAPPED)
    return events.session_status(elapsed, wrapped, _as_of_seconds(as_of))


def running_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """The inventory after each accepted purchase."""
    r = _replay(spark, folder)
    return events.running_inventory(r).select("request_id", "username", "inventory")


def user_item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted purchases per player and item."""
    a = _replay(spark, folder).accepted_actions.where(F.col("action") == http.BUY)
    return a.groupBy("username", F.col("item")).agg(F.count(F.lit(1)).alias("purchases"))


def guild_member_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Members per guild, by each player's current guild."""
    u = _registered(_replay(spark, folder)).where(F.col("guild").isNotNull())
    return u.groupBy("guild").agg(F.count(F.lit(1)).alias("members"))


def daily_outcome_counts(spark: SparkSession, folder: str, idle_rule: str = clock.ELAPSED) -> DataFrame:
    """Requests per calendar day, action and outcome of the replayed log: rejection rates over time."""
    d = _replay(spark, folder, idle_rule).decisions
    return d.groupBy(F.col("ts").cast("date").alias("day"), "action", "outcome").agg(
        F.count(F.lit(1)).alias("requests"))


def hot_player_share(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and accepted actions per player, with each player's share of all requests.

    A player is the user a request concerns (the query's username for signup
    and login, the session owner for buys and joins).  The total is one
    aggregate read back as a number, so the share needs no join.  Large shares
    show which players' histories the time-bucketed scans have to split.
    """
    d = _replay(spark, folder).decisions
    total = d.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    per = d.where(F.col("username").isNotNull()).groupBy("username").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.when(F.col("outcome") == OK, 1).otherwise(0)).alias("accepted"))
    return per.withColumn("share", F.col("requests") / F.lit(max(total, 1)))


def daily_active_players(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: players with an accepted action and the number of accepted actions."""
    a = _replay(spark, folder).accepted_actions
    return a.groupBy(F.col("ts").cast("date").alias("day")).agg(
        F.count_distinct("username").alias("players"), F.count(F.lit(1)).alias("actions"))


# ------------------------------------------------------------ state tables
def _slices(spark: SparkSession, folder: str):
    p = _prepared(spark, folder)
    boundary = F.lit(SLICE_BOUNDARY).cast("timestamp_ntz")
    return p.where(F.col("ts") < boundary), p.where(F.col("ts") >= boundary)


def upsert_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Build the users table from the first slice of the log, then merge the second slice into it."""
    first, second = _slices(spark, folder)
    base = work_folder(spark, "users")
    r1 = Replay(first)
    state1 = events.write_state(r1.state, f"{base}/v1")
    r2 = Replay(second, prior=state1)
    state2 = events.write_state(r2.state, f"{base}/v2")
    return events.profile_rows(state2.users)


def upsert_session_grants(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sessions table from the first slice, then merge the second slice's grants."""
    # grants follow from signups alone
    first, second = (part.where(F.col("action") == http.SIGNUP) for part in _slices(spark, folder))
    base = work_folder(spark, "sessions")
    state1 = events.write_state(Replay(first).state, f"{base}/v1")
    state2 = events.write_state(Replay(second, prior=state1).state, f"{base}/v2")
    return state2.sessions


def export_state_snapshot(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The replayed state as key/value rows like the store's export; written and read back."""
    r = _replay(spark, folder)
    snap = events.state_snapshot(r.users, r.sessions)
    target = target or work_folder(spark, "snapshot")
    snap.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def serialize_event_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every replayed profile as the JSON text the store keeps."""
    u = _registered(_replay(spark, folder))
    return u.select("username", events.profile_json(u).alias("profile_json"))


def status_report_replay(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Status page from the replayed log: users, then sessions with activity at ``as_of``."""
    prepared = _prepared(spark, folder)
    r = Replay(prepared, clock.ELAPSED)
    users = r.users.select(F.lit("user").alias("kind"), F.col("username").alias("key"), "username",
                           F.lit(None).cast("string").alias("status"))
    sessions = events.session_status(r, None, _as_of_seconds(as_of)).select(
        F.lit("session").alias("kind"), F.col("session_id").alias("key"), "username", "status")
    return users.unionByName(sessions)


# ------------------------------------------------------------------ events
def publish_request_events(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The game's event stream rebuilt from the log: one JSON event per accepted action or default hit.

    Published to a Parquet folder with the broker record columns, in
    (ts, request_id) order; the returned rows are read back from it.
    """
    r = Replay(_prepared(spark, folder, keep=["headers"]))
    ev = events.request_events(r)
    target = target or work_folder(spark, "events-topic")
    events.publish(ev, target)
    return events.read_published(spark, target)


def sink_event_publish(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Events as unkeyed topic records of JSON bytes (Parquet with the record columns offline)."""
    r = Replay(_prepared(spark, folder, keep=["headers"]))
    ev = events.request_events(r)
    target = target or work_folder(spark, "events-topic")
    events.publish(ev, target)
    return events.published_records(spark, target).select("key", "value", "topic")


def merge_request_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Each event-producing request's fields: event_type plus every header as sent."""
    p = _prepared(spark, folder, keep=["headers"]).where(
        F.col("action").isin(http.DEFAULT, http.SIGNUP, http.LOGIN, http.BUY, http.JOIN_GUILD))
    return p.select("request_id", events.merged_header_fields("action", "headers").alias("fields"))


def build_event_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The nested fields of each accepted signup's event."""
    s = _accounts_replay(spark, folder).signups.where(F.col("outcome") == OK)
    return s.select("request_id", events.signup_user_info("password", "ts").alias("user_info"),
                    F.lit("0").alias("return_code"))
