"""Replay of the game's request log as distributed joins, aggregations and scans.

The game server applies requests one at a time against a key-value store.
Replaying a whole log that way would be a single sequential loop; instead the
rules are decomposed by what each decision depends on:

* **Signups** depend only on earlier signups of the same name: the first
  complete signup of a username wins (``min_by`` per username, map-side
  pre-aggregated), later ones are ``username_taken``.
* **Session grants** are the accepted signups carrying an issued id.  A request's
  session resolves to the latest grant of that id before it, carried forward
  over the merged requests and grants of the id by ``prefix_scan``.
* **Logins** depend only on the account: a join to the accepted signups.
* **Session expiry** is the only rule that feeds back on itself: buys and joins
  refresh a player's clock only when accepted.  Per player, the ordered
  clock-refreshing rows (signups, logins, valid buys, joins) are cut into
  *segments* wherever two consecutive rows are more than 7200 s apart.  Inside
  a segment, once a row is accepted every later row is too, so a segment is
  summarised by ``(start, end, first login/signup)``.  Under the elapsed rule a
  segment is accepted from its first login on; under the day-wrapped rule a
  short fold over the player's segments (at most ~13 per day of activity)
  finds the first accepted row.  The gaps and segment ids come from
  ``prefix_scan``, which splits every player's history into time buckets, so a
  load-test account with a large share of the log is spread over many tasks.

Order is always ``(ts, request_id)``; clocks hold whole seconds.  A prior state
(users and sessions tables) can seed the replay, which is how slices of the log
are merged incrementally and how the streaming jobs carry state across
micro-batches.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from questlog.functions import clock, http
from questlog.operators.prefix import Running, prefix_scan
from questlog.session import materialize, remove_folder

# Outcomes, in the order the game checks them.
OK = "ok"
MISSING_USERNAME = "missing_username"
MISSING_PASSWORD = "missing_password"
USERNAME_TAKEN = "username_taken"
UNKNOWN_USER = "unknown_user"
WRONG_PASSWORD = "wrong_password"
NO_SESSION = "no_session"
INVALID_SESSION = "invalid_session"
EXPIRED = "expired"
INVALID_ITEM = "invalid_item"
NOT_FOUND = "not_found"
LATE = "late"

# Row kinds of a player's timeline.
KIND_START = "E"      # accepted signup or login: always refreshes the clock
KIND_REFRESH = "R"    # buy of a catalog item or guild join on a mapped session
KIND_NO_REFRESH = "N"  # buy of an unknown item on a mapped session

DEFAULT_BUCKET_SECONDS = 3600

DECISION_COLUMNS = [
    "request_id", "ts", "sec", "action", "username", "outcome",
    "item", "guild_name", "session_id", "password", "idle", "clock_sec", "granted_session_id",
]

USER_STATE_COLUMNS = [
    "username", "password", "clock_sec", "last_active", "inventory", "guild",
    "signup_ts", "signup_request_id", "last_ts", "last_request_id",
]
SESSION_STATE_COLUMNS = ["session_id", "username", "valid_from_ts", "valid_from_request_id"]


def _before(ts_a: Column, id_a: Column, ts_b: Column, id_b: Column) -> Column:
    """(ts_a, id_a) strictly precedes (ts_b, id_b)."""
    return (ts_a < ts_b) | ((ts_a == ts_b) & (id_a < id_b))


@dataclass
class PriorState:
    """State carried into a replay: users and sessions tables of an earlier replay."""

    users: DataFrame
    sessions: DataFrame


class Replay:
    """Decisions and resulting state for one request log (optionally on top of a prior state).

    Every attribute is a lazily built DataFrame; queries take only what they
    need and Catalyst prunes the rest.  With ``stage`` (the default) the
    intermediate results that feed several rules (parsed requests, decided
    signups and logins, resolved session requests, the timeline) are written
    once to the checkpoint directory instead of being recomputed per branch.
    """

    def _stage(self, df: DataFrame) -> DataFrame:
        return materialize(df, made=self.staged) if self.stage else df

    def __init__(self, requests: DataFrame, idle_rule: str = clock.ELAPSED,
                 prior: PriorState | None = None, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                 catalog=http.CATALOG_ITEMS, stage: bool = True, stage_input: bool = True):
        if idle_rule not in clock.IDLE_RULES:
            raise ValueError(f"unknown idle rule {idle_rule!r}")
        self.staged: list[str] = []
        self.requests = materialize(requests, made=self.staged) if (stage and stage_input) else requests
        self.stage = stage
        self.idle_rule = idle_rule
        self.prior = prior
        self.bucket_seconds = bucket_seconds
        self.catalog = tuple(catalog)

    def release(self) -> None:
        """Remove the staged tables, once every result that is needed has been written elsewhere."""
        while self.staged:
            remove_folder(self.requests.sparkSession, self.staged.pop())

    # ------------------------------------------------------------------ signups
    @cached_property
    def signups(self) -> DataFrame:
        """Every signup with its outcome; ok rows are granted their issued session id."""
        s = self.requests.where(F.col("action") == http.SIGNUP).select(
            "request_id", "ts", "sec", F.col("q_username").alias("username"),
            F.col("q_password").alias("password"), "issued_session_id", "session_id")
        complete = s.where(F.col("username").isNotNull() & F.col("password").isNotNull())
        first = complete.groupBy("username").agg(
            F.min_by(F.col("request_id"), F.struct("ts", "request_id")).alias("first_request_id"))
        if self.prior is not None:
            first = first.join(self.prior.users.select("username"), "username", "left_anti")
        decided = s.join(first, "username", "left")
        outcome = (
            F.when(F.col("username").isNull(), F.lit(MISSING_USERNAME))
            .when(F.col("password").isNull(), F.lit(MISSING_PASSWORD))
            .when(F.col("request_id") == F.col("first_request_id"), F.lit(OK))
            .otherwise(F.lit(USERNAME_TAKEN))
        )
        decided = decided.withColumn("outcome", outcome)
        decided = self._label_late(decided, "username")
        return self._stage(decided.withColumn(
            "granted_session_id", F.when(F.col("outcome") == OK, F.col("issued_session_id"))
        ).drop("first_request_id"))

    @cached_property
    def new_accounts(self) -> DataFrame:
        """Accounts created by this log's accepted signups."""
        return self.signups.where(F.col("outcome") == OK).select(
            "username", "password", F.col("ts").alias("signup_ts"),
            F.col("request_id").alias("signup_request_id"), F.col("sec").alias("signup_sec"),
            "granted_session_id")

    @cached_property
    def accounts(self) -> DataFrame:
        """All accounts: prior ones and new ones (username, password, signup position)."""
        new = self.new_accounts.select("username", "password", "signup_ts", "signup_request_id")
        if self.prior is None:
            return new
        old = self.prior.users.select("username", "password", "signup_ts", "signup_request_id")
        return old.unionByName(new)

    # ----------------------------------------------------------------- sessions
    @cached_property
    def grants(self) -> DataFrame:
        """Session grants: (session_id, username, ts, request_id), prior ones included."""
        g = self.new_accounts.where(F.col("granted_session_id").isNotNull()).select(
            F.col("granted_session_id").alias("session_id"), "username",
            F.col("signup_ts").alias("ts"), F.col("signup_request_id").alias("request_id"))
        if self.prior is not None:
            old = self.prior.sessions.select(
                "session_id", "username", F.col("valid_from_ts").alias("ts"),
                F.col("valid_from_request_id").alias("request_id"))
            g = old.unionByName(g)
        return g

    @cached_property
    def sessions(self) -> DataFrame:
        """Current owner of every granted id: its latest grant."""
        latest = self.grants.groupBy("session_id").agg(
            F.max_by(F.struct("username", "ts", "request_id"), F.struct("ts", "request_id")).alias("g"))
        return latest.select(
            "session_id", F.col("g.username").alias("username"),
            F.col("g.ts").alias("valid_from_ts"), F.col("g.request_id").alias("valid_from_request_id"))

    def resolve_owner(self, requests: DataFrame) -> DataFrame:
        """Add ``owner`` and ``granted_by``: who held the request's session id at request time.

        Requests (none without a session id) and grants are merged in order, and the
        latest grant of each id is carried forward over time buckets, so neither a busy
        id nor one that was issued many times pairs its requests with all of its grants.
        """
        grants = self.grants.select("session_id", "ts", "request_id", F.lit(True).alias("_grant"),
                                    F.struct("ts", "request_id", "username").alias("_holder"))
        # a signup that sends a cookie comes before the grant it receives
        rows = requests.withColumn("_grant", F.lit(False)).unionByName(grants, allowMissingColumns=True)
        rows = rows.withColumn("_bucket", F.floor(clock.epoch_seconds("ts") / F.lit(self.bucket_seconds)))
        held = prefix_scan(rows, "session_id", "_bucket", ["ts", "request_id", "_grant"],
                           [Running("_held", F.col("_holder"))])
        return held.where(~F.col("_grant")).select(
            *requests.columns, F.col("_held.username").alias("owner"), F.col("_held.request_id").alias("granted_by"))

    # ------------------------------------------------------------------- logins
    @cached_property
    def logins(self) -> DataFrame:
        """Every login with its outcome; ok logins refresh the player's clock."""
        lg = self.requests.where(F.col("action") == http.LOGIN).select(
            "request_id", "ts", "sec", F.col("q_username").alias("username"),
            F.col("q_password").alias("password"), "session_id")
        acc = self.accounts.select(
            F.col("username").alias("a_username"), F.col("password").alias("a_password"),
            "signup_ts", "signup_request_id")
        cond = (F.col("username") == F.col("a_username")) & _before(
            F.col("signup_ts"), F.col("signup_request_id"), F.col("ts"), F.col("request_id"))
        j = lg.join(acc, cond, "left")
        outcome = (
            F.when(F.col("username").isNull(), F.lit(MISSING_USERNAME))
            .when(F.col("password").isNull(), F.lit(MISSING_PASSWORD))
            .when(F.col("a_username").isNull(), F.lit(UNKNOWN_USER))
            .when(F.col("a_password") != F.col("password"), F.lit(WRONG_PASSWORD))
            .otherwise(F.lit(OK))
        )
        j = j.withColumn("outcome", outcome).drop("a_username", "a_password", "signup_ts", "signup_request_id")
        return self._stage(self._label_late(j, "username"))

    # ------------------------------------------------------------- buys & joins
    @cached_property
    def session_requests(self) -> DataFrame:
        """Buy and join requests with the session owner resolved."""
        r = self.requests.where(F.col("action").isin(http.BUY, http.JOIN_GUILD)).select(
            "request_id", "ts", "sec", "action", "session_id",
            F.when(F.col("action") == http.BUY, F.col("param")).alias("item"),
            F.when(F.col("action") == http.JOIN_GUILD, F.col("param")).alias("guild_name"))
        with_session = r.where(F.col("session_id").isNotNull())
        resolved = self.resolve_owner(with_session)
        no_session = r.where(F.col("session_id").isNull()).select(
            r["*"], F.lit(None).cast("string").alias("owner"), F.lit(None).cast("bigint").alias("granted_by"))
        both = resolved.unionByName(no_session)
        return self._stage(self._label_late(both, "owner"))

    def _label_late(self, df: DataFrame, user_col: str) -> DataFrame:
        """With a prior state, mark rows older than their user's last applied request."""
        if self.prior is None:
            return df.withColumn("is_late", F.lit(False))
        last = self.prior.users.select(
            F.col("username").alias("_late_user"), F.col("last_ts").alias("_late_ts"),
            F.col("last_request_id").alias("_late_id"))
        j = df.join(last, df[user_col] == last["_late_user"], "left")
        # the last applied request itself counts too: merging a slice again changes nothing
        late = F.coalesce(~_before(F.col("_late_ts"), F.col("_late_id"), F.col("ts"), F.col("request_id")), F.lit(False))
        return j.withColumn("is_late", late).drop("_late_user", "_late_ts", "_late_id")

    # ----------------------------------------------------------------- timeline
    @cached_property
    def segmented(self) -> DataFrame:
        """Per-player clock rows with their segment; independent of the idle rule.

        Columns: username, ts, request_id, sec, kind, action, item, guild_name,
        session_id, granted_by, prior_row, _bucket (hour bucket of sec),
        prev (second, ts and request_id of the last refreshing row before it),
        seg_start (first second of the row's segment).
        """
        starts = [
            self.new_accounts.select(
                "username", F.col("signup_ts").alias("ts"), F.col("signup_request_id").alias("request_id"),
                F.col("signup_sec").alias("sec"), F.lit(http.SIGNUP).alias("action")),
            self.logins.where((F.col("outcome") == OK) & ~F.col("is_late")).select(
                "username", "ts", "request_id", "sec", F.lit(http.LOGIN).alias("action")),
        ]
        if self.prior is not None:
            starts.append(self.prior.users.select(
                "username", F.col("last_ts").alias("ts"), F.col("last_request_id").alias("request_id"),
                F.col("clock_sec").alias("sec"), F.lit("state").alias("action")))
        start_rows = reduce(DataFrame.unionByName, starts).select(
            "username", "ts", "request_id", "sec", "action", F.lit(KIND_START).alias("kind"),
            F.lit(None).cast("string").alias("item"), F.lit(None).cast("string").alias("guild_name"),
            F.lit(None).cast("string").alias("session_id"), F.lit(None).cast("bigint").alias("granted_by"),
            (F.col("action") == "state").alias("prior_row"))

        owned = self.session_requests.where(F.col("owner").isNotNull() & ~F.col("is_late"))
        refresh = (F.col("action") == http.JOIN_GUILD) | http.is_catalog_item("item", self.catalog)
        owned_rows = owned.select(
            F.col("owner").alias("username"), "ts", "request_id", "sec", "action",
            F.when(refresh, F.lit(KIND_REFRESH)).otherwise(F.lit(KIND_NO_REFRESH)).alias("kind"),
            "item", "guild_name", "session_id", "granted_by", F.lit(False).alias("prior_row"))
        rows = start_rows.unionByName(owned_rows)

        rows = rows.withColumn("_bucket", F.floor(F.col("sec") / F.lit(self.bucket_seconds)))
        # both the segments and the rows judged by them read this
        return self._stage(self._segment(rows))

    def _segment(self, rows: DataFrame) -> DataFrame:
        """Add prev and seg_start to per-player rows in one pass over the rows.

        Rows are windowed per ``(player, hour bucket)``.  Inside a bucket, every
        refreshing row but the first has its previous refreshing second locally,
        so whether it starts a segment is known locally.  Only the first
        refreshing row of a bucket depends on earlier buckets; that is settled
        on one summary row per bucket (a window per player over those small
        rows), and the summary is joined back on ``(player, bucket)``, the keys
        the rows are already partitioned by.
        """
        timeout = F.lit(clock.SESSION_TIMEOUT_SECONDS)
        refreshing = F.col("kind").isin(KIND_START, KIND_REFRESH)
        in_bucket = Window.partitionBy("username", "_bucket").orderBy("ts", "request_id")
        before = in_bucket.rowsBetween(Window.unboundedPreceding, -1)
        upto = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        place = F.struct("sec", "ts", "request_id")
        local = rows.withColumn("_lprev", F.max(F.when(refreshing, place)).over(before))
        local_break = refreshing & F.col("_lprev").isNotNull() & (F.col("sec") - F.col("_lprev.sec") > timeout)
        local = local.withColumn("_lbreak", F.when(local_break, F.col("sec"))).select(
            "*",
            F.max("_lbreak").over(upto).alias("_lbreak_upto"),
            F.max(F.when(refreshing, F.lit(True))).over(upto).alias("_seen_first"))

        summary = local.groupBy("username", "_bucket").agg(
            F.min(F.when(refreshing, F.col("sec"))).alias("_first"),
            F.max(F.when(refreshing, place)).alias("_last"),
            F.max("_lbreak").alias("_lbreak_max"))
        earlier = Window.partitionBy("username").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        summary = summary.withColumn("_carry", F.max("_last").over(earlier))
        first_break = F.when(F.col("_first").isNotNull() & (
            F.col("_carry").isNull() | (F.col("_first") - F.col("_carry.sec") > timeout)), F.col("_first"))
        summary = summary.withColumn("_fbreak", first_break).withColumn(
            "_bbreak", F.greatest("_fbreak", "_lbreak_max"))
        summary = summary.withColumn("_carry_seg", F.max("_bbreak").over(earlier)).select(
            "username", "_bucket", "_carry", "_fbreak", "_carry_seg")

        j = local.join(summary, ["username", "_bucket"], "left")
        return j.withColumn("prev", F.coalesce("_lprev", "_carry")).withColumn(
            "seg_start", F.greatest(F.col("_lbreak_upto"), F.when(F.col("_seen_first"), F.col("_fbreak")),
                                    F.col("_carry_seg"))
        ).drop("_lprev", "_lbreak", "_lbreak_upto", "_seen_first", "_carry", "_fbreak", "_carry_seg")

    @cached_property
    def segments(self) -> DataFrame:
        """One row per (player, segment): its start, last refreshing second and first signup/login second."""
        refreshing = F.col("kind").isin(KIND_START, KIND_REFRESH)
        return self.segmented.groupBy("username", "seg_start").agg(
            F.max(F.when(refreshing, F.col("sec"))).alias("seg_end"),
            F.min(F.when(F.col("kind") == KIND_START, F.struct("sec", "ts", "request_id"))).alias("first_start"),
            F.max("sec").alias("seg_last"))

    @cached_property
    def timeline(self) -> DataFrame:
        """Per-player rows that touch the clock, with acceptance, clock and idle time under the idle rule.

        Columns: username, ts, request_id, sec, kind, action, item, guild_name,
        session_id, granted_by, prior_row, accepted, clock_sec, idle.
        """
        # Attach each segment's threshold to the hour buckets it covers, so the
        # rows join on (player, bucket), the keys they are already partitioned
        # by.  A bucket holds at most two segments (segments start more than
        # 7200 s apart); the segment itself is matched by a join condition
        # written as a difference so it is not taken as a join key.
        bucket = F.lit(self.bucket_seconds)
        thresholds = self._fold_segments(self.segments).select(
            F.col("username").alias("_t_user"), F.col("seg_start").alias("_t_seg"), "threshold", "c_before", "start",
            F.explode(F.sequence(F.floor(F.col("seg_start") / bucket), F.floor(F.col("seg_last") / bucket)))
            .alias("_t_bucket"))
        rows = self.segmented
        cond = ((rows["username"] == thresholds["_t_user"]) & (rows["_bucket"] == thresholds["_t_bucket"])
                & ((rows["seg_start"] - thresholds["_t_seg"]) == F.lit(0)))
        j = rows.join(thresholds, cond, "left")

        def reached(place: Column) -> Column:
            # where a signup or login opens the segment, requests of the same second before it stay out
            after = F.when(F.col("start").isNotNull(), place >= F.col("start")).otherwise(
                place["sec"] >= F.col("threshold"))
            return F.coalesce(F.col("threshold").isNotNull() & after, F.lit(False))

        accepted = (F.col("kind") == KIND_START) | (
            (F.col("kind") == KIND_REFRESH) & reached(F.struct("sec", "ts", "request_id")))
        clock_sec = F.when(reached(F.col("prev")), F.col("prev.sec")).otherwise(F.col("c_before"))
        return self._stage(j.select(
            "username", "ts", "request_id", "sec", "kind", "action", "item", "guild_name",
            "session_id", "granted_by", "prior_row",
            accepted.alias("accepted"),
            F.when(F.col("kind") != KIND_START, clock_sec).alias("clock_sec"),
            F.when(F.col("kind") != KIND_START, F.col("sec") - clock_sec).alias("idle"),
        ))

    def with_idle_rule(self, idle_rule: str) -> "Replay":
        """The same log under another idle rule, sharing every rule-independent stage."""
        self.segments       # segmented once for both
        other = Replay(self.requests, idle_rule, self.prior, self.bucket_seconds, self.catalog,
                       stage=self.stage, stage_input=False)
        other.staged = self.staged
        for name in ("signups", "new_accounts", "accounts", "grants", "sessions",
                     "logins", "session_requests", "segmented", "segments"):
            if name in self.__dict__:
                other.__dict__[name] = self.__dict__[name]
        return other

    def _fold_segments(self, segments: DataFrame) -> DataFrame:
        """Per segment: the first accepted second (``threshold``) and the clock before it.

        A short sequential fold over each player's segments, in the JVM
        (``aggregate`` over the sorted segment array).  A player has at most
        about 86400 / 7200 + 1 segments per day of activity plus one per login,
        so the array stays small however many requests the player sends.
        """
        place = "struct<sec:bigint,ts:timestamp_ntz,request_id:bigint>"
        out_type = f"array<struct<seg_start:bigint,threshold:bigint,c_before:bigint,seg_last:bigint,start:{place}>>"
        timeout = F.lit(clock.SESSION_TIMEOUT_SECONDS)
        day = F.lit(clock.SECONDS_PER_DAY)
        wrapped = self.idle_rule == clock.DAY_WRAPPED

        def step(acc, x):
            c = acc["c"]
            start, end = x["seg_start"], x["seg_end"]
            if wrapped:
                r = F.pmod(start - c, day)
                window_open = start + day - r
                by_clock = (F.when(c.isNull(), F.lit(None).cast("bigint"))
                            .when(r <= timeout, start)
                            .when(end >= window_open, window_open))
            else:
                by_clock = F.when(c.isNotNull() & (start - c <= timeout), start)
            login = x["first_start"]
            threshold = F.least(login["sec"], by_clock)
            opened = F.when(login.isNotNull() & (by_clock.isNull() | (by_clock > login["sec"])), login)
            new_c = F.when(threshold.isNotNull(), end).otherwise(c)
            out = F.concat(acc["out"], F.array(F.struct(
                start.alias("seg_start"), threshold.alias("threshold"), c.alias("c_before"),
                x["seg_last"].alias("seg_last"), opened.alias("start"))))
            return F.struct(new_c.alias("c"), out.alias("out"))

        init = F.struct(F.lit(None).cast("bigint").alias("c"), F.array().cast(out_type).alias("out"))
        per_user = segments.groupBy("username").agg(
            F.sort_array(F.collect_list(F.struct("seg_start", "seg_end", "first_start", "seg_last"))).alias("segs"))
        folded = per_user.select("username", F.aggregate("segs", init, step)["out"].alias("out"))
        return folded.select("username", F.inline("out"))

    # ---------------------------------------------------------------- decisions
    @cached_property
    def decisions(self) -> DataFrame:
        """One row per request: action, the user it concerns and the outcome.

        Also carries item, guild_name, session_id, password (query), idle and
        clock_sec (session checks) and granted_session_id (signups).
        """
        def shape(df: DataFrame, **cols: Column) -> DataFrame:
            exprs = []
            for name in DECISION_COLUMNS:
                if name in cols:
                    exprs.append(cols[name].alias(name))
                elif name in df.columns:
                    exprs.append(F.col(name))
                else:
                    exprs.append(F.lit(None).alias(name))
            typed = df.select(*exprs)
            return typed.select(*[F.col(n).cast(t) for n, t in _DECISION_TYPES.items()])

        def late(outcome: Column) -> Column:
            return F.when(F.col("is_late"), F.lit(LATE)).otherwise(outcome)

        signups = shape(self.signups, action=F.lit(http.SIGNUP), outcome=late(F.col("outcome")))
        logins = shape(self.logins, action=F.lit(http.LOGIN), outcome=late(F.col("outcome")))

        sr = self.session_requests
        unowned = shape(
            sr.where(F.col("owner").isNull() | F.col("is_late")),
            username=F.col("owner"),
            outcome=(F.when(F.col("is_late"), F.lit(LATE))
                     .when(F.col("session_id").isNull(), F.lit(NO_SESSION))
                     .otherwise(F.lit(INVALID_SESSION))))
        t = self.timeline.where((F.col("kind") != KIND_START))
        expired_by_rule = clock.is_expired(F.col("idle"), self.idle_rule)
        owned = shape(
            t,
            outcome=(F.when(F.col("kind") == KIND_REFRESH,
                            F.when(F.col("accepted"), F.lit(OK)).otherwise(F.lit(EXPIRED)))
                     .when(expired_by_rule, F.lit(EXPIRED))
                     .otherwise(F.lit(INVALID_ITEM))))
        others = self.requests.where(F.col("action").isin(http.DEFAULT, http.STATUS, http.NOT_FOUND))
        others = shape(
            others, username=F.lit(None).cast("string"), item=F.lit(None), guild_name=F.lit(None),
            password=F.lit(None),
            outcome=F.when(F.col("action") == http.NOT_FOUND, F.lit(NOT_FOUND)).otherwise(F.lit(OK)))
        return reduce(DataFrame.unionByName, [signups, logins, unowned, owned, others])

    # -------------------------------------------------------------- player state
    @cached_property
    def accepted_actions(self) -> DataFrame:
        """Accepted signups, logins, buys and joins of this log (prior state rows excluded)."""
        return self.timeline.where(F.col("accepted") & ~F.col("prior_row"))

    @cached_property
    def purchase_positions(self) -> DataFrame:
        """Accepted buys with ``position``: the player's inventory size after that buy.

        A running count over each player's accepted buys (two-level scan), offset
        by the size of the prior inventory.
        """
        buys = self.accepted_actions.where(F.col("action") == http.BUY).select(
            "username", "ts", "request_id", "sec", "item")
        buys = buys.withColumn("_bucket", F.floor(F.col("sec") / F.lit(self.bucket_seconds)))
        scanned = prefix_scan(buys, "username", "_bucket", ["ts", "request_id"],
                              [Running("position", F.lit(1), "sum", inclusive=True)]).drop("_bucket")
        if self.prior is not None:
            base = self.prior.users.select("username", F.size(F.coalesce("inventory", F.array())).alias("_base"))
            scanned = scanned.join(base, "username", "left").withColumn(
                "position", F.col("position") + F.coalesce(F.col("_base"), F.lit(0))).drop("_base")
        return scanned

    @cached_property
    def users(self) -> DataFrame:
        """The users table after the log: one row per account.

        username, password, clock_sec (last accepted action, whole seconds),
        last_active (its ts), inventory (accepted buys in order), guild (last
        accepted join) and signup position.
        """
        acts = self.accepted_actions
        per_user = acts.groupBy("username").agg(
            F.max("sec").alias("n_clock_sec"),
            F.max("ts").alias("n_last_active"),
            F.sort_array(F.collect_list(F.when(F.col("action") == http.BUY, F.struct("ts", "request_id", "item"))))
            .alias("n_buys"),
            F.max_by(F.col("guild_name"), F.when(F.col("action") == http.JOIN_GUILD, F.struct("ts", "request_id")))
            .alias("n_guild"),
        )
        new_items = F.transform(F.coalesce(F.col("n_buys"), F.array()), lambda b: b["item"])
        base = self.accounts
        if self.prior is not None:
            base = self.prior.users.select(
                "username", "password", "signup_ts", "signup_request_id",
                F.col("clock_sec").alias("p_clock_sec"), F.col("last_active").alias("p_last_active"),
                F.col("inventory").alias("p_inventory"), F.col("guild").alias("p_guild"),
            ).unionByName(self.new_accounts.select("username", "password", "signup_ts", "signup_request_id"),
                          allowMissingColumns=True)
        else:
            base = base.select("username", "password", "signup_ts", "signup_request_id")
            for name, typ in [("p_clock_sec", "bigint"), ("p_last_active", "timestamp_ntz"),
                              ("p_inventory", "array<string>"), ("p_guild", "string")]:
                base = base.withColumn(name, F.lit(None).cast(typ))
        return base.join(per_user, "username", "left").select(
            "username", "password",
            F.greatest("p_clock_sec", "n_clock_sec").alias("clock_sec"),
            F.greatest("p_last_active", "n_last_active").alias("last_active"),
            F.concat(F.coalesce(F.col("p_inventory"), F.array().cast("array<string>")), new_items).alias("inventory"),
            F.coalesce(F.col("n_guild"), F.col("p_guild")).alias("guild"),
            "signup_ts", "signup_request_id")

    @property
    def state(self) -> PriorState:
        """The state after this log, to seed the replay of the next slice.

        Adds the position of the last request applied for each user, by which the next slice knows late ones.
        """
        applied = self.decisions.where(F.col("username").isNotNull() & (F.col("outcome") != LATE)).select(
            "username", F.struct("ts", "request_id").alias("last"))
        if self.prior is not None:
            applied = applied.union(self.prior.users.select("username", F.struct("last_ts", "last_request_id")))
        last = applied.groupBy("username").agg(F.max("last").alias("last"))
        users = self.users.join(last, "username", "left").withColumns(
            {"last_ts": F.col("last.ts"), "last_request_id": F.col("last.request_id")})
        return PriorState(users=users.select(*USER_STATE_COLUMNS),
                          sessions=self.sessions.select(*SESSION_STATE_COLUMNS))


_DECISION_TYPES = {
    "request_id": "bigint", "ts": "timestamp_ntz", "sec": "bigint", "action": "string",
    "username": "string", "outcome": "string", "item": "string", "guild_name": "string",
    "session_id": "string", "password": "string", "idle": "bigint", "clock_sec": "bigint",
    "granted_session_id": "string",
}
