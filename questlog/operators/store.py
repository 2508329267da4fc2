"""The key-value export of the live player store.

The store keeps two kinds of keys in one space: usernames holding profile JSON
``{password, session_datetime, inventory, guild?}`` and session ids holding the
owning username.  A key made only of ASCII digits is read as a session id,
as the store's own status page does, so a digits-only username lands on the
session side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questlog.functions import clock, payload

SESSION = "session"
USER = "user"
DIGITS = r"^[0-9]+\z"


def with_kinds(export: DataFrame) -> DataFrame:
    """Add ``kind`` ('session' or 'user') and ``profile_doc`` (the value as a JSON object, or NULL)."""
    return export.select(
        "key", "value",
        F.when(F.col("key").rlike(DIGITS), F.lit(SESSION)).otherwise(F.lit(USER)).alias("kind"),
        payload.json_object("value").alias("profile_doc"))


def split_keys(export: DataFrame) -> DataFrame:
    return with_kinds(export).select("key", "kind")


def profiles(export: DataFrame, user_rows_only: bool = False) -> DataFrame:
    """Keys whose value is one JSON object, with the profile fields parsed.

    ``session_text`` is session_datetime when it is a string, ``clock`` that text
    parsed strictly as ``yyyy-MM-dd HH:mm:ss``; ``has_clock_field`` tells a
    missing or null time (never active) from one of another form.
    """
    k = with_kinds(export).where(F.col("profile_doc").isNotNull())
    if user_rows_only:
        k = k.where(F.col("kind") == USER)
    doc = F.col("profile_doc")
    raw_time = F.try_variant_get(doc, "$.session_datetime", "variant")
    inv = F.try_variant_get(doc, "$.inventory", "variant")
    inv_kind = F.schema_of_variant(inv)
    return k.select(
        F.col("key").alias("username"), "value", "kind",
        payload.string_field(doc, "password").alias("password"),
        payload.string_field(doc, "session_datetime").alias("session_text"),
        (raw_time.isNotNull() & ~F.coalesce(F.is_variant_null(raw_time), F.lit(False))).alias("has_clock_field"),
        clock.parse_session_time(payload.string_field(doc, "session_datetime")).alias("clock"),
        F.when(inv_kind.startswith("ARRAY"), F.try_variant_get(inv, "$", "array<string>")).alias("inventory"),
        F.when(inv_kind.startswith("ARRAY"), F.array_size(F.try_variant_get(inv, "$", "array<variant>")))
        .alias("inventory_size"),
        (inv.isNull() | F.coalesce(F.is_variant_null(inv), F.lit(False))).alias("inventory_missing"),
        payload.string_field(doc, "guild").alias("guild"),
    )


def idle_seconds(profile_rows: DataFrame, as_of_sec: Column) -> DataFrame:
    """Whole idle seconds at ``as_of`` and the same modulo one day, for profiles with a parsable clock."""
    p = profile_rows.where(F.col("clock").isNotNull())
    idle = as_of_sec - clock.epoch_seconds("clock")
    return p.select("username", idle.alias("idle"), clock.wrapped_idle(idle).alias("idle_day_wrapped"))


def sessions_with_profiles(export: DataFrame, user_rows_only: bool) -> DataFrame:
    """Session rows joined to their owner's profile (left join on the exact username)."""
    s = with_kinds(export).where(F.col("kind") == SESSION).select(
        F.col("key").alias("session_id"), F.col("value").alias("owner"))
    p = profiles(export, user_rows_only).select(
        F.col("username").alias("p_username"), "session_text", "has_clock_field", "clock", "inventory",
        "inventory_size")
    return s.join(p, s["owner"] == p["p_username"], "left")


def session_status_columns(as_of_sec: Column) -> tuple[Column, Column]:
    """(status, status_day_wrapped) of a session joined to its profile."""
    def status(rule: str) -> Column:
        idle = as_of_sec - clock.epoch_seconds("clock")
        return (F.when(F.col("p_username").isNull(), F.lit("no_profile"))
                .when(~F.col("has_clock_field"), F.lit("inactive"))
                .when(F.col("clock").isNull(), F.lit(None).cast("string"))
                .when(clock.is_expired(idle, rule), F.lit("inactive"))
                .otherwise(F.lit("active")))
    return status(clock.ELAPSED), status(clock.DAY_WRAPPED)


def status_snapshot(export: DataFrame, as_of_sec: Column) -> DataFrame:
    """Status page rows from the export: users with profile text, sessions with owner and activity."""
    k = with_kinds(export)
    users = k.where(F.col("kind") == USER).select(
        F.lit(USER).alias("kind"), "key", F.col("key").alias("username"), F.col("value").alias("profile"),
        F.lit(None).cast("string").alias("status"), F.lit(None).cast("string").alias("status_day_wrapped"))
    s = sessions_with_profiles(export, user_rows_only=True)
    st, st_wrapped = session_status_columns(as_of_sec)
    sessions = s.select(
        F.lit(SESSION).alias("kind"), F.col("session_id").alias("key"), F.col("owner").alias("username"),
        F.lit(None).cast("string").alias("profile"), st.alias("status"), st_wrapped.alias("status_day_wrapped"))
    return users.unionByName(sessions)


def status_lines(snapshot: DataFrame) -> DataFrame:
    """The status page's lines: a tab, the key, ' : ', then the profile, or the owner and status."""
    user_line = F.concat(F.lit("\t"), F.col("key"), F.lit(" : "), F.col("profile"))
    session_ok = F.col("status_day_wrapped").isin("active", "inactive")
    session_line = F.when(session_ok, F.concat(
        F.lit("\t"), F.col("key"), F.lit(" : "), F.col("username"), F.lit(" ("), F.col("status_day_wrapped"), F.lit(")")))
    return snapshot.select(
        "key", F.when(F.col("kind") == USER, F.lit("users")).otherwise(F.lit("sessions")).alias("section"),
        F.when(F.col("kind") == USER, user_line).otherwise(session_line).alias("line"))


def append_item(profile_rows: DataFrame, item: str) -> DataFrame:
    """Every profile's inventory with ``item`` appended; a missing inventory gives ``[item]``."""
    inv = F.when(F.col("inventory_missing"), F.array(F.lit(item))).otherwise(
        F.array_append(F.col("inventory"), F.lit(item)))
    return profile_rows.select("username", inv.alias("inventory"))


def reconcile(export: DataFrame, replayed_users: DataFrame) -> DataFrame:
    """Per username in either side: where it occurs and whether password, inventory and guild agree."""
    e = profiles(export, user_rows_only=True).select(
        F.col("username").alias("e_user"), F.col("password").alias("e_password"),
        F.col("inventory").alias("e_inventory"), F.col("guild").alias("e_guild"))
    r = replayed_users.select(
        F.col("username").alias("r_user"), F.col("password").alias("r_password"),
        F.col("inventory").alias("r_inventory"), F.col("guild").alias("r_guild"))
    j = e.join(r, e["e_user"] == r["r_user"], "full")
    both = F.col("e_user").isNotNull() & F.col("r_user").isNotNull()
    return j.select(
        F.coalesce("e_user", "r_user").alias("username"),
        F.col("e_user").isNotNull().alias("in_export"), F.col("r_user").isNotNull().alias("in_replay"),
        F.when(both, F.col("e_password").eqNullSafe(F.col("r_password"))).alias("same_password"),
        F.when(both, F.col("e_inventory").eqNullSafe(F.col("r_inventory"))).alias("same_inventory"),
        F.when(both, F.col("e_guild").eqNullSafe(F.col("r_guild"))).alias("same_guild"))
