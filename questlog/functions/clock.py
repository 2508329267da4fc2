"""Clock arithmetic on zoneless times.

The game stores a player's last activity as whole-second text
``yyyy-MM-dd HH:mm:ss`` and compares it with the request time.  Everything here
works on TIMESTAMP_NTZ through epoch arithmetic and casts, which ignore the
session time zone (``date_format`` on a zoneless value would not).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A session is valid while it has been idle at most this many seconds.
SESSION_TIMEOUT_SECONDS = 7200
SECONDS_PER_DAY = 86400

ELAPSED = "elapsed"
DAY_WRAPPED = "day_wrapped"
IDLE_RULES = (ELAPSED, DAY_WRAPPED)

SESSION_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def zoneless_epoch() -> Column:
    """1970-01-01 00:00:00 on the zoneless clock."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts) -> Column:
    """Whole seconds from the zoneless epoch to ``ts``, floored."""
    micros = F.timestamp_diff("MICROSECOND", zoneless_epoch(), _col(ts))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def from_epoch_seconds(seconds) -> Column:
    """Zoneless timestamp for whole epoch seconds."""
    return F.timestamp_add("SECOND", _col(seconds), zoneless_epoch())


def session_time_text(ts) -> Column:
    """``ts`` as ``yyyy-MM-dd HH:mm:ss``, truncated (never rounded) to the second."""
    return from_epoch_seconds(epoch_seconds(ts)).cast("string")


def seconds_text(seconds) -> Column:
    """Epoch seconds as ``yyyy-MM-dd HH:mm:ss``."""
    return from_epoch_seconds(seconds).cast("string")


def parse_session_time(text) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` into a zoneless timestamp, else NULL."""
    t = _col(text)
    return F.when(t.rlike(SESSION_TIME_PATTERN), t.try_cast("timestamp_ntz"))


def wrapped_idle(idle) -> Column:
    """Idle seconds modulo one day, always in 0..86399."""
    return F.pmod(_col(idle), F.lit(SECONDS_PER_DAY))


def rule_idle(idle, rule: str) -> Column:
    """The idle time a rule compares with the timeout."""
    if rule == ELAPSED:
        return _col(idle)
    if rule == DAY_WRAPPED:
        return wrapped_idle(idle)
    raise ValueError(f"unknown idle rule {rule!r}; expected one of {IDLE_RULES}")


def is_expired(idle, rule: str) -> Column:
    """True when a session idle for ``idle`` seconds has expired under ``rule``."""
    return rule_idle(idle, rule) > F.lit(SESSION_TIMEOUT_SECONDS)
