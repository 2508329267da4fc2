"""Request-log parsing: route, path parameter, query parameters and session cookie.

The game server is a small HTTP application with six routes.  These
expressions reproduce how it reads a request:

* the path is the URL text after scheme and host and before ``?``/``#``,
  percent-decoded as UTF-8 with ``+`` kept as ``+``;
* routing is exact and case-sensitive;
* query values turn ``+`` into a space and then percent-decode; a part without
  ``=`` has the empty value;
* the session id comes from the first ``Cookie`` header (name matched without
  case), first ``session_id`` pair, one pair of surrounding quotes removed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Route names, as the decisions table reports them.
DEFAULT = "default"
STATUS = "status"
SIGNUP = "signup"
LOGIN = "login"
BUY = "buy"
JOIN_GUILD = "join_guild"
NOT_FOUND = "not_found"

# Items the store sells; anything else is rejected.
CATALOG_ITEMS = ("sword", "potion", "shield")

_URL_PATH = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)"
_URL_QUERY = r"^[^?#]*\?([^#]*)"
_BUY_PATH = r"^/buy/([^/]+)\z"
_JOIN_PATH = r"^/join_guild/([^/]+)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_decode(text: Column, plus_is_space: bool) -> Column:
    """Percent-decode as UTF-8, keeping a '%' that does not start a valid escape as it is.

    Invalid UTF-8 produced by escapes becomes U+FFFD.  ``plus_is_space``
    applies the query-string rule that '+' is a space.
    """
    t = text if plus_is_space else F.replace(text, F.lit("+"), F.lit("%2B"))
    lone_percent = F.regexp_replace(t, r"%(?![0-9A-Fa-f]{2})", "%25")
    return F.try_url_decode(lone_percent)


def url_path(url="url") -> Column:
    """Decoded path of a URL; NULL when the URL has no scheme and host."""
    u = _col(url)
    raw = F.regexp_extract(u, _URL_PATH, 1)
    has_authority = u.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*://")
    return F.when(has_authority, percent_decode(raw, plus_is_space=False))


def route(path="path") -> Column:
    """Route a decoded path reaches: default, status, signup, login, buy, join_guild or not_found."""
    p = _col(path)
    return (
        F.when(p == "/", F.lit(DEFAULT))
        .when(p == "/status", F.lit(STATUS))
        .when(p == "/signup", F.lit(SIGNUP))
        .when(p == "/login", F.lit(LOGIN))
        .when(p.rlike(_BUY_PATH), F.lit(BUY))
        .when(p.rlike(_JOIN_PATH), F.lit(JOIN_GUILD))
        .otherwise(F.lit(NOT_FOUND))
    )


def path_param(path="path") -> Column:
    """Item of ``/buy/<item>`` or guild of ``/join_guild/<guild>`` from a decoded path."""
    p = _col(path)
    return (
        F.when(p.rlike(_BUY_PATH), F.regexp_extract(p, _BUY_PATH, 1))
        .when(p.rlike(_JOIN_PATH), F.regexp_extract(p, _JOIN_PATH, 1))
    )


def _decode_query_value(v: Column) -> Column:
    return percent_decode(v, plus_is_space=True)


def query_param(name: str, url="url") -> Column:
    """Decoded value of the first query part named exactly ``name``; NULL when absent."""
    query = F.regexp_extract(_col(url), _URL_QUERY, 1)
    parts = F.split(query, "&")
    matching = F.filter(parts, lambda p: F.substring_index(p, "=", 1) == F.lit(name))
    part = F.try_element_at(matching, F.lit(1))
    raw_value = F.when(F.instr(part, "=") > 0, F.substring(part, F.instr(part, "=") + 1, 1 << 30)).otherwise(F.lit(""))
    return F.when(part.isNotNull(), _decode_query_value(raw_value))


def header_value(name_lower: str, headers="headers") -> Column:
    """Value of the first header whose name equals ``name_lower`` ignoring case."""
    entries = F.filter(F.map_entries(_col(headers)), lambda e: F.lower(e["key"]) == F.lit(name_lower))
    return F.try_element_at(entries, F.lit(1))["value"]


def session_cookie(headers="headers") -> Column:
    """``session_id`` carried by the Cookie header, quotes removed; NULL when absent."""
    cookie = header_value("cookie", headers)
    pairs = F.transform(F.split(cookie, ";"), lambda p: F.regexp_replace(p, r"^\s+|\s+$", ""))
    matching = F.filter(pairs, lambda p: F.substring_index(p, "=", 1) == F.lit("session_id"))
    pair = F.try_element_at(matching, F.lit(1))
    value = F.when(F.instr(pair, "=") > 0, F.substring(pair, F.instr(pair, "=") + 1, 1 << 30)).otherwise(F.lit(""))
    quoted = (F.length(value) >= 2) & value.startswith('"') & value.endswith('"')
    unquoted = F.when(quoted, F.substring(value, F.lit(2), F.length(value) - 2)).otherwise(value)
    return F.when(pair.isNotNull(), unquoted)


def is_catalog_item(item="item", catalog=CATALOG_ITEMS) -> Column:
    """True when the item is sold by the store: exact, case- and space-sensitive."""
    return _col(item).isin(list(catalog))
