"""Request-log preparation: one parsed row per request id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlog.functions import clock, http

PARSED_COLUMNS = [
    "request_id", "ts", "sec", "path", "action", "param",
    "q_username", "q_password", "session_id", "issued_session_id",
]


def unique_requests(requests: DataFrame) -> DataFrame:
    """Drop logged copies: rows with the same request_id are exact copies of one request.

    Because copies are equal in every column, a ``distinct`` removes them: a
    hash aggregation with map-side pre-aggregation on columns that hash and
    compare (a MAP column is carried as its entry array for this step).
    """
    has_map = "headers" in requests.columns and requests.schema["headers"].dataType.typeName() == "map"
    if has_map:
        requests = requests.withColumn("headers", F.map_entries("headers"))
    unique = requests.distinct()
    if has_map:
        unique = unique.withColumn("headers", F.map_from_entries("headers"))
    return unique


def parse_requests(requests: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse each request: route, path parameter, credentials and session cookie.

    ``sec`` is the request time floored to whole epoch seconds, the unit the
    game's clock uses.  ``keep`` lists extra input columns to carry along.
    """
    routed = requests.select(
        "request_id", "ts", "url", "headers", "issued_session_id", *(keep or []),
    ).withColumn("path", http.url_path("url")).withColumn("action", http.route("path"))
    credentials = F.col("action").isin(http.SIGNUP, http.LOGIN)
    return routed.select(
        "request_id", "ts",
        clock.epoch_seconds("ts").alias("sec"),
        "path", "action",
        http.path_param("path").alias("param"),
        F.when(credentials, http.query_param("username", "url")).alias("q_username"),
        F.when(credentials, http.query_param("password", "url")).alias("q_password"),
        http.session_cookie("headers").alias("session_id"),
        "issued_session_id",
        *(keep or []),
    )


def parsed_columns(requests: DataFrame, raw: list[str]) -> DataFrame:
    """Remove copies on ``raw`` columns only, then derive what those columns allow.

    For jobs that return one or two parsed fields: the shuffle carries only
    the raw columns they read, and nothing else is parsed.  From ``url``:
    path, action, param, q_username, q_password; from ``headers``: session_id;
    from ``ts``: sec.
    """
    unique = unique_requests(requests.select("request_id", *raw))
    out = unique
    if "url" in raw:
        out = out.withColumn("path", http.url_path("url")).withColumn("action", http.route("path"))
        credentials = F.col("action").isin(http.SIGNUP, http.LOGIN)
        out = out.select(
            "*", http.path_param("path").alias("param"),
            F.when(credentials, http.query_param("username", "url")).alias("q_username"),
            F.when(credentials, http.query_param("password", "url")).alias("q_password"))
    if "headers" in raw:
        out = out.withColumn("session_id", http.session_cookie("headers"))
    if "ts" in raw:
        out = out.withColumn("sec", clock.epoch_seconds("ts"))
    return out


def prepared_requests(requests: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parsed requests with logged copies removed: the input of every replay.

    Parsing first keeps the shuffle that removes copies narrow: only parsed
    columns (and any ``keep`` columns) cross it.
    """
    cols = ["request_id", "ts", "url", "headers", "issued_session_id", *(keep or [])]
    return unique_requests(parse_requests(requests.select(*cols), keep))


def late_requests(requests: DataFrame) -> DataFrame:
    """Flag requests logged after a request that happened later.

    ``late`` is true when some smaller request_id has a strictly later ts.  The
    running maximum of ts in id order is a global prefix scan; it is computed
    in two levels over id ranges (a window per range plus a small window over
    one summary row per range), so no single task sees the whole log.
    """
    from questlog.operators.prefix import Running, prefix_scan

    unique = unique_requests(requests.select("request_id", "ts"))
    blocks = unique.withColumn("_all", F.lit(0)).withColumn("_block", F.floor(F.col("request_id") / F.lit(1 << 16)))
    scanned = prefix_scan(
        blocks, "_all", "_block", ["request_id"],
        [Running("_max_before", F.col("ts"), "max", inclusive=False)],
    )
    return scanned.select(
        "request_id", "ts",
        F.coalesce(F.col("_max_before") > F.col("ts"), F.lit(False)).alias("late"),
    )
