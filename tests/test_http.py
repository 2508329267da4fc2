"""Request parsing: routes, path and query parameters, session cookies.

URLs, credentials and cookies below are made up for the tests.
"""

import re
import urllib.parse

import pytest

from game_data import data_dir
from questlog.operators.requests import prepared_requests

from pyspark.sql import functions as F

from questlog.functions import http


def parse(spark, urls):
    df = spark.createDataFrame([(u,) for u in urls], "url string").withColumn("path", http.url_path("url"))
    return {r.url: r for r in df.select(
        "url", "path", http.route("path").alias("action"), http.path_param("path").alias("param"),
        http.query_param("username").alias("u"), http.query_param("password").alias("p")).collect()}


def test_routes_are_exact(spark):
    base = "http://game.example.com"
    cases = {
        "/": "default", "/status": "status", "/signup?username=a&password=b": "signup", "/login": "login",
        "/buy/sword": "buy", "/join_guild/Iron%20Fang": "join_guild", "/BUY/sword": "not_found",
        "/buy/": "not_found", "/status/": "not_found", "//buy/potion": "not_found", "/buy/sword/": "not_found",
        "/buy/sword?x=1#frag": "buy", "/nope": "not_found",
    }
    got = parse(spark, [base + p for p in cases])
    for p, action in cases.items():
        assert got[base + p].action == action, p
    assert parse(spark, ["https://game.example.com:8443/"])["https://game.example.com:8443/"].action == "default"


def test_path_params_decode_but_keep_plus(spark):
    base = "http://game.example.com"
    got = parse(spark, [base + "/buy/sw%6Frd", base + "/buy/potion%20", base + "/join_guild/Night+Watch",
                        base + "/buy/100%25", base + "/buy/50%off%20x", base + "/buy/%E2%9C%93"])
    assert got[base + "/buy/100%25"].param == "100%"
    assert got[base + "/buy/50%off%20x"].param == "50%off x"
    assert got[base + "/buy/%E2%9C%93"].param == "\u2713"
    assert got[base + "/buy/sw%6Frd"].param == "sword"
    assert got[base + "/buy/potion%20"].param == "potion "
    assert got[base + "/join_guild/Night+Watch"].param == "Night+Watch"


def test_query_params(spark):
    base = "http://game.example.com/signup"
    cases = {
        "?username=a+b&password=x%26y": ("a b", "x&y"),
        "?password=p&username=u": ("u", "p"),
        "?username&password=x": ("", "x"),
        "?username=u": ("u", None),
        "?user=u&password=p": (None, "p"),
        "?username=first&username=second&password=": ("first", ""),
        "": (None, None),
        "?username=%C3%A9l%C3%A8ve&password=p#frag": ("élève", "p"),
        "?username=a%zz+b&password=%": ("a%zz b", "%"),
    }
    got = parse(spark, [base + q for q in cases])
    for q, (u, p) in cases.items():
        assert (got[base + q].u, got[base + q].p) == (u, p), q


def test_session_cookie(spark):
    rows = [
        ({"Cookie": "session_id=123"}, "123"),
        ({"cookie": "a=1; session_id=\"456\"; b=2"}, "456"),
        ({"Cookie": "SESSION_ID=1"}, None),
        ({"Cookie": "session_id=7; session_id=8"}, "7"),
        ({"Cookie": "session_id="}, ""),
        ({"Host": "x"}, None),
        ({"Cookie": "  session_id=9  ;x=1"}, "9"),
    ]
    df = spark.createDataFrame([(i, h) for i, (h, _) in enumerate(rows)], "i int, headers map<string,string>")
    got = {r.i: r.s for r in df.select("i", http.session_cookie("headers").alias("s")).collect()}
    for i, (_, expected) in enumerate(rows):
        assert got[i] == expected, rows[i]


def test_catalog_is_case_and_space_sensitive(spark):
    df = spark.createDataFrame([("sword",), ("Sword",), ("potion ",), ("axe",), (None,)], "item string")
    got = [r.v for r in df.select(F.coalesce(http.is_catalog_item("item"), F.lit(False)).alias("v")).collect()]
    assert got == [True, False, False, False, False]


AUTHORITY = re.compile(r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)")


def python_parse(url, headers):
    """Direct reading of a request by the server's rules, for a brute-force comparison."""
    m = AUTHORITY.match(url)
    path = urllib.parse.unquote(m.group(1)) if m else None
    routes = {"/": "default", "/status": "status", "/signup": "signup", "/login": "login"}
    if path in routes:
        action = routes[path]
    elif path and re.fullmatch(r"/buy/[^/]+", path):
        action = "buy"
    elif path and re.fullmatch(r"/join_guild/[^/]+", path):
        action = "join_guild"
    else:
        action = "not_found"
    param = path.split("/", 2)[2] if action in ("buy", "join_guild") else None
    before_fragment = url.split("#", 1)[0]
    query = before_fragment.split("?", 1)[1] if "?" in before_fragment else ""

    def value(name):
        for part in query.split("&"):
            n, _, v = part.partition("=")
            if n == name:
                return urllib.parse.unquote(v.replace("+", " "))
        return None

    creds = (value("username"), value("password")) if action in ("signup", "login") else (None, None)
    cookie = next((v for k, v in headers.items() if k.lower() == "cookie"), None)
    session = None
    if cookie is not None:
        for pair in cookie.split(";"):
            n, _, v = pair.strip().partition("=")
            if n == "session_id":
                session = v[1:-1] if len(v) >= 2 and v[0] == '"' and v[-1] == '"' else v
                break
    return (action, param, *creds, session)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_log_parsing_matches_direct_reading(spark, scale):
    log = spark.read.parquet(data_dir(scale) + "/game_requests.parquet")
    raw = {r.request_id: (r.url, r.headers) for r in log.collect()}
    got = {r.request_id: (r.action, r.param, r.q_username, r.q_password, r.session_id)
           for r in prepared_requests(log).collect()}
    assert set(got) == set(raw)
    for k, (url, headers) in raw.items():
        assert got[k] == python_parse(url, headers), url
