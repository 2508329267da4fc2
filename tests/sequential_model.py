"""A plain sequential model of the game's rules, used as a brute-force check.

It applies parsed requests one by one in (ts, request_id) order against two
dictionaries, exactly as the game server does, and returns one decision per
request.  It is only practical for small logs, which is all the tests need.
"""

from __future__ import annotations

CATALOG = ("sword", "potion", "shield")
TIMEOUT = 7200


def replay(rows, rule="elapsed"):
    """rows: dicts with request_id, ts, sec, action, q_username, q_password,
    session_id, issued_session_id, param.  Returns (decisions, users, sessions)."""
    users = {}      # username -> dict(password, clock, inventory, guild, last_active)
    sessions = {}   # session id -> username
    out = {}
    for r in sorted(rows, key=lambda r: (r["ts"], r["request_id"])):
        a = r["action"]
        user, outcome, idle = None, None, None
        if a == "signup":
            user = r["q_username"]
            if user is None:
                outcome = "missing_username"
            elif r["q_password"] is None:
                outcome = "missing_password"
            elif user in users:
                outcome = "username_taken"
            else:
                outcome = "ok"
                users[user] = dict(password=r["q_password"], clock=r["sec"], inventory=[], guild=None,
                                   last_active=r["ts"])
                if r["issued_session_id"] is not None:
                    sessions[r["issued_session_id"]] = user
        elif a == "login":
            user = r["q_username"]
            if user is None:
                outcome = "missing_username"
            elif r["q_password"] is None:
                outcome = "missing_password"
            elif user not in users:
                outcome = "unknown_user"
            elif users[user]["password"] != r["q_password"]:
                outcome = "wrong_password"
            else:
                outcome = "ok"
                users[user]["clock"] = r["sec"]
                users[user]["last_active"] = r["ts"]
        elif a in ("buy", "join_guild"):
            sid = r["session_id"]
            if sid is None:
                outcome = "no_session"
            elif sid not in sessions:
                outcome = "invalid_session"
            else:
                user = sessions[sid]
                u = users[user]
                idle = r["sec"] - u["clock"]
                gap = idle % 86400 if rule == "day_wrapped" else idle
                if gap > TIMEOUT:
                    outcome = "expired"
                elif a == "buy" and r["param"] not in CATALOG:
                    outcome = "invalid_item"
                else:
                    outcome = "ok"
                    u["clock"] = r["sec"]
                    u["last_active"] = r["ts"]
                    if a == "buy":
                        u["inventory"].append(r["param"])
                    else:
                        u["guild"] = r["param"]
        elif a in ("default", "status"):
            outcome = "ok"
        else:
            outcome = "not_found"
        out[r["request_id"]] = dict(action=a, username=user, outcome=outcome, idle=idle)
    return out, users, sessions


def events(rows, rule="elapsed"):
    """The JSON events the server publishes, as dicts keyed by request id (headers merged in)."""
    users, sessions, out = {}, {}, {}
    decisions, _, _ = replay(rows, rule)

    def stamp(r):
        return r["ts"].strftime("%Y-%m-%d %H:%M:%S")

    for r in sorted(rows, key=lambda r: (r["ts"], r["request_id"])):
        d = decisions[r["request_id"]]
        a, ev = r["action"], None
        if a == "default":
            ev = {"event_type": "default"}
        elif d["outcome"] != "ok":
            pass
        elif a == "signup":
            users[d["username"]] = {"password": r["q_password"], "inventory": [], "guild": None}
            ev = {"event_type": "signup", "return_code": "0",
                  "user_info": {"password": r["q_password"], "session_datetime": stamp(r), "inventory": []}}
        elif a == "login":
            u = users[d["username"]]
            info = {"password": u["password"], "session_datetime": stamp(r), "inventory": list(u["inventory"])}
            if u["guild"] is not None:
                info["guild"] = u["guild"]
            ev = {"event_type": "login", "user_info": info}
        elif a == "buy":
            u = users[d["username"]]
            u["inventory"].append(r["param"])
            ev = {"event_type": "buy_item", "username": d["username"], "item_type": r["param"],
                  "inventory": list(u["inventory"]), "item_quality": "common"}
        elif a == "join_guild":
            users[d["username"]]["guild"] = r["param"]
            ev = {"event_type": "join_guild", "username": d["username"], "guild_name": r["param"]}
        if ev is not None:
            ev.update(r["headers"])
            out[r["request_id"]] = ev
    return out
