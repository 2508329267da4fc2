"""Keyed state of the streamed request log: account names, sessions and players.

A decision needs what is known about two keys: the session id a request sends and the
player who holds it.  Three stateful steps follow each other in every micro-batch, each
keeping its keys in Spark's state store:

1. by username, whether a signup is the first of its name;
2. by session id, who holds it: accepted signups grant ids, other requests look them up;
3. by username, the player: password, clock, guild and purchases, changed by accepted requests.

Only the keys that a batch names are read and written, so its cost does not grow with
the number of players, and purchases are added to the player's state without reading earlier ones.
Within a batch every key's requests are taken in order of time and request id.  A request
that is not newer than the last one applied for its session or player is ``late`` and
changes nothing.

One player or session may send a large part of a batch.  Its requests are kept as numbers
beside the few distinct contents they have, and leave a step packed in the same form.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
from pyspark.sql import Column, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from questlog.functions import clock, http
from questlog.operators import replay

# A request on its way through the steps.  ``at`` is its time in microseconds, ``valid`` whether its item is for sale.
REQUEST = ("request_id bigint, at bigint, action string, username string, password string, session_id string, "
           "param string, valid boolean, outcome string")
FIELDS = [field.split()[0] for field in REQUEST.split(", ")]
CONTENT = FIELDS[2:]
# Requests as they leave a step: ``content`` is an index into the distinct ``contents``.
PACKED = ("request_id array<bigint>, at array<bigint>, content array<int>, "
          f"contents array<struct<{', '.join(field.replace(' ', ':') for field in REQUEST.split(', ')[2:])}>>")
PACKED_ROWS = 1 << 14
ITEMS_PER_ENTRY = 1 << 10
PLAYER = "password string, clock bigint, active_at bigint, guild string, last_at bigint, last_id bigint, purchases bigint"


def pack(requests: Iterable) -> tuple[array, array, array, list[tuple]]:
    """Ids, times and content numbers of requests, and their distinct contents."""
    ids, times, numbers, contents = array("q"), array("q"), array("i"), {}
    for request in requests:
        ids.append(request["request_id"])
        times.append(request["at"])
        numbers.append(contents.setdefault(tuple(request[name] for name in CONTENT), len(contents)))
    return ids, times, numbers, list(contents)


def in_order(rows: Iterable[Row]) -> Iterator[dict]:
    ids, times, numbers, contents = pack(rows)
    for i in np.lexsort((ids, times)).tolist() if len(ids) > 1 else range(len(ids)):
        yield {"request_id": ids[i], "at": times[i], **dict(zip(CONTENT, contents[numbers[i]]))}


def packed_rows(requests: Iterator[dict]) -> Iterator[Row]:
    while True:
        ids, times, numbers, contents = pack(islice(requests, PACKED_ROWS))
        if not ids:
            return
        yield Row(request_id=np.array(ids), at=np.array(times), content=np.array(numbers),
                  contents=[dict(zip(CONTENT, content)) for content in contents])


def unpacked() -> Column:
    """The requests of a packed row, as rows of ``REQUEST``."""
    return F.inline(F.transform(F.arrays_zip("request_id", "at", "content"), lambda r: F.struct(
        r["request_id"].alias("request_id"), r["at"].alias("at"),
        *(F.col("contents")[r["content"]][name].alias(name) for name in CONTENT))))


class Step(StatefulProcessor):
    """A step that takes a key's requests in order and passes them on decided."""

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        return packed_rows(self.decided(key, in_order(rows)))

    def decided(self, key, requests: Iterator[dict]) -> Iterator[dict]:
        raise NotImplementedError


class Names(Step):
    """Accept the first complete signup of every username."""

    def init(self, handle) -> None:
        self.taken = handle.getValueState("taken", "request_id bigint")

    def decided(self, key, requests: Iterator[dict]) -> Iterator[dict]:
        taken = self.taken.exists()
        for request in requests:
            if not taken:
                self.taken.update((request["request_id"],))
            request["outcome"], taken = replay.USERNAME_TAKEN if taken else replay.OK, True
            yield request


class Sessions(Step):
    """Grant session ids to accepted signups and name the holder of every other request's id."""

    def init(self, handle) -> None:
        self.held = handle.getValueState(
            "held", "username string, granted_at bigint, granted_by bigint, last_at bigint, last_id bigint")

    def decided(self, key, requests: Iterator[dict]) -> Iterator[dict]:
        if key[0] is None:
            yield from requests      # a signup that grants nothing
            return
        before = self.held.get() if self.held.exists() else None
        holder, granted, last = (before[0], tuple(before[1:3]), tuple(before[3:5])) if before else (None, (), ())
        for request in requests:
            place = request["at"], request["request_id"]
            if request["action"] == http.SIGNUP:
                if place > granted:     # the latest grant counts, also when they arrive in another order
                    holder, granted = request["username"], place
                last = max(last, place)
            elif holder is None:
                request["outcome"] = replay.INVALID_SESSION
            else:
                request["username"] = holder
                if place <= last:
                    request["outcome"] = replay.LATE
                last = max(last, place)
            yield request
        if holder is not None:
            self.held.update((holder, *granted, *last))


class Players(Step):
    """Decide each player's requests and keep the player's profile."""

    def __init__(self, idle_rule: str):
        self.idle_rule = idle_rule

    def init(self, handle) -> None:
        self.player = handle.getValueState("player", PLAYER)
        self.inventory = handle.getMapState("inventory", "position bigint", "items array<string>")

    def decided(self, key, requests: Iterator[dict]) -> Iterator[dict]:
        if key[0] is None:
            yield from requests      # no player is concerned
            return
        names = [field.split()[0] for field in PLAYER.split(", ")]
        player = dict(zip(names, self.player.get())) if self.player.exists() else None
        bought, first = [], player["purchases"] if player else 0
        for request in requests:
            place = request["at"], request["request_id"]
            if player and place <= (player["last_at"], player["last_id"]):
                request["outcome"] = replay.LATE
            if request["outcome"] != replay.LATE:
                if request["action"] == http.SIGNUP and request["outcome"] == replay.OK:
                    player = dict.fromkeys(names) | {"password": request["password"], "purchases": 0}
                elif request["action"] != http.SIGNUP:
                    request["outcome"] = self.decide(player, request)
                if player:
                    player["last_at"], player["last_id"] = place
                if request["outcome"] == replay.OK:
                    player["clock"], player["active_at"] = request["at"] // 1_000_000, request["at"]
                    if request["action"] == http.JOIN_GUILD:
                        player["guild"] = request["param"]
                    elif request["action"] == http.BUY:
                        player["purchases"] += 1
                        bought.append(request["param"])
            yield request
        if player:
            self.player.update(tuple(player.values()))
        for at in range(0, len(bought), ITEMS_PER_ENTRY):
            self.inventory.updateValue((first + at,), (bought[at:at + ITEMS_PER_ENTRY],))

    def decide(self, player: dict | None, request: dict) -> str:
        """Outcome of a login, purchase or guild join."""
        if player is None:
            return replay.UNKNOWN_USER
        if request["action"] == http.LOGIN:
            return replay.OK if request["password"] == player["password"] else replay.WRONG_PASSWORD
        idle = request["at"] // 1_000_000 - player["clock"]
        if self.idle_rule == clock.DAY_WRAPPED:
            idle %= clock.SECONDS_PER_DAY
        if idle > clock.SESSION_TIMEOUT_SECONDS:
            return replay.EXPIRED
        return replay.OK if request["action"] == http.JOIN_GUILD or request["valid"] else replay.INVALID_ITEM
