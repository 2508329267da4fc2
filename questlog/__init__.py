"""questlog: Spark-native analytics for a mobile game's request log and event topic.

The library turns the game's raw inputs into analysable tables:

* the event topic (broker records of JSON payloads) is classified, split into
  typed event families and landed as Parquet by batch or Structured Streaming jobs;
* the landed buy files are declared in the session catalog and queried with SQL;
* the HTTP request log is replayed through the game's rules (signup, login,
  session checks with idle expiry, purchases, guild joins) as distributed joins,
  aggregations and windowed scans, giving per-request decisions and the player
  state the game server would hold;
* the key-value export of the live player store is parsed, checked and reported.

Everything is expressed with DataFrame operations so Catalyst can push filters
into scans, prune columns and plan shuffles; see README.md for the job list.
"""

__version__ = "0.1.0"
