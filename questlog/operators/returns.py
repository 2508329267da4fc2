"""Which players will come back: a forecast learned from how earlier players behaved.

The days before the cutoff are counted back from it.  Players as they were a week or more
before the cutoff, with what they did in the week after, are the examples; players as
they are at the cutoff are scored.  Nothing later than the cutoff enters a probability.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlog.functions import clock, http
from questlog.session import materialize

WEEK = 7
FEATURES = ["idle_days", "idle_log", "age_log", "recent_actions", "recent_days", "active_share"]
REGULARIZATION = 0.01


def daily_activity(actions: DataFrame, cutoff) -> DataFrame:
    """Per player and day counted back from the cutoff (0: the last day up to it, -1: the first day after it)."""
    micros = F.lit(clock.SECONDS_PER_DAY * 1_000_000)
    since = F.timestamp_diff("MICROSECOND", F.col("ts"), F.lit(cutoff).cast("timestamp_ntz"))
    signup = F.col("action") == http.SIGNUP
    return actions.withColumn("since", since).groupBy("username", F.floor(F.col("since") / micros).alias("day")).agg(
        F.count("*").alias("actions"), F.count_if(~signup).alias("returns"),
        (F.min("since") / micros).alias("last"), (F.max(F.when(signup, F.col("since"))) / micros).alias("joined"))


def snapshots(daily: DataFrame, back: list[int]) -> DataFrame:
    """Players as they were so many days before the cutoff, and whether they came back in the week after."""
    rows = daily.withColumn("back", F.explode(F.array(*[F.lit(b) for b in back])))
    past, age = F.col("day") >= F.col("back"), F.col("day") - F.col("back")
    week_after = (age < 0) & (age >= -WEEK)
    recent = past & (age < WEEK)
    seen = rows.groupBy("username", "back").agg(
        F.min(F.when(past, F.col("last") - F.col("back"))).alias("idle_days"),
        F.max(F.when(past, F.col("joined") - F.col("back"))).alias("age"),
        F.log1p(F.coalesce(F.sum(F.when(recent, F.col("actions"))), F.lit(0))).alias("recent_actions"),
        F.count_if(recent).cast("double").alias("recent_days"), F.count_if(past).alias("days"),
        F.coalesce(F.max(week_after & (F.col("returns") > 0)), F.lit(False)).alias("returned"))
    return seen.where("age is not null").withColumns({
        "idle_log": F.log1p("idle_days"), "age_log": F.log1p("age"), "active_share": F.col("days") / (F.col("age") + 1)})


def return_forecast(actions: DataFrame, cutoff, examples: int = WEEK) -> DataFrame:
    """Chance that each player signed up by the cutoff acts again within the seven days after it.

    ``actions`` are accepted ones: username, ts, action.  A logistic regression learns from
    the players of ``examples`` days, each at least a week before the cutoff.  Where these
    hold only players who came back, or none who did, every player gets their share,
    counted with one more of each.  Columns: username, returned, probability.
    """
    daily = materialize(daily_activity(actions, cutoff), "daily-activity")
    shape = VectorAssembler(inputCols=FEATURES, outputCol="features")
    past = materialize(snapshots(daily.where("day >= 0"), list(range(WEEK, WEEK + examples))), "earlier-players")
    total, came_back = past.agg(F.count("*"), F.count_if("returned")).first()
    now = snapshots(daily, [0])
    if not 0 < came_back < total:
        return now.select("username", "returned", F.lit((came_back + 1) / (total + 2)).alias("probability"))
    model = LogisticRegression(labelCol="label", regParam=REGULARIZATION).fit(
        shape.transform(past.withColumn("label", F.col("returned").cast("double"))))
    return model.transform(shape.transform(now)).select(
        "username", "returned", vector_to_array("probability")[1].alias("probability"))
