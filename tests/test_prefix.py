"""The two-level running aggregate equals a plain window over the whole key."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from questlog.operators.prefix import Running, prefix_scan


def test_prefix_scan_matches_window(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if rng.random() < 0.4 else f"k{rng.randrange(20)}"
        rows.append((key, i, rng.randrange(0, 100000), rng.choice([None, rng.randrange(100)])))
    df = spark.createDataFrame(rows, "k string, id int, t int, v int")
    got = prefix_scan(df.withColumn("b", F.floor(F.col("t") / 977)), "k", "b", ["t", "id"], [
        Running("mx", F.col("v"), "max", inclusive=True),
        Running("sm", F.col("v"), "sum", inclusive=False),
        Running("last", F.when(F.col("v").isNotNull(), F.struct("t", "id", "v")), "max", inclusive=False),
    ])
    w = Window.partitionBy("k").orderBy("t", "id")
    exp = df.select(
        "k", "id",
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("mx"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("sm"),
        F.max(F.when(F.col("v").isNotNull(), F.struct("t", "id", "v"))).over(
            w.rowsBetween(Window.unboundedPreceding, -1)).alias("last"))
    assert sorted(got.select("k", "id", "mx", "sm", "last").collect()) == sorted(exp.collect())
