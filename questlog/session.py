"""Session settings and shared work folders.

Library functions never create a SparkSession of their own; they take the
caller's session.  ``prepare`` applies the few SQL settings whose values change
results, and ``work_folder`` hands out fresh folders under the cluster's
checkpoint directory for jobs that must land files (stream sinks, compaction,
state tables).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# SQL settings the library's expressions rely on.
#  - JSON payloads may repeat a key; the last occurrence is the one meant.
REQUIRED_SQL_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the library needs on the caller's session."""
    for key, value in REQUIRED_SQL_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "questlog",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Session for local runs and tests; clusters pass their own settings."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return prepare(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory of the cluster.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint dir).  Only when neither is set on a local master, as in a test
    run, a private folder is created and registered; on a cluster a
    machine-local folder would not survive executor loss, so it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder: jobs stage tables there")
        root = tempfile.mkdtemp(prefix="questlog-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/questlog-{purpose}-{uuid.uuid4().hex[:12]}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df: DataFrame, purpose: str = "stage", made: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint root and continue from the written copy.

    Used where one intermediate result feeds several branches of a job (for
    example the parsed request log feeding every rule of the replay): the
    branches prune columns differently, so Spark could not reuse one shuffle for
    all of them and would recompute it per branch.  Reading the written table
    back gives each branch column pruning and filter pushdown, and it cuts the
    lineage, so a lost executor does not replay the whole upstream plan.
    The folder is added to ``made``, for callers that remove it when they are done.
    """
    path = work_folder(df.sparkSession, purpose)
    if made is not None:
        made.append(path)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
