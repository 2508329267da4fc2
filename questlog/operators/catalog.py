"""Session-catalog operations over landed event folders.

The buy files are queried through an external table, ``events_buy``, declared
over the folder from the schema the files were written with (column names by
name, never by position).  Declaring and dropping move no files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.operators.topic import BUY, EventFamily

BUY_TABLE = "events_buy"

# Column order of the buy table as published to analysts.
PUBLISHED_BUY_ORDER = [
    "raw_event", "accept", "host", "user_agent", "event_type", "timestamp",
    "username", "item_type", "cookie", "item_quality", "user_info",
]


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def drop_table(spark: SparkSession, table: str = BUY_TABLE) -> None:
    """Drop a table definition if it exists; an external table's files stay."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(table)}")


def create_external_table(spark: SparkSession, location: str, family: EventFamily = BUY,
                          table: str = BUY_TABLE) -> None:
    """Declare an external Parquet table (Snappy) over ``location`` with the schema of its files.

    A folder in which a job has not landed any row yet gets the family's schema.
    """
    try:
        written = [(f.name, f.dataType.simpleString()) for f in spark.read.parquet(location).schema]
    except AnalysisException as empty:
        if empty.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        written = _ddl_columns(family)
    cols = ", ".join(f"{_quote(c)} {t}" for c, t in written)
    escaped = location.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {_quote(table)} ({cols}) USING parquet "
        f"OPTIONS (compression 'snappy') LOCATION '{escaped}'")


def _ddl_columns(family: EventFamily) -> list[tuple[str, str]]:
    return [("raw_event", "string"), ("timestamp", "string")] + [(c, t) for c, _, t in family.fields]


def register_table(spark: SparkSession, location: str, family: EventFamily = BUY,
                   table: str = BUY_TABLE) -> DataFrame:
    """Drop, re-declare and refresh the table; returns the table."""
    drop_table(spark, table)
    create_external_table(spark, location, family, table)
    spark.sql(f"REFRESH TABLE {_quote(table)}")
    return spark.table(table)


def switch_location(spark: SparkSession, location: str, family: EventFamily = BUY, table: str = BUY_TABLE) -> None:
    """Point a declared table at another folder in one step, so readers see the old files or the new ones."""
    if not spark.catalog.tableExists(table):
        create_external_table(spark, location, family, table)
    escaped = location.replace("'", "\\'")
    spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{escaped}'")
    spark.sql(f"REFRESH TABLE {_quote(table)}")


def table_shape(spark: SparkSession, table: str = BUY_TABLE) -> DataFrame:
    """One row: table name, number of top-level columns and number of rows."""
    t = spark.table(table)
    return t.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table).alias("table_name"), F.lit(len(t.schema.fields)).cast("int").alias("columns"), "rows")


def show_tables(spark: SparkSession, database: str = "default") -> DataFrame:
    """Tables (not temporary views) of a database, names in lower case."""
    shown = spark.sql(f"SHOW TABLES IN {_quote(database)}")
    return shown.where(~F.col("isTemporary")).select(F.lower("tableName").alias("tableName"))


def describe(spark: SparkSession, table: str = BUY_TABLE) -> DataFrame:
    """One row per column: position from 1, lower-cased name and type text."""
    fields = spark.table(table).schema.fields
    entries = F.array(*[F.struct(F.lit(f.name.lower()).alias("col_name"),
                                 F.lit(f.dataType.simpleString().replace(" ", "").lower()).alias("data_type"))
                        for f in fields])
    return spark.range(1).select(F.posexplode(entries).alias("pos", "col")).select(
        (F.col("pos") + 1).cast("int").alias("position"), "col.col_name", "col.data_type")


def published_view(df: DataFrame) -> DataFrame:
    """The buy rows with the published column names and order, every column taken by name."""
    return df.select(*PUBLISHED_BUY_ORDER)
