"""Intermediate tables of one run, in the checkpoint folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from questlog.session import work_folder


class Scratch:
    """Writes intermediate results as Parquet and reads them back.

    That cuts the lineage, so a lost executor does not repeat earlier steps, and
    several readers of one result do not compute it again.  ``drop`` removes a
    table as soon as nothing reads it any more; tables that the returned
    DataFrame still reads stay in the checkpoint folder.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = work_folder(spark, purpose)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(self.path(name))
        return self.read(name, df.schema)

    def read(self, name: str, schema=None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def drop(self, name: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
