"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alertlake.session import work_dir
from alertlake.sources.fs import FileSystem


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table as Parquet to the session's shared folder and read it from there. What follows then
    survives lost executors without computing it again; Parquet takes a fraction of a checkpoint's room."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class SavedTables:
    """The intermediate tables of one job. Each is dropped as soon as nothing reads it any more, so that a
    long job needs room for a few of them only."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: dict[str, str] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        self.paths[name] = work_dir(self.spark, name)
        df.write.parquet(self.paths[name])
        return self.spark.read.schema(df.schema).parquet(self.paths[name])

    def drop(self, *names: str) -> None:
        """Delete tables that this job has saved."""
        for name in names:
            path = self.paths.pop(name)
            FileSystem(self.spark, path).delete(path)
