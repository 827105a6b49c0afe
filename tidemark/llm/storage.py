"""Intermediate tables of one run, in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import new_run_dir


class RunTables:
    """Writes steps of a job as Parquet, so that a lost executor costs no earlier step."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.root = spark, new_run_dir(spark, job)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.root}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")
