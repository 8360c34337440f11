"""Reading the corpus tables and saving intermediate results where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.session import fresh_dir, read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared folder and read it back.

    Later steps then start from the files: nothing is computed twice, and a lost executor
    costs no more than the tasks that it ran.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
