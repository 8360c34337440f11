"""Silver columns of a record and the one-row-per-paper rule.

The same projection serves the batch jobs and every micro-batch of the stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions import extract_id, join_list, paper_version, parse_instant, strip_version, year_month
from stratum.schemas import RECORD_COLUMNS


def silver_columns(ingested_at: Column | None = None) -> list[Column]:
    """The six derived silver columns, in order."""
    versioned = extract_id("id")
    return [
        parse_instant("published").alias("published_ts"),
        year_month("published").alias("year_month"),
        strip_version(versioned).alias("paper_id"),
        join_list("authors").alias("authors_str"),
        join_list("categories").alias("categories_str"),
        (ingested_at if ingested_at is not None else F.current_timestamp()).alias("ingested_at"),
    ]


def silver_normalize(df: DataFrame, keep: Sequence[str] = (), ingested_at: Column | None = None) -> DataFrame:
    """Keep ``keep`` columns and the seven record columns, then add the silver columns.

    ``ingested_at`` defaults to the processing time of the query (one value per write);
    tests may pin it with a literal.
    """
    return df.select(*keep, *RECORD_COLUMNS, *silver_columns(ingested_at))


def with_version(df: DataFrame) -> DataFrame:
    """Add ``version``: the trailing version number of the id (null when none)."""
    return df.withColumn("version", paper_version(extract_id("id")))


def valid_key() -> Column:
    return F.col("paper_id").isNotNull() & (F.col("paper_id") != "")


def key_dedup(
    df: DataFrame, arrival_cols: Sequence[str] = ("seq",), batch_keys: Sequence[str] = ()
) -> DataFrame:
    """One row per paper_id (per batch): highest version (none counts as 0), then latest arrival.

    Rows with a null or empty paper_id are left out. A top-1 window lets Spark keep
    only each key's best row per partition before the shuffle (partial group limit),
    so a paper that fills a third of the batch still moves one row per partition.
    """
    has_version = "version" in df.columns
    src = df if has_version else with_version(df)
    order = [F.coalesce(F.col("version"), F.lit(0)).desc()] + [F.col(c).desc() for c in arrival_cols]
    w = Window.partitionBy(*batch_keys, "paper_id").orderBy(*order)
    out = src.where(valid_key()).withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
    return out if has_version else out.drop("version")
