"""Gold marts built from silver: monthly category trends and the flat reporting table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.schemas import ENRICHED_COLUMNS


def category_not_null(silver: DataFrame) -> DataFrame:
    """Drop rows without a primary category; '' and odd spellings stay as they are."""
    return silver.where(F.col("primary_category").isNotNull())


def category_trends(silver: DataFrame, exact_unique: bool = True) -> DataFrame:
    """Rows and distinct paper keys per (year_month, primary_category).

    Values group exactly as stored; a null year_month is a group of its own. Both
    counts combine map-side, so a hot category costs nothing extra in the shuffle.
    """
    unique = (
        F.count_distinct("paper_id") if exact_unique else F.approx_count_distinct("paper_id", 0.02)
    ).alias("unique_papers")
    return category_not_null(silver).groupBy("year_month", "primary_category").agg(
        F.count(F.lit(1)).alias("paper_count"), unique
    )


def approx_unique_papers(silver: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Exact row counts with a HyperLogLog++ estimate of distinct keys per group.

    With relative_sd 0.01 the estimate is within a few percent almost surely and is
    exact for small groups; estimates are at least 1 for a non-empty group.
    """
    return (
        category_not_null(silver)
        .groupBy("year_month", "primary_category")
        .agg(
            F.count(F.lit(1)).alias("paper_count"),
            F.greatest(F.approx_count_distinct("paper_id", relative_sd), F.lit(1)).alias("approx_unique_papers"),
        )
    )


def trends_order(trends: DataFrame) -> DataFrame:
    """Month ascending (null first), count descending, category as tie-break; position from 1.

    The trends table has one row per (month, category), so it is small next to silver;
    the global sort runs as a range-partitioned sort.
    """
    order = [
        F.col("year_month").asc_nulls_first(),
        F.col("paper_count").desc(),
        F.col("primary_category").asc_nulls_first(),
    ]
    return trends.orderBy(*order)


def papers_enriched(silver: DataFrame) -> DataFrame:
    """The flat reporting table: one row per silver row, no filter."""
    return silver.select(*ENRICHED_COLUMNS)
