"""Gold as a star schema: paper facts, dimensions for authors, categories and months, and their links.

Keys are ranks of the sorted distinct values, so each value has one key and each key one value,
however many values there are. A missing category or month is a member of its dimension too: every
key of a fact or link is found there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions import string_blank, trim_white
from stratum.operators.extract import global_rank
from stratum.plans.gold import silver
from stratum.session import fresh_dir
from stratum.sources.tables import overwrite_table

TABLES = ["papers", "authors", "categories", "months", "paper_authors", "paper_categories"]


def places(items: Column) -> Column:
    """Each distinct value of a list with the place, from 1, where it first stands; null values are left out."""
    return F.transform(F.array_compact(F.array_distinct(items)), lambda x: F.struct(x.alias("value"), F.array_position(items, x).cast("int").alias("position")))


def author_names(authors: Column) -> Column:
    """Names without outer white space; blank ones are null and keep their place."""
    return F.transform(authors, lambda name: F.when(~string_blank(name), trim_white(name)))


def _links(papers: DataFrame, items: Column, name: str) -> DataFrame:
    each = papers.select("paper_id", F.explode(places(items)).alias("_item"))
    return each.select("paper_id", F.col("_item.value").alias(name), F.col("_item.position").alias("position"))


def _dimension(values: DataFrame, name: str, path: str) -> DataFrame:
    """Write each distinct value with its key, and read the table back."""
    overwrite_table(global_rank(values.select(name).distinct(), [name], f"{name}_key"), path)
    return values.sparkSession.read.parquet(path)


def _keyed(rows: DataFrame, dimension: DataFrame, name: str) -> DataFrame:
    found = dimension.withColumnRenamed(name, "_value")
    return rows.join(found, F.col(name).eqNullSafe(F.col("_value"))).drop("_value")


def publish_star(papers: DataFrame, root: str) -> dict[str, int]:
    """Replace all six tables below ``root``; returns the rows of the fact and link tables."""
    authors = _links(papers, author_names(F.col("authors")), "author")
    categories = _links(papers, F.col("categories"), "category")
    main = papers.withColumnRenamed("primary_category", "category").withColumnRenamed("year_month", "month")
    author_keys = _dimension(authors, "author", f"{root}/authors")
    category_keys = _dimension(categories.select("category").unionByName(main.select("category")), "category", f"{root}/categories")
    month_keys = _dimension(main, "month", f"{root}/months")
    facts = _keyed(_keyed(main, category_keys, "category"), month_keys, "month").select(
        "paper_id", "id", "title", "published_ts", "month_key", "category_key", F.size(places(author_names(F.col("authors")))).alias("authors"), "ingested_at"
    )
    return {
        "papers": overwrite_table(facts, f"{root}/papers"),
        "paper_authors": overwrite_table(_keyed(authors, author_keys, "author"), f"{root}/paper_authors"),
        "paper_categories": overwrite_table(_keyed(categories, category_keys, "category"), f"{root}/paper_categories"),
    }


def gold_star_schema(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the star schema from silver; returns the links from papers to authors.

    The tables lie below ``root`` (default: a new folder); a rebuild replaces them all.
    """
    root = root or fresh_dir(spark, "star")
    publish_star(silver(spark, data_dir), root)
    return spark.read.parquet(f"{root}/paper_authors").select("paper_id", "author", "position", "author_key")
