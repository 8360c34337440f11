"""Who is behind an abbreviated author name, judged by shared co-authors.

A name and its full form are compared only where they share a co-author and the first given name
fits, so a frequent family name does not make all its bearers meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions import string_blank, trim_white
from stratum.plans.gold import silver
from stratum.session import fresh_dir
from stratum.sources.tables import overwrite_table

WHITE = r"(?U)[\s\x1c-\x1f]+"


def listed_names(authors: Column) -> Column:
    """A paper's distinct names, trimmed and with single blanks inside."""
    named = F.filter(authors, lambda name: ~string_blank(name))
    return F.array_distinct(F.transform(named, lambda name: F.regexp_replace(trim_white(name), WHITE, " ")))


def initial(given: Column) -> Column:
    """A given name's first letter with a full stop; '' if it starts with another character."""
    letter = F.regexp_extract(given, r"\A\p{L}", 0)
    return F.when(letter != "", F.concat(letter, F.lit("."))).otherwise("")


def stands_for(short: Column, full: Column) -> Column:
    """Whether each given name of ``short`` is that of ``full`` at its place, or the initial of it."""
    fits = F.zip_with(short, F.slice(full, 1, F.size(short)), lambda a, b: (a == b) | (a == initial(b)))
    return (F.size(short) <= F.size(full)) & F.forall(fits, lambda x: F.coalesce(x, F.lit(False)))


def full_names(papers: DataFrame, root: str) -> DataFrame:
    """For each name that stands for others, the one with most shared co-authors (name, stands_for).

    ``papers`` has a column ``names``. Only names that another one could stand for or be are listed
    with their co-authors.
    """
    words = F.split("name", " ")
    parts = (
        papers.select(F.explode("names").alias("name")).distinct()
        .select("name", F.element_at(words, -1).alias("family"), F.slice(words, 1, F.size(words) - 1).alias("given"))
        .where(F.size("given") > 0)
    )
    first = F.col("given")[0]
    forms = parts.select("*", F.explode(F.array_distinct(F.array(first, initial(first)))).alias("form")).where("form <> ''")
    shared = forms.groupBy("family", "form").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    open_names = forms.join(shared, ["family", "form"], "left_semi").select("name").distinct()
    pairs = papers.select("names", F.explode("names").alias("name")).join(open_names, "name", "left_semi")
    beside = pairs.select("name", F.explode("names").alias("other")).where("name <> other").distinct()
    overwrite_table(beside, f"{root}/co_authors")
    beside = papers.sparkSession.read.parquet(f"{root}/co_authors")

    short = parts.join(beside, "name").select("family", first.alias("form"), "other", F.col("name").alias("name"), F.col("given").alias("short"))
    full = forms.join(beside, "name").select("family", "form", "other", F.col("name").alias("stands_for"), F.col("given").alias("full"))
    both = short.join(full, ["family", "form", "other"]).where((F.col("name") != F.col("stands_for")) & stands_for(F.col("short"), F.col("full")))
    counted = both.groupBy("name", "stands_for").agg(F.count(F.lit(1)).alias("n"))
    together = beside.select("name", F.col("other").alias("stands_for"))
    apart = counted.join(together, ["name", "stands_for"], "left_anti")
    best = F.min(F.struct((-F.col("n")).alias("n"), "stands_for"))
    return apart.groupBy("name").agg(best["stands_for"].alias("stands_for"))


def chain_ends(links: DataFrame, root: str) -> DataFrame:
    """Follow each name's links to the last one (name, author).

    Every link spells out an initial or adds a given name, so there are no circles. Each pass
    doubles the length that has been followed.
    """
    spark = links.sparkSession
    ends, step = links.select("name", F.col("stands_for").alias("author")), 0
    while True:
        overwrite_table(ends, f"{root}/ends-{step}")
        ends = spark.read.parquet(f"{root}/ends-{step}")
        further = ends.select(F.col("name").alias("author"), F.col("author").alias("next"))
        if ends.join(further, "author", "left_semi").isEmpty():
            return ends
        ends, step = ends.join(further, "author", "left").select("name", F.coalesce("next", "author").alias("author")), step + 1


def author_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author name with its number of papers, the fuller name it stands for, and the fullest one."""
    root = fresh_dir(spark, "authors")
    papers = silver(spark, data_dir).select(listed_names(F.col("authors")).alias("names"))
    overwrite_table(full_names(papers, root), f"{root}/links")
    links = spark.read.parquet(f"{root}/links")
    counts = papers.select(F.explode("names").alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("papers"))
    named = counts.join(links, "name", "left").join(chain_ends(links, root), "name", "left")
    return named.select("name", "papers", "stands_for", F.coalesce("author", "name").alias("author"))
