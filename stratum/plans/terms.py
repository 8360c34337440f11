"""Terms whose share of papers rises from one month to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions import trim_white
from stratum.plans.gold import silver
from stratum.session import spread

#: Anything but letters and white space parts two words for good; white space alone leaves them a pair.
BREAKS = r"(?U)[^\p{L}\s\x1c-\x1f]+"
WHITE = r"(?U)[\s\x1c-\x1f]+"


def text_terms(text: Column) -> Column:
    """The words of a text and its pairs of words with only white space between them, in lower case."""
    words = F.transform(F.split(text, BREAKS), lambda run: F.split(F.lower(trim_white(run)), WHITE))
    pairs = F.transform(
        words, lambda run: F.zip_with(F.slice(run, 1, F.size(run) - 1), F.slice(run, 2, F.size(run)), lambda a, b: F.concat_ws(" ", a, b))
    )
    return F.array_remove(F.concat(F.flatten(words), F.flatten(pairs)), "")


def paper_terms(papers: DataFrame) -> DataFrame:
    """One row for each paper's month and distinct term; no pair spans title and summary."""
    none = F.array().cast("array<string>")
    both = F.concat(*[F.coalesce(text_terms(F.col(c)), none) for c in ("title", "summary")])
    return papers.select("year_month", F.explode(F.array_distinct(both)).alias("term"))


def rising_terms(papers: DataFrame, top: int = 20) -> DataFrame:
    """Per month, the ``top`` terms that most clearly rose against the calendar month before.

    The score is that of a test of two shares: the difference of the shares, divided by its standard
    error if both months were alike. Terms are counted before they are shuffled. A term has one row
    per month from then on, and each task keeps only the best of a month.
    """
    papers = papers.where(F.col("year_month").isNotNull())
    following = F.date_format(F.add_months(F.to_date(F.concat("year_month", F.lit("-01"))), 1), "yyyy-MM")
    sizes = papers.groupBy("year_month").agg(F.count(F.lit(1)).alias("n"))
    months = sizes.join(sizes.select(following.alias("year_month"), F.col("n").alias("n0")), "year_month")
    counts = paper_terms(papers).groupBy("year_month", "term").agg(F.count(F.lit(1)).alias("papers"))
    last = F.lag(F.struct(following.alias("until"), "papers")).over(Window.partitionBy("term").orderBy("year_month"))
    before = F.when(F.col("last.until") == F.col("year_month"), F.col("last.papers"))
    n, n0, k, k0 = (F.col(c).cast("double") for c in ("n", "n0", "papers", "papers_before"))
    share = (k + k0) / (n + n0)
    score = (k / n - k0 / n0) / F.sqrt(share * (1 - share) * (1 / n + 1 / n0))
    best = Window.partitionBy("year_month").orderBy(F.round("score", 9).desc(), "term")
    return (
        counts.withColumn("last", last)
        .withColumn("papers_before", F.coalesce(before, F.lit(0)).cast("bigint"))
        .join(F.broadcast(months), "year_month")  # one row per month
        .where(k / n > k0 / n0)
        .withColumn("score", score)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
        .select("year_month", "term", "rank", "papers", "papers_before", "score")
    )


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """What research turns to: the 20 terms of each month whose share of papers rose most clearly."""
    return rising_terms(spread(silver(spark, data_dir).select("paper_id", "year_month", "title", "summary"), "paper_id"))
