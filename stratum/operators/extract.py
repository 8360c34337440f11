"""Selecting a load's rows from landed entries: phrase, date window, oldest N.

A remote search service would do this with a query string; over a landed table it is
a filter the Parquet scan can use (the window compares the bare timestamp column with
constants) followed by a top-N that Spark runs as a partial sort per partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions import matches_phrase
from stratum.session import fresh_dir

DEFAULT_PHRASE = "artificial intelligence"


def _instant(v) -> Column:
    if isinstance(v, Column):
        return v
    if isinstance(v, str):
        return F.to_timestamp(F.lit(v), "yyyy-MM-dd'T'HH:mm:ssX")
    if isinstance(v, dt.datetime):
        return F.lit(v)  # without a zone: local time, which is what collect() gives
    raise TypeError(f"not an instant: {v!r}")


def clean_phrase(phrase: str) -> str:
    """A search phrase trimmed of outer white space (Python's notion, as the blank rule)."""
    return phrase.strip()


def phrase_filter(df: DataFrame, phrase: str = DEFAULT_PHRASE) -> DataFrame:
    """Rows where the lower-cased phrase occurs in title, summary, an author or a category."""
    return df.where(matches_phrase(clean_phrase(phrase)))


def window_bounds(start, end) -> tuple[Column, Column]:
    """[start cut to the minute, end cut to the minute + 1 minute)."""
    lo = F.date_trunc("minute", _instant(start))
    hi = F.date_trunc("minute", _instant(end)) + F.expr("INTERVAL 1 MINUTE")
    return lo, hi


def in_window(start, end, ts_col: str = "submitted_ts") -> Column:
    lo, hi = window_bounds(start, end)
    ts = F.col(ts_col)
    return (ts >= lo) & (ts < hi)


def date_window_filter(df: DataFrame, start, end, ts_col: str = "submitted_ts") -> DataFrame:
    """Rows whose time lies in the closed window whose bounds are cut to the minute.

    Rows of the start's own minute that precede the start are kept, so a load that
    resumes from a cursor meets its boundary rows again (at-least-once).
    """
    return df.where(in_window(start, end, ts_col))


def global_rank(df: DataFrame, order_cols: Sequence[str], name: str = "rank") -> DataFrame:
    """Rank from 1 in a total order without funnelling all rows through one task.

    Rows are range-partitioned once and written with their partition's number to the
    shared folder. Counts and rows are both read from there, so they always agree: each
    partition's row count gives its offset (one small row per partition), and the rank
    is offset + position.
    """
    ordered = df.repartitionByRange(*order_cols).withColumn("_part", F.spark_partition_id())
    path = fresh_dir(df.sparkSession, "ranked")
    ordered.write.parquet(path)
    tagged = df.sparkSession.read.schema(ordered.schema).parquet(path)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_part", "_offset")
    within = Window.partitionBy("_part").orderBy(*order_cols)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.row_number().over(within)).cast("bigint"))
        .drop("_part", "_offset")
    )


def oldest_first_limit(
    df: DataFrame, n: int | None = 100, order_cols: Sequence[str] = ("submitted_ts", "seq")
) -> DataFrame:
    """The n rows with the smallest (submitted_ts, seq), plus rank from 1.

    0 or None means no cap. With a cap the top-N is taken per partition before any
    shuffle, so the ranked set is at most n rows.
    """
    cols = list(order_cols)
    if not n:
        ranked = global_rank(df, cols)
    else:
        top = df.orderBy(*cols).limit(int(n))
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*cols)).cast("bigint"))
    return ranked.select("rank", *df.columns)


def incremental_extract(
    df: DataFrame,
    phrase: str = DEFAULT_PHRASE,
    start="2024-05-14T20:00:30Z",
    end="2024-12-31T00:00:00Z",
    n: int | None = 100,
) -> DataFrame:
    """The oldest n rows matching the phrase inside the minute-cut window, ranked.

    Invalid rows are kept: judging them is the quality step's work.
    """
    return oldest_first_limit(phrase_filter(date_window_filter(df, start, end), phrase), n)
