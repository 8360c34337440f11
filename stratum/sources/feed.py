"""Atom feed pages -> paper records, with Spark's built-in XML reader.

A page row holds one fetched Atom document. ``from_xml`` parses it against a fixed
schema in permissive mode, so a cut-off document fills the corrupt-record column
instead of failing the job; a page whose root element is not ``feed`` (an HTML error
page, say) or whose text is empty is malformed too. Entries keep their order through
``posexplode``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions import trim_white

# Namespace prefix the feed uses for its own extension elements (primary category).
META_PREFIX = "meta"

_ROOT_IS_FEED = r"\A\s*(<\?xml[^>]*\?>\s*)?(<!--(?s:.*?)-->\s*)*<feed[\s>/]"


def entry_schema(meta_prefix: str = META_PREFIX) -> str:
    return (
        "entry array<struct<id:string, title:string, summary:string, published:string, "
        "author:array<struct<name:string>>, "
        f"`{meta_prefix}:primary_category`:struct<_term:string>, "
        "category:array<struct<_term:string>>>>, _corrupt_record string"
    )


def parse_pages(pages: DataFrame, xml_col: str = "xml", meta_prefix: str = META_PREFIX) -> DataFrame:
    """Add ``feed`` (parsed struct), ``kind`` ('ok', 'empty' or 'malformed') and ``entries``."""
    options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "_corrupt_record",
        "ignoreSurroundingSpaces": "false",
    }
    xml = F.col(xml_col)
    parsed = pages.withColumn("feed", F.from_xml(xml, entry_schema(meta_prefix), options))
    well_formed = (
        xml.isNotNull()
        & (trim_white(xml) != "")
        & xml.rlike(_ROOT_IS_FEED)
        & F.col("feed").isNotNull()
        & F.col("feed._corrupt_record").isNull()
    )
    n = F.coalesce(F.size("feed.entry"), F.lit(0))
    n = F.when(n < 0, F.lit(0)).otherwise(n)
    return (
        parsed.withColumn("_ok", F.coalesce(well_formed, F.lit(False)))
        .withColumn("kind", F.when(~F.col("_ok"), "malformed").when(n > 0, "ok").otherwise("empty"))
        .withColumn("entries", F.when(F.col("_ok"), n).otherwise(F.lit(0)).cast("int"))
        .drop("_ok")
    )


def _text(c: Column) -> Column:
    """Element text with outer white space removed; null stays null."""
    return trim_white(c)


def entry_rows(parsed: DataFrame, keep: list[str], meta_prefix: str = META_PREFIX) -> DataFrame:
    """One row per entry of a well-formed page: ``keep`` columns, position (from 1), record."""
    ok = parsed.where(F.col("kind") == "ok")
    exploded = ok.select(*keep, F.posexplode("feed.entry").alias("_pos", "e"))
    names = F.filter(F.transform(F.col("e.author"), lambda a: _text(a.getField("name"))), lambda x: x.isNotNull())
    terms = F.transform(F.col("e.category"), lambda c: c.getField("_term"))
    return exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("position"),
        _text(F.col("e.id")).alias("id"),
        _text(F.col("e.title")).alias("title"),
        _text(F.col("e.summary")).alias("summary"),
        F.coalesce(names, F.array().cast("array<string>")).alias("authors"),
        _text(F.col("e.published")).alias("published"),
        F.col(f"e.`{meta_prefix}:primary_category`._term").alias("primary_category"),
        F.coalesce(terms, F.array().cast("array<string>")).alias("categories"),
    )


def malformed_pages(parsed: DataFrame, keep: list[str]) -> DataFrame:
    return parsed.where(F.col("kind") == "malformed").select(*keep, F.lit("malformed_page").alias("reason"))
