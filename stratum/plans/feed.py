"""Jobs over landed Atom feed pages (``feed_pages``): parse, audit, and land per run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.operators import quality as q
from stratum.schemas import DEFAULT_MAX_REJECTION_RATE, RECORD_COLUMNS
from stratum.session import apply_job_conf, fresh_dir, read_table, spread
from stratum.sources import feed, sinks
from stratum.sources.tables import observed_write


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return read_table(spark, data_dir, "feed_pages")


def parsed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.parse_pages(spread(pages(spark, data_dir), "page_id"))


def quarantine_pages(spark: SparkSession, parsed: DataFrame, root: str) -> int:
    """Write malformed pages (page_id, run_id, reason, xml) to quarantine."""
    bad = parsed.where(F.col("kind") == "malformed").select(
        "page_id", "run_id", F.lit("malformed_page").alias("reason"), "xml"
    )
    return observed_write(bad, f"{root}/rejected/pages", fmt="json", options=sinks.JSON_OPTIONS)


def feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record row per entry of every well-formed page; malformed pages are set aside."""
    parsed = parsed_pages(spark, data_dir)
    quarantine_pages(spark, parsed, fresh_dir(spark, "feed"))
    return feed.entry_rows(parsed, ["page_id"])


def nested_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author names, category terms and the primary term of each entry."""
    rows = feed.entry_rows(parsed_pages(spark, data_dir), ["page_id"])
    return rows.select("page_id", "position", "authors", "categories", "primary_category")


def feed_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page classified as ok, empty or malformed, with its entry count."""
    return parsed_pages(spark, data_dir).select("page_id", "run_id", "kind", "entries")


def run_batches(spark: SparkSession, data_dir: str, parsed: DataFrame | None = None) -> DataFrame:
    """Each run's batch: entries in order of page_no, page_id, position, cut to max_results.

    ``seq`` is the rank in that order from 1. It is built from per-page entry counts
    (one small row per page) and a running sum over a run's pages, so no window ever
    holds a run's entries.
    """
    parsed = parsed if parsed is not None else parsed_pages(spark, data_dir)
    runs = read_table(spark, data_dir, "ingest_runs").select("run_id", "max_results", "max_rejection_rate")
    counts = parsed.select("run_id", "page_no", "page_id", "entries")
    w = Window.partitionBy("run_id").orderBy("page_no", "page_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("entries").over(w), F.lit(0))).select("page_id", "_offset")
    rows = feed.entry_rows(parsed, ["page_id", "run_id"]).join(offsets, "page_id")
    rows = rows.withColumn("seq", (F.col("_offset") + F.col("position")).cast("bigint")).drop("_offset")
    capped = rows.join(runs, "run_id", "left").where(
        F.col("max_results").isNull() | (F.col("max_results") == 0) | (F.col("seq") <= F.col("max_results"))
    )
    return capped.select("run_id", "seq", *RECORD_COLUMNS, "max_rejection_rate")


def run_verdicts(tagged: DataFrame, parsed: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run of the pages: pages, counts, rejection rate and gate verdict."""
    page_counts = parsed.groupBy("run_id").agg(F.count(F.lit(1)).alias("pages"))
    report = q.quality_report(tagged, ["run_id"])
    limits = runs.select("run_id", "max_rejection_rate")
    joined = (
        page_counts.join(report, "run_id", "left")
        .join(limits, "run_id", "left")
        .select(
            "run_id",
            "pages",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("total_input", "clean_count", "rejected_count")],
            F.coalesce(F.col("max_rejection_rate"), F.lit(DEFAULT_MAX_REJECTION_RATE)).alias("_limit"),
        )
    )
    return q.gate_verdict(joined, F.col("_limit")).drop("_limit")


def run_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's quality figures and gate verdict for the entries of its feed pages."""
    parsed = parsed_pages(spark, data_dir)
    batches = run_batches(spark, data_dir, parsed)
    tagged = q.tag_rejections(batches, batch_keys=["run_id"], order_cols=["seq"])
    runs = read_table(spark, data_dir, "ingest_runs")
    return run_verdicts(tagged, parsed, runs).select(
        "run_id", "pages", "total_input", "clean_count", "rejected_count", "rejection_rate", "passed"
    )


def feed_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, check and gate each run's pages; land passing runs; quarantine the rest.

    Writes, under one fresh root: malformed pages and every run's rejected rows to
    ``rejected/``, and each passing run's clean rows to ``bronze/batch=<folder>``.
    Returns the landed rows read back.
    """
    root = fresh_dir(spark, "feed-ingest")
    parsed = parsed_pages(spark, data_dir).persist()
    runs = read_table(spark, data_dir, "ingest_runs")
    batches = run_batches(spark, data_dir, parsed)
    tagged = q.tag_rejections(batches, batch_keys=["run_id"], order_cols=["seq"]).persist()
    phrases = parsed.select("run_id", "phrase").dropDuplicates(["run_id"])
    folder = sinks.batch_folder_col(F.col("phrase"), F.col("run_id")).alias("batch")

    quarantine_pages(spark, parsed, root)
    rejected = q.rejected_rows(tagged).join(phrases, "run_id").select("run_id", "seq", *RECORD_COLUMNS, q.REASON, folder)
    sinks.land_batches(rejected, f"{root}/rejected/entries")

    verdicts = run_verdicts(tagged, parsed, runs).where("passed").select("run_id")
    landed = (
        q.clean_rows(tagged).join(verdicts, "run_id", "left_semi").join(phrases, "run_id")
        .select("run_id", "seq", *RECORD_COLUMNS, folder)
    )
    sinks.land_batches(landed, f"{root}/bronze")
    out = spark.read.schema(landed.schema).json(f"{root}/bronze").select("run_id", "seq", *RECORD_COLUMNS)
    return out
