"""Replaying every load of the run table in order, one cursor per search phrase.

A run without an explicit start reads from its phrase's cursor, and the cursor it leaves depends
on what that batch held, so the runs of one phrase form a chain. Only the cursor has to go through
it one run after the other; rows do not:

1. Spark finds, for every row, the minute in which its id was valid before. A row is a repeat in
   each window that reaches back to that minute.
2. Per phrase and minute the first rows are kept, as many as the largest capped load takes, and
   all rows are summed up by that earlier minute. A hot minute or id thus costs a few rows.
3. The cursor is carried over these few rows (``replay_walk``), which gives each run's window.
4. With all windows known, ordinary Spark joins select each run's rows and check them.

Every selected row comes out with its run and reason, so quarantine, bronze, the
cursor log and the reports below are all ordinary Spark jobs over that output.
"""

from __future__ import annotations

import datetime as dt

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions import format_instant, normalize_phrase, parse_instant
from stratum.operators import quality as q
from stratum.plans import cursor as cur
from stratum.plans import ingest, replay_walk
from stratum.plans.replay_walk import NEVER, OUTPUT_SCHEMA, carry_cursors, micros
from stratum.schemas import DEFAULT_CURSOR, DEFAULT_MAX_REJECTION_RATE
from stratum.session import apply_job_conf, fresh_dir, read_table, spread
from stratum.sources import sinks

# The carrying function travels to Python workers by value.
cloudpickle.register_pickle_by_value(replay_walk)
RUN_COLUMNS = [
    "run_id", "phrase", "window_start", "window_end", "selected", "clean_count", "rejected_count", "gate_passed",
]


def compact_matches(entries: DataFrame, phrases: list[str]) -> DataFrame:
    """Per (phrase, entry) match: only what selection and the walk need.

    The phrase match and per-row rules read the full texts once here; everything after
    works on these few narrow columns.
    """
    return cur.phrase_batches(entries, phrases).select(
        "phrase",
        "submitted_ts",
        "seq",
        "id",
        q.field_and_date_reason().alias("pre"),
        parse_instant("published").alias("published_ts"),
    )


def run_plan(spark: SparkSession, runs: DataFrame, compact: DataFrame):
    """The ordered run plan per phrase, and the fixed-start runs' rows from Spark."""
    plan = runs.select(
        "run_id",
        normalize_phrase("phrase").alias("phrase"),
        "logical_date",
        parse_instant("start_override").alias("start"),
        F.when(F.col("max_results") > 0, F.col("max_results")).alias("cap"),
        F.coalesce("max_rejection_rate", F.lit(DEFAULT_MAX_REJECTION_RATE)).alias("limit"),
    ).where(F.col("phrase").isNotNull())
    fixed = plan.where(F.col("start").isNotNull())
    windows = fixed.select(
        "run_id", "phrase", F.col("start").alias("window_start"), F.col("logical_date").alias("window_end"), "cap",
        F.col("limit").alias("max_rejection_rate"),
    )
    batches = ingest.select_matched_batches(compact, windows.select("run_id", "phrase", "window_start", "window_end", "cap"))
    tagged = q.tag_rejections(batches, batch_keys=["run_id"], order_cols=ingest.BATCH_ORDER, pre=F.col("pre"))
    verdicts = {r["run_id"]: r for r in ingest.run_reports(tagged, windows).collect()}
    fixed_rows = tagged.select("run_id", "phrase", "seq", F.col(q.REASON).alias("reason"))

    rows = plan.withColumn("end", F.unix_micros("logical_date")).orderBy("logical_date", "run_id").collect()
    by_phrase: dict[str, list[dict]] = {}
    for r in rows:
        item = {
            "run_id": r["run_id"], "end": r["end"], "cap": r["cap"], "limit": float(r["limit"]),
            "fixed": r["start"] is not None,
        }
        if item["fixed"]:
            v = verdicts[r["run_id"]]
            item.update(
                selected=v["total_input"], clean=v["clean_count"], passed=v["passed"],
                high_water=micros(v["high_water"]) if v["high_water"] is not None else NEVER,
            )
        by_phrase.setdefault(r["phrase"], []).append(item)
    return by_phrase, fixed_rows


def minute_rows(compact: DataFrame, most: int) -> DataFrame:
    """What a cursor needs to know of each phrase's rows, by minute.

    ``place`` 1 to ``most``: the first rows of the minute, one by one. Place 0: sums over all rows of
    the minute that share ``before``, the minute in which their id was valid before. Rows that no
    load takes have their own minute there. Times are microseconds.
    """
    rows = compact.withColumn("minute", F.unix_micros(F.date_trunc("minute", "submitted_ts")))
    order = F.struct("submitted_ts", "seq", "published_ts")
    firsts = rows.where(F.col("pre").isNull()).groupBy("phrase", "id", "minute").agg(F.min(order).alias("_first"))
    earlier = F.lag("minute", 1, NEVER).over(Window.partitionBy("phrase", "id").orderBy("minute"))
    firsts = firsts.select("phrase", F.col("_first.seq").alias("seq"), earlier.alias("before"), F.unix_micros("_first.published_ts").alias("published"))
    each = rows.select("phrase", "seq", "minute", "submitted_ts").join(firsts, ["phrase", "seq"], "left").select(
        "phrase", "minute", "submitted_ts", "seq",
        F.coalesce("before", "minute").alias("before"), F.coalesce("published", F.lit(NEVER)).alias("published"),
    )
    place = F.row_number().over(Window.partitionBy("phrase", "minute").orderBy("submitted_ts", "seq"))
    single = each.withColumn("place", place).where(F.col("place") <= most).select(
        "phrase", "minute", "place", F.lit(1).cast("bigint").alias("rows"), "before", "published"
    )
    sums = each.groupBy("phrase", "minute", "before").agg(F.count(F.lit(1)).alias("rows"), F.max("published").alias("published"))
    return single.unionByName(sums.withColumn("place", F.lit(0)))


def replay(spark: SparkSession, entries: DataFrame, runs: DataFrame, cursors: DataFrame | None = None) -> DataFrame:
    """Run reports (kind 'run') and selected rows with reasons (kind 'row') of a full replay.

    ``cursors``: where each phrase starts (see ``committed_cursors``); by default all start at the
    default cursor.
    """
    phrases = sorted(
        {r["phrase"] for r in runs.select(normalize_phrase("phrase").alias("phrase")).distinct().collect() if r["phrase"]}
    )
    compact = compact_matches(spread(entries, "seq"), phrases).persist()
    by_phrase, fixed_rows = run_plan(spark, runs, compact)
    default = micros(dt.datetime.strptime(DEFAULT_CURSOR, "%Y-%m-%dT%H:%M:%SZ"))
    starts = dict.fromkeys(by_phrase, default)
    if cursors is not None:
        starts |= dict(cursors.select("phrase", F.unix_micros(parse_instant("cursor"))).collect())
    caps = [r["cap"] for plan in by_phrase.values() for r in plan if r["cap"] and not r["fixed"]]
    marks = spark.createDataFrame([(p, NEVER, 0, 0, 0, NEVER) for p in by_phrase], "phrase string, minute bigint, place int, rows bigint, before bigint, published bigint")
    ahead = minute_rows(compact, max(caps, default=0)).unionByName(marks)  # a phrase without entries has loads too
    carried = (
        ahead.repartition("phrase")
        .sortWithinPartitions("phrase", "minute", "place")
        .mapInPandas(carry_cursors(by_phrase, starts), OUTPUT_SCHEMA)
    )
    plan = runs.select(
        "run_id", normalize_phrase("phrase").alias("phrase"), F.col("logical_date").alias("window_end"),
        parse_instant("start_override").alias("_start"), F.when(F.col("max_results") > 0, F.col("max_results")).alias("cap"),
    )
    reports = plan.join(carried, "run_id").select(
        F.lit("run").alias("kind"), "run_id", "phrase",
        F.coalesce("_start", F.timestamp_micros("cursor_before")).alias("window_start"), "window_end",
        "selected", "clean_count", (F.col("selected") - F.col("clean_count")).alias("rejected_count"), "gate_passed",
        F.timestamp_micros("cursor_before").alias("cursor_before"), F.timestamp_micros("cursor_after").alias("cursor_after"),
        "cap", F.col("_start").isNull().alias("_chained"),
    ).persist()
    windows = reports.where("_chained").select("run_id", "phrase", "window_start", "window_end", "cap")
    batches = ingest.select_matched_batches(compact, windows)
    tagged = q.tag_rejections(batches, batch_keys=["run_id"], order_cols=ingest.BATCH_ORDER, pre=F.col("pre"))
    rows = tagged.select("run_id", "phrase", "seq", F.col(q.REASON).alias("reason")).unionByName(fixed_rows)
    return reports.drop("cap", "_chained").unionByName(rows.withColumn("kind", F.lit("row")), allowMissingColumns=True)


def replay_outputs(spark: SparkSession, data_dir: str):
    apply_job_conf(spark)
    entries = read_table(spark, data_dir, "paper_entries")
    runs = read_table(spark, data_dir, "ingest_runs")
    result = replay(spark, entries, runs).persist()
    return entries, runs, result


def land_rows(entries: DataFrame, result: DataFrame, root: str) -> None:
    """Quarantine every run's rejected rows, then land the clean rows of passing runs."""
    reports = result.where(F.col("kind") == "run")
    rows = result.where(F.col("kind") == "row").select("run_id", "phrase", "seq", "reason")
    folder = sinks.batch_folder_col(F.col("phrase"), F.col("run_id")).alias("batch")
    full = rows.join(entries, "seq")
    rejected = full.where(F.col("reason").isNotNull()).select(
        "run_id", *ingest.ENTRY_COLUMNS, F.col("reason").alias(q.REASON), folder
    )
    sinks.land_batches(rejected, f"{root}/rejected")
    passing = reports.where("gate_passed").select("run_id")
    clean = full.where(F.col("reason").isNull()).join(passing, "run_id", "left_semi")
    sinks.land_batches(clean.select("run_id", *ingest.ENTRY_COLUMNS, folder), f"{root}/bronze")


def cursor_rows(reports: DataFrame) -> DataFrame:
    """Rows of the control table: the cursor that each run left, written at the run's logical time."""
    return reports.select(
        "phrase",
        format_instant("cursor_after").alias("last_submitted_date"),
        F.date_format("window_end", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx").alias("updated_at"),
    )


def land_replay(entries: DataFrame, result: DataFrame, root: str) -> None:
    """Land a whole replay below ``root`` and log every cursor move."""
    land_rows(entries, result, root)
    moved = result.where((F.col("kind") == "run") & (F.col("cursor_after") > F.col("cursor_before")))
    cursor_rows(moved).write.mode("append").parquet(cur.moves_path(root))


def run_report(result: DataFrame) -> DataFrame:
    return result.where(F.col("kind") == "run").select(*RUN_COLUMNS, format_instant("cursor_after").alias("cursor_after"))


# ---- queries --------------------------------------------------------------------------------


def ingest_run_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run's window, counts, verdict and cursor after a full in-order replay."""
    entries, _, result = replay_outputs(spark, data_dir)
    land_replay(entries, result, fresh_dir(spark, "replay"))
    return run_report(result)


def stranded_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows no later run of their phrase selects again."""
    _, runs, result = replay_outputs(spark, data_dir)
    order = runs.select("run_id", "logical_date")
    rows = result.where(F.col("kind") == "row").join(order, "run_id")
    last = rows.groupBy("phrase", "seq").agg(F.max(F.struct("logical_date", "run_id", "reason")).alias("_last"))
    return last.where(F.col("_last.reason").isNotNull()).select(
        "phrase", "seq", F.col("_last.run_id").alias("last_run_id"), F.col("_last.reason").alias("reason")
    )


def cursor_stall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped runs that came back full yet left the cursor where it was."""
    _, runs, result = replay_outputs(spark, data_dir)
    caps = runs.where(F.col("max_results") > 0).select("run_id", F.col("max_results").cast("bigint").alias("cap"))
    reports = result.where(F.col("kind") == "run").join(caps, "run_id")
    return reports.where(
        (F.col("selected") == F.col("cap")) & (F.col("cursor_after") == F.col("cursor_before"))
    ).select("run_id", "phrase", "selected", format_instant("cursor_after").alias("cursor_after"))


def late_arrivals(spark: SparkSession, data_dir: str, min_days: int = 30) -> DataFrame:
    """Entries submitted at least ``min_days`` after their published instant, per phrase they match.

    The cursor follows published dates while windows follow submission times, so such
    entries are the ones most likely to be missed or re-read. For each, the load that
    selected it last (null when none did), its reason there, and whether that load
    landed it (clean in a run whose gate passed).
    """
    entries, runs, result = replay_outputs(spark, data_dir)
    phrases = sorted(
        {r["phrase"] for r in runs.select(normalize_phrase("phrase").alias("phrase")).distinct().collect() if r["phrase"]}
    )
    lag = (F.unix_micros("submitted_ts") - F.unix_micros(parse_instant("published"))) / F.lit(86_400_000_000)
    late = (
        cur.phrase_batches(entries, phrases)
        .select("phrase", "seq", "id", "published", "submitted_ts", lag.alias("lag_days"))
        .where(F.col("lag_days") >= min_days)
    )
    order = runs.select("run_id", "logical_date")
    reports = result.where(F.col("kind") == "run").select("run_id", "gate_passed")
    picks = (
        result.where(F.col("kind") == "row")
        .join(order, "run_id")
        .groupBy("phrase", "seq")
        .agg(F.max(F.struct("logical_date", "run_id", "reason")).alias("_last"))
        .select("phrase", "seq", F.col("_last.run_id").alias("last_run_id"), F.col("_last.reason").alias("reason"))
        .join(reports.withColumnRenamed("run_id", "last_run_id"), "last_run_id", "left")
    )
    return late.join(picks, ["phrase", "seq"], "left").select(
        "phrase", "seq", "id", "published", "submitted_ts", "lag_days", "last_run_id", "reason",
        (F.col("last_run_id").isNotNull() & F.col("reason").isNull() & F.coalesce("gate_passed", F.lit(False))).alias("landed"),
    )


def failure_streaks(result: DataFrame) -> DataFrame:
    """Unbroken series of failed gates per phrase in a replay, with the reasons common to their runs.

    Only run reports are put in order. Rejected rows are first counted down to one row per run
    and reason, so a run of any size costs a handful of rows.
    """
    order = Window.partitionBy("phrase").orderBy("window_end", "run_id")
    runs = (
        result.where(F.col("kind") == "run")
        .select("phrase", "run_id", "window_end", "gate_passed")
        .withColumn("_passes", F.count_if("gate_passed").over(order))
        .withColumn("_last", F.lead("run_id").over(order).isNull())
    )
    failed = runs.where(~F.col("gate_passed"))
    at = F.struct("window_end", "run_id")
    streaks = failed.groupBy("phrase", "_passes").agg(
        F.min(at)["run_id"].alias("first_run_id"),
        F.max(at)["run_id"].alias("last_run_id"),
        F.count(F.lit(1)).alias("failed_runs"),
        F.bool_or("_last").alias("ongoing"),
    )
    rejected = result.where((F.col("kind") == "row") & F.col("reason").isNotNull()).select("run_id", "reason").distinct()
    met = (
        rejected.join(failed.select("run_id", "phrase", "_passes"), "run_id")
        .groupBy("phrase", "_passes", "reason")
        .agg(F.count(F.lit(1)).alias("_runs"))
    )
    common = (
        met.join(streaks.select("phrase", "_passes", "failed_runs"), ["phrase", "_passes"])
        .where(F.col("_runs") == F.col("failed_runs"))
        .groupBy("phrase", "_passes")
        .agg(F.sort_array(F.collect_list("reason")).alias("reasons"))
    )
    return streaks.join(common, ["phrase", "_passes"], "left").select(
        "phrase", "first_run_id", "last_run_id", "failed_runs",
        F.coalesce("reasons", F.array().cast("array<string>")).alias("reasons"), "ongoing",
    )


def gate_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where a phrase's loads are stuck: a failed gate meets the same rows again on the next run."""
    return failure_streaks(replay_outputs(spark, data_dir)[2])
