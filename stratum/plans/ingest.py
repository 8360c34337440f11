"""Incremental loads: window -> oldest N -> quality split -> quarantine -> gate -> bronze -> cursor.

Order of effects, as a load must keep it: rejected rows are quarantined before the
gate (they stay when it fails); a failed gate raises before bronze is written; the
cursor moves only after bronze has landed, and only forward.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions import format_instant, normalize_phrase, parse_instant
from stratum.operators import extract as ex
from stratum.operators import quality as q
from stratum.plans import cursor as cur
from stratum.schemas import DEFAULT_MAX_REJECTION_RATE
from stratum.session import apply_job_conf, fresh_dir, path_exists, read_table, spread
from stratum.sources import sinks

ENTRY_COLUMNS = [
    "seq", "submitted_ts", "id", "title", "summary", "authors", "published", "primary_category", "categories", "comment",
]
BATCH_ORDER = ["submitted_ts", "seq"]


def _cap(max_results) -> int | None:
    return int(max_results) if max_results else None


def cut_windows(matched: DataFrame, windows: DataFrame) -> DataFrame:
    """Each run's minutes: ``low`` to before ``high``, where a capped run ends with the minute that fills it.

    Found by counts per phrase and minute, before any row is joined. Runs look up the rows before
    their window among the running totals, and then the minute in which the total reaches their cap.
    """
    lo, hi = ex.window_bounds(F.col("window_start"), F.col("window_end"))
    runs = windows.withColumn("low", lo).withColumn("high", hi).where(F.col("low") < F.col("high"))
    by_minute = Window.partitionBy("phrase").orderBy("minute")
    totals = (
        matched.groupBy("phrase", F.date_trunc("minute", "submitted_ts").alias("minute"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("phrase", "minute", F.sum("_rows").over(by_minute).alias("total"))
    )
    capped = runs.where(F.col("cap").isNotNull()).select("phrase", "run_id", "cap", F.col("low").alias("minute"))
    before = Window.partitionBy("phrase").orderBy("minute", F.col("run_id").isNull())  # runs first within a minute
    reached = (
        totals.unionByName(capped, allowMissingColumns=True)
        .withColumn("_before", F.last("total", ignorenulls=True).over(before))
        .withColumn("total", F.coalesce("total", F.coalesce("_before", F.lit(0)) + F.col("cap")))
    )
    # From the largest total down, the last minute met is the first that fills the run. A frame that looked
    # ahead instead would be read anew for every row.
    down = Window.partitionBy("phrase").orderBy(F.desc("total"), F.col("run_id").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    full = F.last(F.when(F.col("run_id").isNull(), F.col("minute")), ignorenulls=True).over(down)
    ends = reached.withColumn("_full", full).where(F.col("run_id").isNotNull()).select("run_id", "_full")
    last = F.coalesce(F.col("_full") + F.expr("INTERVAL 1 MINUTE"), F.col("high"))
    return runs.join(ends, "run_id", "left").withColumn("high", F.least("high", last)).select("run_id", "phrase", "cap", "low", "high")


def select_matched_batches(matched: DataFrame, windows: DataFrame) -> DataFrame:
    """Each run's batch from rows already tagged with the phrase they match.

    ``windows`` has run_id, phrase (normalized), window_start, window_end, cap. Rows join the runs
    of their phrase and day, so few are joined that a run does not take. A cap keeps the top rows
    per run by (submitted_ts, seq); the literal largest cap lets Spark cut each partition before
    the shuffle. A window that starts in a later minute than it ends selects nothing.
    """
    most = windows.agg(F.max("cap")).first()[0]
    days = F.explode(F.sequence(F.to_date("low"), F.to_date("high"))).alias("_day")
    cut = cut_windows(matched, windows).persist().select("run_id", F.col("phrase").alias("_phrase"), "cap", "low", "high", days)
    joined = matched.withColumn("_on", F.to_date("submitted_ts")).join(
        cut,
        (F.col("phrase") == F.col("_phrase")) & (F.col("_on") == F.col("_day"))
        & (F.col("submitted_ts") >= F.col("low")) & (F.col("submitted_ts") < F.col("high")),
    ).select("run_id", "cap", *matched.columns)
    uncapped = joined.where(F.col("cap").isNull())
    if not most:
        return uncapped.drop("cap")
    w = Window.partitionBy("run_id").orderBy(*BATCH_ORDER)
    capped = (
        joined.where(F.col("cap").isNotNull())
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= most)
        .where(F.col("_rank") <= F.col("cap"))
        .drop("_rank")
    )
    return uncapped.unionByName(capped).drop("cap")


def select_run_batches(entries: DataFrame, windows: DataFrame) -> DataFrame:
    """Each run's batch: entries matching its phrase in its minute-cut window, oldest ``cap``.

    Each entry is first tagged with the phrases it matches (a per-row expression over
    the phrases of the size-checked run table), then joined to those phrases' runs.
    """
    phrases = sorted({r["phrase"] for r in windows.select("phrase").distinct().collect() if r["phrase"] is not None})
    return select_matched_batches(cur.phrase_batches(entries, phrases), windows)


def run_rows(spark: SparkSession, data_dir: str, where=None) -> DataFrame:
    runs = read_table(spark, data_dir, "ingest_runs")
    return runs if where is None else runs.where(where)


def default_run_id(spark: SparkSession, data_dir: str, phrase: str = ex.DEFAULT_PHRASE) -> str:
    """The last scheduled run of a phrase."""
    row = (
        run_rows(spark, data_dir)
        .where((F.col("run_type") == "scheduled") & (normalize_phrase("phrase") == phrase))
        .orderBy(F.col("logical_date").desc(), F.col("run_id").desc())
        .select("run_id")
        .first()
    )
    if row is None:
        raise ValueError(f"no scheduled run for {phrase!r}")
    return row["run_id"]


def ingest_run(
    spark: SparkSession,
    entries: DataFrame,
    run: dict,
    log: DataFrame,
    root: str,
) -> DataFrame:
    """One incremental load of ``run`` (a row of the run table) below ``root``.

    The start of a landed run's window is kept beside the cursors. A rerun reads the same
    window again and replaces its batch, though the cursor has moved on since.

    Returns the landed clean rows read back from bronze. Raises DataQualityError when
    the gate fails, after quarantine is written and before bronze or the cursor are.
    """
    phrase = run["phrase"].strip().lower()
    folder = sinks.batch_folder(phrase, sinks.batch_label(run["run_id"]))
    cursors = cur.committed_cursors(log).where(F.col("phrase") == phrase).collect()
    cursor_text = cursors[0]["cursor"] if cursors else cur.DEFAULT_CURSOR
    starts = f"{root}/control/starts/{folder}"
    if path_exists(spark, f"{starts}/_SUCCESS"):
        start = spark.read.schema("start string").json(starts).first()["start"]
    else:
        start = run["start_override"] or cursor_text
    batch = ex.phrase_filter(ex.date_window_filter(entries, start, run["logical_date"]), phrase)
    if cap := _cap(run["max_results"]):
        batch = ex.oldest_first_limit(batch, cap).drop("rank")
    tagged = q.tag_rejections(batch, order_cols=BATCH_ORDER).persist()
    limit = run["max_rejection_rate"] if run["max_rejection_rate"] is not None else DEFAULT_MAX_REJECTION_RATE

    report = q.gate_verdict(q.quality_report(tagged), limit).first()

    if report["rejected_count"]:
        sinks.land_batch(q.rejected_rows(tagged).select(*ENTRY_COLUMNS, q.REASON), sinks.quarantine_path(root, folder))
    q.require_passed(report)

    clean = q.clean_rows(tagged).select(*ENTRY_COLUMNS)
    target = sinks.bronze_path(root, folder)
    if report["clean_count"]:
        sinks.land_batch(clean, target)
        sinks.land_batch(spark.createDataFrame([(start,)], "start string"), starts)
        mark = clean.agg(F.max(parse_instant("published")).alias("hw")).first()["hw"]
        if mark is not None:
            moved = spark.createDataFrame([(phrase, cursor_text)], "phrase string, previous string").select(
                "phrase",
                format_instant(
                    F.greatest(F.to_timestamp("previous", "yyyy-MM-dd'T'HH:mm:ssX"), F.lit(mark))
                ).alias("cursor"),
                "previous",
            ).where(F.col("cursor") != F.col("previous"))
            if not moved.isEmpty():
                cur.append_cursor_moves(spark, moved, cur.moves_path(root))
        tagged.unpersist()
        return spark.read.schema(clean.schema).json(target)
    tagged.unpersist()
    return spark.createDataFrame([], clean.schema)


def ingest_to_bronze(
    spark: SparkSession, data_dir: str, run_id: str | None = None, root: str | None = None
) -> DataFrame:
    """One incremental load of one run (default: the last scheduled run of the default phrase).

    Loads on one ``root`` follow each other: each starts at the cursor that the one before
    left there. Without a root the load lands in a new folder.
    """
    apply_job_conf(spark)
    root = root or fresh_dir(spark, "ingest")
    run_id = run_id or default_run_id(spark, data_dir)
    run = run_rows(spark, data_dir, F.col("run_id") == run_id).first()
    if run is None:
        raise ValueError(f"unknown run {run_id!r}")
    entries = read_table(spark, data_dir, "paper_entries")
    return ingest_run(spark, entries, run.asDict(), cur.control_log(spark, data_dir, root), root)


def run_reports(tagged: DataFrame, windows: DataFrame) -> DataFrame:
    """Per run: counts, verdict at the run's own limit, and high-water mark of clean rows."""
    instant = F.col("published_ts") if "published_ts" in tagged.columns else parse_instant("published")
    report = tagged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("total_input"),
        F.count_if(F.col("is_clean")).alias("clean_count"),
        F.count_if(~F.col("is_clean")).alias("rejected_count"),
        F.max(F.when(F.col("is_clean"), instant)).alias("high_water"),
    )
    full = windows.join(report, "run_id", "left").select(
        *windows.columns,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("total_input", "clean_count", "rejected_count")],
        "high_water",
    )
    limit = F.coalesce(F.col("max_rejection_rate"), F.lit(DEFAULT_MAX_REJECTION_RATE))
    return q.gate_verdict(full, limit)


def backfill_windows(spark: SparkSession, data_dir: str, log: DataFrame) -> DataFrame:
    """Backfill runs' windows: the explicit start, else (when missing) the phrase's cursor."""
    runs = run_rows(spark, data_dir, F.col("run_type") == "backfill")
    cursors = cur.committed_cursors(log, runs)
    start = F.coalesce(parse_instant("start_override"), F.to_timestamp("cursor", "yyyy-MM-dd'T'HH:mm:ssX"))
    return runs.withColumn("phrase", normalize_phrase("phrase")).join(cursors, "phrase", "left").select(
        "run_id",
        "phrase",
        start.alias("window_start"),
        F.col("logical_date").alias("window_end"),
        F.when(F.col("max_results") > 0, F.col("max_results")).alias("cap"),
        "max_rejection_rate",
        "logical_date",
    )


def read_landed(spark: SparkSession, root: str, runs: DataFrame) -> DataFrame:
    """The clean rows that jobs over many runs have landed below ``root``, of the given runs."""
    columns = "run_id string, seq bigint, submitted_ts timestamp, id string, title string, summary string, authors array<string>, published string, primary_category string, categories array<string>, comment string"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/bronze/batch=*")
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(folder):
        return spark.createDataFrame([], columns)
    landed = spark.read.schema(columns).json(f"{root}/bronze/batch=*")
    return landed.join(runs.select("run_id"), "run_id", "left_semi").select("run_id", *ENTRY_COLUMNS)


def land_runs(spark: SparkSession, tagged: DataFrame, verdicts: DataFrame, root: str) -> DataFrame:
    """Quarantine every run's rejected rows; land passing runs' clean rows; read bronze back."""
    folder = sinks.batch_folder_col(F.col("phrase"), F.col("run_id")).alias("batch")
    rows = tagged.drop("phrase")
    rejected = q.rejected_rows(rows).join(verdicts.select("run_id", "phrase"), "run_id")
    sinks.land_batches(rejected.select("run_id", *ENTRY_COLUMNS, q.REASON, folder), f"{root}/rejected")
    passing = verdicts.where("passed").select("run_id", "phrase")
    clean = q.clean_rows(rows).join(passing, "run_id")
    sinks.land_batches(clean.select("run_id", *ENTRY_COLUMNS, folder), f"{root}/bronze")
    return read_landed(spark, root, passing)


def backfill_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every backfill run as its own batch over its explicit window, landed when it passes.

    Cursors move to the later of their value and each passing run's high-water mark,
    so a backfill of old dates leaves them unchanged. Batches and cursors are written below
    ``root`` (default: a new folder), where other loads on that root go on from them.
    """
    apply_job_conf(spark)
    root = root or fresh_dir(spark, "backfill")
    log = cur.control_log(spark, data_dir, root)
    entries = spread(read_table(spark, data_dir, "paper_entries"), "seq")
    windows = backfill_windows(spark, data_dir, log).persist()
    batches = select_run_batches(entries, windows.select("run_id", "phrase", "window_start", "window_end", "cap"))
    tagged = q.tag_rejections(batches, batch_keys=["run_id"], order_cols=BATCH_ORDER).persist()
    verdicts = run_reports(tagged, windows).persist()
    landed = land_runs(spark, tagged, verdicts, root)

    cursors = cur.committed_cursors(log)
    marks = verdicts.where("passed").groupBy("phrase").agg(F.max("high_water").alias("hw"))
    prev = F.to_timestamp(F.col("cursor"), "yyyy-MM-dd'T'HH:mm:ssX")
    moves = (
        marks.join(cursors, "phrase", "left")
        .withColumn("cursor", F.coalesce(F.col("cursor"), F.lit(cur.DEFAULT_CURSOR)))
        .where(F.col("hw") > prev)
        .select("phrase", format_instant("hw").alias("cursor"))
    )
    if not moves.isEmpty():
        cur.append_cursor_moves(spark, moves, cur.moves_path(root))
    return landed


def _earliest_run(spark: SparkSession, data_dir: str):
    return run_rows(spark, data_dir).orderBy("logical_date", "run_id").first()


def bronze_sink(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land the clean entries (one batch) under the earliest run's folder; read them back."""
    apply_job_conf(spark)
    run = _earliest_run(spark, data_dir)
    folder = sinks.batch_folder(run["phrase"], sinks.batch_label(run["run_id"]))
    tagged = q.tag_rejections(read_table(spark, data_dir, "paper_entries"))
    clean = q.clean_rows(tagged).select(*ENTRY_COLUMNS)
    path = sinks.bronze_path(root or fresh_dir(spark, "sink"), folder)
    if clean.isEmpty():
        return spark.createDataFrame([], clean.schema)
    sinks.land_batch(clean, path)
    return spark.read.schema(clean.schema).json(path)


def quarantine_sink(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the rejected entries with reasons to quarantine; read them back."""
    apply_job_conf(spark)
    run = _earliest_run(spark, data_dir)
    folder = sinks.batch_folder(run["phrase"], sinks.batch_label(run["run_id"]))
    tagged = q.tag_rejections(read_table(spark, data_dir, "paper_entries"))
    rejected = q.rejected_rows(tagged).select(*ENTRY_COLUMNS, q.REASON)
    if rejected.isEmpty():
        return spark.createDataFrame([], rejected.schema)
    path = sinks.quarantine_path(root or fresh_dir(spark, "sink"), folder)
    sinks.land_batch(rejected, path)
    return spark.read.schema(rejected.schema).json(path)
