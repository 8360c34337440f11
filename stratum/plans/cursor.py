"""The load cursor: a per-phrase high-water mark kept in an append-only control table.

The control table has rows (phrase, last_submitted_date, updated_at). A phrase's
committed cursor is the latest readable value logged for it (never the last row
written, since the cursor never moves back). Phrases compare trimmed and lower-cased.
A phrase with no readable value starts from the default. The table is small and of
fixed size next to the data, so these jobs read it whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions import format_instant, normalize_phrase, parse_instant, valid_date
from stratum.operators import quality as q
from stratum.plans import duck_sql as d
from stratum.schemas import DEFAULT_CURSOR
from stratum.session import apply_job_conf, fresh_dir, path_exists, read_table, spread
from stratum.sources import sinks

CURSOR_SCHEMA = "phrase string, last_submitted_date string, updated_at string"

# Largest number of distinct search phrases the jobs turn into per-row literals.
MAX_PHRASES = 10_000


def updated_instant(c: Column) -> Column:
    """updated_at is ISO 8601 with an offset; unreadable values give null."""
    return F.try_to_timestamp(c)


def committed_cursors(log: DataFrame, runs: DataFrame | None = None, default: str = DEFAULT_CURSOR) -> DataFrame:
    """One row per phrase (of the log and of the runs): phrase and its cursor text."""
    phrases = log.select(normalize_phrase("phrase").alias("phrase"))
    if runs is not None:
        phrases = phrases.unionByName(runs.select(normalize_phrase("phrase").alias("phrase")))
    phrases = phrases.where(F.col("phrase").isNotNull()).distinct()
    latest = (
        log.where(F.col("phrase").isNotNull())
        .select(normalize_phrase("phrase").alias("phrase"), parse_instant("last_submitted_date").alias("ts"))
        .groupBy("phrase")
        .agg(F.max("ts").alias("ts"))
    )
    return phrases.join(latest, "phrase", "left").select(
        "phrase", F.coalesce(format_instant("ts"), F.lit(default)).alias("cursor")
    )


def moves_path(root: str) -> str:
    """Where the loads that land below ``root`` append the cursors they move."""
    return f"{root}/control/cursor_log"


def control_log(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The landed control table, plus the cursors that earlier loads moved below ``root``."""
    log = read_table(spark, data_dir, "cursor_log").select("phrase", "last_submitted_date", "updated_at")
    if root and path_exists(spark, moves_path(root)):
        log = log.unionByName(spark.read.schema(CURSOR_SCHEMA).parquet(moves_path(root)))
    return log


def append_cursor_moves(spark: SparkSession, moves: DataFrame, path: str) -> None:
    """Append (phrase, cursor text) rows to the control table with their updated_at."""
    stamp = dt.datetime.now(dt.timezone.utc).isoformat()
    moves.select(
        "phrase", F.col("cursor").alias("last_submitted_date"), F.lit(stamp).alias("updated_at")
    ).coalesce(1).write.mode("append").parquet(path)


# ---- queries ----------------------------------------------------------------------------


def cursor_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each phrase's committed cursor, or the default when none is readable."""
    apply_job_conf(spark)
    return committed_cursors(control_log(spark, data_dir), read_table(spark, data_dir, "ingest_runs"))


def run_windows(runs: DataFrame, cursors: DataFrame) -> DataFrame:
    """Each run's window: explicit start or the phrase's cursor, to the run's logical time."""
    start = F.coalesce(
        parse_instant("start_override"), F.to_timestamp(F.col("cursor"), "yyyy-MM-dd'T'HH:mm:ssX")
    )
    cap = F.when(F.col("max_results").isNull() | (F.col("max_results") == 0), F.lit(None)).otherwise(
        F.col("max_results")
    )
    return (
        runs.withColumn("phrase", normalize_phrase("phrase"))
        .join(cursors, "phrase", "left")
        .select(
            "run_id",
            "phrase",
            start.alias("window_start"),
            F.col("logical_date").alias("window_end"),
            cap.cast("int").alias("cap"),
            "max_rejection_rate",
        )
    )


def load_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run's load window from the cursor as it stands now, with cap and limit."""
    apply_job_conf(spark)
    runs = read_table(spark, data_dir, "ingest_runs")
    return run_windows(runs, committed_cursors(control_log(spark, data_dir), runs))


def cursor_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problem rows of the control table: no phrase, repeated, unreadable or backwards.

    Each row has the first problem that applies. Identical rows count once; each further
    copy is 'repeated' unless it has no phrase. 'backwards' means the
    value is earlier than the latest readable value logged earlier for the phrase.
    """
    apply_job_conf(spark)
    log = read_table(spark, data_dir, "cursor_log")
    cols = ["phrase", "last_submitted_date", "updated_at"]
    grouped = log.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    copy = F.when(F.col("phrase").isNull(), "no_phrase").otherwise("repeated")
    repeats = grouped.where(F.col("_copies") > 1).select(
        *cols, F.explode(F.array_repeat(copy, (F.col("_copies") - 1).cast("int"))).alias("problem")
    )
    ts = parse_instant("last_submitted_date")
    upd = F.unix_micros(updated_instant(F.col("updated_at")))
    earlier = (
        Window.partitionBy(normalize_phrase("phrase"))
        .orderBy(upd)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    first = grouped.withColumn("_prior", F.max(F.when(valid_date("last_submitted_date"), ts)).over(earlier))
    problem = (
        F.when(F.col("phrase").isNull(), "no_phrase")
        .when(~valid_date("last_submitted_date"), "unreadable")
        .when(upd.isNotNull() & (ts < F.col("_prior")), "backwards")
    )
    singles = first.select(*cols, problem.alias("problem")).where(F.col("problem").isNotNull())
    return singles.unionByName(repeats)


def cursor_advance(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Move each phrase's cursor to its clean batch's high-water mark, never backwards.

    Each phrase's batch is the entries matching it, as one batch in seq order. The clean
    rows of phrases whose cursor moves land in bronze below ``root`` (default: a new
    folder); then the moved cursors are appended where the next load on that root reads
    them. Nothing is written when no cursor moves.
    """
    apply_job_conf(spark)
    root = root or fresh_dir(spark, "control")
    runs = read_table(spark, data_dir, "ingest_runs")
    cursors = committed_cursors(control_log(spark, data_dir, root), runs)
    entries = spread(read_table(spark, data_dir, "paper_entries"), "seq")
    batches = phrase_batches(entries, [r["phrase"] for r in cursors.select("phrase").collect()])
    tagged = q.tag_rejections(batches, batch_keys=["phrase"], order_cols=["seq"])
    clean = q.clean_rows(tagged)
    marks = (
        clean.groupBy("phrase")
        .agg(F.max(parse_instant("published")).alias("_hw"))
    )
    prev_ts = F.to_timestamp(F.col("cursor"), "yyyy-MM-dd'T'HH:mm:ssX")
    result = cursors.join(marks, "phrase", "left").select(
        "phrase",
        F.col("cursor").alias("previous"),
        format_instant("_hw").alias("high_water"),
        format_instant(F.greatest(prev_ts, F.coalesce(F.col("_hw"), prev_ts))).alias("cursor"),
    ).withColumn("moved", F.col("cursor") != F.col("previous")).persist()
    moved = result.where("moved").select("phrase", "cursor")
    if not moved.isEmpty():
        folder = sinks.batch_folder_col(F.col("phrase"), F.lit("advance")).alias("batch")
        landed = clean.join(moved.select("phrase"), "phrase", "left_semi").select(*entries.columns, folder)
        sinks.land_batches(landed, f"{root}/bronze")
        append_cursor_moves(spark, moved, moves_path(root))
    return result


def phrase_batches(entries: DataFrame, phrases: list[str]) -> DataFrame:
    """Entries tagged with each search phrase they match (an entry may match several).

    The phrase list comes from the fixed-size control tables and is checked against
    MAX_PHRASES before it becomes per-row literals; matching is a per-row expression,
    not a join. Each row's searchable text (title, summary, author names, categories)
    is lower-cased once and joined with a NUL separator, which no phrase contains, so
    a match never spans two fields.
    """
    if len(phrases) > MAX_PHRASES:
        raise ValueError(f"{len(phrases)} search phrases exceed the limit of {MAX_PHRASES}")
    if not phrases:
        return entries.withColumn("phrase", F.lit(None).cast("string")).limit(0)
    sep = "\u0000"
    text = F.lower(
        F.concat_ws(sep, "title", "summary", F.concat_ws(sep, "authors"), F.concat_ws(sep, "categories"))
    )
    clean = [p for p in phrases if p and sep not in p]
    matched = F.filter(F.array(*[F.lit(p.lower()) for p in clean]), lambda p: F.col("_text").contains(p))
    return entries.withColumn("_text", text).withColumn("phrase", F.explode(matched)).drop("_text")


# ---- DuckDB statements of the results ----------------------------------------------------------------

_NORM = "lower(regexp_replace({c}, '^{w}+|{w}+$', '', 'g'))"


def _norm(c: str) -> str:
    return _NORM.format(c=c, w=d.WHITE_CLASS)


CURSORS_CTE = f"""
all_phrases AS (
  SELECT {_norm('phrase')} AS phrase FROM cursor_log WHERE phrase IS NOT NULL
  UNION SELECT {_norm('phrase')} FROM ingest_runs WHERE phrase IS NOT NULL),
latest AS (
  SELECT {_norm('phrase')} AS phrase, max({d.instant('last_submitted_date')}) AS ts
  FROM cursor_log WHERE phrase IS NOT NULL GROUP BY 1),
cursors AS (
  SELECT a.phrase, coalesce(strftime(l.ts, '%Y-%m-%dT%H:%M:%SZ'), '{DEFAULT_CURSOR}') AS cursor
  FROM all_phrases a LEFT JOIN latest l ON a.phrase = l.phrase)
"""

CURSOR_READ_SQL = f"WITH {CURSORS_CTE} SELECT phrase, cursor FROM cursors"

LOAD_WINDOW_SQL = f"""
WITH {CURSORS_CTE}
SELECT r.run_id, {_norm('r.phrase')} AS phrase,
       coalesce({d.instant('r.start_override')}, strptime(c.cursor, '%Y-%m-%dT%H:%M:%SZ')) AS window_start,
       {d.utc('r.logical_date')} AS window_end,
       CASE WHEN r.max_results IS NULL OR r.max_results = 0 THEN NULL ELSE r.max_results END AS cap,
       r.max_rejection_rate
FROM ingest_runs r LEFT JOIN cursors c ON {_norm('r.phrase')} = c.phrase
"""

CURSOR_LOG_AUDIT_SQL = f"""
WITH g AS (
  SELECT phrase, last_submitted_date, updated_at, count(*) AS copies
  FROM cursor_log GROUP BY phrase, last_submitted_date, updated_at),
repeats AS (
  SELECT phrase, last_submitted_date, updated_at,
         CASE WHEN phrase IS NULL THEN 'no_phrase' ELSE 'repeated' END AS problem
  FROM g, generate_series(1, g.copies - 1) AS t(i)),
s AS (
  SELECT g.*, {d.instant('last_submitted_date')} AS ts, TRY_CAST(updated_at AS TIMESTAMPTZ) AS upd,
         {_norm('phrase')} AS np
  FROM g),
prior AS (
  SELECT a.phrase, a.last_submitted_date, a.updated_at, a.ts, a.upd, max(b.ts) AS prior_ts
  FROM s a LEFT JOIN s b ON a.np = b.np AND b.upd < a.upd AND b.ts IS NOT NULL
  GROUP BY a.phrase, a.last_submitted_date, a.updated_at, a.ts, a.upd),
singles AS (
  SELECT phrase, last_submitted_date, updated_at,
         CASE WHEN phrase IS NULL THEN 'no_phrase'
              WHEN NOT {d.valid('last_submitted_date')} THEN 'unreadable'
              WHEN upd IS NOT NULL AND ts < prior_ts THEN 'backwards' END AS problem
  FROM prior)
SELECT * FROM singles WHERE problem IS NOT NULL
UNION ALL SELECT * FROM repeats
"""
