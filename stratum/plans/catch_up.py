"""Catching up after missed loads: every load that is due, each from the cursor that the one before left.

The control table alone says how far the loads have come. A step takes the next due loads of all
phrases together, quarantines, lands their bronze batches, and then logs a cursor row for each of
them in one write. A job that stops before that write repeats the step from the same cursors and
replaces its batches; one that stops after it goes on with the next load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions import normalize_phrase
from stratum.plans import cursor as cur
from stratum.plans import ingest, replay
from stratum.session import apply_job_conf, fresh_dir, read_table


def due_runs(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Runs later than everything that the control table holds for their phrase; all runs of a phrase without rows."""
    written = log.groupBy(normalize_phrase("phrase").alias("_phrase")).agg(F.max(cur.updated_instant(F.col("updated_at"))).alias("_written"))
    found = runs.join(written, normalize_phrase("phrase") == F.col("_phrase"), "left")
    return found.where(F.col("_written").isNull() | (F.col("logical_date") > F.col("_written"))).select(*runs.columns)


def store_cursors(result: DataFrame, root: str) -> None:
    """One row for each finished run, in one file: all of a step's loads are finished, or none."""
    reports = result.where(F.col("kind") == "run")
    replay.cursor_rows(reports).coalesce(1).write.mode("append").parquet(cur.moves_path(root))


def catch_up_ingest(spark: SparkSession, data_dir: str, root: str | None = None, runs_per_step: int = 1000) -> DataFrame:
    """Run all due loads in order; returns the clean entries that they landed, by run.

    Batches and cursors lie below ``root`` (default: a new folder). After an interruption, a new
    start with the same ``root`` repeats at most ``runs_per_step`` loads (and those that share
    their last logical time), and changes nothing when no load is due. A failed gate stops only
    its own load. The run table is small next to the entries, and only its times reach the driver.
    """
    apply_job_conf(spark)
    root = root or fresh_dir(spark, "catch-up")
    entries, runs = read_table(spark, data_dir, "paper_entries"), read_table(spark, data_dir, "ingest_runs")
    while True:
        log = cur.control_log(spark, data_dir, root)
        due = due_runs(runs, log)
        last = due.select("logical_date").orderBy("logical_date").limit(runs_per_step).agg(F.max("logical_date")).first()[0]
        if last is None:
            break
        step = due.where(F.col("logical_date") <= F.lit(last))
        result = replay.replay(spark, entries, step, cur.committed_cursors(log, runs)).persist()
        replay.land_rows(entries, result, root)
        store_cursors(result, root)
        result.unpersist()
    return ingest.read_landed(spark, root, due_runs(runs, cur.control_log(spark, data_dir)))
