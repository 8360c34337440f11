"""Jobs that find and mend what the loads left behind.

``quarantine_recovery`` gives rejected entries a second chance, ``silver_reconcile`` compares
silver with everything that landed, ``silver_repair`` brings it back in line, and
``withdrawn_papers`` takes papers out that their authors have withdrawn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions import extract_id, paper_version, strip_version, valid_date
from stratum.operators import quality as q
from stratum.operators.merge import merge_upsert
from stratum.operators.normalize import key_dedup, silver_normalize, valid_key
from stratum.plans.bronze import bronze_json_scan, landed_files
from stratum.plans.gold import publish_gold
from stratum.plans.ingest import ENTRY_COLUMNS
from stratum.schemas import SILVER_COLUMNS
from stratum.session import apply_job_conf, fresh_dir, read_table
from stratum.sources import bronze, sinks
from stratum.sources.tables import observed_write

#: A date-time whose parts may lack their leading zero, with T and Z in either case.
LOOSE_DATE = r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[Tt]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[Zz]\z"


def padded_date(c: str) -> Column:
    """The date-time with its leading zeros and upper-case letters; null if more is wrong with it."""
    year, *rest = [F.regexp_extract(c, LOOSE_DATE, i) for i in range(1, 7)]
    month, day, hour, minute, second = [F.lpad(part, 2, "0") for part in rest]
    dash, colon = F.lit("-"), F.lit(":")
    text = F.concat(year, dash, month, dash, day, F.lit("T"), hour, colon, minute, colon, second, F.lit("Z"))
    return F.when(F.col(c).rlike(LOOSE_DATE), text)


def recover_dates(tagged: DataFrame) -> DataFrame:
    """Rejected rows of a checked batch that pass once their date is padded, with that date.

    An id that a clean row holds is not recovered, and of several repaired rows with one id
    only the first is. Recovered and clean rows together never hold an id twice.
    """
    repaired = (
        tagged.where(F.col(q.REASON) == q.INVALID_DATE)
        .withColumn("published", padded_date("published"))
        .where(valid_date("published"))
        .select(*ENTRY_COLUMNS)
    )
    first = repaired.groupBy("id").agg(F.min("seq").alias("seq"))
    free = first.join(q.clean_rows(tagged).select("id"), "id", "left_anti")
    return repaired.join(free.select("seq"), "seq", "left_semi")


def quarantine_recovery(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Repair quarantined dates, land the entries that then pass, and keep the rest in quarantine.

    Both are written below ``root`` (default: a new folder); a rerun replaces them.
    """
    apply_job_conf(spark)
    root = root or fresh_dir(spark, "recovery")
    tagged = q.tag_rejections(read_table(spark, data_dir, "paper_entries"))
    recovered = recover_dates(tagged)
    target = sinks.bronze_path(root, "recovered")
    sinks.land_batch(recovered, target)
    landed = spark.read.schema(recovered.schema).json(target)
    left = q.rejected_rows(tagged).join(landed.select("seq"), "seq", "left_anti")
    sinks.land_batch(left.select(*ENTRY_COLUMNS, q.REASON), sinks.quarantine_path(root, "recovery"))
    return landed.select(*ENTRY_COLUMNS)


def id_version() -> Column:
    """The version that a row's id names; an id without one counts as version 0."""
    return F.coalesce(paper_version(extract_id("id")), F.lit(0))


def silver_problems(records: DataFrame, silver: DataFrame) -> DataFrame:
    """Papers that ``silver`` lacks, holds in an older version than ``records``, or holds without a source."""
    landed = (
        records.select(strip_version(extract_id("id")).alias("paper_id"), id_version().alias("version"))
        .where(valid_key())
        .groupBy("paper_id")
        .agg(F.max("version").alias("landed_version"))
    )
    held = silver.where(valid_key()).groupBy("paper_id").agg(F.max(id_version()).alias("silver_version"))
    behind, ahead = F.col("silver_version") < F.col("landed_version"), F.col("silver_version") > F.col("landed_version")
    problem = (
        F.when(F.col("silver_version").isNull(), "missing")
        .when(behind, "outdated")
        .when(F.col("landed_version").isNull() | ahead, "unsourced")
    )
    return (
        landed.join(held, "paper_id", "full_outer")
        .select("paper_id", problem.alias("problem"), "silver_version", "landed_version")
        .where(F.col("problem").isNotNull())
    )


def silver_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Papers that silver lacks, holds in an older version than landed, or holds without a source."""
    apply_job_conf(spark)
    return silver_problems(bronze_json_scan(spark, data_dir), read_table(spark, data_dir, "silver_base"))


def newer_records(files: DataFrame, silver: DataFrame) -> DataFrame:
    """The landed record of the highest version of each paper that ``silver`` lacks or holds in an older one.

    ``files``: file_path, modified_at, layout, content. Landing order decides only between records
    of one version. The rows have silver's columns but ``batch_id``.
    """
    records = silver_normalize(bronze.records_of(bronze.bronze_units(files)), keep=["modified_at", "file_path", "position"])
    best = key_dedup(records, arrival_cols=["modified_at", "file_path", "position"])
    held = silver.groupBy("paper_id").agg(F.max(id_version()).alias("_held"))
    newer = F.col("_held").isNull() | (id_version() > F.col("_held"))
    return best.join(held, "paper_id", "left").where(newer).select(*SILVER_COLUMNS[:-1])


def silver_repair(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Insert the papers that silver misses, replace outdated rows, and write the repaired table.

    Repaired rows form one batch after the last one in silver. All other rows stay as they are. The
    table is written below ``root`` (default: a new folder).
    """
    apply_job_conf(spark)
    root = root or fresh_dir(spark, "repair")
    silver = read_table(spark, data_dir, "silver_base").select(*SILVER_COLUMNS)
    files = landed_files(spark, data_dir).select("file_path", "modified_at", "layout", "content")
    last = silver.agg(F.max("batch_id")).first()[0]
    batch = F.lit(0 if last is None else last + 1).cast("int").alias("batch_id")
    observed_write(newer_records(files, silver).select("*", batch), f"{root}/repairs")  # the merge needs its keys and its rows
    repairs = spark.read.schema(silver.schema).parquet(f"{root}/repairs")
    observed_write(merge_upsert(silver, repairs), f"{root}/papers_silver", partition_by=["batch_id"])
    return spark.read.schema(silver.schema).parquet(f"{root}/papers_silver").select(*SILVER_COLUMNS)


def withdrawals(entries: DataFrame, silver: DataFrame) -> DataFrame:
    """Rows of ``silver`` whose paper is withdrawn, with the version and comment that say so.

    The entry of the highest version speaks for a paper, and of several the one that landed last. A
    silver row of a higher version than that entry stays.
    """
    keyed = entries.select("seq", "comment", strip_version(extract_id("id")).alias("paper_id"), id_version().alias("version"))
    current = key_dedup(keyed, arrival_cols=["seq"]).where(F.lower("comment").contains("withdrawn"))
    held = silver.select("paper_id", id_version().alias("_held"), "year_month", "primary_category")
    return (
        held.join(current, "paper_id")
        .where(F.col("_held") <= F.col("version"))
        .select("paper_id", F.col("version").alias("withdrawn_version"), "comment", "year_month", "primary_category")
    )


def withdrawn_papers(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Delete withdrawn papers from silver, rebuild gold from what remains, and return what was deleted.

    Silver, gold and the list of deleted rows are written below ``root`` (default: a new folder).
    """
    apply_job_conf(spark)
    root = root or fresh_dir(spark, "withdrawn")
    silver = read_table(spark, data_dir, "silver_base").select(*SILVER_COLUMNS)
    found = withdrawals(read_table(spark, data_dir, "paper_entries"), silver)
    observed_write(found, f"{root}/withdrawn")
    deleted = spark.read.schema(found.schema).parquet(f"{root}/withdrawn")
    observed_write(silver.join(deleted, "paper_id", "left_anti"), f"{root}/papers_silver", partition_by=["batch_id"])
    publish_gold(spark.read.schema(silver.schema).parquet(f"{root}/papers_silver"), f"{root}/gold")
    return deleted
