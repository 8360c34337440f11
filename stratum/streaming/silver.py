"""Bronze -> silver with Structured Streaming.

Landed bronze files are read whole by Spark's file source, one row per file,
and each micro-batch is handled in ``foreachBatch``:

1. parse the files (arrays or JSON Lines) into records, quarantining corrupt content;
2. derive the silver columns and quarantine records whose paper key is null or empty;
3. keep one row per paper key (highest version, then latest position in the file);
4. write the rows as partition ``batch_id=<n>`` of the silver table.

Silver keeps every batch's rows in an append-only Parquet table partitioned by ``batch_id``.
Each key's row from the highest batch is also kept in a bucketed table of current rows, which
readers and trends use, with the history of earlier states beside it (see ``current``). Every
write replaces only its own partition or version, so a replayed micro-batch leaves silver as it
was. The checkpoint records which files were read; a restart reads only new files.

The source hands over files oldest first. Each file is its own batch: its number
(``batch_id``) is its rank by (modification time, path) across the whole stream, and
one row per key is kept per file. A micro-batch may carry many files; they are
numbered and deduplicated separately, so the result equals one file per micro-batch
while the per-batch overhead is paid once per trigger.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.operators import marts
from stratum.operators import quality as q
from stratum.operators.normalize import key_dedup, silver_normalize, valid_key, with_version
from stratum.schemas import RECORD_COLUMNS, RECORD_SCHEMA, SILVER_COLUMNS, TRENDS_COLUMNS
from stratum.session import path_exists
from stratum.sources import bronze
from stratum.sources.tables import AUDIT_SCHEMA, create_database, observed_write, same_location, table_location
from stratum.streaming.current import CurrentRows

SILVER_SCHEMA = T.StructType(
    list(RECORD_SCHEMA.fields)
    + [
        T.StructField("published_ts", T.TimestampType()),
        T.StructField("year_month", T.StringType()),
        T.StructField("paper_id", T.StringType()),
        T.StructField("authors_str", T.StringType()),
        T.StructField("categories_str", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("batch_id", T.IntegerType()),
    ]
)
QUARANTINE_SCHEMA = "file_path string, position int, reason string, id string, raw string, batch_id int"
FILE_LOG_SCHEMA = "file_path string, modified_at timestamp, records bigint, batch_id int"
RETRACTED_SCHEMA = "file_path string, batch_id int"
AUDIT_ENTRY_SCHEMA = T.StructType(list(AUDIT_SCHEMA.fields) + [T.StructField("entry", T.StringType())])
#: Files that one micro-batch takes at most. Its fixed work, and that of rewriting the current rows, is paid once for all.
FILES_PER_TRIGGER = 32768
#: Batches, each a folder of its own, that one task writes. Creating a folder's file takes longer than writing its few rows.
BATCHES_PER_TASK = 64
#: For writes of many small folders. A local file system starts a process for every file made, so this one makes no
#: checksum file beside each. Parquet's pages have checksums of their own.
MANY_FOLDERS = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}
TRENDS_SCHEMA = "year_month string, primary_category string, paper_count bigint, unique_papers bigint, version int"


class Lake:
    """Folder layout of one silver/gold deployment below ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.silver = f"{self.root}/silver/papers_silver"
        self.quarantine = f"{self.root}/rejected/silver"
        self.current = f"{self.root}/silver/current"
        self.files = f"{self.root}/silver/_files"
        self.retracted = f"{self.root}/silver/_retracted"
        self.audit = f"{self.root}/audit"
        self.trends = f"{self.root}/gold/category_trends_versions"
        self.gold = f"{self.root}/gold"


# ---- storage helpers (Hadoop file system, so they work on any cluster store) -------------


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def has_data(spark: SparkSession, path: str, prefix: str = "") -> bool:
    """True when ``path`` holds an entry whose name starts with ``prefix`` (and not '_' or '.')."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith(prefix) and not name.startswith(("_", ".")):
            return True
    return False


def checkpoint_started(spark: SparkSession, checkpoint: str) -> bool:
    return has_data(spark, f"{checkpoint}/commits")


# ---- reading --------------------------------------------------------------------------------


def bronze_file_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Landed files as a stream of whole texts: file_path (relative), modified_at, layout, content."""
    bare = re.sub(r"^file:/*", "", landing.rstrip("/")).lstrip("/")
    relative = F.regexp_extract(F.col("_metadata.file_path"), re.escape(bare) + "/(.*)$", 1)
    raw = (
        spark.readStream.format("binaryFile")  # opens small files faster than whole texts are
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("maxFileAge", "36500d")
        .load(landing)
    )
    text = F.col("content").cast("string")
    return raw.select(
        relative.alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        bronze.detect_layout(text).alias("layout"),
        text.alias("content"),
    )


def current_rows(spark: SparkSession, lake: Lake) -> CurrentRows:
    return CurrentRows(spark, lake.current, SILVER_SCHEMA)


def writing_tasks(spark: SparkSession, batches: int) -> int:
    """How many tasks share the writing of this many batch folders."""
    return max(spark.sparkContext.defaultParallelism, -(-batches // BATCHES_PER_TASK))


# ---- one micro-batch ----------------------------------------------------------------------


def number_files(spark: SparkSession, lake: Lake, units: DataFrame, epoch: int) -> DataFrame:
    """The files of a micro-batch with their record counts and batch numbers.

    A file's number is its rank by (modified_at, file_path). Numbers continue from the files
    logged by earlier micro-batches, so they equal the file's global rank in landing order, and
    a replayed micro-batch gets the same ones. The ranking runs over one row for each file
    (at most the trigger size).
    """
    base = 0
    if has_data(spark, lake.files, "epoch="):
        logged = spark.read.schema(FILE_LOG_SCHEMA + ", epoch bigint").parquet(lake.files)
        base = logged.where(F.col("epoch") < epoch).count()
    files = units.groupBy("file_path", "modified_at").agg(F.count_if(F.col("kind") == "record").alias("records"))
    rank = F.row_number().over(Window.orderBy("modified_at", "file_path"))
    return files.withColumn("batch_id", (F.lit(base) + rank - 1).cast("int"))


def micro_batch_rows(units: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(deduplicated silver rows, quarantine rows) of the units of numbered files.

    Each file is its own batch: one row per paper key per file, highest version first,
    then the latest position in the file.
    """
    normalized = silver_normalize(bronze.records_of(units), keep=["file_path", "position", "batch_id"])
    bad_keys = normalized.where(~valid_key()).select(
        "file_path", "position", F.lit("invalid_id").alias("reason"), "id", F.lit(None).cast("string").alias("raw"),
        "batch_id",
    )
    corrupt = bronze.quarantine_of(units).select(
        "file_path", "position", "reason", F.lit(None).cast("string").alias("id"), "raw", "batch_id"
    )
    survivors = key_dedup(with_version(normalized.where(valid_key())), arrival_cols=["position"], batch_keys=["batch_id"])
    return survivors.select(*SILVER_COLUMNS), corrupt.unionByName(bad_keys)


def audit_entries(spark: SparkSession, lake: Lake, key: str, entries: list[tuple]) -> None:
    """Append the audit rows (table, operation, batch_id, rows) of one write.

    ``key`` names the write. The rows of a write that is in the audit already stay as they are.
    """
    if not entries or path_exists(spark, f"{lake.audit}/entry={key}"):
        return
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(table, op, batch_id, int(n), now, key) for table, op, batch_id, n in entries]
    spark.createDataFrame(rows, AUDIT_ENTRY_SCHEMA).coalesce(1).write.mode("overwrite").partitionBy("entry").parquet(lake.audit)


def creating_batch(spark: SparkSession, lake: Lake, batch_id: int) -> int:
    """The batch that created silver: ``batch_id``, if there was none before."""
    marker = f"{lake.silver}/_created"
    if path_exists(spark, marker):
        return spark.read.schema("batch_id int").parquet(marker).first()[0]
    spark.createDataFrame([(batch_id,)], "batch_id int").coalesce(1).write.mode("overwrite").parquet(marker)
    return batch_id


def update_trends(spark: SparkSession, lake: Lake, changes: DataFrame, epoch: int) -> None:
    """Move counts for the rows that a micro-batch changed: -1 in their old group, +1 in the new one.

    The changes are taken against silver as it stood before the micro-batch, so a replay gives the
    same ones. The trends table is small (one row per month and category) and each
    batch writes a new version of it.
    """
    delta = marts.category_not_null(changes).groupBy("year_month", "primary_category").agg(F.sum("step").alias("d"))
    if has_data(spark, lake.trends, "version="):
        previous = spark.read.schema(TRENDS_SCHEMA).parquet(lake.trends).where(F.col("version") < epoch)
    else:
        previous = spark.createDataFrame([], TRENDS_SCHEMA)
    latest = previous.agg(F.max("version")).first()[0]
    base = previous.where(F.col("version") == latest) if latest is not None else previous.limit(0)
    cond = (base["year_month"].eqNullSafe(delta["year_month"])) & (
        base["primary_category"].eqNullSafe(delta["primary_category"])
    )
    merged = base.join(delta, cond, "full_outer").select(
        F.coalesce(base["year_month"], delta["year_month"]).alias("year_month"),
        F.coalesce(base["primary_category"], delta["primary_category"]).alias("primary_category"),
        (F.coalesce(base["paper_count"], F.lit(0)) + F.coalesce(delta["d"], F.lit(0))).cast("bigint").alias("paper_count"),
    )
    out = merged.where(F.col("paper_count") > 0).select(
        "year_month", "primary_category", "paper_count", F.col("paper_count").alias("unique_papers"),
        F.lit(epoch).cast("int").alias("version"),
    )
    out.coalesce(1).write.mode("overwrite").partitionBy("version").parquet(lake.trends)


def read_retracted(spark: SparkSession, lake: Lake) -> DataFrame:
    """The files whose rows were taken out of silver, with their batch numbers."""
    if not path_exists(spark, lake.retracted):
        return spark.createDataFrame([], RETRACTED_SCHEMA)
    return spark.read.schema(RETRACTED_SCHEMA).parquet(lake.retracted)


def without_retracted(spark: SparkSession, lake: Lake, rows: DataFrame, files: DataFrame) -> DataFrame:
    """A micro-batch's silver rows less those of retracted files, should these be read again."""
    if not path_exists(spark, lake.retracted):
        return rows
    again = files.select("file_path", "batch_id").join(read_retracted(spark, lake), "file_path", "left_semi")
    return rows.join(F.broadcast(again.select("batch_id")), "batch_id", "left_anti")  # at most a trigger's files


def silver_writer(spark: SparkSession, lake: Lake, trends: bool = False):
    """The foreachBatch function: number files, quarantine, dedup, write partitions, audit, refresh."""
    current = current_rows(spark, lake)

    def write(batch: DataFrame, epoch: int) -> None:
        # Files are read once: their names, to number them, come from the parsed rows.
        files = bronze.spread_files(batch).select("file_path", "modified_at", "layout", "content")
        units = bronze.bronze_units(files, keep_empty=True).persist()
        per_file = number_files(spark, lake, units, epoch).withColumn("epoch", F.lit(epoch).cast("bigint")).persist()
        numbered = units.join(F.broadcast(per_file.select("file_path", "batch_id")), "file_path")
        silver_rows, quarantine = micro_batch_rows(numbered)
        silver_rows = without_retracted(spark, lake, silver_rows, per_file).persist()
        numbers = sorted(r["batch_id"] for r in per_file.select("batch_id").collect())
        quarantine.hint("rebalance").write.mode("overwrite").json(f"{lake.quarantine}/epoch={epoch}")
        changes, states = current.upsert(silver_rows, epoch)
        if trends and numbers:
            update_trends(spark, lake, changes, epoch)
        written = dict(silver_rows.groupBy("batch_id").count().collect())
        # One file per batch folder; a batch is no larger than the landed file that one task has parsed.
        shared = silver_rows.repartition(writing_tasks(spark, len(numbers)), "batch_id")
        shared.write.mode("overwrite").options(**MANY_FOLDERS).partitionBy("batch_id").parquet(lake.silver)
        if numbers:
            created = creating_batch(spark, lake, numbers[0])
            entries = [
                ("papers_silver", "create" if n == created else "merge", n, written.get(n, 0))
                for n in numbers
                if n == created or written.get(n, 0)
            ]
            audit_entries(spark, lake, f"silver-{epoch}", entries)
        per_file.coalesce(1).write.mode("overwrite").partitionBy("epoch").parquet(lake.files)
        refresh_catalog(spark, lake, [n for n in numbers if written.get(n, 0)])
        for df in (states, per_file, silver_rows, units):
            df.unpersist()

    return write


def refresh_catalog(
    spark: SparkSession, lake: Lake, batches: list[int] | None = None, database: str = "papers", table: str = "papers_silver"
) -> None:
    """Bind the silver name to its path (once) and make new batch partitions visible.

    Given the batch numbers just written, only those partitions are added; otherwise
    (and when the name is first bound) all partitions are discovered from storage.
    """
    name = f"{database}.{table}"
    create_database(spark, database)
    current = table_location(spark, name)
    if current is not None and not same_location(current, lake.silver):
        spark.sql(f"DROP TABLE {name}")
    created = False
    if not spark.catalog.tableExists(name):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SILVER_SCHEMA.fields)
        spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY (batch_id) LOCATION '{lake.silver}'")
        created = True
    if batches is None or created:
        spark.catalog.recoverPartitions(name)
    elif batches:
        for start in range(0, len(batches), 1000):
            parts = " ".join(f"PARTITION (batch_id={int(n)})" for n in batches[start : start + 1000])
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {parts}")
    spark.catalog.refreshTable(name)


# ---- running ------------------------------------------------------------------------------


def run_bronze_to_silver(
    spark: SparkSession,
    landing: str,
    lake: Lake,
    checkpoint: str,
    trends: bool = False,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> None:
    """Drain the files present into silver, then stop; each file is its own numbered batch.

    Refuses a fresh checkpoint against a silver table that already holds batches,
    since batch numbers would restart at 0 and overwrite existing partitions.
    """
    if not checkpoint_started(spark, checkpoint) and has_data(spark, lake.silver, "batch_id="):
        raise RuntimeError(f"silver at {lake.silver} has data but checkpoint {checkpoint} is new")
    query = (
        bronze_file_stream(spark, landing, files_per_trigger=files_per_trigger)
        .writeStream.foreachBatch(silver_writer(spark, lake, trends))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    """One current row for each paper."""
    return current_rows(spark, lake).read()


def read_history(spark: SparkSession, lake: Lake) -> DataFrame:
    """Every state that a paper has had in silver, from the batch that brought it to the one that ended it."""
    return current_rows(spark, lake).history()


def silver_at(spark: SparkSession, lake: Lake, batch_id: int) -> DataFrame:
    """The papers and record columns of silver as it stood after a batch."""
    held = (F.col("valid_from") <= batch_id) & (F.col("valid_to").isNull() | (F.col("valid_to") > batch_id))
    return read_history(spark, lake).where(held).select("paper_id", *RECORD_COLUMNS)


def read_trends(spark: SparkSession, lake: Lake) -> DataFrame:
    """The latest version of the stream-maintained trends."""
    versions = spark.read.schema(TRENDS_SCHEMA).parquet(lake.trends)
    latest = versions.agg(F.max("version").alias("version"))
    return versions.join(latest, "version").select(*TRENDS_COLUMNS)


def read_quarantine(spark: SparkSession, lake: Lake) -> DataFrame:
    """Everything the stream set aside: corrupt files, lines and records, and invalid keys."""
    rows = spark.read.schema(QUARANTINE_SCHEMA).option("recursiveFileLookup", "true").json(lake.quarantine)
    folder = F.regexp_extract("_metadata.file_path", r"/batch_id=(\d+)/", 1)  # older lakes name the batch there only
    return rows.withColumn("batch_id", F.coalesce("batch_id", folder.try_cast("int")))


def read_audit(spark: SparkSession, lake: Lake) -> DataFrame:
    audit = spark.read.schema(AUDIT_SCHEMA).parquet(lake.audit).select(*AUDIT_SCHEMA.fieldNames())
    return audit.orderBy(F.col("written_at").desc(), F.col("batch_id").desc_nulls_first())


def batch_numbers(spark: SparkSession, lake: Lake) -> DataFrame:
    """file_path and the micro-batch number that read it."""
    return spark.read.schema(FILE_LOG_SCHEMA).parquet(lake.files).select("file_path", "batch_id")


# ---- record stream and per-file quality ------------------------------------------------------


def run_record_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_trigger: int = FILES_PER_TRIGGER) -> None:
    """Stream every new file's records to ``out/records``; corrupt content to ``out/rejected``."""

    def write(files: DataFrame, batch_id: int) -> None:
        units = bronze.bronze_units(bronze.spread_files(files).select("file_path", "layout", "content")).persist()
        stamp = F.lit(batch_id).cast("int").alias("batch_id")
        bronze.records_of(units).select(*bronze.SCAN_COLUMNS, stamp).write.mode("overwrite").partitionBy(
            "batch_id"
        ).parquet(f"{out}/records")
        bronze.quarantine_of(units).select(*bronze.QUARANTINE_COLUMNS, stamp).write.mode("overwrite").partitionBy(
            "batch_id"
        ).json(f"{out}/rejected")
        units.unpersist()

    query = (
        bronze_file_stream(spark, landing, files_per_trigger)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_file_quality(spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_trigger: int = FILES_PER_TRIGGER) -> None:
    """Per landed file, its records checked as one batch: counts written to ``out``."""

    def write(files: DataFrame, batch_id: int) -> None:
        records = bronze.records_of(bronze.bronze_units(bronze.spread_files(files).select("file_path", "layout", "content")))
        tagged = q.tag_rejections(records, batch_keys=["file_path"], order_cols=["position"])
        report = tagged.groupBy("file_path").agg(
            F.count(F.lit(1)).alias("total_input"),
            F.count_if(F.col("is_clean")).alias("clean_count"),
            F.count_if(~F.col("is_clean")).alias("rejected_count"),
            F.count_if(F.col(q.REASON) == q.DUPLICATE).alias("duplicates"),
        )
        report.withColumn("batch_id", F.lit(batch_id).cast("int")).write.mode("overwrite").partitionBy(
            "batch_id"
        ).parquet(out)

    query = (
        bronze_file_stream(spark, landing, files_per_trigger)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def publish_gold(spark: SparkSession, lake: Lake) -> dict[str, int]:
    """Rebuild both gold tables from the current silver view and audit the two writes."""
    from stratum.plans.gold import publish_gold as publish

    counts = publish(read_silver(spark, lake), lake.gold)
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    audit_entries(spark, lake, f"gold-{stamp}", [(table, "overwrite", None, rows) for table, rows in counts.items()])
    return counts


def file_log(spark: SparkSession, lake: Lake) -> DataFrame:
    """Every file that the stream has read, with its batch number and the micro-batch (``epoch``) it came in."""
    return spark.read.schema(FILE_LOG_SCHEMA + ", epoch bigint").parquet(lake.files)


def copy_logs(spark: SparkSession, lake: Lake, target: Lake) -> None:
    """Take the log of files and the audit along to ``target``, where the stream goes on."""
    created = spark.read.schema("batch_id int").parquet(f"{lake.silver}/_created")
    created.write.mode("overwrite").parquet(f"{target.silver}/_created")
    file_log(spark, lake).hint("rebalance", "epoch").write.mode("overwrite").partitionBy("epoch").parquet(target.files)
    audit = spark.read.schema(AUDIT_ENTRY_SCHEMA).parquet(lake.audit)
    audit.coalesce(1).write.mode("overwrite").partitionBy("entry").parquet(target.audit)


def compact_silver(spark: SparkSession, lake: Lake, target: Lake) -> int:
    """Write silver's current rows to ``target`` and bind the silver name there.

    Silver keeps every batch's rows, also superseded ones. Compaction
    writes only the current row per key, still partitioned by the batch that last
    wrote it, to a new location; nothing at the old location is removed, and readers
    move over when the name is rebound. The log of files, the latest trends and the audit
    move along, so a stream continues at the new location with its existing checkpoint:
    batch numbers and trends go on where they were.
    """
    tasks = writing_tasks(spark, file_log(spark, lake).count())
    rows = observed_write(read_silver(spark, lake), target.silver, options=MANY_FOLDERS, partition_by=["batch_id"], tasks=tasks)
    current_rows(spark, lake).copy_to(current_rows(spark, target))
    copy_logs(spark, lake, target)
    read_retracted(spark, lake).coalesce(1).write.mode("overwrite").parquet(target.retracted)
    last = file_log(spark, lake).agg(F.max("batch_id").alias("batch_id"))
    last.write.mode("overwrite").parquet(f"{target.silver}/_compacted")
    if has_data(spark, lake.trends, "version="):
        versions = spark.read.schema(TRENDS_SCHEMA).parquet(lake.trends)
        latest = versions.agg(F.max("version").alias("version"))
        versions.join(latest, "version").coalesce(1).write.mode("overwrite").partitionBy("version").parquet(target.trends)
    refresh_catalog(spark, target)
    return rows
