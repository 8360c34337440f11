"""Reports over landed bronze files (``bronze_files``: one row per file with its text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions import extract_id, strip_version
from stratum.schemas import RECORD_COLUMNS
from stratum.session import apply_job_conf, fresh_dir, read_table
from stratum.sources import bronze
from stratum.sources.tables import observed_write


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return bronze.spread_files(read_table(spark, data_dir, "bronze_files"))


def bronze_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per readable record of every landed file, by the file's layout."""
    return bronze.bronze_json_scan(landed_files(spark, data_dir).select("file_path", "layout", "content"))


def write_quarantine(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write quarantined rows beside bronze (JSON, nulls kept) and read them back."""
    path = f"{fresh_dir(spark, 'quarantine')}/{name}"
    observed_write(df, path, fmt="json", options={"ignoreNullFields": "false"})
    return spark.read.schema(df.schema).json(path)


def corrupt_file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken array files, broken lines and wrongly typed records, set aside."""
    units = bronze.bronze_units(landed_files(spark, data_dir).select("file_path", "layout", "content"))
    return write_quarantine(spark, bronze.quarantine_of(units).select(*bronze.QUARANTINE_COLUMNS), "corrupt")


def invalid_key_rows(records: DataFrame) -> DataFrame:
    """Records whose paper key is null or empty, tagged 'invalid_id'."""
    key = strip_version(extract_id("id"))
    return records.where(key.isNull() | (key == "")).select(
        "file_path", "position", "id", F.lit("invalid_id").alias("reason")
    )


def silver_key_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze records that would collapse into one silver row under an empty key."""
    records = bronze_json_scan(spark, data_dir)
    return write_quarantine(spark, invalid_key_rows(records), "invalid_id")


#: What each JSON type of a field is called in the profile, by the start of its Spark name.
FIELD_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "ARRAY": "array", "OBJECT": "object", "VOID": "null"}


def field_profile(files: DataFrame) -> DataFrame:
    """The fields and types that records carry, counted before wrongly typed records are set aside.

    ``files``: file_path, modified_at, layout, content. A record without one of the seven record
    columns counts as 'absent' there. Counts and first and last files are combined before the
    shuffle, so it holds a few rows per task.
    """
    records = bronze.parsed_units(files).where(F.schema_of_variant("rec").startswith("OBJECT"))
    fields = records.select("file_path", "modified_at", F.variant_get("rec", "$", "map<string, variant>").alias("fields"))
    kind = F.schema_of_variant("value")
    named = F.coalesce(*[F.when(kind.startswith(k), F.lit(v)) for k, v in FIELD_TYPES.items()], F.lit("number"))
    present = fields.select("file_path", "modified_at", F.explode("fields").alias("field", "value")).withColumn("type", named)
    lacking = F.array_except(F.array(*map(F.lit, RECORD_COLUMNS)), F.map_keys("fields"))
    absent = fields.select("file_path", "modified_at", F.explode(lacking).alias("field"), F.lit("absent").alias("type"))
    landed = F.struct("modified_at", "file_path")
    return (
        present.drop("value").unionByName(absent)
        .groupBy("field", "type")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min(landed)["file_path"].alias("first_file"),
            F.max(landed)["file_path"].alias("last_file"),
        )
    )


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fields landed records really carry, and in which files each type was first and last seen."""
    return field_profile(landed_files(spark, data_dir).select("file_path", "modified_at", "layout", "content"))


def bronze_repeat_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that landed in two or more files, with their first and last file by landing time."""
    files = landed_files(spark, data_dir).select("file_path", "layout", "content", "modified_at")
    records = bronze.records_of(bronze.bronze_units(files)).where(F.col("id").isNotNull())
    landed = F.struct("modified_at", "file_path")
    return (
        records.groupBy("id")
        .agg(
            F.count_distinct("file_path").alias("files"),
            F.count(F.lit(1)).alias("records"),
            F.min(landed).getField("file_path").alias("first_file"),
            F.max(landed).getField("file_path").alias("last_file"),
        )
        .where(F.col("files") >= 2)
    )
