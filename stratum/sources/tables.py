"""Table writes that report their own row counts, catalog binding and a write audit.

Writes are plain Parquet writes to a path; a name in the session catalog is then bound
to that path. Row counts come from an ``Observation`` on the written DataFrame, so no
write is followed by a second scan of its output.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("operation", T.StringType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)


def observed_write(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    options: dict | None = None,
    tasks: int | None = None,
) -> int:
    """Write ``df`` and return the number of rows the write produced.

    A partitioned write is rebalanced on its partition columns first: adaptive
    execution then sends each partition's rows to few tasks (few files per folder)
    while still splitting a partition that is too large for one task. That goes by bytes,
    so thousands of small folders would fall to a few tasks: give the number of ``tasks`` then.
    """
    if partition_by:
        df = df.repartition(tasks, *partition_by) if tasks else df.hint("rebalance", *partition_by)
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return int(obs.get.get("rows", 0) or 0)


def overwrite_table(df: DataFrame, path: str) -> int:
    """Replace the whole content at ``path`` with ``df``; returns the rows written."""
    return observed_write(df, path, mode="overwrite")


def table_location(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"] if rows else None


def _bare_path(p: str) -> str:
    return p.replace("file://", "").replace("file:", "").rstrip("/")


def same_location(a: str | None, b: str) -> bool:
    return a is not None and _bare_path(a) == _bare_path(b)


def create_database(spark: SparkSession, database: str) -> None:
    """Create the namespace if absent, stored below the shared root (not the working folder)."""
    from stratum.session import shared_root

    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{shared_root(spark)}/warehouse/{database}.db'")


def register_table(spark: SparkSession, database: str, table: str, path: str, partitioned: bool = False) -> str:
    """Create the database if absent and bind ``database.table`` to ``path``.

    Binding the same path again changes nothing; a partitioned table has its
    partitions recovered so batches written after registration become visible.
    """
    create_database(spark, database)
    name = f"{database}.{table}"
    current = table_location(spark, name)
    if current is None:
        spark.catalog.createTable(name, path=path, source="parquet")
    elif not same_location(current, path):
        spark.sql(f"DROP TABLE {name}")
        spark.catalog.createTable(name, path=path, source="parquet")
    if partitioned:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return name


def audit_rows(spark: SparkSession, entries: list[tuple]) -> DataFrame:
    """Audit rows (table_name, operation, batch_id, rows_written, written_at)."""
    return spark.createDataFrame(entries, AUDIT_SCHEMA)


def append_audit(spark: SparkSession, audit_path: str, table_name: str, operation: str, batch_id, rows: int) -> None:
    """Append one audit row for a finished write."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    audit_rows(spark, [(table_name, operation, batch_id, int(rows), now)]).coalesce(1).write.mode("append").parquet(
        audit_path
    )


def read_audit(spark: SparkSession, audit_path: str) -> DataFrame:
    """The audit, newest write first."""
    return spark.read.schema(AUDIT_SCHEMA).parquet(audit_path).orderBy(F.col("written_at").desc())
