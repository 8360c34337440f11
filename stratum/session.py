"""Session settings and a shared scratch area for jobs that write.

Jobs that land files (bronze, quarantine, silver, gold, checkpoints) write below one
root. On a cluster that root is the shared folder named by ``spark.checkpoint.dir``, or, where
that is unset, a folder of the warehouse. A local session without the setting gets a temporary one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution with skew handling, and
# listings of many folders shared out among some tasks, not one task for each folder.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}

#: Where this module remembers the shared root of a session that names none.
ROOT_SETTING = "stratum.shared.root"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "stratum") -> SparkSession:
    """A session for local runs: UI off, UTC, adaptive execution.

    The catalog's warehouse goes to the system temporary folder rather than the
    working folder.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.warehouse.dir", f"{tempfile.gettempdir()}/stratum-warehouse")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Pin the settings the jobs depend on in an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    ``spark.checkpoint.dir`` cannot be set in a running session, so where it is unset the
    folder that was chosen is kept under ``ROOT_SETTING``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(ROOT_SETTING, None)
    if not root:
        local = spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master
        root = tempfile.mkdtemp(prefix="stratum-") if local else f"{spark.conf.get('spark.sql.warehouse.dir')}/_stratum"
        spark.conf.set(ROOT_SETTING, root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark reads."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target))


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read one landed Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread(df, key: str):
    """Spread rows over all cores when the source yields fewer splits than cores.

    A table stored as one large row group is read by a single task; before CPU-heavy
    per-row work (XML or JSON parsing, lower-casing long texts) the rows are hash
    partitioned on ``key``. A source that already has enough splits is left as is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)
