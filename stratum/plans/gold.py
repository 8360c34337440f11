"""Silver to gold: category trends and the flat reporting table, plus catalog jobs.

Gold tables are rebuilt from silver on every run. An upsert can move a paper from one
(month, category) group to another, so adding new counts to old ones would be wrong.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.operators import marts
from stratum.operators import merge as merge_ops
from stratum.operators.normalize import key_dedup
from stratum.plans import duck_sql as d
from stratum.plans.records import clean_normalized
from stratum.schemas import SILVER_COLUMNS, TRENDS_COLUMNS
from stratum.session import apply_job_conf, fresh_dir, read_table
from stratum.sources import tables

DATABASE = "papers"
log = logging.getLogger(__name__)


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return read_table(spark, data_dir, "silver_base")


def ordered_trends(trends: DataFrame) -> DataFrame:
    return marts.trends_order(trends).select(*TRENDS_COLUMNS)


def publish_gold(silver_df: DataFrame, gold_root: str) -> dict[str, int]:
    """Overwrite both gold tables from silver; returns the rows each write produced."""
    trends = marts.trends_order(marts.category_trends(silver_df)).select(*TRENDS_COLUMNS)
    counts = {
        "category_trends": tables.overwrite_table(trends, f"{gold_root}/category_trends"),
        "papers_enriched": tables.overwrite_table(marts.papers_enriched(silver_df), f"{gold_root}/papers_enriched"),
    }
    for table, rows in counts.items():
        log.info("gold table %s: %d rows written", table, rows)
    return counts


def read_trends(spark: SparkSession, gold_root: str) -> DataFrame:
    return ordered_trends(spark.read.parquet(f"{gold_root}/category_trends"))


# ---- queries over silver_base ---------------------------------------------------------


def category_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.category_not_null(silver(spark, data_dir))


def category_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.category_trends(silver(spark, data_dir)).select("year_month", "primary_category", "paper_count")


def unique_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.category_trends(silver(spark, data_dir)).select("year_month", "primary_category", "unique_papers")


def trends_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trends with a 1-based position; one row per group, so the ranked set is small."""
    trends = marts.category_trends(silver(spark, data_dir))
    w = Window.orderBy(
        F.col("year_month").asc_nulls_first(), F.col("paper_count").desc(), F.col("primary_category").asc_nulls_first()
    )
    return trends.select(
        F.row_number().over(w).cast("bigint").alias("position"), "year_month", "primary_category", "paper_count"
    )


def papers_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.papers_enriched(silver(spark, data_dir))


def approx_unique_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.approx_unique_papers(silver(spark, data_dir))


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both gold tables from silver and return the written trends, ordered."""
    root = fresh_dir(spark, "gold")
    publish_gold(silver(spark, data_dir), root)
    return read_trends(spark, root)


def rows_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each gold write produced, taken from the writes themselves."""
    counts = publish_gold(silver(spark, data_dir), fresh_dir(spark, "gold"))
    return spark.createDataFrame(sorted(counts.items()), "table_name string, rows_written bigint")


def gold_overwrite(spark: SparkSession, data_dir: str, prior: DataFrame | None = None) -> DataFrame:
    """Write new trends over a gold table that already holds rows; read it back.

    ``prior`` is what the table held before (any rows with the trends columns).
    """
    path = f"{fresh_dir(spark, 'gold')}/category_trends"
    if prior is not None:
        tables.overwrite_table(prior.select(*TRENDS_COLUMNS), path)
    trends = marts.category_trends(silver(spark, data_dir)).select(*TRENDS_COLUMNS)
    tables.overwrite_table(trends, path)
    return spark.read.parquet(path)


def table_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver (by batch_id) and both gold tables, bind names, count rows by name."""
    root = fresh_dir(spark, "lake")
    src = silver(spark, data_dir)
    tables.observed_write(src, f"{root}/silver/papers_silver", partition_by=["batch_id"])
    publish_gold(src, f"{root}/gold")
    bound = [
        (tables.register_table(spark, DATABASE, "papers_silver", f"{root}/silver/papers_silver", True), True),
        (tables.register_table(spark, DATABASE, "category_trends", f"{root}/gold/category_trends"), False),
        (tables.register_table(spark, DATABASE, "papers_enriched", f"{root}/gold/papers_enriched"), False),
    ]
    parts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(DATABASE).alias("database"),
            F.lit(name.split(".", 1)[1]).alias("table_name"),
            F.lit(partitioned).alias("partitioned"),
            "row_count",
        )
        for name, partitioned in bound
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bind the silver name to the stored silver table and read it back by name in SQL."""
    apply_job_conf(spark)
    name = tables.register_table(spark, DATABASE, "papers_silver_base", f"{data_dir.rstrip('/')}/silver_base.parquet")
    return spark.sql(f"SELECT * FROM {name}")


def merge_into_silver(spark: SparkSession, data_dir: str, batch_id: int = 1000) -> DataFrame:
    """Upsert the deduplicated clean entries into silver_base as micro-batch ``batch_id``."""
    target = silver(spark, data_dir)
    source = key_dedup(clean_normalized(spark, data_dir), arrival_cols=["seq"]).withColumn(
        "batch_id", F.lit(batch_id).cast("int")
    )
    root = fresh_dir(spark, "silver")
    source.select(*SILVER_COLUMNS).write.parquet(f"{root}/source")  # the merge needs its keys and its rows
    source = spark.read.schema(target.select(*SILVER_COLUMNS).schema).parquet(f"{root}/source")
    merged = merge_ops.merge_upsert(target, source, key="paper_id")
    path = f"{root}/papers_silver"
    tables.observed_write(merged, path, partition_by=["batch_id"])
    return spark.read.parquet(path).select(*SILVER_COLUMNS)


# ---- DuckDB statements of the results --------------------------------------------------------------------

SILVER_BASE_UTC = (
    "SELECT * REPLACE (timezone('UTC', published_ts) AS published_ts, "
    "timezone('UTC', ingested_at) AS ingested_at) FROM silver_base"
)

CATEGORY_NOT_NULL_SQL = f"SELECT * FROM ({SILVER_BASE_UTC}) WHERE primary_category IS NOT NULL"

CATEGORY_TRENDS_SQL = """
SELECT year_month, primary_category, count(*)::BIGINT AS paper_count
FROM silver_base WHERE primary_category IS NOT NULL GROUP BY year_month, primary_category
"""

UNIQUE_PAPERS_SQL = """
SELECT year_month, primary_category, count(DISTINCT paper_id)::BIGINT AS unique_papers
FROM silver_base WHERE primary_category IS NOT NULL GROUP BY year_month, primary_category
"""

TRENDS_WITH_UNIQUE_SQL = """
SELECT year_month, primary_category, count(*)::BIGINT AS paper_count,
       count(DISTINCT paper_id)::BIGINT AS unique_papers
FROM silver_base WHERE primary_category IS NOT NULL GROUP BY year_month, primary_category
"""

TRENDS_ORDER_SQL = """
WITH t AS (SELECT year_month, primary_category, count(*)::BIGINT AS paper_count
           FROM silver_base WHERE primary_category IS NOT NULL GROUP BY year_month, primary_category)
SELECT row_number() OVER (ORDER BY year_month ASC NULLS FIRST, paper_count DESC,
                          primary_category COLLATE "binary" ASC NULLS FIRST)::BIGINT AS position,
       year_month, primary_category, paper_count
FROM t
"""

PAPERS_ENRICHED_SQL = f"""
SELECT paper_id, title, summary, authors_str, primary_category, categories_str, published_ts, year_month, ingested_at
FROM ({SILVER_BASE_UTC})
"""

TABLE_SCAN_SQL = SILVER_BASE_UTC

ROWS_WRITTEN_SQL = """
SELECT 'category_trends' AS table_name,
       (SELECT count(*) FROM (SELECT DISTINCT year_month, primary_category FROM silver_base
                              WHERE primary_category IS NOT NULL))::BIGINT AS rows_written
UNION ALL
SELECT 'papers_enriched', (SELECT count(*) FROM silver_base)::BIGINT
"""

TABLE_REGISTER_SQL = """
SELECT 'papers' AS database, 'papers_silver' AS table_name, true AS partitioned,
       (SELECT count(*) FROM silver_base)::BIGINT AS row_count
UNION ALL
SELECT 'papers', 'category_trends', false,
       (SELECT count(*) FROM (SELECT DISTINCT year_month, primary_category FROM silver_base
                              WHERE primary_category IS NOT NULL))::BIGINT
UNION ALL
SELECT 'papers', 'papers_enriched', false, (SELECT count(*) FROM silver_base)::BIGINT
"""

MERGE_UPSERT_KEYS_SQL = f"""
WITH {d.tagged_cte()},
keyed AS (SELECT seq, id, {d.key('id')} AS paper_id, {d.version('id')} AS version
          FROM tagged WHERE reason IS NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY paper_id
                  ORDER BY coalesce(version, 0) DESC, seq DESC) AS rn
           FROM keyed WHERE paper_id IS NOT NULL AND paper_id <> ''),
src AS (SELECT paper_id, id, 1000 AS batch_id FROM ranked WHERE rn = 1)
SELECT paper_id, id, batch_id FROM silver_base WHERE paper_id NOT IN (SELECT paper_id FROM src)
UNION ALL
SELECT paper_id, id, batch_id FROM src
"""
