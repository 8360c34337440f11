"""Reports over landed search entries (``paper_entries``) treated as one batch.

Each function takes a session and the folder holding the landed tables and returns a
DataFrame; nothing is collected. The whole table is one batch ordered by ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions import (
    extract_id,
    format_instant,
    join_list,
    list_blank,
    paper_version,
    parse_instant,
    string_blank,
    strip_version,
    valid_date,
    year_month,
)
from stratum.operators import extract as ex
from stratum.operators import marts
from stratum.operators import quality as q
from stratum.operators.normalize import key_dedup, silver_normalize, valid_key, with_version
from stratum.plans import duck_sql as d
from stratum.session import apply_job_conf, read_table
from stratum.schemas import DEFAULT_MAX_REJECTION_RATE


def entries(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return read_table(spark, data_dir, "paper_entries")


def tagged_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """paper_entries as one batch in seq order, tagged with its rejection reasons."""
    return q.tag_rejections(entries(spark, data_dir))


# ---- per-row rules -------------------------------------------------------------


def blank_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each required field of each entry is blank."""
    return entries(spark, data_dir).select(
        "seq",
        string_blank("id").alias("id_blank"),
        string_blank("title").alias("title_blank"),
        list_blank("authors").alias("authors_blank"),
        string_blank("published").alias("published_blank"),
    )


def required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The blank required fields of each entry, in the order id, title, authors, published."""
    return entries(spark, data_dir).select("seq", q.missing_fields().alias("missing"))


def valid_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether published is a real date-time written exactly as yyyy-MM-ddTHH:mm:ssZ."""
    return entries(spark, data_dir).select("seq", valid_date("published").alias("valid"))


def parse_published(spark: SparkSession, data_dir: str) -> DataFrame:
    return entries(spark, data_dir).select("seq", parse_instant("published").alias("published_ts"))


def published_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return entries(spark, data_dir).select("seq", year_month("published").alias("year_month"))


def versioned_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return entries(spark, data_dir).select("seq", extract_id("id").alias("id_with_version"))


def paper_key(spark: SparkSession, data_dir: str) -> DataFrame:
    versioned = extract_id("id")
    return entries(spark, data_dir).select(
        "seq", strip_version(versioned).alias("paper_id"), paper_version(versioned).alias("version")
    )


def joined_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return entries(spark, data_dir).select("seq", join_list("authors").alias("authors_str"))


def joined_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return entries(spark, data_dir).select("seq", join_list("categories").alias("categories_str"))


def ingest_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row stamped with the processing time of the query (one value per write)."""
    return entries(spark, data_dir).select("seq", F.current_timestamp().alias("ingested_at"))


def normalized_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver columns of every entry (comment and submitted_ts dropped)."""
    return silver_normalize(entries(spark, data_dir), keep=["seq"])


# ---- batch quality ---------------------------------------------------------------


def rejection_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    return tagged_entries(spark, data_dir).select("seq", F.col(q.REASON).alias("reason"))


def quality_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entry once, unchanged, with its rejection reason and a clean flag.

    Full rows meet only the ids that occur more than once.
    """
    rows = entries(spark, data_dir)
    return q.tag_rejections(rows, firsts=q.repeated_ids(rows))


def first_seen_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows passing the field and date rules, with the first seq of their exact id."""
    df = entries(spark, data_dir)
    firsts = q.first_seen(df).select("id", F.col("_first").alias("first_seq"))
    valid = df.where(q.field_and_date_reason().isNull()).select("seq", "id")
    return valid.join(firsts, "id").select(
        "seq", "id", "first_seq", (F.col("seq") == F.col("first_seq")).alias("is_first")
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.quality_report(tagged_entries(spark, data_dir))


def rejection_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.rejection_breakdown(tagged_entries(spark, data_dir))


def quality_gate(
    spark: SparkSession, data_dir: str, limit: float = DEFAULT_MAX_REJECTION_RATE, enforce: bool = False
) -> DataFrame:
    """The gate's verdict for the whole table as one batch.

    The report returns the verdict row whatever it says; with ``enforce`` a failing
    gate raises DataQualityError instead, as every load that uses the gate does.
    """
    report = q.quality_report(tagged_entries(spark, data_dir))
    verdict = q.gate_verdict(report, limit).select("total_input", "rejected_count", "rejection_rate", "passed")
    if enforce:
        row = verdict.first()
        q.require_passed(row)
        return spark.createDataFrame([tuple(row)], verdict.schema)
    return verdict


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest published instant among clean rows: the value the cursor moves to."""
    clean = q.clean_rows(tagged_entries(spark, data_dir))
    return clean.agg(
        F.count(F.lit(1)).alias("clean_count"),
        format_instant(F.max(parse_instant("published"))).alias("cursor"),
    )


def clean_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with the silver columns, keyed rows only."""
    clean = q.clean_rows(tagged_entries(spark, data_dir))
    return silver_normalize(clean, keep=["seq"]).where(valid_key())


def key_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The surviving row per paper key: highest version, then highest seq."""
    survivors = key_dedup(with_version(clean_normalized(spark, data_dir)), arrival_cols=["seq"])
    return survivors.select("paper_id", "seq", "id", "version")


def category_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw entries to monthly category counts in one batch, with no writes."""
    survivors = key_dedup(clean_normalized(spark, data_dir), arrival_cols=["seq"])
    return marts.category_trends(survivors)


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paper key: entries, distinct versions, latest version, first and last submission."""
    versioned = extract_id("id")
    df = entries(spark, data_dir).select(
        strip_version(versioned).alias("paper_id"),
        F.coalesce(paper_version(versioned), F.lit(0)).alias("version"),
        "submitted_ts",
    )
    return (
        df.where(valid_key())
        .groupBy("paper_id")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.sort_array(F.collect_set("version")).alias("versions"),
            F.max("version").alias("latest_version"),
            F.min("submitted_ts").alias("first_submitted"),
            F.max("submitted_ts").alias("last_submitted"),
        )
    )


# ---- selection -----------------------------------------------------------------------


def phrase_filter(spark: SparkSession, data_dir: str, phrase: str = ex.DEFAULT_PHRASE) -> DataFrame:
    return ex.phrase_filter(entries(spark, data_dir), phrase)


def date_window_filter(
    spark: SparkSession, data_dir: str, start="2024-05-14T20:00:30Z", end="2024-06-01T00:00:00Z"
) -> DataFrame:
    return ex.date_window_filter(entries(spark, data_dir), start, end)


def oldest_first_limit(spark: SparkSession, data_dir: str, n: int | None = 100) -> DataFrame:
    return ex.oldest_first_limit(entries(spark, data_dir), n)


def incremental_extract(
    spark: SparkSession,
    data_dir: str,
    phrase: str = ex.DEFAULT_PHRASE,
    start="2024-05-14T20:00:30Z",
    end="2024-12-31T00:00:00Z",
    n: int | None = 100,
) -> DataFrame:
    return ex.incremental_extract(entries(spark, data_dir), phrase, start, end, n)


# ---- DuckDB statements of the results (tables as views under their names) -------------------------


BLANK_CHECK_SQL = f"""
SELECT seq, {d.blank('id')} AS id_blank, {d.blank('title')} AS title_blank,
       {d.list_blank('authors')} AS authors_blank, {d.blank('published')} AS published_blank
FROM paper_entries
"""

REQUIRED_FIELDS_SQL = f"SELECT seq, {d.missing()} AS missing FROM paper_entries"

VALID_DATE_SQL = f"SELECT seq, {d.valid('published')} AS valid FROM paper_entries"

PARSE_PUBLISHED_SQL = f"SELECT seq, {d.instant('published')} AS published_ts FROM paper_entries"

YEAR_MONTH_SQL = f"SELECT seq, {d.month('published')} AS year_month FROM paper_entries"

EXTRACT_ID_SQL = f"SELECT seq, {d.versioned('id')} AS id_with_version FROM paper_entries"

STRIP_VERSION_SQL = f"SELECT seq, {d.key('id')} AS paper_id, {d.version('id')} AS version FROM paper_entries"

JOIN_AUTHORS_SQL = f"SELECT seq, {d.joined('authors')} AS authors_str FROM paper_entries"

JOIN_CATEGORIES_SQL = f"SELECT seq, {d.joined('categories')} AS categories_str FROM paper_entries"

REJECTION_REASON_SQL = f"WITH {d.tagged_cte()} SELECT seq, reason FROM tagged"

QUALITY_SPLIT_SQL = f"""
WITH {d.tagged_cte()}
SELECT seq, {d.utc('submitted_ts')} AS submitted_ts, id, title, summary, authors, published, primary_category, categories, comment,
       reason AS _rejection_reason, reason IS NULL AS is_clean
FROM tagged
"""

FIRST_SEEN_DEDUP_SQL = f"""
WITH {d.tagged_cte()}
SELECT b.seq, b.id, f.first_key AS first_seq, b.seq = f.first_key AS is_first
FROM base b JOIN firsts f ON b.id = f.id
WHERE b.pre IS NULL
"""

QUALITY_REPORT_SQL = f"""
WITH {d.tagged_cte()}
SELECT count(*)::BIGINT AS total_input,
       count(*) FILTER (WHERE reason IS NULL)::BIGINT AS clean_count,
       count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS rejected_count
FROM tagged
"""

REJECTION_BREAKDOWN_SQL = f"""
WITH {d.tagged_cte()}
SELECT CASE WHEN reason LIKE 'missing_fields:%' THEN 'missing_fields'
            WHEN reason = 'invalid_published_date' THEN 'invalid_date' ELSE reason END AS rule,
       count(*)::BIGINT AS rejected
FROM tagged WHERE reason IS NOT NULL GROUP BY 1
"""

QUALITY_GATE_SQL = f"""
WITH {d.tagged_cte()},
rep AS (SELECT count(*)::BIGINT AS total_input,
               count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS rejected_count FROM tagged)
SELECT total_input, rejected_count,
       CASE WHEN total_input > 0 THEN rejected_count::DOUBLE / total_input END AS rejection_rate,
       coalesce(NOT (rejected_count::DOUBLE / nullif(total_input, 0) > 0.2), true) AS passed
FROM rep
"""

HIGH_WATER_MARK_SQL = f"""
WITH {d.tagged_cte()}
SELECT count(*)::BIGINT AS clean_count,
       strftime(max({d.instant('published')}), '%Y-%m-%dT%H:%M:%SZ') AS cursor
FROM tagged WHERE reason IS NULL
"""

KEY_DEDUP_SQL = f"""
WITH {d.tagged_cte()},
keyed AS (SELECT seq, id, {d.key('id')} AS paper_id, {d.version('id')} AS version
          FROM tagged WHERE reason IS NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY paper_id
                  ORDER BY coalesce(version, 0) DESC, seq DESC) AS rn
           FROM keyed WHERE paper_id IS NOT NULL AND paper_id <> '')
SELECT paper_id, seq, id, version FROM ranked WHERE rn = 1
"""

CATEGORY_SLICE_SQL = f"""
WITH {d.tagged_cte()},
keyed AS (SELECT seq, {d.key('id')} AS paper_id, {d.version('id')} AS version,
                 {d.month('published')} AS year_month, primary_category
          FROM tagged WHERE reason IS NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY paper_id
                  ORDER BY coalesce(version, 0) DESC, seq DESC) AS rn
           FROM keyed WHERE paper_id IS NOT NULL AND paper_id <> '')
SELECT year_month, primary_category, count(*)::BIGINT AS paper_count,
       count(DISTINCT paper_id)::BIGINT AS unique_papers
FROM ranked WHERE rn = 1 AND primary_category IS NOT NULL
GROUP BY year_month, primary_category
"""

VERSION_HISTORY_SQL = f"""
WITH v AS (SELECT {d.key('id')} AS paper_id, coalesce({d.version('id')}, 0) AS version, submitted_ts
           FROM paper_entries)
SELECT paper_id, count(*)::BIGINT AS entries, list_sort(list_distinct(list(version))) AS versions,
       max(version) AS latest_version, {d.utc('min(submitted_ts)')} AS first_submitted,
       {d.utc('max(submitted_ts)')} AS last_submitted
FROM v WHERE paper_id IS NOT NULL AND paper_id <> '' GROUP BY paper_id
"""

PHRASE_FILTER_SQL = f"""
SELECT * REPLACE ({d.utc('submitted_ts')} AS submitted_ts)
FROM paper_entries WHERE {d.phrase_match('artificial intelligence')}
"""

DATE_WINDOW_FILTER_SQL = f"""
SELECT * REPLACE ({d.utc('submitted_ts')} AS submitted_ts) FROM paper_entries
WHERE {d.utc('submitted_ts')} >= date_trunc('minute', TIMESTAMP '2024-05-14 20:00:30')
  AND {d.utc('submitted_ts')} < date_trunc('minute', TIMESTAMP '2024-06-01 00:00:00') + INTERVAL 1 MINUTE
"""

OLDEST_FIRST_LIMIT_SQL = f"""
SELECT row_number() OVER (ORDER BY submitted_ts, seq)::BIGINT AS rank,
       * REPLACE ({d.utc('submitted_ts')} AS submitted_ts)
FROM paper_entries ORDER BY submitted_ts, seq LIMIT 100
"""

INCREMENTAL_EXTRACT_SQL = f"""
SELECT row_number() OVER (ORDER BY submitted_ts, seq)::BIGINT AS rank,
       * REPLACE ({d.utc('submitted_ts')} AS submitted_ts)
FROM paper_entries
WHERE {d.utc('submitted_ts')} >= date_trunc('minute', TIMESTAMP '2024-05-14 20:00:30')
  AND {d.utc('submitted_ts')} < date_trunc('minute', TIMESTAMP '2024-12-31 00:00:00') + INTERVAL 1 MINUTE
  AND {d.phrase_match('artificial intelligence')}
ORDER BY submitted_ts, seq LIMIT 100
"""
