"""Entry-level reports compared with DuckDB statements of the same results."""

import pytest

from stratum.plans import records as r
from tests.compare import assert_same, data_dir, duck

CASES = [
    (r.blank_check, r.BLANK_CHECK_SQL),
    (r.required_fields, r.REQUIRED_FIELDS_SQL),
    (r.valid_date_check, r.VALID_DATE_SQL),
    (r.parse_published, r.PARSE_PUBLISHED_SQL),
    (r.published_month, r.YEAR_MONTH_SQL),
    (r.versioned_key, r.EXTRACT_ID_SQL),
    (r.paper_key, r.STRIP_VERSION_SQL),
    (r.joined_authors, r.JOIN_AUTHORS_SQL),
    (r.joined_categories, r.JOIN_CATEGORIES_SQL),
    (r.rejection_reason, r.REJECTION_REASON_SQL),
    (r.quality_split, r.QUALITY_SPLIT_SQL),
    (r.first_seen_dedup, r.FIRST_SEEN_DEDUP_SQL),
    (r.quality_report, r.QUALITY_REPORT_SQL),
    (r.rejection_breakdown, r.REJECTION_BREAKDOWN_SQL),
    (r.quality_gate, r.QUALITY_GATE_SQL),
    (r.high_water_mark, r.HIGH_WATER_MARK_SQL),
    (r.key_dedup_report, r.KEY_DEDUP_SQL),
    (r.category_slice, r.CATEGORY_SLICE_SQL),
    (r.version_history, r.VERSION_HISTORY_SQL),
    (r.phrase_filter, r.PHRASE_FILTER_SQL),
    (r.date_window_filter, r.DATE_WINDOW_FILTER_SQL),
    (r.oldest_first_limit, r.OLDEST_FIRST_LIMIT_SQL),
    (r.incremental_extract, r.INCREMENTAL_EXTRACT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_statement(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_same(job(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_silver_normalize_matches_sql_except_processing_time(spark, scale):
    from stratum.plans import duck_sql as d

    folder = data_dir(scale)
    sql = f"""
    SELECT seq, id, title, summary, authors, published, primary_category, categories,
           {d.instant('published')} AS published_ts, {d.month('published')} AS year_month,
           {d.key('id')} AS paper_id, {d.joined('authors')} AS authors_str, {d.joined('categories')} AS categories_str
    FROM paper_entries
    """
    got = r.normalized_entries(spark, folder).drop("ingested_at")
    assert_same(got, duck(folder), sql)
