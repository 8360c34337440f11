"""Silver and gold jobs compared with DuckDB statements of the same results."""

import pytest

from stratum.plans import gold as g
from tests.compare import assert_same, data_dir, duck

CASES = [
    (g.category_not_null, g.CATEGORY_NOT_NULL_SQL),
    (g.category_trends, g.CATEGORY_TRENDS_SQL),
    (g.unique_papers, g.UNIQUE_PAPERS_SQL),
    (g.trends_order, g.TRENDS_ORDER_SQL),
    (g.papers_enriched, g.PAPERS_ENRICHED_SQL),
    (g.silver_to_gold, g.TRENDS_WITH_UNIQUE_SQL),
    (g.gold_overwrite, g.TRENDS_WITH_UNIQUE_SQL),
    (g.rows_written, g.ROWS_WRITTEN_SQL),
    (g.table_register, g.TABLE_REGISTER_SQL),
    (g.table_scan, g.TABLE_SCAN_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_statement(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_same(job(spark, folder), duck(folder), sql)


def test_gold_overwrite_drops_earlier_rows(spark):
    folder = data_dir("sf0.01")
    # A made-up earlier row that the rebuild must remove.
    prior = spark.createDataFrame(
        [("1999-01", "made.up", 7, 7)], "year_month string, primary_category string, paper_count bigint, unique_papers bigint"
    )
    out = g.gold_overwrite(spark, folder, prior=prior)
    assert out.where("primary_category = 'made.up'").count() == 0
    assert_same(out, duck(folder), g.TRENDS_WITH_UNIQUE_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_unique_papers_within_bounds(spark, scale):
    folder = data_dir(scale)
    got = {(r[0], r[1]): (r[2], r[3]) for r in g.approx_unique_papers(spark, folder).collect()}
    want = {(r[0], r[1]): (r[2], r[3]) for r in duck(folder).execute(g.TRENDS_WITH_UNIQUE_SQL).fetchall()}
    assert set(got) == set(want)
    for k, (count, est) in got.items():
        assert count == want[k][0]
        assert est >= 1 and abs(est - want[k][1]) <= 0.15 * want[k][1]
    assert abs(sum(v[1] for v in got.values()) - sum(v[1] for v in want.values())) <= 0.05 * sum(
        v[1] for v in want.values()
    )


def test_merge_upsert_keys_and_nulls(spark):
    folder = data_dir("sf0.01")
    merged = g.merge_into_silver(spark, folder)
    rows = merged.select("paper_id", "id", "batch_id").collect()
    want = duck(folder).execute(g.MERGE_UPSERT_KEYS_SQL).fetchall()
    assert sorted(tuple(r) for r in rows) == sorted(want)
    assert merged.count() == merged.select("paper_id").distinct().count()


def test_table_interface_equals_sql(spark):
    from tests.compare import spark_rows

    folder = data_dir("sf0.01")
    by_sql = g.table_scan(spark, folder)
    by_name = spark.table("papers.papers_silver_base")
    assert spark_rows(by_sql) == spark_rows(by_name)
    assert by_name.count() == by_name.select("paper_id").distinct().count()
