"""Physical plans: pushdown, pruning, partial top-1, and no Python in the row path."""

from stratum.plans import gold, records
from tests.compare import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_window_reaches_the_scan(spark):
    plan = _plan(records.date_window_filter(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(submitted_ts), GreaterThanOrEqual(submitted_ts" in plan


def test_category_slice_prunes_columns_and_limits_per_partition(spark):
    df = records.category_slice(spark, data_dir("sf0.01"))
    plan = _plan(df)
    assert "summary" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan


def test_trends_combine_map_side(spark):
    plan = _plan(gold.category_trends(spark, data_dir("sf0.01")))
    assert plan.count("HashAggregate") >= 2
    assert "Python" not in plan


def test_quality_tagging_uses_hash_aggregation(spark):
    plan = _plan(records.rejection_reason(spark, data_dir("sf0.01")))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_splitting_a_batch_leaves_full_rows_where_they_are(spark):
    plan = _plan(records.quality_split(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
