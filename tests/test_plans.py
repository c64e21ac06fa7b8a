"""Plan shape: built-in expressions only, pruned scans, pushed filters, no needless shuffles."""

import pytest

from tidelake.plans import gold_tables, landing, operations, silver_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [
    silver_tables.bronze_to_silver_sales, silver_tables.dq_results_all_tiers, gold_tables.fact_orders,
    gold_tables.point_in_time_features, landing.bronze_scan_sales,
    landing.api_page_flatten, operations.dq_trace_extract,
])
def test_no_python_in_plans(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(silver_tables.row_hash_sales(spark, sf001))
    assert "file_path" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_window_filter_reaches_the_scan(spark, sf001):
    df = gold_tables.gold_fact_restatement(spark, sf001, processing_date="2025-06-30")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(batch_date), GreaterThanOrEqual(batch_date,2025-06-24)" in plan


def test_routing_is_shuffle_free(spark, sf001):
    plan = _plan(silver_tables.dq_route_bronze_sales(spark, sf001))
    assert "Exchange" not in plan


def test_restatement_reads_only_the_dates_of_its_windows(spark, sf001):
    plan = _plan(silver_tables.per_source_restatement(spark, sf001, "2025-06-30"))
    for first in ("2025-06-24", "2025-06-29"):
        assert f"GreaterThanOrEqual(batch_date,{first})" in plan


def test_orders_of_several_days_take_one_scan(spark, sf001):
    plan = _plan(silver_tables.cross_day_dedup_sales(spark, sf001))
    assert plan.count("FileScan") == 1 and "Join" not in plan
