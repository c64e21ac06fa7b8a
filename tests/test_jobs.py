import os

import pytest
from pyspark.sql import functions as F
from tidelake.plans import gold as G
from tidelake.plans import jobs as J
from tidelake.plans import silver as S
from tidelake.plans.retail import INVENTORY, SALES

DAYS = ["2025-03-01", "2025-03-02", "2025-03-03", "2025-03-04", "2025-03-05", "2025-03-06",
        "2025-03-07", "2025-03-08", "2025-03-09"]


def _records(spark, data_dir, table):
    return (spark.read.parquet(os.path.join(data_dir, f"{table}.parquet"))
            .where(F.col("batch_date").isin(DAYS)))


def _set(df):
    return sorted(map(lambda r: tuple(r), df.collect()), key=str)


def test_bronze_to_silver_rerun_is_idempotent_and_empty_batch_clears(spark, sf001, tmp_path):
    lake = J.Lake(str(tmp_path / "lake"))
    records = _records(spark, sf001, "order_records")
    first = J.run_bronze_to_silver(spark, records, "sales", lake)
    silver1 = _set(J.read_silver(spark, lake, "sales"))
    quarantine1 = _set(spark.read.parquet(lake.quarantine).drop("run_id"))
    results1 = _set(spark.read.parquet(lake.dq_results).drop("run_timestamp"))
    assert first["written"] == len(silver1)
    assert first["input"] == records.count()
    assert _set(S.silver_rows(records, SALES).select(*SALES.silver_cols, "dq_flags")) == silver1

    again = J.run_bronze_to_silver(spark, records, "sales", lake, batch_date=DAYS[0])
    assert again["written"] <= first["written"]
    assert _set(J.read_silver(spark, lake, "sales")) == silver1
    assert _set(spark.read.parquet(lake.quarantine).drop("run_id")) == quarantine1
    assert _set(spark.read.parquet(lake.dq_results).drop("run_timestamp")) == results1

    # made-up: the same date re-landed with every record unreadable
    broken = records.where(F.col("batch_date") == DAYS[1]).withColumn("corrupt_record", F.lit("{broken"))
    out = J.run_bronze_to_silver(spark, broken, "sales", lake)
    assert out["written"] == 0
    left = J.read_silver(spark, lake, "sales")
    assert left.where(F.col("batch_date") == DAYS[1]).count() == 0
    assert left.where(F.col("batch_date") == DAYS[2]).count() > 0

    # an empty batch for an explicit date clears that date and still reports its rule calls
    nothing = records.where(F.col("batch_date") != DAYS[2])
    out = J.run_bronze_to_silver(spark, nothing, "sales", lake, batch_date=DAYS[2])
    assert out == {"input": 0, "rejected": 0, "warned": 0, "written": 0}
    assert J.read_silver(spark, lake, "sales").where(F.col("batch_date") == DAYS[2]).count() == 0
    calls = spark.read.parquet(lake.dq_results).where(F.col("batch_date") == DAYS[2]).collect()
    assert len(calls) == len(SALES.bronze_rules) + len(SALES.silver_rules)
    assert all(r["passed"] and r["failing_count"] == 0 for r in calls)


@pytest.fixture(scope="module")
def gold_lake(spark, sf001, tmp_path_factory):
    lake = J.Lake(str(tmp_path_factory.mktemp("gold") / "lake"))
    sales = _records(spark, sf001, "order_records")
    stock = _records(spark, sf001, "stock_records")
    J.run_bronze_to_silver(spark, sales, "sales", lake)
    J.run_bronze_to_silver(spark, stock, "inventory", lake)
    summaries = [J.run_silver_to_gold(spark, lake, d, as_of=f"{d} 06:00:00") for d in DAYS]
    return lake, sales, stock, summaries


def test_gold_daily_runs_equal_one_shot_build(spark, gold_lake):
    lake, sales, stock, summaries = gold_lake
    assert set(summaries[-1]) == {"dim_product", "dim_customer", "fact_orders", "daily_revenue_summary",
                                  "customer_features"}
    silver_sales = S.silver_rows(sales, SALES)
    silver_inv = S.silver_rows(stock, INVENTORY)
    facts = J.read_or_empty(spark, lake.gold("fact_orders"), J.FACT_DDL).select(*G.FACT_COLUMNS)
    fact_rows = _set(facts)
    assert fact_rows == _set(G.fact_rows(silver_sales))

    products = J.read_or_empty(spark, lake.gold("dim_product"), J.PRODUCT_DDL).where(
        F.col("snapshot_date") == DAYS[-1])
    assert _set(products.select(*G.PRODUCT_COLUMNS)) == _set(G.dim_product_replay(silver_inv))
    cols = ["customer_id", "last_known_status", "valid_from", "valid_to", "is_current"]
    customers = J.read_or_empty(spark, lake.gold("dim_customer"), J.CUSTOMER_DDL).where(
        F.col("snapshot_date") == DAYS[-1])
    assert _set(customers.select(*cols)) == _set(G.dim_customer_replay(silver_sales).select(*cols))

    results = spark.read.parquet(lake.dq_results)
    gold_tables = {r[0] for r in results.where("stage = 'gold'").select("table_name").distinct().collect()}
    assert gold_tables == {"gold_sales", "gold_inventory"}
    assert results.where("table_name LIKE 'bronze_%'").count() > 0

    registry = spark.read.parquet(lake.registry)
    assert registry.count() == 5
    assert registry.where("table_name = 'fact_orders'").first()["row_count"] == len(fact_rows)

    # rerunning the last date changes no fact row
    J.restate_facts(spark, lake, DAYS[-1])
    after = J.read_or_empty(spark, lake.gold("fact_orders"), J.FACT_DDL).select(*G.FACT_COLUMNS)
    assert _set(after) == fact_rows


def test_restate_sources_uses_catalog_windows(spark, sf001, tmp_path):
    lake = J.Lake(str(tmp_path / "lake"))
    catalog = spark.read.parquet(os.path.join(sf001, "source_catalog.parquet"))
    records = {"sales": spark.read.parquet(os.path.join(sf001, "order_records.parquet")),
               "inventory": spark.read.parquet(os.path.join(sf001, "stock_records.parquet"))}
    rebuilt = J.restate_sources(spark, lake, records, catalog, "2025-12-31")
    assert len(rebuilt["sales"]) == 7 and len(rebuilt["inventory"]) == 2
    written = {r[0] for r in J.read_silver(spark, lake, "sales").select("batch_date").distinct().collect()}
    assert written <= set(rebuilt["sales"])


def test_late_dimension_batches_are_refused(spark, sf001, tmp_path):
    lake = J.Lake(str(tmp_path / "lake"))
    J.run_bronze_to_silver(spark, _records(spark, sf001, "order_records"), "sales", lake)
    J.run_bronze_to_silver(spark, _records(spark, sf001, "stock_records"), "inventory", lake)
    for merge in (J.merge_dim_customer, J.merge_dim_product):
        merge(spark, lake, DAYS[2])
        merge(spark, lake, DAYS[2])
        with pytest.raises(ValueError):
            merge(spark, lake, DAYS[1])


def test_registry_times_do_not_depend_on_the_zone_of_the_process(spark, tmp_path, monkeypatch):
    import time

    lake = J.Lake(str(tmp_path / "lake"))
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        J.upsert_registry(spark, lake, "fact_orders", 1, "2025-03-01 06:00:00")
        stored = spark.read.parquet(lake.registry).select(F.col("last_refreshed_at").cast("string")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert stored == "2025-03-01 06:00:00"
