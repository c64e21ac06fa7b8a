import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidelake.operators import monitoring as O
from tidelake.operators import rules as R
from tidelake.plans import gold as G
from tidelake.plans import jobs as J
from tidelake.plans import silver as S
from tidelake.plans.retail import SALES, source_spec

RECORDS = ("record_id long, order_id string, customer_id string, product_id string, quantity long, "
           "unit_price double, amount double, status string, order_date string, ingested_at string, "
           "corrupt_record string, batch_date string, file_path string")


def _rec(rid, oid, day, ingested, amount=10.0, qty=1, order_date=None):
    # made-up order records for the test
    return (rid, oid, "C1", "P1", qty, 10.0, amount, "shipped", order_date or day, ingested, None, day, "f")


def test_unknown_source_is_an_error():
    with pytest.raises(ValueError):
        source_spec("partner_drops")


def test_no_rules_routes_everything_clean(spark):
    df = spark.createDataFrame([(1,), (2,)], "id int")
    routed = R.route(df, ())
    assert R.clean_rows(routed).count() == 2
    assert routed.where(F.col(R.FLAGS_COL).isNotNull() | F.col(R.RULE_COL).isNotNull()).count() == 0


def test_newest_version_invalid_drops_the_key(spark):
    rows = [_rec(1, "O1", "2025-01-01", "2025-01-01T01:00:00"),
            _rec(2, "O1", "2025-01-01", "2025-01-01T02:00:00", amount=-5.0),  # newest, invalid
            _rec(3, "O2", "2025-01-01", "2025-01-01T01:00:00"),
            _rec(4, " O2 ", "2025-01-01", "2025-01-01T03:00:00", amount=20.0),  # same key after trim
            _rec(5, "O2\t", "2025-01-01", "2025-01-01T04:00:00")]            # a tab keeps it apart
    st = S.stages(spark.createDataFrame(rows, RECORDS), SALES)
    silver = {(r["order_id"], r["record_id"]) for r in st.silver.collect()}
    assert silver == {("O2", 4), ("O2\t", 5)}
    assert {r["record_id"]: r[R.RULE_COL] for r in st.silver_rejects.collect()} == {2: "positive_amount"}


def test_fact_window_replacement(spark, tmp_path):
    lake = J.Lake(str(tmp_path / "lake"))
    # for D = 2025-01-10: D-7, D-6, D-5, D and D+1
    days = ["2025-01-03", "2025-01-04", "2025-01-05", "2025-01-10", "2025-01-11"]
    rows = [_rec(i, f"O{i}", d, f"{d}T01:00:00") for i, d in enumerate(days)]
    J.run_bronze_to_silver(spark, spark.createDataFrame(rows, RECORDS), "sales", lake)
    assert J.restate_facts(spark, lake, "2025-01-11") == 3        # window 2025-01-05 .. 2025-01-11
    assert J.restate_facts(spark, lake, "2025-01-10") == 3        # window 2025-01-04 .. 2025-01-10
    facts = J.read_or_empty(spark, lake.gold("fact_orders"), J.FACT_DDL)
    assert sorted(r["_date"] for r in facts.collect()) == days[1:]

    # 2025-01-05 is re-landed with a zero quantity: the day becomes empty in the fact table
    bad = [_rec(2, "O2", "2025-01-05", "2025-01-05T01:00:00", qty=0)]
    J.run_bronze_to_silver(spark, spark.createDataFrame(bad, RECORDS), "sales", lake)
    assert J.restate_facts(spark, lake, "2025-01-10") == 2
    facts = J.read_or_empty(spark, lake.gold("fact_orders"), J.FACT_DDL)
    assert sorted(r["_date"] for r in facts.collect()) == ["2025-01-04", "2025-01-10", "2025-01-11"]
    q = spark.read.parquet(lake.quarantine).where("tier = 'gold'").collect()
    assert [(r["rule_name"], r["record_id"]) for r in q] == [("fact_orders_quantity_positive", 2)]

    # a window with no Silver rows leaves the table unchanged
    assert J.restate_facts(spark, lake, "2024-06-30") == 0
    again = J.read_or_empty(spark, lake.gold("fact_orders"), J.FACT_DDL)
    assert sorted(r["_date"] for r in again.collect()) == ["2025-01-04", "2025-01-10", "2025-01-11"]


def test_top_200_ties_break_on_run_table_rule(spark):
    t = dt.datetime(2025, 12, 31, 12)
    rows = [(f"r{i:03d}", "bronze_sales", f"rule{i % 3}", "ERROR", False, 1, t) for i in range(205)]
    rows.append(("r999", "x", "y", "ERROR", True, 0, t))
    df = spark.createDataFrame(rows, "run_id string, table_name string, rule_name string, severity string, "
                                     "passed boolean, failing_count long, run_timestamp timestamp")
    top = O.dq_violations(df, "2026-01-01 00:00:00").collect()
    assert len(top) == 200
    assert [r["rule_name"] for r in top[:4]] == ["rule0", "rule1", "rule2", "rule0"]
    assert top[-1]["rule_name"] == f"rule{199 % 3}"


def test_gold_facts_drop_zero_quantity(spark):
    rows = [_rec(1, "O1", "2025-01-01", "2025-01-01T01:00:00", qty=0),
            _rec(2, "O2", "2025-01-01", "2025-01-01T01:00:00", qty=None)]
    silver = S.silver_rows(spark.createDataFrame(rows, RECORDS), SALES)
    assert silver.count() == 2
    assert G.fact_rows(silver).count() == 0
