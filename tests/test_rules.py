import math

import pytest
from pyspark.sql import functions as F

from tidelake.operators import rules as R
from tidelake.plans.retail import SALES

RULES = (
    R.Rule("e1", R.ERROR, "a IS NULL"),
    R.Rule("w1", R.WARNING, "b < 0"),
    R.Rule("e2", R.ERROR, "c <= 0"),
    R.Rule("w2", R.WARNING, "b > 100"),
)


def _df(spark, rows):
    return spark.createDataFrame(rows, "id int, a string, b int, c double")


def test_first_failing_error_rule_wins(spark):
    rows = [(1, None, -1, -5.0), (2, "x", -1, -5.0), (3, "x", 5, 1.0), (4, "x", 500, 2.0),
            (5, "x", None, None), (6, "x", -3, float("nan"))]
    out = {r["id"]: r for r in R.route(_df(spark, rows), RULES).collect()}
    assert out[1]["_rule_name"] == "e1" and out[1]["_dq_flags"] is None
    assert out[2]["_rule_name"] == "e2"
    assert out[3]["_rule_name"] is None and out[3]["_dq_flags"] is None
    assert out[4]["_dq_flags"] == ["w2"]
    # NULL predicates pass; NaN is not <= 0
    assert out[5]["_rule_name"] is None and out[5]["_dq_flags"] is None
    assert out[6]["_rule_name"] is None and out[6]["_dq_flags"] == ["w1"]


def test_outcome_counts_only_survivors_of_earlier_errors(spark):
    rows = [(1, None, -1, -5.0), (2, "x", -1, -5.0), (3, "x", -1, 1.0), (4, "x", 500, 1.0),
            (5, "x", 500, -1.0)]
    routed = R.route(_df(spark, rows), RULES)
    got = {r["rule_name"]: r["failing_count"] for r in R.outcome_counts(routed, RULES, []).collect()}
    # w1 sees rows 2,3 (row 1 left at e1); e2 rejects 2 and 5; w2 sees only row 4
    assert got == {"e1": 1, "w1": 2, "e2": 2, "w2": 1}


def test_outcomes_for_groups_reports_empty_calls(spark):
    df = _df(spark, [(1, "x", 1, 1.0)]).withColumn("g", F.lit("d1"))
    groups = spark.createDataFrame([("d1",), ("d2",)], "g string")
    out = R.outcomes_for_groups(R.route(df, RULES), RULES, groups, ["g"]).collect()
    assert len(out) == 8
    assert all(r["failing_count"] == 0 for r in out)


def test_routing_keeps_duplicates_and_adds_no_shuffle(spark):
    df = _df(spark, [(1, "x", 1, 1.0)] * 3 + [(2, None, 1, 1.0)] * 2)
    routed = R.route(df, RULES)
    assert R.clean_rows(routed).count() == 3
    assert R.rejected_rows(routed).count() == 2
    plan = routed._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "PythonUDF" not in plan


def test_empty_input_and_prior_flags(spark):
    empty = spark.createDataFrame([], "id int, a string, b int, c double")
    assert R.route(empty, RULES).count() == 0
    df = _df(spark, [(1, "x", 500, 1.0)]).withColumn("p", F.array(F.lit("older")))
    row = R.route(df, RULES, prior_flags="p").first()
    assert row["_dq_flags"] == ["older", "w2"]


def test_constraint_report_counts_null_as_violation(spark):
    df = spark.createDataFrame([(1,), (None,), (-1,)], "q int")
    c = (R.Constraint("q_positive", "t", "q >= 1"),)
    row = R.constraint_report(df, c).first()
    assert row["violations"] == 2 and row["ok"] is False
    with pytest.raises(R.ConstraintViolation):
        R.enforce(df, c)


def test_frame_rule_marks_failing_keys(spark):
    facts = spark.createDataFrame([("o1", "p1"), ("o2", "p9"), ("o3", None)], "order_id string, product_id string")
    dims = spark.createDataFrame([("p1",)], "product_id string")
    rule = R.FrameRule("known_product", R.ERROR, ("product_id",),
                       lambda df: df.join(dims, "product_id", "left_anti"))
    out = {r["order_id"]: r["_fails_known_product"] for r in R.apply_frame_rule(facts, rule).collect()}
    assert out == {"o1": False, "o2": True, "o3": True}


def test_sales_bronze_rules_on_raw_values(spark):
    # made-up raw records for the test
    rows = [(1, None, "ORD-1", 1.0, "shipped"), (2, '{"bad', None, None, None),
            (3, None, None, 1.0, "shipped"), (4, None, "ORD-4", 0.0, "shipped"),
            (5, None, "ORD-5", math.nan, " Shipped "), (6, None, "  ", 2.0, None)]
    df = spark.createDataFrame(rows, "record_id long, corrupt_record string, order_id string, "
                                     "unit_price double, status string")
    out = {r["record_id"]: (r["_rule_name"], r["_dq_flags"])
           for r in R.route(df, SALES.bronze_rules).collect()}
    assert out == {1: (None, None), 2: ("no_corrupt_record", None), 3: ("no_null_order_id", None),
                   4: ("positive_unit_price", None), 5: (None, ["valid_status"]), 6: (None, None)}
