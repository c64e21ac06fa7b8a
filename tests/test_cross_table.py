from pyspark.sql import functions as F

from tests.test_jobs import DAYS, _records, _set
from tidelake.operators import rules as R
from tidelake.plans import cross_table as X
from tidelake.plans import jobs as J


def test_each_rule_sees_only_rows_that_passed_earlier_errors(spark):
    seen = {}

    def largest(name):
        def rule(df):
            seen[name] = sorted(r["id"] for r in df.collect())
            return df.agg(F.max("id").alias("id"))
        return rule

    rules = [R.FrameRule("first", R.ERROR, ("id",), largest("first")), R.Rule("even", R.ERROR, "id % 2 = 0"),
             R.Rule("three", R.WARNING, "id = 3"), R.FrameRule("second", R.WARNING, ("id",), largest("second")),
             R.Rule("five", R.ERROR, "id = 5"), R.FrameRule("third", R.ERROR, ("id",), largest("third"))]
    df, row_rules = R.with_table_rules(spark.range(1, 9), rules)
    assert seen == {"first": list(range(1, 9)), "second": [1, 3, 5, 7], "third": [1, 3, 7]}
    routed = R.route(df, row_rules)
    got = {r["id"]: (r[R.RULE_COL], r[R.FLAGS_COL]) for r in routed.collect()}
    assert got == {1: (None, None), 3: (None, ["three"]), 5: ("five", None), 7: ("third", None), 8: ("first", None),
                   2: ("even", None), 4: ("even", None), 6: ("even", None)}
    counts = {r["rule_name"]: r["failing_count"] for r in R.outcome_counts(routed, row_rules, []).collect()}
    assert counts == {"first": 1, "even": 3, "three": 1, "second": 1, "five": 1, "third": 1}


def test_validation_run_keeps_rejects_and_outcomes(spark, sf001, tmp_path):
    lake = J.Lake(str(tmp_path / "lake"))
    J.run_bronze_to_silver(spark, _records(spark, sf001, "order_records"), "sales", lake)
    J.run_bronze_to_silver(spark, _records(spark, sf001, "stock_records"), "inventory", lake)
    J.merge_dim_product(spark, lake, DAYS[0])

    def stored():
        rejects = spark.read.parquet(lake.quarantine).where(F.col("tier") == X.TIER)
        outcomes = spark.read.parquet(lake.dq_results).where("stage = 'cross_table'").drop("run_timestamp")
        return _set(rejects), _set(outcomes)

    counts = X.run_cross_table_validation(spark, lake)
    rejects, outcomes = stored()
    assert list(sorted(counts)) == ["known_product", "known_status", "non_negative_amount", "order_on_one_date", "valid_order_date"]
    assert counts["known_product"] == len(rejects) > 0
    dates = J.read_silver(spark, lake, "sales").select("batch_date").distinct().count()
    assert len(outcomes) == 5 * dates
    assert X.run_cross_table_validation(spark, lake) == counts and stored() == (rejects, outcomes)
