"""Validation of Silver sales against other tables and other batch dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.operators import rules as R
from tidelake.operators.sinks import replace_partitions, stored
from tidelake.plans import gold as G
from tidelake.plans import jobs as J
from tidelake.plans.retail import SALES
from tidelake.plans.silver_tables import silver_inventory, silver_sales

TIER = "cross_table"


def unknown_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Product ids of the sales that the dimension lacks, NULL included. Ids are reduced to distinct ones
    first, so a product on most orders weighs no more than any other."""
    return sales.select("product_id").distinct().join(products, "product_id", "left_anti")


def repeated_orders(sales: DataFrame) -> DataFrame:
    """Orders found on more than one batch date."""
    dates = sales.groupBy("order_id").agg(F.min("batch_date").alias("first"), F.max("batch_date").alias("last"))
    return dates.where("first != last")


def cross_table_rules(products: DataFrame) -> list[R.Rule | R.FrameRule]:
    """The Gold sales rules, with products checked before the status, and repeated orders last."""
    amount, date, status = SALES.gold_rules
    return [amount, date,
            R.FrameRule("known_product", R.ERROR, ("product_id",), lambda sales: unknown_products(sales, products),
                        "Every sale needs a product of the dimension"),
            status,
            R.FrameRule("order_on_one_date", R.WARNING, ("order_id",), repeated_orders, "Order found on several batch dates")]


def cross_table_validation_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Silver sale as clean or quarantined by the Gold rules, known products and repeated orders."""
    products = G.product_source(silver_inventory(spark, data_dir)).select("product_id")
    sales, rules = R.with_table_rules(stored(silver_sales(spark, data_dir), "silver_sales"), cross_table_rules(products))
    outcome = F.when(F.col(R.POS_COL).isNull(), "clean").otherwise("quarantined")
    new_flags = F.when(F.col(R.POS_COL).isNull(), R.warning_flags(rules))
    return R.route(sales, rules).select("record_id", "batch_date", "order_id", outcome.alias("outcome"),
                                        F.col(R.RULE_COL).alias("rule_name"),
                                        R.append_flags(F.col("dq_flags"), new_flags).alias("dq_flags"))


def run_cross_table_validation(spark: SparkSession, lake: J.Lake, run_id: str = "run") -> dict[str, int]:
    """Validate the stored Silver sales of all batch dates against the newest product dimension.

    Quarantined rows (tier 'cross_table', with the rejecting rule) and one outcome per rule and batch date,
    passing rules included, replace those of the previous run. Silver itself stays. Returns the failing
    rows of each rule.
    """
    snapshots = J.read_or_empty(spark, lake.gold("dim_product"), J.PRODUCT_DDL)
    newest = snapshots.agg(F.max("snapshot_date")).first()[0]
    products = snapshots.where(F.col("snapshot_date") == F.lit(newest)).select("product_id")
    sales, rules = R.with_table_rules(J.read_silver(spark, lake, "sales"), cross_table_rules(products))
    routed = stored(R.route(sales, rules, prior_flags="dq_flags"), "cross_table")
    rejects = R.rejected_rows(routed).select(
        F.lit(SALES.name).alias("source"), F.lit(TIER).alias("tier"), "batch_date", "record_id",
        F.col(R.RULE_COL).alias("rule_name"), F.to_json(F.struct(*SALES.silver_cols)).alias("payload"), F.lit(run_id).alias("run_id"))
    per_date = routed.groupBy("batch_date").agg(F.count(R.POS_COL).alias("rejected")).collect()
    clean = [{"source": SALES.name, "batch_date": r["batch_date"], "tier": TIER} for r in per_date if not r["rejected"]]
    replace_partitions(rejects, lake.quarantine, ["source", "batch_date", "tier"], clear=clean)
    outcomes = R.outcome_counts(routed, rules, ["batch_date"]).withColumn("table_name", F.lit("cross_table_sales"))
    J.write_outcomes(R.with_passed(outcomes), lake, SALES.name, run_id)
    return {r["rule_name"]: r["n"] for r in outcomes.groupBy("rule_name").agg(F.sum("failing_count").alias("n")).collect()}
