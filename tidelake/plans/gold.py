"""Silver to Gold: Gold rules, the order facts, both dimensions and the metric tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.functions.time import utc_date
from tidelake.operators import rules as R
from tidelake.operators.dedup import desc_nulls_last, latest_per_key
from tidelake.operators.scd import scd1_replay, scd2_replay
from tidelake.plans.retail import FACT_ORDERS_CONSTRAINTS, INVENTORY, SALES

FACT_COLUMNS = ("order_id", "customer_id", "product_id", "quantity", "unit_price", "amount",
                "status", "order_date", "_date")
PRODUCT_COLUMNS = ("product_id", "sku", "name", "category", "unit_cost")


def gold_routed_sales(silver_sales: DataFrame) -> DataFrame:
    """Silver sales routed by the Gold sales rules (``_rule_name`` set on rejects)."""
    return R.route(silver_sales, SALES.gold_rules)


def fact_projection(silver_rows: DataFrame, *keep: str) -> DataFrame:
    """Silver sales projected to the fact layout: order_date becomes its UTC date, _date the batch.

    ``keep`` names extra columns carried along unchanged.
    """
    return silver_rows.select(
        "order_id", "customer_id", "product_id", F.col("quantity").cast("long"),
        F.col("unit_price").cast("double"), F.col("amount").cast("double"), "status",
        utc_date("order_date").alias("order_date"), F.col("batch_date").alias("_date"), *keep)


def facts_with_reject_reason(silver_sales: DataFrame, *keep: str) -> DataFrame:
    """Fact rows plus ``_reject``: the Gold rule or table constraint that keeps the row out.

    Gold rules see Silver values; constraints see the projected fact row. ``keep`` names extra
    columns carried along unchanged.
    """
    routed = gold_routed_sales(silver_sales).withColumnRenamed(R.RULE_COL, "_gold_rule")
    facts = fact_projection(routed, "record_id", "_gold_rule", *keep)
    constraint = R.first_violated_constraint(FACT_ORDERS_CONSTRAINTS)
    return facts.withColumn("_reject", F.coalesce(F.col("_gold_rule"), constraint)).drop("_gold_rule")


def fact_rows(silver_sales: DataFrame) -> DataFrame:
    """Order facts: Silver rows passing the Gold rules and every fact constraint."""
    return facts_with_reject_reason(silver_sales).where(F.col("_reject").isNull()).select(*FACT_COLUMNS)


def product_source(silver_inventory: DataFrame) -> DataFrame:
    """Silver inventory rows that pass the Gold inventory rules, the product dimension's input."""
    return R.clean_rows(R.route(silver_inventory, INVENTORY.gold_rules))


def product_order() -> list[Column]:
    """Inside one batch: latest last_updated, then latest ingested_at, then highest sku."""
    return [*desc_nulls_last("last_updated"), *desc_nulls_last("ingested_at"), *desc_nulls_last("sku")]


def dim_product_replay(silver_inventory: DataFrame) -> DataFrame:
    """Type 1 product dimension after applying every batch date in order."""
    src = product_source(silver_inventory)
    return scd1_replay(src, "product_id", "batch_date", product_order(), PRODUCT_COLUMNS)


def product_batch(silver_inventory_of_day: DataFrame) -> DataFrame:
    """One source row per product_id for a single batch date."""
    src = product_source(silver_inventory_of_day)
    return latest_per_key(src, ["product_id"], product_order()).select(*PRODUCT_COLUMNS)


def customer_snapshots(silver_sales: DataFrame) -> DataFrame:
    """One row per (batch date, customer): the last known order status of that batch.

    Picked by latest order_date, then latest ingested_at, then highest order_id. ``effective`` is
    the batch date at 00:00 UTC.
    """
    src = R.clean_rows(gold_routed_sales(silver_sales)).where(F.col("customer_id").isNotNull())
    order = [*desc_nulls_last("order_date"), *desc_nulls_last("ingested_at"),
             *desc_nulls_last("order_id")]
    latest = latest_per_key(src.select("batch_date", "customer_id", "order_date", "ingested_at",
                                       "order_id", "status"),
                            ["batch_date", "customer_id"], order)
    return latest.select("customer_id", F.col("status").alias("last_known_status"),
                         F.to_timestamp("batch_date").alias("effective"))


def dim_customer_replay(silver_sales: DataFrame) -> DataFrame:
    """Type 2 customer dimension after applying every batch date in order."""
    return scd2_replay(customer_snapshots(silver_sales), "customer_id", ["last_known_status"],
                       "effective")
