"""Gold-tier tables of the retail platform, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.text import strip_spaces
from tidelake.operators import metrics as M
from tidelake.operators import rules as R
from tidelake.operators.dedup import desc_nulls_last, latest_per_key
from tidelake.operators.joins import frequent_keys, join_by_pieces
from tidelake.operators.sinks import stored
from tidelake.plans import gold as G
from tidelake.plans import silver as S
from tidelake.plans.retail import (
    CUSTOMER_FEATURES_CONSTRAINTS,
    DAILY_REVENUE_CONSTRAINTS,
    DIM_CUSTOMER_CONSTRAINTS,
    DIM_PRODUCT_CONSTRAINTS,
    FACT_ORDERS_CONSTRAINTS,
    INVENTORY,
    SALES,
)
from tidelake.plans.silver_tables import bronze, silver_inventory, silver_sales

DEFAULT_AS_OF = "2026-01-01 00:00:00"
RESTATEMENT_DAYS = 7


def latest_batch_date(spark: SparkSession, data_dir: str) -> str | None:
    """The newest batch date of the sales records.

    Resolved once (a one-column aggregate returning one value) so that the window filters built
    from it are literals, which prune partitions and row groups at the scan; a scalar subquery
    would only filter rows after reading them.
    """
    return bronze(spark, data_dir, SALES).agg(F.max("batch_date")).first()[0]


def _window_bounds(d: str | None, days: int) -> tuple[Column, Column]:
    """[D - days + 1, D] as yyyy-MM-dd literals (NULL bounds match nothing)."""
    if d is None:
        return F.lit(None).cast("string"), F.lit(None).cast("string")
    import datetime as dt

    start = (dt.date.fromisoformat(d) - dt.timedelta(days=days - 1)).isoformat()
    return F.lit(start), F.lit(d)


def silver_sales_between(spark: SparkSession, data_dir: str, start: Column, end: Column) -> DataFrame:
    """Silver sales of batch dates in [start, end]; the date filter is applied to the raw records,
    since each batch date's Silver rows depend on that date's records only."""
    records = bronze(spark, data_dir, SALES).where(F.col("batch_date").between(start, end))
    return S.silver_rows(records, SALES)


# --- facts ----------------------------------------------------------------------------------

def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order facts from Silver sales of every batch date, after Gold rules and constraints."""
    return G.fact_rows(silver_sales(spark, data_dir))


def gold_fact_restatement(spark: SparkSession, data_dir: str,
                          processing_date: str | None = None,
                          days: int = RESTATEMENT_DAYS) -> DataFrame:
    """Fact rows of the trailing ``days`` processing dates ending at ``processing_date``
    (default: the newest batch date), rebuilt from Silver."""
    d = processing_date if processing_date is not None else latest_batch_date(spark, data_dir)
    start, end = _window_bounds(d, days)
    return G.fact_rows(silver_sales_between(spark, data_dir, start, end))


def check_constraints_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of each fact constraint over Silver rows that pass the Gold rules."""
    routed = G.gold_routed_sales(silver_sales(spark, data_dir))
    candidates = G.fact_projection(R.clean_rows(routed))
    return R.constraint_report(candidates, FACT_ORDERS_CONSTRAINTS).select(
        "constraint_name", "violations", "ok")


def _gold_outcomes(routed: DataFrame, records: DataFrame, rules) -> DataFrame:
    """Outcome of each Gold rule per batch date of the raw records, in one aggregation: the
    records contribute their dates (a date whose rows all left earlier still gets its call)."""
    ind = R.failure_indicators(rules, "_g")
    rows = routed.select("batch_date", *[c.alias(n) for n, c in ind.items()]).unionByName(
        records.select("batch_date"), allowMissingColumns=True)
    counts = rows.groupBy("batch_date").agg(
        *[F.count_if(F.coalesce(F.col(n), F.lit(False))).alias(n) for n in ind])
    out = R.with_passed(counts.select("batch_date", F.inline(R.outcome_rows(rules, "_g"))))
    return out.select("batch_date", "rule_name", "severity", "passed", "failing_count")


def dq_results_gold_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rule outcomes over Silver sales per batch date."""
    records = bronze(spark, data_dir, SALES)
    routed = G.gold_routed_sales(S.silver_rows(records, SALES))
    return _gold_outcomes(routed, records, SALES.gold_rules)


def dq_results_gold_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rule outcomes over Silver inventory per batch date."""
    records = bronze(spark, data_dir, INVENTORY)
    routed = R.route(S.silver_rows(records, INVENTORY), INVENTORY.gold_rules)
    return _gold_outcomes(routed, records, INVENTORY.gold_rules)


# --- dimensions -----------------------------------------------------------------------------

def dim_product_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension after type 1 upserts of every batch date in order."""
    return G.dim_product_replay(silver_inventory(spark, data_dir))


def dim_customer_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension with type 2 history of last known order status."""
    return G.dim_customer_replay(silver_sales(spark, data_dir))


def dim_customer_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every customer."""
    return (dim_customer_scd2(spark, data_dir).where("is_current")
            .select("customer_id", "last_known_status", "valid_from"))


def frequent_products(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Products on so many orders that joins deal them into pieces, counted on the raw records."""
    ids = bronze(spark, data_dir, SALES).select(strip_spaces("product_id").alias("product_id"))
    return frequent_keys(ids, "product_id")


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose product is NULL or missing from the product dimension."""
    facts = fact_orders(spark, data_dir)
    products = dim_product_scd1(spark, data_dir).select("product_id")
    missing = join_by_pieces(facts, products, "product_id", frequent_products(spark, data_dir), ["order_id", "_date"], "left_anti")
    return missing.select("_date", "order_id", "product_id")


# --- metrics --------------------------------------------------------------------------------

def daily_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order date: revenue, distinct orders, mean order amount and distinct customers."""
    return M.daily_revenue_summary(fact_orders(spark, data_dir)).select(
        "order_date", "total_revenue", "order_count", "avg_order_value", "distinct_customers", "_date")


def customer_features(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per customer over all history: order count, spend, mean amount, last date, products."""
    return M.customer_features(fact_orders(spark, data_dir), as_of)


def daily_revenue_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with one fact row per order across batch dates (re-sent orders count once)."""
    facts = fact_orders(spark, data_dir)
    order = [*desc_nulls_last("_date"), *desc_nulls_last("amount"), *desc_nulls_last("product_id")]
    once = latest_per_key(facts, ["order_id"], order)
    return M.daily_revenue_summary(once).select(
        "order_date", "total_revenue", "order_count", "avg_order_value", "distinct_customers", "_date")


def metric_partition_refresh(spark: SparkSession, data_dir: str,
                             processing_date: str | None = None,
                             days: int = RESTATEMENT_DAYS) -> DataFrame:
    """Daily revenue rows of the order dates touched by the restated fact window, recomputed
    over all facts of those dates."""
    d = processing_date if processing_date is not None else latest_batch_date(spark, data_dir)
    start, end = _window_bounds(d, days)
    facts = fact_orders(spark, data_dir)
    touched = facts.where(F.col("_date").between(start, end)).select("order_date").distinct()
    affected = facts.join(touched, "order_date", "left_semi")
    return M.daily_revenue_summary(affected).select(
        "order_date", "total_revenue", "order_count", "avg_order_value", "distinct_customers", "_date")


def point_in_time_features(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Rolling customer features as of each order day, from strictly earlier days."""
    return M.point_in_time_features(fact_orders(spark, data_dir), days)


def approx_daily_distinct_customers(spark: SparkSession, data_dir: str,
                                    relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per order date (mergeable, fixed-size state)."""
    facts = fact_orders(spark, data_dir)
    return facts.groupBy("order_date").agg(
        F.approx_count_distinct("customer_id", relative_error).cast("long").alias("approx_customers"))


def check_constraints_gold_tables(spark: SparkSession, data_dir: str,
                                  as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Violations of the dimension and metric table constraints, before those tables are written.

    Silver sales feed three of the tables, so they are built and stored once."""
    silver_s = stored(silver_sales(spark, data_dir), "silver_sales")
    facts = G.fact_rows(silver_s)
    reports = [
        R.constraint_report(G.dim_product_replay(silver_inventory(spark, data_dir)),
                            DIM_PRODUCT_CONSTRAINTS),
        R.constraint_report(G.dim_customer_replay(silver_s), DIM_CUSTOMER_CONSTRAINTS),
        R.constraint_report(M.daily_revenue_summary(facts), DAILY_REVENUE_CONSTRAINTS),
        R.constraint_report(M.customer_features(facts, as_of), CUSTOMER_FEATURES_CONSTRAINTS),
    ]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out.select("constraint_name", "table_name", "violations", "ok")


def tier_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows at Bronze, Silver and Gold, and the share of Bronze rows reaching each tier.

    Silver and Gold are counted in one aggregation over the Silver rows and their Gold verdicts.
    """
    st = S.stages(bronze(spark, data_dir, SALES), SALES)
    b = st.bronze.agg(F.count(F.lit(1)).alias("bronze"))
    sg = G.facts_with_reject_reason(st.silver).agg(
        F.count(F.lit(1)).alias("silver"), F.count_if(F.col("_reject").isNull()).alias("gold"))
    counts = (b.unionByName(sg, allowMissingColumns=True)
              .agg(*[F.max(c).alias(c) for c in ("bronze", "silver", "gold")]))
    tiers = F.array(*[F.struct(F.lit(t).alias("tier"), F.col(t).alias("row_count")) for t in
                      ("bronze", "silver", "gold")])
    rows = counts.select(F.col("bronze").alias("_bronze"), F.inline(tiers))
    return rows.select("tier", F.col("row_count").cast("long"),
                       F.try_divide(F.col("row_count"), F.col("_bronze")).cast("double").alias("ratio"))


def run_summary_gold(spark: SparkSession, data_dir: str, processing_date: str | None = None,
                     as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Row counts the Gold job reports: table sizes, and rows written for the fact window.

    Silver sales feed four of the counts, so they are built and stored once."""
    silver_s = stored(silver_sales(spark, data_dir), "silver_sales")
    d = processing_date if processing_date is not None else latest_batch_date(spark, data_dir)
    facts = G.fact_rows(silver_s)

    def count_of(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")

    parts = [
        count_of(G.dim_product_replay(silver_inventory(spark, data_dir)), "dim_product"),
        count_of(G.dim_customer_replay(silver_s).where("is_current"), "dim_customer"),
        count_of(facts.where(F.col("_date").between(*_window_bounds(d, RESTATEMENT_DAYS))), "fact_orders"),
        count_of(M.daily_revenue_summary(facts), "daily_revenue_summary"),
        count_of(M.customer_features(facts, as_of), "customer_features"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dim_customer_as_of(spark: SparkSession, data_dir: str,
                       as_of: str = "2025-07-01 00:00:00") -> DataFrame:
    """The customer dimension as it stood at ``as_of``: each customer's version whose half-open
    validity [valid_from, valid_to) contains the instant; customers first seen later are absent."""
    t = F.to_timestamp(F.lit(as_of))
    dim = dim_customer_scd2(spark, data_dir)
    return (dim.where((F.col("valid_from") <= t) & (t < F.col("valid_to")))
            .select("customer_id", "last_known_status", "valid_from", "valid_to"))
