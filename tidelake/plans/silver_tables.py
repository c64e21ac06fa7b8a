"""Silver-tier tables of the retail platform, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.text import strip_spaces
from tidelake.functions.time import utc_date
from tidelake.operators import rules as R
from tidelake.operators.dedup import desc_nulls_last, latest_per_key
from tidelake.operators.normalize import map_values
from tidelake.plans import silver as S
from tidelake.plans.retail import DEFAULT_STATUS_MAPPING, INVENTORY, SALES, SourceSpec
from tidelake.session import use_utc
from tidelake.sources.tables import read_table


def bronze(spark: SparkSession, data_dir: str, spec: SourceSpec) -> DataFrame:
    """The raw records of a source from the data folder (session pinned to UTC)."""
    use_utc(spark)
    return read_table(spark, data_dir, spec.bronze_table)


def sales_stages(spark: SparkSession, data_dir: str) -> S.Stages:
    """The Bronze-to-Silver funnel of the sales records."""
    return S.stages(bronze(spark, data_dir, SALES), SALES)


def inventory_stages(spark: SparkSession, data_dir: str) -> S.Stages:
    """The Bronze-to-Silver funnel of the stock records."""
    return S.stages(bronze(spark, data_dir, INVENTORY), INVENTORY)


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver sales over every batch date."""
    return sales_stages(spark, data_dir).silver


def silver_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver inventory over every batch date."""
    return inventory_stages(spark, data_dir).silver


# --- normalization -------------------------------------------------------------------------

def normalize_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order record with trimmed ids and status, lower-cased status and parsed UTC times."""
    df = S.normalize(bronze(spark, data_dir, SALES), SALES)
    return df.select("record_id", "order_id", "customer_id", "product_id", "status",
                     "order_date", "ingested_at", "batch_date")


def normalize_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stock record with trimmed identifying text (case kept) and parsed UTC times."""
    df = S.normalize(bronze(spark, data_dir, INVENTORY), INVENTORY)
    return df.select("record_id", "product_id", "sku", "name", "category",
                     "last_updated", "ingested_at", "batch_date")


def enum_mapping_status(spark: SparkSession, data_dir: str,
                        mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Order status normalized (trimmed, lower-cased) and mapped onto the known set."""
    m = DEFAULT_STATUS_MAPPING if mapping is None else mapping
    df = bronze(spark, data_dir, SALES)
    return df.select("record_id", F.col("status").alias("status_raw"),
                     map_values(F.lower(strip_spaces("status")), m).alias("status"))


# --- deduplication --------------------------------------------------------------------------

def dedup_latest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winner and version count of each (batch_date, order_id) among readable, keyed records."""
    df = S.normalize(bronze(spark, data_dir, SALES), SALES)
    df = df.where(F.col("order_id").isNotNull() & F.col("corrupt_record").isNull())
    out = S.deduplicate(df.select("record_id", "order_id", "ingested_at", "batch_date"), SALES,
                        versions_col="versions")
    return out.select("batch_date", "order_id", "record_id", "versions")


def dedup_latest_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winner and version count of each (batch_date, product_id, sku) among readable records."""
    df = S.normalize(bronze(spark, data_dir, INVENTORY), INVENTORY)
    df = df.where(F.col("product_id").isNotNull() & F.col("corrupt_record").isNull())
    out = S.deduplicate(df.select("record_id", "product_id", "sku", "ingested_at", "batch_date"),
                        INVENTORY, versions_col="versions")
    return out.select("batch_date", "product_id", "sku", "record_id", "versions")


def cross_day_dedup_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Silver version per order across batch dates, with the number of dates it appeared on.

    Silver holds an order once per batch date, so its rows are its dates.
    """
    silver = silver_sales(spark, data_dir).select(
        "order_id", "batch_date", "record_id", "customer_id", "amount", "status", "ingested_at")
    order = [*desc_nulls_last("ingested_at"), F.col("batch_date"), F.col("record_id")]
    winners = latest_per_key(silver, ["order_id"], order, versions_col="batch_dates")
    return winners.select("order_id", "batch_date", "record_id", "customer_id", "amount", "status", "batch_dates")


# --- rule routing and outcomes -------------------------------------------------------------

def _route_report(spec: SourceSpec, df: DataFrame) -> DataFrame:
    routed = R.route(df, spec.bronze_rules)
    return routed.select(
        "record_id", "batch_date",
        F.when(F.col(R.POS_COL).isNull(), F.lit("clean")).otherwise(F.lit("quarantined"))
        .alias("outcome"),
        F.col(R.RULE_COL).alias("rule_name"), F.col(R.FLAGS_COL).alias("dq_flags"))


def dq_route_bronze_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze order record routed to clean or quarantine by the ordered Bronze rules."""
    return _route_report(SALES, bronze(spark, data_dir, SALES))


def dq_route_bronze_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze stock record routed to clean or quarantine by the ordered Bronze rules."""
    return _route_report(INVENTORY, bronze(spark, data_dir, INVENTORY))


def dq_results_all_tiers(spark: SparkSession, data_dir: str, run_token: str | None = None) -> DataFrame:
    """Outcome of every rule per tier, source and batch date of both daily jobs."""
    parts = []
    for spec in (SALES, INVENTORY):
        records = bronze(spark, data_dir, spec)
        parts.append(S.rule_outcomes(S.stages(records, spec), records))
    out = parts[0].unionByName(parts[1])
    parts_of_id = [F.lit(run_token)] if run_token else []
    run_id = F.concat_ws("/", *parts_of_id, F.col("table_name"), F.col("batch_date"))
    return out.select(run_id.alias("run_id"), "table_name", "batch_date", "rule_name", "severity",
                      "passed", "failing_count")


def quarantine_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows of both sources and both tiers with the rejecting rule and a JSON payload."""
    return sales_quarantine(spark, data_dir).unionByName(inventory_quarantine(spark, data_dir))


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected sales rows of both tiers."""
    return S.quarantine_rows(sales_stages(spark, data_dir))


def inventory_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected stock rows of both tiers."""
    return S.quarantine_rows(inventory_stages(spark, data_dir))


def amount_range_rule(spark: SparkSession, data_dir: str, low: float = 0.0,
                      high: float = 1_000_000.0) -> DataFrame:
    """Records passing the Bronze ERROR rules whose amount lies outside [low, high]."""
    routed = R.route(bronze(spark, data_dir, SALES), SALES.bronze_rules)
    rule = R.Rule("amount_in_range", R.ERROR, f"amount < {low!r} OR amount > {high!r}")
    return (R.clean_rows(routed).where(rule.condition())
            .select("record_id", "batch_date", "amount"))


# --- jobs -----------------------------------------------------------------------------------

def bronze_to_silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver sales over every batch date: validated, normalized, latest version per order."""
    return silver_sales(spark, data_dir)


def bronze_to_silver_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver inventory over every batch date: latest snapshot per (product_id, sku)."""
    return silver_inventory(spark, data_dir)


def run_summary_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch date, the row count of each stage of the sales job."""
    return S.stage_counts(sales_stages(spark, data_dir))


def dq_error_rate(spark: SparkSession, data_dir: str, threshold_pct: float = 5.0) -> DataFrame:
    """Source and batch dates whose ERROR-rejected share of input rows exceeds the threshold."""
    parts = []
    for st in (sales_stages(spark, data_dir), inventory_stages(spark, data_dir)):
        c = S.stage_counts(st)
        parts.append(c.select(
            F.lit(st.spec.name).alias("source"), "batch_date",
            F.col("bronze_rows").alias("input_rows"),
            (F.col("bronze_rejected") + F.col("silver_rejected")).alias("rejected_rows")))
    out = parts[0].unionByName(parts[1])
    out = out.withColumn("error_rate", F.try_divide(F.lit(100.0) * F.col("rejected_rows"), F.col("input_rows")))
    return out.where(F.col("error_rate") > F.lit(threshold_pct))


def row_hash_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """SHA-256 of the business key of every Silver sales row."""
    return silver_sales(spark, data_dir).select(
        "batch_date", "order_id", F.sha2(F.col("order_id"), 256).alias("row_hash"))


def _restatement_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_catalog").select(
        F.col("source_name"), F.col("restatement_days"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver sales rows per lateness (batch date minus order date, in days), against the window."""
    silver = silver_sales(spark, data_dir)
    lateness = F.datediff(F.to_date("batch_date"), utc_date("order_date")).cast("int")
    profile = (silver.groupBy(lateness.alias("lateness_days"))
               .agg(F.count(F.lit(1)).alias("rows"))
               .withColumn("source_name", F.lit("sales")))
    window = _restatement_days(spark, data_dir)
    return (profile.join(window, "source_name", "left")
            .select("lateness_days", "rows",
                    ((F.col("lateness_days") >= 0)
                     & (F.col("lateness_days") < F.col("restatement_days"))).alias("within_window")))


def per_source_restatement(spark: SparkSession, data_dir: str,
                           processing_date: str = "2025-12-31") -> DataFrame:
    """Per source, each batch date its restatement window must rebuild, with its Silver rows.

    The window lengths are read first, one per source, so that only the records of those dates are scanned.
    """
    last = date.fromisoformat(processing_date)
    specs = {spec.name: spec for spec in (SALES, INVENTORY)}
    lengths = _restatement_days(spark, data_dir).where(F.col("source_name").isin(*specs) & (F.col("restatement_days") > 0)) \
        .groupBy("source_name").agg(F.max("restatement_days").alias("days")).collect()
    dates, counts = [], []
    for name, days in lengths:
        window = [(last - timedelta(days=i)).isoformat() for i in range(days)]
        dates += [(name, day) for day in window]
        records = bronze(spark, data_dir, specs[name]).where(F.col("batch_date").between(window[-1], window[0]))
        counts.append(S.silver_rows(records, specs[name]).select(F.lit(name).alias("source"), "batch_date"))
    due = spark.createDataFrame(dates, "source string, batch_date string").withColumn("silver_rows", F.lit(0))
    rows = reduce(DataFrame.unionByName, [c.withColumn("silver_rows", F.lit(1)) for c in counts], due)
    return rows.groupBy("source", "batch_date").agg(F.sum("silver_rows").alias("silver_rows"))


def quarantine_by_rule_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per source, tier, rule and batch date, for the data quality dashboard."""
    return (quarantine_sink(spark, data_dir)
            .groupBy("source", "tier", "batch_date", "rule_name")
            .agg(F.count(F.lit(1)).alias("rejected_rows")))
