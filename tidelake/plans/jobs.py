"""The daily jobs with their writes: Bronze to Silver, and Silver to Gold.

Storage is plain Parquet under one lake root; every write replaces exactly the partitions it
owns, so any job can be rerun for a date and leaves the same tables:

    <root>/silver/<source>/batch_date=D/             Silver rows
    <root>/quarantine/source=S/batch_date=D/tier=T/  rejected rows (JSON payload)
    <root>/dq_results/source=S/batch_date=D/         rule outcomes of every validation call
    <root>/gold/fact_orders/_date=D/                 order facts
    <root>/gold/dim_product/snapshot_date=D/         type 1 dimension, one snapshot per run
    <root>/gold/dim_customer/snapshot_date=D/        type 2 dimension, one snapshot per run
    <root>/gold/daily_revenue_summary/               whole-table metric
    <root>/gold/customer_features/                   whole-table metric
    <root>/gold/_table_registry/table_name=T/        one registry row per Gold table

Dimension runs read the latest earlier snapshot and write a new one, so a run never reads and
overwrites the same files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.operators import metrics as M
from tidelake.operators import rules as R
from tidelake.operators.scd import check_effective_time, scd1_merge, scd2_merge
from tidelake.operators.sinks import overwrite_table, replace_partitions, run_concurrently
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
    SourceSpec,
    source_spec,
)
from tidelake.session import checkpoint_root, use_utc

SILVER_DDL = {
    "sales": ("record_id bigint, order_id string, customer_id string, product_id string, "
              "quantity bigint, unit_price double, amount double, status string, "
              "order_date timestamp, ingested_at timestamp, dq_flags array<string>, batch_date string"),
    "inventory": ("record_id bigint, product_id string, sku string, name string, category string, "
                  "stock_qty bigint, reorder_level bigint, unit_cost double, last_updated timestamp, "
                  "ingested_at timestamp, dq_flags array<string>, batch_date string"),
}
FACT_DDL = ("order_id string, customer_id string, product_id string, quantity bigint, "
            "unit_price double, amount double, status string, order_date date, _date string")
SUMMARY_DDL = ("order_date date, total_revenue double, order_count bigint, avg_order_value double, "
               "distinct_customers bigint, _date string")
SUMMARY_DDL_COLUMNS = [p.strip().split(" ")[0] for p in SUMMARY_DDL.split(",")]
PRODUCT_DDL = "product_id string, sku string, name string, category string, unit_cost double, snapshot_date string"
CUSTOMER_DDL = ("customer_id string, last_known_status string, valid_from timestamp, valid_to timestamp, "
                "is_current boolean, snapshot_date string")
FEATURES_DDL = ("customer_id string, total_orders bigint, total_spend double, avg_order_value double, "
                "last_order_date date, distinct_products bigint, feature_refreshed_at timestamp")
REGISTRY_DDL = ("owner_team string, last_refreshed_at timestamp, row_count bigint, sla_by_utc string, "
                "description string, table_name string")

# Owner and ready-by time (UTC) of each Gold table in the registry.
GOLD_TABLES = {
    "dim_product": ("data-eng", "06:00"),
    "dim_customer": ("data-eng", "06:00"),
    "fact_orders": ("data-eng", "06:00"),
    "daily_revenue_summary": ("analytics", "07:00"),
    "customer_features": ("ml-platform", "08:00"),
}


@dataclass(frozen=True)
class Lake:
    """Paths of the lake tables under one root URI (local, HDFS or object store)."""

    root: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def silver(self, source: str) -> str:
        return self.path("silver", source)

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")

    @property
    def dq_results(self) -> str:
        return self.path("dq_results")

    def gold(self, table: str) -> str:
        return self.path("gold", table)

    @property
    def registry(self) -> str:
        return self.path("gold", "_table_registry")


def read_or_empty(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """A Parquet table with a declared schema, or an empty frame when nothing was written yet."""
    try:
        return spark.read.schema(ddl).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], ddl)


# --- Bronze to Silver -----------------------------------------------------------------------

def run_bronze_to_silver(spark: SparkSession, records: DataFrame, source: str | SourceSpec, lake: Lake,
                         batch_date: str | None = None, run_id: str = "run",
                         expected_dates: Sequence[str] = ()) -> dict[str, int]:
    """Validate, normalize, deduplicate and validate again; write Silver, quarantine and results.

    ``source`` is the name of a configured source, or a configuration. ``records`` are the source's raw records (``batch_date`` and ``record_id`` included); with
    ``batch_date`` only that date is processed (an empty batch clears it), else every date
    present and every one of ``expected_dates``, which may have no record left. Each processed
    date's Silver, quarantine and result partitions are replaced; a date without records, or whose
    rows are all rejected, ends with an empty Silver partition. Returns input, rejected,
    warned and written counts.
    """
    use_utc(spark)
    spec = source if isinstance(source, SourceSpec) else source_spec(source)
    source = spec.name
    if batch_date is not None:
        records = records.where(F.col("batch_date") == batch_date)
    st = S.stages(records, spec)
    bronze = st.bronze.persist(StorageLevel.MEMORY_AND_DISK)
    dedup = st.deduplicated.persist(StorageLevel.MEMORY_AND_DISK)
    st = S.Stages(spec, bronze, dedup)
    try:
        counts = S.stage_counts(st).collect()  # one row per date with input rows
        dates = sorted({r["batch_date"] for r in counts} | set(expected_dates) | ({batch_date} if batch_date else set()))
        written = {r["batch_date"] for r in counts if r["silver_rows"] > 0}

        def write_silver() -> None:
            clear = [{"batch_date": d} for d in dates if d not in written]
            replace_partitions(st.silver, lake.silver(source), ["batch_date"], clear=clear)

        def write_rejects() -> None:
            rejects = S.quarantine_rows(st).withColumn("run_id", F.lit(run_id))
            present = {(r["batch_date"], r["tier"]) for r in
                       rejects.select("batch_date", "tier").distinct().collect()}
            clear = [{"source": source, "batch_date": d, "tier": t}
                     for d in dates for t in ("bronze", "silver") if (d, t) not in present]
            replace_partitions(rejects, lake.quarantine, ["source", "batch_date", "tier"], clear=clear)

        def write_results() -> None:
            calls = spark.createDataFrame([(d,) for d in dates], "batch_date string")
            write_outcomes(_bronze_silver_outcomes(st, calls), lake, source, run_id)

        run_concurrently(write_silver, write_rejects, write_results)
    finally:
        bronze.unpersist()
        dedup.unpersist()
    total = {k: sum(r[k] for r in counts) for k in
             ("bronze_rows", "bronze_rejected", "silver_rejected", "silver_rows", "warning_rows")}
    return {"input": total["bronze_rows"],
            "rejected": total["bronze_rejected"] + total["silver_rejected"],
            "warned": total["warning_rows"], "written": total["silver_rows"]}


def _bronze_silver_outcomes(st: S.Stages, calls: DataFrame) -> DataFrame:
    spec = st.spec
    bronze = (R.outcomes_for_groups(st.bronze, spec.bronze_rules, calls, ["batch_date"])
              .withColumn("table_name", F.lit(f"bronze_{spec.name}")))
    if not spec.silver_rules:
        return R.with_passed(bronze)
    silver = (R.outcomes_for_groups(st.deduplicated, spec.silver_rules, calls, ["batch_date"])
              .withColumn("table_name", F.lit(f"silver_{spec.name}")))
    return R.with_passed(bronze.unionByName(silver))


def write_outcomes(outcomes: DataFrame, lake: Lake, source: str, run_id: str) -> None:
    """Store rule outcomes (one row per call and rule), replacing the outcomes of the same
    source, batch dates and tables (Bronze and Silver, Gold, or cross-table outcomes)."""
    out = outcomes.select(
        F.concat_ws("/", F.lit(run_id), "table_name", "batch_date").alias("run_id"),
        "table_name", "rule_name", "severity", "passed", "failing_count",
        F.current_timestamp().alias("run_timestamp"),
        F.lit(source).alias("source"), "batch_date",
        F.when(F.col("table_name").startswith("gold_"), F.lit("gold"))
        .when(F.col("table_name").startswith("cross_table_"), F.lit("cross_table"))
        .otherwise(F.lit("bronze_silver")).alias("stage"))
    replace_partitions(out, lake.dq_results, ["source", "batch_date", "stage"])


def read_silver(spark: SparkSession, lake: Lake, source: str) -> DataFrame:
    """Silver rows of one source as stored by the daily job, with a declared schema."""
    spec = source_spec(source)
    df = read_or_empty(spark, lake.silver(source), SILVER_DDL[source])
    return df.select(*spec.silver_cols, "dq_flags")


# --- Silver to Gold -------------------------------------------------------------------------

def _date_minus(d: str, days: int) -> str:
    return (dt.date.fromisoformat(d) - dt.timedelta(days=days)).isoformat()


def _dates(start: str, end: str) -> list[str]:
    a, b = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    return [(a + dt.timedelta(days=i)).isoformat() for i in range((b - a).days + 1)]


def window_dates(last: str, days: int) -> list[str]:
    """The ``days`` dates that end on ``last``."""
    return _dates(_date_minus(last, days - 1), last)


def restate_facts(spark: SparkSession, lake: Lake, processing_date: str, days: int = 7,
                  run_id: str = "run", keep_if_empty: bool = True) -> int:
    """Rebuild the fact rows of processing dates [D-days+1, D] from Silver; other dates stay.

    Gold rule and constraint failures go to quarantine (tier 'gold'). Empty Silver input leaves
    the fact table unchanged, or clears the window without ``keep_if_empty``. Returns the rows
    written.
    """
    start = _date_minus(processing_date, days - 1)
    silver = read_silver(spark, lake, "sales").where(
        F.col("batch_date").between(start, processing_date))
    judged = G.facts_with_reject_reason(silver).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        per_date = judged.groupBy("_date").agg(
            F.count_if(F.col("_reject").isNull()).alias("kept"),
            F.count(F.lit(1)).alias("rows")).collect()
        if not per_date and keep_if_empty:
            return 0
        facts = judged.where(F.col("_reject").isNull()).select(*G.FACT_COLUMNS)
        R.enforce(facts, FACT_ORDERS_CONSTRAINTS)
        clear = [{"_date": d} for d in _dates(start, processing_date)
                 if d not in {r["_date"] for r in per_date if r["kept"] > 0}]
        replace_partitions(facts, lake.gold("fact_orders"), ["_date"], clear=clear)
        rejects = judged.where(F.col("_reject").isNotNull()).select(
            F.lit("sales").alias("source"), F.lit("gold").alias("tier"),
            F.col("_date").alias("batch_date"), "record_id",
            F.col("_reject").alias("rule_name"),
            F.to_json(F.struct(*G.FACT_COLUMNS)).alias("payload"), F.lit(run_id).alias("run_id"))
        rejected = {r["_date"] for r in per_date if r["rows"] > r["kept"]}
        emptied = [{"source": "sales", "batch_date": d, "tier": "gold"}
                   for d in _dates(start, processing_date) if d not in rejected]
        replace_partitions(rejects, lake.quarantine, ["source", "batch_date", "tier"], clear=emptied)
        calls = spark.createDataFrame([(r["_date"],) for r in per_date], "batch_date string")
        routed = G.gold_routed_sales(silver)
        outcomes = (R.outcomes_for_groups(routed, SALES.gold_rules, calls, ["batch_date"])
                    .withColumn("table_name", F.lit("gold_sales")))
        write_outcomes(R.with_passed(outcomes), lake, "sales", run_id)
        return sum(r["kept"] for r in per_date)
    finally:
        judged.unpersist()


def _previous_snapshot(spark: SparkSession, path: str, ddl: str, before: str, until: str) -> DataFrame | None:
    """The newest dimension snapshot before a day. Days come in order: with a snapshot later than
    ``until`` in place, the day would never reach it, so it is refused."""
    table = read_or_empty(spark, path, ddl)
    newest = table.select(F.max("snapshot_date")).first()[0]
    if newest is not None and newest > until:
        raise ValueError(f"batch {before} is older than the newest snapshot {newest} of {path}")
    earlier = table.where(F.col("snapshot_date") < before)
    latest = earlier.select(F.max("snapshot_date")).first()[0]
    if latest is None:
        return None
    return earlier.where(F.col("snapshot_date") == latest).drop("snapshot_date")


def _write_snapshot(df: DataFrame, path: str, snapshot_date: str, constraints) -> int:
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        R.enforce(cached, constraints)
        rows = cached.count()
        replace_partitions(cached.withColumn("snapshot_date", F.lit(snapshot_date)), path,
                           ["snapshot_date"], clear=() if rows else [{"snapshot_date": snapshot_date}])
        return rows
    finally:
        cached.unpersist()


def merge_dim_product(spark: SparkSession, lake: Lake, batch_date: str, until: str | None = None) -> int:
    """Apply one batch date of Silver inventory to the product dimension (type 1). A restatement
    applies several days again, in order, and names the last one in ``until``."""
    day = read_silver(spark, lake, "inventory").where(F.col("batch_date") == batch_date)
    _keep_gold_inventory_outcomes(spark, lake, day, batch_date)
    prev = _previous_snapshot(spark, lake.gold("dim_product"), PRODUCT_DDL, batch_date, until or batch_date)
    merged = scd1_merge(prev, G.product_batch(day), "product_id", ["sku", "name", "category", "unit_cost"])
    return _write_snapshot(merged.select(*G.PRODUCT_COLUMNS), lake.gold("dim_product"), batch_date,
                           DIM_PRODUCT_CONSTRAINTS)


def _keep_gold_inventory_outcomes(spark: SparkSession, lake: Lake, day: DataFrame,
                                  batch_date: str, run_id: str = "run") -> None:
    """Quarantine the inventory rows the Gold rules keep out of the product dimension, and
    store the Gold rule outcomes of the day."""
    routed = R.route(day, INVENTORY.gold_rules).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejects = R.rejected_rows(routed).select(
            F.lit("inventory").alias("source"), F.lit("gold").alias("tier"), "batch_date",
            "record_id", F.col(R.RULE_COL).alias("rule_name"),
            F.to_json(F.struct(*INVENTORY.silver_cols)).alias("payload"), F.lit(run_id).alias("run_id"))
        replace_partitions(rejects, lake.quarantine, ["source", "batch_date", "tier"],
                           clear=[{"source": "inventory", "batch_date": batch_date, "tier": "gold"}]
                           if rejects.isEmpty() else ())
        calls = spark.createDataFrame([(batch_date,)], "batch_date string")
        outcomes = (R.outcomes_for_groups(routed, INVENTORY.gold_rules, calls, ["batch_date"])
                    .withColumn("table_name", F.lit("gold_inventory")))
        write_outcomes(R.with_passed(outcomes), lake, "inventory", run_id)
    finally:
        routed.unpersist()


def merge_dim_customer(spark: SparkSession, lake: Lake, batch_date: str, until: str | None = None) -> int:
    """Apply one batch date of Silver sales to the customer dimension (type 2). A restatement
    applies several days again, in order, and names the last one in ``until``. Returns the number
    of current customers."""
    day = read_silver(spark, lake, "sales").where(F.col("batch_date") == batch_date)
    prev = _previous_snapshot(spark, lake.gold("dim_customer"), CUSTOMER_DDL, batch_date, until or batch_date)
    if prev is not None:
        check_effective_time(prev, f"{batch_date} 00:00:00")
    source = G.customer_snapshots(day)
    merged = scd2_merge(prev, source, "customer_id", ["last_known_status"],
                        F.to_timestamp(F.lit(batch_date)))
    cached = merged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _write_snapshot(cached, lake.gold("dim_customer"), batch_date, DIM_CUSTOMER_CONSTRAINTS)
        return cached.where("is_current").count()
    finally:
        cached.unpersist()


def restate_revenue(spark: SparkSession, lake: Lake, processing_date: str, days: int = 7,
                    run_id: str = "run") -> int:
    """Restate the facts of a window and the daily revenue of every order date that the window
    held before or holds now, so a date that an order has left loses its revenue too. Returns the
    fact rows written."""
    start = _date_minus(processing_date, days - 1)
    window = read_or_empty(spark, lake.gold("fact_orders"), FACT_DDL).where(
        F.col("_date").between(start, processing_date))
    left = [r["order_date"] for r in window.select("order_date").distinct().collect()]  # one per calendar day
    written = restate_facts(spark, lake, processing_date, days, run_id)
    refresh_summary_dates(spark, lake, processing_date, days, left)
    return written


def refresh_summary_dates(spark: SparkSession, lake: Lake, processing_date: str, days: int = 7,
                          also: Sequence[dt.date | None] = ()) -> int:
    """Recompute only the daily revenue rows whose order dates appear in the fact window
    [D-days+1, D] or in ``also``, over all facts of those dates; rows of other dates are kept as
    stored.

    The summary is read, merged and materialized with a reliable checkpoint before it is
    rewritten, so the write never reads the files it replaces. Returns the rows recomputed.
    """
    checkpoint_root(spark)
    start = _date_minus(processing_date, days - 1)
    facts = read_or_empty(spark, lake.gold("fact_orders"), FACT_DDL)
    touched = facts.where(F.col("_date").between(start, processing_date)).select("order_date") \
        .unionByName(spark.createDataFrame([(d,) for d in also], facts.select("order_date").schema)).distinct()
    fresh = M.daily_revenue_summary(facts.join(touched, "order_date", "left_semi"))
    old = read_or_empty(spark, lake.gold("daily_revenue_summary"), SUMMARY_DDL)
    kept = old.join(touched, "order_date", "left_anti")
    merged = kept.unionByName(fresh.select(*old.columns)).checkpoint(eager=True)
    R.enforce(merged, DAILY_REVENUE_CONSTRAINTS)
    overwrite_table(merged, lake.gold("daily_revenue_summary"))
    return fresh.count()


def refresh_metrics(spark: SparkSession, lake: Lake, as_of: str) -> dict[str, int]:
    """Recompute both metric tables from all facts; constraints are checked before each write.
    With no facts at all the old tables are kept. The two tables are built as concurrent jobs."""
    facts = read_or_empty(spark, lake.gold("fact_orders"), FACT_DDL)

    def refresh(name: str, df: DataFrame, constraints) -> int:
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            n = cached.count()
            if n:
                R.enforce(cached, constraints)
                overwrite_table(cached, lake.gold(name))
            return n
        finally:
            cached.unpersist()

    summary, features = run_concurrently(
        lambda: refresh("daily_revenue_summary", M.daily_revenue_summary(facts), DAILY_REVENUE_CONSTRAINTS),
        lambda: refresh("customer_features", M.customer_features(facts, as_of), CUSTOMER_FEATURES_CONSTRAINTS))
    return {"daily_revenue_summary": summary, "customer_features": features}


def upsert_registry(spark: SparkSession, lake: Lake, table: str, row_count: int,
                    refreshed_at: str, description: str | None = None) -> None:
    """Replace one table's registry row; other tables' rows stay."""
    upsert_registry_rows(spark, lake, {table: row_count}, refreshed_at,
                         {table: description} if description else None)


def upsert_registry_rows(spark: SparkSession, lake: Lake, row_counts: dict[str, int],
                         refreshed_at: str, descriptions: dict[str, str] | None = None) -> None:
    """Replace the registry rows of the given tables in one write; other tables' rows stay."""
    stamp = dt.datetime.fromisoformat(refreshed_at)
    stamp = stamp if stamp.tzinfo else stamp.replace(tzinfo=dt.timezone.utc)
    rows = []
    for table, n in row_counts.items():
        owner, sla = GOLD_TABLES.get(table, ("unknown", None))
        text = (descriptions or {}).get(table) or f"Gold table {table}"
        rows.append((owner, stamp, int(n), sla, text, table))
    replace_partitions(spark.createDataFrame(rows, REGISTRY_DDL), lake.registry, ["table_name"])


def restate_sources(spark: SparkSession, lake: Lake, records_by_source: dict[str, DataFrame],
                    catalog: DataFrame, processing_date: str, run_id: str = "run") -> dict[str, list[str]]:
    """Rebuild each source's restatement window ending at ``processing_date``, from Silver to Gold.

    The window length per source comes from the source catalog (``restatement_days``); only those
    batch dates are rewritten, also where no record is left. Sales then restate the customer
    dimension, the facts and their daily revenue, inventory the product dimension. Customer
    features have no dates; the daily Gold job rebuilds them. Returns the dates rebuilt per source.
    """
    windows = {r["source_name"]: r["restatement_days"] for r in
               catalog.where(F.col("source_name").isin(*records_by_source))
               .select("source_name", "restatement_days").collect()}
    rebuilt = {}
    for source, records in records_by_source.items():
        n = windows.get(source)
        if not n:
            continue
        dates = _dates(_date_minus(processing_date, n - 1), processing_date)
        run_bronze_to_silver(spark, records.where(F.col("batch_date").isin(dates)), source, lake,
                             run_id=run_id, expected_dates=dates)
        merge = merge_dim_customer if source == "sales" else merge_dim_product
        for day in dates:
            merge(spark, lake, day, until=processing_date)
        if source == "sales":
            restate_revenue(spark, lake, processing_date, n, run_id)
        rebuilt[source] = dates
    return rebuilt


def register_gold_views(spark: SparkSession, lake: Lake) -> list[str]:
    """Expose the Gold tables (current dimension snapshots) and serving views to SQL as
    temporary views; safe to call repeatedly."""
    names = []
    facts = read_or_empty(spark, lake.gold("fact_orders"), FACT_DDL)
    tables = {
        "fact_orders": facts,
        "daily_revenue_summary": read_or_empty(spark, lake.gold("daily_revenue_summary"), SUMMARY_DDL),
        "customer_features": read_or_empty(spark, lake.gold("customer_features"), FEATURES_DDL),
    }
    for name, path, ddl in (("dim_product", lake.gold("dim_product"), PRODUCT_DDL),
                            ("dim_customer", lake.gold("dim_customer"), CUSTOMER_DDL)):
        snap = read_or_empty(spark, path, ddl)
        latest = snap.agg(F.max("snapshot_date")).first()[0]
        tables[name] = snap.where(F.col("snapshot_date") == F.lit(latest)).drop("snapshot_date")
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
        names.append(name)
    views = {
        "v_fact_orders": """
            SELECT f.*, d.sku AS product_sku, d.name AS product_name, d.category AS product_category
            FROM fact_orders f LEFT JOIN dim_product d ON f.product_id = d.product_id
            WHERE f.order_date IS NOT NULL""",
        "v_dim_customer_current": """
            SELECT customer_id, last_known_status, valid_from FROM dim_customer WHERE is_current""",
        "v_customer_features": """
            SELECT c.customer_id, c.total_orders, c.total_spend, c.avg_order_value, c.last_order_date,
                   c.distinct_products, d.last_known_status AS current_status
            FROM customer_features c LEFT JOIN v_dim_customer_current d ON c.customer_id = d.customer_id""",
        "v_daily_revenue_summary": """
            SELECT order_date, total_revenue, order_count, avg_order_value, distinct_customers,
                   avg(total_revenue) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
                     AS revenue_7d_avg
            FROM daily_revenue_summary""",
    }
    for name, sql in views.items():
        spark.sql(sql).createOrReplaceTempView(name)
        names.append(name)
    return names


def run_silver_to_gold(spark: SparkSession, lake: Lake, processing_date: str, as_of: str,
                       days: int = 7, run_id: str = "run") -> dict[str, int]:
    """The daily Gold job for processing date D: dimensions from day D, facts restated over the
    trailing window, metrics over all facts, and registry rows with table sizes."""
    use_utc(spark)
    # independent outputs (distinct tables, or distinct partitions of the shared quarantine and
    # results tables, each written through its own staging folder) run as concurrent jobs
    products, customers, facts = run_concurrently(
        lambda: merge_dim_product(spark, lake, processing_date),
        lambda: merge_dim_customer(spark, lake, processing_date),
        lambda: restate_facts(spark, lake, processing_date, days, run_id))
    summary = {"dim_product": products, "dim_customer": customers, "fact_orders": facts}
    summary.update(refresh_metrics(spark, lake, as_of))
    fact_size = read_or_empty(spark, lake.gold("fact_orders"), FACT_DDL).count()
    sizes = {t: (fact_size if t == "fact_orders" else n) for t, n in summary.items()}
    upsert_registry_rows(spark, lake, sizes, as_of)
    return summary

