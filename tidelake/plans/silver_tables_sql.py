"""Reference SQL (DuckDB dialect) for the Silver-tier tables, used to test the Spark plans.

Each constant computes one table from the landed tables, registered as views under their own
names. The statements deliberately take other routes than the Spark code where they can
(``row_number`` windows instead of ``max_by`` aggregation, explicit offset arithmetic instead of
zone-aware casts), so agreement is evidence rather than repetition.
"""

from __future__ import annotations

KNOWN = "('pending', 'processing', 'shipped', 'delivered', 'cancelled')"

_ISO = r"\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?"
_OFFSET = r"[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?([+-])(\d{2}):?(\d{2})$"


def iso_ts(col: str) -> str:
    """SQL turning ISO 8601 text into a naive UTC timestamp (NULL for anything else)."""
    local = f"try_cast(regexp_replace({col}, '(Z|[+-]\\d{{2}}:?\\d{{2}})$', '') AS TIMESTAMP)"
    offset_min = (
        f"(CASE regexp_extract({col}, '{_OFFSET}', 3) WHEN '-' THEN -1 ELSE 1 END) * "
        f"(CAST(regexp_extract({col}, '{_OFFSET}', 4) AS INTEGER) * 60 + "
        f"CAST(regexp_extract({col}, '{_OFFSET}', 5) AS INTEGER))"
    )
    return (
        f"(CASE WHEN regexp_full_match({col}, '{_ISO}') THEN "
        f"CASE WHEN regexp_matches({col}, '{_OFFSET}') THEN {local} - to_minutes({offset_min}) "
        f"ELSE {local} END END)"
    )


def strip(col: str) -> str:
    return f"trim({col}, ' ')"


SALES_BRONZE_ROUTED = f"""
sales_bronze AS (
  SELECT *,
    CASE WHEN corrupt_record IS NOT NULL THEN 1
         WHEN order_id IS NULL THEN 2
         WHEN unit_price IS NULL OR unit_price <= 0 THEN 3 END AS err_pos,
    CASE WHEN status NOT IN {KNOWN} THEN true ELSE false END AS w_status
  FROM order_records
)"""

SALES_DEDUP = f"""
sales_norm AS (
  SELECT record_id, {strip('order_id')} AS order_id, {strip('customer_id')} AS customer_id,
         {strip('product_id')} AS product_id, quantity, unit_price, amount,
         lower({strip('status')}) AS status,
         {iso_ts('order_date')} AS order_date, {iso_ts('ingested_at')} AS ingested_at,
         batch_date, w_status
  FROM sales_bronze WHERE err_pos IS NULL
),
sales_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY batch_date, order_id
                               ORDER BY ingested_at DESC NULLS LAST, record_id DESC) AS rn,
         count(*) OVER (PARTITION BY batch_date, order_id) AS versions
  FROM sales_norm
),
sales_latest AS (
  SELECT *,
    CASE WHEN order_date IS NULL THEN 1
         WHEN amount IS NULL OR amount <= 0 THEN 2 END AS s_err_pos,
    CASE WHEN quantity IS NULL OR quantity < 1 THEN true ELSE false END AS w_qty
  FROM sales_ranked WHERE rn = 1
)"""

SALES_SILVER = f"""
{SALES_BRONZE_ROUTED},
{SALES_DEDUP.strip()},
silver_sales AS (
  SELECT record_id, order_id, customer_id, product_id, quantity, unit_price, amount, status,
         order_date, ingested_at, batch_date,
         CASE WHEN w_status AND w_qty THEN ['valid_status', 'quantity_at_least_one']
              WHEN w_status THEN ['valid_status']
              WHEN w_qty THEN ['quantity_at_least_one'] END AS dq_flags
  FROM sales_latest WHERE s_err_pos IS NULL
)"""

INVENTORY_BRONZE_ROUTED = """
inv_bronze AS (
  SELECT *,
    CASE WHEN corrupt_record IS NOT NULL THEN 1
         WHEN product_id IS NULL THEN 2
         WHEN stock_qty < 0 THEN 3 END AS err_pos,
    CASE WHEN category IS NULL OR trim(category, ' ') = 'UNKNOWN' THEN true ELSE false END AS w_cat
  FROM stock_records
)"""

INVENTORY_DEDUP = f"""
inv_norm AS (
  SELECT record_id, {strip('product_id')} AS product_id, {strip('sku')} AS sku,
         {strip('name')} AS name, {strip('category')} AS category, stock_qty, reorder_level,
         unit_cost, {iso_ts('last_updated')} AS last_updated, {iso_ts('ingested_at')} AS ingested_at,
         batch_date, w_cat
  FROM inv_bronze WHERE err_pos IS NULL
),
inv_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY batch_date, product_id, sku
                               ORDER BY ingested_at DESC NULLS LAST, record_id DESC) AS rn
  FROM inv_norm
),
inv_latest AS (
  SELECT *,
    CASE WHEN sku IS NULL OR trim(sku, ' ') = '' THEN 1
         WHEN unit_cost IS NULL OR unit_cost <= 0 THEN 2 END AS s_err_pos,
    CASE WHEN reorder_level IS NULL OR reorder_level < 0 THEN true ELSE false END AS w_reorder
  FROM inv_ranked WHERE rn = 1
)"""

INVENTORY_SILVER = f"""
{INVENTORY_BRONZE_ROUTED},
{INVENTORY_DEDUP.strip()},
silver_inventory AS (
  SELECT record_id, product_id, sku, name, category, stock_qty, reorder_level, unit_cost,
         last_updated, ingested_at, batch_date,
         CASE WHEN w_cat AND w_reorder THEN ['valid_category', 'reorder_level_positive']
              WHEN w_cat THEN ['valid_category']
              WHEN w_reorder THEN ['reorder_level_positive'] END AS dq_flags
  FROM inv_latest WHERE s_err_pos IS NULL
)"""

NORMALIZE_SALES_SQL = f"""
SELECT record_id, {strip('order_id')} AS order_id, {strip('customer_id')} AS customer_id,
       {strip('product_id')} AS product_id, lower({strip('status')}) AS status,
       {iso_ts('order_date')} AS order_date, {iso_ts('ingested_at')} AS ingested_at, batch_date
FROM order_records"""

NORMALIZE_INVENTORY_SQL = f"""
SELECT record_id, {strip('product_id')} AS product_id, {strip('sku')} AS sku, {strip('name')} AS name,
       {strip('category')} AS category, {iso_ts('last_updated')} AS last_updated,
       {iso_ts('ingested_at')} AS ingested_at, batch_date
FROM stock_records"""

ENUM_MAPPING_STATUS_SQL = f"""
SELECT record_id, status AS status_raw,
       CASE lower({strip('status')}) WHEN 'confirmed' THEN 'processing' WHEN 'on-hold' THEN 'pending'
            ELSE lower({strip('status')}) END AS status
FROM order_records"""

DEDUP_LATEST_SALES_SQL = f"""
WITH n AS (
  SELECT record_id, {strip('order_id')} AS order_id, {iso_ts('ingested_at')} AS ingested_at, batch_date
  FROM order_records WHERE corrupt_record IS NULL AND order_id IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY batch_date, order_id
                               ORDER BY ingested_at DESC NULLS LAST, record_id DESC) AS rn,
         count(*) OVER (PARTITION BY batch_date, order_id) AS versions
  FROM n
)
SELECT batch_date, order_id, record_id, versions FROM r WHERE rn = 1"""

DEDUP_LATEST_INVENTORY_SQL = f"""
WITH n AS (
  SELECT record_id, {strip('product_id')} AS product_id, {strip('sku')} AS sku,
         {iso_ts('ingested_at')} AS ingested_at, batch_date
  FROM stock_records WHERE corrupt_record IS NULL AND product_id IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY batch_date, product_id, sku
                               ORDER BY ingested_at DESC NULLS LAST, record_id DESC) AS rn,
         count(*) OVER (PARTITION BY batch_date, product_id, sku) AS versions
  FROM n
)
SELECT batch_date, product_id, sku, record_id, versions FROM r WHERE rn = 1"""

BRONZE_TO_SILVER_SALES_SQL = f"WITH {SALES_SILVER.strip()}\nSELECT * FROM silver_sales"

BRONZE_TO_SILVER_INVENTORY_SQL = f"WITH {INVENTORY_SILVER.strip()}\nSELECT * FROM silver_inventory"

DQ_ROUTE_BRONZE_SALES_SQL = f"""
WITH {SALES_BRONZE_ROUTED.strip()}
SELECT record_id, batch_date,
       CASE WHEN err_pos IS NULL THEN 'clean' ELSE 'quarantined' END AS outcome,
       CASE err_pos WHEN 1 THEN 'no_corrupt_record' WHEN 2 THEN 'no_null_order_id'
                    WHEN 3 THEN 'positive_unit_price' END AS rule_name,
       CASE WHEN err_pos IS NULL AND w_status THEN ['valid_status'] END AS dq_flags
FROM sales_bronze"""

DQ_ROUTE_BRONZE_INVENTORY_SQL = f"""
WITH {INVENTORY_BRONZE_ROUTED.strip()}
SELECT record_id, batch_date,
       CASE WHEN err_pos IS NULL THEN 'clean' ELSE 'quarantined' END AS outcome,
       CASE err_pos WHEN 1 THEN 'no_corrupt_record' WHEN 2 THEN 'no_null_product_id'
                    WHEN 3 THEN 'non_negative_stock_qty' END AS rule_name,
       CASE WHEN err_pos IS NULL AND w_cat THEN ['valid_category'] END AS dq_flags
FROM inv_bronze"""

AMOUNT_RANGE_RULE_SQL = """
SELECT record_id, batch_date, amount FROM order_records
WHERE corrupt_record IS NULL AND order_id IS NOT NULL
  AND NOT (unit_price IS NULL OR unit_price <= 0)
  AND (amount < 0 OR amount > 1000000)"""

ROW_HASH_SALES_SQL = f"""
WITH {SALES_SILVER.strip()}
SELECT batch_date, order_id, sha256(order_id) AS row_hash FROM silver_sales"""

CROSS_DAY_DEDUP_SALES_SQL = f"""
WITH {SALES_SILVER.strip()},
r AS (
  SELECT *, row_number() OVER (PARTITION BY order_id
             ORDER BY ingested_at DESC NULLS LAST, batch_date DESC, record_id DESC) AS rn,
         count(DISTINCT batch_date) OVER (PARTITION BY order_id) AS batch_dates
  FROM silver_sales
)
SELECT order_id, batch_date, record_id, customer_id, amount, status, batch_dates FROM r WHERE rn = 1"""

RUN_SUMMARY_SALES_SQL = f"""
WITH {SALES_BRONZE_ROUTED.strip()},
{SALES_DEDUP.strip()},
b AS (SELECT batch_date, count(*) AS bronze_rows, count(err_pos) AS bronze_rejected
      FROM sales_bronze GROUP BY batch_date),
s AS (SELECT batch_date, count(*) AS deduplicated_rows, count(s_err_pos) AS silver_rejected,
             count(*) - count(s_err_pos) AS silver_rows,
             count(*) FILTER (WHERE s_err_pos IS NULL AND (w_status OR w_qty)) AS warning_rows
      FROM sales_latest GROUP BY batch_date)
SELECT b.batch_date, bronze_rows, bronze_rejected, coalesce(deduplicated_rows, 0) AS deduplicated_rows,
       coalesce(silver_rejected, 0) AS silver_rejected, coalesce(silver_rows, 0) AS silver_rows,
       coalesce(warning_rows, 0) AS warning_rows
FROM b LEFT JOIN s USING (batch_date)"""

DQ_ERROR_RATE_SQL = f"""
WITH {SALES_BRONZE_ROUTED.strip()},
{SALES_DEDUP.strip()},
{INVENTORY_BRONZE_ROUTED.strip()},
{INVENTORY_DEDUP.strip()},
counts AS (
  SELECT 'sales' AS source, batch_date, count(*) AS input_rows, count(err_pos) AS rej
  FROM sales_bronze GROUP BY batch_date
  UNION ALL
  SELECT 'inventory', batch_date, count(*), count(err_pos) FROM inv_bronze GROUP BY batch_date
), srej AS (
  SELECT 'sales' AS source, batch_date, count(s_err_pos) AS rej FROM sales_latest GROUP BY batch_date
  UNION ALL
  SELECT 'inventory', batch_date, count(s_err_pos) FROM inv_latest GROUP BY batch_date
), t AS (
  SELECT c.source, c.batch_date, c.input_rows, c.rej + coalesce(s.rej, 0) AS rejected_rows
  FROM counts c LEFT JOIN srej s USING (source, batch_date)
)
SELECT source, batch_date, input_rows, rejected_rows, 100.0 * rejected_rows / input_rows AS error_rate
FROM t WHERE 100.0 * rejected_rows / input_rows > 5"""

LATE_ARRIVAL_PROFILE_SQL = f"""
WITH {SALES_SILVER.strip()},
p AS (SELECT CAST(date_diff('day', CAST(order_date AS DATE), CAST(batch_date AS DATE)) AS INTEGER)
               AS lateness_days, count(*) AS rows
      FROM silver_sales GROUP BY 1),
n AS (SELECT restatement_days FROM source_catalog WHERE source_name = 'sales')
SELECT lateness_days, rows, (lateness_days >= 0 AND lateness_days < n.restatement_days) AS within_window
FROM p LEFT JOIN n ON true"""

PER_SOURCE_RESTATEMENT_SQL = f"""
WITH {SALES_SILVER.strip()},
{INVENTORY_SILVER.strip()},
days AS (
  SELECT source_name AS source,
         strftime(CAST(d AS DATE), '%Y-%m-%d') AS batch_date
  FROM source_catalog,
       generate_series(DATE '2025-12-31' - (restatement_days - 1) * INTERVAL 1 DAY,
                       DATE '2025-12-31', INTERVAL 1 DAY) g(d)
  WHERE source_name IN ('sales', 'inventory')
), counts AS (
  SELECT 'sales' AS source, batch_date, count(*) AS n FROM silver_sales GROUP BY batch_date
  UNION ALL
  SELECT 'inventory', batch_date, count(*) FROM silver_inventory GROUP BY batch_date
)
SELECT days.source, days.batch_date, coalesce(counts.n, 0) AS silver_rows
FROM days LEFT JOIN counts USING (source, batch_date)"""

QUARANTINE_KEYS_SQL = f"""
WITH {SALES_BRONZE_ROUTED.strip()},
{SALES_DEDUP.strip()},
{INVENTORY_BRONZE_ROUTED.strip()},
{INVENTORY_DEDUP.strip()}
SELECT 'sales' AS source, 'bronze' AS tier, batch_date, record_id,
       CASE err_pos WHEN 1 THEN 'no_corrupt_record' WHEN 2 THEN 'no_null_order_id'
                    ELSE 'positive_unit_price' END AS rule_name
FROM sales_bronze WHERE err_pos IS NOT NULL
UNION ALL
SELECT 'sales', 'silver', batch_date, record_id,
       CASE s_err_pos WHEN 1 THEN 'no_null_order_date' ELSE 'positive_amount' END
FROM sales_latest WHERE s_err_pos IS NOT NULL
UNION ALL
SELECT 'inventory', 'bronze', batch_date, record_id,
       CASE err_pos WHEN 1 THEN 'no_corrupt_record' WHEN 2 THEN 'no_null_product_id'
                    ELSE 'non_negative_stock_qty' END
FROM inv_bronze WHERE err_pos IS NOT NULL
UNION ALL
SELECT 'inventory', 'silver', batch_date, record_id,
       CASE s_err_pos WHEN 1 THEN 'no_null_sku' ELSE 'positive_unit_cost' END
FROM inv_latest WHERE s_err_pos IS NOT NULL"""


def _outcome_rows(table: str, source_cte: str, rules: list[tuple[str, str, str]]) -> str:
    """Rule outcome rows for one tier: rules are (name, severity, failing-count expression)."""
    parts = []
    for name, sev, expr in rules:
        parts.append(
            f"SELECT '{table}' AS table_name, d.batch_date, '{name}' AS rule_name, '{sev}' AS severity, "
            f"coalesce((SELECT {expr} FROM {source_cte} x WHERE x.batch_date = d.batch_date), 0) "
            f"AS failing_count FROM dates d")
    return "\nUNION ALL\n".join(parts)


DQ_RESULTS_ALL_TIERS_SQL = f"""
WITH {SALES_BRONZE_ROUTED.strip()},
{SALES_DEDUP.strip()},
{INVENTORY_BRONZE_ROUTED.strip()},
{INVENTORY_DEDUP.strip()},
sales_dates AS (SELECT DISTINCT batch_date FROM order_records),
inv_dates AS (SELECT DISTINCT batch_date FROM stock_records),
o AS (
  {_outcome_rows('bronze_sales', 'sales_bronze', [
      ('no_corrupt_record', 'ERROR', 'count(*) FILTER (WHERE err_pos = 1)'),
      ('no_null_order_id', 'ERROR', 'count(*) FILTER (WHERE err_pos = 2)'),
      ('positive_unit_price', 'ERROR', 'count(*) FILTER (WHERE err_pos = 3)'),
      ('valid_status', 'WARNING', 'count(*) FILTER (WHERE err_pos IS NULL AND w_status)'),
  ]).replace('FROM dates d', 'FROM sales_dates d')}
  UNION ALL
  {_outcome_rows('silver_sales', 'sales_latest', [
      ('no_null_order_date', 'ERROR', 'count(*) FILTER (WHERE s_err_pos = 1)'),
      ('positive_amount', 'ERROR', 'count(*) FILTER (WHERE s_err_pos = 2)'),
      ('quantity_at_least_one', 'WARNING', 'count(*) FILTER (WHERE s_err_pos IS NULL AND w_qty)'),
  ]).replace('FROM dates d', 'FROM sales_dates d')}
  UNION ALL
  {_outcome_rows('bronze_inventory', 'inv_bronze', [
      ('no_corrupt_record', 'ERROR', 'count(*) FILTER (WHERE err_pos = 1)'),
      ('no_null_product_id', 'ERROR', 'count(*) FILTER (WHERE err_pos = 2)'),
      ('non_negative_stock_qty', 'ERROR', 'count(*) FILTER (WHERE err_pos = 3)'),
      ('valid_category', 'WARNING', 'count(*) FILTER (WHERE err_pos IS NULL AND w_cat)'),
  ]).replace('FROM dates d', 'FROM inv_dates d')}
  UNION ALL
  {_outcome_rows('silver_inventory', 'inv_latest', [
      ('no_null_sku', 'ERROR', 'count(*) FILTER (WHERE s_err_pos = 1)'),
      ('positive_unit_cost', 'ERROR', 'count(*) FILTER (WHERE s_err_pos = 2)'),
      ('reorder_level_positive', 'WARNING', 'count(*) FILTER (WHERE s_err_pos IS NULL AND w_reorder)'),
  ]).replace('FROM dates d', 'FROM inv_dates d')}
)
SELECT table_name || '/' || batch_date AS run_id, table_name, batch_date, rule_name, severity,
       failing_count = 0 AS passed, CAST(failing_count AS BIGINT) AS failing_count
FROM o"""

QUARANTINE_BY_RULE_DAILY_SQL = f"""
WITH q AS ({QUARANTINE_KEYS_SQL.strip()})
SELECT source, tier, batch_date, rule_name, count(*) AS rejected_rows
FROM q GROUP BY source, tier, batch_date, rule_name"""
