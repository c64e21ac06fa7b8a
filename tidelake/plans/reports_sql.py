"""Reference SQL (DuckDB dialect) for the business reports."""

from __future__ import annotations

from tidelake.plans.gold_tables_sql import FACTS
from tidelake.plans.landed_files_sql import CUSTOMERS_TO_SILVER_SQL
from tidelake.plans.silver_tables_sql import INVENTORY_SILVER, SALES_SILVER, iso_ts, strip

ORDERS_MISSING_FROM_GOLD_SQL = f"""
WITH {FACTS.strip()},
versions AS (
  SELECT {strip('order_id')} AS order_id, batch_date, record_id, amount,
    CASE WHEN corrupt_record IS NOT NULL THEN 'no_corrupt_record'
         WHEN unit_price IS NULL OR unit_price <= 0 THEN 'positive_unit_price'
         WHEN {iso_ts('order_date')} IS NULL THEN 'no_null_order_date'
         WHEN amount IS NULL OR amount <= 0 THEN 'positive_amount'
         WHEN quantity IS NULL OR quantity < 1 THEN 'fact_orders_quantity_positive' END AS rule_name,
    count(*) OVER (PARTITION BY {strip('order_id')}) AS versions,
    row_number() OVER (PARTITION BY {strip('order_id')}
                       ORDER BY batch_date DESC, {iso_ts('ingested_at')} DESC NULLS LAST, record_id DESC) AS rn
  FROM order_records WHERE order_id IS NOT NULL
)
SELECT order_id, versions, batch_date, record_id, amount, rule_name FROM versions
WHERE rn = 1 AND order_id NOT IN (SELECT order_id FROM fact_orders)"""

STOCK_REORDER_REPORT_SQL = f"""
WITH {INVENTORY_SILVER.strip()},
{SALES_SILVER.strip()},
stock AS (SELECT * FROM silver_inventory WHERE batch_date <= '2025-12-31'
          QUALIFY row_number() OVER (PARTITION BY product_id, sku ORDER BY batch_date DESC) = 1),
orders AS (SELECT * FROM silver_sales WHERE batch_date <= '2025-12-31'
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC NULLS LAST, batch_date DESC, record_id DESC) = 1)
SELECT product_id, sku, name, category, batch_date AS snapshot_date, stock_qty, reorder_level,
       coalesce((SELECT CAST(sum(quantity) AS BIGINT) FROM orders o WHERE o.product_id = s.product_id AND quantity >= 1
                 AND status IS DISTINCT FROM 'cancelled'
                 AND CAST(order_date AS DATE) BETWEEN DATE '2025-12-02' AND DATE '2025-12-31'), 0) AS units_sold
FROM stock s WHERE stock_qty <= reorder_level"""

REVENUE_BY_REGION_SQL = f"""
WITH {FACTS.strip()},
customers AS (SELECT * FROM ({CUSTOMERS_TO_SILVER_SQL.strip()})
              QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY batch_date DESC) = 1)
SELECT region, tier, sum(amount) AS total_revenue, count(DISTINCT order_id) AS order_count,
       sum(amount) / count(DISTINCT order_id) AS avg_order_value, CAST(sum(quantity) AS BIGINT) AS units_sold
FROM fact_orders LEFT JOIN customers USING (customer_id) GROUP BY region, tier"""
