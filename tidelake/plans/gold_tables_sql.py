"""Reference SQL (DuckDB dialect) for the Gold-tier tables, used to test the Spark plans.

Money is checked in integer cents with half-up rounding; point-in-time features use a plain
self-join over the whole history instead of event windows.
"""

from __future__ import annotations

from tidelake.plans.silver_tables_sql import INVENTORY_SILVER, KNOWN, SALES_SILVER

FACTS = f"""
{SALES_SILVER.strip()},
fact_orders AS (
  SELECT order_id, customer_id, product_id, quantity, unit_price, amount, status,
         CAST(order_date AS DATE) AS order_date, batch_date AS _date
  FROM silver_sales
  WHERE NOT (amount IS NULL OR amount < 0) AND order_date IS NOT NULL
    AND quantity IS NOT NULL AND quantity >= 1
)"""

PRODUCTS = f"""
{INVENTORY_SILVER.strip()},
product_src AS (
  SELECT * FROM silver_inventory
  WHERE NOT coalesce(unit_cost IS NULL OR unit_cost < 0, false)
    AND NOT coalesce(sku IS NULL OR trim(sku, ' ') = '', false)
),
dim_product AS (
  SELECT product_id, sku, name, category, unit_cost FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY batch_date DESC,
             last_updated DESC NULLS LAST, ingested_at DESC NULLS LAST, sku DESC NULLS LAST) AS rn
    FROM product_src) WHERE rn = 1
)"""

CUSTOMERS = """
cust_snap AS (
  SELECT customer_id, status AS last_known_status, CAST(batch_date AS TIMESTAMP) AS eff FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_date, customer_id
             ORDER BY order_date DESC NULLS LAST, ingested_at DESC NULLS LAST, order_id DESC NULLS LAST) AS rn
    FROM silver_sales
    WHERE customer_id IS NOT NULL AND NOT (amount IS NULL OR amount < 0) AND order_date IS NOT NULL
  ) WHERE rn = 1
),
cust_changes AS (
  SELECT *, lag(last_known_status) OVER (PARTITION BY customer_id ORDER BY eff) AS prev,
         row_number() OVER (PARTITION BY customer_id ORDER BY eff) AS k
  FROM cust_snap
),
cust_versions AS (
  SELECT customer_id, last_known_status, eff AS valid_from FROM cust_changes
  WHERE k = 1 OR last_known_status IS DISTINCT FROM prev
),
dim_customer AS (
  SELECT customer_id, last_known_status, valid_from,
         coalesce(lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from),
                  TIMESTAMP '9999-12-31 00:00:00') AS valid_to,
         lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) IS NULL AS is_current
  FROM cust_versions
)"""


def summary_select(src: str) -> str:
    """Daily revenue over a fact relation, exact in cents, rounded half up."""
    return f"""
SELECT order_date,
       CAST(sum(CAST(round(amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_revenue,
       count(DISTINCT order_id) AS order_count,
       CAST((2 * sum(CAST(round(amount * 100) AS BIGINT)) + count(amount)) // (2 * count(amount)) AS DOUBLE)
         / 100 AS avg_order_value,
       count(DISTINCT customer_id) AS distinct_customers,
       strftime(order_date, '%Y-%m-%d') AS _date
FROM {src} GROUP BY order_date"""


FEATURES = """
customer_features AS (
  SELECT customer_id, count(DISTINCT order_id) AS total_orders,
         CAST(sum(CAST(round(amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_spend,
         CAST((2 * sum(CAST(round(amount * 100) AS BIGINT)) + count(amount)) // (2 * count(amount)) AS DOUBLE)
           / 100 AS avg_order_value,
         max(order_date) AS last_order_date, count(DISTINCT product_id) AS distinct_products,
         TIMESTAMP '2026-01-01 00:00:00' AS feature_refreshed_at
  FROM fact_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
)"""

FACT_ORDERS_SQL = f"WITH {FACTS.strip()}\nSELECT * FROM fact_orders"

GOLD_FACT_RESTATEMENT_SQL = f"""
WITH {FACTS.strip()},
d AS (SELECT max(batch_date) AS d FROM order_records)
SELECT f.* FROM fact_orders f, d
WHERE f._date BETWEEN strftime(CAST(d.d AS DATE) - INTERVAL 6 DAY, '%Y-%m-%d') AND d.d"""

DAILY_REVENUE_SUMMARY_SQL = f"WITH {FACTS.strip()}\n{summary_select('fact_orders')}"

DAILY_REVENUE_DEDUPLICATED_SQL = f"""
WITH {FACTS.strip()},
once AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
             ORDER BY _date DESC NULLS LAST, amount DESC NULLS LAST, product_id DESC NULLS LAST) AS rn
    FROM fact_orders) WHERE rn = 1
)
{summary_select('once')}"""

METRIC_PARTITION_REFRESH_SQL = f"""
WITH {FACTS.strip()},
d AS (SELECT max(batch_date) AS d FROM order_records),
touched AS (
  SELECT DISTINCT order_date FROM fact_orders, d
  WHERE _date BETWEEN strftime(CAST(d.d AS DATE) - INTERVAL 6 DAY, '%Y-%m-%d') AND d.d
),
affected AS (SELECT * FROM fact_orders WHERE order_date IN (SELECT order_date FROM touched))
{summary_select('affected')}"""

CUSTOMER_FEATURES_SQL = f"WITH {FACTS.strip()},\n{FEATURES.strip()}\nSELECT * FROM customer_features"

POINT_IN_TIME_FEATURES_SQL = f"""
WITH {FACTS.strip()},
f AS (SELECT * FROM fact_orders WHERE customer_id IS NOT NULL),
keys AS (SELECT DISTINCT customer_id, order_date FROM f)
SELECT k.customer_id, k.order_date,
       count(DISTINCT p.order_id) AS orders_nd,
       coalesce(CAST(sum(CAST(round(p.amount * 100) AS BIGINT)) AS DOUBLE) / 100, 0.0) AS spend_nd,
       max(p.order_date) AS last_prior_date
FROM keys k LEFT JOIN f p
  ON p.customer_id = k.customer_id
 AND p.order_date BETWEEN k.order_date - INTERVAL 30 DAY AND k.order_date - INTERVAL 1 DAY
GROUP BY k.customer_id, k.order_date"""

DIM_PRODUCT_SCD1_SQL = f"WITH {PRODUCTS.strip()}\nSELECT * FROM dim_product"

DIM_CUSTOMER_SCD2_SQL = f"WITH {SALES_SILVER.strip()},\n{CUSTOMERS.strip()}\nSELECT * FROM dim_customer"

DIM_CUSTOMER_CURRENT_SQL = f"""
WITH {SALES_SILVER.strip()},
{CUSTOMERS.strip()}
SELECT customer_id, last_known_status, valid_from FROM dim_customer WHERE is_current"""

REFERENTIAL_INTEGRITY_SQL = f"""
WITH {FACTS.strip()},
{PRODUCTS.strip()}
SELECT _date, order_id, product_id FROM fact_orders f
WHERE product_id IS NULL OR NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_id = f.product_id)"""

CHECK_CONSTRAINTS_FACT_ORDERS_SQL = f"""
WITH {SALES_SILVER.strip()},
c AS (
  SELECT order_id, quantity, amount, CAST(order_date AS DATE) AS order_date FROM silver_sales
  WHERE NOT (amount IS NULL OR amount < 0) AND order_date IS NOT NULL
), v AS (
  SELECT 'fact_orders_order_id_not_null' AS constraint_name,
         count(*) FILTER (WHERE NOT coalesce(order_id IS NOT NULL, false)) AS violations FROM c
  UNION ALL SELECT 'fact_orders_amount_non_negative',
         count(*) FILTER (WHERE NOT coalesce(amount >= 0, false)) FROM c
  UNION ALL SELECT 'fact_orders_quantity_positive',
         count(*) FILTER (WHERE NOT coalesce(quantity >= 1, false)) FROM c
  UNION ALL SELECT 'fact_orders_order_date_not_null',
         count(*) FILTER (WHERE NOT coalesce(order_date IS NOT NULL, false)) FROM c
)
SELECT constraint_name, violations, violations = 0 AS ok FROM v"""

CHECK_CONSTRAINTS_GOLD_TABLES_SQL = f"""
WITH {FACTS.strip()},
{PRODUCTS.strip()},
{CUSTOMERS.strip()},
{FEATURES.strip()},
summary AS ({summary_select('fact_orders').strip()}),
v AS (
  SELECT 'dim_product_id_not_null' AS constraint_name, 'dim_product' AS table_name,
         count(*) FILTER (WHERE NOT coalesce(product_id IS NOT NULL, false)) AS violations FROM dim_product
  UNION ALL SELECT 'dim_product_sku_not_null', 'dim_product',
         count(*) FILTER (WHERE NOT coalesce(sku IS NOT NULL AND length(trim(sku, ' ')) > 0, false))
         FROM dim_product
  UNION ALL SELECT 'dim_product_unit_cost_non_negative', 'dim_product',
         count(*) FILTER (WHERE NOT coalesce(unit_cost >= 0, false)) FROM dim_product
  UNION ALL SELECT 'dim_customer_id_not_null', 'dim_customer',
         count(*) FILTER (WHERE NOT coalesce(customer_id IS NOT NULL, false)) FROM dim_customer
  UNION ALL SELECT 'dim_customer_valid_to_after_from', 'dim_customer',
         count(*) FILTER (WHERE NOT coalesce(valid_to >= valid_from, false)) FROM dim_customer
  UNION ALL SELECT 'daily_revenue_total_non_negative', 'daily_revenue_summary',
         count(*) FILTER (WHERE NOT coalesce(total_revenue >= 0, false)) FROM summary
  UNION ALL SELECT 'daily_revenue_order_count_positive', 'daily_revenue_summary',
         count(*) FILTER (WHERE NOT coalesce(order_count >= 0, false)) FROM summary
  UNION ALL SELECT 'customer_features_id_not_null', 'customer_features',
         count(*) FILTER (WHERE NOT coalesce(customer_id IS NOT NULL, false)) FROM customer_features
  UNION ALL SELECT 'customer_features_total_orders_non_negative', 'customer_features',
         count(*) FILTER (WHERE NOT coalesce(total_orders >= 0, false)) FROM customer_features
)
SELECT constraint_name, table_name, violations, violations = 0 AS ok FROM v"""

DQ_RESULTS_GOLD_SALES_SQL = f"""
WITH {SALES_SILVER.strip()},
dates AS (SELECT DISTINCT batch_date FROM order_records),
r AS (
  SELECT batch_date,
    CASE WHEN amount IS NULL OR amount < 0 THEN 1 WHEN order_date IS NULL THEN 2 END AS pos,
    coalesce(status NOT IN {KNOWN}, false) AS w
  FROM silver_sales
),
c AS (
  SELECT batch_date, count(*) FILTER (WHERE pos = 1) AS n1, count(*) FILTER (WHERE pos = 2) AS n2,
         count(*) FILTER (WHERE pos IS NULL AND w) AS n3
  FROM r GROUP BY batch_date
),
o AS (
  SELECT d.batch_date, 'non_negative_amount' AS rule_name, 'ERROR' AS severity, coalesce(n1, 0) AS failing_count
  FROM dates d LEFT JOIN c USING (batch_date)
  UNION ALL SELECT d.batch_date, 'valid_order_date', 'ERROR', coalesce(n2, 0) FROM dates d LEFT JOIN c USING (batch_date)
  UNION ALL SELECT d.batch_date, 'known_status', 'WARNING', coalesce(n3, 0) FROM dates d LEFT JOIN c USING (batch_date)
)
SELECT batch_date, rule_name, severity, failing_count = 0 AS passed, failing_count FROM o"""

DQ_RESULTS_GOLD_INVENTORY_SQL = f"""
WITH {INVENTORY_SILVER.strip()},
dates AS (SELECT DISTINCT batch_date FROM stock_records),
r AS (
  SELECT batch_date,
    CASE WHEN unit_cost IS NULL OR unit_cost < 0 THEN 1
         WHEN sku IS NULL OR trim(sku, ' ') = '' THEN 2 END AS pos
  FROM silver_inventory
),
c AS (SELECT batch_date, count(*) FILTER (WHERE pos = 1) AS n1, count(*) FILTER (WHERE pos = 2) AS n2
      FROM r GROUP BY batch_date),
o AS (
  SELECT d.batch_date, 'non_negative_unit_cost' AS rule_name, 'ERROR' AS severity, coalesce(n1, 0) AS failing_count
  FROM dates d LEFT JOIN c USING (batch_date)
  UNION ALL SELECT d.batch_date, 'non_null_sku_gold', 'ERROR', coalesce(n2, 0) FROM dates d LEFT JOIN c USING (batch_date)
)
SELECT batch_date, rule_name, severity, failing_count = 0 AS passed, failing_count FROM o"""

TIER_ATTRITION_SQL = f"""
WITH {FACTS.strip()},
b AS (SELECT count(*) AS n FROM order_records)
SELECT 'bronze' AS tier, n AS row_count, 1.0 AS ratio FROM b
UNION ALL SELECT 'silver', (SELECT count(*) FROM silver_sales), (SELECT count(*) FROM silver_sales) / b.n FROM b
UNION ALL SELECT 'gold', (SELECT count(*) FROM fact_orders), (SELECT count(*) FROM fact_orders) / b.n FROM b"""

RUN_SUMMARY_GOLD_SQL = f"""
WITH {FACTS.strip()},
{PRODUCTS.strip()},
{CUSTOMERS.strip()},
d AS (SELECT max(batch_date) AS d FROM order_records)
SELECT 'dim_product' AS table_name, (SELECT count(*) FROM dim_product) AS rows
UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM dim_customer WHERE is_current)
UNION ALL SELECT 'fact_orders', (SELECT count(*) FROM fact_orders, d
    WHERE _date BETWEEN strftime(CAST(d.d AS DATE) - INTERVAL 6 DAY, '%Y-%m-%d') AND d.d)
UNION ALL SELECT 'daily_revenue_summary', (SELECT count(DISTINCT order_date) FROM fact_orders)
UNION ALL SELECT 'customer_features', (SELECT count(DISTINCT customer_id) FROM fact_orders)"""

DIM_CUSTOMER_AS_OF_SQL = f"""
WITH {SALES_SILVER.strip()},
{CUSTOMERS.strip()}
SELECT customer_id, last_known_status, valid_from, valid_to FROM dim_customer
WHERE valid_from <= TIMESTAMP '2025-07-01 00:00:00' AND TIMESTAMP '2025-07-01 00:00:00' < valid_to"""
