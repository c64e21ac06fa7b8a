"""Reference SQL (DuckDB dialect) for the serving views and BI reports."""

from __future__ import annotations

from tidelake.plans.gold_tables_sql import CUSTOMERS, FACTS, FEATURES, PRODUCTS, summary_select

V_FACTS = f"""
{FACTS.strip()},
{PRODUCTS.strip()},
v_fact_orders AS (
  SELECT f.*, d.sku AS product_sku, d.name AS product_name, d.category AS product_category
  FROM fact_orders f LEFT JOIN dim_product d ON f.product_id = d.product_id
  WHERE f.order_date IS NOT NULL
)"""

V_FACT_ORDERS_SQL = f"WITH {V_FACTS.strip()}\nSELECT * FROM v_fact_orders"

V_CUSTOMER_FEATURES_SQL = f"""
WITH {FACTS.strip()},
{CUSTOMERS.strip()},
{FEATURES.strip()}
SELECT c.customer_id, total_orders, total_spend, avg_order_value, last_order_date, distinct_products,
       d.last_known_status AS current_status
FROM customer_features c LEFT JOIN dim_customer d ON c.customer_id = d.customer_id AND d.is_current"""

REVENUE_7D = f"""
{FACTS.strip()},
summary AS ({summary_select('fact_orders').strip()}),
r7 AS (
  SELECT order_date, total_revenue, order_count, avg_order_value, distinct_customers,
         avg(total_revenue) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
           AS revenue_7d_avg
  FROM summary
)"""

REVENUE_7D_AVG_SQL = f"WITH {REVENUE_7D.strip()}\nSELECT * FROM r7"

REVENUE_7D_AVG_MEASURE_SQL = f"""
WITH {REVENUE_7D.strip()}
SELECT avg(revenue_7d_avg) AS revenue_7d_avg_measure, count(revenue_7d_avg) AS rows_averaged FROM r7"""


def monthly(where: str) -> str:
    return f"""
WITH {FACTS.strip()},
cal AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2020-01-01', DATE '2030-12-31',
                                                           INTERVAL 1 DAY) g(d)),
m AS (
  SELECT CAST(year(c.day) AS INTEGER) AS year, CAST(month(c.day) AS INTEGER) AS month,
         sum(amount) AS total_revenue, count(DISTINCT order_id) AS order_count,
         CAST(sum(quantity) AS BIGINT) AS units_sold
  FROM fact_orders f LEFT JOIN cal c ON f.order_date = c.day
  WHERE {where}
  GROUP BY 1, 2
)
SELECT year, month, total_revenue, order_count,
       CASE WHEN order_count > 0 THEN total_revenue / order_count END AS avg_order_value, units_sold
FROM m"""


MEASURES_BY_MONTH_SQL = monthly("true")

REGIONAL_ROLE_MEASURES_SQL = monthly("lower(f.status) IS DISTINCT FROM 'cancelled'")

MEASURES_BY_CATEGORY_SQL = f"""
WITH {V_FACTS.strip()},
m AS (SELECT product_category, sum(amount) AS total_revenue, count(DISTINCT order_id) AS order_count,
             CAST(sum(quantity) AS BIGINT) AS units_sold
      FROM v_fact_orders GROUP BY product_category)
SELECT product_category, total_revenue, order_count,
       CASE WHEN order_count > 0 THEN total_revenue / order_count END AS avg_order_value, units_sold
FROM m"""
