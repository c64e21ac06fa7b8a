"""Reference SQL (DuckDB dialect) for the validation of Silver sales against other tables."""

from __future__ import annotations

from tidelake.plans.gold_tables_sql import PRODUCTS
from tidelake.plans.silver_tables_sql import KNOWN, SALES_SILVER

CROSS_TABLE_VALIDATION_SALES_SQL = f"""
WITH {SALES_SILVER.strip()},
{PRODUCTS.strip()},
judged AS (
  SELECT *, CASE WHEN amount IS NULL OR amount < 0 THEN 'non_negative_amount'
                 WHEN order_date IS NULL THEN 'valid_order_date'
                 WHEN NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id = s.product_id)
                   THEN 'known_product' END AS rule_name
  FROM silver_sales s
), spread AS (
  SELECT *, count(DISTINCT batch_date) FILTER (WHERE rule_name IS NULL) OVER (PARTITION BY order_id) AS dates FROM judged
), flagged AS (
  SELECT *, list_concat(coalesce(dq_flags, []),
                        CASE WHEN rule_name IS NULL AND status NOT IN {KNOWN} THEN ['known_status'] ELSE [] END,
                        CASE WHEN rule_name IS NULL AND dates > 1 THEN ['order_on_one_date'] ELSE [] END) AS flags
  FROM spread
)
SELECT record_id, batch_date, order_id, CASE WHEN rule_name IS NULL THEN 'clean' ELSE 'quarantined' END AS outcome,
       rule_name, CASE WHEN len(flags) > 0 THEN flags END AS dq_flags
FROM flagged"""
