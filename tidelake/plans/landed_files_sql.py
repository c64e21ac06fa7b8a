"""Reference SQL (DuckDB dialect) for Silver tables built from landed lines."""

from __future__ import annotations

from tidelake.plans.landing_sql import BRONZE_CSV_SCAN_CUSTOMERS_SQL, BRONZE_SCAN_SALES_SQL
from tidelake.plans.silver_tables_sql import SALES_SILVER, iso_ts, strip

# Line and position are packed into one record id, which decides between equal ingestion times.
LANDED_FILES_TO_SILVER_SQL = f"""
WITH scanned AS ({BRONZE_SCAN_SALES_SQL.strip()}),
order_records AS (SELECT *, line_id * 1000000 + position AS record_id FROM scanned),
{SALES_SILVER.strip()}
SELECT line_id, position, s.order_id, s.customer_id, s.product_id, s.quantity, s.unit_price, s.amount, s.status, s.order_date,
       s.ingested_at, 'sales' AS source, s.batch_date, file_name, dq_flags
FROM silver_sales s JOIN order_records USING (record_id)"""

_TEXT = ["customer_id", "first_name", "last_name", "email", "tier", "region"]

CUSTOMERS_TO_SILVER_SQL = f"""
WITH scanned AS ({BRONZE_CSV_SCAN_CUSTOMERS_SQL.strip()}),
n AS (
  SELECT line_id, {', '.join(f"{strip(c)} AS {c}" for c in _TEXT)}, {iso_ts('signup_date')} AS signup_date,
         {iso_ts('ingested_at')} AS ingested_at, batch_date, file_name
  FROM scanned WHERE corrupt_record IS NULL AND {strip('customer_id')} <> ''
)
SELECT * FROM n
QUALIFY row_number() OVER (PARTITION BY batch_date, customer_id ORDER BY ingested_at DESC NULLS LAST, line_id DESC) = 1"""
