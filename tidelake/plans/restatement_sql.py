"""Reference SQL (DuckDB dialect) for the restatement replay: both results are built on their own, then joined."""

from __future__ import annotations

from tidelake.plans.gold_tables_sql import FACTS
from tidelake.plans.silver_tables_sql import INVENTORY_SILVER


def _arrivals(table: str) -> str:
    """All records of a table with their landing day; late ones get higher record ids, so that they win ties."""
    return f"""SELECT * REPLACE (record_id + 1000000000000 AS record_id) FROM late_{table}
  UNION ALL BY NAME SELECT *, batch_date AS landed_on FROM {table}"""


def _compared(name: str, table: str, source: str, chain: str, final: str, keys: list[str], date: str) -> str:
    def side(condition: str) -> str:
        return f"""(WITH {table} AS (SELECT * FROM {source}_arrivals a WHERE {condition}),
  {chain.strip()}
  SELECT {date} AS batch_date, {', '.join(keys)}, row({final}) AS content FROM {name})"""

    in_time = (f"CAST(landed_on AS DATE) - CAST(batch_date AS DATE) < "
               f"(SELECT restatement_days FROM source_catalog WHERE source_name = '{source}')")
    match = " AND ".join(f"a.{k} IS NOT DISTINCT FROM b.{k}" for k in ("batch_date", *keys))
    return f"""
SELECT '{name}' AS table_name, coalesce(a.batch_date, b.batch_date) AS batch_date, count(a.batch_date) AS restated_rows,
       count(b.batch_date) AS rebuilt_rows, count(*) FILTER (WHERE a.content IS DISTINCT FROM b.content) AS differing_rows
FROM {side(in_time)} a FULL JOIN {side('true')} b ON {match}
GROUP BY ALL"""


_SALES = "order_id, customer_id, product_id, quantity, unit_price, amount, status, order_date"
_STOCK = "name, category, stock_qty, reorder_level, unit_cost, last_updated, ingested_at, dq_flags"

RESTATEMENT_REPLAY_SQL = f"""
WITH sales_arrivals AS ({_arrivals('order_records')}),
inventory_arrivals AS ({_arrivals('stock_records')})
{_compared('silver_sales', 'order_records', 'sales', FACTS, _SALES + ', ingested_at, dq_flags', ['order_id'], 'batch_date')}
UNION ALL
{_compared('fact_orders', 'order_records', 'sales', FACTS, _SALES, ['order_id'], '_date')}
UNION ALL
{_compared('silver_inventory', 'stock_records', 'inventory', INVENTORY_SILVER, _STOCK, ['product_id', 'sku'], 'batch_date')}"""
