"""Reference SQL (DuckDB dialect) for the streaming jobs' final results."""

from __future__ import annotations

from tidelake.plans.silver_tables_sql import BRONZE_TO_SILVER_SALES_SQL

INCREMENTAL_BRONZE_TO_SILVER_SQL = BRONZE_TO_SILVER_SALES_SQL

STREAMING_BRONZE_ARRIVALS_SQL = """
SELECT lower(regexp_extract(uri, '(?i)/bronze/([^/?#]*)', 1)) AS source,
       date_trunc('hour', CAST(timezone('UTC', time_generated) AS TIMESTAMP)) AS hour,
       count(*) AS writes,
       CAST(coalesce(sum(request_bytes) FILTER (WHERE request_bytes >= 0), 0) AS BIGINT) AS bytes
FROM storage_ops
WHERE operation_name IN ('PutBlob', 'PutBlock') AND contains(lower(uri), '/bronze/')
GROUP BY 1, 2"""
