"""Reference SQL (DuckDB dialect) for the operations queries (as_of 2026-01-01 00:00 UTC)."""

from __future__ import annotations

from tidelake.plans.silver_tables_sql import (
    INVENTORY_BRONZE_ROUTED,
    INVENTORY_DEDUP,
    SALES_BRONZE_ROUTED,
    SALES_DEDUP,
)

AS_OF = "TIMESTAMP '2026-01-01 00:00:00'"

# Time stamps of the logs are compared as naive UTC values.
_T = "CAST(timezone('UTC', time_generated) AS TIMESTAMP)"

RUN_SUCCESS_RATE_SQL = f"""
WITH r AS (SELECT {_T} AS t, pipeline_name, status FROM pipeline_runs),
w AS (SELECT * FROM r WHERE t > {AS_OF} - INTERVAL 12 HOUR AND t <= {AS_OF}),
g AS (SELECT date_trunc('hour', t) AS hour, pipeline_name, count(*) AS total,
             count(*) FILTER (WHERE status = 'Succeeded') AS succeeded,
             count(*) FILTER (WHERE status = 'Failed') AS failed
      FROM w GROUP BY 1, 2)
SELECT hour, pipeline_name, total, succeeded, failed,
       CAST((2000 * succeeded + total) // (2 * total) AS DOUBLE) / 10 AS success_rate
FROM g"""

PIPELINE_INCIDENTS_SQL = f"""
WITH r AS (SELECT DISTINCT {_T} AS t, pipeline_name, run_id, status FROM pipeline_runs
           WHERE status IN ('Succeeded', 'Failed') AND {_T} <= {AS_OF}),
f AS (
  SELECT pipeline_name, t, run_id,
         (SELECT min(t) FROM r s WHERE s.pipeline_name = r.pipeline_name AND s.status = 'Succeeded' AND s.t >= r.t) AS resolved_at
  FROM r WHERE status = 'Failed'
)
SELECT pipeline_name, min(t) AS started_at, count(DISTINCT run_id) AS failed_runs, resolved_at,
       (epoch_us(coalesce(resolved_at, {AS_OF})) - epoch_us(min(t))) / 3600000000.0 AS hours_down
FROM f GROUP BY pipeline_name, resolved_at"""

_WRITES = f"""
writes AS (
  SELECT {_T} AS t, lower(regexp_extract(uri, '(?i)/bronze/([^/?#]*)', 1)) AS source
  FROM storage_ops
  WHERE operation_name IN ('PutBlob', 'PutBlock') AND contains(lower(uri), '/bronze/')
)"""

SOURCE_FRESHNESS_SQL = f"""
WITH {_WRITES.strip()},
g AS (SELECT source, max(t) AS last_write, count(*) AS file_count FROM writes GROUP BY source)
SELECT source, last_write, file_count,
       CAST(date_diff('hour', date_trunc('hour', last_write), date_trunc('hour', {AS_OF})) AS BIGINT) AS age_hours,
       CASE WHEN date_diff('hour', date_trunc('hour', last_write), date_trunc('hour', {AS_OF})) > 6
            THEN 'STALE' ELSE 'OK' END AS status
FROM g"""

DQ_VIOLATIONS_SQL = f"""
SELECT CAST(timezone('UTC', run_timestamp) AS TIMESTAMP) AS run_timestamp, table_name, rule_name, severity,
       passed, failing_count
FROM rule_outcomes
WHERE NOT passed AND CAST(timezone('UTC', run_timestamp) AS TIMESTAMP) >= {AS_OF} - INTERVAL 7 DAY
ORDER BY run_timestamp DESC, run_id, table_name, rule_name
LIMIT 200"""

_REGISTRY = """
reg AS (
  SELECT table_name, owner_team, CAST(timezone('UTC', last_refreshed_at) AS TIMESTAMP) AS last_refreshed_at,
         row_count, sla_by_utc, description
  FROM (SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY last_refreshed_at DESC) AS rn
        FROM refresh_log) WHERE rn = 1
)"""

REGISTRY_UPSERT_SQL = f"WITH {_REGISTRY.strip()}\nSELECT * FROM reg"

GOLD_FRESHNESS_SQL = f"""
WITH {_REGISTRY.strip()}
SELECT table_name, owner_team, strftime(last_refreshed_at, '%Y-%m-%d %H:%M') AS last_refreshed_at,
       row_count, sla_by_utc,
       CASE WHEN last_refreshed_at < {AS_OF} - INTERVAL 26 HOUR THEN 'STALE' ELSE 'OK' END
         AS freshness_status,
       description
FROM reg ORDER BY table_name"""

ALERT_FAILURE_RATE_SQL = f"""
WITH w AS (SELECT status FROM pipeline_runs
           WHERE {_T} > {AS_OF} - INTERVAL 1 HOUR AND {_T} <= {AS_OF}),
g AS (SELECT count(*) AS total, count(*) FILTER (WHERE status = 'Failed') AS failed FROM w)
SELECT total, failed, 100.0 * failed / total AS failure_rate FROM g
WHERE total > 0 AND 100.0 * failed / total > 5"""

ALERT_ERROR_COUNT_SQL = f"""
WITH f AS (SELECT time_bucket(INTERVAL 1 HOUR, {_T}) AS window_start
           FROM pipeline_runs WHERE status = 'Failed')
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS failed
FROM f GROUP BY window_start HAVING count(*) > 10"""

ALERT_SOURCE_ABSENCE_SQL = f"""
WITH {_WRITES.strip()},
w AS (SELECT * FROM writes WHERE t <= {AS_OF}),
recent AS (SELECT DISTINCT source FROM w WHERE t > {AS_OF} - INTERVAL 6 HOUR),
last AS (SELECT source, max(t) AS last_write FROM w GROUP BY source)
SELECT c.source_name, last.last_write
FROM source_catalog c LEFT JOIN last ON lower(c.source_name) = last.source
WHERE c.active AND lower(c.source_name) NOT IN (SELECT source FROM recent)"""

ALERT_HEARTBEAT_ABSENCE_SQL = f"""
WITH b AS (SELECT count(*) AS heartbeats FROM trace_log
           WHERE {_T} > {AS_OF} - INTERVAL 1 HOUR AND {_T} <= {AS_OF}
             AND json_extract_string(properties, '$.component') = 'gold-writer')
SELECT 'gold-writer' AS component, heartbeats, heartbeats = 0 AS fires FROM b"""

RECENT_FAILURES_SQL = f"""
SELECT {_T} AS time_generated, pipeline_name, run_id, error_message FROM pipeline_runs
WHERE {_T} > {AS_OF} - INTERVAL 2 HOUR AND {_T} <= {AS_OF} AND status = 'Failed'
ORDER BY time_generated DESC"""

DQ_TRACE_EXTRACT_SQL = f"""
SELECT {_T} AS time_generated,
       json_extract_string(properties, '$.rule_name') AS rule,
       CASE WHEN json_type(properties, '$.failed_rows') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract(properties, '$.failed_rows') AS INTEGER)
            WHEN json_type(properties, '$.failed_rows') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(properties, '$.failed_rows'), '[0-9]+')
              THEN TRY_CAST(json_extract_string(properties, '$.failed_rows') AS INTEGER) END AS failed,
       json_extract_string(properties, '$.table_name') AS table_name
FROM trace_log
WHERE {_T} > {AS_OF} - INTERVAL 2 HOUR AND {_T} <= {AS_OF} AND severity_level >= 2
  AND json_extract_string(properties, '$.component') = 'dq-runner'"""

SLA_STATUS_SQL = """
WITH r AS (SELECT table_name, CAST(timezone('UTC', last_refreshed_at) AS TIMESTAMP) AS t, sla_by_utc
           FROM refresh_log),
g AS (
  SELECT table_name,
         max(t) FILTER (WHERE t >= TIMESTAMP '2025-12-31' AND t < TIMESTAMP '2026-01-01') AS refreshed_at,
         arg_max(sla_by_utc, t) FILTER (WHERE t < TIMESTAMP '2026-01-01') AS sla
  FROM r GROUP BY table_name
), d AS (
  SELECT table_name, refreshed_at,
         CASE WHEN sla IS NOT NULL THEN CAST('2025-12-31 ' || sla || ':00' AS TIMESTAMP) END AS deadline
  FROM g
)
SELECT table_name, refreshed_at, deadline,
       CASE WHEN deadline IS NULL THEN 'NO_SLA' WHEN refreshed_at IS NULL THEN 'MISSED'
            WHEN refreshed_at > deadline THEN 'LATE' ELSE 'MET' END AS status
FROM d"""

SOURCE_HEALTH_SQL = f"""
WITH {SALES_BRONZE_ROUTED.strip()},
{SALES_DEDUP.strip()},
{INVENTORY_BRONZE_ROUTED.strip()},
{INVENTORY_DEDUP.strip()},
src AS (SELECT * FROM (VALUES ('sales'), ('inventory')) v(source)),
runs AS (
  SELECT substr(pipeline_name, 8) AS source, max({_T}) AS last_run_at,
         arg_max(status, time_generated) AS last_run_status
  FROM pipeline_runs WHERE pipeline_name IN ('ingest_sales', 'ingest_inventory') GROUP BY 1
),
latest AS (
  SELECT 'sales' AS source, max(batch_date) AS latest_batch FROM order_records
  UNION ALL SELECT 'inventory', max(batch_date) FROM stock_records
),
silver_rows AS (
  SELECT 'sales' AS source, batch_date, count(*) FILTER (WHERE s_err_pos IS NULL) AS w,
         count(s_err_pos) AS rej FROM sales_latest GROUP BY batch_date
  UNION ALL
  SELECT 'inventory', batch_date, count(*) FILTER (WHERE s_err_pos IS NULL), count(s_err_pos)
  FROM inv_latest GROUP BY batch_date
),
bronze_rej AS (
  SELECT 'sales' AS source, batch_date, count(err_pos) AS rej FROM sales_bronze GROUP BY batch_date
  UNION ALL SELECT 'inventory', batch_date, count(err_pos) FROM inv_bronze GROUP BY batch_date
),
rate AS (
  SELECT CASE WHEN table_name LIKE '%_sales' THEN 'sales' ELSE 'inventory' END AS source,
         count(*) FILTER (WHERE passed) * 1.0 / count(*) AS dq_pass_rate
  FROM rule_outcomes
  WHERE table_name IN ('bronze_sales', 'silver_sales', 'bronze_inventory', 'silver_inventory')
  GROUP BY 1
)
SELECT src.source, runs.last_run_at, runs.last_run_status, latest.latest_batch,
       coalesce(s.w, 0) AS rows_written, coalesce(b.rej, 0) + coalesce(s.rej, 0) AS quarantined,
       rate.dq_pass_rate
FROM src
LEFT JOIN runs USING (source)
LEFT JOIN latest USING (source)
LEFT JOIN silver_rows s ON s.source = src.source AND s.batch_date = latest.latest_batch
LEFT JOIN bronze_rej b ON b.source = src.source AND b.batch_date = latest.latest_batch
LEFT JOIN rate ON rate.source = src.source"""

KPI_SUMMARY_SQL = f"""
WITH r AS (
  SELECT count(DISTINCT run_id) AS runs,
         count(DISTINCT run_id) FILTER (WHERE status = 'Succeeded') AS succeeded,
         count(DISTINCT run_id) FILTER (WHERE status = 'Failed') AS failed
  FROM pipeline_runs WHERE {_T} > {AS_OF} - INTERVAL 24 HOUR AND {_T} <= {AS_OF}
), q AS (
  SELECT CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE passed) * 1.0 / count(*) END AS dq_pass_rate
  FROM rule_outcomes
  WHERE CAST(timezone('UTC', run_timestamp) AS TIMESTAMP) > {AS_OF} - INTERVAL 24 HOUR
    AND CAST(timezone('UTC', run_timestamp) AS TIMESTAMP) <= {AS_OF}
), s AS ({SLA_STATUS_SQL.strip()}),
g AS (SELECT count(*) AS gold_tables, count(*) FILTER (WHERE status = 'MET') AS gold_tables_met_sla FROM s),
k AS (
  SELECT r.*, CASE WHEN succeeded + failed > 0
                   THEN CAST((2000 * succeeded + succeeded + failed) // (2 * (succeeded + failed)) AS DOUBLE) / 10
              END AS success_rate, q.dq_pass_rate, g.*
  FROM r, q, g
)
SELECT runs, succeeded, failed, success_rate,
       CASE WHEN success_rate >= 95 THEN 'green' WHEN success_rate >= 90 THEN 'amber'
            WHEN success_rate IS NOT NULL THEN 'red' END AS success_light,
       dq_pass_rate, gold_tables, gold_tables_met_sla
FROM k"""
