"""Reference SQL (DuckDB dialect) for the landing scans."""

from __future__ import annotations


def _json_scan(source: str, fields: list[tuple[str, str]]) -> str:
    """Records of NDJSON lines with type checks done through ``json_type``."""
    checks = []
    for name, kind in fields:
        t = f"json_type(rec, '$.{name}')"
        if kind == "long":
            checks.append(f"coalesce({t} IN ('BIGINT', 'UBIGINT', 'NULL'), true)")
        elif kind == "double":
            checks.append(f"coalesce({t} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)")
    ok = " AND ".join(["rec IS NOT NULL", "json_type(rec) = 'OBJECT'", *checks])
    cols = []
    for name, kind in fields:
        if kind == "long":
            cols.append(f"CASE WHEN ok THEN TRY_CAST(json_extract(rec, '$.{name}') AS BIGINT) END AS {name}")
        elif kind == "double":
            cols.append(f"CASE WHEN ok THEN TRY_CAST(json_extract(rec, '$.{name}') AS DOUBLE) END AS {name}")
        else:
            cols.append(f"CASE WHEN ok THEN json_extract_string(rec, '$.{name}') END AS {name}")
    return f"""
WITH l AS (
  SELECT line_id, batch_date, file_name, value FROM landed_lines
  WHERE source = '{source}' AND NOT regexp_full_match(value, '\\s*')
), items AS (
  SELECT line_id, batch_date, file_name, value, 0 AS position, CAST(value AS VARCHAR) AS rec_text
  FROM l WHERE NOT regexp_matches(value, '^\\s*\\[')
  UNION ALL
  SELECT line_id, batch_date, file_name, value, CAST(p - 1 AS INTEGER), CAST(e AS VARCHAR)
  FROM (SELECT *, CASE WHEN json_valid(value) THEN CAST(json_extract(value, '$[*]') AS VARCHAR[]) END AS arr
        FROM l WHERE regexp_matches(value, '^\\s*\\[')) a,
       LATERAL (SELECT unnest(coalesce(arr, [NULL])) AS e, generate_subscripts(coalesce(arr, [NULL]), 1) AS p)
), parsed AS (
  SELECT *, CASE WHEN rec_text IS NOT NULL AND json_valid(rec_text) THEN CAST(rec_text AS JSON) END AS rec
  FROM items
), checked AS (
  SELECT *, coalesce({ok}, false) AS ok FROM parsed
)
SELECT line_id, position, {', '.join(cols)},
       CASE WHEN NOT ok THEN value END AS corrupt_record, batch_date, file_name
FROM checked"""


BRONZE_SCAN_SALES_SQL = _json_scan("sales", [
    ("order_id", "string"), ("customer_id", "string"), ("product_id", "string"), ("quantity", "long"),
    ("unit_price", "double"), ("amount", "double"), ("status", "string"), ("order_date", "string"),
    ("ingested_at", "string")])

BRONZE_SCAN_INVENTORY_SQL = _json_scan("inventory", [
    ("product_id", "string"), ("sku", "string"), ("name", "string"), ("category", "string"),
    ("stock_qty", "long"), ("reorder_level", "long"), ("unit_cost", "double"),
    ("last_updated", "string"), ("ingested_at", "string")])

FILE_DROP_LAND_SQL = """
SELECT source, batch_date, file_name, count(*) AS line_count,
       CAST(octet_length(encode(string_agg(value, chr(10) ORDER BY line_no))) AS BIGINT) AS byte_length,
       encode(string_agg(value, chr(10) ORDER BY line_no)) AS content
FROM landed_lines GROUP BY source, batch_date, file_name"""

API_PAGE_FLATTEN_SQL = """
WITH p AS (
  SELECT call_id, source, batch_date, request_seq, CAST(body AS JSON) AS j
  FROM api_pages WHERE status_code = 200 AND json_valid(body)
), v AS (
  SELECT call_id, source, batch_date, request_seq,
         CASE WHEN json_type(j) = 'ARRAY' THEN j
              WHEN source = 'sales' THEN json_extract(j, '$.orders')
              WHEN source = 'inventory' THEN json_extract(j, '$.snapshots') END AS val,
         CASE WHEN json_type(j) <> 'ARRAY'
              THEN coalesce(json_extract_string(j, '$.next'), json_extract_string(j, '$.next_url')) END
           AS next_cursor
  FROM p
), lists AS (
  SELECT call_id, source, batch_date, request_seq, next_cursor,
         CAST(json_extract(val, '$[*]') AS VARCHAR[]) AS arr
  FROM v WHERE json_type(val) = 'ARRAY'
)
SELECT call_id, source, batch_date, request_seq, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS position,
       unnest(arr) AS record, next_cursor
FROM lists
UNION ALL
SELECT call_id, source, batch_date, request_seq, 0, CAST(val AS VARCHAR), next_cursor
FROM v WHERE val IS NOT NULL AND json_type(val) NOT IN ('ARRAY', 'NULL')"""

API_FETCH_AUDIT_SQL = f"""
WITH flat AS ({API_PAGE_FLATTEN_SQL.strip()}),
counted AS (SELECT call_id, source, batch_date, count(*) AS records FROM flat GROUP BY ALL),
p AS (
  SELECT source, batch_date, call_id, request_seq, status_code, try_cast(body AS JSON) AS j,
         max(request_seq) OVER (PARTITION BY source, batch_date, call_id) AS last
  FROM api_pages
), calls AS (
  SELECT source, batch_date, call_id, count(*) AS pages, count(*) FILTER (WHERE status_code <> 200) AS failed_pages,
         list_sort(list(DISTINCT request_seq)) = range(1, max(last) + 1) AS gapless,
         count(*) FILTER (WHERE request_seq = last AND json_type(j) = 'OBJECT'
           AND (coalesce(json_type(j, '$.next'), 'NULL') <> 'NULL' OR coalesce(json_type(j, '$.next_url'), 'NULL') <> 'NULL')) AS goes_on
  FROM p GROUP BY ALL
)
SELECT source, batch_date, call_id, pages, failed_pages, coalesce(records, 0) AS records,
       failed_pages = 0 AND gapless AND goes_on = 0 AS complete
FROM calls LEFT JOIN counted USING (source, batch_date, call_id)"""

_CSV_FIELD = '(?:"(?:[^"]|"")*"|(?:[^,"][^,]*)?)'


def _unquote(tok: str) -> str:
    return (f"CASE WHEN starts_with({tok}, '\"') "
            f"THEN replace(substring({tok}, 2, length({tok}) - 2), '\"\"', '\"') "
            f"WHEN {tok} <> '' THEN {tok} END")


_CSV_COLS = ["customer_id", "first_name", "last_name", "email", "tier", "region", "signup_date",
             "ingested_at"]

BRONZE_CSV_SCAN_CUSTOMERS_SQL = f"""
WITH l AS (
  SELECT line_id, batch_date, file_name, value, regexp_replace(value, '\\r$', '') AS body
  FROM landed_lines WHERE source = 'customers' AND line_no > 1
), t AS (
  SELECT *, regexp_extract_all(',' || body, ',({_CSV_FIELD})', 1) AS tok,
         regexp_full_match(body, '{_CSV_FIELD}(?:,{_CSV_FIELD})*') AS wellformed
  FROM l WHERE body <> ''
), c AS (SELECT *, wellformed AND len(tok) = {len(_CSV_COLS)} AS ok FROM t)
SELECT line_id,
       {', '.join(f"CASE WHEN ok THEN {_unquote(f'tok[{i + 1}]')} END AS {c}" for i, c in enumerate(_CSV_COLS))},
       CASE WHEN NOT ok THEN value END AS corrupt_record, batch_date, file_name
FROM c"""
