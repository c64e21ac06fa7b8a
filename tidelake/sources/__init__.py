"""Scans: named Parquet tables, landed text lines (NDJSON and CSV), API pages and file drops."""
