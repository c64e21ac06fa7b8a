"""Landing and Bronze scans, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.plans.retail import CUSTOMER_CSV_COLUMNS, INVENTORY, SALES, SOURCES
from tidelake.session import use_utc
from tidelake.sources import landed as L
from tidelake.sources.tables import read_table

# Where the response pages of each source keep their records.
RECORDS_KEYS = {s.name: s.records_key for s in SOURCES.values()}


def _lines(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "landed_lines").where(F.col("source") == source)


def _scan(spark: SparkSession, data_dir: str, spec) -> DataFrame:
    recs = L.parse_json_records(_lines(spark, data_dir, spec.name), spec.record_ddl,
                                keep=["line_id", "batch_date", "file_name"])
    return recs.select("line_id", "position", *spec.record_cols, L.CORRUPT, "batch_date", "file_name")


def bronze_scan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed sales lines read with the fixed sales schema; unreadable records kept whole."""
    return _scan(spark, data_dir, SALES)


def bronze_scan_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed inventory lines read with the fixed inventory schema; unreadable records kept whole."""
    return _scan(spark, data_dir, INVENTORY)


def bronze_csv_scan_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed customer CSV lines (headers skipped) read permissively with a fixed schema."""
    lines = _lines(spark, data_dir, "customers").where(F.col("line_no") > 1)
    recs = L.parse_csv_records(lines, CUSTOMER_CSV_COLUMNS, keep=["line_id", "batch_date", "file_name"])
    return recs.select("line_id", *CUSTOMER_CSV_COLUMNS, L.CORRUPT, "batch_date", "file_name")


def api_page_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the landed API response pages, in page order, with each page's cursor."""
    use_utc(spark)
    return L.flatten_pages(read_table(spark, data_dir, "api_pages"), RECORDS_KEYS)


def api_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paginated API fetch, whether all its pages arrived, so that incomplete fetches are run again."""
    use_utc(spark)
    return L.audit_fetches(read_table(spark, data_dir, "api_pages"), RECORDS_KEYS)


def file_drop_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dropped file, whole and unchanged, with its line count and byte length."""
    use_utc(spark)
    return L.assemble_files(read_table(spark, data_dir, "landed_lines"))
