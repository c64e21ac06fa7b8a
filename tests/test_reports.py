import duckdb
import pytest
from pyspark.sql import functions as F
from tidelake.plans import gold_tables as GT
from tidelake.plans import reports_sql as sql
from tidelake.sources.tables import read_table


@pytest.fixture(scope="module")
def known_customers(spark, sf001, tmp_path_factory):
    """The landed tables, with landed customers renamed to customers of the orders, some of them to the same one."""
    folder = str(tmp_path_factory.mktemp("known"))
    read_table(spark, sf001, "order_records").coalesce(1).write.parquet(f"{folder}/order_records.parquet")
    lines = read_table(spark, sf001, "landed_lines")
    name = F.concat(F.lit("C00-0000"), F.lpad((F.col("line_id") % 60).cast("string"), 2, "0"), F.lit(","))
    renamed = F.when(F.col("line_id") % 7 == 0, F.regexp_replace("value", "^[^,]*,", "C0001,")) \
        .otherwise(F.concat(name, F.regexp_replace("value", "^[^,]*,", "")))
    value = F.when((F.col("source") == "customers") & (F.col("line_no") > 1), renamed).otherwise(F.col("value"))
    lines.withColumn("value", value).coalesce(1).write.parquet(f"{folder}/landed_lines.parquet")
    return folder


@pytest.mark.parametrize("table", [GT.check_constraints_gold_tables, GT.run_summary_gold])
def test_orders_are_scanned_once_for_all_gold_tables(spark, sf001, table):
    files = table(spark, sf001).inputFiles()
    assert files and not any("order_records" in f for f in files)  # only the Silver rows stored once are left to read
