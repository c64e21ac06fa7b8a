import csv
import io
import json
import os


from tidelake.plans.retail import CUSTOMER_CSV_COLUMNS


def _lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, value string")


def _python_csv(line, n):
    body = line[:-1] if line.endswith("\r") else line
    try:
        fields = next(csv.reader(io.StringIO(body), strict=True))
    except (csv.Error, StopIteration):
        return None
    if len(fields) != n:
        return None
    return fields


def test_csv_scan_of_landed_files(spark, sf01):
    from tidelake.plans.landing import bronze_csv_scan_customers

    rows = bronze_csv_scan_customers(spark, sf01).collect()
    lines = spark.read.parquet(os.path.join(sf01, "landed_lines.parquet")).where(
        "source = 'customers' AND line_no > 1 AND value <> ''").select("line_id", "value").collect()
    by_id = {r["line_id"]: r for r in rows}
    assert len(by_id) == len(lines)
    for line in lines:
        want = _python_csv(line["value"], len(CUSTOMER_CSV_COLUMNS))
        r = by_id[line["line_id"]]
        if want is None:
            assert r["corrupt_record"] == line["value"]
        else:
            assert [x if x is not None else "" for x in (r[c] for c in CUSTOMER_CSV_COLUMNS)] == want
