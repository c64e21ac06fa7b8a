import json
import os

from tidelake.plans import landing
from tidelake.plans import landing_jobs as LJ


def test_file_drops_round_trip(spark, sf001, tmp_path):
    files = landing.file_drop_land(spark, sf001)
    root = str(tmp_path / "drops")
    per_source = LJ.land_files(files, root)
    assert per_source == {r["source"]: r["count"] for r in files.groupBy("source").count().collect()}
    back = {r["file_name"]: bytes(r["content"]) for r in LJ.read_landed_files(spark, root).collect()}
    want = {r["file_name"]: bytes(r["content"]) for r in files.collect()}
    assert back == want


def test_quarantine_sink_writes_nothing_for_no_rejects(spark, sf001, tmp_path):
    from tidelake.plans.silver_tables import quarantine_sink

    q = quarantine_sink(spark, sf001)
    root = str(tmp_path / "quarantine")
    assert LJ.write_quarantine(q.limit(0), root) == 0
    assert not os.path.exists(root)
    n = LJ.write_quarantine(q, root)
    assert n == q.count()
    assert LJ.write_quarantine(q, root) == n
    assert spark.read.parquet(root).count() == n
    keys = q.select("source", "record_id")
    assert keys.distinct().count() == n


def test_incomplete_fetches_leave_what_landed_before(spark, tmp_path):
    from tidelake.plans.landing_jobs import land_complete_fetches

    root = str(tmp_path / "api")

    def land(*pages):
        df = spark.createDataFrame([("sales", "2025-01-01", *p) for p in pages],
                                   "source string, batch_date string, call_id string, request_seq int, status_code int, body string")
        counts = land_complete_fetches(df, root)
        landed = spark.read.text(root).collect()
        return counts, sorted((r["call_id"], r["value"]) for r in landed)

    first = ("a", 1, 200, '[{"n":1},{"n":2}]'), ("b", 1, 200, '[{"n":3}]')
    assert land(*first) == ({"a": 2, "b": 1}, [("a", '{"n":1}'), ("a", '{"n":2}'), ("b", '{"n":3}')])
    # run again, one fetch breaks off and the other has no records left
    again = ("a", 1, 200, '{"orders":[{"n":9}],"next":"2"}'), ("b", 1, 200, "[]")
    assert land(*again) == ({"b": 0}, [("a", '{"n":1}'), ("a", '{"n":2}')])
    assert land(again[0]) == ({}, [("a", '{"n":1}'), ("a", '{"n":2}')])
