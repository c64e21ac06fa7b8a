import datetime as dt

from pyspark.sql import functions as F

from tidelake.operators import monitoring as O

AS_OF = "2026-01-01 00:00:00"
RUNS = "time_generated timestamp, pipeline_name string, run_id string, status string, error_message string"


def _t(s):
    return dt.datetime.fromisoformat(s)


def _runs(spark, rows):
    return spark.createDataFrame([(_t(t), "p", f"r{i}", s, None) for i, (t, s) in enumerate(rows)], RUNS)


def test_failure_rate_exactly_five_percent_is_quiet(spark):
    rows = [("2025-12-31 23:30:00", "Failed")] + [("2025-12-31 23:30:00", "Succeeded")] * 19
    assert O.alert_failure_rate(_runs(spark, rows), AS_OF).count() == 0
    rows = [("2025-12-31 23:30:00", "Failed")] * 2 + [("2025-12-31 23:30:00", "Succeeded")] * 18
    r = O.alert_failure_rate(_runs(spark, rows), AS_OF).first()
    assert (r["total"], r["failed"], r["failure_rate"]) == (20, 2, 10.0)
    # the window is (as_of - 1h, as_of]: a row exactly 1 h old is out, one at as_of is in
    rows = [("2025-12-31 23:00:00", "Failed"), ("2026-01-01 00:00:00", "Succeeded")]
    assert O.alert_failure_rate(_runs(spark, rows), AS_OF).count() == 0
    assert O.alert_failure_rate(_runs(spark, []), AS_OF).count() == 0


def test_error_count_windows(spark):
    rows = [("2025-12-31 10:05:00", "Failed")] * 11 + [("2025-12-31 11:00:00", "Failed")] * 10
    out = O.alert_error_count(_runs(spark, rows)).collect()
    assert [(r["window_start"], r["failed"]) for r in out] == [(_t("2025-12-31 10:00:00"), 11)]


def test_success_rate_rounds_half_up(spark):
    rows = [("2025-12-31 22:10:00", "Succeeded")] * 15 + [("2025-12-31 22:20:00", "Failed")] * 1
    rows += [("2025-12-31 22:20:00", "InProgress")] * 0
    r = O.run_success_rate(_runs(spark, rows), AS_OF).first()
    assert r["success_rate"] == 93.8  # 93.75 rounds half up


def test_success_rate_shows_the_newest_hour_first(spark):
    rows = [(f"2025-12-31 {hour}:10:00", "Succeeded") for hour in (20, 22, 19, 21)]
    assert [r["hour"].hour for r in O.run_success_rate(_runs(spark, rows), AS_OF).collect()] == [22, 21, 20, 19]


STORAGE = "time_generated timestamp, operation_name string, uri string, status_code int, request_bytes long"


def test_source_freshness_and_absence(spark):
    ops = [(_t("2025-12-31 18:00:00"), "PutBlob", "https://a.example/lake/BRONZE/Sales/2025-12-31/f.json?x=1", 201, 5),
           (_t("2025-12-31 17:59:59"), "PutBlock", "https://a.example/lake/bronze/inventory/d/f.json", 201, -1),
           (_t("2025-12-31 23:00:00"), "GetBlob", "https://a.example/lake/bronze/inventory/d/f.json", 200, 9),
           (_t("2025-12-31 23:00:00"), "PutBlob", "https://a.example/lake/silver/partner/d/f.json", 201, 9)]
    df = spark.createDataFrame(ops, STORAGE)
    fresh = [(r["source"], r["age_hours"], r["status"]) for r in O.source_freshness(df, AS_OF).collect()]
    assert fresh == [("inventory", 7, "STALE"), ("sales", 6, "OK")]
    cat = spark.createDataFrame([("sales", True), ("inventory", True), ("partner", True), ("old", False)],
                                "source_name string, active boolean")
    absent = {r["source_name"]: r["last_write"] for r in O.alert_source_absence(cat, df, AS_OF).collect()}
    # a write exactly six hours before as_of is outside the window (as_of - 6 h, as_of]
    assert absent == {"sales": _t("2025-12-31 18:00:00"), "inventory": _t("2025-12-31 17:59:59"),
                      "partner": None}


TRACES = "time_generated timestamp, severity_level int, message string, properties string"


def test_trace_extract_and_heartbeat(spark):
    t = _t("2025-12-31 23:30:00")
    rows = [(t, 3, "m", '{"component": "dq-runner", "rule_name": "r1", "failed_rows": 12, "table_name": "x"}'),
            (t, 3, "m", '{"component": "dq-runner", "rule_name": "r2", "failed_rows": "7"}'),
            (t, 3, "m", '{"component": "dq-runner", "failed_rows": "n/a"}'),
            (t, 3, "m", '{"component": "dq-runner", "failed_rows": 1.5}'),
            (t, 3, "m", '{"component": "DQ-Runner", "failed_rows": 3}'),
            (t, 1, "m", '{"component": "dq-runner", "failed_rows": 3}')]
    df = spark.createDataFrame(rows, TRACES)
    got = sorted((r["rule"] or "", r["failed"], r["table_name"]) for r in O.dq_trace_extract(df, AS_OF).collect())
    assert got == [("", None, None), ("", None, None), ("r1", 12, "x"), ("r2", 7, None)]
    hb = O.alert_heartbeat_absence(df, AS_OF, "gold-writer").first()
    assert (hb["heartbeats"], hb["fires"]) == (0, True)
    hb = O.alert_heartbeat_absence(df, AS_OF, "dq-runner").first()
    assert (hb["heartbeats"], hb["fires"]) == (5, False)


REFRESH = ("table_name string, owner_team string, last_refreshed_at timestamp, row_count long, "
           "sla_by_utc string, description string")


def test_registry_freshness_and_sla(spark):
    rows = [("a", "o", _t("2025-12-30 05:00:00"), 1, "06:00", "d"), ("a", "o", _t("2025-12-31 05:00:00"), 2, "06:00", "d"),
            ("b", "o", _t("2025-12-31 07:30:00"), 3, "07:00", "d"), ("c", "o", _t("2025-12-29 01:00:00"), 4, "08:00", "d"),
            ("e", "o", _t("2025-12-30 22:00:00"), 5, None, "d")]
    df = spark.createDataFrame(rows, REFRESH)
    reg = {r["table_name"]: r["row_count"] for r in O.registry(df).collect()}
    assert reg == {"a": 2, "b": 3, "c": 4, "e": 5}
    fresh = {r["table_name"]: r["freshness_status"] for r in O.gold_freshness(df, AS_OF).collect()}
    # e is exactly 26 hours old: not older than the limit
    assert fresh == {"a": "OK", "b": "OK", "c": "STALE", "e": "OK"}
    sla = {r["table_name"]: r["status"] for r in O.sla_status(df, "2025-12-31").collect()}
    assert sla == {"a": "MET", "b": "LATE", "c": "MISSED", "e": "NO_SLA"}


def test_latest_write_without_ready_by_time_means_no_sla(spark):
    from tidelake.operators.monitoring import sla_status

    log = spark.createDataFrame(
        [("t", "2025-12-31 05:00:00", "06:00"), ("t", "2025-12-31 07:00:00", None)],
        "table_name string, at string, sla_by_utc string").withColumn("last_refreshed_at", F.to_timestamp("at"))
    assert [r["status"] for r in sla_status(log, "2025-12-31").collect()] == ["NO_SLA"]


def test_ready_by_time_of_a_later_first_write_does_not_count(spark):
    log = spark.createDataFrame([("t", "2026-01-01 05:00:00", "06:00")], "table_name string, at string, sla_by_utc string") \
        .withColumn("last_refreshed_at", F.to_timestamp("at"))
    row = O.sla_status(log, "2025-12-31").first()
    assert row["deadline"] is None and row["status"] == "NO_SLA"


def test_outages_end_with_the_next_success(spark):
    # made-up run log with a repeated row, and a success at the instant of a failure
    log = [("p", "r1", "Failed", "08:00"), ("p", "r1", "Failed", "08:00"), ("p", "r2", "InProgress", "08:30"), ("p", "r2", "Failed", "09:00"),
           ("p", "r3", "Succeeded", "09:00"), ("p", "r4", "Succeeded", "10:00"), ("p", "r5", "Failed", "11:30"), ("q", "r6", "Succeeded", "08:00"),
           ("p", "r7", "Succeeded", "13:00")]
    runs = spark.createDataFrame([(p, r, s, f"2025-12-31 {t}:00") for p, r, s, t in log], "pipeline_name string, run_id string, status string, at string") \
        .withColumn("time_generated", F.to_timestamp("at"))
    got = [(r["failed_runs"], r["resolved_at"] is None, r["hours_down"]) for r in
           O.pipeline_incidents(runs, "2025-12-31 12:00:00").orderBy("started_at").collect()]
    assert got == [(2, False, 1.0), (1, True, 0.5)]
