"""Operations analytics over run, storage and trace logs and the Gold registry.

Every function takes ``as_of`` (UTC text) instead of reading the clock, so a dashboard or alert
can be replayed for any moment. An alert is the set of rows that would fire it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelake.functions.time import hour_floor, hours_between
from tidelake.functions.uri import path_segment_after
from tidelake.operators.dedup import latest_per_key

WRITE_OPERATIONS = ("PutBlob", "PutBlock")


def ts(value: str) -> Column:
    """A UTC timestamp literal from text."""
    return F.to_timestamp(F.lit(value))


def in_trailing(col: str, as_of: str, hours: int) -> Column:
    """time in (as_of - hours, as_of]."""
    end = ts(as_of)
    return (F.col(col) > end - F.make_interval(hours=F.lit(hours))) & (F.col(col) <= end)


def percent_half_up(part: Column, whole: Column, decimals: int = 1) -> Column:
    """100 * part / whole rounded half up, exactly (integer arithmetic on the counts)."""
    scale = 10 ** decimals
    num = F.lit(2 * 100 * scale) * part + whole
    return F.when(whole > 0, F.floor(num / (F.lit(2) * whole)) / F.lit(float(scale)))


def run_success_rate(runs: DataFrame, as_of: str, hours: int = 12) -> DataFrame:
    """Per hour and pipeline over the trailing window: total, succeeded, failed, success_rate. Newest hour first."""
    recent = runs.where(in_trailing("time_generated", as_of, hours))
    out = recent.groupBy(hour_floor("time_generated").alias("hour"), "pipeline_name").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "Succeeded").alias("succeeded"),
        F.count_if(F.col("status") == "Failed").alias("failed"))
    return out.withColumn("success_rate", percent_half_up(F.col("succeeded"), F.col("total"))) \
        .orderBy(F.desc("hour"), "pipeline_name")


def pipeline_incidents(runs: DataFrame, as_of: str) -> DataFrame:
    """Outages per pipeline up to ``as_of``: failed runs with no success between them.

    started_at, failed_runs (distinct run ids), resolved_at (the next success, NULL while it lasts) and hours_down.
    Every failure belongs to the first success after it, found by counting the successes before. At the same
    instant failures come first. Repeated log rows change nothing.
    """
    finished = runs.where((F.col("time_generated") <= ts(as_of)) & F.col("status").isin("Succeeded", "Failed"))
    failed = F.col("status") == "Failed"
    earlier = Window.partitionBy("pipeline_name").orderBy("time_generated", "status").rowsBetween(Window.unboundedPreceding, -1)
    series = finished.withColumn("_successes", F.count_if(~failed).over(earlier))
    outages = series.groupBy("pipeline_name", "_successes").agg(
        F.min(F.when(failed, F.col("time_generated"))).alias("started_at"),
        F.count_distinct(F.when(failed, F.col("run_id"))).alias("failed_runs"),
        F.min(F.when(~failed, F.col("time_generated"))).alias("resolved_at")).where("started_at IS NOT NULL")
    down = F.unix_micros(F.coalesce("resolved_at", ts(as_of))) - F.unix_micros("started_at")
    return outages.select("pipeline_name", "started_at", "failed_runs", "resolved_at", (down / F.lit(3_600_000_000.0)).alias("hours_down"))


def bronze_writes(storage_ops: DataFrame) -> DataFrame:
    """Storage log rows that write to the Bronze tier, with their source segment."""
    return (storage_ops.where(F.col("operation_name").isin(*WRITE_OPERATIONS)
                              & F.lower(F.col("uri")).contains("/bronze/"))
            .withColumn("source", path_segment_after("uri", "bronze")))


def source_freshness(storage_ops: DataFrame, as_of: str, stale_hours: int = 6) -> DataFrame:
    """Per source: last Bronze write, write count, age in hour boundaries, STALE above the limit. Oldest write first."""
    out = bronze_writes(storage_ops).groupBy("source").agg(
        F.max("time_generated").alias("last_write"), F.count(F.lit(1)).alias("file_count"))
    age = hours_between(F.col("last_write"), ts(as_of))
    return (out.withColumn("age_hours", age)
            .withColumn("status", F.when(F.col("age_hours") > stale_hours, F.lit("STALE"))
                        .otherwise(F.lit("OK")))
            .orderBy(F.desc("age_hours"), "source"))


def dq_violations(outcomes: DataFrame, as_of: str, days: int = 7, top: int = 200) -> DataFrame:
    """The newest ``top`` failed rule outcomes of the trailing ``days`` (a top-k, not a sample)."""
    since = ts(as_of) - F.make_interval(days=F.lit(days))
    failed = outcomes.where(~F.col("passed") & (F.col("run_timestamp") >= since))
    ordered = failed.orderBy(F.col("run_timestamp").desc(), "run_id", "table_name", "rule_name")
    return ordered.limit(top).select("run_timestamp", "table_name", "rule_name", "severity",
                                     "passed", "failing_count")


def registry(refresh_log: DataFrame) -> DataFrame:
    """Registry state after applying every logged write in time order: the latest per table."""
    cols = ["table_name", "owner_team", "last_refreshed_at", "row_count", "sla_by_utc", "description"]
    return latest_per_key(refresh_log.select(*cols), ["table_name"],
                          [F.col("last_refreshed_at").isNotNull(), F.col("last_refreshed_at")]
                          ).select(*cols)


def gold_freshness(refresh_log: DataFrame, as_of: str, stale_hours: int = 26) -> DataFrame:
    """Registry rows with a formatted refresh time and STALE when older than the limit."""
    reg = registry(refresh_log)
    stale = F.col("last_refreshed_at") < ts(as_of) - F.make_interval(hours=F.lit(stale_hours))
    return reg.select(
        "table_name", "owner_team",
        F.date_format("last_refreshed_at", "yyyy-MM-dd HH:mm").alias("last_refreshed_at"),
        "row_count", "sla_by_utc",
        F.when(F.coalesce(stale, F.lit(False)), F.lit("STALE")).otherwise(F.lit("OK"))
        .alias("freshness_status"),
        "description").orderBy("table_name")


def alert_failure_rate(runs: DataFrame, as_of: str, hours: int = 1,
                       threshold_pct: float = 5.0) -> DataFrame:
    """One row when the trailing window had runs and more than ``threshold_pct`` percent failed."""
    recent = runs.where(in_trailing("time_generated", as_of, hours))
    agg = recent.agg(F.count(F.lit(1)).alias("total"),
                     F.count_if(F.col("status") == "Failed").alias("failed"))
    agg = agg.withColumn("failure_rate", F.try_divide(F.lit(100.0) * F.col("failed"), F.col("total")))
    return agg.where((F.col("total") > 0) & (F.col("failure_rate") > threshold_pct))


def alert_error_count(runs: DataFrame, window: str = "1 hour", threshold: int = 10) -> DataFrame:
    """Tumbling windows (aligned to the Unix epoch) holding more than ``threshold`` failed runs."""
    failed = runs.where(F.col("status") == "Failed")
    out = failed.groupBy(F.window("time_generated", window).alias("w")).agg(
        F.count(F.lit(1)).alias("failed"))
    return out.where(F.col("failed") > threshold).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "failed")


def alert_source_absence(catalog: DataFrame, storage_ops: DataFrame, as_of: str,
                         hours: int = 6) -> DataFrame:
    """Active catalog sources with no Bronze write in the trailing window, with their last write."""
    writes = bronze_writes(storage_ops).where(F.col("time_generated") <= ts(as_of))
    recent = writes.where(in_trailing("time_generated", as_of, hours)).select("source").distinct()
    last = writes.groupBy("source").agg(F.max("time_generated").alias("last_write"))
    expected = catalog.where(F.col("active")).select(
        "source_name", F.lower(F.col("source_name")).alias("source"))
    silent = expected.join(recent, "source", "left_anti")
    return silent.join(last, "source", "left").select("source_name", "last_write")


def alert_heartbeat_absence(traces: DataFrame, as_of: str, component: str,
                            hours: int = 1) -> DataFrame:
    """One row: the component, its traces in the trailing window, and whether the alert fires."""
    comp = F.get_json_object(F.col("properties"), "$.component")
    beats = traces.where(in_trailing("time_generated", as_of, hours) & (comp == F.lit(component)))
    return beats.agg(F.count(F.lit(1)).alias("heartbeats")).select(
        F.lit(component).alias("component"), "heartbeats", (F.col("heartbeats") == 0).alias("fires"))


def recent_failures(runs: DataFrame, as_of: str, hours: int = 2) -> DataFrame:
    """Failed run log rows of the trailing window, newest first, messages kept whole."""
    return (runs.where(in_trailing("time_generated", as_of, hours) & (F.col("status") == "Failed"))
            .select("time_generated", "pipeline_name", "run_id", "error_message")
            .orderBy(F.col("time_generated").desc()))


def json_integer(v: Column) -> Column:
    """An int from a variant value that is a JSON integer or a string of decimal digits."""
    kind = F.schema_of_variant(v)
    as_text = F.try_variant_get(v, "$", "string")
    return (F.when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(v, "$", "int"))
            .when((kind == "STRING") & as_text.rlike("^[0-9]+$"), as_text.try_cast("int")))


def dq_trace_extract(traces: DataFrame, as_of: str, hours: int = 2, min_severity: int = 2,
                     component: str = "dq-runner") -> DataFrame:
    """Data quality traces of the trailing window at or above a severity, with rule,
    failed row count and table taken from the JSON properties."""
    comp = F.get_json_object(F.col("properties"), "$.component")
    picked = traces.where(in_trailing("time_generated", as_of, hours)
                          & (F.col("severity_level") >= min_severity)
                          & (comp == F.lit(component)))
    props = F.try_parse_json(F.col("properties"))
    failed = F.try_variant_get(props, "$.failed_rows", "variant")
    return picked.select(
        "time_generated",
        F.get_json_object(F.col("properties"), "$.rule_name").alias("rule"),
        json_integer(failed).alias("failed"),
        F.get_json_object(F.col("properties"), "$.table_name").alias("table_name"))


def sla_status(refresh_log: DataFrame, day: str) -> DataFrame:
    """Per table: its latest refresh on ``day`` (UTC) against ``day`` at its ready-by time.

    MET, LATE, MISSED (no refresh that day) or NO_SLA. The ready-by time is taken from the
    table's latest registry write up to the end of the day; a table first written later has none.
    """
    start = F.to_timestamp(F.lit(day))
    end = start + F.make_interval(days=F.lit(1))
    in_day = (F.col("last_refreshed_at") >= start) & (F.col("last_refreshed_at") < end)
    upto_end = F.col("last_refreshed_at") < end
    per_table = refresh_log.groupBy("table_name").agg(
        F.max(F.when(in_day, F.col("last_refreshed_at"))).alias("refreshed_at"),
        F.max_by(F.when(upto_end, F.struct("sla_by_utc")),
                 F.when(upto_end, F.col("last_refreshed_at"))).alias("_sla_then"))
    deadline = F.try_to_timestamp(F.concat(F.lit(day + " "), F.col("_sla_then.sla_by_utc")), F.lit("yyyy-MM-dd HH:mm"))
    return per_table.select(
        "table_name", "refreshed_at", deadline.alias("deadline")).withColumn(
        "status",
        F.when(F.col("deadline").isNull(), F.lit("NO_SLA"))
        .when(F.col("refreshed_at").isNull(), F.lit("MISSED"))
        .when(F.col("refreshed_at") > F.col("deadline"), F.lit("LATE"))
        .otherwise(F.lit("MET")))


def kpi_summary(runs: DataFrame, outcomes: DataFrame, refresh_log: DataFrame, as_of: str,
                hours: int = 24) -> DataFrame:
    """The dashboard's KPI row for the trailing ``hours``: one row.

    runs: distinct run ids logged; succeeded / failed: distinct run ids with that status;
    success_rate: percent of finished runs that succeeded, one decimal, half up, with a
    red/amber/green light (>= 95 green, >= 90 amber); dq_pass_rate: share of rule outcomes that
    passed; gold_tables / gold_tables_met_sla: tables in the refresh log and those whose latest
    refresh on the UTC day before ``as_of`` met its ready-by time.
    """
    import datetime as dt

    window = in_trailing("time_generated", as_of, hours)
    r = runs.where(window).agg(
        F.count_distinct("run_id").alias("runs"),
        F.count_distinct(F.when(F.col("status") == "Succeeded", F.col("run_id"))).alias("succeeded"),
        F.count_distinct(F.when(F.col("status") == "Failed", F.col("run_id"))).alias("failed"))
    q = outcomes.where(in_trailing("run_timestamp", as_of, hours)).agg(
        F.try_divide(F.count_if(F.col("passed")), F.count(F.lit(1))).cast("double").alias("dq_pass_rate"))
    day = (dt.datetime.fromisoformat(as_of) - dt.timedelta(microseconds=1)).date().isoformat()
    g = sla_status(refresh_log, day).agg(
        F.count(F.lit(1)).alias("gold_tables"),
        F.count_if(F.col("status") == "MET").alias("gold_tables_met_sla"))
    cols = ["runs", "succeeded", "failed", "dq_pass_rate", "gold_tables", "gold_tables_met_sla"]
    one = (r.unionByName(q, allowMissingColumns=True).unionByName(g, allowMissingColumns=True)
           .agg(*[F.max(c).alias(c) for c in cols]))
    rate = percent_half_up(F.col("succeeded"), F.col("succeeded") + F.col("failed"))
    light = (F.when(F.col("success_rate") >= 95, F.lit("green"))
             .when(F.col("success_rate") >= 90, F.lit("amber"))
             .when(F.col("success_rate").isNotNull(), F.lit("red")))
    return (one.withColumn("success_rate", rate).withColumn("success_light", light)
            .select("runs", "succeeded", "failed", "success_rate", "success_light", "dq_pass_rate",
                    "gold_tables", "gold_tables_met_sla"))
