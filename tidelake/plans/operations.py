"""Operations dashboards, alerts and runbook queries, each a function of ``(spark, data_dir)``.

``as_of`` defaults to the moment the log extracts were taken (2026-01-01 00:00 UTC); pass the
current time to run them live.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.operators import monitoring as O
from tidelake.plans import silver as S
from tidelake.plans.retail import INVENTORY, SALES
from tidelake.session import use_utc
from tidelake.sources.tables import read_table

DEFAULT_AS_OF = "2026-01-01 00:00:00"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def run_success_rate(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per hour and pipeline over the last 12 hours: run log counts and success percentage."""
    return O.run_success_rate(_t(spark, data_dir, "pipeline_runs"), as_of)


def pipeline_incidents(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Outages of each pipeline: unbroken series of failed runs with start, recovery and length."""
    return O.pipeline_incidents(_t(spark, data_dir, "pipeline_runs"), as_of)


def source_freshness(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per source: last Bronze write, write count, age in hours and a STALE flag above six hours."""
    return O.source_freshness(_t(spark, data_dir, "storage_ops"), as_of)


def dq_violations(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The 200 newest failed rule outcomes of the last seven days."""
    return O.dq_violations(_t(spark, data_dir, "rule_outcomes"), as_of)


def registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table registry after applying every logged write: one row per Gold table."""
    return O.registry(_t(spark, data_dir, "refresh_log"))


def gold_freshness(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Registry rows with formatted refresh time and a STALE flag when older than 26 hours."""
    return O.gold_freshness(_t(spark, data_dir, "refresh_log"), as_of)


def alert_failure_rate(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Fires when the last hour had run log rows and more than five percent failed."""
    return O.alert_failure_rate(_t(spark, data_dir, "pipeline_runs"), as_of)


def alert_error_count(spark: SparkSession, data_dir: str, window: str = "1 hour") -> DataFrame:
    """Tumbling windows of the run log with more than ten failed runs."""
    return O.alert_error_count(_t(spark, data_dir, "pipeline_runs"), window)


def alert_source_absence(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Active expected sources with no Bronze write in the last six hours."""
    return O.alert_source_absence(_t(spark, data_dir, "source_catalog"),
                                  _t(spark, data_dir, "storage_ops"), as_of)


def alert_heartbeat_absence(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                            component: str = "gold-writer") -> DataFrame:
    """Whether a component logged no trace in the last hour (one row either way)."""
    return O.alert_heartbeat_absence(_t(spark, data_dir, "trace_log"), as_of, component)


def recent_failures(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Failed runs of the last two hours with run id and message, newest first."""
    return O.recent_failures(_t(spark, data_dir, "pipeline_runs"), as_of)


def dq_trace_extract(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Data quality traces of the last two hours at warning severity or above."""
    return O.dq_trace_extract(_t(spark, data_dir, "trace_log"), as_of)


def sla_status(spark: SparkSession, data_dir: str, day: str = "2025-12-31") -> DataFrame:
    """Each Gold table's latest refresh of ``day`` compared with its ready-by time."""
    return O.sla_status(_t(spark, data_dir, "refresh_log"), day)


def source_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: last run and status, latest batch date, rows written and quarantined on it,
    and the pass rate of its logged rule outcomes."""
    runs = _t(spark, data_dir, "pipeline_runs")
    outcomes = _t(spark, data_dir, "rule_outcomes")
    parts = []
    for spec in (SALES, INVENTORY):
        records = _t(spark, data_dir, spec.bronze_table)
        latest = records.agg(F.max("batch_date")).first()[0]
        counts = S.stage_counts(S.stages(records.where(F.col("batch_date") == F.lit(latest)), spec))
        batch = counts.select(
            F.lit(spec.name).alias("source"), F.col("batch_date").alias("latest_batch"),
            F.col("silver_rows").alias("rows_written"),
            (F.col("bronze_rejected") + F.col("silver_rejected")).alias("quarantined"))
        last_run = (runs.where(F.col("pipeline_name") == F.lit(f"ingest_{spec.name}"))
                    .agg(F.max("time_generated").alias("last_run_at"),
                         F.max_by("status", "time_generated").alias("last_run_status"))
                    .withColumn("source", F.lit(spec.name)))
        tables = [f"bronze_{spec.name}", f"silver_{spec.name}"]
        rate = (outcomes.where(F.col("table_name").isin(*tables))
                .agg(F.try_divide(F.count_if(F.col("passed")), F.count(F.lit(1))).alias("dq_pass_rate"))
                .withColumn("source", F.lit(spec.name)))
        sources = records.sparkSession.range(1).select(F.lit(spec.name).alias("source"))
        parts.append(sources.join(last_run, "source", "left").join(batch, "source", "left")
                     .join(rate, "source", "left"))
    out = parts[0].unionByName(parts[1])
    return out.select("source", "last_run_at", "last_run_status", "latest_batch",
                      F.coalesce(F.col("rows_written"), F.lit(0).cast("long")).alias("rows_written"),
                      F.coalesce(F.col("quarantined"), F.lit(0).cast("long")).alias("quarantined"),
                      F.col("dq_pass_rate").cast("double").alias("dq_pass_rate"))


def kpi_summary(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The dashboard's KPI row: runs of the last day, success rate and light, DQ pass rate, and
    Gold tables meeting their ready-by time on the previous day."""
    return O.kpi_summary(_t(spark, data_dir, "pipeline_runs"), _t(spark, data_dir, "rule_outcomes"),
                         _t(spark, data_dir, "refresh_log"), as_of)
