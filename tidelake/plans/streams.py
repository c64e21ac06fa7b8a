"""Streaming jobs run to completion over the landed tables, each a function of ``(spark, data_dir)``.

The job state (checkpoint and outputs) lives under the cluster's shared checkpoint folder, in a
fresh folder per run; the returned DataFrame reads the finished output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelake.session import scratch_dir, use_utc
from tidelake.sources.tables import stream_table
from tidelake.streaming.arrivals import ArrivalCounter
from tidelake.streaming.incremental import IncrementalSilver


def incremental_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver sales built by streaming the order records in arrival order."""
    use_utc(spark)
    job = IncrementalSilver(scratch_dir(spark, "incremental-silver"))
    q = job.start(stream_table(spark, data_dir, "order_records"))
    q.awaitTermination()
    return job.read_silver(spark)


def streaming_bronze_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze writes and bytes per source and hour, counted from the storage log as a stream."""
    use_utc(spark)
    job = ArrivalCounter(scratch_dir(spark, "bronze-arrivals"))
    q = job.start(stream_table(spark, data_dir, "storage_ops"))
    q.awaitTermination()
    return job.current(spark)
