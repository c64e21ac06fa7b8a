"""Bronze write arrivals per source and hour, counted continuously from the storage log.

A stateful streaming aggregation keeps the running count and byte sum of every (source, hour).
Late log rows simply update their hour's state; there is no watermark, because rows must never
be dropped for lateness. The state holds one entry per source and hour, so it grows with the
calendar, not with the log volume. In update mode each micro-batch emits the new totals of the
hours it changed; they are stored under the micro-batch id, and the current table is the newest
total per (source, hour). Replaying a micro-batch after a restart rewrites the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelake.functions.time import hour_floor
from tidelake.operators.dedup import latest_per_key
from tidelake.operators.monitoring import bronze_writes

VERSIONS_DDL = "source string, hour timestamp, writes bigint, bytes bigint, batch_id bigint"


def arrivals(storage_ops: DataFrame) -> DataFrame:
    """Writes and non-negative bytes per (source, hour); works on a stream or a table."""
    w = bronze_writes(storage_ops)
    return w.groupBy("source", hour_floor("time_generated").alias("hour")).agg(
        F.count(F.lit(1)).alias("writes"),
        F.coalesce(F.sum(F.when(F.col("request_bytes") >= 0, F.col("request_bytes"))),
                   F.lit(0)).cast("long").alias("bytes"))


class ArrivalCounter:
    """Paths and stream of the arrival counting job: stored totals and checkpoint."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.versions = f"{self.root}/versions"
        self.checkpoint = f"{self.root}/_checkpoint"

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.versions}/batch_id={batch_id}")

    def start(self, storage_stream: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Start the stateful count over a storage-log stream (run to completion by default)."""
        writer = (arrivals(storage_stream).writeStream.outputMode("update")
                  .foreachBatch(self._store).option("checkpointLocation", self.checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def current(self, spark: SparkSession) -> DataFrame:
        """Newest totals per (source, hour) over all stored micro-batches."""
        try:
            versions = spark.read.schema(VERSIONS_DDL).parquet(self.versions)
        except Exception as exc:  # nothing stored yet
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            versions = spark.createDataFrame([], VERSIONS_DDL)
        latest = latest_per_key(versions, ["source", "hour"], [F.col("batch_id")])
        return latest.select("source", "hour", "writes", "bytes")
