"""Incremental Bronze to Silver as a file stream.

Each micro-batch (1) stores the records it received under ``batch_date=D/batch_id=N`` (so a
date's records are found by pruning, and a replayed micro-batch rewrites only its own folders),
then (2) rebuilds every batch date it touched from all records received so far for that date,
replacing those Silver, quarantine and rule-result partitions. A batch date spread over several micro-batches therefore
loses nothing, and a replayed micro-batch (after a failure or restart) rewrites the same files.
The stream checkpoint records which input files were consumed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelake.operators.sinks import replace_partitions, run_concurrently
from tidelake.plans import silver as S
from tidelake.plans.retail import SALES, SourceSpec

SILVER_SALES_DDL = (
    "record_id bigint, order_id string, customer_id string, product_id string, quantity bigint, "
    "unit_price double, amount double, status string, order_date timestamp, "
    "ingested_at timestamp, dq_flags array<string>, batch_date string"
)


class IncrementalSilver:
    """Paths of one incremental job: received records, Silver, quarantine, rule results."""

    def __init__(self, root: str, spec: SourceSpec = SALES):
        self.root = root.rstrip("/")
        self.spec = spec
        self.received = f"{self.root}/received"
        self.silver = f"{self.root}/silver"
        self.quarantine = f"{self.root}/quarantine"
        self.results = f"{self.root}/rule_results"
        self.checkpoint = f"{self.root}/_checkpoint"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store one micro-batch and rebuild every batch date it touched."""
        spark = batch.sparkSession
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = [r["batch_date"] for r in batch.select("batch_date").distinct().collect()]
            if not touched:
                return
            # rows received by earlier micro-batches for the touched dates; this micro-batch's own
            # id is excluded, so a replay after a failure never counts its rows twice
            earlier = (_read_received(spark, self.received, batch.schema)
                       .where(F.col("batch_date").isin(touched) & (F.col("batch_id") != batch_id))
                       .drop("batch_id").select(*batch.columns))
            records = earlier.unionByName(batch)
            self._rebuild(spark, records, batch, batch_id, touched)
        finally:
            batch.unpersist()

    def _rebuild(self, spark: SparkSession, records: DataFrame, batch: DataFrame, batch_id: int,
                 touched: list[str]) -> None:
        st = S.stages(records, self.spec)
        bronze = st.bronze.persist(StorageLevel.MEMORY_AND_DISK)
        dedup = st.deduplicated.persist(StorageLevel.MEMORY_AND_DISK)
        st = S.Stages(self.spec, bronze, dedup)
        try:
            silver = st.silver
            written = [r["batch_date"] for r in silver.select("batch_date").distinct().collect()]
            clear = [{"batch_date": d} for d in touched if d not in written]
            rejects = S.quarantine_rows(st)
            rejected = {(r["batch_date"], r["tier"]) for r in rejects.select("batch_date", "tier").distinct().collect()}
            emptied = [{"source": self.spec.name, "batch_date": d, "tier": t}
                       for d in touched for t in ("bronze", "silver") if (d, t) not in rejected]
            received = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            run_concurrently(
                lambda: replace_partitions(received, self.received, ["batch_date", "batch_id"]),
                lambda: replace_partitions(silver, self.silver, ["batch_date"], clear=clear),
                lambda: replace_partitions(rejects, self.quarantine, ["source", "batch_date", "tier"],
                                           clear=emptied),
                lambda: replace_partitions(S.rule_outcomes(st), self.results, ["batch_date"]))
        finally:
            bronze.unpersist()
            dedup.unpersist()

    def start(self, stream: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Start the stream over raw records (run to completion by default)."""
        writer = (stream.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", self.checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def read_silver(self, spark: SparkSession) -> DataFrame:
        """The Silver table built so far, in the Silver column order."""
        cols = [p.strip().split(" ")[0] for p in SILVER_SALES_DDL.split(",")]
        ordered = [c for c in cols if c not in ("dq_flags", "batch_date")] + ["batch_date", "dq_flags"]
        try:
            return spark.read.schema(SILVER_SALES_DDL).parquet(self.silver).select(*ordered)
        except Exception as exc:  # no micro-batch has produced Silver rows yet
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            return spark.createDataFrame([], SILVER_SALES_DDL).select(*ordered)


def _read_received(spark: SparkSession, path: str, batch_schema) -> DataFrame:
    """The received-records store (the batch's columns plus the micro-batch id), or an empty
    frame before anything was stored."""
    from pyspark.sql.types import LongType, StructField, StructType

    schema = StructType([*batch_schema.fields, StructField("batch_id", LongType())])
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
