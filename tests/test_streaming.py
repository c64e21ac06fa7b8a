import os

from pyspark.sql import functions as F

from tidelake.plans import silver as S
from tidelake.plans.retail import SALES
from tidelake.sources.tables import stream_folder
from tidelake.streaming.arrivals import ArrivalCounter, arrivals
from tidelake.streaming.incremental import IncrementalSilver

DAYS = ["2025-05-01", "2025-05-02", "2025-05-03", "2025-05-04"]


def _set(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_incremental_silver_survives_restart(spark, sf001, tmp_path):
    records = (spark.read.parquet(os.path.join(sf001, "order_records.parquet"))
               .where(F.col("batch_date").isin(DAYS)))
    landing = str(tmp_path / "landing")
    # three arrivals; the middle one splits batch dates already seen in the first
    parts = [records.where(F.col("record_id") % 3 == i) for i in range(3)]
    job = IncrementalSilver(str(tmp_path / "job"))
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.mode("overwrite").parquet(f"{landing}/arrival={i}")
    schema = records.schema
    q = job.start(stream_folder(spark, f"{landing}/*", schema, max_files_per_trigger=1))
    q.awaitTermination()
    parts[2].coalesce(1).write.mode("overwrite").parquet(f"{landing}/arrival=2")
    q = job.start(stream_folder(spark, f"{landing}/*", schema, max_files_per_trigger=1))
    q.awaitTermination()
    got = job.read_silver(spark)
    want = S.silver_rows(records, SALES).select(*got.columns)
    assert _set(got) == _set(want)
    received = spark.read.parquet(job.received)
    assert received.count() == records.count()


def test_arrivals_count_late_rows_once_across_restarts(spark, sf001, tmp_path):
    ops = spark.read.parquet(os.path.join(sf001, "storage_ops.parquet"))
    landing = str(tmp_path / "landing")
    newest_first = [ops.where(F.col("time_generated") >= "2025-12-20"),
                    ops.where(F.col("time_generated") < "2025-12-20")]
    counter = ArrivalCounter(str(tmp_path / "job"))
    newest_first[0].coalesce(1).write.parquet(f"{landing}/a=0")
    q = counter.start(stream_folder(spark, f"{landing}/*", ops.schema))
    q.awaitTermination()
    newest_first[1].coalesce(1).write.parquet(f"{landing}/a=1")
    q = counter.start(stream_folder(spark, f"{landing}/*", ops.schema))
    q.awaitTermination()
    q = counter.start(stream_folder(spark, f"{landing}/*", ops.schema))
    q.awaitTermination()
    assert _set(counter.current(spark)) == _set(arrivals(ops).select("source", "hour", "writes", "bytes"))


def test_replayed_micro_batch_changes_nothing(spark, sf001, tmp_path):
    records = (spark.read.parquet(os.path.join(sf001, "order_records.parquet"))
               .where(F.col("batch_date").isin(DAYS)))
    first, second = records.where(F.col("record_id") % 2 == 0), records.where(F.col("record_id") % 2 == 1)
    job = IncrementalSilver(str(tmp_path / "job"))
    job.process_batch(first, 0)
    job.process_batch(second, 1)
    before = _set(job.read_silver(spark))
    job.process_batch(second, 1)  # the same micro-batch delivered again after a failure
    assert _set(job.read_silver(spark)) == before
    assert spark.read.parquet(job.received).count() == records.count()
    want = S.silver_rows(records, SALES).select(*job.read_silver(spark).columns)
    assert before == _set(want)


def test_tables_stored_as_folders_stream_like_single_files(spark, sf001, tmp_path):
    from tidelake.plans.streams import streaming_bronze_arrivals

    ops = spark.read.parquet(os.path.join(sf001, "storage_ops.parquet"))
    ops.repartition(3).write.parquet(str(tmp_path / "storage_ops.parquet"))
    want = _set(streaming_bronze_arrivals(spark, sf001))
    assert want and _set(streaming_bronze_arrivals(spark, str(tmp_path))) == want


def test_a_corrected_order_leaves_quarantine(spark, sf001, tmp_path):
    records = spark.read.parquet(os.path.join(sf001, "order_records.parquet"))
    good = S.silver_rows(records, SALES).limit(1).select("record_id")
    row = records.join(good, "record_id").select(*records.columns)
    job = IncrementalSilver(str(tmp_path / "job"))
    # made-up correction: the first delivery has no order id, the second one is complete
    job.process_batch(row.withColumn("order_id", F.lit(None).cast("string")), 0)
    assert spark.read.parquet(job.quarantine).count() == 1
    job._rebuild(spark, row, row, 1, [row.first()["batch_date"]])
    assert spark.read.schema("record_id long").parquet(job.quarantine).count() == 0
    assert job.read_silver(spark).count() == 1
