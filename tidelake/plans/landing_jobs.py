"""Landing writes: API records as NDJSON folders, file drops as a binary table, quarantine."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.operators.sinks import land_ndjson, replace_partitions
from tidelake.plans.landing import RECORDS_KEYS
from tidelake.sources.landed import audit_fetches, flatten_pages


def land_api_records(records: DataFrame, root: str) -> dict[tuple[str, str], int]:
    """Write flattened API records as NDJSON under ``root/source=S/batch_date=D/``, replacing
    those folders, records in page order. Returns the record count per (source, batch_date)."""
    counts = land_ndjson(records, root, ["source", "batch_date"], ["call_id", "request_seq", "position"])
    return {(r["source"], r["batch_date"]): r["count"] for r in counts}


def land_complete_fetches(pages: DataFrame, root: str) -> dict[str, int]:
    """Land the records of complete API fetches as NDJSON under ``root/source=S/batch_date=D/call_id=C/``.

    A fetch that is incomplete lands nothing, and what it or others landed before stays in place. A complete
    one replaces its folder, also when it holds no records. Returns the records of each landed fetch.
    """
    folder = ["source", "batch_date", "call_id"]
    complete = audit_fetches(pages, RECORDS_KEYS).where("complete").select(*folder, F.col("records").alias("total"))
    fetches = complete.collect()  # one row per fetch
    if not fetches:
        return {}
    records = flatten_pages(pages, RECORDS_KEYS).join(complete, folder, "left_semi")
    land_ndjson(records, root, folder, ["request_seq", "position"])
    for r in fetches:
        if not r["total"]:
            records.limit(0).select("record").write.mode("overwrite").text(
                f"{root.rstrip('/')}/source={r['source']}/batch_date={r['batch_date']}/call_id={r['call_id']}")
    return {r["call_id"]: r["total"] for r in fetches}


def land_files(files: DataFrame, root: str) -> dict[str, int]:
    """Store dropped files unchanged (name, line count, size, bytes) under
    ``root/source=S/batch_date=D/``, replacing those folders. Returns files landed per source."""
    cached = files.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        replace_partitions(cached, root, ["source", "batch_date"])
        return {r["source"]: r["count"] for r in cached.groupBy("source").count().collect()}
    finally:
        cached.unpersist()


def land_file_lines(lines: DataFrame, root: str) -> dict[str, int]:
    """Land every dropped file from its lines without gathering any file in one task (see
    ``sources.landed.write_file_lines``). Returns files landed per source."""
    from tidelake.sources.landed import write_file_lines

    cached = lines.select("source", "batch_date", "file_name", "line_no", "value").persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        write_file_lines(cached, root)
        per_source = cached.groupBy("source").agg(F.count_distinct("file_name").alias("files"))
        return {r["source"]: r["files"] for r in per_source.collect()}
    finally:
        cached.unpersist()


def write_quarantine(rejects: DataFrame, root: str) -> int:
    """Store rejected rows under ``root/source=S/batch_date=D/tier=T/``, replacing those
    partitions; an empty reject set writes nothing. Returns the number of rows written."""
    cached = rejects.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = cached.count()
        if n:
            replace_partitions(cached, root, ["source", "batch_date", "tier"])
        return n
    finally:
        cached.unpersist()


def read_landed_files(spark, root: str) -> DataFrame:
    """The landed file table with its partition columns as text."""
    ddl = ("file_name string, line_count bigint, byte_length bigint, content binary, "
           "source string, batch_date string")
    return spark.read.schema(ddl).parquet(root).select(
        "source", "batch_date", "file_name", "line_count", "byte_length", F.col("content"))
