"""Exact deduplication of texts that differ in white space at most.

A corpus grows by batches. The texts already held form an immutable snapshot, with one static
binary-fuse filter for each bucket of its digests. Duplicates inside a new batch are grouped among
themselves; each distinct new digest is then screened by its bucket's filter. Most new texts fail
there and need no look at the snapshot. The others join the snapshot's exact buckets, where the full
SHA-256 digests are compared byte by byte, so a false alarm of the filter never links two texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm import fuse_filter
from tidelake.llm.storage import free_names, rows_of, shuffle_partitions, stored
from tidelake.sources.tables import read_table

DIGESTS_PER_FILTER = 500_000


def text_digest(text) -> F.Column:
    """Lowercase hex SHA-256 of a text without ASCII white space; NULL counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), " \t\n\x0b\f\r", ""), 256)


def text_groups(digests: DataFrame) -> DataFrame:
    """One row per digest: its row count and the row that stays, the one with the most characters
    and then the smallest doc_id (NULL last)."""
    best = F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    return digests.groupBy("digest").agg(F.min(best).alias("best"), F.count("*").alias("group_size"))


def _bucketed(groups: DataFrame, buckets: int) -> DataFrame:
    """Add a bucket and a 64-bit key, both taken from the digest."""
    key = F.conv(F.substring(F.hex("digest"), 1, 15), 16, 10).cast("long")
    return groups.withColumn("key", key).withColumn("bucket", F.pmod(F.hash("digest"), F.lit(buckets)))


def snapshot_filters(snapshot: DataFrame, buckets: int) -> DataFrame:
    """One binary-fuse filter per bucket of the snapshot's digests."""

    def build(keys: pd.DataFrame) -> pd.DataFrame:
        filled = fuse_filter.build(keys["key"].to_numpy().astype(np.uint64))
        return pd.DataFrame({"bucket": keys["bucket"].iloc[:1], "filter": [filled]})

    return _bucketed(snapshot, buckets).select("bucket", "key").groupBy("bucket") \
        .applyInPandas(build, "bucket int, filter binary")


def screen(batch: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """Add ``known`` to the groups of a new batch: false if the snapshot surely lacks the digest."""

    def probe(keys: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        filled = bytes(held["filter"].iloc[0]) if len(held) else b""
        known = fuse_filter.contains(filled, keys["key"].to_numpy().astype(np.uint64))
        return pd.DataFrame({"digest": keys["digest"], "known": known})

    keys = _bucketed(batch, buckets)
    known = keys.select("bucket", "key", "digest").groupBy("bucket").cogroup(filters.groupBy("bucket")) \
        .applyInPandas(probe, "digest binary, known boolean")
    return batch.join(known, "digest")


def merge_batch(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """The groups of the snapshot and of a new batch together, one row per digest."""
    buckets = max(shuffle_partitions(snapshot.sparkSession), -(-snapshot.count() // DIGESTS_PER_FILTER))
    screened = stored(screen(batch, snapshot_filters(snapshot, buckets), buckets), "screened")
    maybe = screened.where("known").select(
        "digest", F.col("best").alias("new_best"), F.col("group_size").alias("new_size"))
    checked = snapshot.join(maybe, "digest", "full_outer").select(
        "digest", F.least("best", "new_best").alias("best"),
        (F.coalesce("group_size", F.lit(0)) + F.coalesce("new_size", F.lit(0))).alias("group_size"))
    return checked.unionByName(screened.where("NOT known").drop("known"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal apart from ASCII white space.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. One row per input row: doc_id,
    keep_id (the row that stays: most characters, then smallest doc_id), group_size, kept and
    text_sha256. A NULL text equals an empty one; rows that repeat a doc_id are all counted. Half of the
    documents, chosen by a hash, serve as the snapshot and the other half as the new batch.
    """
    text = F.coalesce("text", F.lit(""))
    digests = stored(docs.select("doc_id", F.length(text).alias("n_chars"),
                                 F.unhex(text_digest(F.col("text"))).alias("digest")), "digests")
    new = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1
    snapshot = stored(text_groups(digests.where(~new)), "snapshot")
    groups = stored(merge_batch(snapshot, stored(text_groups(digests.where(new)), "batch")), "groups")
    return digests.join(groups.select("digest", F.col("best.doc_id").alias("keep_id"), "group_size"), "digest") \
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                F.lower(F.hex("digest")).alias("text_sha256"))


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns. Of rows that repeat both doc_id and text one stays."""
    digest, = free_names(docs, "_digest")
    keys = ["doc_id", digest]
    kept = stored(exact_duplicates(docs).where("kept").withColumnRenamed("text_sha256", digest), "kept")
    rows = rows_of(docs.withColumn(digest, text_digest(F.col("text"))), kept, keys)
    if kept.groupBy(*keys).count().where("count > 1").limit(1).count():
        rows = rows.dropDuplicates(keys)
    return rows.drop(digest)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
