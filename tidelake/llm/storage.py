"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelake.session import scratch_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a new Parquet table under the shared checkpoint folder and read it back.

    The plan that follows starts from files that every executor can read, so nothing upstream is
    computed twice and a lost executor costs only its own tasks. Hadoop deletes the folder when
    the session's file system closes.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    df.write.parquet(path)
    _delete_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def temporary_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared checkpoint folder, which Hadoop deletes when the session ends."""
    path = scratch_dir(spark, purpose)
    _delete_at_exit(spark, path)
    return path


def _delete_at_exit(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def free_names(docs: DataFrame, *wanted: str) -> list[str]:
    """The wanted column names, with underscores added where ``docs`` has a column of that name."""
    taken, names = {c.lower() for c in docs.columns}, []
    for name in wanted:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        names.append(name)
    return names


def rows_of(docs: DataFrame, kept: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``docs`` whose ``keys`` occur in ``kept``; NULL keys match NULL keys."""
    wanted = kept.select(*[kept[k].alias(f"_wanted_{i}") for i, k in enumerate(keys)])
    match = [docs[k].eqNullSafe(wanted[f"_wanted_{i}"]) for i, k in enumerate(keys)]
    return docs.join(wanted, match, "left_semi")
