"""Reading the platform's tables by name from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet dataset of one table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet dataset ``<data_dir>/<name>.parquet``; filters and projections push down to it."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The table as a file stream: every Parquet file of it that lands is read once, in arrival
    order. The schema comes from the files already present, never inferred per batch. A missing
    table raises an error. A table stored as a folder is streamed from that folder; one stored as a
    single file is picked by its name from the data folder."""
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    if _is_folder(spark, path):
        return stream_folder(spark, path, schema, max_files_per_trigger)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(data_dir)


def _is_folder(spark: SparkSession, path: str) -> bool:
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getFileStatus(where).isDirectory()


def stream_folder(spark: SparkSession, folder: str, schema,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of landed Parquet files as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
